"""Declared schemas and readers of the three raw inputs.

Schemas are declared, never inferred: a nightly file with a changed column type fails at read
time instead of silently shifting downstream results, and Parquet column pruning and filter
pushdown work from the first scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRANSACTION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# Text columns of the customer export, in file order after the leading three.
CUSTOMER_TEXT_COLUMNS = (
    "gender",
    "education_level",
    "marital_status",
    "location",
    "acquisition_channel",
    "customer_segment",
    "clv_segment",
    "income_bracket",
    "savings_account",
    "credit_card",
    "personal_loan",
    "investment_account",
    "insurance_product",
    "bill_payment_user",
    "auto_savings_enabled",
)

PRODUCT_FLAG_COLUMNS = (
    "savings_account",
    "credit_card",
    "personal_loan",
    "investment_account",
    "insurance_product",
    "bill_payment_user",
    "auto_savings_enabled",
)

CUSTOMER_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_tx", T.DateType()),
        T.StructField("age", T.LongType()),
        *[T.StructField(c, T.StringType()) for c in CUSTOMER_TEXT_COLUMNS],
        T.StructField("monthly_transaction_count", T.DoubleType()),
        T.StructField("average_transaction_value", T.StringType()),
        T.StructField("total_transaction_volume", T.StringType()),
        T.StructField("transaction_frequency", T.DoubleType()),
        T.StructField("avg_daily_transactions", T.DoubleType()),
        T.StructField("weekend_transaction_ratio", T.DoubleType()),
        T.StructField("feature_usage_diversity", T.DoubleType()),
        T.StructField("customer_tenure", T.DoubleType()),
        T.StructField("active_products", T.DoubleType()),
        T.StructField("app_logins_frequency", T.StringType()),
        T.StructField("satisfaction_score", T.DoubleType()),
        T.StructField("nps_score", T.DoubleType()),
        T.StructField("churn_probability", T.DoubleType()),
        T.StructField("customer_lifetime_value", T.DoubleType()),
    ]
)

CITY_REGIONS_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("is_metro", T.BooleanType()),
        T.StructField("population", T.LongType()),
        T.StructField("first_branch_opened", T.DateType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet, or headed CSV when ``path`` ends in ``.csv``, with a declared schema.

    CSV cells are read as the declared types; text columns keep 'NA' and empty text as
    delivered, and the typing operators decide what is missing.
    """
    if path.lower().endswith(".csv"):
        return spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(path)
    return spark.read.schema(schema).parquet(path)


def read_transaction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw transaction log, every column as delivered.

    Parallelism comes from the file layout (Parquet splits at row groups), so a log delivered
    as many nightly files or row groups is parsed by as many tasks.
    """
    return spark.read.schema(TRANSACTION_LOG_SCHEMA).parquet(table_path(data_dir, "bank_transactions"))


def read_transactions_file(spark: SparkSession, path: str) -> DataFrame:
    """A transaction log at an explicit path (Parquet, or headed CSV)."""
    return read_table(spark, path, TRANSACTION_LOG_SCHEMA)


def read_customer_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw customer export, duplicates and dirty text included."""
    return spark.read.schema(CUSTOMER_EXPORT_SCHEMA).parquet(table_path(data_dir, "bank_customers"))


def read_customers_file(spark: SparkSession, path: str) -> DataFrame:
    """A customer export at an explicit path (Parquet, or headed CSV)."""
    return read_table(spark, path, CUSTOMER_EXPORT_SCHEMA)


def read_city_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The small city dimension."""
    return spark.read.schema(CITY_REGIONS_SCHEMA).parquet(table_path(data_dir, "city_regions"))
