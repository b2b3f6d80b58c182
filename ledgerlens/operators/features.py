"""Per-customer features computed from clean transactions.

Behaviour features first reduce the log to one row per customer and month, with a bit for each
active day, and one per customer and type.  Distinct counts (active months, active days, types
used) then need no rows of single days, and the settlement account's millions of rows shrink to
a few dozen before the per-customer shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import day_bit, month_start
from ..functions.parsing import is_truthy_flag
from ..sources.tables import PRODUCT_FLAG_COLUMNS

BEHAVIOUR_COLUMNS = (
    "monthly_transaction_count",
    "average_transaction_value",
    "total_transaction_volume",
    "transaction_frequency",
    "avg_daily_transactions",
    "weekend_transaction_ratio",
    "feature_usage_diversity",
    "customer_tenure",
)

SPEND_COLUMNS = (
    "tx_count",
    "total_spend",
    "avg_spend",
    "spend_std",
    "first_tx_date",
    "last_tx_date",
    "active_days",
    "recency_days",
    "tenure_days_tx",
    "tx_per_active_day",
    "weekend_ratio",
)

# Transaction types with their own share column, matched exactly.
SHARE_TYPES = ("Deposit", "Withdrawal", "Payment", "Transfer")


def snapshot_date(clean: DataFrame) -> Column:
    """The latest clean date overall, as a scalar subquery evaluated once per query."""
    return clean.agg(F.max("date")).scalar()


def customer_activity(clean: DataFrame) -> DataFrame:
    """Mergeable activity per customer: a row for each month with transactions and one for each type used.

    Rows of a type have no month and ``per_type`` 1; a missing type counts as a type of its own.  ``days``
    has one bit for each day of the month with a transaction.
    """
    dated = clean.select("customer_id", "date", "type", "amount", month_start(F.col("date")).alias("month"))
    return dated.groupingSets([["customer_id", "month"], ["customer_id", "type"]], "customer_id", "month", "type").agg(
        F.grouping("month").cast("int").alias("per_type"),
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").cast("decimal(28,2)").alias("amount"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.bit_or(day_bit(F.col("date"))).alias("days"),
        F.count_if(F.dayofweek("date").isin(1, 7)).alias("weekend_n"),
    )


def behaviour_totals(activity: DataFrame) -> DataFrame:
    """Per-customer totals from activity rows, one for each month and type."""
    monthly = F.col("per_type") == 0
    return activity.groupBy("customer_id").agg(
        F.sum(F.when(monthly, F.col("n"))).alias("n"),
        F.sum(F.when(monthly, F.col("amount"))).cast("decimal(28,2)").alias("amount"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count_if(monthly).alias("active_months"),
        F.sum(F.when(monthly, F.bit_count("days"))).alias("active_dates"),
        F.sum(F.when(monthly, F.col("weekend_n"))).alias("weekend_n"),
        F.count_if(~monthly).alias("types_used"),
    )


def behaviour_features_from_totals(totals: DataFrame, snapshot: Column) -> DataFrame:
    """The eight behaviour features from per-customer totals and the snapshot day."""
    n = F.col("n").cast("double")
    return totals.select(
        "customer_id",
        (n / F.col("active_months")).alias("monthly_transaction_count"),
        (F.col("amount").cast("double") / n).alias("average_transaction_value"),
        F.col("amount").cast("double").alias("total_transaction_volume"),
        (n / (F.datediff("last_date", "first_date") + 1)).alias("transaction_frequency"),
        (n / F.col("active_dates")).alias("avg_daily_transactions"),
        (F.col("weekend_n") / n).alias("weekend_transaction_ratio"),
        F.col("types_used").cast("long").alias("feature_usage_diversity"),
        (F.datediff(snapshot, F.col("first_date")) + 1).cast("long").alias("customer_tenure"),
    )


def behaviour_features(clean: DataFrame) -> DataFrame:
    """Eight behaviour features per customer with at least one clean row."""
    return behaviour_features_from_totals(behaviour_totals(customer_activity(clean)), snapshot_date(clean))


def active_products(flag_columns: list[str]) -> Column:
    """Number of product flags whose text means the product is held; missing counts 0."""
    total: Column = F.lit(0)
    for c in flag_columns:
        total = total + is_truthy_flag(F.col(c)).cast("long")
    return total.cast("long")


def customer_feature_table(customers: DataFrame, features: DataFrame) -> DataFrame:
    """Customers left-joined to computed features; computed columns replace source columns.

    Customers without transactions keep NULL features.  ``active_products`` is recounted from
    whichever product flags exist.
    """
    overlap = [c for c in features.columns if c != "customer_id" and c in customers.columns]
    flags = [c for c in PRODUCT_FLAG_COLUMNS if c in customers.columns]
    base = customers.withColumn("active_products", active_products(flags)) if flags else customers
    joined = base.drop(*overlap).join(features, "customer_id", "left")
    order = [c for c in customers.columns] + [c for c in features.columns if c not in customers.columns]
    if "active_products" not in order:
        order.append("active_products")
    return joined.select(*order)


def spend_profile(clean: DataFrame) -> DataFrame:
    """Spend features and type shares per customer in one aggregate over clean rows."""
    snapshot = snapshot_date(clean)
    n = F.count(F.lit(1))
    agg = clean.groupBy("customer_id").agg(
        n.alias("tx_count"),
        F.sum("amount").alias("amount"),
        F.stddev_samp(F.col("amount").cast("double")).alias("spend_std"),
        F.min("date").alias("first_tx_date"),
        F.max("date").alias("last_tx_date"),
        F.count_distinct("date").alias("active_days"),
        F.count_if(F.col("is_weekend")).alias("weekend_n"),
        *[F.count_if(F.col("type") == t).alias(f"n_{t.lower()}") for t in SHARE_TYPES],
    )
    cnt = F.col("tx_count").cast("double")
    known = None
    for t in SHARE_TYPES:
        known = F.col(f"n_{t.lower()}") if known is None else known + F.col(f"n_{t.lower()}")
    return agg.select(
        "customer_id",
        F.col("tx_count").cast("long"),
        F.col("amount").cast("double").alias("total_spend"),
        (F.col("amount").cast("double") / cnt).alias("avg_spend"),
        "spend_std",
        "first_tx_date",
        "last_tx_date",
        F.col("active_days").cast("long"),
        F.datediff(snapshot, F.col("last_tx_date")).alias("recency_days"),
        (F.datediff("last_tx_date", "first_tx_date") + 1).alias("tenure_days_tx"),
        (cnt / F.col("active_days")).alias("tx_per_active_day"),
        (F.col("weekend_n") / cnt).alias("weekend_ratio"),
        *[(F.col(f"n_{t.lower()}") / cnt).alias(f"share_{t.lower()}") for t in SHARE_TYPES],
        ((cnt - known) / cnt).alias("share_other"),
    )


def spend_features(clean: DataFrame) -> DataFrame:
    """Recency, frequency and spend per customer present in the clean log."""
    return spend_profile(clean).select("customer_id", *SPEND_COLUMNS)


def type_shares(clean: DataFrame) -> DataFrame:
    """Each type's share of a customer's rows; ``share_other`` holds every other spelling."""
    return spend_profile(clean).select(
        "customer_id", *[f"share_{t.lower()}" for t in SHARE_TYPES], "share_other"
    )


TEST_TABLE_PROFILE = (
    "age",
    "gender",
    "income_bracket",
    "customer_segment",
    "satisfaction_score",
    "nps_score",
    "churn_probability",
    "customer_lifetime_value",
)


OUTCOME_COLUMNS = ("satisfaction_score", "nps_score", "churn_probability", "customer_lifetime_value")


def select_outcomes(customers: DataFrame) -> DataFrame:
    """Customer id, age, gender, income, segment and the four outcomes as numbers (NaN as NULL)."""
    outcomes = [F.col(c).try_cast("double") for c in OUTCOME_COLUMNS]
    outcomes = [F.when(~F.isnan(o), o).alias(c) for o, c in zip(outcomes, OUTCOME_COLUMNS)]
    return customers.select("customer_id", "age", "gender", "income_bracket", "customer_segment", *outcomes)


def build_test_table(customers: DataFrame, clean: DataFrame) -> DataFrame:
    """Outcomes and profile of customers with clean rows, beside spend features and shares."""
    profile = spend_profile(clean).drop("share_other")
    return select_outcomes(customers).join(profile, "customer_id", "inner")
