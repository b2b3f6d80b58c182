"""Data-quality audits and the segmentation preprocessing chain over the customer export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as q
from ..session import run_id, work_path
from ..sources.tables import read_customer_export, read_transaction_log
from .inputs import clean_log
from .preparation import stored_table
from .sql_inputs import with_inputs

# Double columns of the export screened for degenerate variables.
EXPORT_DOUBLE_VARIABLES = (
    "monthly_transaction_count",
    "transaction_frequency",
    "avg_daily_transactions",
    "weekend_transaction_ratio",
    "feature_usage_diversity",
    "customer_tenure",
    "active_products",
)

# Profile columns stored beside the model variables.
MODEL_PROFILE_COLUMNS = (
    "gender",
    "income_bracket",
    "education_level",
    "marital_status",
    "investment_account",
    "insurance_product",
    "acquisition_channel",
    "customer_segment",
    "savings_account",
    "credit_card",
    "personal_loan",
    "bill_payment_user",
    "auto_savings_enabled",
)

VARS = q.EXPORT_CLUSTER_VARIABLES


def distinct_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export with one record per customer id (repeated records are copies)."""
    return read_customer_export(spark, data_dir).dropDuplicates(["customer_id"])


def parsed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.parse_numeric(distinct_export(spark, data_dir), VARS)


def complete_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.complete_cases(parsed_export(spark, data_dir), VARS)


def parse_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten segmentation variables of the export as numbers."""
    return parsed_export(spark, data_dir)


_NUM_RE = r"-?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?|-?[0-9]+(\.[0-9]+)?"
_TEXT_VARS = ("average_transaction_value", "total_transaction_volume", "app_logins_frequency")


def _parse_sql(c: str) -> str:
    if c in _TEXT_VARS:
        return (
            f"TRY_CAST(replace(nullif(regexp_extract({c}, '{_NUM_RE}', 0), ''), ',', '') AS DOUBLE) AS {c}"
        )
    return f"CASE WHEN isfinite({c}) THEN {c} END AS {c}"


_PARSED_CTE = (
    "parsed AS (SELECT customer_id, "
    + ", ".join(_parse_sql(c) for c in VARS)
    + " FROM bank_customers QUALIFY row_number() OVER (PARTITION BY customer_id) = 1)"
)
_COMPLETE_CTE = "complete AS (SELECT * FROM parsed WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in VARS) + ")"

PARSE_NUMERIC_SQL = f"WITH {_PARSED_CTE}\nSELECT * FROM parsed\n"


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw export, repeats included."""
    return q.null_audit(read_customer_export(spark, data_dir))


def _null_audit_sql() -> str:
    from ..sources.tables import CUSTOMER_EXPORT_SCHEMA

    parts = []
    for f in CUSTOMER_EXPORT_SCHEMA.fields:
        cond = f"{f.name} IS NULL"
        if f.dataType.simpleString() == "double":
            cond += f" OR isnan({f.name})"
        parts.append(f"SELECT '{f.name}' AS variable, CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS na_n FROM bank_customers")
    return "\nUNION ALL ".join(parts) + "\n"


NULL_AUDIT_SQL = _null_audit_sql()


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and repeated rows of the customer export and the transaction log."""
    return q.duplicate_count(read_customer_export(spark, data_dir), "bank_customers").unionByName(
        q.duplicate_count(read_transaction_log(spark, data_dir), "bank_transactions")
    )


DUPLICATE_COUNT_SQL = """
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS duplicate_rows FROM (
  SELECT 'bank_customers' AS table_name, CAST((SELECT count(*) FROM bank_customers) AS BIGINT) AS rows,
    CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM bank_customers)) AS BIGINT) AS distinct_rows
  UNION ALL
  SELECT 'bank_transactions', CAST((SELECT count(*) FROM bank_transactions) AS BIGINT),
    CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM bank_transactions)) AS BIGINT))
"""


def row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers keeping all ten parsed variables, and those removed."""
    return q.row_audit(parsed_export(spark, data_dir), VARS)


ROW_AUDIT_SQL = (
    f"WITH {_PARSED_CTE}\nSELECT CAST(count(*) AS BIGINT) AS total_rows, "
    + "CAST(count(*) FILTER (WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in VARS)
    + ") AS BIGINT) AS rows_used_for_clustering, total_rows - rows_used_for_clustering AS rows_removed FROM parsed\n"
)

FVARS = q.FEATURE_CLUSTER_VARIABLES


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlations of the feature table's ten variables."""
    return q.correlation_matrix(stored_table(spark, data_dir, "features"), FVARS)


def _corr_sql(extra_where: str = "") -> str:
    rows = []
    for i, a in enumerate(FVARS):
        for j in range(i + 1):
            b = FVARS[j]
            r = "1.0" if i == j else f"regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b}))"
            cond = f"regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0"
            rows.append(f"SELECT '{a}' AS var_a, '{b}' AS var_b, CASE WHEN {cond} THEN {r} END AS r FROM features")
    body = "SELECT * FROM (\n" + "\nUNION ALL ".join(rows) + f"\n) WHERE r IS NOT NULL {extra_where}"
    return with_inputs(body, "features")


CORRELATION_MATRIX_SQL = _corr_sql()


def high_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variable pairs correlated at |r| >= 0.8."""
    return q.high_correlations(correlation_matrix(spark, data_dir), 0.8)


HIGH_CORRELATIONS_SQL = _corr_sql("AND var_a <> var_b AND abs(r) >= 0.8")


def skewness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewness of each parsed variable over the complete set."""
    return q.skewness_profile(complete_export(spark, data_dir), VARS)


def _skew_sql(c: str, src: str) -> str:
    return (
        f"CASE WHEN count({c}) >= 2 AND stddev_samp({c}) > 0 THEN "
        f"(SELECT avg(power(x - m, 3)) FROM (SELECT {c} AS x, avg({c}) OVER () AS m FROM {src})) "
        f"/ power(stddev_samp({c}), 3) END"
    )


SKEW_CTE = "skew AS (SELECT " + ", ".join(f"{_skew_sql(c, 'complete')} AS {c}" for c in VARS) + " FROM complete)"

SKEWNESS_PROFILE_SQL = (
    f"WITH {_PARSED_CTE},\n{_COMPLETE_CTE},\n{SKEW_CTE}\n"
    + "\nUNION ALL ".join(f"SELECT '{c}' AS variable, {c} AS skewness FROM skew" for c in VARS)
    + "\n"
)

_DESKEW_CTE = (
    "deskewed AS (SELECT complete.customer_id, "
    + ", ".join(
        f"CASE WHEN abs(skew.{c}) > 1 THEN sign(complete.{c}) * ln(1 + abs(complete.{c})) ELSE complete.{c} END AS {c}"
        for c in VARS
    )
    + " FROM complete, skew)"
)


def deskewed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.deskew(complete_export(spark, data_dir), VARS)


def deskew(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete set with highly skewed variables log-transformed."""
    return deskewed_export(spark, data_dir)


DESKEW_SQL = f"WITH {_PARSED_CTE},\n{_COMPLETE_CTE},\n{SKEW_CTE},\n{_DESKEW_CTE}\nSELECT * FROM deskewed\n"


def skewness_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewness before and after deskewing and the reduction in magnitude."""
    return q.skewness_comparison(complete_export(spark, data_dir), VARS)


SKEWNESS_COMPARISON_SQL = (
    f"WITH {_PARSED_CTE},\n{_COMPLETE_CTE},\n{SKEW_CTE},\n{_DESKEW_CTE},\n"
    + "after AS (SELECT "
    + ", ".join(f"{_skew_sql(c, 'deskewed')} AS {c}" for c in VARS)
    + " FROM deskewed)\n"
    + "\nUNION ALL ".join(
        f"SELECT '{c}' AS variable, skew.{c} AS skewness, after.{c} AS skew_after, "
        f"CASE WHEN abs(skew.{c}) > 1 THEN abs(skew.{c}) - abs(after.{c}) ELSE 0.0 END AS skew_reduction FROM skew, after"
        for c in VARS
    )
    + "\n"
)


def standardized_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deskewed variables that vary, scaled to mean 0 and sample sd 1, one row per customer."""
    return q.standardize(deskewed_export(spark, data_dir), VARS)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deskewed variables scaled to mean 0 and sample sd 1, degenerate ones dropped (long form)."""
    scaled = standardized_export(spark, data_dir)
    return q.to_long(scaled, scaled.columns[1:], value="z")


_LONG_DESKEWED = "\nUNION ALL ".join(
    f"SELECT customer_id, '{c}' AS variable, {c} AS value FROM deskewed" for c in VARS
)

STANDARDIZE_SQL = f"""WITH {_PARSED_CTE},
{_COMPLETE_CTE},
{SKEW_CTE},
{_DESKEW_CTE},
long AS ({_LONG_DESKEWED}),
vs AS (SELECT variable, avg(value) AS m, stddev_samp(value) AS sd FROM long GROUP BY variable
       HAVING bool_and(isfinite(value)) AND stddev_samp(value) > 0)
SELECT l.customer_id, l.variable, (l.value - vs.m) / vs.sd AS z FROM long l JOIN vs ON l.variable = vs.variable
"""


def drop_degenerate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export's seven double variables without constant or non-finite ones (long form)."""
    df = q.complete_cases(distinct_export(spark, data_dir), EXPORT_DOUBLE_VARIABLES)
    kept = q.drop_degenerate(df, EXPORT_DOUBLE_VARIABLES)
    return q.to_long(kept, kept.columns[1:])


_LONG_DOUBLES = "\nUNION ALL ".join(
    f"SELECT customer_id, '{c}' AS variable, {c} AS value FROM d" for c in EXPORT_DOUBLE_VARIABLES
)

DROP_DEGENERATE_SQL = f"""WITH d AS (
  SELECT * FROM bank_customers WHERE {" AND ".join(f"{c} IS NOT NULL" for c in EXPORT_DOUBLE_VARIABLES)}
  QUALIFY row_number() OVER (PARTITION BY customer_id) = 1),
long AS ({_LONG_DOUBLES}),
kept AS (SELECT variable FROM long GROUP BY variable
  HAVING bool_and(isfinite(value)) AND stddev_samp(CASE WHEN isfinite(value) THEN value END) > 0)
SELECT customer_id, variable, value FROM long WHERE variable IN (SELECT variable FROM kept)
"""


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of every customer beside its deskewed variables (NULL outside the complete set)."""
    profiles = distinct_export(spark, data_dir).select("customer_id", *MODEL_PROFILE_COLUMNS)
    return profiles.join(deskewed_export(spark, data_dir), "customer_id", "left")


def export_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the model table under the shared folder and return it as stored."""
    path = work_path(spark, "exports", "model_table", run_id())
    model_table(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


EXPORT_MODEL_TABLE_SQL = (
    f"WITH {_PARSED_CTE},\n{_COMPLETE_CTE},\n{SKEW_CTE},\n{_DESKEW_CTE}\n"
    + "SELECT b.customer_id, "
    + ", ".join(f"b.{c}" for c in MODEL_PROFILE_COLUMNS)
    + ", "
    + ", ".join(f"d.{c}" for c in VARS)
    + "\nFROM (SELECT * FROM bank_customers QUALIFY row_number() OVER (PARTITION BY customer_id) = 1) b\n"
    + "LEFT JOIN deskewed d ON b.customer_id = d.customer_id\n"
)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day: clean rows loaded, rows loaded 4 or more days after their event day, the late
    share and the longest delay; sizes the window a restating stream must keep open.
    """
    lag = F.datediff(F.to_date("loaded_at"), F.col("date"))
    return (
        clean_log(spark, data_dir)
        .groupBy(F.to_date("loaded_at").alias("load_day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(lag >= 4).alias("late_rows"),
            F.max(lag).alias("max_lag_days"),
        )
        .select("load_day", "rows", "late_rows", (F.col("late_rows") / F.col("rows")).alias("late_share"), "max_lag_days")
    )


LATE_ARRIVAL_PROFILE_SQL = with_inputs(
    """
SELECT CAST(loaded_at AS DATE) AS load_day, count(*) AS rows,
  count(*) FILTER (WHERE CAST(loaded_at AS DATE) - date >= 4) AS late_rows,
  count(*) FILTER (WHERE CAST(loaded_at AS DATE) - date >= 4) / count(*) AS late_share,
  CAST(max(CAST(loaded_at AS DATE) - date) AS INTEGER) AS max_lag_days
FROM clean GROUP BY 1
""",
    "clean",
)
