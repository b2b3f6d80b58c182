"""Jobs that type, clean, join and store the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import ENRICHED_COLUMNS, filter_dates
from ..operators.cleaning import dashboard_slice as slice_fact
from ..operators.cleaning import rejected_transactions as reject_rows
from ..operators.cleaning import unknown_customers
from ..operators.features import (
    BEHAVIOUR_COLUMNS,
    behaviour_features,
    behaviour_features_from_totals,
    behaviour_totals,
    customer_activity,
    snapshot_date,
    build_test_table as assemble_test_table,
    customer_feature_table,
    spend_features as spend_features_op,
    type_shares as type_shares_op,
)
from ..operators.kpis import distinct_values as distinct_values_op
from ..operators.sampling import hash_sample
from ..sources.prepared import prepared_exists, prepared_root, read_prepared, write_fact, write_features
from ..session import materialize
from ..sources.tables import read_transaction_log
from .inputs import clean_log, customer_table, enriched_fact
from .sql_inputs import TYPED_LOG_SQL, with_inputs

FEATURE_TABLE_COLUMNS = ("customer_id", *BEHAVIOUR_COLUMNS, "active_products", "app_logins_frequency")

SEGMENT_COLUMNS = ("gender", "acquisition_channel", "customer_segment", "location", "clv_segment", "income_bracket")


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer export typed, one row per customer."""
    return customer_table(spark, data_dir)


LOAD_CUSTOMERS_SQL = with_inputs("SELECT * FROM customers", "customers")


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction log typed and validated; fails when no row is valid."""
    return clean_log(spark, data_dir)


CLEAN_TRANSACTIONS_SQL = with_inputs("SELECT * FROM clean", "clean")


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions of known customers with tiers and dashboard attributes."""
    return enriched_fact(spark, data_dir)


ENRICH_TRANSACTIONS_SQL = with_inputs("SELECT * FROM enriched", "enriched")


BROADCAST_CUSTOMERS = 1_000_000


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row that never reaches the enriched fact, with all its faults, to correct and deliver again."""
    log = read_transaction_log(spark, data_dir)
    unknown = materialize(unknown_customers(log, customer_table(spark, data_dir)))
    return reject_rows(log, unknown, few_unknown=unknown.count() <= BROADCAST_CUSTOMERS)


REJECTED_TRANSACTIONS_SQL = with_inputs(
    """
SELECT customer_id, date, amount, type, loaded_at, reasons FROM (
  SELECT *, list_filter([
      CASE WHEN customer_id IS NULL THEN 'customer' END,
      CASE WHEN d IS NULL THEN 'date' END,
      CASE WHEN a IS NULL OR a <= 0 THEN 'amount' END,
      CASE WHEN customer_id NOT IN (SELECT customer_id FROM customers) THEN 'unknown customer' END],
    lambda r: r IS NOT NULL) AS reasons
  FROM typed)
WHERE len(reasons) > 0
""",
    "customers",
    ctes=TYPED_LOG_SQL,
)


def dashboard_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """March 2023 payments of Gold, Bronze and Silver customers, as the dashboard filters."""
    start, end = "2023-03-01", "2023-03-31"
    fact = fact_between(spark, data_dir, start, end).select(*ENRICHED_COLUMNS)
    return slice_fact(fact, start, end, "Payment", "clv_segment", ["Gold", "Bronze", "Silver"])


DASHBOARD_SLICE_SQL = with_inputs(
    """
SELECT * FROM enriched
WHERE date BETWEEN DATE '2023-03-01' AND DATE '2023-03-31' AND type = 'Payment'
  AND clv_segment IN ('Gold', 'Bronze', 'Silver')
""",
    "enriched",
)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer column with behaviour features recomputed from the clean log."""
    return customer_feature_table(customer_table(spark, data_dir), behaviour_features(clean_log(spark, data_dir)))


def prepare_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the month-partitioned enriched fact and the customer feature table.

    The log is parsed once, for the fact; behaviour features are then computed from the stored
    fact (whose rows are exactly the clean rows of known customers), and only the snapshot day
    comes from a pruned pass over the whole log, since unknown customers' rows count for it.
    Returns the stored feature table's key columns, read back from storage.
    """
    root = prepared_root(spark, data_dir)
    customers = customer_table(spark, data_dir)
    clean = clean_log(spark, data_dir)
    write_fact(enriched_fact(spark, data_dir), root)
    fact = read_prepared(spark, root, "fact")
    totals = behaviour_totals(customer_activity(fact))
    features = behaviour_features_from_totals(totals, snapshot_date(clean.select("date")))
    write_features(customer_feature_table(customers, features), root)
    return read_prepared(spark, root, "features").select(*FEATURE_TABLE_COLUMNS)


def stored_table(spark: SparkSession, data_dir: str, name: str = "features") -> DataFrame:
    """One stored prepared table with all its columns; prepares both unless stored from the current input files."""
    root = prepared_root(spark, data_dir)
    if not prepared_exists(spark, root):
        prepare_datasets(spark, data_dir)
    return read_prepared(spark, root, name)


def fact_between(spark: SparkSession, data_dir: str, start: str, end: str) -> DataFrame:
    """Enriched transactions of a date range, read from the stored fact's months alone."""
    months = F.col("month").between(F.trunc(F.lit(start).cast("date"), "month"), F.lit(end).cast("date"))
    return filter_dates(stored_table(spark, data_dir, "fact").where(months), start, end)


def load_prepared(spark: SparkSession, data_dir: str, name: str = "features") -> DataFrame:
    """Read one stored table of ``prepare_datasets`` without touching the other."""
    df = stored_table(spark, data_dir, name)
    if name == "features":
        return df.select(*FEATURE_TABLE_COLUMNS)
    return df.select(*ENRICHED_COLUMNS)


PREPARE_DATASETS_SQL = with_inputs(
    f"SELECT {', '.join(FEATURE_TABLE_COLUMNS)} FROM features", "features"
)

LOAD_PREPARED_SQL = PREPARE_DATASETS_SQL

_SPEND_BODY = """
snap AS (SELECT max(date) AS s FROM clean),
sp AS (
  SELECT customer_id, count(*) AS tx_count, CAST(sum(amount) AS DOUBLE) AS total_spend,
    CAST(sum(amount) AS DOUBLE) / count(*) AS avg_spend, stddev_samp(CAST(amount AS DOUBLE)) AS spend_std,
    min(date) AS first_tx_date, max(date) AS last_tx_date, count(DISTINCT date) AS active_days,
    CAST((SELECT s FROM snap) - max(date) AS INTEGER) AS recency_days,
    CAST(max(date) - min(date) + 1 AS INTEGER) AS tenure_days_tx,
    count(*) / count(DISTINCT date) AS tx_per_active_day,
    count(*) FILTER (WHERE is_weekend) / count(*) AS weekend_ratio,
    count(*) FILTER (WHERE type = 'Deposit') / count(*) AS share_deposit,
    count(*) FILTER (WHERE type = 'Withdrawal') / count(*) AS share_withdrawal,
    count(*) FILTER (WHERE type = 'Payment') / count(*) AS share_payment,
    count(*) FILTER (WHERE type = 'Transfer') / count(*) AS share_transfer,
    count(*) FILTER (WHERE type IS NULL OR type NOT IN ('Deposit','Withdrawal','Payment','Transfer')) / count(*) AS share_other
  FROM clean GROUP BY customer_id)
"""


def _spend_sql(select: str, *inputs: str) -> str:
    return with_inputs(select, *inputs, ctes=_SPEND_BODY)


def spend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and spend per customer id in the clean log."""
    return spend_features_op(clean_log(spark, data_dir))


SPEND_FEATURES_SQL = _spend_sql(
    """SELECT customer_id, tx_count, total_spend, avg_spend, spend_std, first_tx_date, last_tx_date, active_days,
  recency_days, tenure_days_tx, tx_per_active_day, weekend_ratio FROM sp""",
    "clean",
)


def type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each type's share of a customer's clean rows."""
    return type_shares_op(clean_log(spark, data_dir))


TYPE_SHARES_SQL = _spend_sql(
    "SELECT customer_id, share_deposit, share_withdrawal, share_payment, share_transfer, share_other FROM sp", "clean"
)


def build_test_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer outcomes, profile, spend features and type shares for the group tests."""
    return assemble_test_table(customer_table(spark, data_dir), clean_log(spark, data_dir))


BUILD_TEST_TABLE_SQL = _spend_sql(
    """SELECT c.customer_id, c.age, c.gender, c.income_bracket, c.customer_segment, c.satisfaction_score,
  c.nps_score, c.churn_probability, c.customer_lifetime_value, sp.tx_count, sp.total_spend, sp.avg_spend,
  sp.spend_std, sp.first_tx_date, sp.last_tx_date, sp.active_days, sp.recency_days, sp.tenure_days_tx,
  sp.tx_per_active_day, sp.weekend_ratio, sp.share_deposit, sp.share_withdrawal, sp.share_payment, sp.share_transfer
FROM customers c JOIN sp ON c.customer_id = sp.customer_id""",
    "clean",
    "customers",
)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selectable values of the six segment columns in display order."""
    return distinct_values_op(customer_table(spark, data_dir), SEGMENT_COLUMNS)


DISTINCT_VALUES_SQL = with_inputs(
    """
SELECT column_name, value,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY k COLLATE "C", value COLLATE "C") AS INTEGER) AS position
FROM vals
""",
    "customers",
    ctes="""
vals AS (
  SELECT DISTINCT 'gender' AS column_name, gender AS value, gender AS k FROM customers WHERE gender IS NOT NULL
  UNION ALL SELECT DISTINCT 'acquisition_channel', acquisition_channel, acquisition_channel FROM customers
    WHERE acquisition_channel IS NOT NULL
  UNION ALL SELECT DISTINCT 'location', location, location FROM customers WHERE location IS NOT NULL
  UNION ALL SELECT DISTINCT 'customer_segment', customer_segment,
    lpad(CAST(list_position(['inactive','occasional','regular','power'], customer_segment) AS VARCHAR), 2, '0')
    FROM customers WHERE customer_segment IN ('inactive','occasional','regular','power')
  UNION ALL SELECT DISTINCT 'clv_segment', clv_segment,
    lpad(CAST(list_position(['Bronze','Silver','Gold','Platinum'], clv_segment) AS VARCHAR), 2, '0')
    FROM customers WHERE clv_segment IN ('Bronze','Silver','Gold','Platinum')
  UNION ALL SELECT DISTINCT 'income_bracket', income_bracket,
    lpad(CAST(list_position(['Low','Medium','High','Very High'], income_bracket) AS VARCHAR), 2, '0')
    FROM customers WHERE income_bracket IN ('Low','Medium','High','Very High'))
""",
)


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """5,000 reproducible customers for the spend against lifetime-value scatter (seed 608)."""
    table = build_test_table(spark, data_dir).where(
        F.col("customer_lifetime_value").isNotNull() & F.col("total_spend").isNotNull()
    )
    return hash_sample(table, "customer_id", 5000, 608).select("customer_id", "total_spend", "customer_lifetime_value")


SAMPLE_ROWS_SQL = _spend_sql(
    """SELECT c.customer_id, sp.total_spend, c.customer_lifetime_value
FROM customers c JOIN sp ON c.customer_id = sp.customer_id
WHERE c.customer_lifetime_value IS NOT NULL AND sp.total_spend IS NOT NULL
ORDER BY md5('608:' || CAST(c.customer_id AS VARCHAR)) LIMIT 5000""",
    "clean",
    "customers",
)
