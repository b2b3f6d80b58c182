"""Operators on a hand-worked fixture whose results were computed by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import cashflow as cf
from ledgerlens.operators.cleaning import (
    clean_transactions,
    enrich_transactions,
    load_customers,
    rejected_transactions,
    unknown_customers,
)
from ledgerlens.operators.features import behaviour_features, customer_feature_table, spend_features
from ledgerlens.operators.joins import join_split
from ledgerlens.session import EmptyInputError, require_rows

from .fixtures import HAND_TRANSACTIONS, raw_customers, raw_log


@pytest.fixture(scope="module")
def clean(spark):
    return clean_transactions(raw_log(spark)).cache()


@pytest.fixture(scope="module")
def customers(spark):
    return load_customers(raw_customers(spark))


def by_id(df, key="customer_id"):
    return {r[key]: r for r in df.collect()}


def test_clean_and_enrich_counts(clean, customers):
    assert clean.count() == 7
    assert enrich_transactions(clean, customers).count() == 6
    assert clean.agg(F.max("date")).first()[0] == dt.date(2023, 3, 6)


@pytest.mark.parametrize("few_unknown", [True, False])
def test_rejected_rows_list_every_fault(spark, customers, few_unknown):
    rows = [*HAND_TRANSACTIONS, (None, "2023-02-30", "1,000", None), (9, "", None, "Deposit"), (9, "", None, "Deposit")]
    log = raw_log(spark, rows)
    found = rejected_transactions(log, unknown_customers(log, customers), few_unknown)
    assert found.columns == [*log.columns, "reasons"]
    assert sorted((str(r.customer_id), r.amount or "", r.reasons) for r in found.collect()) == [
        ("1", "-5", ["amount"]),
        ("1", "0", ["amount"]),
        ("2", "5", ["date"]),
        ("9", "", ["date", "amount", "unknown customer"]),
        ("9", "", ["date", "amount", "unknown customer"]),
        ("9", "10", ["unknown customer"]),
        ("None", "1,000", ["customer", "date", "amount"]),
        ("None", "5", ["customer"]),
    ]


def test_rows_of_a_frequent_key_meet_in_no_single_task(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id")).alias("k"), "id")
    names = spark.range(3000).select(F.col("id").alias("k"), F.concat(F.lit("n"), "id").alias("name"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        placed = join_split(rows, names, "k").withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", True)
    assert len(placed) == 3000 and all(r.name == f"n{r.k}" for r in placed)
    hot = Counter(r.task for r in placed if r.k == 7)
    assert sum(hot.values()) == 2000 and max(hot.values()) < 600


def test_behaviour_features(clean, customers):
    f = by_id(behaviour_features(clean))
    c1 = f[1]
    assert c1.monthly_transaction_count == pytest.approx(1.5)
    assert c1.average_transaction_value == pytest.approx(80)
    assert c1.total_transaction_volume == pytest.approx(240)
    assert c1.transaction_frequency == pytest.approx(3 / 59)
    assert c1.avg_daily_transactions == pytest.approx(1.5)
    assert c1.weekend_transaction_ratio == pytest.approx(2 / 3)
    assert c1.feature_usage_diversity == 3
    assert c1.customer_tenure == 59
    assert f[2].feature_usage_diversity == 2


def test_customer_without_transactions_keeps_null_features(clean, customers):
    table = by_id(customer_feature_table(customers, behaviour_features(clean)))
    assert table[4].total_transaction_volume is None and table[4].customer_tenure is None


def test_spend_features(clean):
    s = by_id(spend_features(clean))
    assert s[3].spend_std is None
    assert s[3].recency_days == 33
    assert s[3].tenure_days_tx == 1


def test_daily_cashflow(clean, customers):
    flows = cf.customer_period_flows(clean, "daily", "date")
    daily = {r.date: r for r in cf.net_cashflow(flows, "date").collect()}
    assert daily[dt.date(2023, 1, 7)].net_liquidity == 0
    assert daily[dt.date(2023, 1, 7)].direction == "Outflow Higher"
    assert (daily[dt.date(2023, 3, 6)].inflow, daily[dt.date(2023, 3, 6)].outflow) == (0, 0)
    in_a = flows.join(customers.where(F.col("location") == "A").select("customer_id"), "customer_id", "left_semi")
    dates = {r.date for r in cf.net_cashflow(in_a, "date").collect()}
    assert dt.date(2023, 1, 31) not in dates


def test_parsing_edge_cases(spark):
    # Made-up delivered text covering each parsing rule.
    rows = [
        (1, "2024-6-5", " 12.50 ", "Payment"),
        (1, "2024-06-15 12:00:00", "7", "Payment"),
        (1, "2024-06-15T08", "7", "Payment"),
        (1, "2023-02-30", "7", "Payment"),
        (1, "31/12/2024", "7", "Payment"),
        (1, "2024-06-16", "1,250.00", "Payment"),
        (1, "2024-06-16", "NA", "Payment"),
        (1, "2024-06-16", "", "Payment"),
    ]
    out = clean_transactions(raw_log(spark, rows)).orderBy("date", "amount").collect()
    assert [(r.date, float(r.amount)) for r in out] == [
        (dt.date(2024, 6, 5), 12.5),
        (dt.date(2024, 6, 15), 7.0),
        (dt.date(2024, 6, 15), 7.0),
    ]


def test_empty_log_fails(spark):
    with pytest.raises(EmptyInputError):
        require_rows(clean_transactions(raw_log(spark, [(None, "x", "1", "Deposit")])), "log")


def test_load_customers_types_text(spark):
    df = load_customers(
        raw_customers(spark, app_logins_frequency=lambda c: {1: " 7.0 ", 2: "n/a", 3: "", 4: "7"}[c], gender="NA")
    )
    rows = by_id(df)
    assert rows[1].app_logins_frequency == 7.0 and rows[2].app_logins_frequency is None
    assert rows[4].app_logins_frequency == 7.0 and rows[1].gender is None


def test_csv_export_reads_like_parquet(spark, tmp_path):
    from ledgerlens.sources.tables import read_transactions_file

    # Made-up rows written as a headed CSV file.
    path = tmp_path / "log.csv"
    path.write_text("customer_id,date,amount,type,loaded_at\n1,2023-01-07,100,Deposit,2023-01-08 10:00:00\n2,oops,5,Deposit,2023-01-08 10:00:00\n")
    rows = clean_transactions(read_transactions_file(spark, str(path))).collect()
    assert [(r.customer_id, r.date, float(r.amount)) for r in rows] == [(1, dt.date(2023, 1, 7), 100.0)]
