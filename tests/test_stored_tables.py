"""Stored tables follow their input files, and date ranges read only their months."""

from __future__ import annotations

import datetime as dt
import shutil

from ledgerlens.operators.cleaning import clean_transactions, enrich_transactions, load_customers
from ledgerlens.plans import preparation
from ledgerlens.sources.prepared import OPEN_FILES_SETTING, read_prepared, write_fact
from ledgerlens.sources.tables import TRANSACTION_LOG_SCHEMA

from .fixtures import raw_customers, raw_log


def test_a_date_range_reads_its_months_only(spark, sf001, capsys):
    preparation.dashboard_slice(spark, sf001).explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(month" in plan and "2023-03-01" in plan


def test_stored_tables_are_rebuilt_after_a_new_log_file(spark, sf001, tmp_path):
    shutil.copy(f"{sf001}/bank_customers.parquet", tmp_path)
    log = spark.read.parquet(f"{sf001}/bank_transactions.parquet")
    path = f"{tmp_path}/bank_transactions.parquet"
    log.write.parquet(path)
    before = preparation.load_prepared(spark, str(tmp_path), "fact").count()
    customer = preparation.load_customers(spark, str(tmp_path)).where("customer_id IS NOT NULL").first().customer_id
    # A made-up payment that arrives in a later file.
    new = [(customer, "2024-06-01", "12.50", "Payment", dt.datetime(2024, 6, 2))]
    spark.createDataFrame(new, TRANSACTION_LOG_SCHEMA).write.mode("append").parquet(path)
    assert preparation.load_prepared(spark, str(tmp_path), "fact").count() == before + 1


def test_months_are_written_side_by_side(spark, tmp_path):
    fact = enrich_transactions(clean_transactions(raw_log(spark)), load_customers(raw_customers(spark)))
    open_files = []

    class Watched:
        sparkSession = spark

        @property
        def write(self):
            open_files.append(int(spark.conf.get(OPEN_FILES_SETTING)))
            return fact.write

    before = spark.conf.get(OPEN_FILES_SETTING)
    write_fact(Watched(), str(tmp_path))
    assert open_files[0] > 1 and spark.conf.get(OPEN_FILES_SETTING) == before
    stored = read_prepared(spark, str(tmp_path), "fact").select(*fact.columns)
    assert sorted(map(str, stored.collect())) == sorted(map(str, fact.collect()))
