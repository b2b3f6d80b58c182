"""Inputs shared by the jobs: the clean log, distinct customers and the enriched fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.cleaning import clean_transactions, enrich_transactions, load_customers
from ..session import require_rows
from ..sources.tables import read_customer_export, read_transaction_log


def clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions; fails when none is valid (the check stops at the first valid row)."""
    return require_rows(clean_transactions(read_transaction_log(spark, data_dir)), "bank_transactions")


def customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed customers, one row per customer id."""
    return load_customers(read_customer_export(spark, data_dir))


def enriched_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions of known customers with their attributes."""
    log_keys = read_transaction_log(spark, data_dir).select("customer_id")
    return enrich_transactions(clean_log(spark, data_dir), customer_table(spark, data_dir), log_keys)
