"""Typing, validation, de-duplication and the transaction-customer join."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from ..functions.calendar import is_weekend, month_start
from ..functions.levels import tier, tier_rank
from ..functions.parsing import (
    decimal_amount,
    decimal_text_to_double,
    event_date,
    missing_text_to_null,
    nan_to_null,
)
from .joins import join_split

CLEAN_COLUMNS = ("customer_id", "date", "amount", "type", "is_weekend", "loaded_at")

ENRICHED_COLUMNS = (
    "customer_id",
    "date",
    "amount",
    "type",
    "month",
    "first_tx",
    "location",
    "gender",
    "acquisition_channel",
    "customer_segment",
    "customer_segment_rank",
    "clv_segment",
    "clv_segment_rank",
    "income_bracket",
    "income_bracket_rank",
)


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Type the raw log and keep valid rows.

    A row survives when it has a customer id, a parseable event day and an amount above zero.
    ``type`` is kept exactly as delivered (a missing type survives).  Repeated rows stay
    repeated: the log has no key, and genuine repeats are real transactions.
    """
    typed = raw.select(
        F.col("customer_id"),
        event_date(F.col("date")).alias("date"),
        decimal_amount(F.col("amount")).alias("amount"),
        F.col("type"),
        F.col("loaded_at"),
    )
    valid = typed.where(
        F.col("customer_id").isNotNull() & F.col("date").isNotNull() & (F.col("amount") > 0)
    )
    return valid.select(
        "customer_id", "date", "amount", "type", is_weekend(F.col("date")).alias("is_weekend"), "loaded_at"
    )


def load_customers(raw: DataFrame) -> DataFrame:
    """Type the customer export: one row per customer id, missing text as NULL.

    Empty text and 'NA' become NULL in text columns; other text is kept unchanged.  NaN in
    double columns becomes NULL (infinities stay).  ``app_logins_frequency`` is read as a
    number.  Export records repeated under one id are copies, so one is kept.
    """
    cols: list[Column] = []
    for field in raw.schema.fields:
        c = F.col(field.name)
        if field.name == "app_logins_frequency":
            c = decimal_text_to_double(missing_text_to_null(c))
        elif isinstance(field.dataType, StringType):
            c = missing_text_to_null(c)
        elif isinstance(field.dataType, DoubleType):
            c = nan_to_null(c)
        cols.append(c.alias(field.name))
    return raw.select(*cols).dropDuplicates(["customer_id"])


def customer_attributes(customers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``customer_id`` plus the requested customer columns (pruned before any join)."""
    return customers.select("customer_id", *columns)


def unknown_customers(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer ids of the log that the customer export lacks, each once."""
    return raw.select("customer_id").where(F.col("customer_id").isNotNull()).distinct().join(customers, "customer_id", "left_anti")


def rejected_transactions(raw: DataFrame, unknown: DataFrame, few_unknown: bool = False) -> DataFrame:
    """Log rows that never reach the enriched fact, as delivered, with all their faults in ``reasons``.

    Faults are, in this order: 'customer' (no id), 'date' and 'amount' (missing, unreadable or, for
    amounts, not above zero) and 'unknown customer' (an id listed in ``unknown``).  With ``few_unknown``
    that list is broadcast, so that the log isn't shuffled.
    """
    listed = unknown.select("customer_id", F.lit(True).alias("_unknown"))
    if few_unknown:
        marked = raw.join(F.broadcast(listed), "customer_id", "left")
    else:
        marked = join_split(raw, listed, "customer_id", how="left")
    faults = (
        F.when(F.col("customer_id").isNull(), "customer"),
        F.when(event_date(F.col("date")).isNull(), "date"),
        F.when(~F.coalesce(decimal_amount(F.col("amount")) > 0, F.lit(False)), "amount"),
        F.when(F.col("_unknown"), "unknown customer"),
    )
    return marked.select(*raw.columns, F.array_compact(F.array(*faults)).alias("reasons")).where(F.size("reasons") > 0)


def enrich_transactions(clean: DataFrame, customers: DataFrame, log_keys: DataFrame | None = None) -> DataFrame:
    """Clean transactions of known customers with the customer's dashboard attributes.

    Inner join on ``customer_id``: rows of unknown customers are dropped.  Tiers keep only their
    declared levels and carry a 1-4 rank.  Rows of very active accounts are spread over many tasks;
    ``log_keys`` (the raw log's ``customer_id``) lets them be counted without parsing the log.
    """
    cust = customers.select(
        "customer_id",
        "first_tx",
        "location",
        "gender",
        "acquisition_channel",
        tier("customer_segment"),
        tier_rank("customer_segment"),
        tier("clv_segment"),
        tier_rank("clv_segment"),
        tier("income_bracket"),
        tier_rank("income_bracket"),
    )
    joined = join_split(clean.select("customer_id", "date", "amount", "type"), cust, "customer_id", log_keys)
    return joined.withColumn("month", month_start(F.col("date"))).select(*ENRICHED_COLUMNS)


def filter_dates(df: DataFrame, start: str | None, end: str | None, column: str = "date") -> DataFrame:
    """Keep rows with ``start <= date <= end`` (both ends included); None leaves a side open.

    Bounds may be unpadded ('2023-3-30').
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= event_date(F.lit(start)))
    if end is not None:
        cond = cond & (F.col(column) <= event_date(F.lit(end)))
    return df.where(cond) if (start is not None or end is not None) else df


def filter_type(df: DataFrame, tx_type: str = "All") -> DataFrame:
    """Keep rows whose ``type`` equals ``tx_type`` exactly; 'All' keeps everything."""
    return df if tx_type == "All" else df.where(F.col("type") == tx_type)


def filter_segments(df: DataFrame, column: str, values: Iterable[str] | str = "All") -> DataFrame:
    """Keep rows whose ``column`` is one of ``values``; 'All' keeps everything."""
    if isinstance(values, str):
        if values == "All":
            return df
        values = [values]
    values = list(values)
    if "All" in values:
        return df
    return df.where(F.col(column).isin(*values))


def dashboard_slice(
    enriched: DataFrame,
    start: str | None,
    end: str | None,
    tx_type: str = "All",
    segment: str | None = None,
    values: Iterable[str] | str = "All",
) -> DataFrame:
    """Date range, transaction type and segment values as one conjunctive filter."""
    out = filter_type(filter_dates(enriched, start, end), tx_type)
    if segment is not None:
        out = filter_segments(out, segment, values)
    return out
