"""Inflow, outflow and net liquidity series.

Deposits are inflow and withdrawals outflow, matched exactly on ``type``; transfers, payments,
other spellings and missing types count as neither, but their dates still produce a period row.
Each operator first reduces the log per customer and period (map-side), then joins the small
result to customers, so the join and the final aggregate never see raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import iso_week_start

INFLOW_TYPE = "Deposit"
OUTFLOW_TYPE = "Withdrawal"


def inflow_amount() -> Column:
    return F.when(F.col("type") == INFLOW_TYPE, F.col("amount")).otherwise(F.lit(0).cast("decimal(18,2)"))


def outflow_amount() -> Column:
    return F.when(F.col("type") == OUTFLOW_TYPE, F.col("amount")).otherwise(F.lit(0).cast("decimal(18,2)"))


def period_column(grain: str) -> Column:
    """The period a date falls in: the day itself, or the Monday of its ISO week."""
    if grain == "daily":
        return F.col("date")
    if grain == "weekly":
        return iso_week_start(F.col("date"))
    raise ValueError(f"unknown cashflow grain {grain!r}")


def customer_period_flows(tx: DataFrame, grain: str, period_name: str = "period_start") -> DataFrame:
    """Per customer and period: inflow, outflow, and row counts of each direction."""
    return tx.groupBy("customer_id", period_column(grain).alias(period_name)).agg(
        F.sum(inflow_amount()).alias("inflow"),
        F.sum(outflow_amount()).alias("outflow"),
        F.count_if(F.col("type") == INFLOW_TYPE).alias("inflow_count"),
        F.count_if(F.col("type") == OUTFLOW_TYPE).alias("outflow_count"),
    )


def label_direction(df: DataFrame) -> DataFrame:
    """Net liquidity and the higher side; ties count as 'Outflow Higher'."""
    return df.withColumn("net_liquidity", F.col("inflow") - F.col("outflow")).withColumn(
        "direction", F.when(F.col("inflow") > F.col("outflow"), "Inflow Higher").otherwise("Outflow Higher")
    )


def net_cashflow(flows: DataFrame, period_name: str, keys: Sequence[str] = ()) -> DataFrame:
    """Sum reduced flows per period (and optional keys) and label the direction."""
    out = flows.groupBy(*keys, period_name).agg(
        F.sum("inflow").cast("double").alias("inflow"), F.sum("outflow").cast("double").alias("outflow")
    )
    return label_direction(out).select(*keys, period_name, "inflow", "outflow", "net_liquidity", "direction")


def log_cashflow(tx: DataFrame, grains: Sequence[str] = ("daily", "weekly")) -> DataFrame:
    """Cashflow of every clean row (known customer or not) at several grains in one pass."""
    grain_rows = F.array(
        *[F.struct(F.lit(g).alias("grain"), period_column(g).alias("period_start")) for g in grains]
    )
    expanded = tx.select("type", "amount", F.inline(grain_rows))
    out = expanded.groupBy("grain", "period_start").agg(
        F.sum(inflow_amount()).cast("double").alias("inflow"),
        F.sum(outflow_amount()).cast("double").alias("outflow"),
    )
    return label_direction(out).select("grain", "period_start", "inflow", "outflow", "net_liquidity", "direction")


def cashflow_band(daily: DataFrame, period_name: str = "date") -> DataFrame:
    """Lower and upper envelope of inflow and outflow per period, with the direction label."""
    return daily.select(
        period_name,
        F.least("inflow", "outflow").alias("lower"),
        F.greatest("inflow", "outflow").alias("upper"),
        "direction",
    )


def cashflow_by_segment(customer_flows: DataFrame, segment: str) -> DataFrame:
    """Per segment value: inflow and outflow amount, row count and distinct users.

    ``customer_flows`` has one row per customer (``inflow, outflow, inflow_count,
    outflow_count``) and the segment column; a customer is a user of a direction when it has any
    row of that direction, so no distinct aggregate is needed.
    """
    return customer_flows.groupBy(segment).agg(
        F.sum("inflow").cast("double").alias("inflow_amt"),
        F.sum("outflow").cast("double").alias("outflow_amt"),
        F.sum("inflow_count").cast("long").alias("inflow_count"),
        F.sum("outflow_count").cast("long").alias("outflow_count"),
        F.count_if(F.col("inflow_count") > 0).cast("long").alias("inflow_users"),
        F.count_if(F.col("outflow_count") > 0).cast("long").alias("outflow_users"),
    )


def cashflow_composition(by_segment: DataFrame, segment: str, metric: str = "amt", view: str = "share") -> DataFrame:
    """One metric per segment and direction, with its share of the direction's total.

    ``metric`` is ``amt``, ``count`` or ``users``.  The share is NULL when the direction's total is 0.
    """
    long = by_segment.select(
        segment,
        F.inline(
            F.array(
                F.struct(F.lit("Inflow").alias("direction"), F.col(f"inflow_{metric}").cast("double").alias("value")),
                F.struct(F.lit("Outflow").alias("direction"), F.col(f"outflow_{metric}").cast("double").alias("value")),
            )
        ),
    )
    total = F.sum("value").over(Window.partitionBy("direction"))
    out = long.withColumn("share", F.when(total != 0, F.col("value") / total))
    return out if view == "share" else out.drop("share")
