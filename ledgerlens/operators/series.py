"""Daily activity series per key: gap filling, weekday profiles and classical decomposition.

A key's series is bounded by the calendar (one row per day), so windows partitioned by key hold
at most a few thousand rows each, however large the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import iso_weekday
from .joins import join_null_safe


def daily_activity(customer_days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and day: rows, amount and distinct customers.

    ``customer_days`` has one row per customer and day (``n``, ``amount``), so the distinct
    customer count is a plain row count.
    """
    return customer_days.groupBy(*keys, "date").agg(
        F.sum("n").cast("long").alias("tx_count"),
        F.sum("amount").cast("double").alias("tx_amt"),
        F.count(F.lit(1)).cast("long").alias("user_count"),
    )


def fill_daily(series: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Every date from each key's first to last date; missing values become 0."""
    bounds = series.groupBy(*keys).agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    spine = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias("date"))
    joined = join_null_safe(spine, series.select(*keys, "date", *values), [*keys, "date"], "left")
    return joined.select(
        *keys, "date", *[F.coalesce(F.col(v), F.lit(0).cast(series.schema[v].dataType)).alias(v) for v in values]
    )


def weekly_subseries(filled: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Each point with its ISO weekday and the mean of its key's values on that weekday."""
    wd = iso_weekday(F.col("date"))
    with_wd = filled.withColumn("weekday", wd)
    mean = F.avg(value).over(Window.partitionBy(*keys, "weekday"))
    return with_wd.select(*keys, "date", "weekday", value, mean.alias("weekday_mean"))


def classical_decomposition(
    filled: DataFrame, keys: Sequence[str], value: str, period: int = 30, kind: str = "additive"
) -> DataFrame:
    """Moving-average decomposition into trend, seasonal and remainder.

    The trend is the centred moving average of ``period`` points (for even periods, ``period+1``
    points with half weights at both ends); it is NULL within half a period of either end.
    Phases count days from the key's first date.  Seasonal indices are per-phase means of the
    detrended values, centred to sum 0 (additive) or scaled to average 1 (multiplicative).
    Keys shorter than two full periods plus one day are left out.
    """
    if kind not in ("additive", "multiplicative"):
        raise ValueError("kind must be 'additive' or 'multiplicative'")
    h = period // 2
    order = Window.partitionBy(*keys).orderBy("date")
    frame = order.rowsBetween(-h, h)
    y = F.col(value).cast("double")
    per_key = Window.partitionBy(*keys)
    base = filled.select(
        *keys,
        "date",
        F.col(value),
        F.count(F.lit(1)).over(per_key).alias("_n"),
        F.datediff(F.col("date"), F.min("date").over(per_key)).alias("_t"),
    ).where(F.col("_n") >= 2 * period + 1)
    if period % 2 == 0:
        window_sum = F.sum(y).over(frame)
        ends = F.lag(y, h).over(order) + F.lead(y, h).over(order)
        trend = (window_sum - 0.5 * ends) / period
    else:
        trend = F.avg(y).over(frame)
    inside = (F.lag(y, h).over(order).isNotNull()) & (F.lead(y, h).over(order).isNotNull())
    with_trend = base.withColumn("trend", F.when(inside, trend)).withColumn("_phase", F.col("_t") % period)
    if kind == "additive":
        detrended = F.col(value) - F.col("trend")
    else:
        detrended = F.when(F.col("trend") != 0, F.col(value) / F.col("trend"))
    with_d = with_trend.withColumn("_d", detrended)
    phase_mean = F.avg("_d").over(Window.partitionBy(*keys, "_phase"))
    with_pm = with_d.withColumn("_pm", phase_mean)
    # Mean of the per-phase means: average one value per phase over the key.
    first_of_phase = F.row_number().over(Window.partitionBy(*keys, "_phase").orderBy("date")) == 1
    cycle_mean = F.sum(F.when(F.col("_first"), F.col("_pm"))).over(per_key) / F.sum(
        F.when(F.col("_first") & F.col("_pm").isNotNull(), 1)
    ).over(per_key)
    with_cycle = with_pm.withColumn("_first", first_of_phase).withColumn("_cm", cycle_mean)
    if kind == "additive":
        seasonal = F.col("_pm") - F.col("_cm")
        out = with_cycle.withColumn("seasonal", seasonal).select(
            *keys,
            "date",
            value,
            "trend",
            "seasonal",
            (F.col(value) - F.col("trend") - F.col("seasonal")).alias("remainder"),
            (F.col(value) - F.col("seasonal")).alias("season_adjust"),
        )
    else:
        seasonal = F.try_divide(F.col("_pm"), F.col("_cm"))
        out = with_cycle.withColumn("seasonal", seasonal).select(
            *keys,
            "date",
            value,
            "trend",
            "seasonal",
            F.try_divide(F.col(value).cast("double"), F.col("trend") * F.col("seasonal")).alias("remainder"),
            F.when(F.col("seasonal") != 0, F.col(value) / F.col("seasonal")).alias("season_adjust"),
        )
    return out
