"""Robust decomposition of daily series by local regression (STL), as moving frames over every key at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ..session import materialize

#: Rounds of fitting; each weighs days by how well the round before fitted them.
ROUNDS = 6
#: Weight left to days that fit worst, so that no frame is without weight.
LEAST_WEIGHT = 1e-6


def local_fit(value: Column, weight: Column, at: Column, days: WindowSpec, width: int, line: bool) -> Column:
    """Local mean, or local line, of ``value`` around each row, from frames of ``width`` rows.

    Weights fall with the distance in ``at`` (tricube) and reach 0 just outside the frame.  Rows without a value
    count for nothing but get a fitted value themselves.
    """
    half = width // 2
    point = F.when(value.isNotNull(), F.struct(at.cast("double").alias("x"), value.alias("v"), weight.alias("w")))
    frame = F.collect_list(point).over(days.rowsBetween(-half, half))

    def add(s: Column, p: Column) -> Column:
        x = p["x"] - at
        near = F.abs(x) / (half + 1)
        w = p["w"] * F.pow(1 - near * near * near, F.lit(3.0))
        sums = {"w": w, "x": w * x, "xx": w * x * x, "v": w * p["v"], "xv": w * x * p["v"]}
        return F.struct(*((s[k] + v).alias(k) for k, v in sums.items()))

    def fitted(s: Column) -> Column:
        mean = F.try_divide(s["v"], s["w"])
        spread = s["w"] * s["xx"] - s["x"] * s["x"]
        bent = F.when(spread > 1e-9 * s["w"] * s["xx"], (s["xx"] * s["v"] - s["x"] * s["xv"]) / spread)
        return F.coalesce(bent, mean) if line else mean

    zero = F.struct(*(F.lit(0.0).alias(k) for k in ("w", "x", "xx", "v", "xv")))
    return F.aggregate(frame, zero, add, fitted)


def robust_decomposition(
    filled: DataFrame, keys: Sequence[str], value: str, period: int, season_window: int = 7, trend_window: int = 11
) -> DataFrame:
    """Trend, season and remainder of every key's gapless daily series; single outliers stay in the remainder.

    The season may change slowly: each phase is smoothed over ``season_window`` periods.  Keys with at most two
    periods of days get no rows.
    """
    whole = Window.partitionBy(*keys)
    first = F.min("date").over(whole)
    rows = filled.select(*keys, "date", F.col(value).cast("double").alias("y"), F.datediff("date", first).alias("t"), F.count("*").over(whole).alias("n"))
    rows = rows.where(F.col("n") > 2 * period)
    # A period without values on either side lets the season's moving averages reach the first and last day.
    ends = rows.where("t = 0").select(*keys, "date", "n")
    spare = F.concat(F.sequence(F.lit(-period), F.lit(-1)), F.sequence(F.col("n"), F.col("n") + period - 1))
    ends = ends.select(*keys, "date", "n", F.explode(spare.cast("array<int>")).alias("t"))
    ends = ends.select(*keys, F.date_add("date", F.col("t")).alias("date"), F.lit(None).cast("double").alias("y"), "t", "n")
    rows = rows.unionByName(ends).withColumns({"trend": F.lit(0.0), "weight": F.lit(1.0)})

    days = whole.orderBy("t")
    phase = Window.partitionBy(*keys, F.pmod("t", F.lit(period))).orderBy("t")
    own = F.floor(F.col("t") / period)
    for _ in range(ROUNDS):
        cycle = local_fit(F.col("y") - F.col("trend"), F.col("weight"), own, phase, season_window, line=False)
        rows = rows.select(*keys, "date", "y", "t", "n", "weight", cycle.alias("cycle")).withColumn("low", F.col("cycle"))
        for width in (period, period, 3):
            # An even width takes its extra day from the past.
            before = width // 2
            rows = rows.withColumn("low", F.avg("low").over(days.rowsBetween(-before, width - 1 - before)))
        level = local_fit(F.col("low"), F.lit(1.0), F.col("t"), days, period | 1, line=True)
        rows = rows.withColumn("seasonal", F.col("cycle") - level)
        trend = local_fit(F.col("y") - F.col("seasonal"), F.col("weight"), F.col("t"), days, trend_window, line=True)
        rows = rows.withColumn("trend", trend)
        miss = F.abs(F.col("y") - F.col("trend") - F.col("seasonal"))
        rows = rows.withColumn("miss", miss).withColumn("usual", F.median("miss").over(whole))
        far = F.coalesce(F.try_divide(F.col("miss"), 6 * F.col("usual")), F.col("miss").cast("boolean").cast("double"))
        far = F.least(F.lit(1.0), F.coalesce(far, F.lit(0.0)))
        weight = F.greatest(F.pow(1 - far * far, F.lit(2.0)), F.lit(LEAST_WEIGHT))
        rows = materialize(rows.select(*keys, "date", "y", "t", "n", "trend", "seasonal", weight.alias("weight")))
    rest = F.col("y") - F.col("trend") - F.col("seasonal")
    return rows.where("y IS NOT NULL").select(
        *keys, "date", F.col("y").alias(value), "trend", "seasonal", rest.alias("remainder"), (F.col("y") - F.col("seasonal")).alias("season_adjust")
    )
