"""Data-quality audits and the preprocessing chain of the segmentation variables.

The chain is parse -> complete cases -> skewness -> deskew -> drop degenerate -> standardize.
Column statistics are computed in one aggregate each and enter later expressions as a scalar
subquery (a one-row struct), so the chain stays one lazy plan: nothing is collected to decide
which variables to transform or drop.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from ..functions.parsing import finite_or_null, first_number

# The ten segmentation variables of the customer export, in the export's parse order.
EXPORT_CLUSTER_VARIABLES = (
    "monthly_transaction_count",
    "average_transaction_value",
    "total_transaction_volume",
    "transaction_frequency",
    "avg_daily_transactions",
    "app_logins_frequency",
    "feature_usage_diversity",
    "active_products",
    "weekend_transaction_ratio",
    "customer_tenure",
)

# The same ten variables in the feature table's order (behaviour features first).
FEATURE_CLUSTER_VARIABLES = (
    "monthly_transaction_count",
    "average_transaction_value",
    "total_transaction_volume",
    "transaction_frequency",
    "avg_daily_transactions",
    "weekend_transaction_ratio",
    "feature_usage_diversity",
    "customer_tenure",
    "app_logins_frequency",
    "active_products",
)


def parse_numeric(df: DataFrame, columns: Sequence[str], key: str = "customer_id") -> DataFrame:
    """Numbers from mixed columns: text yields its first number; doubles keep finite values."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    out = [F.col(key)]
    for c in columns:
        if isinstance(types[c], StringType):
            out.append(first_number(F.col(c)).alias(c))
        elif isinstance(types[c], (DoubleType, FloatType)):
            out.append(finite_or_null(F.col(c)).alias(c))
        else:
            out.append(F.col(c).cast("double").alias(c))
    return df.select(*out)


def complete_cases(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with every chosen column non-NULL (NaN counts as a value, unlike ``dropna``)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def null_audit(df: DataFrame) -> DataFrame:
    """Missing values per column (NULL, or NaN in floating columns), one row per column."""
    aggs = []
    for f in df.schema.fields:
        missing = F.col(f.name).isNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            missing = missing | F.isnan(F.col(f.name))
        aggs.append(F.count_if(missing).alias(f.name))
    wide = df.agg(*aggs)
    pairs = [F.struct(F.lit(f.name).alias("variable"), F.col(f.name).cast("long").alias("na_n")) for f in df.schema.fields]
    return wide.select(F.inline(F.array(*pairs)))


def duplicate_count(df: DataFrame, table_name: str) -> DataFrame:
    """Total rows, distinct rows (all columns, NULL equal to NULL) and the repeats."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    ).withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows"))


def row_audit(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Total rows, rows with all chosen columns present, and the rows removed."""
    complete = F.lit(True)
    for c in columns:
        complete = complete & F.col(c).isNotNull()
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("total_rows"),
        F.count_if(complete).cast("long").alias("rows_used_for_clustering"),
    ).withColumn("rows_removed", F.col("total_rows") - F.col("rows_used_for_clustering"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r per pair on pairwise-complete rows; lower triangle with diagonal.

    One aggregate computes co-moments of every pair (``regr_*`` skip rows where either side
    is NULL).  Undefined cells (under two rows, or zero variance) have no row.
    """
    cols = list(columns)
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for j in range(i + 1):
            b = cols[j]
            tag = f"p{i}_{j}"
            aggs += [
                F.regr_count(F.col(a), F.col(b)).alias(f"{tag}_n"),
                F.regr_sxy(F.col(a), F.col(b)).alias(f"{tag}_sxy"),
                F.regr_sxx(F.col(a), F.col(b)).alias(f"{tag}_sxx"),
                F.regr_syy(F.col(a), F.col(b)).alias(f"{tag}_syy"),
            ]
            n, sxy, sxx, syy = (F.col(f"{tag}_{s}") for s in ("n", "sxy", "sxx", "syy"))
            defined = (n >= 2) & (sxx > 0) & (syy > 0)
            r = F.lit(1.0) if i == j else sxy / F.sqrt(sxx * syy)
            pairs.append(F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), F.when(defined, r).alias("r")))
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*pairs))).where(F.col("r").isNotNull())


def high_correlations(matrix: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Off-diagonal pairs with ``|r| >= threshold``, each unordered pair once."""
    return matrix.where((F.col("var_a") != F.col("var_b")) & (F.abs("r") >= threshold))


def sample_skewness(c: Column) -> Column:
    """m3 / s^3 with m3 the third central moment (divisor n) and s the sample sd; NULL when s = 0."""
    n = F.count(c)
    return F.when(
        (n >= 2) & (F.stddev_samp(c) > 0), F.skewness(c) * F.pow((n - 1) / n, F.lit(1.5))
    )


def skewness_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Skewness per column over the rows given, one row per column."""
    wide = df.agg(*[sample_skewness(F.col(c)).alias(c) for c in columns])
    return wide.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).alias("skewness")) for c in columns]))
    )


def signed_log1p(c: Column) -> Column:
    return F.signum(c) * F.log1p(F.abs(c))


def skew_stats(df: DataFrame, columns: Sequence[str]) -> Column:
    """Skewness of every column as one struct, evaluated once as a scalar subquery."""
    return df.agg(F.struct(*[sample_skewness(F.col(c)).alias(c) for c in columns]).alias("s")).scalar()


def deskew(df: DataFrame, columns: Sequence[str], threshold: float = 1.0, key: str = "customer_id") -> DataFrame:
    """Replace columns whose |skewness| exceeds ``threshold`` with sign(x)·ln(1+|x|)."""
    stats = skew_stats(df, columns)
    keep = [c for c in df.columns if c not in columns]
    out = [F.col(c) for c in keep]
    for c in columns:
        out.append(F.when(F.abs(stats[c]) > threshold, signed_log1p(F.col(c))).otherwise(F.col(c)).alias(c))
    return df.select(*out)


def skewness_comparison(df: DataFrame, columns: Sequence[str], threshold: float = 1.0) -> DataFrame:
    """Skewness before and after ``deskew`` on the same rows and the reduction in magnitude."""
    before = skew_stats(df, columns)
    after_cols = [
        F.when(F.abs(before[c]) > threshold, signed_log1p(F.col(c))).otherwise(F.col(c)).alias(c) for c in columns
    ]
    after = df.select(*after_cols).agg(*[sample_skewness(F.col(c)).alias(c) for c in columns])
    rows = []
    for c in columns:
        transformed = F.abs(before[c]) > threshold
        rows.append(
            F.struct(
                F.lit(c).alias("variable"),
                before[c].alias("skewness"),
                F.col(c).alias("skew_after"),
                F.when(transformed, F.abs(before[c]) - F.abs(F.col(c))).otherwise(F.lit(0.0)).alias("skew_reduction"),
            )
        )
    return after.select(F.inline(F.array(*rows)))


def to_long(df: DataFrame, columns: Sequence[str], key: str = "customer_id", value: str = "value") -> DataFrame:
    """``key, variable`` and ``value`` rows from wide numeric columns; no columns give no rows."""
    cells = [F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias(value)) for c in columns]
    return df.select(key, F.inline(F.array(*cells).cast(f"array<struct<variable:string,{value}:double>>")))


def usable_variables(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and sample sd of every column whose sd is positive and finite, in the given order.

    A single NaN or infinity makes a column's sd non-finite, so the columns left hold finite values
    only.  All statistics come from one row.
    """
    stats = df.agg(
        *(F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in columns),
        *(F.stddev_samp(F.col(c).cast("double")).alias(f"sd_{c}") for c in columns),
    ).first()
    found = {c: (stats[f"mean_{c}"], stats[f"sd_{c}"]) for c in columns}
    return {c: (mean, sd) for c, (mean, sd) in found.items() if sd is not None and math.isfinite(sd) and sd > 0}


def drop_degenerate(df: DataFrame, columns: Sequence[str], key: str = "customer_id") -> DataFrame:
    """``key`` and those of ``columns`` that vary and are finite, as doubles."""
    return df.select(key, *(F.col(c).cast("double").alias(c) for c in usable_variables(df, columns)))


def standardize(df: DataFrame, columns: Sequence[str], key: str = "customer_id") -> DataFrame:
    """``key`` and z = (x − mean) / sample sd of the columns that ``drop_degenerate`` keeps."""
    stats = usable_variables(df, columns).items()
    return df.select(key, *(((F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)).alias(c) for c, (mean, sd) in stats))
