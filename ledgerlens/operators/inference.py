"""Regression and group-difference tests at table scale.

Spark reduces rows to per-group moments, rank sums or bounded samples; tail probabilities are
then evaluated on those few rows.  Every test takes ``by`` keys and runs once per key (NULL is a
key), so "the same test for every location" is one job, not a loop.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import distributions as dist
from ..functions.pvalues import (
    chi2_upper_p,
    f_upper_p,
    normal_quantile,
    normal_upper_p,
    rank_sum_exact_p,
    t_two_sided_p,
    tukey_quantile,
    tukey_upper_p,
)
from .joins import join_null_safe
from .ranks import interpolated_quantiles, ranked_values, value_counts

ALPHA = 0.05
SCOPE = "_scope"


def _keys(by: Sequence[str]) -> list[str]:
    return list(by) if by else [SCOPE]


def _scoped(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df if by else df.withColumn(SCOPE, F.lit(0))


def _unscoped(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df if by else df.drop(SCOPE)


def decision(p: Column, alpha: float = ALPHA) -> Column:
    return F.when(p < alpha, "Reject H0").otherwise("Fail to reject H0")


# --------------------------------------------------------------------------- group inputs


def group_values(df: DataFrame, group: str, value: str, by: Sequence[str] = (), key: str = "customer_id") -> DataFrame:
    """Rows with a group and a non-NULL, non-NaN value: ``by..., key, group, value``."""
    return df.where(F.col(group).isNotNull() & F.col(value).isNotNull() & ~F.isnan(F.col(value))).select(
        *by, key, group, F.col(value).cast("double").alias(value)
    )


def group_summary(values: DataFrame, group: str, value: str, by: Sequence[str] = (), min_n: int = 3) -> DataFrame:
    """Size, mean, sample variance, min and max per group; groups under ``min_n`` rows dropped."""
    return (
        values.groupBy(*by, group)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(value).alias("mean"),
            F.var_samp(value).alias("variance"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
        )
        .where(F.col("n") >= min_n)
    )


def kept_values(values: DataFrame, summary: DataFrame, group: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows of the groups that survive ``group_summary``'s size rule."""
    return join_null_safe(values, summary.select(*by, group), [*by, group], "left_semi")


def require_groups(summary: DataFrame, minimum: int = 2) -> DataFrame:
    """Fail when fewer than ``minimum`` groups remain (only for unkeyed tests)."""
    if summary.limit(minimum).count() < minimum:
        raise ValueError(f"fewer than {minimum} groups with enough rows remain")
    return summary


# --------------------------------------------------------------------------- moment tests


def bartlett_test(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Bartlett's test of equal variances; NULL statistic when a group variance is 0."""
    s = _scoped(summary, by)
    k = F.count(F.lit(1))
    big_n = F.sum("n")
    agg = s.groupBy(*_keys(by)).agg(
        k.alias("k"),
        big_n.alias("N"),
        F.sum((F.col("n") - 1) * F.col("variance")).alias("ss"),
        F.sum((F.col("n") - 1) * F.log(F.col("variance"))).alias("slog"),
        F.sum(1.0 / (F.col("n") - 1)).alias("sinv"),
        F.max((F.col("variance") <= 0).cast("int")).alias("zero_var"),
    ).where(F.col("k") >= 2)
    nk = F.col("N") - F.col("k")
    vp = F.col("ss") / nk
    stat = (nk * F.log(vp) - F.col("slog")) / (1 + (F.col("sinv") - 1.0 / nk) / (3 * (F.col("k") - 1)))
    out = agg.select(
        *_keys(by),
        F.when(F.col("zero_var") == 0, stat).alias("statistic"),
        (F.col("k") - 1).cast("long").alias("df"),
    ).withColumn("p_value", chi2_upper_p(F.col("statistic"), F.col("df")))
    return _unscoped(out, by)


def anova(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One-way ANOVA with eta squared, from group moments."""
    s = _scoped(summary, by)
    keys = _keys(by)
    grand = F.sum(F.col("n") * F.col("mean")).over(Window.partitionBy(*keys)) / F.sum("n").over(Window.partitionBy(*keys))
    s = s.withColumn("_grand", grand)
    agg = s.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("n").alias("N"),
        F.sum(F.col("n") * F.pow(F.col("mean") - F.col("_grand"), 2)).alias("ssb"),
        F.sum((F.col("n") - 1) * F.col("variance")).alias("ssw"),
    ).where(F.col("k") >= 2)
    df1 = F.col("k") - 1
    df2 = F.col("N") - F.col("k")
    f_stat = F.try_divide(F.col("ssb") / df1, F.col("ssw") / df2)
    sst = F.col("ssb") + F.col("ssw")
    out = agg.select(
        *keys,
        f_stat.alias("f_stat"),
        df1.cast("long").alias("df1"),
        df2.cast("double").alias("df2"),
        F.when(sst != 0, F.col("ssb") / sst).alias("eta_sq"),
    ).withColumn("p_value", f_upper_p(F.col("f_stat"), F.col("df1"), F.col("df2")))
    out = out.withColumn("decision", decision(F.col("p_value")))
    return _unscoped(out.select(*keys, "f_stat", "df1", "df2", "p_value", "eta_sq", "decision"), by)


def welch_anova(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Welch's test of equal means without equal variances; all NULL when a variance is 0."""
    s = _scoped(summary, by)
    keys = _keys(by)
    w_key = Window.partitionBy(*keys)
    s = s.withColumn("_wt", F.try_divide(F.col("n").cast("double"), F.col("variance")))
    s = s.withColumn("_wsum", F.sum("_wt").over(w_key)).withColumn(
        "_mw", F.sum(F.col("_wt") * F.col("mean")).over(w_key) / F.col("_wsum")
    )
    agg = s.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("k"),
        F.sum(F.col("_wt") * F.pow(F.col("mean") - F.col("_mw"), 2)).alias("num"),
        F.sum(F.pow(1 - F.col("_wt") / F.col("_wsum"), 2) / (F.col("n") - 1)).alias("lam_sum"),
        F.max((F.col("variance") <= 0).cast("int")).alias("zero_var"),
    ).where(F.col("k") >= 2)
    lam = F.col("lam_sum") / (F.col("k") * F.col("k") - 1)
    ok = F.col("zero_var") == 0
    f_stat = F.try_divide(F.col("num"), (F.col("k") - 1) * (1 + 2 * (F.col("k") - 2) * lam))
    out = agg.select(
        *keys,
        F.when(ok, f_stat).alias("f_stat"),
        F.when(ok, F.col("k") - 1).cast("long").alias("df1"),
        F.when(ok, F.try_divide(F.lit(1.0), 3 * lam)).alias("df2"),
    ).withColumn("p_value", f_upper_p(F.col("f_stat"), F.col("df1"), F.col("df2")))
    out = out.withColumn("decision", decision(F.col("p_value")))
    return _unscoped(out, by)


# --------------------------------------------------------------------------- rank tests


def kruskal_wallis(values: DataFrame, group: str, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Kruskal-Wallis H on mid-ranks with tie correction, and epsilon squared."""
    v = _scoped(values, by)
    keys = _keys(by)
    per_group = value_counts(v, value, [*keys, group])
    pooled = per_group.groupBy(*keys, value).agg(F.sum("cnt").alias("cnt"))
    ranks = ranked_values(pooled, value, keys)
    ties = ranks.groupBy(*keys).agg(
        F.sum(F.pow(F.col("cnt").cast("double"), 3) - F.col("cnt")).alias("tie_sum"),
        F.sum("cnt").alias("N"),
    )
    joined = join_null_safe(per_group, ranks.select(*keys, value, "midrank"), [*keys, value])
    sums = joined.groupBy(*keys, group).agg(
        F.sum(F.col("cnt") * F.col("midrank")).alias("R"), F.sum("cnt").alias("n")
    )
    h_parts = (
        sums.groupBy(*keys)
        .agg(F.sum(F.pow("R", 2) / F.col("n")).alias("r2n"), F.count(F.lit(1)).alias("k"))
        .where(F.col("k") >= 2)
    )
    out = join_null_safe(h_parts, ties, keys)
    big_n = F.col("N").cast("double")
    h = F.try_divide(
        12.0 / (big_n * (big_n + 1)) * F.col("r2n") - 3 * (big_n + 1),
        1 - F.col("tie_sum") / (F.pow(big_n, 3) - big_n),
    )
    out = out.select(*keys, h.alias("statistic"), (F.col("k") - 1).cast("long").alias("df"), "k", "N")
    out = out.withColumn("p_value", chi2_upper_p(F.col("statistic"), F.col("df"))).withColumn(
        "epsilon_sq",
        F.when(
            F.col("N") != F.col("k"),
            F.greatest(F.lit(0.0), (F.col("statistic") - F.col("k") + 1) / (F.col("N") - F.col("k"))),
        ),
    )
    out = out.withColumn("decision", decision(F.col("p_value"))).drop("k", "N")
    return _unscoped(out, by)


def group_pairs(summary: DataFrame, group: str, by: Sequence[str] = ()) -> DataFrame:
    """Every pair of groups within a key, later group first: ``group1 > group2`` by code point.

    Pairs are of summary rows, one per group, never of the groups' own rows.
    """
    s = _scoped(summary, by)
    keys = _keys(by)
    left = s.select(*keys, *[F.col(c).alias(f"{c}_1") for c in s.columns if c not in keys])
    right = s.select(*keys, *[F.col(c).alias(f"{c}_2") for c in s.columns if c not in keys])
    pairs = join_null_safe(left, right, keys).where(F.col(f"{group}_1") > F.col(f"{group}_2"))
    return pairs.withColumnRenamed(f"{group}_1", "group1").withColumnRenamed(f"{group}_2", "group2")


def adjust_pvalues(p: str, method: str = "BH", family: Sequence[str] = (), tie_key: Sequence[str] = ()) -> Column:
    """Adjusted p-values within each family as a column expression (window over the family).

    Methods: bonferroni, holm, hochberg, BH (also fdr), BY and none.  Families are small (the
    pairs of one test), so the windows run on reduced rows.  An undefined p-value stays NULL and
    doesn't count as a comparison.  Hommel's method needs the whole family at once; see ``hommel_adjust``.
    """
    fam = Window.partitionBy(*family) if family else Window.partitionBy(F.lit(0))
    order = [F.asc_nulls_last(p), *[F.col(c) for c in tie_key]]
    asc = fam.orderBy(*order)
    i = F.row_number().over(asc)
    m = F.count(p).over(fam)
    pc = F.col(p)

    def adjusted(value: Column) -> Column:
        return F.when(pc.isNotNull(), F.least(F.lit(1.0), value))

    up_to = asc.rowsBetween(Window.unboundedPreceding, 0)
    from_here = asc.rowsBetween(0, Window.unboundedFollowing)
    method = {"fdr": "BH"}.get(method, method)
    if method == "none":
        return pc
    if method == "bonferroni":
        return adjusted(m * pc)
    if method == "holm":
        return adjusted(F.max((m - i + 1) * pc).over(up_to))
    if method == "hochberg":
        return adjusted(F.min((m - i + 1) * pc).over(from_here))
    if method in ("BH", "BY"):
        scale = F.lit(1.0)
        if method == "BY":
            scale = F.aggregate(F.sequence(F.lit(1), F.greatest(m, F.lit(1)).cast("int")), F.lit(0.0), lambda acc, x: acc + 1.0 / x)
        return adjusted(F.min(m * pc * scale / i).over(from_here))
    raise ValueError(f"unknown adjustment method {method!r}")


def hommel_adjust(df: DataFrame, p: str, family: Sequence[str] = ()) -> DataFrame:
    """Hommel-adjusted p-values (``p_adj``), one family per group of ``family`` keys."""
    fam = list(family) if family else ["_family"]
    base = df if family else df.withColumn("_family", F.lit(0))
    schema = T.StructType([*base.schema.fields, T.StructField("p_adj", T.DoubleType())])

    def per_family(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.copy()
        known = pdf[p].notna().to_numpy()
        pdf["p_adj"] = np.nan
        if known.any():
            pdf.loc[known, "p_adj"] = dist.hommel(pdf.loc[known, p].to_numpy(dtype=float))
        return pdf

    out = base.groupBy(*fam).applyInPandas(per_family, schema)
    return out if family else out.drop("_family")


def tukey_hsd(summary: DataFrame, group: str, by: Sequence[str] = ()) -> DataFrame:
    """Tukey's honest significant differences for every pair of groups."""
    s = _scoped(summary, by)
    keys = _keys(by)
    stats = s.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("n").alias("N"),
        F.sum((F.col("n") - 1) * F.col("variance")).alias("ssw"),
    ).withColumn("msw", F.col("ssw") / (F.col("N") - F.col("k")))
    stats = stats.withColumn("dfe", (F.col("N") - F.col("k")).cast("double")).withColumn(
        "qcrit", tukey_quantile(F.lit(0.95), F.col("k"), F.col("dfe"))
    )
    pairs = join_null_safe(group_pairs(s, group, by=keys), stats, keys)
    diff = F.col("mean_1") - F.col("mean_2")
    se = F.sqrt(F.col("msw") / 2 * (1.0 / F.col("n_1") + 1.0 / F.col("n_2")))
    out = pairs.select(
        *keys,
        "group1",
        "group2",
        F.concat_ws("-", "group1", "group2").alias("comparison"),
        diff.alias("diff"),
        (diff - F.col("qcrit") * se).alias("lwr"),
        (diff + F.col("qcrit") * se).alias("upr"),
        tukey_upper_p(F.try_divide(F.abs(diff), se), F.col("k"), F.col("dfe")).alias("p_adj"),
    )
    return _unscoped(out, by)


def pairwise_welch(summary: DataFrame, group: str, by: Sequence[str] = (), adjust: str = "BH") -> DataFrame:
    """Welch t-tests between every pair of groups with multiplicity adjustment per key."""
    s = _scoped(summary, by)
    keys = _keys(by)
    pairs = group_pairs(s, group, by=keys)
    a = F.col("variance_1") / F.col("n_1")
    b = F.col("variance_2") / F.col("n_2")
    t = F.try_divide(F.col("mean_1") - F.col("mean_2"), F.sqrt(a + b))
    df = F.try_divide(F.pow(a + b, 2), F.pow(a, 2) / (F.col("n_1") - 1) + F.pow(b, 2) / (F.col("n_2") - 1))
    out = pairs.select(
        *keys,
        "group1",
        "group2",
        F.concat_ws(" vs ", "group1", "group2").alias("comparison"),
        t.alias("t_stat"),
        df.alias("df"),
    ).withColumn("p_value", t_two_sided_p(F.col("t_stat"), F.col("df")))
    out = out.withColumn("p_adj", adjust_pvalues("p_value", adjust, keys, ["comparison"]))
    return _unscoped(out, by)


def pairwise_wilcoxon(
    values: DataFrame, summary: DataFrame, group: str, value: str, by: Sequence[str] = (), adjust: str = "BH"
) -> DataFrame:
    """Rank-sum tests between every pair of groups, ranks recomputed within each pair.

    Each group's distinct values are copied into each of its k − 1 pairs (guarded by
    ``group_pairs``), pooled per pair and ranked with ``ranked_values``.  Exact null
    distribution when both groups have under 50 rows and no ties; otherwise the normal
    approximation with tie and continuity corrections.
    """
    v = _scoped(values, by)
    keys = _keys(by)
    pairs = group_pairs(_scoped(summary, by), group, by=keys).select(*keys, "group1", "group2", "n_1", "n_2")
    counts = value_counts(v, value, [*keys, group])
    later = join_null_safe(
        counts.withColumnRenamed(group, "group1"), pairs.select(*keys, "group1", "group2"), [*keys, "group1"]
    ).withColumn("_is_later", F.lit(1))
    earlier = join_null_safe(
        counts.withColumnRenamed(group, "group2"), pairs.select(*keys, "group1", "group2"), [*keys, "group2"]
    ).withColumn("_is_later", F.lit(0))
    members = later.unionByName(earlier)
    pair_keys = [*keys, "group1", "group2"]
    pooled = members.groupBy(*pair_keys, value).agg(F.sum("cnt").alias("cnt"))
    ranks = ranked_values(pooled, value, pair_keys)
    ties = ranks.groupBy(*pair_keys).agg(
        F.sum(F.pow(F.col("cnt").cast("double"), 3) - F.col("cnt")).alias("tie_sum"),
        F.max("cnt").alias("max_cnt"),
    )
    rank_sum = (
        join_null_safe(members.where(F.col("_is_later") == 1), ranks.select(*pair_keys, value, "midrank"), [*pair_keys, value])
        .groupBy(*pair_keys)
        .agg(F.sum(F.col("cnt") * F.col("midrank")).alias("R"))
    )
    stats = join_null_safe(join_null_safe(pairs, rank_sum, pair_keys), ties, pair_keys)
    n1, n2 = F.col("n_1").cast("double"), F.col("n_2").cast("double")
    w = F.col("R") - n1 * (n1 + 1) / 2
    big_n = n1 + n2
    centre = w - n1 * n2 / 2
    sigma = F.sqrt(n1 * n2 / 12 * (big_n + 1 - F.col("tie_sum") / (big_n * (big_n - 1))))
    z = F.try_divide(centre - 0.5 * F.signum(centre), sigma)
    exact = (F.col("n_1") < 50) & (F.col("n_2") < 50) & (F.col("max_cnt") == 1)
    out = stats.select(
        *keys,
        "group1",
        "group2",
        F.concat_ws(" vs ", "group1", "group2").alias("comparison"),
        w.alias("w"),
        # The UDF runs on every row, so non-exact pairs pass NULL and return at once.
        F.when(exact, rank_sum_exact_p(F.when(exact, w), F.col("n_1"), F.col("n_2")))
        .otherwise(F.least(F.lit(1.0), 2 * normal_upper_p(F.abs(z))))
        .alias("p_value"),
    )
    out = out.withColumn("p_adj", adjust_pvalues("p_value", adjust, keys, ["comparison"]))
    return _unscoped(out, by)


# --------------------------------------------------------------------------- normality


def bounded_group_sample(
    values: DataFrame, group: str, by: Sequence[str] = (), cap: int = 5000, seed: int = 1234, key: str = "customer_id"
) -> DataFrame:
    """At most ``cap`` rows per group: those with the smallest seeded hash of ``key``.

    A hash pre-filter keeps a slightly larger expected share than needed (ten standard
    deviations of margin) before the per-group window, so a huge group never reaches one task
    whole; the window then sorts about ``cap`` rows per group.
    """
    u = (F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)
    sizes = values.groupBy(*by, group).agg(F.count(F.lit(1)).alias("_n"))
    keep = F.least(F.lit(1.0), (F.lit(cap + 10 * cap**0.5 + 50)) / F.col("_n"))
    with_u = join_null_safe(values, sizes, [*by, group]).withColumn("_u", u)
    pre = with_u.where(F.col("_u") < keep)
    order = Window.partitionBy(*by, group).orderBy("_u", key)
    return pre.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= cap).drop("_r", "_u", "_n")


def normality_by_group(
    values: DataFrame, group: str, value: str, by: Sequence[str] = (), cap: int = 5000, seed: int = 1234, alpha: float = ALPHA
) -> DataFrame:
    """Shapiro-Wilk per group on at most ``cap`` sampled values.

    A group passes at p >= alpha; under three distinct values it fails with NULL statistics.
    """
    sample = bounded_group_sample(values, group, by, cap, seed)
    keys = [*by, group]
    schema = T.StructType(
        [
            *sample.select(*keys).schema.fields,
            T.StructField("n_tested", T.LongType()),
            T.StructField("w_statistic", T.DoubleType()),
            T.StructField("p_value", T.DoubleType()),
            T.StructField("passes", T.BooleanType()),
        ]
    )

    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf[value].to_numpy(dtype=float)
        n_distinct = np.unique(x).size
        w, p = (np.nan, np.nan) if n_distinct < 3 else dist.shapiro_wilk(x)
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(
            n_tested=int(x.size),
            w_statistic=None if np.isnan(w) else float(w),
            p_value=None if np.isnan(p) else float(p),
            passes=bool((not np.isnan(p)) and p >= alpha),
        )
        return pd.DataFrame([row])

    return sample.select(*keys, value).groupBy(*keys).applyInPandas(test, schema)


def normality_from_moments(
    values: DataFrame, group: str, value: str, by: Sequence[str] = (), alpha: float = ALPHA
) -> DataFrame:
    """D'Agostino-Pearson test per group, from the skewness and kurtosis of all its rows.

    Both are turned into standard normal scores, whose squares sum to ``statistic``.  A group passes at
    p >= alpha.  Under eight rows or without spread the scores are NULL and the group fails.
    """
    m = values.groupBy(*by, group).agg(
        F.count(F.lit(1)).alias("n_tested"), F.skewness(value).alias("_skew"), (F.kurtosis(value) + 3).alias("_kurt")
    )
    n = F.when(F.col("_skew").isNotNull() & (F.col("n_tested") >= 8), F.col("n_tested").cast("double"))

    spread = 3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = F.sqrt(2 * (spread - 1)) - 1
    scaled = F.col("_skew") * F.sqrt((n + 1) * (n + 3) / (6 * (n - 2))) / F.sqrt(2 / (w2 - 1))
    skew_score = F.asinh(scaled) / F.sqrt(F.log(w2) / 2)

    sd = F.sqrt(24 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5)))
    x = (F.col("_kurt") - 3 * (n - 1) / (n + 1)) / sd
    lean = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / lean * (2 / lean + F.sqrt(1 + 4 / (lean * lean)))
    kurtosis_score = (1 - 2 / (9 * a) - F.cbrt((1 - 2 / a) / (1 + x * F.sqrt(2 / (a - 4))))) / F.sqrt(2 / (9 * a))

    scores = m.select(*by, group, "n_tested", skew_score.alias("skewness_score"), kurtosis_score.alias("kurtosis_score"))
    total = F.col("skewness_score") * F.col("skewness_score") + F.col("kurtosis_score") * F.col("kurtosis_score")
    tested = scores.withColumn("statistic", total).withColumn("p_value", F.exp(-F.col("statistic") / 2))
    return tested.withColumn("passes", F.coalesce(F.col("p_value") >= alpha, F.lit(False)))


# --------------------------------------------------------------------------- selection


ANOVA, WELCH, KRUSKAL = "One-way ANOVA", "Welch ANOVA", "Kruskal-Wallis"

# How the test is chosen: by the data, forced by the analyst, or by the stricter notebook rule.
TEST_CHOICES = ("auto", "parametric", "nonparametric", "notebook")


def choose_tests(
    kept: DataFrame,
    summary: DataFrame,
    group: str,
    value: str,
    keys: Sequence[str],
    choices: Sequence[str] = ("auto",),
    clt_n: int = 30,
    notebook_n: int = 20,
    normality_cap: int = 5000,
    seed: int = 1234,
) -> DataFrame:
    """The test that each choice leads to, per key: ``keys..., choice, n, k, test, test_name``.

    * auto: groups count as normal when all have ``clt_n`` rows (suffix ' (CLT)') or all pass
      Shapiro-Wilk.  Normal groups with Bartlett p >= 0.05 get an ANOVA, other normal ones Welch's
      test and the rest Kruskal-Wallis.
    * parametric: the same with every group taken as normal.
    * nonparametric: Kruskal-Wallis.
    * notebook: an ANOVA for equal variances when all groups have ``notebook_n`` rows or pass
      Shapiro-Wilk, otherwise Kruskal-Wallis.

    Shapiro-Wilk runs only for keys with a group too small for the size rules.
    """
    unknown = set(choices) - set(TEST_CHOICES)
    if unknown:
        raise ValueError(f"unknown test choices {sorted(unknown)}; expected some of {TEST_CHOICES}")
    keys = list(keys)
    sizes = summary.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("k"), F.sum("n").alias("n"), F.min("n").alias("smallest")
    ).where(F.col("k") >= 2)
    enough = max([0, *(rows for c, rows in (("auto", clt_n), ("notebook", notebook_n)) if c in choices)])
    facts = join_null_safe(sizes, bartlett_test(summary, keys).select(*keys, F.col("p_value").alias("bartlett_p")), keys, "left")
    if enough:
        small = join_null_safe(kept, sizes.where(F.col("smallest") < enough).select(*keys), keys, "left_semi")
        passed = normality_by_group(small, group, value, keys, normality_cap, seed).groupBy(*keys).agg(
            F.bool_and("passes").alias("all_pass")
        )
        facts = join_null_safe(facts, passed, keys, "left")
    else:
        facts = facts.withColumn("all_pass", F.lit(False))
    choice, smallest = F.col("choice"), F.col("smallest")
    passes = F.coalesce(F.col("all_pass"), F.lit(False))
    equal_spread = F.coalesce(F.col("bartlett_p") >= ALPHA, F.lit(False))
    normal = (
        F.when(choice == "parametric", True)
        .when(choice == "nonparametric", False)
        .when(choice == "notebook", ((smallest >= notebook_n) | passes) & equal_spread)
        .otherwise((smallest >= clt_n) | passes)
    )
    test = F.when(normal & equal_spread, ANOVA).when(normal, WELCH).otherwise(KRUSKAL)
    suffix = (
        F.when(choice.isin("parametric", "nonparametric"), " (forced)")
        .when((choice == "auto") & (smallest >= clt_n), " (CLT)")
        .otherwise("")
    )
    return facts.withColumn("choice", F.explode(F.array(*[F.lit(c) for c in choices]))).select(
        *keys,
        "choice",
        F.col("n").cast("long").alias("n"),
        F.col("k").cast("long").alias("k"),
        test.alias("test"),
        F.concat(test, suffix).alias("test_name"),
    )


def run_tests(kept: DataFrame, summary: DataFrame, chosen: DataFrame, group: str, value: str, keys: Sequence[str]) -> DataFrame:
    """Results of the chosen tests; rows are ranked only for keys that end in Kruskal-Wallis."""
    keys = list(keys)
    no_number = F.lit(None).cast("double")

    def result(df: DataFrame, test: str, statistic: str, df1: str, df2: Column, name: str, size: Column) -> DataFrame:
        return df.select(
            *keys,
            F.lit(test).alias("test"),
            F.col(statistic).alias("statistic"),
            F.col(df1).cast("double").alias("df1"),
            df2.cast("double").alias("df2"),
            "p_value",
            F.lit(name).alias("effect_size_name"),
            size.alias("effect_size"),
        )

    to_rank = chosen.where(F.col("test") == KRUSKAL).select(*keys).distinct()
    ranked = kruskal_wallis(join_null_safe(kept, to_rank, keys, "left_semi"), group, value, keys)
    results = (
        result(anova(summary, keys), ANOVA, "f_stat", "df1", F.col("df2"), "eta^2", F.col("eta_sq"))
        .unionByName(result(welch_anova(summary, keys), WELCH, "f_stat", "df1", F.col("df2"), "eta^2", no_number))
        .unionByName(result(ranked, KRUSKAL, "statistic", "df", no_number, "epsilon^2", F.col("epsilon_sq")))
    )
    return join_null_safe(chosen, results, [*keys, "test"]).select(
        *keys,
        "choice",
        "n",
        "k",
        "test_name",
        "statistic",
        "df1",
        "df2",
        "p_value",
        "effect_size_name",
        "effect_size",
        decision(F.col("p_value")).alias("decision"),
    )


def compare_groups(
    values: DataFrame,
    summary: DataFrame,
    group: str,
    value: str,
    by: Sequence[str] = (),
    choices: Sequence[str] | None = None,
) -> DataFrame:
    """Choose and run the group test per key.

    ``choices`` names ways to choose (see ``choose_tests``) and gives one row for each, in a column
    ``choice``.  Without it the data decide, and the column is left out.
    """
    s = _scoped(summary, by)
    keys = _keys(by)
    kept = kept_values(_scoped(values, by), s, group, keys)
    chosen = choose_tests(kept, s, group, value, keys, choices or ("auto",))
    out = run_tests(kept, s, chosen, group, value, keys)
    return _unscoped(out if choices else out.drop("choice"), by)


def posthoc_pairs(
    values: DataFrame, summary: DataFrame, overall: DataFrame, group: str, value: str, by: Sequence[str]
) -> DataFrame:
    """Every pair of groups behind each rejected test: ``by..., group1, group2, comparison, p_adj``.

    ``overall`` holds one row of ``compare_groups`` per key, best stored, as it is read three times.  Tukey's comparisons follow an ANOVA, Welch
    t-tests follow Welch's test and rank-sum tests follow Kruskal-Wallis; each runs for its own keys
    alone, and p-values are adjusted within a key.
    """
    by = list(by)
    rejected = overall.where(F.col("decision") == "Reject H0")

    def after(test: str, df: DataFrame) -> DataFrame:
        return join_null_safe(df, rejected.where(F.col("test_name").startswith(test)).select(*by), by, "left_semi")

    ranked = after(KRUSKAL, summary)
    parts = (
        tukey_hsd(after(ANOVA, summary), group, by),
        pairwise_welch(after(WELCH, summary), group, by),
        pairwise_wilcoxon(kept_values(values, ranked, group, by), ranked, group, value, by),
    )
    pairs = [p.select(*by, "group1", "group2", "comparison", "p_adj") for p in parts]
    return pairs[0].unionByName(pairs[1]).unionByName(pairs[2])


def posthoc_report(pairs: DataFrame, limit: int = 300, alpha: float = ALPHA) -> tuple[DataFrame, DataFrame]:
    """Significant pairs ranked by adjusted p (ties by comparison), at most ``limit`` rows.

    Returns the report and a one-row frame ``significant, shown, truncated`` that records
    whether the list was cut.
    """
    sig = pairs.where(F.col("p_adj").isNotNull() & (F.col("p_adj") < alpha))
    ranked = sig.orderBy("p_adj", "comparison").limit(limit)
    report = ranked.select("comparison", "p_adj").withColumn(
        "rank", F.row_number().over(Window.orderBy("p_adj", "comparison")).cast("int")
    )
    note = sig.agg(F.count(F.lit(1)).alias("significant")).select(
        "significant",
        F.least(F.col("significant"), F.lit(limit)).alias("shown"),
        (F.col("significant") > limit).alias("truncated"),
    )
    return report.select("rank", "comparison", "p_adj"), note


# --------------------------------------------------------------------------- distributions


def box_stats(values: DataFrame, group: str, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact interpolated quartiles, 1.5·IQR whiskers, outlier count and mean per group."""
    keys = [*by, group]
    ranks = ranked_values(value_counts(values, value, keys), value, keys)
    quarts = interpolated_quantiles(ranks, value, keys, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    fences = quarts.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    joined = join_null_safe(values.select(*keys, value), fences.select(*keys, "_lo", "_hi"), keys)
    v = F.col(value)
    whiskers = joined.groupBy(*keys).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.avg(v).alias("mean"),
    )
    out = join_null_safe(quarts, whiskers, keys)
    outliers = join_null_safe(values.select(*keys, value), out.select(*keys, "lower_whisker", "upper_whisker"), keys)
    n_out = outliers.groupBy(*keys).agg(
        F.count_if((v < F.col("lower_whisker")) | (v > F.col("upper_whisker"))).alias("n_outliers")
    )
    out = join_null_safe(out, n_out, keys)
    return out.select(
        *keys,
        F.col("n").cast("long").alias("n"),
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        F.col("n_outliers").cast("long").alias("n_outliers"),
        "mean",
    )


def box_stats_approx(values: DataFrame, group: str, value: str, by: Sequence[str] = (), accuracy: int = 10000) -> DataFrame:
    """Exact n and mean with quartiles from a sketch: the values at the ranks nearest to 1 + p(n - 1).

    The sketch is read on a grid of shares that is finer than the ranks of a small group, so small
    groups get the exact nearest rank and large ones a rank within about n / 800.
    """
    steps = 400
    q = F.percentile_approx(value, [i / steps for i in range(steps + 1)], accuracy)
    agg = values.groupBy(*by, group).agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), q.alias("_q"))

    def quartile(p: float) -> Column:
        rank = F.round(1 + p * (F.col("n") - 1))
        return F.get("_q", F.round(steps * (rank - 0.5) / F.col("n")).cast("int"))

    return agg.select(
        *by, group, F.col("n").cast("long").alias("n"), "mean",
        quartile(0.25).alias("q1"), quartile(0.5).alias("median"), quartile(0.75).alias("q3"),
    )


def group_density(values: DataFrame, group: str, value: str, by: Sequence[str] = (), points: int = 512, bins_per_bw: int = 50) -> DataFrame:
    """Gaussian kernel density per group on ``points`` grid points (the violin's data).

    Bandwidth 0.9·min(sd, IQR/1.34)·n^(−1/5) (falling back to sd, |x1|, 1), grid from
    min − 3·bw to max + 3·bw.  Values are pre-binned at bw/``bins_per_bw`` and each bin enters
    the kernel sum at its own mean, so the cost depends on the number of occupied bins, not on
    the rows.
    """
    keys = [*by, group]
    v = F.col(value)
    ranks = ranked_values(value_counts(values, value, keys), value, keys)
    quarts = interpolated_quantiles(ranks, value, keys, {"q1": 0.25, "q3": 0.75})
    moments = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp(value).alias("sd"),
        F.min(value).alias("lo"),
        F.max(value).alias("hi"),
        F.min_by(value, F.col("customer_id")).alias("x1"),
    )
    st = join_null_safe(moments, quarts.select(*keys, "q1", "q3"), keys)
    raw = F.least(F.col("sd"), (F.col("q3") - F.col("q1")) / 1.34)
    base = (
        F.when(raw > 0, raw)
        .when(F.col("sd") > 0, F.col("sd"))
        .when(F.abs("x1") > 0, F.abs("x1"))
        .otherwise(F.lit(1.0))
    )
    st = st.withColumn("bw", 0.9 * base * F.pow(F.col("n").cast("double"), -0.2))
    st = st.withColumn("g0", F.col("lo") - 3 * F.col("bw")).withColumn("g1", F.col("hi") + 3 * F.col("bw"))
    binned = (
        join_null_safe(values.select(*keys, value), st.select(*keys, "lo", "bw"), keys)
        .withColumn("_bin", F.floor((v - F.col("lo")) / (F.col("bw") / bins_per_bw)))
        .groupBy(*keys, "_bin")
        .agg(F.count(F.lit(1)).alias("w"), F.avg(value).alias("xm"))
    )
    grid = st.select(
        *keys,
        "n",
        "bw",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(points - 1)),
                lambda i: F.col("g0") + (F.col("g1") - F.col("g0")) * i / (points - 1),
            )
        ).alias("_i", "x"),
    )
    pairs = join_null_safe(grid, binned, keys)
    zz = (F.col("x") - F.col("xm")) / F.col("bw")
    kern = F.col("w") * F.exp(-0.5 * zz * zz) / np.sqrt(2 * np.pi)
    dens = pairs.groupBy(*keys, "_i", "x").agg((F.sum(kern) / (F.max("n") * F.max("bw"))).alias("density"))
    return dens.select(*keys, (F.col("_i") + 1).cast("int").alias("point"), "x", "density")


# --------------------------------------------------------------------------- regression


def regression(
    df: DataFrame, y: str, x: str, by: Sequence[str] = (), min_rows: int = 10, few_keys: bool = False
) -> DataFrame:
    """Least squares of ``y`` on ``x`` per key with slope test, R² and effect size.

    Keys with under ``min_rows`` complete rows or a constant ``x`` are left out.  A constant ``y`` has slope 0
    and no p-value.  ``few_keys`` promises that the keys come from a short list, not from the data, so
    that their lines can be broadcast to the rows.  The error sum
    of squares comes from a second pass over residuals rather than from Syy − Sxy²/Sxx, which
    loses precision on near-perfect fits.
    """
    d = _scoped(df.where(F.col(y).isNotNull() & F.col(x).isNotNull() & ~F.isnan(y) & ~F.isnan(x)), by)
    keys = _keys(by)
    coef = d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx(F.col(y), F.col(x)).alias("sxx"),
        F.regr_syy(F.col(y), F.col(x)).alias("syy"),
        F.regr_sxy(F.col(y), F.col(x)).alias("sxy"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
    ).where((F.col("n") >= min_rows) & (F.col("sxx") > 0))
    coef = coef.withColumn("slope", F.col("sxy") / F.col("sxx")).withColumn(
        "intercept", F.col("my") - F.col("slope") * F.col("mx")
    )
    lines = coef.select(*keys, "slope", "intercept")
    resid = join_null_safe(d, F.broadcast(lines) if few_keys else lines, keys)
    sse = resid.groupBy(*keys).agg(
        F.sum(F.pow(F.col(y) - F.col("intercept") - F.col("slope") * F.col(x), 2)).alias("sse")
    )
    out = join_null_safe(coef, sse, keys)
    se = F.sqrt(F.col("sse") / (F.col("n") - 2) / F.col("sxx"))
    r2 = F.when(F.col("syy") > 0, F.least(F.lit(1.0), F.pow(F.col("sxy"), 2) / (F.col("sxx") * F.col("syy"))))
    out = out.select(
        *keys,
        F.col("n").cast("long").alias("n"),
        "intercept",
        "slope",
        se.alias("std_error"),
        F.when(F.col("syy") > 0, F.try_divide(F.col("slope"), se)).alias("t_stat"),
        r2.alias("r_squared"),
    ).withColumn(
        "p_value",
        F.when((F.col("std_error") == 0) & (F.col("slope") != 0), 0.0).otherwise(
            t_two_sided_p(F.col("t_stat"), F.col("n") - 2)
        ),
    )
    f2 = F.when(F.col("r_squared") < 1, F.col("r_squared") / (1 - F.col("r_squared")))
    out = out.withColumn("f2", f2).withColumn(
        "f2_label",
        F.when(F.col("f2").isNull(), F.lit(None))
        .when(F.col("f2") < 0.02, "Very small")
        .when(F.col("f2") < 0.15, "Small")
        .when(F.col("f2") < 0.35, "Medium")
        .otherwise("Large"),
    ).withColumn(
        "direction",
        F.when(F.col("slope") > 0, "higher").when(F.col("slope") < 0, "lower").otherwise("similar"),
    ).withColumn("decision", decision(F.col("p_value")))
    out = out.select(
        *keys, "n", "intercept", "slope", "std_error", "t_stat", "p_value", "r_squared", "f2", "f2_label", "direction", "decision"
    )
    return _unscoped(out, by)


def regression_residuals(df: DataFrame, y: str, x: str, key: str = "customer_id") -> DataFrame:
    """Fitted value and residual of every complete row under the least-squares line."""
    d = df.where(F.col(y).isNotNull() & F.col(x).isNotNull() & ~F.isnan(y) & ~F.isnan(x))
    coef = d.agg(
        F.struct(
            F.regr_slope(F.col(y), F.col(x)).alias("slope"),
            F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
        )
    ).scalar()
    fitted = coef["intercept"] + coef["slope"] * F.col(x)
    return d.select(
        key, F.col(x).alias("x"), F.col(y).alias("y"), fitted.alias("fitted"), (F.col(y) - fitted).alias("residual")
    )


def residual_qq(residuals: DataFrame, value: str = "residual") -> DataFrame:
    """Normal Q-Q points of residuals with the line through the quartiles.

    Ranks come from ``ranked_values`` (no single-task sort); tied residuals take consecutive
    positions.
    """
    ranks = ranked_values(value_counts(residuals, value), value)
    n = residuals.agg(F.count(F.lit(1))).scalar()
    quarts = interpolated_quantiles(ranks, value, [], {"q1": 0.25, "q3": 0.75}).agg(
        F.struct(F.first("q1").alias("q1"), F.first("q3").alias("q3"))
    ).scalar()
    z25, z75 = dist.norm_ppf(0.25), dist.norm_ppf(0.75)
    slope = (quarts["q3"] - quarts["q1"]) / (z75 - z25)
    intercept = quarts["q1"] - slope * z25
    a = F.when(n <= 10, F.lit(0.375)).otherwise(F.lit(0.5))
    pts = ranks.select(F.col(value).alias("sample"), F.explode(F.sequence("rank_lo", "rank_hi")).alias("i"))
    theo = normal_quantile((F.col("i") - a) / (n + 1 - 2 * a))
    out = pts.withColumn("theoretical", theo)
    return out.select(
        F.col("i").cast("long").alias("i"), "sample", "theoretical", (intercept + slope * F.col("theoretical")).alias("line")
    )
