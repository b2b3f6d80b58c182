"""Statistics: distribution functions, exact ranks and the group tests against brute force."""

from __future__ import annotations

import itertools
import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from ledgerlens.functions.pvalues import normal_quantile
from ledgerlens.operators import inference as inf


def _simes(p):
    p = np.sort(p)
    m = len(p)
    return min(1.0, min(m * p[i] / (i + 1) for i in range(m)))


@pytest.fixture(scope="module")
def groups(spark):
    rng = np.random.default_rng(7)
    rows = []
    cid = 0
    for g, (n, mu, sd) in {"a": (19, 10, 2), "b": (30, 12, 2), "c": (49, 11, 5), "d": (3, 10, 1)}.items():
        for v in np.round(rng.normal(mu, sd, n), 1):  # rounding creates ties
            cid += 1
            rows.append((cid, g, float(v)))
    rows.append((cid + 1, "e", 1.0))  # a group under three rows
    return spark.createDataFrame(rows, "customer_id long, grp string, v double").repartition(5)


def _pdf(groups):
    return groups.toPandas()


def test_kruskal_wallis_against_brute_force(groups):
    pdf = _pdf(groups)
    pdf = pdf[pdf.grp != "e"]
    ranks = pdf["v"].rank(method="average")
    n = len(pdf)
    r2n = sum(ranks[pdf.grp == g].sum() ** 2 / (pdf.grp == g).sum() for g in pdf.grp.unique())
    ties = pdf["v"].value_counts()
    h = (12 / (n * (n + 1)) * r2n - 3 * (n + 1)) / (1 - ((ties**3 - ties).sum()) / (n**3 - n))
    summary = inf.group_summary(groups, "grp", "v")
    got = inf.kruskal_wallis(inf.kept_values(groups, summary, "grp"), "grp", "v").first()
    assert got.statistic == pytest.approx(h)


def test_adjust_methods(spark):
    p = np.array([0.01, 0.04, 0.03, 0.2, 0.001])
    df = spark.createDataFrame([(f"c{i}", float(v)) for i, v in enumerate(p)], "comparison string, p double")
    m = len(p)
    order = np.argsort(p)
    ps = p[order]
    i = np.arange(1, m + 1)
    expected = {
        "bonferroni": np.minimum(1, m * ps),
        "holm": np.minimum(1, np.maximum.accumulate((m - i + 1) * ps)),
        "hochberg": np.minimum(1, np.minimum.accumulate(((m - i + 1) * ps)[::-1])[::-1]),
        "BH": np.minimum(1, np.minimum.accumulate((m * ps / i)[::-1])[::-1]),
        "BY": np.minimum(1, np.minimum.accumulate((m * ps / i * sum(1 / i))[::-1])[::-1]),
    }
    for method, exp in expected.items():
        got = df.withColumn("adj", inf.adjust_pvalues("p", method, tie_key=["comparison"])).orderBy("p").toPandas()
        assert np.allclose(got["adj"].to_numpy(), exp), method


def test_compare_groups_branches(spark):
    rng = np.random.default_rng(11)

    def table(spec):
        rows, cid = [], 0
        for g, vals in spec.items():
            for v in vals:
                cid += 1
                rows.append((cid, g, float(v)))
        return spark.createDataFrame(rows, "customer_id long, grp string, v double")

    def name(spec):
        df = table(spec)
        s = inf.group_summary(df, "grp", "v")
        return inf.compare_groups(df, s, "grp", "v").first().test_name

    assert name({g: rng.normal(10, 1, 40) for g in "abc"}) == "One-way ANOVA (CLT)"
    assert name({"a": rng.normal(10, 1, 40), "b": rng.normal(10, 10, 40)}) == "Welch ANOVA (CLT)"
    assert name({g: rng.exponential(1, 12) ** 3 for g in "ab"}) == "Kruskal-Wallis"
    assert name({g: rng.normal(5, 1, 15) for g in "ab"}) in ("One-way ANOVA", "Welch ANOVA")


def test_box_stats_and_density(spark, groups):
    pdf = _pdf(groups)
    s = inf.group_summary(groups, "grp", "v")
    kept = inf.kept_values(groups, s, "grp")
    box = {r.grp: r for r in inf.box_stats(kept, "grp", "v").collect()}
    vals = pdf[pdf.grp == "c"]["v"].to_numpy()
    q1, q3 = np.quantile(vals, [0.25, 0.75])
    lo = vals[vals >= q1 - 1.5 * (q3 - q1)].min()
    hi = vals[vals <= q3 + 1.5 * (q3 - q1)].max()
    assert (box["c"].lower_whisker, box["c"].upper_whisker) == (lo, hi)
    dens = inf.group_density(kept, "grp", "v").where(F.col("grp") == "c").orderBy("point").toPandas()
    sd = vals.std(ddof=1)
    bw = 0.9 * min(sd, (q3 - q1) / 1.34) * len(vals) ** -0.2
    exact = np.array([np.exp(-0.5 * ((g - vals) / bw) ** 2).sum() / (len(vals) * bw * math.sqrt(2 * math.pi)) for g in dens["x"]])
    assert len(dens) == 512
    assert np.abs(dens["density"].to_numpy() - exact).max() <= 1e-3 * exact.max()


def test_normality_scores_of_published_examples(spark):
    rows = [("range", float(v)) for v in range(20)] + [("eight", float(v)) for v in (2, 8, 0, 4, 1, 9, 9, 0)]
    rows += [("flat", 1.0)] * 9 + [("few", 1.0), ("few", 2.0), ("few", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = {r.g: r for r in inf.normality_from_moments(df, "g", "v").collect()}
    assert out["range"].skewness_score == pytest.approx(0, abs=1e-9)
    assert out["range"].kurtosis_score == pytest.approx(-1.7058104152122062)
    assert out["eight"].skewness_score == pytest.approx(0.44626385374196975)
    assert out["range"].passes and out["few"].p_value is None and not out["few"].passes and not out["flat"].passes


def test_normal_quantile_matches_the_standard_library(spark):
    ps = [1e-300, 1e-30, 1e-9, 0.001, 0.02, 0.0749, 0.0751, 0.3, 0.5, 0.61, 0.925, 0.9999, 1 - 1e-12]
    df = spark.createDataFrame([(p,) for p in [*ps, 0.0, 1.0, None]], "p double").withColumn("z", normal_quantile(F.col("p")))
    found = {r.p: r.z for r in df.collect()}
    for p in ps:
        assert found[p] == pytest.approx(NormalDist().inv_cdf(p), rel=1e-12, abs=1e-15)
    assert found[0.0] is None and found[1.0] is None and found[None] is None


def test_residual_quantile_points(spark):
    sample = [4.0, -1.0, 0.0, 2.0, 0.0]  # quartiles 0 and 2, with a tie
    got = inf.residual_qq(spark.createDataFrame([(v,) for v in sample], "residual double")).orderBy("i").collect()
    z = [NormalDist().inv_cdf((i - 0.375) / 5.25) for i in range(1, 6)]
    z75 = NormalDist().inv_cdf(0.75)
    assert [(r.i, r["sample"]) for r in got] == list(enumerate(sorted(sample), 1))
    assert [r.theoretical for r in got] == pytest.approx(z)
    assert [r.line for r in got] == pytest.approx([1 + v / z75 for v in z])


def test_bartlett_and_pairwise_welch_values(spark, groups):
    summary = inf.group_summary(groups, "grp", "v")
    by = {g: v.to_numpy() for g, v in _pdf(groups).groupby("grp")["v"] if len(v) >= 3}
    n = np.array([len(v) for v in by.values()])
    var = np.array([v.var(ddof=1) for v in by.values()])
    rest, k = n.sum() - len(n), len(n)
    expected = (rest * np.log(((n - 1) * var).sum() / rest) - ((n - 1) * np.log(var)).sum()) / (
        1 + ((1 / (n - 1)).sum() - 1 / rest) / (3 * (k - 1))
    )
    assert inf.bartlett_test(summary).first().statistic == pytest.approx(expected)
    pairs = inf.pairwise_welch(summary, "grp").collect()
    assert len(pairs) == k * (k - 1) // 2
    for r in pairs:
        x, y = by[r.group1], by[r.group2]
        a, b = x.var(ddof=1) / len(x), y.var(ddof=1) / len(y)
        assert r.t_stat == pytest.approx((x.mean() - y.mean()) / np.sqrt(a + b))
        assert r.df == pytest.approx((a + b) ** 2 / (a**2 / (len(x) - 1) + b**2 / (len(y) - 1)))
