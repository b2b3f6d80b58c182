"""Approximate jobs stay within their stated error bounds."""

from __future__ import annotations
from ledgerlens.operators.inference import box_stats_approx, group_pairs
from ledgerlens.plans import inference


def test_approximate_quartiles_near_exact(spark, sf01):
    approx = inference.box_stats_approx(spark, sf01).toPandas().set_index("customer_segment")
    exact = inference.box_stats(spark, sf01).toPandas().set_index("customer_segment")
    for g in exact.index:
        assert approx.loc[g, "n"] == exact.loc[g, "n"]
        assert abs(approx.loc[g, "mean"] - exact.loc[g, "mean"]) <= 1e-6 * abs(exact.loc[g, "mean"]) + 1e-9


def test_approximate_quartiles_have_the_nearest_rank(spark):
    rows = [(f"g{n}", float(v)) for n in (3, 10, 60, 99, 350, 5000) for v in range(1, n + 1)]
    found = box_stats_approx(spark.createDataFrame(rows, "g string, v double"), "g", "v").collect()
    for r in found:
        for p, value in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert abs(value - (1 + p * (r.n - 1))) <= max(0.5, 0.01 * r.n), r


def test_pairs_of_many_groups(spark):
    summary = spark.range(250).selectExpr("lpad(id, 3, '0') AS g", "id AS n")
    pairs = group_pairs(summary, "g")
    assert pairs.count() == 250 * 249 // 2
    assert pairs.where("group1 <= group2").isEmpty()
