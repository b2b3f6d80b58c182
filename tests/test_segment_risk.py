"""Outcomes per segment and tier on hand-worked rows."""

from __future__ import annotations

import pytest

from ledgerlens.plans.segmentation import segment_risk


def test_outcomes_per_segment_and_tier(spark):
    labels = spark.createDataFrame([(i, 1 if i <= 4 else 2) for i in range(1, 9)] + [(9, None)], "customer_id long, cluster int")
    tiers = ["Gold", "Gold", "gold", None, "Gold", "Gold", "Gold", "Gold", "Gold"]
    churn = [0.1, 0.4, 0.2, 0.6, 0.9, 0.7, 0.8, float("nan"), 0.5]
    value = [None] * 6 + [5.0, float("inf"), 1.0]
    rows = [(i + 1, t, c, v) for i, (t, c, v) in enumerate(zip(tiers, churn, value))]
    customers = spark.createDataFrame(
        rows, "customer_id long, clv_segment string, churn_probability double, customer_lifetime_value double"
    )
    found = {(r.outcome, r.cluster, r.clv_segment): r for r in segment_risk(labels, customers).collect()}
    assert set(found) == {
        ("churn_probability", 1, "Gold"),
        ("churn_probability", 1, None),
        ("churn_probability", 2, "Gold"),
        ("customer_lifetime_value", 2, "Gold"),
    }
    gold, other = found["churn_probability", 1, "Gold"], found["churn_probability", 1, None]
    assert (gold.n, gold.mean, gold.median) == (2, pytest.approx(0.25), pytest.approx(0.25))
    assert (other.n, other.median) == (2, pytest.approx(0.4))
    # Equal variances are plausible, so one-way ANOVA: worked out below with 1 and 5 degrees of freedom.
    assert gold.test_name == other.test_name == "One-way ANOVA"
    between = 4 * (0.325 - 3.7 / 7) ** 2 + 3 * (0.8 - 3.7 / 7) ** 2
    within = 0.225**2 + 0.075**2 + 0.125**2 + 0.275**2 + 0.02
    assert gold.statistic == pytest.approx(between / (within / 5))
    assert found["customer_lifetime_value", 2, "Gold"].test_name is None
