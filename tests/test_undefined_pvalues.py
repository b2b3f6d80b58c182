"""P-values that can't be computed take no part in an adjustment."""

from __future__ import annotations

import pytest

from ledgerlens.operators.inference import adjust_pvalues, hommel_adjust

#: Adjusted values of 0.01, 0.02, 0.03 and 0.5, worked out by hand.
EXPECTED = {
    "bonferroni": [0.04, 0.08, 0.12, 1.0],
    "holm": [0.04, 0.06, 0.06, 0.5],
    "hochberg": [0.04, 0.06, 0.06, 0.5],
    "BH": [0.04, 0.04, 0.04, 0.5],
    "BY": [0.04 * 25 / 12] * 3 + [1.0],
    "hommel": [0.04, 0.045, 0.06, 0.5],
}


@pytest.mark.parametrize("method", EXPECTED)
def test_null_stays_null_and_does_not_count(spark, method):
    rows = [("a", 0.02), ("b", None), ("c", 0.5), ("d", 0.01), ("e", None), ("f", 0.03)]
    pairs = spark.createDataFrame(rows, "pair string, p double")
    found = hommel_adjust(pairs, "p") if method == "hommel" else pairs.withColumn("p_adj", adjust_pvalues("p", method))
    by_pair = {r.pair: r.p_adj for r in found.collect()}
    assert [by_pair[k] for k in "dafc"] == pytest.approx(EXPECTED[method])
    assert all(by_pair[k] is None or by_pair[k] != by_pair[k] for k in "be")
