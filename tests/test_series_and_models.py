"""Decompositions and forecasts on planted series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from ledgerlens.operators import series as s
from ledgerlens.operators.loess import robust_decomposition


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(9)
    rows = []
    start = dt.date(2023, 1, 1)
    for key, slope in (("a", 0.5), ("b", -0.2), (None, 0.0)):
        for t in range(200):
            y = 100 + slope * t + 8 * np.sin(2 * np.pi * t / 30) + rng.normal(0, 0.5)
            if t % 17 != 5:  # gaps are zero-filled
                rows.append((key, start + dt.timedelta(days=t), float(y)))
    rows.append(("short", start, 3.0))
    return spark.createDataFrame(rows, "k string, date date, y double")


def test_fill_daily_is_contiguous(planted):
    filled = s.fill_daily(planted, ["k"], ["y"]).toPandas()
    for key, sub in filled.groupby("k", dropna=False):
        span = (sub["date"].max() - sub["date"].min()).days + 1
        assert len(sub) == span


def test_additive_decomposition_rebuilds_series(planted):
    filled = s.fill_daily(planted, ["k"], ["y"])
    dec = s.classical_decomposition(filled, ["k"], "y", 30, "additive").toPandas()
    assert set(dec["k"].dropna()) == {"a", "b"} and dec["k"].isna().any()
    ok = dec["trend"].notna()
    assert np.allclose(dec.loc[ok, "trend"] + dec.loc[ok, "seasonal"] + dec.loc[ok, "remainder"], dec.loc[ok, "y"])
    first = dec[dec.k == "a"].sort_values("date").head(30)
    assert first["seasonal"].sum() == pytest.approx(0, abs=1e-9)
    mult = s.classical_decomposition(filled, ["k"], "y", 30, "multiplicative").toPandas()
    first = mult[mult.k == "a"].sort_values("date").head(30)
    assert first["seasonal"].mean() == pytest.approx(1, abs=1e-9)


def test_robust_decomposition_keeps_an_outlier_out_of_trend_and_season(spark):
    """A weekly wave on a slope with one spike, invented, beside a constant and a series that is too short."""
    t = np.arange(210)
    season = 5 * np.sin(2 * np.pi * t / 7)
    y = 20 + 0.1 * t + season + np.random.default_rng(2).normal(0, 0.3, t.size)
    spiked = np.where(t == 50, y + 100, y)
    start = dt.date(2023, 1, 1)
    series = {"plain": y, "spiked": spiked, None: np.full(40, 3.0), "short": np.ones(14)}
    rows = [(k, start + dt.timedelta(days=i), float(v)) for k, vs in series.items() for i, v in enumerate(vs)]
    found = robust_decomposition(spark.createDataFrame(rows, "k string, date date, y double"), ["k"], "y", 7).toPandas()
    assert found.fillna({"k": "constant"}).groupby("k").size().to_dict() == {"plain": 210, "spiked": 210, "constant": 40}
    assert np.allclose(found.trend + found.seasonal + found.remainder, found.y)
    assert np.allclose(found[found.k.isna()].trend, 3) and np.allclose(found[found.k.isna()].seasonal, 0)
    plain, spiked = (found[found.k == k].sort_values("date").reset_index() for k in ("plain", "spiked"))
    assert np.abs(spiked.seasonal - season).max() < 1
    assert spiked.remainder[50] > 90
    assert np.abs(spiked.trend - plain.trend).max() < 0.5
