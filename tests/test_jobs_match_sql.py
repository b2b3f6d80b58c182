"""Every job with result SQL returns the same rows as that SQL on the same tables."""

from __future__ import annotations

import pytest

from ledgerlens.plans import  inference, quality

from .compare import assert_same


TESTS_WITH_SQL = {
    "group_summary": (inference.group_summary, inference.GROUP_SUMMARY_SQL),
    "box_stats": (inference.box_stats, inference.BOX_STATS_SQL),
    "regression_residuals": (inference.regression_residuals, inference.REGRESSION_RESIDUALS_SQL),
}


@pytest.mark.parametrize("name", sorted(TESTS_WITH_SQL))
def test_statistics_jobs_match_sql(spark, sf01, name):
    job, sql = TESTS_WITH_SQL[name]
    assert_same(job(spark, sf01), sf01, sql)


ADDED = {
    "late_arrival_profile": (quality.late_arrival_profile, quality.LATE_ARRIVAL_PROFILE_SQL),
}


@pytest.mark.parametrize("name", sorted(ADDED))
def test_added_jobs_match_sql(spark, sf01, odd, name):
    job, sql = ADDED[name]
    assert_same(job(spark, sf01), sf01, sql)
    assert_same(job(spark, odd), odd, sql)
