"""Confirmatory jobs on the stored feature table.

Group tests compare total transaction volume across customer segments (as stored, so case
and spacing variants are separate groups); the regression asks whether lifetime value rises
with total transaction volume.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import inference as inf
from .preparation import stored_table
from .sql_inputs import with_inputs

GROUP = "customer_segment"
VALUE = "total_transaction_volume"
OUTCOME = "customer_lifetime_value"
ADJUST_METHODS = ("bonferroni", "holm", "hochberg", "BH", "fdr", "BY", "none")

log = logging.getLogger(__name__)


def segment_values(spark: SparkSession, data_dir: str, by: tuple[str, ...] = ()) -> DataFrame:
    return inf.group_values(stored_table(spark, data_dir, "features"), GROUP, VALUE, by)


def _summary(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    values = segment_values(spark, data_dir)
    summary = inf.require_groups(inf.group_summary(values, GROUP, VALUE))
    return values, summary


def group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, mean, variance, min and max of volume per segment (groups of 3 or more rows)."""
    return _summary(spark, data_dir)[1]


_GROUP_INPUT_CTE = """
g AS (SELECT customer_segment, total_transaction_volume AS v FROM features
      WHERE customer_segment IS NOT NULL AND total_transaction_volume IS NOT NULL
        AND NOT isnan(total_transaction_volume)),
kept AS (SELECT * FROM g WHERE customer_segment IN (
      SELECT customer_segment FROM g GROUP BY customer_segment HAVING count(*) >= 3))
"""

GROUP_SUMMARY_SQL = with_inputs(
    """
SELECT customer_segment, count(*) AS n, avg(v) AS mean, var_samp(v) AS variance, min(v) AS min, max(v) AS max
FROM kept GROUP BY customer_segment
""",
    "features",
    ctes=_GROUP_INPUT_CTE,
)


def normality_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether volume is normal within each segment, from the moments of all its customers."""
    values, summary = _summary(spark, data_dir)
    return inf.normality_from_moments(inf.kept_values(values, summary, GROUP), GROUP, VALUE)


def bartlett_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bartlett's test of equal volume variances across segments."""
    return inf.bartlett_test(_summary(spark, data_dir)[1])


def anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of volume across segments with eta squared."""
    return inf.anova(_summary(spark, data_dir)[1])


def welch_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch's test of equal mean volume across segments."""
    return inf.welch_anova(_summary(spark, data_dir)[1])


def kruskal_wallis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kruskal-Wallis rank test of volume across segments with epsilon squared."""
    values, summary = _summary(spark, data_dir)
    return inf.kruskal_wallis(inf.kept_values(values, summary, GROUP), GROUP, VALUE)


def tukey_hsd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey's honest significant differences between every pair of segments."""
    return inf.tukey_hsd(_summary(spark, data_dir)[1], GROUP)


def pairwise_welch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch t-tests between every pair of segments, Benjamini-Hochberg adjusted."""
    return inf.pairwise_welch(_summary(spark, data_dir)[1], GROUP)


def pairwise_wilcoxon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-sum tests between every pair of segments, re-ranked per pair, BH adjusted."""
    values, summary = _summary(spark, data_dir)
    return inf.pairwise_wilcoxon(inf.kept_values(values, summary, GROUP), summary, GROUP, VALUE)


def adjust_pvalues(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pairwise Welch p-values under every standard adjustment method."""
    pairs = pairwise_welch(spark, data_dir).select("group1", "group2", "comparison", "p_value")
    methods = pairs.select(
        "group1", "group2", "comparison", "p_value", F.explode(F.array(*[F.lit(m) for m in ADJUST_METHODS])).alias("method")
    )
    frames = [
        methods.where(F.col("method") == m).withColumn("p_adj", inf.adjust_pvalues("p_value", m, ["method"], ["comparison"]))
        for m in ADJUST_METHODS
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("group1", "group2", "method", "p_value", "p_adj")


def adjust_pvalues_hommel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pairwise Welch p-values adjusted by Hommel's method."""
    pairs = pairwise_welch(spark, data_dir).select("group1", "group2", "p_value")
    return inf.hommel_adjust(pairs, "p_value").select("group1", "group2", "p_value", "p_adj")


def compare_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick and run the right test of whether volume differs across segments."""
    values, summary = _summary(spark, data_dir)
    return inf.compare_groups(values, summary, GROUP, VALUE)


def posthoc_pairs(spark: SparkSession, data_dir: str, test_name: str) -> DataFrame:
    """The post-hoc comparisons that belong to the chosen overall test."""
    if test_name.startswith("One-way ANOVA"):
        return tukey_hsd(spark, data_dir)
    if test_name.startswith("Welch ANOVA"):
        return pairwise_welch(spark, data_dir)
    return pairwise_wilcoxon(spark, data_dir)


def posthoc_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Significant post-hoc pairs of a rejected group test, smallest adjusted p first, at most 300.

    The overall result is one row; reading it on the driver decides which post-hoc job runs.
    Truncation at 300 rows is logged.
    """
    overall = compare_groups(spark, data_dir).select("test_name", "decision").first()
    if overall is None or overall["decision"] != "Reject H0":
        return spark.createDataFrame([], "rank int, comparison string, p_adj double")
    report, note = inf.posthoc_report(posthoc_pairs(spark, data_dir, overall["test_name"]))
    info = note.first()
    if info is not None and info["truncated"]:
        log.warning("post-hoc list cut at %d of %d significant pairs", info["shown"], info["significant"])
    return report


def compare_groups_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The automatic group test run once per customer location (NULL is a location)."""
    by = ("location",)
    values = segment_values(spark, data_dir, by)
    summary = inf.group_summary(values, GROUP, VALUE, by)
    out = inf.compare_groups(values, summary, GROUP, VALUE, by)
    return out.select("location", "n", "k", "test_name", "statistic", "p_value", "decision")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact box-plot statistics of volume per segment."""
    values, summary = _summary(spark, data_dir)
    return inf.box_stats(inf.kept_values(values, summary, GROUP), GROUP, VALUE)


BOX_STATS_SQL = with_inputs(
    """
SELECT b.customer_segment, b.n, b.q1, b.median, b.q3,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  CAST(count(*) FILTER (WHERE v < lw OR v > uw) AS BIGINT) AS n_outliers,
  avg(v) AS mean
FROM kept k JOIN (
  SELECT *, (SELECT min(v) FROM kept k2 WHERE k2.customer_segment = s.customer_segment AND v >= q1 - 1.5 * (q3 - q1)) AS lw,
    (SELECT max(v) FROM kept k2 WHERE k2.customer_segment = s.customer_segment AND v <= q3 + 1.5 * (q3 - q1)) AS uw
  FROM (SELECT customer_segment, CAST(count(*) AS BIGINT) AS n, quantile_cont(v, 0.25) AS q1,
          quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
        FROM kept GROUP BY customer_segment) s) b
  ON k.customer_segment = b.customer_segment
GROUP BY b.customer_segment, b.n, b.q1, b.median, b.q3
""",
    "features",
    ctes=_GROUP_INPUT_CTE,
)


def box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of volume per segment, for very large groups."""
    values, summary = _summary(spark, data_dir)
    return inf.box_stats_approx(inf.kept_values(values, summary, GROUP), GROUP, VALUE).select(
        GROUP, "n", "mean", "q1", "median", "q3"
    )


def group_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of volume per segment on a 512-point grid."""
    values, summary = _summary(spark, data_dir)
    return inf.group_density(inf.kept_values(values, summary, GROUP), GROUP, VALUE)


def regression_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of lifetime value on total transaction volume, with slope test and effect size."""
    features = stored_table(spark, data_dir, "features")
    result = inf.regression(features, OUTCOME, VALUE)
    if result.isEmpty():
        raise ValueError("the regression needs at least 10 complete rows and 2 distinct volumes")
    return result


def regression_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted lifetime value and residual per customer."""
    return inf.regression_residuals(stored_table(spark, data_dir, "features"), OUTCOME, VALUE)


REGRESSION_RESIDUALS_SQL = with_inputs(
    """
SELECT customer_id, x, y, fitted, y - fitted AS residual FROM (
  SELECT customer_id, total_transaction_volume AS x, customer_lifetime_value AS y,
    (SELECT regr_intercept(customer_lifetime_value, total_transaction_volume) FROM r)
    + (SELECT regr_slope(customer_lifetime_value, total_transaction_volume) FROM r) * total_transaction_volume AS fitted
  FROM r)
""",
    "features",
    ctes="""r AS (SELECT * FROM features WHERE customer_lifetime_value IS NOT NULL AND total_transaction_volume IS NOT NULL
  AND NOT isnan(customer_lifetime_value) AND NOT isnan(total_transaction_volume))""",
)


def residual_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal Q-Q points of the regression residuals with the quartile line."""
    return inf.residual_qq(regression_residuals(spark, data_dir))


def regression_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lifetime-value regression per customer location (locations with 10+ rows)."""
    features = stored_table(spark, data_dir, "features")
    out = inf.regression(features, OUTCOME, VALUE, by=("location",))
    return out.select("location", "n", "slope", "p_value", "r_squared", "decision")
