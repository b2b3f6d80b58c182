"""Customer segmentation jobs on the stored feature table and on the parsed export."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.levels import tier
from ..operators import inference as inf
from ..operators import profiles as pr
from ..operators import quality as q
from ..operators import segment as sg
from ..operators.joins import join_null_safe
from ..operators.ranks import interpolated_quantiles, ranked_values, value_counts
from ..session import dataset_key, work_path
from ..sources.prepared import input_version
from .preparation import stored_table
from .quality import distinct_export, standardized_export

# The four behaviour variables segmented by default.
SEGMENT_VARIABLES = (
    "monthly_transaction_count",
    "average_transaction_value",
    "total_transaction_volume",
    "transaction_frequency",
)

PROFILE_ATTRIBUTES = ("gender", "income_bracket", "acquisition_channel", "customer_segment")

SWEEP_KS = tuple(range(2, 9))


def feature_matrix(scaled: DataFrame, key: str = "customer_id") -> DataFrame:
    """``key, features`` rows from standardized columns (checkpointed)."""
    variables = [c for c in scaled.columns if c != key]
    return sg.persist_matrix(scaled.select(key, sg.feature_array(variables).alias("features")))


def behaviour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized behaviour variables of customers with all four present."""
    features = stored_table(spark, data_dir, "features")
    complete = q.complete_cases(features.select("customer_id", *SEGMENT_VARIABLES), SEGMENT_VARIABLES)
    return feature_matrix(q.standardize(complete, SEGMENT_VARIABLES))


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three behaviour segments by k-means, best of 10 starts."""
    labels, _ = sg.kmeans_fit(behaviour_matrix(spark, data_dir), k=3, starts=10, max_iter=50, seed=2022)
    return labels


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within- and between-cluster sums of squares for k = 2..8."""
    return sg.kmeans_sweep(behaviour_matrix(spark, data_dir), SWEEP_KS, starts=10, max_iter=50, seed=2022)


def labels_path(spark: SparkSession, data_dir: str) -> str:
    return work_path(spark, "segments", dataset_key(data_dir), input_version(spark, data_dir), "kmeans_labels")


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer with a k-means segment (NULL when its features are unusable); stored."""
    labels = kmeans_fit(spark, data_dir).select("customer_id", "cluster")
    labelled = pr.attach_clusters(distinct_export(spark, data_dir).select("customer_id"), labels)
    path = labels_path(spark, data_dir)
    labelled.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stored_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored segment labels; segments the customers first when never stored."""
    try:
        df = spark.read.parquet(labels_path(spark, data_dir))
        df.schema
        return df
    except AnalysisException:
        return segment_customers(spark, data_dir)


def labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled customers (non-NULL clusters) joined by id to their unscaled features."""
    return pr.attach_clusters(stored_table(spark, data_dir, "features"), stored_labels(spark, data_dir), labelled_only=True)


def cluster_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled, excluded and total customers and the number of clusters."""
    return pr.cluster_coverage(stored_labels(spark, data_dir))


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per segment and each segment's share."""
    return pr.cluster_sizes(stored_labels(spark, data_dir))


def cluster_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean unscaled behaviour variable per segment."""
    return pr.cluster_means(labelled_features(spark, data_dir), SEGMENT_VARIABLES)


def cluster_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variables ranked by how far apart the segment means are (top 5)."""
    return pr.cluster_drivers(cluster_means(spark, data_dir), top=5)


def cluster_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each demographic and tier value per segment."""
    labels = stored_labels(spark, data_dir).where(F.col("cluster").isNotNull())
    customers = distinct_export(spark, data_dir).select("customer_id", *PROFILE_ATTRIBUTES)
    return pr.cluster_composition(labels.join(customers, "customer_id", "inner"), PROFILE_ATTRIBUTES)


RISK_OUTCOMES = ("churn_probability", "customer_lifetime_value")


def segment_risk(labels: DataFrame, customers: DataFrame) -> DataFrame:
    """Size, mean and median of each outcome per segment and CLV tier, with a test of the segments.

    The test compares all tiers together and repeats on every row of its outcome.  NULL and
    non-finite outcomes are left out; undeclared tiers form one NULL tier.
    """
    known = labels.where("cluster IS NOT NULL").join(customers, "customer_id")
    long = q.to_long(known, RISK_OUTCOMES).withColumnRenamed("variable", "outcome").where("abs(value) < double('infinity')")
    values = long.join(known.select("customer_id", "cluster", tier("clv_segment")), "customer_id")
    keys = ["outcome", "cluster", "clv_segment"]
    sizes = values.groupBy(*keys).agg(F.count("*").alias("n"), F.avg("value").alias("mean"))
    ranks = ranked_values(value_counts(values, "value", keys), "value", keys)
    medians = interpolated_quantiles(ranks, "value", keys, {"median": 0.5}).select(*keys, "median")
    summary = inf.group_summary(values, "cluster", "value", ["outcome"])
    tests = inf.compare_groups(values, summary, "cluster", "value", ["outcome"])
    verdict = ("test_name", "statistic", "p_value", "effect_size", "decision")
    rows = join_null_safe(sizes, medians, keys).join(tests.select("outcome", *verdict), "outcome", "left")
    return rows.select(*keys, "n", "mean", "median", *verdict)


def churn_risk_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability and lifetime value per behaviour segment and CLV tier, and whether segments differ."""
    customers = distinct_export(spark, data_dir).select("customer_id", "clv_segment", *RISK_OUTCOMES)
    return segment_risk(stored_labels(spark, data_dir), customers)


def cluster_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-variable histograms of every segment over common bins."""
    return pr.cluster_contrast(labelled_features(spark, data_dir), SEGMENT_VARIABLES, bins=10)


def cluster_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 1,000 reproducibly sampled labelled customers with their raw variables."""
    return pr.cluster_sample(labelled_features(spark, data_dir), SEGMENT_VARIABLES, n=1000, seed=2022)


def driver_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of ln(1 + x) for the top three driver variables per segment."""
    labelled = labelled_features(spark, data_dir)
    drivers = pr.cluster_drivers(pr.cluster_means(labelled, SEGMENT_VARIABLES), top=5)
    return pr.driver_distributions(labelled, drivers, top=3)


def deskewed_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized deskewed export variables of the complete set."""
    return feature_matrix(standardized_export(spark, data_dir))


def segment_customers_deskewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three segments on all ten deskewed export variables, best of 50 starts."""
    labels, _ = sg.kmeans_fit(deskewed_matrix(spark, data_dir), k=3, starts=50, max_iter=50, seed=2022)
    return pr.attach_clusters(distinct_export(spark, data_dir).select("customer_id"), labels)


def medoids_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three behaviour segments by CLARA k-medoids (5 samples of 46 rows)."""
    labels, _, _ = sg.clara_fit(behaviour_matrix(spark, data_dir), k=3, samples=5, seed=2022)
    return labels


def silhouette_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette width of k-medoids over all customers, for k = 2..8.

    A customer's width compares its distances to the nearest and second nearest medoid, so one pass
    per k scores every row without pairwise distances.
    """
    matrix = behaviour_matrix(spark, data_dir)
    rows = []
    for k in SWEEP_KS:
        _, medoids, mean_dist = sg.clara_fit(matrix, k=k, samples=5, seed=2022)
        width = matrix.agg(sg.medoid_silhouette(medoids).alias("width")).first()["width"]
        rows.append((k, float(mean_dist), float(width)))
    return spark.createDataFrame(rows, "k int, mean_dist_to_medoid double, mean_silhouette double")


GMM_KS = tuple(range(1, 7))


def gmm_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """BIC (2·loglik − p·ln n, higher is better) over 1..6 components and six covariance forms."""
    matrix = behaviour_matrix(spark, data_dir)
    mixes = sg.gmm_candidates(matrix, GMM_KS)
    n = matrix.count()
    d = len(mixes[0].means[0])
    return sg.gmm_table(mixes, n, d, spark)


def gmm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers labelled by the BIC-best Gaussian mixture, with the posterior probability."""
    matrix = behaviour_matrix(spark, data_dir)
    mixes = sg.gmm_candidates(matrix, GMM_KS)
    n = matrix.count()
    d = len(mixes[0].means[0])
    best = sg.best_mixture(mixes, n, d)
    out = sg.gmm_assign(matrix, best)
    return out.withColumn("components", F.lit(best.k)).withColumn("family", F.lit(best.family))
