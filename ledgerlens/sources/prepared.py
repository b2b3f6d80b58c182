"""The prepared-table store: a customer feature table and an enriched fact, stored apart.

Both live under the session's shared folder, one folder per input data folder.  The fact is
partitioned by month, so date-bounded dashboard reads prune whole partitions.  Either table can
be read without the other.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import dataset_key, work_path

PREPARED_NAMES = ("features", "fact")

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_MONTHS = 60

ENRICHED_FACT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("type", T.StringType()),
        T.StructField("first_tx", T.DateType()),
        T.StructField("location", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("acquisition_channel", T.StringType()),
        T.StructField("customer_segment", T.StringType()),
        T.StructField("customer_segment_rank", T.IntegerType()),
        T.StructField("clv_segment", T.StringType()),
        T.StructField("clv_segment_rank", T.IntegerType()),
        T.StructField("income_bracket", T.StringType()),
        T.StructField("income_bracket_rank", T.IntegerType()),
        T.StructField("month", T.DateType()),
    ]
)


def input_version(spark: SparkSession, data_dir: str) -> str:
    """A name for the current log and customer files, which changes when one is added, replaced or removed.

    Only the files' paths, sizes and times are read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{data_dir.rstrip('/')}/bank_*")
    digest = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    count, total = files.agg(F.count("*"), F.sum(digest)).first()
    return f"{count}-{total}"


def prepared_root(spark: SparkSession, data_dir: str) -> str:
    """Folder holding the prepared tables built from the current files of ``data_dir``."""
    return work_path(spark, "prepared", dataset_key(data_dir), input_version(spark, data_dir))


def write_fact(fact: DataFrame, root: str) -> None:
    """Store the enriched fact partitioned by month (overwrite is idempotent).

    A task keeps its months' files open together instead of sorting its rows by month; it sorts only the
    rows of months beyond ``OPEN_MONTHS``.
    """
    conf = fact.sparkSession.conf
    before = conf.get(OPEN_FILES_SETTING)
    conf.set(OPEN_FILES_SETTING, OPEN_MONTHS)
    try:
        fact.write.mode("overwrite").partitionBy("month").parquet(f"{root}/fact")
    finally:
        conf.set(OPEN_FILES_SETTING, before)


def write_features(features: DataFrame, root: str) -> None:
    """Store the customer feature table (overwrite is idempotent)."""
    features.write.mode("overwrite").parquet(f"{root}/features")


def read_prepared(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; raises ``AnalysisException`` when it was never written."""
    if name not in PREPARED_NAMES:
        raise ValueError(f"unknown prepared table {name!r}; expected one of {PREPARED_NAMES}")
    if name == "fact":
        return spark.read.schema(ENRICHED_FACT_SCHEMA).parquet(f"{root}/fact")
    return spark.read.parquet(f"{root}/features")


def prepared_exists(spark: SparkSession, root: str) -> bool:
    """Whether both tables are complete: the features are written last, and unfinished files have no schema."""
    try:
        read_prepared(spark, root, "features")
        return True
    except AnalysisException:
        return False
