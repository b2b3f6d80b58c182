"""Corpus tables, stored intermediates and the identity of a document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_id, work_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


#: Rows and bytes that Python functions get at once: texts may be very long, and each task holds a few copies of a batch.
BATCH_LIMITS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the shared work folder and read it back.

    Later passes then start from the written table: a lost executor costs one re-read, and the
    optimizer knows the table's size when it chooses a join.  While it is written, ``BATCH_LIMITS``
    hold for Python functions; the session's own settings return afterwards.
    """
    spark = df.sparkSession
    path = work_path(spark, "corpus", f"{name}-{run_id()}")
    usual = {name: spark.conf.get(name) for name in BATCH_LIMITS}
    for name, limit in BATCH_LIMITS.items():
        spark.conf.set(name, limit)
    try:
        df.write.parquet(path)
    finally:
        for name, limit in usual.items():
            spark.conf.set(name, limit)
    return spark.read.schema(df.schema).parquet(path)


#: Rows, or values in their arrays, up to which a stored table is sent to every executor (tens of MB).
MAX_BROADCAST_VALUES = 1_000_000


def join_side(table: DataFrame, values: str = "1") -> DataFrame:
    """A ``stored`` table as the small side of a join with whole documents.

    ``values`` is an SQL expression for the values in a row.  Up to ``MAX_BROADCAST_VALUES`` in total the table
    is broadcast, so that texts aren't shuffled; a larger one leaves both sides to a sort-merge join.
    """
    total = table.agg(F.sum(F.expr(values))).first()[0] or 0
    return F.broadcast(table) if total <= MAX_BROADCAST_VALUES else table


def document_key() -> Column:
    """Identity of a row of documents: its id with a digest of its text.

    Rows that repeat in full share a key and therefore every decision.  Rows that share only an
    id, or have none, stay apart.
    """
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_key"))
