"""Prepare a corpus for training: filter, deduplicate, decontaminate, redact and pack documents.

Each stage takes (spark, docs, data_dir) and its result is written as Parquet before the next stage
reads it.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.corpus import read_table, stored
from ledgerlens.llm.decontamination import remove_contaminated
from ledgerlens.llm.line_quality import clean_documents
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.personal_data import redact_documents
from ledgerlens.llm.simhash import keep_one_per_group


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop poor and depleted documents, and the lines that too many of a host's documents share."""
    return clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold too much benchmark text."""
    return remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and credentials by their kind."""
    return redact_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document's pieces, each with its place in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
