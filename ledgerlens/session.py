"""Session helpers: the shared work folder and guards for data-dependent failures."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class EmptyInputError(ValueError):
    """Raised when a job's required input has no usable rows."""


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and stored tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Only a local-mode
    session without either setting gets a fresh folder of its own, so that tests and laptops
    work; a cluster session must name a shared folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="ledgerlens-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder."""
    return "/".join([shared_dir(spark), "ledgerlens", *parts])


def dataset_key(data_dir: str) -> str:
    """A short stable name for a data folder, used to keep stored tables of inputs apart."""
    norm = os.path.abspath(data_dir.rstrip("/")) if "://" not in data_dir else data_dir.rstrip("/")
    return hashlib.sha1(norm.encode("utf-8")).hexdigest()[:16]


def run_id() -> str:
    """A fresh name for one run's output folder."""
    return uuid.uuid4().hex[:12]


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail fast when ``df`` is empty; stops at the first row found."""
    if df.isEmpty():
        raise EmptyInputError(f"no valid rows remain in {what}")
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Write a small, reused intermediate to the shared checkpoint folder and cut its lineage.

    Used for reduced tables (series per key, feature matrices) that several branches of a job
    read: the log behind them is parsed once, and a lost executor re-reads the checkpoint
    instead of recomputing from raw data.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
