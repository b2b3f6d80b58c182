"""Join helpers for keys where NULL is a legitimate group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` with NULL matching NULL; the key columns appear once (left's).

    Spark plans ``<=>`` conditions as ordinary hash or sort-merge equi-joins (it rewrites them
    over coalesced keys), so this costs the same as a plain join.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("join_null_safe needs at least one key")
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*[f"_r_{k}" for k in keys])


def join_split(
    rows: DataFrame, dimension: DataFrame, key: str, key_rows: DataFrame | None = None, how: str = "inner", parts: int = 1000
) -> DataFrame:
    """Join many rows to a table with unique keys, with the rows of frequent keys spread over many tasks.

    A key with more than one in ``parts`` of all rows has its rows split by their content and its
    dimension row copied to each split.  Fewer than ``parts`` keys can be that frequent, so their list is
    broadcast at any size.  ``key_rows`` may name a cheaper source of the same keys to count.  Each task
    hashes its share of the dimension, so the many rows are never sorted.
    """
    keys = (rows if key_rows is None else key_rows).select(key).where(F.col(key).isNotNull())
    total = keys.agg(F.count(F.lit(1))).scalar()
    counts = keys.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    frequent = counts.where(F.col("_n") * parts > total).select(
        key, F.ceil(F.col("_n") * parts / total).cast("int").alias("_splits")
    )
    splits = F.coalesce("_splits", F.lit(1))
    spread = rows.join(F.broadcast(frequent), key, "left").select(
        *rows.columns, F.pmod(F.xxhash64(*rows.columns), splits).cast("int").alias("_split")
    )
    copied = dimension.join(F.broadcast(frequent), key, "left").select(
        *dimension.columns, F.explode(F.sequence(F.lit(0), splits - 1)).alias("_split")
    )
    return spread.join(copied.hint("shuffle_hash"), [key, "_split"], how).drop("_split")
