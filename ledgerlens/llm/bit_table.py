"""A set of 64-bit hashes as a bit table of fixed size, small enough for every executor however many there are."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 8 MB.  Hashes that share a bit with one of the set seem to be in it, so what passes is checked again later.
TABLE_BITS = 1 << 26


def bit_table(keys: DataFrame) -> np.ndarray:
    """The table, as bytes, of the hashes in column ``key``."""
    at = F.pmod("key", F.lit(TABLE_BITS)) + 1  # Spark's bitmaps count from 1
    rows = keys.groupBy(F.bitmap_bucket_number(at).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    table = np.zeros(TABLE_BITS // 8, np.uint8)
    for row in rows.toLocalIterator():
        own = np.frombuffer(row.bits, np.uint8)
        table[(row.block - 1) * len(own) :][: len(own)] = own
    return table


def in_table(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which unsigned 64-bit ``keys`` may be in the set; all that are in it pass."""
    at = (keys % np.uint64(TABLE_BITS)).astype(np.int64)
    return (table[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
