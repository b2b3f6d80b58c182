"""Near-duplicate documents by SimHash, found with a generalised pigeonhole search.

A document's 64-bit fingerprint holds, per bit, the majority over the hashes of its word shingles.
To find all pairs of fingerprints within a distance, the bits are dealt into parts and each part i
gets its own threshold t_i, where the sum of t_i + 1 is the distance + 1: a pair that exceeds the
threshold in every part exceeds the distance.  Correlated bits share a part, since together they
tell fewer fingerprints apart, and the thresholds are those with the least estimated work.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .corpus import document_key, join_side, stored
from .memo import forget_words

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
#: Work of comparing one candidate pair, where one row of the search tables counts 1.
CANDIDATE_COST = 1 / 30


def _fingerprint(text: str | None, size: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(size, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype=np.uint64)
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_key`` and the signed 64-bit ``fingerprint`` of every whole text.

    Words are split at ASCII white space and A-Z is lower-cased.  Fewer words than a shingle form one
    shingle; no words, or a NULL text, give 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        for batch in batches:
            values = [_fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(values, pa.int64())],
                names=["doc_id", "text_key", "fingerprint"],
            )

    rows = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(run, "doc_id long, text_key long, fingerprint long")


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many fingerprints of this task have both bits i and j set, for all i and j."""
    total = np.zeros((BITS, BITS))
    for batch in batches:
        values = batch.column("fingerprint").to_numpy(zero_copy_only=False)
        bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
        total += bits.T @ bits
    first, second = np.divmod(np.arange(BITS * BITS), BITS)
    yield pa.RecordBatch.from_arrays(
        [pa.array(first), pa.array(second), pa.array(total.ravel())], names=["i", "j", "n"]
    )


def _bit_statistics(distinct: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Rows, chance that two rows differ in each bit, and the bits' absolute correlations."""
    rows = distinct.mapInArrow(_together, "i long, j long, n double").groupBy("i", "j").agg(F.sum("n")).collect()
    both = np.zeros((BITS, BITS))
    for i, j, n in rows:
        both[i, j] = n
    total = max(distinct.count(), 1)
    share = both / total
    p = np.diag(share)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    return total, 2 * p * (1 - p), np.abs(share - np.outer(p, p)) / np.outer(spread, spread)


def group_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into ``parts`` groups of nearly equal size, each around correlated bits."""
    free = set(range(len(correlation)))
    groups = []
    for k in range(parts):
        size = len(free) // (parts - k)
        group = [max(free, key=lambda b: (correlation[b, list(free)].sum(), -b))]
        free.discard(group[0])
        while len(group) < size:
            best = max(free, key=lambda b: (correlation[b, group].sum(), -b))
            group.append(best)
            free.discard(best)
        groups.append(sorted(group))
    return groups


def _distance_chances(differ: np.ndarray, most: int) -> np.ndarray:
    """Chance that two rows differ in at most 0..most of the given bits."""
    chances = np.zeros(len(differ) + 1)
    chances[0] = 1.0
    for q in differ:
        chances[1:] = chances[1:] * (1 - q) + chances[:-1] * q
        chances[0] *= 1 - q
    return np.cumsum(chances)[np.minimum(np.arange(most + 1), len(differ))]


def allocate_thresholds(rows: int, differ: list[np.ndarray], distance: int) -> tuple[float, list[int]]:
    """Thresholds per part (-1: part unused) with the least estimated work, by dynamic programming.

    The thresholds + 1 sum to ``distance + 1``.  A part with threshold t costs one search row per
    value within t of each fingerprint's, plus the pairs expected to agree that far.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for bits in differ:
        chances = _distance_chances(bits, distance)
        costs = [0.0]
        for t in range(distance + 1):
            near = sum(comb(len(bits), d) for d in range(t + 1))
            costs.append(rows * (1 + near) + rows * rows / 2 * chances[t] * CANDIDATE_COST)
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for more, extra in enumerate(costs):
                total = used + more
                if total <= distance + 1 and (total not in step or cost + extra < step[total][0]):
                    step[total] = (cost + extra, [*chosen, more - 1])
        best = step
    return best[distance + 1]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def plan_search(distinct: DataFrame, distance: int) -> list[tuple[int, list[int]]]:
    """Per used part: the mask of its bits and the bit flips to probe, nearest first."""
    rows, differ, correlation = _bit_statistics(distinct)
    plans = []
    for parts in range(1, min(distance + 1, BITS) + 1):
        groups = group_bits(correlation, parts)
        cost, thresholds = allocate_thresholds(rows, [differ[g] for g in groups], distance)
        plans.append((cost, groups, thresholds))
    _, groups, thresholds = min(plans, key=lambda p: p[0])
    search = []
    for group, threshold in zip(groups, thresholds):
        if threshold >= 0:
            flips = [sum(1 << b for b in c) for d in range(threshold + 1) for c in combinations(group, d)]
            search.append((_signed(sum(1 << b for b in group)), [_signed(f) for f in flips]))
    return search


def linked_fingerprints(distinct: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """All pairs ``a < b`` of different fingerprints within ``distance`` bits, each at least once."""
    search = plan_search(distinct, distance)

    def rows(side: str, probes: bool) -> DataFrame:
        parts = [
            distinct.select(
                F.col("fingerprint").alias(side),
                F.lit(part).alias("part"),
                F.explode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(mask)).bitwiseXOR(F.lit(f)) for f in flips)))
                if probes and len(flips) > 1
                else F.col("fingerprint").bitwiseAND(F.lit(mask)),
            ).toDF(side, "part", "value")
            for part, (mask, flips) in enumerate(search)
        ]
        return reduce(DataFrame.unionAll, parts)

    a, b = rows("a", True), rows("b", False)
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return a.join(b, (a.part == b.part) & (a.value == b.value) & (F.col("a") < F.col("b")) & near).select("a", "b")


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """Per row of ``documents``: doc_id, text_key, fingerprint, component_id and group.

    Documents are linked when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest doc_id that links reach.  Equal fingerprints are searched
    once, however many documents share them.  Rows without an id take their group's smallest id;
    ``group`` names the component by a fingerprint and is never NULL.
    """
    marked = stored(fingerprints(documents, shingle_words), "fingerprints")
    classes = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    roots = connected_components(linked_fingerprints(classes.select("fingerprint"), distance))
    rooted = classes.join(roots, classes.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = rooted.join(first, "root").select("fingerprint", "component_id", F.col("root").alias("group"))
    return marked.join(found, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id", "group")


def keep_one_per_group(documents: DataFrame, **settings: int) -> DataFrame:
    """``documents`` with only the first row of each group of near-duplicates.

    First is the smallest doc_id (none sorts first), then the smallest text digest.  Rows that
    repeat in full leave one row; only those are shuffled with their texts.
    """
    found = near_duplicates(documents, **settings)
    keys = found.groupBy("group", F.struct("doc_id", "text_key").alias("key")).agg(F.count("*").alias("copies"))
    keys = stored(keys, "near-duplicate-keys")
    first = keys.groupBy("group").agg(F.min("key").alias("first"), F.count("*").alias("keys")).where("keys > 1")
    first = join_side(stored(first.select("group", "first"), "first-in-group"))
    later = stored(keys.join(first, "group").where("key != first").select("key"), "later-in-group")
    copied = stored(keys.where("copies > 1").select("key"), "repeated-rows")
    rows = documents.select(F.struct("*").alias("row"), document_key().alias("row_key"))
    own = F.col("row_key") == F.col("key")
    kept = rows.join(join_side(later), own, "left_anti")
    copied = join_side(copied)
    repeated = kept.join(copied, own, "left_semi").dropDuplicates(["row_key"])
    return kept.join(copied, own, "left_anti").unionAll(repeated).select("row.*")
