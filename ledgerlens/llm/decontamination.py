"""Benchmark decontamination by winnowing.

Every span of ``window`` words that a document shares with a benchmark item must be found, without
comparing all windows.  From each run of k-word grams that fits into such a span, winnowing keeps
the gram with the smallest hash; equal spans keep equal grams.  Documents and items are joined on
the kept grams, and each hit is extended to the full windows around it, which are compared in turn.
Items shorter than a window are one window of their own length, with grams of about half of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .corpus import document_key, join_side, stored
from .words import BY_ALPHANUMERIC, hash_words, slices, window_hashes

WINDOW_WORDS = 13
#: A document is contaminated when benchmark windows cover at least one word in this many.
CONTAMINATED_ONE_IN = 20


def _gram_size(window: int) -> int:
    return (window + 1) // 2


def _word_slices(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    raw = [(t or "").encode() for t in texts]
    for start, end in slices(raw):
        yield start, *hash_words(raw[start:end], BY_ALPHANUMERIC)


def winnow(words: np.ndarray, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the kept grams of texts whose words begin at ``at``.

    Grams that span two texts never win; each span of ``window`` words inside a text keeps one.
    """
    size = _gram_size(window)
    grams = window_hashes(words, size)
    run = window - size + 1
    if len(grams) < run:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for edge in at[1:-1]:
        grams[max(0, edge - size + 1) : edge] = np.uint64(0xFFFFFFFFFFFFFFFF)
    runs = np.lib.stride_tricks.sliding_window_view(grams, run)
    kept = np.unique(np.arange(len(runs)) + runs.argmin(axis=1))
    kept = kept[grams[kept] != np.uint64(0xFFFFFFFFFFFFFFFF)]
    return kept, grams[kept]


def kept_grams(documents: DataFrame, windows: list[int]) -> DataFrame:
    """Kept grams of every text for each window length, and a row with ``window`` 0 per text.

    That row has the number of words as its position and gram 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column("doc_id"), batch.column("text_key")
            for start, words, at in _word_slices(batch.column("text").to_pylist()):
                texts = len(at) - 1
                found = [(np.arange(texts), 0, np.diff(at), np.zeros(texts, np.uint64))]
                for window in windows:
                    position, gram = winnow(words, at, window)
                    text = np.searchsorted(at, position, side="right") - 1
                    found.append((text, window, position - at[text], gram))
                for text, window, position, gram in found:
                    rows = pa.array(text + start)
                    yield pa.RecordBatch.from_arrays(
                        [
                            ids.take(rows),
                            keys.take(rows),
                            pa.array(np.full(len(text), window, np.int32)),
                            pa.array(gram.view(np.int64)),
                            pa.array(position.astype(np.int32)),
                        ],
                        names=["doc_id", "text_key", "window", "gram", "position"],
                    )

    rows = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(run, "doc_id long, text_key long, window int, gram long, position int")


def _item_windows(benchmark: DataFrame, longest: int) -> DataFrame:
    """Every window of every item: item_id, window, digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, words, at in _word_slices(batch.column("text").to_pylist()):
                for k in range(len(at) - 1):
                    own = words[at[k] : at[k + 1]]
                    if not len(own):
                        continue
                    window = min(longest, len(own))
                    digests = np.unique(window_hashes(own, window)).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("item_id").take(pa.array(np.full(len(digests), start + k))),
                            pa.array(np.full(len(digests), window, np.int32)),
                            pa.array(digests),
                        ],
                        names=["item_id", "window", "digest"],
                    )

    return benchmark.select("item_id", "text").mapInArrow(run, "item_id long, window int, digest long").distinct()


def _extended(documents: DataFrame) -> DataFrame:
    """The windows around each document's hits: row_key, window, start and digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = batch.column("hits").to_pylist()
            for first, words, at in _word_slices(batch.column("text").to_pylist()):
                for k in range(len(at) - 1):
                    own = words[at[k] : at[k + 1]]
                    by_window: dict[int, list[int]] = {}
                    for hit in hits[first + k]:
                        by_window.setdefault(hit["window"], []).append(hit["position"])
                    for window, positions in by_window.items():
                        back = np.arange(window - _gram_size(window) + 1)
                        starts = np.unique(np.subtract.outer(np.array(positions), back))
                        starts = starts[(starts >= 0) & (starts <= len(own) - window)]
                        digests = window_hashes(own, window)[starts].view(np.int64)
                        rows = pa.array(np.full(len(starts), first + k))
                        yield pa.RecordBatch.from_arrays(
                            [
                                batch.column("doc_id").take(rows),
                                batch.column("text_key").take(rows),
                                pa.array(np.full(len(starts), window, np.int32)),
                                pa.array(starts.astype(np.int32)),
                                pa.array(digests),
                            ],
                            names=["doc_id", "text_key", "window", "start", "digest"],
                        )

    return documents.mapInArrow(run, "doc_id long, text_key long, window int, start int, digest long")


def find_contamination(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``documents``: words, words inside benchmark windows, and the items found.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.  A window is
    ``window_words`` consecutive words of an item, or a whole shorter item.  Windows are compared
    by 64-bit digests.  ``item_ids`` are sorted as text.  A NULL text has no words; items without
    words or without an id are in no document; an empty benchmark leaves every document clean.
    """
    items = stored(_item_windows(benchmark.where("item_id IS NOT NULL"), window_words), "benchmark-windows")
    windows = sorted(r.window for r in items.select("window").distinct().collect())
    item_grams = kept_grams(benchmark.select(F.col("item_id").alias("doc_id"), "text"), windows)
    wanted = item_grams.select("window", "gram").where("window > 0").distinct()
    wanted = wanted.unionAll(documents.sparkSession.sql("SELECT 0 AS window, CAST(0 AS BIGINT) AS gram"))
    hits = stored(kept_grams(documents, windows).join(wanted, ["window", "gram"]).drop("gram"), "gram-hits")

    rows = hits.where("window = 0").select("doc_id", "text_key", F.col("position").cast("long").alias("n_words"))
    places = hits.where("window > 0").groupBy(F.struct("doc_id", "text_key").alias("key"))
    places = stored(places.agg(F.collect_set(F.struct("window", "position")).alias("hits")), "documents-with-hits")
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text", document_key().alias("row_key"))
    own = F.col("row_key") == F.col("key")
    near = _extended(texts.join(join_side(places, "1 + 2 * size(hits)"), own).select("doc_id", "text_key", "text", "hits"))
    same = near.distinct().join(items.select("window", "digest").distinct(), ["window", "digest"])
    found = stored(same.select(F.struct("doc_id", "text_key").alias("key"), "window", "start", "digest"), "shared-windows")

    order = Window.partitionBy("key").orderBy("start", "window").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("window")
    fresh = end - F.greatest("start", F.least(end, F.coalesce(F.max(end).over(order), F.lit(0))))
    covered = found.select("key", fresh.alias("fresh")).groupBy("key").agg(F.sum("fresh").alias("n_hit"))
    ids = found.select("key", "window", "digest").distinct().join(items, ["window", "digest"])
    ids = ids.select("key", F.col("item_id").cast("string").alias("item_id")).distinct()
    ids = ids.groupBy("key").agg(F.sort_array(F.collect_list("item_id")).alias("item_ids"))
    summary = covered.join(ids, "key")

    hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    rows = rows.withColumn("row_key", F.struct("doc_id", "text_key"))
    return rows.join(summary, rows.row_key == summary.key, "left").select(
        "row_key",
        "n_words",
        hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((hit > 0) & (CONTAMINATED_ONE_IN * hit >= F.col("n_words"))).alias("contaminated"),
    )


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` without the contaminated rows, all columns as they were."""
    found = find_contamination(documents, benchmark, window_words)
    bad = stored(found.where("contaminated").select(F.col("row_key").alias("key")).distinct(), "contaminated")
    rows = documents.select(F.struct("*").alias("row"), document_key().alias("row_key"))
    return rows.join(join_side(bad), F.col("row_key") == F.col("key"), "left_anti").select("row.*")
