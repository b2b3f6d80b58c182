"""Repeated passages: lines and their clauses are hashed, and only the first of each stays.

A whole line that an earlier line equals always goes, however short.  Copied passages often begin and end
inside a line, so lines are also cut at punctuation into clauses.  Short clauses repeat by chance; they
count only in a run of repeated clauses that is long enough to be a passage.  Lines and clauses are
compared by their words alone, whatever their case and punctuation; a line without words always stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .bit_table import bit_table, in_table
from .corpus import document_key, stored
from .memo import forget_words

#: Shorter clauses are skipped: by themselves they stay, and they don't end a run.
MIN_WORDS = 3
#: Words that a run of repeated clauses needs to be removed.
MIN_PASSAGE_WORDS = 15
_CLAUSES = re.compile(r"[^\n.!?,;:]+[.!?,;:]*\s*")
_WORDS = re.compile(r"\w+")


def _digest(words: list[str], seed: int) -> int:
    return xxhash.xxh64_intdigest(" ".join(words).encode(), seed) - (1 << 63)


def text_units(text: str, min_words: int) -> Iterator[tuple[int, int | None, int, int, int]]:
    """Digest, number, start, end (code points) and words of each clause with enough words, and of each line.

    Lines have no number, end after their line break and never share a digest with a clause.
    """
    number, line, start, end = 0, [], 0, -1
    for clause in _CLAUSES.finditer(text):
        if clause.start() > end:
            if line:
                yield _digest(line, 1), None, start, end + 1, len(line)
            line, start, end = [], text.rfind("\n", 0, clause.start()) + 1, text.find("\n", clause.start())
            end = len(text) if end < 0 else end
        words = _WORDS.findall(clause.group().lower())
        line += words
        if len(words) >= min_words:
            yield _digest(words, 0), number, clause.start(), clause.end(), len(words)
            number += 1
    if line:
        yield _digest(line, 1), None, start, min(end + 1, len(text)), len(line)


def _digests(documents: DataFrame, min_words: int) -> DataFrame:
    """``key``: the digest of every unit, without its place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        for batch in batches:
            found = [unit[0] for text in batch.column("text").to_pylist() for unit in text_units(text or "", min_words)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], names=["key"])

    return documents.select("text").mapInArrow(run, "key long")


def units(documents: DataFrame, repeated: np.ndarray, min_words: int = MIN_WORDS) -> DataFrame:
    """The units whose digests are in the bit table ``repeated``, with their places."""
    shared = documents.sparkSession.sparkContext.broadcast(repeated)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (k, *unit)
                for k, text in enumerate(batch.column("text").to_pylist())
                for unit in text_units(text or "", min_words)
            ]
            found = np.array([r[1] for r in rows], np.int64)
            rows = [rows[k] for k in np.flatnonzero(in_table(shared.value, found.view(np.uint64)))]
            at, digest, number, start, end, words = zip(*rows) if rows else ((),) * 6
            own = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(own),
                    batch.column("text_key").take(own),
                    pa.array(digest, pa.int64()),
                    *(pa.array(c, pa.int32()) for c in (number, start, end, words)),
                ],
                names=["doc_id", "text_key", "digest", "number", "start", "end", "n_words"],
            )

    rows = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(run, "doc_id long, text_key long, digest long, number int, start int, end int, n_words int")


def repeated_units(
    documents: DataFrame, min_words: int = MIN_WORDS, min_passage_words: int = MIN_PASSAGE_WORDS
) -> DataFrame:
    """Every repeated line and every clause of a repeated passage, with its place and that of its first occurrence.

    Units rank by doc_id (none first), text digest and start; a passage is a run of clauses that each
    occur earlier.  Offsets are code points of the original text, end exclusive.  NULL and empty texts
    have no units.  Rows that repeat in full are one document, whose units are
    listed once.
    """
    # Digests are counted alone; only the few repeated ones are shuffled with their places.
    repeated = bit_table(_digests(documents, min_words).groupBy("key").count().where("count > 1"))
    found = stored(units(documents, repeated, min_words), "text-units")
    first = found.groupBy("digest").agg(
        F.min(F.struct("doc_id", "text_key", "start")).alias("first"), F.count("*").alias("copies")
    )
    first = stored(first.where("copies > 1").select("digest", "first"), "repeated-units")
    later = found.join(first, "digest").where(F.struct("doc_id", "text_key", "start") != F.col("first")).distinct()
    inside = Window.partitionBy("doc_id", "text_key")
    run = Window.partitionBy("doc_id", "text_key", "run")
    return (
        later.withColumn("run", F.col("number") - F.row_number().over(inside.orderBy(F.asc_nulls_last("number"))))
        .withColumn("passage_words", F.when(F.col("number").isNotNull(), F.sum("n_words").over(run)))
        .where(F.col("number").isNull() | (F.col("passage_words") >= min_passage_words))
        .select(
            *("doc_id", "text_key", "start", "end", "n_words"),
            (F.coalesce("passage_words", "n_words") >= min_passage_words).alias("passage"),
            F.col("first.doc_id").alias("first_doc_id"),
            F.col("first.start").alias("first_start"),
        )
    )


def _united(spans: list[dict[str, int]]) -> list[dict[str, int]]:
    """Sorted ``spans`` with those that overlap or touch made one."""
    out: list[dict[str, int]] = []
    for span in spans:
        if out and span["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], span["end"])
            out[-1]["passage"] |= span["passage"]
        else:
            out.append(span)
    return out


def remove_repeated_units(documents: DataFrame, **limits: int) -> DataFrame:
    """doc_id, the text without its repeated lines and passages, and ``removed``: their original offsets.

    ``passage`` tells whether a removed span holds a whole passage or just short lines.  A NULL text stays NULL.
    """
    spans = repeated_units(documents, **limits).groupBy(F.struct("doc_id", "text_key").alias("key"))
    spans = stored(spans.agg(F.sort_array(F.collect_set(F.struct("start", "end", "passage"))).alias("removed")), "removed-spans")
    rows = documents.select("doc_id", "text", document_key().alias("row_key"))
    # Spans grow with the documents, so both sides are always sorted and merged.
    rows = rows.join(spans.hint("merge"), rows.row_key == spans.key, "left").select(
        "doc_id", "text", F.coalesce("removed", F.array().cast("array<struct<start:int,end:int,passage:boolean>>")).alias("removed")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = [], [_united(found) for found in batch.column("removed").to_pylist()]
            for text, removed in zip(batch.column("text").to_pylist(), spans):
                kept, done = [], 0
                for span in removed:
                    kept.append(text[done : span["start"]])
                    done = span["end"]
                texts.append("".join([*kept, text[done:]]) if removed else text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(spans, batch.column("removed").type)],
                names=["doc_id", "text", "removed"],
            )

    return rows.mapInArrow(run, "doc_id long, text string, removed array<struct<start:int,end:int,passage:boolean>>")
