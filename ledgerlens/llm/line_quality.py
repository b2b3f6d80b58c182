"""Quality rules: text statistics, and lines that too many documents of one host share.

A line is normalised (case, digits, white space) and hashed.  Per host, the distinct documents
with that line are counted; exact copies of a text count once.  A line in enough of them, however
large the host, is boilerplate: it goes from every document but the host's first one that has it, so that one copy of
repeated material stays.  A document that loses most of its words is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .corpus import document_key, join_side, stored
from .memo import forget_words
from .words import BY_WHITE_SPACE, hash_words, slices, window_hashes

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEATED_PERCENT = 20
#: A line is common when this many documents of a host have it.
MIN_LINE_DOCUMENTS = 20
#: A document is depleted when common lines held more than this share of its words.
MAX_REMOVED_SHARE = 0.5

STATISTICS_SCHEMA = (
    "doc_id long, text_key long, host string, n_words long, word_chars long, n_symbols long, "
    "n_dup_lines long, n_repeat_words long, line_keys array<long>, line_words array<int>"
)
_DIGITS = re.compile(r"\d+")


def _repeated_words(windows: np.ndarray, size: int) -> int:
    """Words covered by windows whose hash occurs at least twice."""
    if len(windows) < 2:
        return 0
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(len(windows) + size, np.int64)
    hit = np.unique(np.concatenate((order[1:][same], order[:-1][same])))
    twice[hit] += 1
    np.subtract.at(twice, hit + size, 1)
    return int((np.cumsum(twice) > 0).sum())


def _line_statistics(text: str) -> tuple[int, list[int], list[int]]:
    """Repeated raw lines, and per line its normalised digest (0: no word) and its words."""
    seen: set[str] = set()
    repeated, keys, words = 0, [], []
    for line in text.split("\n"):
        n = len(line.encode().split())
        words.append(n)
        if not n:
            keys.append(0)
            continue
        repeated += line in seen
        seen.add(line)
        normal = _DIGITS.sub("0", " ".join(line.lower().split()))
        keys.append(xxhash.xxh64_intdigest(normal.encode()) - (1 << 63))
    return repeated, keys, words


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forget_words()
    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        raw = [t.encode() for t in texts]
        columns: list[list] = [[] for _ in range(7)]
        for start, end in slices(raw):
            words, at = hash_words(raw[start:end], BY_WHITE_SPACE)
            for k in range(start, end):
                own = words[at[k - start] : at[k - start + 1]]
                blanks = len(raw[k]) - len(raw[k].translate(None, WHITE_SPACE))
                row = (
                    len(own),
                    len(texts[k]) - blanks,
                    len(raw[k]) - len(raw[k].translate(None, SYMBOLS)),
                    *_line_statistics(texts[k]),
                    _repeated_words(window_hashes(own, REPEAT_WINDOW), REPEAT_WINDOW),
                )
                for column, value in zip(columns, row):
                    column.append(value)
        n_words, chars, symbols, repeated_lines, keys, line_words, repeated_words = columns
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("text_key"),
                batch.column("host"),
                *(pa.array(c, pa.int64()) for c in (n_words, chars, symbols, repeated_lines, repeated_words)),
                pa.array(keys, pa.list_(pa.int64())),
                pa.array(line_words, pa.list_(pa.int32())),
            ],
            names=[f.split()[0] for f in STATISTICS_SCHEMA.split(", ")],
        )


def text_statistics(documents: DataFrame) -> DataFrame:
    """Per document: words, characters in words, symbols, repeated lines and words, line digests."""
    columns = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("source").alias("host"), "text")
    return columns.mapInArrow(_statistics, STATISTICS_SCHEMA)


def common_lines(statistics: DataFrame, min_documents: int = MIN_LINE_DOCUMENTS) -> DataFrame:
    """Lines in enough documents of a host: host, line, the number of distinct documents and the first one."""
    return (
        statistics.select("host", "text_key", "doc_id", F.explode(F.array_distinct("line_keys")).alias("line"))
        .where("line != 0")
        .groupBy("host", "line", "text_key")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_doc_id"))
        .where(F.col("documents") >= min_documents)
    )


def judge_documents(
    documents: DataFrame,
    min_documents: int = MIN_LINE_DOCUMENTS,
    max_removed_share: float = MAX_REMOVED_SHARE,
) -> DataFrame:
    """Statistics and verdict of every row of ``documents`` (doc_id, text, source).

    ``removed_lines`` are the 0-based numbers of the lines that go, ``n_removed_words`` their words.
    ``base_failed``: under ten words, or over a fifth of the words in repeated five-word windows.
    ``kept`` is false for those and for depleted documents.  A NULL text has no words; a NULL source
    is a host of its own; rows that repeat get one result row each.
    """
    statistics = stored(text_statistics(documents), "text-statistics")
    common = common_lines(statistics, min_documents)
    lines = statistics.select(
        F.struct("doc_id", "text_key").alias("key"),
        "host",
        F.posexplode(F.arrays_zip("line_keys", "line_words")).alias("at", "l"),
    ).select("key", "host", F.col("l.line_keys").alias("line"), F.col("l.line_words").alias("words"), "at")
    removed = (
        lines.join(common, (lines.line == common.line) & lines.host.eqNullSafe(common.host))
        .where(~F.col("key.doc_id").eqNullSafe(F.col("first_doc_id")))
        .select("key", lines.host, "at", "words")
        .distinct()
        .groupBy("key", lines.host)
        .agg(F.sum("words").alias("n_removed_words"), F.sort_array(F.collect_list("at")).alias("removed_lines"))
    )
    rows = statistics.withColumn("key", F.struct("doc_id", "text_key"))
    repeated = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    lost = F.coalesce("n_removed_words", F.lit(0))
    return (
        rows.join(removed, (rows.key == removed.key) & rows.host.eqNullSafe(removed.host), "left")
        .select(
            rows.key,
            rows.host,
            *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
            lost.alias("n_removed_words"),
            F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
            ((F.col("n_words") < MIN_WORDS) | repeated).alias("base_failed"),
        )
        .withColumn(
            "depleted",
            (F.col("n_removed_words") > max_removed_share * F.col("n_words"))
            | ((F.col("n_removed_words") > 0) & (F.col("n_words") - F.col("n_removed_words") < MIN_WORDS)),
        )
        .withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))
    )


def clean_documents(documents: DataFrame, **limits: float) -> DataFrame:
    """``documents`` without rejected rows and without common lines; ``n_chars`` follows the text."""
    verdicts = judge_documents(documents, **limits)
    actions = stored(
        verdicts.where(~F.col("kept") | (F.size("removed_lines") > 0))
        .select("key", "kept", F.when(F.col("kept"), F.col("removed_lines")).otherwise(F.array().cast("array<int>")).alias("removed_lines"))
        .distinct(),
        "quality-actions",
    )
    rows = documents.select(F.struct("*").alias("row"), document_key().alias("row_key"))
    rest = F.array_join(
        F.filter(
            F.split("row.text", "\n", -1),
            lambda line, at: ~F.array_contains("removed_lines", at),
        ),
        "\n",
    )
    text = F.when(F.size("removed_lines") > 0, rest).otherwise(F.col("row.text"))
    return (
        rows.join(join_side(actions, "1 + size(removed_lines)"), F.col("row_key") == F.col("key"), "left")
        .where(F.coalesce("kept", F.lit(True)))
        .select("row", text.alias("clean_text"))
        .select(*(_updated(c) for c in documents.columns))
    )


def _updated(column: str):
    if column == "text":
        return F.col("clean_text").alias("text")
    if column == "n_chars":
        return F.length("clean_text").cast("long").alias("n_chars")
    return F.col("row").getField(column).alias(column)
