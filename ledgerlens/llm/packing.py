"""Pack tokenised documents into training sequences by vector best-fit.

A piece takes tokens, one document slot and attention cost (its length squared) from a sequence.
Pieces of one length are interchangeable, so the plan is made from the number of pieces per length,
which stays small however many documents there are, and pieces then find their places by rank.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, replace
from string import punctuation
from struct import pack
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .corpus import stored
from .memo import kept_by_worker

if TYPE_CHECKING:
    from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0
#: Weights of tokens, document slots and attention cost in the residual norm.
WEIGHTS = (1.0, 0.01, 0.01)
BUCKET_PIECES = 10_000
#: Letters up to here stay one letter when lower-cased, and normalizing leaves them as they are.
LAST_PLAIN_LETTER = "\u00ff"
#: The vocabulary writes each byte of a text as one visible character: its Latin-1 one, or these for bytes without one.
BYTE_LETTERS = {byte: 162 + byte for byte in range(0x80, 0xA1)} | {0xAD: 323}
#: Marks that may follow a word.
MARKS = punctuation.encode()


class Placement(NamedTuple):
    """``count`` pieces of ``length`` from rank ``first_rank`` on: one in each sequence from ``first_sequence``."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int


@dataclass(frozen=True)
class _Bins:
    """``count`` sequences from number ``first`` on, all with the same room left."""

    first: int
    count: int
    tokens: int
    documents: int
    attention: int


def plan_sequences(
    lengths: dict[int, int],
    tokens: int = SEQUENCE_TOKENS,
    documents: int | None = None,
    attention: int | None = None,
    weights: tuple[float, float, float] = WEIGHTS,
) -> list[Placement]:
    """Places for ``lengths`` (pieces per length), longest first, in the fullest sequence that fits.

    A sequence fits if tokens, document slots and attention cost all suffice; among those the one
    with the smallest weighted norm of what would be left wins.  Sequences in the same state are
    handled together, so the work depends on the distinct lengths, not on the number of pieces.
    """
    whole = _Bins(0, 0, tokens, documents or tokens, attention or tokens * tokens)
    open_bins: list[_Bins] = []
    plan: list[Placement] = []
    sequences = 0

    def fits(b: _Bins, length: int) -> int:
        return min(b.tokens // length, b.documents, b.attention // (length * length))

    def left(b: _Bins, length: int) -> float:
        rest = (b.tokens - length, b.documents - 1, b.attention - length * length)
        return sum(w * (r / c) ** 2 for w, r, c in zip(weights, rest, (whole.tokens, whole.documents, whole.attention)))

    for length in sorted(lengths, reverse=True):
        if fits(whole, length) < 1:
            raise ValueError(f"a piece of {length} tokens fits into no sequence")
        remaining, rank = lengths[length], 0
        while remaining:
            room = [b for b in open_bins if fits(b, length)]
            if room:
                chosen = min(room, key=lambda b: (left(b, length), b.first))
                open_bins.remove(chosen)
            else:
                each = fits(whole, length)
                chosen = replace(whole, first=sequences, count=-(-remaining // each))
                sequences += chosen.count
            each = min(fits(chosen, length), remaining)
            filled = min(chosen.count, remaining // each)
            for k in range(each):
                plan.append(Placement(length, rank, filled, chosen.first, tokens - chosen.tokens + k * length))
                rank += filled
            remaining -= each * filled
            rest = replace(
                chosen,
                count=filled,
                tokens=chosen.tokens - each * length,
                documents=chosen.documents - each,
                attention=chosen.attention - each * length * length,
            )
            unused = replace(chosen, first=chosen.first + filled, count=chosen.count - filled)
            open_bins += [b for b in (rest, unused) if b.count and b.tokens and b.documents and b.attention]
    return plan


class _WordIds(dict[bytes, bytes]):
    """Token ids of each word looked up, as little-endian 32-bit values; the tokenizer never joins words.

    The tokenizer parts letters from punctuation, so a word with marks after it takes the ids of both, and
    each word is merged once whatever follows it.  Plain letters go straight to the merges, which costs a third
    of a call that also normalizes and splits.
    Once full the table starts afresh, so memory stays bounded.
    """

    def __init__(self, tokenizer: Tokenizer, limit: int = 400_000) -> None:
        super().__init__()
        self.encode, self.merge, self.limit = tokenizer.encode_batch_fast, tokenizer.model.tokenize, limit

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(MARKS)
        letters = stem.decode().lower()
        if not (stem.isalpha() or (letters.isalpha() and max(letters) <= LAST_PLAIN_LETTER)):
            found = self.encode([word.decode()], add_special_tokens=False)[0].ids
            ids = pack(f"<{len(found)}I", *found)
        elif len(stem) < len(word):
            ids = self[stem] + self[word[len(stem) :]]
        else:
            if not letters.isascii():
                letters = letters.encode().decode("latin-1").translate(BYTE_LETTERS)
            found = [token.id for token in self.merge(letters)]
            ids = pack(f"<{len(found)}I", *found)
        if len(self) >= self.limit:
            self.clear()
        self[word] = ids
        return ids


@kept_by_worker
def _word_ids(tokenizer_file: str) -> _WordIds:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return _WordIds(Tokenizer.from_file(tokenizer_file))


def token_pieces(
    documents: DataFrame, tokens: int = SEQUENCE_TOKENS, tokenizer_dir: str | None = None, tokenizer: str = TOKENIZER_FILE
) -> DataFrame:
    """Token ids of every whole text, ended by id 0, cut only where longer than a sequence.

    One row per piece: doc_id, text_key, piece, start, length and ids.  A NULL text is empty and gives the
    end id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _word_ids(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], tokenizer)).__getitem__
        end = np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            rows: list[tuple[int, int, int, int]] = []
            found: list[bytes] = []
            for k, text in enumerate(batch.column("text").to_pylist()):
                raw = (text or "").encode()
                # The vocabulary is lower-case; only its special strings tell cases apart.
                found.append(b"".join(map(ids_of, (raw if b"<|" in raw else raw.lower()).split())) + end)
                n = len(found[-1]) // 4
                rows += [(k, piece, start, min(tokens, n - start)) for piece, start in enumerate(range(0, n, tokens))]
            columns = np.array(rows, dtype=np.int64).reshape(-1, 4).T
            at = pa.array(columns[0])
            # Pieces follow each other without gaps, so their lengths alone cut the ids of the whole batch.
            ends = np.concatenate(([0], np.cumsum(columns[3]))).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), dtype="<i4")))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(at),
                    batch.column("text_key").take(at),
                    pa.array(columns[1].astype(np.int32)),
                    *(pa.array(c) for c in columns[2:]),
                    ids,
                ],
                names=["doc_id", "text_key", "piece", "start", "length", "ids"],
            )

    rows = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(run, "doc_id long, text_key long, piece int, start long, length long, ids array<int>")


def pack_documents(
    documents: DataFrame,
    tokens: int = SEQUENCE_TOKENS,
    max_documents: int | None = None,
    max_attention: int | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pieces of all documents: their token ids, ``sequence_id`` and gapless ``offset`` in it.

    The ids of a sequence's pieces, joined by offset, are the training sequence.

    Capacities per sequence: ``tokens``, pieces (default: as many as tokens) and attention cost, the sum
    of squared lengths (default: that of one full piece).  A full piece must fit; otherwise it fails.
    """
    pieces = stored(token_pieces(documents, tokens, tokenizer_dir), "token-pieces")
    sizes = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = plan_sequences(sizes, tokens, max_documents, max_attention)
    schema = "length long, first_rank long, count long, first_sequence long, place long"
    places = documents.sparkSession.createDataFrame(plan, schema).withColumnRenamed("length", "place_length")

    # Rank within a length: place inside a hash bucket plus the sizes of the buckets before it.
    buckets = 32 + sum(sizes.values()) // BUCKET_PIECES
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_key", "piece"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    starts = starts.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    inside = Window.partitionBy("length", "bucket").orderBy("doc_id", "text_key", "piece")
    ranked = dealt.withColumn("inside", F.row_number().over(inside) - 1).join(starts, ["length", "bucket"])
    ranked = ranked.withColumn("rank", F.col("ahead") + F.col("inside"))
    # The plan's size depends on the sequence length alone, so it is always small enough to broadcast.
    own = (
        (F.col("length") == F.col("place_length"))
        & (F.col("rank") >= F.col("first_rank"))
        & (F.col("rank") < F.col("first_rank") + F.col("count"))
    )
    return ranked.join(F.broadcast(places), own).select(
        *("doc_id", "piece", "start", "length", "ids"),
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
        F.col("place").alias("offset"),
    )
