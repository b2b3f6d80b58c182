"""Language identification by unigram pieces, summed over all ways to split a word.

Every language has a probability for each piece of a fixed vocabulary.  A word's likelihood is the
sum over all its segmentations into pieces, found by a forward pass; a text's likelihood is the
product over its words.  The probabilities are learned by expectation-maximisation from words of
labelled documents.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_id
from .corpus import stored
from .memo import WordMemo

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
UNDETERMINED = "und"
#: Training reads at most this many labelled documents of each language, drawn by a hash of their id over all of them,
SAMPLE_DOCUMENTS = 4_000
#: and at most this many of their most frequent words, again of each language.
SAMPLE_WORDS = 100_000
ROUNDS = 3
#: Probability of a single character that no piece or no training word has.
FLOOR = 1e-7
_WORDS = re.compile(r"[^\W\d_]+")
_TINY = 1e-200
#: Likelihoods of shorter words can't leave the range of floats.
LONG_WORD = 30
#: Texts whose words are looked up together.
TEXTS_AT_ONCE = 200

Pieces = dict[str, tuple[float, ...]]


@lru_cache(maxsize=2)
def vocabulary(model_file: str) -> tuple[str, ...]:
    """Pieces of letters, with a leading mark where a word begins."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = (model.id_to_piece(i) for i in range(model.vocab_size()))
    return tuple(p for p in pieces if p.removeprefix(SPACE).isalpha() and p == p.lower())


def _edges(word: str, pieces: Pieces, longest: int, unknown: tuple[float, ...]) -> list[list[tuple[int, tuple[float, ...]]]]:
    """Per end position, the pieces that end there: start and probability under every language."""
    out = []
    for end in range(1, len(word) + 1):
        here = [(start, p) for start in range(max(0, end - longest), end) if (p := pieces.get(word[start:end]))]
        if not here or here[-1][0] != end - 1:
            here.append((end - 1, unknown))
        out.append(here)
    return out


def word_scores(word: str, pieces: Pieces, longest: int, languages: int) -> list[float]:
    """Log-likelihood of a word under every language, over all segmentations."""
    reached, scale = [[1.0] * languages], 0.0
    for here in _edges(word, pieces, longest, (FLOOR,) * languages):
        total = [0.0] * languages
        for start, p in here:
            total = [t + a * b for t, a, b in zip(total, reached[start], p)]
        reached.append(total)
        if max(total) < _TINY:  # long words: keep the last sums in range
            reached[-longest:] = [[x / _TINY for x in row] for row in reached[-longest:]]
            scale += log(_TINY)
    return [scale + log(max(x, 1e-300)) for x in reached[-1]]


def _expected_pieces(word: str, pieces: Pieces, longest: int, language: int, languages: int) -> dict[str, float]:
    """Expected uses of each piece in a word under one language (forward and backward sums)."""
    edges = _edges(word, pieces, longest, (FLOOR,) * languages)
    n = len(word)
    ahead, back = [1.0] + [0.0] * n, [0.0] * n + [1.0]
    for end, here in enumerate(edges, 1):
        ahead[end] = sum(ahead[start] * p[language] for start, p in here)
    for end in range(n, 0, -1):
        for start, p in edges[end - 1]:
            back[start] += p[language] * back[end]
    if ahead[n] <= 0:
        return {}
    return {
        word[start:end]: ahead[start] * p[language] * back[end] / ahead[n]
        for end, here in enumerate(edges, 1)
        for start, p in here
    }


def _sample_words(labelled: DataFrame, documents: int, words: int) -> DataFrame:
    """Lower-case words with their counts per language, from a bounded sample of each language's documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[tuple[str, str], int] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                for word in _WORDS.findall(text.lower()):
                    if len(word) <= 40:
                        counts[lang, word] = counts.get((lang, word), 0) + 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([k[0] for k in counts], pa.string()),
                    pa.array([SPACE + k[1] for k in counts], pa.string()),
                    pa.array(counts.values(), pa.int64()),
                ],
                names=["lang", "word", "n"],
            )

    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    # A draw of about twice the number needed comes first, so that no language is sorted as a whole.
    sizes = known.groupBy("lang").agg(F.count("*").alias("size"))
    drawn = known.select("lang", "doc_id").join(F.broadcast(sizes), "lang")
    drawn = drawn.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30) * F.col("size") < 2 * documents + 100)
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = drawn.withColumn("at", F.row_number().over(by_hash)).where(F.col("at") <= documents)
    chosen = chosen.select("lang", "doc_id").distinct()
    sample = known.join(F.broadcast(chosen), ["lang", "doc_id"], "left_semi").select("lang", "text")
    counts = sample.mapInArrow(run, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    return counts.withColumn("at", F.row_number().over(by_count)).where(F.col("at") <= words).drop("at")


def learn_pieces(
    labelled: DataFrame,
    model_file: str,
    documents: int = SAMPLE_DOCUMENTS,
    words: int = SAMPLE_WORDS,
    rounds: int = ROUNDS,
) -> tuple[list[str], Pieces]:
    """Languages and their piece probabilities, learned from ``lang`` and ``text`` of ``labelled``."""
    sample = stored(_sample_words(labelled, documents, words).repartition(16), "language-words")
    languages = sorted(r.lang for r in sample.select("lang").distinct().collect())
    count = len(languages)
    start = 1 / max(len(vocabulary(model_file)), 1)
    pieces: Pieces = {p: (start,) * count for p in vocabulary(model_file)}
    for _ in range(rounds if languages else 0):
        shared = sample.sparkSession.sparkContext.broadcast(pieces)
        longest = max(map(len, pieces))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            uses: dict[tuple[int, str], float] = {}
            for batch in batches:
                for lang, word, n in zip(*(batch.column(c).to_pylist() for c in ("lang", "word", "n"))):
                    k = languages.index(lang)
                    for piece, use in _expected_pieces(word, shared.value, longest, k, count).items():
                        uses[k, piece] = uses.get((k, piece), 0.0) + n * use
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([k[0] for k in uses], pa.int32()),
                    pa.array([k[1] for k in uses], pa.string()),
                    pa.array(uses.values(), pa.float64()),
                ],
                names=["k", "piece", "uses"],
            )

        # At most one row per language and piece of the fixed vocabulary, or single character.
        found = sample.mapInArrow(run, "k int, piece string, uses double").groupBy("k", "piece").agg(F.sum("uses"))
        table: dict[str, list[float]] = {}
        for k, piece, uses in found.collect():
            table.setdefault(piece, [0.0] * count)[k] = uses
        totals = [sum(row[k] for row in table.values()) or 1.0 for k in range(count)]
        pieces = {p: tuple(max(u / t, FLOOR / 100) for u, t in zip(row, totals)) for p, row in table.items()}
    return languages, pieces


class PieceModel:
    """Scores many words at once: words of one length take each step of the forward pass together."""

    def __init__(self, languages: int, pieces: Pieces) -> None:
        self.languages, self.pieces = languages, pieces
        self.longest = max(map(len, pieces), default=1)
        self.rows = {piece: row for row, piece in enumerate(pieces, 2)}
        # Row 0 is no piece, row 1 a character that is none.
        self.chances = np.array([(0.0,) * languages, (FLOOR,) * languages, *pieces.values()])

    def scores(self, words: list[str]) -> list[bytes]:
        """Log-likelihoods of each word as 64-bit floats, one per language; none without a letter."""
        found = dict.fromkeys(words, b"")
        by_length: dict[int, list[str]] = {}
        for word in words if self.languages else ():
            if len(word) >= LONG_WORD:
                own = word_scores(SPACE + word, self.pieces, self.longest, self.languages)
                found[word] = np.array(own).tobytes() if any(map(str.isalpha, word)) else b""
            elif any(map(str.isalpha, word)):
                by_length.setdefault(len(word), []).append(word)
        for same in by_length.values():
            found.update(zip(same, (row.tobytes() for row in self._forward([SPACE + w for w in same]))))
        return [found[w] for w in words]

    def _forward(self, words: list[str]) -> np.ndarray:
        reached = np.zeros((len(words[0]) + 1, len(words), self.languages))
        reached[0] = 1.0
        row = self.rows.get
        for end in range(1, len(reached)):
            for start in range(max(0, end - self.longest), end):
                none = int(start == end - 1)
                reached[end] += reached[start] * self.chances[[row(w[start:end], none) for w in words]]
        return np.log(reached[-1])


#: The word scores of the model in use, kept by a Python worker from one task to the next.
_tables: dict[str, WordMemo] = {}


def _word_table(name: str, languages: int, pieces: Pieces) -> WordMemo:
    if name not in _tables:
        _tables.clear()
        _tables[name] = WordMemo(PieceModel(languages, pieces).scores)
    return _tables[name]


def identify_languages(
    documents: DataFrame, labelled: DataFrame, tokenizer_dir: str | None = None, model: str = MODEL_FILE
) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, its share of the likelihood over all languages.

    Only ``text`` is read of ``documents``.  A text without letters, a NULL text, or an empty
    training set give ``und`` with score 0.  The vocabulary is a model file in ``tokenizer_dir`` (default:
    TOKENIZER_DIR).
    """
    languages, pieces = learn_pieces(labelled, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], model))
    shared, name = documents.sparkSession.sparkContext.broadcast(pieces), run_id()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _word_table(name, len(languages), shared.value)
        for batch in batches:
            names, scores = [], []
            texts = batch.column("text").to_pylist()
            for first in range(0, len(texts), TEXTS_AT_ONCE):
                words = [_WORDS.findall((t or "").lower()) for t in texts[first : first + TEXTS_AT_ONCE]]
                found = table.lookup([w for own in words for w in own])
                end = 0
                for own in words:
                    start, end = end, end + len(own)
                    rows = np.frombuffer(b"".join(found[start:end])).reshape(-1, max(len(languages), 1))
                    if not len(rows):
                        names.append(UNDETERMINED)
                        scores.append(0.0)
                        continue
                    total = rows.sum(axis=0)
                    best = int(total.argmax())
                    names.append(languages[best])
                    scores.append(float(1 / np.exp(np.maximum(total - total[best], -700)).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
