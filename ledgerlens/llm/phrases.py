"""Phrases whose words belong together, counted in suffix subtrees of bounded size.

Every position of a text starts a suffix, cut to the longest phrase.  Suffixes with the same first two words
belong to one subtree.  The frequencies of these prefixes are counted first; they show which subtrees can hold a
frequent phrase at all, and how many of them fit a task's memory together.  Each group of subtrees is then built
on its own, and a phrase's count is the sum over the leaves below it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .bit_table import bit_table, in_table
from .corpus import stored
from .memo import forget_words
from .words import hash_words, mix, slices

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2_000
UNKNOWN_LANGUAGE = "und"
#: Suffixes in a group of subtrees; one takes about 150 bytes while its subtree is built.
GROUP_SUFFIXES = 2_000_000
#: Prefixes are assigned to groups by the last bits of their hash.
CLASSES = 1 << 16
#: Words that a task combines before it passes them on.
BUFFER_WORDS = 2_000_000

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_SPACED = bytes(0x20 if b in b" \t" + _BREAKS else b for b in range(256))
_BROKEN = bytes(0x0A if b in _BREAKS else 0x20 if b == 0x09 else b for b in range(256))
_SAME = bytes(range(256))
_BREAK = hash_words([b"\n"], _SAME)[0][0]
_STEP = np.uint64(0x2545F4914F6CDD1D)


def _texts(documents: DataFrame) -> DataFrame:
    language = F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE))
    return documents.select(language.alias("lang"), F.xxhash64(language).alias("lang_key"), "text")


def word_counts(documents: DataFrame) -> DataFrame:
    """lang, lang_key, word, code (its 64-bit hash) and n for every word of each language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        found: dict[tuple[str, int], Counter[bytes]] = defaultdict(Counter)

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, key), counts in found.items():
                words = list(counts)
                codes = hash_words([b" ".join(words)], _SAME)[0].view(np.int64)
                columns = [[lang] * len(words), [key] * len(words), pa.array(words).cast(pa.string()), codes, list(counts.values())]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["lang", "lang_key", "word", "code", "n"])
            found.clear()

        for batch in batches:
            for lang, key, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "lang_key", "text"))):
                words = (text or "").encode().lower().translate(_SPACED).split()
                if words:
                    found[lang, key].update(words)
            if sum(map(len, found.values())) > BUFFER_WORDS // 10:
                yield from flush()
        yield from flush()

    rows = _texts(documents).mapInArrow(run, "lang string, lang_key long, word string, code long, n long")
    return rows.groupBy("lang", "lang_key", "word", "code").agg(F.sum("n").alias("n"))


def _word_keys(langs: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(langs * _STEP + words)


def _pair_keys(langs: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Key of each word with the next one."""
    return mix((langs[:-1] * _STEP + words[:-1]) * _STEP + words[1:])


def _frequent_runs(batches: Iterator[pa.RecordBatch], table: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Language keys, word hashes and whether each word is frequent and no break, for many texts at once."""
    langs, words, size = [], [], 0
    for batch in batches:
        keys = batch.column("lang_key").to_numpy(zero_copy_only=False).view(np.uint64)
        texts = batch.column("text").to_pylist()
        raw = [((t or "") + "\n").encode().lower().translate(_BROKEN).replace(b"\n", b" \n ") for t in texts]
        for start, end in slices(raw):
            found, offsets = hash_words(raw[start:end], _SAME)
            langs.append(np.repeat(keys[start:end], np.diff(offsets)))
            words.append(found)
            size += len(found)
            if size >= BUFFER_WORDS:
                yield _marked(langs, words, table)
                langs, words, size = [], [], 0
    if size:
        yield _marked(langs, words, table)


def _marked(langs: list[np.ndarray], words: list[np.ndarray], table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lang, word = np.concatenate(langs), np.concatenate(words)
    return lang, word, (word != _BREAK) & in_table(table, _word_keys(lang, word))


def prefix_counts(documents: DataFrame, frequent_words: np.ndarray) -> DataFrame:
    """``key`` and ``n`` of all pairs of neighbouring frequent words."""
    shared = documents.sparkSession.sparkContext.broadcast(frequent_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, word, good in _frequent_runs(batches, shared.value):
            keys, n = np.unique(_pair_keys(lang, word)[good[:-1] & good[1:]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

    return _texts(documents).mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def group_prefixes(sizes: dict[int, int], budget: int) -> tuple[np.ndarray, np.ndarray]:
    """First group and number of groups of each prefix class, from the suffixes in it.

    Neighbouring classes fill a group up to the ``budget``.  A class beyond it gets groups of its own, over which
    its suffixes are spread.
    """
    first, groups = np.zeros(CLASSES, np.int64), np.ones(CLASSES, np.int64)
    group, filled = 0, 0
    for k in range(CLASSES):
        size = sizes.get(k, 0)
        if filled and filled + size > budget:
            group, filled = group + 1, 0
        first[k] = group
        if size > budget:
            groups[k] = -(-size // budget)
            group += int(groups[k])
        else:
            filled += size
    return first, groups


def _suffixes(
    documents: DataFrame, frequent_words: np.ndarray, frequent_pairs: np.ndarray, first: np.ndarray, groups: np.ndarray
) -> DataFrame:
    """Suffixes that begin with a frequent pair, cut at the first infrequent one, with their number.

    Each row holds all of a buffer's suffixes that belong to one group, ``MAX_WORDS`` hashes for each.
    """
    shared = documents.sparkSession.sparkContext.broadcast((frequent_words, frequent_pairs, first, groups))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_table, pair_table, first, groups = shared.value
        for lang, word, good in _frequent_runs(batches, word_table):
            pairs = _pair_keys(lang, word)
            linked = good[:-1] & good[1:] & in_table(pair_table, pairs)
            at = np.flatnonzero(linked)
            going = np.ones(len(at), bool)
            columns = [word[at]]
            whole = lang[at] * _STEP + word[at]
            padded, links = np.append(word, np.zeros(MAX_WORDS, np.uint64)), np.append(linked, np.zeros(MAX_WORDS, bool))
            for k in range(1, MAX_WORDS):
                going &= links[at + k - 1]
                columns.append(np.where(going, padded[at + k], np.uint64(0)))
                whole = whole * _STEP + columns[-1]
            whole, own, n = np.unique(mix(whole), return_index=True, return_counts=True)
            kind = (pairs[at[own]] % np.uint64(CLASSES)).astype(np.int64)
            group = first[kind] + (whole % groups[kind].astype(np.uint64)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            named, starts = np.unique(group[order], return_index=True)
            ends = np.append(starts, len(order)).astype(np.int32)
            words = np.stack([c[own][order].view(np.int64) for c in columns], axis=1).ravel()
            lists = [
                pa.ListArray.from_arrays(pa.array(e), pa.array(v))
                for e, v in (
                    (ends, groups[kind[order]] > 1),
                    (ends, lang[at[own]][order].view(np.int64)),
                    (ends * np.int32(MAX_WORDS), words),
                    (ends, n[order]),
                )
            ]
            yield pa.RecordBatch.from_arrays([pa.array(named), *lists], names=["group", "spread", "lang_key", "words", "n"])

    schema = "group long, spread array<boolean>, lang_key array<long>, words array<long>, n array<long>"
    return _texts(documents).mapInArrow(run, schema)


def _subtree_counts(suffixes: pa.Table, min_count: int) -> pa.Table:
    """Counts of all phrases of two words or more in one group of subtrees.

    Sorting puts the leaves below a phrase next to each other.  Where a prefix is spread over groups, rare
    phrases stay too, since other groups hold more of them.
    """

    def joined(name: str) -> np.ndarray:
        return suffixes.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)

    columns = [joined("lang_key"), *joined("words").reshape(-1, MAX_WORDS).T]
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    n, spread = joined("n")[order], joined("spread")[order]
    new = np.zeros(len(n), bool)
    new[:1] = True
    langs, phrases, counts = [], [], []
    for depth, column in enumerate(columns):
        new[1:] |= column[1:] != column[:-1]
        if depth < 2:
            continue
        starts = np.flatnonzero(new)
        total = np.add.reduceat(n, starts) if len(starts) else n[:0]
        keep = (column[starts] != 0) & ((total >= min_count) | spread[starts])
        starts = starts[keep]
        words = np.stack([c[starts] for c in columns[1 : depth + 1]], axis=1)
        ends = np.arange(0, words.size + 1, depth, dtype=np.int32)
        langs.append(columns[0][starts])
        phrases.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(words.ravel())))
        counts.append(total[keep])
    return pa.table({"lang_key": np.concatenate(langs), "words": pa.chunked_array(phrases), "n": np.concatenate(counts)})


def phrase_counts(documents: DataFrame, words: DataFrame, min_count: int = MIN_COUNT, budget: int = GROUP_SUFFIXES) -> DataFrame:
    """lang_key, words (hashes) and n of every phrase of 2 to ``MAX_WORDS`` words that occurs ``min_count`` times."""
    spark = documents.sparkSession
    often = words.where(F.col("n") >= min_count).select("lang_key", "code")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, code = (batch.column(c).to_numpy().view(np.uint64) for c in ("lang_key", "code"))
            yield pa.RecordBatch.from_arrays([pa.array(_word_keys(lang, code).view(np.int64))], names=["key"])

    word_table = bit_table(often.mapInArrow(keyed, "key long"))
    pairs = stored(prefix_counts(documents, word_table).where(F.col("n") >= min_count), "phrase-prefixes")
    sizes = pairs.groupBy(F.pmod("key", F.lit(CLASSES)).alias("kind")).agg(F.sum("n").alias("n")).collect()
    first, groups = group_prefixes({r.kind: r.n for r in sizes}, budget)
    suffixes = _suffixes(documents, word_table, bit_table(pairs), first, groups)
    counted = suffixes.groupBy("group").applyInArrow(
        lambda rows: _subtree_counts(rows, min_count), "lang_key long, words array<long>, n long"
    )
    return counted.groupBy("lang_key", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def find_phrases(documents: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, budget: int = GROUP_SUFFIXES) -> DataFrame:
    """The ``top`` phrases of every language: lang, rank, phrase, a, l, r, n and score.

    A-Z is lower-cased; phrases don't cross ``.,;:!?`` or line breaks.  ``a`` counts the phrase, ``l`` and ``r``
    its two parts at the cut that binds it least, and ``n`` all words of the language; the score is
    floor(1000 * a * n / (l * r)).  A phrase that only occurs inside one longer phrase is left out.  Ties go to
    the more frequent phrase, then to the first in byte order.  Texts without a language form one of their own;
    NULL and empty texts have no words.
    """
    words = stored(word_counts(documents), "word-counts")
    phrases = stored(phrase_counts(documents, words, min_count, budget), "phrase-counts")
    single = words.where(F.col("n") >= min_count).select("lang_key", F.array("code").alias("words"), "n")
    parts = phrases.unionByName(single)
    totals = words.groupBy("lang", "lang_key").agg(F.sum("n").alias("n"))

    # A longer phrase is at most as frequent as the words in it, so one more word on either side tells enough.
    longer = phrases.where(F.size("words") > 2).select(
        "lang_key", "n", F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))).alias("words")
    )
    own = phrases.join(longer, ["lang_key", "words", "n"], "left_anti").withColumnRenamed("n", "a")
    cuts = own.select("lang_key", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    for side, part in (("l", "slice(words, 1, k)"), ("r", "slice(words, k + 1, size(words) - k)")):
        known = parts.select("lang_key", F.col("words").alias("part"), F.col("n").alias(side))
        cuts = cuts.withColumn("part", F.expr(part)).join(known, ["lang_key", "part"]).drop("part")
    score = F.expr("(1000bd * a * n) div (cast(l as decimal(19, 0)) * r)")
    cuts = cuts.join(totals, "lang_key").withColumn("score", score)
    best = cuts.groupBy("lang", "lang_key", "words", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    best = best.select("lang", "lang_key", "words", "a", "cut.l", "cut.r", "n", "cut.score")
    best = best.withColumn("rank", F.rank().over(by_score)).where(F.col("rank") <= top)

    spelled = best.select("*", F.posexplode("words").alias("at", "code")).join(words.select("lang_key", "code", "word"), ["lang_key", "code"])
    phrase = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ")
    spelled = spelled.groupBy("lang", "words", "a", "l", "r", "n", "score").agg(phrase.alias("phrase"))
    place = F.row_number().over(by_score.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")
    return spelled.withColumn("rank", place).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
