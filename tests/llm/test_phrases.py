"""Phrase counts and scores against a plain count of all word windows, on made-up texts."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm.phrases import find_phrases, group_prefixes

from .brute import lower_ascii

SCHEMA = "doc_id long, text string, lang string, n long, word string"


def brute_phrases(rows: list[tuple[str | None, str | None]], least: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", lower_ascii(text or "")):
            words = re.findall("[^ \t]+", piece)
            own.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        n = sum(c for w, c in own.items() if len(w) == 1)
        frequent = {w: c for w, c in own.items() if c >= least and len(w) > 1}
        inside = {w[i:j] for w in frequent for i in range(len(w)) for j in range(i + 2, len(w) + 1) if j - i < len(w) and frequent[w] >= own[w[i:j]]}
        scored = []
        for w, a in frequent.items():
            if w not in inside:
                score, k = min((1000 * a * n // (own[w[:k]] * own[w[k:]]), k) for k in range(1, len(w)))
                scored.append((-score, -a, " ".join(w).encode(), own[w[:k]], own[w[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows() -> list[tuple[str | None, str | None]]:
    """Texts from few words, so that many phrases repeat, with breaks, capitals, one hot phrase and odd rows."""
    rng = np.random.default_rng(3)
    vocabulary = ["the", "The", "of", "é", "Éa", "new", "york", "a b", "city,", "end.", "x\ty", "hot\x0bcold", "z", "in", "on", "by"]
    weights = 1 / np.arange(1, len(vocabulary) + 1)
    out = [(" ".join(rng.choice(vocabulary, 80, p=weights / weights.sum())), ["en", "fr", None][k % 3]) for k in range(60)]
    return [*out, ("so it goes and ends " * 50, "en"), (None, "en"), ("", None), (" .,; \n", "de"), ("one", "es"), ("one", "es"), ("w " * 9, None)]


@pytest.mark.parametrize(("least", "top", "budget"), [(5, 2_000, 2_000_000), (3, 40, 60)])
def test_phrases_equal_a_count_of_all_windows(spark, rows, least, top, budget):
    documents = spark.createDataFrame([(k, t, lang, 0, "extra") for k, (t, lang) in enumerate(rows)], SCHEMA).repartition(4)
    found = sorted(tuple(r) for r in find_phrases(documents, least, top, budget).collect())
    expected = brute_phrases(rows, least, top)
    assert len(expected) > 40
    assert found == expected


def test_no_rows(spark):
    assert find_phrases(spark.createDataFrame([], SCHEMA)).count() == 0


def test_groups_keep_to_the_budget():
    first, groups = group_prefixes({0: 4, 1: 5, 2: 3, 9: 25, 10: 1}, 10)
    assert first[[0, 1, 2, 9, 10]].tolist() == [0, 0, 1, 2, 5]
    assert groups[[0, 1, 2, 9, 10]].tolist() == [1, 1, 1, 3, 1]
