"""Grouped prefix join against a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.llm.ngram_join import similar_documents

from . import brute

SCHEMA = "doc_id long, text string, node string, n long"


def edited(words: list[str], rng: np.random.Generator, changes: int) -> str:
    out = list(words)
    for at in rng.integers(0, len(out), changes):
        out[at] = f"w{rng.integers(1 << 30)}"
    return " ".join(out)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Copies with few and many changes, chains of copies, shared passages, short, empty and long texts."""
    rng = np.random.default_rng(5)
    def plain(n: int) -> list[str]:
        return [f"v{k}" for k in rng.integers(0, 400, n)]

    out: list[str | None] = [None, "", " \n", "one", "ONE", "one two three four", "a b c d e", "a b c d e f", "a b c d e f g", "x " * 40]
    passage = " ".join(plain(60))
    for k in range(12):
        base = plain(int(rng.integers(20, 200)))
        out += [" ".join(base), " ".join(base)] + [edited(base, rng, int(c)) for c in rng.integers(0, 5, 12)]
        out += [passage + " " + " ".join(plain(int(n))) for n in rng.integers(1, 40, 6)]
    chain = plain(120)
    for _ in range(10):
        chain = edited(chain, rng, 2).split()
        out.append(" ".join(chain))
    out += [" ".join(plain(20_000))]
    return dict(enumerate(out))


def test_components_equal_a_comparison_of_all_pairs(spark, texts):
    documents = spark.createDataFrame([(k, t, "extra", 0) for k, t in texts.items()], SCHEMA).repartition(5)
    found = {r.doc_id: r for r in similar_documents(documents).collect()}
    expected = brute.similar_components(texts)
    assert {k: r.component_id for k, r in found.items()} == expected
    assert {k: r.n_shingles for k, r in found.items()} == {k: len(brute.shingle_set(t)) for k, t in texts.items()}
    assert len(set(expected.values())) < len(expected) - 100


def test_no_rows_repeated_rows_and_rows_without_an_id(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    text = "the same ten words stand in each of these rows"
    rows = [(None, text, None, None), (7, text, None, None), (7, text, None, None), (None, "alone", None, None), (9, None, None, None)]
    found = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in found) == [(0, 1, 0), (0, 6, 7), (7, 6, 7), (7, 6, 7), (9, 0, 9)]
