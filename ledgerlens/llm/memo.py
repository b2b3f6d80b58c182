"""Values worked out once per distinct word and kept by a Python worker."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import lru_cache
from typing import Any
from weakref import WeakSet

import pyarrow as pa

_in_use: WeakSet[WordMemo] = WeakSet()
_loaded: list[Any] = []


def kept_by_worker(load: Callable[..., Any]) -> Callable[..., Any]:
    """Call ``load`` once per worker and arguments, until ``forget_words``."""
    kept = lru_cache(maxsize=2)(load)
    _loaded.append(kept)
    return kept


class WordMemo:
    """Word values from ``compute``, a function of a list of words; holds about ``limit`` words.

    Once full it starts afresh, so memory stays bounded while frequent words return at once.
    """

    def __init__(self, compute: Callable[[list[Any]], Iterable[Any]], limit: int = 300_000) -> None:
        self.compute, self.limit, self.values = compute, limit, {}
        _in_use.add(self)

    def lookup(self, words: list[Any]) -> list[Any]:
        values = self.values
        new = set(words).difference(values)
        if new:
            if len(values) + len(new) > self.limit:
                values.clear()
                new = set(words)
            new = list(new)
            values.update(zip(new, self.compute(new)))
        return [values[w] for w in words]


def forget_words() -> None:
    """Empty this worker's memos and drop loaded vocabularies, which an earlier job left, before a job that needs none."""
    for memo in _in_use:
        memo.values.clear()
    for kept in _loaded:
        kept.cache_clear()
    pa.default_memory_pool().release_unused()
