"""Repair the turn structure of conversations with the fewest edits, and keep an audit of them.

A repaired conversation is an optional system turn and then user and assistant turns by turns.  Each row is kept
(K), given another role (R) or deleted (D), and empty turns can be inserted (I).  The search goes row by row and
holds the cheapest edits for every role that can come last.  Edits that begin alike share their beginning: an edit
is a node that points to the one before it.  Nodes also know their ancestors 1, 2, 4, ... steps back and a hash of
all letters up to them, so that of two equally cheap audits the first in byte order is found in a few steps.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RETYPE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
NAMES = {"u": "user", "a": "assistant"}
#: Roles, by initial, that may follow the last one; "" is the start.  A conversation may end at the start or after "a".
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
_LEGAL = {"su", "ua", "au"}
_CHARACTER = re.compile("[^\x20\x09-\x0d]")
_BASE, _MODULUS = 0x5851F42D, (1 << 61) - 1
#: Conversations in a batch that a task returns.
BATCH_CONVERSATIONS = 500


class Audits:
    """Strings of edit letters that grow at their end and share their beginnings; node 0 is the empty one."""

    def __init__(self) -> None:
        self.letters, self.sizes, self.hashes, self.back = [""], [0], [0], [[]]

    def extend(self, node: int, letter: str) -> int:
        back, k = [node], 0
        while k < len(self.back[back[k]]):
            back.append(self.back[back[k]][k])
            k += 1
        self.letters.append(letter)
        self.sizes.append(self.sizes[node] + 1)
        self.hashes.append((self.hashes[node] * _BASE + ord(letter)) % _MODULUS)
        self.back.append(back)
        return len(self.letters) - 1

    def spell(self, node: int) -> str:
        out = []
        while node:
            out.append(self.letters[node])
            node = self.back[node][0]
        return "".join(reversed(out))

    def _same(self, a: int, b: int) -> bool:
        """Whether two audits of equal hashes are really equal, compared back to where they part."""
        while a != b:
            if self.letters[a] != self.letters[b]:
                return False
            a, b = self.back[a][0], self.back[b][0]
        return True

    def less(self, a: int, b: int) -> bool:
        """Whether ``a`` comes before ``b`` in byte order."""
        first, second = a, b
        for node, size in ((0, self.sizes[b]), (1, self.sizes[a])):
            at = (first, second)[node]
            while self.sizes[at] > size:
                at = self.back[at][(self.sizes[at] - size).bit_length() - 1]
            first, second = (at, second) if node == 0 else (first, at)
        if self.hashes[first] == self.hashes[second]:
            if self._same(first, second):
                return self.sizes[a] < self.sizes[b]
            return self.spell(a) < self.spell(b)
        for k in range(len(self.back[first]) - 1, -1, -1):
            if k < len(self.back[first]) and self.hashes[self.back[first][k]] != self.hashes[self.back[second][k]]:
                first, second = self.back[first][k], self.back[second][k]
        if self._same(self.back[first][0], self.back[second][0]):
            return self.letters[first] < self.letters[second]
        return self.spell(a) < self.spell(b)


def cheapest_edits(rows: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair; rows are role initial, must go, and truncated."""
    audits = Audits()
    best: dict[str, tuple[int, int]] = {"": (0, 0)}

    def offer(found: dict[str, tuple[int, int]], last: str, cost: int, before: int, letter: str) -> bool:
        old = found.get(last)
        if old and old[0] < cost:
            return False
        node = audits.extend(before, letter)
        if old and old[0] == cost and not audits.less(node, old[1]):
            return False
        found[last] = (cost, node)
        return True

    def insert(found: dict[str, tuple[int, int]]) -> None:
        todo = sorted(found, key=lambda last: found[last][0])
        while todo:
            last = todo.pop(0)
            cost, node = found[last]
            after = FOLLOWS[last][-1]
            if offer(found, after, cost + INSERT_COST, node, "I"):
                todo.append(after)

    insert(best)
    for initial, must_go, truncated in rows:
        found: dict[str, tuple[int, int]] = {}
        for last, (cost, node) in best.items():
            offer(found, last, cost + DELETE_COST, node, "D")
            if not must_go:
                for after in FOLLOWS[last]:
                    if after == initial:
                        offer(found, after, cost + truncated * TRUNCATED_COST, node, "K")
                    elif after in NAMES:
                        offer(found, after, cost + truncated * TRUNCATED_COST + RETYPE_COST, node, "R")
        insert(found)
        best = found
    (cost, node), other = best.get("", (None, 0)), best.get("a")
    if cost is None or other and (other[0] < cost or other[0] == cost and audits.less(other[1], node)):
        cost, node = other
    return cost, audits.spell(node)


def apply_edits(audit: str, rows: list[tuple[str, str]]) -> list[dict[str, str]]:
    """The repaired turns: ``rows`` (role, text) after the edits of ``audit``."""
    out: list[dict[str, str]] = []
    last, left = "", iter(rows)
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(left)
        if letter == "D":
            continue
        role = role if letter == "K" else NAMES[FOLLOWS[last][-1]]
        last = role[:1]
        out.append({"role": role, "text": text})
    return out


def repair(rows: list[tuple[int | None, str, str]]) -> tuple:
    """Faults, cost, audit and repaired turns of one conversation's rows (turn, role, text) in order."""
    seen: set[tuple[str, str]] = set()
    faults, marked = {"blank": 0, "duplicate": 0, "truncated": 0}, []
    for _, role, text in rows:
        characters = _CHARACTER.findall(text[-1:]) or _CHARACTER.findall(text)
        fault = (
            "blank" if not characters
            else "duplicate" if (role, text) in seen
            else "truncated" if characters[-1] not in ".!?"
            else None
        )
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        marked.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[0] + b[0] not in _LEGAL for a, b in zip(marked, marked[1:]))
    cost, audit = cheapest_edits(marked)
    return gaps, *faults.values(), illegal, cost, audit, apply_edits(audit, [r[1:] for r in rows])


_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        ("audit", pa.string()),
        ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
    ]
)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Per conv_id: gaps, blank, duplicate, truncated, illegal, cost, audit and the repaired ``turns``.

    Rows are taken by turn (none first), then role and text; further columns are ignored.  ``gaps`` counts missing
    turn numbers, ``illegal`` neighbours whose roles don't follow each other.  A row has one fault at most: blank,
    else duplicate (an earlier row has its role and text), else truncated (no end mark).  Blank rows and
    duplicates always go.  A NULL role or text is empty, and rows without a conv_id form one conversation.

    All rows of a conversation meet in one task, since its repaired form is one value; no more than one
    conversation and the results of a batch are held at once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        rows: list[tuple[int | None, str, str]] = []
        current: int | None = None
        for batch in batches:
            for conv_id, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and conv_id != current:
                    done.append((current, *repair(rows)))
                    rows = []
                    if len(done) >= BATCH_CONVERSATIONS:
                        yield pa.RecordBatch.from_pylist([dict(zip(_SCHEMA.names, d)) for d in done], _SCHEMA)
                        done = []
                current = conv_id
                rows.append((turn, role, text))
        if rows:
            done.append((current, *repair(rows)))
        yield pa.RecordBatch.from_pylist([dict(zip(_SCHEMA.names, d)) for d in done], _SCHEMA)

    order = ["conv_id", "turn", "role", "text"]
    rows = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    )
    schema = (
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "turns array<struct<role:string,text:string>>"
    )
    return rows.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(run, schema)
