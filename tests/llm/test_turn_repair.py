"""Conversation repair against a search over all edit sequences, on made-up turns."""

from __future__ import annotations

import re
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm.turn_repair import Audits, apply_edits, cheapest_edits, repair_conversations

COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}


def brute_edits(rows: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cheapest valid edit sequence, from all sequences with at most two insertions per gap."""
    found = {(0, "", "")}
    for k in range(len(rows) + 1):
        found = {(c + 2 * len(i), a + "I" * len(i), r + i) for c, a, r in found for i in ("", "u", "a", "ua", "au")}
        if k < len(rows):
            initial, must_go, truncated = rows[k]
            step = {(c + 3, a + "D", r) for c, a, r in found}
            if not must_go:
                step |= {(c + truncated, a + "K", r + initial) for c, a, r in found}
                step |= {(c + 2 + truncated, a + "R", r + to) for c, a, r in found for to in "ua"}
            found = {x for x in step if re.fullmatch("s?(ua)*u?", x[2])}
    return min((c, a) for c, a, r in found if re.fullmatch("(s?(ua)+)?", r))


def test_cheapest_edits_equal_a_search_over_all(spark):
    rng = np.random.default_rng(11)
    for _ in range(250):
        rows = [(str(rng.choice(list("sua "))), bool(rng.random() < 0.2), bool(rng.random() < 0.3)) for _ in range(rng.integers(0, 6))]
        rows = [(i, gone, cut and not gone) for i, gone, cut in rows]
        assert cheapest_edits(rows) == brute_edits(rows), rows


def test_audits_compare_like_strings(monkeypatch):
    def check() -> None:
        audits, known = Audits(), {"": 0}
        for text in ("".join(t) for n in range(1, 6) for t in product("DK", repeat=n)):
            known[text] = audits.extend(known[text[:-1]], text[-1])
        known |= {t + "I": audits.extend(node, "I") for t, node in list(known.items())}
        for a, b in product(known, repeat=2):
            assert audits.less(known[a], known[b]) == (a < b), (a, b)

    check()
    monkeypatch.setattr("ledgerlens.llm.turn_repair._MODULUS", 3)  # nearly all hashes collide
    check()


def test_long_conversation_and_its_turns(spark):
    rows = [(("assistant", "user")[k % 2], f"turn {k}.") for k in range(20_001)]
    cost, audit = cheapest_edits([(r[:1], False, False) for r, _ in rows])
    assert (cost, audit) == (2, "I" + "K" * 20_001)
    assert [t["role"] for t in apply_edits(audit, rows)][:3] == ["user", "assistant", "user"]


def test_faults_order_and_odd_rows(spark):
    schema = "conv_id int, turn int, role string, text string, cost int, audit string"
    rows = [
        (1, 3, "assistant", "Fine.", 0, "x"),
        (1, 0, "system", "Be kind.", 0, None),
        (1, 1, "user", "Hello there", 0, None),
        (1, 1, "user", "Hello there", 0, None),
        (1, 6, "assistant", " \n", 0, None),
        (2, None, None, None, 0, None),
        (None, 1, "user", "Who? ", 0, None),
        (3, 5, "user", "a?", 0, None),
        (3, 5, "assistant", "b.\t", 0, None),
    ]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, schema)).collect()}
    assert tuple(found[1])[1:8] == (3, 1, 1, 1, 2, 7, "KKDKD")
    assert [tuple(t) for t in found[1].turns] == [("system", "Be kind."), ("user", "Hello there"), ("assistant", "Fine.")]
    assert tuple(found[2])[1:] == (0, 1, 0, 0, 0, 3, "D", [])
    assert tuple(found[None])[1:8] == (0, 0, 0, 0, 0, 2, "KI")
    assert tuple(found[3])[1:8] == (0, 0, 0, 0, 0, 4, "IKKI")
    assert repair_conversations(spark.createDataFrame([], schema)).agg(F.count("*")).first()[0] == 0
