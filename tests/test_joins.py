"""Joins of many rows to a table with unique keys."""

from __future__ import annotations

from ledgerlens.operators.joins import join_split


def test_split_join_does_not_sort_the_rows(spark, capsys):
    rows = spark.range(1000).selectExpr("id % 7 AS k", "id AS v")
    joined = join_split(rows, spark.range(5).selectExpr("id AS k", "id * 10 AS w"), "k", parts=20)
    joined.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    expected = [(i % 7, i, i % 7 * 10) for i in range(1000) if i % 7 < 5]
    assert sorted(map(tuple, joined.select("k", "v", "w").collect())) == sorted(expected)
