"""Rows are picked by key before anything is shuffled, and none is lost or repeated."""

from __future__ import annotations

from waitlens.operators.matching import rows_with_keys


def test_rows_with_keys_are_those_of_a_semi_join(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 1, "x"), ("a", 2, "y"), ("b", 1, "z"), (None, 1, "n")], "file string, line long, text string")
    keys = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), ("c", 9), (None, 1)], "file string, line long")
    found = rows_with_keys(rows, keys, ["file", "line"])
    assert found.columns == rows.columns
    assert sorted(map(tuple, found.collect())) == [("a", 1, "x"), ("a", 1, "x"), ("b", 1, "z")]
    assert rows_with_keys(rows, keys.limit(0), ["file", "line"]).isEmpty()


def test_every_key_of_many_is_found(spark):
    rows = spark.range(200_000)
    assert rows_with_keys(rows, rows.where("id % 7 = 0"), ["id"]).count() == -(-200_000 // 7)


def test_rows_without_a_key_go_before_the_join_that_shuffles(spark):
    rows, keys = spark.range(1000).selectExpr("id", "id % 10 as v"), spark.range(10)
    plan = rows_with_keys(rows, keys, ["id"])._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert len(joins) == 2 and "getbit" not in plan[: plan.index(joins[0]) + len(joins[0])] and "getbit" in plan
