"""The last row per key: which one it is, and that whole rows are not sorted before they are chosen."""

from kindling.operators.incremental import last_row_per_key


def test_rows_are_chosen_by_position_first(spark):
    rows = spark.createDataFrame([("a", 1, "first"), ("a", 2, "last"), ("a", 2, "last"), (None, None, "bare"), ("b", 1, None)], "k string, n int, payload string")
    latest = last_row_per_key(rows, ["k"], ["n"], count="copies")
    plan = latest._jdf.queryExecution().executedPlan().toString().splitlines()
    assert sorted(map(tuple, latest.collect()), key=str) == [("a", 2, "last", 3), ("b", 1, None, 1), (None, None, "bare", 1)]
    join = next((i for i, line in enumerate(plan) if "Join" in line), -1)
    assert join > 0 and not any("partial_max" in line and "payload" in line for line in plan[join:])


def test_keys_can_be_left_out_by_their_last_position(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("b", 2, "z"), ("c", None, "w")], "k string, n int, v string")
    got = last_row_per_key(rows, ["k"], ["n"], needed=lambda last: last.where("last.order0 > 2 OR last.order0 IS NULL"))
    assert sorted(tuple(row) for row in got.collect() if row.n is not None) == [("a", 3, "y")]
    assert got.count() == 2
