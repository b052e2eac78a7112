"""Checks catch planted faults; the table store refuses bad keys and keeps the old version."""

import pytest

from kindling.operators.quality import (
    QualityCheckFailed,
    check_primary_key,
    enforce_key,
    raise_on_failures,
    source_freshness,
)
from kindling.plans.quality_suite import star_checks
from kindling.plans.warehouse import Star
from kindling.sources.store import TableStore, WriteRefused


def planted_star(spark):
    # A star with one fault of every kind, made up for the test.
    dim_time = spark.createDataFrame(
        [(20240101, "2024-01-01"), (20240101, "2024-01-02"), (None, "2024-01-03")], "time_key int, date_day string"
    )
    dim_district = spark.createDataFrame([("k1", "1"), ("k2", None)], "district_key string, district_name string")
    dim_battalion = spark.createDataFrame([("b1", "B01"), ("b1", "B01x")], "battalion_key string, battalion_name string")
    fact = spark.createDataFrame(
        [("1", 0, 20240101, "k1", "b1"), ("1", 0, 20240101, "k1", "b1"), ("2", 0, 20990101, "k9", "b1"), ("3", None, None, None, "b1")],
        "incident_number string, exposure_number int, incident_time_key int, district_key string, battalion_key string",
    )
    return Star(fact, dim_time, dim_district, dim_battalion)


def test_suite_counts_each_planted_fault(spark):
    results = {(r.model, r.check, r.column): r.failures for r in star_checks(spark, planted_star(spark)).collect()}
    assert len(results) == 19
    assert results[("dim_battalion", "unique", "battalion_key")] == 1
    assert results[("dim_district", "not_null", "district_name")] == 1
    assert results[("dim_time", "unique", "time_key")] == 1
    assert results[("dim_time", "not_null", "time_key")] == 1
    assert results[("fct_fire_incidents", "not_null", "exposure_number")] == 1
    assert results[("fct_fire_incidents", "relationships", "incident_time_key")] == 1
    assert results[("fct_fire_incidents", "relationships", "district_key")] == 1
    assert results[("fct_fire_incidents", "unique_combination", "incident_number,exposure_number")] == 1
    assert results[("dim_time", "unique", "date_day")] == 0
    with pytest.raises(QualityCheckFailed):
        raise_on_failures(star_checks(spark, planted_star(spark)))


def test_primary_key_check_groups_null_and_repeated_keys(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("b", None), (None, 2), ("c", 3)], "k1 string, k2 int")
    got = {(r.k1, r.k2, r.problem, r.rows) for r in check_primary_key(df, ["k1", "k2"]).collect()}
    assert got == {("a", 1, "repeated_key", 2), ("b", None, "null_key", 2), (None, 2, "null_key", 1)}


def test_store_refuses_bad_keys_and_keeps_current_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    good = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    first = store.publish("t", good, validate=lambda df: enforce_key(df, ["k"]))
    bad = spark.createDataFrame([("a", 1), ("a", 2)], "k string, v int")
    with pytest.raises(WriteRefused):
        store.publish("t", bad, validate=lambda df: enforce_key(df, ["k"]))
    assert store.current_path("t") == first
    assert sorted(tuple(r) for r in store.read("t").collect()) == [("a", 1), ("b", 2)]
    second = store.publish("t", good.where("k = 'a'"))
    assert second != first and store.read("t").count() == 1
    assert store.create_empty("t", "k string, v int") is False
    assert store.create_empty("u", "k string, v int") is True and store.read("u").count() == 0


def test_source_freshness_ages_newest_stamp(spark):
    df = spark.createDataFrame([("2025-06-30 23:00:00",), (None,)], "s string").selectExpr("cast(s as timestamp_ntz) as stamp")
    row = source_freshness(df, "stamp", "2025-07-01 00:00:00").first()
    assert row.age_seconds == 3600
    empty = source_freshness(df.where("false"), "stamp", "2025-07-01 00:00:00").first()
    assert empty.max_loaded_at is None and empty.age_seconds is None
