"""Versions of incidents over time, and repair of what loads passed over, on made-up rows."""

from datetime import datetime

from pyspark.sql import functions as F

from kindling.plans.history import incident_history, repair_raw
from kindling.plans.incident_schema import FEED_COLUMNS, LOAD_STAMP, RAW_COLUMNS, raw_type
from kindling.plans.ingest import POSITION

SCHEMA = "incidentnumber string, exposurenumber int, city string, data_as_of timestamp_ntz, source_file string, source_line long"


def _day(day):
    return day and datetime(2025, 1, day)


def _table(spark, rows, columns):
    given = spark.createDataFrame([(number, 0, city, _day(day), file, line) for number, city, day, file, line in rows], SCHEMA)
    return given.select(*[F.col(c) if c in given.columns else F.lit(None).cast(raw_type(c)).alias(c) for c in columns])


def test_versions(spark):
    raw = _table(spark, [("A", "Port", 3, None, None), ("B", None, 1, None, None), ("C", "Port", None, None, None)], RAW_COLUMNS)
    feed = [
        ("A", "Port", 5, "f1", 1),  # no change since the stored row
        ("A", "Alder", 7, "f1", 2),
        ("A", "Port", 9, "f2", 1),  # an earlier value comes back
        ("A", "Mill", 1, "f3", 1),  # a late row
        ("B", "lost", 1, "f1", 3),  # same change time: the later line counts, and the feed before the stored row
        ("B", "Mill", 1, "f1", 4),
        (None, "Port", 1, "f1", 5),
        ("C", "Port", None, "f1", 6),
    ]
    got = incident_history(raw, _table(spark, feed, [*FEED_COLUMNS, *POSITION])).collect()
    assert sorted((r.incident_number, r.version, r.city_name, r.valid_from, r.valid_to, r.is_current) for r in got) == [
        ("A", 1, "Mill", _day(1), _day(3), False),
        ("A", 2, "Port", _day(3), _day(7), False),
        ("A", 3, "Alder", _day(7), _day(9), False),
        ("A", 4, "Port", _day(9), None, True),
        ("B", 1, "Mill", _day(1), None, True),
    ]


def test_repair(spark):
    raw = _table(spark, [("A", "old", 3, None, None), ("B", "kept", 5, None, None), ("C", "undated", None, None, None), ("D", "alone", 1, None, None)], RAW_COLUMNS)
    feed = [("A", "new", 4, "f1", 1), ("A", "older", 2, "f2", 1), ("B", "same time", 5, "f1", 2), ("C", None, 1, "f1", 3), ("E", "first", 2, "f1", 4), ("E", "second", 2, "f1", 5), ("F", "undated", None, "f1", 6)]
    rows = _table(spark, feed, [*FEED_COLUMNS, *POSITION])
    repaired = repair_raw(raw, rows, "2025-02-01 00:00:00")
    expected = {"A": "new", "B": "kept", "C": None, "D": "alone", "E": "second"}
    assert {r.incidentnumber: r.city for r in repaired.collect()} == expected
    assert repaired.where(F.col(LOAD_STAMP).isNotNull()).count() == 3
    assert repair_raw(repaired, rows, "2025-03-01 00:00:00").where(F.year(LOAD_STAMP).isNotNull() & (F.month(LOAD_STAMP) == 3)).count() == 0
