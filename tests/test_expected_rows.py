"""Reports and audits over a few incidents that are made up for the test, with the rows they have to give."""

import datetime

import pytest

from kindling import jobs
from kindling.plans.incident_schema import FEED_COLUMNS, RAW_COLUMNS, raw_type

# Key, date, district, battalion, situation, alarm, arrival, load stamp.
RAW = [
    ("240000001", 0, "2024-01-05", "10", "B01", "Fire", "2024-01-05 10:00:00", "2024-01-05 10:04:00", "2025-01-01 00:00:00"),
    ("240000001", 1, "2024-01-05", "10", "B01", "fire", "2024-01-05 10:00:00", "2024-01-05 10:02:00", "2025-01-01 00:00:00"),
    ("240000002", 0, "2024-02-01", "2", "B01", "Fire", "2024-02-01 10:00:00", "2024-02-01 09:00:00", "2025-04-01 00:00:00"),
    ("240000003", 0, "2024-03-01", "2", "B02", None, None, None, "2025-01-01 00:00:00"),
    ("230000001", 0, "2023-12-31", "2", "B02", "Fire", "2023-12-31 23:59:50", "2024-01-01 00:00:20", "2025-04-01 00:00:00"),
    ("240000004", 0, None, None, "B02", "Fire", None, None, "2025-01-01 00:00:00"),
    ("240000005", 0, "2024-03-02", None, None, "Fire", None, None, "2025-01-01 00:00:00"),
    ("240000006", 0, "2024-03-02", "1", None, "Fire", None, None, "2025-01-01 00:00:00"),
    ("240000007", 0, "2024-04-02", "1", "B01", "Fire", None, None, "2025-04-01 00:00:00"),
]
RAW_FIELDS = ("incidentnumber", "exposurenumber", "incidentdate", "supervisordistrict", "battalion", "primarysituation", "alarmdttm", "arrivaldttm", "data_loaded_at_dttm")

LATE, NEW = "2025/01/01 08:00:00 AM", "2025/05/01 08:00:00 AM"
# File, line, incident number, exposure number, date, city, data_as_of: the text of an export.
FEED = [
    ("a.csv", 1, " 240000003 ", "0.0", "2024/03/01", None, NEW),
    ("a.csv", 2, "240000009", "0", "2024/02/30", "Port", NEW),
    ("a.csv", 3, "240000009", "0", "2024/02/30", "Port", NEW),
    ("a.csv", 4, "240000009", "0", "2024/02/30", "Port ", NEW),
    ("a.csv", 7, "N/A", "0", "2024/02/03", None, NEW),
    ("b.csv", 1, "240000009", "0", "2024/02/03", "Alder", LATE),
    ("b.csv", 2, "240000010", "x", None, None, "soon"),
    ("b.csv", 3, "240000010", "x", None, None, "soon"),
]
FEED_FIELDS = ("source_file", "source_line", "incidentnumber", "exposurenumber", "incidentdate", "city", "data_as_of")


def _write(spark, path, rows, fields, columns):
    given = spark.createDataFrame([tuple(None if value is None else str(value) for value in row) for row in rows], ", ".join(f"`{name}` string" for name in fields))
    given.selectExpr(*[f"cast({name if name in fields else 'null'} as {kind}) as {name}" for name, kind in columns.items()]).write.parquet(path)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    _write(spark, f"{path}/incident_raw.parquet", RAW, RAW_FIELDS, {name: raw_type(name) for name in RAW_COLUMNS})
    _write(spark, f"{path}/incident_feed.parquet", FEED, FEED_FIELDS, {"source_file": "string", "source_line": "bigint", **dict.fromkeys(FEED_COLUMNS, "string")})
    return path


EXPECTED = {
    "incidents_per_year": [(2023, 1), (2024, 5)],
    "incidents_by_situation_year": [(2023, "Fire", 1), (2024, "Fire", 3), (2024, "fire", 1)],
    "incidents_by_district_year": {(2023, "2", 1), (2024, "10", 2), (2024, "2", 2), (2024, "1", 1)},
    "distinct_incidents_per_year": {(2023, 1), (2024, 4)},
    "monthly_incident_trend": [(2023, 12, 1), (2024, 1, 2), (2024, 2, 1), (2024, 3, 1), (2024, 4, 1)],
    "response_times_by_battalion_year": [(2023, "B02", 1, 30.0, 30), (2024, "B01", 2, 180.0, 240)],
    "rows_dropped_from_fact": {("no_date", 1), ("no_district", 1), ("no_battalion", 1)},
    # The fact of the earlier rows ends on 2024-03-01; what was loaded later with older dates never reached it.
    "stale_fact_rows": {("240000002", 0, "missing"), ("230000001", 0, "missing")},
    "classify_batch_changes": {("240000003", 0, "update"), ("240000009", 0, "insert")},
    "export_load_metrics": {("a.csv", 5, 1, 4, 2, True), ("b.csv", 3, 2, 0, 0, False)},
    "feed_duplicate_lines": {("a.csv", 2, 2), ("b.csv", 2, 2)},
    "feed_key_conflicts": {("240000009", 0, 4, 2)},
    "quarantine_bad_keys": {("a.csv", 7, "N/A", "0", "missing_incident_number"), ("b.csv", 2, "240000010", "x", "bad_exposure_number"), ("b.csv", 3, "240000010", "x", "bad_exposure_number")},
    "latest_row_per_key": {("240000003", 0, datetime.date(2024, 3, 1)), ("240000009", 0, datetime.date(2024, 2, 3))},
}


@pytest.mark.parametrize("name", EXPECTED)
def test_rows(spark, folder, name):
    result = getattr(jobs, name)(spark, folder)
    if name == "latest_row_per_key":
        result = result.select("incidentnumber", "exposurenumber", "incidentdate")
    rows = [tuple(row) for row in result.collect()]
    expected = EXPECTED[name]
    assert len(rows) == len(expected)
    assert (rows if isinstance(expected, list) else set(rows)) == expected


def test_unparseable_values(spark, folder):
    found = {row[0]: tuple(row)[1:] for row in jobs.profile_unparseable_values(spark, folder).collect() if row[1]}
    assert found == {"exposurenumber": (8, 2), "incidentdate": (6, 3), "data_as_of": (8, 2)}


def test_null_shares(spark, folder):
    found = {row[0]: tuple(row)[1:] for row in jobs.null_rate_profile(spark, folder).collect()}
    assert len(found) == 67
    assert found["incidentnumber"] == (0, 9, 0.0)
    assert found["supervisordistrict"] == (2, 9, pytest.approx(2 / 9))
    assert found["city"] == (9, 9, 1.0)
