"""A warehouse refreshed day after day from CSV exports that are made up for the test."""

import pytest

from pyspark.sql import functions as F

from kindling.plans.ingest import cleanse_feed
from kindling.plans.refresh import COUNTS, LoadReport, load_rows, merge_by_key, refresh_from_csv, refresh_models, stored_rows
from kindling.sources.csv_files import POSITION_COLUMNS, scan_csv
from kindling.sources.store import TableStore, WriteRefused

HEADER = "Incident Number,Exposure Number,Incident Date,Battalion,Supervisor District,Suppression Units,data_as_of\n"
DAY_1 = HEADER + (
    "1,0,2024/01/01,B01,1,2,2024/01/01 10:00:00 AM\n"
    "2,0,2024/01/02,B02,2,3,2024/01/02 10:00:00 AM\n"
    "3,0,2024/01/02,B02,,3,2024/01/02 10:00:00 AM\n"
)
# The first incident moves to a new battalion; the fact keeps its older row, whose battalion is then gone.
DAY_2 = HEADER + (
    "1,0,2024/01/01,B03,1,9,2024/01/04 10:00:00 AM\n"
    "4,0,2024/01/04,B02,2,1,2024/01/04 10:00:00 AM\n"
    "4,0,2024/01/04,B02,2,5,2024/01/04 11:00:00 AM\n"
)


def test_day_after_day(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "warehouse"))

    def refresh(name, text, stamp, **options):
        (tmp_path / name).write_text(text)
        report = refresh_from_csv(spark, str(tmp_path / name), store, stamp, **options)
        return report.outcome, report.rows_loaded, tuple(stored_rows(store).values()), [(row["column"], row["failures"]) for row in report.failures]

    def units():
        return {row.incident_number: row.suppression_units for row in store.read("fct_fire_incidents").collect()}

    assert refresh("none.csv", "", "2024-01-02 00:00:00") == ("skipped", 0, (0, 0, 0, 0, 0), [])
    assert refresh("day1.csv", DAY_1, "2024-01-03 00:00:00") == ("passed", 3, (3, 2, 2, 2, 2), [])
    assert refresh("header.csv", HEADER, "2024-01-03 12:00:00") == ("skipped", 0, (3, 2, 2, 2, 2), [])
    with pytest.raises(WriteRefused):
        refresh("day2.csv", DAY_2, "2024-01-05 00:00:00", refuse_repeated_keys=True)
    assert refresh("day2.csv", DAY_2, "2024-01-05 00:00:00") == ("failed", 3, (4, 3, 2, 2, 3), [("battalion_key", 1)])
    assert units() == {"1": 2, "2": 3, "4": 5}
    assert refresh("day2.csv", DAY_2, "2024-01-06 00:00:00") == ("skipped", 0, (4, 3, 2, 2, 3), [])
    assert refresh("day2.csv", DAY_2, "2024-01-06 00:00:00", force=True, look_back_days=1)[0] == "failed"
    assert refresh("day2.csv", DAY_2, "2024-01-06 00:00:00", force=True, look_back_days=3) == ("passed", 0, (4, 3, 2, 2, 3), [])
    assert units() == {"1": 9, "2": 3, "4": 5}
    assert refresh("day2.csv", DAY_2, "2024-01-06 00:00:00", force=True, full=True)[0] == "passed"


def test_a_field_with_a_line_break_keeps_its_row_whole(spark, tmp_path):
    text = 'Incident Number,Exposure Number,Address,Incident Date,Battalion,data_as_of\n1,0,"1 Main St\nRear",2024/01/01,B01,2024/01/01 10:00:00 AM\n'
    (tmp_path / "day.csv").write_text(text)
    store = TableStore(spark, str(tmp_path / "warehouse"))
    assert refresh_from_csv(spark, str(tmp_path / "day.csv"), store, "2024-01-03 00:00:00").rows_loaded == 1
    row = store.read("incident_raw").first()
    assert (row.address, str(row.incidentdate), row.battalion) == ("1 Main St\nRear", "2024-01-01", "B01")


def _merged(spark, store, *rows):
    batch = spark.createDataFrame(rows, "k string, part int, v string")
    merge_by_key(store, "t", batch, ("k", "part"), len(rows))
    return sorted((row.k, row.part, row.v) for row in store.read("t").collect())


def _files(folder):
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


def test_a_small_load_leaves_the_files_of_other_groups_alone(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    _merged(spark, store, ("230000001", 0, "a"), ("240000001", 0, "b"), ("240000001", 1, "c"))
    before = _files(tmp_path)
    assert _merged(spark, store, ("240000001", 1, "new"), ("240000002", 0, "d")) == [("230000001", 0, "a"), ("240000001", 0, "b"), ("240000001", 1, "new"), ("240000002", 0, "d")]
    after = _files(tmp_path)
    same = {name for name in before if after.get(name) == before[name]}
    assert len(same) == 1
    assert len({name.rpartition("/")[0] for name in after}) == 2

    with pytest.raises(WriteRefused):
        _merged(spark, store, ("230000009", 0, "x"), ("230000009", 0, "y"))
    assert _files(tmp_path) == after


def test_a_failed_write_leaves_the_table_as_it_was(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    _merged(spark, store, ("230000001", 0, "a"), ("240000001", 0, "b"))
    before = _files(tmp_path)
    broken = spark.createDataFrame([("240000001", 0)], "k string, part int").withColumn("v", F.raise_error(F.concat("k", F.lit(" is broken"))).cast("string"))
    with pytest.raises(Exception, match="is broken"):
        merge_by_key(store, "t", broken, ("k", "part"), 1)
    assert before.items() <= _files(tmp_path).items()
    assert sorted(row.v for row in store.read("t").collect()) == ["a", "b"]


def test_loads_are_reported_and_counts_of_values_follow_them(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "warehouse"))

    def load(text, stamp):
        (tmp_path / "day.csv").write_text(text)
        return load_rows(store, cleanse_feed(scan_csv(spark, str(tmp_path / "day.csv"))), stamp, POSITION_COLUMNS)

    def counted():
        return {(row.dimension, row.value): row.rows for row in store.read(COUNTS).collect()}

    assert load(DAY_1, "2024-01-03 00:00:00") == LoadReport(3, 3, 0, 3)
    refresh_models(store, store.read("incident_raw"))
    assert counted() == {("dim_time", "2024-01-01"): 1, ("dim_time", "2024-01-02"): 2, ("dim_district", "1"): 1, ("dim_district", "2"): 1, ("dim_battalion", "B01"): 1, ("dim_battalion", "B02"): 2}
    assert load(DAY_2, "2024-01-05 00:00:00") == LoadReport(3, 1, 1, 2)
    assert counted() == {("dim_time", "2024-01-01"): 1, ("dim_time", "2024-01-02"): 2, ("dim_time", "2024-01-04"): 1, ("dim_district", "1"): 1, ("dim_district", "2"): 2, ("dim_battalion", "B03"): 1, ("dim_battalion", "B02"): 3}
    assert load(DAY_2, "2024-01-06 00:00:00") == LoadReport()
