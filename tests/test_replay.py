"""The one-pass replay of a run log equals running the daily cycle run by run."""

import datetime

import pytest
from pyspark.sql import functions as F

from kindling.plans.incident_schema import FACT_COLUMNS, FEED_COLUMNS, RAW_COLUMNS
from kindling.plans.ingest import cleanse_feed, load_export
from kindling.plans.replay import late_rows_per_run, replay_fact, replay_raw, run_log
from kindling.plans.warehouse import refresh_fact_frames, star_frames
from oracle_compare import compare

RUNS_SCHEMA = (
    "run_id long, csv_file_path string, scheduled_for timestamp_ntz, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "state string, rows_committed_before_stop long, trigger string, csv_chunk_size int, raw_table_name string"
)


def row(file, line, inc, exp, date, battalion, district, units, as_of):
    values = dict.fromkeys(FEED_COLUMNS)
    values.update(incidentnumber=inc, exposurenumber=exp, incidentdate=date, battalion=battalion,
                  supervisordistrict=district, suppressionunits=units, data_as_of=as_of,
                  data_loaded_at="2025/05/01 10:00:00 PM")
    return (file, line, *[values[c] for c in FEED_COLUMNS])


def feed_frame(spark, rows):
    schema = "source_file string, source_line long, " + ", ".join(f"`{c}` string" for c in FEED_COLUMNS)
    return spark.createDataFrame(rows, schema)


# A made-up history: an initial export, an update that moves a date forward, a row
# dated before the fact's latest date, late and undated rows, a key repeated inside a
# file, bad keys, a failed run that committed only its first lines and its retry.
INITIAL = [
    row("init", 1, "A", "0", "2025/04/01", "B01", "1", "2", "2025/01/01 01:00:00 AM"),
    row("init", 2, "A", "1", "2025/04/02", "B01", "1", "3", "2025/01/01 01:00:00 AM"),
    row("init", 3, "B", "0", "2025/03/30", "B02", "2", "1", "2025/01/01 01:00:00 AM"),
]
FEED = [
    row("f1", 10, "A", "0", "2025/04/03", "B01", "1", "5", "2025/04/30 10:00:00 PM"),
    row("f1", 11, "C", "0", "2025/03/01", "B03", "3", "4", "2025/04/30 10:00:00 PM"),
    row("f1", 12, "D", "0", "2025/04/10", "B03", "3", "4", "2024/12/01 10:00:00 PM"),
    row("f1", 13, "E", "0", "2025/04/10", "B03", "3", "4", None),
    row("f1", 14, "A", "1", "2025/04/05", "B01", "1", "7", "2025/04/30 09:00:00 PM"),
    row("f1", 15, "A", "1", "2025/04/06", "B01", "1", "8", "2025/04/30 09:00:00 PM"),
    row("f1", 16, "NA", "0", "2025/04/06", "B01", "1", "8", "2025/04/30 09:00:00 PM"),
    row("f1", 17, "H", "x", "2025/04/06", "B01", "1", "8", "2025/04/30 09:00:00 PM"),
    row("f2", 1, "F", "0", "2025/04/20", "B04", "4", "1", "2025/05/01 11:00:00 PM"),
    row("f2", 2, "B", "0", "2025/04/21", "B02", None, "1", "2025/05/01 11:00:00 PM"),
    row("f2", 3, "G", "0", "2025/04/22", "B04", "4", "2", "2025/05/02 05:00:00 AM"),
    row("f3", 1, "A", "0", "2025/04/25", "B01", "1", "9", "2025/04/01 01:00:00 AM"),
]


def ts(text):
    return datetime.datetime.fromisoformat(text)


RUNS = [
    (1, "f1", ts("2025-05-01 02:00:00"), ts("2025-05-01 02:00:05"), ts("2025-05-01 02:10:00"), "Completed", None, "scheduled", 10000, "raw"),
    (2, "f2", ts("2025-05-02 02:00:00"), ts("2025-05-02 02:00:05"), ts("2025-05-02 02:10:00"), "Failed", 2, "scheduled", 10000, "raw"),
    (3, "f2", ts("2025-05-02 08:00:00"), ts("2025-05-02 08:00:05"), ts("2025-05-02 08:10:00"), "Completed", None, "manual retry", 10000, "raw"),
    (4, "f3", ts("2025-05-03 02:00:00"), None, ts("2025-05-03 02:10:00"), "Completed", None, "scheduled", 10000, "raw"),
]


def materialize(spark, df):
    return spark.createDataFrame(df.collect(), df.schema)


def run_by_run(spark, raw, cleansed, runs):
    """The daily cycle executed literally, one run after another."""
    fact = materialize(spark, star_frames(raw).fact)
    for run in sorted(runs.collect(), key=lambda r: r["run_id"]):
        rows = cleansed.where(cleansed.source_file == run["csv_file_path"])
        limit = run["row_limit"]
        if limit is not None:
            lines = sorted(r["source_line"] for r in rows.select("source_line").collect())[:limit]
            rows = rows.where(rows.source_line.isin(lines)) if lines else rows.limit(0)
        result = load_export(raw, rows, run["started_at"].isoformat(sep=" "))
        raw = materialize(spark, result.raw.select(*RAW_COLUMNS))
        if run["state"] == "Completed" and result.loaded:
            fact = materialize(spark, refresh_fact_frames(fact, raw))
    return raw, fact


def test_replay_matches_run_by_run(spark):
    initial = load_export(None, cleanse_feed(feed_frame(spark, INITIAL)), "2025-01-01 00:00:00").raw.select(*RAW_COLUMNS)
    raw0 = materialize(spark, initial)
    cleansed = materialize(spark, cleanse_feed(feed_frame(spark, FEED)))
    runs = spark.createDataFrame(RUNS, RUNS_SCHEMA)

    expected_raw, expected_fact = run_by_run(spark, raw0, cleansed, run_log(runs))
    ok, msg = compare(replay_raw(spark, raw0, cleansed, runs).select(*RAW_COLUMNS).collect(), expected_raw.collect())
    assert ok, msg
    ok, msg = compare(replay_fact(spark, raw0, cleansed, runs).select(*FACT_COLUMNS).collect(), expected_fact.select(*FACT_COLUMNS).collect())
    assert ok, msg

    # Spot checks of the history itself.
    facts = {(r.incident_number, r.exposure_number): r for r in expected_fact.collect()}
    assert facts[("A", 0)].suppression_units == 5  # moved forward, picked up
    assert ("C", 0) not in facts  # dated before the fact's latest date
    assert facts[("A", 1)].suppression_units == 8  # last row of the file wins
    assert facts[("B", 0)].suppression_units == 1  # district vanished; old row stays
    assert ("G", 0) in facts and ("F", 0) in facts


def test_late_rows_per_run(spark):
    raw0 = materialize(spark, load_export(None, cleanse_feed(feed_frame(spark, INITIAL)), "2025-01-01 00:00:00").raw.select(*RAW_COLUMNS))
    cleansed = cleanse_feed(feed_frame(spark, FEED))
    runs = spark.createDataFrame(RUNS, RUNS_SCHEMA)
    got = {r.run_id: r for r in late_rows_per_run(spark, raw0, cleansed, runs).collect()}
    assert sorted(got) == [1, 3, 4]
    assert (got[1].rows_late, got[1].rows_undated, got[1].rows_loaded) == (1, 1, 4)
    assert got[3].watermark == ts("2025-05-02 02:00:05")  # the failed run committed rows
    assert (got[3].rows_late, got[3].rows_loaded) == (2, 1)
    assert got[4].watermark == ts("2025-05-02 08:00:05") and got[4].rows_loaded == 0


def test_late_rows_read_only_keys_and_change_times(spark):
    raw0 = materialize(spark, load_export(None, cleanse_feed(feed_frame(spark, INITIAL)), "2025-01-01 00:00:00").raw.select(*RAW_COLUMNS))
    unread = cleanse_feed(feed_frame(spark, FEED)).withColumn("city", F.raise_error(F.concat(F.lit("city was read in "), "source_file")).cast("string"))
    assert late_rows_per_run(spark, raw0, unread, spark.createDataFrame(RUNS, RUNS_SCHEMA)).count() == 3


@pytest.mark.parametrize("replay", [replay_raw, replay_fact])
def test_replay_cleanses_each_row_once(spark, replay):
    raw0 = materialize(spark, load_export(None, cleanse_feed(feed_frame(spark, INITIAL)), "2025-01-01 00:00:00").raw.select(*RAW_COLUMNS))
    calls = spark.sparkContext.accumulator(0)

    def same(city):
        calls.add(1)
        return city

    counted = materialize(spark, cleanse_feed(feed_frame(spark, FEED))).withColumn("city", F.udf(same, "string")("city"))
    replay(spark, raw0, counted, spark.createDataFrame(RUNS, RUNS_SCHEMA)).collect()
    assert 0 < calls.value <= len(FEED)
