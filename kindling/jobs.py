"""Runnable jobs over a folder of source tables.

Every job takes ``(spark, tables_folder)``: the folder holds the source tables
as ``<name>.parquet`` (``incident_feed``, ``incident_raw``, ``feed_lines``,
``flow_runs``).  A job returns its result as a DataFrame; jobs that publish
tables write them to a fresh warehouse folder under the session's checkpoint
directory (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindling.operators.cleanse import clean_names
from kindling.operators.incremental import high_water_mark
from kindling.operators.layout import clustered_writer, curve_writer
from kindling.operators.profiling import null_rate_profile as profile_nulls
from kindling.operators.quality import (
    check_duplicate_keys,
    check_primary_key,
    check_relationships,
    check_unique,
    enforce_key,
    null_counts,
    raise_on_failures,
    source_freshness as freshness,
)
from kindling.plans import corrections, feed_audit, history, named_models, planning, replay, reports, timeline, warehouse
from kindling.plans.incident_schema import FACT_COLUMNS, FACT_KEY, LOAD_STAMP, RAW_COLUMNS, RAW_KEY
from kindling.plans.ingest import cleanse_feed as cleanse, latest_row_per_key as latest_rows, load_export
from kindling.plans.ingest import load_corrections
from kindling.plans.ingest import quarantine_bad_keys as quarantine
from kindling.plans.quality_suite import star_checks
from kindling.plans.refresh import refresh_models
from kindling.plans.warehouse import (
    Star,
    fact_delta,
    latest_fact_date,
    publish_dimension,
    publish_star,
    star_frames,
)
from kindling.session import configure, work_dir
from kindling.sources.store import TableStore
from kindling.sources.tables import read_table, table_path, write_and_read

# Clock used to age the raw table's newest load stamp.
FRESHNESS_CLOCK = "2025-07-01 00:00:00"
# Raw rows loaded before this stamp make up the existing fact of the incremental examples.
EXISTING_FACT_LOADED_BEFORE = "2025-03-01 00:00:00"
# Load stamp given to correction files loaded by the corrections job.
CORRECTIONS_CLOCK = "2025-07-01 00:00:00"
# Load stamp given to changes that daily loads passed over.
REPAIR_CLOCK = "2025-07-01 00:00:00"
# The run of the run log that the daily refresh job performs.
DAILY_RUN_ID = 1


def job(fn):
    """Mark a job entry point: the session gets the library's settings before it runs."""

    @functools.wraps(fn)
    def run(spark: SparkSession, folder: str, *args, **kwargs):
        configure(spark)
        return fn(spark, folder, *args, **kwargs)

    return run


def new_store(spark: SparkSession, label: str = "warehouse") -> TableStore:
    """A fresh warehouse folder under the session's shared checkpoint directory."""
    return TableStore(spark, f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}")


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "incident_raw")


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "incident_feed")


def _star(spark: SparkSession, folder: str) -> Star:
    """The star over the folder's raw table, dimensions computed and counted first."""
    return star_frames(_raw(spark, folder), materialize_dimensions=True)


def _staging(spark: SparkSession, folder: str) -> DataFrame:
    """The staging model over the folder's raw table, computed only when it is read."""
    return warehouse.staging_incidents(warehouse.base_incidents(_raw(spark, folder)))


# --- models -------------------------------------------------------------------------


@job
def base_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table's 66 columns under readable names, with their declared types."""
    return warehouse.base_incidents(_raw(spark, folder))


@job
def staging_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """The 21-column staging model over the raw table."""
    return _staging(spark, folder)


@job
def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension, replaced whole on each build."""
    return publish_dimension(new_store(spark), _staging(spark, folder), "dim_time")


@job
def dim_district(spark: SparkSession, folder: str) -> DataFrame:
    """District dimension, replaced whole on each build."""
    return publish_dimension(new_store(spark), _staging(spark, folder), "dim_district")


@job
def dim_battalion(spark: SparkSession, folder: str) -> DataFrame:
    """Battalion dimension, replaced whole on each build."""
    return publish_dimension(new_store(spark), _staging(spark, folder), "dim_battalion")


@job
def rebuild_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Full rebuild of dimensions and fact from the raw table; returns the published fact."""
    return publish_star(new_store(spark), _raw(spark, folder)).fact.select(*FACT_COLUMNS)


def _existing_fact_store(spark: SparkSession, folder: str) -> tuple[TableStore, DataFrame]:
    """A warehouse holding the fact built from raw rows loaded before the cut-off."""
    raw = _raw(spark, folder)
    store = new_store(spark)
    earlier = raw.where(F.col(LOAD_STAMP) < F.lit(EXISTING_FACT_LOADED_BEFORE).cast("timestamp_ntz"))
    publish_star(store, earlier)
    return store, raw


@job
def fact_delta_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows an incremental refresh would rewrite (dated on or after the existing fact's latest date)."""
    store, raw = _existing_fact_store(spark, folder)
    latest = latest_fact_date(store.read("fct_fire_incidents"))
    return fact_delta(star_frames(raw), latest)


@job
def refresh_fact_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the existing fact from its latest incident date onward, older rows untouched."""
    store, raw = _existing_fact_store(spark, folder)
    return refresh_models(store, raw).fact.select(*FACT_COLUMNS)


@job
def stale_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Keys where the incrementally refreshed fact disagrees with a full rebuild: stale, orphan or missing."""
    incremental = refresh_fact_incremental(spark, folder)
    rebuilt = star_frames(_raw(spark, folder)).fact
    others = [c for c in FACT_COLUMNS if c not in FACT_KEY]
    left = incremental.select(*FACT_KEY, F.lit(True).alias("__in_i"), *[F.col(c).alias(f"i_{c}") for c in others])
    right = rebuilt.select(*FACT_KEY, F.lit(True).alias("__in_r"), *[F.col(c).alias(f"r_{c}") for c in others])
    both = left.join(right, list(FACT_KEY), "full_outer")
    same = F.lit(True)
    for c in others:
        same = same & F.col(f"i_{c}").eqNullSafe(F.col(f"r_{c}"))
    status = (
        F.when(F.col("__in_r").isNull(), F.lit("orphan"))
        .when(F.col("__in_i").isNull(), F.lit("missing"))
        .when(~same, F.lit("stale"))
    )
    return both.select(*FACT_KEY, status.alias("status")).where(F.col("status").isNotNull())


@job
def write_fact_clustered(spark: SparkSession, folder: str) -> DataFrame:
    """Store the fact partitioned by incident year and sorted by date and key; refuse bad keys."""
    store = new_store(spark)
    fact = star_frames(_raw(spark, folder)).fact.withColumn("incident_year", F.year("incident_date"))
    writer = clustered_writer(["incident_year"], ["incident_date", *FACT_KEY])
    store.publish("fct_fire_incidents", fact, writer=writer, validate=lambda df: enforce_key(df, FACT_KEY))
    return store.read("fct_fire_incidents").select(*FACT_COLUMNS)


@job
def write_fact_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Store the fact so that a filter on its date, its district or its battalion skips files, and one on an incident number row groups."""
    store = new_store(spark)
    writer = curve_writer(["incident_date", "district_key", "battalion_key"], bloom_columns=["incident_number"])
    store.publish("fct_fire_incidents", star_frames(_raw(spark, folder)).fact, writer=writer, validate=lambda df: enforce_key(df, FACT_KEY))
    return store.read("fct_fire_incidents").select(*FACT_COLUMNS)


# --- reports --------------------------------------------------------------------------


@job
def incidents_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per calendar year, ordered by year."""
    star = _star(spark, folder)
    return reports.incidents_per_year(star.fact, star.dim_time, star.sizes[0])


@job
def incidents_by_situation_year(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per year and primary situation, year ascending and count descending."""
    star = _star(spark, folder)
    return reports.incidents_by_situation_year(star.fact, star.dim_time, star.sizes[0])


@job
def avg_units_per_battalion(spark: SparkSession, folder: str) -> DataFrame:
    """Mean suppression units per battalion, highest first."""
    star = _star(spark, folder)
    return reports.avg_units_per_battalion(star.fact, star.dim_battalion, star.sizes[2])


@job
def incidents_by_district_year(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per year and supervisor district."""
    star = _star(spark, folder)
    return reports.incidents_by_district_year(star.fact, star.dim_time, star.dim_district, star.sizes[0], star.sizes[1])


@job
def distinct_incidents_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct incident numbers per calendar year."""
    star = _star(spark, folder)
    return reports.distinct_incidents_per_year(star.fact, star.dim_time, star.sizes[0])


@job
def approx_distinct_incidents_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based estimate of distinct incident numbers per year."""
    star = _star(spark, folder)
    return reports.approx_distinct_incidents_per_year(star.fact, star.dim_time, star.sizes[0])


@job
def response_times_by_battalion_year(spark: SparkSession, folder: str) -> DataFrame:
    """Alarm-to-arrival times per battalion and year: responses, mean and longest, in seconds."""
    star = _star(spark, folder)
    return reports.response_times_by_battalion_year(star.fact, star.dim_time, star.dim_battalion, star.sizes[0], star.sizes[2])


@job
def monthly_incident_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per year and month, for seasonal staffing reports."""
    star = _star(spark, folder)
    return reports.monthly_incident_trend(star.fact, star.dim_time, star.sizes[0])


@job
def fire_losses_by_cause_year(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated fire losses and casualties per year and ignition cause, for prevention planning."""
    return reports.fire_losses_by_cause_year(warehouse.base_incidents(_raw(spark, folder)))


@job
def peak_open_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Each battalion's busiest moment per year, by incidents open at once."""
    star = _star(spark, folder)
    return reports.peak_open_incidents(star.fact, star.dim_battalion, star.sizes[2])


@job
def rows_dropped_from_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows that never reach the fact, by reason."""
    return reports.rows_dropped_from_fact(_staging(spark, folder))


# Each report with the order of its rows: column and whether it ascends.
REPORTS = (
    ("incidents_per_year", lambda s: reports.incidents_per_year(s.fact, s.dim_time), {"year": True}),
    ("incidents_by_situation_year", lambda s: reports.incidents_by_situation_year(s.fact, s.dim_time), {"year": True, "total_incidents": False, "primary_situation": True}),
    ("avg_units_per_battalion", lambda s: reports.avg_units_per_battalion(s.fact, s.dim_battalion), {"average_suppression_units": False, "battalion_name": True}),
)


@job
def export_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three reports as ordered, headered single CSV files; return their row counts.

    Reports are small aggregates, so each is gathered in one partition and sorted there.
    """
    store = new_store(spark, "reports")
    star = publish_star(new_store(spark), _raw(spark, folder))
    counts = []
    for name, build, order in REPORTS:
        path = f"{store.root}/{name}"
        build(star).repartition(1).sortWithinPartitions(*order, ascending=list(order.values())).write.mode("errorifexists").option("header", "true").option("escape", '"').csv(path)
        written = spark.read.option("header", "true").option("escape", '"').csv(path).count()
        counts.append((name, written))
    return spark.createDataFrame(counts, "report string, rows_written long")


# --- checks ---------------------------------------------------------------------------


@job
def check_unique_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null values repeated in the four columns declared unique on the dimensions."""
    star = _star(spark, folder)
    declared = (
        ("dim_battalion", star.dim_battalion, "battalion_key"),
        ("dim_district", star.dim_district, "district_key"),
        ("dim_time", star.dim_time, "time_key"),
        ("dim_time", star.dim_time, "date_day"),
    )
    parts = [
        check_unique(df, col).select(
            F.lit(model).alias("model"), F.lit(col).alias("column"), F.col("value").cast("string").alias("value"), "occurrences"
        )
        for model, df, col in declared
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@job
def check_not_null_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Null rows in each of the eleven columns declared not null."""
    star = _star(spark, folder)
    declared = (
        ("dim_battalion", star.dim_battalion, ("battalion_key", "battalion_name")),
        ("dim_district", star.dim_district, ("district_key", "district_name")),
        ("dim_time", star.dim_time, ("time_key", "date_day")),
        ("fct_fire_incidents", star.fact, ("incident_number", "exposure_number", "incident_time_key", "district_key", "battalion_key")),
    )
    parts = [null_counts(df, cols).select(F.lit(model).alias("model"), "column", "null_rows") for model, df, cols in declared]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@job
def check_fact_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Fact foreign keys with no dimension row: (column, value, rows)."""
    star = _star(spark, folder)
    declared = (
        ("incident_time_key", star.dim_time, "time_key", star.sizes[0]),
        ("district_key", star.dim_district, "district_key", star.sizes[1]),
        ("battalion_key", star.dim_battalion, "battalion_key", star.sizes[2]),
    )
    parts = [
        check_relationships(star.fact, col, dim, field, rows).select(
            F.lit(col).alias("column"), F.col("value").cast("string").alias("value"), F.col("rows").cast("long")
        )
        for col, dim, field, rows in declared
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


@job
def check_duplicate_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact key pairs that occur more than once."""
    return check_duplicate_keys(_star(spark, folder).fact, FACT_KEY)


@job
def check_raw_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Raw keys with a null part or repeated."""
    return check_primary_key(_raw(spark, folder), RAW_KEY)


@job
def run_quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The nineteen declared checks on the rebuilt star; fails the run on any failure.

    The star is published first, so every check reads stored columns instead
    of recomputing the fact.
    """
    return raise_on_failures(star_checks(spark, publish_star(new_store(spark), _raw(spark, folder))))


@job
def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Newest load stamp of the raw table and its age at a fixed clock."""
    return freshness(_raw(spark, folder), LOAD_STAMP, FRESHNESS_CLOCK)


@job
def raw_high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Latest load stamp of the raw table: the next run's watermark."""
    raw = _raw(spark, folder)
    if LOAD_STAMP not in raw.columns:
        return spark.createDataFrame([(None,)], "watermark timestamp_ntz")
    return raw.agg(F.max(LOAD_STAMP).cast("timestamp_ntz").alias("watermark"))


@job
def null_rate_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null count and share for every column of the raw table."""
    return profile_nulls(_raw(spark, folder))


# --- feed cleansing and audits -----------------------------------------------------------


@job
def cleanse_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The export feed typed by the declared schema, one row per feed row."""
    return cleanse(_feed(spark, folder))


@job
def latest_row_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated feed: each complete key's last row in file order."""
    return latest_rows(cleanse(_feed(spark, folder)))


@job
def strip_and_null_text(spark: SparkSession, folder: str) -> DataFrame:
    """Five free-text columns stripped and with null tokens removed."""
    return cleanse(_feed(spark, folder)).select(
        "source_file", "source_line", "battalion", "primarysituation", "city", "stationarea", "supervisordistrict"
    )


@job
def parse_incident_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The feed's incident date text and its parsed date."""
    feed = _feed(spark, folder)
    typed = cleanse(feed.withColumn("incident_date_text", F.col("incidentdate")))
    return typed.select("source_file", "source_line", "incident_date_text", "incidentdate")


@job
def parse_event_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """The four 12-hour timestamp fields of every feed row, parsed."""
    return cleanse(_feed(spark, folder)).select("source_file", "source_line", "alarmdttm", "arrivaldttm", "closedttm", "data_as_of")


@job
def coerce_numeric_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Count and money text coerced to integers and decimals."""
    return cleanse(_feed(spark, folder)).select(
        "source_file", "source_line", "exposurenumber", "callnumber", "suppressionunits", "estimatedpropertyloss"
    )


@job
def quarantine_bad_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows whose incident number or exposure number is missing or unparseable."""
    return quarantine(_feed(spark, folder))


@job
def profile_unparseable_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per typed column: values present in the export and values that fail to parse."""
    raw_types = {f.name: f.dataType.simpleString() for f in _raw(spark, folder).schema.fields}
    return feed_audit.profile_unparseable_values(_feed(spark, folder), raw_types)


@job
def feed_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines repeated verbatim within one file."""
    return feed_audit.feed_duplicate_lines(_feed(spark, folder))


@job
def feed_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys repeated across the feed with their number of distinct versions."""
    return feed_audit.feed_key_conflicts(cleanse(_feed(spark, folder)))


@job
def classify_batch_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each deduplicated feed key as insert, update or unchanged against raw."""
    return feed_audit.classify_batch_changes(latest_rows(cleanse(_feed(spark, folder))), _raw(spark, folder))


@job
def export_load_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: rows read, quarantined and passing the raw table's watermark."""
    watermark = high_water_mark(_raw(spark, folder), LOAD_STAMP)
    return feed_audit.export_load_metrics(cleanse(_feed(spark, folder)), watermark)


@job
def raw_table_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Raw table columns from the export header and the declared types, plus the load stamp.

    Creates the empty raw table with this schema in a warehouse where it does
    not exist yet; an existing raw table is left unchanged.
    """
    header = [c for c in _feed(spark, folder).columns if c not in ("source_file", "source_line")]
    names = clean_names(header)
    declared = {f.name: f.dataType.simpleString() for f in _raw(spark, folder).schema.fields}
    rows = [(i + 1, n, declared.get(n, "string")) for i, n in enumerate(names)]
    rows.append((len(names) + 1, LOAD_STAMP, "timestamp_ntz"))
    new_store(spark).create_empty("incident_raw", ", ".join(f"`{n}` {t}" for _, n, t in rows))
    return spark.createDataFrame(rows, "position int, column_name string, spark_type string")


# --- correction files -------------------------------------------------------------------


@job
def scan_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Correction files read line by line into header-labelled text fields."""
    return corrections.scan_csv_export(read_table(spark, folder, "feed_lines"))


@job
def normalize_feed_header(spark: SparkSession, folder: str) -> DataFrame:
    """Correction file headers cleaned to raw column names, with collisions flagged."""
    return corrections.normalize_feed_header(read_table(spark, folder, "feed_lines"))


@job
def validate_correction_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Header problems of each correction file against the raw table's columns."""
    raw_columns = _raw(spark, folder).columns
    return corrections.validate_correction_headers(read_table(spark, folder, "feed_lines"), raw_columns, optional=(LOAD_STAMP,))


# --- loads and runs ----------------------------------------------------------------------


def _run(spark: SparkSession, folder: str, run_id: int):
    row = read_table(spark, folder, "flow_runs").where(F.col("run_id") == run_id).first()
    if row is None:
        raise ValueError(f"run {run_id} is not in the run log")
    return row


def _load_run(spark: SparkSession, folder: str, run_id: int = DAILY_RUN_ID, store: TableStore | None = None):
    """Load one run's export file into the raw table and publish the result.

    Returns ``(store, rows_loaded)``; the raw table is the store's ``incident_raw``.
    """
    run = _run(spark, folder, run_id)
    store = store or new_store(spark)
    raw = store.read("incident_raw")
    if raw is None:
        raw = _raw(spark, folder)
    rows = cleanse(_feed(spark, folder).where(F.col("source_file") == run["csv_file_path"]))
    clock = run["started_at"] or run["scheduled_for"]
    result = load_export(raw, rows, clock.isoformat(sep=" "))
    if result.loaded or store.read("incident_raw") is None:
        store.publish("incident_raw", result.raw.select(*RAW_COLUMNS), validate=lambda df: enforce_key(df, RAW_KEY))
    return store, result.rows_loaded


@job
def ingest_export_file(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table after the daily run's export has been loaded and published."""
    store, _ = _load_run(spark, folder)
    return store.read("incident_raw")


@job
def daily_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """One scheduled run: ingest the day's export; if rows loaded, rebuild the star and run the checks.

    The checks run after the models are written; a failing check fails the
    run without undoing the writes.  Returns the fact after the run (empty
    when nothing loaded and no fact exists).
    """
    store, loaded = _load_run(spark, folder)
    if loaded:
        star = publish_star(store, store.read("incident_raw"))
        raise_on_failures(star_checks(spark, star))
    fact = store.read("fct_fire_incidents")
    if fact is None:
        return spark.createDataFrame([], star_frames(_raw(spark, folder)).fact.schema)
    return fact.select(*FACT_COLUMNS)


@job
def replay_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table after every run of the run log has been replayed."""
    return replay.replay_raw(spark, _raw(spark, folder), cleanse(_feed(spark, folder)), read_table(spark, folder, "flow_runs"))


@job
def late_rows_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per completed run: rows skipped as late or undated by the watermark, and rows loaded."""
    return replay.late_rows_per_run(spark, _raw(spark, folder), cleanse(_feed(spark, folder)), read_table(spark, folder, "flow_runs"))


@job
def replay_with_incremental_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after replaying every run with an incremental refresh after each loading run."""
    return replay.replay_fact(spark, _raw(spark, folder), cleanse(_feed(spark, folder)), read_table(spark, folder, "flow_runs"))


def _timeline(spark: SparkSession, folder: str) -> timeline.Timeline:
    return timeline.replay_timeline(spark, _raw(spark, folder), cleanse(_feed(spark, folder)), read_table(spark, folder, "flow_runs"))


@job
def replay_quality_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """The data checks that failed after each refresh of the run log, with their failures."""
    return timeline.quality_by_run(_timeline(spark, folder))


@job
def report_changes_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """The figures of the three reports that each refresh of the run log changed."""
    return timeline.report_changes(_timeline(spark, folder))


@job
def publish_named_models(spark: SparkSession, folder: str) -> DataFrame:
    """Build all models under their own names in the catalog and list them with their size."""
    return named_models.publish_named_models(spark, table_path(folder, "incident_raw"), new_store(spark))


@job
def recover_dropped_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents that the fact drops, with what other records of the incident say; those won back are added to the stored fact."""
    raw = _raw(spark, folder)
    recovered = write_and_read(planning.recover_dropped(_staging(spark, folder), raw, cleanse(_feed(spark, folder))), "recovered")
    store = new_store(spark)
    star = publish_star(store, raw)
    values = recovered.where("recovered").drop("recovered")
    filled = [c for c in values.columns if c not in FACT_KEY]
    won = star.staging.drop(*filled).join(values, list(FACT_KEY))
    store.publish("fct_fire_incidents", star.fact.unionByName(warehouse.fact_rows_direct(won)), validate=lambda df: enforce_key(df, FACT_KEY))
    return recovered


@job
def incident_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per year and map cell, with how far each cell stands out."""
    return planning.incident_hotspots(_staging(spark, folder))


@job
def forecast_battalion_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Each battalion's expected and actual incidents for the last four weeks, day by day."""
    star = _star(spark, folder)
    return planning.forecast_demand(star.fact, star.dim_battalion)


@job
def apply_correction_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load every loadable correction file into the raw table and publish it; returns the raw table."""
    store = new_store(spark)
    merged, _ = load_corrections(_raw(spark, folder), read_table(spark, folder, "feed_lines"), CORRECTIONS_CLOCK)
    store.publish("incident_raw", merged, validate=lambda df: enforce_key(df, RAW_KEY))
    return store.read("incident_raw")


@job
def incident_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each incident exposure in the raw table and the feed, with its time span."""
    return history.incident_history(_raw(spark, folder), cleanse(_feed(spark, folder)))


@job
def backfill_skipped_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the run log, load the changes its watermarks passed over, rebuild the star and check it; returns the fact."""
    store = new_store(spark)
    feed = cleanse(_feed(spark, folder))
    replayed = replay.replay_raw(spark, _raw(spark, folder), feed, read_table(spark, folder, "flow_runs"))
    store.publish("incident_raw", replayed, validate=lambda df: enforce_key(df, RAW_KEY))
    repaired = history.repair_raw(store.read("incident_raw"), feed, REPAIR_CLOCK)
    store.publish("incident_raw", repaired, validate=lambda df: enforce_key(df, RAW_KEY))
    star = publish_star(store, store.read("incident_raw"))
    raise_on_failures(star_checks(spark, star))
    return star.fact.select(*FACT_COLUMNS)


@job
def warehouse_after_each_run(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's outcome and the rows that a warehouse refreshed by all runs of the run log holds after it.

    The same figures as :func:`kindling.plans.refresh.refresh_warehouse` gives run
    by run, without writing the tables anew for every run.
    """
    return timeline.run_report(_timeline(spark, folder))
