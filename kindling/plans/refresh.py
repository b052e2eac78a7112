"""A lasting warehouse, refreshed by one export after another."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kindling.operators.dimensional import sized_broadcast
from kindling.operators.incremental import high_water_mark, incremental_date_filter, key_group, upsert
from kindling.operators.layout import clustered_writer
from kindling.operators.quality import enforce_key
from kindling.plans.incident_schema import FACT_KEY, FEED_COLUMNS, LOAD_STAMP, RAW_COLUMNS, RAW_KEY
from kindling.plans.ingest import POSITION, cleanse_feed, prepare_batch
from kindling.plans.quality_suite import star_checks
from kindling.plans.warehouse import Star, base_incidents, fact_incidents, latest_fact_date, publish_dimensions, staging_incidents
from kindling.sources.csv_files import POSITION_COLUMNS, scan_csv
from kindling.sources.store import TableStore, WriteRefused
from kindling.sources.tables import write_and_read

FACT = "fct_fire_incidents"
GROUP = "key_group"
COUNTS = "dimension_counts"
REPEATS = "__rows_of_key"
# Each dimension with the raw and the staging column that it holds the values of.
MEMBERS = (("dim_time", "incidentdate", "incident_date"), ("dim_district", "supervisordistrict", "district_name"), ("dim_battalion", "battalion", "battalion_name"))
MODELS = ("incident_raw", "dim_time", "dim_district", "dim_battalion", FACT)


@dataclass(frozen=True)
class RefreshReport:
    """What a refresh did: ``outcome`` is skipped (nothing loaded), stopped (loaded only), failed (by a check) or passed."""

    outcome: str
    rows_loaded: int
    failures: tuple[Row, ...] = ()


@dataclass(frozen=True)
class LoadReport:
    """What a load did: rows that passed the watermark, repeated keys included, and what they changed."""

    rows_loaded: int = 0
    keys_added: int = 0
    keys_replaced: int = 0
    groups_rewritten: int = 0


def publish_by_key(store: TableStore, name: str, rows: DataFrame, key: tuple[str, ...]) -> None:
    """Replace a stored table whole, partitioned by groups of its key for later merges."""

    def validate(staged: DataFrame) -> None:
        enforce_key(staged, key)

    if rows.isEmpty():  # a partitioned table without rows has no files to read its columns from
        store.publish(name, rows)
    else:
        store.publish(name, rows.withColumn(GROUP, key_group(key[0])), writer=clustered_writer([GROUP], [GROUP, *key]), validate=validate)


def merge_by_key(store: TableStore, name: str, batch: DataFrame, key: tuple[str, ...], batch_rows: int) -> int:
    """Upsert a batch into a stored table, rewriting only the groups of keys that the batch has rows in; return how many."""
    stored = store.read(name)
    if stored is None or GROUP not in stored.columns:
        publish_by_key(store, name, batch if stored is None else upsert(stored, batch, key, batch_rows), key)
        return store.read(name).select(GROUP).distinct().count() if batch_rows else 0
    if not batch_rows:
        return 0
    batch = batch.withColumn(GROUP, key_group(key[0]))
    touched = [row[GROUP] for row in batch.select(GROUP).distinct().collect()]
    merged = upsert(stored.where(F.col(GROUP).isin(touched)), batch, key, batch_rows)
    enforce_key(merged, key)
    store.replace_partitions(name, merged.repartitionByRange(GROUP, *key), [GROUP])
    return len(touched)


def _value_counts(rows: DataFrame, sign: int = 1) -> DataFrame:
    """How many raw rows carry each date, district and battalion."""
    values = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(column).cast("string").alias("value")) for name, column, _ in MEMBERS])
    return rows.select(F.explode(values).alias("of")).where("of.value is not null").groupBy("of.dimension", "of.value").agg((sign * F.count("*")).alias("rows"))


def _publish_counts(store: TableStore, counts: DataFrame, loaded_until: str) -> None:
    summed = counts.groupBy("dimension", "value").agg(F.sum("rows").alias("rows")).where("rows != 0")
    store.publish(COUNTS, summed.coalesce(1).withColumn("loaded_until", F.lit(loaded_until)))


def _members(store: TableStore, raw: DataFrame) -> dict[str, DataFrame]:
    """Each dimension's values under their staging name, from counts that every load keeps up to date.

    Counts that don't belong to the raw table as it is, or are missing, are taken anew.
    """
    loaded_until = str(high_water_mark(raw, LOAD_STAMP))
    counts = store.read(COUNTS)
    if counts is None or counts.where(F.col("loaded_until") == loaded_until).isEmpty():
        _publish_counts(store, _value_counts(raw), loaded_until)
        counts = store.read(COUNTS)
    return {name: counts.where(F.col("dimension") == name).select(F.col("value").cast("date" if name == "dim_time" else "string").alias(staged)) for name, _, staged in MEMBERS}


def load_rows(store: TableStore, cleansed: DataFrame, stamp: str, order: tuple[str, ...] = POSITION, refuse_repeated_keys: bool = False) -> LoadReport:
    """Load an export's cleansed rows into the stored raw table.

    Nothing is written where none passed the watermark.  With
    ``refuse_repeated_keys`` an export that holds a key twice is an error and
    leaves the table as it was.  Counts of the dimensions' values follow the load.
    """
    stored = store.read("incident_raw")
    watermark = high_water_mark(stored, LOAD_STAMP)
    batch = write_and_read(prepare_batch(cleansed, watermark, stamp, order, count=REPEATS), "batch")
    keys, rows = batch.agg(F.count("*"), F.coalesce(F.sum(REPEATS), F.lit(0))).first()
    if not keys:
        return LoadReport()
    if refuse_repeated_keys and rows > keys:
        raise WriteRefused(f"the export holds {rows - keys} rows whose key comes again later")
    batch = batch.select(*RAW_COLUMNS)
    replaced, counts = 0, store.read(COUNTS)
    if stored is not None:
        own = stored.where(F.col(GROUP).isin([row[GROUP] for row in batch.select(key_group(RAW_KEY[0]).alias(GROUP)).distinct().collect()])) if GROUP in stored.columns else stored
        old = write_and_read(own.join(sized_broadcast(batch.select(*RAW_KEY), keys), list(RAW_KEY), "left_semi").select(*[column for _, column, _ in MEMBERS]), "replaced-values")
        replaced = old.count()
    groups = merge_by_key(store, "incident_raw", batch, RAW_KEY, keys)
    if stored is not None and counts is not None:
        # Valid only if they matched the table before this load.
        known = counts.where(F.col("loaded_until") == str(watermark)).drop("loaded_until")
        if not known.isEmpty():
            _publish_counts(store, known.union(_value_counts(batch)).union(_value_counts(old, -1)), str(high_water_mark(batch, LOAD_STAMP)))
    return LoadReport(rows, keys - replaced, replaced, groups)


def refresh_models(store: TableStore, raw: DataFrame, full: bool = False, look_back_days: int = 0) -> Star:
    """Bring the stored dimensions up to date with ``raw``, then refresh the stored fact from its latest date onward.

    Older fact rows keep their values, even where raw has changed.
    ``look_back_days`` moves the limit back; ``full`` builds the fact anew, as
    happens where it is missing or empty.
    """
    existing = None if full else store.read(FACT)
    latest = latest_fact_date(existing)
    star, sizes = publish_dimensions(store, _members(store, raw))
    since = latest and latest - timedelta(days=look_back_days)
    fact = fact_incidents(incremental_date_filter(staging_incidents(base_incidents(raw)), "incident_date", since), star.dim_time, star.dim_district, star.dim_battalion, sizes)
    if existing is None:
        publish_by_key(store, FACT, fact, FACT_KEY)
    else:
        delta = write_and_read(fact, "fact-delta")  # read several times: its keys, then its rows
        merge_by_key(store, FACT, delta, FACT_KEY, delta.count())
    star.fact = store.read(FACT)
    return star


def refresh_warehouse(store: TableStore, cleansed: DataFrame, stamp: str, order: tuple[str, ...] = POSITION, complete: bool = True, force: bool = False, full: bool = False, look_back_days: int = 0, refuse_repeated_keys: bool = False) -> RefreshReport:
    """One daily run on a lasting warehouse: load, and if rows came in, refresh the models and check them.

    A failing check is reported and undoes nothing, so later runs go on from
    there.  ``force`` refreshes the models even if nothing was loaded.  A run
    that isn't ``complete`` stopped after loading and leaves the models alone.
    """
    loaded = load_rows(store, cleansed, stamp, order, refuse_repeated_keys).rows_loaded
    if not complete:
        return RefreshReport("stopped", loaded)
    raw = store.read("incident_raw")
    if raw is None or not (loaded or force):
        return RefreshReport("skipped", loaded)
    star = refresh_models(store, raw, full, look_back_days)
    failures = tuple(row for row in star_checks(raw.sparkSession, star).collect() if row["failures"])
    return RefreshReport("failed" if failures else "passed", loaded, failures)


def refresh_from_csv(spark: SparkSession, path: str, store: TableStore, stamp: str, multiline: bool = True, **options) -> RefreshReport:
    """``refresh_warehouse`` with an export file; one without data lines, or without any, loads nothing.

    Turn ``multiline`` off for exports that are known to have no line breaks in
    fields; they are then read once less.
    """
    rows = cleanse_feed(scan_csv(spark, path, multiline, columns=FEED_COLUMNS))
    return refresh_warehouse(store, rows, stamp, POSITION_COLUMNS, **options)


def stored_rows(store: TableStore) -> dict[str, int]:
    """Rows of each stored table; 0 for one that doesn't exist yet."""
    with ThreadPoolExecutor(len(MODELS)) as pool:
        tables = [store.read(name) for name in MODELS]
        return dict(zip(MODELS, pool.map(lambda table: 0 if table is None else table.count(), tables), strict=True))
