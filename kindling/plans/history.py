"""What daily loads overwrite or pass over: earlier versions of incidents, and changes that came late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kindling.operators.cleanse import conform_columns
from kindling.operators.incremental import last_row_per_key, stamp_load_time, upsert
from kindling.plans.incident_schema import BASE_NAMES, FACT_KEY, LOAD_STAMP, RAW_COLUMNS, RAW_KEY, STAGING_NAMES, WATERMARK_COLUMN, raw_type
from kindling.plans.ingest import POSITION, loadable_rows

_RAW_NAMES = {base: raw for raw, base in BASE_NAMES}
# Attributes whose changes make a new version, by staging name, with their raw columns.
TRACKED = {name: _RAW_NAMES[base] for name, base in STAGING_NAMES if name not in (*FACT_KEY, "incident_id", "data_as_of_dttm", "data_loaded_at_dttm")}


def _dated(rows: DataFrame) -> DataFrame:
    return loadable_rows(rows).where(F.col(WATERMARK_COLUMN).isNotNull())


def incident_history(raw: DataFrame, cleansed: DataFrame) -> DataFrame:
    """Every version of each incident exposure, with the time span in which it held.

    Versions follow the source's own change time, so a late file's rows take
    their place in the past.  Rows without a change time are left out.  Of rows
    with equal key and change time, the feed's last one counts, then the stored
    one.  A version ends where the next one with other tracked values begins.
    """
    tracked = [F.col(source).cast(raw_type(source)).alias(name) for name, source in TRACKED.items()]
    key = [F.col(source).alias(name) for source, name in zip(RAW_KEY, FACT_KEY, strict=True)]
    seen = F.col(WATERMARK_COLUMN).cast("timestamp_ntz").alias("valid_from")
    stored = _dated(raw).select(*key, seen, F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("long").alias("source_line"), *tracked)
    observed = _dated(cleansed).select(*key, seen, *POSITION, *tracked).unionByName(stored)
    # Stored rows have no position, and nulls come before all feed rows.
    observed = last_row_per_key(observed, [*FACT_KEY, "valid_from"], POSITION)

    in_time = Window.partitionBy(*FACT_KEY).orderBy("valid_from")
    state = F.struct(*TRACKED)
    versions = observed.withColumn("changed", ~state.eqNullSafe(F.lag(state).over(in_time))).where("changed")
    until = F.lead("valid_from").over(in_time)
    return versions.select(
        *FACT_KEY, F.row_number().over(in_time).alias("version"), "valid_from", until.alias("valid_to"), until.isNull().alias("is_current"), *TRACKED
    )


def repair_raw(raw: DataFrame, cleansed: DataFrame, stamp: str) -> DataFrame:
    """The raw table with every change that the load watermark had passed over.

    Per key the feed row with the latest change time is loaded if the table
    lacks the key or holds an earlier or undated version.  A second repair
    changes nothing.  Whole rows are fetched only for keys that were passed over.
    """
    stored = raw.select(*RAW_KEY, F.col(WATERMARK_COLUMN).alias("stored_as_of"))

    def passed_over(newest: DataFrame) -> DataFrame:
        return newest.join(stored, list(RAW_KEY), "left").where(F.col("stored_as_of").isNull() | (F.col("stored_as_of") < F.col("last.order0")))

    missed = last_row_per_key(_dated(cleansed), RAW_KEY, [WATERMARK_COLUMN, *POSITION], needed=passed_over)
    batch = conform_columns(missed, [c for c in RAW_COLUMNS if c != LOAD_STAMP], {c: raw_type(c) for c in RAW_COLUMNS})
    return upsert(raw.select(*RAW_COLUMNS), stamp_load_time(batch, LOAD_STAMP, stamp), RAW_KEY)
