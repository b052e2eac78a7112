"""Loading daily exports into the typed raw table.

An export arrives as all-text rows with their file and line position.  A load
cleanses them by the declared schema, sets aside rows whose key cannot be
parsed, keeps rows whose source change time is after the raw table's
watermark, resolves repeated keys to their last row, stamps the run's clock
and upserts into raw.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindling.operators.cleanse import cleanse_by_schema, conform_columns
from kindling.operators.dimensional import sized_broadcast
from kindling.operators.partitioning import spread_for_cpu
from kindling.session import work_dir
from kindling.operators.incremental import (
    format_timestamp,
    high_water_mark,
    last_row_per_key,
    stamp_load_time,
    upsert,
    watermark_filter,
)
from kindling.plans.incident_schema import (
    CLEANSED_TYPES,
    FEED_COLUMNS,
    LOAD_STAMP,
    RAW_COLUMNS,
    RAW_KEY,
    WATERMARK_COLUMN,
    raw_type,
)
from kindling.sources.tables import write_and_read

POSITION = ("source_file", "source_line")
# Columns that record where a row came from: a stored feed has file and line, a
# CSV scan has file, block and row; none of them is cleansed.
POSITION_COLUMNS = ("source_file", "source_line", "source_block", "source_row")


def cleanse_feed(feed: DataFrame) -> DataFrame:
    """Export rows typed by the declared schema, with their file and line kept.

    Read-time null tokens become null in every column; declared columns are
    then stripped of Unicode white space, lose the stripped null tokens and are
    parsed by type.  The undeclared columns stay source text.  Input arriving in
    fewer partitions than the cluster has cores is spread first, since parsing
    is the CPU-heavy part of a load.
    """
    keep = [c for c in POSITION_COLUMNS if c in feed.columns]
    return cleanse_by_schema(spread_for_cpu(feed), CLEANSED_TYPES, keep=keep)


def key_present() -> F.Column:
    return F.col(RAW_KEY[0]).isNotNull() & F.col(RAW_KEY[1]).isNotNull()


def loadable_rows(cleansed: DataFrame) -> DataFrame:
    """Cleansed rows whose key is complete."""
    return cleansed.where(key_present())


def quarantine_bad_keys(feed: DataFrame) -> DataFrame:
    """Export rows that cannot be loaded because a key part is missing or unparseable.

    Returns ``(source_file, source_line, incident_number_text,
    exposure_number_text, reason)`` with the export's own key text.
    """
    inc, exp = RAW_KEY
    cleansed = cleanse_by_schema(
        feed.select(*POSITION, F.col(inc), F.col(exp), F.col(inc).alias("__inc_text"), F.col(exp).alias("__exp_text")),
        {inc: raw_type(inc), exp: raw_type(exp)},
        keep=[*POSITION, "__inc_text", "__exp_text"],
    )
    bad = cleansed.where(~key_present())
    reason = F.when(F.col(inc).isNull(), F.lit("missing_incident_number")).otherwise(F.lit("bad_exposure_number"))
    return bad.select(
        *POSITION,
        F.col("__inc_text").alias("incident_number_text"),
        F.col("__exp_text").alias("exposure_number_text"),
        reason.alias("reason"),
    )


def latest_row_per_key(cleansed: DataFrame, order=POSITION) -> DataFrame:
    """One row per complete key: its last occurrence in file order, without position columns."""
    rows = loadable_rows(cleansed)
    latest = last_row_per_key(rows, RAW_KEY, order)
    return latest.select(*[c for c in FEED_COLUMNS if c in latest.columns])


@dataclass
class LoadResult:
    """Outcome of one load: the merged raw table (lazy) and what was loaded."""

    raw: DataFrame
    batch: DataFrame
    rows_loaded: int
    watermark: object

    @property
    def loaded(self) -> bool:
        return self.rows_loaded > 0


def prepare_batch(cleansed: DataFrame, watermark, stamp: str, order=POSITION, count: str | None = None) -> DataFrame:
    """Rows to upsert: complete keys after the watermark, last row per key, conformed and stamped.

    ``count`` names a column for the number of rows that each key had.
    """
    passing = watermark_filter(loadable_rows(cleansed), WATERMARK_COLUMN, format_timestamp(watermark))
    latest = last_row_per_key(passing, RAW_KEY, order, count)
    conformed = conform_columns(latest, [c for c in RAW_COLUMNS if c != LOAD_STAMP], {c: raw_type(c) for c in RAW_COLUMNS}, keep=[count] if count else [])
    return stamp_load_time(conformed, LOAD_STAMP, stamp)


def load_export(raw: DataFrame | None, cleansed: DataFrame, stamp: str, order=POSITION) -> LoadResult:
    """Load one export's cleansed rows into ``raw`` (``None`` for a first load).

    The watermark is the raw table's newest load stamp.  The batch is cleansed
    and deduplicated once and written to the shared work folder, then
    counted; a small batch has its keys broadcast so the raw table is merged
    without being shuffled.
    """
    watermark = high_water_mark(raw, LOAD_STAMP)
    batch = write_and_read(prepare_batch(cleansed, watermark, stamp, order), "batch")
    rows = batch.count()
    if raw is None:
        merged = batch
    elif rows == 0:
        merged = raw
    else:
        merged = upsert(raw, batch, RAW_KEY, batch_rows=rows)
    return LoadResult(merged, batch, rows, watermark)


def load_corrections(raw: DataFrame, lines: DataFrame, stamp: str) -> tuple[DataFrame, int]:
    """Load correction files (CSV text lines) into ``raw``; return the merged table and keys loaded.

    Files with an unknown or colliding header column are left out; files may
    lack columns.  Rows pass the same cleansing, key and watermark rules as an
    export (a file without ``data_as_of`` keeps all its rows).  Per key and
    column the last file carrying the column wins; columns no loaded file
    carried keep their stored value for existing keys and are null for new ones.
    """
    from kindling.plans.corrections import correction_rows, latest_present_values, loadable_files

    columns = [c for c in RAW_COLUMNS if c != LOAD_STAMP]
    usable = lines.join(loadable_files(lines, RAW_COLUMNS, optional=(LOAD_STAMP,)), "source_file", "left_semi")
    text_rows = correction_rows(usable, columns)
    cleansed = cleanse_by_schema(text_rows, CLEANSED_TYPES, keep=["source_file", "source_line", "__present"])
    watermark = format_timestamp(high_water_mark(raw, LOAD_STAMP))
    passing = loadable_rows(cleansed)
    if watermark is not None:
        has_as_of = F.array_contains(F.col("__present"), F.lit(WATERMARK_COLUMN))
        bound = F.lit(watermark).cast("timestamp_ntz")
        passing = passing.where(~has_as_of | (F.col(WATERMARK_COLUMN).isNotNull() & (F.col(WATERMARK_COLUMN) > bound)))
    others = [c for c in columns if c not in RAW_KEY]
    work_dir(raw.sparkSession)
    latest = latest_present_values(passing, RAW_KEY, others, ["source_file", "source_line"]).checkpoint()
    loaded = latest.count()
    if loaded == 0:
        return raw, 0
    stored = raw.join(sized_broadcast(latest.select(*RAW_KEY), loaded), list(RAW_KEY), "left_semi").select(
        *RAW_KEY, *[F.col(c).alias(f"__stored_{c}") for c in others]
    )
    merged_rows = latest.join(stored, list(RAW_KEY), "left").select(
        *RAW_KEY,
        *[F.when(F.col(c).isNotNull(), F.col(f"{c}.v")).otherwise(F.col(f"__stored_{c}")).cast(raw_type(c)).alias(c) for c in others],
    )
    batch = stamp_load_time(merged_rows, LOAD_STAMP, stamp).select(*RAW_COLUMNS)
    return upsert(raw.select(*RAW_COLUMNS), batch, RAW_KEY, batch_rows=loaded), loaded
