"""Audits of the export feed and of what a load would do with it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindling.functions.text import sql_ident
from kindling.operators.cleanse import cleansed_text_sql, typed_value_sql
from kindling.operators.profiling import unparseable_profile
from kindling.plans.incident_schema import CLEANSED_TYPES, FEED_COLUMNS, RAW_KEY, WATERMARK_COLUMN
from kindling.plans.ingest import key_present


def _digest(columns: list[str] | tuple[str, ...]) -> Column:
    """128 bits that tell rows apart by the given columns; hashes pass over nulls, so their places are hashed too."""
    bits = [f"IF({sql_ident(c)} IS NULL, {1 << i % 30}, 0)" for i, c in enumerate(columns)]
    nulls = [F.expr(" | ".join(bits[i : i + 30])) for i in range(0, len(bits), 30)]
    return F.struct(*[F.xxhash64(F.lit(seed), *nulls, *columns).alias(f"h{seed}") for seed in (1, 2)])


def feed_duplicate_lines(feed: DataFrame) -> DataFrame:
    """Lines repeated verbatim within one file: ``(source_file, first_line, copies)``.

    Grouping is on the file and a digest of all 66 fields (nulls equal), so only
    a few bytes per line are shuffled, and a line copied many times just once.
    """
    groups = feed.groupBy("source_file", _digest(FEED_COLUMNS).alias("digest")).agg(
        F.min("source_line").alias("first_line"), F.count(F.lit(1)).alias("copies")
    )
    return groups.where(F.col("copies") >= 2).select("source_file", "first_line", "copies")


def feed_key_conflicts(cleansed: DataFrame) -> DataFrame:
    """Keys seen more than once in the feed, with rows and distinct versions of the other columns.

    Counted in two levels: rows per (key, version) first, then versions per key,
    so a key with many copies is pre-aggregated before it reaches one task.
    Versions are told apart by a digest of their columns.
    """
    others = [c for c in FEED_COLUMNS if c not in RAW_KEY]
    rows = cleansed.where(key_present())
    per_version = rows.groupBy(*RAW_KEY, _digest(others).alias("digest")).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_version.groupBy(*RAW_KEY).agg(
        F.sum("n").cast("long").alias("occurrences"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.where(F.col("occurrences") > 1)


def classify_batch_changes(latest: DataFrame, raw: DataFrame) -> DataFrame:
    """For each key of a deduplicated batch: insert, update or unchanged against raw.

    Unchanged means every non-key column equals the stored value, null equal
    to null; the load stamp is ignored.  A full outer comparison is avoided: the
    batch is left-joined to raw, both sides shuffled by key.
    """
    others = [c for c in FEED_COLUMNS if c not in RAW_KEY]
    stored = raw.select(*RAW_KEY, F.lit(True).alias("__stored"), *[F.col(c).alias(f"__raw_{c}") for c in others])
    joined = latest.select(*RAW_KEY, *others).join(stored, list(RAW_KEY), "left")
    same = F.lit(True)
    for c in others:
        same = same & F.col(c).eqNullSafe(F.col(f"__raw_{c}"))
    change = F.when(F.col("__stored").isNull(), F.lit("insert")).when(same, F.lit("unchanged")).otherwise(F.lit("update"))
    return joined.select(*RAW_KEY, change.alias("change_type"))


def profile_unparseable_values(feed: DataFrame, raw_types: dict[str, str]) -> DataFrame:
    """For each typed column: values present after null tokens and stripping, and how many fail to parse."""
    typed = [c for c in FEED_COLUMNS if c in raw_types and raw_types[c] != "string" and c in CLEANSED_TYPES]
    texts = feed.select(*[F.expr(cleansed_text_sql(c)).alias(c) for c in typed])
    conversions = {c: (F.col(c), F.expr(typed_value_sql(sql_ident(c), CLEANSED_TYPES[c]))) for c in typed}
    return unparseable_profile(texts, conversions)


def export_load_metrics(cleansed: DataFrame, watermark) -> DataFrame:
    """Per export file: rows read, rows quarantined, rows and distinct keys after the watermark.

    Aggregated per (file, key) first and then per file, so neither a busy file
    nor a heavily repeated key is counted in a single task.
    """
    bound = F.lit(None).cast("timestamp_ntz") if watermark is None else F.lit(watermark.isoformat(sep=" ")).cast("timestamp_ntz")
    passing = key_present() & (bound.isNull() | (F.col(WATERMARK_COLUMN).isNotNull() & (F.col(WATERMARK_COLUMN) > bound)))
    per_key = cleansed.groupBy("source_file", *RAW_KEY).agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(~key_present()).alias("quarantined"),
        F.count_if(passing).alias("passing"),
    )
    per_file = per_key.groupBy("source_file").agg(
        F.sum("read").cast("long").alias("rows_read"),
        F.sum("quarantined").cast("long").alias("rows_quarantined"),
        F.sum("passing").cast("long").alias("rows_passing"),
        F.count_if(F.col("passing") > 0).alias("keys_passing"),
    )
    return per_file.withColumn("any_loaded", F.col("rows_passing") > 0)
