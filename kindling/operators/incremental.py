"""Incremental loading: watermarks, last-row-wins deduplication and key upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindling.operators.dimensional import sized_broadcast


def watermark_filter(df: DataFrame, column: str, watermark: str | None) -> DataFrame:
    """Keep rows whose ``column`` is non-null and strictly after the watermark.

    No watermark (first load) or no such column keeps every row.  The watermark
    is passed as ``'yyyy-MM-dd HH:mm:ss[.ffffff]'`` text so that no host time
    zone is involved.
    """
    if watermark is None or column not in df.columns:
        return df
    bound = F.lit(watermark).cast("timestamp_ntz")
    return df.where(F.col(column).isNotNull() & (F.col(column) > bound))


def last_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], count: str | None = None, needed: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """One row per key: the row that comes last in ``order`` (later wins).

    The last position of each key is found first, from the key and order columns
    alone; whole rows are then dealt by key and position and kept if they hold
    their key's last one.  So no task sorts all the whole rows of its input, and
    a key repeated millions of times is reduced inside each input partition.
    Remaining ties on ``order`` are broken by the payload itself, which keeps the
    result deterministic.  ``count`` names a column for the number of rows that
    the key had.  ``needed`` may leave out keys before whole rows are fetched: it
    gets the keys with their last position, ``last``, a struct whose fields
    ``order0``, ``order1`` and so on are the values of ``order``.  ``df`` is
    computed twice, the first time for few columns.
    """
    keys = list(keys)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    # Null parts of a struct equal each other, so rows with a null in key or order find their position too.
    place = F.struct(*[F.col(k).alias(f"key{i}") for i, k in enumerate(keys)], *[c.alias(f"order{i}") for i, c in enumerate(order_cols)])
    placed = df.withColumn("__place", place)
    counts = [F.count(F.lit(1)).alias("__count")] if count else []
    last = placed.groupBy(*keys).agg(F.max("__place").alias("last"), *counts)
    last = (needed(last) if needed else last).select(F.col("last").alias("__place"), *(["__count"] if count else []))
    kept = placed.join(last.hint("shuffle_hash"), "__place")
    whole = F.struct(*[c for c in df.columns if c not in keys], *(["__count"] if count else []), *keys)
    latest = kept.groupBy("__place").agg(F.max(whole).alias("__latest"))
    return latest.select(*[F.col(f"__latest.{c}").alias(c) for c in df.columns], *([F.col("__latest.__count").alias(count)] if count else []))


def stamp_load_time(df: DataFrame, column: str, stamp: str) -> DataFrame:
    """Add the loader's clock as a zone-free timestamp column (one value per run)."""
    return df.withColumn(column, F.lit(stamp).cast("timestamp_ntz"))


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str], batch_rows: int | None = None, broadcast_limit: int = 2_000_000) -> DataFrame:
    """Merge a batch into a target by key: new keys are inserted, existing keys replaced.

    For an existing key every batch column overwrites the stored value, nulls
    included; target columns the batch does not carry keep their stored value
    (and are null for new keys).  Rows of the target with other keys stay.
    Batch keys must be unique (see :func:`last_row_per_key`).

    When the batch's row count is known and small, its keys are broadcast, so
    the large target is filtered in place without being shuffled.
    """
    keys = list(keys)
    missing = [c for c in target.columns if c not in batch.columns]
    batch_keys = sized_broadcast(batch.select(*keys), batch_rows, broadcast_limit)
    if missing:
        # Stored values of the columns the batch lacks, for the batch's keys only:
        # the target is semi-filtered first, so only matching rows are shuffled.
        carried = target.join(batch_keys, keys, "left_semi").select(*keys, *missing)
        batch = batch.join(carried, keys, "left")
    kept = target.join(batch_keys, keys, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def key_group(key: str, first_characters: int = 5, groups: int = 1024) -> Column:
    """A number below ``groups`` that follows from how a key begins, for partitioning a table by key.

    A key never changes its group.  Keys that count upwards begin alike if they
    are close in time, so a daily load touches few groups.
    """
    return F.pmod(F.crc32(F.substring(key, 1, first_characters).cast("binary")), F.lit(groups)).cast("int")


def incremental_date_filter(df: DataFrame, column: str, latest: object | None) -> DataFrame:
    """Keep rows dated on or after the target's latest date; all rows when there is none."""
    if latest is None:
        return df
    return df.where(F.col(column) >= F.lit(latest))


def high_water_mark(df: DataFrame | None, column: str):
    """Greatest value of ``column``; ``None`` for a missing table, a missing column or no rows."""
    if df is None or column not in df.columns:
        return None
    return df.agg(F.max(column).alias("m")).first()["m"]


def format_timestamp(value) -> str | None:
    """Render a naive datetime as text Spark casts back without any zone shift."""
    if value is None:
        return None
    return value.isoformat(sep=" ")
