"""Table layouts that let filters skip files: sorted within partitions, or along a space-filling curve."""

from __future__ import annotations

from collections.abc import Sequence

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kindling.operators.dimensional import sized_broadcast


def clustered_writer(partition_by: Sequence[str], sort_by: Sequence[str], partitions: int | None = None):
    """A writer for :meth:`TableStore.publish` that lays rows out for data skipping.

    Rows are range-partitioned on the full sort key, so even a single hot
    partition value (one busy year or date) is split across many tasks, then
    sorted within each task by the partition columns followed by the sort key
    and written partitioned.  Parquet min/max statistics then let date and key
    filters skip files and row groups, and partition filters skip folders.
    """
    partition_by = list(partition_by)
    sort_by = list(sort_by)

    def write(df: DataFrame, path: str) -> None:
        # Without a number, adaptive execution sizes the tasks, so a small write leaves few files.
        ranged = df.repartitionByRange(partitions, *sort_by) if partitions else df.repartitionByRange(*sort_by)
        ordered = ranged.sortWithinPartitions(*partition_by, *sort_by)
        ordered.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)

    return write


def curve_position(codes: Sequence[Column], bits: int) -> Column:
    """A place on the Z-order curve: the bits of all codes in turn, highest first."""
    placed = [F.shiftleft(F.shiftright(code, bit).bitwiseAND(F.lit(1).cast("long")), bit * len(codes) + place) for place, code in enumerate(codes) for bit in range(bits)]
    return reduce(Column.bitwiseOR, placed)


def curve_writer(keys: Sequence[str], bloom_columns: Sequence[str] = (), bits: int = 10, partitions: int | None = None):
    """A writer for :meth:`TableStore.publish` that lets a filter on any one of several keys skip files.

    Sorting by keys one after another helps filters on the first key only.  Along a
    Z-order curve, rows that are close share a file, and each file holds a small
    range of every key.  A key's code is the share of rows up to its value, so
    frequent values spread over more of the curve.  Keys should have far fewer values
    than the table has rows, as the keys of dimensions do.  ``bloom_columns``, with
    many different values, get Bloom filters for searches by equality.
    """

    def write(df: DataFrame, path: str) -> None:
        coded, codes = df, []
        for number, key in enumerate(keys):
            code = f"__code{number}"
            counts = df.groupBy(key).count()
            up_to = F.sum("count").over(Window.orderBy(key)) - F.col("count")
            total = F.sum("count").over(Window.partitionBy())
            values = counts.select(F.col(key).alias(f"__key{number}"), F.floor(up_to * 2**bits / total).alias(code))
            coded = coded.join(sized_broadcast(values, counts.count()), F.col(key).eqNullSafe(F.col(f"__key{number}")), "left")
            codes.append(F.col(code))
        placed = coded.select(*df.columns, curve_position(codes, bits).alias("__place"))
        ranged = placed.repartitionByRange(partitions, "__place") if partitions else placed.repartitionByRange("__place")
        writer = ranged.sortWithinPartitions("__place").drop("__place").write.mode("errorifexists")
        for name in bloom_columns:
            writer = writer.option(f"parquet.bloom.filter.enabled#{name}", "true")
        writer.parquet(path)

    return write
