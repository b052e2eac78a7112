"""The first rows of large groups, without numbering or gathering a group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POSITIONS_PER_BLOCK = 50_000


def last_positions(rows: DataFrame, limits: DataFrame, group: str, position: str, key: str, limit: str, block: int = POSITIONS_PER_BLOCK) -> DataFrame:
    """For each of ``limits``, the position of the last of the first ``limit`` rows of its group.

    ``limits`` holds ``key``, ``group`` and ``limit``; the result holds ``key``
    and ``last_position``.  Rows are counted by block of positions, a running sum
    over those few counts finds the block where the limit falls, and only that
    block's rows are ranked.  A limit of zero, or one beyond the group's rows,
    has no result.  Positions are unique within a group.
    """
    own = rows.select(group, position, F.floor(F.col(position) / block).alias("block"))
    counts = own.join(limits.select(group).distinct(), group, "left_semi").groupBy(group, "block").agg(F.count(F.lit(1)).alias("rows"))
    until = F.sum("rows").over(Window.partitionBy(group).orderBy("block"))
    blocks = counts.withColumn("until", until).select(group, "block", "until", (F.col("until") - F.col("rows")).alias("before"))
    falls = limits.join(blocks, group).where((F.col(limit) > F.col("before")) & (F.col(limit) <= F.col("until")))
    wanted = falls.select(key, group, "block", (F.col(limit) - F.col("before")).alias("rank"))
    ranked = own.join(wanted, [group, "block"]).withColumn("number", F.row_number().over(Window.partitionBy(key).orderBy(position)))
    return ranked.where(F.col("number") == F.col("rank")).select(key, F.col(position).alias("last_position"))
