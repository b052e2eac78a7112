"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_for_cpu(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Deal a DataFrame's rows across the cluster when it arrives in too few partitions.

    CPU-heavy row work (parsing dozens of text columns) runs one task per input
    partition; a large file written as one row group would otherwise be parsed
    by a single core.  When the input already has at least ``min_partitions``
    partitions (default: the cluster's parallelism), as any large table does,
    nothing changes and no shuffle is added.  Rows are dealt by a running number:
    Spark's own round robin would first sort each input partition in memory.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.withColumn("__number", F.monotonically_increasing_id()).repartition(target, "__number").drop("__number")
