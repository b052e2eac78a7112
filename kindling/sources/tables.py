"""Reading named Parquet tables from a folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from kindling.session import work_dir


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def write_and_read(frame: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    Like a checkpoint it cuts the lineage, but the frame is computed only once
    and later reads take just the columns they need.
    """
    path = f"{work_dir(frame.sparkSession)}/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
