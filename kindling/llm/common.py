"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindling.session import work_dir


def column(name: str) -> Column:
    """A column by its exact name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to a new folder in the shared work folder and read it back.

    This cuts the lineage: what reads the result after an executor was lost
    starts from the files.
    """
    path = f"{work_dir(frame.sparkSession)}/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def packed(frame: DataFrame, *taken: str) -> Column:
    """All columns but the taken ones, as one struct that travels beside an operator's own columns."""
    rest = [column(name) for name in frame.columns if name not in taken]
    return F.struct(*rest) if rest else F.struct(F.lit(True).alias("none"))


def unpacked(frame: DataFrame, names: list[str], struct: str, **results: Column) -> DataFrame:
    """The input's columns in their order, then the results; a result replaces a column of its name."""
    old = [results[name].alias(name) if name in results else F.col(struct).getField(name).alias(name) for name in names]
    return frame.select(*old, *(value.alias(name) for name, value in results.items() if name not in names))
