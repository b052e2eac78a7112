"""Scanning headered CSV files into all-text DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindling.operators.cleanse import clean_names
from kindling.sources.csv_records import HEADER_SEPARATOR, csv_records, text_lines

# Columns that record where a row came from; ordering by them gives file order.
POSITION_COLUMNS = ("source_file", "source_block", "source_row")


class ColumnOrderError(ValueError):
    """Files that are read together carry different columns, or the same in another order."""


def scan_csv(spark: SparkSession, path: str, multiline: bool = False, keep_position: bool = True, columns: Sequence[str] = ()) -> DataFrame:
    """Read headered CSV files with every field as text; nothing is inferred.

    Fields may be quoted with ``"``, a doubled quote inside quotes is one quote.
    An empty field is null.  With ``keep_position`` the result carries
    ``source_file``, ``source_block`` and ``source_row``, captured at the scan
    before any shuffle; ordering by them follows each file's row order, which
    is what last-row-wins deduplication needs.  Fields with line breaks need
    ``multiline=True``, which reads the files twice, by many tasks each time.

    All files have to carry the same columns in the same order; reading one that
    doesn't is an error, and so are two headers that clean to one name.  Files
    without a header line give no rows, with the given ``columns``.
    """
    if multiline:
        rows = records_to_rows(csv_records(text_lines(spark, path)), columns)
        return rows if keep_position else rows.drop(*POSITION_COLUMNS)
    header = spark.read.option("header", "true").option("escape", '"').csv(path).columns
    if not header:
        return _no_rows(spark, (*columns, *(POSITION_COLUMNS if keep_position else ())))
    names = clean_names(header)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    df = spark.read.schema(schema).option("header", "true").option("escape", '"').option("mode", "PERMISSIVE").option("enforceSchema", "false").csv(path)
    if keep_position:
        # Row order inside a file is (block offset, row id): a block is read by
        # one task in file order, and row ids grow within a task.
        df = df.select(
            "*",
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_block_start").alias("source_block"),
            F.monotonically_increasing_id().alias("source_row"),
        )
    return df.toDF(*names, *df.columns[len(names):])


def _no_rows(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in names]))


def records_to_rows(records: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Split CSV records into text columns named by the files' header, followed by the position columns.

    Files whose headers differ are an error.  Without any header there are no
    rows, with the given ``columns``.
    """
    headers = [row.text.split(HEADER_SEPARATOR) for row in records.where("is_header").select("text").distinct().limit(2).collect()]
    if not headers:
        return _no_rows(records.sparkSession, (*columns, *POSITION_COLUMNS))
    if len(headers) > 1:
        raise ColumnOrderError(f"the files' headers differ: {headers[0]} and {headers[1]}")
    names = clean_names(headers[0])
    schema = ", ".join(f"`{name}` string" for name in names)
    fields = F.from_csv("text", schema, {"escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1"})
    return records.where("not is_header").select(fields.alias("fields"), *POSITION_COLUMNS).select("fields.*", *POSITION_COLUMNS)
