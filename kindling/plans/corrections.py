"""Correction files: small CSV files kept as text lines, checked and read before loading.

Headers vary between files (case, hyphens, doubled spaces, dropped or
reordered columns); they are cleaned to raw column names and checked against
the raw table before any value is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindling.functions.text import clean_name_expr
from kindling.sources.csv_lines import csv_header_fields, field_value, parse_csv_lines, split_csv_line


def normalize_feed_header(lines: DataFrame) -> DataFrame:
    """One row per header field of each file with its cleaned name and whether it collides."""
    headers = csv_header_fields(lines).select("source_file", F.posexplode("header_fields").alias("pos", "header"))
    named = headers.select(
        "source_file",
        (F.col("pos") + 1).cast("int").alias("column_position"),
        "header",
        clean_name_expr("header").alias("clean_name"),
    )
    counts = named.groupBy("source_file", "clean_name").agg(F.count(F.lit(1)).alias("__n"))
    return named.join(counts, ["source_file", "clean_name"]).select(
        "source_file", "column_position", "header", "clean_name", (F.col("__n") > 1).alias("collides")
    )


def validate_correction_headers(lines: DataFrame, raw_columns: Sequence[str], optional: Sequence[str] = ()) -> DataFrame:
    """Header problems per file: unknown_column, missing_column or collision.

    ``raw_columns`` is the raw table's column list (schema metadata); the
    columns in ``optional`` may be absent without being reported.
    """
    named = normalize_feed_header(lines)
    known = F.array(*[F.lit(c) for c in raw_columns])
    required = F.array(*[F.lit(c) for c in raw_columns if c not in optional])
    unknown = named.where(~F.array_contains(known, F.col("clean_name"))).select(
        "source_file", F.col("clean_name").alias("column_name"), F.lit("unknown_column").alias("issue")
    )
    collision = named.where("collides").select(
        "source_file", F.col("clean_name").alias("column_name"), F.lit("collision").alias("issue")
    )
    present = named.groupBy("source_file").agg(F.collect_set("clean_name").alias("__present"))
    missing = present.select(
        "source_file", F.explode(F.array_except(required, F.col("__present"))).alias("column_name"), F.lit("missing_column").alias("issue")
    )
    return unknown.unionByName(collision).unionByName(missing).distinct()


def scan_csv_export(lines: DataFrame) -> DataFrame:
    """Field values of every data line under its header: ``(source_file, line_no, column_position, header, value)``."""
    return parse_csv_lines(lines)


def correction_rows(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Correction files as wide text rows: one per data line, one column per raw column.

    Each row carries ``source_file``, ``source_line`` and ``__present`` (the
    cleaned names its file's header holds).  A field is found by its cleaned
    header name, so files may order columns freely; a column the file lacks is
    null and absent from ``__present``.  No explode or pivot is needed: the
    file's header is joined to its lines once.
    """
    headers = csv_header_fields(lines).select(
        "source_file",
        "header_line_no",
        F.transform("header_fields", lambda h: F.regexp_replace(F.lower(h), "[^0-9a-zA-Z_]+", "")).alias("__present"),
    )
    data = lines.join(headers, "source_file").where(F.col("line_no") > F.col("header_line_no"))
    values = F.transform(split_csv_line(F.col("line")), lambda f: field_value(f))
    rows = data.select("source_file", F.col("line_no").alias("source_line"), "__present", values.alias("__values"))
    picked = []
    for c in columns:
        position = F.array_position(F.col("__present"), F.lit(c))
        picked.append(F.when(position > 0, F.get(F.col("__values"), (position - 1).cast("int"))).alias(c))
    return rows.select("source_file", "source_line", "__present", *picked)


def loadable_files(lines: DataFrame, raw_columns: Sequence[str], optional: Sequence[str] = ()) -> DataFrame:
    """Files whose header has no unknown or colliding column (missing columns are allowed)."""
    problems = validate_correction_headers(lines, raw_columns, optional).where(F.col("issue") != "missing_column")
    return lines.select("source_file").distinct().join(problems.select("source_file").distinct(), "source_file", "left_anti")


def latest_present_values(rows: DataFrame, keys: Sequence[str], columns: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key and column, the value of the last row (in ``order``) whose file carries that column.

    Loading files one after another, a file without a column leaves the value
    an earlier file wrote; this takes, for every column separately, the last
    row that had it.  The result holds one struct per column, null when no row
    carried the column.  All of it is one aggregation with map-side partial
    aggregation, so a heavily corrected key never gathers in one task.
    """
    aggs = []
    for c in columns:
        carried = F.array_contains(F.col("__present"), F.lit(c))
        aggs.append(F.max(F.when(carried, F.struct(*[F.col(o) for o in order], F.col(c).alias("v")))).alias(c))
    return rows.groupBy(*keys).agg(*aggs)
