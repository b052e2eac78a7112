"""CSV parsing of text already stored one physical line per row.

Correction files arrive as rows ``(source_file, line_no, line)``.  Fields are
comma-separated; a field wrapped in double quotes may contain commas, and a
doubled quote inside it stands for one quote.  Splitting uses one regular
expression per line, so it stays inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindling.functions.text import READ_NULL_TOKENS

# One field after its comma: a quoted run (doubled quotes allowed) or anything up to
# the next comma.  Possessive repeats keep long quoted fields off the stack.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def split_csv_line(line: Column | str) -> Column:
    """Array of the raw (still quoted) fields of a CSV line."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote_field(field: Column) -> Column:
    """Strip enclosing quotes and turn doubled quotes into one; other text is unchanged."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - F.lit(2)), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def field_value(field: Column, null_tokens: tuple[str, ...] = READ_NULL_TOKENS) -> Column:
    """Unquoted field text, null when empty or a read-time null token."""
    value = unquote_field(field)
    return F.when(~value.isin(*null_tokens), value)


def csv_header_fields(lines: DataFrame) -> DataFrame:
    """Header of each file: its line with the smallest ``line_no``, split into fields.

    Returns ``(source_file, header_line_no, header_fields)`` with unquoted header text.
    """
    first = lines.groupBy("source_file").agg(
        F.min_by(F.struct("line_no", "line"), F.col("line_no")).alias("h")
    )
    return first.select(
        "source_file",
        F.col("h.line_no").alias("header_line_no"),
        F.transform(split_csv_line(F.col("h.line")), unquote_field).alias("header_fields"),
    )


def parse_csv_lines(lines: DataFrame, null_tokens: tuple[str, ...] = READ_NULL_TOKENS) -> DataFrame:
    """One row per data line and header position: ``(source_file, line_no, column_position, header, value)``.

    A line shorter than its header yields nulls for the missing positions;
    fields beyond the header are ignored.  Repeated lines are kept, each under
    its own line number.
    """
    headers = csv_header_fields(lines)
    data = lines.join(headers, "source_file").where(F.col("line_no") > F.col("header_line_no"))
    fields = data.select(
        "source_file",
        "line_no",
        "header_fields",
        F.transform(split_csv_line(F.col("line")), lambda f: field_value(f, null_tokens)).alias("values"),
    )
    exploded = fields.select(
        "source_file", "line_no", "values", F.posexplode("header_fields").alias("pos", "header")
    )
    return exploded.select(
        "source_file",
        "line_no",
        (F.col("pos") + 1).cast("int").alias("column_position"),
        "header",
        F.get(F.col("values"), F.col("pos")).alias("value"),
    )
