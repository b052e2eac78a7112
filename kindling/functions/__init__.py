"""Column expressions used by the warehouse operators.

All of them are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation; none calls back into Python.
"""

from kindling.functions.calendar import date_key, day_name_padded, day_of_week_from_sunday, iso_week
from kindling.functions.keys import surrogate_key
from kindling.functions.parse import coerce_decimal, coerce_integer, parse_date_ymd, parse_timestamp_12h
from kindling.functions.text import (
    READ_NULL_TOKENS,
    STRIPPED_NULL_TOKENS,
    clean_column_name,
    clean_name_expr,
    null_read_tokens,
    null_stripped_tokens,
    strip_whitespace,
)

__all__ = [
    "READ_NULL_TOKENS",
    "STRIPPED_NULL_TOKENS",
    "clean_column_name",
    "clean_name_expr",
    "coerce_decimal",
    "coerce_integer",
    "date_key",
    "day_name_padded",
    "day_of_week_from_sunday",
    "iso_week",
    "null_read_tokens",
    "null_stripped_tokens",
    "parse_date_ymd",
    "parse_timestamp_12h",
    "strip_whitespace",
    "surrogate_key",
]
