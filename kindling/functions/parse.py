"""Lenient parsers: malformed input becomes null instead of failing the job.

Every parser first checks the exact text shape with a regular expression and
only then converts, so the result never depends on how permissive a Spark
cast or datetime pattern happens to be.  Each is available as SQL text (to
compose without extra JVM round trips) and as a column of a named input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kindling.functions.text import sql_ident, sql_literal

# A calendar date written year/month/day with one- or two-digit month and day.
DATE_YMD_PATTERN = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"
# A 12-hour wall-clock time: year/month/day hour:minute:second AM|PM, either case,
# its three parts apart by one space or by any white space.
_TIMESTAMP_12H_PARTS = ("^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}", "(?:0?[1-9]|1[0-2]):[0-5]?[0-9]:[0-5]?[0-9]", r"[AaPp][Mm]\z")
TIMESTAMP_12H_PATTERN = " ".join(_TIMESTAMP_12H_PARTS)
SPACED_TIMESTAMP_12H_PATTERN = r"\s+".join(_TIMESTAMP_12H_PARTS)

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def parse_date_ymd_sql(x: str) -> str:
    """SQL: ``yyyy/M/d`` text to a date; null when malformed or not a real calendar date."""
    return f"CASE WHEN {x} RLIKE {sql_literal(DATE_YMD_PATTERN)} THEN try_cast(replace({x}, '/', '-') AS DATE) END"


def _clock_12h_sql(x: str) -> str:
    """SQL: text of the 12-hour shape with single spaces to a timestamp; null for an impossible date."""
    afternoon, twelve = f"substr(CAST({x} AS BINARY), -2, 1) IN (X'50', X'70')", f"{x} LIKE '% 12:%'"
    half_day = (
        f"CASE WHEN {afternoon} AND NOT {twelve} THEN INTERVAL '12' HOUR "
        f"WHEN {twelve} AND NOT {afternoon} THEN INTERVAL '-12' HOUR ELSE INTERVAL '0' HOUR END"
    )
    return f"try_cast(replace(substring_index({x}, ' ', 2), '/', '-') AS TIMESTAMP_NTZ) + {half_day}"


def parse_timestamp_12h_sql(x: str) -> str:
    """SQL: ``yyyy/M/d h:m:s AM|PM`` text to a zone-free timestamp, taken as written.

    12 AM is midnight and 12 PM is noon; an hour outside 1..12, a minute or
    second above 59 or an impossible date gives null.  The text's shape is
    checked first; what passes differs from Spark's own notation only in its
    slashes and its half of the day, so a plain cast reads it, which costs much
    less than a formatter with a pattern.
    """
    spaced = f"regexp_replace({x}, '\\\\s+', ' ')"
    return (
        f"CASE WHEN {x} RLIKE {sql_literal(TIMESTAMP_12H_PATTERN)} THEN {_clock_12h_sql(x)} "
        f"WHEN {x} RLIKE {sql_literal(SPACED_TIMESTAMP_12H_PATTERN)} THEN {_clock_12h_sql(spaced)} END"
    )


def _plain_number_sql(x: str) -> str:
    """SQL: true when the text uses only digits, sign, point and exponent characters.

    Together with a successful cast this accepts exactly a signed number with
    optional fraction and exponent; it rules out the forms a Java number
    parser would also take (``Infinity``, ``NaN``, hexadecimal, ``1d``).
    """
    return f"(length({x}) > 0 AND translate({x}, '0123456789eE+-.', '') = '')"


def coerce_decimal_sql(x: str, precision: int = 38, scale: int = 9) -> str:
    """SQL: clean numeric text (sign, fraction, exponent) to a decimal; null otherwise."""
    return f"CASE WHEN {_plain_number_sql(x)} THEN try_cast({x} AS DECIMAL({precision},{scale})) END"


def coerce_integer_sql(x: str) -> str:
    """SQL: clean numeric text to a 32-bit integer when integral and in range; null otherwise.

    Text written as Spark writes an integer is read as one; only other notations are read as doubles.
    """
    whole, double = f"try_cast({x} AS INT)", f"try_cast({x} AS DOUBLE)"
    return (
        f"CASE WHEN {x} < ':' AND CAST({whole} AS STRING) = {x} THEN {whole} "
        f"WHEN {_plain_number_sql(x)} AND {double} % 1 = 0 AND {double} BETWEEN {INT_MIN} AND {INT_MAX} THEN CAST({double} AS INT) END"
    )


def parse_date_ymd(name: str) -> Column:
    """Column ``name`` parsed as a ``yyyy/M/d`` date ('2023/1/5' and '2023/01/05' alike)."""
    return F.expr(parse_date_ymd_sql(sql_ident(name)))


def parse_timestamp_12h(name: str) -> Column:
    """Column ``name`` parsed as a 12-hour ``yyyy/M/d h:m:s AM|PM`` wall-clock time."""
    return F.expr(parse_timestamp_12h_sql(sql_ident(name)))


def coerce_decimal(name: str, precision: int = 38, scale: int = 9) -> Column:
    """Column ``name`` as a decimal: ``'1.5e4'`` is 15000; ``'1,000'``, ``'$1,200'``, ``'inf'`` are null."""
    return F.expr(coerce_decimal_sql(sql_ident(name), precision, scale))


def coerce_integer(name: str) -> Column:
    """Column ``name`` as an int: ``'3.0'`` is 3, ``'1e1'`` is 10; ``'2.5'`` and ``'3000000000'`` are null."""
    return F.expr(coerce_integer_sql(sql_ident(name)))
