"""Text cleansing: null tokens, Unicode white space and column-name cleaning.

Expressions are written as Spark SQL text and turned into columns with one
``F.expr`` call each: a cleansing pass over a wide table then costs one
round trip to the JVM per column instead of one per literal.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values a CSV reader turns into nulls before anything else happens
# (the default missing-value markers of the pandas CSV reader). Compared exactly:
# ' NA ' with its padding is not one of them.
READ_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Values that mean "no value" once a typed field has been stripped.
STRIPPED_NULL_TOKENS = ("", "None", "nan")

# Characters that count as white space when stripping a field: the set Python's
# str.isspace() accepts - ASCII tab, line feed, vertical tab, form feed, carriage
# return, the four separators U+001C-U+001F, space, next line, no-break space,
# ogham space, U+2000-U+200A, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WHITESPACE_CODE_POINTS = (
    (0x09, 0x0D), (0x1C, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680),
    (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000),
)
WHITESPACE_CHARS = "".join(chr(c) for lo, hi in WHITESPACE_CODE_POINTS for c in range(lo, hi + 1))
# The same set as one Spark SQL string literal and as a list of one-character
# literals, each character written as a \uXXXX escape.
_WHITESPACE_SQL = "'" + "".join(f"\\u{ord(c):04X}" for c in WHITESPACE_CHARS) + "'"
_WHITESPACE_LIST = ", ".join(f"'\\u{ord(c):04X}'" for c in WHITESPACE_CHARS)

_NAME_JUNK = re.compile(r"[^0-9a-zA-Z_]+")


def sql_ident(name: str) -> str:
    """A column name quoted for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: str) -> str:
    """A string quoted as a Spark SQL literal (backslashes and quotes escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_list(tokens: tuple[str, ...]) -> str:
    """Strings as the elements of a Spark SQL ``IN`` list."""
    return ", ".join(sql_literal(t) for t in tokens)


def is_token_sql(x: str, tokens: tuple[str, ...]) -> str:
    """SQL: true when the text is one of the tokens; texts longer than all of them aren't looked up."""
    longest = max((len(t.encode()) for t in tokens), default=0)
    return f"(octet_length({x}) <= {longest} AND {x} IN ({sql_list(tokens)}))"


def null_read_tokens_sql(x: str, tokens: tuple[str, ...] = READ_NULL_TOKENS) -> str:
    """SQL: null when the raw field equals one of the read-time null tokens."""
    return f"CASE WHEN {is_token_sql(x, tokens)} THEN NULL ELSE {x} END"


def is_padded_sql(x: str) -> str:
    """SQL: true when the text begins or ends with Unicode white space.

    Only texts with other than ASCII characters, and those whose first or last
    byte is a control character or space, have their characters looked up.
    """
    return (
        f"((octet_length({x}) <> length({x}) OR {x} < '!' OR substr(CAST({x} AS BINARY), -1, 1) < X'21') "
        f"AND (substr({x}, 1, 1) IN ({_WHITESPACE_LIST}) OR substr({x}, -1, 1) IN ({_WHITESPACE_LIST})))"
    )


def trim_whitespace_sql(x: str) -> str:
    """SQL: the text without leading and trailing Unicode white space, by a slow trim that looks at every character."""
    return f"trim(BOTH {_WHITESPACE_SQL} FROM {x})"


def strip_whitespace_sql(x: str) -> str:
    """SQL: remove leading and trailing Unicode white space.

    Most fields carry no padding, so the first and last characters are looked
    up first and only padded values pay for the character-set trim.
    """
    return f"CASE WHEN {is_padded_sql(x)} THEN {trim_whitespace_sql(x)} ELSE {x} END"


def null_stripped_tokens_sql(x: str, tokens: tuple[str, ...] = STRIPPED_NULL_TOKENS) -> str:
    """SQL: null when a stripped value is empty or one of the stripped null tokens."""
    return f"CASE WHEN {x} IN ({sql_list(tokens)}) THEN NULL ELSE {x} END"


def null_read_tokens(name: str, tokens: tuple[str, ...] = READ_NULL_TOKENS) -> Column:
    """Column ``name`` with read-time null tokens turned into nulls."""
    return F.expr(null_read_tokens_sql(sql_ident(name), tokens))


def strip_whitespace(name: str) -> Column:
    """Column ``name`` without leading and trailing Unicode white space (tabs, no-break spaces too)."""
    return F.expr(strip_whitespace_sql(sql_ident(name)))


def null_stripped_tokens(name: str, tokens: tuple[str, ...] = STRIPPED_NULL_TOKENS) -> Column:
    """Column ``name`` with the stripped null tokens turned into nulls."""
    return F.expr(null_stripped_tokens_sql(sql_ident(name), tokens))


def clean_column_name(name: str) -> str:
    """Lower-case a header and delete everything outside ASCII [0-9a-zA-Z_].

    ``'Incident Number'`` becomes ``'incidentnumber'``; underscores stay.
    """
    return _NAME_JUNK.sub("", name.lower())


def clean_name_expr(name: str) -> Column:
    """The same cleaning as :func:`clean_column_name`, applied to column ``name``."""
    return F.expr(f"regexp_replace(lower({sql_ident(name)}), '[^0-9a-zA-Z_]+', '')")
