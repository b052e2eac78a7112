"""Schema-driven cleansing of all-text batches.

A batch arrives with every field as text.  Cleansing applies, in one
projection, the read-time null tokens to every column and, for each declared
column, Unicode stripping, the stripped null tokens and a type-specific parser.
Undeclared columns pass through as text.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindling.functions.parse import (
    coerce_decimal_sql,
    coerce_integer_sql,
    parse_date_ymd_sql,
    parse_timestamp_12h_sql,
)
from kindling.functions.text import (
    READ_NULL_TOKENS,
    STRIPPED_NULL_TOKENS,
    clean_column_name,
    is_padded_sql,
    is_token_sql,
    null_read_tokens_sql,
    null_stripped_tokens_sql,
    sql_ident,
    trim_whitespace_sql,
)


class ColumnCollisionError(ValueError):
    """Two source columns clean to the same name."""


def clean_names(names: Iterable[str]) -> list[str]:
    """Clean header names; raise when two of them clean to the same name."""
    names = list(names)
    cleaned = [clean_column_name(n) for n in names]
    seen: dict[str, str] = {}
    for original, name in zip(names, cleaned):
        if name in seen:
            raise ColumnCollisionError(f"columns {seen[name]!r} and {original!r} both clean to {name!r}")
        seen[name] = original
    return cleaned


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to its cleaned name (lower-case, [0-9a-z_] only)."""
    return df.toDF(*clean_names(df.columns))


def typed_value_sql(x: str, spark_type: str) -> str:
    """SQL parsing a stripped, token-free text value into the declared type."""
    t = spark_type.lower().replace(" ", "")
    if t == "string":
        return x
    if t in ("int", "integer"):
        return coerce_integer_sql(x)
    if t.startswith("decimal"):
        precision, scale = (int(p) for p in t[t.index("(") + 1 : t.index(")")].split(","))
        return coerce_decimal_sql(x, precision, scale)
    if t == "date":
        return parse_date_ymd_sql(x)
    if t in ("timestamp_ntz", "timestamp"):
        return parse_timestamp_12h_sql(x)
    raise ValueError(f"no parser for declared type {spark_type!r}")


def cleansed_text_sql(name: str, read_tokens=READ_NULL_TOKENS, stripped_tokens=STRIPPED_NULL_TOKENS) -> str:
    """SQL for a declared column's text after null tokens and stripping, before parsing.

    Text without padding is compared with both sets of tokens at once; only padded text is stripped and compared again.
    """
    x = sql_ident(name)
    unpadded = tuple(dict.fromkeys([*read_tokens, *[t for t in stripped_tokens if t == t.strip()]]))
    stripped = trim_whitespace_sql(x)
    return (
        f"CASE WHEN {is_token_sql(x, unpadded)} THEN NULL "
        f"WHEN {is_padded_sql(x)} THEN {null_stripped_tokens_sql(stripped, stripped_tokens)} ELSE {x} END"
    )


def cleanse_by_schema(
    df: DataFrame,
    declared_types: Mapping[str, str],
    keep: Iterable[str] = (),
    read_tokens: tuple[str, ...] = READ_NULL_TOKENS,
    stripped_tokens: tuple[str, ...] = STRIPPED_NULL_TOKENS,
) -> DataFrame:
    """Cleanse every column of an all-text batch.

    ``keep`` lists bookkeeping columns (file name, line number) copied unchanged.
    Texts and typed values are two projections, so that every parser reads a
    plain column and a column's text is worked out once.
    """
    keep = list(keep)
    columns = [c for c in df.columns if c not in keep]
    declared = {c: declared_types[c] for c in columns if c in declared_types}

    def text(c: str) -> str:
        return cleansed_text_sql(c, read_tokens, stripped_tokens) if c in declared else null_read_tokens_sql(sql_ident(c), read_tokens)

    texts = df.select(*[F.col(c) for c in keep], *[F.expr(text(c)).alias(c) for c in columns])
    return texts.select(*[F.col(c) for c in keep], *[F.expr(typed_value_sql(sql_ident(c), declared.get(c, "string"))).alias(c) for c in columns])


def conform_columns(df: DataFrame, columns: Iterable[str], types: Mapping[str, str] | None = None, keep: Iterable[str] = ()) -> DataFrame:
    """Reorder to a target column list, drop extras and add missing columns as typed nulls."""
    types = types or {}
    present = set(df.columns)
    exprs = [F.col(c) for c in keep]
    for name in columns:
        if name in present:
            exprs.append(F.col(name))
        else:
            exprs.append(F.lit(None).cast(types.get(name, "string")).alias(name))
    return df.select(*exprs)


def cast_rename(df: DataFrame, mapping: Iterable[tuple[str, str, str | None]]) -> DataFrame:
    """Project ``(source, alias, type)`` triples; a ``None`` type keeps the column's type."""
    exprs = []
    for source, alias, spark_type in mapping:
        c = F.col(source)
        exprs.append((c.cast(spark_type) if spark_type else c).alias(alias))
    return df.select(*exprs)
