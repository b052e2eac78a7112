"""Column profiles computed in a single aggregation pass.

Each profile is one ``agg`` over the table (partial aggregation per input
partition, one tiny final row) followed by ``stack`` to turn the wide result
into one row per column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _literal(name: str) -> str:
    return "'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_rate_profile(df: DataFrame) -> DataFrame:
    """Null rows, total rows and null share (0 for an empty table) for every column."""
    names = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(names)],
    )
    parts = ", ".join(f"{_literal(c)}, n{i}, __total" for i, c in enumerate(names))
    rows = agg.selectExpr(f"stack({len(names)}, {parts}) as (column_name, null_rows, total_rows)")
    share = F.when(F.col("total_rows") > 0, F.col("null_rows") / F.col("total_rows")).otherwise(F.lit(0.0))
    return rows.select("column_name", "null_rows", "total_rows", share.cast("double").alias("null_share"))


def unparseable_profile(df: DataFrame, conversions: Mapping[str, tuple[Column, Column]]) -> DataFrame:
    """Per column: values present before parsing and how many of them fail to parse.

    ``conversions`` maps a column name to ``(present, parsed)`` expressions: a
    value counts as present when ``present`` is non-null, and as unparseable
    when ``parsed`` is then null.
    """
    names = list(conversions)
    aggs = []
    for i, name in enumerate(names):
        present, parsed = conversions[name]
        aggs.append(F.count_if(present.isNotNull()).alias(f"p{i}"))
        aggs.append(F.count_if(present.isNotNull() & parsed.isNull()).alias(f"u{i}"))
    parts = ", ".join(f"{_literal(n)}, p{i}, u{i}" for i, n in enumerate(names))
    return df.agg(*aggs).selectExpr(
        f"stack({len(names)}, {parts}) as (column_name, values_present, values_unparseable)"
    )
