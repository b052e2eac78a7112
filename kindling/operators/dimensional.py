"""Dimension builders and fact-to-dimension joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindling.functions.calendar import date_key, day_name_padded, day_of_week_from_sunday, iso_week
from kindling.functions.keys import surrogate_key

# Dimensions up to this many rows are broadcast to the fact side of a join.
DEFAULT_BROADCAST_ROWS = 2_000_000


def sized_broadcast(df: DataFrame, rows: int | None, limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is known and within ``limit``.

    With an unknown count the plan is left to the optimizer: adaptive execution
    measures the side at run time and broadcasts it only if it is small, and a
    shuffled join handles it otherwise.
    """
    if rows is not None and rows <= limit:
        return F.broadcast(df)
    return df


def value_dimension(df: DataFrame, value: str, key_name: str, name_name: str) -> DataFrame:
    """Distinct non-null values of one column, each with a stable hash key."""
    values = df.where(F.col(value).isNotNull()).select(F.col(value).alias(name_name)).distinct()
    return values.select(surrogate_key(name_name).alias(key_name), F.col(name_name))


def date_dimension(df: DataFrame, date_col: str, weekday_flag_always_true: bool = True) -> DataFrame:
    """One row per distinct non-null date with its key and calendar attributes.

    ``is_weekday`` is true on every row by default, weekends included, as the
    warehouse has always published it; pass ``weekday_flag_always_true=False``
    for the real Monday-to-Friday flag.
    """
    dates = df.where(F.col(date_col).isNotNull()).select(F.col(date_col).alias("date_day")).distinct()
    d = F.col("date_day")
    weekday = F.lit(True) if weekday_flag_always_true else ~F.dayofweek(d).isin(1, 7)
    return dates.select(
        date_key(d).alias("time_key"),
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        day_of_week_from_sunday(d).alias("day_of_week"),
        F.dayofyear(d).alias("day_of_year"),
        iso_week(d).alias("week_of_year"),
        F.quarter(d).alias("quarter"),
        weekday.alias("is_weekday"),
        day_name_padded(d).alias("day_name"),
    )


def join_dimension(facts: DataFrame, dim: DataFrame, fact_col: str, dim_col: str, dim_rows: int | None = None, how: str = "inner") -> DataFrame:
    """Join facts to a dimension on ``fact_col = dim_col`` and drop the dimension's join column."""
    if fact_col == dim_col:
        return facts.join(sized_broadcast(dim, dim_rows), fact_col, how)
    joined = facts.join(sized_broadcast(dim, dim_rows), F.col(fact_col) == dim[dim_col], how)
    return joined.drop(dim[dim_col])


def lookup_surrogate_keys(facts: DataFrame, lookups: Sequence[tuple[DataFrame, str, str, str, int | None]]) -> DataFrame:
    """Swap natural values for surrogate keys with inner joins.

    Each lookup is ``(dimension, fact natural column, dimension natural column,
    dimension key column, dimension row count or None)``.  A fact row whose
    natural value has no dimension row (for example a null) is dropped.
    """
    out = facts
    for dim, fact_col, dim_col, key_col, rows in lookups:
        slim = dim.select(F.col(dim_col).alias(f"__lk_{dim_col}"), F.col(key_col))
        out = out.join(sized_broadcast(slim, rows), F.col(fact_col) == F.col(f"__lk_{dim_col}"), "inner").drop(f"__lk_{dim_col}")
    return out
