"""Data-quality checks.

Each check returns the offending rows (empty means it passes).  The suite runs
declared checks and reports one failure count per check; a failing suite
raises :class:`QualityCheckFailed` but undoes nothing that was already written.
Every check is an aggregation or an anti join with partial aggregation before
the shuffle, so a heavily repeated value never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindling.operators.dimensional import sized_broadcast


class QualityCheckFailed(RuntimeError):
    """At least one data check reported failures."""


def as_text(c):
    """Render a value as text for reports; dates come out as yyyy-MM-dd."""
    return F.col(c).cast("string") if isinstance(c, str) else c.cast("string")


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` that occur more than once: ``(value, occurrences)``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null."""
    return df.where(F.col(column).isNull())


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Null rows per column in one pass: ``(column, null_rows)``."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(columns))
    return agg.selectExpr(f"stack({len(columns)}, {pairs}) as (column, null_rows)")


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str, parent_rows: int | None = None) -> DataFrame:
    """Non-null child values with no parent row: ``(value, rows)``.

    The child side is reduced to its distinct values with counts before the
    anti join, so only one row per value is shuffled or probed.
    """
    values = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    parents = sized_broadcast(parent.select(F.col(field).alias("value")), parent_rows)
    return values.join(parents, "value", "left_anti")


def check_duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "num_occurrences") -> DataFrame:
    """Composite keys that occur more than once, with their number of rows."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Offending keys: ``(*keys, problem, rows)``.

    ``null_key`` groups the rows where any key part is null under their
    null-bearing values; ``repeated_key`` lists complete keys that occur more
    than once.
    """
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    problem = F.when(any_null, F.lit("null_key")).when(F.col("rows") > 1, F.lit("repeated_key"))
    return counted.select(*keys, problem.alias("problem"), "rows").where(F.col("problem").isNotNull())


def enforce_key(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`~kindling.sources.store.WriteRefused` when a key part is null or a key repeats."""
    from kindling.sources.store import WriteRefused

    bad = check_primary_key(df, keys).limit(5).collect()
    if bad:
        raise WriteRefused(f"key {tuple(keys)} violated: {[r.asDict() for r in bad]}")


@dataclass(frozen=True)
class Check:
    """One declared check: ``kind`` is unique, not_null, relationships or unique_combination."""

    model: str
    kind: str
    column: str
    to_model: str | None = None
    to_field: str | None = None


SUITE_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("check", T.StringType()),
        T.StructField("column", T.StringType()),
        T.StructField("failures", T.LongType()),
    ]
)


def check_failures(models: Mapping[str, DataFrame], check: Check) -> DataFrame:
    """One-row DataFrame ``(model, check, column, failures)`` for a declared check."""
    df = models[check.model]
    if check.kind == "unique":
        failures = check_unique(df, check.column).agg(F.count(F.lit(1)).alias("failures"))
    elif check.kind == "not_null":
        failures = df.agg(F.count_if(F.col(check.column).isNull()).alias("failures"))
    elif check.kind == "relationships":
        orphans = check_relationships(df, check.column, models[check.to_model], check.to_field)
        failures = orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("failures"))
    elif check.kind == "unique_combination":
        keys = [k.strip() for k in check.column.split(",")]
        failures = check_duplicate_keys(df, keys).agg(F.count(F.lit(1)).alias("failures"))
    else:
        raise ValueError(f"unknown check kind {check.kind!r}")
    return failures.select(
        F.lit(check.model).alias("model"),
        F.lit(check.kind).alias("check"),
        F.lit(check.column).alias("column"),
        F.col("failures").cast("long"),
    )


def run_checks(spark: SparkSession, models: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Run every check and return their failure counts as one small DataFrame.

    The result (one row per check) is computed once and held as a local
    DataFrame, so raising on failures and returning the report do not
    recompute the checks.
    """
    not_null: dict[str, list[str]] = {}
    for c in checks:
        if c.kind == "not_null":
            not_null.setdefault(c.model, []).append(c.column)
    # All presence checks of one model share a single aggregation pass.
    parts = [
        null_counts(models[model], columns).select(
            F.lit(model).alias("model"), F.lit("not_null").alias("check"), "column", F.col("null_rows").cast("long").alias("failures")
        )
        for model, columns in not_null.items()
    ]
    parts += [check_failures(models, c) for c in checks if c.kind != "not_null"]
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p)
    rows = combined.collect()
    return spark.createDataFrame(rows, SUITE_SCHEMA)


def raise_on_failures(results: DataFrame) -> DataFrame:
    """Raise :class:`QualityCheckFailed` listing the failing checks; return ``results`` otherwise."""
    failing = [r for r in results.collect() if r["failures"]]
    if failing:
        summary = ", ".join(f"{r['model']}.{r['column']} {r['check']}: {r['failures']}" for r in failing)
        raise QualityCheckFailed(summary)
    return results


def source_freshness(df: DataFrame, loaded_at: str, clock: str) -> DataFrame:
    """Newest load stamp and its age in whole seconds at ``clock`` (no threshold applied)."""
    newest = df.agg(F.max(loaded_at).alias("max_loaded_at"))
    age = F.timestamp_diff("SECOND", F.col("max_loaded_at"), F.lit(clock).cast("timestamp_ntz"))
    return newest.select(F.col("max_loaded_at").cast("timestamp_ntz"), age.cast("long").alias("age_seconds"))
