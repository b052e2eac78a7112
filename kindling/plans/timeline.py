"""What the warehouse held after each refresh of a run log, for all refreshes at once.

Running the daily cycle again for every logged run would rewrite the tables each
time.  Here each version of a row gets a life span instead: the refreshes during
which the raw table, and the fact, held it.  State 0 is the warehouse before the
first run, state n the one after the n-th refresh.  Figures of every state then
follow from the borders of these spans: a row counts up where its span starts and
down where it ends, and running sums over the few states give the totals.

Only columns that the figures need are cleansed, and besides the spans only sums by
value and state are kept, which are as many as values times refreshes at most.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kindling.functions.calendar import date_key
from kindling.functions.keys import surrogate_key
from kindling.operators.incremental import last_row_per_key
from kindling.operators.quality import SUITE_SCHEMA
from kindling.plans.incident_schema import RAW_KEY, WATERMARK_COLUMN
from kindling.plans.replay import COMPLETED, RunOutcome, passing_rows, run_outcomes
from kindling.sources.tables import write_and_read

DATE, DISTRICT, BATTALION = "incidentdate", "supervisordistrict", "battalion"
VALUES = (DATE, DISTRICT, BATTALION, "primarysituation", "suppressionunits")
FACT = "fct_fire_incidents"
# Each dimension with its raw column, its key and name columns, and the fact's column for it.
DIMENSIONS = (
    ("dim_time", DATE, "time_key", "date_day", "incident_time_key"),
    ("dim_district", DISTRICT, "district_key", "district_name", "district_key"),
    ("dim_battalion", BATTALION, "battalion_key", "battalion_name", "battalion_key"),
)


@dataclass
class Timeline:
    """Row versions with the states they lived in (``start`` up to, but not with, ``end``), and sums by dimension value.

    ``raw`` has every version; one that was replaced before any refresh saw it ends
    where it starts.  ``values`` has, per dimension, value and span of states, the
    ``raw_rows`` and ``fact_rows`` that carry the value: it is in the dimension
    while it has raw rows.
    """

    outcomes: list[RunOutcome]
    refreshes: list[int]
    loads: DataFrame
    raw: DataFrame
    fact: DataFrame
    values: DataFrame


def _ends(key: tuple[str, ...], order: str, last: int) -> Column:
    """Where the key's next version starts; rows that start together end together."""
    later = Window.partitionBy(*key).orderBy(order).rangeBetween(1, Window.unboundedFollowing)
    return F.coalesce(F.min("start").over(later), F.lit(last))


def replay_timeline(spark: SparkSession, raw: DataFrame, cleansed: DataFrame, flow_runs: DataFrame) -> Timeline:
    """Life spans of all row versions over the refreshes of the run log."""
    narrow = cleansed.select("source_file", "source_line", *RAW_KEY, WATERMARK_COLUMN, *VALUES)
    outcomes, candidates = run_outcomes(spark, raw, narrow, flow_runs)
    refreshes = [run.run_id for run in outcomes if run.state == COMPLETED and run.loaded]
    last = len(refreshes) + 1
    # The first refresh that sees what a run loaded; the run log is small.
    first_seen = [(0, 0), *((run.run_id, 1 + sum(refresh < run.run_id for refresh in refreshes)) for run in outcomes)]
    states = F.broadcast(spark.createDataFrame(first_seen, "run_id long, start int"))

    passing = passing_rows(spark, outcomes, candidates)
    loads = passing.groupBy("run_id").agg(F.count("*").alias("rows_loaded"))
    written = last_row_per_key(passing.select("run_id", "source_line", *RAW_KEY, *VALUES), [*RAW_KEY, "run_id"], ["source_line"])
    versions = raw.select(F.lit(0).cast("long").alias("run_id"), *RAW_KEY, *VALUES).unionByName(written.drop("source_line"))
    is_new = F.lag("run_id").over(Window.partitionBy(*RAW_KEY).orderBy("run_id")).isNull()
    raw_spans = write_and_read(versions.join(states, "run_id").select("*", is_new.alias("is_new"), _ends(RAW_KEY, "run_id", last).alias("end")), "raw-spans")

    complete = raw_spans.where(F.col(DATE).isNotNull() & F.col(DISTRICT).isNotNull() & F.col(BATTALION).isNotNull() & (F.col("start") < F.col("end")))
    newest = {row["start"]: row["newest"] for row in complete.groupBy("start").agg(F.max(DATE).alias("newest")).collect()}
    # A refresh takes rows dated on or after the fact's latest date, which never falls.
    latest, since = newest.get(0), []
    for state in range(1, last):
        since.append((state, latest))
        latest = max((date for date in (latest, newest.get(state)) if date is not None), default=None)
    limits = F.broadcast(spark.createDataFrame(since, "start int, since date"))
    taken = complete.join(limits, "start", "left").where((F.col("start") == 0) | F.col("since").isNull() | (F.col(DATE) >= F.col("since")))
    fact = write_and_read(taken.select(*RAW_KEY, *VALUES, "start", _ends(RAW_KEY, "start", last).alias("end")), "fact-spans")

    changes = _value_changes(raw_spans, "raw_rows").unionByName(_value_changes(fact, "fact_rows"), allowMissingColumns=True)
    values = _running(changes, ("dimension", "value"), ("raw_rows", "fact_rows"), last)
    return Timeline(outcomes, refreshes, loads, raw_spans, fact, write_and_read(values, "value-spans"))


def _borders(amount: Column | int = 1) -> Column:
    """A span's start with its amount, and its end with the amount taken back."""
    return F.explode(F.array(F.struct(F.col("start").alias("state"), F.lit(amount).alias("change")), F.struct(F.col("end").alias("state"), (-F.lit(amount)).alias("change"))))


def _value_changes(spans: DataFrame, count: str) -> DataFrame:
    values = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(column).cast("string").alias("value")) for name, column, *_ in DIMENSIONS])
    each = spans.where("start < end").select("start", "end", F.explode(values).alias("of")).where("of.value is not null")
    return each.select("of.*", _borders().alias("border")).groupBy("dimension", "value", "border.state").agg(F.sum("border.change").alias(count))


def _running(changes: DataFrame, group: tuple[str, ...], sums: tuple[str, ...], last: int) -> DataFrame:
    """Totals per group with the span of states in which they held, from changes by state."""
    in_order = Window.partitionBy(*group).orderBy("state")
    summed = changes.groupBy(*group, "state").agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in sums])
    spans = summed.select(*group, F.col("state").alias("start"), F.coalesce(F.lead("state").over(in_order), F.lit(last)).alias("end"), *[F.sum(name).over(in_order).alias(name) for name in sums])
    return spans.where(F.col("start") < last)


def _each_state(spans: DataFrame) -> DataFrame:
    return spans.where("start < end").withColumn("state", F.explode(F.expr("sequence(start, end - 1)")))


def quality_by_state(line: Timeline) -> DataFrame:
    """The nineteen data checks in every state: ``state``, ``model``, ``check``, ``column`` and ``failures``, where there are any."""
    def failing(rows: DataFrame, model: str, check: str, column: str, failures: Column | None = None) -> DataFrame:
        counted = rows.groupBy("state").agg((F.count("*") if failures is None else F.sum(failures)).alias("failures"))
        return counted.select("state", F.lit(model).alias("model"), F.lit(check).alias("check"), F.lit(column).alias("column"), "failures")

    found = []
    for name, _, key, label, fact_key in DIMENSIONS:
        spans = line.values.where(F.col("dimension") == name)
        own_key = date_key(F.col("value").cast("date")) if name == "dim_time" else surrogate_key("value")
        members = _each_state(spans.where("raw_rows > 0")).select("state", own_key.alias(key), F.col("value").alias(label))
        for column in (key, label):
            found.append(failing(members.where(F.col(column).isNull()), name, "not_null", column))
        for column in (key, label) if name == "dim_time" else (key,):
            found.append(failing(members.where(F.col(column).isNotNull()).groupBy("state", column).count().where("count > 1"), name, "unique", column))
        found.append(failing(_each_state(spans.where("raw_rows = 0 and fact_rows > 0")), FACT, "relationships", fact_key, F.col("fact_rows")))
        found.append(failing(_each_state(line.fact.where(F.col(dict((d[0], d[1]) for d in DIMENSIONS)[name]).isNull())), FACT, "not_null", fact_key))
    for column, label in zip(RAW_KEY, ("incident_number", "exposure_number"), strict=True):
        found.append(failing(_each_state(line.fact.where(F.col(column).isNull())), FACT, "not_null", label))
    repeated = line.fact.groupBy(*RAW_KEY, "start", "end").count().where("count > 1")
    found.append(failing(_each_state(repeated), FACT, "unique_combination", "incident_number,exposure_number"))
    result = found[0]
    for one in found[1:]:
        result = result.union(one)
    return result


def quality_by_run(line: Timeline) -> DataFrame:
    """Failing checks after each refresh, by the run that refreshed: ``run_id``, ``model``, ``check``, ``column``, ``failures``."""
    return _by_run(line, quality_by_state(line)).select("run_id", *SUITE_SCHEMA.names)


def _by_run(line: Timeline, states: DataFrame) -> DataFrame:
    runs = line.raw.sparkSession.createDataFrame([(number + 1, run) for number, run in enumerate(line.refreshes)], "state int, run_id long")
    return states.join(F.broadcast(runs), "state")


def run_report(line: Timeline) -> DataFrame:
    """Each run's outcome and the rows that the warehouse held after it.

    ``outcome`` is stopped (not completed), skipped (nothing loaded), failed (by a
    check) or passed.
    """
    spark = line.raw.sparkSession
    loaded = {row.run_id: row.rows_loaded for row in line.loads.collect()}
    added = {row.run_id: row["count"] for row in line.raw.where("is_new or run_id = 0").groupBy("run_id").count().collect()}
    sizes = {(row.dimension, row.state): (row.members, row.fact_rows) for row in _each_state(line.values).groupBy("dimension", "state").agg(F.count_if(F.col("raw_rows") > 0).alias("members"), F.sum("fact_rows").alias("fact_rows")).collect()}
    failed = {row.run_id for row in quality_by_run(line).select("run_id").distinct().collect()}
    rows, raw_rows, state = [], added.get(0, 0), 0
    for run in line.outcomes:
        raw_rows += added.get(run.run_id, 0)
        state += run.run_id in line.refreshes
        outcome = "stopped" if run.state != COMPLETED else "skipped" if not run.loaded else "failed" if run.run_id in failed else "passed"
        held = [sizes.get((name, state), (0, 0)) for name, *_ in DIMENSIONS]
        rows.append((run.run_id, loaded.get(run.run_id, 0), outcome, raw_rows, *(members for members, _ in held), held[0][1]))
    return spark.createDataFrame(rows, "run_id long, rows_loaded long, outcome string, raw_rows long, dim_time_rows long, dim_district_rows long, dim_battalion_rows long, fact_rows long")


def report_changes(line: Timeline) -> DataFrame:
    """Every figure of the three reports that a refresh changed, with its value before and after (null where it has no line).

    A fact row counts while its date or battalion is in its dimension.  Rows that
    count from the first to the last state are reduced to sums before any join.
    """
    last = len(line.refreshes) + 1
    year, units = F.year(DATE), F.col("suppressionunits").cast("long")
    reports = (
        ("incidents_per_year", DATE, {"year": year}, F.lit(1).cast("long")),
        ("incidents_by_situation_year", DATE, {"year": year, "primary_situation": F.col("primarysituation")}, F.when(F.col("primarysituation").isNotNull(), F.lit(1).cast("long"))),
        ("avg_units_per_battalion", BATTALION, {"battalion_name": F.col(BATTALION)}, units),
    )
    kinds = {"year": "int", "primary_situation": "string", "battalion_name": "string"}
    dimension_of = {column: name for name, column, *_ in DIMENSIONS}
    found = None
    for report, by, group, amount in reports:
        lines = [group.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in kinds.items()]
        spans = line.fact.select(F.col(by).cast("string").alias("value"), *lines, "start", "end", amount.alias("amount")).where("amount is not null").groupBy("value", *kinds, "start", "end").agg(F.sum("amount").alias("amount"), F.count("*").alias("rows"))
        gone = line.values.where((F.col("dimension") == dimension_of[by]) & (F.col("raw_rows") == 0) & (F.col("fact_rows") > 0)).select("value", F.col("start").alias("gone"), F.col("end").alias("back"))
        hidden = spans.join(gone, "value").select(*kinds, F.greatest("start", "gone").alias("start"), F.least("end", "back").alias("end"), (-F.col("amount")).alias("amount"), (-F.col("rows")).alias("rows")).where("start < end")
        borders = spans.select(*kinds, "start", "end", "amount", "rows").union(hidden)
        changes = borders.select(F.lit(report).alias("report"), *kinds, F.explode(F.expr("array(struct(start as state, amount as amount, rows as rows), struct(end as state, -amount as amount, -rows as rows))")).alias("at")).select("report", *kinds, "at.*")
        found = changes if found is None else found.union(changes)
    key = ("report", *kinds)
    totals = _running(found, key, ("amount", "rows"), last)
    figure = F.when(F.col("rows") > 0, F.when(F.col("report") == "avg_units_per_battalion", F.col("amount") / F.col("rows")).otherwise(F.col("amount").cast("double")))
    before = F.lag("figure").over(Window.partitionBy(*key).orderBy("start"))
    changed = totals.withColumn("figure", figure).withColumn("before", before).where("start > 0 and not (figure <=> before)")
    return _by_run(line, changed.withColumnRenamed("start", "state")).select("run_id", *key, F.col("before").alias("value_before"), F.col("figure").alias("value_after"))
