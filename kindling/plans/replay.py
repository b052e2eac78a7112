"""Replaying a log of daily load runs in one pass.

The daily job loads one export per run: rows after the raw table's watermark
(its newest load stamp) are upserted and stamped with the run's clock, and
after each completed run that loaded rows the fact is refreshed from its
latest date onward.  Run by run that is a chain of full-table rewrites.
Because every run's stamp is its start time, the whole history follows from a
few per-run figures instead:

* the watermark before a run is the start time of the latest earlier run that
  loaded anything, so it is a running value over the (small) run log, derived
  from each run's newest source change time;
* the rows a run loads are then a filter of its file's rows, and the raw table
  after all runs is the original table upserted with each key's last loaded row;
* the fact keeps, per key, the newest version that some refresh picked up; a
  version is picked up exactly when it is on or after the fact's latest date
  at the first refresh after it was loaded, and that latest date is again a
  running maximum over the run log.

Only per-run aggregates (one row per run) reach the driver; every per-row
step is a join, aggregation or window over the export and raw tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindling.operators.dimensional import sized_broadcast
from kindling.operators.incremental import high_water_mark, last_row_per_key, upsert
from kindling.operators.prefix import last_positions
from kindling.plans.incident_schema import LOAD_STAMP, RAW_COLUMNS, RAW_KEY, WATERMARK_COLUMN
from kindling.plans.ingest import POSITION, key_present
from kindling.plans.warehouse import base_incidents, fact_rows_direct, staging_incidents
from kindling.sources.tables import write_and_read

COMPLETED = "Completed"
STOPPED = ("Failed", "Crashed")


@dataclass
class RunOutcome:
    run_id: int
    csv_file_path: str
    started_at: object
    state: str
    watermark: object
    loaded: bool


def run_log(flow_runs: DataFrame) -> DataFrame:
    """The run log with the number of file rows each run may have committed.

    A completed run reads its whole file; a stopped run (failed or crashed)
    committed only the first ``rows_committed_before_stop`` rows it read.  A
    run's clock is its start time, or its scheduled time when no start was logged.
    """
    limit = F.when(F.col("state").isin(*STOPPED), F.coalesce(F.col("rows_committed_before_stop"), F.lit(0)))
    clock = F.coalesce(F.col("started_at"), F.col("scheduled_for")).alias("started_at")
    return flow_runs.select("run_id", "csv_file_path", clock, "state", limit.cast("long").alias("row_limit"))


def run_rows(cleansed: DataFrame, runs: DataFrame, run_count: int) -> DataFrame:
    """Each run's candidate rows: its file's rows, cut to the committed prefix for stopped runs.

    The prefix is counted over all rows read, in line order: the line where it
    ends is found from counts by block of lines, and a run takes the lines up to
    there.  A stopped run that committed as many rows as its file holds takes all.
    """
    cut = runs.where(F.col("row_limit").isNotNull()).select("run_id", F.col("csv_file_path").alias("source_file"), "row_limit")
    sizes = cleansed.groupBy("source_file").agg(F.count(F.lit(1)).alias("file_rows"))
    inside = cut.join(sizes, "source_file").where(F.col("row_limit") < F.col("file_rows"))
    # At most one row per run: bounded by the run log, which is already counted.
    ends = {row["run_id"]: None for row in inside.collect()}
    if ends:
        limits = inside.where(F.col("run_id").isin(*ends)).drop("file_rows")
        ends |= {row["run_id"]: row["last_position"] for row in last_positions(cleansed, limits, "source_file", "source_line", "run_id", "row_limit").collect()}
    last_line = F.lit(None).cast("long")
    for run_id, line in ends.items():
        last_line = F.when(F.col("run_id") == run_id, F.lit(-1 if line is None else line)).otherwise(last_line)
    own = runs.select("run_id", F.col("csv_file_path").alias("source_file"), "started_at", "state", last_line.alias("last_line"))
    taken = cleansed.join(sized_broadcast(own, run_count), "source_file")
    return taken.where(F.col("last_line").isNull() | (F.col("source_line") <= F.col("last_line"))).drop("last_line")


def run_outcomes(spark: SparkSession, raw: DataFrame, cleansed: DataFrame, flow_runs: DataFrame) -> tuple[list[RunOutcome], DataFrame]:
    """Watermark before each run and whether it loaded rows; also the runs' candidate rows."""
    runs = run_log(flow_runs)
    run_list = runs.orderBy("run_id").collect()
    # The summary needs three columns, so whole rows are cleansed only where the
    # candidates are used, and only if a run loaded them.
    candidates = run_rows(cleansed, runs, len(run_list)).where(key_present())
    summary = {
        r["run_id"]: r
        for r in candidates.groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.max(WATERMARK_COLUMN).alias("newest"))
        .collect()
    }
    watermark = high_water_mark(raw, LOAD_STAMP)
    outcomes = []
    for run in run_list:
        s = summary.get(run["run_id"])
        if s is None:
            loaded = False
        elif watermark is None:
            loaded = s["rows"] > 0
        else:
            loaded = s["newest"] is not None and s["newest"] > watermark
        outcomes.append(RunOutcome(run["run_id"], run["csv_file_path"], run["started_at"], run["state"], watermark, loaded))
        if loaded:
            watermark = run["started_at"] if watermark is None else max(watermark, run["started_at"])
    return outcomes, candidates


OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("run_started_at", T.TimestampNTZType()),
        T.StructField("run_state", T.StringType()),
        T.StructField("watermark", T.TimestampNTZType()),
        T.StructField("loaded", T.BooleanType()),
    ]
)


def outcome_frame(spark: SparkSession, outcomes: list[RunOutcome]) -> DataFrame:
    return spark.createDataFrame(
        [(o.run_id, o.started_at, o.state, o.watermark, o.loaded) for o in outcomes], OUTCOME_SCHEMA
    )


def passing_rows(spark: SparkSession, outcomes: list[RunOutcome], candidates: DataFrame) -> DataFrame:
    """Candidate rows each run actually loaded: after its watermark, in a run that loaded."""
    runs = sized_broadcast(outcome_frame(spark, outcomes).where("loaded"), len(outcomes))
    return candidates.drop("started_at", "state").join(runs, "run_id").where(
        F.col("watermark").isNull() | (F.col(WATERMARK_COLUMN) > F.col("watermark"))
    )


def _stamped(rows: DataFrame) -> DataFrame:
    return rows.select(
        *[c for c in RAW_COLUMNS if c != LOAD_STAMP],
        F.col("run_started_at").alias(LOAD_STAMP),
        "run_id",
    )


def written_rows(spark: SparkSession, outcomes: list[RunOutcome], candidates: DataFrame, cleansed: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The last row that runs wrote for each of ``keys``, stamped with its run's clock.

    Several runs may read one file, so the rows are chosen by key and position
    alone, and whole rows are then taken from the export just once.
    """
    narrow = candidates.select("run_id", "started_at", "state", *RAW_KEY, *POSITION, WATERMARK_COLUMN)
    newest = F.max(F.struct("run_id", "source_line", "source_file", "run_started_at")).alias("newest")
    chosen = passing_rows(spark, outcomes, narrow).groupBy(*keys).agg(newest).select(*RAW_KEY, "newest.*")
    place = [*RAW_KEY, *POSITION]
    # Rows of one position are copies of each other.
    return _stamped(cleansed.join(chosen, place).dropDuplicates([*place, "run_id"]))


def replay_raw(spark: SparkSession, raw: DataFrame, cleansed: DataFrame, flow_runs: DataFrame) -> DataFrame:
    """The raw table after every logged run, computed in one pass.

    A key's stored row is the one written last: the last passing row of the
    latest run that loaded it, found with one aggregation over (run, line).
    """
    outcomes, candidates = run_outcomes(spark, raw, cleansed, flow_runs)
    latest = written_rows(spark, outcomes, candidates, cleansed, RAW_KEY)
    return upsert(raw.select(*RAW_COLUMNS), latest.select(*RAW_COLUMNS), RAW_KEY)


def late_rows_per_run(spark: SparkSession, raw: DataFrame, cleansed: DataFrame, flow_runs: DataFrame) -> DataFrame:
    """Per completed run: its watermark and its file's rows skipped as late, undated or loaded."""
    outcomes, candidates = run_outcomes(spark, raw, cleansed, flow_runs)
    completed = outcome_frame(spark, outcomes).where(F.col("run_state") == COMPLETED)
    rows = candidates.select("run_id", WATERMARK_COLUMN).join(sized_broadcast(completed, len(outcomes)), "run_id")
    as_of, w = F.col(WATERMARK_COLUMN), F.col("watermark")
    counts = rows.groupBy("run_id").agg(
        F.count_if(as_of.isNotNull() & w.isNotNull() & (as_of <= w)).alias("rows_late"),
        F.count_if(as_of.isNull()).alias("rows_undated"),
        F.count_if(w.isNull() | (as_of > w)).alias("rows_loaded"),
    )
    out = completed.join(flow_runs.select("run_id", "csv_file_path"), "run_id").join(counts, "run_id", "left")
    return out.select(
        F.col("run_id").cast("long"),
        "csv_file_path",
        F.col("watermark").cast("timestamp_ntz"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("rows_late", "rows_undated", "rows_loaded")],
    )


def replay_fact(spark: SparkSession, raw: DataFrame, cleansed: DataFrame, flow_runs: DataFrame) -> DataFrame:
    """The fact after every logged run, refreshed incrementally after each completed run that loaded rows.

    Starts from the full fact of ``raw``.  Returns the fact rows as a lazy DataFrame.
    """
    outcomes, candidates = run_outcomes(spark, raw, cleansed, flow_runs)
    refreshes = [o.run_id for o in outcomes if o.state == COMPLETED and o.loaded]
    run_versions = written_rows(spark, outcomes, candidates, cleansed, (*RAW_KEY, "run_id"))
    initial = raw.select(*[c for c in RAW_COLUMNS], F.lit(0).cast("long").alias("run_id"))
    versions = initial.unionByName(run_versions.withColumn("run_id", F.col("run_id").cast("long")))

    # The first refresh at or after each run (the initial table counts as run 0).
    schedule = []
    for run_id in [0] + [o.run_id for o in outcomes]:
        later = [k for k in refreshes if k >= run_id]
        schedule.append((run_id, later[0] if later else None))
    next_refresh = spark.createDataFrame(schedule, "run_id long, next_refresh long")

    by_key = Window.partitionBy(*RAW_KEY).orderBy("run_id")
    date_col = "incidentdate"
    eligible_star = F.col(date_col).isNotNull() & F.col("supervisordistrict").isNotNull() & F.col("battalion").isNotNull()
    observed = (
        versions.withColumn("__replaced_by", F.lead("run_id").over(by_key))
        .join(sized_broadcast(next_refresh, len(schedule)), "run_id")
        .withColumn(
            "__first_seen",
            F.when(
                F.col("next_refresh").isNotNull()
                & (F.col("__replaced_by").isNull() | (F.col("next_refresh") < F.col("__replaced_by"))),
                F.col("next_refresh"),
            ),
        )
        .withColumn("__star", eligible_star)
    )
    observed = write_and_read(observed, "observed-versions")

    # Latest fact date before each refresh: a running maximum over the run log.
    first_fact_date = observed.where((F.col("run_id") == 0) & F.col("__star")).agg(F.max(date_col)).first()[0]
    seen = {
        r["__first_seen"]: r["newest"]
        for r in observed.where(F.col("__star") & F.col("__first_seen").isNotNull())
        .groupBy("__first_seen")
        .agg(F.max(date_col).alias("newest"))
        .collect()
    }
    latest, fact_dates = first_fact_date, []
    for k in refreshes:
        fact_dates.append((k, latest))
        newest = seen.get(k)
        if newest is not None and (latest is None or newest > latest):
            latest = newest
    cutoffs = spark.createDataFrame(fact_dates, "__first_seen long, __cutoff date")

    picked = observed.join(sized_broadcast(cutoffs, len(fact_dates)), "__first_seen", "left").where(
        F.col("__star")
        & (
            (F.col("run_id") == 0)
            | (F.col("__first_seen").isNotNull() & (F.col("__cutoff").isNull() | (F.col(date_col) >= F.col("__cutoff"))))
        )
    )
    final_rows = last_row_per_key(picked.select(*RAW_COLUMNS, "run_id"), RAW_KEY, ["run_id"]).select(*RAW_COLUMNS)
    return fact_rows_direct(staging_incidents(base_incidents(final_rows)))
