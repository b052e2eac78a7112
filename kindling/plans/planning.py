"""Incidents that the fact leaves out, where incidents cluster, and how many are to come."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindling.plans.warehouse import latest_fact_date

CELLS_PER_DEGREE = 200
_NUMBER = r"([+-]?[0-9]+(?:\.[0-9]+)?)"
POINT = rf"^POINT \({_NUMBER} {_NUMBER}\)$"
# The fact's required values: name in the staging model and in the raw table.
REQUIRED = (("incident_date", "incidentdate"), ("district_name", "supervisordistrict"), ("battalion_name", "battalion"))


def recover_dropped(staging: DataFrame, raw: DataFrame, cleansed: DataFrame) -> DataFrame:
    """Fill a missing date, district or battalion from the other records of the incident.

    Returns the staging rows that lack one of them, with the value that most
    records of the same incident number carry, in ``raw`` or in the feed; ties go to
    the smallest.  ``recovered`` tells whether all three are known now.
    """
    names = [name for name, _ in REQUIRED]
    dropped = staging.where(" or ".join(f"{name} is null" for name in names)).select("incident_number", "exposure_number", *names)
    wanted = dropped.where("incident_number is not null").select("incident_number").distinct()
    record = [F.col("incidentnumber").alias("incident_number"), *[F.col(column).alias(name) for name, column in REQUIRED]]
    records = raw.select(*record).unionByName(cleansed.select(*record)).join(wanted, "incident_number", "left_semi")
    filled = dropped
    for name in names:
        counts = records.where(F.col(name).isNotNull()).groupBy("incident_number", name).count()
        # The greatest count, then the smallest value.
        best = counts.groupBy("incident_number").agg(F.min(F.struct((-F.col("count")).alias("order"), F.col(name).alias("value"))).getField("value").alias(f"usual_{name}"))
        filled = filled.join(best, "incident_number", "left").withColumn(name, F.coalesce(name, f"usual_{name}")).drop(f"usual_{name}")
    return filled.select("incident_number", "exposure_number", *names, F.expr(" and ".join(f"{name} is not null" for name in names)).alias("recovered"))


def _cell(degrees: Column, limit: int) -> Column:
    """The cell of a coordinate, by exact decimal arithmetic; null beyond the limit; places after the 28th are rounded."""
    exact = degrees.try_cast("decimal(38,28)")
    return F.when(F.abs(exact) <= limit, F.floor(exact.cast("decimal(34,28)") * CELLS_PER_DEGREE).cast("int"))


def incident_hotspots(staging: DataFrame) -> DataFrame:
    """Distinct incidents per year and map cell of 0.005 degrees, with the Getis-Ord Gi* score among that year's cells.

    Each cell hands its count to the nine cells around it, so no cells are paired.
    """
    place = lambda group: F.regexp_extract("geo_point", POINT, group)
    points = staging.where(F.col("incident_date").isNotNull() & F.col("geo_point").rlike(POINT)).select(
        F.year("incident_date").alias("year"), _cell(place(1), 180).alias("cell_x"), _cell(place(2), 90).alias("cell_y"), "incident_number"
    )
    cell = ("year", "cell_x", "cell_y")
    cells = points.where("cell_x is not null and cell_y is not null").distinct().groupBy(*cell).agg(F.count("incident_number").alias("incidents"))
    around = F.explode(F.expr("flatten(transform(sequence(-1, 1), dx -> transform(sequence(-1, 1), dy -> struct(dx, dy))))"))
    spread = cells.select("year", "cell_x", "cell_y", "incidents", around.alias("by")).select(
        "year", (F.col("cell_x") + F.col("by.dx")).alias("cell_x"), (F.col("cell_y") + F.col("by.dy")).alias("cell_y"), "incidents",
        F.expr("if(by.dx = 0 and by.dy = 0, incidents, null)").alias("own"),
    )
    sums = spread.groupBy(*cell).agg(F.max("own").alias("incidents"), F.count("*").alias("w"), F.sum("incidents").alias("near")).where("incidents is not null")
    years = cells.groupBy("year").agg(F.count("*").alias("n"), F.sum("incidents").alias("t"), F.sum(F.col("incidents") * F.col("incidents")).alias("q"))
    # One row per year.
    scored = sums.join(F.broadcast(years), "year").withColumn("spread", F.expr("cast(n * q - t * t as double) * (n * w - w * w)"))
    score = F.expr("if(n > 1 and spread > 0, (n * near - t * w) / sqrt(spread / (n - 1)), null)")
    return scored.select(*cell, "incidents", score.alias("z_score"))


def forecast_demand(fact: DataFrame, battalions: DataFrame, ahead: int = 28, past: int = 365) -> DataFrame:
    """Each battalion's expected incidents per day for the fact's last ``ahead`` days, from what came before them.

    The forecast is the battalion's mean per day over the ``past`` days, drawn
    towards the mean of its last eight weeks as far as that differs by more than
    chance, times the usual share of the weekday over all battalions, which is drawn
    towards 1 likewise.  Days without fact rows count as 0.  Returns
    ``battalion_name``, ``day``, ``actual`` and ``forecast``; no rows for an empty fact.
    """
    last = latest_fact_date(fact)
    if last is None:
        return battalions.sparkSession.createDataFrame([], "battalion_name string, day date, actual long, forecast double")
    made = last - timedelta(days=ahead)
    recent = 56
    days = fact.join(battalions, "battalion_key").groupBy("battalion_name", F.col("incident_date").alias("day")).agg(F.count("*").alias("actual"))
    history = days.where(F.col("day").between(made - timedelta(days=past - 1), made))
    late_rows = F.coalesce(F.sum(F.when(F.col("day") > made - timedelta(days=recent), F.col("actual"))), F.lit(0))
    usual = history.groupBy("battalion_name").agg((F.sum("actual") / past).alias("mean"), (late_rows / recent).alias("late"))
    # The recent mean counts by how far it lies beyond its standard error.
    change = F.col("late") - F.col("mean")
    trust = F.greatest(F.lit(0.0), 1 - 4 * F.col("mean") / recent / F.greatest(change * change, F.lit(1e-9)))
    level = usual.select("battalion_name", (F.col("mean") + trust * change).alias("level"))
    weekdays = {row.weekday: row.rows for row in history.groupBy(F.dayofweek("day").alias("weekday")).agg(F.sum("actual").alias("rows")).collect()}
    usual_rows = sum(weekdays.values()) / 7
    factor = F.element_at(F.array(*[F.lit((weekdays.get(day, 0) + 100) / (usual_rows + 100)) for day in range(1, 8)]), F.dayofweek("day"))
    coming = F.sequence(F.lit(made + timedelta(days=1)), F.lit(last))
    grid = battalions.select("battalion_name", F.explode(coming).alias("day"))
    joined = grid.join(days, ["battalion_name", "day"], "left").join(level, "battalion_name", "left")
    return joined.select("battalion_name", "day", F.coalesce("actual", F.lit(0)).cast("long").alias("actual"), (F.coalesce("level", F.lit(0.0)) * factor).alias("forecast"))
