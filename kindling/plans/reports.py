"""Star-schema reports over the fact and its dimensions.

Each report joins the fact to one dimension (broadcast when the dimension's
size is known to be small, otherwise left to adaptive execution), aggregates
with a map-side partial aggregate, and sorts the small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kindling.operators.dimensional import join_dimension


def _with_year(fact: DataFrame, time_dim: DataFrame, rows: int | None = None) -> DataFrame:
    return join_dimension(fact, time_dim.select("time_key", "year"), "incident_time_key", "time_key", rows)


def incidents_per_year(fact: DataFrame, time_dim: DataFrame, rows: int | None = None) -> DataFrame:
    """Fact rows (incident exposures, not distinct incidents) per calendar year, by year."""
    per_year = _with_year(fact, time_dim, rows).groupBy("year").agg(F.count("incident_number").alias("total_incidents"))
    return per_year.select(F.col("year").cast("int"), "total_incidents").orderBy("year")


def incidents_by_situation_year(fact: DataFrame, time_dim: DataFrame, rows: int | None = None) -> DataFrame:
    """Fact rows per year and non-null primary situation; year ascending, count descending."""
    with_year = _with_year(fact.where(F.col("primary_situation").isNotNull()), time_dim, rows)
    counts = with_year.groupBy("year", "primary_situation").agg(F.count("incident_number").alias("total_incidents"))
    return counts.select(F.col("year").cast("int"), "primary_situation", "total_incidents").orderBy(
        F.col("year").asc(), F.col("total_incidents").desc(), F.col("primary_situation").asc()
    )


def avg_units_per_battalion(fact: DataFrame, battalion_dim: DataFrame, rows: int | None = None) -> DataFrame:
    """Mean suppression units per battalion over rows that report units, highest first."""
    with_name = join_dimension(fact.where(F.col("suppression_units").isNotNull()), battalion_dim, "battalion_key", "battalion_key", rows)
    means = with_name.groupBy("battalion_name").agg(F.avg("suppression_units").cast("double").alias("average_suppression_units"))
    return means.orderBy(F.col("average_suppression_units").desc(), F.col("battalion_name").asc())


def incidents_by_district_year(fact: DataFrame, time_dim: DataFrame, district_dim: DataFrame, time_rows: int | None = None, district_rows: int | None = None) -> DataFrame:
    """Fact rows per year and supervisor district (names compared as text)."""
    with_year = _with_year(fact, time_dim, time_rows)
    with_name = join_dimension(with_year, district_dim, "district_key", "district_key", district_rows)
    counts = with_name.groupBy("year", "district_name").agg(F.count(F.lit(1)).alias("total_incidents"))
    return counts.select(F.col("year").cast("int"), "district_name", "total_incidents").orderBy("year", "district_name")


def distinct_incidents_per_year(fact: DataFrame, time_dim: DataFrame, rows: int | None = None) -> DataFrame:
    """Distinct incident numbers per year; an incident spanning two years counts in both.

    Deduplicated as (year, incident) first, so one incident with hundreds of
    exposures is reduced on the map side before the per-year count.
    """
    pairs = _with_year(fact, time_dim, rows).select("year", "incident_number").distinct()
    counts = pairs.groupBy("year").agg(F.count(F.lit(1)).alias("incidents"))
    return counts.select(F.col("year").cast("int"), "incidents").orderBy("year")


def approx_distinct_incidents_per_year(fact: DataFrame, time_dim: DataFrame, rows: int | None = None, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct incidents per year.

    Sketches merge map-side, so the shuffle carries one small sketch per year
    and partition no matter how many incidents there are.  At 1% relative
    standard deviation an error above 5% is a five-sigma event.
    """
    est = _with_year(fact, time_dim, rows).groupBy("year").agg(
        F.approx_count_distinct("incident_number", relative_sd).cast("double").alias("approx_incidents")
    )
    return est.select(F.col("year").cast("int"), "approx_incidents").orderBy("year")


def rows_dropped_from_fact(staging: DataFrame) -> DataFrame:
    """Staging rows the fact drops, by first missing attribute: no_date, no_district, no_battalion."""
    reason = (
        F.when(F.col("incident_date").isNull(), F.lit("no_date"))
        .when(F.col("district_name").isNull(), F.lit("no_district"))
        .when(F.col("battalion_name").isNull(), F.lit("no_battalion"))
    )
    dropped = staging.select(reason.alias("reason")).where(F.col("reason").isNotNull())
    return dropped.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def response_times_by_battalion_year(fact: DataFrame, time_dim: DataFrame, battalion_dim: DataFrame, time_rows: int | None = None, battalion_rows: int | None = None) -> DataFrame:
    """Time from alarm to first arrival per battalion and year, in seconds.

    Only fact rows with both times and an arrival not before the alarm count.
    Returns responses, the mean and the longest response; every aggregate
    merges map-side, so a busy battalion never gathers in one task.
    """
    timed = fact.where(
        F.col("alarm_dttm").isNotNull() & F.col("arrival_dttm").isNotNull() & (F.col("arrival_dttm") >= F.col("alarm_dttm"))
    ).withColumn("__seconds", F.timestamp_diff("SECOND", F.col("alarm_dttm"), F.col("arrival_dttm")))
    with_year = _with_year(timed, time_dim, time_rows)
    with_name = join_dimension(with_year, battalion_dim, "battalion_key", "battalion_key", battalion_rows)
    stats = with_name.groupBy("year", "battalion_name").agg(
        F.count(F.lit(1)).alias("responses"),
        F.avg("__seconds").cast("double").alias("mean_response_seconds"),
        F.max("__seconds").cast("long").alias("max_response_seconds"),
    )
    return stats.select(F.col("year").cast("int"), "battalion_name", "responses", "mean_response_seconds", "max_response_seconds").orderBy("year", "battalion_name")


def monthly_incident_trend(fact: DataFrame, time_dim: DataFrame, rows: int | None = None) -> DataFrame:
    """Fact rows per year and month, in that order; months without any are absent."""
    with_month = join_dimension(fact, time_dim.select("time_key", "year", "month"), "incident_time_key", "time_key", rows)
    counts = with_month.groupBy("year", "month").agg(F.count(F.lit(1)).alias("total_incidents"))
    return counts.select(F.col("year").cast("int"), F.col("month").cast("int"), "total_incidents").orderBy("year", "month")


def fire_losses_by_cause_year(base: DataFrame) -> DataFrame:
    """Estimated losses, injuries and deaths per year and ignition cause, over exposures with a date and a cause.

    A missing amount adds nothing; where all are missing, the sum is null.
    """

    def people(fire: str, civilian: str):
        both = F.col(fire).cast("long"), F.col(civilian).cast("long")
        return F.sum(F.coalesce(both[0] + both[1], *both))

    known = base.where(F.col("incident_date").isNotNull() & F.col("ignition_cause").isNotNull())
    return known.groupBy(F.year("incident_date").alias("year"), "ignition_cause").agg(
        F.count(F.lit(1)).alias("fires"),
        F.sum("est_property_loss").cast("decimal(38,9)").alias("property_loss"),
        F.sum("est_contents_loss").cast("decimal(38,9)").alias("contents_loss"),
        people("fire_injuries", "civilian_injuries").alias("injuries"),
        people("fire_fatalities", "civilian_fatalities").alias("fatalities"),
    )


def peak_open_incidents(fact: DataFrame, battalion_dim: DataFrame, battalion_rows: int | None = None) -> DataFrame:
    """Each battalion's greatest number of incidents open at once per year, and when that was first reached.

    An incident opens with the first alarm of its exposures and is open until
    the last of them closes.  Openings and closings are added up per moment and
    then summed day by day, so no task follows a battalion's whole history.
    """
    timed = fact.where(F.col("alarm_dttm").isNotNull() & F.col("close_dttm").isNotNull())
    named = join_dimension(timed, battalion_dim, "battalion_key", "battalion_key", battalion_rows)
    events = named.groupBy("battalion_name", "incident_number").agg(F.min("alarm_dttm").alias("opened"), F.max("close_dttm").alias("closed")).where("closed > opened")
    opening = F.struct(F.col("opened").alias("moment"), F.lit(1).alias("opens"), F.lit(1).alias("change"))
    closing = F.struct(F.col("closed").alias("moment"), F.lit(0).alias("opens"), F.lit(-1).alias("change"))
    changes = events.select("battalion_name", F.inline(F.array(opening, closing)))
    moments = changes.groupBy("battalion_name", "moment").agg(F.sum("opens").alias("opens"), F.sum("change").alias("change")).withColumn("day", F.to_date("moment"))

    earlier_days = Window.partitionBy("battalion_name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("battalion_name", "day").agg(F.sum("change").alias("change"))
    days = days.select("battalion_name", "day", F.coalesce(F.sum("change").over(earlier_days), F.lit(0)).alias("open_before"))
    within_day = F.sum("change").over(Window.partitionBy("battalion_name", "day").orderBy("moment"))
    counted = moments.withColumn("within_day", within_day).where("opens > 0").join(days, ["battalion_name", "day"])
    highest = F.min(F.struct((-F.col("open_before") - F.col("within_day")).alias("fewest"), "moment"))
    peaks = counted.groupBy("battalion_name", F.year("moment").alias("year")).agg(highest.alias("peak"))
    return peaks.select("battalion_name", "year", (-F.col("peak.fewest")).alias("peak_open"), F.col("peak.moment").alias("peak_at"))
