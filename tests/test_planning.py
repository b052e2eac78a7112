"""Recovered incidents, hotspots and forecasts against plain versions; models that SQL text can read by name."""

import collections
import datetime
import math
import re
from fractions import Fraction

import pytest

from kindling import jobs
from kindling.plans.named_models import KINDS, REPORT_SQL
from kindling.plans.ingest import cleanse_feed
from kindling.plans.planning import forecast_demand, incident_hotspots
from kindling.sources.tables import read_table


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_recovered_values_are_the_most_frequent_ones(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    raw = read_table(spark, folder, "incident_raw").collect()
    records = collections.defaultdict(lambda: [collections.Counter() for _ in range(3)])
    for row in [*raw, *cleanse_feed(read_table(spark, folder, "incident_feed")).collect()]:
        for counts, value in zip(records[row.incidentnumber], (row.incidentdate, row.supervisordistrict, row.battalion)):
            if value is not None:
                counts[value] += 1
    usual = lambda counts: min(counts, key=lambda value: (-counts[value], value), default=None)
    expected = {}
    for row in raw:
        values = (row.incidentdate, row.supervisordistrict, row.battalion)
        if None in values:
            filled = tuple(usual(counts) if value is None else value for value, counts in zip(values, records[row.incidentnumber]))
            expected[row.incidentnumber, row.exposurenumber] = (*filled, None not in filled)
    found = jobs.recover_dropped_incidents(spark, folder).collect()
    assert {tuple(row)[:2]: tuple(row)[2:] for row in found} == expected
    assert len(found) == len(expected)


def _hotspots(points):
    """Cells and scores by comparing every cell with every other one."""
    held = collections.defaultdict(set)
    for number, date, point in points:
        place = re.fullmatch(r"POINT \(([+-]?\d+(?:\.\d+)?) ([+-]?\d+(?:\.\d+)?)\)", point or "")
        if date and place and abs(Fraction(place[1])) <= 180 and abs(Fraction(place[2])) <= 90:
            held[date.year, math.floor(200 * Fraction(place[1])), math.floor(200 * Fraction(place[2]))].add(number)
    scores = {}
    for (year, x, y), numbers in held.items():
        counts = {(x, y): len(found) for (other, x, y), found in held.items() if other == year}
        n, t, q = len(counts), sum(counts.values()), sum(count**2 for count in counts.values())
        near = [count for (a, b), count in counts.items() if abs(a - x) <= 1 and abs(b - y) <= 1]
        spread = (n * q - t * t) * (n * len(near) - len(near) ** 2)
        scores[year, x, y] = len(numbers), round((n * sum(near) - t * len(near)) / math.sqrt(spread / (n - 1)), 9) if n > 1 and spread else None
    return scores


def test_hotspots_equal_all_pairs_of_cells(spark):
    day = datetime.date(2024, 5, 1)
    rows = [(f"{i}", day, f"POINT (-122.{40 + i % 7} 37.{7600 + i * i % 90})") for i in range(200)]
    rows += [("1", day, "POINT (0.005 -0.005)"), ("2", day, "POINT (0.0049999999999999999999 -0.0050000001)"), ("2", day, "POINT (0.0049 -0.00501)")]
    rows += [("3", None, "POINT (1 1)"), ("4", day, "POINT (181 1)"), ("5", day, "POINT (1 x)"), ("6", day, None), ("7", day.replace(year=2023), "POINT (1 1)")]
    found = incident_hotspots(spark.createDataFrame(rows, "incident_number string, incident_date date, geo_point string")).collect()
    assert {(row.year, row.cell_x, row.cell_y): (row.incidents, row.z_score and round(row.z_score, 9)) for row in found} == _hotspots(rows)


def test_forecasts_follow_a_change_and_keep_to_the_past(spark):
    """Battalion a doubles its incidents two months before the forecast; b has none lately, c never had any."""
    made = datetime.date(2024, 12, 3)
    rows = [("A", made - datetime.timedelta(days=back)) for back in range(-28, 365) for _ in range(8 if back < 60 else 4)]
    rows += [("B", made - datetime.timedelta(days=300))] * 5
    battalions = spark.createDataFrame([("A", "a"), ("B", "b"), ("C", "c")], "battalion_key string, battalion_name string")
    fact = spark.createDataFrame(rows, "battalion_key string, incident_date date")
    found = {(row.battalion_name, row.day): row for row in forecast_demand(fact, battalions).collect()}
    assert len(found) == 3 * 28 and min(day for _, day in found) == made + datetime.timedelta(days=1)
    assert all(row.actual == (8 if name == "a" else 0) and row.forecast >= 0 for (name, _), row in found.items())
    assert all(abs(row.forecast - 8) < 1 for (name, _), row in found.items() if name == "a")
    later = fact.where(fact.incident_date <= made).union(spark.createDataFrame([("B", made + datetime.timedelta(days=28))] * 99, fact.schema))
    again = {(row.battalion_name, row.day): row.forecast for row in forecast_demand(later, battalions).collect()}
    assert again == {key: row.forecast for key, row in found.items()}
    assert forecast_demand(fact.limit(0), battalions).count() == 0


def test_models_answer_the_reports_by_name(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    listed = {row.model_name: row for row in jobs.publish_named_models(spark, folder).collect()}
    again = {row.model_name: row for row in jobs.publish_named_models(spark, folder).collect()}
    assert listed == again and {name: row.kind for name, row in listed.items()} == KINDS
    assert listed["base_fire_incidents"].row_count == read_table(spark, folder, "incident_raw").count()
    assert spark.table("base_fire_incidents").schema == jobs.base_incidents(spark, folder).schema
    assert sorted(spark.table("base_fire_incidents").collect(), key=str) == sorted(jobs.base_incidents(spark, folder).collect(), key=str)
    for report, text in REPORT_SQL.items():
        assert spark.sql(text).collect() == getattr(jobs, report)(spark, folder).collect()
