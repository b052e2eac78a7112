"""Figures of all refreshes at once equal those of a loop that performs one run after another."""

import collections

import pytest

from kindling.plans.ingest import cleanse_feed
from kindling.plans.replay import run_log
from kindling.plans.timeline import quality_by_run, replay_timeline, report_changes, run_report
from kindling.sources.tables import read_table

Row = collections.namedtuple("Row", "date district battalion situation units")


def _row(row):
    return Row(row.incidentdate, row.supervisordistrict, row.battalion, row.primarysituation, row.suppressionunits)


def _key(row):
    return row.incidentnumber, row.exposurenumber


def _complete(rows):
    return {key: row for key, row in rows.items() if None not in row[:3]}


def _reports(fact, dates, battalions):
    lines, units = collections.Counter(), collections.defaultdict(list)
    for row in fact.values():
        if row.date in dates:
            lines["incidents_per_year", row.date.year, None, None] += 1
            if row.situation is not None:
                lines["incidents_by_situation_year", row.date.year, row.situation, None] += 1
        if row.battalion in battalions and row.units is not None:
            units["avg_units_per_battalion", None, None, row.battalion].append(row.units)
    return {**{line: float(count) for line, count in lines.items()}, **{line: sum(values) / len(values) for line, values in units.items()}}


def _walk(raw_rows, feed_rows, runs):
    """The literal loop: load, then rebuild dimensions, refresh the fact, check and report."""
    raw, watermark = {_key(row): _row(row) for row in raw_rows}, max((row.data_loaded_at_dttm for row in raw_rows), default=None)
    fact, report, failures, changes = _complete(raw), [], [], []
    members = lambda place: {row[place] for row in raw.values()} - {None}
    dims = [members(place) for place in range(3)]
    figures = _reports(fact, dims[0], dims[2])
    for run in sorted(runs, key=lambda run: run.run_id):
        rows = sorted((row for row in feed_rows if row.source_file == run.csv_file_path), key=lambda row: row.source_line)
        rows = rows if run.row_limit is None else rows[: run.row_limit]
        passing = [row for row in rows if None not in _key(row) and (watermark is None or row.data_as_of is not None and row.data_as_of > watermark)]
        raw |= {_key(row): _row(row) for row in passing}
        if passing:
            watermark = max(run.started_at, watermark or run.started_at)
        outcome = "stopped" if run.state != "Completed" else "passed" if passing else "skipped"
        if outcome == "passed":
            dims = [members(place) for place in range(3)]
            latest = max((row.date for row in fact.values()), default=None)
            fact |= {key: row for key, row in _complete(raw).items() if latest is None or row.date >= latest}
            for place, column in enumerate(("incident_time_key", "district_key", "battalion_key")):
                orphans = sum(row[place] not in dims[place] for row in fact.values())
                if orphans:
                    outcome = "failed"
                    failures.append((run.run_id, "fct_fire_incidents", "relationships", column, orphans))
            now = _reports(fact, dims[0], dims[2])
            changes += [(run.run_id, *line, figures.get(line), now.get(line)) for line in figures.keys() | now.keys() if figures.get(line) != now.get(line)]
            figures = now
        report.append((run.run_id, len(passing), outcome, len(raw), *map(len, dims), len(fact)))
    return report, failures, changes


def _rounded(rows):
    return collections.Counter(tuple(round(value, 9) if isinstance(value, float) else value for value in row) for row in rows)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_all_states_equal_a_walk_through_the_runs(spark, data_dir, tables):
    raw, runs = read_table(spark, f"{data_dir}/{tables}", "incident_raw"), read_table(spark, f"{data_dir}/{tables}", "flow_runs")
    feed = cleanse_feed(read_table(spark, f"{data_dir}/{tables}", "incident_feed"))
    report, failures, changes = _walk(raw.collect(), feed.collect(), run_log(runs).collect())
    line = replay_timeline(spark, raw, feed, runs)
    assert sorted(map(tuple, run_report(line).collect())) == report
    assert _rounded(quality_by_run(line).collect()) == _rounded(failures)
    assert _rounded(report_changes(line).collect()) == _rounded(changes)
    assert failures and changes
