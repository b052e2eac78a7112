"""Every query with reference SQL matches it on the smallest tables and on the odd-rows copy."""

import os

import pytest

from kindling import jobs
from kindling.oracles import ORACLE_SQL
from oracle_compare import compare, duckdb_views

NAMES = sorted(ORACLE_SQL)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    return folder, duckdb_views(folder)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, tables, name):
    folder, con = tables
    ok, msg = compare(getattr(jobs, name)(spark, folder).collect(), con.execute(ORACLE_SQL[name]).fetchall())
    assert ok, msg


def test_sketch_estimate_is_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    exact = {r.year: r.incidents for r in jobs.distinct_incidents_per_year(spark, folder).collect()}
    estimate = {r.year: r.approx_incidents for r in jobs.approx_distinct_incidents_per_year(spark, folder).collect()}
    assert set(exact) == set(estimate)
    for year, count in exact.items():
        assert abs(estimate[year] - count) <= 0.05 * count, (year, count, estimate[year])
