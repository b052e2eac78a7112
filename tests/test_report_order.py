"""Reports come out in their promised order."""

import os

from kindling import jobs


def test_report_orders(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    years = [r.year for r in jobs.incidents_per_year(spark, folder).collect()]
    assert years == sorted(years) and len(years) == len(set(years))

    rows = [(r.year, -r.total_incidents) for r in jobs.incidents_by_situation_year(spark, folder).collect()]
    assert rows == sorted(rows)

    means = [r.average_suppression_units for r in jobs.avg_units_per_battalion(spark, folder).collect()]
    assert means == sorted(means, reverse=True)
