"""Physical plans stay on the JVM, prune columns and never form Cartesian products."""

import os

from kindling import jobs
from kindling.plans.warehouse import publish_star, star_frames
from kindling.sources.store import TableStore
from kindling.sources.tables import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_or_cartesian_nodes(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for name in ("cleanse_feed", "incidents_per_year", "feed_key_conflicts", "check_fact_relationships", "classify_batch_changes"):
        text = plan_text(getattr(jobs, name)(spark, folder))
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in text, f"{name} plans a {node}"


def test_published_dimensions_are_broadcast(spark, data_dir, tmp_path):
    raw = read_table(spark, os.path.join(data_dir, "sf0.001"), "incident_raw")
    star = publish_star(TableStore(spark, str(tmp_path / "wh")), raw)
    from kindling.plans.warehouse import DIMENSIONS, fact_incidents, publish_dimensions

    staging = star_frames(raw).staging
    dims, sizes = publish_dimensions(TableStore(spark, str(tmp_path / "wh2")), dict.fromkeys(DIMENSIONS, staging))
    text = plan_text(fact_incidents(staging, dims.dim_time, dims.dim_district, dims.dim_battalion, sizes))
    assert text.count("BroadcastHashJoin") == 3
    assert star.fact.count() > 0


def test_cleansing_reads_only_needed_columns(spark, data_dir):
    df = jobs.strip_and_null_text(spark, os.path.join(data_dir, "sf0.001"))
    scan = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line or "Scan parquet" in line]
    assert scan and "incidentdate" not in scan[0] and "battalion" in scan[0]


def test_clustered_fact_files_are_sorted_by_date_and_key(spark, data_dir, tmp_path):
    import glob

    import pyarrow.parquet as pq

    from kindling.operators.layout import clustered_writer
    from pyspark.sql import functions as F

    raw = read_table(spark, os.path.join(data_dir, "sf0.01"), "incident_raw")
    fact = star_frames(raw).fact.withColumn("incident_year", F.year("incident_date"))
    store = TableStore(spark, str(tmp_path / "wh"))
    path = store.publish("fct", fact, writer=clustered_writer(["incident_year"], ["incident_date", "incident_number", "exposure_number"], 4))
    files = glob.glob(f"{path}/incident_year=*/*.parquet")
    assert len({f.split("incident_year=")[1].split("/")[0] for f in files}) > 5
    for f in files:
        year = int(f.split("incident_year=")[1].split("/")[0])
        rows = pq.read_table(f, columns=["incident_date", "incident_number", "exposure_number"]).to_pylist()
        keys = [(r["incident_date"], r["incident_number"], r["exposure_number"]) for r in rows]
        assert keys == sorted(keys)
        assert all(r["incident_date"].year == year for r in rows)
    assert store.read("fct").count() == fact.count()
