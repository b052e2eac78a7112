"""File order survives when a CSV file is split across many tasks."""

from kindling.plans.ingest import cleanse_feed, latest_row_per_key
from kindling.sources.csv_files import POSITION_COLUMNS, scan_csv


def test_last_row_wins_across_file_splits(spark, tmp_path):
    # A made-up export: 40 keys, each updated 150 times in file order; the last
    # update of key k carries suppression units 149.
    lines = ["Incident Number,Exposure Number,Suppression Units,Address"]
    for version in range(150):
        for key in range(40):
            lines.append(f'{key:09d},0,{version},"{key} Main St, Port Alder"')
    path = tmp_path / "export.csv"
    path.write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        scanned = scan_csv(spark, str(path))
        assert scanned.rdd.getNumPartitions() > 10
        latest = latest_row_per_key(cleanse_feed(scanned), order=POSITION_COLUMNS).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(latest) == 40
    assert {r.suppressionunits for r in latest} == {149}
    assert {r.address for r in latest} == {f"{k} Main St, Port Alder" for k in range(40)}
