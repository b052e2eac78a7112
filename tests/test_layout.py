"""A table stored along a curve lets a filter on any one of its keys skip most files."""

import pyarrow.parquet as pq

from kindling import jobs
from kindling.operators.layout import curve_writer
from kindling.plans.warehouse import star_frames
from kindling.sources.tables import read_table

KEYS = ("incident_date", "district_key", "battalion_key")


def _share_read(files, key):
    """Mean share of the files whose range of the key covers a value, over the values that some file starts with."""
    spans = []
    for file in files:
        footer = pq.ParquetFile(file).metadata
        place = footer.schema.names.index(key)
        groups = [footer.row_group(group).column(place).statistics for group in range(footer.num_row_groups)]
        spans.append((min(group.min for group in groups), max(group.max for group in groups)))
    values = {low for low, _ in spans}
    return sum(low <= value <= high for value in values for low, high in spans) / len(values) / len(spans)


def test_each_key_alone_skips_files(spark, data_dir, tmp_path):
    fact = star_frames(read_table(spark, f"{data_dir}/sf0.1", "incident_raw")).fact.select(*KEYS, "incident_number").persist()
    curve_writer(KEYS, ["incident_number"], partitions=64)(fact, str(tmp_path / "curve"))
    fact.repartitionByRange(64, *KEYS).write.parquet(str(tmp_path / "sorted"))
    curve, by_date = (sorted((tmp_path / name).glob("*.parquet")) for name in ("curve", "sorted"))
    assert len(curve) > 50
    assert all(_share_read(curve, key) < 0.5 for key in KEYS)
    assert all(_share_read(by_date, key) > 0.9 for key in KEYS[1:])
    # The Bloom filters take room of their own.
    size = lambda files: sum(file.stat().st_size for file in files)
    assert size(curve) > 2 * size(by_date)
    assert sorted(spark.read.parquet(str(tmp_path / "curve")).collect()) == sorted(fact.collect())
    fact.unpersist()


def test_the_stored_fact_is_the_rebuilt_one(spark, data_dir):
    stored, rebuilt = (getattr(jobs, name)(spark, f"{data_dir}/sf0.001") for name in ("write_fact_by_keys", "rebuild_star_schema"))
    assert stored.exceptAll(rebuilt).isEmpty() and rebuilt.exceptAll(stored).isEmpty()
    assert stored.columns == rebuilt.columns
