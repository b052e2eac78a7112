"""Export files dropped into a folder are loaded once each, in order, by the file stream."""

import pytest
from pyspark.errors import StreamingQueryException

from kindling.sources.store import TableStore
from kindling.streaming import start_export_ingest

COLUMNS = ("incidentnumber", "exposurenumber", "battalion", "data_as_of")
# Export files made up for the test; the second updates key (1, 0) and repeats it.
FIRST = 'Incident Number,Exposure Number,Battalion,data_as_of\n1,0,B01,2024/01/02 10:00:00 AM\n2,0,"B02\nB",2024/01/02 10:00:00 AM\n'
SECOND = (
    "Incident Number,Exposure Number,Battalion,data_as_of\n"
    "1,0,B03,2024/01/04 10:00:00 AM\n1,0,B04,2024/01/04 11:00:00 AM\n3,,B01,2024/01/04 10:00:00 AM\n"
)


def test_stream_loads_new_files(spark, tmp_path):
    exports = tmp_path / "exports"
    exports.mkdir()
    store = TableStore(spark, str(tmp_path / "wh"))
    clocks = iter(["2024-01-03 00:00:00", "2024-01-05 00:00:00"])

    (exports / "day1.csv").write_text(FIRST)
    start_export_ingest(spark, str(exports), store, str(tmp_path / "ckpt"), COLUMNS, lambda: next(clocks)).awaitTermination()
    (exports / "day2.csv").write_text(SECOND)
    start_export_ingest(spark, str(exports), store, str(tmp_path / "ckpt"), COLUMNS, lambda: next(clocks)).awaitTermination()

    raw = {(r.incidentnumber, r.exposurenumber): r for r in store.read("incident_raw").collect()}
    assert set(raw) == {("1", 0), ("2", 0)}
    assert raw[("1", 0)].battalion == "B04"
    assert raw[("2", 0)].battalion == "B02\nB"
    assert str(raw[("1", 0)].data_loaded_at_dttm) == "2024-01-05 00:00:00"


def test_stream_refuses_columns_in_another_order(spark, tmp_path):
    exports = tmp_path / "exports"
    exports.mkdir()
    (exports / "day1.csv").write_text("Exposure Number,Incident Number,Battalion,data_as_of\n0,77,B01,2024/01/02 10:00:00 AM\n")
    store = TableStore(spark, str(tmp_path / "wh"))
    with pytest.raises(StreamingQueryException, match="expected columns"):
        start_export_ingest(spark, str(exports), store, str(tmp_path / "ckpt"), COLUMNS, lambda: "2024-01-03 00:00:00").awaitTermination()
    assert store.read("incident_raw") is None
