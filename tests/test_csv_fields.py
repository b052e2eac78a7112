"""CSV fields and headers, against results written by hand."""

import pytest
from pyspark.sql import functions as F

from kindling.operators.cleanse import ColumnCollisionError
from kindling.sources.csv_files import scan_csv
from kindling.sources.csv_lines import parse_csv_lines, split_csv_line

LONG = '"' + "x" * 100_000 + ',"' + '"y"'


@pytest.mark.parametrize(
    ("line", "fields"),
    [
        (",a,b", ["", "a", "b"]),
        ("a,,b", ["a", "", "b"]),
        ("a,b,", ["a", "b", ""]),
        ("", [""]),
        (",,", ["", "", ""]),
        ('"a,""b""",c', ['"a,""b"""', "c"]),
        (LONG + ",z", [LONG, "z"]),
    ],
)
def test_fields_of_a_line(spark, line, fields):
    frame = spark.createDataFrame([(line,)], "line string")
    assert frame.select(split_csv_line(F.col("line"))).first()[0] == fields


def test_values_stay_under_their_headers(spark):
    lines = spark.createDataFrame([("f", 1, "Id,City,Zip"), ("f", 2, ',"Port ""A"", East",'), ("f", 3, "7,,94110")], "source_file string, line_no long, line string")
    rows = parse_csv_lines(lines).orderBy("line_no", "column_position").select("header", "value").collect()
    assert [tuple(row) for row in rows] == [("Id", None), ("City", 'Port "A", East'), ("Zip", None), ("Id", "7"), ("City", None), ("Zip", "94110")]


def test_files_with_other_column_orders_are_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Incident Number,City\n1,Port\n")
    (tmp_path / "b.csv").write_text("City,Incident Number\nPort,2\n")
    with pytest.raises(Exception, match="CSV header"):
        scan_csv(spark, str(tmp_path)).select("incidentnumber", "city").collect()


def test_headers_that_clean_to_one_name_are_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Incident Number,Incident-Number\n1,2\n")
    with pytest.raises(ColumnCollisionError):
        scan_csv(spark, str(tmp_path))


def test_an_empty_file_has_no_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_text("")
    scanned = scan_csv(spark, str(tmp_path / "a.csv"), columns=["incidentnumber"])
    assert scanned.columns[0] == "incidentnumber"
    assert scanned.count() == 0
