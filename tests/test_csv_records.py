"""Fields with line breaks come through whole, however a file is split."""

import csv
import io
import random

import numpy as np
import pytest

from kindling.sources.csv_files import POSITION_COLUMNS, ColumnOrderError, scan_csv
from kindling.sources.csv_records import chain


def _small_blocks(spark, size="4096"):
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")


@pytest.fixture(autouse=True)
def usual_blocks(spark):
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


# Made-up field values: line breaks, quotes, commas, stray quotes inside a value, and blanks.
VALUES = ("plain", "1 Main St\nRear", 'the "old" mill', "a,b", "\n", "\n\n,\"\n", 'pipe 5" wide', "", " ", "é\r\nü", "x" * 300)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_same_rows_as_a_read_by_one_task(spark, tmp_path, line_end):
    pick = random.Random(6)
    rows = [[str(i), *pick.choices(VALUES, k=3)] for i in range(1000)]
    text = io.StringIO(newline="")
    csv.writer(text, lineterminator=line_end).writerows([["No", "First Field", "b\nb", "c"], *rows])
    (tmp_path / "export.csv").write_bytes(text.getvalue().encode())
    expected = [tuple(value or None for value in row) for row in rows]
    if line_end == "\n":
        assert expected == [tuple(row) for row in spark.read.option("header", "true").option("escape", '"').option("multiLine", "true").csv(str(tmp_path)).collect()]
    _small_blocks(spark)
    scanned = scan_csv(spark, str(tmp_path), multiline=True)
    assert scanned.columns == ["no", "firstfield", "bb", "c", *POSITION_COLUMNS]
    assert scanned.select("source_block").distinct().count() > 10
    found = [tuple(row)[:4] for row in scanned.orderBy(*POSITION_COLUMNS).collect()]
    assert found == expected


def test_stray_quotes_and_blank_lines(spark, tmp_path):
    """A quote inside an unquoted value opens nothing; a long field may fill whole blocks."""
    long = "line\n" * 5000
    (tmp_path / "a.csv").write_text(f'\nk,v\n1,5" pipe\n\n2,"{long}"\n3,"x"\n4,"a ""b"""\n5')
    _small_blocks(spark)
    found = {row.k: row.v for row in scan_csv(spark, str(tmp_path), multiline=True).collect()}
    assert found == {"1": '5" pipe', "2": long, "3": "x", "4": 'a "b"', "5": None}


def test_files_with_other_columns_are_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text('"A","B b"\n1,2\n')
    (tmp_path / "b.csv").write_text("A,B b\n3,4\n")
    assert scan_csv(spark, str(tmp_path), multiline=True).count() == 2
    (tmp_path / "c.csv").write_text("B b,A\n5,6\n")
    with pytest.raises(ColumnOrderError):
        scan_csv(spark, str(tmp_path), multiline=True)


def test_files_without_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text("")
    assert scan_csv(spark, str(tmp_path), multiline=True, columns=["a"]).columns == ["a", *POSITION_COLUMNS]
    (tmp_path / "b.csv").write_text("a,b\n")
    assert scan_csv(spark, str(tmp_path), multiline=True).count() == 0


def test_chained_answers_equal_a_walk():
    draw = np.random.default_rng(1)
    for size in (1, 2, 7, 50):
        opens, stays = draw.random((2, size)) < 0.5
        for start in (False, True):
            state, walked = start, []
            for one in range(size):
                state = bool(stays[one] if state else opens[one])
                walked.append(state)
            assert chain(opens, stays, start).tolist() == walked
