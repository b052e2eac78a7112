"""The first rows of a group are found whatever else the rows carry."""

from pyspark.sql import functions as F

from kindling.operators.prefix import last_positions
from kindling.plans.replay import run_rows


def test_limits_inside_at_the_end_of_and_beyond_a_group(spark):
    rows = spark.createDataFrame([("a", line) for line in range(0, 300, 3)] + [("b", 5)], "file string, line long")
    limits = spark.createDataFrame([(1, "a", 1), (2, "a", 40), (3, "a", 100), (4, "a", 101), (5, "a", 0), (6, "b", 1)], "run int, file string, n long")
    found = last_positions(rows, limits, "file", "line", "run", "n", block=50).collect()
    assert {tuple(row) for row in found} == {(1, 0), (2, 117), (3, 297), (6, 5)}


def test_a_stopped_run_takes_exactly_the_first_lines_of_a_long_file(spark):
    # Made-up export rows: one file holds most of 600,000 rows, with columns beside the position.
    lines = spark.range(600_000).select(
        F.when(F.col("id") < 580_000, "long.csv").otherwise("short.csv").alias("source_file"),
        (F.col("id") * 2).alias("source_line"),
        F.sha2(F.col("id").cast("string"), 256).alias("address"),
        F.col("id").alias("number"),
    )
    runs = spark.createDataFrame(
        [(1, "long.csv", None, "Failed", 100_000), (2, "long.csv", None, "Completed", None), (3, "short.csv", None, "Crashed", 50_000)],
        "run_id long, csv_file_path string, started_at timestamp_ntz, state string, row_limit long",
    )
    taken = run_rows(lines, runs, 3).groupBy("run_id").agg(F.count("*"), F.min("number"), F.max("number"), F.countDistinct("number")).collect()
    assert {tuple(row) for row in taken} == {(1, 100_000, 0, 99_999, 100_000), (2, 580_000, 0, 579_999, 580_000), (3, 20_000, 580_000, 599_999, 20_000)}
