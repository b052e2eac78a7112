import datetime
import re
from decimal import Decimal

from pyspark.sql import functions as F

from kindling.functions import (
    coerce_decimal,
    coerce_integer,
    date_key,
    day_name_padded,
    day_of_week_from_sunday,
    iso_week,
    parse_date_ymd,
    parse_timestamp_12h,
    strip_whitespace,
    surrogate_key,
)
from kindling.functions.text import clean_column_name, null_read_tokens


def one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn("s")).collect()]


def test_parse_date_accepts_one_or_two_digit_parts(spark):
    got = one_column(spark, ["2023/01/05", "2023/1/5", "2024/02/30", "2023/13/01", "2023-01-05", "05/03/2025",
                             "2023/01/05 10:00:00 AM", "unknown", None], parse_date_ymd)
    d = datetime.date(2023, 1, 5)
    assert got == [d, d, None, None, None, None, None, None, None]


def test_parse_timestamp_12_hour_clock(spark):
    got = one_column(spark, [
        "2023/01/01 12:00:00 AM", "2023/01/01 12:00:00 PM", "2023/1/5 3:04:05 pm", "2023/03/12 02:30:00 AM",
        "2023/01/01 13:00:00 PM", "2023-01-01T10:00:00", "2023/01/01", "2025/06/31 01:00:00 AM", "2023/01/01 0:30:00 AM",
    ], parse_timestamp_12h)
    assert got == [
        datetime.datetime(2023, 1, 1, 0, 0), datetime.datetime(2023, 1, 1, 12, 0), datetime.datetime(2023, 1, 5, 15, 4, 5),
        datetime.datetime(2023, 3, 12, 2, 30), None, None, None, None, None,
    ]


def test_coerce_integer_only_integral_in_range(spark):
    got = one_column(spark, ["3", "3.0", "007", "1e3", "-4", "1e1", "2.5e8", "abc", "1,000", "2.5", "3000000000", "inf", "$1,200", "1e-10"], coerce_integer)
    assert got == [3, 3, 7, 1000, -4, 10, 250000000, None, None, None, None, None, None, None]


def test_coerce_decimal(spark):
    got = one_column(spark, ["1.5e4", "0.0", "100", "1,000", "$1,200", "inf", "-2.25"], coerce_decimal)
    assert got == [Decimal("15000"), Decimal("0"), Decimal("100"), None, None, None, Decimal("-2.25")]


def test_strip_unicode_whitespace_keeps_inner_spacing(spark):
    # Padding with tabs, no-break and ideographic spaces, made up for the test.
    got = one_column(spark, ["  B04\t", "B 02", " NA ", "　x ", "", None], strip_whitespace)
    assert got == ["B04", "B 02", "NA", "x", "", None]


def test_read_null_tokens_are_exact(spark):
    got = one_column(spark, ["NA", " NA ", "N/A", "null", "-", "nan", "None", "", "x"], null_read_tokens)
    assert got == [None, " NA ", None, None, "-", None, None, None, "x"]


def test_surrogate_key_is_md5_hex(spark):
    assert one_column(spark, ["B01"], surrogate_key) == ["23a6b509f8c9523a8ae3772ee4f4302b"]


def test_calendar_attributes(spark):
    dates = ["2021-01-02", "2023-01-01", "2024-02-29", "2024-12-30", "2025-05-14"]
    df = spark.createDataFrame([(d,) for d in dates], "s string").select(F.to_date("s").alias("d"))
    rows = df.select(date_key("d"), day_of_week_from_sunday("d"), F.dayofyear("d"), iso_week("d"), F.quarter("d"), day_name_padded("d")).collect()
    assert [tuple(r) for r in rows] == [
        (20210102, 6, 2, 53, 1, "Saturday "),
        (20230101, 0, 1, 52, 1, "Sunday   "),
        (20240229, 4, 60, 9, 1, "Thursday "),
        (20241230, 1, 365, 1, 4, "Monday   "),
        (20250514, 3, 134, 20, 2, "Wednesday"),
    ]


def test_clean_column_name():
    assert clean_column_name("Incident Number") == "incidentnumber"
    assert clean_column_name("INCIDENT  NUMBER") == "incidentnumber"
    assert clean_column_name("Incident-Number") == "incidentnumber"
    assert clean_column_name("neighborhood_district") == "neighborhood_district"


def test_timestamps_do_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = one_column(spark, ["2023/03/12 02:30:00 AM", "2023/11/05 01:30:00 AM"], parse_timestamp_12h)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [datetime.datetime(2023, 3, 12, 2, 30), datetime.datetime(2023, 11, 5, 1, 30)]


def test_cleansing_takes_two_projections(spark):
    """Every projection copies all columns of a wide export, so texts and typed values are the only ones."""
    from kindling.operators.cleanse import cleanse_by_schema

    rows = spark.createDataFrame([(" 7 ", "2025/04/30  12:05:00 am", "NA")], "n string, t string, s string")
    typed = cleanse_by_schema(rows, {"n": "int", "t": "timestamp_ntz", "s": "string"})
    assert typed._jdf.queryExecution().optimizedPlan().toString().count("Project [") <= 2
    assert typed.selectExpr("n", "string(t)", "s").collect() == [(7, "2025-04-30 00:05:00", None)]


def test_parsers_of_few_columns_are_compiled(spark, capsys):
    """The JVM only interprets methods beyond 8000 bytes, so no stage may run such a method."""
    from kindling.operators.cleanse import cleanse_by_schema

    names = [f"n{i}" for i in range(18)]
    rows = spark.createDataFrame([("7",) * len(names)], names)
    cleanse_by_schema(rows, dict.fromkeys(names, "int")).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    limit = int(spark.conf.get("spark.sql.codegen.hugeMethodLimit"))
    assert sizes and all(size <= 8000 or size > limit for size in sizes)


def test_every_white_space_character_is_stripped_at_both_ends(spark):
    texts = [text for c in map(chr, [*range(0x3100), 0xFEFF, 0x1F600]) for text in (f"{c}a", f"a{c}", f"a{c}b", c)]
    assert one_column(spark, texts, strip_whitespace) == [text.strip() for text in texts]


def test_digests_tell_places_of_nulls_apart(spark):
    from kindling.plans.feed_audit import _digest

    names = [f"c{i}" for i in range(64)]
    rows = spark.createDataFrame([tuple("x" if i == place else None for i in range(64)) for place in range(64)], ", ".join(f"{name} string" for name in names))
    assert rows.select(_digest(names).alias("digest")).distinct().count() == 64
