"""Three daily loads through real CSV files: first load, incremental load, repeated file."""

from pyspark.sql import functions as F

from kindling.plans.incident_schema import RAW_COLUMNS
from kindling.plans.ingest import cleanse_feed, load_export
from kindling.plans.reports import avg_units_per_battalion, incidents_per_year
from kindling.plans.warehouse import refresh_fact_frames, star_frames
from kindling.sources.csv_files import POSITION_COLUMNS, scan_csv

HEADER = "Incident Number,Exposure Number,Incident Date,Battalion,Supervisor District,Suppression Units,Primary Situation,data_as_of\n"
# Export rows made up for the test; they include padding, a junk number, a null token,
# a missing district, an impossible date and a missing change time.
LOAD_1 = HEADER + (
    "1,0,2023/12/31, B01 ,1,2,fire,2024/01/02 10:00:00 AM\n"
    "1,1,2023/12/31,B01,1,3.0,fire,2024/01/02 10:00:00 AM\n"
    "2,0,2024/01/01,B02,10,abc,NA,2024/01/02 12:00:00 PM\n"
    "3,0,2024/01/01,B02,,4,alarm,2024/01/02 12:00:00 AM\n"
    "4,0,2024/02/30,B03,2,1,alarm,\n"
)
LOAD_2 = HEADER + (
    "1,0,2023/12/31,B01,1,9,fire,2024/01/04 10:00:00 AM\n"
    "2,0,2024/01/01,B02,10,6,alarm,2024/01/04 10:00:00 AM\n"
    "5,0,2024/01/02,B01,1,1,fire,2024/01/04 10:00:00 AM\n"
    "6,0,2024/01/02,B01,1,1,fire,2024/01/03 12:00:00 AM\n"
    "7,0,2024/01/02,B01,1,1,fire,\n"
)


def load(spark, tmp_path, name, text, raw, stamp):
    path = tmp_path / name
    path.write_text(text)
    rows = cleanse_feed(scan_csv(spark, str(path)))
    result = load_export(raw, rows, stamp, order=POSITION_COLUMNS)
    merged = result.raw.select(*[c for c in RAW_COLUMNS])
    return spark.createDataFrame(merged.collect(), merged.schema), result


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_three_loads(spark, tmp_path):
    raw1, first = load(spark, tmp_path, "load1.csv", LOAD_1, None, "2024-01-03 00:00:00")
    assert first.rows_loaded == 5 and first.watermark is None
    assert raw1.count() == 5
    star1 = star_frames(raw1)
    assert (star1.dim_time.count(), star1.dim_district.count(), star1.dim_battalion.count()) == (2, 3, 3)
    fact1 = spark.createDataFrame(star1.fact.collect(), star1.fact.schema)
    assert fact1.count() == 3
    assert as_dict(incidents_per_year(fact1, star1.dim_time), "year", "total_incidents") == {2023: 2, 2024: 1}
    assert as_dict(avg_units_per_battalion(fact1, star1.dim_battalion), "battalion_name", "average_suppression_units") == {"B01": 2.5}
    assert raw1.where("incidentnumber = '1' AND exposurenumber = 0").first()["battalion"] == "B01"

    raw2, second = load(spark, tmp_path, "load2.csv", LOAD_2, raw1, "2024-01-05 00:00:00")
    assert second.rows_loaded == 3
    assert raw2.count() == 6
    fact2 = refresh_fact_frames(fact1, raw2)
    star2 = star_frames(raw2)
    assert fact2.count() == 4
    assert as_dict(incidents_per_year(fact2, star2.dim_time), "year", "total_incidents") == {2023: 2, 2024: 2}
    assert as_dict(avg_units_per_battalion(fact2, star2.dim_battalion), "battalion_name", "average_suppression_units") == {"B02": 6.0, "B01": 2.0}
    # Raw holds the update, the fact keeps the row dated before its latest date.
    assert raw2.where("incidentnumber = '1' AND exposurenumber = 0").first()["suppressionunits"] == 9
    assert fact2.where("incident_number = '1' AND exposure_number = 0").first()["suppression_units"] == 2
    full = star2.fact.where(F.col("battalion_key") == F.md5(F.lit("B01"))).agg(F.avg("suppression_units")).first()[0]
    assert abs(full - 13 / 3) < 1e-9

    _, third = load(spark, tmp_path, "load3.csv", LOAD_2, raw2, "2024-01-06 00:00:00")
    assert third.rows_loaded == 0 and not third.loaded
