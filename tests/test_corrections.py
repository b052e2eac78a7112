"""Correction files kept as CSV text lines: splitting, headers and header checks."""

from kindling.plans.corrections import normalize_feed_header, scan_csv_export, validate_correction_headers

# Correction lines made up for the test: quoted commas, doubled quotes, a null token,
# a short line, Unicode text, and a header whose two fields clean to the same name.
LINES = [
    ("a.csv", 1, "Incident Number,Exposure-Number,Primary  Situation"),
    ("a.csv", 2, '1,0,"Alarm sounded, no fire"'),
    ("a.csv", 3, '2,NA,"He said ""stop"""'),
    ("a.csv", 4, "3"),
    ("a.csv", 5, "4,, Ōtsu "),
    ("b.csv", 7, "INCIDENT NUMBER,Incident-Number,Unknown_Col"),
    ("b.csv", 8, "5,6,7"),
]


def lines(spark):
    return spark.createDataFrame(LINES, "source_file string, line_no long, line string")


def test_scan_splits_quoted_fields(spark):
    got = {(r.source_file, r.line_no, r.column_position): (r.header, r.value) for r in scan_csv_export(lines(spark)).collect()}
    assert got[("a.csv", 2, 3)] == ("Primary  Situation", "Alarm sounded, no fire")
    assert got[("a.csv", 3, 2)] == ("Exposure-Number", None)
    assert got[("a.csv", 3, 3)][1] == 'He said "stop"'
    assert got[("a.csv", 4, 2)] == ("Exposure-Number", None) and got[("a.csv", 4, 3)][1] is None
    assert got[("a.csv", 5, 3)][1] == " Ōtsu "
    assert len(got) == 4 * 3 + 1 * 3


def test_header_cleaning_and_collisions(spark):
    got = {(r.source_file, r.column_position): (r.clean_name, r.collides) for r in normalize_feed_header(lines(spark)).collect()}
    assert got[("a.csv", 1)] == ("incidentnumber", False)
    assert got[("a.csv", 2)] == ("exposurenumber", False)
    assert got[("a.csv", 3)] == ("primarysituation", False)
    assert got[("b.csv", 1)] == ("incidentnumber", True) and got[("b.csv", 2)] == ("incidentnumber", True)
    assert got[("b.csv", 3)] == ("unknown_col", False)


def test_header_validation(spark):
    raw_columns = ["incidentnumber", "exposurenumber", "primarysituation", "battalion", "data_loaded_at_dttm"]
    got = {(r.source_file, r.column_name, r.issue) for r in validate_correction_headers(lines(spark), raw_columns, ["data_loaded_at_dttm"]).collect()}
    assert ("a.csv", "battalion", "missing_column") in got
    assert ("b.csv", "unknown_col", "unknown_column") in got
    assert ("b.csv", "incidentnumber", "collision") in got
    assert ("b.csv", "exposurenumber", "missing_column") in got
    assert not any(c == "data_loaded_at_dttm" for _, c, _ in got)
    assert not any(f == "a.csv" and i != "missing_column" for f, _, i in got)


def test_correction_files_load_column_by_column(spark):
    from kindling.plans.incident_schema import RAW_COLUMNS, raw_type
    from kindling.plans.ingest import load_corrections

    def raw_row(inc, exp, battalion, city, as_of):
        values = dict.fromkeys(RAW_COLUMNS)
        values.update(incidentnumber=inc, exposurenumber=exp, battalion=battalion, city=city)
        return values, as_of

    schema = ", ".join(f"`{c}` {raw_type(c)}" for c in RAW_COLUMNS)
    stored = spark.createDataFrame([], schema)
    rows = []
    for inc, battalion, city in (("1", "B01", "Port Alder"), ("2", "B02", "Port Alder")):
        values, _ = raw_row(inc, 0, battalion, city, None)
        rows.append(tuple(values[c] for c in RAW_COLUMNS))
    raw = spark.createDataFrame(rows, stored.schema).selectExpr(
        *[c if c != "data_loaded_at_dttm" else "timestamp_ntz'2025-01-01 00:00:00' AS data_loaded_at_dttm" for c in RAW_COLUMNS]
    )
    # Correction files made up for the test: a dropped column, reordered columns,
    # a repeated key, a late row and a file whose header cannot be loaded.
    lines = spark.createDataFrame(
        [
            ("c1.csv", 1, "Exposure Number,Incident Number,Battalion,data_as_of"),
            ("c1.csv", 2, "0,1, B07 ,2025/02/01 10:00:00 AM"),
            ("c1.csv", 3, "0,2,B09,2024/12/01 10:00:00 AM"),
            ("c2.csv", 1, "Incident Number,Exposure Number,City"),
            ("c2.csv", 2, "1,0,PORT ALDER"),
            ("c2.csv", 3, "3,0,Kestrel"),
            ("c2.csv", 4, "3,0,Kestrel Park"),
            ("c3.csv", 1, "Incident Number,Exposure Number,Bogus Column"),
            ("c3.csv", 2, "1,0,x"),
        ],
        "source_file string, line_no long, line string",
    )
    merged, loaded = load_corrections(raw, lines, "2025-07-01 00:00:00")
    got = {(r.incidentnumber, r.exposurenumber): r for r in merged.collect()}
    assert loaded == 2 and set(got) == {("1", 0), ("2", 0), ("3", 0)}
    assert (got[("1", 0)].battalion, got[("1", 0)].city) == ("B07", "PORT ALDER")
    assert str(got[("1", 0)].data_loaded_at_dttm) == "2025-07-01 00:00:00"
    assert (got[("2", 0)].battalion, str(got[("2", 0)].data_loaded_at_dttm)) == ("B02", "2025-01-01 00:00:00")
    assert (got[("3", 0)].battalion, got[("3", 0)].city) == (None, "Kestrel Park")
