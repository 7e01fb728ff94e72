"""CSV folders round-trip, and landed CSV lines parse by header name."""

import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.plans.landed import ingest_records, type_records
from blotter.sources.csv_io import read_csv, write_csv
from blotter.sources.landed_csv import field, records

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("flag", T.BooleanType()),
    T.StructField("x", T.DoubleType()),
])


def test_round_trip_keeps_every_value(spark, scratch_dir):
    # Made-up text with the characters CSV writers mangle.
    rows = [
        (1, 'a, "quoted", b', True, 0.1 + 0.2),
        (2, "  lead and trail  ", False, float("nan")),
        (3, "", None, None),
        (4, None, True, 1e-300),
        (5, "line\nbreak and ümlaut, 東京", False, -0.0),
        (6, '""', True, 123456789.123456789),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    path = write_csv(df, f"{scratch_dir}/out")
    back = {r["id"]: r for r in read_csv(spark, path, SCHEMA).collect()}
    for r in rows:
        got = back[r[0]]
        assert got["text"] == r[1]
        assert got["flag"] == r[2]
        if r[3] is not None and math.isnan(r[3]):
            assert math.isnan(got["x"])
        else:
            assert got["x"] == r[3]


# Made-up landed file lines: an index-column layout with quoted commas,
# doubled quotes, a float-written ward, a short line, a repeated header,
# an empty line and a junk value.
LINES = [
    ("f1", 1, ",ID,Primary Type,Location Description,Arrest,Ward,X Coordinate"),
    ("f1", 2, '0,11,THEFT,"SCHOOL, PUBLIC, BUILDING",True,3.0,1.5'),
    ("f1", 3, '1,12,"SAY ""HI""",STREET,false,,2'),
    ("f1", 4, "2,13,THEFT"),
    ("f1", 5, ",ID,Primary Type,Location Description,Arrest,Ward,X Coordinate"),
    ("f1", 6, ""),
    ("f1", 7, "3,14,THEFT,STREET,maybe,4,1"),
    ("f2", 1, "Date, IUCR, Primary Type"),
    ("f2", 2, "01/02/2004 08:00:00 AM, 0820, THEFT"),
    ("f2", 3, "01/02/2004 08:00:00 AM, 0820, THEFT"),
]


def test_landed_lines_parse_by_name(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")
    recs = records(lines).persist()
    kinds = {(r["file_name"], r["line_no"]): r["kind"] for r in recs.collect()}
    assert kinds[("f1", 4)] == "field_count"
    assert kinds[("f1", 5)] == "repeated_header"
    assert kinds[("f1", 6)] == "empty"
    subset = {
        (r["file_name"], r["line_no"]): r
        for r in recs.where("kind = 'record'").select(
            "file_name", "line_no", field("primary_type").alias("t"), field("location_description").alias("l"),
            field("iucr").alias("iucr"), field("ward").alias("w"),
        ).collect()
    }
    assert subset[("f1", 2)]["l"] == "SCHOOL, PUBLIC, BUILDING"
    assert subset[("f1", 3)]["t"] == 'SAY "HI"'
    assert subset[("f1", 3)]["w"] is None
    assert subset[("f2", 2)]["iucr"] == "0820"  # space after the comma dropped
    assert ("f2", 3) in subset  # a repeated record line gives its own row

    good, quarantine = ingest_records(recs)
    typed = {(r["file_name"], r["line_no"]): r for r in good.collect()}
    assert typed[("f1", 2)]["ward"] == 3
    assert typed[("f1", 2)]["arrest"] is True
    assert typed[("f1", 3)]["arrest"] is False
    assert typed[("f1", 3)]["x_coordinate"] == 2.0
    assert typed[("f2", 2)]["id"] is None  # absent from the layout
    reasons = {(r["file_name"], r["line_no"]): r["reason"] for r in quarantine.collect()}
    assert reasons == {
        ("f1", 4): "field_count",
        ("f1", 5): "repeated_header",
        ("f1", 6): "empty",
        ("f1", 7): "bad_value:arrest",
    }
    recs.unpersist()


def test_integer_forms(spark):
    lines = spark.createDataFrame(
        [("f", 1, "Beat,Ward"), ("f", 2, "0111,3.0"), ("f", 3, "12,3.5")],
        "file_name string, line_no bigint, line string",
    )
    got = {r["line_no"]: r for r in type_records(records(lines).where("kind = 'record'")).collect()}
    assert got[2]["beat"] == 111 and got[2]["ward"] == 3 and list(got[2]["bad_columns"]) == []
    assert list(got[3]["bad_columns"]) == ["ward"]


def test_numbers_with_type_suffixes_are_rejected(spark):
    from pyspark.sql import types as T

    from blotter.plans.landed import _convert

    df = spark.createDataFrame([("12d",), ("3f",), ("12.5",), ("1e3",)], "t string")
    value, ok = _convert(F.col("t"), T.DoubleType())
    assert [tuple(r) for r in df.select(value, ok).collect()] == [(None, False), (None, False), (12.5, True), (1000.0, True)]
