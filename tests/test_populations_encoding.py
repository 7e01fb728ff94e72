"""Population predicates, fills by type and flag encodings."""

from pyspark.sql import functions as F

from blotter.functions.encoding import fill_by_type, flag_number, flag_text
from blotter.functions.populations import in_geo, in_report

POINT = "id int, x_coordinate double, y_coordinate double, latitude double, longitude double, location_description string"


def test_geo_and_report_rules(spark):
    nan = float("nan")
    rows = [
        (1, 1.0, 2.0, 41.0, -87.0, "STREET"),  # both
        (2, 0.0, 2.0, 41.0, -87.0, "STREET"),  # x is 0
        (3, None, 2.0, 41.0, -87.0, "STREET"),  # x missing
        (4, nan, 2.0, 41.0, -87.0, "STREET"),  # x NaN
        (5, 1.0, 2.0, None, -87.0, "STREET"),  # latitude missing
        (6, 1.0, 2.0, 41.0, -87.0, None),  # place missing: geo only
        (7, 1.0, 2.0, 41.0, -87.0, ""),  # empty place is a place
    ]
    df = spark.createDataFrame(rows, POINT)
    got = {r["id"]: (r["g"], r["r"]) for r in df.select("id", in_geo().alias("g"), in_report().alias("r")).collect()}
    assert got == {1: (True, True), 2: (False, False), 3: (False, False), 4: (False, False),
                   5: (False, False), 6: (True, False), 7: (True, True)}


def test_fill_by_type(spark):
    schema = "id bigint, date string, iucr string, arrest boolean, beat int, x double"
    df = spark.createDataFrame([(1, None, None, None, None, None), (2, "d", "", True, 5, float("nan"))], schema)
    out = {r["id"]: r for r in fill_by_type(df, keep_missing=["id", "date"]).collect()}
    assert tuple(out[1]) == (1, None, "0", False, 0, 0.0)
    assert tuple(out[2]) == (2, "d", "", True, 5, 0.0)


def test_flags(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "a boolean")
    got = df.select(flag_number("a").alias("n"), flag_text("a").alias("t")).collect()
    assert [tuple(r) for r in got] == [(1.0, "true"), (0.0, "false"), (0.0, None)]
