"""Choosing the current version of each incident."""

from pyspark.sql import functions as F

from blotter.operators.versions import distinct_rows, latest_versions

SCHEMA = "id bigint, updated_on string, arrest boolean, x double"


def current(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return {r["id"]: r for r in latest_versions(df).collect()}


def test_later_time_wins_not_larger_text(spark):
    # "12/..." is the larger text but the earlier time.
    got = current(spark, [
        (1, "12/01/2003 09:00:00 AM", False, 1.0),
        (1, "01/02/2004 08:00:00 AM", True, 2.0),
    ])
    assert got[1]["arrest"] is True


def test_afternoon_beats_morning_of_same_day(spark):
    got = current(spark, [
        (1, "01/02/2004 11:00:00 AM", False, 1.0),
        (1, "01/02/2004 01:00:00 PM", True, 2.0),
    ])
    assert got[1]["x"] == 2.0


def test_unparseable_loses_then_larger_text(spark):
    got = current(spark, [
        (1, "zzz not a time", False, 1.0),
        (1, "01/02/2004 08:00:00 AM", True, 2.0),
        (2, "bbb", False, 3.0),
        (2, "aaa", True, 4.0),
    ])
    assert got[1]["x"] == 2.0
    assert got[2]["x"] == 3.0


def test_repeats_and_hot_id(spark):
    rows = [(7, "01/02/2004 08:00:00 AM", False, 1.0)] * 500 + [(7, "01/03/2004 08:00:00 AM", True, 9.0)]
    rows += [(i, "01/02/2004 08:00:00 AM", False, float(i)) for i in range(100, 200)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(8)
    got = latest_versions(df)
    assert got.count() == 101
    assert got.where(F.col("id") == 7).first()["x"] == 9.0


def test_columns_are_kept_unchanged_and_pruned(spark):
    df = spark.createDataFrame([(1, "01/02/2004 08:00:00 AM", None, float("nan"))], SCHEMA)
    out = latest_versions(df, ["x"])
    assert out.columns == ["id", "x"]
    assert out.first()["x"] != out.first()["x"]  # NaN kept


def test_distinct_rows_nan_and_null_equal(spark):
    rows = [(1, None, None, float("nan")), (1, None, None, float("nan")), (1, None, True, 1.0)]
    assert distinct_rows(spark.createDataFrame(rows, SCHEMA)).count() == 2
