"""Strict parsing of export time text and the calendar fields derived from it."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.functions.timeparse import calendar_columns, epoch_seconds, parse_export_time, year_label


def parse_one(spark, text):
    df = spark.createDataFrame([(text,)], "s string")
    return df.select(parse_export_time("s").alias("t")).first()["t"]


@pytest.mark.parametrize(
    "text, hour",
    [("02/29/2004 12:05:00 AM", 0), ("02/29/2004 12:05:00 PM", 12), ("02/29/2004 01:05:00 PM", 13)],
)
def test_twelve_hour_clock(spark, text, hour):
    assert parse_one(spark, text).hour == hour


@pytest.mark.parametrize(
    "text",
    [
        "02/30/2004 01:05:00 PM",  # impossible day
        "02/31/2004 01:05:00 PM",
        "02/29/2004 13:05:00 PM",  # 24-hour hours with a meridiem
        "2/9/2004 1:05:00 PM",  # unpadded
        "2004-02-29 13:05:00",  # ISO layout
        "02/29/2004 01:05:00 pm",  # lower-case meridiem
        "02/29/2004 01:05:00 PM ",  # trailing space
        "02/29/2004 00:05:00 AM",  # hour 00 is not a 12-hour clock hour
        "",
        "UNKNOWN",
        "junk",
        None,
    ],
)
def test_rejects_inexact_text(spark, text):
    assert parse_one(spark, text) is None


def test_calendar_fields_of_leap_day(spark):
    df = spark.createDataFrame([("02/29/2004 01:05:00 PM",)], "s string")
    row = df.select(parse_export_time("s").alias("t")).select(
        "t", year_label("t").alias("label"), epoch_seconds("t").alias("epoch"),
        *[c.alias(n) for n, c in calendar_columns("t").items()]
    ).first()
    assert row["t"] == dt.datetime(2004, 2, 29, 13, 5)
    assert row["year_start"] == dt.date(2004, 1, 1)
    assert row["label"] == "2004"
    assert row["day_of_week"] == 1  # a Sunday
    assert row["month_of_year"] == 2
    assert row["day_of_month"] == 29
    assert row["day_number"] == 1154
    assert row["epoch"] == 1078059900.0


def test_day_number_before_origin(spark):
    df = spark.createDataFrame([("12/31/2000 11:59:59 PM",)], "s string")
    row = df.select(calendar_columns(parse_export_time("s"))["day_number"].alias("n")).first()
    assert row["n"] == -1


def test_wall_clock_ignores_session_zone(spark):
    """02:30 on a daylight-saving changeover day stays 02:30, epoch stays UTC."""
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("04/01/2001 02:30:00 AM",)], "s string")
        row = df.select(parse_export_time("s").alias("t")).select(
            F.hour("t").alias("h"), epoch_seconds("t").alias("e")
        ).first()
        assert row["h"] == 2
        assert row["e"] == float(dt.datetime(2001, 4, 1, 2, 30, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_formatted_times_parse_back(spark):
    """Any wall-clock time written in the export layout parses to itself."""
    import random

    rnd = random.Random(11)
    start = dt.datetime(1900, 1, 1)
    times = [start + dt.timedelta(seconds=rnd.randrange(0, 200 * 365 * 86400)) for _ in range(2000)]
    times += [dt.datetime(2004, 2, 29, 0, 0, 0), dt.datetime(2004, 2, 29, 12, 0, 0),
              dt.datetime(2019, 12, 31, 23, 59, 59), dt.datetime(2001, 1, 1, 0, 0, 0)]
    rows = [(t.strftime("%m/%d/%Y %I:%M:%S %p"), t) for t in times]
    df = spark.createDataFrame(rows, "s string, t timestamp_ntz")
    bad = df.where(~parse_export_time("s").eqNullSafe(F.col("t")))
    assert bad.count() == 0


def test_final_line_break_is_not_a_time(spark):
    df = spark.createDataFrame([("01/02/2004 08:00:00 AM\n",), ("01/02/2004 08:00:00 AM",)], "t string")
    assert [r[0] is None for r in df.select(parse_export_time("t")).collect()] == [True, False]
