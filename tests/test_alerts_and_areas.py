"""Beat alerts across batches, and nearest values against comparing all points."""

import datetime
import random
from blotter.streaming.alerts import alerts_from_stream, find_alerts
from test_merge_streaming import land, version

DATE, BEAT = 2, 10  # places in a made-up version


def incident(i, day, updated="06/01/2004 08:00:00 AM", beat=111):
    row = list(version(i, updated, "THEFT"))
    row[DATE] = (datetime.date(2004, 1, 1) + datetime.timedelta(day)).strftime("%m/%d/%Y 08:00:00 AM")
    row[BEAT] = beat
    return tuple(row)


def test_alerts_are_raised_and_withdrawn(spark, scratch_dir):
    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    alerts = lambda: {(r.beat, (r.day - datetime.date(2004, 1, 1)).days): (r.incidents, r.usual)
                      for r in alerts_from_stream(spark, landing, state).collect()}
    quiet = [incident(1, 0), incident(2, 90, beat=222)] + [incident(10 + i, 70) for i in range(4)]
    land(spark, landing, "crime_reports_1.parquet", quiet)
    assert alerts() == {}
    # A late fifth incident raises the alert, on days without incidents too.
    land(spark, landing, "crime_reports_2.parquet", [incident(20, 72), incident(20, 72)])
    assert alerts() == {(111, day): (5, 0.0) for day in range(72, 77)}
    # A later version moves one of the five to another beat.
    land(spark, landing, "crime_reports_3.parquet", [incident(11, 70, "07/01/2004 08:00:00 AM", beat=222)])
    assert alerts() == {}


def test_days_of_a_beat_are_moved_once(spark):
    daily = spark.createDataFrame([(111, datetime.date(2004, 1, 1), 3)], "beat int, day date, incidents long")
    assert find_alerts(daily)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
