"""Alerts for patrol beats with far more incidents than usual, from the stream.

The stream keeps one count per beat and day, corrected as later versions of an
incident arrive, whatever their delay.  Alerts are read off those counts, so a
correction also raises or withdraws the alerts of the weeks that it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.timeparse import parse_export_time
from blotter.plans.base import CURRENT_INCIDENTS_DUCKDB, EXPORT_TIME_DUCKDB
from blotter.sources import store
from blotter.streaming.incidents import maintain_counts

RECENT_DAYS = 7
USUAL_WEEKS = 8
LEAST_INCIDENTS = 5
DEVIATIONS = 3


def find_alerts(daily: DataFrame) -> DataFrame:
    """Alerts from (beat, day, incidents) rows, at most one for each beat and day.

    ``usual`` is a beat's weekly average over the eight weeks before the last
    seven days.  An alert needs five incidents, and three times the square root
    of the usual number on top of it.  Days count from the first one that is
    followed by a full span; a beat without a number gets no alerts.
    """
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    # Only days up to a week after an incident can have an alert.  A beat's days are
    # brought together before they are repeated, so that they are moved once.
    days = daily.where("beat IS NOT NULL").repartition("beat").select(
        "beat", F.explode(F.sequence(F.lit(0), F.lit(RECENT_DAYS - 1))).alias("later"), "day", "incidents"
    )
    days = days.groupBy("beat", F.date_add("day", F.col("later")).alias("day")).agg(
        F.sum(F.when(F.col("later") == 0, F.col("incidents")).otherwise(0)).alias("own")
    )
    before = Window.partitionBy("beat").orderBy(F.unix_date("day"))
    span = RECENT_DAYS + 7 * USUAL_WEEKS
    usual = F.coalesce(F.sum("own").over(before.rangeBetween(1 - span, -RECENT_DAYS)), F.lit(0)) / F.lit(float(USUAL_WEEKS))
    counted = days.select("beat", "day", F.sum("own").over(before.rangeBetween(1 - RECENT_DAYS, 0)).alias("incidents"), usual.alias("usual"))
    in_span = F.col("day").between(F.date_add(F.lit(first).cast("date"), span - 1), F.lit(last).cast("date"))
    return counted.where(
        in_span & (F.col("incidents") >= LEAST_INCIDENTS) & (F.col("incidents") > F.col("usual") + DEVIATIONS * F.sqrt("usual"))
    )


def alerts_from_stream(spark: SparkSession, source_dir: str, state_dir: str) -> DataFrame:
    """Take in what has landed since the last call and return the alerts that now stand."""
    day = F.to_date(parse_export_time("date"))
    return find_alerts(maintain_counts(spark, source_dir, state_dir, {"beat": F.col("beat"), "day": day}, day.isNotNull()))


def beat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a beat's last seven days were far above its usual level."""
    return alerts_from_stream(spark, data_dir, store.table_dir(spark, "stream_beat_alerts", source=data_dir))


BEAT_ALERTS_SQL = f"""WITH {CURRENT_INCIDENTS_DUCKDB},
c AS (SELECT beat, CAST({EXPORT_TIME_DUCKDB.format(c='date')} AS DATE) AS day FROM current_incidents),
span AS (SELECT min(day) AS first_day, max(day) AS last_day FROM c),
grid AS (
  SELECT beat, CAST(d AS DATE) AS day, first_day
  FROM (SELECT DISTINCT beat FROM c WHERE beat IS NOT NULL), span,
       LATERAL (SELECT unnest(generate_series(first_day::TIMESTAMP, last_day::TIMESTAMP, INTERVAL 1 DAY)) AS d)
),
daily AS (SELECT beat, day, count(*) AS n FROM c GROUP BY ALL),
summed AS (
  SELECT beat, day, first_day,
    CAST(sum(coalesce(n, 0)) OVER (PARTITION BY beat ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS incidents,
    sum(coalesce(n, 0)) OVER (PARTITION BY beat ORDER BY day ROWS BETWEEN 62 PRECEDING AND 7 PRECEDING) / 8.0 AS usual
  FROM grid LEFT JOIN daily USING (beat, day)
)
SELECT beat, day, incidents, usual FROM summed
WHERE day >= first_day + 62 AND incidents >= 5 AND incidents > usual + 3 * sqrt(usual)
"""
