"""Questions about change over time: beat trends, revised figures, code validity.

All three reduce incidents to counts before anything is joined or spread over
years, so only group counts travel after the shuffle that reads the versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.populations import in_report
from blotter.functions.timeparse import parse_export_time
from blotter.operators.counts import count_by
from blotter.plans.base import (
    CURRENT_INCIDENTS_DUCKDB,
    EXPORT_TIME_DUCKDB,
    current_incidents,
    report_rows,
)
from blotter.sources import store
from blotter.sources.tables import crime_reports, offense_code_periods

_WITH = "WITH " + CURRENT_INCIDENTS_DUCKDB + "\n"


def beat_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per beat and year, their change, and whether it opposes the city's.

    Report rows whose date parses.  Every beat has a row for every year from
    the first to the last of all beats, with 0 where it had no incident; the
    first year has no change.
    """
    rows = report_rows(spark, data_dir, ["beat", "date"]).select(
        "beat", F.year(parse_export_time("date")).alias("year")
    )
    counts = count_by(rows.where("year IS NOT NULL"), ["beat", "year"])
    first, last = (counts.select(f("year")).scalar() for f in (F.min, F.max))
    # One entry per year: a beat's history is a handful of numbers.
    beats = counts.groupBy("beat").agg(
        F.map_from_entries(F.collect_list(F.struct("year", "incidents"))).alias("by_year")
    )
    years = beats.withColumn("first", first).withColumn("last", last).select(
        "beat", "by_year", "first", F.explode(F.sequence("first", "last")).alias("year")
    )
    in_year = lambda year: F.coalesce(F.try_element_at("by_year", year), F.lit(0))
    change = F.when(F.col("year") > F.col("first"), in_year(F.col("year")) - in_year(F.col("year") - 1))
    changes = years.select("beat", "year", in_year(F.col("year")).alias("incidents"), change.alias("change"))
    city = F.sum("change").over(Window.partitionBy("year"))
    return changes.withColumn("city_change", city).withColumn(
        "against_city", F.signum("change") * F.signum("city_change") < 0
    )


BEAT_YEAR_TREND_SQL = _WITH + """
, c AS (SELECT beat, year(occurred_at)::INTEGER AS year, count(*) AS n
        FROM report_rows WHERE occurred_at IS NOT NULL GROUP BY ALL),
y AS (SELECT unnest(range(min(year), max(year) + 1))::INTEGER AS year FROM c),
g AS (SELECT b.beat, y.year, coalesce(c.n, 0)::BIGINT AS incidents
      FROM (SELECT DISTINCT beat FROM c) b CROSS JOIN y
      LEFT JOIN c ON c.beat IS NOT DISTINCT FROM b.beat AND c.year = y.year),
d AS (SELECT *, (incidents - lag(incidents) OVER (PARTITION BY beat ORDER BY year))::BIGINT AS change FROM g),
t AS (SELECT *, sum(change) OVER (PARTITION BY year)::BIGINT AS city_change FROM d)
SELECT *, (change > 0 AND city_change < 0) OR (change < 0 AND city_change > 0) AS against_city FROM t
"""


def offense_code_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offence codes that incidents carry on days when the code was not in force.

    Current incidents whose date parses are counted per code and day, and the
    counts meet the code's periods, so neither a frequent code nor overlapping
    periods multiply rows.
    """
    rows = current_incidents(spark, data_dir, ["iucr", "date"])
    days = rows.select("iucr", F.to_date(parse_export_time("date")).alias("day")).where("day IS NOT NULL")
    periods = offense_code_periods(spark, data_dir).groupBy("iucr").agg(
        F.collect_set(F.struct("valid_from", "valid_to")).alias("periods")
    )
    covers = lambda p: (p.valid_from <= F.col("day")) & (p.valid_to.isNull() | (p.valid_to >= F.col("day")))
    checked = count_by(days, ["iucr", "day"]).join(periods, "iucr", "left").withColumn(
        "invalid", ~F.coalesce(F.exists("periods", covers), F.lit(False))
    )
    invalid_day = F.when(F.col("invalid"), F.col("day"))
    return checked.groupBy("iucr").agg(
        F.sum("incidents").alias("incidents"),
        F.sum(F.when(F.col("invalid"), F.col("incidents")).otherwise(0)).alias("not_in_force"),
        F.min(invalid_day).alias("first_day"),
        F.max(invalid_day).alias("last_day"),
        F.max(F.col("periods").isNotNull()).alias("listed"),
    ).where("not_in_force > 0")


OFFENSE_CODE_VALIDITY_SQL = _WITH + f"""
, i AS (SELECT iucr, CAST({EXPORT_TIME_DUCKDB.format(c='date')} AS DATE) AS day FROM current_incidents),
f AS (SELECT *, EXISTS (SELECT 1 FROM offense_code_periods p
                        WHERE p.iucr = i.iucr AND p.valid_from <= i.day
                          AND (p.valid_to IS NULL OR p.valid_to >= i.day)) AS valid
      FROM i WHERE day IS NOT NULL)
SELECT f.iucr, count(*)::BIGINT AS incidents, count(*) FILTER (WHERE NOT valid)::BIGINT AS not_in_force,
       min(day) FILTER (WHERE NOT valid) AS first_day, max(day) FILTER (WHERE NOT valid) AS last_day,
       coalesce(f.iucr IN (SELECT iucr FROM offense_code_periods), false) AS listed
FROM f GROUP BY f.iucr HAVING count(*) FILTER (WHERE NOT valid) > 0
"""


def version_history(versions: DataFrame) -> DataFrame:
    """Each version once, with ``valid_from`` and ``valid_until`` (NULL: still current).

    Versions whose ``updated_on`` does not parse have no place in time and are
    left out.  Repeats go before the shuffle by id, so they cannot crowd it.
    """
    timed = versions.withColumn("valid_from", parse_export_time("updated_on")).where("valid_from IS NOT NULL")
    by_id = Window.partitionBy("id").orderBy("valid_from")
    return timed.dropDuplicates(["id", "valid_from"]).withColumn("valid_until", F.lead("valid_from").over(by_id))


def yearly_counts_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly incidents and arrests as the records stood at each year's end.

    Writes the version history as a table.  A version counts for every year
    end at which it was the latest one of its incident, even if it was
    replaced later.
    """
    history = store.materialize(spark, version_history(crime_reports(spark, data_dir)), "version_history", data_dir)
    last = history.select(F.max(F.year("valid_from"))).scalar()
    spans = history.where(in_report()).select(
        F.year("valid_from").alias("since"),
        F.year("valid_until").alias("until"),
        F.year(parse_export_time("date")).alias("year"),
        "arrest",
    )
    counts = spans.where("year IS NOT NULL AND (until IS NULL OR until > since)").groupBy("since", "until", "year").agg(
        F.count(F.lit(1)).alias("incidents"), F.count_if("arrest").alias("arrests")
    )
    year_ends = F.explode(F.sequence("since", F.coalesce(F.col("until") - 1, "last"))).alias("as_of_year")
    return (
        counts.withColumn("last", last)
        .select(year_ends, "year", "incidents", "arrests")
        .groupBy("as_of_year", "year")
        .agg(F.sum("incidents").alias("incidents"), F.sum("arrests").alias("arrests"))
    )


YEARLY_COUNTS_AS_PUBLISHED_SQL = f"""
WITH v AS (SELECT DISTINCT ON (id, updated_on) *, {EXPORT_TIME_DUCKDB.format(c='updated_on')} AS written,
                  {EXPORT_TIME_DUCKDB.format(c='date')} AS occurred_at
           FROM crime_reports WHERE {EXPORT_TIME_DUCKDB.format(c='updated_on')} IS NOT NULL),
y AS (SELECT unnest(range(min(year(written)), max(year(written)) + 1))::INTEGER AS as_of_year FROM v),
s AS (SELECT y.as_of_year, v.*, row_number() OVER (PARTITION BY y.as_of_year, v.id ORDER BY v.written DESC) AS rank
      FROM y JOIN v ON year(v.written) <= y.as_of_year)
SELECT as_of_year, year(occurred_at)::INTEGER AS year, count(*)::BIGINT AS incidents,
       count(*) FILTER (WHERE arrest)::BIGINT AS arrests
FROM s WHERE rank = 1 AND occurred_at IS NOT NULL AND location_description IS NOT NULL
  AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND x_coordinate IS NOT NULL AND NOT isnan(x_coordinate) AND x_coordinate <> 0
  AND y_coordinate IS NOT NULL AND NOT isnan(y_coordinate) AND y_coordinate <> 0
GROUP BY 1, 2
"""
