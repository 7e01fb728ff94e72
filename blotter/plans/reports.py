"""Count reports over the report population.

Each report counts current incidents with usable coordinates and a known
kind of place, grouped by type, place or a calendar field of the parsed
occurrence time.  Text keys compare exactly (case, spaces and spelling
variants stay apart).  Time keys come from the strict export-time parser;
an unparseable date forms its own NULL group unless a report needs a real
time.

Each function takes ``(spark, data_dir)`` and returns the report as a
DataFrame.  Every report is a single job: one shuffle to pick current
versions (pruned to the columns the report reads), then a partially
aggregated group-by whose shuffle carries only group counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.counts import count_by, with_share
from blotter.plans.base import (
    CURRENT_INCIDENTS_DUCKDB,
    EXPORT_TIME_DUCKDB,
    geo_rows,
    report_rows,
    with_occurrence,
)
from blotter.sources import store

_WITH = "WITH " + CURRENT_INCIDENTS_DUCKDB + "\n"


def _timed_report_rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return with_occurrence(report_rows(spark, data_dir, ["date", *columns]))


# ---------------------------------------------------------------- by type
def counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per primary type, largest first, ties by type."""
    rows = report_rows(spark, data_dir, ["primary_type"])
    return count_by(rows, ["primary_type"]).orderBy(F.desc("incidents"), "primary_type")


COUNTS_BY_TYPE_SQL = _WITH + """
SELECT primary_type, count(*)::BIGINT AS incidents
FROM report_rows GROUP BY primary_type ORDER BY incidents DESC, primary_type
"""


# ------------------------------------------------------ by year and arrest
def counts_by_year_arrest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per year of occurrence and arrest flag."""
    rows = _timed_report_rows(spark, data_dir, "arrest")
    return count_by(rows, ["arrest", "year_start"]).orderBy(
        F.asc("year_start"), F.desc("incidents"), F.asc("arrest")
    )


COUNTS_BY_YEAR_ARREST_SQL = _WITH + """
SELECT arrest, CAST(date_trunc('year', occurred_at) AS DATE) AS year_start,
       count(*)::BIGINT AS incidents
FROM report_rows GROUP BY ALL
"""


def arrest_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly arrested and not-arrested counts side by side.

    Only parseable dates count; a NULL arrest joins neither series.
    """
    rows = _timed_report_rows(spark, data_dir, "arrest").where(F.col("occurred_at").isNotNull())
    return (
        rows.groupBy("year_start")
        .agg(
            F.count_if(F.col("arrest")).alias("arrested"),
            F.count_if(~F.col("arrest")).alias("not_arrested"),
        )
        .select(
            "year_start",
            F.date_format("year_start", "yyyy").alias("year_label"),
            "arrested",
            "not_arrested",
        )
        .orderBy("year_start")
    )


ARREST_SERIES_SQL = _WITH + """
SELECT CAST(date_trunc('year', occurred_at) AS DATE) AS year_start,
       strftime(occurred_at, '%Y') AS year_label,
       count(*) FILTER (WHERE arrest)::BIGINT AS arrested,
       count(*) FILTER (WHERE NOT arrest)::BIGINT AS not_arrested
FROM report_rows WHERE occurred_at IS NOT NULL GROUP BY ALL ORDER BY year_start
"""


# ------------------------------------------------------------- by the hour
def counts_by_type_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per primary type and hour of day."""
    rows = _timed_report_rows(spark, data_dir, "primary_type")
    return count_by(rows, ["primary_type", "hour"])


COUNTS_BY_TYPE_HOUR_SQL = _WITH + """
SELECT primary_type, hour(occurred_at)::INTEGER AS hour, count(*)::BIGINT AS incidents
FROM report_rows GROUP BY ALL
"""


def roll_up_hours(type_hour_counts: DataFrame) -> DataFrame:
    """Sum per-type hourly counts to hourly totals."""
    return (
        type_hour_counts.groupBy("hour")
        .agg(F.sum("incidents").cast("long").alias("incidents"))
        .orderBy("hour")
    )


def hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per hour of day, rolled up from the per-type hourly counts."""
    return roll_up_hours(counts_by_type_hour(spark, data_dir))


HOURLY_TOTALS_SQL = _WITH + """
SELECT hour(occurred_at)::INTEGER AS hour, count(*)::BIGINT AS incidents
FROM report_rows GROUP BY ALL ORDER BY hour
"""


# ------------------------------------------------------------ by location
def counts_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per kind of place, largest first, no limit."""
    rows = report_rows(spark, data_dir)
    return count_by(rows, ["location_description"]).orderBy(
        F.desc("incidents"), "location_description"
    )


COUNTS_BY_LOCATION_SQL = _WITH + """
SELECT location_description, count(*)::BIGINT AS incidents
FROM report_rows GROUP BY ALL ORDER BY incidents DESC, location_description
"""


def counts_by_location_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per kind of place and hour, largest first."""
    rows = _timed_report_rows(spark, data_dir)
    return count_by(rows, ["location_description", "hour"]).orderBy(
        F.desc("incidents"), "location_description", "hour"
    )


COUNTS_BY_LOCATION_HOUR_SQL = _WITH + """
SELECT location_description, hour(occurred_at)::INTEGER AS hour, count(*)::BIGINT AS incidents
FROM report_rows GROUP BY ALL
"""

# The two kinds of place compared hour by hour (exact export text).
STREET = "STREET"
RESIDENCE = "RESIDENCE"


def street_vs_residence_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hour: incidents on the street and at a residence."""
    rows = _timed_report_rows(spark, data_dir).where(
        F.col("occurred_at").isNotNull() & F.col("location_description").isin(STREET, RESIDENCE)
    )
    return (
        rows.groupBy("hour")
        .agg(
            F.count_if(F.col("location_description") == STREET).alias("street"),
            F.count_if(F.col("location_description") == RESIDENCE).alias("residence"),
        )
        .orderBy("hour")
    )


STREET_VS_RESIDENCE_HOURLY_SQL = _WITH + """
SELECT hour(occurred_at)::INTEGER AS hour,
       count(*) FILTER (WHERE location_description = 'STREET')::BIGINT AS street,
       count(*) FILTER (WHERE location_description = 'RESIDENCE')::BIGINT AS residence
FROM report_rows
WHERE occurred_at IS NOT NULL AND location_description IN ('STREET', 'RESIDENCE')
GROUP BY ALL ORDER BY hour
"""


# ------------------------------------------------------- calendar reports
def counts_by_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per day of week, 1 = Sunday."""
    rows = _timed_report_rows(spark, data_dir)
    return count_by(rows, ["day_of_week"]).orderBy("day_of_week")


COUNTS_BY_DAY_OF_WEEK_SQL = _WITH + """
SELECT (dayofweek(occurred_at) + 1)::INTEGER AS day_of_week, count(*)::BIGINT AS incidents
FROM report_rows GROUP BY ALL ORDER BY day_of_week
"""


def counts_by_month_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per calendar month, all years pooled."""
    rows = _timed_report_rows(spark, data_dir)
    return count_by(rows, ["month_of_year"]).orderBy("month_of_year")


COUNTS_BY_MONTH_OF_YEAR_SQL = _WITH + """
SELECT month(occurred_at)::INTEGER AS month_of_year, count(*)::BIGINT AS incidents
FROM report_rows GROUP BY ALL ORDER BY month_of_year
"""


def counts_by_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per day of month, not scaled for month length."""
    rows = _timed_report_rows(spark, data_dir)
    return count_by(rows, ["day_of_month"]).orderBy("day_of_month")


COUNTS_BY_DAY_OF_MONTH_SQL = _WITH + """
SELECT day(occurred_at)::INTEGER AS day_of_month, count(*)::BIGINT AS incidents
FROM report_rows GROUP BY ALL ORDER BY day_of_month
"""


def weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 168 (day of week, hour) cells with their counts, zeros included."""
    rows = _timed_report_rows(spark, data_dir).where(F.col("occurred_at").isNotNull())
    counts = count_by(rows, ["day_of_week", "hour"])
    # The grid is 7 x 24 cells whatever the data size.
    grid = spark.range(168).select(
        (F.col("id") / 24 + 1).cast("int").alias("day_of_week"),
        (F.col("id") % 24).cast("int").alias("hour"),
    )
    return (
        F.broadcast(grid)
        .join(counts, ["day_of_week", "hour"], "left")
        .select("day_of_week", "hour", F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents"))
        .orderBy("day_of_week", "hour")
    )


WEEKDAY_HOUR_MATRIX_SQL = _WITH + """
, counts AS (
  SELECT (dayofweek(occurred_at) + 1)::INTEGER AS day_of_week, hour(occurred_at)::INTEGER AS hour,
         count(*) AS n
  FROM report_rows WHERE occurred_at IS NOT NULL GROUP BY ALL)
SELECT d::INTEGER AS day_of_week, h::INTEGER AS hour, coalesce(n, 0)::BIGINT AS incidents
FROM range(1, 8) t1(d) CROSS JOIN range(0, 24) t2(h)
LEFT JOIN counts ON counts.day_of_week = d AND counts.hour = h
"""


# ------------------------------------------------------ place and type
def counts_by_beat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per (beat, district) with the share of all report rows."""
    rows = report_rows(spark, data_dir, ["beat", "district"])
    return with_share(count_by(rows, ["beat", "district"])).orderBy(
        F.desc("incidents"), "beat", "district"
    )


COUNTS_BY_BEAT_SQL = _WITH + """
SELECT beat, district, count(*)::BIGINT AS incidents,
       count(*) / sum(count(*)) OVER () AS share
FROM report_rows GROUP BY ALL
"""


def arrest_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each type's incidents that led to an arrest."""
    rows = report_rows(spark, data_dir, ["primary_type", "arrest"])
    return rows.groupBy("primary_type").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(F.col("arrest")).alias("arrests"),
        F.try_divide(F.count_if(F.col("arrest")), F.count("arrest")).alias("arrest_rate"),
    )


ARREST_RATE_BY_TYPE_SQL = _WITH + """
SELECT primary_type, count(*)::BIGINT AS incidents,
       count(*) FILTER (WHERE arrest)::BIGINT AS arrests,
       CASE WHEN count(arrest) > 0
            THEN (count(*) FILTER (WHERE arrest)) / count(arrest) END AS arrest_rate
FROM report_rows GROUP BY ALL
"""

# Leading incident types that get their own column in the district pivot,
# with their column names.
PIVOT_TYPES = {
    "THEFT": "theft",
    "BATTERY": "battery",
    "CRIMINAL DAMAGE": "criminal_damage",
    "NARCOTICS": "narcotics",
    "ASSAULT": "assault",
}


def district_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per district, one count column per leading type."""
    rows = report_rows(spark, data_dir, ["district", "primary_type"])
    t = F.col("primary_type")
    aggs = [F.count_if(t == v).alias(name) for v, name in PIVOT_TYPES.items()]
    others = F.count_if(~t.isin(*PIVOT_TYPES) | t.isNull()).alias("other_types")
    return rows.groupBy("district").agg(*aggs, others, F.count(F.lit(1)).alias("total"))


DISTRICT_TYPE_PIVOT_SQL = _WITH + """
SELECT district,
  count(*) FILTER (WHERE primary_type = 'THEFT')::BIGINT AS theft,
  count(*) FILTER (WHERE primary_type = 'BATTERY')::BIGINT AS battery,
  count(*) FILTER (WHERE primary_type = 'CRIMINAL DAMAGE')::BIGINT AS criminal_damage,
  count(*) FILTER (WHERE primary_type = 'NARCOTICS')::BIGINT AS narcotics,
  count(*) FILTER (WHERE primary_type = 'ASSAULT')::BIGINT AS assault,
  count(*) FILTER (WHERE primary_type IS NULL OR primary_type NOT IN
    ('THEFT', 'BATTERY', 'CRIMINAL DAMAGE', 'NARCOTICS', 'ASSAULT'))::BIGINT AS other_types,
  count(*)::BIGINT AS total
FROM report_rows GROUP BY ALL
"""


def top_locations_per_type(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """The ``top`` most frequent kinds of place for each type."""
    rows = report_rows(spark, data_dir, ["primary_type"])
    counts = count_by(rows, ["primary_type", "location_description"])
    w = Window.partitionBy("primary_type").orderBy(F.desc("incidents"), "location_description")
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("primary_type", "rank", "location_description", "incidents")
    )


TOP_LOCATIONS_PER_TYPE_SQL = _WITH + """
, c AS (SELECT primary_type, location_description, count(*)::BIGINT AS incidents
        FROM report_rows GROUP BY ALL)
SELECT primary_type, rank::INTEGER AS rank, location_description, incidents FROM (
  SELECT *, row_number() OVER (PARTITION BY primary_type
                               ORDER BY incidents DESC, location_description) AS rank
  FROM c) WHERE rank <= 3
"""


def arrest_rate_by_district_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrest share per police district and year of occurrence.

    Report rows whose date parses; a NULL district is its own row; the rate
    is over rows with a known arrest flag, NULL when there are none.
    """
    rows = _timed_report_rows(spark, data_dir, "district", "arrest").where(
        F.col("occurred_at").isNotNull()
    )
    return rows.groupBy("district", F.year("occurred_at").alias("year")).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(F.col("arrest")).alias("arrests"),
        F.try_divide(F.count_if(F.col("arrest")), F.count("arrest")).alias("arrest_rate"),
    )


ARREST_RATE_BY_DISTRICT_YEAR_SQL = _WITH + """
SELECT district, year(occurred_at)::INTEGER AS year, count(*)::BIGINT AS incidents,
       count(*) FILTER (WHERE arrest)::BIGINT AS arrests,
       CASE WHEN count(arrest) > 0
            THEN (count(*) FILTER (WHERE arrest)) / count(arrest) END AS arrest_rate
FROM report_rows WHERE occurred_at IS NOT NULL GROUP BY ALL
"""


def domestic_share_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of domestic incidents per kind of place, largest places first."""
    rows = report_rows(spark, data_dir, ["domestic"])
    return (
        rows.groupBy("location_description")
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.count_if(F.col("domestic")).alias("domestic"),
            F.try_divide(F.count_if(F.col("domestic")), F.count("domestic")).alias("domestic_share"),
        )
        .orderBy(F.desc("incidents"), "location_description")
    )


DOMESTIC_SHARE_BY_PLACE_SQL = _WITH + """
SELECT location_description, count(*)::BIGINT AS incidents,
       count(*) FILTER (WHERE domestic)::BIGINT AS domestic,
       CASE WHEN count(domestic) > 0
            THEN (count(*) FILTER (WHERE domestic)) / count(domestic) END AS domestic_share
FROM report_rows GROUP BY ALL
"""

# Side of a grid cell, in the planar coordinates' feet.
GRID_CELL_FEET = 1000


def grid_cell_counts(spark: SparkSession, data_dir: str, cell: int = GRID_CELL_FEET) -> DataFrame:
    """Incidents per square grid cell of the planar coordinates and year.

    Geo rows of current incidents; a cell is named by its south-west corner
    (coordinates rounded down to a multiple of ``cell`` feet); an
    unparseable date gives a NULL year, its own group.
    """
    rows = with_occurrence(geo_rows(spark, data_dir, ["date"]))
    return count_by(
        rows.select(
            (F.floor(F.col("x_coordinate") / cell) * cell).cast("long").alias("cell_x"),
            (F.floor(F.col("y_coordinate") / cell) * cell).cast("long").alias("cell_y"),
            F.year("occurred_at").alias("year"),
        ),
        ["cell_x", "cell_y", "year"],
    )


GRID_CELL_COUNTS_SQL = "WITH " + CURRENT_INCIDENTS_DUCKDB + """
SELECT (floor(x_coordinate / 1000) * 1000)::BIGINT AS cell_x,
       (floor(y_coordinate / 1000) * 1000)::BIGINT AS cell_y,
       year(""" + EXPORT_TIME_DUCKDB.format(c="date") + """)::INTEGER AS year,
       count(*)::BIGINT AS incidents
FROM geo_rows GROUP BY ALL
"""


# ---------------------------------------------------------------- trends
def yearly_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per (year, type) with the change from the previous year."""
    rows = _timed_report_rows(spark, data_dir, "primary_type").where(
        F.col("occurred_at").isNotNull()
    )
    counts = count_by(rows.withColumn("year", F.year("occurred_at")), ["year", "primary_type"])
    prev = Window.partitionBy("primary_type").orderBy("year").rangeBetween(-1, -1)
    return counts.withColumn(
        "change", (F.col("incidents") - F.sum("incidents").over(prev)).cast("long")
    ).select("year", "primary_type", "incidents", "change")


YEARLY_TYPE_COUNTS_SQL = _WITH + """
, c AS (SELECT year(occurred_at)::INTEGER AS year, primary_type, count(*)::BIGINT AS incidents
        FROM report_rows WHERE occurred_at IS NOT NULL GROUP BY ALL)
SELECT c.year, c.primary_type, c.incidents, (c.incidents - p.incidents)::BIGINT AS change
FROM c LEFT JOIN c p ON p.primary_type = c.primary_type AND p.year = c.year - 1
"""


def type_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per (type, year), per type, per year and in total, in one result."""
    rows = _timed_report_rows(spark, data_dir, "primary_type").withColumn(
        "year", F.year("occurred_at")
    )
    cube = rows.cube("primary_type", "year").agg(
        F.count(F.lit(1)).alias("incidents"), F.grouping_id().alias("_g")
    )
    level = (
        F.when(F.col("_g") == 0, "type_year")
        .when(F.col("_g") == 1, "type")
        .when(F.col("_g") == 2, "year")
        .otherwise("total")
    )
    return cube.select(level.alias("level"), "primary_type", "year", "incidents")


TYPE_YEAR_ROLLUP_SQL = _WITH + """
SELECT CASE grouping(primary_type, year) WHEN 0 THEN 'type_year' WHEN 1 THEN 'type'
            WHEN 2 THEN 'year' ELSE 'total' END AS level,
       primary_type, year, count(*)::BIGINT AS incidents
FROM (SELECT primary_type, year(occurred_at)::INTEGER AS year FROM report_rows)
GROUP BY CUBE (primary_type, year)
"""


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents and arrests for every month from the first to the last."""
    rows = _timed_report_rows(spark, data_dir, "arrest").where(F.col("occurred_at").isNotNull())
    counts = rows.groupBy(F.trunc("occurred_at", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("incidents"), F.count_if(F.col("arrest")).alias("arrests")
    )
    # The calendar spine holds one row per month between the bounds: its size
    # follows the time span, not the row count.
    spine = counts.agg(
        F.explode(
            F.sequence(F.min("month_start"), F.max("month_start"), F.expr("INTERVAL 1 MONTH"))
        ).alias("month_start")
    )
    return (
        spine.join(counts, "month_start", "left")
        .select(
            "month_start",
            F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents"),
            F.coalesce("arrests", F.lit(0)).cast("long").alias("arrests"),
        )
        .orderBy("month_start")
    )


MONTHLY_SERIES_SQL = _WITH + """
, c AS (SELECT CAST(date_trunc('month', occurred_at) AS DATE) AS month_start, count(*) AS n,
               count(*) FILTER (WHERE arrest) AS a
        FROM report_rows WHERE occurred_at IS NOT NULL GROUP BY ALL),
spine AS (SELECT CAST(unnest(generate_series(min(month_start), max(month_start),
                                              INTERVAL 1 MONTH)) AS DATE) AS month_start FROM c)
SELECT spine.month_start, coalesce(n, 0)::BIGINT AS incidents, coalesce(a, 0)::BIGINT AS arrests
FROM spine LEFT JOIN c USING (month_start)
"""


# ----------------------------------------------------- the reporting job
# The eight reports of the reporting job, in chart order, with whether each
# is sorted by count (largest first) rather than by its time key.
DESCRIPTIVE_REPORTS = {
    "type": True,
    "year_arrest": False,
    "hour": False,
    "location": True,
    "street_residence_hour": False,
    "day_of_week": False,
    "month_of_year": False,
    "day_of_month": False,
}


def descriptive_report_counts(rows: DataFrame) -> DataFrame:
    """All eight reports as (report, key1, key2, incidents) in one aggregation.

    Each report row is expanded into its eight (report, key1, key2) keys and
    counted once; the partial aggregation collapses the expansion before the
    shuffle, so the input is read and shuffled once for all eight reports.
    """
    hour = F.col("hour").cast("string")
    sr = F.col("location_description").isin(STREET, RESIDENCE)
    keys = [
        ("type", F.col("primary_type"), F.lit(None)),
        ("year_arrest", year_label_col(), F.col("arrest").cast("string")),
        ("hour", hour, F.lit(None)),
        ("location", F.col("location_description"), F.lit(None)),
        ("street_residence_hour", F.when(sr, F.col("location_description")), hour),
        ("day_of_week", F.col("day_of_week").cast("string"), F.lit(None)),
        ("month_of_year", F.col("month_of_year").cast("string"), F.lit(None)),
        ("day_of_month", F.col("day_of_month").cast("string"), F.lit(None)),
    ]
    expanded = rows.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("report"),
                        k1.cast("string").alias("key1"),
                        k2.cast("string").alias("key2"),
                        (sr if name == "street_residence_hour" else F.lit(True)).alias("keep"),
                    )
                    for name, k1, k2 in keys
                ]
            )
        ).alias("_k")
    ).select("_k.*")
    return count_by(expanded.where("keep"), ["report", "key1", "key2"])


def year_label_col():
    return F.lpad(F.year("occurred_at").cast("string"), 4, "0")


def descriptive_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reporting job over the current incidents."""
    return write_descriptive_reports(_timed_report_rows(spark, data_dir, "primary_type", "arrest"), data_dir)


def write_descriptive_reports(rows: DataFrame, source: str) -> DataFrame:
    """Eight count reports of timed report rows, each written as its own table.

    The combined result is written once, partitioned by report, each report
    sorted as its chart needs (counts descending, or by time key ascending);
    every ``report=...`` folder is one report's table.
    """
    spark = rows.sparkSession
    counts = descriptive_report_counts(rows)
    by_count = F.col("report").isin([r for r, c in DESCRIPTIVE_REPORTS.items() if c])
    numeric_key = F.col("key1").try_cast("int")
    sort_key = F.when(by_count, -F.col("incidents")).otherwise(F.lit(0))
    ordered = counts.repartition("report").sortWithinPartitions(
        "report", sort_key, F.when(by_count, F.col("key1")), numeric_key.asc_nulls_first(),
        "key1", F.col("key2").try_cast("int").asc_nulls_first(), "key2",
    )
    table = store.table_dir(spark, "descriptive_reports", source=source)
    path = store.write_run(ordered, table, store.new_run_id(), partition_by=["report"])
    stored = spark.read.parquet(path)
    return stored.select("report", "key1", "key2", "incidents")


DESCRIPTIVE_REPORTS_SQL = _WITH + """
, t AS (SELECT *, hour(occurred_at)::VARCHAR AS h FROM report_rows)
SELECT 'type' AS report, primary_type AS key1, NULL::VARCHAR AS key2, count(*)::BIGINT AS incidents
FROM t GROUP BY ALL
UNION ALL SELECT 'year_arrest', strftime(occurred_at, '%Y'), CAST(arrest AS VARCHAR), count(*) FROM t GROUP BY ALL
UNION ALL SELECT 'hour', h, NULL, count(*) FROM t GROUP BY ALL
UNION ALL SELECT 'location', location_description, NULL, count(*) FROM t GROUP BY ALL
UNION ALL SELECT 'street_residence_hour', location_description, h, count(*) FROM t
          WHERE location_description IN ('STREET', 'RESIDENCE') GROUP BY ALL
UNION ALL SELECT 'day_of_week', (dayofweek(occurred_at) + 1)::VARCHAR, NULL, count(*) FROM t GROUP BY ALL
UNION ALL SELECT 'month_of_year', month(occurred_at)::VARCHAR, NULL, count(*) FROM t GROUP BY ALL
UNION ALL SELECT 'day_of_month', day(occurred_at)::VARCHAR, NULL, count(*) FROM t GROUP BY ALL
"""
