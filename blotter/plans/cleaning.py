"""Cleaning jobs: calendar fields, epoch seconds, fills, flags, code dictionaries
and the mostly numeric extract.

The numeric extract is the cleaning job's product: one row per current
incident, missing values filled by column type, flags as 1.0/0.0, type and
place as dense codes, and the occurrence time as seconds since 1970.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.encoding import fill_by_type, flag_number, flag_text
from blotter.functions.timeparse import epoch_seconds as to_epoch_seconds
from blotter.functions.timeparse import parse_export_time, year_label
from blotter.operators.dictionary import dense_codes, encode
from blotter.plans.base import CURRENT_INCIDENTS_DUCKDB, EXPORT_TIME_DUCKDB, current_incidents
from blotter.sources import store
from blotter.sources.csv_io import read_csv, write_csv

_WITH = "WITH " + CURRENT_INCIDENTS_DUCKDB + "\n"
_DATE_T = EXPORT_TIME_DUCKDB.format(c="date")


# --------------------------------------------------------- calendar fields
def calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed occurrence time and its calendar fields per current incident."""
    cur = current_incidents(spark, data_dir, ["date"])
    t = parse_export_time("date")
    return cur.select(
        "id",
        t.alias("occurred_at"),
    ).select(
        "id",
        "occurred_at",
        F.trunc(F.to_date("occurred_at"), "year").alias("year_start"),
        year_label("occurred_at").alias("year_label"),
        F.hour("occurred_at").alias("hour"),
        F.dayofweek("occurred_at").alias("day_of_week"),
        F.month("occurred_at").alias("month_of_year"),
        F.dayofmonth("occurred_at").alias("day_of_month"),
        F.datediff(F.to_date("occurred_at"), F.lit("2001-01-01").cast("date")).alias("day_number"),
    )


CALENDAR_FIELDS_SQL = _WITH + f"""
, t AS (SELECT id, {_DATE_T} AS occurred_at FROM current_incidents)
SELECT id, occurred_at,
       CAST(date_trunc('year', occurred_at) AS DATE) AS year_start,
       strftime(occurred_at, '%Y') AS year_label,
       hour(occurred_at)::INTEGER AS hour,
       (dayofweek(occurred_at) + 1)::INTEGER AS day_of_week,
       month(occurred_at)::INTEGER AS month_of_year,
       day(occurred_at)::INTEGER AS day_of_month,
       date_diff('day', DATE '2001-01-01', CAST(occurred_at AS DATE))::INTEGER AS day_number
FROM t
"""


def epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrence time as seconds since 1970, the wall clock read as UTC."""
    cur = current_incidents(spark, data_dir, ["date"])
    return cur.select("id", to_epoch_seconds(parse_export_time("date")).alias("date_seconds"))


EPOCH_SECONDS_SQL = _WITH + f"""
SELECT id, CAST(epoch({_DATE_T}::TIMESTAMP) AS DOUBLE) AS date_seconds FROM current_incidents
"""


# ------------------------------------------------------------- encodings
FILL_COLUMNS = [
    "id", "date", "iucr", "primary_type", "location_description", "arrest", "domestic",
    "beat", "district", "ward", "community_area", "fbi_code",
    "x_coordinate", "y_coordinate", "latitude", "longitude",
]


def fill_missing_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current incidents with missing values filled by type; the date stays missing."""
    cur = current_incidents(spark, data_dir, FILL_COLUMNS)
    return fill_by_type(cur, keep_missing=["id", "date"])


FILL_MISSING_BY_TYPE_SQL = _WITH + """
SELECT id, date, coalesce(iucr, '0') AS iucr, coalesce(primary_type, '0') AS primary_type,
  coalesce(location_description, '0') AS location_description,
  coalesce(arrest, false) AS arrest, coalesce(domestic, false) AS domestic,
  coalesce(beat, 0)::INTEGER AS beat, coalesce(district, 0)::INTEGER AS district,
  coalesce(ward, 0)::INTEGER AS ward, coalesce(community_area, 0)::INTEGER AS community_area,
  coalesce(fbi_code, '0') AS fbi_code,
  CASE WHEN x_coordinate IS NULL OR isnan(x_coordinate) THEN 0 ELSE x_coordinate END AS x_coordinate,
  CASE WHEN y_coordinate IS NULL OR isnan(y_coordinate) THEN 0 ELSE y_coordinate END AS y_coordinate,
  CASE WHEN latitude IS NULL OR isnan(latitude) THEN 0 ELSE latitude END AS latitude,
  CASE WHEN longitude IS NULL OR isnan(longitude) THEN 0 ELSE longitude END AS longitude
FROM current_incidents
"""


def flag_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrest and domestic flags as 1.0/0.0 and as 'true'/'false'."""
    cur = current_incidents(spark, data_dir, ["arrest", "domestic"])
    return cur.select(
        "id",
        flag_number("arrest").alias("arrest_number"),
        flag_number("domestic").alias("domestic_number"),
        flag_text("arrest").alias("arrest_text"),
        flag_text("domestic").alias("domestic_text"),
    )


FLAG_ENCODINGS_SQL = _WITH + """
SELECT id,
  CASE WHEN arrest THEN 1.0 ELSE 0.0 END::DOUBLE AS arrest_number,
  CASE WHEN domestic THEN 1.0 ELSE 0.0 END::DOUBLE AS domestic_number,
  CAST(arrest AS VARCHAR) AS arrest_text, CAST(domestic AS VARCHAR) AS domestic_text
FROM current_incidents
"""


# ------------------------------------------------------ code dictionaries
# Category columns coded by the cleaning job, with the code column names.
CODED_COLUMNS = {"primary_type": "primary_type_code", "location_description": "location_code"}


def category_dictionaries(current: DataFrame) -> DataFrame:
    """(column_name, value, code, incidents) for the coded category columns."""
    filled = current.select(*[F.coalesce(c, F.lit("0")).alias(c) for c in CODED_COLUMNS])
    return dense_codes(filled, list(CODED_COLUMNS))


def dictionary_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense, stable codes for primary type and location description."""
    return category_dictionaries(current_incidents(spark, data_dir, list(CODED_COLUMNS)))


DICTIONARY_CODES_SQL = _WITH + """
, v AS (SELECT 'primary_type' AS column_name, coalesce(primary_type, '0') AS value
        FROM current_incidents
        UNION ALL
        SELECT 'location_description', coalesce(location_description, '0') FROM current_incidents),
c AS (SELECT column_name, value, count(*)::BIGINT AS incidents FROM v GROUP BY ALL)
SELECT column_name, value,
       (row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "binary") - 1)::INTEGER
         AS code, incidents
FROM c
"""


# --------------------------------------------------------- numeric extract
NUMERIC_EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date_seconds", T.DoubleType()),
        T.StructField("iucr", T.StringType()),
        T.StructField("primary_type_code", T.IntegerType()),
        T.StructField("arrest", T.DoubleType()),
        T.StructField("location_code", T.IntegerType()),
        T.StructField("domestic", T.DoubleType()),
        T.StructField("beat", T.IntegerType()),
        T.StructField("district", T.IntegerType()),
        T.StructField("ward", T.IntegerType()),
        T.StructField("x_coordinate", T.DoubleType()),
        T.StructField("y_coordinate", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

_EXTRACT_SOURCE = [
    "id", "date", "iucr", "primary_type", "arrest", "location_description", "domestic",
    "beat", "district", "ward", "x_coordinate", "y_coordinate", "latitude", "longitude",
]


def build_numeric_extract(current: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """The numeric extract of ``current`` using the given code dictionaries."""
    filled = fill_by_type(current.select(*_EXTRACT_SOURCE), keep_missing=["id", "date"])
    coded = filled
    for column, code_name in CODED_COLUMNS.items():
        coded = encode(coded, dictionaries, column, code_name)
    return coded.select(
        "id",
        to_epoch_seconds(parse_export_time("date")).alias("date_seconds"),
        "iucr",
        "primary_type_code",
        flag_number("arrest").alias("arrest"),
        "location_code",
        flag_number("domestic").alias("domestic"),
        "beat", "district", "ward", "x_coordinate", "y_coordinate", "latitude", "longitude",
    )


def numeric_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the numeric extract as a CSV folder plus its two code dictionaries.

    Returns the extract as read back from the CSV folder.
    """
    run = store.new_run_id()
    table = store.table_dir(spark, "numeric_extract", source=data_dir)
    current = current_incidents(spark, data_dir, _EXTRACT_SOURCE).persist()
    try:
        dict_path = store.write_run(category_dictionaries(current), f"{table}/dictionaries", run)
        dictionaries = spark.read.parquet(dict_path)
        extract_path = f"{table}/extract/run_id={run}"
        write_csv(build_numeric_extract(current, dictionaries), extract_path)
    finally:
        current.unpersist()
    return read_csv(spark, extract_path, NUMERIC_EXTRACT_SCHEMA)


NUMERIC_EXTRACT_SQL = _WITH + f"""
, f AS (SELECT id, date, coalesce(iucr, '0') AS iucr, coalesce(primary_type, '0') AS pt,
          arrest, coalesce(location_description, '0') AS loc, domestic,
          coalesce(beat, 0)::INTEGER AS beat, coalesce(district, 0)::INTEGER AS district,
          coalesce(ward, 0)::INTEGER AS ward,
          CASE WHEN x_coordinate IS NULL OR isnan(x_coordinate) THEN 0 ELSE x_coordinate END AS x,
          CASE WHEN y_coordinate IS NULL OR isnan(y_coordinate) THEN 0 ELSE y_coordinate END AS y,
          CASE WHEN latitude IS NULL OR isnan(latitude) THEN 0 ELSE latitude END AS lat,
          CASE WHEN longitude IS NULL OR isnan(longitude) THEN 0 ELSE longitude END AS lon
        FROM current_incidents),
pt AS (SELECT pt, (row_number() OVER (ORDER BY pt COLLATE "binary") - 1)::INTEGER AS code
       FROM (SELECT DISTINCT pt FROM f)),
loc AS (SELECT loc, (row_number() OVER (ORDER BY loc COLLATE "binary") - 1)::INTEGER AS code
        FROM (SELECT DISTINCT loc FROM f))
SELECT id, CAST(epoch({_DATE_T}::TIMESTAMP) AS DOUBLE) AS date_seconds, iucr,
       pt.code AS primary_type_code, CASE WHEN arrest THEN 1.0 ELSE 0.0 END::DOUBLE AS arrest,
       loc.code AS location_code, CASE WHEN domestic THEN 1.0 ELSE 0.0 END::DOUBLE AS domestic,
       beat, district, ward, x AS x_coordinate, y AS y_coordinate, lat AS latitude,
       lon AS longitude
FROM f JOIN pt USING (pt) JOIN loc USING (loc)
"""
