"""Shared inputs of the jobs: current incidents and their populations.

Each job states the columns it needs, so only those travel through the
latest-version shuffle; population filters run after the latest version is
chosen, because a later version may leave or enter a population.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.populations import GEO_COLUMNS, REPORT_COLUMNS, in_geo, in_report
from blotter.functions.timeparse import calendar_columns, parse_export_time
from blotter.operators.versions import latest_versions
from blotter.sources.tables import INCIDENT_COLUMNS, crime_reports


def _merge(*groups: Sequence[str]) -> list[str]:
    out: list[str] = []
    for g in groups:
        for c in g:
            if c not in out:
                out.append(c)
    return out


def current_incidents(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Latest version of every incident id, with the chosen columns."""
    cols = list(columns) if columns is not None else INCIDENT_COLUMNS
    return latest_versions(crime_reports(spark, data_dir), _merge(["id"], cols))


def geo_rows(spark: SparkSession, data_dir: str, columns: Sequence[str] = ()) -> DataFrame:
    """Current incidents usable for spatial work."""
    cur = current_incidents(spark, data_dir, _merge(["id"], GEO_COLUMNS, columns))
    return cur.where(in_geo())


def report_rows(spark: SparkSession, data_dir: str, columns: Sequence[str] = ()) -> DataFrame:
    """Current incidents the count reports read."""
    cur = current_incidents(spark, data_dir, _merge(["id"], REPORT_COLUMNS, columns))
    return cur.where(in_report())


def with_occurrence(df: DataFrame, text: str = "date") -> DataFrame:
    """Add ``occurred_at`` and its calendar fields parsed from ``text``."""
    return df.withColumn("occurred_at", parse_export_time(text)).withColumns(
        calendar_columns("occurred_at")
    )


# DuckDB statements of the same inputs.  The tests state each job's result
# independently in SQL over the raw tables and compare; these common table
# expressions are shared by those statements.
EXPORT_TIME_DUCKDB = (
    "CASE WHEN regexp_full_match({c}, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{{4}} "
    "(0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') "
    "THEN try_strptime({c}, '%m/%d/%Y %I:%M:%S %p') END"
)

CURRENT_INCIDENTS_DUCKDB = f"""
current_incidents AS (
  SELECT * EXCLUDE (_rank) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY ({EXPORT_TIME_DUCKDB.format(c='updated_on')}) IS NOT NULL DESC,
               {EXPORT_TIME_DUCKDB.format(c='updated_on')} DESC NULLS LAST,
               updated_on DESC) AS _rank
    FROM crime_reports) WHERE _rank = 1
),
geo_rows AS (
  SELECT * FROM current_incidents
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    AND x_coordinate IS NOT NULL AND NOT isnan(x_coordinate) AND x_coordinate <> 0
    AND y_coordinate IS NOT NULL AND NOT isnan(y_coordinate) AND y_coordinate <> 0
),
report_rows AS (
  SELECT *, {EXPORT_TIME_DUCKDB.format(c='date')} AS occurred_at
  FROM geo_rows WHERE location_description IS NOT NULL
)"""
