"""Declared schemas and readers for the incident tables.

Types are declared rather than inferred: inference costs a pass over the
data and turns codes such as ``0111`` into numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of one exported incident version, in export order.
CRIME_REPORTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("case_number", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("block", T.StringType()),
        T.StructField("iucr", T.StringType()),
        T.StructField("primary_type", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("location_description", T.StringType()),
        T.StructField("arrest", T.BooleanType()),
        T.StructField("domestic", T.BooleanType()),
        T.StructField("beat", T.IntegerType()),
        T.StructField("district", T.IntegerType()),
        T.StructField("ward", T.IntegerType()),
        T.StructField("community_area", T.IntegerType()),
        T.StructField("fbi_code", T.StringType()),
        T.StructField("x_coordinate", T.DoubleType()),
        T.StructField("y_coordinate", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("updated_on", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("location", T.StringType()),
    ]
)

INCIDENT_COLUMNS = [f.name for f in CRIME_REPORTS_SCHEMA.fields]

# Raw text of landed CSV export files, one row per physical line.
REPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Offence code lookup.
OFFENSE_CODES_SCHEMA = T.StructType(
    [
        T.StructField("iucr", T.StringType()),
        T.StructField("primary_type", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("fbi_code", T.StringType()),
        T.StructField("index_code", T.StringType()),
        T.StructField("active", T.BooleanType()),
    ]
)

# Periods in which each offence code was in force; ``valid_to`` is NULL while it is.
OFFENSE_CODE_PERIODS_SCHEMA = T.StructType(
    [
        T.StructField("iucr", T.StringType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
        T.StructField("primary_type", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("fbi_code", T.StringType()),
    ]
)

SCHEMAS = {
    "crime_reports": CRIME_REPORTS_SCHEMA,
    "report_lines": REPORT_LINES_SCHEMA,
    "offense_codes": OFFENSE_CODES_SCHEMA,
    "offense_code_periods": OFFENSE_CODE_PERIODS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def crime_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crime_reports")


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_lines")


def offense_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offense_codes")


def offense_code_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offense_code_periods")
