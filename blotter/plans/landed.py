"""Jobs over landed CSV export files: header names, a column subset, typed ingest.

The files arrive as raw lines (``report_lines``: file, line number, text).
Three layouts occur: the full export header, the same with a leading
unnamed index column, and a 13-field extract with a space after each comma.
Columns are matched by header name, never by position.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators.partitioning import spread
from blotter.sources import store
from blotter.sources.landed_csv import field, normalize_name, records
from blotter.sources.tables import CRIME_REPORTS_SCHEMA, report_lines

# Columns of the numeric extract layout, by normalised name.
EXTRACT_COLUMNS = [
    "date", "iucr", "primary_type", "arrest", "location_description", "domestic", "beat",
    "district", "ward", "x_coordinate", "y_coordinate", "latitude", "longitude",
]


def normalized_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every header field found, its normalised name and how many files use it."""
    first = report_lines(spark, data_dir).where(F.col("line_no") == 1)
    fields = first.select(
        "file_name",
        F.explode(F.split("line", ",", -1)).alias("raw"),
    ).select("file_name", F.regexp_replace("raw", r"^ +", "").alias("field"))
    return fields.groupBy("field").agg(
        normalize_name(F.col("field")).alias("normalized"),
        F.count_distinct("file_name").alias("files"),
    ).select("field", "normalized", "files")


NORMALIZED_COLUMN_NAMES_SQL = """
WITH f AS (SELECT file_name, regexp_replace(unnest(string_split(line, ',')), '^ +', '') AS field
           FROM report_lines WHERE line_no = 1)
SELECT field, replace(lower(field), ' ', '_') AS normalized, count(DISTINCT file_name)::BIGINT AS files
FROM f GROUP BY field
"""


def csv_column_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 extract columns of every record line, as text."""
    recs = records(spread(report_lines(spark, data_dir))).where(F.col("kind") == "record")
    return recs.select("file_name", "line_no", *[field(c).alias(c) for c in EXTRACT_COLUMNS])


# ------------------------------------------------------------ typed ingest
_INT = r"^[+-]?[0-9]+(\.0*)?$"
# Casts also take Java's type suffixes ("12d"), which no export writes.
_SUFFIXED = r"(?i)[0-9.][df]$"


def _convert(text: Column, data_type: T.DataType) -> tuple[Column, Column]:
    """(value, ok) for a field text; ok is false when a non-NULL text fails."""
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        digits = F.regexp_extract(text, r"^([+-]?[0-9]+)", 1)
        value = F.when(text.rlike(_INT), digits.try_cast(data_type))
    elif isinstance(data_type, T.DoubleType):
        value = F.when(~text.rlike(_SUFFIXED), text.try_cast("double"))
    elif isinstance(data_type, T.BooleanType):
        low = F.lower(text)
        value = F.when(low == "true", True).when(low == "false", False)
    else:
        value = text
    return value, text.isNull() | value.isNotNull()


def type_records(recs: DataFrame) -> DataFrame:
    """Typed incident columns of record lines plus ``bad_columns`` (those that failed)."""
    values, oks = [], []
    for f in CRIME_REPORTS_SCHEMA.fields:
        value, ok = _convert(field(f.name), f.dataType)
        values.append(value.alias(f.name))
        oks.append(F.when(~ok, F.lit(f.name)))
    bad = F.filter(F.array(*oks), lambda x: x.isNotNull()).alias("bad_columns")
    return recs.select("file_name", "line_no", F.col("line").alias("_line"), *values, bad)


INGEST_COLUMNS = ["file_name", "line_no", *[f.name for f in CRIME_REPORTS_SCHEMA.fields]]


def ingest_records(recs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed incident rows, quarantined lines with reason) of parsed lines.

    ``recs`` should be persisted: the typed columns and the quarantine both
    read its parsed fields, and the optimizer would otherwise inline the
    line parse into every field reference of the pushed-down filters.
    """
    typed = type_records(recs.where(F.col("kind") == "record"))
    good = typed.where(F.size("bad_columns") == 0).select(*INGEST_COLUMNS)
    bad_values = typed.where(F.size("bad_columns") > 0).select(
        "file_name", "line_no",
        F.concat(F.lit("bad_value:"), F.array_join("bad_columns", ",")).alias("reason"),
        F.col("_line").alias("line"),
    )
    bad_lines = recs.where(~F.col("kind").isin("record", "header")).select(
        "file_name", "line_no", F.col("kind").alias("reason"), "line"
    )
    return good, bad_values.unionByName(bad_lines)


def incident_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed files not ingested before; return the whole incident table.

    Each run writes its typed rows and its quarantine, then records the files
    it ingested; that record is the commit, so rows of a run that stopped
    before it are never read and its files are ingested again.
    """
    table = store.table_dir(spark, "landed_incidents", source=data_dir)
    committed = store.list_runs(spark, f"{table}/files")
    lines = spread(report_lines(spark, data_dir))
    if committed:
        done = spark.read.parquet(f"{table}/files").where(F.col("run_id").isin(committed))
        lines = lines.join(done.select("file_name"), "file_name", "left_anti")
    recs = records(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        run = store.new_run_id()
        good, quarantine = ingest_records(recs)
        store.write_run(good, f"{table}/incidents", run)
        store.write_run(quarantine, f"{table}/quarantine", run)
        store.write_run(recs.select("file_name").distinct(), f"{table}/files", run)
    finally:
        recs.unpersist()
    committed = store.list_runs(spark, f"{table}/files")
    incident_schema = T.StructType(
        [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
        + CRIME_REPORTS_SCHEMA.fields
        + [T.StructField("run_id", T.StringType())]
    )
    stored = spark.read.schema(incident_schema).parquet(f"{table}/incidents")
    return stored.where(F.col("run_id").isin(committed)).select(*INGEST_COLUMNS)

