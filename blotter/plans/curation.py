"""Curation jobs: current versions, repeats, populations, checks, the curated table.

These jobs turn the raw export (one row per written version, with exact
repeats and dirty text) into the current-incident table and the typed,
curated table every report and model reads, and they measure how dirty the
input is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.populations import in_geo, in_report, usable_coordinate
from blotter.functions.timeparse import calendar_columns, parse_export_time
from blotter.operators.counts import count_by
from blotter.operators.versions import distinct_rows, version_order
from blotter.plans.base import (
    CURRENT_INCIDENTS_DUCKDB,
    EXPORT_TIME_DUCKDB,
    current_incidents,
    geo_rows,
    report_rows,
)
from blotter.sources import store
from blotter.sources.tables import crime_reports, offense_codes

_WITH = "WITH " + CURRENT_INCIDENTS_DUCKDB + "\n"


# ------------------------------------------------------- current versions
def latest_incident_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current-incident table (latest version per id) and return it."""
    current = current_incidents(spark, data_dir)
    table = store.table_dir(spark, "current_incidents", source=data_dir)
    path = store.write_run(current, table, store.new_run_id())
    return spark.read.parquet(path)


LATEST_INCIDENT_VERSIONS_SQL = _WITH + "SELECT * FROM current_incidents"


def exact_duplicate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export rows with exact repeats removed (one copy kept)."""
    return distinct_rows(crime_reports(spark, data_dir))


EXACT_DUPLICATE_REMOVAL_SQL = "SELECT DISTINCT * FROM crime_reports"


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows, distinct rows and distinct incidents of the raw export."""
    raw = crime_reports(spark, data_dir)
    per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.sum("_n").cast("long").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("id").alias("incidents"),
    )


ROW_COUNT_SQL = """
SELECT (SELECT count(*) FROM crime_reports)::BIGINT AS raw_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM crime_reports))::BIGINT AS distinct_rows,
       (SELECT count(DISTINCT id) FROM crime_reports)::BIGINT AS incidents
"""


# ------------------------------------------------------------ populations
def valid_geo_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current incidents usable for spatial work, with their coordinates."""
    return geo_rows(spark, data_dir).select(
        "id", "x_coordinate", "y_coordinate", "latitude", "longitude"
    )


VALID_GEO_ROWS_SQL = _WITH + (
    "SELECT id, x_coordinate, y_coordinate, latitude, longitude FROM geo_rows"
)


def valid_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current incidents the count reports read."""
    cols = ["id", "date", "primary_type", "location_description", "arrest",
            "x_coordinate", "y_coordinate"]
    return report_rows(spark, data_dir, cols).select(*cols)


VALID_REPORT_ROWS_SQL = _WITH + """
SELECT id, date, primary_type, location_description, arrest, x_coordinate, y_coordinate
FROM report_rows
"""


# ------------------------------------------------------------- date checks
def date_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrence texts that do not parse, with the incidents carrying each."""
    cur = current_incidents(spark, data_dir, ["date"])
    return count_by(cur.where(parse_export_time("date").isNull()), ["date"])


DATE_PARSE_FAILURES_SQL = _WITH + """
SELECT date, count(*)::BIGINT AS incidents FROM current_incidents
WHERE (""" + EXPORT_TIME_DUCKDB.format(c="date") + """) IS NULL GROUP BY ALL
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year of occurrence, incidents first recorded over 30 or 365 days late."""
    raw = crime_reports(spark, data_dir).withColumn("_at", parse_export_time("updated_on"))
    first = raw.groupBy("id").agg(
        F.min_by(
            F.struct(F.col("_at").alias("first_seen"), parse_export_time("date").alias("occurred")),
            version_order("updated_on", F.col("_at")),
        ).alias("_f")
    )
    seen = first.select("_f.*").where(
        F.col("first_seen").isNotNull() & F.col("occurred").isNotNull()
    )
    delay = F.datediff(F.to_date("first_seen"), F.to_date("occurred"))
    return (
        seen.withColumn("delay_days", delay)
        .groupBy(F.year("occurred").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.count_if(F.col("delay_days") > 30).alias("late_30"),
            F.count_if(F.col("delay_days") > 365).alias("late_365"),
            F.max("delay_days").alias("max_delay_days"),
        )
    )


LATE_ARRIVAL_REPORT_SQL = """
WITH p AS (SELECT id, updated_on, """ + EXPORT_TIME_DUCKDB.format(c="updated_on") + """ AS seen,
                  """ + EXPORT_TIME_DUCKDB.format(c="date") + """ AS occurred
           FROM crime_reports),
f AS (SELECT * FROM (SELECT *, row_number() OVER (
        PARTITION BY id ORDER BY (seen IS NOT NULL), seen, updated_on) AS r FROM p) WHERE r = 1),
d AS (SELECT occurred, date_diff('day', CAST(occurred AS DATE), CAST(seen AS DATE)) AS delay
      FROM f WHERE seen IS NOT NULL AND occurred IS NOT NULL)
SELECT year(occurred)::INTEGER AS year, count(*)::BIGINT AS incidents,
       count(*) FILTER (WHERE delay > 30)::BIGINT AS late_30,
       count(*) FILTER (WHERE delay > 365)::BIGINT AS late_365,
       max(delay)::INTEGER AS max_delay_days
FROM d GROUP BY ALL
"""


# ---------------------------------------------------------- offence codes
def offense_code_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offence codes of current incidents missing from the lookup.

    ``padded_match`` tells whether left-padding the text with zeros to four
    characters would find it.  The lookup is small; Spark's size check
    decides whether it is broadcast.
    """
    cur = current_incidents(spark, data_dir, ["iucr"])
    codes = offense_codes(spark, data_dir).select("iucr").distinct()
    unknown = count_by(cur.join(codes, "iucr", "left_anti"), ["iucr"])
    padded = codes.select(F.col("iucr").alias("_padded"), F.lit(True).alias("_hit"))
    pad = F.when(F.length("iucr") < 4, F.lpad("iucr", 4, "0"))
    return (
        unknown.join(padded, pad == F.col("_padded"), "left")
        .select("iucr", "incidents", F.coalesce("_hit", F.lit(False)).alias("padded_match"))
    )


OFFENSE_CODE_CHECK_SQL = _WITH + """
SELECT c.iucr, count(*)::BIGINT AS incidents,
       bool_or(length(c.iucr) < 4 AND lpad(c.iucr, 4, '0') IN (SELECT iucr FROM offense_codes))
         AS padded_match
FROM current_incidents c
WHERE c.iucr NOT IN (SELECT iucr FROM offense_codes)
GROUP BY c.iucr
"""


# ---------------------------------------------------------------- checks
# Problem names, in the order they are listed for a version.
PROBLEMS = [
    "bad_date",
    "year_mismatch",
    "no_coordinates",
    "no_lat_long",
    "no_location",
    "no_area",
    "unknown_iucr",
]


def validate_versions(versions: DataFrame, codes: DataFrame) -> DataFrame:
    """List each version's problems; ``valid`` when there are none."""
    known = codes.select("iucr").distinct().withColumn("_known", F.lit(True))
    v = versions.join(known, "iucr", "left")
    occurred = parse_export_time("date")
    checks = [
        occurred.isNull(),
        occurred.isNotNull() & ~F.year(occurred).eqNullSafe(F.col("year")),
        ~(usable_coordinate("x_coordinate") & usable_coordinate("y_coordinate")),
        F.col("latitude").isNull() | F.col("longitude").isNull(),
        F.col("location_description").isNull(),
        F.col("ward").isNull() | F.col("community_area").isNull(),
        F.col("_known").isNull(),
    ]
    listed = F.filter(
        F.array(*[F.when(c, F.lit(name)) for c, name in zip(checks, PROBLEMS)]),
        lambda x: x.isNotNull(),
    )
    return v.select("id", "updated_on", listed.alias("problems")).withColumn(
        "valid", F.size("problems") == 0
    )


def incident_record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every distinct version; write the quarantine and per-problem counts."""
    versions = crime_reports(spark, data_dir).dropDuplicates(["id", "updated_on"])
    checked = validate_versions(versions, offense_codes(spark, data_dir))
    run = store.new_run_id()
    table = store.table_dir(spark, "validation", source=data_dir)
    path = store.write_run(checked, f"{table}/checked", run)
    result = spark.read.parquet(path)
    store.write_run(result.where(~F.col("valid")), f"{table}/quarantine", run)
    counts = count_by(result.select(F.explode("problems").alias("problem")), ["problem"])
    store.write_run(counts.withColumn("run_id", F.lit(run)), f"{table}/problem_counts", run)
    return result


INCIDENT_RECORD_VALIDATION_SQL = """
WITH v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, updated_on) AS r
                          FROM crime_reports) WHERE r = 1),
p AS (SELECT v.id, v.updated_on, """ + EXPORT_TIME_DUCKDB.format(c="v.date") + """ AS t, v.year, v.x_coordinate,
             v.y_coordinate, v.latitude, v.longitude, v.location_description, v.ward,
             v.community_area, v.iucr IN (SELECT iucr FROM offense_codes) AS known FROM v),
l AS (SELECT id, updated_on, list_filter([
        CASE WHEN t IS NULL THEN 'bad_date' END,
        CASE WHEN t IS NOT NULL AND year(t) IS DISTINCT FROM year THEN 'year_mismatch' END,
        CASE WHEN x_coordinate IS NULL OR isnan(x_coordinate) OR x_coordinate = 0
               OR y_coordinate IS NULL OR isnan(y_coordinate) OR y_coordinate = 0
             THEN 'no_coordinates' END,
        CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'no_lat_long' END,
        CASE WHEN location_description IS NULL THEN 'no_location' END,
        CASE WHEN ward IS NULL OR community_area IS NULL THEN 'no_area' END,
        CASE WHEN NOT known THEN 'unknown_iucr' END], lambda x: x IS NOT NULL) AS problems FROM p)
SELECT id, updated_on, problems, len(problems) = 0 AS valid FROM l
"""


# ---------------------------------------------------------- curated table
CURATED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("case_number", T.StringType()),
        T.StructField("occurred_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("year_start", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("month_of_year", T.IntegerType()),
        T.StructField("day_of_month", T.IntegerType()),
        T.StructField("day_number", T.IntegerType()),
        T.StructField("iucr", T.StringType()),
        T.StructField("primary_type", T.StringType()),
        T.StructField("fbi_code", T.StringType()),
        T.StructField("location_description", T.StringType()),
        T.StructField("arrest", T.BooleanType()),
        T.StructField("domestic", T.BooleanType()),
        T.StructField("beat", T.IntegerType()),
        T.StructField("district", T.IntegerType()),
        T.StructField("ward", T.IntegerType()),
        T.StructField("community_area", T.IntegerType()),
        T.StructField("x_coordinate", T.DoubleType()),
        T.StructField("y_coordinate", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("in_geo", T.BooleanType(), False),
        T.StructField("in_report", T.BooleanType(), False),
    ]
)
CURATED_COLUMNS = [f.name for f in CURATED_SCHEMA.fields]


def curate(current: DataFrame) -> DataFrame:
    """Typed curated rows from current incidents, in the declared layout."""
    with_times = current.withColumn("occurred_at", parse_export_time("date")).withColumn(
        "updated_at", parse_export_time("updated_on")
    )
    derived = with_times.withColumns(calendar_columns("occurred_at")).withColumns(
        {"in_geo": in_geo(), "in_report": in_report()}
    )
    return derived.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in CURATED_SCHEMA.fields]
    )


def curated_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated table partitioned by year of occurrence and return it.

    Incidents whose date does not parse land in the NULL-year partition;
    every raw version whose date does not parse is also written to a
    quarantine table.
    """
    run = store.new_run_id()
    table = store.table_dir(spark, "curated_incidents", source=data_dir)
    # Rebalancing by year before the partitioned write gives files of a
    # reasonable size: few files per year, and a large year split over tasks.
    curated = curate(current_incidents(spark, data_dir)).withColumn(
        "occurrence_year", F.year("occurred_at")
    ).hint("rebalance", "occurrence_year")
    path = store.write_run(curated, f"{table}/incidents", run, partition_by=["occurrence_year"])
    bad = crime_reports(spark, data_dir).where(parse_export_time("date").isNull())
    store.write_run(bad, f"{table}/quarantine", run)
    stored = spark.read.schema(
        T.StructType(CURATED_SCHEMA.fields + [T.StructField("occurrence_year", T.IntegerType())])
    ).parquet(path)
    return stored.select(*CURATED_COLUMNS)



CURATED_INCIDENTS_SQL = _WITH + """
, t AS (SELECT *, """ + EXPORT_TIME_DUCKDB.format(c="date") + """ AS occurred_at,
               """ + EXPORT_TIME_DUCKDB.format(c="updated_on") + """ AS updated_at
        FROM current_incidents)
SELECT id, case_number, occurred_at, updated_at,
       CAST(date_trunc('year', occurred_at) AS DATE) AS year_start,
       hour(occurred_at)::INTEGER AS hour, (dayofweek(occurred_at) + 1)::INTEGER AS day_of_week,
       month(occurred_at)::INTEGER AS month_of_year, day(occurred_at)::INTEGER AS day_of_month,
       date_diff('day', DATE '2001-01-01', CAST(occurred_at AS DATE))::INTEGER AS day_number,
       iucr, primary_type, fbi_code, location_description, arrest, domestic, beat, district, ward,
       community_area, x_coordinate, y_coordinate, latitude, longitude,
       coalesce(latitude IS NOT NULL AND longitude IS NOT NULL
                AND x_coordinate IS NOT NULL AND NOT isnan(x_coordinate) AND x_coordinate <> 0
                AND y_coordinate IS NOT NULL AND NOT isnan(y_coordinate) AND y_coordinate <> 0, false)
         AS in_geo,
       coalesce(latitude IS NOT NULL AND longitude IS NOT NULL
                AND x_coordinate IS NOT NULL AND NOT isnan(x_coordinate) AND x_coordinate <> 0
                AND y_coordinate IS NOT NULL AND NOT isnan(y_coordinate) AND y_coordinate <> 0
                AND location_description IS NOT NULL, false) AS in_report
FROM t
"""


# ------------------------------------------------------------- revisions
# Columns whose revisions between an incident's first and current version
# are counted.
REVISED_COLUMNS = [
    "date", "primary_type", "iucr", "description", "location_description", "arrest",
    "domestic", "beat", "district", "ward", "community_area", "fbi_code",
    "x_coordinate", "y_coordinate", "latitude", "longitude",
]


def version_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a later version revises each column of an incident.

    Per incident with two or more distinct versions, its first and current
    versions are compared column by column (NULL equals NULL, NaN equals
    NaN).  One row per column: versioned_incidents, changed_incidents and
    their ratio.  One shuffle by id picks both versions.
    """
    raw = crime_reports(spark, data_dir).withColumn("_at", parse_export_time("updated_on"))
    order = version_order("updated_on", F.col("_at"))
    payload = F.struct(F.col("updated_on"), *[F.col(c) for c in REVISED_COLUMNS])
    # Distinct updated_on texts have distinct sort keys, so an incident has
    # two or more versions exactly when its first and current ones differ.
    per_id = raw.groupBy("id").agg(
        F.min_by(payload, order).alias("_first"),
        F.max_by(payload, order).alias("_current"),
    ).where(F.col("_first.updated_on") != F.col("_current.updated_on"))
    changes = per_id.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        (~F.col(f"_first.{c}").eqNullSafe(F.col(f"_current.{c}"))).alias("changed"),
                    )
                    for c in REVISED_COLUMNS
                ]
            )
        ).alias("_c")
    ).select("_c.*")
    return changes.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("versioned_incidents"),
        F.count_if("changed").alias("changed_incidents"),
        (F.count_if("changed") / F.count(F.lit(1))).alias("changed_share"),
    )


VERSION_CHANGE_REPORT_SQL = """
WITH p AS (SELECT *, """ + EXPORT_TIME_DUCKDB.format(c="updated_on") + """ AS seen FROM crime_reports),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY (seen IS NOT NULL), seen, updated_on) AS up,
             row_number() OVER (PARTITION BY id ORDER BY (seen IS NOT NULL) DESC, seen DESC NULLS LAST,
                                updated_on DESC) AS down,
             count(DISTINCT updated_on) OVER (PARTITION BY id) AS versions
      FROM p),
f AS (SELECT * FROM r WHERE up = 1 AND versions > 1),
c AS (SELECT * FROM r WHERE down = 1 AND versions > 1),
pairs AS (
""" + "\nUNION ALL\n".join(
    f"  SELECT '{c}' AS column_name, f.{c} IS DISTINCT FROM c.{c} AS changed FROM f JOIN c USING (id)"
    for c in REVISED_COLUMNS
) + """
)
SELECT column_name, count(*)::BIGINT AS versioned_incidents,
       count(*) FILTER (WHERE changed)::BIGINT AS changed_incidents,
       (count(*) FILTER (WHERE changed)) / count(*) AS changed_share
FROM pairs GROUP BY column_name
"""
