"""CSV exports of current incidents: a lossless round trip and an exact sample.

Both write a CSV folder with a header and no index column under the output
root, and return what reading that folder back with the declared schema
gives, so the result is what a consumer of the file would see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.sampling import smallest_draws
from blotter.operators.versions import latest_versions
from blotter.plans.base import CURRENT_INCIDENTS_DUCKDB, current_incidents
from blotter.sources import store
from blotter.sources.csv_io import read_csv, write_csv
from blotter.sources.tables import CRIME_REPORTS_SCHEMA, INCIDENT_COLUMNS, crime_reports

# Size and seed of the trial-run sample.
SAMPLE_SIZE = 300_000
SAMPLE_SEED = 7


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write current incidents as CSV and read them back with the declared schema."""
    path = f"{store.table_dir(spark, 'incident_csv', source=data_dir)}/run_id={store.new_run_id()}"
    write_csv(current_incidents(spark, data_dir), path)
    return read_csv(spark, path, CRIME_REPORTS_SCHEMA)


# Read back, the rows equal the current incidents exactly.
CSV_ROUND_TRIP_SQL = "WITH " + CURRENT_INCIDENTS_DUCKDB + "\nSELECT * FROM current_incidents"


def exact_row_sample(
    spark: SparkSession, data_dir: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Exactly ``min(n, incidents)`` current incidents, uniformly at random.

    The draw depends on the id alone, so rows are chosen before the current
    versions are picked, and only theirs are shuffled.
    """
    versions = crime_reports(spark, data_dir)
    chosen = smallest_draws(versions.select("id").distinct(), n, "id", seed)
    sample = latest_versions(versions if chosen is None else versions.where(chosen), INCIDENT_COLUMNS)
    path = f"{store.table_dir(spark, 'incident_sample', source=data_dir)}/run_id={store.new_run_id()}"
    write_csv(sample, path)
    return read_csv(spark, path, CRIME_REPORTS_SCHEMA)
