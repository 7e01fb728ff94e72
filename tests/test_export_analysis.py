"""Reports on landed export files equal those counted from the accepted records."""

from collections import Counter

from pyspark.sql import functions as F

from blotter.functions.populations import in_report
from blotter.plans.export_analysis import csv_export_analysis, current_records
from blotter.plans.landed import incident_csv_ingest


def test_latest_record_per_id_and_all_without_id(spark):
    # Made-up records: two ids with ties and unparseable times, and two without id.
    rows = [
        (1, "01/01/2010 01:00:00 AM", "a", 2, "old"),
        (1, "01/02/2010 01:00:00 AM", "a", 1, "new"),
        (1, "unknown", "b", 9, "no time"),
        (2, None, "a", 3, "first file"),
        (2, None, "b", 1, "last file"),
        (None, None, "a", 4, "loose"),
        (None, None, "a", 5, "loose"),
    ]
    df = spark.createDataFrame(rows, "id long, updated_on string, file_name string, line_no long, block string")
    got = current_records(df)
    assert Counter(r["block"] for r in got.collect()) == {"new": 1, "last file": 1, "loose": 2}
    assert got.where("id IS NULL").isEmpty()


def test_reports_follow_the_accepted_records(spark, small_dir):
    got = csv_export_analysis(spark, small_dir).where("report = 'type'")
    rows = current_records(incident_csv_ingest(spark, small_dir)).where(in_report())
    want = Counter(r[0] for r in rows.select(F.col("primary_type")).collect())
    assert want and {r["key1"]: r["incidents"] for r in got.collect()} == want
