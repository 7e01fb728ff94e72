"""All analysis jobs on landed CSV export files, as they come.

The files' lines are parsed by their own headers; what is no valid record is
put into quarantine.  The accepted records then go through the same reports,
clustering and classifiers as the incident table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.populations import in_geo, in_report
from blotter.operators.features import LABEL
from blotter.operators.versions import version_order
from blotter.plans import classifiers, clustering, reports
from blotter.plans.base import with_occurrence
from blotter.plans.features import MODEL_ROW_COLUMNS, complete_rows, derive_features, with_split
from blotter.plans.landed import ingest_records
from blotter.sources import store
from blotter.sources.landed_csv import records
from blotter.sources.tables import report_lines


def current_records(accepted: DataFrame) -> DataFrame:
    """One record per incident id, its latest; records without an id all stay.

    Of equally late versions, that of the last file and line counts.  A record
    without an id gets one made from its file and line, so that it can be
    placed in a split.
    """
    order = F.struct(version_order("updated_on"), "file_name", "line_no")
    payload = F.struct(*[c for c in accepted.columns if c != "id"])
    latest = accepted.where("id IS NOT NULL").groupBy("id").agg(F.max_by(payload, order).alias("v"))
    loose = accepted.where("id IS NULL").withColumn("id", F.xxhash64("file_name", "line_no"))
    return latest.select("id", "v.*").unionByName(loose)


def csv_export_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight incident reports of landed export files.

    Also writes the quarantined lines, each report as its own table, the
    scores and outputs of the clustering job, and the held-out accuracies of
    the type classifiers.  Classifiers need training records of two types; with
    fewer there are no accuracies.
    """
    source = f"{data_dir.rstrip('/')}/report_lines"
    table = store.table_dir(spark, "export_analysis", source=source)
    run = store.new_run_id()
    parsed = records(report_lines(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted, quarantine = ingest_records(parsed)
        store.write_run(quarantine, f"{table}/quarantine", run)
        path = store.write_run(current_records(accepted), f"{table}/incidents", run)
    finally:
        parsed.unpersist()
    incidents = spark.read.parquet(path)
    rows = incidents.where(in_report())
    clustering.select_clusters(incidents.where(in_geo()), source)
    complete = complete_rows(derive_features(rows)).select(*MODEL_ROW_COLUMNS)
    taught = with_split(complete).where("split = 'train'").select(LABEL).distinct()
    if taught.limit(2).count() == 2:
        classifiers.compare_classifiers(complete, source)
    return reports.write_descriptive_reports(with_occurrence(rows), source)
