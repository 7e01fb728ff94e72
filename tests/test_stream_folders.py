"""Streams over an export stored as a folder of files equal the batch answers."""

import os

import pytest
from pyspark.sql import functions as F

from blotter.plans import clustering
from blotter.sources.tables import crime_reports
from conftest import DATA_ROOT


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("export"))
    versions = crime_reports(spark, os.path.join(DATA_ROOT, "sf0.001"))
    versions.repartition(9).write.parquet(f"{path}/crime_reports.parquet")  # three micro-batches
    return path


def rows(df):
    return sorted(map(str, df.collect()))


def test_clustering_reports_follow_replaced_input(spark, folder, tmp_path):
    before = clustering.cluster_sizes(spark, folder).agg(F.sum("test_rows")).first()[0]
    half = str(tmp_path)
    crime_reports(spark, folder).where("id % 2 = 0").write.parquet(f"{half}/crime_reports.parquet")
    for name in os.listdir(f"{half}/crime_reports.parquet"):
        os.utime(f"{half}/crime_reports.parquet/{name}", (0, 0))  # older than any earlier run
    after = clustering.cluster_sizes(spark, half).agg(F.sum("test_rows")).first()[0]
    assert 0 < after < before
    assert {r["algorithm"] for r in clustering.best_k(spark, half).collect()} == set(clustering.ALGORITHMS)
    assert clustering.cluster_centers(spark, half).count() >= 8
    assert clustering.sample_per_cluster(spark, half).count() > 0
