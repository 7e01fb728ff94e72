"""Laws of the queries whose results have no single exact form."""

import math
import os

import pytest
from pyspark.sql import functions as F

from blotter.functions.timeparse import parse_export_time
from blotter.plans import clustering, curation, exports, features, landed, reports, sketches
from blotter.plans.base import current_incidents, report_rows, with_occurrence
from conftest import DATA_ROOT

SMALL = os.path.join(DATA_ROOT, "sf0.001")
ODD = os.path.join(DATA_ROOT, "odd")


@pytest.fixture(scope="module")
def report_count(spark):
    return report_rows(spark, ODD).count()


def test_count_reports_sum_to_population(spark, report_count):
    for fn in (reports.counts_by_type, reports.counts_by_location, reports.counts_by_day_of_week):
        assert fn(spark, ODD).agg(F.sum("incidents")).first()[0] == report_count
    assert reports.hourly_totals(spark, ODD).agg(F.sum("incidents")).first()[0] == report_count


def test_reports_are_sorted(spark):
    rows = reports.counts_by_location(spark, ODD).collect()
    keys = [(-r["incidents"], r["location_description"]) for r in rows]
    assert keys == sorted(keys)
    hours = [r["hour"] for r in reports.hourly_totals(spark, ODD).collect()]
    assert hours == sorted(hours, key=lambda h: (h is not None, h))


def test_weekday_hour_matrix_is_complete(spark):
    m = reports.weekday_hour_matrix(spark, ODD)
    assert m.count() == 168
    timed = with_occurrence(report_rows(spark, ODD, ["date"])).where("occurred_at IS NOT NULL").count()
    assert m.agg(F.sum("incidents")).first()[0] == timed


def test_heavy_hitters_bounds(spark, report_count):
    exact = {r["location_description"]: r["incidents"] for r in reports.counts_by_location(spark, ODD).collect()}
    got = {r["location_description"]: r["estimated_incidents"]
           for r in sketches.approx_location_heavy_hitters(spark, ODD).collect()}
    n = report_count
    for value, count in exact.items():
        if count >= 0.01 * n:
            assert value in got
        if count < 0.005 * n:
            assert value not in got
    for value, est in got.items():
        assert exact[value] <= est <= exact[value] + 0.005 * n


def test_daily_percentiles_ranks(spark):
    rows = with_occurrence(report_rows(spark, ODD, ["date", "primary_type"])).where("occurred_at IS NOT NULL")
    daily = rows.groupBy("primary_type", F.to_date("occurred_at").alias("d")).count()
    exact = {}
    for r in daily.collect():
        exact.setdefault(r["primary_type"], []).append(r["count"])
    for r in sketches.daily_count_percentiles_approx(spark, ODD).collect():
        values = sorted(exact[r["primary_type"]])
        assert r["days"] == len(values)
        for p, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(1 for v in values if v < got)
            hi = sum(1 for v in values if v <= got)
            target = p * len(values)
            slack = 0.01 * len(values) + 1
            assert lo - slack <= target <= hi + slack


def test_sampled_shares_within_error(spark, report_count):
    exact = {r["primary_type"]: r["incidents"] / report_count
             for r in reports.counts_by_type(spark, ODD).collect()}
    for r in sketches.sampled_type_shares(spark, ODD).collect():
        p = exact[r["primary_type"]]
        assert abs(r["share"] - p) <= 4 * math.sqrt(p * (1 - p) / (0.01 * report_count)) + 0.001


def test_csv_round_trip_is_lossless(spark):
    back = exports.csv_round_trip(spark, ODD)
    cur = current_incidents(spark, ODD)
    assert back.count() == cur.count()
    assert back.exceptAll(cur).count() == 0 and cur.exceptAll(back).count() == 0


def test_exact_sample(spark):
    cur = current_incidents(spark, SMALL)
    n = 500
    s = exports.exact_row_sample(spark, SMALL, n=n)
    assert s.count() == min(n, cur.count())
    assert s.select("id").distinct().count() == s.count()
    assert s.exceptAll(cur).count() == 0
    whole = exports.exact_row_sample(spark, SMALL)  # more than there are rows
    assert whole.count() == cur.count()


def test_curated_table_and_partitions(spark):
    cur = curation.curated_incidents(spark, SMALL)
    assert cur.count() == current_incidents(spark, SMALL).count()
    assert cur.columns == curation.CURATED_COLUMNS
    bad = cur.where("occurred_at IS NULL").count()
    assert cur.where("in_report AND NOT in_geo").count() == 0
    assert bad == current_incidents(spark, SMALL).where(parse_export_time("date").isNull()).count()


def test_late_arrival_report(spark):
    out = curation.late_arrival_report(spark, ODD).collect()
    assert all(r["late_365"] <= r["late_30"] <= r["incidents"] for r in out)


def test_landed_ingest_rerun_skips_files(spark):
    first = landed.incident_csv_ingest(spark, SMALL).count()
    again = landed.incident_csv_ingest(spark, SMALL).count()
    assert first == again == landed.csv_column_subset(spark, SMALL).count()


def test_split_and_labels(spark):
    split = features.train_test_split(spark, ODD)
    n = split.count()
    assert n == split.select("id").distinct().count() == features.model_rows(spark, ODD).count()
    share = split.where("split = 'train'").count() / n
    assert abs(share - 0.8) <= 4 / math.sqrt(n)
    labels = {r["split"]: r["labels"] for r in features.labels_per_split(spark, ODD).collect()}
    assert labels["output_width"] == labels["train"]


def test_cluster_selection_laws(spark):
    scores = clustering.spatial_cluster_selection(spark, SMALL).collect()
    assert len(scores) == 8
    for algo in ("kmeans", "bisecting_kmeans"):
        mine = [r for r in scores if r["algorithm"] == algo]
        chosen = [r for r in mine if r["chosen"]]
        assert len(chosen) == 1
        best = chosen[0]["silhouette"]
        assert all(r["silhouette"] is None or r["silhouette"] <= best for r in mine)
        assert -1 <= best <= 1


def test_kmeans_assigns_nearest_centre(spark):
    out = clustering.kmeans_clusters(spark, SMALL)
    centers = {r["cluster"]: (r["center_x"], r["center_y"]) for r in out.select("cluster", "center_x", "center_y").distinct().collect()}
    pts = clustering.point_vectors(spark, SMALL).select("id", "x", "y")
    for r in out.join(pts, "id").collect():
        d = {c: (r["x"] - cx) ** 2 + (r["y"] - cy) ** 2 for c, (cx, cy) in centers.items()}
        assert d[r["cluster"]] <= min(d.values()) + 1e-6
    assert sorted(centers) == list(range(len(centers)))
    assert [centers[c] for c in sorted(centers)] == sorted(centers.values())


def test_cluster_type_mix_shares(spark):
    mix = clustering.cluster_type_mix(spark, SMALL)
    for r in mix.groupBy("cluster").agg(F.sum("share").alias("s")).collect():
        assert r["s"] == pytest.approx(1.0)
    assert mix.agg(F.sum("incidents")).first()[0] == report_rows(spark, SMALL).count()


def test_sample_per_cluster_caps(spark):
    out = clustering.sample_per_cluster(spark, SMALL)
    sizes = {(r["algorithm"], r["cluster"]): r["test_rows"] for r in clustering.cluster_sizes(spark, SMALL).collect()}
    got = {(r["algorithm"], r["cluster"]): r["count"] for r in out.groupBy("algorithm", "cluster").count().collect()}
    assert got == {k: min(200, v) for k, v in sizes.items()}


def test_descriptive_reports_written_sorted(spark):
    from blotter.sources import store

    combined = reports.descriptive_reports(spark, SMALL)
    table = store.table_dir(spark, "descriptive_reports", source=SMALL)
    run = store.list_runs(spark, table)[-1]
    path = f"{table}/run_id={run}"
    by_type = [tuple(r) for r in spark.read.parquet(f"{path}/report=type").select("key1", "incidents").collect()]
    assert [(-n, k) for k, n in by_type] == sorted((-n, k) for k, n in by_type)
    hours = [r["key1"] for r in spark.read.parquet(f"{path}/report=hour").select("key1").collect()]
    assert hours == sorted(hours, key=lambda h: (h is not None, int(h) if h is not None else -1))
    reports_found = {r["report"] for r in combined.select("report").distinct().collect()}
    assert reports_found == set(reports.DESCRIPTIVE_REPORTS)
    per_report = {r["report"]: r["n"] for r in combined.groupBy("report").agg(F.sum("incidents").alias("n")).collect()}
    population = report_rows(spark, SMALL).count()
    for name in ("type", "hour", "location", "day_of_week", "month_of_year", "day_of_month", "year_arrest"):
        assert per_report[name] == population
