"""Closed-form silhouette against brute force and Spark's evaluator."""

import random

import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from blotter.operators.clustering import point_silhouettes
from blotter.plans import clustering


def brute_force(points):
    """Mean silhouette with squared Euclidean distance, by definition."""
    total = []
    for i, (gi, xi, yi) in enumerate(points):
        by_group = {}
        for j, (gj, xj, yj) in enumerate(points):
            if i == j:
                continue
            by_group.setdefault(gj, []).append((xi - xj) ** 2 + (yi - yj) ** 2)
        own = by_group.get(gi)
        others = [sum(v) / len(v) for g, v in by_group.items() if g != gi]
        if not own:
            total.append(0.0)
            continue
        a = sum(own) / len(own)
        b = min(others)
        total.append((b - a) / max(a, b))
    return total


def test_known_example(spark):
    pts = [(0, 0.0, 0.0), (0, 0.0, 2.0), (0, 1.0, 1.0), (1, 10.0, 0.0), (1, 10.0, 3.0), (2, 30.0, 30.0)]
    df = spark.createDataFrame(pts, "g int, x double, y double")
    mean = point_silhouettes(df, "g").agg(F.avg("silhouette")).first()[0]
    assert mean == pytest.approx(0.788690, abs=1e-6)


def test_matches_brute_force_and_evaluator(spark):
    rnd = random.Random(4)
    pts = [(g, rnd.gauss(g * 3, 1.5), rnd.gauss(0, 1.5)) for g in range(4) for _ in range(40)]
    pts.append((7, 50.0, 50.0))  # a group of one
    df = spark.createDataFrame(pts, "g int, x double, y double")
    got = point_silhouettes(df, "g").agg(F.avg("silhouette")).first()[0]
    want = sum(brute_force(pts)) / len(pts)
    assert got == pytest.approx(want, rel=1e-9, abs=1e-12)
    vec = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(df)
    spark_score = ClusteringEvaluator(predictionCol="gd", distanceMeasure="squaredEuclidean").evaluate(
        vec.withColumn("gd", F.col("g").cast("double"))
    )
    assert got == pytest.approx(spark_score, rel=1e-9)


def test_single_group_scores_null(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0), (1, 1.0, 1.0)], "g int, x double, y double")
    assert point_silhouettes(df, "g").where(F.col("silhouette").isNotNull()).count() == 0


def test_coinciding_or_missing_points_have_no_score(spark):
    schema = "id long, x_coordinate double, y_coordinate double"
    one_place = spark.createDataFrame([(i, 5.0, 7.0) for i in range(60)], schema)
    for rows in (one_place, one_place.where("false")):
        scores = clustering.select_clusters(rows, f"one-place-{rows.isEmpty()}").collect()
        assert len(scores) == 8 and all(r.silhouette is None and r.chosen == (r.k == 4) for r in scores)
