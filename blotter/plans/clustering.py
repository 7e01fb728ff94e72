"""Spatial clustering jobs over incident locations.

Points are the planar (x, y) coordinates of geo rows of current incidents,
unscaled.  One seeded split of incidents (about 80% train, 20% test) is
shared by every fit.  For each algorithm (k-means, bisecting k-means) and
k in 4..7 a model is fitted on train and scored by the silhouette of the
test points (a validation score, since the same test points are then
reported); the best k wins, the smaller on ties.  The sweep's own models are
kept, so the chosen models are not refitted.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators.clustering import (
    BISECTING_KMEANS,
    KMEANS,
    FittedClustering,
    point_silhouettes,
    silhouette,
)
from blotter.operators.counts import count_by
from blotter.operators.sampling import sample_per_group, split_label
from blotter.plans.base import CURRENT_INCIDENTS_DUCKDB, geo_rows, report_rows
from blotter.sources import store

_WITH = "WITH " + CURRENT_INCIDENTS_DUCKDB + "\n"

# Seed of the split and of every fit, the k swept, and the k of the
# single-model jobs.
CLUSTER_SEED = 216
K_RANGE = range(4, 8)
DEFAULT_K = 5
ALGORITHMS = [KMEANS, BISECTING_KMEANS]
# Fits of the sweep run at once.
SWEEP_PARALLELISM = 4
# Points kept per cluster for plotting, and the seed choosing them.
PLOT_POINTS = 200
PLOT_SEED = 2160


def with_point_vector(df: DataFrame) -> DataFrame:
    """Add ``features``: the vector [x_coordinate, y_coordinate]."""
    return VectorAssembler(
        inputCols=["x_coordinate", "y_coordinate"], outputCol="features"
    ).transform(df)


def point_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location vector of every geo row, and its two values unpacked again."""
    pts = with_point_vector(geo_rows(spark, data_dir))
    arr = vector_to_array("features")
    return pts.select("id", arr.alias("features"), arr[0].alias("x"), arr[1].alias("y"))


POINT_VECTORS_SQL = _WITH + """
SELECT id, [x_coordinate, y_coordinate] AS features, x_coordinate AS x, y_coordinate AS y
FROM geo_rows
"""


class SplitPoints:
    """Geo points split into train and test, persisted while models fit."""

    def __init__(self, rows: DataFrame, seed: int = CLUSTER_SEED):
        pts = with_point_vector(rows).select(
            "id", F.col("x_coordinate").alias("x"), F.col("y_coordinate").alias("y"), "features",
            split_label(seed, "id").alias("split"),
        )
        self.points = pts.persist(StorageLevel.MEMORY_AND_DISK)
        self.train = self.points.where(F.col("split") == "train").drop("split")
        self.test = self.points.where(F.col("split") == "test").drop("split")

    def close(self) -> None:
        self.points.unpersist()

    def __enter__(self) -> "SplitPoints":
        return self

    def __exit__(self, *exc) -> None:
        self.close()


@dataclass
class Sweep:
    """Scores of every (algorithm, k) and the chosen model per algorithm."""

    scores: list[tuple[str, int, float | None]] = field(default_factory=list)
    chosen: dict[str, FittedClustering] = field(default_factory=dict)

    def chosen_k(self, algorithm: str) -> int:
        return self.chosen[algorithm].k


def run_sweep(split: SplitPoints, seed: int = CLUSTER_SEED, parallelism: int = SWEEP_PARALLELISM) -> Sweep:
    """Fit every (algorithm, k) on train and score it on test.

    The fits are independent and seeded, so they run concurrently from a
    small thread pool (as Spark ML's tuning does with ``parallelism``): each
    fit is a chain of short jobs, and overlapping them keeps the cluster busy.
    Where fewer than two clusters are used, as when all points coincide or
    there are none, the score is None.
    """
    grid = [(algorithm, k) for algorithm in ALGORITHMS for k in K_RANGE]
    nothing = split.train.isEmpty()

    def fit_and_score(cell: tuple[str, int]) -> tuple[FittedClustering, float | None]:
        algorithm, k = cell
        if nothing:
            return FittedClustering(algorithm, k, None, [], []), None
        fitted = FittedClustering.fit(algorithm, k, seed, split.train)
        return fitted, silhouette(fitted.assign(split.test))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(fit_and_score, grid))
    sweep = Sweep()
    for algorithm in ALGORITHMS:
        own = [(fitted, score) for (a, _), (fitted, score) in zip(grid, results) if a == algorithm]
        sweep.scores += [(algorithm, fitted.k, score) for fitted, score in own]
        # The first of equally good ones; without any score that is the smallest k.
        sweep.chosen[algorithm] = max(own, key=lambda r: -math.inf if r[1] is None else r[1])[0]
    return sweep


def _scores_frame(spark: SparkSession, sweep: Sweep) -> DataFrame:
    rows = [
        (a, k, s, sweep.chosen_k(a) == k) for a, k, s in sweep.scores
    ]
    schema = T.StructType(
        [
            T.StructField("algorithm", T.StringType(), False),
            T.StructField("k", T.IntegerType(), False),
            T.StructField("silhouette", T.DoubleType(), True),
            T.StructField("chosen", T.BooleanType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def _centers_frame(spark: SparkSession, sweep: Sweep) -> DataFrame:
    rows = [
        (a, i, cx, cy) for a in ALGORITHMS for i, (cx, cy) in enumerate(sweep.chosen[a].centers)
    ]
    return spark.createDataFrame(rows, "algorithm string, cluster int, x double, y double")


def _chosen_assignments(split: SplitPoints, sweep: Sweep) -> DataFrame:
    parts = [
        sweep.chosen[a].assign(split.test).withColumn("algorithm", F.lit(a)) for a in ALGORITHMS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _sizes(assigned: DataFrame) -> DataFrame:
    return count_by(assigned, ["algorithm", "cluster"], "test_rows").orderBy("algorithm", "cluster")


def _plot_points(assigned: DataFrame) -> DataFrame:
    return sample_per_group(assigned, ["algorithm", "cluster"], PLOT_POINTS, "id", PLOT_SEED).select(
        "algorithm", "cluster", "id", "x", "y"
    )


def _selection_table(spark: SparkSession, data_dir: str) -> str:
    # The settings are part of the folder name, so outputs of other settings
    # are never mistaken for these.
    settings = f"k{K_RANGE.start}-{K_RANGE.stop - 1}_seed{CLUSTER_SEED}_plot{PLOT_POINTS}"
    return f"{store.table_dir(spark, 'spatial_clusters', source=data_dir)}/{settings}"


def spatial_cluster_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clustering job over the current incidents with usable coordinates."""
    return select_clusters(geo_rows(spark, data_dir), data_dir)


def select_clusters(rows: DataFrame, source: str) -> DataFrame:
    """Sweep k over geo rows, score, choose, and write the chosen models' outputs.

    Writes, per chosen model, its centres, its test rows per cluster and up
    to 200 test points per cluster for plotting; returns the eight scores.
    The scores are written last and mark the run complete.  Outputs are kept
    under the name of the rows' ``source``.
    """
    spark = rows.sparkSession
    run = store.new_run_id()
    table = _selection_table(spark, source)
    with SplitPoints(rows) as split:
        sweep = run_sweep(split)
        assigned = _chosen_assignments(split, sweep)
        store.write_run(_centers_frame(spark, sweep), f"{table}/centers", run)
        store.write_run(_sizes(assigned), f"{table}/sizes", run)
        store.write_run(_plot_points(assigned), f"{table}/plot_points", run)
        path = store.write_run(_scores_frame(spark, sweep), f"{table}/scores", run)
    return spark.read.parquet(path)


def best_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k with the best held-out silhouette for each algorithm."""
    with SplitPoints(geo_rows(spark, data_dir)) as split:
        scores = _scores_frame(spark, run_sweep(split))
    return scores.where("chosen").select("algorithm", F.col("k").alias("best_k"), "silhouette")


def cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres of the chosen k-means and bisecting k-means models."""
    with SplitPoints(geo_rows(spark, data_dir)) as split:
        return _centers_frame(spark, run_sweep(split))


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out incidents per cluster of each chosen model."""
    with SplitPoints(geo_rows(spark, data_dir)) as split:
        return _sizes(_chosen_assignments(split, run_sweep(split)))


def sample_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 200 held-out points per cluster of each chosen model, for plots."""
    with SplitPoints(geo_rows(spark, data_dir)) as split:
        return _plot_points(_chosen_assignments(split, run_sweep(split)))


def _single_model(spark: SparkSession, data_dir: str, algorithm: str, k: int) -> DataFrame:
    with SplitPoints(geo_rows(spark, data_dir)) as split:
        fitted = FittedClustering.fit(algorithm, k, CLUSTER_SEED, split.train)
        return fitted.assign(split.test).select("id", "cluster", "center_x", "center_y")


def kmeans_clusters(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """k-means fitted on train; each test point with its nearest centre."""
    return _single_model(spark, data_dir, KMEANS, k)


def bisecting_kmeans_clusters(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Bisecting k-means fitted on train; each test point with its cluster."""
    return _single_model(spark, data_dir, BISECTING_KMEANS, k)


def cluster_type_mix(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """k-means over all report rows; incident types counted and shared per cluster."""
    rows = with_point_vector(report_rows(spark, data_dir, ["primary_type"])).select(
        "id", "primary_type", "features"
    )
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = FittedClustering.fit(KMEANS, k, CLUSTER_SEED, rows)
        counts = count_by(fitted.assign(rows), ["cluster", "primary_type"])
        per_cluster = Window.partitionBy("cluster")
        mix = counts.withColumn("share", F.col("incidents") / F.sum("incidents").over(per_cluster))
        return store.materialize(spark, mix, "cluster_type_mix", data_dir)
    finally:
        rows.unpersist()


def silhouette_fixed_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette per police district, districts as fixed clusters."""
    pts = geo_rows(spark, data_dir, ["district"]).where(F.col("district").isNotNull()).select(
        "district", F.col("x_coordinate").alias("x"), F.col("y_coordinate").alias("y")
    )
    pts = pts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scored = point_silhouettes(pts, "district")
        # Rounded to 12 decimals, so the result does not depend on the order
        # in which partitions are summed.
        out = scored.groupBy("district").agg(
            F.count(F.lit(1)).alias("points"),
            F.round(F.avg("silhouette"), 12).alias("mean_silhouette"),
        )
        return store.materialize(spark, out, "district_silhouette", data_dir)
    finally:
        pts.unpersist()


SILHOUETTE_FIXED_GROUPS_SQL = _WITH + """
, p AS (SELECT row_number() OVER () AS pid, district, x_coordinate AS x, y_coordinate AS y
        FROM geo_rows WHERE district IS NOT NULL),
g AS (SELECT district, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * x + y * y) AS q
      FROM p GROUP BY district),
d AS (SELECT p.district AS own, g.district AS other, g.n,
             (g.n * (p.x * p.x + p.y * p.y) - 2 * (p.x * g.sx + p.y * g.sy) + g.q) AS tot,
             p.pid
      FROM p JOIN g ON true),
per AS (SELECT own, pid,
               max(CASE WHEN other = own THEN n END) AS n_own,
               max(CASE WHEN other = own THEN tot END) AS tot_own,
               min(CASE WHEN other <> own THEN tot / n END) AS b
        FROM d GROUP BY own, pid),
s AS (SELECT own AS district,
             CASE WHEN b IS NULL THEN NULL
                  WHEN n_own <= 1 THEN 0.0
                  ELSE (b - tot_own / (n_own - 1)) / greatest(b, tot_own / (n_own - 1)) END AS s
      FROM per)
SELECT district, count(*)::BIGINT AS points, round(avg(s), 12) AS mean_silhouette
FROM s GROUP BY district
"""
