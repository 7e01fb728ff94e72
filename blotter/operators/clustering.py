"""Spatial clustering helpers: fitting, stable cluster numbers, silhouettes.

Cluster numbers from a fit are arbitrary and can change with partitioning,
so models are renumbered 0..k-1 by centre x, then y.  Centres are
model-sized (k rows) and travel to the executors inside the expressions
that use them.

The silhouette with squared Euclidean distance has a closed form from
per-cluster statistics: the mean squared distance from a point p to the
points of cluster C is ``|p - mean_C|^2 + var_C`` (var_C being the summed
per-axis population variance of C).  So every point is scored against every
cluster in one pass over the points, with no pairwise join; only the
per-cluster statistics (one row per cluster) are gathered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names of the two clustering algorithms.
KMEANS = "kmeans"
BISECTING_KMEANS = "bisecting_kmeans"



def make_clusterer(algorithm: str, k: int, seed: int):
    """k-means (20 rounds, tolerance 1e-4) or bisecting k-means (20 rounds per split)."""
    if algorithm == KMEANS:
        return KMeans(k=k, seed=seed, maxIter=20, tol=1e-4, featuresCol="features",
                      predictionCol="_raw_cluster")
    if algorithm == BISECTING_KMEANS:
        return BisectingKMeans(k=k, seed=seed, maxIter=20, minDivisibleClusterSize=1.0,
                               featuresCol="features", predictionCol="_raw_cluster")
    raise ValueError(f"unknown clustering algorithm {algorithm!r}")


@dataclass
class FittedClustering:
    """A fitted model with its centres in stable order.

    Without training points there is no model and no centre, and no point is
    assigned.
    """

    algorithm: str
    k: int
    model: object | None
    centers: list[tuple[float, float]]  # renumbered: index = cluster number
    order: list[int]  # order[raw] = renumbered cluster

    @classmethod
    def fit(cls, algorithm: str, k: int, seed: int, train: DataFrame) -> "FittedClustering":
        return cls.of_model(algorithm, k, make_clusterer(algorithm, k, seed).fit(train))

    @classmethod
    def of_model(cls, algorithm: str, k: int, model: object) -> "FittedClustering":
        raw = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
        ranked = sorted(range(len(raw)), key=lambda i: (raw[i][0], raw[i][1]))
        order = [0] * len(raw)
        for new, old in enumerate(ranked):
            order[old] = new
        return cls(algorithm, k, model, [raw[i] for i in ranked], order)

    def assign(self, points: DataFrame) -> DataFrame:
        """Add ``cluster`` (renumbered), ``center_x`` and ``center_y``."""
        if self.model is None:
            none = {"cluster": "int", "center_x": "double", "center_y": "double"}
            return points.where("false").withColumns({c: F.lit(None).cast(t) for c, t in none.items()})
        raw = self.model.transform(points)
        cluster = F.element_at(F.array(*[F.lit(o) for o in self.order]),
                               F.col("_raw_cluster").cast("int") + 1)
        xs = F.array(*[F.lit(c[0]) for c in self.centers])
        ys = F.array(*[F.lit(c[1]) for c in self.centers])
        return (
            raw.withColumn("cluster", cluster.cast("int"))
            .withColumn("center_x", F.element_at(xs, F.col("cluster") + 1))
            .withColumn("center_y", F.element_at(ys, F.col("cluster") + 1))
            .drop("_raw_cluster")
        )


def silhouette(assigned: DataFrame, cluster_col: str = "cluster") -> float | None:
    """Mean silhouette (squared Euclidean) of assigned points; None below two clusters."""
    used = assigned.select(F.count_distinct(cluster_col)).first()[0]
    if used is None or used < 2:
        return None
    evaluator = ClusteringEvaluator(
        featuresCol="features",
        predictionCol=cluster_col,
        metricName="silhouette",
        distanceMeasure="squaredEuclidean",
    )
    return float(evaluator.evaluate(assigned.withColumn(cluster_col, F.col(cluster_col).cast("double"))))


def group_statistics(points: DataFrame, group: str, x: str = "x", y: str = "y") -> DataFrame:
    """(group, n, mean_x, mean_y, var): one row per group."""
    return points.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        (F.var_pop(x) + F.var_pop(y)).alias("var"),
    )


def _mean_sq_dist(px: Column, py: Column, s: Column) -> Column:
    dx = px - s["mean_x"]
    dy = py - s["mean_y"]
    return dx * dx + dy * dy + s["var"]


def point_silhouettes(points: DataFrame, group: str, x: str = "x", y: str = "y") -> DataFrame:
    """Add ``silhouette`` per point with ``group`` as fixed clusters.

    a = mean squared distance to the other points of its group; b = the
    smallest mean squared distance to another group's points;
    s = (b - a) / max(a, b), 0 for a point alone in its group, NULL when
    there is only one group.
    """
    stats = group_statistics(points, group, x, y)
    # One row holding the statistics of all groups, attached to every point.
    table = F.col("_groups")
    points = points.withColumn(
        "_groups",
        stats.agg(F.collect_list(F.struct(F.col(group).alias("g"), "n", "mean_x", "mean_y", "var"))).scalar(),
    )
    px, py, g = F.col(x), F.col(y), F.col(group)
    own = F.filter(table, lambda s: s["g"] == g)[0]
    others = F.filter(table, lambda s: s["g"] != g)
    a = own["n"] / (own["n"] - 1) * _mean_sq_dist(px, py, own)
    b = F.array_min(F.transform(others, lambda s: _mean_sq_dist(px, py, s)))
    s = F.when(own["n"] <= 1, F.lit(0.0)).otherwise(
        F.when(F.greatest(a, b) > 0, (b - a) / F.greatest(a, b)).otherwise(F.lit(0.0))
    )
    return points.withColumn("silhouette", F.when(F.size(others) > 0, s)).drop("_groups")
