"""Dense areas of the city, in whatever shape and number they have.

Incidents at one point are counted together.  Sums over small cells tell of nearly
all places whether they are dense; only those near the limit are compared with
the places around them.  Dense incidents in one cell of the
``LINK_FEET`` grid are always near enough to share a cluster; so clusters are
made of cells.  A dense incident has a fixed share of all incidents around it,
which bounds the number of such cells (some ten thousand for any input): their
links are put together on the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.nearby import finite_points, grid_cell, pairs_within
from blotter.operators.partitioning import spread
from blotter.plans.base import geo_rows
from blotter.sources import store

REACH_FEET = 500
# A cell of this width has no two points further apart than the reach.
LINK_FEET = 353
# Width of the small cells; multiples of it stay clear of the reach, so rounding can't matter.
SMALL_FEET = 99
# Distances computed together, to bound memory.
PAIRS_AT_ONCE = 500_000
# An incident is dense with one in so many of all incidents around it.
DENSE_ONE_IN = 1000


def least_linked(names: dict, links: list[tuple]) -> dict:
    """Smallest name among all that a key is linked with, directly or through others."""
    root = {key: key for key in names}

    def find(key):
        while root[key] != key:
            root[key] = root[root[key]]
            key = root[key]
        return key

    for a, b in links:
        a, b = find(a), find(b)
        if a != b:
            keep, gone = (a, b) if names[a] < names[b] else (b, a)
            root[gone] = keep
    return {key: names[find(key)] for key in names}


def _cells_around(cells: DataFrame) -> DataFrame:
    """Each small cell with the cells ``to_x``, ``to_y`` that can hold points within reach of its own.

    ``closest`` and ``furthest`` bound the squared distance of their points.
    """
    width = range(-REACH_FEET // SMALL_FEET - 1, REACH_FEET // SMALL_FEET + 2)
    square = lambda a, b: (a * a + b * b) * SMALL_FEET**2
    steps = [(i, j, square(max(abs(i) - 1, 0), max(abs(j) - 1, 0)), square(abs(i) + 1, abs(j) + 1)) for i in width for j in width]
    steps = [step for step in steps if step[2] <= REACH_FEET**2]
    steps = cells.sparkSession.createDataFrame(steps, "dx int, dy int, closest long, furthest long")
    to = {"to_x": F.col("small_x") + F.col("dx"), "to_y": F.col("small_y") + F.col("dy")}
    return cells.crossJoin(F.broadcast(steps)).withColumns(to).drop("dx", "dy")


def _count_near(points: DataFrame, spots: DataFrame) -> DataFrame:
    """``near``: how many of the incidents (``n`` a spot) lie within reach of each point."""
    own = {"at_x": grid_cell("x", REACH_FEET), "at_y": grid_cell("y", REACH_FEET)}
    points = points.withColumns(own)
    steps = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    around = points.select("at_x", "at_y").distinct().withColumn("dx", F.explode(steps)).withColumn("dy", F.explode(steps))
    around = around.select(F.col("at_x").alias("to_x"), F.col("at_y").alias("to_y"), (F.col("at_x") + F.col("dx")).alias("in_x"), (F.col("at_y") + F.col("dy")).alias("in_y"))
    # Columns of their own keep the two sides apart where the points are a part of the spots.
    spots = spots.select(*[F.col(c).alias(c) for c in ("x", "y", "n")], own["at_x"].alias("in_x"), own["at_y"].alias("in_y")).join(around, ["in_x", "in_y"])

    def count(points: pd.DataFrame, spots: pd.DataFrame) -> pd.DataFrame:
        x, y, n = (spots[c].to_numpy(float) for c in ("x", "y", "n"))
        near, rows = np.zeros(len(points), np.int64), max(1, PAIRS_AT_ONCE // max(1, len(spots)))
        for start in range(0, len(points), rows):
            some = points[start : start + rows]
            square = some.x.to_numpy()[:, None] - x
            square *= square
            dy = some.y.to_numpy()[:, None] - y
            dy *= dy
            square += dy
            near[start : start + rows] = (square <= REACH_FEET**2) @ n
        return points[["x", "y"]].assign(near=near)

    cells = spread(points, "at_x", "at_y").groupBy("at_x", "at_y").cogroup(spread(spots, "to_x", "to_y").groupBy("to_x", "to_y"))
    return cells.applyInPandas(count, "x double, y double, near long")


def _nearest(points: DataFrame, others: DataFrame) -> DataFrame:
    """Cluster of the nearest of ``others`` within reach of each point (ties: the smallest).

    A cell is left out if another is nearer to the point's cell with all its points.
    """
    small = {"small_x": grid_cell("x", SMALL_FEET), "small_y": grid_cell("y", SMALL_FEET)}
    points = points.withColumns(small)
    others = others.select(F.struct("x", "y", "cluster").alias("b"), small["small_x"].alias("to_x"), small["small_y"].alias("to_y"))
    near = _cells_around(others.select(F.col("to_x").alias("small_x"), F.col("to_y").alias("small_y")).distinct())
    near = near.select("closest", "furthest", F.col("small_x").alias("to_x"), F.col("small_y").alias("to_y"), F.col("to_x").alias("small_x"), F.col("to_y").alias("small_y"))
    met = near.join(points.select("small_x", "small_y").distinct(), ["small_x", "small_y"])
    cells = met.groupBy("small_x", "small_y").agg(F.min("furthest").alias("bound"), F.collect_list(F.struct("closest", "to_x", "to_y")).alias("to"))
    cells = cells.select("small_x", "small_y", F.explode(F.filter("to", lambda c: c["closest"] <= F.col("bound"))).alias("to"))
    pairs = points.join(cells.select("small_x", "small_y", "to.to_x", "to.to_y"), ["small_x", "small_y"]).join(others, ["to_x", "to_y"])
    dx, dy = F.col("x") - F.col("b.x"), F.col("y") - F.col("b.y")
    pairs = pairs.withColumn("square", dx * dx + dy * dy).where(F.col("square") <= REACH_FEET**2)
    return pairs.groupBy("x", "y").agg(F.min(F.struct("square", "b.cluster")).alias("best")).select("x", "y", "best.cluster")


def _linked_cells(pairs: DataFrame) -> list[tuple]:
    return [(tuple(r.a), tuple(r.b)) for r in pairs.where("a <> b").distinct().collect()]


def cluster_points(points: DataFrame, source: str) -> DataFrame:
    """Clusters of (id, x, y) rows: ``cluster`` and ``dense`` per row that is in one.

    ``source`` names where intermediate tables are kept.
    """
    spark = points.sparkSession
    spots = points.groupBy("x", "y").agg(F.count("*").alias("n"), F.min("id").alias("least_id"))
    spots = store.materialize(spark, spots, "density_spots", source).select("x", "y", "n", "least_id")
    total = spots.agg(F.sum("n")).first()[0] or 0
    spots = spots.withColumns({"small_x": grid_cell("x", SMALL_FEET), "small_y": grid_cell("y", SMALL_FEET)})
    sums = _cells_around(spots.groupBy("small_x", "small_y").agg(F.sum("n").alias("n")))
    surely = F.sum(F.when(F.col("furthest") <= REACH_FEET**2, F.col("n")).otherwise(0)) * DENSE_ONE_IN >= total
    sums = sums.groupBy(F.col("to_x").alias("small_x"), F.col("to_y").alias("small_y")).agg(
        F.when(surely, True).when(F.sum("n") * DENSE_ONE_IN < total, False).alias("dense")
    )
    known = store.materialize(spark, spots.join(sums, ["small_x", "small_y"]), "density_bounds", source)
    # Only places near the limit count their neighbours one by one.
    counted = _count_near(known.where("dense IS NULL").select("x", "y"), spots).select("x", "y", (F.col("near") * DENSE_ONE_IN >= total).alias("enough"))
    marked = known.join(counted, ["x", "y"], "left").withColumn("dense", F.coalesce("dense", "enough"))
    cell = {"cell_x": grid_cell("x", LINK_FEET), "cell_y": grid_cell("y", LINK_FEET)}
    marked = store.materialize(spark, marked.select("x", "y", "least_id", "dense").withColumns(cell), "density_marks", source)

    core = marked.where("dense").select("x", "y", "least_id", F.struct("cell_x", "cell_y").alias("cell"))
    point = F.struct("x", "y")
    sides = [F.col("x"), F.col("y"), F.col("x") + F.col("y"), F.col("x") - F.col("y")]
    outermost = F.array_distinct(F.array(*[pick(point, side) for side in sides for pick in (F.min_by, F.max_by)]))
    cells = core.groupBy("cell").agg(F.min("least_id").alias("name"), outermost.alias("outermost")).persist()
    names = {tuple(r.cell): r.name for r in cells.select("cell", "name").collect()}
    # Most cells are linked by their outermost points; all points are compared
    # only between near cells that these leave in different clusters.
    edge = cells.select("cell", F.explode("outermost").alias("p")).select("cell", "p.x", "p.y")
    links = _linked_cells(pairs_within(edge, edge, REACH_FEET).select(F.col("a.cell").alias("a"), F.col("b.cell").alias("b")))
    cells.unpersist()
    clusters = least_linked(names, links)
    steps = [(dx, dy) for dx in range(-2, 3) for dy in range(-2, 3)]
    open_pairs = [(c, o) for c in names for dx, dy in steps if (o := (c[0] + dx, c[1] + dy)) > c and o in names and clusters[o] != clusters[c]]
    if open_pairs:
        key = "struct<cell_x: int, cell_y: int>"
        pairs = F.broadcast(spark.createDataFrame(open_pairs, f"a {key}, b {key}"))
        ends = (core.select(F.col("cell").alias(e), F.col("x").alias(f"x_{e}"), F.col("y").alias(f"y_{e}")) for e in "ab")
        met = pairs.join(next(ends), "a").join(next(ends), "b")
        near = F.expr("(x_a - x_b) * (x_a - x_b) + (y_a - y_b) * (y_a - y_b)") <= REACH_FEET * REACH_FEET
        clusters = least_linked(names, links + _linked_cells(met.where(near).select("a", "b")))
    rows = [(cell, cluster) for cell, cluster in clusters.items()]
    known = F.broadcast(spark.createDataFrame(rows, "cell struct<cell_x: int, cell_y: int>, cluster long"))
    named = core.join(known, "cell").select("x", "y", "cluster", F.lit(True).alias("dense"))

    # Others join the cluster of the nearest dense point, if one is near.
    nearest = _nearest(marked.where("NOT dense").select("x", "y"), named.select("x", "y", "cluster"))
    placed = named.select("x", "y", "cluster", "dense").union(nearest.withColumn("dense", F.lit(False)))
    return points.join(placed, ["x", "y"]).select("id", "cluster", "dense")


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents in dense areas with their cluster, named by its smallest dense incident.

    An incident is dense if at least a thousandth of all lie within 500 feet.
    Dense incidents with steps of at most 500 feet between them share a
    cluster; an incident that is near one joins the nearest.
    """
    rows = finite_points(geo_rows(spark, data_dir))
    return cluster_points(rows.select("id", F.col("x_coordinate").alias("x"), F.col("y_coordinate").alias("y")), data_dir)
