"""Map cells in which incidents cluster beyond chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.timeparse import parse_export_time
from blotter.operators.counts import count_by
from blotter.operators.nearby import finite_points, grid_cell
from blotter.plans.base import CURRENT_INCIDENTS_DUCKDB, EXPORT_TIME_DUCKDB, geo_rows

CELL_FEET = 1000
# z-score that chance exceeds in half a per cent of cells.
HOT_Z = 2.576


def _over_neighbours(cells: DataFrame, by: list[str], *sums: Column) -> DataFrame:
    """Sums over each cell and its eight neighbours, as what the nine hand over to it."""
    near = lambda c: F.explode(F.array(*[F.col(c) + d for d in (-1, 0, 1)])).alias(c)
    rest = [c for c in cells.columns if c not in ("cell_x", "cell_y")]
    handed = cells.select(near("cell_x"), "cell_y", *rest).select("cell_x", near("cell_y"), *rest)
    return handed.groupBy("cell_x", "cell_y", *by).agg(*sums)


def cell_scores(counts: DataFrame) -> DataFrame:
    """Local clustering of (cell_x, cell_y, year, incidents): ``z_score`` and ``hot``.

    The area is every cell with a row in any year; a cell's neighbourhood is
    compared with what the area's mean and spread of that year let expect.
    Returns all cells and years from the first to the last.
    """
    area = counts.select("cell_x", "cell_y").distinct()
    weights = _over_neighbours(area, [], F.count("*").alias("w")).join(area, ["cell_x", "cell_y"])
    size = area.agg(F.count("*").alias("n"))
    span = counts.agg(F.min("year").alias("first"), F.max("year").alias("last"))
    # One row each; mean and spread take the cells without a row in as zeros.
    years = span.select(F.explode(F.sequence("first", "last")).alias("year"))
    sums = counts.groupBy("year").agg(F.sum("incidents").alias("total"), F.sum(F.col("incidents") * F.col("incidents")).alias("squares"))
    moments = years.join(sums, "year", "left").fillna(0, ["total", "squares"]).join(F.broadcast(size)).select(
        "year", "n", (F.col("total") / F.col("n")).alias("mean"),
        (F.sqrt((F.col("n") * F.col("squares") - F.col("total") * F.col("total")).cast("double")) / F.col("n")).alias("spread"),
    )
    near = _over_neighbours(counts, ["year"], F.sum("incidents").alias("s"))
    grid = weights.join(F.broadcast(moments))  # a row per year
    found = grid.join(near, ["cell_x", "cell_y", "year"], "left").join(counts, ["cell_x", "cell_y", "year"], "left")
    n, w = F.col("n").cast("double"), F.col("w").cast("double")
    divisor = F.when(n > 1, F.col("spread") * F.sqrt((n * w - w * w) / F.nullif(n - 1, F.lit(0.0))))
    z = F.when(divisor > 0, (F.coalesce("s", F.lit(0)) - w * F.col("mean")) / divisor)
    return found.select("cell_x", "cell_y", "year", F.coalesce("incidents", F.lit(0)).alias("incidents"), z.alias("z_score")).withColumn(
        "hot", F.coalesce(F.col("z_score") >= HOT_Z, F.lit(False))
    )


def hot_spot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents, clustering score and verdict per 1,000-foot cell and year."""
    rows = finite_points(geo_rows(spark, data_dir, ["date"]))
    places = rows.select(
        grid_cell("x_coordinate", CELL_FEET).alias("cell_x"),
        grid_cell("y_coordinate", CELL_FEET).alias("cell_y"),
        F.year(parse_export_time("date")).alias("year"),
    ).where("year IS NOT NULL")
    return cell_scores(count_by(places, ["cell_x", "cell_y", "year"]))


HOT_SPOT_CELLS_SQL = "WITH " + CURRENT_INCIDENTS_DUCKDB + f"""
, p AS (SELECT floor(x_coordinate / 1000)::INTEGER AS cx, floor(y_coordinate / 1000)::INTEGER AS cy,
               year({EXPORT_TIME_DUCKDB.format(c='date')})::INTEGER AS y
        FROM geo_rows WHERE isfinite(x_coordinate) AND isfinite(y_coordinate) AND {EXPORT_TIME_DUCKDB.format(c='date')} IS NOT NULL),
area AS (SELECT DISTINCT cx, cy FROM p),
years AS (SELECT unnest(range(min(y), max(y) + 1))::INTEGER AS y FROM p),
grid AS (SELECT cx, cy, y, count(p.cx) AS c FROM (SELECT * FROM area CROSS JOIN years) LEFT JOIN p USING (cx, cy, y) GROUP BY ALL),
moments AS (SELECT y, count(*) AS n, avg(c) AS m, stddev_pop(c) AS s FROM grid GROUP BY y),
near AS (SELECT a.cx, a.cy, a.y, any_value(a.c) AS c, sum(b.c) AS s, count(*) AS w
         FROM grid a JOIN grid b ON a.y = b.y AND abs(a.cx - b.cx) <= 1 AND abs(a.cy - b.cy) <= 1 GROUP BY ALL),
z AS (SELECT cx, cy, y, c, CASE WHEN n > 1 AND moments.s > 0 AND n * w > w * w
             THEN (near.s - w * m) / (moments.s * sqrt((n * w - w * w) / (n - 1))) END AS z FROM near JOIN moments USING (y))
SELECT cx AS cell_x, cy AS cell_y, y AS year, c AS incidents, z AS z_score, coalesce(z >= 2.576, false) AS hot FROM z
"""
