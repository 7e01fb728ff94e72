"""Near repeats: how often burglaries follow each other closely in place and time.

Pairs are found by a join on cells of 1,000 feet and 57 days: a burglary looks
only into its own and the adjoining cells.  Burglaries at one point on one day
are counted together first, so an address with many of them stays one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.timeparse import parse_export_time
from blotter.operators.counts import count_by
from blotter.plans.base import CURRENT_INCIDENTS_DUCKDB, EXPORT_TIME_DUCKDB, geo_rows

BURGLARY = "BURGLARY"
# Upper bounds of the distance bands, in feet, and the last week counted.
BANDS = [0, 500, 1000]
WEEKS = 8


def close_pairs(points: DataFrame) -> DataFrame:
    """(max_feet, week, pairs) of points ``x``, ``y``, ``day`` (a day number)."""
    reach, days = BANDS[-1], 7 * WEEKS
    spots = count_by(points, ["x", "y", "day"], "n").select(
        "x", "y", "day", "n",
        F.floor(F.col("x") / reach).alias("cell_x"),
        F.floor(F.col("y") / reach).alias("cell_y"),
        F.floor(F.col("day") / (days + 1)).alias("cell_t"),
    )
    steps = lambda column, *by: F.explode(F.array(*[F.col(column) + d for d in by])).alias(column)
    earlier = spots.select(F.struct("day", "x", "y").alias("a"), F.col("n").alias("n_a"), "cell_x", "cell_y", "cell_t")
    earlier = earlier.select("a", "n_a", steps("cell_x", -1, 0, 1), "cell_y", "cell_t")
    earlier = earlier.select("a", "n_a", "cell_x", steps("cell_y", -1, 0, 1), "cell_t")
    earlier = earlier.select("a", "n_a", "cell_x", "cell_y", steps("cell_t", 0, 1))
    later = spots.select(F.struct("day", "x", "y").alias("b"), F.col("n").alias("n_b"), "cell_x", "cell_y", "cell_t")
    dx, dy = F.col("a.x") - F.col("b.x"), F.col("a.y") - F.col("b.y")
    apart = earlier.join(later, ["cell_x", "cell_y", "cell_t"]).where("a < b").select(
        (dx * dx + dy * dy).alias("square"),
        (F.col("b.day") - F.col("a.day")).alias("days"),
        (F.col("n_a") * F.col("n_b")).alias("pairs"),
    )
    together = spots.where("n > 1").select(
        F.lit(0.0).alias("square"), F.lit(0).alias("days"), F.expr("n * (n - 1) div 2").alias("pairs")
    )
    band = F.coalesce(*[F.when(F.col("square") <= b * b, b) for b in BANDS])
    near = apart.unionByName(together).where((F.col("days") <= days) & (F.col("square") <= reach * reach))
    return near.groupBy(band.alias("max_feet"), F.ceil(F.col("days") / 7).cast("int").alias("week")).agg(
        F.sum("pairs").alias("pairs")
    )


def near_repeat_burglaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of burglaries per distance band and weeks apart, zeros included.

    Geo rows of current incidents of type ``BURGLARY`` whose date parses.
    Week 0 is the same day, week 1 one to seven days apart, and so on.
    """
    rows = geo_rows(spark, data_dir, ["primary_type", "date"]).where(F.col("primary_type") == BURGLARY)
    points = rows.select(
        F.col("x_coordinate").alias("x"),
        F.col("y_coordinate").alias("y"),
        F.unix_date(F.to_date(parse_export_time("date"))).alias("day"),
    ).where("day IS NOT NULL")
    # The table of bands and weeks has 27 cells whatever the data size.
    cells = spark.range(1).select(F.explode(F.lit(BANDS)).alias("max_feet"))
    cells = cells.select("max_feet", F.explode(F.sequence(F.lit(0), F.lit(WEEKS))).alias("week"))
    found = cells.join(close_pairs(points), ["max_feet", "week"], "left")
    return found.select("max_feet", "week", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"))


NEAR_REPEAT_BURGLARIES_SQL = "WITH " + CURRENT_INCIDENTS_DUCKDB + f"""
, p AS (SELECT id, x_coordinate AS x, y_coordinate AS y, CAST({EXPORT_TIME_DUCKDB.format(c='date')} AS DATE) AS day
        FROM geo_rows WHERE primary_type = 'BURGLARY' AND {EXPORT_TIME_DUCKDB.format(c='date')} IS NOT NULL),
d AS (SELECT sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS feet, abs(date_diff('day', a.day, b.day)) AS days
      FROM p a JOIN p b ON a.id < b.id),
c AS (SELECT CASE WHEN feet = 0 THEN 0 WHEN feet <= 500 THEN 500 ELSE 1000 END AS max_feet,
             ceil(days / 7)::INTEGER AS week, count(*) AS n
      FROM d WHERE feet <= 1000 AND days <= 56 GROUP BY ALL)
SELECT f::INTEGER AS max_feet, w::INTEGER AS week, coalesce(n, 0)::BIGINT AS pairs
FROM (SELECT unnest([0, 500, 1000]) AS f) CROSS JOIN range(0, 9) t(w)
LEFT JOIN c ON c.max_feet = f AND c.week = w
"""
