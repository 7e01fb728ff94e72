"""Places where incidents have surged in the last weeks beyond what chance explains.

Circles of many sizes are scanned over the last weeks of the year's incidents.
A circle's share of the year tells how many incidents to expect in those weeks;
the score is how much better its own rate explains what was found.  Chance is
measured by shuffling the days among all incidents and scanning again.

Tiles of the city are scanned side by side, each with the places around it.
The shuffled days are first dealt to tiles and then, within a tile, to incidents,
from a seed of the tile: neighbours that look at a tile see the same shuffle.
Only the incidents that get a day of the last weeks are drawn and counted.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.timeparse import parse_export_time
from blotter.operators.nearby import finite_points, grid_cell
from blotter.operators.partitioning import spread
from blotter.plans.base import geo_rows
from blotter.plans.hot_spots import CELL_FEET
from blotter.sources import store

RADII = np.arange(1000, 10001, 1000)
# No circle reaches further than into the tiles next to that of its centre.
TILE_FEET = int(RADII[-1])
WEEKS = 8
YEAR_DAYS = 364
# Probabilities are then off by 0.016 (one standard error) at most.
SHUFFLES = 1000
# Incidents whose circles are looked up together, to bound memory.
COUNTED_AT_ONCE = 20_000
# Scores that differ less are ties.
DECIMALS = 9

# Incidents of the last week, the one before and so on, and of the rest of the year.
COUNTS = [f"week_{k}" for k in range(WEEKS)] + ["earlier"]
CIRCLE = "x double, y double, radius int, weeks int, incidents long, expected double, score double"


def deal_weeks(sizes: np.ndarray, weeks: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """How many incidents of each week fall to groups of these sizes if days are shuffled.

    ``weeks`` holds what there is to deal, a row per shuffle; the result has
    such a table per group.
    """
    left, dealt = weeks.astype(np.int64), np.zeros((len(sizes), *weeks.shape), np.int64)
    for group, size in zip(dealt, sizes):
        missing, others = np.full(len(left), size), left.sum(axis=1)
        for week in range(left.shape[1]):
            others = others - left[:, week]
            group[:, week] = rng.hypergeometric(left[:, week], others, missing)
            missing = missing - group[:, week]
        left -= group
    return dealt


def surge_scores(found: np.ndarray, expected: np.ndarray, total: int) -> np.ndarray:
    """Score of each count against what was expected, of ``total`` incidents; -inf without a surge."""
    with np.errstate(divide="ignore", invalid="ignore"):
        inside = found * np.log(found / expected)
        outside = np.where(found < total, (total - found) * np.log((total - found) / (total - expected)), 0.0)
    # Both are fractions of the total, so a smaller difference is a rounding error.
    return np.where(found - expected > 0.5 / total, np.round(inside + outside, DECIMALS), -np.inf)


def without_overlaps(circles: pd.DataFrame) -> pd.DataFrame:
    """Circles by falling score, without those that overlap an earlier one."""
    order = ["score", "radius", "weeks", "x", "y"]
    left, taken = circles.sort_values(order, ascending=[False, True, True, True, True]), []
    while len(left):
        best = left.iloc[0]
        taken.append(best.name)
        left = left[(left.x - best.x) ** 2 + (left.y - best.y) ** 2 > (left.radius + best.radius) ** 2]
    return circles.loc[taken]


def _best_circles(x: float, y: float, found: np.ndarray, expected: np.ndarray, scores: np.ndarray) -> list[tuple]:
    """Circles around one centre that no smaller one with as high a score rules out."""
    rows, best = [], -np.inf
    for i, radius in enumerate(RADII):
        week = int(scores[i].argmax())
        if scores[i, week] > best:
            best = scores[i, week]
            rows.append((0, x, y, int(radius), week + 1, int(found[i, week]), expected[i, week], best))
    return rows


def surging_circles(incidents: DataFrame, source: str) -> DataFrame:
    """Circles in which (x, y, day) rows surged, none overlapping a better one.

    ``source`` names where intermediate tables are kept.  Incidents at one point
    are counted together, so a tile holds as many rows as it has places; what
    reaches the driver follows the area.  The year may have up to a billion
    incidents, the most that can be dealt at random.
    """
    spark = incidents.sparkSession
    last = incidents.agg(F.max("day").alias("last"))
    age = F.date_diff("last", "day")
    year = incidents.join(F.broadcast(last)).where(age < YEAR_DAYS).withColumn("week", F.least(F.floor(age / 7), F.lit(WEEKS)))
    places = year.groupBy("x", "y").agg(*[F.count_if(F.col("week") == k).alias(c) for k, c in enumerate(COUNTS)])
    places = store.materialize(spark, places, "surge_places", source).select(
        "x", "y", *COUNTS, grid_cell("x", TILE_FEET).alias("home_x"), grid_cell("y", TILE_FEET).alias("home_y")
    )
    homes = places.groupBy("home_x", "home_y").agg(*[F.sum(c).alias(c) for c in COUNTS]).orderBy("home_x", "home_y").toPandas()
    if homes.empty:
        return spark.createDataFrame([], CIRCLE + ", p_value double")
    weeks = homes[COUNTS].to_numpy().sum(axis=0)
    total, recent = int(weeks.sum()), weeks[:WEEKS].cumsum()
    dealt = deal_weeks(homes[COUNTS].sum(axis=1).to_numpy(), np.tile(weeks, (SHUFFLES, 1)), np.random.default_rng(WEEKS))
    shares = dict(zip(zip(homes.home_x, homes.home_y), dealt))

    def scan(near: pd.DataFrame) -> pd.DataFrame:
        """A tile's best circles as run 0, and the best score of each shuffle as runs 1 and up."""
        near = near.sort_values(["x", "y"], ignore_index=True)
        own = near[(near.home_x == near.tile_x) & (near.home_y == near.tile_y)]
        cells = np.unique(np.floor(own[["x", "y"]].to_numpy() / CELL_FEET), axis=0)
        centres = (cells + 0.5) * CELL_FEET
        columns = ["run", "x", "y", "radius", "weeks", "incidents", "expected", "score"]
        if not len(centres):
            return pd.DataFrame([], columns=columns)
        counts = near[COUNTS].to_numpy()
        sizes = counts.sum(axis=1)
        # Where an incident counts, for each place and centre: the smallest circle that holds it, or none.
        slots = np.empty((len(near), len(centres)), np.int32)
        year = np.empty((len(centres), len(RADII)))
        for i, (x, y) in enumerate(centres):
            circle = np.searchsorted(RADII**2.0, (near.x.to_numpy() - x) ** 2 + (near.y.to_numpy() - y) ** 2)
            slots[:, i] = (i * (len(RADII) + 1) + circle) * WEEKS
            year[i] = np.bincount(circle, sizes, len(RADII) + 1)[:-1].cumsum()
        expected = year[:, :, None] * recent / total

        def count(at: np.ndarray, week: np.ndarray) -> np.ndarray:
            """Incidents at these places and weeks by centre, radius and number of weeks."""
            found = np.zeros(len(centres) * (len(RADII) + 1) * WEEKS, np.int64)
            for start in range(0, len(at), COUNTED_AT_ONCE):
                part = slice(start, start + COUNTED_AT_ONCE)
                found += np.bincount((slots[at[part]] + week[part, None]).ravel(), minlength=len(found))
            return found.reshape(len(centres), -1, WEEKS)[:, :-1].cumsum(axis=1).cumsum(axis=2)

        at, week = np.nonzero(counts[:, :WEEKS])
        times = counts[at, week]
        found = count(np.repeat(at, times), np.repeat(week, times))
        scores = surge_scores(found, expected, total)
        rows = [row for (x, y), *one in zip(centres, found, expected, scores) for row in _best_circles(x, y, *one)]

        homes = {home: np.repeat(at, sizes[at]) for home, at in near.groupby(["home_x", "home_y"]).indices.items()}
        rngs = {home: np.random.default_rng([int(i) % 2**32 for i in home]) for home in homes}
        for run in range(SHUFFLES):
            dealt = [shares[home][run, :WEEKS] for home in homes]
            at = [own[rngs[home].choice(len(own), share.sum(), replace=False)] for (home, own), share in zip(homes.items(), dealt)]
            week = [np.repeat(np.arange(WEEKS), share) for share in dealt]
            best = surge_scores(count(np.concatenate(at), np.concatenate(week)), expected, total).max()
            rows.append((run + 1, None, None, None, None, None, None, best))
        return pd.DataFrame(rows, columns=columns).astype({"radius": "Int32", "weeks": "Int32", "incidents": "Int64"})

    around = lambda c: F.explode(F.array(*[F.col(f"home_{c}") + d for d in (-1, 0, 1)])).alias(f"tile_{c}")
    near = places.select("*", around("x")).select("*", around("y"))
    tiles = spread(near, "tile_x", "tile_y").groupBy("tile_x", "tile_y")
    scanned = store.materialize(spark, tiles.applyInPandas(scan, "run int, " + CIRCLE), "surge_scans", source)
    chance = scanned.where("run > 0").groupBy("run").agg(F.max("score").alias("score")).toPandas().score.to_numpy()
    circles = without_overlaps(scanned.where("run = 0").select(*[c.split()[0] for c in CIRCLE.split(", ")]).toPandas())
    circles["p_value"] = [(1 + int((chance >= score).sum())) / (1 + SHUFFLES) for score in circles.score]
    return spark.createDataFrame(circles.astype(object).values.tolist(), CIRCLE + ", p_value double")


def emerging_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where incidents have surged, how far and for how long, and how likely chance does as much.

    Covers the 52 weeks up to the latest incident: circles of 1,000 to 10,000
    feet around cells with incidents, over the last one to eight weeks.
    """
    rows = finite_points(geo_rows(spark, data_dir, ["date"]))
    day = F.to_date(parse_export_time("date"))
    days = rows.select(F.col("x_coordinate").alias("x"), F.col("y_coordinate").alias("y"), day.alias("day"))
    return surging_circles(days.where("day IS NOT NULL"), data_dir)
