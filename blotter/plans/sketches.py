"""Bounded-memory estimates: heavy hitters, percentiles and sampled shares.

These answer questions whose exact answers need a full group-by or sort
with estimates computed in one pass, from summaries that merge map-side and
have a fixed size whatever the input size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.counts import count_by, with_share
from blotter.operators.sampling import bernoulli_sample
from blotter.plans.base import report_rows, with_occurrence

# Share of report rows a kind of place must hold to be reported.
HEAVY_HITTER_SHARE = 0.01
# The frequent-items sketch overcounts by at most about 3.5 / tracked of the
# rows; it tracks enough items to keep that below a twentieth of the share.
HEAVY_HITTER_TRACKED_PER_SHARE = 70

# Percentiles of daily counts and the rank accuracy of their sketch
# (relative rank error 1 / accuracy).
DAILY_PERCENTILES = [0.5, 0.9, 0.99]
PERCENTILE_ACCURACY = 10_000

# Sampling fraction and seed of the sampled type shares.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 1001


def heavy_hitters(df: DataFrame, column: str, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Values of ``column`` holding at least ``share`` of rows, with estimated counts.

    One aggregation builds a frequent-items sketch of fixed size and counts
    the rows; estimates never undercount, so every value at or above the
    share is kept, and the overcount is bounded by the sketch error.
    """
    tracked = 2 ** math.ceil(math.log2(HEAVY_HITTER_TRACKED_PER_SHARE / share))
    # No more values than this can reach the share, overcount included.
    returned = min(tracked, math.ceil(1 / (0.95 * share)) + 1)
    summary = df.agg(
        F.call_function(
            "approx_top_k", F.col(column), F.lit(returned), F.lit(tracked)
        ).alias("_top"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return (
        summary.select(F.explode("_top").alias("_t"), "_rows")
        .where(F.col("_t.count") >= F.lit(share) * F.col("_rows"))
        .select(
            F.col("_t.item").alias(column),
            F.col("_t.count").cast("long").alias("estimated_incidents"),
        )
    )


def approx_location_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kinds of place holding at least 1% of report rows, in one bounded pass."""
    return heavy_hitters(report_rows(spark, data_dir), "location_description")


def daily_count_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles (50, 90, 99) of each type's daily counts, over days it occurs."""
    rows = with_occurrence(report_rows(spark, data_dir, ["date", "primary_type"])).where(
        F.col("occurred_at").isNotNull()
    )
    daily = count_by(rows.withColumn("day", F.to_date("occurred_at")), ["primary_type", "day"])
    pct = F.percentile_approx("incidents", DAILY_PERCENTILES, PERCENTILE_ACCURACY)
    return daily.groupBy("primary_type").agg(
        F.count(F.lit(1)).alias("days"), pct.alias("_p")
    ).select(
        "primary_type",
        "days",
        F.col("_p")[0].cast("long").alias("p50"),
        F.col("_p")[1].cast("long").alias("p90"),
        F.col("_p")[2].cast("long").alias("p99"),
    )


def sampled_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type shares estimated from a repeatable 1% Bernoulli sample of report rows."""
    sample = bernoulli_sample(
        report_rows(spark, data_dir, ["primary_type"]), "id", SAMPLE_FRACTION, SAMPLE_SEED
    )
    shares = with_share(count_by(sample, ["primary_type"], "sample_rows"), "sample_rows")
    return shares.select("primary_type", "sample_rows", "share")
