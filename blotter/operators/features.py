"""Classifier features: the 13 categorical features and their frequency indices.

Every feature is treated as a category, numbers included, and indexed by
descending frequency with ties broken by the value's text (so ``'10'``
precedes ``'2'``).  The indices are used as magnitudes, with no one-hot
step.  Values are compared as text: numbers in plain decimal, flags as
``'true'``/``'false'``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The classifier features, in vector order.
FEATURES = [
    "location_description",
    "arrest",
    "domestic",
    "beat",
    "district",
    "ward",
    "community_area",
    "fbi_code",
    "hour",
    "day_of_week",
    "month_of_year",
    "day_of_month",
    "day_number",
]
LABEL = "primary_type"


def stack_as_text(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """One (feature, value) row per input row and feature; value as text."""
    return df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value"))
                    for f in features
                ]
            )
        ).alias("_e")
    ).select("_e.*")


def level_counts(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """(feature, level_count): distinct values per feature, NULL one level."""
    levels = stack_as_text(df, features).distinct()
    return levels.groupBy("feature").agg(F.count(F.lit(1)).alias("level_count"))


def approx_level_counts(
    df: DataFrame, features: Sequence[str] = FEATURES, lg_nominal_entries: int = 14
) -> DataFrame:
    """(feature, level_count) estimated with theta sketches in one pass.

    A theta sketch keeps exact hashes until it holds ``2**lg_nominal_entries``
    distinct values, so small counts are exact; above that the relative
    standard error is about ``1 / sqrt(2**lg_nominal_entries)`` (0.8% at 14).
    The sketches merge map-side, so no row is shuffled.  NULL, which the
    sketch skips, adds one level when present.
    """
    aggs = []
    for f in features:
        text = F.col(f).cast("string")
        aggs.append(
            F.theta_sketch_estimate(F.theta_sketch_agg(text, lg_nominal_entries)).alias(f"{f}__n")
        )
        aggs.append((F.count(F.lit(1)) > F.count(text)).alias(f"{f}__null"))
    one_row = df.agg(*aggs)
    return one_row.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("feature"),
                        (F.col(f"{f}__n") + F.col(f"{f}__null").cast("long"))
                        .cast("long")
                        .alias("level_count"),
                    )
                    for f in features
                ]
            )
        ).alias("_e")
    ).select("_e.*")


def frequency_index(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """(feature, value, rows, index): 0-based rank by rows desc, value text asc."""
    counts = stack_as_text(df, features).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("rows")
    )
    order = Window.partitionBy("feature").orderBy(F.desc("rows"), "value")
    return counts.withColumn("index", (F.row_number().over(order) - 1).cast("double"))
