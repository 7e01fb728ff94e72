"""Repeatable random choices keyed by a hash of the row key.

Every random step here draws a uniform number in [0, 1) from
``xxhash64(seed, key)``.  Unlike ``randomSplit`` or ``sample``, the draw
does not depend on partitioning, row order or retries, so a split or sample
is the same on every run and on every cluster.  Different seeds give
independent draws; use different seeds for a sample and a split.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MANTISSA = 1 << 53


def unit_draw(seed: int, *key: str | Column) -> Column:
    """Uniform draw in [0, 1) from the seed and the key columns."""
    cols = [F.col(k) if isinstance(k, str) else k for k in key]
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(_MANTISSA)).cast("double") / float(_MANTISSA)).alias("_draw")


def split_label(
    seed: int, key: str | Column, train_fraction: float = 0.8, names: Sequence[str] = ("train", "test")
) -> Column:
    """'train' with probability ``train_fraction``, else 'test', per key."""
    return F.when(unit_draw(seed, key) < train_fraction, names[0]).otherwise(names[1])


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Each row independently with probability ``fraction``."""
    return df.where(unit_draw(seed, key) < fraction)


def smallest_draws(keys: DataFrame, n: int, key: str, seed: int) -> Column | None:
    """Condition met by the ``n`` keys with the smallest draws (ties by key).

    ``keys`` has one row per key; None if it has no more than ``n``.  Counting
    the draws below a range around the n-th leaves a short range to be
    sorted, whatever ``n`` is.
    """
    total = keys.count()
    if total <= n:
        return None
    drawn = keys.select(key, unit_draw(seed, key).alias("_draw"))
    p = n / total
    margin = 6.0 * math.sqrt(p * (1.0 - p) / total) + 10.0 / total
    while True:
        below = drawn.where(F.col("_draw") < p - margin).count()
        last = (
            drawn.where(F.col("_draw").between(p - margin, p + margin))
            .orderBy("_draw", key).limit(n - below).orderBy(F.desc("_draw"), F.desc(key)).limit(1)
            .agg(F.first("_draw"), F.first(key), F.count("*"))
        ) if below < n else None
        found = last.first() if last is not None else None
        if found and found[2] and drawn.where(F.col("_draw") <= p + margin).count() >= n:
            draw = unit_draw(seed, key)
            return (draw < found[0]) | ((draw == found[0]) & (F.col(key) <= found[1]))
        margin *= 2


def exact_sample(df: DataFrame, n: int, key: str, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows with distinct keys, every subset of that size equally likely."""
    chosen = smallest_draws(df.select(key), n, key, seed)
    return df if chosen is None else df.where(chosen)


def sample_per_group(
    df: DataFrame, groups: Sequence[str], n: int, key: str, seed: int
) -> DataFrame:
    """At most ``n`` rows per group, chosen by seeded draw (ties by key).

    The rank filter becomes a window group limit, which keeps at most ``n``
    rows per group in each task before the shuffle.
    """
    w = Window.partitionBy(*groups).orderBy("_draw", key)
    return (
        df.withColumn("_draw", unit_draw(seed, key))
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= n)
        .drop("_draw", "_rank")
    )
