"""Grouped counts and shares.

Counts are one hash aggregation with a partial (map-side) step, so even a
key holding a third of all rows reaches the shuffle as one row per input
partition.  Totals for shares are scalar subqueries over the aggregated
result, never a window over the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "incidents") -> DataFrame:
    """Rows per key combination; a NULL key forms its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def total_of(df: DataFrame, column: str) -> Column:
    """Sum of ``column`` over ``df`` as a scalar subquery column."""
    return df.select(F.sum(column)).scalar()


def with_share(counts: DataFrame, count_col: str = "incidents", name: str = "share") -> DataFrame:
    """Add each group's share of the summed counts."""
    return counts.withColumn(name, F.col(count_col) / total_of(counts, count_col))
