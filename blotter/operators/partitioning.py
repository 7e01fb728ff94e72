"""Partition counts for CPU-heavy work on few bytes.

A scan of a few files yields few partitions, and small shuffles are merged into
few, which leaves CPU-heavy work (parsing text lines with regular expressions,
simulations per group) on a handful of cores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt over the session's number of shuffle partitions: evenly, or by keys."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
