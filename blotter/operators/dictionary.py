"""Dense code dictionaries for category columns.

Codes run 0..n-1 per column in ascending order of the exact text (Spark
compares strings by UTF-8 bytes, which is code-point order), so the same
values always get the same codes, whatever the input order or partitioning.

A dictionary has one row per distinct value; it is meant for categories,
not identifiers.  Encoding joins it to the rows without a broadcast hint:
adaptive execution broadcasts it only after measuring it, and shuffles
otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, code, incidents) for each column and distinct value."""
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in columns
                ]
            )
        ).alias("_e")
    ).select("_e.*")
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("incidents"))
    order = Window.partitionBy("column_name").orderBy("value")
    return counts.select(
        "column_name",
        "value",
        (F.row_number().over(order) - 1).cast("int").alias("code"),
        "incidents",
    )


def encode(df: DataFrame, dictionaries: DataFrame, column: str, code_name: str) -> DataFrame:
    """Add ``code_name`` holding the code of ``column`` from ``dictionaries``."""
    codes = dictionaries.where(F.col("column_name") == column).select(
        F.col("value").alias("_value"), F.col("code").alias(code_name)
    )
    return df.join(codes, F.col(column) == F.col("_value"), "left").drop("_value")
