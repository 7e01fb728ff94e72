"""Intermediate tables in the shared folder that the cluster names.

Writing a table cuts the lineage: if executors are lost later, Spark reads
the table again instead of redoing the work before it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.store import shuffles_released


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; a local run without one gets a new folder.

    On a cluster the setting is needed, since executors don't share local folders.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


class Scratch:
    """Tables of one run, each written to a new folder."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.root = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
        self.made: list[str] = []

    def path(self, name: str) -> str:
        path = f"{self.root}/{len(self.made)}-{name}"
        self.made.append(path)
        return path

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = self.path(name)
        with shuffles_released(self.spark):
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, keep: int = 0) -> None:
        """Delete this run's tables but the last ``keep``."""
        done, self.made = self.made[: len(self.made) - keep], self.made[len(self.made) - keep :]
        for path in done:
            target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def spread_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on a key whose rows may be very unevenly spread.

    Spark splits crowded partitions of exchanges that it made for the join, but
    not those of an aggregation by the same key.  A hash of the key as a second
    join column makes it exchange both sides for the join.
    """
    left, right = (df.withColumn("_spread", F.xxhash64(key)) for df in (left, right))
    return left.join(right, [key, "_spread"]).drop("_spread")
