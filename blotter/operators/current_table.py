"""A stored current-incident table that merges batches of versions by id.

The table keeps one row per id, its latest version.  It is stored as
Parquet, hash-partitioned by id into ``buckets`` and copy-on-write per
bucket: a merge rewrites only the buckets whose rows change, as a new run
folder ``run_id=<id>/bucket=<b>``.  A bucket's current rows are those of the
newest committed run holding it.  Nothing is ever deleted, so an interrupted
merge leaves an uncommitted run that readers skip.

A batch version replaces the stored row when its ``updated_on`` is later
(the same order as ``latest_versions``); new ids are inserted; nothing is
removed.  Merging is idempotent: a batch already applied changes no bucket
and writes nothing, so replaying a stream's batch after a failure cannot
change the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.timeparse import parse_export_time
from blotter.operators.versions import latest_versions, version_order
from blotter.sources import store

DEFAULT_BUCKETS = 64


def bucket_of(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _latest_run_per_bucket(spark: SparkSession, path: str) -> dict[int, str]:
    """Bucket -> newest committed run holding it (file listing only)."""
    fs, _ = store._fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    latest: dict[int, str] = {}
    for run in store.list_runs(spark, path):
        run_path = jvm.org.apache.hadoop.fs.Path(f"{path}/run_id={run}")
        for status in fs.listStatus(run_path):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("bucket="):
                latest[int(name[len("bucket="):])] = run
    return latest


class CurrentIncidentTable:
    """Latest version per id, stored copy-on-write per hash bucket of the id."""

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str],
                 key: str = "id", version: str = "updated_on", buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = list(columns)
        self.key = key
        self.version = version
        self.buckets = buckets

    def _paths(self, only: Iterable[int] | None = None) -> list[str]:
        latest = _latest_run_per_bucket(self.spark, self.path)
        wanted = latest if only is None else {b: latest[b] for b in only if b in latest}
        return [f"{self.path}/run_id={r}/bucket={b}" for b, r in sorted(wanted.items())]

    def rows(self, only: Iterable[int] | None = None, schema=None) -> DataFrame | None:
        """Current rows (of the given buckets), or None when there are none."""
        paths = self._paths(only)
        if not paths:
            return None
        reader = self.spark.read.option("basePath", self.path)
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(*paths)
        return df.select(*self.columns, "bucket")

    def current(self, schema=None) -> DataFrame | None:
        cur = self.rows(schema=schema)
        return None if cur is None else cur.select(*self.columns)

    def merge(self, batch: DataFrame) -> tuple[list[int], str | None]:
        """Merge ``batch``; return (buckets the batch touches, run id written or None)."""
        incoming = latest_versions(batch.select(*self.columns), self.columns, self.key, self.version)
        incoming = incoming.withColumn("bucket", bucket_of(self.key, self.buckets)).persist()
        try:
            touched = sorted(r[0] for r in incoming.select("bucket").distinct().collect())
            if not touched:
                return [], None
            stored = self.rows(touched, schema=None)
            order_in = version_order(self.version, parse_export_time(self.version))
            if stored is None:
                changed = touched
                merged = incoming
            else:
                s = stored.select(self.key, F.col(self.version).alias("_stored_version"))
                wins = incoming.join(s, self.key, "left").where(
                    F.col("_stored_version").isNull()
                    | (order_in > version_order("_stored_version", parse_export_time("_stored_version")))
                )
                changed = sorted(r[0] for r in wins.select("bucket").distinct().collect())
                if not changed:
                    return touched, None
                both = stored.where(F.col("bucket").isin(changed)).unionByName(
                    incoming.where(F.col("bucket").isin(changed))
                )
                merged = latest_versions(both, [*self.columns, "bucket"], self.key, self.version)
            run = store.new_run_id()
            path = f"{self.path}/run_id={run}"
            # Rebalance keeps each bucket's rows together where it can and lets
            # adaptive execution split a large bucket over several tasks.
            merged.hint("rebalance", "bucket").write.mode("errorifexists").partitionBy(
                "bucket"
            ).parquet(path)
            return touched, run
        finally:
            incoming.unpersist()


class VersionLog:
    """Append-only log of incident versions, read as the current-incident table.

    Each stream epoch appends its own latest version per id (deduplicated
    in the batch) as one run, written once; the current table is the latest
    version per id over every committed run, found by one shuffle when it is
    read.  Appending costs work in proportion to the batch, whatever the
    table's size, and a replayed batch cannot change the current table,
    because identical versions collapse when it is read.
    """

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str],
                 key: str = "id", version: str = "updated_on"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = list(columns)
        self.key = key
        self.version = version

    def _epoch_runs(self) -> dict[int, str]:
        first: dict[int, str] = {}
        for run in store.list_runs(self.spark, self.path):
            first.setdefault(int(run.split("-")[0][1:]), run)
        return first

    def append(self, batch: DataFrame, epoch: int) -> str | None:
        """Append the batch's latest versions for ``epoch``; None if already there."""
        if epoch in self._epoch_runs():
            return None
        latest = latest_versions(batch.select(*self.columns), self.columns, self.key, self.version)
        return store.write_run(latest, self.path, f"e{epoch:012d}-{store.new_run_id()}")

    def last_epoch(self) -> int | None:
        """The newest epoch in the log; None while it is empty."""
        return max(self._epoch_runs(), default=None)

    def current(self, schema) -> DataFrame | None:
        """Latest version per id over every committed run."""
        runs = sorted(self._epoch_runs().values())
        if not runs:
            return None
        paths = [f"{self.path}/run_id={r}" for r in runs]
        log = self.spark.read.schema(schema).parquet(*paths)
        return latest_versions(log, self.columns, self.key, self.version)
