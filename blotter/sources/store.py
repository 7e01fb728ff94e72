"""Where jobs write their tables.

Outputs go under one shared root: the session setting ``blotter.output.dir``
when set, else ``<spark.checkpoint.dir>/blotter``, the folder the cluster
names for durable intermediate data, else ``<spark.sql.warehouse.dir>/blotter``.  Writers never delete: every run writes
a new folder ``<table>/run_id=<id>`` (ids sort by time), and readers take
the newest run or the whole history.  State that must survive reruns (files
already ingested, a stored current-incident table, stream checkpoints) is
kept per source, keyed by a digest of the source path, so two different
inputs never share state.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_SETTING = "blotter.output.dir"
# Version of the stored layouts; state written by a layout that a later
# release changes is then never read back by it.
LAYOUT_VERSION = "layout=5"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Within this, Spark deletes a query's shuffle files as soon as the query ends.

    Otherwise they stay until the driver collects garbage, and a job of many
    written tables fills the disks with shuffles that nothing reads again.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_SETTING, "false")
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, before)


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if root:
        return root.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint:
        return checkpoint.rstrip("/") + "/blotter"
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    if not warehouse:
        raise RuntimeError(
            f"No output folder: set {OUTPUT_DIR_SETTING} or spark.checkpoint.dir to a shared folder"
        )
    return warehouse.rstrip("/") + "/blotter"


def source_key(path: str) -> str:
    """Short stable digest naming the state kept for one source."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]


def table_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    base = f"{output_root(spark)}/{LAYOUT_VERSION}/{name}"
    return f"{base}/source={source_key(source)}" if source is not None else base


def new_run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def write_run(df: DataFrame, table: str, run_id: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new run folder of ``table``; return its path."""
    path = f"{table}/run_id={run_id}"
    writer = df.write.mode("errorifexists").format(fmt)
    partition_by = options.pop("partition_by", None)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with shuffles_released(df.sparkSession):
        writer.options(**options).save(path)
    return path


def materialize(spark: SparkSession, df: DataFrame, name: str, source: str) -> DataFrame:
    """Write ``df`` as a new run of table ``name`` for ``source``; return it read back.

    Reading back what was written cuts the lineage, so the result no longer
    depends on data persisted for the job that made it.
    """
    path = write_run(df, table_dir(spark, name, source=source), new_run_id())
    return spark.read.parquet(path)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_runs(spark: SparkSession, table: str) -> list[str]:
    """Run ids of ``table`` with a completed write, oldest first."""
    fs, hpath = _fs_and_path(spark, table)
    if not fs.exists(hpath):
        return []
    runs = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("run_id="):
            done = status.getPath().suffix("/_SUCCESS")
            if fs.exists(done):
                runs.append(name[len("run_id="):])
    return sorted(runs)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))
