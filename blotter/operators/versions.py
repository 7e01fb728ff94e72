"""Versioned incident rows: pick the current version of each incident.

The export holds one row per written version of an incident, plus exact
repeats.  The current version of an id is the one whose ``updated_on`` is
latest when read as export time; an unparseable ``updated_on`` loses to any
parseable one, and remaining ties go to the larger text.

``latest_versions`` is one grouped aggregation (``max_by`` over a struct of
the wanted columns).  Its partial aggregation runs before the shuffle, so
repeats and a hot id collapse map-side; the shuffle carries at most one row
per id and input partition.  Pass ``columns`` to carry only what a job needs
through that shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.timeparse import parse_export_time


def version_order(version: Column | str = "updated_on", parsed: Column | None = None) -> Column:
    """Sort key of a version: parseable first by time, then by text."""
    text = F.col(version) if isinstance(version, str) else version
    at = parse_export_time(text) if parsed is None else parsed
    return F.struct(at.isNotNull().alias("parsed"), at.alias("at"), text.alias("text"))


def latest_versions(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    key: str = "id",
    version: str = "updated_on",
) -> DataFrame:
    """One row per ``key``: its latest version, with ``columns`` unchanged."""
    wanted = list(columns) if columns is not None else list(df.columns)
    if key not in wanted:
        wanted = [key] + wanted
    payload = F.struct(*[F.col(c) for c in wanted if c != key])
    keyed = df.withColumn("_version_at", parse_export_time(version))
    order = version_order(version, F.col("_version_at"))
    current = keyed.groupBy(key).agg(F.max_by(payload, order).alias("_v"))
    return current.select(key, "_v.*").select(*wanted)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows distinct in every column; NULL equals NULL and NaN equals NaN."""
    return df.dropDuplicates()
