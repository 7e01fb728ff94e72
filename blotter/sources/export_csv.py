"""Reading raw export CSV files by header name.

Export files carry a header row whose names are title-cased with spaces
(``Primary Type``); a file may have more columns, another order, or a
leading unnamed index column.  The reader takes every field as text (no
type inference: inference turns codes such as ``0111`` into numbers and
costs a pass over the data), normalises the header names (lower case,
spaces as underscores), keeps the wanted columns by name and converts
each to its declared type; a value that does not convert becomes NULL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.sources.tables import CRIME_REPORTS_SCHEMA


def normalized_name(name: str) -> str:
    """Column name of a header field: lower case, spaces as underscores."""
    return name.lower().replace(" ", "_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """All columns renamed to their normalised names in one projection."""
    return df.toDF(*[normalized_name(c) for c in df.columns])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename chosen columns, leaving the others as they are."""
    return df.withColumnsRenamed(dict(mapping))


def _typed(text: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        # Integers may have been written as floats ("3.0").
        return F.when(text.rlike(r"^\s*[+-]?[0-9]+(\.0*)?\s*$"),
                      F.regexp_extract(text, r"([+-]?[0-9]+)", 1).try_cast(data_type))
    if isinstance(data_type, T.BooleanType):
        low = F.lower(F.trim(text))
        return F.when(low == "true", True).when(low == "false", False)
    if isinstance(data_type, T.StringType):
        return text
    # Casts also take Java's type suffixes ("12d"), which no export writes.
    return F.when(~text.rlike(r"(?i)[0-9.][df]\s*$"), text.try_cast(data_type))


def read_export_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType = CRIME_REPORTS_SCHEMA,
    columns: Sequence[str] | None = None,
    skip_initial_space: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Typed columns of export CSV files, bound by header name.

    ``columns`` picks a subset (a column absent from a file is NULL);
    ``skip_initial_space`` drops spaces after each delimiter, as written by
    extracts with ``", "`` between fields.  ``multi_line`` allows line breaks
    inside quoted fields; each file is then read by one task.  Files of a
    folder may have different headers: each is bound by its own.
    """
    wanted = list(columns) if columns is not None else [f.name for f in schema.fields]
    types = {f.name: f.dataType for f in schema.fields}
    parts = []
    for files in _files_by_header(spark, path):
        raw = (
            spark.read.option("header", "true")
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", str(multi_line).lower())
            .option("inferSchema", "false")
            .option("ignoreLeadingWhiteSpace", str(skip_initial_space).lower())
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(files)
        )
        named = normalize_columns(raw)
        fields = {}
        for name in wanted:
            data_type = types.get(name, T.StringType())
            known = name in named.columns
            fields[name] = _typed(F.col(f"`{name}`"), data_type) if known else F.lit(None).cast(data_type)
        parts.append(named.select(*[c.alias(name) for name, c in fields.items()]))
    if not parts:
        return spark.createDataFrame([], T.StructType([T.StructField(n, types.get(n, T.StringType())) for n in wanted]))
    return reduce(DataFrame.unionByName, parts)


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files below ``path``, those with equal first lines together; empty files are left out.

    Only each file's first line reaches the driver.
    """
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
    )
    first = lines.where("block = 0 AND trim(value) <> ''").groupBy("file").agg(F.min_by("value", "place").alias("header"))
    files: dict[str, list[str]] = {}
    for row in first.orderBy("file").collect():
        files.setdefault(row["header"], []).append(unquote(row["file"]))
    return list(files.values())
