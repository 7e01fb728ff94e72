"""CSV folders written and read back without loss.

Spark's CSV writer trims leading and trailing spaces by default and its
reader splits records at line ends; both are switched off or handled here so
that text with commas, doubled quotes, spaces, line ends or non-ASCII
characters survives.  An empty text is written quoted (``""``) and a NULL as
an empty field, so the two stay apart; NaN is written as ``NaN``.  Doubles
are written in Java's shortest round-trip form, so they read back exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
    "encoding": "UTF-8",
}

# Written: NULL as an empty field, an empty text as "".  Read: the parser
# hands an unquoted empty field over as the null marker and a quoted one as
# the empty value, so the marker must be a text no value holds (a single NUL
# character) for the two to stay apart.
WRITE_OPTIONS = {**CSV_OPTIONS, "nullValue": "", "emptyValue": '""'}
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as a CSV folder with a header row and no index column."""
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder with a header, binding columns by header name.

    ``enforceSchema=false`` checks every file's header against the declared
    names, so a file with other or reordered columns fails loudly instead of
    loading values into the wrong columns.
    """
    return (
        spark.read.options(**READ_OPTIONS)
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
