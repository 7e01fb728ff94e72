"""Parsing landed CSV export files held as one row per physical line.

Each file's first line is its header.  Fields are split on commas outside
double quotes, spaces right after a comma are dropped, surrounding quotes
are removed and doubled quotes become one.  Header names map to column
names by lower case with spaces as underscores; an unnamed leading column
(a written row index) is ignored because its name is empty.

Everything is a built-in column expression (regular-expression split and
replace, maps from header names to values), so parsing runs inside
whole-stage code generation with no Python per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A comma followed by an even number of double quotes up to the line end is
# outside any quoted field.
SEPARATOR_REGEX = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def split_fields(line: Column) -> Column:
    """Raw field texts of a line, trailing empty fields kept."""
    return F.split(line, SEPARATOR_REGEX, -1)


def clean_field(field: Column, first: bool = False) -> Column:
    """Drop spaces after the comma, then surrounding quotes; "" becomes "."""
    f = field if first else F.regexp_replace(field, r"^ +", "")
    quoted = f.rlike(r'^".*"$') & (F.length(f) >= 2)
    inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(f)


def parse_fields(line: Column) -> Column:
    """Clean field texts of a line."""
    raw = split_fields(line)
    return F.transform(raw, lambda f, i: F.when(i == 0, clean_field(f, first=True)).otherwise(clean_field(f)))


def normalize_name(name: Column) -> Column:
    """Column name of a header field: lower case, spaces as underscores."""
    return F.regexp_replace(F.lower(name), " ", "_")


def headers(lines: DataFrame) -> DataFrame:
    """(file_name, header_line, names): the first line of each file."""
    first = lines.where(F.col("line_no") == 1)
    return first.select(
        "file_name",
        F.col("line").alias("header_line"),
        F.transform(parse_fields(F.col("line")), normalize_name).alias("names"),
    )


def records(lines: DataFrame) -> DataFrame:
    """Lines with their file's header, parsed fields and a record verdict.

    ``kind`` is 'record' for a line that is not the first, not empty, not
    the header repeated and has the header's field count; otherwise it names
    why not: 'header', 'empty', 'repeated_header' or 'field_count'.  The
    header join carries one row per file; adaptive execution broadcasts it
    when small and splits a skewed file's partition when not.
    """
    joined = lines.join(headers(lines), "file_name", "left")
    fields = parse_fields(F.col("line"))
    kind = (
        F.when(F.col("line_no") == 1, "header")
        .when(F.col("header_line").isNull(), "no_header")
        .when(F.col("line") == "", "empty")
        .when(F.col("line") == F.col("header_line"), "repeated_header")
        .when(F.size(fields) != F.size("names"), "field_count")
        .otherwise("record")
    )
    return joined.withColumn("fields", fields).withColumn("kind", kind)


def field(name: str) -> Column:
    """Text of column ``name`` in a parsed record; NULL when empty or absent."""
    pos = F.array_position(F.col("names"), F.lit(name)).cast("int")
    value = F.when(pos > 0, F.element_at(F.col("fields"), pos))
    return F.when(value != "", value)
