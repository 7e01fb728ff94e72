"""Value encodings: flags as numbers or text, and type-aware missing-value fills."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_number(c: Column | str) -> Column:
    """1.0 for true, 0.0 for false or NULL."""
    return F.when(_col(c), 1.0).otherwise(0.0)


def flag_text(c: Column | str) -> Column:
    """'true' or 'false'; NULL stays NULL."""
    return _col(c).cast("string")


def fill_by_type(df: DataFrame, keep_missing: Sequence[str] = ()) -> DataFrame:
    """Fill NULL (and NaN) by column type: numbers 0, text '0', flags false.

    Columns in ``keep_missing`` are copied unchanged.  Empty text is a value,
    not a missing one.
    """
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name in keep_missing:
            out.append(c)
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            out.append(F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c).alias(field.name))
        elif isinstance(field.dataType, T.NumericType):
            out.append(F.coalesce(c, F.lit(0).cast(field.dataType)).alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            out.append(F.coalesce(c, F.lit("0")).alias(field.name))
        elif isinstance(field.dataType, T.BooleanType):
            out.append(F.coalesce(c, F.lit(False)).alias(field.name))
        else:
            out.append(c)
    return df.select(*out)
