"""Row populations as column predicates.

The jobs keep different rows, so their totals differ:

* geo    -- latitude and longitude present; planar x and y each present,
            not NaN and not 0 (0 is the export's "unknown").  Spatial work.
* report -- geo, and a known kind of place.  Every count report.
* model  -- report, a parseable occurrence time, and every classifier
            feature and the label present.  The classifiers.

All predicates return true or false, never NULL, so they can be stored as
flags as well as used in filters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def usable_coordinate(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.isNotNull() & ~F.isnan(c) & (c != 0.0), F.lit(False))


def all_present(*cols: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def in_geo() -> Column:
    return (
        all_present("latitude", "longitude")
        & usable_coordinate("x_coordinate")
        & usable_coordinate("y_coordinate")
    )


def in_report() -> Column:
    return in_geo() & F.col("location_description").isNotNull()


GEO_COLUMNS = ["latitude", "longitude", "x_coordinate", "y_coordinate"]
REPORT_COLUMNS = GEO_COLUMNS + ["location_description"]
