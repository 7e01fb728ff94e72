"""Parsing of the export's 12-hour wall-clock text and calendar fields.

The export writes times as ``MM/dd/yyyy hh:mm:ss AM|PM``.  Only that exact,
zero-padded layout with hours 01-12 naming a real calendar time parses;
everything else (unpadded, 24-hour with AM/PM, impossible days, ISO text,
empty, NULL) becomes NULL.  The result is a ``timestamp_ntz``: the wall clock
as written, never shifted by the session time zone, so 02:30 on a
daylight-saving changeover day stays 02:30.

Everything here is a built-in column expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The export's text layout, as a Spark datetime pattern and as a regular
# expression that accepts exactly that layout (month, day, year, hour 01-12,
# minute, second, upper-case meridiem).
EXPORT_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"
EXPORT_TIME_REGEX = (
    r"^(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/([0-9]{4}) "
    r"(0[1-9]|1[0-2]):([0-5][0-9]):([0-5][0-9]) (AM|PM)$"
)

# Origin of the day number feature.
DAY_NUMBER_ORIGIN = _dt.date(2001, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_export_time(text: Column | str) -> Column:
    """Parse export time text to ``timestamp_ntz``; NULL when it is not exact."""
    s = _col(text)
    month = F.substring(s, 1, 2).cast("int")
    day = F.substring(s, 4, 2).cast("int")
    year = F.substring(s, 7, 4).cast("int")
    hour12 = F.substring(s, 12, 2).cast("int")
    minute = F.substring(s, 15, 2).cast("int")
    second = F.substring(s, 18, 2).cast("decimal(8,6)")
    hour24 = (hour12 % 12) + F.when(F.substring(s, 21, 2) == "PM", 12).otherwise(0)
    ts = F.try_make_timestamp_ntz(year, month, day, hour24, minute, second)
    # The length rules out a final line break, which "$" would let pass.
    return F.when((F.length(s) == 22) & s.rlike(EXPORT_TIME_REGEX), ts)


def is_export_time(text: Column | str) -> Column:
    """True when the text parses as an exact export time (never NULL)."""
    return parse_export_time(text).isNotNull()


def year_start(ts: Column | str) -> Column:
    """1 January of the timestamp's year, as a date."""
    return F.trunc(F.to_date(_col(ts)), "year")


def year_label(ts: Column | str) -> Column:
    """Four-digit year text."""
    return F.lpad(F.year(_col(ts)).cast("string"), 4, "0")


def day_number(ts: Column | str, origin: _dt.date = DAY_NUMBER_ORIGIN) -> Column:
    """Calendar days since ``origin``; negative before it."""
    return F.datediff(F.to_date(_col(ts)), F.lit(origin))


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 reading the wall clock as UTC.

    Computed from the calendar date and clock fields, so the session time
    zone plays no part.
    """
    t = _col(ts)
    return (
        F.unix_date(F.to_date(t)).cast("long") * 86400
        + F.hour(t) * 3600
        + F.minute(t) * 60
        + F.second(t)
    ).cast("double")


# Calendar fields derived from the occurrence time, in the order the
# curated table and the classifiers use them.
def calendar_columns(ts: Column | str) -> dict[str, Column]:
    t = _col(ts)
    return {
        "year_start": year_start(t),
        "hour": F.hour(t),
        "day_of_week": F.dayofweek(t),
        "month_of_year": F.month(t),
        "day_of_month": F.dayofmonth(t),
        "day_number": day_number(t),
    }
