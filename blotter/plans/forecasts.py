"""Monthly forecasts of incidents per police district.

A district's level is the mean of its months, where each year back counts less
by a constant factor; the season is how the city's months differ, weighted
alike.  Single districts have too few incidents a month to show a season of
their own, and last year's month alone is mostly noise.  How fast the past
fades is chosen by forecasting earlier years from the years before them.

Months are numbered from year 0, so a forecast can start at any of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.timeparse import parse_export_time
from blotter.operators.counts import count_by
from blotter.plans.base import report_rows
from blotter.sources import store

# Factors by which a year counts less than the one after it, and the one used
# when there are no earlier years to try them on.
FADING = [0.05, 0.3, 0.6, 0.85]
DEFAULT_FADING = 0.6
# Earlier years that the factors are tried on.
TRIED_YEARS = 3


def monthly_counts(rows: DataFrame) -> DataFrame:
    """(district, month, incidents) for every district and month of the rows, zeros included."""
    occurred = parse_export_time("date")
    months = rows.select("district", (F.year(occurred) * 12 + F.month(occurred) - 1).alias("month")).dropna()
    counts = count_by(months, ["district", "month"])
    span = counts.agg(F.min("month").alias("least"), F.max("month").alias("most"))
    grid = counts.select("district").distinct().join(F.broadcast(span)).select(  # one row holds the span
        "district", F.explode(F.sequence("least", "most")).alias("month")
    )
    return grid.join(counts, ["district", "month"], "left").fillna(0, ["incidents"])


def forecast_years(counts: DataFrame, starts: Sequence[int], fading: Sequence[float]) -> DataFrame:
    """(start, fading, district, month, forecast) of the twelve months from each start on.

    Only months before ``start`` are used.  Districts without a month before it
    have no forecast; months of the year that never occurred before are expected
    to be like the average month.
    """
    settings = F.array(*[F.struct(F.lit(s).alias("start"), F.lit(f).alias("fading")) for s in starts for f in fading])
    past = counts.select("*", F.explode(settings).alias("s")).select("*", "s.start", "s.fading").where("month < start")
    weight = F.pow("fading", F.floor((F.col("start") - 1 - F.col("month")) / 12))
    past = past.select("start", "fading", "district", (F.col("month") % 12).alias("season"), weight.alias("w"), (weight * F.col("incidents")).alias("n"))
    by = ["start", "fading"]
    level = past.groupBy(*by, "district").agg((F.sum("n") / F.sum("w")).alias("level"), F.sum("n").alias("seen")).where("seen > 0")
    seasons = past.groupBy(*by, "season").agg((F.sum("n") / F.sum("w")).alias("mean"))
    overall = seasons.groupBy(*by).agg(F.avg("mean").alias("overall"))
    months = level.withColumn("month", F.explode(F.sequence(F.col("start"), F.col("start") + 11))).withColumn("season", F.col("month") % 12)
    share = F.when(F.col("overall") > 0, F.coalesce(F.col("mean") / F.col("overall"), F.lit(1.0))).otherwise(1.0)
    joined = months.join(seasons, [*by, "season"], "left").join(overall, by, "left")
    return joined.select(*by, "district", "month", (F.col("level") * share).alias("forecast"))


def best_fading(counts: DataFrame, start: int) -> float:
    """The factor with the smallest absolute errors over the years before ``start``."""
    tried = forecast_years(counts.where(F.col("month") < start), [start - 12 * k for k in range(1, TRIED_YEARS + 1)], FADING)
    errors = tried.join(counts, ["district", "month"]).groupBy("fading").agg(
        F.round(F.sum(F.abs(F.col("incidents") - F.col("forecast"))), 6).alias("error")
    )
    best = errors.orderBy("error", "fading").first()
    return best["fading"] if best else DEFAULT_FADING


def month_start() -> F.Column:
    return F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1)).alias("month_start")


def district_month_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per district and month of the last year, beside their forecast from earlier years.

    Also writes the forecast for the twelve months after the latest one, to table
    ``district_month_forecast``.
    """
    rows = report_rows(spark, data_dir, ["date", "district"])
    counts = store.materialize(spark, monthly_counts(rows), "district_months", data_dir)
    latest = counts.agg(F.max("month")).first()[0]
    if latest is None:
        return counts.select("district", month_start(), "incidents", F.lit(0.0).alias("forecast"))
    ahead = forecast_years(counts, [latest + 1], [best_fading(counts, latest + 1)])
    store.write_run(
        ahead.select("district", month_start(), "forecast").coalesce(1),
        store.table_dir(spark, "district_month_forecast", source=data_dir), store.new_run_id(),
    )
    start = latest - latest % 12
    tested = forecast_years(counts, [start], [best_fading(counts, start)])
    return tested.join(counts, ["district", "month"], "left").select(
        "district", month_start(), F.coalesce("incidents", F.lit(0)).alias("incidents"), "forecast"
    )
