"""Laws of the forecast and of the arrest model: nothing of the last year shapes what is expected of it."""

import os

import pytest
from pyspark.sql import functions as F

from blotter.plans import arrests, base, forecasts
from conftest import DATA_ROOT


def test_forecast_covers_the_last_year_and_beats_repeating_months(spark):
    data_dir = os.path.join(DATA_ROOT, "sf0.1")
    rows = base.report_rows(spark, data_dir, ["date", "district"])
    counts = forecasts.monthly_counts(rows).persist()
    got = forecasts.district_month_forecast(spark, data_dir).toPandas()
    known = {(r.district, r.month): r.incidents for r in counts.collect()}
    month = got.month_start.map(lambda d: d.year * 12 + d.month - 1)
    assert len(set(month)) == 12 and len(got) == 12 * got.district.nunique()
    assert all(known[d, m] == n for d, m, n in zip(got.district, month, got.incidents))
    repeated = sum(abs(n - known[d, m - 12]) for d, m, n in zip(got.district, month, got.incidents))
    assert (got.incidents - got.forecast).abs().sum() <= repeated and (got.forecast >= 0).all()


def test_forecast_uses_earlier_months_only(spark):
    # Made-up counts: district 1 has a summer peak, 2 starts late, 3 has no history.
    rows = [(1, m, 30 if m % 12 in (5, 6) else 10) for m in range(240, 288)] + [(2, m, 4 * (m >= 262)) for m in range(240, 288)]
    rows += [(3, m, 5 * (m >= 276)) for m in range(240, 288)]
    counts = spark.createDataFrame(rows, "district int, month int, incidents long")
    expect = lambda c: {(r.district, r.month): r.forecast for r in forecasts.forecast_years(c, [276], [0.3]).collect()}
    got = expect(counts)
    assert got == expect(counts.withColumn("incidents", F.when(F.col("month") < 276, F.col("incidents")).otherwise(99)))
    assert {d for d, _ in got} == {1, 2} and len(got) == 24
    assert got[1, 281] > 2 * got[1, 277] and 0 < got[2, 277] < 6
    assert forecasts.best_fading(counts, 241) == forecasts.DEFAULT_FADING


@pytest.fixture(scope="module")
def likelihoods(spark):
    return arrests.arrest_likelihood(spark, os.path.join(DATA_ROOT, "sf0.01")).persist()


def test_arrested_incidents_are_likelier(spark, likelihoods):
    rows = likelihoods.collect()
    yes, no = ([r.probability for r in rows if r.arrest is a] for a in (True, False))
    assert yes and no and all(0 <= r.probability <= 1 for r in rows)
    assert sum((a > b) + 0.5 * (a == b) for a in yes for b in no) > 0.6 * len(yes) * len(no)


def test_arrests_of_the_last_year_change_no_probability(spark, likelihoods, scratch_dir):
    raw = spark.read.parquet(os.path.join(DATA_ROOT, "sf0.01", "crime_reports.parquet"))
    last = likelihoods.select("id", F.lit(True).alias("last"))
    flipped = raw.join(last, "id", "left").withColumn("arrest", F.col("arrest") != F.coalesce("last", F.lit(False))).select(raw.columns)
    flipped.write.parquet(f"{scratch_dir}/crime_reports.parquet")
    got = {r.id: r for r in arrests.arrest_likelihood(spark, scratch_dir).collect()}
    want = likelihoods.collect()
    assert len(got) == len(want)
    assert all(got[r.id].arrest != r.arrest and abs(got[r.id].probability - r.probability) < 1e-6 for r in want)
