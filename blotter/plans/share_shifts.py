"""Months in which a patrol beat's share of the city's incidents shifted for good.

A beat's months are cut into periods of steady share.  Each period adds how
much better its own share explains its incidents, and costs a fixed penalty,
so a short fluctuation makes no period.  The best cut of all is found month by
month, from the best cuts of the months before.
"""

from __future__ import annotations

import datetime as _dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.timeparse import parse_export_time
from blotter.operators.counts import count_by
from blotter.plans.base import report_rows

# Sums that differ less are ties.
DECIMALS = 9


def best_periods(incidents: np.ndarray, totals: np.ndarray) -> list[int]:
    """First months of the periods with the largest sum; ties: fewer, then earlier ones."""
    months = len(incidents)
    c, t = (np.concatenate([[0], np.cumsum(v)]) for v in (incidents, totals))
    best, cuts = [0.0], [()]
    for end in range(1, months + 1):
        own, all_beats = c[end] - c[:end], t[end] - t[:end]
        share = np.where(own > 0, own, 1) / np.where(own > 0, all_beats, 1)
        sums = np.round(np.array(best) + own * np.log(share) - math.log(months), DECIMALS)
        tied = np.flatnonzero(sums == sums.max())
        choice = min(((len(cuts[i]) + 1, (*cuts[i], int(i))) for i in tied))[1]
        last = choice[-1]
        best.append(best[last] + own[last] * math.log(share[last]) - math.log(months))
        cuts.append(choice)
    return list(cuts[months])


def beat_share_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of steady share per beat, with the beat's incidents and share in each."""
    occurred = parse_export_time("date")
    rows = report_rows(spark, data_dir, ["date", "beat"])
    months = rows.select("beat", (F.year(occurred) * 12 + F.month(occurred) - 1).alias("month")).where("month IS NOT NULL")
    counts = count_by(months, ["beat", "month"])
    # One number a month for the whole city.
    city = {r["month"]: r["n"] for r in counts.groupBy("month").agg(F.sum("incidents").alias("n")).collect()}
    first = min(city, default=0)
    totals = np.array([city.get(m, 0) for m in range(first, max(city, default=-1) + 1)], dtype=float)
    day = lambda month: _dt.date((first + month) // 12, (first + month) % 12 + 1, 1)

    def cut(own: pd.DataFrame) -> pd.DataFrame:
        incidents = np.zeros(len(totals))
        incidents[own["month"] - first] = own["incidents"]
        starts = best_periods(incidents, totals)
        out = []
        for start, end in zip(starts, [*starts[1:], len(totals)]):
            n, t = incidents[start:end].sum(), totals[start:end].sum()
            out.append((own["beat"].iloc[0], day(start), day(end - 1), int(n), n / t if t else None))
        return pd.DataFrame(out, columns=["beat", "first_month", "last_month", "incidents", "share"])

    return counts.where("beat IS NOT NULL").groupBy("beat").applyInPandas(
        cut, "beat int, first_month date, last_month date, incidents long, share double"
    )
