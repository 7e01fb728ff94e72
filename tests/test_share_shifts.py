"""Periods of steady share against trying every cut, on made-up months."""

import itertools
import math
import random

import numpy as np

from blotter.plans.share_shifts import beat_share_shifts, best_periods


def try_every_cut(incidents, totals):
    months = len(incidents)
    found = []
    for k in range(months):
        for cuts in itertools.combinations(range(1, months), k):
            starts, value = (0, *cuts), 0.0
            for a, b in zip(starts, [*cuts, months]):
                c, t = sum(incidents[a:b]), sum(totals[a:b])
                value += (c * math.log(c / t) if c else 0) - math.log(months)
            found.append((-round(value, 9), len(starts), starts))
    return list(min(found)[2])


def test_best_periods_equal_trying_every_cut():
    rng = random.Random(8)
    for _ in range(150):
        months = rng.randint(1, 9)
        rates = [rng.choice([0, 2, 12])] * rng.randint(1, 5) + [rng.choice([0, 3, 9])] * 9
        incidents = [rng.randint(0, r) if r else 0 for r in rates[:months]]
        totals = [c + rng.choice([0, 5, 20, 20]) for c in incidents]
        assert best_periods(np.array(incidents, float), np.array(totals, float)) == try_every_cut(incidents, totals)
    assert best_periods(np.array([5.0] * 30 + [25.0] * 30), np.full(60, 100.0)) == [0, 30]


def test_periods_cover_every_month_once(spark, medium_dir):
    rows = sorted(beat_share_shifts(spark, medium_dir).collect(), key=lambda r: (r.beat, r.first_month))
    number = lambda d: d.year * 12 + d.month
    span = min(r.first_month for r in rows), max(r.last_month for r in rows)
    for _, periods in itertools.groupby(rows, key=lambda r: r.beat):
        periods = list(periods)
        assert (periods[0].first_month, periods[-1].last_month) == span
        assert all(number(b.first_month) == number(a.last_month) + 1 for a, b in zip(periods, periods[1:]))
