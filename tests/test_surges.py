"""Surging circles against a plain scan of every circle, on made-up incidents."""

import datetime
import math
import time

import numpy as np
import pandas as pd
import pytest

from blotter.plans.surges import deal_weeks, emerging_hot_spots, surging_circles

LAST = datetime.date(2019, 12, 31)


def every_circle(points, ages):
    """(score, -radius, -weeks, x, y, incidents, expected) of every circle with a surge."""
    total, out = len(points), []
    for cx, cy in sorted({(math.floor(x / 1000), math.floor(y / 1000)) for x, y in points}):
        x, y = cx * 1000 + 500.0, cy * 1000 + 500.0
        far = np.hypot(points[:, 0] - x, points[:, 1] - y)
        for radius in range(1000, 10001, 1000):
            for weeks in range(1, 9):
                c = int(((far <= radius) & (ages < 7 * weeks)).sum())
                both = int((far <= radius).sum()) * int((ages < 7 * weeks).sum())
                if c * total > both:
                    e = both / total
                    rest = (total - c) * math.log((total - c) / (total - e)) if c < total else 0
                    out.append((-round(c * math.log(c / e) + rest, 9), radius, weeks, x, y, c, e))
    return sorted(out)


def apart(circles):
    taken = []
    for one in circles:
        if all(math.hypot(one[3] - t[3], one[4] - t[4]) > one[1] + t[1] for t in taken):
            taken.append(one)
    return taken


def made_up_incidents(surge):
    """Incidents of a year, some at one point, with a number of late ones close together."""
    rng = np.random.default_rng(5)
    points = np.vstack([rng.integers(-12000, 24000, (150, 2)), np.tile([[3200, 4100]], (30, 1)), rng.integers(9000, 11000, (surge, 2))])
    ages = np.concatenate([rng.integers(0, 364, 180), rng.integers(0, 14, surge)])
    ages[0] = 0
    return points.astype(float), ages


def as_rows(spark, points, ages):
    rows = [(float(x), float(y), LAST - datetime.timedelta(days=int(a))) for (x, y), a in zip(points, ages)]
    return spark.createDataFrame(rows, "x double, y double, day date")


@pytest.mark.parametrize("surge", [0, 12])
def test_circles_equal_a_scan_of_all(spark, scratch_dir, surge):
    points, ages = made_up_incidents(surge)
    old = as_rows(spark, points[:20], np.full(20, 364))  # a day too old to count
    found = surging_circles(as_rows(spark, points, ages).union(old), scratch_dir).collect()
    expected = apart(every_circle(points, ages))
    assert [(r.radius, r.weeks, r.x, r.y, r.incidents) for r in found] == [e[1:6] for e in expected]
    assert [r.score for r in found] == pytest.approx([-e[0] for e in expected])
    assert [r.expected for r in found] == pytest.approx([e[6] for e in expected])
    assert (found[0].p_value < 0.01) == (surge > 0)

    rng, best = np.random.default_rng(1), []
    for _ in range(60):
        best.append(-every_circle(points, rng.permutation(ages))[0][0])
    for row in found[:5]:
        # Three standard errors of so few shuffles.
        assert abs(row.p_value - np.mean([b >= row.score for b in best])) < 0.2


def test_work_follows_late_incidents_not_places(spark, scratch_dir):
    rng = np.random.default_rng(3)
    points = rng.uniform(0, 10_000, (60_000, 2))  # made up: no two incidents at one place
    ages = np.where(np.arange(60_000) < 600, rng.integers(0, 56, 60_000), rng.integers(56, 364, 60_000))
    frame = pd.DataFrame({"x": points[:, 0], "y": points[:, 1], "day": [LAST - datetime.timedelta(days=int(a)) for a in ages]})
    start = time.monotonic()
    assert surging_circles(spark.createDataFrame(frame, "x double, y double, day date"), scratch_dir).count()
    assert time.monotonic() - start < 60


def test_weeks_are_dealt_whole():
    weeks = np.tile([3, 0, 5, 12], (400, 1))
    dealt = deal_weeks(np.array([4, 0, 1, 15]), weeks, np.random.default_rng(2))
    assert (dealt.sum(axis=0) == weeks).all()
    assert (dealt.sum(axis=2) == np.array([4, 0, 1, 15])[:, None]).all()
    assert dealt[3, :, 2].mean() == pytest.approx(5 * 15 / 20, abs=0.2)


def test_no_incidents_and_one(spark, scratch_dir):
    none = spark.createDataFrame([], "x double, y double, day date")
    assert surging_circles(none, scratch_dir).collect() == []
    assert surging_circles(as_rows(spark, np.array([[1.0, 1.0]]), [0]), scratch_dir).collect() == []


def test_surges_of_the_export(spark, medium_dir):
    rows = emerging_hot_spots(spark, medium_dir).collect()
    assert rows and all(0 < r.p_value <= 1 and r.incidents > r.expected for r in rows)
    assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)
