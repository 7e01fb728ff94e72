"""Density clusters against comparing all points, on made-up places."""

import os
import random

import pytest
from blotter.plans import density


def compare_all(points):
    """{id: (cluster, dense)} by definition."""
    near = lambda a, b: (a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2
    dense = [p for p in points if sum(near(p, q) <= 250_000 for q in points) * 1000 >= len(points)]
    cluster = {}
    for p in sorted(dense):
        if p[0] not in cluster:
            todo = [p]
            while todo:
                q = todo.pop()
                if q[0] not in cluster:
                    cluster[q[0]] = p[0]
                    todo += [r for r in dense if r[0] not in cluster and near(q, r) <= 250_000]
    found = {i: (c, True) for i, c in cluster.items()}
    for p in points:
        if p[0] not in cluster:
            reached = [(near(p, q), cluster[q[0]]) for q in dense if near(p, q) <= 250_000]
            if reached:
                found[p[0]] = (min(reached)[1], False)
    return found


def clustered(points, source):
    return {r.id: (r.cluster, r.dense) for r in density.cluster_points(points, source).collect()}


def test_chains_across_cells_and_ties(spark):
    rng = random.Random(4)
    points = [(1000 + i, 400.0 * (i // 3), 0.0) for i in range(60)]  # a chain, three at each place
    points += [(i, rng.uniform(-3000, 3000), rng.choice([4000.0, 4500.0, 5000.0])) for i in range(900)]
    points += [(2000 + i, rng.uniform(0, 90_000), rng.uniform(9000, 90_000)) for i in range(1500)]
    points += [(5000, 7600.0 + 500, 0.0), (5001, 1e6, 1e6), (5002, -1e6, 5.0)]
    want = compare_all(points)
    assert len({c for c, _ in want.values()}) > 3 and {d for _, d in want.values()} == {True, False}
    df = spark.createDataFrame(points, "id long, x double, y double")
    assert clustered(df, "made-up") == want
    assert clustered(df.where("false"), "none") == {}


def test_cell_sums_settle_most_places(spark):
    rng = random.Random(6)  # made-up places: an even area and one that is near the limit
    places = [(rng.uniform(0, 20_000), rng.uniform(0, 20_000)) for _ in range(1500)]
    places += [(rng.uniform(5000, 6500), rng.uniform(5000, 6500)) for _ in range(40)]
    spots = spark.createDataFrame([(x, y, 1 + i % 3) for i, (x, y) in enumerate(places)], "x double, y double, n long")
    near = {(r.x, r.y): r.near for r in density._count_near(spots.where("x < 6000"), spots).collect()}
    square = lambda a, b: (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2
    assert near == {p: sum(1 + i % 3 for i, q in enumerate(places) if square(p, q) <= 250_000) for p in places if p[0] < 6000}
    around = density._cells_around(spark.createDataFrame([(3, -4)], "small_x int, small_y int")).collect()
    bounds = {(r.to_x, r.to_y): (r.closest, r.furthest) for r in around}
    for _ in range(2000):
        p, q = ((rng.uniform(297, 396), rng.uniform(-396, -297)), (rng.uniform(-300, 1000), rng.uniform(-1000, 300)))
        if square(p, q) <= 250_000:
            low, high = bounds[q[0] // 99, q[1] // 99]
            assert low <= square(p, q) <= high
