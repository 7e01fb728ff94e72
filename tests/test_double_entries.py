"""Incidents that were probably entered twice, against a comparison of all pairs."""

import random
from itertools import combinations

from blotter.plans.record_links import APART_SECONDS, COMPARED, likely_repeats


def test_pairs_equal_a_comparison_of_all_and_rows_move_once(spark):
    deal = random.Random(4)
    # Made-up rows with few values, so that many agree.
    rows = [
        (i, deal.choice([0, 3600, 3601, deal.randrange(20000)]), deal.choice(["0110", "110", None]), deal.choice(["1 A ST", "1 a st", "2 B ST"]),
         deal.choice(["STREET", None]), deal.choice([111, 112]), deal.choice([True, False, None]))
        for i in range(120)
    ]
    found = likely_repeats(spark.createDataFrame(
        rows, "id long, seconds long, iucr string, block string, location_description string, beat int, domestic boolean"
    ))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1

    plain = lambda v: None if v is None else str(v).lower().replace(" ", "").lstrip("0")
    want = set()
    for a, b in combinations(rows, 2):
        unlike = [c for c, x, y in zip(COMPARED, a[2:], b[2:]) if x is None or plain(x) != plain(y)]
        if abs(a[1] - b[1]) <= APART_SECONDS and len(unlike) <= 1:
            want.add((a[0], b[0], unlike[0] if unlike else None))
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == want and want
