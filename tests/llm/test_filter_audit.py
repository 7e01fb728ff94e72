"""Filter orders against running the filters one after another, on made-up rows."""

import collections
import itertools
import os
import random

from pyspark.sql import functions as F

from blotter.llm import filter_audit, queries
from conftest import DATA_ROOT


def run_orders(rows, filters):
    """Counts by (part, order, step) and removals summed over all orders, row by row."""
    want, over_orders = {}, collections.Counter()
    for order in itertools.permutations(range(len(filters))):
        for part, failed, good in rows:
            gone = False
            for step, k in enumerate(order):
                counts = want.setdefault((part, "".join(filters[i] for i in order), step + 1), collections.Counter())
                if failed >> k & 1:
                    counts["redundant" if gone else "removed"] += 1
                    counts["good_lost"] += bool(good) and not gone
                    counts["unique_fails"] += failed == 1 << k
                    over_orders[part, filters[k]] += not gone
                    gone = True
                counts["kept"] += not gone
    return want, over_orders


def test_every_order_and_step(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "a", "b", None]), rng.randrange(16), rng.choice([True, False, None])) for _ in range(300)] + [("clean", 0, True)]
    df = spark.createDataFrame(rows, "part string, failed int, good boolean").repartition(5)
    want, over_orders = run_orders(rows, "WXYZ")
    got = filter_audit.filter_interactions(df, "WXYZ", outcomes=("good",)).collect()
    assert len(got) == len(want) == 4 * 24 * 4
    for r in got:
        counts = want[r.part, r.filter_order, r.step]
        assert all(r[name] == counts[name] for name in ("kept", "removed", "redundant", "unique_fails", "good_lost"))
        assert r.shapley == over_orders[r.part, r.filter_order[r.step - 1]]
    assert filter_audit.filter_interactions(df.where("false"), "WXYZ").count() == 0


def test_repeats_come_after_the_first(spark):
    rows = [(3, "x"), (1, "x"), (1, "x"), (None, "x"), (None, "y"), (None, "y"), (5, None), (2, None)]
    got = filter_audit.mark_repeats(spark.createDataFrame(rows, "id long, text string"), "text", "id", "again").collect()
    assert sorted(((r.id or 0, r.text or "", r.again) for r in got)) == [
        (0, "x", True), (0, "y", False), (0, "y", False), (1, "x", False), (1, "x", False), (2, "", False), (3, "x", True), (5, "", True)]


def test_text_facts(spark):
    texts = [None, "", "  \n", "Aa aA\tAa #1 é日", "word " * 300_000 + "END"]
    got = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1).select(filter_audit.text_facts(F.col("text")).alias("f")).select("f.*").collect()
    assert [tuple(r) for r in got] == [(0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (0, 0, 3, 0, 0), (5, 4, 14, 3, 1), (300_001, 2, 1_500_003, 3, 0)]


def test_removals_of_the_corpus_add_up(spark):
    out = queries.filter_orders(spark, os.path.join(DATA_ROOT, "sf0.001")).toPandas()
    docs = queries.table(spark, os.path.join(DATA_ROOT, "sf0.001"), "documents")
    sizes = {r.source or "": r["count"] for r in docs.groupBy("source").count().collect()}
    for (part, _), steps in out.groupby(["part", "filter_order"]):
        steps = steps.sort_values("step")
        assert steps.removed.sum() + steps.kept.iloc[-1] == sizes[part] == steps.kept.iloc[0] + steps.removed.iloc[0]
        assert steps.kept.is_monotonic_decreasing
    assert len(out) == len(sizes) * 120 * 5
