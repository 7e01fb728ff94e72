"""How filters that run one after another interact, over every order of them.

A document is described by the set of filters that it fails.  The sets of
filters that have run are the nodes of a lattice, and running one more filter
is an edge; how many documents an edge removes depends on the edge alone, not
on the order in which the earlier filters ran.  So documents are counted once
by the set they fail, and everything else follows from the edges:

* each order is a path of edges, read off step by step;
* an edge lies on as many orders as there are ways to reach its start times
  ways to go on from its end, which weights its removals for Shapley values.
"""

from __future__ import annotations

from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from blotter.llm.words import pieces_at_blanks

# n filters have n! orders.
MOST_FILTERS = 7

CAPITALS = bytes(range(0x41, 0x5B))
SYMBOLS = b"#$%&*|"
FACTS = ("n_words", "n_distinct", "n_chars", "n_capitals", "n_symbols")


@F.arrow_udf(returnType=StructType([StructField(name, LongType()) for name in FACTS]))
def text_facts(texts: pa.Array) -> pa.Array:
    """What filters ask of a text: words, different words, characters, capitals A-Z and symbols.

    Words stand between blanks and compare with their case; a null text is empty.
    """
    rows = []
    for text in texts:
        text = text.as_py() or ""
        raw = text.encode()
        n_words, words = 0, set()
        for piece in pieces_at_blanks(raw):
            found = piece.split()
            n_words += len(found)
            words.update(found)
        without = [len(raw) - len(raw.translate(None, some)) for some in (CAPITALS, SYMBOLS)]
        rows.append((n_words, len(words), len(text), *without))
    columns = zip(*rows) if rows else [[]] * len(FACTS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(FACTS))


def mark_repeats(rows: DataFrame, content: str, order: str, name: str) -> DataFrame:
    """Add whether a row of smaller ``order`` has equal ``content``.

    A null in ``order`` comes after all others.  Rows that share content and
    ``order`` are marked alike.
    """
    first = rows.groupBy(F.col(content).alias("_content")).agg(F.min(order).alias("_first"), F.lit(False).alias("_repeat"))
    # Joined by content and order together, no content gathers many rows.
    same = rows[content].eqNullSafe(first["_content"]) & rows[order].eqNullSafe(first["_first"])
    return rows.join(first, same, "left").withColumn(name, F.coalesce("_repeat", F.lit(True))).drop("_content", "_first", "_repeat")


def count_paths(n: int) -> dict[tuple[int, int], int]:
    """Orders through each lattice edge (filters that have run, next filter), as bit sets.

    Forward over the lattice, a set is reached as often as the sets with one
    filter less together; backward, it is left as often as those with one more.
    """
    everything = (1 << n) - 1
    reach, leave = {0: 1}, {everything: 1}
    edges = [(state, 1 << k) for state in range(1 << n) for k in range(n) if not state >> k & 1]
    for state, step in edges:
        reach[state | step] = reach.get(state | step, 0) + reach[state]
    for state, step in reversed(edges):
        leave[state] = leave.get(state, 0) + leave[state | step]
    return {(state, step): reach[state] * leave[state | step] for state, step in edges}


def failed_set(failures: dict[str, Column]) -> Column:
    """The filters that a row fails, as a bit set in their order; null counts as passed."""
    return sum((F.coalesce(c, F.lit(False)).cast("int") * (1 << k) for k, c in enumerate(failures.values())), F.lit(0))


def filter_interactions(rows: DataFrame, filters: str, part: str = "part", failed: str = "failed", outcomes: tuple[str, ...] = ()) -> DataFrame:
    """Per part, order of the filters and step: what the step's filter does there.

    ``filters`` has a letter for each filter, in the order of the bits of the
    column ``failed``.  ``outcomes`` are boolean columns whose removed rows are
    counted as ``<outcome>_lost``.  Returns ``kept`` after the step, ``removed``
    by it, ``redundant`` (fail its filter, removed earlier), ``unique_fails``
    (fail its filter alone) and ``shapley`` (removed by its filter, summed over
    all orders).  Parts without rows have none here; a null part is one of its own.
    """
    n = len(filters)
    if not 0 < n <= MOST_FILTERS:
        raise ValueError(f"1 to {MOST_FILTERS} filters can be compared, not {n}")
    spark = rows.sparkSession
    sums = [F.sum(F.coalesce(F.col(o), F.lit(False)).cast("long")).alias(f"_{k}") for k, o in enumerate(outcomes)]
    cells = rows.groupBy(F.col(part).alias("part"), F.col(failed).alias("failed")).agg(F.count("*").alias("_n"), *sums)

    # Both tables depend on the number of filters only.
    paths = count_paths(n)
    edges = F.broadcast(
        spark.createDataFrame(
            [(failed, state, step, weight) for (state, step), weight in paths.items() for failed in range(1 << n)],
            "failed int, state int, step int, weight long",
        )
    )
    orders = F.broadcast(
        spark.createDataFrame(
            [
                ("".join(filters[k] for k in order), i + 1, sum(1 << k for k in order[:i]), 1 << k)
                for order in permutations(range(n))
                for i, k in enumerate(order)
            ],
            "filter_order string, step_no int, state int, step int",
        )
    )
    fails, earlier = F.expr("failed & step <> 0"), F.expr("failed & state <> 0")
    total = lambda condition, column="_n": F.sum(F.when(condition, F.col(column)).otherwise(0))
    by_edge = cells.join(edges, "failed").groupBy("part", "state", "step", "weight").agg(
        total(F.expr("failed & (state | step) = 0")).alias("kept"),
        total(fails & ~earlier).alias("removed"),
        total(fails & earlier).alias("redundant"),
        total(F.expr("failed = step")).alias("unique_fails"),
        *(total(fails & ~earlier, f"_{k}").alias(f"{o}_lost") for k, o in enumerate(outcomes)),
    )
    weighted = F.sum(F.col("weight") * F.col("removed")).over(Window.partitionBy("part", "step"))
    measures = ["kept", "removed", "redundant", "unique_fails", *(f"{o}_lost" for o in outcomes), "shapley"]
    return by_edge.withColumn("shapley", weighted).join(orders, ["state", "step"]).select(
        F.col("part").alias(part), "filter_order", F.col("step_no").alias("step"), *measures
    )
