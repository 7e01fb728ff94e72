"""Text quality rules, applied as a short-circuit cascade.

A document is kept if it breaks no rule.  The rules differ in cost and in how
much they reject, so both are measured on a sample, and the rules are then
asked in the order of rejected share per second: most bad documents leave
before the expensive rules see them.  The order changes the time, never the
verdict.  Everything is built-in Spark SQL expressions.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = r"[\x20\x09-\x0D]"
# Rows on which the rules' cost and selectivity are measured.
SAMPLE_ROWS = 2000
TIMED_RUNS = 3
# What comparing finished measures takes on the sample.
COMPARISON_SECONDS = 1e-3


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), BLANK + "+"), lambda w: w != "")


def _lines(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))


def _characters(text: Column, other: str) -> Column:
    """Number of characters outside the class ``other``."""
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), f"{other}+", "")).cast("long")


def _repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that occur twice or more in the text.

    Each window becomes one number, its hash above its place, so that sorting
    the numbers puts equal windows side by side; neighbours with equal hashes
    are compared word by word.
    """
    n = F.size(words)
    bits = F.ceil(F.log2(n + 1)).cast("int")
    shift = lambda x, way: F.call_function(way, x, bits)
    places = F.when(n >= 3, F.sequence(F.lit(0), F.greatest(n - 3, F.lit(0)))).otherwise(F.array().cast("array<int>"))
    numbers = F.sort_array(
        F.transform(places, lambda i: shift(F.xxhash64(words[i], words[i + 1], words[i + 2]), "shiftleft") + i)
    )
    place = lambda x: x.bitwiseAND(shift(F.lit(1).cast("long"), "shiftleft") - 1).cast("int")

    def equal(a: Column, b: Column) -> Column:
        same = shift(a, "shiftright") == shift(b, "shiftright")
        for k in range(3):
            same = same & (words[place(a) + k] == words[place(b) + k])
        return F.coalesce(same, F.lit(False))

    repeated = lambda xs: F.sort_array(
        F.transform(F.filter(xs, lambda x, i: equal(x, F.get(xs, i - 1)) | equal(x, F.get(xs, i + 1))), place)
    )
    # A window adds the words up to the next repeated window, three at most.
    covered = lambda at: F.aggregate(
        F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3)))),
        F.lit(0).cast("long"),
        lambda total, x: total + x,
    )
    return _let(numbers, lambda xs: _let(repeated(xs), covered))


# Measures of a text; a null text has no words, lines or characters.
METRICS: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda text: F.size(_words(text)).cast("long"),
    "word_chars": lambda text: F.length(F.concat_ws("", _words(text))).cast("long"),
    "n_symbols": lambda text: _characters(text, "[^#*$%&|<>]"),
    "n_lines": lambda text: F.size(_lines(text)).cast("long"),
    "n_dup_lines": lambda text: _let(_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    "n_repeat_words": lambda text: _let(_words(text), _repeated_words),
    "n_capitals": lambda text: _characters(text, "[^A-Z]"),
}


@dataclass(frozen=True)
class Rule:
    """``fails`` tells from a text's measures whether to reject it."""

    name: str
    fails: Callable[[Mapping[str, Column]], Column]


RULES = (
    Rule("too_short", lambda m: m["n_words"] < 50),
    Rule("repetitive", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    Rule("symbols", lambda m: 10 * m["n_symbols"] > 3 * m["n_words"]),
    Rule("repeated_lines", lambda m: 10 * m["n_dup_lines"] > 3 * m["n_lines"]),
    Rule("word_length", lambda m: ~m["word_chars"].between(2 * m["n_words"], 20 * m["n_words"])),
    Rule("capitals", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
)


class _Measures(Mapping):
    """Measures by name: columns that exist already, else expressions on the text."""

    def __init__(self, text: Column, columns: Mapping[str, Column]) -> None:
        self.text, self.columns = text, columns

    def __getitem__(self, name: str) -> Column:
        return self.columns[name] if name in self.columns else METRICS[name](self.text)

    def __iter__(self):
        return iter(METRICS)

    def __len__(self) -> int:
        return len(METRICS)


class _Needed(dict):
    """Holds the measures that were asked of it."""

    def __missing__(self, name: str) -> Column:
        self[name] = METRICS[name](F.lit(""))
        return self[name]


def needed_measures(rule: Rule) -> set[str]:
    """Names of the measures that a rule looks at."""
    asked = _Needed()
    rule.fails(asked)
    return set(asked)


def order_rules(
    docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS,
    ready: tuple[str, ...] = (),
) -> list[Rule]:
    """Rules by rejected share per second on a sample, best first.

    A rule costs what its measures take to compute, without those that are
    ``ready`` as columns, and a comparison.  Of equal rules the earlier one leads.
    """
    # Taken from the first partitions only: a limit inside a job would read some rows of each.
    rows = docs.select(F.col(text).alias("text")).take(sample_rows)
    sample = docs.sparkSession.createDataFrame(rows, "text string")

    def seconds(value: Column) -> float:
        """The fastest of a few runs: the first ones also compile the expression."""
        times = []
        for _ in range(TIMED_RUNS):
            began = time.perf_counter()
            sample.agg(F.sum(value)).first()
            times.append(time.perf_counter() - began)
        return min(times)

    measures = _Measures(F.col("text"), {})
    rejected = sample.agg(*[F.count_if(rule.fails(measures)).alias(rule.name) for rule in rules]).first()
    needed = {rule.name: needed_measures(rule) - set(ready) for rule in rules}
    idle = seconds(F.length("text"))
    cost = {name: max(seconds(measures[name]) - idle, 0.0) for name in sorted(set().union(*needed.values()))}
    rate = {rule.name: rejected[rule.name] / (COMPARISON_SECONDS + sum(cost[m] for m in needed[rule.name])) for rule in rules}
    return sorted(rules, key=lambda r: -rate[r.name])


def broken_rule(
    text: Column, ordered: list[Rule], columns: Mapping[str, Column] | None = None
) -> Column:
    """Name of the first rule that a text breaks, null if none.

    Later rules are not computed for a text that an earlier one rejects.
    ``columns`` holds measures that the DataFrame has already.
    """
    measures = _Measures(text, columns or {})
    verdict = F
    for rule in ordered:
        verdict = verdict.when(rule.fails(measures), F.lit(rule.name))
    return verdict


def quality_report(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text",
    metrics: tuple[str, ...] = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    rules: tuple[Rule, ...] = RULES,
) -> DataFrame:
    """Per document: its id, the asked ``metrics`` and ``kept``.

    Every row of ``docs`` gives one row, also rows with a null id or repeated
    ones; a null or empty text has zero of everything and is too short.
    """
    ordered = order_rules(docs, text, rules, ready=metrics)
    source = docs.select(F.col(id_column), F.col(text).alias("_text"))
    measured = source.select("*", *(METRICS[m](F.col("_text")).alias(m) for m in metrics))
    kept = broken_rule(F.col("_text"), ordered, {m: F.col(m) for m in metrics}).isNull()
    return measured.select(id_column, *metrics, kept.alias("kept"))
