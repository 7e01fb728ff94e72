"""Test items that occur inside documents.

A short item inside a long document has next to no Jaccard similarity with
it.  So items are partitioned by size, and for each size class the documents
are read as overlapping windows of about that size, within which an item is a
large part.  MinHash finds windows that may hold an item; the item's shingles
are then looked up in the whole document, which decides.

Items too short for a shingle are looked up as whole word sequences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.words import distinct, find_words, hash_words, per_text, shingles, text_blocks

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# An item held to 80 % by a document shares a quarter of some window of its
# class; one of a million such windows has none of its minima in common.
HASHES = 48
# A single word stands in any text by chance, so items of one word say nothing.
LEAST_WORDS = 2
# Items that are searched in one pass over the documents, on average.
ITEMS_PER_PASS = 10_000

_MULTIPLIERS = np.random.default_rng(5).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FILTER_BITS = 16


@dataclass
class ItemIndex:
    """Shingle sets of items, and the minima of each size class in order.

    ``sequences`` has the items shorter than a shingle: per number of words, the
    hashes of their whole sequences and the items that have them.
    """

    sets: list[np.ndarray]
    by_class: dict[int, list[tuple[np.ndarray, np.ndarray]]]
    sequences: dict[int, dict[int, list[int]]]


def _sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    out = []
    for block in text_blocks(texts):
        found = find_words(block)
        values, bounds = distinct(*shingles(hash_words(block, found), found, words))
        out += [values[a:b] if n >= words else values[:0] for a, b, n in zip(bounds, bounds[1:], found.counts)]
    return out


def _short_sequences(texts: pa.Array, words: int) -> dict[int, dict[int, list[int]]]:
    out: dict[int, dict[int, list[int]]] = {}
    for block in text_blocks(texts):
        found = find_words(block)
        hashes = hash_words(block, found)
        for k in range(LEAST_WORDS, words):
            runs, bounds = shingles(hashes, found, k)
            for i in np.flatnonzero(found.counts == k):
                out.setdefault(k, {}).setdefault(int(runs[bounds[i]]), []).append(block.first + int(i))
    return out


def index_items(texts: pa.Array, words: int = SHINGLE_WORDS) -> ItemIndex:
    """Items of class c have 2**c up to 2**(c+1)-1 distinct shingles."""
    sets = _sets(texts, words)
    classes: dict[int, list[int]] = {}
    for i, s in enumerate(sets):
        if len(s):
            classes.setdefault(len(s).bit_length() - 1, []).append(i)
    by_class = {}
    for c, members in sorted(classes.items()):
        by_class[c] = []
        for a in _MULTIPLIERS:
            least = np.array([(sets[i] * a).min() for i in members])
            order = np.argsort(least)
            by_class[c].append((least[order], np.array(members)[order]))
    return ItemIndex(sets, by_class, _short_sequences(texts, words))


def _merge(least: np.ndarray, bounds: np.ndarray, times: int) -> tuple[np.ndarray, np.ndarray]:
    """Minima over runs of ``times`` values within each text."""
    n = -(-np.diff(bounds) // times)
    merged = np.concatenate([[0], np.cumsum(n)])
    starts = np.repeat(bounds[:-1] - times * merged[:-1], n) + times * np.arange(merged[-1])
    return (np.minimum.reduceat(least, starts) if len(starts) else least), merged


def _leading_bits(values: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << _FILTER_BITS, bool)
    table[values >> np.uint64(64 - _FILTER_BITS)] = True
    return table


def find_items(texts: pa.Array, index: ItemIndex, words: int, containment: float) -> list[list[tuple[int, float]]]:
    """Per text: the items it holds and the share of their shingles it has."""
    out: list[list[tuple[int, float]]] = []
    # Leading bits of the minima: most windows are ruled out by one look-up.
    leading = {(c, k): _leading_bits(values) for c, minima in index.by_class.items() for k, (values, _) in enumerate(minima)}
    for block in text_blocks(texts):
        found = find_words(block)
        word_hashes = hash_words(block, found)
        hashes, bounds = shingles(word_hashes, found, words)
        candidates = set()
        for k, a in enumerate(_MULTIPLIERS if len(hashes) else []):
            least, cuts, size = hashes * a, bounds, 0
            for c, minima in index.by_class.items():
                least, cuts = _merge(least, cuts, 1 << (c - size))
                size = c
                # A run of under 2 ** (c + 1) shingles lies within three parts of 2 ** c.
                window = least.copy()
                text = np.repeat(np.arange(block.n), np.diff(cuts))
                for step in (1, 2):
                    near = text[step:] == text[:-step]
                    window[:-step] = np.where(near, np.minimum(window[:-step], least[step:]), window[:-step])
                values, members = minima[k]
                near = np.flatnonzero(leading[c, k][window >> np.uint64(64 - _FILTER_BITS)])
                first, last = (np.searchsorted(values, window[near], side) for side in ("left", "right"))
                for i in np.flatnonzero(last > first):
                    candidates.update((int(text[near[i]]), int(item)) for item in members[first[i] : last[i]])
        held: list[list[tuple[int, float]]] = [[] for _ in range(block.n)]
        for i, item in sorted(candidates):
            own = index.sets[item]
            share = float(np.isin(own, hashes[bounds[i] : bounds[i + 1]]).mean())
            if share >= containment:
                held[i].append((item, share))
        for k, items in index.sequences.items():
            runs, bounds = shingles(word_hashes, found, k)
            at = np.flatnonzero(np.isin(runs, np.array(list(items), np.uint64)))
            where = np.searchsorted(bounds, at, "right") - 1
            for i, run in sorted({(int(i), int(runs[a])) for i, a in zip(where, at) if found.counts[i] >= k}):
                held[i] += [(item, 1.0) for item in items[run]]
        out += held
    return out


def _held_items(text: Column, index: ItemIndex, words: int, containment: float) -> Column:
    @F.arrow_udf(returnType="array<struct<item:int,containment:double>>")
    def search(texts: pa.Array) -> pa.Array:
        rows = [[{"item": i, "containment": s} for i, s in held] for held in find_items(texts, index, words, containment)]
        return pa.array(rows, pa.list_(pa.struct([("item", pa.int32()), ("containment", pa.float64())])))

    return search(text)


def contaminated_documents(
    docs: DataFrame, items: DataFrame, words: int = SHINGLE_WORDS, containment: float = CONTAINMENT,
    id_column: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """(document id, item id, containment) of all items that documents hold.

    An item is held if the document has at least ``containment`` of the item's
    distinct ``words``-word shingles (A-Z lower-cased, split at blanks).  A
    shorter item is held if its words stand in the document one after another.
    Items are searched in passes of about ``ITEMS_PER_PASS``.  Items that are
    null or have fewer than ``LEAST_WORDS`` words are never found; a null text
    holds nothing.  Repeated rows and rows with null ids give their own result
    rows.  If both ids have one name, the item's is called ``item_<name>``.
    """
    item_name = item_id if item_id != id_column else f"item_{item_id}"
    source = docs.select(F.col(id_column).alias("_id"), F.col(text).alias("_text"))
    known = items.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).where("text IS NOT NULL").distinct()
    passes = 1 + known.count() // ITEMS_PER_PASS
    found = []
    for k in range(passes):
        part = known.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k).toArrow()
        index = index_items(part["text"].combine_chunks(), words)
        held = source.select("_id", F.explode(_held_items(F.col("_text"), index, words, containment)).alias("held"))
        ids = docs.sparkSession.createDataFrame(part.select(["id"]).append_column("item", pa.array(range(len(part)), pa.int32())))
        found.append(
            held.select(F.col("_id").alias(id_column), "held.*")
            .join(F.broadcast(ids.select("item", F.col("id").alias(item_name))), "item")  # the rows of one pass
            .select(id_column, item_name, "containment")
        )
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out
