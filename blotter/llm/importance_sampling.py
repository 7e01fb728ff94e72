"""Documents resampled so that they look like a target corpus.

Two bags of hashed word n-grams, one of the target texts and one of all raw
texts, are generative models of words and word pairs.  The log ratio of a
document's probability under the two is its importance weight.  Adding
Gumbel noise and keeping the k largest sums draws k documents without
replacement in proportion to their weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.scratch import Scratch
from blotter.llm.words import NOT_BLANK, find_words, hash_words, per_text, shingles, text_blocks

BUCKET_BITS = 14
# Labelled documents that the target's model is fitted on, about; each task gets their ids.
TARGET_DOCUMENTS = 100_000
# Rows that one step of the search for the k-th largest key may bring to the driver.
KEYS_TO_SORT = 10_000


def _ngrams(block) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets of words and of word pairs, and where those of each text begin."""
    words = find_words(block, NOT_BLANK)
    hashes = hash_words(block, words)
    shift = np.uint64(64 - BUCKET_BITS)
    pairs, bounds = shingles(hashes, words, 2)
    return [(hashes >> shift, words.bounds), (pairs >> shift, bounds)]


def ngram_counts(texts: DataFrame) -> np.ndarray:
    """Counts per bucket over (text, in_target) rows: of all texts and of the target's."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int64)
        for batch in batches:
            target = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for block in text_blocks(batch.column(0)):
                chosen = target[block.first : block.first + block.n]
                for buckets, bounds in _ngrams(block):
                    total[0] += np.bincount(buckets.astype(np.int64), minlength=total.shape[1])
                    ours = buckets[np.repeat(chosen, np.diff(bounds))]
                    total[1] += np.bincount(ours.astype(np.int64), minlength=total.shape[1])
        some = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(some), pa.array(total[0][some]), pa.array(total[1][some])], ["bucket", "raw", "target"]
        )

    summed = (
        texts.mapInArrow(count, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw"), F.sum("target"))
        .toArrow()  # one row per bucket
    )
    out = np.zeros((2, 1 << BUCKET_BITS))
    out[:, summed[0].to_numpy()] = [summed[1].to_numpy(), summed[2].to_numpy()]
    return out


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """Per bucket: log of its share in the target over its share in all texts, smoothed."""
    share = (counts + 1) / (counts.sum(axis=1, keepdims=True) + counts.shape[1])
    return np.log(share[1]) - np.log(share[0])


def importance_weight(text: Column, ratios: np.ndarray) -> Column:
    """Log ratio of a text's probability under the target and the raw model; 0 without words."""

    @F.arrow_udf(returnType="double")
    def weigh(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for block in text_blocks(texts):
            out.append(sum(per_text(np.add, ratios[b.astype(np.int64)], bounds, 0.0) for b, bounds in _ngrams(block)))
        return pa.array(np.concatenate(out))

    return weigh(text)


def kth_largest(keys: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a double column, by counting in ever finer ranges."""
    low, high = keys.agg(F.min(column), F.max(column)).first()
    above = 0  # values known to be larger than ``high``
    while True:
        inside = keys.where(F.col(column).between(low, high))
        if low == high:
            return low
        width = (high - low) / 1000
        part = F.least(F.floor((F.col(column) - low) / width), F.lit(999)) if width > 0 else F.lit(0)
        ranges = inside.groupBy(part.alias("part")).agg(F.count("*"), F.min(column), F.max(column)).collect()
        for _, n, first, last in sorted(ranges, key=lambda r: -r[0]):
            if above + n >= k:
                break
            above += n
        if n <= KEYS_TO_SORT or (first, last) == (low, high):
            rest = keys.where(F.col(column).between(first, last)).select(column).toArrow()[0].to_numpy()
            return float(np.sort(rest)[::-1][k - above - 1])
        low, high = first, last


def resample(
    docs: DataFrame, target_ids: DataFrame, share: float, id_column: str = "doc_id", text: str = "text", seed: int = 7,
    target_documents: int = TARGET_DOCUMENTS,
) -> DataFrame:
    """Per document: its id, ``log_weight`` and whether it is in the sample (``kept``).

    ``target_ids`` holds the ids of documents that represent the target.  Of more
    than ``target_documents``, about so many are chosen by a hash of their id to
    fit the target's model; the raw model counts all documents.  ``share`` of
    all documents are kept.  The noise depends on the id and text alone, so a
    run is repeatable; equal rows have equal keys and are kept or left
    together.  A null text has no words and weight 0.  Documents with a null id
    are weighed and drawn like others, but never represent the target.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    ids = target_ids.select(F.col(id_column).alias("_id")).dropna().distinct()
    chosen = min(1.0, target_documents / max(1, ids.count()))
    ids = ids.where(F.pmod(F.xxhash64("_id", F.lit("target")), F.lit(1 << 32)) < chosen * (1 << 32)).withColumn("_target", F.lit(True))
    source = docs.select(F.col(id_column).alias("_id"), F.col(text).alias("_text"))
    marked = source.join(F.broadcast(ids), "_id", "left")
    ratios = log_ratios(ngram_counts(marked.select("_text", F.coalesce("_target", F.lit(False)))))
    uniform = (F.pmod(F.xxhash64("_id", F.length("_text"), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    gumbel = -F.log(-F.log(uniform))
    weighed = source.select("_id", importance_weight(F.col("_text"), ratios).alias("log_weight"), gumbel.alias("_noise"))
    keys = scratch.write(weighed.withColumn("_key", F.col("log_weight") + F.col("_noise")), "weights")
    n = keys.count()
    least = kth_largest(keys, "_key", max(1, math.ceil(share * n))) if n else 0.0
    return keys.select(F.col("_id").alias(id_column), "log_weight", (F.col("_key") >= least).alias("kept"))
