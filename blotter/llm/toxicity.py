"""Toxicity scores from a sparse linear model over hashed word features.

Features are words, pairs of neighbouring words and pairs with one word
between them (skip-grams), lower-cased and hashed.  FTRL-proximal trains a
logistic regression on them: each coordinate has its own learning rate, and
the L1 term leaves most weights exactly zero, so the model is small enough to
send to every task whatever the size of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.words import ALPHANUMERIC, Block, find_words, hash_words, mix, text_blocks

FEATURE_BITS = 20
# Labelled texts the model learns from, at most.
TRAINING_TEXTS = 6000


@dataclass
class LinearModel:
    """Non-zero weights by hashed feature, in feature order, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a block's texts, and the text of each feature."""
    words = find_words(block, ALPHANUMERIC)
    hashes = hash_words(block, words)
    text = np.repeat(np.arange(block.n), words.counts)
    parts, owners = [hashes], [text]
    for gap in (1, 2):
        together = text[gap:] == text[:-gap]
        pairs = mix(hashes[:-gap] * np.uint64(2 * gap + 1) ^ (hashes[gap:] >> np.uint64(gap)))
        parts.append(pairs[together])
        owners.append(text[gap:][together])
    features = np.concatenate(parts) >> np.uint64(64 - FEATURE_BITS)
    return features.astype(np.int64), np.concatenate(owners)


def train_ftrl(
    texts: pa.Array, toxic: np.ndarray, epochs: int = 12, alpha: float = 4.0, beta: float = 1.0,
    l1: float = 8.0, l2: float = 0.0, seed: int = 11,
) -> LinearModel:
    """Fit the model on labelled texts, one at a time in a seeded order."""
    rows = []
    for block in text_blocks(texts):
        features, owners = text_features(block)
        order = np.argsort(owners, kind="stable")
        cuts = np.searchsorted(owners[order], np.arange(1, block.n))
        rows += [np.unique(f) for f in np.split(features[order], cuts)]
    size = 1 << FEATURE_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)  # the last place is the bias

    def weights(at):
        zs = z[at]
        w = -(zs - np.sign(zs) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2)
        return np.where(np.abs(zs) <= l1, 0.0, w)

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            at = np.append(rows[i], size)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - toxic[i]
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient**2
    final = weights(np.arange(size + 1))
    used = np.flatnonzero(final[:size])
    return LinearModel(used, final[used], float(final[size]))


def score_texts(texts: pa.Array, model: LinearModel) -> np.ndarray:
    out = []
    dense = np.zeros(1 << FEATURE_BITS)
    dense[model.features] = model.weights
    for block in text_blocks(texts):
        features, owners = text_features(block)
        hit = dense[features] != 0
        pairs = np.unique(owners[hit] * np.int64(len(dense)) + features[hit])  # each feature once per text
        total = np.bincount(pairs // len(dense), dense[pairs % len(dense)], minlength=block.n) + model.bias
        out.append(1 / (1 + np.exp(-np.clip(total, -35, 35))))
    return np.concatenate(out) if out else np.zeros(0)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text",
    label: str = "toxic", limit: int = TRAINING_TEXTS,
) -> LinearModel:
    """Learn from at most ``limit`` labelled documents, picked by a hash of their id.

    ``labels`` holds ids with a 0/1 label; rows with a null in either are left
    out.  Without any labelled text every score is one half.
    """
    chosen = (
        labels.select(F.col(id_column).alias("_id"), F.col(label).cast("int").alias("_label"))
        .dropna()
        .orderBy(F.xxhash64("_id"), "_id", "_label")
        .limit(limit)
    )
    rows = (
        docs.select(F.col(id_column).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
        .join(F.broadcast(chosen), "_id")  # at most ``limit`` rows
        .toArrow()
        .sort_by([("_id", "ascending"), ("_label", "ascending"), ("_text", "ascending")])
    )
    return train_ftrl(rows["_text"].combine_chunks(), rows["_label"].to_numpy())


def toxicity_score(text: Column, model: LinearModel) -> Column:
    """Probability that a text is toxic; a null or wordless text gets that of no words."""

    @F.arrow_udf(returnType="double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(texts, model))

    return score(text)
