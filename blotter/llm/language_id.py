"""Language identification by a bidirectional gated recurrent network over bytes.

Texts are cut into windows of bytes.  Over each window one network reads
forwards and one backwards; from both states every position gets language
probabilities, and a document's are the mean over all its positions.  The
network is trained here, in numpy, by backpropagation through time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.words import text_blocks

WINDOW = 64
STATES = 8
# Labelled texts the network learns from, and windows taken from each, at most.
TRAINING_TEXTS = 2000
# Parts of a language that the choice of texts starts with.
PARTS = 256
WINDOWS_PER_TEXT = 8
UNKNOWN = "und"


@dataclass
class Network:
    """Weights by direction (0 forwards, 1 backwards); gates in the order reset, update, new."""

    languages: list[str]
    inputs: np.ndarray  # (2, 3 * STATES, 256)
    recurrent: np.ndarray  # (2, 3 * STATES, STATES)
    output: np.ndarray  # (languages, 2 * STATES)
    bias: np.ndarray  # (languages, 1)

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.output, self.bias]


def new_network(languages: list[str], rng: np.random.Generator) -> Network:
    draw = lambda scale, *shape: (rng.standard_normal(shape) * scale).astype(np.float32)
    h = STATES
    return Network(languages, draw(0.3, 2, 3 * h, 256), draw(0.3, 2, 3 * h, h), draw(0.3, len(languages), 2 * h),
                   np.zeros((len(languages), 1), np.float32))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def _run(net: Network, direction: int, windows: np.ndarray, lengths: np.ndarray | None = None, trace: list | None = None):
    """States (position, state, lane) over windows of bytes (position, lane)."""
    steps, lanes = windows.shape
    h, states = STATES, np.zeros((steps, STATES, lanes), np.float32)
    state = np.zeros((STATES, lanes), np.float32)
    order = range(steps) if direction == 0 else range(steps - 1, -1, -1)
    gates, fed = (np.empty((3 * h, lanes), np.float32) for _ in range(2))
    for t in order:
        np.take(net.inputs[direction], windows[t], axis=1, out=gates, mode="clip")
        np.matmul(net.recurrent[direction], state, out=fed)
        gates[: 2 * h] += fed[: 2 * h]
        both = _sigmoid(gates[: 2 * h])
        new = gates[2 * h :]
        if trace is not None:
            trace.append((t, both.copy(), fed[2 * h :].copy(), state))
        fed[2 * h :] *= both[:h]
        new += fed[2 * h :]
        np.tanh(new, out=new)
        if trace is not None:
            trace[-1] += (new.copy(),)
        state = states[t]
        previous = trace[-1][3] if trace is not None else (states[t - 1] if direction == 0 else states[(t + 1) % steps])
        np.subtract(previous, new, out=state)
        state *= both[h:]
        state += new
        if lengths is not None and direction == 1:
            state *= lengths > t  # reading backwards begins at the text's end
    return states


def _probabilities(net: Network, forwards: np.ndarray, backwards: np.ndarray) -> np.ndarray:
    """(position, language, lane)"""
    scores = net.output[:, :STATES] @ forwards
    scores += net.output[:, STATES:] @ backwards
    scores += net.bias
    np.clip(scores, -30, 30, out=scores)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def _gradients(net: Network, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over all positions of full windows."""
    steps, lanes = windows.shape
    h, traces = STATES, ([], [])
    states = [_run(net, d, windows, trace=traces[d]) for d in (0, 1)]
    error = _probabilities(net, *states)
    error[:, labels, np.arange(lanes)] -= 1
    error /= steps * lanes
    out = [np.zeros_like(p) for p in net.parameters()]
    out[3] += error.sum(axis=(0, 2))[:, None]
    for d in (0, 1):
        out[2][:, d * h : (d + 1) * h] = np.einsum("tcn,thn->ch", error, states[d])
        outer = net.output[:, d * h : (d + 1) * h].T @ error
        carried = np.zeros((h, lanes), np.float32)
        per_byte = np.zeros((256, 3 * h), np.float32)
        for t, both, fed, state, new in reversed(traces[d]):
            carried = carried + outer[t]
            reset, update = both[:h], both[h:]
            d_new = carried * (1 - update) * (1 - new * new)
            d_update = carried * (state - new) * update * (1 - update)
            d_reset = d_new * fed * reset * (1 - reset)
            np.add.at(per_byte, windows[t], np.concatenate([d_reset, d_update, d_new]).T)
            to_fed = np.concatenate([d_reset, d_update, d_new * reset])
            out[1][d] += to_fed @ state.T
            carried = carried * update + net.recurrent[d].T @ to_fed
        out[0][d] = per_byte.T
    return out


def train_network(texts: list[bytes], labels: list[str], steps: int = 400, lanes: int = 192, rate: float = 0.02, seed: int = 3) -> Network:
    """Adam over random batches of windows taken from all over the texts."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    net = new_network(languages, rng)
    windows, owners = [], []
    for text, label in zip(texts, labels):
        data = np.frombuffer(text * (1 + WINDOW // max(1, len(text))), np.uint8)  # a short text repeats
        if len(text):
            starts = rng.integers(0, len(data) - WINDOW + 1, min(WINDOWS_PER_TEXT, 1 + len(data) // WINDOW))
            windows += [data[s : s + WINDOW] for s in starts]
            owners += [languages.index(label)] * len(starts)
    if len(languages) < 2 or not windows:
        return net
    windows, owners = np.array(windows), np.array(owners)
    moments = [[np.zeros_like(p) for p in net.parameters()] for _ in range(2)]
    by_language = [np.flatnonzero(owners == k) for k in range(len(languages))]
    by_language = [x for x in by_language if len(x)]
    for step in range(1, steps + 1):
        # Languages take equal parts of a batch, however rare they are.
        chosen = np.concatenate([rng.choice(x, 1 + lanes // len(by_language)) for x in by_language])
        gradients = _gradients(net, np.ascontiguousarray(windows[chosen].T), owners[chosen])
        for p, g, m, v in zip(net.parameters(), gradients, *moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * min(1, 3 * (1 - step / (steps + 1))) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def pooled_probabilities(net: Network, texts: pa.Array, lanes: int = 4096) -> np.ndarray:
    """Mean language probabilities over all bytes of each text; zeros for an empty one."""
    out = [np.zeros((0, len(net.languages)))]
    for block in text_blocks(texts, lanes * WINDOW):
        sizes = np.diff(block.bounds)
        n = -(-sizes // WINDOW)  # windows per text; the last is filled up
        owners = np.repeat(np.arange(block.n), n)
        first = np.concatenate([[0], np.cumsum(n)])
        offsets = (np.arange(first[-1]) - first[owners]) * WINDOW
        lengths = np.minimum(WINDOW, sizes[owners] - offsets)
        total = np.zeros((block.n, len(net.languages)))
        data = np.append(block.data, np.zeros(WINDOW, np.uint8))
        for a in range(0, len(owners), lanes):
            part = slice(a, a + lanes)
            at = (block.bounds[owners[part]] + offsets[part])[None, :] + np.arange(WINDOW)[:, None]
            windows, length = data[at].astype(np.intp), lengths[part]
            found = _probabilities(net, _run(net, 0, windows), _run(net, 1, windows, length))
            if length.min() < WINDOW:
                found *= (np.arange(WINDOW)[:, None] < length)[:, None, :]
            for k, one in enumerate(found.sum(axis=0)):
                total[:, k] += np.bincount(owners[part], one, minlength=block.n)
        out.append(total / np.maximum(sizes, 1)[:, None])
    return np.concatenate(out)


def fit_language_network(labelled: DataFrame, text: str = "text", language: str = "lang", limit: int = TRAINING_TEXTS) -> Network:
    """Learn from at most ``limit`` different texts, equally many of each language.

    Languages take turns, so one with few texts leaves its places to the
    others.  Within a language a hash of the text decides.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang")).dropna()
    rows = rows.withColumn("hash", F.xxhash64("text"))
    # Hashes stand for the texts until the sample is known, so that few texts move.
    # The first of each part come before the first of all, so no task sorts a whole language.
    picked = rows.select("lang", "hash").distinct().withColumn("part", F.pmod("hash", F.lit(PARTS)))
    for keys in (["lang", "part"], ["lang"]):
        turn = F.row_number().over(Window.partitionBy(*keys).orderBy("hash"))
        picked = picked.withColumn("turn", turn).where(F.col("turn") <= limit)
    picked = picked.orderBy("turn", "lang").limit(limit).select("lang", "hash")
    sample = rows.join(F.broadcast(picked), ["lang", "hash"]).distinct()  # at most ``limit`` rows picked
    rows = sample.orderBy("hash", "text", "lang").toArrow()
    return train_network([t.encode() for t in rows["text"].to_pylist()], rows["lang"].to_pylist())


def identify_language(text: Column, net: Network) -> Column:
    """Struct of ``lang`` and ``score``, the pooled probability of that language.

    A text that is null or has no letter is ``und`` with score 0.
    """

    @F.arrow_udf(returnType="lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        found = pooled_probabilities(net, texts)
        best = found.argmax(axis=1) if net.languages else []
        return pa.StructArray.from_arrays(
            [pa.array([net.languages[i] for i in best], pa.string()), pa.array(found.max(axis=1))], ["lang", "score"]
        )

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not net.languages:
        return unknown
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), identify(text)).otherwise(unknown)
