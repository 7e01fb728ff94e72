"""Documents packed into training windows of several sizes.

Each task packs the documents that it reads, so nothing is shuffled and the
tokens of a few million places are in memory at a time:

* a document longer than the largest window fills whole windows of its own,
  and its end is packed like a short document;
* the longest piece left opens a window of the smallest size that holds it,
  and the rest of the window is filled with the longest pieces that fit;
* only where no piece fits, one is cut, so every window is full;
* windows are dealt to steps of about equally many tokens, the largest first,
  so each step has its share of long and of short windows.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from blotter.llm.word_tokens import load_encoder

# Window sizes in tokens; powers of two.
CONTEXTS = (256, 512, 1024, 2048)
# Tokens that are packed together.
BUFFER_TOKENS = 1 << 22
# Tokens of a training step.
STEP_TOKENS = 1 << 17
# Windows in one batch of results.
BATCH_WINDOWS = 1024

# (document, first token, number of tokens)
Piece = tuple[int, int, int]


class _Pool:
    """Pieces by length; bit n of ``lengths`` is set while there is one of n tokens."""

    def __init__(self) -> None:
        self.pieces: dict[int, list[Piece]] = defaultdict(list)
        self.lengths = 0

    def put(self, piece: Piece) -> None:
        self.pieces[piece[2]].append(piece)
        self.lengths |= 1 << piece[2]

    def take_longest(self, most: int) -> Piece | None:
        """The longest piece of at most so many tokens, if there is one."""
        length = (self.lengths & ((2 << most) - 1)).bit_length() - 1
        if length < 1:
            return None
        piece = self.pieces[length].pop()
        if not self.pieces[length]:
            self.lengths ^= 1 << length
        return piece


def fill_windows(pieces: list[Piece], contexts: tuple[int, ...] = CONTEXTS) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows made of the pieces, and the pieces left that don't fill one.

    Pieces longer than the largest window are cut into whole windows first.
    """
    largest, pool, windows = max(contexts), _Pool(), []
    for doc, start, length in pieces:
        whole = length - length % largest
        windows += [[(doc, start + at, largest)] for at in range(0, whole, largest)]
        if length > whole:
            pool.put((doc, start + whole, length - whole))
    while first := pool.take_longest(largest):
        window, room = [first], min(c for c in contexts if c >= first[2]) - first[2]
        while room:
            piece = pool.take_longest(room)
            if piece is None:
                piece = pool.take_longest(largest)
                if piece is None:
                    return windows, window
                doc, start, length = piece
                pool.put((doc, start + room, length - room))
                piece = (doc, start, room)
            window.append(piece)
            room -= piece[2]
        windows.append(window)
    return windows, []


def split_exactly(pieces: list[Piece]) -> list[list[Piece]]:
    """Windows of different powers of two that hold the pieces without padding."""
    windows, left, total = [], pieces[::-1], sum(length for _, _, length in pieces)
    while total:
        window, room = [], 1 << (total.bit_length() - 1)
        total -= room
        while room:
            doc, start, length = left.pop()
            if length > room:
                left.append((doc, start + room, length - room))
                length = room
            window.append((doc, start, length))
            room -= length
        windows.append(window)
    return windows


def deal_to_steps(sizes: list[int], step_tokens: int = STEP_TOKENS) -> list[int]:
    """Step of each window: the largest windows first, each to the step with fewest tokens."""
    steps = [(0, i) for i in range(-(-sum(sizes) // step_tokens))]
    found = [0] * len(sizes)
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        tokens, step = steps[0]
        heapq.heapreplace(steps, (tokens + sizes[k], step))
        found[k] = step
    return found


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text",
                   contexts: tuple[int, ...] = CONTEXTS, buffer_tokens: int = BUFFER_TOKENS) -> DataFrame:
    """Pieces of documents, and where each lies in which training window.

    ``tokenizer`` is the JSON text of a tokenizer of single words.  Each
    document is its token ids and then ``end_id``; a null text counts as empty.
    Rows are packed one by one, whatever their id, so repeated rows and null
    ids are packed like others.  Returns per piece: the document's id, ``start``
    (its tokens before the piece), ``length``, ``doc_tokens``, ``sequence_id`` of
    the window, ``offset`` there, the window's size ``context``, the training
    ``step`` and ``ids`` as little-endian unsigned 32-bit integers.  All windows
    have a size of ``contexts``, but for up to eleven smaller powers of two that
    hold the last tokens of a task.
    """
    counts = [StructField(name, LongType()) for name in ("start", "length", "doc_tokens", "sequence_id", "offset")]
    more = [StructField("context", IntegerType()), StructField("step", LongType()), StructField("ids", BinaryType())]
    id_field = docs.select(F.col(id_column).alias("id")).schema[0]
    schema = StructType([id_field, *counts, *more])
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer).encode
        task = TaskContext.get().partitionId() << 33
        texts: dict[int, tuple[object, bytes]] = {}
        pending: list[Piece] = []
        id_type = pa.null()
        n_docs = n_tokens = sequences = steps = 0

        def results(windows: list[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal sequences, steps
            sizes = [sum(length for _, _, length in w) for w in windows]
            own_steps = deal_to_steps(sizes)
            types = [id_type, *[pa.int64()] * 5, pa.int32(), pa.int64(), pa.binary()]
            for first in range(0, len(windows), BATCH_WINDOWS):
                rows = []
                for k in range(first, min(first + BATCH_WINDOWS, len(windows))):
                    offset = 0
                    for doc, start, length in windows[k]:
                        key, ids = texts[doc]
                        part = ids[4 * start : 4 * (start + length)]
                        place = (task + sequences + k, offset, sizes[k], task + steps + own_steps[k])
                        rows.append((key, start, length, len(ids) // 4, *place, part))
                        offset += length
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema.names)
            sequences += len(windows)
            steps += max(own_steps, default=-1) + 1

        for batch in batches:
            id_type = batch.column(0).type
            for key, text in zip(batch.column(0), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                texts[n_docs] = key.as_py(), ids
                pending.append((n_docs, 0, len(ids) // 4))
                n_docs += 1
                n_tokens += len(ids) // 4
                if n_tokens >= buffer_tokens:
                    windows, pending = fill_windows(pending, contexts)
                    yield from results(windows)
                    texts = {doc: texts[doc] for doc, _, _ in pending}
                    n_tokens = 0
        windows, pending = fill_windows(pending, contexts)
        yield from results(windows + split_exactly(pending))

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(run, schema).withColumnRenamed("id", id_column)
