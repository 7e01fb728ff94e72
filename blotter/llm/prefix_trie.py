"""Trie of conversations by their turns, built from containers that burst.

A conversation is the sequence of its turn ids.  All conversations start in one
container.  A container of too many different ones bursts: its members' common
beginning becomes a node of the trie's heads, and they move to containers by
the turn that follows.  So long common beginnings take one round, not one per
turn.  The containers that remain are sorted and swept into nodes, each in one
pass with a stack of the current path; the heads are swept last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from blotter.llm.scratch import Scratch

# A turn id is a digest of role and text, then the text's size in bytes.
DIGEST_BYTES, SIZE_BYTES = 16, 4
ID_BYTES = DIGEST_BYTES + SIZE_BYTES
# Different conversations in a container that isn't split further.
CONTAINER_PATHS = 2000
BATCH_ROWS = 10_000

NO_ENDS = hashlib.sha256(b"").hexdigest()
NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string"
)


def conversation_turns(rows: DataFrame) -> DataFrame:
    """One row (conv_id, turns) per conversation of (conv_id, turn, role, text) rows.

    ``turns`` are turn ids in the order of ``turn``, null first; turns of equal
    number are ordered by role, then by id.  A null role or text is empty.  Rows
    that repeat are turns of their own, and rows without conv_id are left out.
    A conversation's turn ids must fit in one row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * DIGEST_BYTES)
    size = F.lpad(F.hex(F.octet_length(text)), 2 * SIZE_BYTES, "0")
    turn = F.struct("turn", role.alias("role"), F.unhex(F.concat(digest, size)).alias("id"))
    ordered = F.sort_array(F.collect_list(turn))
    return rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.transform(ordered, lambda t: t["id"]).alias("turns"))


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches."""
    kept: list[tuple] = []
    for row in rows:
        kept.append(row)
        if len(kept) == BATCH_ROWS:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*kept), schema)], schema=schema)
            kept = []
    if kept:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*kept), schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _different_paths(conversations: DataFrame) -> DataFrame:
    """Each different sequence of turns once, with those that consist of it.

    Equal ones lie side by side after sorting, and the digest of their ids is
    updated id by id, so any number of them needs little memory.
    """
    schema = pa.schema([("path", pa.binary()), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends", pa.string())])

    def merge(rows: Iterator[tuple]) -> Iterator[tuple]:
        path = first = digest = None
        n = 0
        for next_path, conv_id in rows:
            if next_path != path:
                if n:
                    yield path, first, n, digest.hexdigest()
                path, first, n, digest = next_path, conv_id, 0, hashlib.sha256()
            digest.update(b"%s%d" % (b"," if n else b"", conv_id))
            n += 1
        if n:
            yield path, first, n, digest.hexdigest()

    path = F.unhex(F.array_join(F.transform("turns", F.hex), ""))
    rows = conversations.select(path.alias("path"), F.col("conv_id").cast("long").alias("conv_id"))
    ordered = rows.repartition("path").sortWithinPartitions("path", "conv_id")
    return ordered.mapInArrow(
        lambda batches: _in_batches(merge(_rows(batches)), schema), "path binary, conv_id long, n_convs long, ends string"
    )


def common_turns(a: bytes, b: bytes) -> int:
    """Number of turns that two paths have in common from the start."""
    most, n = min(len(a), len(b)) // ID_BYTES, 0
    while n < most and a[n * ID_BYTES : (n + 1) * ID_BYTES] == b[n * ID_BYTES : (n + 1) * ID_BYTES]:
        n += 1
    return n


@F.arrow_udf(returnType=IntegerType())
def _common_turns(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array((common_turns(x.as_py(), y.as_py()) for x, y in zip(a, b)), pa.int32())


class _Node:
    """A node of the current path; what its subtree adds up to so far."""

    __slots__ = ("depth", "size", "conv_id", "n_convs", "children", "leaves", "saved", "ends", "below")

    def __init__(self, depth: int, size: int) -> None:
        self.depth, self.size, self.conv_id, self.ends = depth, size, None, NO_ENDS
        self.n_convs = self.children = self.leaves = self.saved = 0
        self.below: list[_Node] = []

    def add(self, conv_id: int, n_convs: int, children: int, leaves: int, saved: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs
        self.children += children
        self.leaves += leaves
        self.saved += saved

    def row(self, parent: int | None) -> tuple:
        return (self.conv_id, self.depth, parent, self.n_convs, self.children, self.leaves, self.saved, self.ends)


def sweep(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Nodes of containers whose paths arrive in order.

    Rows hold the container, the depth of the head above it (-1: none) with that
    head's key and smallest conversation, a path, and what ends at or hangs below
    the path's last node.  A node is complete once the next path leaves it, and
    its row follows when its parent is complete.
    """
    stack: list[_Node] = []
    container = head = parent = None
    before = b""

    def close(keep: int) -> Iterator[tuple]:
        while len(stack) > keep:
            node = stack.pop()
            node.leaves = node.leaves if node.children else 1
            node.saved += (node.n_convs - 1) * node.size
            yield from ((*child.row(node.conv_id), None) for child in node.below)
            node.below = []
            if stack:
                stack[-1].add(node.conv_id, node.n_convs, 1, node.leaves, node.saved)
                stack[-1].below.append(node)
            else:
                yield *node.row(parent), head

    for key, above, own_head, own_parent, path, conv_id, n_convs, children, leaves, saved, ends in rows:
        if key != container:
            yield from close(0)
            container, head, parent, common = key, own_head, own_parent, above
        else:
            common = common_turns(before, path)
            yield from close(common - above)
        for depth in range(common + 1, len(path) // ID_BYTES + 1):
            size = path[depth * ID_BYTES - SIZE_BYTES : depth * ID_BYTES] if depth else b""
            stack.append(_Node(depth, int.from_bytes(size, "big")))
        if conv_id is not None:  # else all below the path's end comes with other paths
            stack[-1].add(conv_id, n_convs, children, leaves, saved)
        stack[-1].ends = ends or NO_ENDS
        before = path
    yield from close(0)


def _sweep(paths: DataFrame) -> DataFrame:
    """Nodes of sorted containers; the top one of a container names the head above it."""
    schema = pa.schema([(f.split()[0], pa.string() if "string" in f else pa.int64()) for f in NODE.split(", ")] + [("head", pa.string())])
    columns = ["container", "above", "head", "parent_id", "path", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    return paths.select(*columns).mapInArrow(lambda batches: _in_batches(sweep(_rows(batches)), schema), f"{NODE}, head string")


def prefix_trie(conversations: DataFrame, container_paths: int = CONTAINER_PATHS) -> DataFrame:
    """Nodes of the trie of (conv_id, turns) rows; ids are unique and not null.

    A node stands for a sequence of turns that conversations start with, its
    members; the root is the empty one.  Returns per node the smallest member
    ``conv_id``, ``depth``, the parent's smallest member, the numbers of members,
    children and leaves below, ``saved_tokens`` (bytes of text that need not be
    processed again if each node is processed once) and the SHA-256 of the ids
    that end there, in order and comma-joined.  Without conversations there are
    no nodes.
    """
    scratch = Scratch(conversations.sparkSession)
    none = F.lit(None)
    start = {"container": F.lit(""), "above": F.lit(-1), "head": none.cast("string"), "parent_id": none.cast("long")}
    open_paths = scratch.write(_different_paths(conversations).withColumns(start), "paths")
    closed, heads, ended = [], [], []
    while True:
        sizes = open_paths.groupBy("container").agg(
            F.count("*").alias("n"), F.min("path").alias("least"), F.max("path").alias("most"), F.min("conv_id").alias("first_id")
        )
        burst = sizes.where(F.col("n") > container_paths).withColumn("common", _common_turns("least", "most"))
        beginning = F.substring("least", F.lit(1), F.col("common") * ID_BYTES)
        burst = scratch.write(
            burst.select("container", "common", "first_id", beginning.alias("beginning"), F.sha2(beginning, 256).alias("key")), "heads"
        )
        if burst.isEmpty():
            closed.append(open_paths)
            break
        closed.append(open_paths.join(burst, "container", "left_anti"))
        heads.append(burst.select("key", F.col("beginning").alias("path")))
        depth = F.octet_length("path") / ID_BYTES
        next_turns = F.sha2(F.substring("path", F.lit(1), (F.col("common") + 1) * ID_BYTES), 256)
        moved = open_paths.drop("above", "head", "parent_id").join(burst.drop("beginning"), "container").select(
            "path", "conv_id", "n_convs", "ends", F.when(depth > F.col("common"), next_turns).alias("container"),
            F.col("common").alias("above"), F.col("key").alias("head"), F.col("first_id").alias("parent_id"),
        )
        moved = scratch.write(moved, "moved")
        ended.append(moved.where("container IS NULL"))
        open_paths = moved.where("container IS NOT NULL")

    union = lambda frames: frames[0] if len(frames) == 1 else frames[0].union(union(frames[1:]))
    zeros = {name: F.lit(0).cast("long") for name in ("n_children", "n_leaves", "saved_tokens")}
    containers = union([c.select("path", "conv_id", "n_convs", "ends", "container", "above", "head", "parent_id") for c in closed])
    ordered = containers.withColumns(zeros).repartition("container").sortWithinPartitions("container", "path")
    nodes = scratch.write(_sweep(ordered), "nodes")
    if not heads:
        return nodes.drop("head")

    # What hangs directly below each head, and the conversations that end there.
    below = nodes.where("head IS NOT NULL").select(
        "head", "conv_id", "n_convs", F.lit(1).alias("n_children"), "n_leaves", "saved_tokens", none.cast("string").alias("ends")
    )
    at = union(ended).withColumns(zeros).select("head", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends")
    sums = below.union(at).groupBy("head").agg(
        F.min("conv_id").alias("conv_id"), F.max("ends").alias("ends"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
    )
    # At most one head per full container and round, so one task can sweep them.
    parts = union(heads).join(sums.withColumnRenamed("head", "key"), "key", "left").select(
        F.lit("").alias("container"), F.lit(-1).alias("above"), none.cast("string").alias("head"), none.cast("long").alias("parent_id"), "path",
        "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends",
    )
    return nodes.union(_sweep(parts.coalesce(1).sortWithinPartitions("path"))).drop("head")
