"""The prefix trie of conversations: which turns they share, and what sharing them saves.

Conversations are sorted by their turns and cut into ranges, so that a node's
conversations follow one another. Only the nodes on the way to a range's first
conversation can reach over more than one range; they are the skeleton, which
is as large as the ranges' first paths and is sent to every task. A task walks
its sorted range once and finishes all other nodes. For skeleton nodes it gives
partial sums, which are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from salesmart.session import stored

# Bytes of a turn's hash within a path.
WIDTH = 16
NODES_AT_ONCE = 4096
NO_ENDS = hashlib.sha256().hexdigest()
NODE_COLUMNS = [
    "node", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "split",
]
NODE_TYPES = [pa.binary(), pa.binary(), *[pa.int64()] * 6, pa.string(), pa.bool_()]
NODE_SCHEMA = "node binary, parent binary, " + ", ".join(f"{c} long" for c in NODE_COLUMNS[2:8]) + ", ends_sha256 string, split boolean"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path``, the hashes of its turns one after another, and ``chars``, their lengths.

    Only hashes are brought together, never texts.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    entry = F.struct(
        "turn", role.alias("role"),
        F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary")).alias("hash"),
        F.char_length(text).alias("chars"),
    )
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", entry.alias("entry"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id"), allowMissingColumns=True)
    return (
        rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("turns"))
        .select(F.col("conv_id").cast("long"), F.unhex(F.array_join("turns.hash", "")).alias("path"), F.col("turns.chars").alias("chars"))
    )


def _shared(a: bytes, b: bytes) -> int:
    """The number of turns that two paths have in common at their start."""
    low, high = 0, min(len(a), len(b)) // WIDTH
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle * WIDTH] == b[:middle * WIDTH]:
            low = middle
        else:
            high = middle - 1
    return low


class _Node:
    """A node on the way to the current conversation, with the sums over its part of the range."""

    __slots__ = ("path", "chars", "begun", "first", "convs", "children", "inner", "leaves", "saved", "ends")

    def __init__(self, path, chars: int, begun: bool):
        self.path, self.chars = path, chars
        self.begun = begun  # in an earlier range
        self.inner = False  # has a longer conversation in this range
        self.first = self.ends = None
        self.convs = self.children = self.leaves = self.saved = 0


def _finish(way: list[_Node], goes_on: bool, run_is_cut: bool) -> tuple:
    """Take the last node off the way, add its sums to its parent's, and return its row.

    A node counts for its parent in the range where it begins, and as a leaf in
    the one where it ends, since longer conversations come after shorter ones.
    """
    depth, node = len(way) - 1, way.pop()
    node.leaves += not goes_on and not node.inner
    node.saved += (node.convs - (not node.begun)) * node.chars
    if way:
        parent = way[-1]
        parent.inner = True
        parent.first = node.first if parent.first is None else min(parent.first, node.first)
        parent.convs += node.convs
        parent.children += not node.begun
        parent.leaves += node.leaves
        parent.saved += node.saved
    split = node.begun or goes_on
    ends = None if run_is_cut else node.ends.hexdigest() if node.ends else None if split else NO_ENDS
    return (
        node.path.digest(), way[-1].path.digest() if way else None, depth, node.first, node.convs,
        node.children, node.leaves, node.saved, ends, split,
    )


def _walk(rows: Iterator[tuple[bytes, int, list[int]]], before: bytes | None, after: bytes | None) -> Iterator[tuple]:
    """The nodes of one sorted range, given the last path before it and the first one after it."""
    way: list[_Node] = []
    current = b""
    for path, conv_id, chars in rows:
        if way:
            keep = _shared(current, path)
            while len(way) - 1 > keep:
                yield _finish(way, False, way[-1].begun and current[:(len(way) - 1) * WIDTH] == before)
            known = -1
        else:
            known = -1 if before is None else _shared(before, path)
            way.append(_Node(hashlib.md5(), 0, known >= 0))
        for depth in range(len(way), len(path) // WIDTH + 1):
            step = way[-1].path.copy()
            step.update(path[(depth - 1) * WIDTH:depth * WIDTH])
            way.append(_Node(step, chars[depth - 1], depth <= known))
        end = way[-1]
        end.convs += 1
        end.first = conv_id if end.first is None else min(end.first, conv_id)
        if end.ends is None:
            end.ends = hashlib.sha256(str(conv_id).encode())
        else:
            end.ends.update(f",{conv_id}".encode())
        current = path
    known = -1 if after is None else _shared(current, after)
    while way:
        here = current[:(len(way) - 1) * WIDTH]
        yield _finish(way, len(way) - 1 <= known, here == after or way[-1].begun and here == before)


def _rows(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in columns))


def _range_nodes(ranges: DataFrame, edges: dict[int, tuple[bytes | None, bytes | None]]) -> DataFrame:
    """The nodes of every range; those that reach over several are ``split`` and have a row for each."""
    def walked(batches):
        ranged = groupby(_rows(batches, "range", "path", "conv_id", "chars"), key=itemgetter(0))
        nodes = chain.from_iterable(_walk((row[1:] for row in rows), *edges[number]) for number, rows in ranged)
        while some := list(islice(nodes, NODES_AT_ONCE)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), NODE_TYPES)], NODE_COLUMNS)

    return ranges.repartition("range").sortWithinPartitions("range", "path", "conv_id").mapInArrow(walked, NODE_SCHEMA)


def _cut_runs(ranges: DataFrame, paths: list[bytes]) -> DataFrame:
    """``node`` and ``run_sha256`` of the conversations with one of ``paths``, which go on over several ranges.

    A hash is taken in order, so a run passes through one task, which holds one
    batch of it at a time.
    """
    def hashed(batches):
        for path, rows in groupby(_rows(batches, "path", "conv_id"), key=itemgetter(0)):
            digest = hashlib.sha256(str(next(rows)[1]).encode())
            for _, conv_id in rows:
                digest.update(f",{conv_id}".encode())
            yield pa.RecordBatch.from_arrays(
                [pa.array([hashlib.md5(path).digest()], pa.binary()), pa.array([digest.hexdigest()])], ["node", "run_sha256"]
            )

    cut = ranges.sparkSession.createDataFrame([(p,) for p in paths], "path binary")
    runs = ranges.join(F.broadcast(cut), "path", "left_semi").select("path", "conv_id")
    return runs.repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(hashed, "node binary, run_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of all conversations.

    ``turns`` has ``conv_id`` (an integer), ``turn``, ``role`` and ``text``.
    Turns are ordered by ``turn``, null first, then role; a null role or text
    counts as empty. ``conversations`` may name further ones by ``conv_id``,
    which have no turns. Rows without a ``conv_id`` are ignored, as are other
    columns. Without any conversation there is no node, not even the root.

    A node stands for a distinct sequence of first turns. It has ``conv_id``,
    the smallest of its conversations; ``depth``; ``parent_conv_id``;
    ``n_convs``; ``n_children``; ``n_leaves``, the childless nodes below or at
    it; ``saved_tokens``, the characters that need no second processing when
    its subtree's turns are shared; and ``ends_sha256``, the hash of the
    comma-joined ids of conversations that end here.
    """
    paths = stored(conversation_paths(turns, conversations))
    # The id takes part in the order, so that a path held by many is spread over ranges.
    ranges = stored(paths.repartitionByRange("path", "conv_id").withColumn("range", F.spark_partition_id()))
    # One row per range.
    ends = ranges.groupBy("range").agg(F.min("path").alias("low"), F.max("path").alias("high")).orderBy("range").collect()
    lows, highs = ([None if e is None else bytes(e[c]) for e in [None, *ends, None]] for c in ("low", "high"))
    edges = {e["range"]: (highs[i], lows[i + 2]) for i, e in enumerate(ends)}
    walked = stored(_range_nodes(ranges, edges))

    runs = _cut_runs(ranges, sorted({low for low, high in zip(lows[2:-1], highs[1:-2]) if low == high}))
    skeleton = (
        walked.where("split").groupBy("node", "parent", "depth").agg(
            F.min("conv_id").alias("conv_id"),
            *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
            F.max("ends_sha256").alias("ends_sha256"),
        )
        .join(runs, "node", "left")
        .withColumn("ends_sha256", F.coalesce("run_sha256", "ends_sha256", F.lit(NO_ENDS))).drop("run_sha256")
    )
    nodes = stored(walked.where("NOT split").drop("split").unionByName(skeleton))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
