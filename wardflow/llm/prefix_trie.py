"""Trie of conversations that share their first turns.

Each conversation becomes a path of turn digests.  Paths are range-partitioned
and sorted, so the conversations below a node lie next to one another and one
pass over a partition finishes its nodes.  Only nodes on the paths that split the
partitions can have conversations in several.  Those splitter paths are a small
trie that every task knows: it hands over what it has for their nodes, the parts
are added up, and one short task finishes them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.session import checkpointed

# Characters of a turn in a path: half a SHA-256 digest and the length of the text, both as hex.
_DIGEST, _SIZE = 32, 8
STEP = _DIGEST + _SIZE
# Paths that agree in this many turns are never split, which bounds the splitter paths.
SPLIT_TURNS = 64
# Conversations with equal paths are gathered by ranges of this many ids.
ID_RANGE = 4096
# Nodes handed to Spark at once.
BATCH = 10_000

NODES = (
    "depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_chars long, "
    "ends_sha256 string"
)
# Of a finished child of a shared node, ``path`` is that node's; of a part of a shared node, its own.
PARTS = f"{NODES}, path string, last_chars long, shared boolean"


class _Node:
    """A node while its conversations pass by."""

    __slots__ = ("path", "shared", "conv_id", "convs", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, path: str, shared: bool):
        self.path, self.shared = path, shared
        self.conv_id, self.convs, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends, self.waiting = None, []

    @property
    def last_chars(self) -> int:
        return int(self.path[-_SIZE:], 16) if self.path else 0

    def add(self, conv_id: int, convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.convs += convs

    def finish(self, parent: _Node | None) -> None:
        """Count the node itself, now that all below it is known, and add it to its parent."""
        self.leaves = self.leaves if self.children else 1
        self.saved += (self.convs - 1) * self.last_chars
        if parent:
            parent.children += 1
            parent.leaves += self.leaves
            parent.saved += self.saved

    def row(self, ends: str, parent_conv_id: int | None = None) -> list:
        depth = len(self.path) // STEP
        return [depth, self.conv_id, parent_conv_id, self.convs, self.children, self.leaves, self.saved, ends]


def _common(a: str, b: str) -> int:
    """Characters in which two paths agree, in whole turns."""
    end = min(len(a), len(b))
    if a[:end] == b[:end]:
        return end
    return next(at for at in range(0, end, STEP) if a[at : at + STEP] != b[at : at + STEP])


def _nodes(rows: Iterator[tuple], splitters: list[str]) -> Iterator[list]:
    """Finished nodes, and parts of nodes that lie on a splitter path, from rows of one partition in path order."""
    stack: list[_Node] = []

    def close() -> Iterator[list]:
        node = stack.pop()
        parent = stack[-1] if stack else None
        if parent:
            parent.add(node.conv_id, node.convs)
        ends = (node.ends or hashlib.sha256()).hexdigest()
        if node.shared:
            yield [*node.row(ends if node.ends else None), node.path, node.last_chars, True]
            return
        node.finish(parent)
        for child in node.waiting:
            child[2] = node.conv_id
            yield child
        row = [*node.row(ends), None, None, False]
        if parent.shared:
            row[-3] = parent.path
            yield row
        else:
            parent.waiting.append(row)

    for path, conv_id, convs, ids in rows:
        if not stack:
            stack.append(_Node("", True))
        last = stack[-1]
        if path != last.path or last.ends is None:
            common = _common(path, last.path)
            while len(stack[-1].path) > common:
                yield from close()
            split = max((_common(path, s) for s in splitters), default=0)
            for stop in range(common + STEP, len(path) + 1, STEP):
                stack.append(_Node(path[:stop], stop <= split))
            stack[-1].ends = hashlib.sha256(ids.encode())
        else:
            last.ends.update(f",{ids}".encode())
        stack[-1].add(conv_id, convs)
    while stack:
        yield from close()


def _shared_nodes(rows: Iterator[dict]) -> Iterator[list]:
    """Nodes on splitter paths, in path order, from the sums of their parts."""
    stack: list[tuple[_Node, str]] = []

    def close() -> list:
        node, ends = stack.pop()
        parent = stack[-1][0] if stack else None
        node.finish(parent)
        return [*node.row(ends, parent and parent.conv_id), node.path]

    for r in rows:
        while stack and not r["path"].startswith(stack[-1][0].path):
            yield close()
        node = _Node(r["path"], True)
        node.add(r["conv_id"], r["n_convs"])
        node.children, node.leaves, node.saved = r["n_children"], r["n_leaves"], r["saved_chars"]
        stack.append((node, r["ends_sha256"] or hashlib.sha256().hexdigest()))
    while stack:
        yield close()


def _batches(rows: Iterator[list], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    waiting: list[list] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)

    for row in rows:
        waiting.append(row)
        if len(waiting) == BATCH:
            yield batch()
            waiting.clear()
    if waiting:
        yield batch()


def _schema(fields: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    return pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in fields.split(","))])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path`` of every conversation; see ``prefix_trie``."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.char_length(role), F.lit(" "), role, text), 256)
    step = F.concat(F.substring(digest, 1, _DIGEST), F.lpad(F.hex(F.char_length(text)), _SIZE, "0"))
    steps = turns.where("conv_id is not null").select("conv_id", F.struct("turn", step.alias("step")).alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    in_order = F.array_sort(F.collect_list("step"))
    return steps.groupBy("conv_id").agg(F.array_join(F.transform(in_order, lambda s: s["step"]), "").alias("path"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one (the root) on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or
    text is empty, a null turn comes first, and turns of one number are ordered
    by a digest.  Rows without a ``conv_id`` are left out, repeated rows are turns
    of their own, and other columns are ignored.  ``conversations`` (``conv_id``)
    adds conversations that may have no turns; they end at the root.  Without
    any conversation there is no node.

    A node is known by its smallest conversation, ``conv_id``, and its ``depth``.
    ``parent_conv_id`` (null for the root) is its parent's, ``n_convs`` counts its
    conversations, ``n_children`` its children and ``n_leaves`` the nodes without
    any in its subtree.  ``saved_chars`` are the characters that need not be
    processed again if every node of the subtree is processed once.
    ``ends_sha256`` is the SHA-256 of the ids of the conversations that end here,
    ascending and separated by commas.

    The turns of one conversation, as digests, are held by one task.
    """
    paths = conversation_paths(turns, conversations)
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    equal = paths.groupBy("path", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("convs"), ids.alias("ids")
    )
    # The beginning alone decides on the partition, the whole path on the order within.
    opening = F.substring("path", 1, SPLIT_TURNS * STEP)
    sorted_paths = equal.withColumn("opening", opening).repartitionByRange("opening").sortWithinPartitions("path", "range")
    sorted_paths = checkpointed(sorted_paths.select("path", "conv_id", "convs", "ids"))
    # One row per partition that has any: where it begins.
    begins = sorted_paths.groupBy(F.spark_partition_id().alias("part")).agg(F.min(opening).alias("opening")).sort("part")
    splitters = sorted_paths.sparkSession.sparkContext.broadcast([tuple(r) for r in begins.collect()])

    def finish_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        # This partition's beginning, unless it is the first one, and the next one's.
        around = [opening for p, opening in splitters.value[1:] if p == part]
        around += [opening for p, opening in splitters.value if p > part][:1]
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        return _batches(_nodes(rows, around), _schema(PARTS))

    def finish_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(_shared_nodes(r for batch in batches for r in batch.to_pylist()), _schema(f"{NODES}, path string"))

    found = checkpointed(sorted_paths.mapInArrow(finish_nodes, PARTS))
    sums = found.where("shared").groupBy("path").agg(
        F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_chars")],
    )
    # At most SPLIT_TURNS rows for each border between partitions.
    shared = checkpointed(sums.repartition(1).sortWithinPartitions("path").mapInArrow(finish_shared, f"{NODES}, path string"))
    parents = F.broadcast(shared.select("path", F.col("conv_id").alias("above")))
    own = found.where("not shared").join(parents, "path", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    columns = [f.split()[0] for f in NODES.split(",")]
    return own.select(*columns).unionByName(shared.select(*columns))
