"""A prefix tree of conversations: what they share from their first turn on, and what that saves.

Every distinct sequence of first turns is a node.  Equal conversations are one path, and paths
are range-partitioned in order, so each task builds the part of the tree that lies in its range,
block by block.  Only nodes on the first and the last path of a range can continue in another
one.  They stay open, and ranges are merged in groups until none is left.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass, fields, replace

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.tables import cut, partitions
from tidepool.session import ship_package

TURN_BYTES = 20  # a turn in a path: the digest of role and text, then its number of words
BLOCK_TURNS = 1 << 16
RANGES_MERGED = 256
ID_BUCKET = 4096
NO_NODE = -1


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation as one binary path of its turns: conv_id, path."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        F.col("turn").isNotNull().alias("known"), "turn",
        F.concat(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)),
                 F.lpad(F.hex(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))), 8, "0"))
        .alias("code"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    codes = F.transform(F.array_sort(F.collect_list("turn")), lambda t: t["code"])
    return (rows.filter("conv_id is not null").groupBy("conv_id")
            .agg(F.unhex(F.array_join(codes, "")).alias("path")))


@dataclass(slots=True)
class Node:
    """A node of the tree; counts of an open one leave out other open nodes beneath it."""

    conv_id: int
    depth: int
    words: int
    n_convs: int
    n_children: int
    n_leaves: int
    saved_tokens: int
    ends: int | None  # the smallest conversation that ends here
    parent_conv_id: int | None
    key: bytes | None  # names a node that is or was open
    parent: bytes | None  # the key of an open parent
    first: bool = False  # on the first path of its range
    last: bool = False

    def add_to(self, parent: Node | None) -> None:
        """Close the node: everything beneath it is known."""
        self.n_leaves += self.n_children == 0
        self.saved_tokens += (self.n_convs - 1) * self.words
        if parent:
            parent.n_children += 1
            parent.n_leaves += self.n_leaves
            parent.saved_tokens += self.saved_tokens


NODE_SCHEMA = pa.schema([
    *((name, pa.int64()) for name in ("conv_id", "depth", "words", "n_convs", "n_children",
                                      "n_leaves", "saved_tokens", "ends", "parent_conv_id")),
    ("key", pa.binary()), ("parent", pa.binary()), ("first", pa.bool_()), ("last", pa.bool_()),
    ("open", pa.bool_()), ("range", pa.int64())])
NODE_TYPES = ", ".join(f"{f.name} {dict(int64='long', binary='binary', bool='boolean')[str(f.type)]}"
                       for f in NODE_SCHEMA)


def _table(nodes: Iterable[Node], is_open: bool, range_id: int) -> pa.Table:
    rows = [(*astuple(node), is_open, range_id) for node in nodes]
    columns = zip(*rows, strict=True) if rows else [[]] * len(NODE_SCHEMA)
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, NODE_SCHEMA, strict=True)],
                    schema=NODE_SCHEMA)


class TurnTree:
    """A ternary search tree: the children of a node form a binary tree over turn codes."""

    def __init__(self) -> None:
        self.nodes: list[Node] = []
        self.parent: list[int] = []
        self._code: list[int] = []
        self._less: list[int] = []
        self._more: list[int] = []
        self._down: list[int] = []

    def _new(self, parent: int, code: int, words: int, conv_id: int) -> int:
        depth = self.nodes[parent].depth + 1 if self.nodes else 0
        self.nodes.append(Node(conv_id, depth, words, 0, 0, 0, 0, None, None, None, None))
        self.parent.append(parent)
        self._code.append(code)
        for links in (self._less, self._more, self._down):
            links.append(NO_NODE)
        return len(self.nodes) - 1

    def add(self, codes: list[int], words: list[int], conv_id: int, n: int) -> list[int]:
        """Insert a path that ``n`` conversations take; returns the nodes along it."""
        at = 0 if self.nodes else self._new(NO_NODE, 0, 0, conv_id)
        trail = [at]
        for code, size in zip(codes, words, strict=True):
            links, holder = self._down, at
            while (child := links[holder]) != NO_NODE and self._code[child] != code:
                links, holder = (self._less if code < self._code[child] else self._more), child
            if child == NO_NODE:
                child = links[holder] = self._new(at, code, size, conv_id)
            trail.append(at := child)
        for i in trail:
            node = self.nodes[i]
            node.n_convs += n
            node.conv_id = min(node.conv_id, conv_id)
        self.nodes[at].ends = conv_id
        return trail


def block_tree(paths: list[tuple[bytes, int, int]]) -> tuple[list[Node], list[Node]]:
    """The tree of sorted, distinct paths (path, smallest conversation, conversations): its
    closed nodes, and the open ones on its first and last path."""
    turns = [[path[at:at + TURN_BYTES] for at in range(0, len(path), TURN_BYTES)]
             for path, _, _ in paths]
    codes = {turn: i for i, turn in enumerate(sorted({turn for path in turns for turn in path}))}
    sizes = {turn: int.from_bytes(turn[-4:]) for turn in codes}
    tree, trails = TurnTree(), {}
    ranges = deque([(0, len(paths))])
    while ranges:  # the median of each range goes in before its halves: the tree is balanced
        low, high = ranges.popleft()
        middle = (low + high) // 2
        trail = tree.add([codes[t] for t in turns[middle]], [sizes[t] for t in turns[middle]],
                         *paths[middle][1:])
        if middle in (0, len(paths) - 1):
            trails[middle] = trail
        ranges.extend(r for r in ((low, middle), (middle + 1, high)) if r[0] < r[1])
    for side, at in (("first", 0), ("last", len(paths) - 1)):
        key = None
        for i, turn in zip(trails[at], [b"", *turns[at]], strict=True):
            node = tree.nodes[i]
            node.parent, key = key, hashlib.md5((key or b"") + turn).digest()
            node.key = key
            setattr(node, side, True)
    closed = []
    for i in range(len(tree.nodes) - 1, -1, -1):  # children were made after their parents
        node = tree.nodes[i]
        if node.key is None:
            parent = tree.nodes[tree.parent[i]]
            node.add_to(parent)
            node.parent, node.parent_conv_id = parent.key, None if parent.key else parent.conv_id
            closed.append(node)
    return closed, [node for node in tree.nodes if node.key is not None]


def merge_open(ranges: list[list[Node]], whole: bool = False) -> tuple[list[Node], list[Node]]:
    """Merge the open nodes of neighbouring ranges; returns those now closed, and those that
    stay open at the two ends (none if the ranges are the ``whole`` tree)."""
    merged: dict[bytes, Node] = {}
    for i, nodes in enumerate(ranges):
        for node in nodes:
            first, last = node.first and i == 0, node.last and i == len(ranges) - 1
            if (known := merged.get(node.key)) is None:
                merged[node.key] = replace(node, first=first, last=last)
                continue
            for count in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                setattr(known, count, getattr(known, count) + getattr(node, count))
            known.conv_id = min(known.conv_id, node.conv_id)
            known.ends = node.ends if known.ends is None else known.ends
            known.first, known.last = known.first or first, known.last or last
    closed, still_open = [], []
    for node in sorted(merged.values(), key=lambda node: -node.depth):
        if whole or not (node.first or node.last):
            node.add_to(merged.get(node.parent))
            closed.append(node)
        else:
            still_open.append(node)
    return closed, still_open


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build the tree of one sorted range of paths, holding one block of them at a time."""
    range_id, waiting, size, left_open = TaskContext.get().partitionId(), [], 0, []

    def build() -> list[pa.RecordBatch]:
        nonlocal left_open
        closed, at_ends = block_tree(waiting)
        merged, left_open = merge_open([left_open, at_ends] if left_open else [at_ends])
        return _table(closed + merged, False, range_id).to_batches(max_chunksize=10_000)

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("path", "conv_id", "n")),
                       strict=True):
            waiting.append(row)
            size += len(row[0]) // TURN_BYTES + 1
            if size >= BLOCK_TURNS:
                yield from build()
                waiting, size = [], 0
    if waiting:
        yield from build()
    yield from _table(left_open, True, range_id).to_batches()


def prefix_tree(paths: DataFrame) -> DataFrame:
    """The nodes over all ``paths`` (conv_id, path).

    Columns: conv_id (the smallest member; its first ``depth`` turns are the node's), depth,
    parent_conv_id (the parent's conv_id), n_convs (members), n_children, n_leaves (childless
    nodes in the subtree), saved_tokens (words that the subtree holds once instead of once for
    each member) and ends (the smallest member without further turns, or null).
    """
    spark = paths.sparkSession
    ship_package(spark)
    ranges = partitions(spark)
    distinct = paths.groupBy("path").agg(F.min(F.col("conv_id").cast("long")).alias("conv_id"),
                                         F.count(F.lit(1)).alias("n"))
    rows = cut(distinct.repartitionByRange(ranges, "path").sortWithinPartitions("path")
               .mapInArrow(_range_nodes, NODE_TYPES))
    nodes, rest = rows.filter("not open"), rows.filter("open")
    while True:
        ranges = -(-ranges // RANGES_MERGED)
        merged = cut(rest.withColumn("range_group", F.expr(f"range div {RANGES_MERGED}"))
                     .groupBy("range_group").applyInArrow(_merger(ranges == 1), NODE_TYPES))
        nodes, rest = nodes.union(merged.filter("not open")), merged.filter("open")
        if ranges == 1:
            break
    # A parent that was open knows its smallest member only now.
    parents = nodes.filter("key is not null").select(F.col("key").alias("parent"),
                                                     F.col("conv_id").alias("found"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
               "saved_tokens", "ends"]
    return nodes.filter("parent is null").select(columns).union(
        nodes.filter("parent is not null").join(parents, "parent")
        .withColumn("parent_conv_id", F.col("found")).select(columns))


def _merger(whole: bool):
    def merge(table: pa.Table) -> pa.Table:
        ranges: dict[int, list[Node]] = {}
        names = [f.name for f in fields(Node)]
        for range_id, *row in zip(*(table.column(c).to_pylist() for c in ("range", *names)),
                                  strict=True):
            ranges.setdefault(range_id, []).append(Node(*row))
        closed, still_open = merge_open([ranges[i] for i in sorted(ranges)], whole)
        group = min(ranges) // RANGES_MERGED
        return pa.concat_tables([_table(closed, False, group), _table(still_open, True, group)])
    return merge


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the ids of each path, which follow each other in order."""
    path, first, digest, found = None, None, None, []
    for batch in batches:
        for key, start, ids in zip(*(batch.column(c).to_pylist() for c in
                                     ("path_key", "start", "ids")), strict=True):
            if key == path:
                digest.update(b"," + ids.encode())
                continue
            if path is not None:
                found.append((first, digest.hexdigest()))
            path, first, digest = key, start, hashlib.sha256(ids.encode())
        yield _hash_batch(found)
        found = []
    if path is not None:
        yield _hash_batch([(first, digest.hexdigest())])


def _hash_batch(found: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([f for f, _ in found], pa.int64()),
                                       pa.array([h for _, h in found], pa.string())],
                                      names=["ends", "ends_sha256"])


def ends_hashes(paths: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids, in ascending order, of conversations with equal paths:
    ends (the smallest of them), ends_sha256.

    Neighbouring ids are joined before they move, and a task streams over them, so a path that
    a third of all conversations take is never held whole.
    """
    ship_package(paths.sparkSession)
    joined = (paths.select(F.md5("path").alias("path_key"), F.col("conv_id").cast("long"),
                           F.floor(F.col("conv_id") / ID_BUCKET).alias("bucket"))
              .groupBy("path_key", "bucket")
              .agg(F.min("conv_id").alias("start"),
                   F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")))
    return (joined.repartition(partitions(paths.sparkSession), "path_key")
            .sortWithinPartitions("path_key", "bucket")
            .mapInArrow(_hashes, "ends long, ends_sha256 string"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix tree of conversations given by their ``turns`` (conv_id, turn, role, text).

    Turns are taken in order of ``turn``, null first; of equal ones the order is fixed but
    arbitrary.  A null role or text counts as empty, and repeated rows as further turns.  Rows
    without a conv_id belong to no conversation.  ``conversations`` may name others that have
    no turns; these end at the root.  Without any conversation the result is empty.

    Returns the columns of ``prefix_tree`` but for ``ends``, and ends_sha256: a digest of the
    comma-joined ids of all members that end at the node (of nothing, where none does).
    """
    paths = cut(conversation_paths(turns, conversations))
    nodes = prefix_tree(paths)
    inner = nodes.filter("ends is null").drop("ends") \
                 .withColumn("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest()))
    return inner.unionByName(nodes.filter("ends is not null").join(ends_hashes(paths), "ends")
                             .drop("ends"))
