"""Openings that conversations share, found with z-fast tries.

Conversations that start with the same turns need that text only once, in training or
in a cache. Each task inserts its conversations into a compacted trie; the tries' nodes
are then joined by the hash of their path, so that it doesn't matter which task holds
which conversation, or how many share an opening.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capacity_engine.session import checkpoint_root

ROOT = bytes(16)
BATCH = 500_000  # turns that a task inserts before it passes the nodes on
IDS = 4_096  # conversation ids joined to one text


class Node:
    """The edge from depth ``top`` to ``end`` of a path; ``n`` conversations and the least id among them."""

    __slots__ = ("path", "top", "end", "parent", "n", "conv_id")

    def __init__(self, path: list[bytes], top: int, end: int, parent: Node | None):
        self.path, self.top, self.end, self.parent = path, top, end, parent
        self.n, self.conv_id = 0, None

    def count(self, n: int, conv_id: int) -> None:
        self.n += n
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)


def two_fattest(low: int, high: int) -> int:
    """The number above ``low``, up to ``high``, that has the most trailing zero bits."""
    return high & (-1 << (low ^ high).bit_length() - 1)


class ZFastTrie:
    """A compacted trie over paths, which are lists of hashes of ever longer prefixes.

    ``handles`` finds a node by the hash at its edge's two-fattest depth, ``edges`` by that at
    its first. As a hash stands for all that comes before it, equal hashes mean equal prefixes.
    """

    def __init__(self) -> None:
        self.root = Node([ROOT], 0, 0, None)
        self.nodes, self.handles, self.edges = [self.root], {}, {}

    def exit_node(self, path: list[bytes]) -> Node:
        """The deepest node that lies on the path whole, by fat binary search."""
        node, low, high = self.root, 0, len(path) - 1
        while low < high:
            depth = two_fattest(low, high)
            found = self.handles.get(path[depth])
            if found is None:
                high = depth - 1
            elif found.end < len(path) and path[found.end] == found.path[found.end]:
                node, low = found, found.end
            else:
                return found.parent
        return node

    def register(self, node: Node) -> None:
        self.handles[node.path[two_fattest(node.top - 1, node.end)]] = node
        self.edges[node.path[node.top]] = node

    def add(self, path: list[bytes], top: int, end: int, parent: Node) -> Node:
        node = Node(path, top, end, parent)
        self.nodes.append(node)
        self.register(node)
        return node

    def split(self, node: Node, path: list[bytes]) -> Node:
        """Cut the node's edge where the path leaves it; returns the upper part."""
        low, high = node.top, min(node.end, len(path) - 1)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if path[middle] == node.path[middle] else (low, middle - 1)
        del self.handles[node.path[two_fattest(node.top - 1, node.end)]]
        upper = self.add(node.path, node.top, low, node.parent)
        node.top, node.parent = low + 1, upper
        self.register(node)
        return upper

    def insert(self, path: list[bytes], conv_id: int) -> None:
        node = self.exit_node(path)
        if node.end < len(path) - 1 and (below := self.edges.get(path[node.end + 1])):
            node = self.split(below, path)
        if node.end < len(path) - 1:
            node = self.add(path, node.end + 1, len(path) - 1, node)
        node.count(1, conv_id)

    def expanded(self) -> Iterator[tuple]:
        """Every depth of every edge: hash, parent's hash, depth, conversations and least id."""
        for node in sorted(self.nodes, key=lambda n: -n.end):
            if node.parent and node.n:
                node.parent.count(node.n, node.conv_id)
            for d in range(node.top, node.end + 1):
                yield node.path[d], node.path[d - 1] if d else None, d, node.n, node.conv_id


PATHS = "conv_id long, path array<binary>, before array<long>"
NODES = "node binary, parent binary, depth long, n_convs long, conv_id long"


def _batch(rows: list[tuple], names: str, kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      [part.split()[0] for part in names.split(", ")])


def follow_turns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Paths of conversations, from their turns in order; a row without a turn only names its conversation.

    ``before`` holds the code points before each depth, and at last those of all turns.
    """
    kinds = [pa.int64(), pa.list_(pa.binary()), pa.list_(pa.int64())]
    rows, size, last = [], 0, None
    for batch in batches:
        for conv_id, turn, points in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn_hash", "points"))):
            if conv_id != last:
                if size > BATCH:
                    yield _batch(rows, PATHS, kinds)
                    rows, size = [], 0
                rows.append((conv_id, [ROOT], [0, 0]))
                last = conv_id
            if turn is not None:
                rows[-1][1].append(hashlib.md5(rows[-1][1][-1] + turn).digest())
                rows[-1][2].append(rows[-1][2][-1] + points)
                size += 1
    yield _batch(rows, PATHS, kinds)


def insert_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of this task's conversations."""
    kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 3]
    trie, size = ZFastTrie(), 0
    for batch in batches:
        for conv_id, path in zip(batch["conv_id"].to_pylist(), batch["path"].to_pylist()):
            trie.insert(path, conv_id)
            size += len(path)
            if size > BATCH:
                yield _batch(list(trie.expanded()), NODES, kinds)
                trie, size = ZFastTrie(), 0
    if size:
        yield _batch(list(trie.expanded()), NODES, kinds)


def hash_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, whose texts arrive in order; only the state of one hash is kept."""
    last, state = None, None
    for batch in batches:
        rows = []
        for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if node == last:
                state.update(b"," + ids.encode())
                continue
            if last is not None:
                rows.append((last, state.hexdigest()))
            last, state = node, hashlib.sha256(ids.encode())
        yield _batch(rows, "node, ends", [pa.binary(), pa.string()])
    if last is not None:
        yield _batch([(last, state.hexdigest())], "node, ends", [pa.binary(), pa.string()])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation with the hashes of its prefixes and the code points of its turns; texts aren't shuffled."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn_hash = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(" "), role, text)))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", turn_hash.alias("turn_hash"), F.char_length(text).cast("long").alias("points"))
    if conversations is not None:
        ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
        rows = rows.unionByName(ids, allowMissingColumns=True)
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn_hash").isNotNull(), "turn", "turn_hash")
            .select("conv_id", "turn_hash", "points").mapInArrow(follow_turns, PATHS))


def ids_at_ends(paths: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at a node, in order and joined by commas."""
    ends = paths.select(F.element_at("path", -1).alias("node"), "conv_id")
    # Copies of one conversation can be many, so their ids are joined in two steps.
    some = ends.groupBy("node", F.floor(F.col("conv_id") / IDS).alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return (some.repartition("node").sortWithinPartitions("node", "part").select("node", "ids")
            .mapInArrow(hash_ids, "node binary, ends string"))


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all openings: one row for each distinct sequence of first turns, the empty one included.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A null role
    or text counts as empty. Turns follow their number, null first, and those that share one
    follow in a fixed order. Rows without a ``conv_id`` belong to no conversation and are left
    out. ``conversations`` may name further ``conv_id`` values, which have no turns. No
    conversations give no rows.

    Returns ``conv_id``, the least id that starts with the sequence; its ``depth`` in turns;
    ``parent_conv_id``, the same of the sequence without the last turn; ``n_convs`` that start with
    it; ``n_children``, sequences with one turn more; ``n_leaves``, sequences from here on that none
    continues; ``saved_tokens``, the code points that needn't be stored again from here on; and
    ``ends_sha256`` of the ids that end here.
    """
    checkpoint_root(turns.sparkSession)
    paths = conversation_paths(turns, conversations).checkpoint()
    nodes = paths.select("conv_id", "path").mapInArrow(insert_paths, NODES).groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.sum("n_convs").alias("n_convs"),
        F.min("conv_id").alias("conv_id")).checkpoint()
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").na.fill(0, ["n_children"])

    # A node counts for the first of its conversations. That one has all nodes from some depth on,
    # so sums over distinct nodes are sums over conversations, and no walk through the trie is needed.
    owners = nodes.groupBy("conv_id").agg(F.min("depth").alias("own_from"), F.max(F.expr("n_children = 0")).alias("has_leaf"))
    steps = paths.join(owners, "conv_id", "left").select(
        F.coalesce(F.get("before", "own_from"), F.element_at("before", -1)).alias("shared"),
        F.coalesce("has_leaf", F.lit(False)).cast("long").alias("leaf"),
        F.explode(F.arrays_zip("path", F.slice("before", 1, F.size("path")).alias("before"))).alias("step"))
    totals = steps.groupBy(F.col("step.path").alias("node")).agg(
        F.sum("leaf").alias("n_leaves"), F.sum(F.greatest(F.lit(0), F.col("shared") - F.col("step.before"))).alias("saved_tokens"))

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals, "node").join(ids_at_ends(paths), "node", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
