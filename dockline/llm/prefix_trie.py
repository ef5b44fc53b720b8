"""Which beginnings conversations share, as a trie with the tokens that sharing them would save.

Turns become whole numbers by a dictionary, and a conversation the list of
its numbers.  Distinct lists are sorted into ranges, and each range builds
ternary search trees of its own.  Only the first and the last list of a tree
can share nodes with its neighbours; these few nodes are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.batches import map_batches
from .ordering import written

#: A tree takes lists until they hold this many turns; a longer conversation has a tree of its own.
TREE_TURNS = 1 << 18
NODE = ("key binary, parent_key binary, conv_id bigint, parent_conv_id bigint, end_id bigint, depth bigint, n_bytes bigint, "
        "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint")
NODE_NAMES = [field.split()[0] for field in NODE.split(", ")]


class TernaryTree:
    """A trie whose children of one node form a search tree; node 0 is the root, and parents come before children."""

    def __init__(self):
        self.turn, self.low, self.high, self.down = [0], [0], [0], [0]
        self.parent, self.depth, self.size = [0], [0], [0]
        self.members, self.smallest, self.end = [0], [None], [None]

    def _add(self, turn: int, size: int, parent: int) -> int:
        for column, value in ((self.turn, turn), (self.low, 0), (self.high, 0), (self.down, 0), (self.parent, parent),
                              (self.depth, self.depth[parent] + 1), (self.size, size), (self.members, 0),
                              (self.smallest, None), (self.end, None)):
            column.append(value)
        return len(self.turn) - 1

    def child(self, node: int, turn: int, size: int) -> int:
        """The child for a turn, added if there is none."""
        links, at = self.down, node
        while links[at]:
            at = links[at]
            if turn == self.turn[at]:
                return at
            links = self.low if turn < self.turn[at] else self.high
        links[at] = added = self._add(turn, size, node)
        return added

    def insert(self, turns: list[int], sizes: list[int], count: int, smallest: int) -> None:
        node = 0
        for turn, size in zip(turns, sizes):
            node = self.child(node, turn, size)
        self.members[node], self.smallest[node], self.end[node] = count, smallest, smallest

    def walk(self, turns: list[int]) -> list[int]:
        """The nodes of a known list, the root first."""
        nodes = [0]
        for turn in turns:
            nodes.append(self.child(nodes[-1], turn, 0))
        return nodes


def median_order(n: int) -> Iterator[int]:
    """Places of a sorted list, the middle of each part before its halves, so that search trees stay balanced."""
    parts = [(0, n)]
    while parts:
        low, high = parts.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            parts += [(low, middle), (middle + 1, high)]


def tree_nodes(paths: list[tuple[list[int], list[int], int, int]]) -> pa.RecordBatch:
    """All nodes of the tree of some sorted lists, each given with its text sizes, number of copies and smallest member.

    Nodes that other trees may share get a key, and their sums leave out
    children that have a key themselves.
    """
    tree = TernaryTree()
    for at in median_order(len(paths)):
        tree.insert(*paths[at])
    keys: dict[int, bytes] = {}
    for turns in (paths[0][0], paths[-1][0]):
        key = b""
        for node, turn in zip(tree.walk(turns), [0, *turns]):
            keys[node] = key = hashlib.sha256(key + turn.to_bytes(8, "little")).digest()
    n = len(tree.turn)
    members, smallest, parent = tree.members, tree.smallest, tree.parent
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    for node in range(n - 1, -1, -1):
        above = parent[node]
        if node:
            members[above] += members[node]
            smallest[above] = smallest[node] if smallest[above] is None else min(smallest[above], smallest[node])
        if node not in keys:
            leaves[node] = leaves[node] or 1
            saved[node] += (members[node] - 1) * tree.size[node]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
    shared_parent = [keys.get(parent[i]) if i else None for i in range(n)]
    parents = [None if key else smallest[parent[i]] for i, key in enumerate(shared_parent)]
    parents[0] = None
    columns = [[keys.get(i) for i in range(n)], shared_parent, smallest, parents, tree.end, tree.depth, tree.size,
               members, children, leaves, saved]
    kinds = [pa.binary()] * 2 + [pa.int64()] * 9
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], NODE_NAMES)


def build_trees(batches: Iterator[pa.RecordBatch], tree_turns: int) -> Iterator[pa.RecordBatch]:
    """The nodes of one sorted range of lists, tree by tree."""
    paths, held = [], 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if paths and held + len(row[0]) > tree_turns:
                yield tree_nodes(paths)
                paths, held = [], 0
            paths.append(row)
            held += len(row[0])
    if paths:
        yield tree_nodes(paths)


def merge_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish the nodes that trees share: add each to its parent, from the deepest up."""
    nodes = {row["key"]: row for batch in batches for row in batch.to_pylist()}
    for node in sorted(nodes.values(), key=lambda r: -r["depth"]):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["n_bytes"]
        above = nodes.get(node["parent_key"])
        if above:
            node["parent_conv_id"] = above["conv_id"]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    if nodes:
        columns = [[node[name] for node in nodes.values()] for name in NODE_NAMES]
        kinds = [pa.binary()] * 2 + [pa.int64()] * 9
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], NODE_NAMES)


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, id, n_bytes`` of every turn; equal role and text have the same id, in every run."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    narrow = written(turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.unhex(F.sha2(content, 256)).alias("content"),
        F.octet_length(text).cast("long").alias("n_bytes")), "turns")
    distinct = narrow.select("content").distinct().repartitionByRange("content").sortWithinPartitions("content")
    return narrow.join(written(distinct.withColumn("id", F.monotonically_increasing_id()), "turn-ids"), "content").drop("content")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, tree_turns: int = TREE_TURNS) -> tuple[DataFrame, DataFrame]:
    """(one row per node of the trie, the node where each conversation ends).

    ``turns`` has columns ``conv_id, turn, role, text``; ``conversations``
    may name more ``conv_id``, which then have no turns.  A node stands for
    the first turns of its members.  Nodes have ``conv_id`` (smallest
    member), ``depth``, ``parent_conv_id``, ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (nodes without children from here down),
    ``saved_tokens`` (bytes of text from here down that members after the
    first repeat) and ``end_id`` (smallest member that ends here, or null).
    The second table has ``conv_id, end_id``.

    Turns count in the order of ``turn``, null first; those with equal
    numbers, such as repeated rows, all count, in an order that only depends
    on their content.  A null role or text is empty.  Turns without
    ``conv_id`` are left out, other columns are ignored, and an empty table
    gives empty results.  One conversation is held in memory at a time.
    """
    turn = F.struct("turn", "id", "n_bytes")
    rows = number_turns(turns).select("conv_id", turn.alias("turn"))
    if conversations is not None:
        names = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(names.withColumn("turn", F.lit(None).cast(rows.schema["turn"].dataType)))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    lists = written(whole.select("conv_id", F.col("turns.id").alias("ids"), F.col("turns.n_bytes").alias("sizes")), "conversations")
    distinct = written(lists.groupBy("ids", "sizes").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("end_id")), "distinct")
    ends = lists.join(distinct.select("ids", "end_id"), "ids").select("conv_id", "end_id")

    ranges = distinct.repartitionByRange("ids").sortWithinPartitions("ids").select("ids", "sizes", "n", "end_id")
    nodes = written(map_batches(ranges, lambda batches: build_trees(batches, tree_turns), NODE), "nodes")
    sums = nodes.where("key is not null").groupBy("key", "parent_key", "depth", "n_bytes").agg(
        F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"), F.min("end_id").alias("end_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"))).select(*NODE_NAMES)
    shared = written(map_batches(sums.coalesce(1), merge_shared, NODE), "shared-nodes")
    own = nodes.where("key is null")
    below = own.where("parent_key is not null").drop("parent_conv_id").join(
        shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")), "parent_key")
    full = shared.unionByName(own.where("parent_key is null")).unionByName(below)
    return full.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "end_id"), ends


def member_digests(ends: DataFrame) -> DataFrame:
    """``end_id, ends_sha256``: the hash of the sorted, comma-joined ids of all conversations that end at one node.

    Ids are read in order and hashed as they come, however many there are.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = None, None, []
        for batch in batches:
            groups, ids = (column.to_pylist() for column in batch.columns)
            for group, conv_id in zip(groups, ids):
                if group != current:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = group, hashlib.sha256(b"%d" % conv_id)
                else:
                    state.update(b",%d" % conv_id)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["end_id", "ends_sha256"])
                done = []
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([state.hexdigest()])], ["end_id", "ends_sha256"])

    ordered = ends.select("end_id", "conv_id").repartition("end_id").sortWithinPartitions("end_id", "conv_id")
    return map_batches(ordered, digest, "end_id bigint, ends_sha256 string")


def trie_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie, each with the hash of the conversations that end there (of nothing if none do)."""
    nodes, ends = prefix_trie(turns, conversations)
    inner = nodes.where("end_id is null").withColumn("ends_sha256", F.sha2(F.lit(""), 256))
    return nodes.where("end_id is not null").join(member_digests(ends), "end_id").unionByName(inner).drop("end_id")
