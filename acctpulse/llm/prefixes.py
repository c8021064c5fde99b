"""Conversations that begin alike, as a trie built by bursting.

A node stands for the first d turns (role and text) that some conversations share; the root
(d = 0) holds all of them. The turns of a node are processed once when its prefix is cached,
so ``saved_tokens`` tells how many characters are read again without that.

Turns are known by hashes of 128 bits, and equal conversations count as one path with many
members. All paths start in one container under the root. A container with too many turns
bursts: its paths are dealt by their next turn into containers one level deeper, and its head
becomes a node. The other containers are small; each is sorted in one task and swept into
nodes, and the figures of the burst heads are summed from the containers under them. A
container with one path needs no sorting: however long it is, its nodes form a chain that is
worked out turn by turn.

Turns come in the order of ``turn`` (null first), then role, then text. A null role or text is
empty. Repeated rows are turns of their own. Rows without conv_id belong to no conversation and
are left out. Other columns play no part. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .groups import with_totals
from .tables import stored

#: Most turns of a container that is sorted in one task.
CONTAINER_TURNS = 4_096
_CHAIN_BLOCK = 1_024
_ID_BLOCK_BITS = 14
_NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends long, above array<long>"
)


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, position (from 1), a and b (hash of role and text) and size (characters).

    The rows are sorted over all partitions, so a conversation may be of any length.
    """
    empty = F.lit("")
    rows = conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")
    )
    rows = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32))
    rows = rows.sortWithinPartitions("conv_id", "turn", "role", "text").select(
        "conv_id",
        F.xxhash64("role", "text").alias("a"),
        F.xxhash64(F.lit(1), "text", "role").alias("b"),
        F.length("text").cast("long").alias("size"),
        F.monotonically_increasing_id().alias("place"),
    )
    rows = stored(rows, "turns").withColumn("part", F.shiftright("place", 33))
    parts = rows.groupBy("conv_id", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    position = F.col("place") - F.col("first") + F.col("before") + 1
    return rows.join(parts, ["conv_id", "part"]).select("conv_id", position.alias("position"), "a", "b", "size")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the comma-joined pieces of each path, which come in order."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    done = []
    for path, pieces in groupby(rows, key=lambda row: row[:3]):
        digest = hashlib.sha256(next(pieces)[4].encode())
        for piece in pieces:
            digest.update(b"," + piece[4].encode())
        done.append((*path, digest.hexdigest()))
        if len(done) == 10_000:
            yield _batch(done, ["length", "x", "y", "ends_sha256"])
            done = []
    if done:
        yield _batch(done, ["length", "x", "y", "ends_sha256"])


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], names)


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Distinct sequences of turns: path (smallest conv_id), members, length and
    ends_sha256 (of the members' ids in order)."""
    turn = ("position", "a", "b")
    known = turns.groupBy("conv_id").agg(
        F.count("*").alias("length"),
        F.bit_xor(F.xxhash64(*turn)).alias("x"),
        F.bit_xor(F.xxhash64(F.lit(1), *turn)).alias("y"),
    )
    ids = conversations.where("conv_id is not null").select("conv_id").distinct()
    each = stored(ids.join(known, "conv_id", "left").fillna(0, ["length", "x", "y"]), "conversations")
    same = ["length", "x", "y"]
    pieces = each.groupBy(*same, F.shiftright("conv_id", _ID_BLOCK_BITS).alias("block")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids")
    )
    digests = pieces.repartition(*same).sortWithinPartitions(*same, "block").mapInArrow(
        _digest, "length long, x long, y long, ends_sha256 string"
    )
    return each.groupBy(*same).agg(F.min("conv_id").alias("path"), F.count("*").alias("members")).join(digests, same).drop("x", "y")


@dataclass
class _Node:
    size: int
    conv_id: int | None = None
    members: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: int | None = None
    waiting: list[tuple] = field(default_factory=list)

    def add(self, conv_id: int, members: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.members += members


def sweep(paths: list[tuple], depth: int, size: int, above: list[int]) -> Iterator[tuple]:
    """All nodes of a container, its head last. ``paths`` has the turns after the head as
    (a, b, size), the path's id and its members; ``size`` is that of the head's own turn."""
    open_nodes, before = [_Node(size)], []

    def close() -> Iterator[tuple]:
        node = open_nodes.pop()
        node.leaves = node.leaves or 1
        node.saved += (node.members - 1) * node.size
        for conv_id, *rest in node.waiting:
            yield conv_id, rest[0], node.conv_id, *rest[1:], None
        row = (node.conv_id, depth + len(open_nodes), node.members, node.children, node.leaves, node.saved, node.ends)
        if open_nodes:
            parent = open_nodes[-1]
            parent.add(node.conv_id, node.members)
            parent.children += 1
            parent.leaves += node.leaves
            parent.saved += node.saved
            parent.waiting.append(row)
        else:
            yield row[0], row[1], above[-1] if above else None, *row[2:], above

    for turns, path, members in sorted(paths):
        common = next((i for i, (one, other) in enumerate(zip(turns, before)) if one != other), min(len(turns), len(before)))
        while len(open_nodes) > common + 1:
            yield from close()
        open_nodes += [_Node(turn[2]) for turn in turns[common:]]
        open_nodes[-1].add(path, members)
        open_nodes[-1].ends = path
        before = turns
    while open_nodes:
        yield from close()


def _sweep_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of all containers, whose paths come one container after another."""
    names = [part.split()[0] for part in _NODE.split(", ")]
    rows = (row for batch in batches for row in batch.to_pylist())
    ready: list[tuple] = []
    for (depth, _), paths in groupby(rows, key=lambda row: (row["depth"], row["head"])):
        paths = list(paths)
        turns = [([(t["a"], t["b"], t["size"]) for t in p["turns"] or ()], p["path"], p["members"]) for p in paths]
        ready += sweep(turns, depth, paths[0]["size"], paths[0]["above"])
        if len(ready) > 10_000:
            yield _node_batch(ready, names)
            ready = []
    if ready:
        yield _node_batch(ready, names)


def _node_batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 8 + [pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def _burst(turns: DataFrame, paths: DataFrame, most: int) -> tuple[DataFrame, DataFrame | None]:
    """Containers that need no more bursting, and the paths of the burst ones by their head.

    Both have path, members, length, head (smallest path), depth, size (of the head's turn),
    above (heads over it), total (turns in the container) and n (its paths).
    """
    whole = paths.agg(F.min("path").alias("head"), F.sum(F.col("length") + 1).alias("total"), F.count("*").alias("n")).first()
    add = {"head": whole.head, "depth": 0, "size": 0, "total": whole.total, "n": whole.n}
    inside = paths.withColumns({name: F.lit(value).cast("long") for name, value in add.items()})
    inside = stored(inside.withColumn("above", F.array().cast("array<long>")), "containers")
    closed, heads, depth = None, None, 0
    while True:
        bursting = (F.col("total") > most) & (F.col("n") > 1)
        rest, full = inside.where(~bursting), inside.where(bursting)
        closed = rest if closed is None else closed.unionByName(rest)
        if full.isEmpty():
            return closed, heads
        heads = full if heads is None else heads.unionByName(full)
        depth += 1
        following = turns.where(F.col("position") == depth).select(F.col("conv_id").alias("path"), "a", "b", F.col("size").alias("next"))
        longer = full.withColumn("above", F.array_append("above", F.col("head"))).drop("size", "total", "n").join(following, "path")
        left = F.sum(F.col("length") - depth + 1)
        inside = with_totals(
            longer.withColumnRenamed("head", "old"), ["old", "a", "b"], F.col("path"),
            [F.min("path").alias("head"), left.alias("total"), F.count("*").alias("n")],
            [F.min("head").alias("head"), F.sum("total").alias("total"), F.sum("n").alias("n")],
        )
        inside = inside.withColumn("depth", F.lit(depth).cast("long")).withColumnRenamed("next", "size").drop("old", "a", "b")
        inside = stored(inside, "containers")


def _chains(turns: DataFrame, alone: DataFrame) -> DataFrame:
    """Nodes of containers with one path, which may be of any length."""
    head = F.struct(F.col("depth").alias("position"), "size")
    later = turns.select(F.col("conv_id").alias("path"), "position", F.col("size").alias("own"))
    below = alone.join(later, "path").where("position > depth").withColumn("size", F.col("own")).drop("own")
    rows = alone.withColumn("position", head["position"]).unionByName(below)
    rows = rows.withColumn("block", F.expr(f"position div {_CHAIN_BLOCK}"))
    blocks = rows.groupBy("path", "block").agg(F.sum("size").alias("later"))
    after = Window.partitionBy("path").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("later", F.coalesce(F.sum("later").over(after), F.lit(0)))
    inside = Window.partitionBy("path", "block").orderBy(F.desc("position"))
    total = F.sum("size").over(inside) + F.col("later")
    top, last = F.col("position") == F.col("depth"), F.col("position") == F.col("length")
    return rows.join(blocks, ["path", "block"]).select(
        F.col("path").alias("conv_id"),
        F.col("position").alias("depth"),
        F.when(~top, F.col("path")).otherwise(F.try_element_at("above", F.lit(-1))).alias("parent_conv_id"),
        F.col("members").alias("n_convs"),
        F.when(last, 0).otherwise(1).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"),
        ((F.col("members") - 1) * total).alias("saved_tokens"),
        F.when(last, F.col("path")).alias("ends"),
        F.when(top, F.col("above")).alias("above"),
    )


def _burst_nodes(tops: DataFrame, heads: DataFrame) -> DataFrame:
    """Nodes of the burst heads, from the containers under them and the paths that end there."""
    ended = heads.where("length = depth").select(
        F.array_append("above", F.col("head")).alias("above"), F.col("members").alias("n_convs"),
        F.lit(None).cast("long").alias("depth"), F.lit(0).alias("n_leaves"), F.lit(0).alias("saved_tokens"), F.col("path").alias("ends"),
    )
    parts = tops.select("above", "n_convs", "depth", "n_leaves", "saved_tokens", F.lit(None).cast("long").alias("ends")).unionByName(ended)
    last = F.size("above") - 1
    each = parts.select("*", F.posexplode("above").alias("at", "conv_id"), last.alias("last"))
    nodes = each.groupBy("conv_id", F.col("at").cast("long").alias("depth")).agg(
        F.sum("n_convs").alias("n_convs"),
        F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("below"),
        F.max(F.when(F.col("at") == F.col("last"), F.col("ends"))).alias("ends"),
    )
    known = heads.groupBy(F.col("head").alias("conv_id"), "depth").agg(F.first("size").alias("size"), F.first("above").alias("above"))
    nodes = stored(known.join(nodes, ["conv_id", "depth"]), "heads")
    own = nodes.select(F.array_append("above", F.col("conv_id")).alias("above"), ((F.col("n_convs") - 1) * F.col("size")).alias("own"))
    own = own.select(F.posexplode("above").alias("depth", "conv_id"), "own").groupBy("conv_id", F.col("depth").cast("long").alias("depth"))
    children = tops.select("above").unionByName(nodes.select("above")).where("size(above) > 0")
    children = children.groupBy(F.element_at("above", -1).alias("conv_id"), (F.size("above") - 1).cast("long").alias("depth"))
    key = ["conv_id", "depth"]
    nodes = nodes.join(own.agg(F.sum("own").alias("own")), key).join(children.agg(F.count("*").alias("n_children")), key)
    return nodes.select(
        *key, F.try_element_at("above", F.lit(-1)).alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        (F.col("below") + F.col("own")).alias("saved_tokens"), "ends", "above",
    )


def trie_of_turns(turns: DataFrame, conversations: DataFrame, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """The trie of numbered turns; ``conversations`` names all conversations by conv_id, also
    those without turns."""
    paths = stored(_paths(turns, conversations), "paths")
    digests = paths.select(F.col("path").alias("ends"), "ends_sha256")
    turns = stored(turns.join(paths.select(F.col("path").alias("conv_id")), "conv_id", "left_semi"), "path-turns")
    closed, heads = _burst(turns, paths.drop("ends_sha256"), container_turns)
    small = closed.where(F.col("total") <= container_turns)
    later = small.select("path", "depth").join(turns.withColumnRenamed("conv_id", "path"), "path").where("position > depth")
    suffixes = later.groupBy("path").agg(F.sort_array(F.collect_list(F.struct("position", "a", "b", "size"))).alias("turns"))
    small = small.join(suffixes, "path", "left").select("depth", "head", "path", "members", "size", "above", "turns")
    small = small.repartition("depth", "head").sortWithinPartitions("depth", "head").mapInArrow(_sweep_all, _NODE)
    nodes = stored(small.unionByName(_chains(turns, closed.where(F.col("total") > container_turns))), "nodes")
    if heads is not None:
        nodes = nodes.unionByName(_burst_nodes(nodes.where("above is not null"), heads))
    nothing = F.lit(hashlib.sha256().hexdigest())
    return nodes.drop("above").join(digests, "ends", "left").drop("ends").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations (conv_id, turn, role, text).

    A node is named by conv_id, the smallest of the n_convs conversations that begin so, and
    its depth; parent_conv_id is null for the root. n_leaves and saved_tokens cover its whole
    subtree. ends_sha256 is taken over the ids of the conversations that end here, in order.
    """
    return trie_of_turns(stored(numbered_turns(conversations), "numbered"), conversations)
