"""The tree of conversation beginnings: which conversations start alike, and what storing shared turns once saves.

Conversations are sorted by their turns and cut into shards of neighbouring ones. Each shard numbers its
turns and keeps its conversations in a ternary search tree, inserted from the median outwards, so that the
branches stay balanced. Only the path along which a shard's first or last conversation goes on in the next
shard is split between trees. A shard counts there only what no other one counts, so the parts of such a
node add up, however many shards hold copies of one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlytics.llm.common import bounded
from peerlytics.session import materialize

#: Turns of a shard, about.
SHARD_TURNS = 200_000

_NODE = ("shard int, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string, ends string")


def collect_turns(rows: DataFrame) -> DataFrame:
    """Conversations from rows of single turns (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id`` and ``turns``, an array of (role, text) in order of ``turn``, null first; turns of one
    number are ordered by role and text. Null roles and texts become empty. Rows without a conv_id are
    left out. A conversation must fit into a row, as a text must.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return ordered.select("conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


class SearchTree:
    """A ternary search tree over sequences of codes. Node 0 is the root, which has no code; ``low`` and
    ``high`` lead to other codes behind the same beginning, ``below`` to the codes that follow."""

    def __init__(self) -> None:
        self.code, self.parent, self.low, self.high, self.below = [-1], [-1], [0], [0], [0]

    def _new(self, parent: int, code: int) -> int:
        for column, value in ((self.code, code), (self.parent, parent), (self.low, 0), (self.high, 0), (self.below, 0)):
            column.append(value)
        return len(self.code) - 1

    def insert(self, codes: list[int]) -> list[int]:
        """The nodes of a sequence from the root on; new ones are made after those before them."""
        node, path = 0, [0]
        for code in codes:
            at, way = self.below[node], None
            last = node
            while at and self.code[at] != code:
                way = self.low if code < self.code[at] else self.high
                last, at = at, way[at]
            if not at:
                at = self._new(node, code)
                (way or self.below)[last] = at
            node = at
            path.append(node)
        return path


def medians(n: int) -> Iterator[int]:
    """The numbers below ``n``: the middle one, then the middle ones of both halves, and so on."""
    ranges = [(0, n)]
    for low, high in ranges:
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def shard_nodes(table: pa.Table) -> pa.Table:
    """The tree nodes of one shard. ``before`` and ``after`` say how many turns its first and last
    conversation share with the neighbouring shard (-1: there is none)."""
    table = table.sort_by("place")
    ids, before, after, shard = (table.column(c).to_pylist() for c in ("conv_id", "before", "after", "shard"))
    codes = table.column("codes").combine_chunks()
    at = np.append(0, np.cumsum(codes.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)))
    h1, h2, size = (x.to_numpy(zero_copy_only=False) for x in codes.flatten().flatten())
    order = np.lexsort((h2, h1))
    new = np.append(0, (np.diff(h1[order]) != 0) | (np.diff(h2[order]) != 0)) if len(order) else order
    turns = np.empty(len(order), np.int64)
    turns[order] = np.cumsum(new)
    sizes = np.zeros(len(order) + 1, np.int64)
    sizes[turns] = size
    turns = turns.tolist()
    copies = [(key, [i for _, i in same]) for key, same in groupby(zip((turns[a:b] for a, b in zip(at, at[1:])), ids), key=lambda x: x[0])]

    tree, paths = SearchTree(), {}
    for i in medians(len(copies)):
        paths[i] = tree.insert(copies[i][0])
    n = len(tree.code)
    n_convs, first, ends = [0] * n, [None] * n, [None] * n
    for i, (_, members) in enumerate(copies):
        for node in paths[i]:
            n_convs[node] += len(members)
            first[node] = members[0] if first[node] is None else min(first[node], members[0])
        ends[paths[i][-1]] = ",".join(map(str, members))

    came = set(paths[0][: before[0] + 1])
    goes_on = set(paths[len(copies) - 1][: after[0] + 1])
    keys, hashes = {}, np.stack([h1, h2], axis=1)
    for begin, path, shared in ((at[0], paths[0], came), (at[-2], paths[len(copies) - 1], goes_on)):
        digest = hashlib.blake2b(digest_size=16)
        for depth, node in enumerate(path[: len(shared)]):
            if depth:
                digest.update(hashes[begin + depth - 1].tobytes())
            keys[node] = digest.digest()

    n_children, n_leaves, saved, depths = [0] * n, [0] * n, [0] * n, [0] * n
    for node in range(1, n):
        depths[node] = depths[tree.parent[node]] + 1
    for node in range(n - 1, -1, -1):  # all nodes below a node come after it
        if not tree.below[node] and node not in goes_on:
            n_leaves[node] = 1
        saved[node] += (n_convs[node] - (node not in came)) * int(sizes[tree.code[node]]) if node else 0
        if node:
            parent = tree.parent[node]
            n_children[parent] += node not in came
            n_leaves[parent] += n_leaves[node]
            saved[parent] += saved[node]
    parents = tree.parent
    return pa.table({
        "shard": pa.array([shard[0]] * n, pa.int32()), "key": pa.array([keys.get(i) for i in range(n)], pa.binary()),
        "parent_key": pa.array([keys.get(p) for p in parents], pa.binary()), "conv_id": pa.array(first, pa.int64()),
        "depth": pa.array(depths, pa.int64()), "parent_conv_id": pa.array([None if p < 0 else first[p] for p in parents], pa.int64()),
        "n_convs": pa.array(n_convs, pa.int64()), "n_children": pa.array(n_children, pa.int64()),
        "n_leaves": pa.array(n_leaves, pa.int64()), "saved_tokens": pa.array(saved, pa.int64()),
        "ends_sha256": pa.array([None if i in keys else hashlib.sha256((e or "").encode()).hexdigest() for i, e in enumerate(ends)], pa.string()),
        "ends": pa.array([e if i in keys else None for i, e in enumerate(ends)], pa.string())})


def merge_split_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the parts of nodes that several shards hold. Parts come sorted by key and shard; the ids of
    the conversations that end at a node are read piece by piece."""
    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([node | {"ends_sha256": digest.hexdigest(), "ends": None}], schema=schema)

    node = None
    for batch in batches:
        schema = batch.schema
        for part in batch.to_pylist():
            if node is None or part["key"] != node["key"]:
                if node:
                    yield finished()
                node, digest, some = part, hashlib.sha256(), False
            else:
                for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[c] += part[c]
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
            if part["ends"] is not None:
                digest.update(("," * some + part["ends"]).encode())
                some = True
    if node:
        yield finished()


def _shared_turns(a: Column, b: Column) -> Column:
    """How many turns two conversations have in common from the first on; -1 if one is missing."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), False)
    return F.when(a.isNull() | b.isNull(), -1).when(differs == 0, F.size(a)).otherwise(differs - 1).cast("int")


def conversation_tree(conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations (``conv_id``, ``turns``; see :func:`collect_turns`).

    A node of depth d stands for the first d turns that some conversations share; the root (depth 0) for
    all of them, also those without a turn. Returns ``conv_id`` (the smallest of these conversations:
    its first d turns are the node's text), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children below it, or itself), ``saved_tokens`` (bytes of text
    that need not be stored or computed again from here on if shared turns are kept once), and
    ``ends_sha256`` (of the ascending, comma-joined ids of conversations that end here). Turns are equal if
    role and text are. An empty table has no nodes.
    """
    def code(turn: Column) -> Column:
        role, text = F.coalesce(turn.role, F.lit("")), F.coalesce(turn.text, F.lit(""))
        return F.struct(F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit(1), role, text).alias("h2"), F.octet_length(text).cast("long").alias("size"))

    spark = conversations.sparkSession
    coded = materialize(conversations.select("conv_id", F.transform("turns", code).alias("codes")), "turn-codes")
    turns = coded.agg(F.sum(F.size("codes") + 1)).first()[0] or 0
    shards = max(spark.sparkContext.defaultParallelism, -(-turns // SHARD_TURNS))
    ordered = materialize(
        coded.repartitionByRange(shards, "codes", "conv_id").sortWithinPartitions("codes", "conv_id")
        .select("*", F.spark_partition_id().alias("shard"), F.monotonically_increasing_id().alias("place")), "ordered-conversations")
    ends = ordered.groupBy("shard").agg(F.min_by("codes", "place").alias("first"), F.max_by("codes", "place").alias("last"))
    row = Window.orderBy("shard")  # one row for each shard
    edges = materialize(ends.select(
        "shard", _shared_turns(F.lag("last").over(row), F.col("first")).alias("before"),
        _shared_turns(F.col("last"), F.lead("first").over(row)).alias("after")), "shard-edges")
    nodes = materialize(ordered.join(F.broadcast(edges), "shard").groupBy("shard").applyInArrow(shard_nodes, _NODE), "shard-nodes")
    split = materialize(
        nodes.where("key is not null").repartition("key").sortWithinPartitions("key", "shard").mapInArrow(merge_split_nodes, _NODE), "split-nodes")
    every = nodes.where("key is null").unionByName(split)
    parents = split.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    below_split = every.where("parent_key is not null").join(bounded(parents), "parent_key").withColumn("parent_conv_id", F.col("_parent"))
    return every.where("parent_key is null").unionByName(below_split.drop("_parent")).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
