"""Prefix trie of conversations: which ones start alike, and what sharing would save.

A node is a distinct sequence of first turns. Conversations are sorted by their
turns and cut into ranges; each task builds a ternary search tree over its
range, with turns numbered by a dictionary of its own, and adds up members,
leaves and savings. Only nodes on the way to a range's first and last
conversation can go on in a neighbouring range. These few, at most two
conversations a range, are merged on Spark's driver.

Texts don't travel: a turn is 32 characters of its hash and a length. Copies of
a conversation may fill any number of ranges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import map_stream, stored

#: Characters of a turn's hash, and nodes returned at once.
HASH, CHUNK = 32, 20_000
#: `key` and `parent` name nodes that may go on in another range; `part` holds ids that end in them.
NODES = ("key string, parent string, parent_conv_id long, conv_id long, depth long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, size long, ends_sha256 string, part string")
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


class TurnTree:
    """A ternary search tree whose letters are turn numbers; node 0 is the root.

    `down` leads to a node's first child, `low` and `high` to children of the
    same parent with smaller and greater numbers.
    """

    def __init__(self):
        self.turn, self.down, self.low, self.high, self.parent = [-1], [0], [0], [0], [0]

    def insert(self, turns: list[int]) -> list[int]:
        """Node of each prefix of the turns, from the root on; missing ones are made."""
        path = [0]
        for turn in turns:
            side, at = self.down, path[-1]
            while (node := side[at]) and self.turn[node] != turn:
                side, at = (self.low if turn < self.turn[node] else self.high), node
            if not node:
                node = side[at] = len(self.turn)
                for column, value in ((self.turn, turn), (self.down, 0), (self.low, 0), (self.high, 0), (self.parent, path[-1])):
                    column.append(value)
            path.append(node)
        return path


def median_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of each stretch before its halves: sorted sequences inserted so give a balanced tree."""
    todo = [(0, n)]
    while todo:
        a, b = todo.pop()
        if a < b:
            yield (a + b) // 2
            todo += [((a + b) // 2 + 1, b), (a, (a + b) // 2)]


def _join(ids: list[int]) -> str:
    return ",".join(map(str, ids))


def _range_nodes(parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """All nodes of one sorted range of conversations."""
    rows = ((p, i, s) for part in parts for p, i, s in zip(*(part[c].to_pylist() for c in ("path", "conv_id", "sizes")), strict=True))
    paths, members, sizes = [], [], []
    for path, same in groupby(rows, lambda row: row[0]):
        _, first, size = next(same)
        paths.append([path[k: k + HASH] for k in range(0, len(path), HASH)])
        members.append([first, *(i for _, i, _ in same)])
        sizes.append(size)
    if not paths:
        return
    numbers = {turn: k for k, turn in enumerate(sorted({t for p in paths for t in p}))}
    tree = TurnTree()
    nodes = [tree.insert([numbers[t] for t in paths[k]]) for k in median_first(len(paths))]
    n = len(tree.turn)
    convs, first, size, depth, ends = [0] * n, [2**63] * n, [0] * n, [0] * n, [[]] * n
    children, leaves, saved, key = [0] * n, [0] * n, [0] * n, [None] * n
    for k, path in zip(median_first(len(paths)), nodes):
        ends[path[-1]] = members[k]
        for d, node in enumerate(path):
            convs[node] += len(members[k])
            first[node] = min(first[node], members[k][0])
            depth[node], size[node] = d, sizes[k][d - 1] if d else 0
        if k in (0, len(paths) - 1):
            name = hashlib.md5()
            for node, turn in zip(path, ["", *paths[k]]):
                name.update(turn.encode())
                key[node] = name.hexdigest()
    for node in range(n - 1, -1, -1):  # children have greater numbers than their parents
        if key[node] is None:
            leaves[node] = leaves[node] or 1
            saved[node] += (convs[node] - 1) * size[node]
            above = tree.parent[node]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
    for a in range(0, n, CHUNK):
        these = range(a, min(a + CHUNK, n))
        whole = [key[k] is None for k in these]
        above = [tree.parent[k] for k in these]
        yield {"key": key[a: a + CHUNK], "parent": [key[p] if k else None for k, p in zip(these, above)],
               "parent_conv_id": [first[p] if w else None for w, p in zip(whole, above)], "conv_id": first[a: a + CHUNK],
               "depth": depth[a: a + CHUNK], "n_convs": convs[a: a + CHUNK], "n_children": children[a: a + CHUNK],
               "n_leaves": leaves[a: a + CHUNK], "saved_tokens": saved[a: a + CHUNK], "size": size[a: a + CHUNK],
               "ends_sha256": [hashlib.sha256(_join(ends[k]).encode()).hexdigest() if w else None for w, k in zip(whole, these)],
               "part": [None if w or not ends[k] else _join(ends[k]) for w, k in zip(whole, these)]}


def _merge(rows: list) -> list[tuple]:
    """One row per node from its parts in several ranges, with what lies below it."""
    merged: dict[str, dict] = {}
    for row in rows:
        node = merged.setdefault(row["key"], row.asDict() | dict.fromkeys(["n_convs", "n_children", "n_leaves", "saved_tokens"], 0))
        node["conv_id"] = min(node["conv_id"], row["conv_id"])
        for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
            node[name] += row[name]
    for node in sorted(merged.values(), key=lambda node: -node["depth"]):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        if above := merged.get(node["parent"]):
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    for node in merged.values():
        node["parent_conv_id"] = merged[node["parent"]]["conv_id"] if node["parent"] else None
    return [tuple(node[c] for c in ["key", *COLUMNS[:-1]]) for node in merged.values()]


def _digests(parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """SHA-256 of each node's ids; its parts come in order, one after another."""
    last, digest = None, None
    for part in parts:
        done: dict = {"key": [], "ends_sha256": []}
        for key, ids in zip(part["key"].to_pylist(), part["part"].to_pylist(), strict=True):
            if key != last and last is not None:
                done["key"].append(last)
                done["ends_sha256"].append(digest.hexdigest())
            if key != last:
                last, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
        yield done
    if last is not None:
        yield {"key": [last], "ends_sha256": [digest.hexdigest()]}


def ordered_turns(messages: DataFrame) -> DataFrame:
    """conv_id and turns (role, text) in order, from a table with a row per turn.

    Null turn numbers come first; equal ones are ordered by role, then text.
    Null roles and texts become empty; rows without a conv_id are left out.
    """
    filled = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    turns = messages.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", *filled))).alias("turns"))
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per node of the trie over `conversations` (conv_id, turns: array of role and text, maybe empty).

    conv_id: smallest member, a member being a conversation that starts with the
    node's turns; depth; parent_conv_id; n_convs: members; n_children; n_leaves:
    childless nodes in the subtree; saved_tokens: characters of text that need
    no second encoding when shared turns are encoded once, over the subtree;
    ends_sha256: hash of the comma-joined ids of conversations that end here.
    An empty table has no nodes.
    """
    spark = conversations.sparkSession
    name = lambda t: F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]).cast("binary"))
    hashed = conversations.select(F.array_join(F.transform("turns", name), "").alias("path"), "conv_id", F.transform("turns", lambda t: F.length(t["text"])).alias("sizes"))
    hashed = stored(hashed, "conversations")
    nodes = stored(map_stream(hashed.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id"), _range_nodes, NODES), "trie")

    shared = spark.createDataFrame(_merge(nodes.where("key is not null").drop("part").collect()),
                                   "key string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long")
    ends = nodes.where("part is not null").select("key", "part", F.substring_index("part", ",", 1).cast("long").alias("first"))
    digests = map_stream(ends.repartition("key").sortWithinPartitions("key", "first").select("key", "part"), _digests, "key string, ends_sha256 string")
    none = hashlib.sha256(b"").hexdigest()
    top = shared.join(digests, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(none)))

    above = F.broadcast(shared.select(F.col("key").alias("parent"), F.col("conv_id").alias("above")))
    rest = nodes.where("key is null").join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id"))
    return rest.select(*COLUMNS).unionByName(top.select(*COLUMNS))
