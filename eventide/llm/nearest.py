"""Approximate nearest neighbours by cosine, with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector belongs to the leaf it
reaches by going to the nearest centre at each level. A query visits leaves
best bin first: a priority queue holds the branches not taken, by their
centres' distance. How many leaves are visited is calibrated: for some queries
the true neighbours are found by an exhaustive scan, and visits are widened
until the leaves of `TARGET` of those neighbours are reached.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import map_batches, map_stream, stored

#: Vectors that the tree is fitted on; children of a node; sample vectors in a leaf at most.
SAMPLE, BRANCHES, LEAF = 20_000, 8, 200
#: Queries used for calibration and the share of their neighbours to reach.
CALIBRATION, TARGET = 200, 0.98
#: Vectors compared in one task, and the fewest tasks that share the work.
CHUNK, TASKS = 50_000, 8
#: Queries whose scores a task holds at a time.
QUERIES = 100


class Tree:
    """Centres of unit vectors by node; a node without children is a leaf."""

    def __init__(self, sample: np.ndarray):
        self.centres: list[np.ndarray | None] = []
        self.children: list[list[int]] = []
        self.leaves: list[int] = []
        self._grow(sample, np.random.default_rng(3))
        self.number = {node: k for k, node in enumerate(self.leaves)}

    def _grow(self, rows: np.ndarray, rng) -> int:
        node = len(self.centres)
        self.centres.append(None)
        self.children.append([])
        if len(rows) > LEAF:
            centres = rows[rng.choice(len(rows), BRANCHES, replace=False)]
            for _ in range(12):
                nearest = (rows @ centres.T).argmax(axis=1)
                sums = np.stack([rows[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k] for k in range(BRANCHES)])
                centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
            nearest = (rows @ centres.T).argmax(axis=1)
            if len(np.unique(nearest)) > 1:
                self.centres[node] = centres
                self.children[node] = [self._grow(rows[nearest == k], rng) for k in range(BRANCHES)]
                return node
        self.leaves.append(node)
        return node

    def visits(self, query: np.ndarray, most: int | None = None) -> list[int]:
        """Numbers of the leaves for a unit vector, best bin first."""
        queue, out = [(0.0, 0)], []
        while queue and len(out) < (most or len(self.leaves)):
            _, node = heapq.heappop(queue)
            while self.children[node]:
                near = self.centres[node] @ query
                best = int(near.argmax())
                for k, child in enumerate(self.children[node]):
                    if k != best:
                        heapq.heappush(queue, (-float(near[k]), child))
                node = self.children[node][best]
            out.append(self.number[node])
        return out

    def leaf(self, rows: np.ndarray) -> np.ndarray:
        """Number of the leaf of each unit vector."""
        at = np.zeros(len(rows), np.int64)
        todo = [0] if len(rows) else []
        while todo:
            node = todo.pop()
            if self.children[node]:
                own = np.flatnonzero(at == node)
                at[own] = np.array(self.children[node])[(rows[own] @ self.centres[node].T).argmax(axis=1)]
                todo += self.children[node]
        return np.array([self.number[n] for n in at.tolist()], np.int64)


def _unit(vectors: list) -> np.ndarray:
    rows = np.array(vectors, float)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cosines(queries: list | np.ndarray, rows: list | np.ndarray) -> np.ndarray:
    a, b = np.asarray(queries, float), np.asarray(rows, float)
    return (a @ b.T) / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))


def _best(scores: np.ndarray, first_ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((first_ids[near], -scores[near]))][:k]


def distinct_vectors(table: DataFrame, keep: int) -> DataFrame:
    """Usable distinct vectors, each with its `keep` smallest ids.

    Left out are vectors that are null, all zero, hold null, NaN or infinite
    components, or differ in length from the most common one. Of equal vectors
    only the smallest ids can be among a query's nearest, so no result is lost.
    """
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & F.forall("vector", fine) & F.exists("vector", lambda x: x != 0))
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    turn = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    ranked = rows.where(F.size("vector") == (size["size"] if size else 0)).distinct().withColumn("turn", turn).where(F.col("turn") <= keep)
    return ranked.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))


def _scan(vectors: DataFrame, queries: list, k: int) -> list[list]:
    """The k nearest distinct vectors of a few queries, comparing all."""
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for part in parts:
            rows, ids = part["vector"].to_pylist(), np.array([i[0] for i in part["ids"].to_pylist()])
            if rows:
                scores = _cosines(queries, rows)
                hits = [(q, i, float(scores[q, i])) for q in range(len(queries)) for i in _best(scores[q], ids, k)]
                yield {"query": [h[0] for h in hits], "score": [h[2] for h in hits], "vector": [rows[h[1]] for h in hits]}

    turn = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    found = map_stream(vectors, run, "query int, score double, vector array<double>").withColumn("turn", turn).where(F.col("turn") <= k).collect()
    return [[r["vector"] for r in found if r["query"] == q] for q in range(len(queries))]


def _bins(sizes: dict[int, int]) -> list[tuple[int, int, int]]:
    """(leaf, first bin, bins): neighbouring small leaves share a bin, large leaves get several."""
    most, out, used, last = min(CHUNK, max(1, sum(sizes.values()) // TASKS)), [], 0, 0
    for leaf, size in sorted(sizes.items()):
        if used and used + size > most:
            last, used = last + 1, 0
        bins = -(-size // CHUNK)
        out.append((leaf, last, bins))
        last, used = last + bins - 1, used + size if bins == 1 else CHUNK
    return out


def _compare(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best of one bin's vectors for each query, among the leaves that the query visits."""
    out = []
    if len(queries) and len(rows):
        rows = rows.sort_values("leaf", kind="stable", ignore_index=True)
        ids, vectors = np.array([i[0] for i in rows["ids"]]), np.stack(rows["vector"].to_list())
        leaves, begins = np.unique(rows["leaf"], return_index=True)
        stretches = [(leaf, slice(a, b)) for leaf, a, b in zip(leaves.tolist(), begins.tolist(), [*begins[1:].tolist(), len(rows)], strict=True)]
        for a in range(0, len(queries), QUERIES):
            block = queries.iloc[a: a + QUERIES]
            asked, visited = np.stack(block["vector"].to_list()), [set(v) for v in block["leaves"]]
            scores = np.full((len(block), len(rows)), -np.inf)
            for leaf, own in stretches:
                if coming := [q for q, leaves_ in enumerate(visited) if leaf in leaves_]:
                    scores[coming, own] = _cosines(asked[coming], vectors[own])
            for q, own in zip(block["query"], scores, strict=True):
                out += [(q, own[i], rows["ids"].iloc[i]) for i in _best(own, ids, k) if own[i] > -np.inf]
    return pd.DataFrame(out, columns=["query", "score", "ids"])


def nearest_neighbours(table: DataFrame, is_query, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k nearest rows of each query row.

    `table` has vec_id and embedding; `is_query` is a condition on vec_id. The
    score is the cosine in double precision, ties go to the smaller vec_id, and
    a query isn't its own neighbour.
    """
    vectors = stored(distinct_vectors(table, k + 1), "vectors")
    by_hash = vectors.orderBy(F.xxhash64("vector"))
    sample = [r["vector"] for r in by_hash.select("vector").limit(SAMPLE).collect()]
    schema = "query_id long, rank int, vec_id long, score double"
    if not sample:
        return table.sparkSession.createDataFrame([], schema)
    tree = Tree(_unit(sample))
    tests = sample[:CALIBRATION]
    needed = sorted(order.index(leaf) + 1 for q, near in zip(tests, _scan(vectors, tests, k + 1), strict=True)
                    for order in [tree.visits(_unit([q])[0])] for leaf in tree.leaf(_unit(near)).tolist())
    visits = needed[min(len(needed) - 1, math.ceil(TARGET * len(needed)))]

    placed = stored(map_batches(vectors, lambda p: {"vector": p["vector"], "ids": p["ids"], "leaf": tree.leaf(_unit(p["vector"].to_pylist())) if len(p) else []},
                                "vector array<double>, ids array<long>, leaf int"), "leaves")
    bins = _bins({r["leaf"]: r["count"] for r in placed.groupBy("leaf").count().collect()})  # a row per leaf
    bins = F.broadcast(table.sparkSession.createDataFrame(bins, "leaf int, first int, bins int"))
    candidates = placed.join(bins, "leaf").select((F.col("first") + F.pmod(F.xxhash64("vector"), "bins").cast("int")).alias("bin"), "leaf", "vector", "ids")

    own = table.where(is_query).select(F.col("vec_id").cast("long").alias("query_id"), F.col("embedding").cast("array<double>").alias("vector")).distinct()
    # Equal queries are searched once.
    asked = stored(own.join(vectors.select("vector"), "vector", "left_semi").select("vector").distinct().withColumn("query", F.monotonically_increasing_id()), "queries")

    def plan(part: pa.RecordBatch) -> dict:
        rows = part["vector"].to_pylist()
        return {"query": part["query"], "leaf": [tree.visits(v, visits) for v in _unit(rows)] if rows else []}

    planned = map_batches(asked.select("query", "vector"), plan, "query long, leaf array<int>").select("query", F.explode("leaf").alias("leaf"))
    planned = (planned.join(bins, "leaf").select("query", "leaf", F.explode(F.sequence("first", F.col("first") + F.col("bins") - 1)).alias("bin"))
               .groupBy("query", "bin").agg(F.collect_list("leaf").alias("leaves")).join(asked, "query"))

    found = (planned.groupBy("bin").cogroup(candidates.groupBy("bin"))
             .applyInPandas(lambda queries, rows: _compare(queries, rows, k + 1), "query long, score double, ids array<long>"))
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    ranked = stored(found.select("query", "score", F.explode("ids").alias("vec_id")).withColumn("turn", best).where(F.col("turn") <= k + 1).drop("turn"), "found")
    final = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (own.join(asked, "vector").join(ranked, "query").where("vec_id != query_id").withColumn("rank", final)
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
