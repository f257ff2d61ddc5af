"""Approximate nearest neighbours by inner product.

Distinct vectors are dealt to shards of bounded size. Each shard gets a hierarchical
navigable small-world graph, kept as flat arrays of neighbours, one per level. Every query
searches every shard, many queries at a time, and the results of the shards are merged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.tables import kept

SHARD_VECTORS = 8192
QUERY_BLOCK = 8192
LINKS = 16
CANDIDATES = 48
BEAM = 96
TOGETHER = 256


@dataclass
class Graph:
    """``levels``: for each level, from the bottom, its nodes and their neighbours (-1: none)."""

    points: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]

    @staticmethod
    def build(vectors: np.ndarray) -> Graph:
        """Link every node to near but mutually distant nodes of its level.

        One more coordinate makes all lengths equal, so that the largest inner product is
        the smallest distance. Each level keeps one node in ``LINKS`` of the one below.
        """
        lengths = np.einsum("ij,ij->i", vectors, vectors)
        points = np.column_stack([vectors, np.sqrt(np.maximum(0, lengths.max() - lengths))]).astype(np.float32)
        nodes = np.random.default_rng(0).permutation(len(points))
        levels = []
        while True:
            levels.append((nodes, _linked(points, nodes, 2 * LINKS)))
            if len(nodes) <= 4 * LINKS:
                return Graph(points, levels)
            nodes = nodes[:len(nodes) // LINKS + 1]

    def search(self, queries: np.ndarray, k: int) -> np.ndarray:
        """The ``k`` nearest found for each query, best first, -1 where there are fewer."""
        queries = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
        beam = max(BEAM, 2 * k)
        found = [self._search(queries[a:a + TOGETHER], beam)[:, :k] for a in range(0, len(queries), TOGETHER)]
        return np.concatenate(found) if found else np.zeros((0, k), np.int64)

    def _search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        top = self.levels[-1][0]  # so few that all are compared
        near = queries @ self.points[top].T
        order = np.argsort(-near, axis=1)[:, :LINKS]
        ids, near = top[order], np.take_along_axis(near, order, 1)
        for level in range(len(self.levels) - 1, -1, -1):
            ids, near = self._descend(queries, ids, near, self.levels[level][1], LINKS if level else beam)
        return ids

    def _descend(self, queries: np.ndarray, ids: np.ndarray, near: np.ndarray, links: np.ndarray,
                 beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Expand the nearest unexpanded node of each query until its beam has none left."""
        rows = np.arange(len(queries))
        seen = np.zeros((len(queries), len(self.points) + 1), bool)  # the last column: no node
        seen[:, -1] = True
        np.put_along_axis(seen, ids, True, 1)
        done = ids < 0
        while True:
            open_ = np.where(done, -np.inf, near)
            best = open_.argmax(1)
            active = rows[open_[rows, best] > -np.inf]
            if not len(active):
                return ids, near
            at = best[active]
            done[active, at] = True
            new = links[ids[active, at]]
            fresh = ~seen[active[:, None], new]
            seen[active[:, None], new] = True
            close = np.where(fresh, np.einsum("ij,ikj->ik", queries[active], self.points[new]), -np.inf)
            merged_ids, merged_near = np.full((len(rows), ids.shape[1] + new.shape[1]), -1), np.full(
                (len(rows), ids.shape[1] + new.shape[1]), -np.inf, np.float32)
            merged_done = np.ones(merged_ids.shape, bool)
            merged_ids[:, :ids.shape[1]], merged_near[:, :ids.shape[1]], merged_done[:, :ids.shape[1]] = ids, near, done
            merged_ids[active, ids.shape[1]:] = np.where(fresh, new, -1)
            merged_near[active, ids.shape[1]:], merged_done[active, ids.shape[1]:] = close, ~fresh
            order = np.argsort(-merged_near, axis=1, kind="stable")[:, :beam]
            ids, near, done = (np.take_along_axis(x, order, 1) for x in (merged_ids, merged_near, merged_done))


def _linked(points: np.ndarray, nodes: np.ndarray, width: int) -> np.ndarray:
    """Neighbours of the nodes among themselves, by the node's number in ``points``.

    Candidates are the nearest nodes. One is linked if no linked one is nearer to it than
    the node itself; places left over go to nodes that link here, then to the nearest.
    """
    links = np.full((len(points), width), -1, np.int32)
    own, count = points[nodes], min(CANDIDATES, len(nodes) - 1)
    if not count:
        return links
    back: list[list[int]] = [[] for _ in nodes]
    chosen_of: list[np.ndarray] = []
    nearest = []
    for a in range(0, len(nodes), TOGETHER):
        part = own[a:a + TOGETHER]
        near = part @ own.T
        near[np.arange(len(part)), np.arange(a, a + len(part))] = -np.inf
        some = np.argpartition(-near, count - 1, axis=1)[:, :count]
        some = np.take_along_axis(some, np.argsort(-np.take_along_axis(near, some, 1), axis=1), 1)
        to_node, among = np.take_along_axis(near, some, 1), np.einsum("ijk,ilk->ijl", own[some], own[some])
        chosen = np.zeros(some.shape, bool)
        for c in range(count):
            blocked = (chosen & (among[:, c] > to_node[:, c, None])).any(1)
            chosen[:, c] = ~blocked & (chosen.sum(1) < LINKS)
        for i in range(len(part)):
            chosen_of.append(some[i][chosen[i]])
            nearest.append(some[i])
            for other in chosen_of[-1]:
                back[other].append(a + i)
    for i, node in enumerate(nodes):
        found = list(dict.fromkeys([*chosen_of[i], *back[i][:width - LINKS], *nearest[i]]))[:width]
        links[node, :len(found)] = nodes[found]
    return links


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of vectors that have a direction: not null, zero or holding nulls or non-finite values."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").dropna().filter(finite & F.exists("embedding", lambda x: x != 0))


def build_index(vectors: DataFrame, k: int) -> DataFrame:
    """Graphs of all usable vectors: one row per shard, its arrays as bytes.

    Copies of a vector are one node that lists the ``k + 1`` smallest of their ids, which
    is all that a search for ``k`` neighbours can return of them.
    """
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = kept(
        usable_vectors(vectors).withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1)
        .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    shards = -(-distinct.count() // SHARD_VECTORS) or 1

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(first=[x[0] for x in rows.ids]).sort_values("first")
        points = np.stack(rows.embedding.to_numpy()).astype(np.float64)
        graph = Graph.build(points)
        return pd.DataFrame([{
            "dimension": points.shape[1], "shard": rows.shard.iloc[0], "vectors": points.tobytes(),
            "ids": [list(map(int, x)) for x in rows.ids], "nodes": [n.astype(np.int64).tobytes() for n, _ in graph.levels],
            "links": [x.tobytes() for _, x in graph.levels]}])

    return distinct.withColumn("dimension", F.size("embedding")).withColumn(
        "shard", F.pmod(F.xxhash64("embedding"), F.lit(shards))).groupBy("dimension", "shard").applyInPandas(
        build, "dimension int, shard long, vectors binary, ids array<array<long>>, nodes array<binary>, links array<binary>")


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors of largest inner product with each query, other than its own row.

    Both tables have ``vec_id, embedding``. Returns ``query_id, rank, vec_id, score``, the
    score in double precision, ties by smaller vec_id. Unusable vectors neither ask nor
    answer, and vectors are compared with those of equal dimension only. Rows that share
    a vec_id count as one vector's copies if they are equal.
    """
    index = kept(build_index(vectors, k), "neighbour-graphs")
    asked = kept(usable_vectors(queries).withColumn("dimension", F.size("embedding")), "queries")
    blocks = -(-asked.count() // QUERY_BLOCK) or 1
    # Every query meets every shard, in blocks that share one copy of the shard's graph.
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).join(
        index.select(*(F.col(c).alias(c) for c in ("dimension", "shard"))), "dimension")
    graphs = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(questions: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if len(questions) and len(shard):
            row = shard.iloc[0]
            points = np.frombuffer(row.vectors, np.float64).reshape(-1, row.dimension)
            lengths = np.einsum("ij,ij->i", points, points)
            graph = Graph(
                np.column_stack([points, np.sqrt(np.maximum(0, lengths.max() - lengths))]).astype(np.float32),
                [(np.frombuffer(n, np.int64), np.frombuffer(x, np.int32).reshape(len(points), -1))
                 for n, x in zip(row.nodes, row.links, strict=True)])
            asked_points = np.stack(questions.embedding.to_numpy()).astype(np.float64)
            for query, own, near in zip(questions.vec_id, asked_points, graph.search(asked_points, k + 8), strict=True):
                near = near[near >= 0]
                scores = (points[near] * own).sum(axis=1)
                best = sorted((-s, i) for s, at in zip(scores, near, strict=True) for i in row.ids[at] if i != query)[:k]
                found["query_id"] += [query] * len(best)
                found["vec_id"] += [i for _, i in best]
                found["score"] += [-s for s, _ in best]
        return pd.DataFrame(found)

    merged = asked.groupBy("dimension", "shard", "block").cogroup(
        graphs.groupBy("dimension", "shard", "block")).applyInPandas(search, "query_id long, vec_id long, score double")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return merged.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
