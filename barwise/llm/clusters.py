"""k-means over integer vectors, with bounds that spare most distances.

Each vector remembers its nearest and second-nearest centroid, an upper bound on its
distance to the one and a lower bound on its distance to all others. Only where the bounds
meet are centroids compared: from the closer of the two remembered ones outwards, within a
ball that shrinks as closer ones turn up. All comparisons that decide are between integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.session import WorkFolder

#: Components from here on could overflow the sum of squares.
LARGEST_COMPONENT = 1 << 26
#: More than rounding can add to a bound, so that a vector is rather compared than passed over.
MARGIN = 1e-4
FAR = np.iinfo(np.int64).max
STATE = "nearest int, second int, upper double, lower double"


class Centroids:
    """Centroids with their distances to each other, and how far each has moved since the last round."""

    def __init__(self, places: np.ndarray, before: np.ndarray | None = None):
        self.places, k = places, len(places)
        self.apart = np.sqrt(((places[:, None] - places[None]) ** 2).sum(axis=2).astype(float))
        self.order = np.argsort(self.apart, axis=1, kind="stable")
        others = self.apart + np.where(np.eye(k, dtype=bool), np.inf, 0)
        self.half_gap = others.min(axis=1) / 2
        self.moved = np.sqrt(((places - before) ** 2).sum(axis=1).astype(float)) if before is not None else np.zeros(k)
        self.others_moved = np.array([np.delete(self.moved, i).max(initial=0) for i in range(k)])

    def assign(self, x: np.ndarray, state: np.ndarray) -> np.ndarray:
        """The new state of vectors ``x``; equal distances go to the smaller number."""
        state = state.copy()
        state["upper"] += self.moved[state["nearest"]]
        state["lower"] -= self.others_moved[state["nearest"]]
        least = np.maximum(state["lower"], self.half_gap[state["nearest"]])
        unsure = np.flatnonzero(state["upper"] + MARGIN >= least)
        squares = self.squares(x[unsure], state["nearest"][unsure])
        state["upper"][unsure] = np.sqrt(squares)
        still = state["upper"][unsure] + MARGIN >= least[unsure]
        unsure = unsure[still]
        state[unsure] = self._search(x[unsure], state[unsure], squares[still])
        return state

    def squares(self, x: np.ndarray, number: np.ndarray) -> np.ndarray:
        """Squared distance of each vector to the centroid of that number."""
        apart = x - self.places[number]
        return np.einsum("ij,ij->i", apart, apart)

    def _search(self, x: np.ndarray, state: np.ndarray, d1: np.ndarray) -> np.ndarray:
        first, second = state["nearest"].copy(), state["second"].copy()
        d2 = np.where(first == second, FAR, self.squares(x, second))
        swap = (d2 < d1) | ((d2 == d1) & (second < first))
        first[swap], second[swap], d1[swap], d2[swap] = second[swap], first[swap], d2[swap], d1[swap]
        start, radius = first.copy(), np.sqrt(d1)
        for s in np.unique(start):
            rows = np.flatnonzero(start == s)
            for j in self.order[s]:
                rows = rows[self.apart[s, j] <= radius[rows] + np.sqrt(d2[rows]) + MARGIN]
                if not len(rows):
                    break
                if j == s:
                    continue
                d = self.squares(x[rows], np.full(len(rows), j))
                nearer = (d < d1[rows]) | ((d == d1[rows]) & (j < first[rows]))
                next_ = ~nearer & (first[rows] != j) & ((d < d2[rows]) | ((d == d2[rows]) & (j < second[rows])))
                at = rows[nearer]
                second[at], d2[at], first[at], d1[at] = first[at], d1[at], j, d[nearer]
                second[rows[next_]], d2[rows[next_]] = j, d[next_]
        state["nearest"], state["second"], state["upper"], state["lower"] = first, second, np.sqrt(d1), np.sqrt(d2)
        return state


def integer_vectors(vector: Column, size: int, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null for vectors that take no part.

    These are the ones of another size, with null or non-finite components, or with some
    too large for exact sums of squares.
    """
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST_COMPONENT / scale, F.lit(False)))
    return F.when((F.size(vector) == size) & fits, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")))


def _assigned(vectors: DataFrame, centroids: Centroids, schema: str) -> DataFrame:
    """``vectors(id, vector, <state>)`` with their new state and squared distance."""
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            names = batch.schema.names[2:]
            x = batch.column(1).flatten().to_numpy().reshape(len(batch), -1).astype(np.int64)
            state = shared.value.assign(x, np.rec.fromarrays([batch.column(name).to_numpy() for name in names], names=names))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], *(pa.array(np.ascontiguousarray(state[name])) for name in names),
                 pa.array(shared.value.squares(x, state["nearest"]))],
                names=[*batch.schema.names, "distance"])

    return vectors.mapInArrow(run, schema)


def _moved(state: DataFrame, places: np.ndarray) -> np.ndarray:
    """Means of the clusters, rounded down; an empty cluster's centroid stays."""
    sums = state.groupBy("nearest").agg(F.count("*"), *(F.sum(F.col("vector")[i]) for i in range(places.shape[1])))
    places = places.copy()
    for number, n, *total in sums.collect():  # one row for each centroid
        places[number] = [t // n for t in total]
    return places


def cluster_vectors(vectors: DataFrame, seeds: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Assign every row of ``vectors(id, vector)`` to the nearest centroid after ``rounds`` of k-means from ``seeds``.

    Returns ``id, cluster, distance`` (squared), one row per row given, and the centroids.
    Vectors are arrays of integers as long as the seeds; repeated rows count each time.
    Only the centroids and one sum per cluster pass through the driver. The state of each
    round is written to shared storage and replaces that of the round before.
    """
    schema = f"id {vectors.schema['id'].dataType.simpleString()}, vector array<int>, {STATE}, distance long"
    state = vectors.select("id", "vector", F.lit(0).alias("nearest"), F.lit(0).alias("second"),
                           F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"))
    centroids, last = Centroids(seeds), None
    for turn in range(rounds + 1):
        folder = WorkFolder(vectors.sparkSession, "clusters")
        _assigned(state.drop("distance"), centroids, schema).write.parquet(folder.path)
        state = vectors.sparkSession.read.schema(schema).parquet(folder.path)
        if last:
            last.remove()
        last = folder
        if turn < rounds:
            centroids = Centroids(_moved(state, centroids.places), centroids.places)
    return state.select("id", F.col("nearest").alias("cluster"), "distance"), centroids.places


def hashed_seeds(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors of ``vectors(id, vector)`` with the smallest SHA-256 of ``<seed>:<id>``, or all if there are fewer.

    A null id counts as an empty text; rows with equal ids go by their vectors.
    """
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    return np.array([r[0] for r in vectors.orderBy(order, "vector").limit(k).select("vector").collect()], np.int64)
