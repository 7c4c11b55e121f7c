"""Clusters of vectors around centroids, exact in whole numbers.

Each vector keeps its centroid, its second-nearest one, and a lower bound on
the distance to all but the first. As long as its own centroid is nearer than
that bound, or than half the way to the next centroid, no other is looked at.
Otherwise the search starts from the nearer of the two that it remembers and
goes through that centroid's neighbours from the closest on. It ends at the
first neighbour too far from the start to be among the nearest two, a limit
that shrinks with each nearer centroid found. Those that are left are compared
by whole squared distances, so ties are real ties.

The centroids are few and travel with the tasks. Vectors stay where they are:
a round reads the last round's table and writes its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.llm.runtime import read_table, ship_package, stored
from pedalstat.llm.vectors import LARGEST, exact_product, matrix, whole_components

#: Neighbours of a centroid that are compared at a time.
STRIDE = 8
#: What rounding may add to a distance; true distances that differ do so by more.
SLACK = 1e-6

_STATE = "vec_id long, vector array<int>, cluster int, second int, lower double, distance long"
_RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


@dataclass
class Centroids:
    """Centroids with their distances from each other and from where they were a round ago."""

    places: np.ndarray  # whole numbers, one row each
    moved: np.ndarray

    def __post_init__(self) -> None:
        apart = self.places[:, None, :] - self.places[None, :, :]
        gaps = np.sqrt((apart.astype(np.float64) ** 2).sum(axis=2))
        self.order = np.argsort(gaps, axis=1, kind="stable")
        # equal centroids may come before a centroid itself
        self.order = np.array([[i, *row[row != i]] for i, row in enumerate(self.order)])
        self.gaps = np.take_along_axis(gaps, self.order, axis=1)
        self.squares = (self.places ** 2).sum(axis=1)
        n = len(self.places)
        self.half_way = self.gaps[:, 1] / 2 if n > 1 else np.full(n, np.inf)
        others = np.where(np.eye(n, dtype=bool), 0.0, self.moved)
        self.others_moved = others.max(axis=1)

    def distances(self, vectors: np.ndarray, squares: np.ndarray, which: np.ndarray) -> np.ndarray:
        """Squared distances of all vectors to the centroids ``which``."""
        products = exact_product(vectors, self.places[which].T, 4 * vectors.shape[1] * LARGEST ** 2)
        return squares[:, None] - 2 * products + self.squares[which]

    def nearest(self, vectors: np.ndarray, cluster: np.ndarray, second: np.ndarray, lower: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The nearest centroid (the first of equally near ones), the second, the bound and the squared distance."""
        cluster, second = cluster.copy(), second.copy()
        lower = lower - self.others_moved[cluster]
        own = ((vectors - self.places[cluster]) ** 2).sum(axis=1)
        open_rows = np.flatnonzero(np.sqrt(own) + SLACK >= np.maximum(lower, self.half_way[cluster]))
        if len(self.places) == 1 or not len(open_rows):
            return cluster, second, lower, own
        n = len(self.places)
        points = vectors[open_rows].astype(np.float64)
        squares = (vectors[open_rows] ** 2).sum(axis=1)
        other = ((vectors[open_rows] - self.places[second[open_rows]]) ** 2).sum(axis=1)
        # a distance and its centroid in one number, so that the smaller of two decides ties as well
        found = np.sort(np.stack([own[open_rows] * n + cluster[open_rows], other * n + second[open_rows]], axis=1))
        start = found[:, 0] % n
        reach = np.sqrt(found[:, 0] // n)
        for centre in np.unique(start):
            left = np.flatnonzero(start == centre)
            for at in range(1, n, STRIDE):
                near = reach[left] + np.sqrt(found[left, 1] // n) + SLACK >= self.gaps[centre, at]
                left = left[near]
                if not len(left):
                    break
                which = self.order[centre, at:at + STRIDE]
                seen = self.distances(points[left], squares[left], which) * n + which
                # the two that are remembered may be met again
                seen[(seen == found[left, :1]) | (seen == found[left, 1:])] = np.iinfo(np.int64).max
                found[left] = np.partition(np.concatenate([found[left], seen], axis=1), 1, axis=1)[:, :2]
        cluster[open_rows], second[open_rows] = (found % n).T
        lower[open_rows] = np.sqrt(found[:, 1] // n)
        own[open_rows] = found[:, 0] // n
        return cluster, second, lower, own


def centroid_clusters(table: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, seed: str = "2",
                      id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The cluster of each vector: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``.

    Components are turned into ``floor(256 * x)``. The vectors whose
    ``<seed>:<id>`` has the smallest SHA-256 are the first centroids. Each
    round assigns every vector to the nearest one and moves the centroids to
    the floored means of their vectors; an empty one stays. ``distance`` is
    squared, ``cluster_inertia`` and ``inertia`` are its sums over the cluster
    and over all (null where a sum exceeds a long).

    Vectors that are null, have another length than ``dimensions``, or hold a
    null or non-finite component are left out. Rows that repeat an id all
    count. With fewer vectors than ``clusters``, each is a centroid; an empty
    table gives an empty result.
    """
    spark = table.sparkSession
    ship_package(spark)
    vectors = (table.select(F.col(id_column).cast("long").alias("vec_id"),
                            whole_components(F.col(vector_column)).alias("vector"))
               .where(F.size("vector") == dimensions))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(drawn, "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], _RESULT)
    places = np.array([row["vector"] for row in first], dtype=np.int64)
    state = vectors.select("vec_id", "vector", F.lit(0).alias("cluster"), F.lit(min(1, len(places) - 1)).alias("second"),
                           F.lit(0.0).alias("lower"))
    centroids = Centroids(places, np.zeros(len(places)))
    state = _assigned(state, centroids)
    for _ in range(rounds):
        centroids = _moved(state, centroids)
        state = _assigned(state, centroids)
    return _with_totals(state, centroids)


def _assigned(state: DataFrame, centroids: Centroids) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = matrix(batch.column("vector"))
                kept = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("cluster", "second", "lower")]
                cluster, second, lower, distance = centroids.nearest(vectors, *kept)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("vector"), pa.array(cluster, pa.int32()),
                     pa.array(second, pa.int32()), pa.array(lower), pa.array(distance)],
                    names=["vec_id", "vector", "cluster", "second", "lower", "distance"])

    return stored(state.mapInArrow(assign, _STATE), "clusters")


def _moved(state: DataFrame, centroids: Centroids) -> Centroids:
    """Centroids at the floored means of their vectors."""
    sums = [F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(centroids.places.shape[1])]
    places = centroids.places.copy()
    for row in state.groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():
        places[row["cluster"]] = [total // row["n"] for total in row[2:]]
    moved = np.sqrt(((places - centroids.places).astype(np.float64) ** 2).sum(axis=1))
    return Centroids(places, moved)


def _with_totals(state: DataFrame, centroids: Centroids) -> DataFrame:
    inertia = {row["cluster"]: row["inertia"] for row in
               state.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")).collect()}
    total = None if None in inertia.values() else sum(inertia.values())
    if total is not None and total >= 1 << 63:
        total = None
    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.places.tolist()]
    totals = state.sparkSession.createDataFrame(
        [(c, inertia[c], total, digests[c]) for c in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (state.join(F.broadcast(totals), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``embeddings`` of 64 components in 40 clusters, after five rounds."""
    return centroid_clusters(read_table(spark, data_dir, "embeddings"))
