"""Clustering of embeddings around centroids, exact to the last integer.

Comparing every vector with every centroid in full is what makes k-means
expensive.  Here a few pivots stand in.  The distances between m pivots and
from a vector to each of them fix a simplex, whose apex (the vector) has m
coordinates.  For two apexes, their Euclidean distance is never more than
that of the vectors, and the distance with one apex mirrored at the pivots'
plane is never less.  A centroid whose lower bound exceeds another's upper
bound can't be the nearest; the rest are compared exactly in integers.

A vector's apex is worked out once and kept beside it for all rounds.
Only centroids and the sums of their vectors reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.llm.store import stored
from tremorlake.llm.vectors import as_matrix, exact_dtype, is_finite_vector, scaled
from tremorlake.sources.tables import read_table

#: Share of the distances by which rounding may blur a bound.
_BLUR = 1e-6


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Between every row of ``a`` and every row of ``b``."""
    return np.stack([((a - row) ** 2).sum(axis=1) for row in b], axis=1)


class PivotSimplex:
    """Apex coordinates from squared distances to pivots.

    Of the ``candidates``, those become pivots that stand highest above the
    plane of the pivots before them, at most ``most`` and none within it."""

    def __init__(self, candidates: np.ndarray, most: int):
        between = squared_distances(candidates, candidates).astype(float)
        chosen, heights = [0], between[0].copy()
        # Coordinates of all candidates with the first pivot as origin.
        points = np.zeros((len(candidates), 0))
        while len(chosen) < most and heights.max() > _BLUR * max(between.max(), 1.0):
            new = int(heights.argmax())
            along = (between[0] + between[0, new] - between[new]) / 2 - points @ points[new]
            points = np.column_stack([points, along / np.sqrt(heights[new])])
            heights = np.maximum(between[0] - (points**2).sum(axis=1), 0)
            chosen.append(new)
        self.pivots, self._corners = candidates[chosen], points[chosen[1:]]

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates within the pivots' plane, then the height above it."""
        squares = squared_distances(vectors, self.pivots).astype(float)
        right = (squares[:, :1] + (self._corners**2).sum(axis=1) - squares[:, 1:]) / 2
        foot = np.linalg.solve(self._corners, right.T).T if len(self._corners) else right
        height = np.sqrt(np.maximum(squares[:, 0] - (foot**2).sum(axis=1), 0))
        return np.column_stack([foot, height])


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (the smaller one if tied) and the squared distance."""
    foot = squared_distances(apexes[:, :-1], centroid_apexes[:, :-1])
    height, other = apexes[:, -1:], centroid_apexes[:, -1]
    lower, upper = foot + (height - other) ** 2, foot + (height + other) ** 2
    possible = lower <= upper.min(axis=1, keepdims=True) * (1 + _BLUR) + _BLUR * (height**2 + 1)
    cluster, distance = np.zeros(len(vectors), np.int64), np.full(len(vectors), np.inf if vectors.dtype == float else np.iinfo(np.int64).max)
    for k, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, k])
        exact = ((vectors[rows] - centroid) ** 2).sum(axis=1)
        closer = exact < distance[rows]
        cluster[rows[closer]], distance[rows[closer]] = k, exact[closer]
    return cluster, distance.astype(np.int64)


def cluster_vectors(rows: DataFrame, clusters: int, rounds: int, seed: int, pivots: int = 12) -> DataFrame:
    """``vec_id``, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and
    ``centroid_sha256`` of every row of ``rows`` (``vec_id``, ``vector`` of integers).

    The first centroids are the vectors whose ids have the smallest SHA-256
    after ``seed``.  A round assigns every vector to its nearest centroid and
    moves each centroid to the floor of its vectors' mean; one without vectors
    stays.  Fewer rows than ``clusters`` give as many clusters as rows.

    Rows with a null id or vector are left out, repeated rows count each, and
    other columns are ignored.  All vectors must have the same length."""
    spark = rows.sparkSession
    used = rows.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).dropna()
    named = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = used.orderBy(named, "vector").limit(clusters).toPandas()["vector"]
    largest = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    dims, peak = used.agg(F.max(F.size("vector")), F.max(largest)).first()
    dims = dims or 1
    # Differences of two components are at most twice as large.
    dtype = exact_dtype(2 * (peak or 0) + 1, dims)
    centroids = as_matrix(first, dims, dtype)
    simplex = PivotSimplex(centroids, pivots) if len(centroids) else None

    def add_apexes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.assign(apex=list(simplex.apexes(as_matrix(b["vector"], dims, dtype))) if len(b) else [])

    placed = stored(used.mapInPandas(add_apexes, "vec_id long, vector array<long>, apex array<double>"), "centroid-apexes")

    def assigned(b: pd.DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = as_matrix(b["vector"], dims, dtype)
        return vectors, *nearest(vectors, np.stack(b["apex"]), centroids, simplex.apexes(centroids))

    def moved(centroids: np.ndarray) -> np.ndarray:
        def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
            for b in batches:
                if len(b):
                    vectors, cluster, _ = assigned(b, centroids)
                    np.add.at(sums, cluster, vectors.astype(np.int64))
                    counts += np.bincount(cluster, minlength=len(counts))
            full = np.flatnonzero(counts)
            yield pd.DataFrame({"cluster": np.repeat(full, dims), "dim": np.tile(np.arange(dims), len(full)), "total": sums[full].ravel(), "n": np.repeat(counts[full], dims)})

        parts = placed.mapInPandas(add_up, "cluster int, dim int, total long, n long")
        totals = parts.groupBy("cluster", "dim").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas()
        out = centroids.copy()
        out[totals["cluster"], totals["dim"]] = totals["total"] // totals["n"]
        return out

    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(centroids)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                _, cluster, distance = assigned(b, centroids)
                yield pd.DataFrame({"vec_id": b["vec_id"], "cluster": cluster, "distance": distance})

    found = stored(placed.mapInPandas(assign, "vec_id long, cluster int, distance long"), "centroid-clusters")
    digests = [(k, hashlib.sha256(",".join(str(int(x)) for x in c).encode()).hexdigest()) for k, c in enumerate(centroids)]
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).toPandas()
    per_cluster = pd.DataFrame(digests, columns=["cluster", "centroid_sha256"]).merge(inertia, on="cluster").assign(inertia=inertia["cluster_inertia"].sum())
    table = spark.createDataFrame(per_cluster, "cluster int, centroid_sha256 string, cluster_inertia long, inertia long")
    return found.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """All whole ``embeddings`` of 64 components in 40 clusters after five rounds."""
    rows = read_table(spark, base, "embeddings").where((F.size("embedding") == 64) & is_finite_vector(F.col("embedding")))
    return cluster_vectors(rows.select("vec_id", scaled(F.col("embedding"), 256).alias("vector")), clusters=40, rounds=5, seed=2)
