"""Centroid clustering of integer vectors, with exact assignments that skip most distance computations.

Each vector keeps its distances to a few fixed pivots. By Ptolemy's inequality, two pivots p and q bound the distance
of a vector v to a centroid c from below: |v c| * |p q| >= | |v p| * |c q| - |v q| * |c p| |. Only centroids whose
bound does not exceed the best distance found so far are compared component by component, in integers. Bounds are
rounded down by more than the floating-point error, so no nearest centroid is ever skipped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.llm.texts import read_table
from keyline.session import StepTables

#: Components beyond this have squared distances that a 64-bit integer may not hold.
LARGEST = 1 << 26
#: Vectors and centroids compared at once, and vector pairs checked at once: bounds a task's memory.
PAIRS_AT_ONCE, CHECKED_AT_ONCE = 1 << 20, 1 << 16
#: Pivot distances are stored as 32-bit floats; the bounds allow for four times their rounding error.
ROUNDING = 2.0**-22


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of each row of `a` to the same row of `b`."""
    return ((a - b) ** 2).sum(axis=1)


@dataclass(frozen=True)
class Pivots:
    """Fixed points, and the pairs of them (with their distance) that give lower bounds."""

    points: np.ndarray
    pairs: tuple[tuple[int, int, float], ...]

    @classmethod
    def among(cls, points: np.ndarray, n: int) -> Pivots:
        """Up to `n` of `points` that lie far apart: each next one is the farthest from those taken."""
        taken, gap = [0], squares(points, points[:1])
        while len(taken) < n and gap.max() > 0:
            taken.append(int(gap.argmax()))
            gap = np.minimum(gap, squares(points, points[taken[-1:]]))
        chosen = points[taken]
        pairs = combinations(range(len(chosen)), 2)
        return cls(chosen, tuple((p, q, float(np.sqrt(squares(chosen[[p]], chosen[[q]])[0]))) for p, q in pairs))

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.stack([squares(vectors, p[None]) for p in self.points], axis=1)).astype(np.float32)

    def least_squares(self, from_vectors: np.ndarray, from_centroids: np.ndarray) -> np.ndarray:
        """Lower bound of the squared distance of each vector to each centroid, by their distances to the pivots."""
        v, c = from_vectors.astype(np.float64), from_centroids.astype(np.float64).T
        least = np.zeros((len(v), c.shape[1]))
        for p, q, apart in self.pairs:
            one, other = v[:, p, None] * c[q], v[:, q, None] * c[p]
            np.maximum(least, (np.abs(one - other) - ROUNDING * (one + other)) / apart, out=least)
        return least**2 * (1 - ROUNDING)


def nearest(vectors: np.ndarray, from_vectors: np.ndarray, centroids: np.ndarray, pivots: Pivots) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (ties: the smaller number) and squared distance to it, for each vector."""
    from_centroids = pivots.distances(centroids)
    numbers, distances = np.empty(len(vectors), np.int32), np.empty(len(vectors), np.int64)
    step = max(1, PAIRS_AT_ONCE // len(centroids))
    for at in range(0, len(vectors), step):
        some = vectors[at : at + step]
        least = pivots.least_squares(from_vectors[at : at + step], from_centroids)
        reached = squares(some, centroids[least.argmin(axis=1)])
        rows, left = np.nonzero(least <= reached[:, None])
        exact = np.concatenate([squares(some[rows[i : i + CHECKED_AT_ONCE]], centroids[left[i : i + CHECKED_AT_ONCE]]) for i in range(0, len(rows), CHECKED_AT_ONCE)])
        best = np.minimum.reduceat(exact, np.searchsorted(rows, np.arange(len(some))))
        hits = np.flatnonzero(exact == best[rows])
        _, first = np.unique(rows[hits], return_index=True)
        numbers[at : at + step], distances[at : at + step] = left[hits[first]], best
    return numbers, distances


def matrix(column: pa.Array, width: int, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(-1, width)


def usable(column: str, dims: int, scale: float):
    """Whether a vector has `dims` components, all of them numbers that can be scaled to exact integers."""
    whole = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    return F.coalesce((F.size(column) == dims) & whole, F.lit(False))


def starts(vectors: DataFrame, k: int, seed: int) -> DataFrame:
    """The `k` vectors with the least SHA-256 of "seed:vec_id", in that order: a random choice that can be repeated."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return vectors.orderBy(drawn, "components").limit(k)


def cluster(vectors: DataFrame, k: int, rounds: int, seed: int = 1, dims: int = 64, scale: float = 64, pivots: int = 6) -> tuple[DataFrame, DataFrame]:
    """Clusters `vectors(vec_id, embedding)`, each component x taken as the integer floor(scale * x).

    Returns vec_id, cluster, distance (squared, to the cluster's centroid), and the clusters: cluster, centroid (its
    integer components). A round assigns every vector to its nearest centroid and moves each centroid to the rounded-down
    mean of its vectors; an empty one stays. After the last round vectors are assigned once more.

    Vectors are left out if they are null, have another number of components, or one that is null, not finite or beyond
    LARGEST after scaling. Rows that repeat an id are vectors of their own. With fewer than `k` vectors, each starts a
    cluster. Other columns are ignored. The driver holds k centroids and their sums, never vectors.
    """
    spark = vectors.sparkSession
    steps = StepTables(spark, "centroids")
    kept = vectors.where(usable("embedding", dims, scale)).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("components"))
    centroids = np.array([row.components for row in starts(kept, k, seed).collect()], np.int64).reshape(-1, dims)
    if not len(centroids):
        none = spark.createDataFrame([], "vec_id long, cluster int, distance long")
        return none, spark.createDataFrame([], "cluster int, centroid array<long>")
    fixed = Pivots.among(centroids, pivots)
    width = len(fixed.points)

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = fixed.distances(matrix(batch.column("components"), dims, np.int64))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, far.size + 1, width), pa.int32()), pa.array(far.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vec_id", "components", "from_pivots"])

    id_type = kept.schema["vec_id"].dataType.simpleString()
    table = steps.write(kept.mapInArrow(measured, f"vec_id {id_type}, components array<int>, from_pivots array<float>"), "measured")

    def sums(at: np.ndarray):
        def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals, counts = np.zeros(at.shape, np.int64), np.zeros(len(at), np.int64)
            for batch in batches:
                if batch.num_rows:
                    rows = matrix(batch.column("components"), dims, np.int64)
                    numbers, _ = nearest(rows, matrix(batch.column("from_pivots"), width, np.float32), at, fixed)
                    order = np.argsort(numbers, kind="stable")
                    found, first = np.unique(numbers[order], return_index=True)
                    totals[found] += np.add.reduceat(rows[order], first)
                    counts += np.bincount(numbers, minlength=len(at))
            held = np.flatnonzero(counts)
            parts = [pa.array(held, pa.int32()), pa.array(counts[held]), *map(pa.array, totals[held].T)]
            yield pa.RecordBatch.from_arrays(parts, ["cluster", "n", *(f"c{i}" for i in range(dims))])

        return summed

    def assigned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, distances = nearest(matrix(batch.column("components"), dims, np.int64), matrix(batch.column("from_pivots"), width, np.float32), centroids, fixed)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(numbers), pa.array(distances)], ["vec_id", "cluster", "distance"])

    columns = ["n", *(f"c{i}" for i in range(dims))]
    for _ in range(rounds):
        parts = table.select("components", "from_pivots").mapInArrow(sums(centroids), f"cluster int, {', '.join(f'{c} long' for c in columns)}")
        moved = parts.groupBy("cluster").agg(*(F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in columns)).collect()
        centroids = centroids.copy()
        for row in moved:
            centroids[row.cluster] = [int(row[c]) // int(row.n) for c in columns[1:]]
    found = steps.write(table.mapInArrow(assigned, f"vec_id {id_type}, cluster int, distance long"), "assigned")
    steps.remove("measured")
    return found, spark.createDataFrame([(i, c) for i, c in enumerate(centroids.tolist())], "cluster int, centroid array<long>")


def with_inertia(assigned: DataFrame, clusters: DataFrame) -> DataFrame:
    """Adds to every vector how tight its cluster and the whole clustering are, and a digest of the cluster's centroid."""
    tight = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    digest = F.sha2(F.concat_ws(",", F.transform("centroid", lambda x: x.cast("string"))), 256)
    tight = tight.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0))))  # one row a cluster
    tight = tight.join(clusters, "cluster").select("cluster", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
    return assigned.join(F.broadcast(tight), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """16 clusters of the embeddings after three rounds, with each vector's distance and each cluster's tightness."""
    return with_inertia(*cluster(read_table(spark, tables_dir, "embeddings"), k=16, rounds=3))
