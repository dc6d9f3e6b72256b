"""Cluster integer vectors around centroids, comparing each with few centroids only.

Every vector remembers its nearest and second-nearest centroid and bounds on its
distances to them.  While the bounds show that no other centroid can be nearer,
nothing is computed.  Otherwise the search starts from the closer of the two and
scans that centroid's neighbours by rising distance.  It ends where they lie
outside a ball around the start whose radius shrinks with every better
second-nearest centroid.  What remains is compared by exact integer distances, so bounds
save work but never change a result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.workspace import Workspace
from .whitening import matrix, on_grid

#: Bounds are rounded, so they decide only with this relative margin.
MARGIN = 1e-9


def squared_distance(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    gap = x - centre
    return np.einsum("ij,ij->i", gap, gap)


def nearest_centroids(x: np.ndarray, centroids: np.ndarray, near: np.ndarray, second: np.ndarray,
                      upper: np.ndarray, lower: np.ndarray) -> int:
    """Bring the assignment of the vectors ``x`` up to date in place; returns the distances computed.

    ``near`` is the nearest centroid, the smaller number of equally near ones, and
    ``upper`` a bound on the distance to it; ``lower`` bounds that to any other.
    ``second`` is a centroid that was second-nearest when last looked for.
    """
    if len(centroids) < 2:
        return 0
    gaps = np.sqrt(((centroids[:, None] - centroids) ** 2).sum(axis=2))
    order = np.argsort(gaps, axis=1, kind="stable")
    ranked = np.take_along_axis(gaps, order, axis=1)
    sure = np.maximum(lower, ranked[near, 1] / 2)
    rows = np.flatnonzero(upper * (1 + MARGIN) >= sure * (1 - MARGIN))
    first = squared_distance(x[rows], centroids[near[rows]])
    upper[rows] = np.sqrt(first)
    still = upper[rows] * (1 + MARGIN) >= sure[rows] * (1 - MARGIN)
    computed, rows, first = len(rows), rows[still], first[still]

    # ``one`` and ``two`` are the nearest and second-nearest centroids so far, with squared distances.
    one, two = near[rows], second[rows]
    one_far, two_far = first, squared_distance(x[rows], centroids[two])
    computed += len(rows)

    def put_in_order(at: np.ndarray | slice) -> None:
        turned = (two_far[at] < one_far[at]) | ((two_far[at] == one_far[at]) & (two[at] < one[at]))
        for a, b in ((one, two), (one_far, two_far)):
            a[at], b[at] = np.where(turned, b[at], a[at]), np.where(turned, a[at], b[at])

    put_in_order(slice(None))
    start, reach = one.copy(), np.sqrt(one_far)
    known = two.copy()
    open_ = np.arange(len(rows))
    for turn in range(len(centroids)):
        # A centroid outside the ball is farther than the second-nearest one, and so are all after it.
        ball = (reach[open_] + np.sqrt(two_far[open_])) * (1 + MARGIN)
        open_ = open_[ranked[start[open_], turn] <= ball]
        other = order[start[open_], turn]
        new = (other != start[open_]) & (other != known[open_])
        at, other = open_[new], other[new]
        far = squared_distance(x[rows[at]], centroids[other])
        computed += len(at)
        better = (far < two_far[at]) | ((far == two_far[at]) & (other < two[at]))
        at = at[better]
        two[at], two_far[at] = other[better], far[better]
        put_in_order(at)
    near[rows], second[rows] = one, two
    upper[rows], lower[rows] = np.sqrt(one_far), np.sqrt(two_far)
    return computed


STATE = [T.StructField("x", T.ArrayType(T.LongType())), T.StructField("cluster", T.IntegerType()),
         T.StructField("second", T.IntegerType()), T.StructField("upper", T.DoubleType()),
         T.StructField("lower", T.DoubleType()), T.StructField("distance", T.LongType())]


def _assigned(vectors: DataFrame, key: str, centroids: np.ndarray, moved: np.ndarray | None) -> DataFrame:
    """``vectors`` with their clusters; ``moved`` tells how far each centroid went since the last time."""
    schema = T.StructType([vectors.schema[key], *STATE])
    if moved is not None and len(moved) > 1:
        others = np.array([np.delete(moved, k).max() for k in range(len(moved))])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), "int64")
            if moved is None:
                near, second = np.zeros(len(x), int), np.full(len(x), min(1, len(centroids) - 1))
                upper, lower = np.full(len(x), np.inf), np.zeros(len(x))
            else:
                near, second, upper, lower = (batch.column(c).to_numpy().copy()
                                              for c in ("cluster", "second", "upper", "lower"))
                if len(moved) > 1:
                    upper, lower = upper + moved[near], lower - others[near]
            nearest_centroids(x, centroids, near, second, upper, lower)
            yield pa.RecordBatch.from_arrays([
                batch.column(key), batch.column("x"), pa.array(near, pa.int32()), pa.array(second, pa.int32()),
                pa.array(upper), pa.array(lower), pa.array(squared_distance(x, centroids[near]))], names=schema.names)

    return vectors.mapInArrow(assign, schema)


def cluster_vectors(embeddings: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, steps: int = 64,
                    seed: int = 1, key: str = "vec_id", workspace: Workspace | None = None) -> DataFrame:
    """Put every usable vector of ``embeddings`` in the cluster of its nearest centroid.

    Usable are vectors of ``size`` components, none null or non-finite; each component
    becomes ``floor(steps * component)``.  The first centroids are the vectors with
    the smallest SHA-256 of ``seed:key``, so reruns agree.  In each round every vector goes
    to its nearest centroid, the smaller number of equally near ones, and each
    centroid with vectors moves to the floor of their mean.  A last assignment follows.

    Returns ``key``, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all) and centroid_sha256 (of the
    centroid's components, joined by commas).  Fewer vectors than ``clusters`` give
    fewer clusters; repeated rows count each time; an empty table gives an empty
    result.  Other columns are ignored.  Only centroids and their sums reach the driver.
    """
    work = workspace or Workspace(embeddings.sparkSession)
    vectors = on_grid(embeddings.filter(F.size("embedding") == size).select(key, "embedding"), steps, 0).select(key, "x")
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    first = vectors.orderBy(name.asc_nulls_last(), "x").limit(clusters).select("x").collect()
    centroids = np.array([r["x"] for r in first], dtype=np.int64).reshape(-1, size)
    if not len(centroids):
        centroids = np.zeros((1, size), dtype=np.int64)
    state, moved = vectors, None
    for _ in range(rounds):
        # Stored, so a lost executor costs one round at most.
        state = work.write(_assigned(state, key, centroids, moved), "clusters")
        sums = state.groupBy("cluster").agg(
            F.count("*").alias("n"), F.array(*[F.sum(F.get("x", F.lit(k))) for k in range(size)]).alias("sums")).collect()
        before, centroids = centroids, centroids.copy()
        for row in sums:
            centroids[row["cluster"]] = [s // row["n"] for s in row["sums"]]
        moved = np.sqrt(squared_distance(centroids, before))
    final = work.write(_assigned(state, key, centroids, moved).select(key, "cluster", "distance"), "clustered")
    inertia = dict(final.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]

    def of_cluster(values: list) -> Column:
        return F.get(F.array(*[F.lit(v) for v in values]), F.col("cluster"))

    return final.select(
        key, "cluster", "distance",
        of_cluster([inertia.get(k, 0) for k in range(len(centroids))]).cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), of_cluster(digests).alias("centroid_sha256"))
