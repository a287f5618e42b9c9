"""Clusters of embedding vectors around centroids, with exact integer distances.

Every vector is stored once with its distances to a few fixed pivots. By the
triangle inequality, a vector and a centroid are at least as far apart as their
distances to any pivot differ. In each round these differences rule out most
centroids without looking at the vector's components; only the centroids that
remain get an exact distance. The pivots are the vectors the centroids start
from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinstar.llm.storage import staged

CLUSTERS = 16
ROUNDS = 3
DIMENSIONS = 64

SCALE = 64
"""Components are multiplied by this and rounded down to whole numbers."""

LARGEST = 1 << 27
"""Whole components beyond this size count as this size, so that squared distances fit 64 bits."""

_SLACK = 1e-6
"""Share of a distance that covers the rounding of stored pivot distances."""


def _usable(vectors: DataFrame, dimensions: int) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors with the right size and finite components only."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return rows.where((F.size("embedding") == dimensions) & finite)


def _whole(embeddings: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(embeddings * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _starts(usable: DataFrame, clusters: int, seed: int, dimensions: int) -> np.ndarray:
    """The vectors that come first in a fixed random order of ids, one row each."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = usable.orderBy(order, "embedding").limit(clusters).collect()
    return _whole(np.array([r.embedding for r in first], np.float64).reshape(-1, dimensions))


def _distances(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point (row) to one vector."""
    apart = points - to
    return np.einsum("ij,ij->i", apart, apart)


def _with_pivots(usable: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Whole components of every vector and its distances to the pivots."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _whole(batch["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(-1, pivots.shape[1]))
            apart = np.sqrt(np.stack([_distances(points, p) for p in pivots], axis=1)).astype(np.float32)
            columns = [pa.array(list(points.astype(np.int32)), pa.list_(pa.int32())), pa.array(list(apart), pa.list_(pa.float32()))]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], *columns], ["vec_id", "point", "to_pivots"])

    return usable.mapInArrow(measure, "vec_id long, point array<int>, to_pivots array<float>")


def nearest_centroids(
    points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Number and exact squared distance of each point's nearest centroid; ties go to the smaller number."""
    rows = np.arange(len(points))
    at_least = np.zeros((len(points), len(centroids)))
    for number, pivot in enumerate(pivots):
        own, theirs = to_pivots[:, number, None].astype(np.float64), np.sqrt(_distances(centroids, pivot))
        np.maximum(at_least, np.abs(own - theirs) - _SLACK * (own + theirs), out=at_least)
    best = at_least.argmin(axis=1)
    closest = np.zeros(len(points), np.int64)
    for number in np.unique(best):
        chosen = rows[best == number]
        closest[chosen] = _distances(points[chosen], centroids[number])
    for number, centroid in enumerate(centroids):
        left = rows[at_least[:, number] ** 2 <= closest]
        found = _distances(points[left], centroid)
        closer = (found < closest[left]) | ((found == closest[left]) & (number < best[left]))
        best[left[closer]], closest[left[closer]] = number, found[closer]
    return best, closest


def _assigned(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, points, cluster, distance) of each batch."""
    for batch in batches:
        if batch.num_rows:
            points = batch["point"].flatten().to_numpy().astype(np.int64).reshape(-1, centroids.shape[1])
            to_pivots = batch["to_pivots"].flatten().to_numpy().reshape(-1, len(pivots))
            yield batch["vec_id"], points, *nearest_centroids(points, to_pivots, centroids, pivots)


def _moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids moved to the rounded-down mean of their vectors; those without vectors stay."""
    size = centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for _, points, cluster, _ in _assigned(batches, centroids, pivots):
            members += np.bincount(cluster, minlength=len(centroids))
            for number in np.unique(cluster):
                sums[number] += points[cluster == number].sum(axis=0)
        used = np.flatnonzero(members)
        columns = {"cluster": np.repeat(used, size), "place": np.tile(np.arange(size), len(used))}
        columns |= {"members": np.repeat(members[used], size), "total": sums[used].ravel()}
        yield pa.RecordBatch.from_pydict({name: pa.array(values, pa.int64()) for name, values in columns.items()})

    parts = table.mapInArrow(add_up, "cluster long, place long, members long, total long")
    moved = centroids.copy()
    # One row per centroid and component.
    for row in parts.groupBy("cluster", "place").agg(F.sum("members").alias("members"), F.sum("total").alias("total")).collect():
        moved[row.cluster, row.place] = row.total // row.members
    return moved


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    seed: int = 1,
) -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids.

    ``vectors`` needs ``vec_id`` and ``embedding``. A vector that is null, has
    another size than ``dimensions`` or a component that is null, NaN or
    infinite is left out. Components become whole numbers (see ``SCALE``).
    The centroids start as the vectors first in a random order fixed by
    ``seed``, and move to the mean of their vectors ``rounds`` times. Fewer
    vectors than clusters give as many clusters as vectors; none give an empty
    result. Repeated rows and rows without an id count like any other.

    Returns one row per vector: ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all; null beyond 64 bits) and ``centroid`` (its components).
    """
    usable = _usable(vectors, dimensions)
    pivots = _starts(usable, clusters, seed, dimensions)
    table = staged(_with_pivots(usable, pivots), "pivot-table") if len(pivots) else usable.limit(0).selectExpr(
        "vec_id", "cast(null as array<int>) as point", "cast(null as array<float>) as to_pivots"
    )
    centroids = pivots
    for _ in range(rounds if len(pivots) else 0):
        centroids = _moved(table, centroids, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _assigned(batches, centroids, pivots):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    found = staged(table.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clustered-vectors")
    sums = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    inertia = int(sum(sums.values()))
    rows = [(number, _or_null(total), _or_null(inertia), centroids[number].tolist()) for number, total in sums.items()]
    # One row per cluster: safe to copy to every executor.
    about = found.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )


def _or_null(total) -> int | None:
    return int(total) if total < 1 << 63 else None


def centroid_digest(centroid: str) -> F.Column:
    """SHA-256 of a centroid's components as decimal numbers joined by commas."""
    return F.sha2(F.array_join(F.col(centroid).cast("array<string>"), ","), 256)
