"""Clusters of embeddings around centroids, in exact integer arithmetic."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.workspace import materialize

DIMENSIONS = 64
SCALE = 256  # a component becomes the integer below this multiple of it
MAX_COMPONENT = 1 << 18  # up to here, squared distances and four times them fit a long
CLUSTERS = 40
ROUNDS = 5


class NearestCentroid:
    """Finds nearest centroids by Orchard's search.

    Every centroid has a list of the others, nearest first. A point compares
    itself with the list of its best centroid so far, and jumps to the list of
    any closer one that it meets. By the triangle inequality, no centroid
    further from the best one than twice the point's distance can be closer to
    the point, so there the search ends. Of equally near centroids the one
    with the smaller number wins; it lies within that bound too.
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        gaps = np.stack([((centroids - c) ** 2).sum(axis=1) for c in centroids])
        np.fill_diagonal(gaps, -1)  # itself first, then left out
        self.neighbours = np.argsort(gaps, axis=1, kind="stable")[:, 1:]
        self.gaps = np.take_along_axis(gaps, self.neighbours, axis=1)

    def find(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each point's nearest centroid and the squared distance to it."""
        best = np.zeros(len(points), np.int64)
        distance = ((points - self.centroids[0]) ** 2).sum(axis=1)
        visited = np.zeros((len(points), len(self.centroids)), bool)
        visited[:, 0] = True
        place = np.zeros(len(points), np.int64)
        searching = np.arange(len(points))
        while True:
            searching = searching[place[searching] < len(self.centroids) - 1]
            near = self.gaps[best[searching], place[searching]] <= 4 * distance[searching]
            searching = searching[near]
            if not len(searching):
                return best, distance
            candidate = self.neighbours[best[searching], place[searching]]
            place[searching] += 1
            new = ~visited[searching, candidate]
            point, candidate = searching[new], candidate[new]
            visited[point, candidate] = True
            found = ((points[point] - self.centroids[candidate]) ** 2).sum(axis=1)
            closer = (found < distance[point]) | ((found == distance[point]) & (candidate < best[point]))
            moved = point[closer]
            best[moved], distance[moved], place[moved] = candidate[closer], found[closer], 0


def grid_vectors(embeddings: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id`` and ``v``, the components as whole numbers, of every usable vector.

    Left out are null vectors, those of another length, and those with a
    component that is null, not finite or beyond ``MAX_COMPONENT / SCALE``.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < MAX_COMPONENT / SCALE, F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    return embeddings.where((F.size("embedding") == dimensions) & usable).select("vec_id", whole.alias("v"))


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dimensions)


def _sums(vectors: DataFrame, centroids: np.ndarray) -> dict[int, np.ndarray]:
    """The componentwise sums and the number of vectors of each non-empty cluster."""
    search = NearestCentroid(centroids)
    k, dimensions = centroids.shape

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, dimensions + 1), np.int64)
        for batch in batches:
            points = _matrix(batch.column(0), dimensions)
            cluster, _ = search.find(points)
            for c in np.unique(cluster):
                members = points[cluster == c]
                total[c] += np.r_[members.sum(axis=0), len(members)]
        c, part = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (c, part, total)], ["cluster", "part", "total"])

    parts = vectors.select("v").mapInArrow(scan, "cluster long, part long, total long")
    # One row for each centroid and component, however many vectors there are.
    rows = parts.groupBy("cluster", "part").agg(F.sum("total").alias("total")).collect()
    sums = np.zeros((k, dimensions + 1), np.int64)
    for r in rows:
        sums[r["cluster"], r["part"]] = r["total"]
    return {c: sums[c] for c in np.flatnonzero(sums[:, -1])}


def fit(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: str = "2") -> np.ndarray:
    """Centroids after ``rounds`` of assignment and averaging.

    They start as the vectors with the smallest hashes of seed and ``vec_id``;
    a null id comes last. There are fewer if there are fewer vectors. A
    centroid without vectors stays where it is.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(key.asc_nulls_last(), "v").limit(clusters).collect()
    centroids = np.array([r["v"] for r in first], np.int64)
    for _ in range(rounds if first else 0):
        for c, total in _sums(vectors, centroids).items():
            centroids[c] = total[:-1] // total[-1]
    return centroids


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector."""
    kind = vectors.schema["vec_id"].dataType.simpleString()
    ddl = f"vec_id {kind}, cluster int, distance long"
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], ddl)
    search = NearestCentroid(centroids)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = search.find(_matrix(batch.column(1), centroids.shape[1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"]
            )

    return vectors.select("vec_id", "v").mapInArrow(scan, ddl)


def cluster_embeddings(
    embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS
) -> DataFrame:
    """The cluster of every usable vector, and how tight it is.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all) and
    ``centroid_sha256``, a hash of the centroid's components. Repeated rows
    stay repeated and count as often; unusable vectors (``grid_vectors``) have
    no row; other columns are ignored; an empty table gives no rows.
    """
    vectors = materialize(grid_vectors(embeddings, dimensions), "grid-vectors")
    centroids = fit(vectors, clusters, rounds)
    assigned = materialize(assign(vectors, centroids), "centroid-clusters")
    hashes = [(i, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)]
    named = vectors.sparkSession.createDataFrame(hashes, "cluster int, centroid_sha256 string")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia")).first()[0]
    about = inertia.join(named, "cluster").withColumn("inertia", F.lit(total).cast("long"))
    # One row for each centroid.
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
