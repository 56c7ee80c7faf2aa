"""Cluster whole-number vectors around centroids, with exact arithmetic throughout.

Vectors and centroids go through a Walsh-Hadamard transform, which keeps squared distances up to
a constant factor and gathers what vectors share in the first, coarse coefficients.  Squared
differences are added up from coarse to fine.  A centroid is out as soon as its sum so far exceeds
the whole distance to the most promising one; those left over get all their coefficients.

Tasks send on one sum per centroid, so a round shuffles a few rows whatever the table's size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.sources.tables import ensure_checkpoint_dir

#: Vectors compared with all centroids at a time.
CHUNK_ROWS = 4096


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """The transform of each row, coarse coefficients (few sign changes) first."""
    size = rows.shape[1]
    if size & (size - 1) or not size:
        raise ValueError(f"vectors have {size} components; the transform needs a power of two")

    def transform(values: np.ndarray) -> np.ndarray:
        width = 1
        while width < size:
            halves = values.reshape(len(values), -1, 2, width)
            values = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2)
            width *= 2
        return values.reshape(-1, size)

    signs = transform(np.eye(size, dtype=np.int64))
    order = np.argsort((np.diff(signs, axis=0) != 0).sum(axis=0), kind="stable")
    return transform(rows)[:, order]


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of each point's nearest centroid; ties go to the smaller number."""
    points_t, centroids_t = walsh_hadamard(points), walsh_hadamard(centroids)
    size, rows = points.shape[1], np.arange(len(points))
    total = np.zeros((len(points), len(centroids)), np.int64)
    left = np.ones(total.shape, bool)
    limit = np.full(len(points), np.iinfo(np.int64).max)
    begin, end = 0, 1
    while begin < size:
        point, centroid = np.nonzero(left)
        difference = points_t[point, begin:end] - centroids_t[centroid, begin:end]
        total[point, centroid] += (difference * difference).sum(axis=1)
        leader = np.where(left, total, np.iinfo(np.int64).max).argmin(axis=1)
        whole = points_t - centroids_t[leader]
        limit = np.minimum(limit, (whole * whole).sum(axis=1))
        left &= total <= limit[:, None]
        begin, end = end, 2 * end
    total[~left] = np.iinfo(np.int64).max
    number = total.argmin(axis=1)
    return number, total[rows, number] // size


def _mapped(vectors: DataFrame, centroids: np.ndarray, result: Callable, schema: str) -> DataFrame:
    """``result(frame, points, number, distance)`` of every chunk of the table."""

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for begin in range(0, len(frame), CHUNK_ROWS):
                chunk = frame.iloc[begin : begin + CHUNK_ROWS]
                points = np.stack(chunk["vector"]).astype(np.int64)
                yield result(chunk, points, *nearest_centroids(points, centroids))

    return vectors.mapInPandas(assign, schema)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid as the floor of its vectors' mean; one without vectors stays."""

    def sums(chunk: pd.DataFrame, points: np.ndarray, number: np.ndarray, distance: np.ndarray) -> pd.DataFrame:
        found = np.unique(number)
        added = [[int((number == c).sum()), *points[number == c].sum(axis=0)] for c in found]
        return pd.DataFrame({"cluster": found.astype(np.int32), "sums": added})

    parts = _mapped(vectors, centroids, sums, "cluster int, sums array<long>")
    cells = parts.select("cluster", F.posexplode("sums").alias("place", "value"))
    # One row per centroid and component.
    rows = cells.groupBy("cluster", "place").agg(F.sum("value").alias("value")).collect()
    table = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for row in rows:
        table[row["cluster"], row["place"]] = row["value"]
    filled = table[:, 0] > 0
    return np.where(filled[:, None], table[:, 1:] // np.maximum(table[:, :1], 1), centroids)


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, seed: int = 0) -> DataFrame:
    """Each vector's cluster after ``rounds`` of moving ``clusters`` centroids to their vectors' mean.

    ``vectors`` has vec_id and vector, an array of whole numbers below 2^20 in size; all have one
    length, a power of two.  Centroids start as the vectors whose ids have the smallest SHA-256 of
    ``seed:vec_id``, and are numbered in that order; there are fewer where there are fewer vectors.
    Means are rounded down.  Returns vec_id, cluster, distance (squared, to the centroid), centroid,
    cluster_inertia and inertia (the distances' sum over the cluster and over all vectors).

    Rows with a null vector are left out; one with a null id is clustered, but starts a centroid
    last.  Repeated rows count each time.  An empty table gives no rows; other columns are ignored.
    """
    vectors = vectors.where(F.col("vector").isNotNull()).select(F.col("vec_id").cast("long").alias("vec_id"), "vector")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(digest.asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, cluster int, distance long, centroid array<long>, cluster_inertia long, inertia long")
    centroids = np.array([row["vector"] for row in first], np.int64)
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)

    def assigned(chunk: pd.DataFrame, points: np.ndarray, number: np.ndarray, distance: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"vec_id": chunk["vec_id"].astype("Int64"), "cluster": number.astype(np.int32), "distance": distance})

    ensure_checkpoint_dir(vectors.sparkSession)
    result = _mapped(vectors, centroids, assigned, "vec_id long, cluster int, distance long").checkpoint()
    inertia = {r["cluster"]: r["inertia"] for r in result.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(c, [int(x) for x in centroids[c]], inertia[c], sum(inertia.values())) for c in sorted(inertia)]
    found = vectors.sparkSession.createDataFrame(
        rows, "cluster int, centroid array<long>, cluster_inertia long, inertia long")
    # One row per cluster.
    return result.join(F.broadcast(found), "cluster").select("vec_id", "cluster", "distance", "centroid", "cluster_inertia", "inertia")
