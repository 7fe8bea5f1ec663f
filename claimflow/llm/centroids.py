"""Clustering around centroids with an exact search that skips most distances.

Vectors have whole-number components, so sums and distances are exact and every
run gives the same clusters.

The centroids are sorted by the mean of their components. For a vector the search
starts at its own mean and goes outwards. The squared distance of two vectors is at
least the squared difference of their means times their length, so the search ends
once that passes the best distance found. Adding the squared difference of their
deviations gives a closer bound, which rejects most of the centroids met before.
Only for the rest is the distance computed.

Tasks add up the vectors of each cluster and hand on one row per cluster, so a cluster
with most of the vectors costs no more than any other. Only centroids reach the session.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.common import store

DIMENSIONS = 64
SCALE = 256
# Components beyond this could give distances past 64 bits.
LARGEST = 1 << 27


def integer_vectors(df: DataFrame, id_column: str, vector: str, dimensions: int = DIMENSIONS,
                    scale: int = SCALE) -> DataFrame:
    """``id`` and ``v``: the vectors with ``dimensions`` finite components, each
    times ``scale`` and rounded down. Other vectors, NULL ones too, are left out.

    A scaled component beyond 2**27 is an error, because its distances may not fit
    into 64 bits. Rows with equal ids stay rows of their own.
    """
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size(vector) == dimensions) & F.forall(
        F.col(vector), lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    fits = F.forall(whole, lambda x: F.abs(x) <= LARGEST)
    return df.where(usable).select(
        F.col(id_column).alias("id"),
        F.when(fits, whole.cast("array<int>")).otherwise(
            F.raise_error(F.lit("a vector component is too large"))).alias("v"))


class NearestCentroid:
    """Exact search over centroids sorted by the sum of their components."""

    def __init__(self, centroids: np.ndarray):
        sums = centroids.sum(axis=1)
        self.number = np.argsort(sums, kind="stable")
        self.centroids, self.sums = centroids[self.number], sums[self.number]
        self.deviations = self.deviation(self.centroids, self.sums)

    @staticmethod
    def deviation(vectors: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Length of each vector after its mean is taken off every component."""
        squares = np.einsum("ij,ij->i", vectors, vectors).astype(float)
        return np.sqrt(np.maximum(squares - sums.astype(float) ** 2 / vectors.shape[1], 0))

    def search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid, the
        smaller number among equally near ones."""
        n, width = vectors.shape
        last = len(self.sums)
        sums = vectors.sum(axis=1)
        deviations = self.deviation(vectors, sums)
        above = np.searchsorted(self.sums, sums)
        below = above - 1
        best = np.full(n, np.iinfo(np.int64).max)
        nearest = np.full(n, last)
        far = np.inf
        active = np.arange(n)
        while len(active):
            s, lo, hi = sums[active], below[active], above[active]
            down = np.where(lo >= 0, s - self.sums[np.maximum(lo, 0)], far)
            up = np.where(hi < last, self.sums[np.minimum(hi, last - 1)] - s, far)
            go_down = down <= up
            at = np.where(go_down, lo, hi)
            mean_part = np.minimum(down, up) ** 2 / width
            # Bounds are rounded numbers; distances are whole, so one is a safe margin.
            limit = best[active] * (1 + 1e-12) + 1
            going = mean_part <= limit
            active, at, go_down = active[going], at[going], go_down[going]
            below[active[go_down]] -= 1
            above[active[~go_down]] += 1
            bound = mean_part[going] + (deviations[active] - self.deviations[at]) ** 2
            close = bound <= limit[going]
            rows, at = active[close], at[close]
            apart = vectors[rows] - self.centroids[at]
            distance = np.einsum("ij,ij->i", apart, apart)
            number = self.number[at]
            nearer = (distance < best[rows]) | ((distance == best[rows]) & (number < nearest[rows]))
            best[rows[nearer]], nearest[rows[nearer]] = distance[nearer], number[nearer]
        return nearest, best


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.int64)


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``id``, ``cluster`` and squared ``distance`` of every vector."""
    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = NearestCentroid(centroids)
        for batch in batches:
            if len(batch):
                cluster, distance = index.search(_matrix(batch["v"]))
                yield pd.DataFrame({"id": batch["id"], "cluster": cluster, "distance": distance})
    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInPandas(nearest, f"id {kind}, cluster int, distance long")


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the mean of its vectors, rounded down; one without
    vectors stays."""
    k, width = centroids.shape

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = NearestCentroid(centroids)
        total, count = np.zeros((k, width), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            if len(batch):
                v = _matrix(batch["v"])
                cluster, _ = index.search(v)
                np.add.at(total, cluster, v)
                count += np.bincount(cluster, minlength=k)
        used = np.flatnonzero(count)
        yield pd.DataFrame({"cluster": used, "n": count[used], "total": list(total[used])})

    partial = vectors.select("v").mapInPandas(sums, "cluster int, n long, total array<long>")
    moved = centroids.copy()
    for row in partial.groupBy("cluster").agg(
            F.sum("n"), F.array(*[F.sum(F.get("total", i)) for i in range(width)])).collect():
        moved[row[0]] = [t // row[1] for t in row[2]]
    return moved


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest hashes under ``seed``, or all
    if there are fewer. Equal ids are told apart by their vectors."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = vectors.orderBy(key.asc_nulls_last(), "v").limit(k).select("v").collect()
    return np.array([r["v"] for r in rows], np.int64)


def cluster(vectors: DataFrame, k: int, rounds: int, seed: int = 0) -> DataFrame:
    """Every vector's cluster after ``rounds`` moves of the centroids.

    Columns: ``id``, ``cluster``, squared ``distance``, the sums of the distances in the
    cluster and in all (``cluster_inertia``, ``inertia``), and ``centroid_sha256``,
    the digest of the centroid's components. No vectors give no rows.
    """
    vectors = store(vectors, "integer_vectors")
    centroids = first_centroids(vectors, k, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(vectors, centroids)
    if not len(centroids):
        centroids = np.zeros((1, 1), np.int64)  # never compared with anything
    assigned = store(assign(vectors, centroids), "assigned_vectors")
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
               for i, c in enumerate(centroids.tolist())]
    named = vectors.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = assigned.agg(F.sum("distance")).scalar()
    # One row per centroid.
    summary = F.broadcast(named.join(inertia, "cluster"))
    return assigned.join(summary, "cluster").select(
        "id", "cluster", "distance", "cluster_inertia", total.alias("inertia"), "centroid_sha256")
