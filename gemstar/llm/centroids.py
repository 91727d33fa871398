"""K-means over whole numbers, searched coarse to fine in the Walsh-Hadamard domain."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemstar.llm.common import stored

# Components of this size or more (after scaling) have squared distances beyond 64 bits.
TOO_LARGE = 1 << 27
# Up to this size, transformed distances fit 64 bits; larger numbers are computed without limit.
FITS = 1 << 24
# Vectors compared at a time.
BLOCK = 8192


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """The exact transform of every row, coarsest coefficients (fewest sign changes) first.

    The number of columns is a power of two, n.  Squared distances between
    transformed rows are n times those between the rows.
    """
    size = rows.shape[1]
    out, signs, width = rows, np.ones((size, size), np.int8), 1
    place = np.arange(size)
    while width < size:
        pairs = out.reshape(len(rows), -1, 2, width)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows.shape)
        signs *= np.where((place[:, None] & place & width) > 0, -1, 1).astype(np.int8)
        width *= 2
    return out[:, np.argsort((signs[:, 1:] != signs[:, :-1]).sum(axis=1))]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid per vector, the smallest of equals, and its squared distance.

    All coefficients of one promising centroid give each vector a limit.  The
    others gather their differences in steps of doubling width and drop out as
    soon as they exceed it; those that stay are compared over all coefficients.
    """
    size = vectors.shape[1]
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) > FITS:
        vectors, centroids = vectors.astype(object), centroids.astype(object)
    x, c = walsh_hadamard(vectors), walsh_hadamard(centroids)
    coarse = min(8, size)
    sums = ((x[:, None, :coarse] - c[None, :, :coarse]) ** 2).sum(axis=2)
    limit = ((x - c[sums.argmin(axis=1)]) ** 2).sum(axis=1)
    row, number = np.nonzero(sums <= limit[:, None])
    sums = sums[row, number]
    while coarse < size:
        upto = min(2 * coarse, size)
        sums = sums + ((x[row, coarse:upto] - c[number, coarse:upto]) ** 2).sum(axis=1)
        stay = np.flatnonzero(sums <= limit[row])
        row, number, sums, coarse = row[stay], number[stay], sums[stay], upto
    # Rows ascend, and so do the numbers within a row.
    starts = np.flatnonzero(np.diff(row, prepend=-1))
    least = np.minimum.reduceat(sums, starts) if len(starts) else sums
    best = np.flatnonzero(sums == np.repeat(least, np.diff(starts, append=len(row))))
    best = best[np.flatnonzero(np.diff(row[best], prepend=-1))]
    return number[best], (sums[best] // size).astype(np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: int = 256,
                    seed: str = "2", key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids after ``rounds`` of k-means.

    Components become whole numbers, ``floor(scale * x)``, so that results do
    not depend on how the table is split.  Centroids start as the vectors whose
    ``seed:key`` has the smallest SHA-256.  Each round assigns all vectors to
    the nearest centroid, ties to the smaller number, and moves every centroid
    with vectors to the floor of their mean.

    Returns, per vector: ``key``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all) and ``centroid`` (an array).

    ``size`` is a power of two.  Vectors of another length, NULL ones and those
    with NULL, non-finite or huge components (2**27 or more after scaling) are
    left out.  Repeated rows count each time.  With fewer vectors than
    ``clusters`` there are fewer centroids; an empty table gives an empty result.
    """
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size(vector) == size) & F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < TOO_LARGE, F.lit(False)))
    rows = stored(vectors.select(F.col(key).alias("key"), F.when(usable, scaled).alias("vector"))
                  .where("vector is not null"), "whole-vectors")
    name = F.sha2(F.concat_ws(":", F.lit(seed), F.col("key").cast("string")), 256)
    first = rows.orderBy(name, "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, size)

    def assigned(batches: Iterator[pa.RecordBatch], now: np.ndarray) -> Iterator[tuple]:
        for batch in batches:
            for low in range(0, batch.num_rows, BLOCK):
                part = batch.slice(low, BLOCK)
                numbers = part["vector"].flatten().to_numpy().reshape(-1, size)
                yield part, numbers, *nearest(numbers, now)

    for _ in range(rounds):
        def summed(batches: Iterator[pa.RecordBatch], now: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            totals, counts = np.zeros_like(now), np.zeros(len(now), np.int64)
            for _, numbers, cluster, _ in assigned(batches, now):
                np.add.at(totals, cluster, numbers)
                counts += np.bincount(cluster, minlength=len(now))
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({
                "cluster": np.repeat(used, size), "place": np.tile(np.arange(size), len(used)),
                "total": totals[used].ravel(), "n": np.repeat(counts[used], size)})

        means = (rows.select("vector").mapInArrow(summed, "cluster long, place long, total long, n long")
                 .groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"),
                                                  F.sum("n").alias("n")).collect())
        centroids = centroids.copy()
        for r in means:
            centroids[r.cluster, r.place] = int(r.total) // r.n

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_pydict({"key": part["key"], "cluster": cluster.astype(np.int32), "distance": distance})

    kind = vectors.schema[key].dataType.simpleString()
    final = stored(rows.mapInArrow(placed, f"key {kind}, cluster int, distance long"), "vector-clusters")
    # One row per centroid.
    sums = dict(final.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    spark = vectors.sparkSession
    table = spark.createDataFrame(
        [(c, total, sum(sums.values()), centroids[c].tolist()) for c, total in sums.items()],
        "of int, cluster_inertia decimal(38,0), inertia decimal(38,0), centroid array<long>")
    return final.join(F.broadcast(table), F.col("cluster") == F.col("of")).select(
        F.col("key").alias(key), "cluster", "distance", F.col("cluster_inertia").try_cast("long").alias("cluster_inertia"),
        F.col("inertia").try_cast("long").alias("inertia"), "centroid")
