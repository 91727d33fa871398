"""Near-duplicate vectors by E8 lattice hashing and exact cosine."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemstar.llm.common import stored
from gemstar.llm.links import components, near_pairs, shared_buckets, unite, whole_buckets

TABLES = 6
PROBES = 4
# Width of a lattice cell; unit vectors are projected to standard normal coordinates.
CELL = 0.8
PLACES = 8


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row, in half units (whole numbers).

    The lattice is D8 (whole coordinates with an even sum) together with D8
    moved by one half; the nearer of the two nearest points is taken.
    """
    found = []
    for shift in (0.0, 0.5):
        moved = points - shift
        whole = np.rint(moved)
        off = moved - whole
        worst = np.abs(off).argmax(axis=1)
        rows = np.flatnonzero(whole.sum(axis=1) % 2)
        side = np.where(off[rows, worst[rows]] >= 0, 1, -1)
        whole[rows, worst[rows]] += side
        found.append(whole + shift)
    distance = [((points - f) ** 2).sum(axis=1) for f in found]
    return np.rint(2 * np.where((distance[0] <= distance[1])[:, None], *found)).astype(np.int64)


def _neighbours() -> np.ndarray:
    """The 240 shortest lattice vectors, in half units: steps to the neighbouring cells."""
    steps = []
    for i, j in combinations(range(PLACES), 2):
        for a, b in product((-2, 2), repeat=2):
            step = [0] * PLACES
            step[i], step[j] = a, b
            steps.append(step)
    steps += [s for s in product((-1, 1), repeat=PLACES) if s.count(-1) % 2 == 0]
    return np.array(steps)


def lattice_keys(vectors: np.ndarray, tables: int = TABLES, probes: int = PROBES, cell: float = CELL,
                 seed: int = 0) -> np.ndarray:
    """Bucket numbers of unit vectors: per table the own cell and the ``probes`` nearest others.

    Each table projects the vectors to eight random directions and finds the
    lattice cell; the result has one row per vector.
    """
    chance = np.random.default_rng(seed)
    steps = _neighbours()
    mix = chance.integers(1, 2**62, PLACES, dtype=np.int64) | 1
    keys = []
    for table in range(tables):
        points = vectors @ chance.standard_normal((vectors.shape[1], PLACES)) / cell
        own = nearest_e8(points)
        toward = (points - own / 2) @ steps.T
        cells = [own, *(own + steps[k] for k in np.argpartition(-toward, probes, axis=1)[:, :probes].T)]
        with np.errstate(over="ignore"):
            keys += [(c * mix).sum(axis=1) * 1000003 + table for c in cells]
    return np.stack(keys, axis=1)


def group_vectors(vectors: DataFrame, cosine: float = 0.95, key: str = "vec_id",
                  vector: str = "embedding") -> DataFrame:
    """Links between vectors whose cosine is at least ``cosine``, and the groups they form.

    Returns one row per input row: ``key``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest key reachable, its own included) and
    ``kept`` (whether that is its own key).  Equal vectors are linked and
    looked up once.  Candidates meet in the cells of :func:`lattice_keys`, and
    every pair is verified in double precision; within a group all pairs are
    compared, so links between its members are complete.

    Vectors that are NULL, empty, zero or hold NULL or non-finite components
    link with nothing.
    """
    size = F.aggregate(vector, F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    usable = F.coalesce((size > 0) & ~F.isnan(size) & (size < float("inf")), F.lit(False))
    rows = vectors.select(F.col(key).alias("key"), F.when(usable, F.col(vector)).alias("vector"))
    own = stored(rows.where("vector is not null").groupBy("vector").agg(
        F.min("key").alias("id"), F.count("*").alias("copies")), "vectors")

    def unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
        """Unit vectors; shorter ones are filled up with zeros."""
        values = column.to_pylist()
        longest = max(map(len, values), default=0)
        matrix = np.array([v + [0.0] * (longest - len(v)) for v in values], np.float64).reshape(-1, longest)
        # Very large or small components would overflow when squared.
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        return matrix / np.sqrt((matrix ** 2).sum(axis=1, keepdims=True))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(v) for v in batch["vector"].to_pylist()])
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                keys = lattice_keys(unit(batch["vector"].take(pa.array(rows)))) ^ int(length)
                yield pa.RecordBatch.from_pydict({
                    "bucket": keys.ravel(),
                    "id": np.repeat(batch["id"].to_numpy()[rows], keys.shape[1])})

    def close(units: np.ndarray):
        return lambda i, j: np.einsum("ij,ij->i", units[i], units[j]) >= cosine

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, groups in whole_buckets(batches):
            ids = table["id"].to_numpy()
            root = np.arange(len(ids))
            for i, j in near_pairs(groups, table["side"].to_numpy(), close(unit(table["vector"]))):
                unite(root, i, j)
            joined = np.flatnonzero(root != np.arange(len(ids)))
            yield pa.RecordBatch.from_pydict({"a": ids[joined], "b": ids[root[joined]]})

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, groups in whole_buckets(batches):
            copies = table["copies"].to_numpy()
            links = np.zeros(len(copies), np.int64)
            for i, j in near_pairs(groups, table["side"].to_numpy(), close(unit(table["vector"]))):
                links[i] += copies[j]
                links[j] += copies[i]
            yield pa.RecordBatch.from_pydict({"of": table["id"].to_numpy(), "links": links})

    def by_bucket(entries: DataFrame) -> DataFrame:
        return entries.repartition("bucket", "part").sortWithinPartitions("bucket", "part")

    cells = stored(own.select("id", "vector").mapInArrow(hashed, "bucket long, id long"), "vector-cells")
    edges = by_bucket(shared_buckets(cells).join(own, "id")).mapInArrow(linked, "a long, b long")
    groups = stored(components(edges), "vector-groups")
    members = own.join(groups, F.col("id") == F.col("node")).withColumnRenamed("component", "bucket")
    links = by_bucket(shared_buckets(members.select("bucket", "id", "copies", "vector"))).mapInArrow(
        counted, "of long, links long").groupBy("of").agg(F.sum("links").alias("links"))
    known = (own.join(links, F.col("id") == F.col("of"), "left").join(groups, F.col("id") == F.col("node"), "left")
             .select(F.col("vector").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"),
                     F.coalesce("component", "id").alias("group")))
    return (rows.join(known, F.col("vector") == F.col("same"), "left")
            .select(F.col("key").alias(key), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("group", "key").alias("component_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))
