"""Linking near rows that share a bucket, and the groups that links form."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemstar.llm.common import stored

# A bucket with more rows is compared part by part, each pair of parts on its own.
BUCKET_PART = 1000


def shared_buckets(entries: DataFrame) -> DataFrame:
    """The entries (``bucket``, ``id``, ...) whose bucket holds more than one, ready to compare.

    Adds ``part`` and ``side``: rows that share ``bucket`` and ``part`` but not
    ``side`` are to be compared with each other.  A bucket of more than
    :data:`BUCKET_PART` rows is dealt into parts, and every pair of parts meets
    once (a part also meets itself), so no task holds a large bucket whole and
    every pair is compared once.
    """
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("_n")).where("_n > 1")
    parts = F.ceil(F.col("_n") / BUCKET_PART)
    own = F.pmod(F.xxhash64("id", F.lit(1)), "_parts")
    # Sizes are planned from the few stored rows that the entries were made of, so without the hint
    # millions of buckets would pass for a table small enough to be collected and broadcast.
    return (entries.join(sizes.hint("merge"), "bucket").withColumn("_parts", parts)
            .withColumn("_own", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)))
            .withColumn("part", F.least("_own", "_other") * F.col("_parts") + F.greatest("_own", "_other"))
            # Within one part all sides differ; between two parts there are two sides.
            .withColumn("side", F.when(F.col("_own") == F.col("_other"), F.lit(-1)).otherwise(F.col("_own")))
            .drop("_n", "_parts", "_own", "_other"))


def whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by ``bucket`` and ``part``, in tables that never split a group.

    The array numbers the groups of each table.
    """
    waiting: list[pa.Table] = []

    def groups(table: pa.Table) -> np.ndarray:
        bucket, part = (table[c].to_numpy() for c in ("bucket", "part"))
        new = (bucket[1:] != bucket[:-1]) | (part[1:] != part[:-1])
        return np.concatenate([[0], np.cumsum(new)])

    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(pa.Table.from_batches([batch]))
        last = waiting[-1]
        ends = groups(last)
        first = waiting[0]
        one = (ends[-1] == 0 and first["bucket"][0] == last["bucket"][0]
               and first["part"][0] == last["part"][0])
        if one and len(waiting) < 1000:
            continue
        table = pa.concat_tables(waiting).combine_chunks()
        numbers = groups(table)
        cut = int(np.searchsorted(numbers, numbers[-1]))
        waiting = [table.slice(cut)]
        if cut:
            yield table.slice(0, cut), numbers[:cut]
    if waiting:
        table = pa.concat_tables(waiting).combine_chunks()
        yield table, groups(table)


def near_pairs(groups: np.ndarray, sides: np.ndarray, near: Callable[[np.ndarray, np.ndarray], np.ndarray]
               ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (i, j) of the pairs to compare for which ``near(i, j)`` holds.

    Compares every row with the one ``step`` places on, for growing steps, so
    many small groups cost no more than one large one and memory stays in
    proportion to the rows.
    """
    i = np.arange(len(groups))
    step = 1
    while True:
        i = i[i + step < len(groups)]
        i = i[groups[i] == groups[i + step]]
        if not len(i):
            return
        a = i[(sides[i] != sides[i + step]) | (sides[i] < 0)]
        a = a[near(a, a + step)]
        if len(a):
            yield a, a + step
        step += 1


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of ``a`` and ``b``; ``root`` holds each row's smallest member."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root[root] != root).any():
            root[:] = root[root]


def components(edges: DataFrame) -> DataFrame:
    """Connected groups: one row (``node``, ``component``) per node of ``edges`` (``a``, ``b``).

    ``component`` is the smallest node reachable.  Each round links the greater
    neighbours of every node to its smallest one, then every node's smaller
    neighbours to the smallest of them, until nothing changes; the number of
    links never grows and rounds grow with the logarithm of a group's width.
    """
    def arrows(df: DataFrame) -> DataFrame:
        return df.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    links = stored(arrows(edges), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("_low")).select(
            F.col("a").alias("_of"), F.least("a", "_low").alias("_low"))
        wide = arrows(both.where("b > a").join(low, F.col("a") == F.col("_of")).select(
            F.col("b").alias("a"), F.col("_low").alias("b")))
        least = wide.groupBy("a").agg(F.min("b").alias("_low")).select(F.col("a").alias("_of"), "_low")
        near = wide.join(least, F.col("a") == F.col("_of"))
        links = stored(arrows(near.select(F.col("b").alias("a"), F.col("_low").alias("b"))
                              .union(near.select("a", "_low"))), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
