"""The items that fit each user best in a factor model, without scoring every pair.

A score is the product of a user's and an item's factors, so it never exceeds
the product of their lengths.  Each user is first scored against the longest
items only; that gives a score which enough items reach, and so the length
below which no item can be among the user's best.  Users then meet only the
items that are long enough.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemstar.runtime import new_run_dir
from gemstar.sources.writers import read_back, write_table

# Users and items of one block; a task holds a few blocks at a time.
USER_BLOCK = 1024
ITEM_BLOCK = 2048
# So many of the longest items give the first scores.
FIRST_ITEMS = 4096
# Share of the greatest possible score that rounding may add or take.
ROUNDING = 1e-5


def _factors(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _packed(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn every ``size`` rows in succession into one row of lists, factors end to end."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                flat = [c.flatten() if pa.types.is_list(c.type) else c for c in part.columns]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in flat], part.schema.names)

    return pack


def _blocks(rows: DataFrame, order: str, size: int) -> DataFrame:
    """Rows (``id``, ``features``, ...) packed into blocks with similar values of ``order``."""
    kinds = ", ".join(f"{n} {t if t.startswith('array') else f'array<{t}>'}" for n, t in rows.dtypes)
    return rows.repartitionByRange(order, "id").sortWithinPartitions(order).mapInArrow(_packed(size), kinds)


def best_matches(users: DataFrame, items: DataFrame) -> DataFrame:
    """For every user, at least the ``depth`` items with the greatest scores.

    ``users`` has columns ``id``, ``features`` and ``depth``, ``items`` has
    ``id`` and ``features``.  Returns ``user``, ``item`` and ``score``; a user
    may get some further items, all of them with their true scores.
    """
    spark = users.sparkSession
    squares = F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    items = items.select("id", "features", F.sqrt(squares).alias("length"))
    first = items.orderBy(F.desc("length"), "id").limit(FIRST_ITEMS).select("features", "length").collect()
    if not first:
        return spark.createDataFrame([], "user int, item int, score float")
    longest = np.array([r.features for r in first], np.float32)
    greatest, least = first[0].length, first[-1].length

    def floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, USER_BLOCK):
                part = batch.slice(at, USER_BLOCK)
                factors, depth = _factors(part["features"], part.num_rows), part["depth"].to_numpy()
                deepest = min(int(depth.max()), len(longest))
                best = np.sort(np.partition(-(factors @ longest.T), deepest - 1, axis=1)[:, :deepest], axis=1)
                lengths = np.linalg.norm(factors.astype(np.float64), axis=1)
                floor = -best[np.arange(len(best)), np.minimum(depth, deepest) - 1] - ROUNDING * greatest * lengths
                # A user without any factor scores 0 with every item, so the longest ones will do.
                reach = np.where(lengths > 0, floor / np.where(lengths > 0, lengths, 1), least)
                few = depth > len(longest)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["features"], part["depth"], pa.array(np.where(few, -np.inf, floor)),
                     pa.array(np.where(few, -np.inf, reach))], ["id", "features", "depth", "floor", "reach"])

    path = new_run_dir(spark, "matches")
    write_table(users.select("id", "features", F.col("depth").cast("long")).mapInArrow(
        floors, "id int, features array<float>, depth long, floor double, reach double"), f"{path}/users")
    write_table(_blocks(items, "length", ITEM_BLOCK).select(
        F.array_max("length").alias("length"), F.col("id").alias("items"), F.col("features").alias("item_features")),
        f"{path}/items")
    # Blocks of users that reach far meet many items, so they are dealt out evenly.
    far = _blocks(read_back(spark, f"{path}/users"), "reach", USER_BLOCK).withColumn("reach", F.array_min("reach"))
    pairs = far.repartition(4 * spark.sparkContext.defaultParallelism).join(
        read_back(spark, f"{path}/items"), F.col("length") >= F.col("reach"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, depth, floor, others = (batch[c][i].values.to_numpy() for c in ("id", "depth", "floor", "items"))
                scores = (_factors(batch["features"].slice(i, 1), len(ids))
                          @ _factors(batch["item_features"].slice(i, 1), len(others)).T)
                user, item = np.nonzero(scores >= floor[:, None])
                score = scores[user, item]
                order = np.lexsort((others[item], -score, user))
                user, item, score = user[order], item[order], score[order]
                place = np.arange(len(user)) - np.searchsorted(user, user)
                kept = place < depth[user]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[user[kept]]), pa.array(others[item[kept]]), pa.array(score[kept])],
                    ["user", "item", "score"])

    return pairs.select("id", "depth", "floor", "features", "items", "item_features").mapInArrow(
        scored, "user int, item int, score float")
