"""Shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemstar.llm.common import stored, with_rank


def interleave_shards(rows: DataFrame, shards: int, key: str = "doc_id",
                      stratum: str = "source", seed: int = 0) -> DataFrame:
    """Put every row into one of ``shards`` shards by proportional stratified interleaving.

    The rows of each stratum are shuffled by a seeded hash of ``key`` and
    ranked.  A row's fractional rank, ``(rank + 1/2) / stratum size``, places
    it in one order over the whole table in which every stretch holds the
    strata in their overall proportions.  That order is cut into equal parts,
    so shard sizes differ by one row at most.

    Adds ``shard`` (from 0) and ``slot`` (the place within the shard, without
    gaps from 0), replacing input columns of those names; all other columns
    stay.  Rows with a NULL stratum form a stratum of their own, repeated rows
    each get a slot, and an empty table stays empty.
    """
    own = [c for c in rows.columns if c not in ("shard", "slot")]
    data = rows.select(
        F.struct(*own).alias("_row"), F.col(stratum).alias("_stratum"), F.col(key).alias("_key"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 2).alias("_shuffled"))
    ranked = stored(with_rank(data, ["_stratum"], "_shuffled", ["_key", "_row"], "_rank"),
                    "shard-ranks")
    sizes = ranked.groupBy("_stratum").agg(F.count("*").alias("_size")).select(
        F.col("_stratum").alias("_of"), "_size")
    share = (F.col("_rank") + 0.5) / F.col("_size")
    placed = (ranked.join(sizes, F.col("_stratum").eqNullSafe(F.col("_of")))
              .withColumn("_share", (share * F.lit(float(2**62 - 1024))).cast("long")))
    total = ranked.count()
    place = with_rank(placed.select("_row", "_stratum", "_key", "_share"), [], "_share",
                      ["_stratum", "_key", "_row"], "_place")
    shard = F.expr(f"(_place * {shards}L) div {max(total, 1)}L")
    first = F.expr(f"(_shard * {total}L + {shards - 1}L) div {shards}L")
    return (place.withColumn("_shard", shard)
            .select("_row.*", F.col("_shard").cast("int").alias("shard"),
                    (F.col("_place") - first).alias("slot")))
