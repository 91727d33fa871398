"""Surrogate keys and unknown members for dimensions.

Dense keys (1..n in natural-key order) are assigned without a global window
over an unbounded input: an unpartitioned ``row_number`` would funnel every
member through one task.  Members are range-partitioned and sorted
on the natural key, checkpointed to freeze the partition boundaries, counted
per partition (one small row per partition reaches the driver), and numbered
with each partition's running offset plus the row's position inside its
partition.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemstar.runtime import cut_lineage

UNKNOWN_KEY = -1

def dense_keys(members: DataFrame, natural_key: str, key_name: str,
               start_after: int = 0) -> DataFrame:
    """Number distinct ``members`` ``start_after + 1 ...`` in ascending key order.

    ``members`` must hold one row per natural key.  Strings order by their
    UTF-8 bytes.  Returns ``members`` with ``key_name`` (bigint) first.
    """
    order = F.col(natural_key).asc_nulls_first()
    ordered = cut_lineage(members.repartitionByRange(order).sortWithinPartitions(order))
    counts = {
        r["pid"]: r["n"]
        for r in ordered.groupBy(F.spark_partition_id().alias("pid"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    n_parts = ordered.rdd.getNumPartitions()
    offsets, running = [], int(start_after)
    for pid in range(n_parts):
        offsets.append(running)
        running += int(counts.get(pid, 0))
    pid = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]),
                          pid + F.lit(1)) if offsets else F.lit(0).cast("bigint")
    numbered = ordered.withColumn(key_name, (offset + position + F.lit(1)).cast("bigint"))
    return numbered.select(key_name, *members.columns)


def unknown_member(like: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """A one-row frame with ``like``'s schema, filled from ``values``."""
    spark = like.sparkSession
    cols = []
    for field in like.schema.fields:
        v = values.get(field.name)
        if hasattr(v, "_jc"):
            cols.append(v.cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(v).cast(field.dataType).alias(field.name))
    return spark.range(1).select(*cols)


def default_member(spark: SparkSession, key: str = "dimension_key", as_of=None) -> DataFrame:
    """The unknown member of any dimension described by a label: one row whose key column is ``key``."""
    return spark.range(1).select(
        F.lit(UNKNOWN_KEY).cast("bigint").alias(key), F.lit("Unknown").alias("label"), F.lit("Unknown").alias("description"),
        F.lit(True).alias("is_default"),
        (F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")).alias("updated_at"))


def append_unknown_member(dim: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add the unknown member row (key -1), even when the dimension is empty."""
    return dim.unionByName(unknown_member(dim, values))
