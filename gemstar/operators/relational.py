"""General relational building blocks: grouping, ordering, set operations,
generators and skew-safe numbering within groups."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gemstar.functions.columns import date_diff
from gemstar.runtime import cut_lineage


def distinct_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def group_max(df: DataFrame, key: str, col: str) -> DataFrame:
    """Greatest non-NULL value per key (text compares as text)."""
    return df.groupBy(key).agg(F.max(col).alias(col))


def group_bool_or(df: DataFrame, key: str, cond: Column, name: str,
                  null_is_false: bool = True) -> DataFrame:
    c = F.coalesce(cond, F.lit(False)) if null_is_false else cond
    return df.groupBy(key).agg(F.bool_or(c).alias(name))


def group_count_having(df: DataFrame, keys: Sequence[str], having: Column) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(having)


def group_any_value(df: DataFrame, key: str, col: str) -> DataFrame:
    return df.groupBy(key).agg(F.any_value(col, True).alias(col))


def group_listagg(df: DataFrame, key: str, col: str, sep: str = ",",
                  order_by: Sequence[str] | None = None, limit: int | None = None) -> DataFrame:
    """Join non-NULL values per group as text, ascending by ``order_by`` (default
    the value), optionally cut to the first ``limit``.

    The cut is applied with a window before collecting, so a group never
    holds more than ``limit`` values in memory.
    """
    order_by = list(order_by) if order_by else [col]
    rows = df.filter(F.col(col).isNotNull())
    if limit is not None:
        w = Window.partitionBy(key).orderBy(*order_by)
        rows = rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= limit)
    item = F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(order_by)],
                    F.col(col).cast("string").alias("_v"))
    collected = rows.groupBy(key).agg(F.array_sort(F.collect_list(item)).alias("_items"))
    return collected.select(key, F.array_join(F.transform("_items", lambda x: x["_v"]), sep)
                            .alias(col))


def group_array_agg(df: DataFrame, key: str, col: str, distinct: bool = False) -> DataFrame:
    """Non-NULL values per group as a sorted array (distinct on request).

    Values are de-duplicated before collecting when ``distinct`` is set, so a
    hot group holds only its distinct values.
    """
    rows = df.select(key, col).filter(F.col(col).isNotNull())
    if distinct:
        rows = rows.distinct()
    return rows.groupBy(key).agg(F.array_sort(F.collect_list(col)).alias(col))


def partition_stats(df: DataFrame, partition: Column) -> DataFrame:
    """Rows per partition value rolled up to first, last, count and total rows."""
    per = df.groupBy(partition.alias("p")).agg(F.count(F.lit(1)).alias("n"))
    return per.agg(
        F.min("p").alias("first_partition"),
        F.max("p").alias("last_partition"),
        F.count(F.lit(1)).cast("bigint").alias("partition_count"),
        F.sum("n").cast("bigint").alias("total_rows"),
    )


def sort_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.orderBy(*cols)


def limit_rows(df: DataFrame, n: int, order: Sequence[str] | None = None) -> DataFrame:
    return (df.orderBy(*order) if order else df).limit(n)


def intersect_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.intersect(b)


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.subtract(b)


def date_range(spark: SparkSession, start: _dt.date, end: _dt.date, name: str = "date_day") -> DataFrame:
    """One row per day, both ends included; empty when ``end < start``."""
    n = (end - start).days + 1
    return spark.range(0, max(n, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def generate_series(spark: SparkSession, n: int) -> DataFrame:
    """Numbers 1..n as ``generated_number``; ``n <= 0`` is an error."""
    if n <= 0:
        raise ValueError("generate_series needs a positive upper bound")
    return spark.range(1, n + 1).select(F.col("id").alias("generated_number"))


def date_spine(spark: SparkSession, part: str, start: _dt.datetime, end: _dt.datetime,
               name: str = "date_") -> DataFrame:
    """One row per period from ``start``, end excluded; empty when reversed.

    The number of periods counts boundaries crossed, as :func:`date_diff`
    does; each row is a zoneless datetime.
    """
    s, e = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    n = spark.range(1).select(date_diff(s, e, part).alias("n")).first()["n"]
    n = max(int(n or 0), 0)
    unit, step = {"week": ("day", 7), "quarter": ("month", 3)}.get(part, (part, 1))
    origin = F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return spark.range(0, n).select(
        F.timestamp_add(unit, F.col("id") * step, origin).alias(name))


def ordinal_in_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                     name: str = "ordinal") -> DataFrame:
    """Number rows 1..n within each group by ``order``, without funnelling a
    hot group through one task.

    Rows are range-partitioned on (keys, order) and checkpointed, so a large
    group spans several partitions.  Each row's number is its position within
    its group in its partition, plus the rows of the same group in earlier
    partitions; only groups that cross a partition boundary need an offset,
    and there are at most two per partition, so the offsets table is bounded
    by the partition count.
    """
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    ordered = cut_lineage(df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols))
    pid = F.spark_partition_id()
    tagged = ordered.withColumn("_pid", pid)
    gkey = F.struct(*[F.col(k) for k in keys])
    edges = tagged.groupBy("_pid").agg(F.min(gkey).alias("_first"), F.max(gkey).alias("_last"))
    edge_groups = edges.select("_pid", F.explode(F.array("_first", "_last")).alias("_g")).distinct()
    counts = (tagged.withColumn("_g", gkey).groupBy("_pid", "_g").agg(F.count(F.lit(1)).alias("_n"))
              .join(F.broadcast(edge_groups), ["_pid", "_g"], "left_semi").collect())
    spans: dict = {}
    for r in counts:
        spans.setdefault(r["_g"], []).append((r["_pid"], r["_n"]))
    offsets = []
    for g, parts in spans.items():
        running = 0
        for p, n in sorted(parts):
            if running:
                offsets.append((p, g, running))
            running += n
    w = Window.partitionBy("_pid", *keys).orderBy(*order)
    numbered = tagged.withColumn("_local", F.row_number().over(w))
    if offsets:
        spark = df.sparkSession
        schema = f"_pid int, _g {tagged.select(gkey.alias('_g')).schema['_g'].dataType.simpleString()}, _off bigint"
        off = spark.createDataFrame(offsets, schema)
        numbered = (numbered.withColumn("_g", gkey)
                    .join(F.broadcast(off), ["_pid", "_g"], "left")
                    .withColumn("_local", F.col("_local") + F.coalesce("_off", F.lit(0)))
                    .drop("_g", "_off"))
    return numbered.withColumnRenamed("_local", name).drop("_pid").withColumn(
        name, F.col(name).cast("bigint"))

