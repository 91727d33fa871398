"""Helpers shared by the corpus operators: stored tables and gapless ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gemstar.runtime import new_run_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Ranks are computed in this many bins, so that no task ever sorts more than
# a small share of one group; the table of bin sizes stays this small per group.
RANK_BINS_LOG2 = 14


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage with files that every executor can reread, so a lost
    executor costs only its own tasks.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other letter stays as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def with_rank(df: DataFrame, groups: Sequence[str], position: str, ties: Sequence[str],
              out: str) -> DataFrame:
    """Number the rows of each group from 0, without gaps, in ``position`` order.

    ``position`` is a long from 0 to 2**62 - 1, spread over that range; equal
    positions are ordered by ``ties``.  Bins of the range are counted first and
    each row is then ranked within its bin, so a group that holds most of the
    table is still ranked by many tasks.  NULL is a group of its own.  ``df``
    is read twice and must give the same rows each time.
    """
    cell = F.shiftright(F.col(position), 62 - RANK_BINS_LOG2).cast("int")
    binned = df.withColumn("_cell", cell)
    before = Window.partitionBy(*groups).orderBy("_cell").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (binned.groupBy(*groups, "_cell").agg(F.count("*").alias("_n"))
              .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    starts = starts.select(*(F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)),
                           F.col("_cell").alias("_c"), "_start")
    same = F.col("_cell") == F.col("_c")
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    within = Window.partitionBy(*groups, "_cell").orderBy(position, *ties)
    return (binned.join(starts, same)
            .withColumn(out, F.col("_start") + F.row_number().over(within) - 1)
            .select(*df.columns, out))
