"""Where rows lie after layout writes, and reports that notice new files."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from gemstar import runtime
from gemstar.plans import jobs
from gemstar.sources.writers import write_clustered, write_interleaved


@pytest.fixture
def rows(spark):
    runtime.configure(spark)
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    return spark.range(40_000).select(
        F.timestamp_add("SECOND", F.pmod(F.xxhash64("id"), F.lit(10**6)), F.lit(start)).alias("at"),
        F.when(F.col("id") % 4 > 0, F.pmod(F.hash("id"), F.lit(5000))).alias("product"), F.create_map("id", "id").alias("extra"))


def ranges(spark, path, column):
    """Lowest and highest value per file."""
    files = spark.read.parquet(path).groupBy("_metadata.file_path")
    return files.agg(F.min(column).alias("low"), F.max(column).alias("high"), F.count("*").alias("n")).collect()


def test_either_column_skips_files(spark, rows, tmp_path):
    path = str(tmp_path / "rows")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        write_interleaved(rows, path, ["at", "product"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        runtime.configure(spark)
    assert spark.read.parquet(path).count() == 40_000
    day, files = dt.datetime(2026, 1, 5), ranges(spark, path, "at")
    assert len(files) > 50 and sum(f.low <= day <= f.high for f in files) < len(files) / 3
    files = ranges(spark, path, "product")
    assert sum(f.low is not None and f.low <= 2500 <= f.high for f in files) < len(files) / 3
    # A quarter of the products is missing: those rows lie in all files.
    assert max(f.n for f in files) < 4 * 40_000 / len(files)
    write_interleaved(rows.limit(0), path, ["at", "product"])
    assert spark.read.parquet(path).count() == 0


def test_clustered_files_follow_each_other(spark, rows, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_clustered(rows, str(tmp_path / "rows"), ["product"])
    finally:
        runtime.configure(spark)
    files = ranges(spark, str(tmp_path / "rows"), "product")
    assert sum(f.high is None for f in files) > 1
    known = sorted((f.low, f.high) for f in files if f.high is not None)
    assert all(a[1] <= b[0] for a, b in zip(known, known[1:]))


def test_added_file_shows_in_the_next_report(spark, sf0001, tmp_path):
    for name in jobs.STAR_INPUTS:
        (tmp_path / f"{name}.parquet" / "day").mkdir(parents=True)
        shutil.copy(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet" / "day" / "a.parquet")
    first = jobs.star_for(spark, str(tmp_path))
    assert jobs.star_for(spark, str(tmp_path)) is first
    shutil.copy(f"{sf0001}/raw_events.parquet", tmp_path / "raw_events.parquet" / "day" / "b.parquet")
    assert jobs.star_for(spark, str(tmp_path)) is not first
