"""Rows that share a bucket, however few stored rows they come from."""

from __future__ import annotations

from pyspark.sql import functions as F

from gemstar.llm.links import shared_buckets


def test_bucket_sizes_are_never_broadcast(spark, tmp_path):
    # Many entries from few stored rows: how many there are shows only when the query runs.
    spark.range(100).write.parquet(f"{tmp_path}/rows")
    buckets = F.explode(F.sequence(F.lit(0), F.lit(99))).alias("bucket")
    entries = spark.read.parquet(f"{tmp_path}/rows").select("id", buckets)
    assert "Broadcast" not in shared_buckets(entries)._jdf.queryExecution().executedPlan().toString()
