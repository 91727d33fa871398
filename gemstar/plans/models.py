"""User-defined table models: a function over named tables whose result is stored.

A model function receives Spark DataFrames by name and may return a Spark
DataFrame, a pandas-on-Spark frame or a pandas frame; anything else is
rejected.  pandas results are small by nature (they live on the driver), so
they are turned into a Spark DataFrame before the write.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemstar.sources.writers import write_table


def as_spark_frame(result, spark) -> DataFrame:
    if isinstance(result, DataFrame):
        return result
    try:
        import pyspark.pandas as ps

        if isinstance(result, ps.DataFrame):
            return result.to_spark()
    except ImportError:
        pass
    try:
        import pandas as pd

        if isinstance(result, pd.DataFrame):
            return spark.createDataFrame(result)
    except ImportError:
        pass
    raise TypeError(f"a model must return a Spark, pandas-on-Spark or pandas frame, "
                    f"not {type(result).__name__}")


def custom_model(fn: Callable[..., object], inputs: Mapping[str, DataFrame], path: str,
                 mode: str = "overwrite") -> DataFrame:
    """Run ``fn(**inputs)`` and store its result at ``path``; returns the result."""
    spark = next(iter(inputs.values())).sparkSession
    result = as_spark_frame(fn(**inputs), spark)
    write_table(result, path, mode)
    return result


def events_per_store(raw_events: DataFrame) -> DataFrame:
    """Example model: raw events per store and event type, with distinct devices."""
    return raw_events.groupBy("store_id", "collection").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_distinct("device_id").cast("bigint").alias("devices"))
