"""Landing raw event deliveries as files and reading them as a stream.

Each delivery lands in its own folder ``delivery=<n>`` under a landing
folder, in the raw events' declared schema, so a file stream can pick the
deliveries up in order and tell them apart by the ``delivery`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from gemstar.schemas import RAW_EVENTS, with_field
from gemstar.sources.readers import as_raw_events

LANDED = with_field(RAW_EVENTS, "delivery", IntegerType())


def land_delivery(delivery: DataFrame, landing: str, number: int) -> None:
    """Write one delivery, read as raw events, into ``landing/delivery=<number>``."""
    (as_raw_events(delivery).write.mode("overwrite")
     .parquet(f"{landing}/delivery={number:05d}"))


def read_deliveries(spark: SparkSession, landing: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed deliveries as a stream of raw event rows plus ``delivery``."""
    reader = spark.readStream.schema(LANDED).option("basePath", landing)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing).withColumn("delivery", F.col("delivery").cast("int"))


def delivery_numbers(batch: DataFrame) -> list[int]:
    """The deliveries present in a micro-batch, ascending (one small row each)."""
    return [r[0] for r in batch.select("delivery").distinct().orderBy("delivery").collect()]
