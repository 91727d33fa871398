"""Table writes in the layouts the warehouse offers.

Every writer takes a target folder and returns nothing; callers read the
table back with :func:`read_back` when they need its rows.  Layout writes
range-partition before writing so that one hot day or bucket is spread over
several tasks instead of landing in a single writer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampType

from gemstar.runtime import path_exists

# Bounds the size of any one output file.
MAX_RECORDS_PER_FILE = 5_000_000


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Create or wholly replace (or append to) a Parquet table."""
    df.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(path)


def read_back(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query without storing rows."""
    df.createOrReplaceTempView(name)
    return df


def write_clustered(df: DataFrame, path: str, cols: Sequence[str], mode: str = "overwrite") -> None:
    """Store rows so that files hold ascending, sorted ranges of ``cols``.

    NULLs sort first.  Rows with equal values, NULLs included, may fill several files.
    """
    order = [F.col(c).asc_nulls_first() for c in cols]
    write_table(df.repartitionByRange(*order, _row_hash(df)).sortWithinPartitions(*order), path, mode)


def _row_hash(df: DataFrame):
    """A number that differs between rows, whatever their columns hold (maps cannot be hashed)."""
    return F.xxhash64(*[f.name for f in df.schema.fields if "map<" not in f.dataType.simpleString()])


# Each column is cut into 2**CURVE_BITS ranges with about equally many rows.
CURVE_BITS = 8


def curve_place(df: DataFrame, cols: Sequence[str]):
    """Each row's place on a Z-order curve through the ranges of ``cols`` (numbers, dates or times).

    Rows near each other in every column are near each other on the curve.  A
    NULL takes any range, so that NULLs spread over the whole curve.
    """
    steps = 1 << CURVE_BITS
    values = [F.unix_micros(c) if isinstance(df.schema[c].dataType, TimestampType) else
              F.unix_date(c) if isinstance(df.schema[c].dataType, DateType) else F.col(c) for c in cols]
    shares = [i / steps for i in range(1, steps)]
    bounds = df.agg(*[F.percentile_approx(v, shares, 100 * steps).alias(f"b{i}") for i, v in enumerate(values)]).first()
    place = F.lit(0).cast("long")
    for i, value in enumerate(values):
        # The range of a value: one comparison with a bound per bit.
        sorted_bounds = F.array(*map(F.lit, bounds[i] or []))
        cell = F.lit(0)
        for bit in reversed(range(CURVE_BITS if bounds[i] else 0)):
            cell = cell + F.when(value >= F.get(sorted_bounds, cell + (1 << bit) - 1), 1 << bit).otherwise(0)
        cell = F.when(value.isNull(), F.pmod(F.hash(_row_hash(df), F.lit(i)), F.lit(steps))).otherwise(cell)
        for bit in range(CURVE_BITS):
            place = place + F.shiftleft(F.shiftright(cell, bit).bitwiseAND(1).cast("long"), bit * len(cols) + i)
    return place


def write_interleaved(df: DataFrame, path: str, cols: Sequence[str], mode: str = "overwrite") -> None:
    """Store rows so that a filter on any one of ``cols`` skips most files."""
    placed = df.withColumn("_place", curve_place(df, cols))
    write_table(placed.repartitionByRange("_place", _row_hash(df)).sortWithinPartitions("_place").drop("_place"), path, mode)


def _partitioned_write(df: DataFrame, path: str, part_col: str, mode: str,
                       order_cols: Sequence[str] = ()) -> None:
    """Write one folder per value of ``part_col``; a large one is shared by several tasks."""
    order = [F.col(part_col).asc_nulls_first()] + [F.col(c) for c in order_cols]
    (
        df.repartitionByRange(*order, _row_hash(df))
        .sortWithinPartitions(*order)
        .write.mode(mode)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(part_col)
        .parquet(path)
    )


GRAIN_FORMATS = {"hour": "yyyy-MM-dd HH", "day": None, "month": "yyyy-MM", "year": "yyyy"}


def time_partition_value(ts, grain: str):
    """Partition value of a timestamp: a date for days, text for other grains."""
    if grain == "day":
        return F.to_date(ts)
    return F.date_format(ts, GRAIN_FORMATS[grain])


def write_time_partitioned(df: DataFrame, path: str, field: str, grain: str = "day",
                           name: str = "order_date", mode: str = "overwrite") -> None:
    """Partition by hour, day, month or year of ``field``; NULLs get their own partition."""
    out = df.withColumn(name, time_partition_value(F.col(field), grain))
    _partitioned_write(out, path, name, mode, order_cols=[field])


def range_bucket(c, start: int, end: int, step: int):
    """``(c - start) div step`` inside ``[start, end)``; -1 outside; NULL for NULL."""
    return (
        F.when(c.isNull(), F.lit(None).cast("bigint"))
        .when((c >= start) & (c < end), F.floor((c - F.lit(start)) / F.lit(step)).cast("bigint"))
        .otherwise(F.lit(-1).cast("bigint"))
    )


def write_range_partitioned(df: DataFrame, path: str, field: str, start: int, end: int,
                            step: int, name: str = "bucket_id", mode: str = "overwrite") -> None:
    out = df.withColumn(name, range_bucket(F.col(field), start, end, step))
    _partitioned_write(out, path, name, mode, order_cols=[field])


def write_ingestion_partitioned(df: DataFrame, path: str, field: str,
                                name: str = "partition_time", mode: str = "overwrite") -> None:
    """Move ``field`` out of the data columns into a daily partition time."""
    out = df.withColumn(name, F.date_trunc("day", F.col(field))).drop(field)
    out = out.withColumn("_pkey", F.date_format(F.col(name), "yyyyMMdd")).drop(name)
    _partitioned_write(out, path, "_pkey", mode)


def read_ingestion_partitioned(spark: SparkSession, path: str, data_schema: StructType,
                               name: str = "partition_time") -> DataFrame:
    schema = StructType(list(data_schema.fields) + [StructField("_pkey", StringType(), True)])
    df = spark.read.schema(schema).parquet(path)
    return df.withColumn(name, F.to_timestamp(F.col("_pkey"), "yyyyMMdd")).drop("_pkey")


def copy_tables(sources: Sequence[DataFrame], path: str, mode: str = "overwrite") -> None:
    """Copy same-schema tables into one; replace by default, or append."""
    out = sources[0]
    for df in sources[1:]:
        out = out.unionByName(df)
    write_table(out, path, mode)


def clone_table(source: DataFrame, path: str, full_refresh: bool = False) -> bool:
    """Write an independent copy unless one exists; returns whether it wrote."""
    spark = source.sparkSession
    if path_exists(spark, path) and not full_refresh:
        return False
    write_table(source, path, "overwrite")
    return True


def write_csv(df: DataFrame, path: str, delimiter: str = ",") -> None:
    """Delimited text with a header; NULL (and empty text) is an empty unquoted
    field; fields holding the delimiter, quotes or line breaks are quoted;
    surrounding spaces are kept."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("sep", delimiter)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_date_shards(df: DataFrame, folder: str, base: str, day) -> None:
    """Store rows as one table per day, named ``<base>YYYYMMDD``.

    The tables are written in one pass as folders ``table=<base>YYYYMMDD``
    under ``folder``; rows whose day is NULL go to no table.
    """
    out = df.withColumn("table", F.concat(F.lit(base), F.date_format(day, "yyyyMMdd")))
    out = out.filter(F.col("table").isNotNull())
    _partitioned_write(out, folder, "table", "overwrite")
