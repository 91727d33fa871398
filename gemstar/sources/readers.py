"""Scans of the raw inputs, with declared schemas.

Tables are Parquet folders or files named ``<name>.parquet`` under a data
folder.  Reading with an explicit schema keeps types stable across deliveries
and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

import datetime as _dt
import fnmatch
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemstar.runtime import list_dir
from gemstar.schemas import (
    IP_LOCATIONS,
    PRODUCT_NAMES,
    PRODUCT_SNAPSHOTS,
    RAW_EVENTS,
)

DECLARED = {
    "raw_events": RAW_EVENTS,
    "session_events": RAW_EVENTS,
    "ip_locations_raw": IP_LOCATIONS,
    "product_names_raw": PRODUCT_NAMES,
    "product_snapshots": PRODUCT_SNAPSHOTS,
}


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def source_scan(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read one input table, with its declared schema when it has one."""
    schema = schema if schema is not None else DECLARED.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_location(data_dir, name))


def read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_scan(spark, data_dir, "raw_events")


def read_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of whole visits, in the raw events' columns."""
    return source_scan(spark, data_dir, "session_events")


def read_ip_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_scan(spark, data_dir, "ip_locations_raw")


def read_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_scan(spark, data_dir, "product_names_raw")


def read_product_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_scan(spark, data_dir, "product_snapshots")


def read_delivery(spark: SparkSession, data_dir: str, name: str = "raw_events_delta") -> DataFrame:
    """A later delivery, in whatever schema it arrived with."""
    return spark.read.parquet(table_location(data_dir, name))


def as_raw_events(delivery: DataFrame) -> DataFrame:
    """Read a delivery as raw events: the 22 raw columns in raw types.

    A numeric ``store_id`` becomes its decimal text, columns the delivery
    lacks (``option``) are NULL and extra columns (``utm_campaign``) are
    dropped.
    """
    have = dict(delivery.dtypes)
    cols = []
    for field in RAW_EVENTS.fields:
        if field.name in have:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return delivery.select(*cols)


def read_delta_as_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_raw_events(read_delivery(spark, data_dir))


# ------------------------------------------------------------- ingestion

def quarantine_reason():
    """Why a raw row is unusable: ``missing_id`` before ``missing_time``; NULL if usable."""
    return (
        F.when(F.col("_id").isNull() | (F.col("_id") == ""), F.lit("missing_id"))
        .when(F.col("time_stamp").isNull(), F.lit("missing_time"))
    )


def split_accepted(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted rows (unchanged) and rejected rows with a ``reason`` column."""
    tagged = raw.withColumn("_reason", quarantine_reason())
    accepted = tagged.filter(F.col("_reason").isNull()).drop("_reason")
    rejected = tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return accepted, rejected


# --------------------------------------------------------- sharded tables

def list_tables(spark: SparkSession, folder: str) -> dict[str, str]:
    """Tables stored in ``folder``: name -> path.

    A table is a sub-folder or file named ``<name>``, ``<name>.parquet`` or,
    for tables written together in one pass, ``table=<name>``.
    """
    out = {}
    for entry in list_dir(spark, folder):
        if entry.startswith(("_", ".")):
            continue
        name = entry
        if name.startswith("table="):
            name = name[len("table="):]
        if name.endswith(".parquet"):
            name = name[:-len(".parquet")]
        out[name] = f"{folder}/{entry}"
    return out


def scan_date_shards(spark: SparkSession, folder: str, base: str,
                     start: _dt.date, end: _dt.date, schema=None) -> DataFrame:
    """Read tables named ``<base>YYYYMMDD`` for days in ``[start, end]``.

    Missing days are skipped; a start after the end is an error.  Each row
    gets ``shard_date``, parsed from its table's name.
    """
    if start > end:
        raise ValueError(f"shard range starts after it ends: {start} > {end}")
    wanted = set()
    day = start
    while day <= end:
        wanted.add(f"{base}{day:%Y%m%d}")
        day += _dt.timedelta(days=1)
    paths = [p for n, p in list_tables(spark, folder).items() if n in wanted]
    if not paths:
        if schema is None:
            raise ValueError("no shard in range and no schema to shape an empty result")
        return spark.createDataFrame([], schema).withColumn(
            "shard_date", F.lit(None).cast("date"))
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(*paths)
    name = F.regexp_extract(F.col("_metadata.file_path"), rf"{re.escape(base)}(\d{{8}})/", 1)
    return df.withColumn("shard_date", F.to_date(name, "yyyyMMdd"))


def like_to_glob(pattern: str) -> str:
    """Translate a SQL LIKE pattern (``%`` any text, ``_`` one character)."""
    return "".join("*" if ch == "%" else "?" if ch == "_" else
                   ("[" + ch + "]" if ch in "*?[]" else ch) for ch in pattern)


def scan_by_pattern(spark: SparkSession, folder: str, pattern: str,
                    exclude: str | None = None,
                    cast_to_string: tuple[str, ...] = ()) -> DataFrame:
    """Read every table in ``folder`` whose name matches a LIKE pattern.

    Matching ignores case.  Columns are united by name in first-seen order,
    missing ones are NULL, and ``source_table`` names each row's table.
    Columns listed in ``cast_to_string`` are read as text in every table so
    that differently typed copies can be united.
    """
    glob = like_to_glob(pattern.lower())
    excl = like_to_glob(exclude.lower()) if exclude else None
    names = []
    for name, path in list_tables(spark, folder).items():
        low = name.lower()
        if fnmatch.fnmatchcase(low, glob) and not (excl and fnmatch.fnmatchcase(low, excl)):
            names.append((name, path))
    if not names:
        raise ValueError(f"no table matches {pattern!r}")
    out = None
    for name, path in sorted(names):
        df = spark.read.parquet(path)
        df = df.select(*[F.col(c).cast("string").alias(c) if c in cast_to_string else F.col(c)
                         for c in df.columns])
        df = df.withColumn("source_table", F.lit(name))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    cols = [c for c in out.columns if c != "source_table"] + ["source_table"]
    return out.select(*cols)


def seed_csv(spark: SparkSession, path: str, schema, delimiter: str = ",") -> DataFrame:
    """Read a delimited text file with a header under a declared schema.

    Declared types keep leading zeros and big ids intact; quoted fields may
    hold the delimiter, quotes and line breaks.  An empty unquoted field reads
    as NULL.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", delimiter)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
