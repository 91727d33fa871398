"""The order-line fact: checkout staging rows keyed into the dimensions.

Product and location keys are computed from the natural key, since every
product and address in staging is a member of its dimension.  The other keys
are resolved with left joins on natural keys.  Guests (NULL or
empty customer ids, about half of all rows) would all hash to one shuffle
partition in a sort-merge join; rows without a usable natural key therefore
carry a spreading salt that no dimension row shares, so they fall through to
key -1 on many tasks instead of one.  When a dimension is small at run time,
adaptive execution turns its join into a broadcast and the salt is moot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gemstar.functions.columns import date_key, hash_key, line_key_text, line_total, present
from gemstar.operators.dimensions import location_key, product_key
from gemstar.operators.keys import UNKNOWN_KEY
from gemstar.operators.staging import filter_checkouts
from gemstar.schemas import FACT_COLUMNS

# Keys that only the dimension knows: (dimension name, natural key in staging,
# key column in the dimension/fact)
DIMENSION_KEYS = [
    ("dim_customer", "customer_id", "customer_key"),
    ("dim_device", "device_id", "device_key"),
    ("dim_store", "store_id", "store_key"),
]


def sales_order_key(event_id: Column, product_id: Column) -> Column:
    """64-bit line key depending only on (event_id, product_id)."""
    return hash_key(line_key_text(event_id, product_id))


def _salt_buckets(df: DataFrame) -> int:
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def resolve_key(rows: DataFrame, dim: DataFrame, natural: str, key: str,
                spread_by: list[str]) -> DataFrame:
    """Left-join ``rows`` to ``dim`` on ``natural``; misses and blanks get -1.

    The unknown member never matches.  The join key is the pair (natural
    key, salt): real keys carry salt 0 on both sides, while rows whose
    natural key is NULL or empty carry a salt from ``spread_by`` that no
    dimension row has, so they hash across the shuffle instead of piling up
    in one partition.  A single struct key keeps the salt in the shuffle's
    hash (a separate constant key would be folded away by the optimizer).
    """
    nk = F.col(natural)
    usable = nk.isNotNull() if dict(rows.dtypes)[natural] != "string" else present(nk)
    buckets = _salt_buckets(rows)
    salt = F.when(usable, F.lit(0).cast("bigint")).otherwise(
        F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(buckets)) + 1)
    left = rows.withColumn("_jk", F.struct(F.when(usable, nk).alias("k"), salt.alias("s")))
    right = dim.filter(F.col(key) != UNKNOWN_KEY).select(
        F.struct(F.col(natural).alias("k"), F.lit(0).cast("bigint").alias("s")).alias("_jk"),
        F.col(key).alias("_key"))
    return (
        left.join(right, "_jk", "left")
        .withColumn(key, F.coalesce(F.col("_key"), F.lit(UNKNOWN_KEY).cast("bigint")))
        .drop("_jk", "_key")
    )


def fact_lines(checkouts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Turn checkout staging rows into fact rows (15 columns)."""
    rows = checkouts
    for dim_name, natural, key in DIMENSION_KEYS:
        rows = resolve_key(rows, dims[dim_name], natural, key,
                           spread_by=["event_id", "product_id"])
    unknown = F.lit(UNKNOWN_KEY).cast("bigint")
    return rows.select(
        sales_order_key(F.col("event_id"), F.col("product_id")).alias("sales_order_key"),
        "event_id",
        "order_id",
        "product_id",
        "customer_key",
        F.coalesce(product_key(F.col("product_id")), unknown).alias("product_key"),
        date_key(F.col("order_timestamp")).alias("date_key"),
        F.when(present(F.col("ip")), location_key(F.col("ip"))).otherwise(unknown).alias("location_key"),
        "device_key",
        "store_key",
        F.col("quantity").alias("order_quantity"),
        "order_timestamp",
        "unit_price",
        line_total(F.col("quantity"), F.col("unit_price")).alias("line_total"),
        "currency",
    ).select(*FACT_COLUMNS)


def build_fact_sales_order(stg: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One fact row per successful-checkout staging row."""
    return fact_lines(filter_checkouts(stg), dims)


def _same_line(a: DataFrame, b: DataFrame) -> Column:
    """Equal (event_id, product_id), where no product equals no product."""
    return (a["event_id"] == b["_e"]) & a["product_id"].eqNullSafe(b["_p"])


def _line_ids(lines: DataFrame) -> DataFrame:
    return lines.select(F.col("event_id").alias("_e"), F.col("product_id").alias("_p"))


def unseen_lines(batch_lines: DataFrame, target: DataFrame) -> DataFrame:
    """Batch lines whose (event_id, product_id) is not in the target.

    The pair is compared NULL-safely, so a loaded line with no product blocks
    its re-delivery; the hash key is never used to decide this.
    """
    ids = _line_ids(target)
    return batch_lines.join(ids, _same_line(batch_lines, ids), "left_anti")


def loaded_lines(fact: DataFrame, batch_lines: DataFrame) -> DataFrame:
    """The ``event_id`` and ``product_id`` of stored lines that the batch repeats.

    The batch is the side that is built: a small one is sent to the fact's
    scan, which reads two columns once and is not shuffled.
    """
    ids = _line_ids(batch_lines)
    stored = fact.select("event_id", "product_id")
    return stored.join(ids, _same_line(stored, ids), "left_semi")


# Reference SQL (DuckDB dialect) for fact rows of the staging view ``{staging}``.
# The three dense keys are looked up in the dimension views, whose names end in
# ``{version}``; every other key follows from the row itself.
FACT_LINES_SQL = """
WITH sold AS (
  SELECT *, coalesce(CAST(product_id AS VARCHAR), 'NA') AS product_text
  FROM {staging} WHERE event_type = 'checkout_success')
SELECT CAST('0x' || left(md5(concat_ws('-', event_id, product_text)), 15) AS BIGINT) AS sales_order_key,
       event_id, order_id, product_id,
       coalesce((SELECT customer_key FROM dim_customer{version} m
                 WHERE m.customer_key > 0 AND m.customer_id = sold.customer_id), -1) AS customer_key,
       if(product_id IS NULL, -1, CAST('0x' || left(md5(product_text), 15) AS BIGINT)) AS product_key,
       coalesce(10000 * year(order_timestamp) + 100 * month(order_timestamp) + day(order_timestamp), -1)
         AS date_key,
       if(coalesce(ip, '') = '', -1, CAST('0x' || left(md5(ip), 15) AS BIGINT)) AS location_key,
       coalesce((SELECT device_key FROM dim_device{version} m
                 WHERE m.device_key > 0 AND m.device_id = sold.device_id), -1) AS device_key,
       coalesce((SELECT store_key FROM dim_store{version} m
                 WHERE m.store_key > 0 AND m.store_id = sold.store_id), -1) AS store_key,
       quantity AS order_quantity, order_timestamp, unit_price, quantity * unit_price AS line_total, currency
FROM sold"""

FACT_SALES_ORDER_SQL = FACT_LINES_SQL.format(staging="stg_events", version="")
