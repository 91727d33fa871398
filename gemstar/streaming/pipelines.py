"""Streaming pipelines over landed deliveries.

* :func:`stream_deduplicated_events` drops repeated deliveries with the
  state store (keys only), writing a file sink that is exactly-once with its
  checkpoint.
* :func:`stream_revenue_by_hour` keeps revenue per event-time hour and
  currency as a stateful aggregation; late events still count because no
  watermark discards them, and the aggregation state is bounded by hours
  times currencies.
* :func:`stream_fact_load` and :func:`stream_sessions` use ``foreachBatch``
  against stored tables: each micro-batch's work is an idempotent function
  of the stored state, so a micro-batch replayed after a failure adds
  nothing twice.

Every query runs with ``trigger(availableNow=True)``: it processes what has
landed and stops; run it again (same checkpoint) to pick up new deliveries.
All landed files make one micro-batch unless ``max_files_per_trigger`` limits
it: every micro-batch rewrites stored results or state, so many small ones
cost more than their share.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gemstar import runtime
from gemstar.functions.columns import present
from gemstar.operators import analytics
from gemstar.operators.staging import CHECKOUT_SUCCESS, cart_lines, stage_events
from gemstar.plans.loads import Warehouse, empty_warehouse, load_fact_incremental
from gemstar.schemas import RAW_COLUMNS
from gemstar.sources.store import TableStore
from gemstar.sources.writers import read_back, write_table
from gemstar.streaming.deliveries import delivery_numbers, read_deliveries

DEVICE_BUCKETS = 64


def _run(query_builder) -> None:
    query = query_builder.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()


def _use_rocksdb_state(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


# ------------------------------------------------------------ deduplication

def stream_deduplicated_events(spark: SparkSession, landing: str, out_path: str,
                               checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Keep the first arrival of each event id; rows without an id pass through."""
    _use_rocksdb_state(spark)
    raw = read_deliveries(spark, landing, max_files_per_trigger).drop("delivery")
    with_id = raw.filter(F.col("_id").isNotNull()).dropDuplicates(["_id"])
    without_id = raw.filter(F.col("_id").isNull())
    out = with_id.unionByName(without_id).select(*RAW_COLUMNS)
    _run(out.writeStream.format("parquet").outputMode("append")
         .option("path", out_path).option("checkpointLocation", checkpoint))


# ------------------------------------------------------------ hourly revenue

def stream_revenue_by_hour(spark: SparkSession, landing: str, out_path: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Revenue and lines per event-time hour and currency over checkout lines.

    Repeated deliveries of an event are dropped by id before staging, so a
    line counts once.  The complete result (one row per hour and currency)
    replaces the stored table at every trigger.
    """
    _use_rocksdb_state(spark)
    raw = read_deliveries(spark, landing, max_files_per_trigger).drop("delivery")
    # Only checkouts make lines, so only their ids are kept as state.
    events = raw.filter(F.col("collection") == CHECKOUT_SUCCESS).dropDuplicates(["_id"])
    lines = (stage_events(events, dedupe=False)
             .filter((F.col("event_type") == CHECKOUT_SUCCESS)
                     & F.col("order_timestamp").isNotNull())
             .select(F.date_trunc("hour", "order_timestamp").alias("hour_start"), "currency",
                     (F.col("quantity").cast("double") * F.col("unit_price")).alias("line_total")))
    hourly = lines.groupBy("hour_start", "currency").agg(
        F.sum(F.col("line_total").cast("double")).alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("lines"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select("hour_start", "currency", F.col("revenue").cast("double").alias("revenue"),
                     "lines").write.mode("overwrite").parquet(out_path)

    _run(hourly.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", checkpoint))


# ------------------------------------------------------------------ fact load

def stream_fact_load(spark: SparkSession, landing: str, state_dir: str, checkpoint: str,
                     places: DataFrame, names: DataFrame, as_of=None) -> Warehouse:
    """Load each landed delivery, in order, into a stored fact as it arrives.

    Every delivery goes through the incremental load (dimensions refreshed,
    unseen lines appended); the first one starts from empty dimensions, which
    gives the first build's keys.  A delivery may land in several files and
    arrive over several micro-batches; lines already stored are never added
    again, so a repeated micro-batch changes nothing.  A restarted stream
    continues from the stored release.
    """
    store = TableStore(spark, f"{state_dir}/warehouse")
    if not store.version():
        empty_warehouse(spark, store.root, as_of)

    def process(batch: DataFrame, batch_id: int) -> None:
        for number in delivery_numbers(batch):
            rows = batch.filter(F.col("delivery") == number).drop("delivery")
            # A folder per attempt: a repeated micro-batch may read what the first one wrote.
            work = f"{state_dir}/loads/delivery={number:05d}-batch={batch_id:08d}-{uuid.uuid4().hex[:8]}"
            load_fact_incremental(Warehouse.latest(store), rows, places, names, work, as_of)

    stream = read_deliveries(spark, landing)
    _run(stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint))
    return Warehouse.latest(store)


# ------------------------------------------------------------------ sessions

def _bucket(col: str = "device_id"):
    return F.pmod(F.xxhash64(col), F.lit(DEVICE_BUCKETS)).cast("int")


def stream_sessions(spark: SparkSession, landing: str, state_dir: str, checkpoint: str,
                    gap_seconds: int = analytics.SESSION_GAP_SECONDS,
                    max_files_per_trigger: int | None = None) -> str:
    """Keep device sessions current as events arrive; returns the sessions folder.

    New events (by id) are appended to an event store partitioned by device
    bucket; the sessions of every bucket that received events are recomputed
    from the store (reading only those buckets) and replace that bucket's
    stored sessions.  Late events are placed exactly.
    """
    events_path = f"{state_dir}/session_events"
    sessions_path = f"{state_dir}/sessions"

    def process(batch: DataFrame, batch_id: int) -> None:
        ev = analytics.session_events(batch).withColumn("bucket", _bucket())
        # Buckets of the whole batch: a repeat after a failure finds its events stored
        # already, but their sessions may still be missing.
        touched = [r[0] for r in ev.select("bucket").distinct().collect()]
        if runtime.path_exists(spark, events_path):
            stored = spark.read.parquet(events_path).select("_id", "bucket")
            ev = ev.join(stored, ["_id", "bucket"], "left_anti")
        staged = f"{state_dir}/staged/batch={batch_id:08d}"
        write_table(ev, staged)
        fresh = spark.read.parquet(staged)
        if not touched:
            return
        fresh.write.mode("append").partitionBy("bucket").parquet(events_path)
        stored = spark.read.parquet(events_path).filter(F.col("bucket").isin(touched))
        tagged = analytics.sessionize(stored.drop("bucket"), gap_seconds)
        rebuilt = tagged.groupBy("device_id", "session_start").agg(
            F.max("ts").alias("_end"),
            F.count(F.lit(1)).cast("bigint").alias("events"),
            F.bool_or(F.col("collection") == CHECKOUT_SUCCESS).alias("has_checkout"),
        ).select("device_id", F.timestamp_seconds("session_start").alias("session_start"),
                 F.timestamp_seconds("_end").alias("session_end"), "events", "has_checkout",
                 _bucket().alias("bucket"))
        (rebuilt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(sessions_path))

    stream = read_deliveries(spark, landing, max_files_per_trigger).drop("delivery")
    _run(stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint))
    return sessions_path


def read_sessions(spark: SparkSession, sessions_path: str) -> DataFrame:
    return read_back(spark, sessions_path).select(
        "device_id", "session_start", "session_end", "events", "has_checkout")


# ------------------------------------------------------------- cart reminders

CART_EVENTS = ("add_to_cart_action", "view_shopping_cart", "checkout", CHECKOUT_SUCCESS)
CART_COLUMNS = ("_id string, device_id string, ts bigint, collection string, customer_id string, "
                "products array<bigint>")
DAY_SECONDS = 86_400


def stream_cart_events(spark: SparkSession, landing: str, state_dir: str, checkpoint: str) -> None:
    """Store the cart events of landed deliveries, and the latest time seen, as they arrive.

    Each micro-batch replaces folders of its own, so a repeat adds nothing.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        usable = batch.filter(F.col("time_stamp").isNotNull() & present(F.col("device_id")) & F.col("_id").isNotNull())
        ids = F.transform(cart_lines(F.col("cart_products")), lambda line: line["product_id"])
        write_table(usable.filter(F.col("collection").isin(*CART_EVENTS)).select(
            "_id", "device_id", F.col("time_stamp").alias("ts"), "collection",
            F.nullif("user_id_db", F.lit("")).alias("customer_id"),
            F.array_sort(F.array_distinct(F.array_compact(ids))).alias("products")),
            f"{state_dir}/cart_events/batch={batch_id}")
        write_table(usable.agg(F.max("time_stamp").alias("latest")), f"{state_dir}/latest/batch={batch_id}")

    _run(read_deliveries(spark, landing).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint))


def read_cart_reminders(spark: SparkSession, state_dir: str, wait_seconds: int = DAY_SECONDS) -> DataFrame:
    """Carts that their device left alone for ``wait_seconds`` without an order, as known now.

    Read again after more events have arrived, the list lacks the reminders
    that late events disprove.  The next event is looked up within periods of
    ``wait_seconds``, so a busy device is spread over many tasks.
    """
    events = spark.read.schema(CART_COLUMNS).parquet(f"{state_dir}/cart_events").select(
        "_id", "device_id", "ts", "collection", "customer_id", "products").distinct()
    events = events.withColumn("period", F.floor(F.col("ts") / wait_seconds))
    latest = spark.read.schema("latest bigint").parquet(f"{state_dir}/latest").agg(F.max("latest")).first()[0]
    following = events.groupBy("device_id", (F.col("period") - 1).alias("period")).agg(F.min("ts").alias("after"))
    order = Window.partitionBy("device_id", "period").orderBy("ts", "_id")
    later = F.coalesce("next", "after")
    return (events.withColumn("next", F.lead("ts").over(order)).join(following, ["device_id", "period"], "left")
            .filter((F.col("collection") != CHECKOUT_SUCCESS) & (F.size("products") > 0)
                    & (later.isNull() | (later - F.col("ts") > wait_seconds))
                    & (F.col("ts") <= F.lit(latest).cast("bigint") - wait_seconds))
            .select("device_id", F.timestamp_seconds("ts").alias("left_at"), "customer_id", "products"))


# Reference SQL (DuckDB dialect) over a ``session_events`` view and its staging rows ``stg``.
CART_REMINDERS_SQL = """
WITH kept AS (SELECT DISTINCT _id, device_id, time_stamp AS ts, collection, nullif(user_id_db, '') AS customer_id
              FROM session_events WHERE _id IS NOT NULL AND time_stamp IS NOT NULL AND device_id <> ''),
carts AS (SELECT *, lead(ts) OVER (PARTITION BY device_id ORDER BY ts, _id) AS next FROM kept
          WHERE collection IN ('add_to_cart_action', 'view_shopping_cart', 'checkout', 'checkout_success')),
held AS (SELECT event_id, list(DISTINCT product_id ORDER BY product_id) AS products FROM ({stg})
         WHERE product_id IS NOT NULL GROUP BY 1)
SELECT device_id, make_timestamp(ts * 1000000), customer_id, products
FROM carts JOIN held ON event_id = _id
WHERE collection <> 'checkout_success' AND coalesce(next - ts > 86400, true)
  AND ts <= (SELECT max(ts) FROM kept) - 86400"""
