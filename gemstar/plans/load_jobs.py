"""Runnable load, storage-layout and table-management jobs.

Each job takes a Spark session and the folder holding the input tables.
Targets are first stored in a fresh folder of this run (the first build's
tables, or the raw events), then the load changes them, and the job returns
the stored result read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from gemstar import runtime
from gemstar.operators import dimensions as dims
from gemstar.operators import incremental as inc
from gemstar.operators import quality, reports
from gemstar.operators.erasure import erase_customers
from gemstar.operators.facts import FACT_LINES_SQL, fact_lines, unseen_lines
from gemstar.operators.staging import filter_checkouts, project_events, stage_events
from gemstar.operators.stored_changes import merge_rows, replace_keys, replace_partitions, replace_time_batches
from gemstar.plans.jobs import star_for
from gemstar.plans.loads import (
    DIM_NAMES,
    FACT,
    Warehouse,
    correct_lines,
    empty_warehouse,
    load_fact_incremental,
    prepare_delivery,
    prepare_lines,
    refresh_dimensions,
    store_warehouse,
    withdraw_delivery,
)
from gemstar.plans.running_totals import CUBE, add_totals, cube_lines
from gemstar.plans.summaries import keep_summary
from gemstar.schemas import FACT_SALES_ORDER, RAW_EVENTS, with_field
from gemstar.sources import readers
from gemstar.sources import writers as w
from gemstar.sources.store import TableStore
from gemstar.sources.writers import read_back, write_table


def _delta_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_delta_as_raw(spark, data_dir)


def _lookups(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return readers.read_ip_locations(spark, data_dir), readers.read_product_names(spark, data_dir)


def stored_warehouse(spark: SparkSession, data_dir: str, run: str) -> Warehouse:
    """The first build's star as the first release of a store in this run's folder."""
    star = star_for(spark, data_dir)
    return store_warehouse(spark, f"{run}/warehouse", star.fact,
                           {name: star.table(name) for name in [*DIM_NAMES, "dim_date"]})


def _later_delivery(spark: SparkSession, data_dir: str, run: str) -> tuple:
    """Arguments of a load of the later delivery, after the warehouse."""
    return (_delta_raw(spark, data_dir), *_lookups(spark, data_dir), f"{run}/load", runtime.default_as_of())


# ------------------------------------------------------------- fact loads

def load_fact_incremental_job(spark, data_dir):
    """The stored fact after adding the later delivery's unseen lines."""
    runtime.configure(spark)
    run = runtime.new_run_dir(spark, "fact_load")
    return load_fact_incremental(stored_warehouse(spark, data_dir, run), *_later_delivery(spark, data_dir, run)).fact()


def resume_fact_load_job(spark, data_dir):
    """A fact load stopped after it wrote its lines, then restarted to completion."""
    runtime.configure(spark)
    run = runtime.new_run_dir(spark, "fact_resume")
    load = (stored_warehouse(spark, data_dir, run), *_later_delivery(spark, data_dir, run))
    prepare_delivery(*load)
    return load_fact_incremental(*load).fact()


def withdraw_delivery_job(spark, data_dir):
    """Three deliveries loaded one after another, then the second taken back out."""
    runtime.configure(spark)
    run = runtime.new_run_dir(spark, "withdrawal")
    as_of = runtime.default_as_of()
    wh = empty_warehouse(spark, f"{run}/warehouse", as_of)
    loaded = []
    for number, raw in enumerate([readers.read_session_events(spark, data_dir), _delta_raw(spark, data_dir),
                                  readers.read_raw_events(spark, data_dir)]):
        wh = load_fact_incremental(wh, raw, *_lookups(spark, data_dir), f"{run}/load{number}", as_of)
        loaded.append(wh.release)
    return withdraw_delivery(wh, loaded[1]).fact()


def correct_order_lines_job(spark, data_dir):
    """Correct the stored order lines by the later delivery; every line that changed."""
    runtime.configure(spark)
    run = runtime.new_run_dir(spark, "corrections")
    wh = stored_warehouse(spark, data_dir, run)
    new, lines = prepare_lines(wh, *_later_delivery(spark, data_dir, run))
    fact, changes = correct_lines(wh, lines)
    wh.store.publish(new | fact, wh.release)
    return changes


def refresh_dim_customer_job(spark, data_dir):
    runtime.configure(spark)
    existing = star_for(spark, data_dir).table("dim_customer")
    batch = project_events(_delta_raw(spark, data_dir))
    path = f"{runtime.new_run_dir(spark, 'dim_customer_refresh')}/dim_customer"
    write_table(dims.refresh_dim_customer(existing, batch), path)
    return read_back(spark, path)


def refresh_dim_product_job(spark, data_dir):
    runtime.configure(spark)
    existing = star_for(spark, data_dir).table("dim_product")
    batch = stage_events(_delta_raw(spark, data_dir), dedupe=False)
    names = readers.read_product_names(spark, data_dir)
    path = f"{runtime.new_run_dir(spark, 'dim_product_refresh')}/dim_product"
    write_table(dims.refresh_dim_product(existing, batch, names, runtime.default_as_of()), path)
    return read_back(spark, path)


def reconcile_tables_job(spark, data_dir):
    """Incrementally refreshed customers against a rebuild over both deliveries."""
    expected = refresh_dim_customer_job(spark, data_dir)
    both = readers.read_raw_events(spark, data_dir).unionByName(_delta_raw(spark, data_dir))
    actual = dims.build_dim_customer(project_events(both))
    return quality.reconcile_tables(actual, expected, ["customer_key", "customer_id"])


def microbatch_fact_load_job(spark, data_dir, start=_dt.date(2026, 6, 21),
                             end=_dt.date(2026, 7, 1)):
    """Rebuild the fact's day partitions in ``[start, end)`` from both deliveries."""
    runtime.configure(spark)
    run = runtime.new_run_dir(spark, "microbatch")
    star = star_for(spark, data_dir)
    wh = stored_warehouse(spark, data_dir, run)
    by_day = wh.store.new_table(star.fact.withColumn("order_date", F.to_date("order_timestamp")), part="order_date",
                                order=["order_timestamp"])

    bounds = [int(_dt.datetime.combine(d, _dt.time(), _dt.timezone.utc).timestamp()) for d in (start, end)]
    raw_stg = stage_events(readers.read_raw_events(spark, data_dir).filter(
        (F.col("time_stamp") >= bounds[0]) & (F.col("time_stamp") < bounds[1])))
    delta_stg = stage_events(_delta_raw(spark, data_dir))
    refreshed = refresh_dimensions(wh, delta_stg, *_lookups(spark, data_dir), runtime.default_as_of())
    window = ((F.col("order_timestamp") >= F.lit(start).cast("timestamp"))
              & (F.col("order_timestamp") < F.lit(end).cast("timestamp")))
    delta_lines = filter_checkouts(delta_stg).filter(window)
    # A line sent again replaces the stored one even where its new type or time is left out.
    raw_lines = unseen_lines(filter_checkouts(raw_stg).filter(window), delta_stg)
    members = {name: wh.store.read_files(table) for name, table in refreshed.items()}
    source = fact_lines(raw_lines.unionByName(delta_lines), members)
    days = [start + _dt.timedelta(days=i) for i in range((end - start).days)]
    batch = source.withColumn("order_date", F.to_date("order_timestamp"))
    wh.store.publish(refreshed | {"fact_by_day": replace_partitions(wh.store, by_day, batch, days)}, wh.release)
    return wh.store.read("fact_by_day").select(*FACT_SALES_ORDER.fieldNames())


def load_delivery_job(spark, data_dir):
    """Take the later delivery through the whole refresh; rows and failed checks per table."""
    run, raw_path = _stored_raw(spark, data_dir, "delivery")
    before = stored_warehouse(spark, data_dir, run)
    write_table(_delta_raw(spark, data_dir), raw_path, "append")
    after = load_fact_incremental(before, *_later_delivery(spark, data_dir, run))
    tables = {name: after.table(name) for name in RELEASED}
    checks = quality.run_checks(tables, [c for c in quality.DECLARED_CHECKS if c[0] in tables])
    failures = checks.groupBy(F.col("model").alias("table_name")).agg(F.sum("failures").cast("bigint").alias("failures"))
    return (table_rows(before, "rows_before").join(table_rows(after, "rows_after"), "table_name")
            .join(failures, "table_name", "left")
            .select("table_name", "rows_before", "rows_after", F.coalesce("failures", F.lit(0)).alias("failures")))


# The tables that readers of a release see.
RELEASED = [*DIM_NAMES, "dim_date", FACT]


def table_rows(wh: Warehouse, name: str) -> DataFrame:
    """Rows per table of a release."""
    return wh.spark.createDataFrame([(n, wh.table(n).count()) for n in RELEASED], f"table_name string, {name} bigint")


def release_rows(seen: Warehouse, release: int, published: bool) -> DataFrame:
    """Rows per table that readers find after a release was tried."""
    return table_rows(seen, "visible_rows").select(
        F.lit(release).cast("long").alias("release"), "table_name", F.lit(published).alias("published"), "visible_rows")


def load_after_high_water_job(spark, data_dir):
    target = star_for(spark, data_dir).staging
    batch = stage_events(_delta_raw(spark, data_dir))
    return inc.load_after_high_water(target, batch, "order_timestamp")


# ------------------------------------------------------- raw event loads

def _stored_raw(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str]:
    runtime.configure(spark)
    run = runtime.new_run_dir(spark, job)
    path = f"{run}/raw_events"
    write_table(readers.read_raw_events(spark, data_dir), path)
    return run, path


def _event_store(spark: SparkSession, data_dir: str, job: str, by_day: bool = False) -> TableStore:
    """The raw events as the only table of a store, looked up by event id or split by day."""
    runtime.configure(spark)
    store = TableStore(spark, f"{runtime.new_run_dir(spark, job)}/events")
    raw = readers.read_raw_events(spark, data_dir)
    if by_day:
        store.create("raw_events", _event_date(raw), part="event_date", order=["time_stamp"])
    else:
        store.create("raw_events", raw, keys=["_id"])
    return store


def _changed(store: TableStore, change, *args, **how) -> DataFrame:
    """Apply one change to the stored raw events, publish it and read them."""
    after = store.version()
    store.publish({"raw_events": change(store, store.tables(after)["raw_events"], *args, **how)}, after)
    return store.read("raw_events")


def _merge_job(spark, data_dir, job, **how) -> DataFrame:
    return _changed(_event_store(spark, data_dir, job), merge_rows, _delta_raw(spark, data_dir), **how)


def merge_upsert_events_job(spark, data_dir):
    return _merge_job(spark, data_dir, "merge_upsert")


def merge_selected_columns_job(spark, data_dir):
    return _merge_job(spark, data_dir, "merge_selected",
                      update_columns=["cart_products", "is_paypal", "time_stamp"],
                      duplicates="fail_if_matched")


# Target rows older than this (2026-06-01 UTC) may not be matched by the merge.
RECENT_SINCE_SECONDS = 1780272000


def merge_with_predicates_job(spark, data_dir):
    return _merge_job(spark, data_dir, "merge_recent",
                      target_predicate=F.col("time_stamp") >= F.lit(RECENT_SINCE_SECONDS),
                      duplicates="fail_if_matched")


def append_rows_job(spark, data_dir):
    _, path = _stored_raw(spark, data_dir, "append")
    target = read_back(spark, path, RAW_EVENTS)
    _delta_raw(spark, data_dir).select(*target.columns).write.mode("append").parquet(path)
    return read_back(spark, path, RAW_EVENTS)


def microbatch_load_job(spark, data_dir, start=runtime.utc(2026, 5, 1), end=runtime.utc(2026, 7, 1)):
    """Rebuild the months of a window of the stored raw events from both deliveries.

    An event sent again takes the later delivery's values.
    """
    runtime.configure(spark)
    store = TableStore(spark, f"{runtime.new_run_dir(spark, 'microbatch_events')}/events")
    time = F.timestamp_seconds("time_stamp")
    raw, delta = readers.read_raw_events(spark, data_dir), _delta_raw(spark, data_dir)
    store.create("raw_events", raw.withColumn("event_month", w.time_partition_value(time, "month")),
                 part="event_month", order=["time_stamp"])
    since, *_, until = inc.batch_bounds("month", start, end)
    window = (F.col("time_stamp") >= int(since.timestamp())) & (F.col("time_stamp") < int(until.timestamp()))
    kept = raw.filter(window).join(delta.select("_id"), "_id", "left_anti").select(*raw.columns)
    return _changed(store, replace_time_batches, kept.unionByName(delta), time, "month", start, end).drop("event_month")


EVENTS_PER_DAY = """
SELECT date(timestamp_seconds(time_stamp)) AS event_date, count(DISTINCT _id) AS events
FROM {events} GROUP BY 1"""

EVENTS_AND_DEVICES_PER_DAY = """
SELECT date(timestamp_seconds(time_stamp)) AS event_date, count(DISTINCT _id) AS events,
       count(DISTINCT nullif(device_id, '')) AS devices
FROM {events} GROUP BY 1"""


def maintain_summary_job(spark, data_dir):
    """A stored daily summary: created, refreshed after an append, and given a second measure."""
    run, path = _stored_raw(spark, data_dir, "kept_summary")
    target = f"{run}/events_per_day"
    keep_summary(spark, target, EVENTS_PER_DAY, events=read_back(spark, path, RAW_EVENTS))
    write_table(_delta_raw(spark, data_dir), path, "append")
    keep_summary(spark, target, EVENTS_PER_DAY, events=read_back(spark, path, RAW_EVENTS))
    return keep_summary(spark, target, EVENTS_AND_DEVICES_PER_DAY, events=read_back(spark, path, RAW_EVENTS))


def erase_stored_customers(store: TableStore, requests: DataFrame) -> DataFrame:
    """Replace the stored raw events by the same events without the listed customers."""
    after = store.version()
    events = store.tables(after)["raw_events"]
    erased = erase_customers(store.read_files(events), requests)
    store.publish({"raw_events": store.with_rows(events, erased, events.files)}, after)
    return store.read("raw_events")


def delete_insert_job(spark, data_dir):
    return _changed(_event_store(spark, data_dir, "delete_insert"), replace_keys, _delta_raw(spark, data_dir))


def _event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", F.to_date(F.timestamp_seconds("time_stamp")))


STATIC_DAYS = [_dt.date(2026, 6, 28), _dt.date(2026, 6, 29), _dt.date(2026, 6, 30)]


def overwrite_static_partitions_job(spark, data_dir):
    store = _event_store(spark, data_dir, "static_overwrite", by_day=True)
    return _changed(store, replace_partitions, _event_date(_delta_raw(spark, data_dir)), STATIC_DAYS)


def overwrite_dynamic_partitions_job(spark, data_dir):
    store = _event_store(spark, data_dir, "dynamic_overwrite", by_day=True)
    return _changed(store, replace_partitions, _event_date(_delta_raw(spark, data_dir)))


def load_fixed_schema_job(spark, data_dir, policy: str = "ignore"):
    run, path = _stored_raw(spark, data_dir, "fixed_schema")
    target = read_back(spark, path, RAW_EVENTS)
    rows = inc.load_fixed_schema(target, readers.read_delivery(spark, data_dir), policy)
    rows.write.mode("append").parquet(path)
    return read_back(spark, path, RAW_EVENTS)


def load_append_new_columns_job(spark, data_dir):
    run, path = _stored_raw(spark, data_dir, "append_columns")
    target = read_back(spark, path, RAW_EVENTS)
    delivery = readers.read_delivery(spark, data_dir)
    schema = inc.append_new_columns_schema(target.schema, delivery.schema)
    shared = {f.name: f.dataType for f in target.schema.fields}
    batch = delivery.select(*[F.col(c).cast(shared[c]).alias(c) if c in shared else F.col(c)
                              for c in delivery.columns])
    batch.write.mode("append").parquet(path)
    return read_back(spark, path, schema)


def sync_event_schema_job(spark, data_dir):
    run, path = _stored_raw(spark, data_dir, "sync_schema")
    target = read_back(spark, path, RAW_EVENTS)
    delivery = readers.read_delivery(spark, data_dir)
    digits = F.col("store_id").rlike(r"^[0-9]+\z")
    synced = inc.sync_all_columns(
        target, delivery,
        converters={"store_id": F.when(digits, F.col("store_id").try_cast("bigint"))})
    out = f"{run}/raw_events_synced"
    write_table(synced, out)
    return read_back(spark, out, delivery.schema)


# ------------------------------------------------------ storage layouts

def _fact_for(spark, data_dir) -> DataFrame:
    return star_for(spark, data_dir).fact


def write_clustered_fact_job(spark, data_dir):
    path = f"{runtime.new_run_dir(spark, 'fact_clustered')}/fact_sales_order"
    w.write_clustered(_fact_for(spark, data_dir), path, ["order_timestamp"])
    return read_back(spark, path, FACT_SALES_ORDER)


def write_fact_by_time_and_product_job(spark, data_dir):
    """The fact stored so that reports over a time span or over one product read few files."""
    path = f"{runtime.new_run_dir(spark, 'fact_interleaved')}/fact_sales_order"
    w.write_interleaved(_fact_for(spark, data_dir), path, ["order_timestamp", "product_id"])
    return read_back(spark, path, FACT_SALES_ORDER)


def write_fact_by_day_job(spark, data_dir):
    path = f"{runtime.new_run_dir(spark, 'fact_by_day')}/fact_sales_order"
    w.write_time_partitioned(_fact_for(spark, data_dir), path, "order_timestamp", "day",
                             "order_date")
    return read_back(spark, path, with_field(FACT_SALES_ORDER, "order_date", DateType()))


# Product-id buckets of the range-partitioned fact: [start, end) in steps.
PRODUCT_BUCKETS = (10000, 100000, 10000)


def write_range_partitioned_job(spark, data_dir):
    path = f"{runtime.new_run_dir(spark, 'fact_by_bucket')}/fact_sales_order"
    w.write_range_partitioned(_fact_for(spark, data_dir), path, "product_id", *PRODUCT_BUCKETS)
    return read_back(spark, path, with_field(FACT_SALES_ORDER, "bucket_id", LongType()))


def write_ingestion_partitioned_job(spark, data_dir):
    path = f"{runtime.new_run_dir(spark, 'fact_ingestion')}/fact_sales_order"
    fact = _fact_for(spark, data_dir)
    w.write_ingestion_partitioned(fact, path, "order_timestamp")
    data_schema = fact.drop("order_timestamp").schema
    return w.read_ingestion_partitioned(spark, path, data_schema)


def copy_tables_job(spark, data_dir):
    """Copy the raw events and the later delivery into one table, replacing
    the destination (which first holds an earlier copy of the delivery)."""
    runtime.configure(spark)
    path = f"{runtime.new_run_dir(spark, 'copy')}/raw_events_all"
    w.copy_tables([_delta_raw(spark, data_dir)], path)
    w.copy_tables([readers.read_raw_events(spark, data_dir), _delta_raw(spark, data_dir)], path)
    return read_back(spark, path, RAW_EVENTS)


def clone_table_job(spark, data_dir):
    """Clone the product lookup; a second call without refresh leaves the copy alone."""
    runtime.configure(spark)
    path = f"{runtime.new_run_dir(spark, 'clone')}/product_names"
    names = readers.read_product_names(spark, data_dir)
    w.clone_table(names, path)
    w.clone_table(names, path)
    return read_back(spark, path, readers.DECLARED["product_names_raw"])


def _totals_after_load(spark, data_dir, name: str, groups: list[str], lines_of) -> DataFrame:
    """Totals of the first build's lines, brought up to date with the later delivery's."""
    runtime.configure(spark)
    run = runtime.new_run_dir(spark, name)
    wh = stored_warehouse(spark, data_dir, run)
    wh.store.publish(add_totals(wh.store, {}, name, lines_of(wh, wh.fact()), groups), wh.release)
    wh = Warehouse.latest(wh.store)
    new = prepare_delivery(wh, *_later_delivery(spark, data_dir, run))
    seen_next = Warehouse(wh.store, wh.release + 1, wh.tables | new)
    new |= add_totals(wh.store, wh.tables, name, lines_of(seen_next, wh.added(new)), groups)
    wh.store.publish(new, wh.release)
    return wh.store.read(name)


def refresh_summary_job(spark, data_dir):
    """A stored daily sales summary that takes in the later delivery together with the fact."""
    return _totals_after_load(spark, data_dir, "daily_sales", ["order_date", "currency"],
                              lambda wh, lines: lines.withColumn("order_date", F.to_date("order_timestamp")))


def build_sales_cube_job(spark, data_dir):
    """Stored totals for every subset of month, country and product, kept current with the fact."""
    cube = _totals_after_load(
        spark, data_dir, "sales_cube", CUBE,
        lambda wh, lines: cube_lines(reports.with_member(lines, wh.table("dim_location"), "location_key", ["country_name"])))
    return cube.withColumn("units", F.coalesce("units", F.lit(0)))


def scan_date_shards_job(spark, data_dir, start=_dt.date(2025, 3, 1), end=_dt.date(2025, 3, 31)):
    """Store raw events as one table per UTC day, then read an inclusive range of days."""
    runtime.configure(spark)
    folder = f"{runtime.new_run_dir(spark, 'shards')}/tables"
    raw = readers.read_raw_events(spark, data_dir).filter(F.col("time_stamp").isNotNull())
    w.write_date_shards(raw, folder, "raw_events", F.to_date(F.timestamp_seconds("time_stamp")))
    return readers.scan_date_shards(spark, folder, "raw_events", start, end, RAW_EVENTS)


def scan_by_pattern_job(spark, data_dir):
    runtime.configure(spark)
    return readers.scan_by_pattern(spark, data_dir, "RAW_EVENTS%", cast_to_string=("store_id",))


def seed_csv_lookup_job(spark, data_dir):
    """Load the product lookup from delimited text, replacing the stored lookup."""
    runtime.configure(spark)
    run = runtime.new_run_dir(spark, "seed")
    names = readers.read_product_names(spark, data_dir)
    table = f"{run}/product_names"
    write_table(names, table)
    text = f"{run}/product_names.csv"
    w.write_csv(names, text)
    write_table(readers.seed_csv(spark, text, readers.DECLARED["product_names_raw"]), table)
    return read_back(spark, table, readers.DECLARED["product_names_raw"])


def custom_model_job(spark, data_dir):
    """Run a table function (events per store and type) and store its result."""
    from gemstar.plans.models import custom_model, events_per_store

    runtime.configure(spark)
    path = f"{runtime.new_run_dir(spark, 'custom_model')}/events_per_store"
    custom_model(events_per_store, {"raw_events": readers.read_raw_events(spark, data_dir)}, path)
    return read_back(spark, path)


# ------------------------------------------------------- reference SQL
# DuckDB dialect, over views named as the input tables.  The fact-load
# statements extend the first build's statements (see ``star_sql``) with the
# later delivery's staging and the refreshed dimensions.

_RAW_COLS = RAW_EVENTS.fieldNames()
_DELTA_AS_RAW = ("SELECT " + ", ".join(
    "CAST(store_id AS VARCHAR) AS store_id" if c == "store_id" else
    "CAST(NULL AS VARCHAR) AS option" if c == "option" else c for c in _RAW_COLS)
    + " FROM raw_events_delta")


LOAD_EXTRA_SQL = [
    ("delta_raw", _DELTA_AS_RAW),
    ("stg_delta", None),
    ("dim_customer2", """
SELECT customer_key, customer_id FROM dim_customer
UNION ALL
SELECT CAST((SELECT greatest(max(customer_key), 0) FROM dim_customer)
            + row_number() OVER (ORDER BY customer_id) AS BIGINT), customer_id
FROM (SELECT DISTINCT customer_id FROM stg_delta
      WHERE customer_id IS NOT NULL AND customer_id <> ''
        AND customer_id NOT IN (SELECT customer_id FROM dim_customer))"""),
    ("dim_device2", """
SELECT device_key, device_id FROM dim_device
UNION ALL
SELECT CAST((SELECT greatest(max(device_key), 0) FROM dim_device)
            + row_number() OVER (ORDER BY device_id) AS BIGINT), device_id
FROM (SELECT DISTINCT device_id FROM stg_delta
      WHERE device_id IS NOT NULL AND device_id <> ''
        AND device_id NOT IN (SELECT device_id FROM dim_device))"""),
    ("dim_store2", """
SELECT store_key, store_id FROM dim_store
UNION ALL
SELECT CAST((SELECT greatest(max(store_key), 0) FROM dim_store)
            + row_number() OVER (ORDER BY store_id) AS BIGINT), store_id
FROM (SELECT DISTINCT store_id FROM stg_delta
      WHERE store_id IS NOT NULL AND store_id <> ''
        AND store_id NOT IN (SELECT store_id FROM dim_store))"""),
    ("delta_lines", FACT_LINES_SQL.format(staging="stg_delta", version="2")),
    ("loaded", """
SELECT * FROM fact_sales_order
UNION ALL
SELECT * FROM delta_lines d
WHERE NOT EXISTS (SELECT 1 FROM fact_sales_order f
                  WHERE f.event_id = d.event_id AND f.product_id IS NOT DISTINCT FROM d.product_id)"""),
    ("window_stg", """
SELECT * FROM stg_delta
WHERE event_type = 'checkout_success'
  AND order_timestamp >= TIMESTAMP '2026-06-21 00:00:00'
  AND order_timestamp < TIMESTAMP '2026-07-01 00:00:00'
UNION ALL
SELECT * FROM stg_events r
WHERE r.event_type = 'checkout_success'
  AND r.order_timestamp >= TIMESTAMP '2026-06-21 00:00:00'
  AND r.order_timestamp < TIMESTAMP '2026-07-01 00:00:00'
  AND NOT EXISTS (SELECT 1 FROM stg_delta d
                  WHERE d.event_type = 'checkout_success' AND d.event_id = r.event_id
                    AND d.product_id IS NOT DISTINCT FROM r.product_id
                    AND d.order_timestamp >= TIMESTAMP '2026-06-21 00:00:00'
                    AND d.order_timestamp < TIMESTAMP '2026-07-01 00:00:00')"""),
    ("window_lines", FACT_LINES_SQL.format(staging="window_stg", version="2")),
]


def load_extra_sql() -> list[tuple[str, str]]:
    from gemstar.operators.staging import staging_sql

    parts = [(n, staging_sql("delta_raw") if sql is None else sql) for n, sql in LOAD_EXTRA_SQL]
    return parts + [("delta_" + n, dims.dimension_sql("dim_" + n, "stg_delta")) for n in ("product", "location")]


LOADED_FACT_SQL = "SELECT * FROM loaded"

MICROBATCH_FACT_SQL = """
SELECT * FROM fact_sales_order
WHERE order_timestamp IS NULL OR order_timestamp < TIMESTAMP '2026-06-21 00:00:00'
   OR order_timestamp >= TIMESTAMP '2026-07-01 00:00:00'
UNION ALL SELECT * FROM window_lines"""

REFRESH_SUMMARY_SQL = """
SELECT CAST(order_timestamp AS DATE) AS order_date, currency,
       CAST(sum(CAST(line_total AS DECIMAL(38,6))) AS DOUBLE) AS revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(order_quantity) AS BIGINT) AS units
FROM loaded GROUP BY 1, 2"""

BUILD_SALES_CUBE_SQL = """
SELECT GROUPING(month) = 0 AS by_month, GROUPING(country_name) = 0 AS by_country, GROUPING(product_id) = 0 AS by_product,
       month, country_name, product_id, currency, CAST(sum(CAST(line_total AS DECIMAL(38,6))) AS DOUBLE) AS revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(coalesce(sum(order_quantity), 0) AS BIGINT) AS units
FROM (SELECT f.*, CAST(date_trunc('month', order_timestamp) AS DATE) AS month,
             coalesce(p.country_name, 'Unknown') AS country_name
      FROM loaded f LEFT JOIN (SELECT * FROM dim_location UNION SELECT * FROM delta_location) p USING (location_key))
GROUP BY currency, CUBE (month, country_name, product_id)"""

# Stored lines against the lines that the later delivery gives on its own.
CORRECT_ORDER_LINES_SQL = """
SELECT coalesce(old.event_id, new.event_id) AS event_id, coalesce(old.product_id, new.product_id) AS product_id,
       CASE WHEN old.event_id IS NULL THEN 'added' WHEN new.event_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old.order_quantity, new.order_quantity, old.unit_price, new.unit_price, old.currency, new.currency
FROM (SELECT * FROM fact_sales_order SEMI JOIN delta_lines USING (event_id)) old
FULL JOIN (SELECT * FROM delta_lines SEMI JOIN fact_sales_order USING (event_id)) new
  ON old.event_id = new.event_id AND old.product_id IS NOT DISTINCT FROM new.product_id
WHERE old.event_id IS NULL OR new.event_id IS NULL OR old.order_quantity IS DISTINCT FROM new.order_quantity
   OR old.unit_price IS DISTINCT FROM new.unit_price OR old.currency IS DISTINCT FROM new.currency"""

REFRESH_DIM_CUSTOMER_SQL = """
SELECT customer_key, customer_id,
       CASE WHEN customer_key = -1 THEN 'N/A' ELSE customer_id || '@example.com' END AS customer_email,
       customer_key <> -1 AS is_registered
FROM dim_customer2"""

REFRESH_DIM_PRODUCT_SQL = "SELECT * FROM dim_product UNION SELECT * FROM delta_product"

RECONCILE_TABLES_SQL = """
SELECT customer_key, customer_id, 'actual' AS side FROM (
  SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key, customer_id
  FROM (SELECT DISTINCT customer_id FROM (SELECT customer_id FROM stg_events
                                          UNION ALL SELECT customer_id FROM stg_delta)
        WHERE customer_id IS NOT NULL AND customer_id <> '')
  UNION ALL SELECT -1, 'Unknown'
  EXCEPT ALL SELECT customer_key, customer_id FROM dim_customer2)
UNION ALL
SELECT customer_key, customer_id, 'expected' FROM (
  SELECT customer_key, customer_id FROM dim_customer2
  EXCEPT ALL (
    SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT), customer_id
    FROM (SELECT DISTINCT customer_id FROM (SELECT customer_id FROM stg_events
                                            UNION ALL SELECT customer_id FROM stg_delta)
          WHERE customer_id IS NOT NULL AND customer_id <> '')
    UNION ALL SELECT -1, 'Unknown'))"""

LOAD_AFTER_HIGH_WATER_SQL = """
SELECT * FROM stg_delta
WHERE (SELECT max(order_timestamp) FROM stg_events) IS NULL
   OR order_timestamp > (SELECT max(order_timestamp) FROM stg_events)"""

_B = f"({_DELTA_AS_RAW})"


def _select_cols(updated: set[str]) -> str:
    return ", ".join(f"b.{c}" if c in updated else f"t.{c}" for c in _RAW_COLS)


MERGE_UPSERT_EVENTS_SQL = f"""
SELECT t.* FROM raw_events t WHERE NOT EXISTS (SELECT 1 FROM {_B} b WHERE b._id = t._id)
UNION ALL SELECT b.* FROM raw_events t JOIN {_B} b ON t._id = b._id
UNION ALL SELECT b.* FROM {_B} b WHERE NOT EXISTS (SELECT 1 FROM raw_events t WHERE t._id = b._id)"""

MERGE_SELECTED_COLUMNS_SQL = f"""
SELECT t.* FROM raw_events t WHERE NOT EXISTS (SELECT 1 FROM {_B} b WHERE b._id = t._id)
UNION ALL SELECT {_select_cols({"cart_products", "is_paypal", "time_stamp"})}
          FROM raw_events t JOIN {_B} b ON t._id = b._id
UNION ALL SELECT b.* FROM {_B} b WHERE NOT EXISTS (SELECT 1 FROM raw_events t WHERE t._id = b._id)"""

MERGE_WITH_PREDICATES_SQL = f"""
SELECT t.* FROM raw_events t
WHERE NOT EXISTS (SELECT 1 FROM {_B} b WHERE b._id = t._id AND t.time_stamp >= 1780272000)
UNION ALL SELECT b.* FROM raw_events t JOIN {_B} b ON t._id = b._id AND t.time_stamp >= 1780272000
UNION ALL SELECT b.* FROM {_B} b
WHERE NOT EXISTS (SELECT 1 FROM raw_events t WHERE t._id = b._id AND t.time_stamp >= 1780272000)"""

DELETE_INSERT_SQL = f"""
SELECT t.* FROM raw_events t WHERE NOT EXISTS (SELECT 1 FROM {_B} b WHERE b._id = t._id)
UNION ALL SELECT * FROM {_B}"""

APPEND_ROWS_SQL = f"SELECT * FROM raw_events UNION ALL SELECT * FROM {_B}"

_DAY = "CAST(make_timestamp(time_stamp * 1000000) AS DATE)"

OVERWRITE_STATIC_PARTITIONS_SQL = f"""
SELECT * FROM (SELECT *, {_DAY} AS event_date FROM raw_events)
WHERE event_date IS NULL
   OR event_date NOT IN (DATE '2026-06-28', DATE '2026-06-29', DATE '2026-06-30')
UNION ALL SELECT *, {_DAY} AS event_date FROM {_B}"""

OVERWRITE_DYNAMIC_PARTITIONS_SQL = f"""
SELECT * FROM (SELECT *, {_DAY} AS event_date FROM raw_events)
WHERE event_date IS NULL
   OR event_date NOT IN (SELECT {_DAY} FROM raw_events_delta WHERE time_stamp IS NOT NULL)
UNION ALL SELECT *, {_DAY} AS event_date FROM {_B}"""

_DELTA_WITH_CAMPAIGN = _DELTA_AS_RAW.replace(" FROM raw_events_delta",
                                             ", utm_campaign FROM raw_events_delta")

LOAD_APPEND_NEW_COLUMNS_SQL = f"""
SELECT *, CAST(NULL AS VARCHAR) AS utm_campaign FROM raw_events
UNION ALL {_DELTA_WITH_CAMPAIGN}"""

SYNC_EVENT_SCHEMA_SQL = "SELECT " + ", ".join(
    "CASE WHEN regexp_full_match(store_id, '[0-9]+') THEN TRY_CAST(store_id AS BIGINT) END "
    "AS store_id" if c == "store_id" else c for c in _RAW_COLS if c != "option"
) + ", CAST(NULL AS VARCHAR) AS utm_campaign FROM raw_events UNION ALL SELECT * FROM raw_events_delta"

SCAN_BY_PATTERN_SQL = f"""
SELECT *, CAST(NULL AS VARCHAR) AS utm_campaign, 'raw_events' AS source_table FROM raw_events
UNION ALL {_DELTA_WITH_CAMPAIGN.replace(" FROM raw_events_delta",
                                        ", 'raw_events_delta' FROM raw_events_delta")}"""

SCAN_DATE_SHARDS_SQL = f"""
SELECT *, {_DAY} AS shard_date FROM raw_events
WHERE time_stamp IS NOT NULL AND {_DAY} BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'"""

SEED_CSV_LOOKUP_SQL = """
SELECT product_id, nullif(product_name, '') AS product_name FROM product_names_raw"""

WRITE_FACT_BY_DAY_SQL = "SELECT *, CAST(order_timestamp AS DATE) AS order_date FROM fact_sales_order"

WRITE_RANGE_PARTITIONED_SQL = """
SELECT *, CASE WHEN product_id IS NULL THEN NULL
               WHEN product_id >= 10000 AND product_id < 100000 THEN (product_id - 10000) // 10000
               ELSE -1 END AS bucket_id
FROM fact_sales_order"""

WRITE_INGESTION_PARTITIONED_SQL = """
SELECT * EXCLUDE (order_timestamp),
       CAST(date_trunc('day', order_timestamp) AS TIMESTAMP) AS partition_time
FROM fact_sales_order"""
