"""Runnable streaming jobs.  Each lands the given tables as deliveries in a
fresh folder of this run, runs the stream until it has caught up and returns
the stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gemstar import runtime
from gemstar.schemas import RAW_EVENTS
from gemstar.sources import readers
from gemstar.sources.writers import read_back
from gemstar.streaming import pipelines
from gemstar.streaming.deliveries import land_delivery


def _landed_raw(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str]:
    runtime.configure(spark)
    run = runtime.new_run_dir(spark, job)
    landing = f"{run}/landing"
    land_delivery(readers.read_raw_events(spark, data_dir), landing, 1)
    return run, landing


def stream_dedupe_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run, landing = _landed_raw(spark, data_dir, "stream_dedupe")
    pipelines.stream_deduplicated_events(spark, landing, f"{run}/events",
                                         f"{run}/checkpoint")
    return read_back(spark, f"{run}/events", RAW_EVENTS)


def stream_revenue_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run, landing = _landed_raw(spark, data_dir, "stream_revenue")
    pipelines.stream_revenue_by_hour(spark, landing, f"{run}/revenue_by_hour",
                                     f"{run}/checkpoint")
    return read_back(spark, f"{run}/revenue_by_hour")


def stream_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run, landing = _landed_raw(spark, data_dir, "stream_sessions")
    path = pipelines.stream_sessions(spark, landing, f"{run}/state", f"{run}/checkpoint")
    return pipelines.read_sessions(spark, path)


def stream_cart_reminders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts that devices left behind for a day, from the event stream."""
    runtime.configure(spark)
    run = runtime.new_run_dir(spark, "cart_reminders")
    land_delivery(readers.read_session_events(spark, data_dir), f"{run}/landing", 1)
    pipelines.stream_cart_events(spark, f"{run}/landing", f"{run}/state", f"{run}/checkpoint")
    return pipelines.read_cart_reminders(spark, f"{run}/state")


def stream_fact_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the raw events, stream them in, then deliver the later batch and
    restart the stream from its checkpoint to load it."""
    runtime.configure(spark)
    run = runtime.new_run_dir(spark, "stream_fact")
    landing = f"{run}/landing"
    places = readers.read_ip_locations(spark, data_dir)
    names = readers.read_product_names(spark, data_dir)
    as_of = runtime.default_as_of()
    land_delivery(readers.read_raw_events(spark, data_dir), landing, 1)
    pipelines.stream_fact_load(spark, landing, f"{run}/state", f"{run}/checkpoint",
                               places, names, as_of)
    land_delivery(readers.read_delivery(spark, data_dir), landing, 2)
    wh = pipelines.stream_fact_load(spark, landing, f"{run}/state", f"{run}/checkpoint",
                                    places, names, as_of)
    return wh.fact()


# ------------------------------------------------------- reference SQL
# DuckDB dialect.  The hourly revenue runs over the first build's staging
# (see ``star_sql``); the others stand alone over ``raw_events``.

STREAM_DEDUPE_EVENTS_SQL = """
SELECT DISTINCT ON (_id) * FROM raw_events WHERE _id IS NOT NULL
UNION ALL SELECT * FROM raw_events WHERE _id IS NULL"""

STREAM_REVENUE_BY_HOUR_SQL = """
SELECT date_trunc('hour', order_timestamp) AS hour_start, currency,
       CAST(sum(CAST(quantity * unit_price AS DECIMAL(38,6))) AS DOUBLE) AS revenue,
       CAST(count(*) AS BIGINT) AS lines
FROM stg_events WHERE event_type = 'checkout_success' AND order_timestamp IS NOT NULL
GROUP BY 1, 2"""

STREAM_SESSIONS_SQL = """
WITH ev AS (SELECT DISTINCT _id, device_id, time_stamp AS ts, collection FROM raw_events
            WHERE time_stamp IS NOT NULL AND device_id IS NOT NULL AND device_id <> ''),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800 THEN 1 ELSE 0 END AS st
      FROM ev WINDOW w AS (PARTITION BY device_id ORDER BY ts, _id)),
s AS (SELECT *, sum(st) OVER (PARTITION BY device_id ORDER BY ts, _id ROWS UNBOUNDED PRECEDING) AS sid
      FROM g)
SELECT device_id, make_timestamp(min(ts) * 1000000) AS session_start, make_timestamp(max(ts) * 1000000) AS session_end,
       CAST(count(DISTINCT _id) AS BIGINT) AS events,
       bool_or(collection = 'checkout_success') AS has_checkout
FROM s GROUP BY device_id, sid"""
