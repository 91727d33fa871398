"""Runnable jobs on orders, customers' visits and the sales they led to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemstar import runtime
from gemstar.operators import dimensions as dims
from gemstar.operators import orders, quality, visits
from gemstar.operators.staging import filter_checkouts, project_events
from gemstar.plans import jobs
from gemstar.plans.history_jobs import snapshot_products_check_job
from gemstar.plans.jobs import star_for
from gemstar.sources import readers
from gemstar.sources.writers import read_back, write_clustered, write_table


def build_fact_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order, stored clustered by order time."""
    path = f"{runtime.new_run_dir(spark, 'fact_orders')}/fact_orders"
    rows = orders.build_fact_orders(star_for(spark, data_dir).fact)
    write_clustered(rows, path, ["order_timestamp"])
    return read_back(spark, path, rows.schema)


def build_fact_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per device visit, stored clustered by its start, with the dimensions it refers to."""
    runtime.configure(spark)
    run = runtime.new_run_dir(spark, "fact_visits")
    raw = readers.read_session_events(spark, data_dir)
    events = project_events(raw)
    members = {"dim_customer": dims.build_dim_customer(events), "dim_device": dims.build_dim_device(events),
               "dim_store": dims.build_dim_store(events)}
    for name, rows in members.items():
        write_table(rows, f"{run}/{name}")
    rows = visits.build_fact_visits(raw, {n: read_back(spark, f"{run}/{n}", d.schema) for n, d in members.items()})
    write_clustered(rows, f"{run}/fact_visits", ["visit_start"])
    return read_back(spark, f"{run}/fact_visits", rows.schema)


def channel_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue credited to the marketing sources of the visits before each sale."""
    runtime.configure(spark)
    return visits.channel_attribution(readers.read_session_events(spark, data_dir))


def customer_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by month of their first order, and how many order again in each later month."""
    return orders.customer_cohorts(filter_checkouts(star_for(spark, data_dir).staging))


def restated_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per currency before and after reading prices with their true decimal separator."""
    runtime.configure(spark)
    return orders.restated_revenue(readers.read_raw_events(spark, data_dir))


def revenue_by_product_line_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by the collection and status that each product had when it was sold."""
    history = snapshot_products_check_job(spark, data_dir)
    return orders.revenue_by_product_line(star_for(spark, data_dir).fact, history)


def check_measures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three checks, each with its own measure of failure and its own limits."""
    repeated = quality.measure_failures(
        jobs.check_unique_job(spark, data_dir), "repeated_event_ids", F.sum("n_records"), "> 0", "> 1000000")
    missing = quality.measure_failures(
        jobs.check_not_null_job(spark, data_dir), "missing_quantity", F.count_distinct("order_id"))
    unnamed = quality.measure_failures(
        jobs.check_relationships_job(spark, data_dir), "unnamed_products", F.count_distinct("from_field"),
        "> 10", "> 1000")
    return repeated.union(missing).union(unnamed)
