"""Runnable jobs, one per query: each takes a Spark session and the folder
holding the input tables (``raw_events.parquet``, ``ip_locations_raw.parquet``
...) and returns a DataFrame.

Jobs that need the star schema share one build per session and input folder:
the first such job writes staging, the dimensions and the fact under the
session's shared folder, and later jobs read those tables, as reports over a
warehouse would.  The build is redone when an input file changes.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemstar import runtime
from gemstar.operators import analytics, quality, reports
from gemstar.operators import dimensions as dims
from gemstar.operators.staging import filter_checkouts, project_events, stage_events
from gemstar.plans.star import StarSchema, build_star_schema, table_counts
from gemstar.schemas import FACT_SALES_ORDER
from gemstar.sources import readers
from gemstar.sources.store import TableStore
from gemstar.sources.writers import read_back, write_clustered, write_table

_STARS: dict[tuple, StarSchema] = {}
_LOCK = threading.Lock()

STAR_INPUTS = ("raw_events", "ip_locations_raw", "product_names_raw")


def _input_signature(spark: SparkSession, data_dir: str, names) -> tuple:
    """Every file of the inputs with its length and time, in subfolders too."""
    return tuple((name, runtime.file_states(spark, readers.table_location(data_dir, name))) for name in names)


def star_for(spark: SparkSession, data_dir: str) -> StarSchema:
    """The star schema built from ``data_dir``, built on first use in this session."""
    runtime.configure(spark)
    key = (runtime.checkpoint_root(spark), data_dir,
           _input_signature(spark, data_dir, STAR_INPUTS))
    with _LOCK:
        star = _STARS.get(key)
        if star is None or not runtime.path_exists(spark, star.path("fact_sales_order")):
            star = build_star_schema(
                spark,
                readers.read_raw_events(spark, data_dir),
                readers.read_ip_locations(spark, data_dir),
                readers.read_product_names(spark, data_dir),
                runtime.new_run_dir(spark, "star"),
                as_of=runtime.default_as_of(),
            )
            _STARS[key] = star
    return star


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    runtime.configure(spark)
    return readers.read_raw_events(spark, data_dir)


# ------------------------------------------------------------ the first build

def stage_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows over the raw events."""
    return stage_events(_raw(spark, data_dir))


# Customer, device, store and location dimensions only take distinct values,
# maxima and "any" flags, which do not depend on how many cart lines an event
# has, so they read event-level rows and the cart column is never scanned.


def _write_and_read(spark: SparkSession, df: DataFrame, job: str, schema=None) -> DataFrame:
    path = f"{runtime.new_run_dir(spark, job)}/table"
    write_table(df, path)
    return read_back(spark, path, schema)


def build_dim_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stg = project_events(_raw(spark, data_dir))
    return _write_and_read(spark, dims.build_dim_customer(stg), "dim_customer")


def build_dim_device_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stg = project_events(_raw(spark, data_dir))
    return _write_and_read(spark, dims.build_dim_device(stg), "dim_device")


def build_dim_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stg = project_events(_raw(spark, data_dir))
    return _write_and_read(spark, dims.build_dim_store(stg), "dim_store")


def build_dim_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stg = stage_events(_raw(spark, data_dir), dedupe=False)
    names = readers.read_product_names(spark, data_dir)
    return _write_and_read(spark, dims.build_dim_product(stg, names, runtime.default_as_of()),
                           "dim_product")


def build_dim_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stg = project_events(_raw(spark, data_dir))
    places = readers.read_ip_locations(spark, data_dir)
    return _write_and_read(spark, dims.build_dim_location(stg, places, runtime.default_as_of()),
                           "dim_location")


def build_dim_channel_job(spark, data_dir):
    """The channel dimension, stored together with a fact keyed to it."""
    star = star_for(spark, data_dir)
    store = TableStore(spark, f"{runtime.new_run_dir(spark, 'channels')}/star")
    channels = store.new_table(dims.build_dim_channel(star.staging, star.as_of))
    lines = dims.with_channel_key(star.fact, filter_checkouts(star.staging), store.read_files(channels))
    store.publish({"dim_channel": channels, "fact_sales_order": store.new_table(lines, order=["order_timestamp"])}, 0)
    return store.read("dim_channel")


def build_fact_sales_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact, built over staging and dimensions, stored clustered on every call."""
    path = f"{runtime.new_run_dir(spark, 'fact')}/fact_sales_order"
    write_clustered(star_for(spark, data_dir).fact, path, ["order_timestamp"])
    return read_back(spark, path, FACT_SALES_ORDER)


def build_star_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole first build; row count per written table."""
    runtime.configure(spark)
    out_dir = runtime.new_run_dir(spark, "star")
    star = build_star_schema(
        spark,
        readers.read_raw_events(spark, data_dir),
        readers.read_ip_locations(spark, data_dir),
        readers.read_product_names(spark, data_dir),
        out_dir,
        as_of=runtime.default_as_of(),
    )
    return table_counts(star)


# -------------------------------------------------------------------- reports

def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_for(spark, data_dir).fact


def _dim(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return star_for(spark, data_dir).table(name)


def revenue_by_month_job(spark, data_dir):
    return reports.revenue_by_month(_fact(spark, data_dir))


def revenue_by_quarter_job(spark, data_dir):
    return reports.revenue_by_quarter(_fact(spark, data_dir))


def revenue_by_weekday_job(spark, data_dir):
    return reports.revenue_by_weekday(_fact(spark, data_dir))


def revenue_by_hour_job(spark, data_dir):
    return reports.revenue_by_hour(_fact(spark, data_dir))


def weekly_revenue_job(spark, data_dir):
    return reports.weekly_revenue(_fact(spark, data_dir))


def revenue_by_country_job(spark, data_dir):
    return reports.revenue_by_country(_fact(spark, data_dir), _dim(spark, data_dir, "dim_location"))


def orders_by_country_job(spark, data_dir):
    return reports.orders_by_country(_fact(spark, data_dir), _dim(spark, data_dir, "dim_location"))


def top_cities_job(spark, data_dir):
    return reports.top_cities(_fact(spark, data_dir), _dim(spark, data_dir, "dim_location"))


def top_regions_job(spark, data_dir):
    return reports.top_regions(_fact(spark, data_dir), _dim(spark, data_dir, "dim_location"))


def sales_by_device_type_job(spark, data_dir):
    return reports.sales_by_device_type(_fact(spark, data_dir), _dim(spark, data_dir, "dim_device"))


def sales_by_browser_job(spark, data_dir):
    return reports.sales_by_browser(_fact(spark, data_dir), _dim(spark, data_dir, "dim_device"))


def sales_by_os_job(spark, data_dir):
    return reports.sales_by_os(_fact(spark, data_dir), _dim(spark, data_dir, "dim_device"))


def revenue_by_product_job(spark, data_dir):
    return reports.revenue_by_product(_fact(spark, data_dir), _dim(spark, data_dir, "dim_product"))


def top_products_job(spark, data_dir):
    return reports.top_products(_fact(spark, data_dir), _dim(spark, data_dir, "dim_product"))


def total_revenue_job(spark, data_dir):
    return reports.total_revenue(_fact(spark, data_dir))


def total_orders_job(spark, data_dir):
    return reports.total_orders(_fact(spark, data_dir))


def headline_leaders_job(spark, data_dir):
    return reports.headline_leaders(_fact(spark, data_dir), _dim(spark, data_dir, "dim_location"),
                                    _dim(spark, data_dir, "dim_product"))


# ------------------------------------------------------------- checks

def _star_tables(spark, data_dir) -> dict:
    star = star_for(spark, data_dir)
    return {n: star.table(n) for n in ["stg_events", "dim_customer", "dim_device", "dim_store",
                                       "dim_product", "dim_location", "dim_date",
                                       "fact_sales_order"]}


def run_declared_checks_job(spark, data_dir):
    return quality.run_checks(_star_tables(spark, data_dir))


def check_unique_job(spark, data_dir):
    return quality.check_unique(star_for(spark, data_dir).staging, "event_id")


def check_not_null_job(spark, data_dir):
    return quality.check_not_null(_fact(spark, data_dir), "order_quantity")


# Event types the shop's tracker sends, exact text.
ACCEPTED_EVENT_TYPES = [
    "view_product_detail", "select_product_option", "view_landing_page",
    "add_to_cart_action", "view_shopping_cart", "search_box_action",
    "product_detail_recommendation_visible", "back_to_product_action",
    "checkout", "checkout_success",
]


def check_accepted_values_job(spark, data_dir):
    return quality.check_accepted_values(_raw(spark, data_dir), "collection", ACCEPTED_EVENT_TYPES)


def check_relationships_job(spark, data_dir):
    return quality.check_relationships(star_for(spark, data_dir).staging, "product_id",
                                       readers.read_product_names(spark, data_dir), "product_id")


def check_where_job(spark, data_dir):
    return quality.check_where(star_for(spark, data_dir).staging,
                               F.col("event_type") == "checkout_success",
                               quality.check_not_null, "order_timestamp")


def store_failures_job(spark, data_dir):
    failures = quality.check_not_null(_fact(spark, data_dir), "order_quantity")
    path = f"{runtime.new_run_dir(spark, 'failures')}/not_null_fact_sales_order_order_quantity"
    quality.store_failures(failures, path)
    stored = read_back(spark, path)
    return quality.check_summary(stored, "not_null_fact_sales_order_order_quantity")


FRESHNESS_CHECK_TIME = runtime.utc(2026, 7, 1)


def source_freshness_job(spark, data_dir):
    raw = _raw(spark, data_dir)
    return quality.source_freshness(raw, F.timestamp_seconds("time_stamp"), FRESHNESS_CHECK_TIME,
                                    F.col("collection") == "checkout_success")


def enforce_contract_job(spark, data_dir):
    from gemstar.schemas import FACT_SALES_ORDER

    fact = _fact(spark, data_dir)
    checked = quality.enforce_contract(fact, FACT_SALES_ORDER, not_null=["sales_order_key"],
                                       unique=["sales_order_key"])
    return _write_and_read(spark, checked, "fact_contract", FACT_SALES_ORDER)


# ----------------------------------------------------------- analytics

def _lines(spark, data_dir) -> DataFrame:
    return analytics.checkout_lines(star_for(spark, data_dir).staging)


def funnel_conversion_job(spark, data_dir):
    return analytics.funnel_conversion(_raw(spark, data_dir))


def revenue_by_utm_source_job(spark, data_dir):
    return analytics.revenue_by_utm_source(_lines(spark, data_dir))


def top_search_terms_job(spark, data_dir):
    return analytics.top_search_terms(_raw(spark, data_dir))


def customer_rfm_job(spark, data_dir):
    return analytics.customer_rfm(_lines(spark, data_dir))


def basket_pairs_job(spark, data_dir):
    return analytics.basket_pairs(_fact(spark, data_dir))


def order_product_list_job(spark, data_dir):
    return analytics.order_product_list(_fact(spark, data_dir))


def customer_product_sets_job(spark, data_dir):
    return analytics.customer_product_sets(_lines(spark, data_dir))


def customer_order_sequence_job(spark, data_dir):
    return analytics.customer_order_sequence(_lines(spark, data_dir))


def returning_customers_job(spark, data_dir):
    return analytics.returning_customers(_lines(spark, data_dir))


def lapsed_customers_job(spark, data_dir):
    return analytics.lapsed_customers(_lines(spark, data_dir))


def daily_order_spine_job(spark, data_dir):
    return analytics.daily_order_spine(_fact(spark, data_dir))


def customer_tenure_months_job(spark, data_dir):
    return analytics.customer_tenure_months(_lines(spark, data_dir))


def traffic_by_site_section_job(spark, data_dir):
    return analytics.traffic_by_site_section(_raw(spark, data_dir))


def line_md5_keys_job(spark, data_dir):
    return analytics.line_md5_keys(_fact(spark, data_dir))


def payment_method_mix_job(spark, data_dir):
    return analytics.payment_method_mix(_raw(spark, data_dir))


def approx_daily_visitors_job(spark, data_dir):
    return analytics.approx_daily_visitors(_raw(spark, data_dir))


def approx_order_value_quantiles_job(spark, data_dir):
    return analytics.approx_order_value_quantiles(_fact(spark, data_dir))


def device_identity_graph_job(spark, data_dir):
    return analytics.device_identity_graph(_raw(spark, data_dir))


def partition_stats_job(spark, data_dir):
    from gemstar.operators.relational import partition_stats

    return partition_stats(_fact(spark, data_dir), F.to_date("order_timestamp"))


def ingest_raw_events_job(spark, data_dir):
    """Accepted raw rows, stored as the raw events table; rejects go to quarantine."""
    run = runtime.new_run_dir(spark, "ingest")
    accepted, rejected = readers.split_accepted(_raw(spark, data_dir))
    write_table(rejected, f"{run}/quarantine")
    write_table(accepted, f"{run}/raw_events")
    counts = read_back(spark, f"{run}/quarantine").groupBy("reason").count()
    write_table(counts.unionByName(
        read_back(spark, f"{run}/raw_events").agg(F.count(F.lit(1)).alias("count"))
        .select(F.lit("accepted").alias("reason"), "count")), f"{run}/load_counts")
    return read_back(spark, f"{run}/raw_events", readers.DECLARED["raw_events"])


# ------------------------------------------------------------ models

def customer_segments_job(spark, data_dir):
    """Customers clustered into four segments by recency, frequency and units."""
    from gemstar.operators.learning import customer_segments

    return customer_segments(analytics.customer_rfm(_lines(spark, data_dir))).drop("features")


def product_recommendations_job(spark, data_dir):
    """Ten products per customer from purchase and view history (implicit ALS)."""
    from gemstar.operators.learning import product_recommendations

    star = star_for(spark, data_dir)
    return product_recommendations(star.staging, star.table("dim_customer"))


def checkout_propensity_job(spark, data_dir):
    """Sessions scored for their chance of ending in a checkout, with the held-out split."""
    from gemstar.operators.learning import checkout_propensity

    scored, _ = checkout_propensity(_raw(spark, data_dir))
    return scored


def revenue_by_store_job(spark, data_dir):
    """Revenue, orders and units per store (with its domain) and currency."""
    return reports.revenue_by_store(_fact(spark, data_dir), _dim(spark, data_dir, "dim_store"))


def cart_abandonment_job(spark, data_dir):
    """Per day, sessions that added to the cart and how many of them did not buy."""
    return analytics.cart_abandonment(_raw(spark, data_dir))


def product_view_to_buy_job(spark, data_dir):
    """Per product, viewing devices, buying devices and buyers per viewer."""
    return analytics.product_view_to_buy(_raw(spark, data_dir), star_for(spark, data_dir).staging)


def revenue_by_store_country_job(spark, data_dir):
    """Revenue, orders and units per store, buyer country and currency."""
    return reports.revenue_by_store_country(_fact(spark, data_dir),
                                            _dim(spark, data_dir, "dim_store"),
                                            _dim(spark, data_dir, "dim_location"))
