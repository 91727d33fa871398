"""Reference SQL (DuckDB dialect) per query, over views named as the input
tables.  Each statement rebuilds what it needs from the raw views, so it is an
independent statement of the query's rules, used to test the Spark jobs."""

from __future__ import annotations

from gemstar.operators import analytics, quality, reports
from gemstar.plans.star import star_sql

# Report name -> final SELECT over the star tables.
STAR_REPORTS = {
    "revenue_by_month": reports.REVENUE_BY_MONTH_SQL,
    "revenue_by_quarter": reports.REVENUE_BY_QUARTER_SQL,
    "revenue_by_weekday": reports.REVENUE_BY_WEEKDAY_SQL,
    "revenue_by_hour": reports.REVENUE_BY_HOUR_SQL,
    "weekly_revenue": reports.WEEKLY_REVENUE_SQL,
    "revenue_by_country": reports.REVENUE_BY_COUNTRY_SQL,
    "orders_by_country": reports.ORDERS_BY_COUNTRY_SQL,
    "top_cities": reports.TOP_CITIES_SQL,
    "top_regions": reports.TOP_REGIONS_SQL,
    "sales_by_device_type": reports.SALES_BY_DEVICE_TYPE_SQL,
    "sales_by_browser": reports.SALES_BY_BROWSER_SQL,
    "sales_by_os": reports.SALES_BY_OS_SQL,
    "revenue_by_product": reports.REVENUE_BY_PRODUCT_SQL,
    "top_products": reports.TOP_PRODUCTS_SQL,
    "total_revenue": reports.TOTAL_REVENUE_SQL,
    "total_orders": reports.TOTAL_ORDERS_SQL,
    "headline_leaders": reports.HEADLINE_LEADERS_SQL,
    "revenue_by_store": reports.REVENUE_BY_STORE_SQL,
    "revenue_by_store_country": reports.REVENUE_BY_STORE_COUNTRY_SQL,
    "product_view_to_buy": analytics.PRODUCT_VIEW_TO_BUY_SQL,
    "build_fact_sales_order": "SELECT * FROM fact_sales_order",
    "stage_events": "SELECT * FROM stg_events",
    "build_dim_customer": "SELECT * FROM dim_customer",
    "build_dim_device": "SELECT * FROM dim_device",
    "build_dim_store": "SELECT * FROM dim_store",
    "check_unique": quality.CHECK_UNIQUE_EVENT_ID_SQL,
    "check_not_null": quality.CHECK_NOT_NULL_QUANTITY_SQL,
    "check_relationships": quality.CHECK_RELATIONSHIPS_PRODUCT_SQL,
    "check_where": quality.CHECK_WHERE_CHECKOUT_TIME_SQL,
    "store_failures": quality.STORE_FAILURES_SUMMARY_SQL,
    "enforce_contract": "SELECT * FROM fact_sales_order",
    "run_declared_checks": quality.declared_checks_sql(),
    "revenue_by_utm_source": analytics.REVENUE_BY_UTM_SOURCE_SQL,
    "customer_rfm": analytics.CUSTOMER_RFM_SQL,
    "returning_customers": analytics.RETURNING_CUSTOMERS_SQL,
    "lapsed_customers": analytics.LAPSED_CUSTOMERS_SQL,
    "customer_tenure_months": analytics.CUSTOMER_TENURE_MONTHS_SQL,
    "customer_product_sets": analytics.CUSTOMER_PRODUCT_SETS_SQL,
    "customer_order_sequence": analytics.CUSTOMER_ORDER_SEQUENCE_SQL,
    "order_product_list": analytics.ORDER_PRODUCT_LIST_SQL,
    "basket_pairs": analytics.BASKET_PAIRS_SQL,
    "daily_order_spine": analytics.DAILY_ORDER_SPINE_SQL,
    "line_md5_keys": analytics.LINE_MD5_KEYS_SQL,
    "partition_stats": analytics.PARTITION_STATS_SQL,
}

# Queries over the raw events alone.
RAW_QUERIES = {
    "check_accepted_values": None,
    "source_freshness": """
SELECT make_timestamp(max(time_stamp) * 1000000) AS max_loaded_at,
       TIMESTAMP '2026-07-01 00:00:00' AS snapshotted_at
FROM raw_events WHERE collection = 'checkout_success'""",
    "funnel_conversion": analytics.FUNNEL_CONVERSION_SQL,
    "top_search_terms": analytics.TOP_SEARCH_TERMS_SQL,
    "traffic_by_site_section": analytics.TRAFFIC_BY_SITE_SECTION_SQL,
    "payment_method_mix": analytics.PAYMENT_METHOD_MIX_SQL,
    "cart_abandonment": analytics.CART_ABANDONMENT_SQL,
    "ingest_raw_events": """
SELECT * FROM raw_events WHERE _id IS NOT NULL AND _id <> '' AND time_stamp IS NOT NULL""",
}


def _accepted_values_sql() -> str:
    from gemstar.plans.jobs import ACCEPTED_EVENT_TYPES

    listed = ", ".join(f"'{v}'" for v in ACCEPTED_EVENT_TYPES)
    return (f"SELECT collection AS value_field, CAST(count(*) AS BIGINT) AS n_records "
            f"FROM raw_events WHERE collection IS NOT NULL AND collection NOT IN ({listed}) "
            f"GROUP BY 1")


def load_queries() -> dict[str, str]:
    """Load and layout queries: those over the star get the star's statements,
    and the fact loads also the later delivery's staging and refreshed
    dimensions."""
    from gemstar.plans import load_jobs as L

    extra = L.load_extra_sql()
    over_load = {
        "load_fact_incremental": L.LOADED_FACT_SQL,
        "resume_fact_load": L.LOADED_FACT_SQL,
        "stream_fact_load": L.LOADED_FACT_SQL,
        "microbatch_fact_load": L.MICROBATCH_FACT_SQL,
        "refresh_summary": L.REFRESH_SUMMARY_SQL,
        "correct_order_lines": L.CORRECT_ORDER_LINES_SQL,
        "build_sales_cube": L.BUILD_SALES_CUBE_SQL,
        "refresh_dim_customer": L.REFRESH_DIM_CUSTOMER_SQL,
        "refresh_dim_product": L.REFRESH_DIM_PRODUCT_SQL,
        "reconcile_tables": L.RECONCILE_TABLES_SQL,
        "load_after_high_water": L.LOAD_AFTER_HIGH_WATER_SQL,
    }
    over_star = {
        "write_clustered_fact": "SELECT * FROM fact_sales_order",
        "write_fact_by_day": L.WRITE_FACT_BY_DAY_SQL,
        "write_range_partitioned": L.WRITE_RANGE_PARTITIONED_SQL,
        "write_ingestion_partitioned": L.WRITE_INGESTION_PARTITIONED_SQL,
    }
    over_raw = {
        "merge_upsert_events": L.MERGE_UPSERT_EVENTS_SQL,
        "merge_selected_columns": L.MERGE_SELECTED_COLUMNS_SQL,
        "merge_with_predicates": L.MERGE_WITH_PREDICATES_SQL,
        "delete_insert": L.DELETE_INSERT_SQL,
        "append_rows": L.APPEND_ROWS_SQL,
        "copy_tables": L.APPEND_ROWS_SQL,
        "load_fixed_schema": L.APPEND_ROWS_SQL,
        "overwrite_static_partitions": L.OVERWRITE_STATIC_PARTITIONS_SQL,
        "overwrite_dynamic_partitions": L.OVERWRITE_DYNAMIC_PARTITIONS_SQL,
        "load_append_new_columns": L.LOAD_APPEND_NEW_COLUMNS_SQL,
        "sync_event_schema": L.SYNC_EVENT_SCHEMA_SQL,
        "scan_by_pattern": L.SCAN_BY_PATTERN_SQL,
        "scan_date_shards": L.SCAN_DATE_SHARDS_SQL,
        "clone_table": "SELECT * FROM product_names_raw",
        "seed_csv_lookup": L.SEED_CSV_LOOKUP_SQL,
    }
    out = {n: star_sql(sql, extra) for n, sql in over_load.items()}
    out.update({n: star_sql(sql) for n, sql in over_star.items()})
    out.update(over_raw)
    return out


STAR_TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in ["stg_events", "dim_customer", "dim_device", "dim_store", "dim_product",
              "dim_location", "dim_date", "fact_sales_order"])


def reference_sql() -> dict[str, str]:
    out = {name: star_sql(sql) for name, sql in STAR_REPORTS.items()}
    out["build_star_schema"] = star_sql(STAR_TABLE_COUNTS_SQL)
    for name, sql in RAW_QUERIES.items():
        out[name] = sql if sql is not None else _accepted_values_sql()
    out.update(load_queries())
    from gemstar.plans.history_jobs import HISTORY_SQL

    out.update(HISTORY_SQL)
    out["rebuild_product_history"] = HISTORY_SQL["snapshot_products_tombstones"]
    out["write_fact_by_time_and_product"] = star_sql("SELECT * FROM fact_sales_order")
    out.update(stream_sql())
    return out


def stream_sql() -> dict[str, str]:
    from gemstar.plans import stream_jobs

    return {
        "stream_dedupe_events": stream_jobs.STREAM_DEDUPE_EVENTS_SQL,
        "stream_revenue_by_hour": star_sql(stream_jobs.STREAM_REVENUE_BY_HOUR_SQL),
        "stream_sessions": stream_jobs.STREAM_SESSIONS_SQL,
    }
