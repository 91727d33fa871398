"""Orders and what they say about customers, prices and product lines."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemstar.functions.columns import line_total, normalize_price, present
from gemstar.operators.staging import CHECKOUT_SUCCESS, stage_events


def build_fact_orders(fact: DataFrame) -> DataFrame:
    """One row per order id, from the lines of its earliest event.

    A checkout that fires again is a further event with the same order; it
    only adds to ``repeat_events``.  Lines are summed per event first, so an
    order with very many events is still combined before the shuffle.
    ``currency`` and ``order_total`` are NULL where lines disagree on currency.
    """
    keys = ["customer_key", "device_key", "store_key", "location_key"]
    events = fact.filter(F.col("order_id").isNotNull()).groupBy("order_id", "event_id", "order_timestamp", *keys).agg(
        F.count("*").alias("lines"), F.coalesce(F.sum("order_quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.min("currency").alias("low"), F.max("currency").alias("high"), F.sum("line_total").alias("total"))
    earliest = F.struct(F.col("order_timestamp").isNull(), "order_timestamp", F.col("event_id").isNull(), "event_id")
    orders = events.groupBy("order_id").agg(
        F.min_by(F.struct("event_id", "order_timestamp", *keys, "lines", "units", "low", "high", "total"), earliest)
        .alias("first"), (F.count("*") - 1).alias("repeat_events"))
    one = F.col("low") == F.col("high")
    return orders.select("order_id", "first.*", "repeat_events").select(
        "order_id", "event_id", "order_timestamp", *keys, F.when(one, F.col("low")).alias("currency"), "lines",
        "units", F.when(one | F.col("low").isNull(), F.col("total")).alias("order_total"), "repeat_events")


def customer_cohorts(checkouts: DataFrame, start: _dt.date = _dt.date(2025, 1, 1),
                     end: _dt.date = _dt.date(2026, 7, 1)) -> DataFrame:
    """How many customers of each first-order month order again in each later month.

    ``checkouts`` are staging rows of successful checkouts; those in
    ``[start, end)`` count.  Months without orders are listed too.
    """
    time = F.col("order_timestamp")
    months = (checkouts.filter(present(F.col("customer_id")) & F.col("order_id").isNotNull()
                               & (time >= F.lit(start).cast("timestamp")) & (time < F.lit(end).cast("timestamp")))
              .select("customer_id", F.trunc(time, "month").alias("month")).distinct())
    active = (months.groupBy("customer_id").agg(F.collect_set("month").alias("months"))
              .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
              .groupBy("cohort_month", "month").agg(F.count("*").alias("active")))
    last = F.lit(end) - F.expr("INTERVAL 1 DAY")
    spine = (active.filter("month = cohort_month").select(
        F.col("cohort_month"), F.col("active").alias("cohort_size"), F.explode(F.sequence(
            "cohort_month", F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))).alias("month")))
    found = F.coalesce("active", F.lit(0))
    return spine.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("bigint").alias("months_since"),
        "cohort_size", found.alias("active_customers"), (found / F.col("cohort_size")).alias("retention"))


def restated_revenue(raw: DataFrame) -> DataFrame:
    """Revenue per currency as staged, and with every price's true decimal separator."""
    lines = stage_events(raw.filter(F.col("collection") == CHECKOUT_SUCCESS), keep_price_text=True)
    price = normalize_price(F.col("price_text"), "locale_aware")
    return lines.select("currency", "quantity", "unit_price", price.alias("restated")).groupBy("currency").agg(
        F.count("*").alias("lines"), F.count_if(~F.col("restated").eqNullSafe(F.col("unit_price"))).alias("changed_lines"),
        F.sum(line_total(F.col("quantity"), F.col("unit_price"))).alias("revenue"),
        F.sum(line_total(F.col("quantity"), F.col("restated"))).alias("restated_revenue"))


def revenue_by_product_line(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Lines, units and revenue per collection and status that a product had when it was sold."""
    version = history.select(F.col("product_id").alias("of"), "collection_name", "status", "valid_from", "valid_to")
    valid = ((F.col("product_id") == F.col("of")) & (F.col("valid_from") <= F.col("order_timestamp"))
             & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("order_timestamp"))))
    return fact.join(version, valid, "left").groupBy("collection_name", "status", "currency").agg(
        F.count("*").alias("lines"), F.coalesce(F.sum("order_quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.sum("line_total").alias("revenue"))


# Reference SQL (DuckDB dialect) over the star tables by name.
FACT_ORDERS_SQL = """
WITH numbered AS (SELECT *, dense_rank() OVER (PARTITION BY order_id
                                               ORDER BY order_timestamp NULLS LAST, event_id) AS event_number
                  FROM fact_sales_order WHERE order_id IS NOT NULL)
SELECT order_id, any_value(event_id) FILTER (f), any_value(order_timestamp) FILTER (f),
       any_value(customer_key) FILTER (f), any_value(device_key) FILTER (f), any_value(store_key) FILTER (f),
       any_value(location_key) FILTER (f),
       CASE WHEN count(DISTINCT currency) FILTER (f) = 1 THEN max(currency) FILTER (f) END, count(*) FILTER (f),
       CAST(coalesce(sum(order_quantity) FILTER (f), 0) AS BIGINT),
       CASE WHEN count(DISTINCT currency) FILTER (f) < 2 THEN sum(line_total) FILTER (f) END,
       count(DISTINCT event_id) - 1
FROM (SELECT *, event_number = 1 AS f FROM numbered) GROUP BY order_id"""

CUSTOMER_COHORTS_SQL = """
WITH lines AS (SELECT customer_id, CAST(date_trunc('month', order_timestamp) AS DATE) AS month
               FROM stg_events WHERE event_type = 'checkout_success' AND customer_id <> '' AND order_id IS NOT NULL
                 AND order_timestamp >= TIMESTAMP '2025-01-01' AND order_timestamp < TIMESTAMP '2026-07-01'),
firsts AS (SELECT customer_id, min(month) AS cohort FROM lines GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS size FROM firsts GROUP BY 1),
months AS (SELECT CAST(range AS DATE) AS month FROM range(DATE '2025-01-01', DATE '2026-07-01', INTERVAL 1 MONTH))
SELECT s.cohort, date_diff('month', s.cohort, m.month), size, count(DISTINCT l.customer_id),
       count(DISTINCT l.customer_id) / size
FROM sizes s JOIN months m ON m.month >= s.cohort JOIN firsts f ON f.cohort = s.cohort
LEFT JOIN lines l ON l.customer_id = f.customer_id AND l.month = m.month
GROUP BY s.cohort, m.month, size"""
