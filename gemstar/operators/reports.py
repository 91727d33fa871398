"""Revenue, order, geography, time and product reports over the star schema.

Definitions shared by every report: revenue is the sum of ``line_total``
(NULLs ignored, NULL when there is none), orders is the number of distinct
non-NULL ``order_id``, units is the sum of ``order_quantity``.  Amounts are
never converted between currencies, so revenue is always grouped by the
line's currency text as well.  Money is summed as doubles, so very large and
very small amounts count.

Time attributes come straight from the UTC order time rather than a join to
the calendar, which keeps lines outside the calendar's range and saves a
join.  Rankings break ties on the grouping key and use a partial top-k
(``orderBy`` + ``limit``), so no task ever sees more than k rows per input
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gemstar.functions.columns import UNKNOWN


def revenue(col: str = "line_total") -> Column:
    return F.sum(F.col(col).cast("double")).alias("revenue")


def orders() -> Column:
    return F.count_distinct(F.col("order_id")).cast("bigint").alias("orders")


def units(col: str = "order_quantity") -> Column:
    return F.sum(F.col(col)).cast("bigint").alias("units")


def with_member(fact: DataFrame, dim: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Attach dimension attributes by surrogate key; a miss reads ``Unknown``."""
    joined = fact.join(dim.select(key, *attrs), key, "left")
    return joined.select(*fact.columns, *[F.coalesce(F.col(a), F.lit(UNKNOWN)).alias(a)
                                          for a in attrs])


def revenue_by_month(fact: DataFrame) -> DataFrame:
    ts = F.col("order_timestamp")
    return (fact.groupBy(F.year(ts).cast("bigint").alias("year_number"),
                         F.month(ts).cast("bigint").alias("month_number"), "currency")
            .agg(revenue(), orders()))


def revenue_by_quarter(fact: DataFrame) -> DataFrame:
    ts = F.col("order_timestamp")
    return (fact.groupBy(F.year(ts).cast("bigint").alias("year_number"),
                         F.quarter(ts).cast("bigint").alias("quarter_number"), "currency")
            .agg(revenue(), orders()))


def revenue_by_weekday(fact: DataFrame) -> DataFrame:
    d = F.to_date(F.col("order_timestamp"))
    return (fact.groupBy(F.dayofweek(d).cast("bigint").alias("day_of_week"),
                         F.date_format(d, "EEEE").alias("day_name"), "currency")
            .agg(revenue(), orders()))


def revenue_by_hour(fact: DataFrame) -> DataFrame:
    return (fact.groupBy(F.hour("order_timestamp").cast("bigint").alias("hour_of_day"), "currency")
            .agg(revenue(), orders()))


def weekly_revenue(fact: DataFrame) -> DataFrame:
    d = F.to_date(F.col("order_timestamp"))
    week = F.date_sub(d, F.dayofweek(d) - 1)
    return fact.groupBy(week.alias("week_start"), "currency").agg(revenue(), orders())


def revenue_by_country(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    rows = with_member(fact, dim_location, "location_key", ["country_name"])
    return rows.groupBy("country_name", "currency").agg(revenue(), orders())


def orders_by_country(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    rows = with_member(fact, dim_location, "location_key", ["country_name"])
    return rows.groupBy("country_name").agg(orders())


def _top(df: DataFrame, k: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based rank."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_name, F.row_number().over(w).cast("bigint"))


def top_cities(fact: DataFrame, dim_location: DataFrame, k: int = 10) -> DataFrame:
    attrs = ["city_name", "region_name", "country_name"]
    rows = with_member(fact, dim_location, "location_key", attrs)
    counted = rows.groupBy(*attrs).agg(orders())
    ranked = _top(counted, k, [F.col("orders").desc()] + [F.col(a).asc() for a in attrs])
    return ranked.select("rank", *attrs, "orders")


def top_regions(fact: DataFrame, dim_location: DataFrame, k: int = 10) -> DataFrame:
    attrs = ["region_name", "country_name"]
    rows = with_member(fact, dim_location, "location_key", attrs)
    counted = rows.groupBy(*attrs).agg(orders())
    ranked = _top(counted, k, [F.col("orders").desc()] + [F.col(a).asc() for a in attrs])
    return ranked.select("rank", *attrs, "orders")


def _device_report(fact: DataFrame, dim_device: DataFrame, attr: str) -> DataFrame:
    rows = with_member(fact, dim_device, "device_key", [attr])
    return rows.groupBy(attr, "currency").agg(orders(), revenue())


def sales_by_device_type(fact: DataFrame, dim_device: DataFrame) -> DataFrame:
    return _device_report(fact, dim_device, "device_type")


def sales_by_browser(fact: DataFrame, dim_device: DataFrame) -> DataFrame:
    return _device_report(fact, dim_device, "browser_name")


def sales_by_os(fact: DataFrame, dim_device: DataFrame) -> DataFrame:
    return _device_report(fact, dim_device, "os_name")


def _product_names(dim_product: DataFrame) -> DataFrame:
    return dim_product.filter(F.col("product_key") != -1).select("product_id", "product_name")


def revenue_by_product(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Aggregate first, then name: the join sees one row per product and currency."""
    agg = fact.groupBy("product_id", "currency").agg(revenue(), units())
    named = agg.join(_product_names(dim_product), "product_id", "left")
    return named.select("product_id",
                        F.coalesce("product_name", F.lit(UNKNOWN)).alias("product_name"),
                        "currency", "revenue", "units")


def top_products(fact: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    """Per currency, the ``k`` products with the highest revenue."""
    agg = (fact.filter(F.col("product_id").isNotNull())
           .groupBy("currency", "product_id").agg(revenue(), units()))
    w = Window.partitionBy("currency").orderBy(F.col("revenue").desc_nulls_last(),
                                               F.col("product_id").asc())
    ranked = agg.withColumn("rank", F.row_number().over(w).cast("bigint")).filter(F.col("rank") <= k)
    named = ranked.join(_product_names(dim_product), "product_id", "left")
    return named.select("currency", "rank", "product_id",
                        F.coalesce("product_name", F.lit(UNKNOWN)).alias("product_name"),
                        "revenue", "units")


def total_revenue(fact: DataFrame) -> DataFrame:
    return fact.groupBy("currency").agg(revenue(), orders(), units())


def total_orders(fact: DataFrame) -> DataFrame:
    return fact.agg(orders(), F.count(F.lit(1)).cast("bigint").alias("lines"))


def headline_leaders(fact: DataFrame, dim_location: DataFrame, dim_product: DataFrame) -> DataFrame:
    """The two countries with most orders and the product with most units."""
    countries = _top(orders_by_country(fact, dim_location), 2,
                     [F.col("orders").desc(), F.col("country_name").asc()])
    country_rows = countries.select(F.lit("country_by_orders").alias("leader_type"), "rank",
                                    F.col("country_name").alias("label"),
                                    F.col("orders").cast("bigint").alias("value"))
    by_units = (fact.filter(F.col("product_id").isNotNull())
                .groupBy("product_id").agg(units()))
    best = _top(by_units, 1, [F.col("units").desc_nulls_last(), F.col("product_id").asc()])
    named = best.join(_product_names(dim_product), "product_id", "left")
    product_rows = named.select(F.lit("product_by_units").alias("leader_type"), "rank",
                                F.coalesce("product_name", F.lit(UNKNOWN)).alias("label"),
                                F.col("units").cast("bigint").alias("value"))
    return country_rows.unionByName(product_rows)


def daily_summary(fact: DataFrame) -> DataFrame:
    """Per UTC order date and currency: revenue, orders and units."""
    return (fact.groupBy(F.to_date("order_timestamp").alias("order_date"), "currency")
            .agg(revenue(), orders(), units()))


# Reference SQL (DuckDB dialect) for each report, over the star tables by name.
_REV = "CAST(sum(CAST(line_total AS DECIMAL(38,6))) AS DOUBLE) AS revenue"
_ORD = "CAST(count(DISTINCT order_id) AS BIGINT) AS orders"
_UNITS = "CAST(sum(order_quantity) AS BIGINT) AS units"
_LOC = ("(SELECT f.*, coalesce(l.country_name, 'Unknown') AS country_name, "
        "coalesce(l.region_name, 'Unknown') AS region_name, "
        "coalesce(l.city_name, 'Unknown') AS city_name FROM fact_sales_order f "
        "LEFT JOIN dim_location l ON l.location_key = f.location_key)")
_DEV = ("(SELECT f.*, coalesce(d.device_type, 'Unknown') AS device_type, "
        "coalesce(d.browser_name, 'Unknown') AS browser_name, "
        "coalesce(d.os_name, 'Unknown') AS os_name FROM fact_sales_order f "
        "LEFT JOIN dim_device d ON d.device_key = f.device_key)")
_NAMES = "(SELECT product_id, product_name FROM dim_product WHERE product_key <> -1)"

REVENUE_BY_MONTH_SQL = f"""
SELECT CAST(year(order_timestamp) AS BIGINT) AS year_number,
       CAST(month(order_timestamp) AS BIGINT) AS month_number, currency, {_REV}, {_ORD}
FROM fact_sales_order GROUP BY 1, 2, 3"""

REVENUE_BY_QUARTER_SQL = f"""
SELECT CAST(year(order_timestamp) AS BIGINT) AS year_number,
       CAST(quarter(order_timestamp) AS BIGINT) AS quarter_number, currency, {_REV}, {_ORD}
FROM fact_sales_order GROUP BY 1, 2, 3"""

REVENUE_BY_WEEKDAY_SQL = f"""
SELECT CAST(dayofweek(order_timestamp) + 1 AS BIGINT) AS day_of_week,
       strftime(order_timestamp, '%A') AS day_name, currency, {_REV}, {_ORD}
FROM fact_sales_order GROUP BY 1, 2, 3"""

REVENUE_BY_HOUR_SQL = f"""
SELECT CAST(hour(order_timestamp) AS BIGINT) AS hour_of_day, currency, {_REV}, {_ORD}
FROM fact_sales_order GROUP BY 1, 2"""

WEEKLY_REVENUE_SQL = f"""
SELECT CAST(order_timestamp AS DATE) - CAST(dayofweek(order_timestamp) AS INTEGER) AS week_start,
       currency, {_REV}, {_ORD}
FROM fact_sales_order GROUP BY 1, 2"""

REVENUE_BY_COUNTRY_SQL = f"SELECT country_name, currency, {_REV}, {_ORD} FROM {_LOC} GROUP BY 1, 2"

ORDERS_BY_COUNTRY_SQL = f"SELECT country_name, {_ORD} FROM {_LOC} GROUP BY 1"

TOP_CITIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY orders DESC, city_name, region_name, country_name) AS BIGINT)
         AS rank, city_name, region_name, country_name, orders
FROM (SELECT city_name, region_name, country_name, {_ORD} FROM {_LOC} GROUP BY 1, 2, 3)
QUALIFY rank <= 10"""

TOP_REGIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY orders DESC, region_name, country_name) AS BIGINT) AS rank,
       region_name, country_name, orders
FROM (SELECT region_name, country_name, {_ORD} FROM {_LOC} GROUP BY 1, 2)
QUALIFY rank <= 10"""

SALES_BY_DEVICE_TYPE_SQL = f"SELECT device_type, currency, {_ORD}, {_REV} FROM {_DEV} GROUP BY 1, 2"
SALES_BY_BROWSER_SQL = f"SELECT browser_name, currency, {_ORD}, {_REV} FROM {_DEV} GROUP BY 1, 2"
SALES_BY_OS_SQL = f"SELECT os_name, currency, {_ORD}, {_REV} FROM {_DEV} GROUP BY 1, 2"

REVENUE_BY_PRODUCT_SQL = f"""
SELECT a.product_id, coalesce(n.product_name, 'Unknown') AS product_name, a.currency,
       a.revenue, a.units
FROM (SELECT product_id, currency, {_REV}, {_UNITS} FROM fact_sales_order GROUP BY 1, 2) a
LEFT JOIN {_NAMES} n ON n.product_id = a.product_id"""

TOP_PRODUCTS_SQL = f"""
SELECT a.currency, a.rank, a.product_id, coalesce(n.product_name, 'Unknown') AS product_name,
       a.revenue, a.units
FROM (SELECT currency, product_id, revenue, units,
             CAST(row_number() OVER (PARTITION BY currency
                  ORDER BY revenue DESC NULLS LAST, product_id) AS BIGINT) AS rank
      FROM (SELECT currency, product_id, {_REV}, {_UNITS} FROM fact_sales_order
            WHERE product_id IS NOT NULL GROUP BY 1, 2)
      QUALIFY rank <= 10) a
LEFT JOIN {_NAMES} n ON n.product_id = a.product_id"""

TOTAL_REVENUE_SQL = f"SELECT currency, {_REV}, {_ORD}, {_UNITS} FROM fact_sales_order GROUP BY 1"

TOTAL_ORDERS_SQL = f"SELECT {_ORD}, CAST(count(*) AS BIGINT) AS lines FROM fact_sales_order"

HEADLINE_LEADERS_SQL = f"""
SELECT 'country_by_orders' AS leader_type,
       CAST(row_number() OVER (ORDER BY orders DESC, country_name) AS BIGINT) AS rank,
       country_name AS label, orders AS value
FROM (SELECT country_name, {_ORD} FROM {_LOC} GROUP BY 1) QUALIFY rank <= 2
UNION ALL
SELECT 'product_by_units', 1, coalesce(n.product_name, 'Unknown'), u.units
FROM (SELECT product_id, {_UNITS} FROM fact_sales_order WHERE product_id IS NOT NULL
      GROUP BY 1 ORDER BY units DESC NULLS LAST, product_id LIMIT 1) u
LEFT JOIN {_NAMES} n ON n.product_id = u.product_id"""


def revenue_by_store(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Revenue and orders per store and currency; lines without a store read ``Unknown``."""
    stores = dim_store.select("store_key", "store_id", "store_domain")
    joined = fact.join(stores, "store_key", "left")
    return (joined.groupBy(F.coalesce("store_id", F.lit(UNKNOWN)).alias("store_id"),
                           F.coalesce("store_domain", F.lit(UNKNOWN)).alias("store_domain"),
                           "currency")
            .agg(revenue(), orders(), units()))


REVENUE_BY_STORE_SQL = f"""
SELECT coalesce(s.store_id, 'Unknown') AS store_id,
       coalesce(s.store_domain, 'Unknown') AS store_domain, f.currency,
       CAST(sum(CAST(f.line_total AS DECIMAL(38,6))) AS DOUBLE) AS revenue,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders,
       CAST(sum(f.order_quantity) AS BIGINT) AS units
FROM fact_sales_order f LEFT JOIN dim_store s ON s.store_key = f.store_key
GROUP BY 1, 2, 3"""


def revenue_by_store_country(fact: DataFrame, dim_store: DataFrame,
                             dim_location: DataFrame) -> DataFrame:
    """Revenue, orders and units per store, buyer country and currency."""
    rows = with_member(with_member(fact, dim_store, "store_key", ["store_id"]),
                        dim_location, "location_key", ["country_name"])
    return rows.groupBy("store_id", "country_name", "currency").agg(revenue(), orders(), units())


REVENUE_BY_STORE_COUNTRY_SQL = f"""
SELECT coalesce(s.store_id, 'Unknown') AS store_id,
       coalesce(l.country_name, 'Unknown') AS country_name, f.currency,
       CAST(sum(CAST(f.line_total AS DECIMAL(38,6))) AS DOUBLE) AS revenue,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders,
       CAST(sum(f.order_quantity) AS BIGINT) AS units
FROM fact_sales_order f
LEFT JOIN dim_store s ON s.store_key = f.store_key
LEFT JOIN dim_location l ON l.location_key = f.location_key
GROUP BY 1, 2, 3"""
