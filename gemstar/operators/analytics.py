"""Behavioural analytics over raw events and order lines.

Shared patterns: every distinct count is preceded by a distinct on the
counted key (partial aggregation removes a hot device's or customer's repeats
map-side); per-group lists are built from pre-aggregated ``(group, value,
count)`` rows so their size is bounded by distinct values, not by rows;
sessions are cut per (device, time bucket) so one very busy device is spread
over many tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gemstar.functions.columns import line_total, present
from gemstar.operators.relational import ordinal_in_group
from gemstar.operators.reports import orders as orders_agg
from gemstar.operators.reports import revenue as revenue_agg
from gemstar.operators.staging import CHECKOUT_SUCCESS
from gemstar.runtime import cut_lineage

VIEW_PRODUCT = "view_product_detail"
ADD_TO_CART = "add_to_cart_action"
SESSION_GAP_SECONDS = 1800


def event_day(ts_seconds: Column) -> Column:
    return F.to_date(F.timestamp_seconds(ts_seconds))


# ----------------------------------------------------------------- traffic

def funnel_conversion(raw: DataFrame) -> DataFrame:
    """Per day: distinct devices that viewed a product, added to cart and bought."""
    steps = {VIEW_PRODUCT: "viewers", ADD_TO_CART: "adders", CHECKOUT_SUCCESS: "buyers"}
    touched = (raw.filter(F.col("time_stamp").isNotNull() & present(F.col("device_id"))
                          & F.col("collection").isin(list(steps)))
               .select(event_day(F.col("time_stamp")).alias("event_date"), "device_id", "collection")
               .distinct())
    counts = touched.groupBy("event_date").agg(*[
        F.count_if(F.col("collection") == step).cast("bigint").alias(name)
        for step, name in steps.items()])
    return counts.withColumn(
        "view_to_buy",
        F.when(F.col("viewers") > 0, F.col("buyers") / F.col("viewers")))


def normalize_term(c: Column) -> Column:
    """Trim outer white space, collapse inner runs to one space, lower-case."""
    trimmed = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"(?U)\s+", " "))


def top_search_terms(raw: DataFrame, k: int = 20) -> DataFrame:
    terms = raw.select(normalize_term(F.col("key_search")).alias("term")).filter(
        F.col("term").isNotNull() & (F.col("term") != ""))
    counted = terms.groupBy("term").agg(F.count(F.lit(1)).cast("bigint").alias("searches"))
    order = [F.col("searches").desc(), F.col("term").asc()]
    top = counted.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
                      "term", "searches")


PRODUCT_PAGE = r"-[0-9]+\.html$"


def page_parts(url: Column) -> dict[str, Column]:
    """Host, language and section of a page address, query removed."""
    path = F.substring_index(url, "?", 1)
    parts = F.split(path, "/")

    def part(n):
        v = F.try_element_at(parts, F.lit(n))
        return F.when(v != "", v)

    return {"path": path, "host": part(3), "language": part(4), "section": part(5)}


def traffic_by_site_section(raw: DataFrame) -> DataFrame:
    p = page_parts(F.col("current_url"))
    rows = raw.select(p["host"].alias("host"), p["language"].alias("language"),
                      p["section"].alias("section"),
                      p["path"].rlike(PRODUCT_PAGE).alias("_product"),
                      F.length("current_url").alias("_len"))
    return rows.groupBy("host", "language", "section").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_if("_product").cast("bigint").alias("product_pages"),
        F.max("_len").cast("bigint").alias("max_url_length"))


def payment_method_mix(raw: DataFrame) -> DataFrame:
    rows = (raw.filter(F.col("collection") == CHECKOUT_SUCCESS)
            .select("_id", "order_id", F.col("is_paypal").cast("string").alias("paypal"))
            .distinct())
    return rows.groupBy("paypal").agg(
        F.count_distinct("_id").cast("bigint").alias("checkouts"),
        F.count_distinct("order_id").cast("bigint").alias("orders"))


def approx_daily_visitors(raw: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct devices per UTC day.

    Uses mergeable HyperLogLog sketches (Apache DataSketches): small days are
    kept as exact coupon lists, and with ``lg_config_k=14`` the relative
    standard error of large days is about 0.8%.  Sketches combine map-side,
    so a busy day costs one fixed-size sketch per task.
    """
    rows = raw.filter(F.col("time_stamp").isNotNull() & present(F.col("device_id")))
    return rows.groupBy(event_day(F.col("time_stamp")).alias("event_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("device_id", lg_config_k))
        .cast("bigint").alias("visitors"))


# ------------------------------------------------------------ order lines

def checkout_lines(stg: DataFrame) -> DataFrame:
    """Staging rows of successful checkouts with their line totals.

    These are exactly the fact's lines, with the event-level attributes
    (customer id, campaign) that the fact keys away.
    """
    return (stg.filter(F.col("event_type") == CHECKOUT_SUCCESS)
            .withColumn("line_total", line_total(F.col("quantity"), F.col("unit_price")))
            .withColumnRenamed("quantity", "order_quantity"))


def revenue_by_utm_source(lines: DataFrame) -> DataFrame:
    return lines.groupBy("utm_source", "utm_medium", "currency").agg(revenue_agg(), orders_agg())


def customer_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(present(F.col("customer_id")))


def customer_rfm(lines: DataFrame, as_of: _dt.date = _dt.date(2026, 7, 1)) -> DataFrame:
    timed = customer_lines(lines).filter(F.col("order_timestamp").isNotNull())
    per = timed.groupBy("customer_id").agg(
        F.max("order_timestamp").alias("last_order_at"),
        F.count_distinct("order_id").cast("bigint").alias("frequency"),
        F.coalesce(F.sum("order_quantity"), F.lit(0)).cast("bigint").alias("units"))
    return per.select(
        "customer_id", "last_order_at",
        F.datediff(F.lit(as_of), F.to_date("last_order_at")).cast("bigint").alias("recency_days"),
        "frequency", "units")


def customer_years(lines: DataFrame) -> DataFrame:
    return customer_lines(lines).groupBy("customer_id").agg(
        F.bool_or(F.year("order_timestamp") == 2025).alias("in_2025"),
        F.bool_or(F.year("order_timestamp") == 2026).alias("in_2026"))


def returning_customers(lines: DataFrame) -> DataFrame:
    y = customer_years(lines)
    return y.filter(F.col("in_2025") & F.col("in_2026")).select("customer_id")


def lapsed_customers(lines: DataFrame) -> DataFrame:
    y = customer_years(lines)
    return y.filter(F.col("in_2025") & ~F.coalesce(F.col("in_2026"), F.lit(False))).select("customer_id")


def customer_tenure_months(lines: DataFrame) -> DataFrame:
    timed = customer_lines(lines).filter(F.col("order_timestamp").isNotNull())
    per = timed.groupBy("customer_id").agg(
        F.to_date(F.min("order_timestamp")).alias("first_order_date"),
        F.to_date(F.max("order_timestamp")).alias("last_order_date"))
    months = ((F.year("last_order_date") - F.year("first_order_date")) * 12
              + F.month("last_order_date") - F.month("first_order_date"))
    return per.withColumn("months_between", months.cast("bigint"))


def customer_product_sets(lines: DataFrame) -> DataFrame:
    rows = customer_lines(lines).select("customer_id", "product_id").distinct()
    return rows.groupBy("customer_id").agg(
        F.array_sort(F.collect_list("product_id")).alias("products"))


def customer_order_sequence(lines: DataFrame) -> DataFrame:
    per_order = (customer_lines(lines).filter(F.col("order_id").isNotNull())
                 .groupBy("customer_id", "order_id")
                 .agg(F.min("order_timestamp").alias("order_time")))
    numbered = ordinal_in_group(per_order, ["customer_id"],
                                [F.col("order_time").asc_nulls_last(), F.col("order_id").asc()],
                                "order_seq")
    return numbered.select("customer_id", "order_id", "order_time", "order_seq")


def order_product_list(fact: DataFrame) -> DataFrame:
    """Each order's product ids as ascending text, repeats kept.

    Lines are first counted per (order, product), so the list is assembled
    from at most one entry per distinct product of the order.
    """
    orders = fact.filter(F.col("order_id").isNotNull())
    line_counts = orders.groupBy("order_id").agg(F.count(F.lit(1)).cast("bigint").alias("line_count"))
    per_product = (orders.filter(F.col("product_id").isNotNull())
                   .groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("n")))
    lists = per_product.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct("product_id", "n"))).alias("_p"))
    text = F.array_join(F.flatten(F.transform(
        "_p", lambda x: F.array_repeat(x["product_id"].cast("string"), x["n"].cast("int")))), ",")
    return (line_counts.join(lists.select("order_id", text.alias("product_list")), "order_id", "left")
            .select("order_id", "product_list", "line_count"))


def basket_pairs(fact: DataFrame, min_orders: int = 2, heavy_products: int = 1000) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders.

    Products in fewer than ``min_orders`` orders are dropped first, since no
    pair with them can qualify.  Orders with at most ``heavy_products``
    distinct products enumerate their pairs (a < b, bounded per order);
    pair counts are combined map-side.  Heavy orders never enumerate their
    own pairs: they add to the light orders' candidate pairs through
    membership joins, and contribute new pairs only where two heavy orders
    share both products, and every such pair is already in the answer.
    """
    items = (fact.filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
             .select("order_id", "product_id").distinct())
    frequent = (items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") >= min_orders).select("product_id"))
    kept = items.join(frequent, "product_id", "left_semi")
    sizes = kept.groupBy("order_id").agg(F.count(F.lit(1)).alias("_size"))
    heavy_orders = sizes.filter(F.col("_size") > heavy_products).select("order_id")
    light = kept.join(heavy_orders, "order_id", "left_anti")
    heavy = kept.join(heavy_orders, "order_id", "left_semi").select(
        F.col("order_id").alias("h"), "product_id")

    a = light.select("order_id", F.col("product_id").alias("product_a"))
    b = light.select("order_id", F.col("product_id").alias("product_b"))
    light_pairs = (a.join(b, "order_id").filter(F.col("product_a") < F.col("product_b"))
                   .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("_light")))
    if not heavy_orders.limit(1).collect():
        return light_pairs.select("product_a", "product_b",
                                  F.col("_light").cast("bigint").alias("orders")).filter(
            F.col("orders") >= min_orders)

    # Pairs that two heavy orders share; each is bought together at least twice.
    x = heavy.select(F.col("h").alias("h1"), "product_id")
    y = heavy.select(F.col("h").alias("h2"), "product_id")
    shared = x.join(y, "product_id").filter(F.col("h1") < F.col("h2"))
    sa = shared.select("h1", "h2", F.col("product_id").alias("product_a"))
    sb = shared.select("h1", "h2", F.col("product_id").alias("product_b"))
    heavy_pairs = (sa.join(sb, ["h1", "h2"]).filter(F.col("product_a") < F.col("product_b"))
                   .select("product_a", "product_b").distinct())

    candidates = (light_pairs.select("product_a", "product_b").unionByName(heavy_pairs)
                  .distinct())
    ha = heavy.select("h", F.col("product_id").alias("product_a"))
    hb = heavy.select("h", F.col("product_id").alias("product_b"))
    in_heavy = (candidates.join(ha, "product_a").join(hb, ["h", "product_b"])
                .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("_heavy")))
    counted = (candidates.join(light_pairs, ["product_a", "product_b"], "left")
               .join(in_heavy, ["product_a", "product_b"], "left")
               .select("product_a", "product_b",
                       (F.coalesce("_light", F.lit(0)) + F.coalesce("_heavy", F.lit(0)))
                       .cast("bigint").alias("orders")))
    return counted.filter(F.col("orders") >= min_orders)


def daily_order_spine(fact: DataFrame, start: _dt.date = _dt.date(2025, 1, 1),
                      end: _dt.date = _dt.date(2026, 7, 1)) -> DataFrame:
    """Orders, units and lines for every day in ``[start, end)``, empty days as zero."""
    spark = fact.sparkSession
    days = spark.range(0, (end - start).days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("order_date"))
    per_day = fact.groupBy(F.to_date("order_timestamp").alias("order_date")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("order_quantity").alias("units"),
        F.count(F.lit(1)).alias("lines"))
    joined = days.join(per_day, "order_date", "left")
    return joined.select("order_date",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                           for c in ("orders", "units", "lines")])


def line_md5_keys(fact: DataFrame) -> DataFrame:
    return fact.select("event_id", "product_id", F.md5(
        F.concat(F.col("event_id"), F.col("product_id").cast("string"))).alias("line_md5"))


def order_values(fact: DataFrame) -> DataFrame:
    """Per (currency, order): the sum of its line totals; orders with no total dropped."""
    return (fact.filter(F.col("order_id").isNotNull() & F.col("line_total").isNotNull())
            .groupBy("currency", "order_id")
            .agg(F.sum(F.col("line_total").cast("double")).alias("value")))


def approx_order_value_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of order value per currency (rank error 1/accuracy)."""
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (order_values(fact).groupBy("currency")
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders"), q.alias("_q"))
            .select("currency", "orders", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


# ---------------------------------------------------------------- sessions

def sessionize(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
               bucket_seconds: int = 3600) -> DataFrame:
    """Assign each event the start of its device session.

    ``events`` holds ``device_id``, ``ts`` (Unix seconds) and ``_id``, one row
    per event.  A session continues while the gap to the device's previous
    event is at most ``gap_seconds``.  Windows run per (device, time bucket)
    so a hot device is split across tasks; the previous event and the running
    session start are carried across buckets through per-bucket summaries,
    whose size per device is bounded by the time span, not the event count.
    Returns ``events`` with ``session_start`` (Unix seconds).
    """
    ev = events.withColumn("_b", F.floor(F.col("ts") / bucket_seconds))
    in_bucket = Window.partitionBy("device_id", "_b").orderBy("ts", "_id")
    per_bucket = Window.partitionBy("device_id").orderBy("_b")

    buckets = ev.groupBy("device_id", "_b").agg(F.max("ts").alias("_last_ts"))
    buckets = buckets.withColumn("_prev_bucket_ts", F.lag("_last_ts").over(per_bucket))
    ev = ev.join(buckets.select("device_id", "_b", "_prev_bucket_ts"), ["device_id", "_b"])
    prev = F.coalesce(F.lag("ts").over(in_bucket), F.col("_prev_bucket_ts"))
    ev = ev.withColumn("_start", F.when(prev.isNull() | ((F.col("ts") - prev) > gap_seconds),
                                        F.col("ts")))
    ev = ev.withColumn("_open", F.max("_start").over(
        in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    starts = ev.groupBy("device_id", "_b").agg(F.max("_start").alias("_bucket_start"))
    starts = starts.withColumn("_carried", F.last("_bucket_start", ignorenulls=True).over(
        per_bucket.rowsBetween(Window.unboundedPreceding, -1)))
    ev = ev.join(starts.select("device_id", "_b", "_carried"), ["device_id", "_b"])
    return ev.withColumn("session_start", F.coalesce("_open", "_carried")).drop(
        "_b", "_prev_bucket_ts", "_start", "_open", "_carried")


def session_events(raw: DataFrame) -> DataFrame:
    """One row per event id with a usable device and time.

    Rows sharing an id are delivered copies, so a distinct over the few
    selected columns keeps one per id (a hash aggregate, combined map-side).
    """
    return (raw.filter(F.col("time_stamp").isNotNull() & present(F.col("device_id"))
                       & F.col("_id").isNotNull())
            .select("_id", "device_id", F.col("time_stamp").alias("ts"), "collection")
            .distinct())


def sessions(raw: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Device sessions: start, end, distinct events and whether one was a checkout."""
    tagged = sessionize(session_events(raw), gap_seconds)
    return tagged.groupBy("device_id", "session_start").agg(
        F.max("ts").alias("_end"),
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.bool_or(F.col("collection") == CHECKOUT_SUCCESS).alias("has_checkout"),
    ).select("device_id", F.timestamp_seconds("session_start").alias("session_start"),
             F.timestamp_seconds("_end").alias("session_end"), "events", "has_checkout")


# ------------------------------------------------------------ identity graph

def device_identity_graph(raw: DataFrame) -> DataFrame:
    """Connected components of devices linked through shared customer ids.

    Each device carries a label, a device id of its component, starting as
    itself.  A round takes, per customer, the least label of its devices and
    gives every device the least label of its customers (two aggregations,
    combined map-side, so a customer with very many devices is not a hot
    spot).  A device whose label dropped also lowers the label of the
    device it used to point at (hooking), and every device then jumps to
    its label's label (pointer jumping), so trees merge and flatten in a
    logarithmic number of rounds.  Labels only decrease and stay inside the
    component, so at the fixed point every device holds its component's
    least device id.  Rounds are checkpointed; the loop stops when no label
    changes.
    """
    edges = cut_lineage(
        raw.filter(present(F.col("device_id")) & present(F.col("user_id_db")))
        .select("device_id", F.col("user_id_db").alias("customer_id")).distinct())
    devices = raw.filter(present(F.col("device_id"))).select("device_id").distinct()
    labels = cut_lineage(devices.withColumn("label", F.col("device_id")))
    while True:
        cust = (edges.join(labels, "device_id")
                .groupBy("customer_id").agg(F.min("label").alias("clabel")))
        reached = (edges.join(cust, "customer_id")
                   .groupBy("device_id").agg(F.min("clabel").alias("nlabel")))
        hooked = (labels.join(reached, "device_id", "left")
                  .select("device_id", "label",
                          F.least("label", F.coalesce("nlabel", "label")).alias("hooked")))
        # A device whose label dropped also pulls its old label's owner down,
        # so whole trees move at once (roots hook onto smaller neighbours).
        roots = (hooked.groupBy(F.col("label").alias("device_id"))
                 .agg(F.min("hooked").alias("root_hook")))
        rooted = (hooked.join(roots, "device_id", "left")
                  .select("device_id", "label",
                          F.least("hooked", F.coalesce("root_hook", "hooked")).alias("hooked")))
        parent = rooted.select(F.col("device_id").alias("hooked"), F.col("hooked").alias("jump"))
        jumped = (rooted.join(parent, "hooked", "left")
                  .select("device_id", F.least("hooked", F.coalesce("jump", "hooked")).alias("new"),
                          "label"))
        updated = cut_lineage(jumped.select(
            "device_id", F.col("new").alias("label"), (F.col("new") < F.col("label")).alias("_changed")))
        changed = updated.filter(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if not changed:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return labels.join(sizes, "label").select("device_id", F.col("label").alias("cluster_id"),
                                              "cluster_size")


# Reference SQL (DuckDB dialect).  Statements over ``raw_events`` stand
# alone; the others run over the star tables by name (``stg_events``,
# ``fact_sales_order``).
_CUSTOMER_LINES = """(SELECT *, quantity * unit_price AS line_total, quantity AS order_quantity
    FROM stg_events WHERE event_type = 'checkout_success'
      AND customer_id IS NOT NULL AND customer_id <> '')"""

FUNNEL_CONVERSION_SQL = """
SELECT CAST(make_timestamp(time_stamp * 1000000) AS DATE) AS event_date,
       CAST(count(DISTINCT device_id) FILTER (WHERE collection = 'view_product_detail') AS BIGINT) AS viewers,
       CAST(count(DISTINCT device_id) FILTER (WHERE collection = 'add_to_cart_action') AS BIGINT) AS adders,
       CAST(count(DISTINCT device_id) FILTER (WHERE collection = 'checkout_success') AS BIGINT) AS buyers,
       CASE WHEN count(DISTINCT device_id) FILTER (WHERE collection = 'view_product_detail') > 0
            THEN count(DISTINCT device_id) FILTER (WHERE collection = 'checkout_success')
                 / count(DISTINCT device_id) FILTER (WHERE collection = 'view_product_detail') END
         AS view_to_buy
FROM raw_events
WHERE time_stamp IS NOT NULL AND device_id IS NOT NULL AND device_id <> ''
  AND collection IN ('view_product_detail', 'add_to_cart_action', 'checkout_success')
GROUP BY 1"""

TOP_SEARCH_TERMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY searches DESC, term) AS BIGINT) AS rank, term, searches
FROM (SELECT lower(regexp_replace(trim(key_search), '\\s+', ' ', 'g')) AS term,
             CAST(count(*) AS BIGINT) AS searches
      FROM raw_events GROUP BY 1)
WHERE term IS NOT NULL AND term <> ''
QUALIFY rank <= 20"""

TRAFFIC_BY_SITE_SECTION_SQL = """
SELECT host, language, section, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE regexp_matches(path, '-[0-9]+\\.html$')) AS BIGINT) AS product_pages,
       CAST(max(length(current_url)) AS BIGINT) AS max_url_length
FROM (SELECT current_url, p AS path,
             nullif(string_split(p, '/')[3], '') AS host,
             nullif(string_split(p, '/')[4], '') AS language,
             nullif(string_split(p, '/')[5], '') AS section
      FROM (SELECT current_url, regexp_replace(current_url, '\\?.*$', '') AS p FROM raw_events))
GROUP BY 1, 2, 3"""

PAYMENT_METHOD_MIX_SQL = """
SELECT CAST(is_paypal AS VARCHAR) AS paypal, CAST(count(DISTINCT _id) AS BIGINT) AS checkouts,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM raw_events WHERE collection = 'checkout_success' GROUP BY 1"""

REVENUE_BY_UTM_SOURCE_SQL = """
SELECT utm_source, utm_medium, currency,
       CAST(sum(CAST(quantity * unit_price AS DECIMAL(38,6))) AS DOUBLE) AS revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM stg_events WHERE event_type = 'checkout_success' GROUP BY 1, 2, 3"""

CUSTOMER_RFM_SQL = f"""
SELECT customer_id, max(order_timestamp) AS last_order_at,
       CAST(DATE '2026-07-01' - CAST(max(order_timestamp) AS DATE) AS BIGINT) AS recency_days,
       CAST(count(DISTINCT order_id) AS BIGINT) AS frequency,
       CAST(coalesce(sum(order_quantity), 0) AS BIGINT) AS units
FROM {_CUSTOMER_LINES} WHERE order_timestamp IS NOT NULL GROUP BY 1"""

RETURNING_CUSTOMERS_SQL = f"""
SELECT customer_id FROM {_CUSTOMER_LINES} GROUP BY 1
HAVING bool_or(year(order_timestamp) = 2025) AND bool_or(year(order_timestamp) = 2026)"""

LAPSED_CUSTOMERS_SQL = f"""
SELECT customer_id FROM {_CUSTOMER_LINES} GROUP BY 1
HAVING bool_or(year(order_timestamp) = 2025) AND NOT coalesce(bool_or(year(order_timestamp) = 2026), false)"""

CUSTOMER_TENURE_MONTHS_SQL = f"""
SELECT customer_id, CAST(min(order_timestamp) AS DATE) AS first_order_date,
       CAST(max(order_timestamp) AS DATE) AS last_order_date,
       CAST((year(max(order_timestamp)) - year(min(order_timestamp))) * 12
            + month(max(order_timestamp)) - month(min(order_timestamp)) AS BIGINT) AS months_between
FROM {_CUSTOMER_LINES} WHERE order_timestamp IS NOT NULL GROUP BY 1"""

CUSTOMER_PRODUCT_SETS_SQL = f"""
SELECT customer_id,
       coalesce(list(DISTINCT product_id ORDER BY product_id) FILTER (WHERE product_id IS NOT NULL),
                []) AS products
FROM {_CUSTOMER_LINES} GROUP BY 1"""

CUSTOMER_ORDER_SEQUENCE_SQL = f"""
SELECT customer_id, order_id, order_time,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY order_time NULLS LAST, order_id)
            AS BIGINT) AS order_seq
FROM (SELECT customer_id, order_id, min(order_timestamp) AS order_time
      FROM {_CUSTOMER_LINES} WHERE order_id IS NOT NULL GROUP BY 1, 2)"""

ORDER_PRODUCT_LIST_SQL = """
SELECT order_id, string_agg(CAST(product_id AS VARCHAR), ',' ORDER BY product_id) AS product_list,
       CAST(count(*) AS BIGINT) AS line_count
FROM fact_sales_order WHERE order_id IS NOT NULL GROUP BY 1"""

_BASKET_ITEMS = """(SELECT DISTINCT order_id, product_id FROM fact_sales_order
               WHERE order_id IS NOT NULL AND product_id IS NOT NULL)"""
BASKET_PAIRS_SQL = f"""
SELECT a.product_id AS product_a, b.product_id AS product_b, CAST(count(*) AS BIGINT) AS orders
FROM {_BASKET_ITEMS} a JOIN {_BASKET_ITEMS} b
  ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 2"""

DAILY_ORDER_SPINE_SQL = """
SELECT CAST(d.day AS DATE) AS order_date, CAST(coalesce(f.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(f.units, 0) AS BIGINT) AS units, CAST(coalesce(f.lines, 0) AS BIGINT) AS lines
FROM (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2026-06-30', INTERVAL 1 DAY)) AS day) d
LEFT JOIN (SELECT CAST(order_timestamp AS DATE) AS day, count(DISTINCT order_id) AS orders,
                  sum(order_quantity) AS units, count(*) AS lines
           FROM fact_sales_order GROUP BY 1) f ON f.day = CAST(d.day AS DATE)"""

LINE_MD5_KEYS_SQL = """
SELECT event_id, product_id, md5(event_id || CAST(product_id AS VARCHAR)) AS line_md5
FROM fact_sales_order"""

PARTITION_STATS_SQL = """
SELECT min(d) AS first_partition, max(d) AS last_partition,
       CAST(count(*) AS BIGINT) AS partition_count, CAST(sum(n) AS BIGINT) AS total_rows
FROM (SELECT CAST(order_timestamp AS DATE) AS d, count(*) AS n FROM fact_sales_order GROUP BY 1)"""


def cart_abandonment(raw: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per UTC day of session start: sessions that added to the cart, those of
    them that did not reach a successful checkout, and the abandoned share."""
    tagged = sessionize(session_events(raw), gap_seconds)
    per_session = tagged.groupBy("device_id", "session_start").agg(
        F.bool_or(F.col("collection") == ADD_TO_CART).alias("_added"),
        F.bool_or(F.col("collection") == CHECKOUT_SUCCESS).alias("_bought"))
    carts = per_session.filter("_added")
    daily = carts.groupBy(event_day(F.col("session_start")).alias("session_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("cart_sessions"),
        F.count_if(~F.col("_bought")).cast("bigint").alias("abandoned"))
    return daily.withColumn("abandonment_rate", F.col("abandoned") / F.col("cart_sessions"))


CART_ABANDONMENT_SQL = """
WITH ev AS (SELECT DISTINCT _id, device_id, time_stamp AS ts, collection FROM raw_events
            WHERE time_stamp IS NOT NULL AND device_id IS NOT NULL AND device_id <> ''),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800 THEN 1 ELSE 0 END AS st
      FROM ev WINDOW w AS (PARTITION BY device_id ORDER BY ts, _id)),
s AS (SELECT *, sum(st) OVER (PARTITION BY device_id ORDER BY ts, _id ROWS UNBOUNDED PRECEDING) AS sid
      FROM g),
sess AS (SELECT device_id, sid, min(ts) AS start_ts,
                bool_or(collection = 'add_to_cart_action') AS added,
                bool_or(collection = 'checkout_success') AS bought
         FROM s GROUP BY device_id, sid)
SELECT CAST(make_timestamp(start_ts * 1000000) AS DATE) AS session_date,
       CAST(count(*) AS BIGINT) AS cart_sessions,
       CAST(count(*) FILTER (WHERE NOT bought) AS BIGINT) AS abandoned,
       count(*) FILTER (WHERE NOT bought) / count(*) AS abandonment_rate
FROM sess WHERE added GROUP BY 1"""


def product_view_to_buy(raw: DataFrame, stg: DataFrame) -> DataFrame:
    """Per product: distinct devices that viewed its page, distinct devices
    that bought it, and buyers per viewer (NULL without viewers).

    Views come from product-page events' ``viewing_product_id`` (whole-number
    text), purchases from checkout staging lines; both sides are reduced to
    distinct (device, product) pairs before counting.
    """
    from gemstar.functions.columns import digits_to_long

    views = (raw.filter((F.col("collection") == VIEW_PRODUCT) & present(F.col("device_id")))
             .select("device_id", digits_to_long(F.col("viewing_product_id")).alias("product_id"))
             .filter(F.col("product_id").isNotNull()).distinct()
             .groupBy("product_id").agg(F.count(F.lit(1)).cast("bigint").alias("viewers")))
    buys = (stg.filter((F.col("event_type") == CHECKOUT_SUCCESS) & present(F.col("device_id"))
                       & F.col("product_id").isNotNull())
            .select("device_id", "product_id").distinct()
            .groupBy("product_id").agg(F.count(F.lit(1)).cast("bigint").alias("buyers")))
    both = views.join(buys, "product_id", "full_outer").select(
        "product_id", F.coalesce("viewers", F.lit(0)).cast("bigint").alias("viewers"),
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"))
    return both.withColumn("view_to_buy",
                           F.when(F.col("viewers") > 0, F.col("buyers") / F.col("viewers")))


PRODUCT_VIEW_TO_BUY_SQL = """
SELECT coalesce(v.product_id, b.product_id) AS product_id,
       CAST(coalesce(v.viewers, 0) AS BIGINT) AS viewers,
       CAST(coalesce(b.buyers, 0) AS BIGINT) AS buyers,
       CASE WHEN coalesce(v.viewers, 0) > 0 THEN coalesce(b.buyers, 0) / v.viewers END AS view_to_buy
FROM (SELECT product_id, count(*) AS viewers FROM (
        SELECT DISTINCT device_id,
               CASE WHEN regexp_full_match(trim(viewing_product_id), '[+-]?[0-9]+')
                    THEN TRY_CAST(trim(viewing_product_id) AS BIGINT) END AS product_id
        FROM raw_events
        WHERE collection = 'view_product_detail' AND device_id IS NOT NULL AND device_id <> '')
      WHERE product_id IS NOT NULL GROUP BY 1) v
FULL OUTER JOIN (
      SELECT product_id, count(*) AS buyers FROM (
        SELECT DISTINCT device_id, product_id FROM stg_events
        WHERE event_type = 'checkout_success' AND device_id IS NOT NULL AND device_id <> ''
          AND product_id IS NOT NULL)
      GROUP BY 1) b ON v.product_id = b.product_id"""
