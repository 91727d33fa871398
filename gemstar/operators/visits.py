"""Device visits: a fact of what happened in each, and the sales they led to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemstar.functions.columns import date_key, line_total, present
from gemstar.operators.analytics import sessionize
from gemstar.operators.dimensions import location_key
from gemstar.operators.facts import DIMENSION_KEYS, resolve_key
from gemstar.operators.keys import UNKNOWN_KEY
from gemstar.operators.staging import CHECKOUT_SUCCESS, filter_checkouts, stage_events

DAY_SECONDS = 86_400


def usable_events(raw: DataFrame) -> DataFrame:
    """Events with an id, a time and a device."""
    return raw.filter(F.col("_id").isNotNull() & F.col("time_stamp").isNotNull() & present(F.col("device_id")))


def visit_events(raw: DataFrame, *columns: str) -> DataFrame:
    """One row per usable event with the listed columns and the start of its visit."""
    events = usable_events(raw).select("_id", "device_id", F.col("time_stamp").alias("ts"), *columns).distinct()
    return sessionize(events)


def _entry(*columns: str):
    """Values of a visit's first event."""
    return F.min_by(F.struct(*columns), F.struct("ts", "_id"))


def build_fact_visits(raw: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row per visit: keys into the dimensions, its entry and its counts of events.

    The entry (address, campaign, shop, place) is that of the first event; the
    customer is the last one known in the visit.
    """
    entry = ["current_url", "utm_source", "utm_medium", "store_id", "ip"]
    events = visit_events(raw, *entry, "user_id_db", "collection")

    def counted(collection: str):
        return F.count_if(F.col("collection") == collection)

    visits = events.groupBy("device_id", "session_start").agg(
        F.max("ts").alias("end"), _entry(*entry).alias("entry"),
        F.max_by("user_id_db", F.when(present(F.col("user_id_db")), F.struct("ts", "_id"))).alias("customer_id"),
        F.count("*").alias("events"), counted("view_product_detail").alias("product_views"),
        counted("add_to_cart_action").alias("cart_adds"), counted(CHECKOUT_SUCCESS).alias("checkouts"))
    visits = visits.select("*", "entry.*").drop("entry")
    for dim, natural, key in DIMENSION_KEYS:
        visits = resolve_key(visits, dims[dim], natural, key, ["device_id", "session_start"])
    start = F.timestamp_seconds("session_start")
    return visits.select(
        "device_key", start.alias("visit_start"), F.timestamp_seconds("end").alias("visit_end"),
        date_key(start).alias("date_key"), "store_key",
        F.when(present(F.col("ip")), location_key(F.col("ip"))).otherwise(F.lit(UNKNOWN_KEY)).cast("bigint")
        .alias("location_key"),
        "customer_key", F.col("current_url").alias("landing_url"), "utm_source", "utm_medium",
        "events", "product_views", "cart_adds", "checkouts")


def channel_attribution(raw: DataFrame, days: int = 30) -> DataFrame:
    """Revenue per campaign source and medium, credited to the visits before each sale.

    A sale counts for its own visit and for the device's earlier visits that
    began at most ``days`` before it: wholly for the first of them, wholly for
    the last, and in equal parts for all.  Visits lie over half an hour apart,
    which bounds how many can share a sale.  They are joined by device and
    period, so a busy device is spread over many tasks.
    """
    reach = days * DAY_SECONDS
    events = visit_events(raw, "utm_source", "utm_medium", "collection")
    visits = events.groupBy("device_id", "session_start").agg(_entry("utm_source", "utm_medium").alias("channel"))
    visits = visits.select("device_id", F.col("session_start").alias("began"), "channel",
                           F.floor(F.col("session_start") / reach).alias("period"))

    amounts = (filter_checkouts(stage_events(usable_events(raw).filter(F.col("collection") == CHECKOUT_SUCCESS)))
               .select("event_id", "currency", line_total(F.col("quantity"), F.col("unit_price")).alias("amount"))
               .filter("amount is not null").groupBy("event_id", "currency").agg(F.sum("amount").alias("amount")))
    sales = events.filter(F.col("collection") == CHECKOUT_SUCCESS).join(amounts, F.col("_id") == F.col("event_id"))
    last = F.floor(F.col("ts") / reach)
    periods = F.array_distinct(F.array(last, last - 1, F.floor(F.col("session_start") / reach)))
    sales = sales.select("device_id", "event_id", "currency", "amount", "ts", "session_start",
                         F.explode(periods).alias("period"))

    near = (F.col("began") == F.col("session_start")) | (
        (F.col("began") < F.col("session_start")) & (F.col("began") >= F.col("ts") - reach))
    credited = (sales.join(visits, ["device_id", "period"]).filter(near)
                .groupBy("event_id", "currency", "amount")
                .agg(F.array_sort(F.collect_list(F.struct("began", "channel"))).alias("visits")))
    shares = credited.select("currency", "amount", F.size("visits").alias("n"),
                             F.posexplode("visits").alias("place", "visit"))
    amount = F.col("amount")
    return (shares.groupBy("visit.channel.utm_source", "visit.channel.utm_medium", "currency").agg(
        F.sum(F.when(F.col("place") == 0, amount).otherwise(0.0)).alias("first_revenue"),
        F.sum(F.when(F.col("place") == F.col("n") - 1, amount).otherwise(0.0)).alias("last_revenue"),
        F.sum(amount / F.col("n")).alias("shared_revenue")))


# Reference SQL (DuckDB dialect) over a ``session_events`` view.
VISITS_SQL = """
WITH ev AS (SELECT DISTINCT * EXCLUDE (option) FROM session_events
            WHERE _id IS NOT NULL AND time_stamp IS NOT NULL AND device_id <> ''),
gaps AS (SELECT *, coalesce(time_stamp - lag(time_stamp) OVER w > 1800, true) AS opens
         FROM ev WINDOW w AS (PARTITION BY device_id ORDER BY time_stamp, _id)),
visit_events AS (SELECT *, sum(opens::INT) OVER (PARTITION BY device_id ORDER BY time_stamp, _id) AS visit FROM gaps)"""

FACT_VISITS_SQL = VISITS_SQL + """,
ids AS (SELECT DISTINCT 'device' AS kind, device_id AS id FROM session_events WHERE device_id <> ''
        UNION SELECT 'store', store_id FROM session_events WHERE store_id <> ''
        UNION SELECT 'customer', user_id_db FROM session_events WHERE user_id_db <> ''),
numbered AS (SELECT *, row_number() OVER (PARTITION BY kind ORDER BY id) AS key FROM ids),
visits AS (SELECT device_id, min(time_stamp) AS starts, max(time_stamp) AS ends,
                  first(struct_pack(url := current_url, s := utm_source, m := utm_medium, store := store_id, ip := ip)
                        ORDER BY time_stamp, _id) AS entry,
                  last(user_id_db ORDER BY time_stamp, _id) FILTER (user_id_db <> '') AS customer,
                  count(*) AS events, count(*) FILTER (collection = 'view_product_detail') AS views,
                  count(*) FILTER (collection = 'add_to_cart_action') AS adds,
                  count(*) FILTER (collection = 'checkout_success') AS checkouts
           FROM visit_events GROUP BY device_id, visit)
SELECT d.key, make_timestamp(starts * 1000000), make_timestamp(ends * 1000000),
       CAST(strftime(make_timestamp(starts * 1000000), '%Y%m%d') AS BIGINT), coalesce(s.key, -1),
       if(coalesce(entry.ip, '') = '', -1, CAST('0x' || left(md5(entry.ip), 15) AS BIGINT)), coalesce(c.key, -1),
       entry.url, entry.s, entry.m, events, views, adds, checkouts
FROM visits v JOIN numbered d ON d.kind = 'device' AND d.id = v.device_id
LEFT JOIN numbered s ON s.kind = 'store' AND s.id = entry.store
LEFT JOIN numbered c ON c.kind = 'customer' AND c.id = customer"""

# ``{stg}`` stands for the staging rows of ``session_events``.
CHANNEL_ATTRIBUTION_SQL = VISITS_SQL + """,
visits AS (SELECT device_id, visit, min(time_stamp) AS began,
                  first(struct_pack(s := utm_source, m := utm_medium) ORDER BY time_stamp, _id) AS entry
           FROM visit_events GROUP BY 1, 2),
sales AS (SELECT e.device_id, e.visit, e.time_stamp AS ts, l.currency, l.quantity * l.unit_price AS amount,
                 row_number() OVER () AS sale
          FROM ({stg}) l JOIN visit_events e ON e._id = l.event_id
          WHERE l.event_type = 'checkout_success' AND l.quantity * l.unit_price IS NOT NULL),
credits AS (SELECT *, row_number() OVER (PARTITION BY sale ORDER BY began) AS place, count(*) OVER (PARTITION BY sale) AS n
            FROM sales JOIN visits v ON v.device_id = sales.device_id
              AND (v.visit = sales.visit OR v.visit < sales.visit AND v.began >= ts - 2592000))
SELECT entry.s, entry.m, currency, sum(if(place = 1, amount, 0)), sum(if(place = n, amount, 0)), sum(amount / n)
FROM credits GROUP BY ALL"""
