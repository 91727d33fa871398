"""Staging: raw events to one typed row per event and cart product.

Plan shape: the raw delivery is reduced to one row per event id first (the
delivery promises that rows sharing an id are copies, and the partial
aggregate drops nearby copies before the shuffle).  Each event's cart is then
parsed, de-duplicated per product *inside the row* with array functions and
exploded, so the per-product de-duplication needs no second shuffle and no
window over a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gemstar.functions.columns import (
    CART_ITEM_DDL,
    JSON_OPTIONS,
    digits_to_long,
    json_array_items,
    normalize_price,
)
from gemstar.runtime import new_run_dir
from gemstar.schemas import RAW_COLUMNS, STAGING_COLUMNS

# Raw column -> staging column renames; every other projected column keeps its name.
RENAMES = {
    "_id": "event_id",
    "collection": "event_type",
    "user_id_db": "customer_id",
    "referrer_url": "referrer",
}

CHECKOUT_SUCCESS = "checkout_success"


def project_events(raw: DataFrame) -> DataFrame:
    """Rename the raw columns to staging names and add the event instant."""
    cols = [F.col(c).alias(RENAMES.get(c, c)) for c in RAW_COLUMNS if c != "option"]
    return raw.select(*cols, F.timestamp_seconds("time_stamp").alias("order_timestamp"))


def distinct_events(raw: DataFrame) -> DataFrame:
    """One row per event id.

    A delivery promises that rows sharing an id are exact copies, so a
    whole-row distinct keeps one per id.  It plans as a hash aggregate with a
    map-side partial step (no sort of wide rows, unlike ``first`` per id).
    """
    return raw.select(*[c for c in RAW_COLUMNS if c != "option"]).distinct()


# Repeated event ids that every task can hold; with more of them, all rows are shuffled.
HELD_IDS = 1_000_000


def distinct_stored_events(raw: DataFrame) -> DataFrame:
    """The rows of :func:`distinct_events`, shuffling only those whose event id repeats.

    Equal rows share their id, so a row whose id occurs once needs no partner.
    Ids are counted first, by their hashes: this runs a job, and ``raw`` must
    give the same rows each time, as a stored table does.
    """
    spark, rows = raw.sparkSession, raw.select(*[c for c in RAW_COLUMNS if c != "option"])
    path = new_run_dir(spark, "repeated-ids")
    rows.groupBy(F.xxhash64("_id").alias("_repeated")).count().where("count > 1").select("_repeated").write.parquet(path)
    repeated = spark.read.schema("_repeated long").parquet(path)
    if repeated.count() > HELD_IDS:
        return rows.distinct()
    same_id = F.xxhash64("_id") == F.col("_repeated")
    repeated = F.broadcast(repeated)
    return rows.join(repeated, same_id, "left_anti").unionByName(rows.join(repeated, same_id, "left_semi").distinct())


def cart_lines(cart: Column, price_style: str = "legacy") -> Column:
    """The distinct-product lines of a JSON cart as an array of structs.

    Each item becomes ``(product_id, pos, unit_price, price_text, currency, quantity)``.
    Items repeating a product (NULL counting as one product) keep the lowest
    cart position.  A NULL, empty, non-array or unparsable cart gives NULL.
    """
    parsed = F.transform(
        json_array_items(cart),
        lambda x, i: F.struct(F.from_json(x, CART_ITEM_DDL, JSON_OPTIONS).alias("item"),
                              i.alias("pos")),
    )
    items = F.transform(
        parsed,
        lambda s: F.struct(
            digits_to_long(s["item"]["product_id"]).alias("product_id"),
            s["pos"].alias("pos"),
            s["item"].alias("item"),
        ),
    )
    return F.transform(
        F.array_sort(items),
        lambda s: F.struct(
            s["product_id"].alias("product_id"),
            s["pos"].alias("pos"),
            normalize_price(s["item"]["price"], price_style).alias("unit_price"),
            s["item"]["price"].alias("price_text"),
            s["item"]["currency"].alias("currency"),
            digits_to_long(s["item"]["amount"]).alias("quantity"),
        ),
    )


def _first_per_product(lines: Column) -> Column:
    """Keep the first element of each run of equal product ids in a sorted array."""
    return F.filter(
        lines,
        lambda x, i: F.when(i == 0, F.lit(True)).otherwise(
            ~F.element_at(lines, i)["product_id"].eqNullSafe(x["product_id"])
        ),
    )


def stage_events(raw: DataFrame, price_style: str = "legacy",
                 dedupe: bool = True, keep_price_text: bool = False) -> DataFrame:
    """Staging rows: one per (event_id, product_id) with typed item fields.

    ``raw`` holds the 22 raw columns.  Events whose cart is NULL, empty or
    not an array keep one row with NULL item fields.  ``keep_price_text`` adds
    ``price_text``, the price as the cart states it.
    """
    events = distinct_events(raw) if dedupe else raw
    projected = project_events(events).withColumn(
        "_lines", cart_lines(F.col("cart_products"), price_style)
    )
    deduped = projected.withColumn("_lines", _first_per_product(F.col("_lines")))
    exploded = deduped.withColumn("_line", F.explode_outer("_lines"))
    line = F.col("_line")
    return exploded.select(
        *[
            line[c].alias(c) if c in ("product_id", "unit_price", "currency", "quantity")
            else F.col(c)
            for c in STAGING_COLUMNS
        ],
        *([line["price_text"].alias("price_text")] if keep_price_text else []),
    )


def filter_checkouts(stg: DataFrame) -> DataFrame:
    """Staging rows of successful checkouts (exact, case-sensitive type)."""
    return stg.filter(F.col("event_type") == F.lit(CHECKOUT_SUCCESS))


# Reference SQL (DuckDB dialect) for the staging rows over a relation of raw
# events (``{source}``); used by the tests as an independent statement of the
# same rules.
STAGING_SQL_TEMPLATE = r"""
SELECT event_id, event_type, device_id, ip, order_id, customer_id, product_id,
       store_id, user_agent, resolution, current_url, cat_id, collect_id,
       local_time, utm_source, utm_medium, key_search, referrer, is_paypal,
       viewing_product_id, order_timestamp, unit_price, currency, quantity
FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id, product_id ORDER BY pos) AS rn
  FROM (
    SELECT e._id AS event_id, e.collection AS event_type, e.device_id, e.ip, e.order_id,
           e.user_id_db AS customer_id, e.store_id, e.user_agent, e.resolution,
           e.current_url, e.cat_id, e.collect_id, e.local_time, e.utm_source,
           e.utm_medium, e.key_search, e.referrer_url AS referrer, e.is_paypal,
           e.viewing_product_id, make_timestamp(e.time_stamp * 1000000) AS order_timestamp,
           u.pos,
           CASE WHEN regexp_full_match(trim(u.it->>'product_id'), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(u.it->>'product_id') AS BIGINT) END AS product_id,
           CASE WHEN regexp_full_match(translate(u.it->>'price', ',.''', '.'),
                                       '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(translate(u.it->>'price', ',.''', '.') AS DOUBLE) END AS unit_price,
           u.it->>'currency' AS currency,
           CASE WHEN regexp_full_match(trim(u.it->>'amount'), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(u.it->>'amount') AS BIGINT) END AS quantity
    FROM (
      SELECT DISTINCT * EXCLUDE (option),
             CASE WHEN ltrim(cart_products) LIKE '[%' AND json_valid(cart_products)
                  THEN json_extract(cart_products, '$[*]') END AS items
      FROM {source}
    ) e
    LEFT JOIN LATERAL (
      SELECT unnest(e.items) AS it, generate_subscripts(e.items, 1) AS pos
    ) u ON true
  ) x
) y
WHERE rn = 1
"""


def staging_sql(source: str = "raw_events") -> str:
    return STAGING_SQL_TEMPLATE.replace("{source}", source)


STG_EVENTS_SQL = staging_sql("raw_events")
