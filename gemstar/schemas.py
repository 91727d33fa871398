"""Declared schemas of the raw inputs and of the star-schema tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(spec: str) -> StructType:
    """Build a StructType from ``"name type, name type"`` text."""
    types = {
        "string": StringType(),
        "bigint": LongType(),
        "boolean": BooleanType(),
        "double": DoubleType(),
        "timestamp": TimestampType(),
        "date": DateType(),
    }
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(StructField(name, types[typ], True))
    return StructType(fields)


# The 22 columns of a raw event delivery, in delivery order.
RAW_EVENTS = _schema(
    "_id string, collection string, time_stamp bigint, user_id_db string, "
    "device_id string, ip string, store_id string, user_agent string, "
    "cat_id string, cart_products string, order_id string, resolution string, "
    "current_url string, referrer_url string, collect_id string, "
    "local_time string, utm_source string, utm_medium string, "
    "key_search string, viewing_product_id string, is_paypal boolean, "
    "option string"
)
RAW_COLUMNS = [f.name for f in RAW_EVENTS.fields]

IP_LOCATIONS = _schema(
    "ip string, country_long string, country_short string, region string, city string"
)
PRODUCT_NAMES = _schema("product_id bigint, product_name string")
PRODUCT_SNAPSHOTS = _schema(
    "extracted_at timestamp, product_id bigint, product_name string, "
    "collection_name string, base_price double, status string, updated_at timestamp"
)

STAGING = _schema(
    "event_id string, event_type string, device_id string, ip string, "
    "order_id string, customer_id string, product_id bigint, store_id string, "
    "user_agent string, resolution string, current_url string, cat_id string, "
    "collect_id string, local_time string, utm_source string, utm_medium string, "
    "key_search string, referrer string, is_paypal boolean, "
    "viewing_product_id string, order_timestamp timestamp, unit_price double, "
    "currency string, quantity bigint"
)
STAGING_COLUMNS = [f.name for f in STAGING.fields]

FACT_SALES_ORDER = _schema(
    "sales_order_key bigint, event_id string, order_id string, product_id bigint, "
    "customer_key bigint, product_key bigint, date_key bigint, location_key bigint, "
    "device_key bigint, store_key bigint, order_quantity bigint, "
    "order_timestamp timestamp, unit_price double, line_total double, currency string"
)
FACT_COLUMNS = [f.name for f in FACT_SALES_ORDER.fields]

DIM_CUSTOMER = _schema(
    "customer_key bigint, customer_id string, customer_email string, is_registered boolean"
)
DIM_DEVICE = _schema(
    "device_key bigint, device_id string, user_agent string, device_type string, "
    "browser_name string, os_name string, is_mobile boolean"
)
DIM_STORE = _schema(
    "store_key bigint, store_id string, store_domain string, country_hint string"
)
DIM_PRODUCT = _schema(
    "product_key bigint, product_id bigint, product_name string, updated_at timestamp"
)
DIM_LOCATION = _schema(
    "location_key bigint, ip string, city_name string, region_name string, "
    "country_name string, country_code string, source string, updated_at timestamp"
)
DIM_DATE = _schema(
    "date_key bigint, full_date date, day_of_week bigint, day_name string, "
    "month_number bigint, month_name string, quarter_number bigint, "
    "year_number bigint, is_weekend boolean"
)

def with_field(schema: StructType, name: str, data_type) -> StructType:
    """A copy of ``schema`` with one more nullable column (the input is unchanged)."""
    return StructType(list(schema.fields) + [StructField(name, data_type, True)])
