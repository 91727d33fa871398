"""Scalar column functions used across staging, dimensions and reports."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# ---------------------------------------------------------------- JSON carts

# Fields read from each cart item; every one is taken as text first so that a
# JSON number and a quoted number read the same way.
CART_ITEM_DDL = "struct<product_id:string,price:string,currency:string,amount:string>"

# Standard JSON only: text with single-quoted names or values does not parse.
JSON_OPTIONS = {"allowSingleQuotes": "false"}


def json_array_items(c: Column) -> Column:
    """Split a JSON array into the text of its elements.

    Anything that is not a JSON array (NULL, a lone object, a scalar or text
    that does not parse) gives NULL.  ``[]`` gives an empty array.
    """
    return F.when(
        F.ltrim(c).startswith("["), F.from_json(c, "array<string>", JSON_OPTIONS)
    )


def json_scalar(c: Column, path: str) -> Column:
    """A scalar at ``path`` as text; missing, null, objects and arrays give NULL."""
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(c), path, "variant"))
    return F.when(~(kind.startswith("OBJECT") | kind.startswith("ARRAY")), F.get_json_object(c, path))


def digits_to_long(c: Column) -> Column:
    """Whole-number text (optionally signed) as a bigint; anything else is NULL."""
    t = F.trim(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("bigint"))


# -------------------------------------------------------------------- prices

_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def normalize_price(c: Column, style: str = "legacy") -> Column:
    """Read a shop-formatted price text as a double.

    ``legacy`` (the warehouse's rule): drop apostrophes and dots, turn commas
    into dots, then read a plain number, so ``2.480,50`` is 2480.5, ``99.50``
    is 9950 and ``1,395.00`` is 1.395.  ``locale_aware`` instead treats the
    last ``.`` or ``,`` followed by one or two final digits as the decimal
    point and every other separator as a thousands mark.  NULL, empty or
    unreadable text (``12d``, ``1 200,50``) gives NULL.
    """
    if style == "legacy":
        cleaned = F.translate(c, ",.'", ".")
    elif style == "locale_aware":
        has_decimal = c.rlike(r"[.,][0-9]{1,2}\z")
        head = F.regexp_replace(c, r"[.,][0-9]{1,2}\z", "")
        tail = F.regexp_extract(c, r"[.,]([0-9]{1,2})\z", 1)
        whole = F.translate(head, ",.'", "")
        cleaned = F.when(has_decimal, F.concat(whole, F.lit("."), tail)).otherwise(
            F.translate(c, ",.'", "")
        )
    else:
        raise ValueError(f"unknown price style {style!r}")
    return F.when(cleaned.rlike(_PLAIN_NUMBER), cleaned.try_cast("double"))


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Quantity times unit price; NULL if either is NULL."""
    return quantity.cast("double") * unit_price


# -------------------------------------------------------------- user agents

# Warehouse rules for classifying a user agent, as ordered (label, markers)
# pairs; the first label with any marker contained in the agent wins.
DEVICE_TYPE_RULES = [("mobile", ["Mobile", "Android"]), ("tablet", ["Tablet", "iPad"])]
DEVICE_TYPE_DEFAULT = "desktop"
BROWSER_RULES = [("Chrome", ["Chrome"]), ("Firefox", ["Firefox"]),
                 ("Safari", ["Safari"]), ("Edge", ["Edge"])]
OS_RULES = [("Windows", ["Windows"]), ("macOS", ["Mac OS"]), ("Linux", ["Linux"]),
            ("Android", ["Android"]), ("iOS", ["iOS"])]
UNKNOWN = "Unknown"
# Markers that flag a device as mobile when any of its agents holds one.
MOBILE_MARKERS = ["Mobile", "Android", "iPhone"]

# A corrected rule set that orders specific markers before generic ones
# (tablets before phones, Edge before Chrome, Android before Linux, iOS
# devices before macOS); opt in where true labels matter more than matching
# the warehouse.
CORRECTED_DEVICE_TYPE_RULES = [("tablet", ["iPad", "Tablet"]),
                               ("mobile", ["Mobile", "Android", "iPhone"])]
CORRECTED_BROWSER_RULES = [("Edge", ["Edg/", "EdgA/", "EdgiOS/", "Edge"]),
                           ("Firefox", ["Firefox", "FxiOS"]),
                           ("Chrome", ["Chrome", "CriOS"]), ("Safari", ["Safari"])]
CORRECTED_OS_RULES = [("Android", ["Android"]), ("iOS", ["iPhone", "iPad", "iOS"]),
                      ("Windows", ["Windows"]), ("macOS", ["Mac OS"]),
                      ("Linux", ["Linux"])]


def classify(agent: Column, rules: Sequence[tuple[str, Sequence[str]]],
             default: str) -> Column:
    """First matching label of an ordered rule list; case-sensitive substrings.

    A NULL agent matches nothing and gets ``default``.
    """
    expr = None
    for label, markers in rules:
        cond = None
        for m in markers:
            hit = F.coalesce(agent.contains(m), F.lit(False))
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def classify_device_type(agent: Column, rules=DEVICE_TYPE_RULES) -> Column:
    return classify(agent, rules, DEVICE_TYPE_DEFAULT)


def classify_browser(agent: Column, rules=BROWSER_RULES) -> Column:
    return classify(agent, rules, UNKNOWN)


def classify_os(agent: Column, rules=OS_RULES) -> Column:
    return classify(agent, rules, UNKNOWN)


def has_any(c: Column, markers: Sequence[str]) -> Column:
    """True if the text contains any marker; NULL text gives false."""
    cond = F.lit(False)
    for m in markers:
        cond = cond | F.coalesce(c.contains(m), F.lit(False))
    return cond


# --------------------------------------------------------------- place names

def clean_place(c: Column, default: str = UNKNOWN) -> Column:
    """Remove every apostrophe; NULL becomes ``default``; empty text stays."""
    return F.coalesce(F.replace(c, F.lit("'"), F.lit("")), F.lit(default))


def present(c: Column) -> Column:
    """A key that is neither NULL nor empty (no trimming)."""
    return c.isNotNull() & (c != F.lit(""))


def null_safe_equals(a: Column, b: Column, nulls_match: bool = False) -> Column:
    return a.eqNullSafe(b) if nulls_match else (a == b)


# --------------------------------------------------------------------- keys

def hash_key(text: Column) -> Column:
    """Deterministic non-negative 60-bit key: the first 15 hex digits of MD5.

    Never -1, so it cannot clash with an unknown member.  The same value is
    reproducible in other engines from the MD5 digest.
    """
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def line_key_text(event_id: Column, product_id: Column) -> Column:
    """Natural key text of an order line: ``event_id-product_id`` (``NA`` if NULL)."""
    return F.concat(event_id, F.lit("-"),
                    F.coalesce(product_id.cast("string"), F.lit("NA")))


def md5_surrogate_key(*cols: Column, sep: str = "", null_marker: str | None = None) -> Column:
    """Hex MD5 of the columns as text joined by ``sep``.

    With the defaults any NULL part gives NULL and ``('ab','c')`` equals
    ``('a','bc')``; give a separator and a NULL marker to avoid both.
    """
    parts = [c.cast("string") for c in cols]
    if null_marker is not None:
        parts = [F.coalesce(p, F.lit(null_marker)) for p in parts]
    joined = parts[0] if len(parts) == 1 else F.concat(
        *[x for i, p in enumerate(parts) for x in ((p,) if i == 0 else (F.lit(sep), p))]
    )
    return F.md5(joined)


def date_key(ts: Column) -> Column:
    """UTC date as integer YYYYMMDD; NULL gives -1."""
    return F.coalesce(F.date_format(ts, "yyyyMMdd").cast("bigint"), F.lit(-1).cast("bigint"))


# ---------------------------------------------------------- casts and text

def strict_cast(c: Column, type_name: str) -> Column:
    """Convert or fail the query (ANSI cast); doubles round to integers."""
    if type_name in ("bigint", "int", "integer", "long", "smallint", "tinyint"):
        return F.round(c.cast("decimal(38,9)"), 0).cast(type_name)
    return c.cast(type_name)


def safe_cast(c: Column, type_name: str) -> Column:
    """Convert or give NULL; arrays convert element by element."""
    if type_name.startswith("array<") and type_name.endswith(">"):
        inner = type_name[len("array<"):-1]
        return F.transform(c, lambda x: x.try_cast(inner))
    return c.try_cast(type_name)


def bool_to_text(c: Column) -> Column:
    """``true``, ``false`` or NULL."""
    return c.cast("string")


def text_right(c: Column, n: int) -> Column:
    """Last ``n`` characters; ``n == 0`` gives an empty string even for NULL."""
    if n == 0:
        return F.lit("")
    return F.substring(c, -n, n)


def text_position(needle: str, c: Column) -> Column:
    """1-based position of ``needle``; 0 if absent."""
    return F.instr(c, needle)


def split_part(c: Column, sep: str, n: int) -> Column:
    """1-based part of ``c`` split on the literal ``sep``.

    Negative ``n`` counts from the end; zero or out of range gives NULL.
    """
    if n == 0:
        return F.lit(None).cast("string")
    parts = F.split(c, re.escape(sep))
    return F.try_element_at(parts, F.lit(n))


def regex_extract(c: Column, pattern: str, group: int = 1) -> Column:
    """The capture group of a match; NULL when the pattern does not match."""
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


# ---------------------------------------------------------------- calendar

def epoch_to_timestamp(seconds: Column) -> Column:
    return F.timestamp_seconds(seconds)


def week_start_sunday(d: Column) -> Column:
    """The Sunday on or before a date (weeks start on Sunday)."""
    d = d.cast("date")
    return F.date_sub(d, F.dayofweek(d) - 1)


def date_trunc(part: str, c: Column) -> Column:
    """Start of the period as a timestamp; weeks start on Sunday."""
    if part == "week":
        return week_start_sunday(c).cast("timestamp")
    return F.date_trunc(part, c)


def date_add(part: str, n: int, c: Column) -> Column:
    """Add ``n`` periods; the result is always a zoneless datetime."""
    ntz = c.cast("timestamp_ntz")
    if part == "week":
        return F.timestamp_add("day", F.lit(7 * n), ntz)
    if part == "quarter":
        return F.timestamp_add("month", F.lit(3 * n), ntz)
    return F.timestamp_add(part, F.lit(n), ntz)


def date_diff(a: Column, b: Column, part: str) -> Column:
    """Period boundaries crossed going from ``a`` to ``b``.

    Both ends are truncated to the period first, so 2020-01-31 to 2020-02-01
    is one month; weeks start on Sunday.
    """
    if part in ("day", "week"):
        da, db = a.cast("date"), b.cast("date")
        if part == "week":
            return (F.datediff(week_start_sunday(db), week_start_sunday(da)) / 7).cast("bigint")
        return F.datediff(db, da).cast("bigint")
    if part in ("month", "quarter", "year"):
        months = (F.year(b) - F.year(a)) * 12 + (F.month(b) - F.month(a))
        if part == "month":
            return months.cast("bigint")
        if part == "year":
            return (F.year(b) - F.year(a)).cast("bigint")
        qa = F.year(a) * 4 + F.quarter(a)
        qb = F.year(b) * 4 + F.quarter(b)
        return (qb - qa).cast("bigint")
    unit_seconds = {"hour": 3600, "minute": 60, "second": 1}[part]
    ta = F.floor(F.unix_micros(F.date_trunc(part, a).cast("timestamp")) / (unit_seconds * 1_000_000))
    tb = F.floor(F.unix_micros(F.date_trunc(part, b).cast("timestamp")) / (unit_seconds * 1_000_000))
    return (tb - ta).cast("bigint")


def period_last_day(c: Column, part: str) -> Column:
    """Last day of the period holding ``c``."""
    if part == "month":
        return F.last_day(c)
    start = date_trunc(part, c).cast("date")
    if part == "week":
        return F.date_add(start, 6)
    months = {"quarter": 3, "year": 12}[part]
    return F.date_sub(F.add_months(start, months), 1)


def make_date(y: Column, m: Column, d: Column) -> Column:
    return F.make_date(y, m, d)


def calendar_columns(d: Column) -> dict[str, Column]:
    """The calendar attributes of a date column, with true English names.

    ``day_of_week`` is 1 for Sunday through 7 for Saturday.
    """
    return {
        "date_key": F.date_format(d, "yyyyMMdd").cast("bigint"),
        "full_date": d,
        "day_of_week": F.dayofweek(d).cast("bigint"),
        "day_name": F.date_format(d, "EEEE"),
        "month_number": F.month(d).cast("bigint"),
        "month_name": F.date_format(d, "MMMM"),
        "quarter_number": F.quarter(d).cast("bigint"),
        "year_number": F.year(d).cast("bigint"),
        "is_weekend": F.dayofweek(d).isin(1, 7),
    }


# ------------------------------------------------------------------ arrays

def array_construct(items: Sequence[Column], element_type: str = "string") -> Column:
    if not items:
        return F.array().cast(f"array<{element_type}>")
    return F.array(*items)


def array_append(arr: Column, x: Column) -> Column:
    return F.array_append(arr, x)


def array_concat(a: Column, b: Column) -> Column:
    return F.concat(a, b)

