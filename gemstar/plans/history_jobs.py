"""Runnable type-2 history jobs over successive full extracts of the product
catalog.  Each distinct extract time is one snapshot run, applied in
ascending order with that time as the run time; the history is stored after
every run."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gemstar import runtime
from gemstar.operators.history import (
    FAR_FUTURE,
    HistoryStore,
    Snapshot,
    history_schema,
    rebuild_history,
    run_changes,
)
from gemstar.sources import readers
from gemstar.sources.writers import read_back, write_table

PRODUCT_ATTRIBUTES = ["product_name", "collection_name", "base_price", "status"]
HISTORY_COLUMNS = ["scd_id", "product_id", *PRODUCT_ATTRIBUTES, "scd_updated_at",
                   "valid_from", "valid_to"]


def extract_times(snapshots: DataFrame) -> list:
    """The distinct extract times in UTC, ascending (one small row per extract)."""
    micros = snapshots.select(F.unix_micros("extracted_at").alias("t")).distinct().orderBy("t")
    return [runtime.utc(1970, 1, 1) + _dt.timedelta(microseconds=r.t) for r in micros.collect()]


def replay(spark: SparkSession, data_dir: str, snap: Snapshot, job: str,
           runs: int | None = None) -> HistoryStore:
    """Apply the first ``runs`` extracts (all by default) to a new stored history."""
    runtime.configure(spark)
    snapshots = readers.read_product_snapshots(spark, data_dir)
    extracts = [(t, snapshots.filter(F.col("extracted_at") == F.lit(t))) for t in extract_times(snapshots)[:runs]]
    return keep_history(spark, extracts, snap, job, snapshots.schema)


def keep_history(spark: SparkSession, extracts: list[tuple[_dt.datetime, DataFrame]], snap: Snapshot,
                 job: str, schema: StructType) -> HistoryStore:
    """Apply extracts, each with its time, to a new stored history.

    The history starts with the attributes of ``snap``, typed as in ``schema``,
    and takes up columns that later extracts add.
    """
    store = HistoryStore(spark, f"{runtime.new_run_dir(spark, job)}/product_history",
                         history_schema(schema, snap), snap, ignored=["extracted_at"])
    for time, extract in extracts:
        store.apply(extract, time)
    return store


def _products(**options) -> Snapshot:
    return Snapshot(keys=["product_id"], attributes=PRODUCT_ATTRIBUTES, **options)


def snapshot_products_initial_job(spark, data_dir):
    store = replay(spark, data_dir, _products(strategy="timestamp"), "history_initial", runs=1)
    return store.history().select(*HISTORY_COLUMNS)


def snapshot_products_timestamp_job(spark, data_dir):
    store = replay(spark, data_dir, _products(strategy="timestamp"), "history_timestamp")
    return store.history().select(*HISTORY_COLUMNS)


def snapshot_products_check_job(spark, data_dir):
    store = replay(spark, data_dir, _products(strategy="check"), "history_check")
    return store.history().select(*HISTORY_COLUMNS)


def snapshot_products_invalidate_deletes_job(spark, data_dir):
    store = replay(spark, data_dir, _products(strategy="check", invalidate_deletes=True),
                   "history_invalidate")
    return store.history().select(*HISTORY_COLUMNS)


def snapshot_products_tombstones_job(spark, data_dir):
    store = replay(spark, data_dir, _products(strategy="check", tombstones=True),
                   "history_tombstones")
    return store.history().select(*HISTORY_COLUMNS, "is_deleted")


def snapshot_products_open_end_job(spark, data_dir):
    store = replay(spark, data_dir, _products(strategy="check", open_end=FAR_FUTURE),
                   "history_open_end")
    return store.history().select(*HISTORY_COLUMNS)


def rebuild_product_history_job(spark, data_dir):
    """The product history rebuilt from all stored extracts at once, deleted products marked."""
    runtime.configure(spark)
    snapshots = readers.read_product_snapshots(spark, data_dir)
    path = f"{runtime.new_run_dir(spark, 'history_rebuilt')}/product_history"
    write_table(rebuild_history(snapshots, "extracted_at", extract_times(snapshots), _products(tombstones=True)), path)
    return read_back(spark, path).select(*HISTORY_COLUMNS, "is_deleted")


def snapshot_product_changes_job(spark, data_dir):
    """The change set the last extract applies to the history of the earlier ones."""
    runtime.configure(spark)
    snapshots = readers.read_product_snapshots(spark, data_dir)
    times = extract_times(snapshots)
    snap = _products(strategy="check")
    store = replay(spark, data_dir, snap, "history_changes", runs=len(times) - 1)
    last = snapshots.filter(F.col("extracted_at") == F.lit(times[-1]))
    return run_changes(store.open_versions(), last, times[-1], snap)


# ------------------------------------------------------- reference SQL
# DuckDB dialect over a ``product_snapshots`` view.  These restate each
# strategy over the whole sequence of extracts with window functions
# (version starts, runs of presence) instead of replaying run by run.

_OBS = """
WITH snaps AS (SELECT * REPLACE (timezone('UTC', extracted_at) AS extracted_at,
                                 timezone('UTC', updated_at) AS updated_at)
               FROM product_snapshots),
ex AS (SELECT extracted_at, CAST(row_number() OVER (ORDER BY extracted_at) AS BIGINT) AS k
       FROM (SELECT DISTINCT extracted_at FROM snaps)),
obs AS (SELECT s.*, ex.k FROM (
          SELECT *, row_number() OVER (PARTITION BY extracted_at, product_id
                                       ORDER BY updated_at DESC NULLS LAST) AS rn
          FROM snaps) s JOIN ex USING (extracted_at) WHERE rn = 1 {limit}),
seq AS (SELECT *, row_number() OVER w AS i, lag(k) OVER w AS prev_k,
               (lag(product_name) OVER w IS DISTINCT FROM product_name
                OR lag(collection_name) OVER w IS DISTINCT FROM collection_name
                OR lag(base_price) OVER w IS DISTINCT FROM base_price
                OR lag(status) OVER w IS DISTINCT FROM status) AS differs
        FROM obs WINDOW w AS (PARTITION BY product_id ORDER BY k))"""


def _scd_id(ts: str) -> str:
    return (f"md5(CAST(product_id AS VARCHAR) || '|' || "
            f"coalesce(strftime({ts}, '%Y-%m-%d %H:%M:%S.%f'), ''))")


def _runs(start_rule: str) -> str:
    """Versions as runs of observations; a run starts where ``start_rule`` holds."""
    return f"""
grp AS (SELECT *, sum(CASE WHEN {start_rule} THEN 1 ELSE 0 END)
                    OVER (PARTITION BY product_id ORDER BY k ROWS UNBOUNDED PRECEDING) AS g
        FROM seq),
ver AS (SELECT product_id, g, min(k) AS start_k, max(k) AS end_k FROM grp GROUP BY 1, 2),
vrow AS (SELECT v.*, o.product_name, o.collection_name, o.base_price, o.status,
                o.extracted_at AS start_at,
                lead(o.extracted_at) OVER (PARTITION BY v.product_id ORDER BY v.start_k) AS next_start,
                (SELECT extracted_at FROM ex WHERE ex.k = v.end_k + 1) AS after_end,
                lead(v.start_k) OVER (PARTITION BY v.product_id ORDER BY v.start_k) AS next_k
         FROM ver v JOIN obs o ON o.product_id = v.product_id AND o.k = v.start_k)"""


def _select_versions(valid_to: str) -> str:
    return (f"SELECT {_scd_id('start_at')} AS scd_id, product_id, product_name, collection_name, "
            f"base_price, status, start_at AS scd_updated_at, start_at AS valid_from, "
            f"{valid_to} AS valid_to FROM vrow")


SNAPSHOT_CHECK_SQL = (_OBS.format(limit="") + ",\n" + _runs("i = 1 OR differs")
                      + "\n" + _select_versions("next_start"))

SNAPSHOT_OPEN_END_SQL = (_OBS.format(limit="") + ",\n" + _runs("i = 1 OR differs") + "\n"
                         + _select_versions(
                             "coalesce(next_start, TIMESTAMP '9999-12-31 00:00:00')"))

_INVALIDATE_RULE = "i = 1 OR prev_k <> k - 1 OR differs"

SNAPSHOT_INVALIDATE_SQL = (_OBS.format(limit="") + ",\n" + _runs(_INVALIDATE_RULE) + "\n"
                           + _select_versions("after_end"))

SNAPSHOT_TOMBSTONES_SQL = (
    _OBS.format(limit="") + ",\n" + _runs(_INVALIDATE_RULE) + "\n"
    + _select_versions("after_end").replace(" FROM vrow", ", false AS is_deleted FROM vrow")
    + f"""
UNION ALL
SELECT {_scd_id('after_end')}, product_id, product_name, collection_name, base_price, status,
       after_end, after_end,
       CASE WHEN next_k IS NOT NULL THEN next_start END, true
FROM vrow WHERE after_end IS NOT NULL AND (next_k IS NULL OR next_k > end_k + 1)""")

SNAPSHOT_TIMESTAMP_SQL = _OBS.format(limit="") + """,
acc AS (SELECT *, first_value(updated_at) OVER w AS first_u,
               max(updated_at) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
        FROM seq WINDOW w AS (PARTITION BY product_id ORDER BY k))
SELECT """ + _scd_id("updated_at") + """ AS scd_id, product_id, product_name, collection_name,
       base_price, status, updated_at AS scd_updated_at, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY product_id ORDER BY k) AS valid_to
FROM acc WHERE i = 1 OR (first_u IS NOT NULL AND updated_at > prior_max)"""

SNAPSHOT_INITIAL_SQL = _OBS.format(limit="") + """
SELECT """ + _scd_id("updated_at") + """ AS scd_id, product_id, product_name, collection_name,
       base_price, status, updated_at AS scd_updated_at, updated_at AS valid_from,
       CAST(NULL AS TIMESTAMP) AS valid_to
FROM obs WHERE k = 1"""

SNAPSHOT_CHANGES_SQL = (
    _OBS.format(limit="AND k < (SELECT max(k) FROM ex)") + ",\n" + _runs("i = 1 OR differs") + """,
cur AS (SELECT * FROM vrow WHERE next_start IS NULL),
last AS (SELECT * FROM (
           SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST) AS r
           FROM snaps WHERE extracted_at = (SELECT max(extracted_at) FROM ex))
         WHERE r = 1),
t AS (SELECT max(extracted_at) AS t FROM ex)
SELECT l.product_id, 'insert' AS change_type, l.product_name, l.collection_name, l.base_price,
       l.status, (SELECT t FROM t) AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
FROM last l LEFT JOIN cur c ON c.product_id = l.product_id
WHERE c.product_id IS NULL
   OR c.product_name IS DISTINCT FROM l.product_name
   OR c.collection_name IS DISTINCT FROM l.collection_name
   OR c.base_price IS DISTINCT FROM l.base_price OR c.status IS DISTINCT FROM l.status
UNION ALL
SELECT c.product_id, 'update', c.product_name, c.collection_name, c.base_price, c.status,
       c.start_at, (SELECT t FROM t)
FROM cur c JOIN last l ON c.product_id = l.product_id
WHERE c.product_name IS DISTINCT FROM l.product_name
   OR c.collection_name IS DISTINCT FROM l.collection_name
   OR c.base_price IS DISTINCT FROM l.base_price OR c.status IS DISTINCT FROM l.status
UNION ALL
SELECT c.product_id, 'delete', c.product_name, c.collection_name, c.base_price, c.status,
       c.start_at, (SELECT t FROM t)
FROM cur c WHERE c.product_id NOT IN (SELECT product_id FROM last)""")

HISTORY_SQL = {
    "snapshot_products_initial": SNAPSHOT_INITIAL_SQL,
    "snapshot_products_timestamp": SNAPSHOT_TIMESTAMP_SQL,
    "snapshot_products_check": SNAPSHOT_CHECK_SQL,
    "snapshot_products_invalidate_deletes": SNAPSHOT_INVALIDATE_SQL,
    "snapshot_products_tombstones": SNAPSHOT_TOMBSTONES_SQL,
    "snapshot_products_open_end": SNAPSHOT_OPEN_END_SQL,
    "snapshot_product_changes": SNAPSHOT_CHANGES_SQL,
}
