"""Tables changed in place: rebuilt periods, kept summaries, erased customers, widened histories."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import duck, same_rows
from gemstar import runtime
from gemstar.operators.erasure import erase_customers
from gemstar.operators.history import Snapshot
from gemstar.operators.incremental import batch_bounds
from gemstar.operators.stored_changes import replace_time_batches
from gemstar.plans import history_jobs, load_jobs
from gemstar.plans.summaries import DefinitionChanged, keep_summary
from gemstar.sources.store import TableStore
from gemstar.sources.writers import time_partition_value

utc = runtime.utc


@pytest.mark.parametrize("size", ["hour", "day", "month", "year"])
def test_rebuild_of_a_window(spark, tmp_path, size):
    runtime.configure(spark)
    store = TableStore(spark, str(tmp_path / "events"))
    schema = "id string, at timestamp"
    before = spark.createDataFrame(
        [("early", utc(2023, 1, 1)), ("gone", utc(2024, 5, 3, 7)), ("no time", None), ("late", utc(2026, 1, 1))], schema)
    store.create("events", before.withColumn("period", time_partition_value(F.col("at"), size)), part="period")
    source = spark.createDataFrame(
        [("new", utc(2024, 5, 3, 9, 30)), ("new", utc(2024, 5, 3, 9, 30)), ("outside", utc(2026, 1, 1))], schema)
    for _ in range(2):
        rebuilt = replace_time_batches(store, store.tables()["events"], source, F.col("at"), size,
                                       utc(2024, 5, 3, 7, 30), utc(2024, 5, 3, 10))
        store.publish({"events": rebuilt}, store.version())
        got = sorted(r.id for r in store.read("events").collect())
        assert got == ["early", "late", "new", "new", "no time"]
    other = "day" if size != "day" else "month"
    with pytest.raises(ValueError, match="not stored by"):
        replace_time_batches(store, rebuilt, source, F.col("at"), other, utc(2024, 5, 3), utc(2024, 5, 4))


def test_bounds_cover_whole_periods():
    assert batch_bounds("month", utc(2025, 12, 31, 5), utc(2026, 1, 1, 1)) == [
        utc(2025, 12, 1), utc(2026, 1, 1), utc(2026, 2, 1)]
    assert batch_bounds("year", utc(2024, 2, 29), utc(2024, 3, 1)) == [utc(2024, 1, 1), utc(2025, 1, 1)]


def test_months_rebuilt_from_both_deliveries(spark, sf001):
    expected = duck(sf001).sql("""
        WITH delta AS (SELECT * EXCLUDE (store_id, utm_campaign), CAST(store_id AS VARCHAR) AS store_id
                       FROM raw_events_delta),
        source AS (SELECT _id, time_stamp, cart_products, store_id FROM delta
                   UNION ALL SELECT _id, time_stamp, cart_products, store_id FROM raw_events
                   WHERE _id NOT IN (SELECT _id FROM delta WHERE _id IS NOT NULL))
        SELECT * FROM source WHERE time_stamp >= 1777593600 AND time_stamp < 1782864000
        UNION ALL SELECT _id, time_stamp, cart_products, store_id FROM raw_events
        WHERE time_stamp IS NULL OR NOT (time_stamp >= 1777593600 AND time_stamp < 1782864000)""").fetchall()
    got = load_jobs.microbatch_load_job(spark, sf001).select("_id", "time_stamp", "cart_products", "store_id")
    same_rows(got.collect(), expected)


def test_summary_follows_its_source_and_definition(spark, sf001, tmp_path):
    expected = duck(sf001).sql("""
        SELECT CAST(make_timestamp(time_stamp * 1000000) AS DATE), count(DISTINCT _id), count(DISTINCT nullif(device_id, ''))
        FROM (SELECT _id, device_id, time_stamp FROM raw_events
              UNION ALL SELECT _id, device_id, time_stamp FROM raw_events_delta) GROUP BY 1""").fetchall()
    same_rows(load_jobs.maintain_summary_job(spark, sf001).collect(), expected)

    path = str(tmp_path / "summary")
    keep_summary(spark, path, "SELECT count(*) AS n FROM {rows}", rows=spark.range(3))
    with pytest.raises(DefinitionChanged):
        keep_summary(spark, path, "SELECT sum(id) AS n FROM {rows}", "fail", rows=spark.range(9))
    with pytest.warns(UserWarning):
        kept = keep_summary(spark, path, "SELECT sum(id) AS n FROM {rows}", "warn", rows=spark.range(9))
    assert kept.first().n == 3


def test_erasure_follows_devices(spark):
    # Made-up customers, devices and addresses.
    schema = "_id string, time_stamp bigint, user_id_db string, device_id string, ip string"
    events = spark.createDataFrame([
        ("1", 1, " 7 ", "d1", "ip1"), ("2", 2, None, "d1", "ip2"), ("3", 3, "8", "d1", "ip3"),
        ("4", 4, "8", "d2", "ip4"), ("5", 5, "7", "", "ip5"), ("6", 6, None, "", "ip6"), ("6", 6, None, "", "ip6")], schema)
    requests = spark.createDataFrame([("7",), ("7 ",), (None,), ("",)], "customer_id string")
    once = erase_customers(events, requests)
    assert sorted(tuple(r)[0:1] + tuple(r)[2:] for r in once.collect()) == [
        ("1", None, None, None), ("2", None, None, None), ("3", "8", None, None), ("4", "8", "d2", "ip4"),
        ("5", None, None, None), ("6", None, "", "ip6"), ("6", None, "", "ip6")]
    assert sorted(map(str, erase_customers(once, requests).collect())) == sorted(map(str, once.collect()))


def test_history_takes_up_a_new_column(spark):
    schema = "product_id bigint, name string, updated_at timestamp"
    days = [utc(2025, 1, n) for n in (1, 2, 3)]
    first = spark.createDataFrame([(1, "a", days[0]), (2, "b", days[0])], schema)
    wider = spark.createDataFrame([(1, "a", None, days[0]), (3, "c", "x", days[0])],
                                  "product_id bigint, name string, colour string, updated_at timestamp")
    runtime.configure(spark)
    store = history_jobs.keep_history(spark, [(days[0], first), (days[1], wider), (days[2], wider)],
                                      Snapshot(["product_id"], ["name"]), "history_test", first.schema)
    got = store.history().select("product_id", "colour", F.day("valid_from"), F.day("valid_to")).collect()
    assert sorted(map(tuple, got), key=str) == [(1, None, 1, 2), (1, None, 2, None), (2, None, 1, None), (3, "x", 2, None)]


def test_delivery_grows_every_table(spark, sf001):
    rows = {r.table_name: r for r in load_jobs.load_delivery_job(spark, sf001).collect()}
    members = {"dim_customer": "user_id_db", "dim_device": "device_id", "dim_location": "ip"}
    con = duck(sf001)
    for table, column in members.items():
        before, after = con.sql(f"""
            SELECT count(DISTINCT {column}) FILTER (old) + 1, count(DISTINCT {column}) + 1
            FROM (SELECT {column}, true AS old FROM raw_events UNION ALL SELECT {column}, false FROM raw_events_delta)
            WHERE {column} <> ''""").fetchall()[0]
        assert (rows[table].rows_before, rows[table].rows_after, rows[table].failures) == (before, after, 0)
    assert len(rows) == 7 and all(r.rows_after >= r.rows_before for r in rows.values())
    assert rows["fact_sales_order"].rows_after > rows["fact_sales_order"].rows_before
