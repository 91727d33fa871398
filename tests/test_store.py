"""Stored tables: atomic changes that leave untouched files alone, loads that can be withdrawn or corrected."""

from __future__ import annotations

import datetime as dt
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import duck, same_rows
from gemstar import runtime
from gemstar.operators.incremental import MergeError, merge_upsert
from gemstar.operators.stored_changes import merge_rows, replace_keys, replace_partitions
from gemstar.plans import load_jobs, loads
from gemstar.plans.running_totals import add_totals
from gemstar.sources import key_filters, readers
from gemstar.sources.store import StaleVersion, TableStore


@pytest.fixture
def store(spark, tmp_path):
    runtime.configure(spark)
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def numbers(spark, store):
    """Ten files of a hundred numbered rows each, and a few without a number."""
    rows = spark.range(1000).selectExpr("id", "concat('old ', id) AS text").unionByName(
        spark.createDataFrame([(None, "none"), (None, "none")], "id long, text string"))
    store.create("numbers", rows.repartitionByRange(10, "id"), keys=["id"])
    return store.tables()["numbers"]


def change(store, name, change, *args, **how):
    after = store.version()
    store.publish({name: change(store, store.tables(after)[name], *args, **how)}, after)
    return store.tables()[name]


def test_merge_writes_only_touched_files(spark, store, numbers):
    batch = spark.createDataFrame([(5, "new 5"), (7, "new 7"), (950, "new 950"), (5000, "new"), (None, "new none")],
                                  "id long, text string")
    before = store.read("numbers")
    expected = merge_upsert(before, batch, ["id"]).collect()
    after = change(store, "numbers", merge_rows, batch)
    assert len(set(numbers.files) - set(after.files)) == 2
    assert sorted(map(str, store.read("numbers").collect())) == sorted(map(str, expected))
    # Rows that may not match keep their files.
    after = change(store, "numbers", merge_rows, batch.limit(1), target_predicate=F.col("text") == "other")
    assert set(numbers.files) - set(after.files) and store.read("numbers").filter("id = 5").count() == 2
    with pytest.raises(MergeError):
        change(store, "numbers", merge_rows, batch.unionByName(batch))
    assert store.tables()["numbers"] == after


def test_replaced_keys(spark, store, numbers):
    batch = spark.createDataFrame([(5, "a"), (5, "b"), (None, "c")], "id long, text string")
    after = change(store, "numbers", replace_keys, batch)
    assert len(set(numbers.files) - set(after.files)) == 1
    got = store.read("numbers").filter("id = 5 OR id IS NULL").collect()
    assert sorted(r.text for r in got) == ["a", "b", "c", "none", "none"]


def test_stop_before_publishing_changes_nothing(spark, store, numbers, monkeypatch):
    batch = spark.createDataFrame([(5, "new")], "id long, text string")

    def stopped(*_):
        raise KeyboardInterrupt

    for step in ("write_marker", "publish_file"):
        with monkeypatch.context() as m:
            m.setattr(runtime, step, stopped)
            with pytest.raises(KeyboardInterrupt):
                change(store, "numbers", merge_rows, batch)
        assert store.tables()["numbers"] == numbers
    change(store, "numbers", merge_rows, batch)
    assert store.read("numbers").filter("text = 'new'").count() == 1


def test_two_writers_and_going_back(spark, store, numbers):
    empty = spark.createDataFrame([], "id long, text string")
    store.create("other", empty, keys=["id"])
    assert store.read("other").count() == 0 and store.files_holding(store.tables()["other"], empty) == []
    with pytest.raises(StaleVersion):
        store.publish({"other": numbers}, 1)
    store.create("numbers", empty)
    assert store.restore(2) == 4 and store.read("numbers").count() == 1002
    assert store.read("numbers", version=3).count() == 0


def test_a_lookup_holds_the_places_of_one_probe():
    hashes = np.arange(1 << 18)
    tracemalloc.start()
    for probe in range(key_filters.PROBES):
        key_filters._places(hashes, 1 << 20, probe)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2.5 * hashes.nbytes


def test_key_filters_miss_no_key(spark, store, monkeypatch):
    monkeypatch.setattr(key_filters, "BLOCK", 100)
    rows = spark.range(3000).selectExpr("CAST(id AS string) AS name", "id % 7 AS number")
    store.create("t", rows.repartition(6, F.col("number") % 6), keys=["name", "number"])
    table = store.tables()["t"]
    for name in range(0, 3000, 371):
        wanted = spark.createDataFrame([(str(name), name % 7)], "name string, number long")
        held = store.files_holding(table, wanted)
        assert len(held) == 1 and store.read_files(table, held).join(wanted, ["name", "number"]).count() == 1
    filled = store.read("t").select("_metadata.file_path").distinct().count()
    assert len(store.files_holding(table, rows)) == filled


def test_partitions(spark, store):
    days = [dt.date(2026, 6, d) for d in (27, 28, 29)]
    start = [(1, days[0]), (2, days[1]), (3, days[2]), (4, None)]
    store.create("by_day", spark.createDataFrame(start, "x long, d date"), part="d")
    # The 28th has no new rows, so it empties; the 29th is replaced.
    batch = spark.createDataFrame([(9, days[2]), (8, days[0]), (7, None)], "x long, d date")
    change(store, "by_day", replace_partitions, batch, [days[1], days[2]])
    assert {tuple(r) for r in store.read("by_day").collect()} == {
        (1, days[0]), (8, days[0]), (9, days[2]), (4, None), (7, None)}
    change(store, "by_day", replace_partitions, batch.filter("x <> 9"))
    assert {tuple(r) for r in store.read("by_day").collect()} == {(8, days[0]), (9, days[2]), (4, None), (7, None)}


def test_totals_count_an_order_once(spark, store):
    schema = "day string, order_id string, line_total double, order_quantity long"
    first = spark.createDataFrame([("mon", "a", 1.0, 1), ("mon", "b", 2.0, 1), (None, None, None, None)], schema)
    second = spark.createDataFrame([("mon", "a", 4.0, 2), ("mon", "c", 8.0, 1), ("tue", "a", 1.0, 1), (None, "a", None, None)], schema)
    tables = {}
    for lines in (first, second):
        tables |= add_totals(store, tables, "per_day", lines, ["day"])
    got = {tuple(r) for r in store.read_files(tables["per_day"]).select("day", "revenue", "orders", "units").collect()}
    assert got == {("mon", 15.0, 3, 5), ("tue", 1.0, 1, 1), (None, None, 1, None)}


# ------------------------------------------------------------------ deliveries

NOT_DENSE = [c for c in loads.FACT_COLUMNS if c not in ("customer_key", "device_key", "store_key")]


def test_withdrawn_delivery_leaves_no_trace(spark, sf0001, tmp_path):
    runtime.configure(spark)
    sources = [readers.read_session_events(spark, sf0001), readers.read_delta_as_raw(spark, sf0001),
               readers.read_raw_events(spark, sf0001)]
    lookups = readers.read_ip_locations(spark, sf0001), readers.read_product_names(spark, sf0001)

    def loaded(name, raws):
        wh = loads.empty_warehouse(spark, str(tmp_path / name))
        for i, raw in enumerate(raws):
            wh = loads.load_fact_incremental(wh, raw, *lookups, str(tmp_path / f"{name}-{i}"))
        return wh

    every = loaded("every", sources)
    expected = loaded("without", [sources[0], sources[2]]).fact().select(*NOT_DENSE).collect()
    left = loads.withdraw_delivery(every, 3)
    same_rows(left.fact().select(*NOT_DENSE).collect(), expected)
    same_rows(loads.withdraw_delivery(left, 3).fact().collect(), left.fact().collect())
    for name in loads.DIM_NAMES:
        same_rows(left.table(name).collect(), every.table(name).collect())


def test_small_delivery_adds_only_its_members(spark, sf0001, tmp_path):
    runtime.configure(spark)
    wh = load_jobs.stored_warehouse(spark, sf0001, str(tmp_path))
    lookups = readers.read_ip_locations(spark, sf0001), readers.read_product_names(spark, sf0001)
    raw = readers.read_raw_events(spark, sf0001).filter("user_id_db <> ''").limit(1).withColumn("user_id_db", F.lit("new one"))
    after = loads.load_fact_incremental(wh, raw, *lookups, str(tmp_path / "load"))
    assert set(wh.tables["dim_customer"].files) < set(after.tables["dim_customer"].files)
    new = after.store.read_files(after.tables["dim_customer"],
                                 set(after.tables["dim_customer"].files) - set(wh.tables["dim_customer"].files)).collect()
    assert [r.customer_id for r in new] == ["new one"] and new[0].customer_key == wh.table("dim_customer").count()


def test_corrections_settle(spark, sf0001, tmp_path):
    runtime.configure(spark)
    wh = load_jobs.stored_warehouse(spark, sf0001, str(tmp_path))
    args = (readers.read_delta_as_raw(spark, sf0001), readers.read_ip_locations(spark, sf0001),
            readers.read_product_names(spark, sf0001))
    for attempt in range(2):
        new, lines = loads.prepare_lines(wh, *args, str(tmp_path / f"load{attempt}"))
        fact, changes = loads.correct_lines(wh, lines)
        assert (changes.count() > 0) == (attempt == 0)
        wh.store.publish(new | fact, wh.release)
        wh = loads.Warehouse.latest(wh.store)
    sent = lines.select(*loads.FACT_COLUMNS)
    stored = wh.fact().join(sent.select("event_id").distinct(), "event_id", "left_semi").select(*sent.columns)
    same_rows(stored.collect(), sent.collect())


def test_resumed_load_publishes_what_was_ready(spark, sf0001, tmp_path, monkeypatch):
    runtime.configure(spark)
    wh = load_jobs.stored_warehouse(spark, sf0001, str(tmp_path))
    args = (wh, readers.read_delta_as_raw(spark, sf0001), readers.read_ip_locations(spark, sf0001),
            readers.read_product_names(spark, sf0001), str(tmp_path / "load"))
    with monkeypatch.context() as m:
        m.setattr(TableStore, "publish_draft", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            loads.load_fact_incremental(*args)
    assert wh.store.version() == wh.release
    monkeypatch.setattr(loads, "prepare_delivery", None)
    first = loads.load_fact_incremental(*args)
    again = loads.load_fact_incremental(*args)
    assert first.release == again.release == wh.release + 1
    expected = duck(sf0001).sql(load_jobs_sql()).fetchall()
    same_rows(again.fact().collect(), expected)


def load_jobs_sql() -> str:
    from gemstar.plans.reference_sql import load_queries

    return load_queries()["load_fact_incremental"]


def test_keys_are_grouped_once_however_many_filters(spark, store):
    rows = spark.range(1000).selectExpr("CAST(id AS string) AS name")
    store.create("t", rows.repartition(4), keys=["name"])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        folder = store.tables()["t"].files[0].split("/")[0]
        filters = spark.read.parquet(f"{store.root}/filters/{folder}")
        held = key_filters.files_with_keys(filters, rows, ["name"])
        assert held._jdf.queryExecution().executedPlan().toString().count("MapInArrow ") == 1
        assert held.count() == len(store.tables()["t"].files)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
