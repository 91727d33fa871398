"""Edge cases of the building blocks, on small rows built here (odd rows
included): prices, carts, agents, dates, text, keys, merges, partition
overwrites, schema changes and type-2 history."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gemstar.functions import columns as C
from gemstar.operators import history as H
from gemstar.operators import incremental as inc
from gemstar.operators import staging
from gemstar.operators.learning import product_recommendations
from gemstar.operators.staging import stage_events
from gemstar.schemas import RAW_EVENTS
from gemstar.sources.writers import write_date_shards, write_ingestion_partitioned


def one(spark, expr, value=None, schema="v string"):
    df = spark.createDataFrame([(value,)], schema)
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("2.480,50", 2480.5), ("615,00", 615.0), ("3'15000", 315000.0), ("99.50", 9950.0),
    ("1,395.00", 1.395), ("1 200,50", None), ("12d", None), ("", None), (None, None),
])
def test_prices_warehouse_rule(spark, text, expected):
    assert one(spark, C.normalize_price, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("2.480,50", 2480.5), ("99.50", 99.5), ("1,395.00", 1395.0), ("1'72400", 172400.0),
])
def test_prices_locale_aware(spark, text, expected):
    assert one(spark, lambda c: C.normalize_price(c, "locale_aware"), text) == expected


# Made-up user agents, one per rule path.
AGENTS = [
    ("Windows Chrome Safari Edge", "desktop", "Chrome", "Windows", False),
    ("Linux Android Chrome Mobile Safari", "mobile", "Chrome", "Linux", True),
    ("iPhone like Mac OS X Mobile Safari", "mobile", "Safari", "macOS", True),
    ("iPad iOS Safari", "tablet", "Safari", "iOS", False),
    ("Android Tablet Firefox", "mobile", "Firefox", "Android", True),
    ("iPhone Edge", "desktop", "Edge", "Unknown", True),
    (None, "desktop", "Unknown", "Unknown", False),
]


@pytest.mark.parametrize("agent,kind,browser,os_name,mobile", AGENTS)
def test_agent_rules(spark, agent, kind, browser, os_name, mobile):
    df = spark.createDataFrame([(agent,)], "a string")
    r = df.select(C.classify_device_type(F.col("a")).alias("t"), C.classify_browser(F.col("a")).alias("b"),
                  C.classify_os(F.col("a")).alias("o"),
                  C.has_any(F.col("a"), C.MOBILE_MARKERS).alias("m")).first()
    assert (r["t"], r["b"], r["o"], r["m"]) == (kind, browser, os_name, mobile)


def _raw(spark, rows):
    full = [r + (None,) * (len(RAW_EVENTS.fields) - len(r)) for r in rows]
    return spark.createDataFrame(full, RAW_EVENTS)


def test_carts(spark):
    # Made-up events; some carts are deliberately broken or not arrays.
    rows = [
        ("a", "checkout_success", 1, "c1", "d1", "ip", "s", None, None,
         '[{"product_id": 7, "price": "1,00", "amount": 2}, {"product_id": "7", "amount": 5},'
         ' {"product_id": 8, "price": "2,00", "currency": "EUR", "amount": "3"}]'),
        ("b", "checkout_success", 1, "", None, None, None, None, None, "[]"),
        ("c", "checkout_success", 1, None, None, None, None, None, None, None),
        ("d", "checkout_success", 1, None, None, None, None, None, None, '{"product_id": 9}'),
        ("e", "view", None, None, None, None, None, None, None, "not json"),
        ("a", "checkout_success", 1, "c1", "d1", "ip", "s", None, None,
         '[{"product_id": 7, "price": "1,00", "amount": 2}, {"product_id": "7", "amount": 5},'
         ' {"product_id": 8, "price": "2,00", "currency": "EUR", "amount": "3"}]'),
    ]
    got = {(r["event_id"], r["product_id"]): (r["quantity"], r["unit_price"])
           for r in stage_events(_raw(spark, rows)).collect()}
    assert got == {("a", 7): (2, 1.0), ("a", 8): (3, 2.0), ("b", None): (None, None),
                   ("c", None): (None, None), ("d", None): (None, None), ("e", None): (None, None)}


def test_text_functions(spark):
    df = spark.createDataFrame([("a,b", "a--b--c")], "x string, y string")
    r = df.select(C.split_part(F.col("x"), ",", 3).alias("p3"),
                  C.split_part(F.col("y"), "--", -1).alias("last"),
                  C.split_part(F.col("x"), ",", 0).alias("p0"),
                  C.text_right(F.lit(None).cast("string"), 0).alias("r0"),
                  C.text_position("b", F.col("x")).alias("pos"),
                  C.md5_surrogate_key(F.lit("ab"), F.lit("c")).alias("k1"),
                  C.md5_surrogate_key(F.lit("a"), F.lit("bc")).alias("k2")).first()
    assert (r["p3"], r["last"], r["p0"], r["r0"], r["pos"]) == (None, "c", None, "", 3)
    assert r["k1"] == r["k2"]


KV = "k long, v string"


def test_merge_and_delete_insert(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], KV)
    merged = inc.merge_upsert(target, spark.createDataFrame([(2, None), (3, "c")], KV), ["k"])
    assert sorted(merged.collect()) == [(1, "a"), (2, None), (3, "c")]
    replaced = inc.delete_insert(target, spark.createDataFrame([(2, "x"), (2, "y")], KV), ["k"])
    assert sorted(replaced.collect()) == [(1, "a"), (2, "x"), (2, "y")]
    with pytest.raises(inc.MergeError):
        inc.merge_upsert(target, spark.createDataFrame([(2, "x"), (2, "y")], KV), ["k"])
    with pytest.raises(inc.MergeError):
        inc.merge_upsert(target, target, ["k"], update_columns=["v"], exclude_columns=["v"])


def test_partition_overwrites(spark):
    target = spark.createDataFrame([("A", 1), ("B", 2), (None, 3)], "p string, x long")
    static = inc.overwrite_static_partitions(
        target, spark.createDataFrame([("B", 9)], "p string, x long"), "p", ["A"])
    assert sorted(static.collect(), key=str) == sorted([("B", 2), (None, 3), ("B", 9)], key=str)
    dynamic = inc.overwrite_dynamic_partitions(
        target, spark.createDataFrame([("A", 7), (None, 8)], "p string, x long"), "p")
    assert sorted(dynamic.collect(), key=str) == sorted([("B", 2), (None, 3), ("A", 7), (None, 8)],
                                                        key=str)


def test_schema_changes(spark):
    target = spark.createDataFrame([(1, "x")], "k int, old string")
    batch = spark.createDataFrame([(2, "y")], "k long, new string")
    synced = inc.sync_all_columns(target, batch)
    assert synced.dtypes == [("k", "bigint"), ("new", "string")]
    assert sorted(synced.collect()) == [(1, None), (2, "y")]
    with pytest.raises(inc.SchemaChangeError):
        inc.load_fixed_schema(target, batch, "fail")
    kept = inc.load_fixed_schema(target, batch)
    assert kept.dtypes == [("k", "int"), ("old", "string")]


def _snap(spark, rows):
    return spark.createDataFrame(rows, "id long, a string, updated_at timestamp")


def _run_all(spark, extracts, snap):
    hist = spark.createDataFrame([], H.history_schema(extracts[0][1].schema, snap))
    closed = None
    for t, ex in extracts:
        step = H.run_versions(hist, ex, t, snap)
        done = step.filter(~H._is_open(snap))
        closed = done if closed is None else closed.unionByName(done)
        hist = step.filter(H._is_open(snap))
    return [r.asDict() for r in closed.unionByName(hist).orderBy("valid_from").collect()]


T = [dt.datetime(2025, 1, d) for d in (1, 2, 3, 4)]


def test_history_timestamp_ignores_value_change_without_time(spark):
    snap = H.Snapshot(keys=["id"], attributes=["a"], strategy="timestamp")
    rows = _run_all(spark, [(T[0], _snap(spark, [(1, "x", T[0])])),
                            (T[1], _snap(spark, [(1, "y", T[0])]))], snap)
    assert [(r["a"], r["valid_to"]) for r in rows] == [("x", None)]


def test_history_check_null_to_value(spark):
    snap = H.Snapshot(keys=["id"], attributes=["a"], strategy="check")
    rows = _run_all(spark, [(T[0], _snap(spark, [(1, None, T[0])])),
                            (T[1], _snap(spark, [(1, "a", T[0])]))], snap)
    assert [(r["a"], r["valid_from"], r["valid_to"]) for r in rows] == [
        (None, T[0], T[1]), ("a", T[1], None)]


def test_history_tombstones(spark):
    snap = H.Snapshot(keys=["id"], attributes=["a"], strategy="check", tombstones=True)
    present = _snap(spark, [(1, "x", T[0])])
    absent = _snap(spark, [(2, "z", T[0])])
    rows = _run_all(spark, [(T[0], present), (T[1], absent), (T[2], absent), (T[3], present)], snap)
    mine = [(r["valid_from"], r["valid_to"], r["is_deleted"]) for r in rows if r["id"] == 1]
    assert mine == [(T[0], T[1], False), (T[1], T[3], True), (T[3], None, False)]


def test_grouping_helpers(spark):
    from gemstar.operators import relational as R

    df = spark.createDataFrame([("g", "b", 2), ("g", "a", 1), ("g", None, 3), ("g", "a", 4),
                                ("h", "c", 5)], "k string, v string, n long")
    lists = {r["k"]: r["v"] for r in R.group_listagg(df, "k", "v").collect()}
    assert lists == {"g": "a,a,b", "h": "c"}
    first_two = {r["k"]: r["v"] for r in R.group_listagg(df, "k", "v", sep="|", order_by=["n"],
                                                           limit=2).collect()}
    assert first_two == {"g": "a|b", "h": "c"}
    sets = {r["k"]: r["v"] for r in R.group_array_agg(df, "k", "v", distinct=True).collect()}
    assert sets == {"g": ["a", "b"], "h": ["c"]}
    assert {r["k"]: r["v"] for r in R.group_max(df, "k", "v").collect()} == {"g": "b", "h": "c"}
    flags = R.group_bool_or(df, "k", F.col("v") == "c", "has_c").collect()
    assert {r["k"]: r["has_c"] for r in flags} == {"g": False, "h": True}
    assert [r["k"] for r in R.group_count_having(df, ["k"], F.col("n") > 1).collect()] == ["g"]
    same = R.group_any_value(df.filter("k = 'h'"), "k", "v").first()
    assert (same["k"], same["v"]) == ("h", "c")
    assert R.distinct_keys(df, ["k"]).count() == 2
    assert [r["n"] for r in R.limit_rows(R.sort_rows(df, ["n"]), 2, ["n"]).collect()] == [1, 2]
    a = spark.createDataFrame([(1,), (1,), (2,)], "x long")
    b = spark.createDataFrame([(2,), (3,)], "x long")
    assert [r["x"] for r in R.intersect_distinct(a, b).collect()] == [2]
    assert [r["x"] for r in R.except_distinct(a, b).collect()] == [1]
    days = R.date_range(spark, dt.date(2020, 2, 27), dt.date(2020, 3, 1))
    assert days.count() == 4


def test_scalar_helpers(spark):
    df = spark.createDataFrame(
        [('{"a": 1, "b": {"c": 2}, "d": [1], "e": null}', "shard_20240131", True, ["1", "x"],
          "2.6", dt.date(2020, 2, 10))],
        "j string, t string, f boolean, arr array<string>, num string, d date")
    r = df.select(
        C.json_scalar(F.col("j"), "$.a").alias("a"), C.json_scalar(F.col("j"), "$.b").alias("b"),
        C.json_scalar(F.col("j"), "$.d").alias("d"), C.json_scalar(F.col("j"), "$.e").alias("e"),
        C.regex_extract(F.col("t"), r"_(\d{8})$").alias("day"),
        C.regex_extract(F.lit("none"), r"_(\d{8})$").alias("miss"),
        C.bool_to_text(F.col("f")).alias("flag"),
        C.safe_cast(F.col("arr"), "array<int>").alias("ints"),
        C.strict_cast(F.col("num"), "bigint").alias("rounded"),
        C.period_last_day(F.col("d"), "month").alias("eom"),
        C.period_last_day(F.col("d"), "quarter").alias("eoq"),
        C.epoch_to_timestamp(F.lit(0)).alias("epoch"),
        C.null_safe_equals(F.lit(None).cast("int"), F.lit(None).cast("int"), True).alias("nn"),
        C.array_append(C.array_construct([F.lit("x")]), F.lit("y")).alias("xy"),
        C.array_concat(F.col("arr"), C.array_construct([], "string")).alias("same"),
    ).first()
    assert (r["a"], r["b"], r["d"], r["e"]) == ("1", None, None, None)
    assert (r["day"], r["miss"], r["flag"]) == ("20240131", None, "true")
    assert (r["ints"], r["rounded"]) == ([1, None], 3)
    assert (r["eom"], r["eoq"]) == (dt.date(2020, 2, 29), dt.date(2020, 3, 31))
    assert r["epoch"] == dt.datetime(1970, 1, 1) and r["nn"] is True
    assert r["xy"] == ["x", "y"] and r["same"] == ["1", "x"]


def test_corrected_agent_rules(spark):
    # Made-up agent text.
    df = spark.createDataFrame([("Mozilla (iPad; CPU OS 16_3 like Mac OS X) Mobile Safari",)], "a string")
    r = df.select(C.classify_device_type(F.col("a"), C.CORRECTED_DEVICE_TYPE_RULES).alias("t"),
                  C.classify_os(F.col("a"), C.CORRECTED_OS_RULES).alias("o"),
                  C.classify_browser(F.col("a"), C.CORRECTED_BROWSER_RULES).alias("b")).first()
    assert (r["t"], r["o"], r["b"]) == ("tablet", "iOS", "Safari")


def test_published_view_reads_its_query(spark):
    from gemstar.sources.writers import publish_view

    publish_view(spark.createDataFrame([(1,)], "x long"), "gemstar_test_view")
    assert spark.sql("SELECT sum(x) FROM gemstar_test_view").first()[0] == 1


def test_text_that_looks_like_json_stays_text(spark):
    rows = spark.createDataFrame([('{"a": "{not json", "b": {"c": 1}, "d": ["x"], "e": "[x] ring"}',)], "j string")
    got = rows.select(*(C.json_scalar(F.col("j"), f"$.{k}").alias(k) for k in "abdef")).first()
    assert tuple(got) == ("{not json", None, None, "[x] ring", None)


def test_a_busy_day_is_written_by_several_tasks(spark, tmp_path):
    day = F.timestamp_seconds(F.lit(1750000000))
    rows = spark.range(20000).select("id", day.alias("at"))
    # So few rows would otherwise be merged into one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_ingestion_partitioned(rows, str(tmp_path / "ingested"), "at")
        write_date_shards(rows, str(tmp_path / "shards"), "events_", F.col("at"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for name in ("ingested", "shards"):
        stored = spark.read.parquet(str(tmp_path / name))
        assert stored.select("id").distinct().count() == stored.count() == 20000
        assert stored.select(F.input_file_name()).distinct().count() > 1


def test_recommendations_take_long_product_ids(spark):
    ids = [5_000_000_000 + i for i in range(6)]
    bought = [(str(c), ids[(c + i) % 6]) for c in range(1, 13) for i in range(3)]
    staged = spark.createDataFrame(
        [(c, p, "checkout_success", 1, None) for c, p in bought],
        "customer_id string, product_id long, event_type string, quantity long, viewing_product_id string")
    customers = spark.createDataFrame([(c, str(c)) for c in range(1, 13)], "customer_key long, customer_id string")
    got = product_recommendations(staged, customers, k=2).collect()
    assert {r.customer_id for r in got} == {str(c) for c in range(1, 13)}
    assert {r.product_id for r in got} <= set(ids)
    assert not {(r.customer_id, r.product_id) for r in got} & set(bought)


@pytest.mark.parametrize("held", [0, 1000])
def test_only_rows_with_a_repeated_id_are_compared(spark, tmp_path, monkeypatch, held):
    # Made-up events: copies, a repeated id with different rows, and events without an id.
    ids = ["a", "a", "b", "b", "c", None, None, None]
    kinds = ["x", "x", "x", "y", "x", "x", "x", "y"]
    columns = {c.name: c.dataType.simpleString() for c in RAW_EVENTS}
    made = spark.createDataFrame(list(zip(ids, kinds, strict=True)), "_id string, collection string")
    made.select(*[F.col(c) if c in made.columns else F.lit(None).cast(t).alias(c) for c, t in columns.items()]).write.parquet(f"{tmp_path}/raw")
    monkeypatch.setattr(staging, "HELD_IDS", held)
    rows = staging.distinct_stored_events(spark.read.parquet(f"{tmp_path}/raw"))
    got = sorted((str(r["_id"]), r["collection"]) for r in rows.collect())
    assert got == [("None", "x"), ("None", "y"), ("a", "x"), ("b", "x"), ("b", "y"), ("c", "x")]
    if held:
        # One branch passes its rows on as they are; only the other compares them.
        assert rows._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1
