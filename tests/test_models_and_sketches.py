"""Queries without a fixed answer, checked by brute force, exact laws or
held-out accuracy: approximate counts and quantiles, the device graph, the
skew-safe numbering, and the learned models."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import duck
from gemstar.operators.learning import checkout_propensity
from gemstar.operators.relational import ordinal_in_group
from gemstar.plans import jobs


def test_approx_daily_visitors_close_to_exact(spark, sf001):
    got = {r["event_date"]: r["visitors"] for r in jobs.approx_daily_visitors_job(spark, sf001).collect()}
    exact = dict(duck(sf001).sql("""
        SELECT CAST(to_timestamp(time_stamp) AS DATE), count(DISTINCT device_id) FROM raw_events
        WHERE time_stamp IS NOT NULL AND device_id IS NOT NULL AND device_id <> '' GROUP BY 1""").fetchall())
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        if n < 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_order_value_quantiles_within_rank_tolerance(spark, sf001):
    from gemstar.operators.analytics import order_values

    star = jobs.star_for(spark, sf001)
    values = {}
    for r in order_values(star.fact).collect():
        values.setdefault(r["currency"], []).append(r["value"])
    got = {r["currency"]: r for r in jobs.approx_order_value_quantiles_job(spark, sf001).collect()}
    assert got.keys() == values.keys()
    for cur, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cur]["orders"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[cur][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def _components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_identity_graph_matches_union_find(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    devices = [r[0] for r in con.sql("""SELECT DISTINCT device_id FROM raw_events
        WHERE device_id IS NOT NULL AND device_id <> ''""").fetchall()]
    links = con.sql("""SELECT DISTINCT device_id, user_id_db FROM raw_events
        WHERE device_id IS NOT NULL AND device_id <> '' AND user_id_db IS NOT NULL
          AND user_id_db <> ''""").fetchall()
    by_customer = {}
    for d, c in links:
        by_customer.setdefault(c, []).append(d)
    pairs = [(ds[0], d) for ds in by_customer.values() for d in ds[1:]]
    comp = _components(pairs, devices)
    # Least device id per component, in UTF-8 byte order as Spark compares text.
    least = {}
    for d, root in comp.items():
        cur = least.get(root)
        if cur is None or d.encode() < cur.encode():
            least[root] = d
    sizes = {}
    for root in comp.values():
        sizes[root] = sizes.get(root, 0) + 1
    got = {r["device_id"]: (r["cluster_id"], r["cluster_size"])
           for r in jobs.device_identity_graph_job(spark, data_dir).collect()}
    assert got == {d: (least[comp[d]], sizes[comp[d]]) for d in devices}


def test_ordinal_in_group_splits_a_hot_group(spark):
    # One group holds most rows, so range partitioning spreads it over many
    # partitions; numbering must still run 1..n without gaps.
    rows = [("hot", i) for i in range(3000)] + [(f"g{i % 7}", i) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(16)
    out = ordinal_in_group(df, ["g"], [F.col("v").asc()], "n").collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r["g"], []).append((r["v"], r["n"]))
    for items in by_group.values():
        items.sort()
        assert [n for _, n in items] == list(range(1, len(items) + 1))


def test_customer_segments_cover_every_customer(spark, sf001):
    seg = jobs.customer_segments_job(spark, sf001)
    rfm = jobs.customer_rfm_job(spark, sf001)
    assert seg.count() == rfm.count()
    assert seg.select("customer_id").distinct().count() == rfm.count()
    labels = {r[0] for r in seg.select("segment").distinct().collect()}
    assert labels <= set(range(4)) and len(labels) > 1


def test_recommendations_are_new_ranked_products(spark, sf001):
    recs = jobs.product_recommendations_job(spark, sf001)
    star = jobs.star_for(spark, sf001)
    bought = (star.staging.filter("event_type = 'checkout_success' AND product_id IS NOT NULL")
              .select("customer_id", "product_id").distinct())
    assert recs.join(bought, ["customer_id", "product_id"]).count() == 0
    per = recs.groupBy("customer_id").agg(F.count("*").alias("n"), F.max("rank").alias("m"),
                                          F.countDistinct("product_id").alias("d"))
    assert per.filter("n > 10 OR m <> n OR d <> n").count() == 0


def test_checkout_propensity_beats_chance_on_held_out_devices(spark, sf001):
    scored, auc = checkout_propensity(jobs._raw(spark, sf001))
    assert auc > 0.6
    both = scored.groupBy("device_id").agg(F.countDistinct("split").alias("k"))
    assert both.filter("k > 1").count() == 0


def test_checkout_propensity_builds_sessions_once(spark, sf0001):
    scored, _ = checkout_propensity(jobs._raw(spark, sf0001))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Exchange" not in plan


def test_basket_pairs_with_heavy_orders_matches_brute_force(spark):
    from itertools import combinations

    from gemstar.operators.analytics import basket_pairs

    # Made-up orders: two big orders sharing products, small ones, a repeat line
    # and a line without a product.
    lines = ([("big1", p) for p in range(1, 9)] + [("big2", p) for p in range(5, 12)]
             + [("s1", 1), ("s1", 2), ("s2", 1), ("s2", 2), ("s2", 2), ("s3", 6), ("s3", 20),
                ("s4", 20), ("s4", 6), ("s5", None), ("s6", 11), ("s6", 30)])
    fact = spark.createDataFrame(lines, "order_id string, product_id long")
    orders = {}
    for o, p in lines:
        if p is not None:
            orders.setdefault(o, set()).add(p)
    counts = {}
    for prods in orders.values():
        for pair in combinations(sorted(prods), 2):
            counts[pair] = counts.get(pair, 0) + 1
    expected = {k: v for k, v in counts.items() if v >= 2}
    for heavy in (3, 1000):
        got = {(r[0], r[1]): r[2] for r in basket_pairs(fact, heavy_products=heavy).collect()}
        assert got == expected
