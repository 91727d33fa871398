"""Orders, visits and attribution: reference SQL over whole tables, and small made-up rows."""

from __future__ import annotations

import datetime as _dt

import pytest
from pyspark.sql import functions as F

from conftest import duck, same_rows
from gemstar import runtime
from gemstar.operators import orders, quality, visits
from gemstar.operators.staging import staging_sql
from gemstar.plans import sales_jobs, stream_jobs
from gemstar.plans.star import star_sql
from gemstar.schemas import FACT_SALES_ORDER, RAW_EVENTS
from gemstar.streaming.pipelines import CART_REMINDERS_SQL

STAGED_VISITS = staging_sql("session_events")
CASES = {
    sales_jobs.build_fact_orders_job: star_sql(f"SELECT * FROM ({orders.FACT_ORDERS_SQL})"),
    sales_jobs.customer_cohorts_job: star_sql(f"SELECT * FROM ({orders.CUSTOMER_COHORTS_SQL})"),
    sales_jobs.build_fact_visits_job: visits.FACT_VISITS_SQL,
    sales_jobs.channel_attribution_job: visits.CHANNEL_ATTRIBUTION_SQL.format(stg=STAGED_VISITS),
    stream_jobs.stream_cart_reminders_job: CART_REMINDERS_SQL.format(stg=STAGED_VISITS),
}


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job):
    data_dir = request.getfixturevalue(folder)
    same_rows(job(spark, data_dir).collect(), duck(data_dir).sql(CASES[job]).fetchall())


def _events(spark, rows):
    """Raw events from dicts; the other columns are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in RAW_EVENTS.fields) for r in rows], RAW_EVENTS)


def test_restated_prices(spark):
    # Made-up carts.
    prices = ["99.50", "1,395.00", "2.480,50", "1'724", None, "12d"]  # 99.5, 1395, 2480.5, 1724, none, none
    cart = ",".join(f'{{"product_id":{i},"price":{"null" if p is None else chr(34) + p + chr(34)},'
                    f'"currency":"EUR","amount":2}}' for i, p in enumerate(prices))
    raw = _events(spark, [{"_id": "a", "collection": "checkout_success", "cart_products": f"[{cart}]"}])
    row = orders.restated_revenue(raw).first()
    assert (row.lines, row.changed_lines) == (6, 2)
    assert row.restated_revenue == pytest.approx(2 * (99.5 + 1395 + 2480.5 + 1724))
    assert row.revenue == pytest.approx(2 * (9950 + 1.395 + 2480.5 + 1724))


def test_sale_keeps_the_product_line_it_had(spark):
    runtime.configure(spark)

    def day(n):
        return runtime.utc(2025, 3, n)

    blank = dict.fromkeys(FACT_SALES_ORDER.fieldNames())
    sold = [(1, day(1)), (1, day(5)), (1, day(9)), (None, day(5)), (2, None)]
    fact = spark.createDataFrame([tuple({**blank, "product_id": p, "order_timestamp": t, "order_quantity": 1}.values())
                                  for p, t in sold], FACT_SALES_ORDER)
    history = spark.createDataFrame(
        [(1, "ring", "new", day(2), day(9)), (1, "ring", "old", day(9), None), (2, "pin", "new", day(1), None)],
        "product_id bigint, collection_name string, status string, valid_from timestamp, valid_to timestamp")
    got = {(r.collection_name, r.status): r.lines for r in orders.revenue_by_product_line(fact, history).collect()}
    assert got == {("ring", "new"): 1, ("ring", "old"): 1, (None, None): 3}


def test_measure_and_limits_of_a_check(spark):
    failing = spark.createDataFrame([(3,), (4,)], "n int")
    row = quality.measure_failures(failing, "sum", F.sum("n"), "> 6", "> 7").first()
    assert tuple(row) == ("sum", 7, True, False)
    assert tuple(quality.measure_failures(failing.limit(0), "none", F.sum("n")).first()) == ("none", 0, False, False)


def test_repeated_checkout_counts_once(spark):
    blank = dict.fromkeys(FACT_SALES_ORDER.fieldNames())
    first, again = runtime.utc(2025, 1, 1), runtime.utc(2025, 1, 1) + _dt.timedelta(minutes=1)
    lines = [("b", first, "EUR", 5.0), ("b", first, None, 1.0), ("a", again, "USD", 5.0), ("c", None, "USD", 5.0)]
    fact = spark.createDataFrame([tuple({**blank, "order_id": "o", "event_id": e, "order_timestamp": t, "currency": c,
                                         "line_total": x}.values()) for e, t, c, x in lines], FACT_SALES_ORDER)
    row = orders.build_fact_orders(fact).first()
    assert (row.event_id, row.lines, row.currency, row.order_total, row.repeat_events) == ("b", 2, "EUR", 6.0, 2)
