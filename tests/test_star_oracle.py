"""The star-schema build against independent SQL over the same raw tables."""

from __future__ import annotations

import pytest

from conftest import duck, same_rows
from gemstar.plans import jobs
from gemstar.plans.star import star_sql

DROP_RUN_TIME = {"dim_product": ["updated_at"], "dim_location": ["updated_at"]}


@pytest.fixture(scope="module", params=["sf001", "odd"])
def built(request, spark):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, jobs.star_for(spark, data_dir)


@pytest.mark.parametrize("table", ["stg_events", "dim_customer", "dim_device", "dim_store",
                                   "dim_product", "dim_location", "fact_sales_order"])
def test_table_matches_sql(built, table):
    data_dir, star = built
    df = star.table(table).drop(*DROP_RUN_TIME.get(table, []))
    expected = duck(data_dir).sql(star_sql(f"SELECT * FROM {table}")).fetchall()
    same_rows(df.collect(), expected)


def test_dim_date_calendar(built):
    _, star = built
    rows = {r["date_key"]: r for r in star.table("dim_date").collect()}
    assert len(rows) == 4018
    r = rows[20200517]
    assert (r["day_of_week"], r["day_name"], r["is_weekend"]) == (1, "Sunday", True)


def test_fact_keeps_checkout_rows(built):
    _, star = built
    stg = star.staging
    n = stg.filter("event_type = 'checkout_success'").count()
    assert star.fact.count() == n
    assert star.fact.select("sales_order_key").distinct().count() == n
