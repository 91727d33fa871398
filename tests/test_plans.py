"""Physical-plan properties that matter at scale: filters reach the scan,
columns are pruned, no Python evaluation in the core path, no Cartesian
products, and no window or sort that gathers a whole table in one task."""

from __future__ import annotations

import pytest

from gemstar.operators.analytics import basket_pairs, checkout_lines, customer_rfm
from gemstar.operators.facts import DIMENSION_KEYS, build_fact_sales_order, loaded_lines
from gemstar.operators.reports import revenue_by_country, top_cities
from gemstar.operators.staging import project_events, stage_events
from gemstar.plans import jobs
from gemstar.sources import readers


def plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


FORBIDDEN = ["CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin"]


def test_checkout_filter_reaches_the_raw_scan(spark, sf001):
    raw = readers.read_raw_events(spark, sf001)
    star = jobs.star_for(spark, sf001)
    fact = build_fact_sales_order(stage_events(raw), star.dims())
    text = plan(fact)
    assert "EqualTo(collection,checkout_success)" in text
    for bad in FORBIDDEN:
        assert bad not in text


def test_staging_prunes_unused_columns(spark, sf001):
    raw = readers.read_raw_events(spark, sf001)
    text = plan(project_events(raw).select("customer_id").distinct())
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scan and all("cart_products" not in line and "option" not in line for line in scan)


@pytest.mark.parametrize("build", [
    lambda s: revenue_by_country(s.fact, s.table("dim_location")),
    lambda s: top_cities(s.fact, s.table("dim_location")),
    lambda s: basket_pairs(s.fact),
    lambda s: customer_rfm(checkout_lines(s.staging)),
])
def test_report_plans_stay_distributed(spark, sf001, build):
    text = plan(build(jobs.star_for(spark, sf001)))
    for bad in FORBIDDEN:
        assert bad not in text
    windows = [line for line in text.splitlines() if "Window" in line and "partitionBy" in line]
    assert all("[]" not in line for line in windows)


def test_guest_rows_are_salted_in_the_shuffle(spark, sf001):
    star = jobs.star_for(spark, sf001)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(build_fact_sales_order(star.staging, star.dims()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [line for line in text.splitlines() if "hashpartitioning(_jk" in line]
    assert len(exchanges) == len(DIMENSION_KEYS) == text.count("\nJoin type: LeftOuter")


def test_stored_fact_is_scanned_once_and_not_shuffled_for_a_small_batch(spark, sf001):
    fact = jobs.star_for(spark, sf001).fact
    batch = spark.range(2).selectExpr("cast(id as string) AS event_id", "id AS product_id")
    text = plan(loaded_lines(fact, batch))
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scans == ["ReadSchema: struct<event_id:string,product_id:bigint>"]
    assert "hashpartitioning" not in text
