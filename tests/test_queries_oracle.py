"""Checks and analytics against their reference SQL over the same raw tables."""

from __future__ import annotations

import pytest

from conftest import duck, same_rows
from gemstar.plans import jobs
from gemstar.plans.reference_sql import RAW_QUERIES, STAR_REPORTS, reference_sql

NAMES = [n for n in list(STAR_REPORTS) + list(RAW_QUERIES)
         if n not in ("build_fact_sales_order", "stage_events", "build_dim_customer",
                      "build_dim_device", "build_dim_store")]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    got = getattr(jobs, f"{name}_job")(spark, data_dir).collect()
    expected = duck(data_dir).sql(reference_sql()[name]).fetchall()
    same_rows(got, expected)
