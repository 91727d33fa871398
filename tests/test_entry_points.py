"""The star build's table counts against reference SQL, and the build's laws."""

from __future__ import annotations

from conftest import duck, same_rows
from gemstar.plans import jobs
from gemstar.plans.reference_sql import reference_sql


def test_build_star_schema_counts(spark, sf001):
    first = jobs.build_star_schema_job(spark, sf001).collect()
    same_rows(first, duck(sf001).sql(reference_sql()["build_star_schema"]).fetchall())
    again = jobs.build_star_schema_job(spark, sf001).collect()
    assert sorted(first) == sorted(again)
