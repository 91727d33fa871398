"""Every report against its reference SQL over the same raw tables."""

from __future__ import annotations

import pytest

from conftest import duck, same_rows
from gemstar.plans import jobs
from gemstar.plans.reference_sql import STAR_REPORTS
from gemstar.plans.star import star_sql

REPORTS = [n for n in STAR_REPORTS if not n.startswith(("build_", "stage_"))]


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    job = getattr(jobs, f"{name}_job")
    got = job(spark, data_dir).collect()
    expected = duck(data_dir).sql(star_sql(STAR_REPORTS[name])).fetchall()
    same_rows(got, expected)
