"""Streaming jobs (run to completion and restarted) against reference SQL."""

from __future__ import annotations

import pytest

from conftest import duck, same_rows
from gemstar import runtime
from gemstar.plans import stream_jobs
from gemstar.plans.reference_sql import load_queries, stream_sql
from gemstar.sources import readers
from gemstar.streaming import pipelines
from gemstar.streaming.deliveries import land_delivery


def _sql(name: str) -> str:
    if name == "stream_fact_load":
        return load_queries()["stream_fact_load"]
    return stream_sql()[name]


@pytest.mark.parametrize("name", ["stream_dedupe_events", "stream_revenue_by_hour",
                                  "stream_sessions", "stream_fact_load"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    got = getattr(stream_jobs, f"{name}_job")(spark, data_dir)
    same_rows(got.collect(), duck(data_dir).sql(_sql(name)).fetchall())


@pytest.mark.parametrize("name", ["stream_sessions", "stream_revenue_by_hour", "stream_deduplicated_events"])
def test_landed_files_make_one_micro_batch(spark, sf0001, tmp_path, name):
    runtime.configure(spark)
    land_delivery(readers.read_raw_events(spark, sf0001).repartition(5), f"{tmp_path}/landing", 1)
    getattr(pipelines, name)(spark, f"{tmp_path}/landing", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert [p.name for p in (tmp_path / "checkpoint" / "commits").iterdir() if p.name.isdigit()] == ["0"]
