"""A history rebuilt from all extracts at once against one kept extract by extract."""

from __future__ import annotations

import pytest

from conftest import same_rows
from gemstar import runtime
from gemstar.operators.history import FAR_FUTURE, Snapshot, rebuild_history
from gemstar.plans import history_jobs
from gemstar.sources import readers

KINDS = [{"strategy": "timestamp"}, {}, {"invalidate_deletes": True}, {"tombstones": True}, {"open_end": FAR_FUTURE},
         {"tombstones": True, "open_end": FAR_FUTURE, "check_cols": ["status"]}]


@pytest.mark.parametrize("options", KINDS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_same_as_run_by_run(spark, request, folder, options):
    data_dir = request.getfixturevalue(folder)
    snap = Snapshot(keys=["product_id"], attributes=history_jobs.PRODUCT_ATTRIBUTES, **options)
    expected = history_jobs.replay(spark, data_dir, snap, "history_replayed").history()
    snapshots = readers.read_product_snapshots(spark, data_dir)
    got = rebuild_history(snapshots, "extracted_at", history_jobs.extract_times(snapshots), snap)
    same_rows(got.select(*expected.columns).collect(), expected.collect())


def test_rows_are_shuffled_once(spark, tmp_path):
    runtime.configure(spark)
    times = [runtime.utc(2026, m, 1) for m in (1, 2, 3)]
    rows = spark.createDataFrame([(t, 1, "a", t) for t in times], "at timestamp, id long, name string, updated_at timestamp")
    rows.write.parquet(str(tmp_path / "extracts"))
    history = rebuild_history(spark.read.parquet(str(tmp_path / "extracts")), "at", times,
                              Snapshot(keys=["id"], attributes=["name"], tombstones=True))
    assert history.count() == 1
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
