"""Loads, storage layouts and table management against their reference SQL."""

from __future__ import annotations

import pytest

from conftest import duck, same_rows
from gemstar.operators.incremental import MergeError
from gemstar.plans import load_jobs
from gemstar.plans.reference_sql import load_queries

RUN_TIME = {"refresh_dim_product": ["updated_at"]}
STREAMING = {"stream_fact_load"}
NAMES = [n for n in load_queries() if n not in STREAMING]

# When the later delivery repeats an event id, a merge must refuse to run:
# the upsert on any repeat, the others when a repeated id would update a row.
REPEATS_SQL = {
    "merge_upsert_events": """
        SELECT count(*) FROM (SELECT _id FROM raw_events_delta WHERE _id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)""",
    "merge_selected_columns": """
        SELECT count(*) FROM (SELECT _id FROM raw_events_delta WHERE _id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1) d
        WHERE d._id IN (SELECT _id FROM raw_events)""",
    "merge_with_predicates": """
        SELECT count(*) FROM (SELECT _id FROM raw_events_delta WHERE _id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1) d
        WHERE d._id IN (SELECT _id FROM raw_events WHERE time_stamp >= 1780272000)""",
}


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_load_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    job = getattr(load_jobs, f"{name}_job")
    if name in REPEATS_SQL and con.sql(REPEATS_SQL[name]).fetchall()[0][0]:
        with pytest.raises(MergeError):
            job(spark, data_dir)
        return
    got = job(spark, data_dir).drop(*RUN_TIME.get(name, []))
    same_rows(got.collect(), con.sql(load_queries()[name]).fetchall())
