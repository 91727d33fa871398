"""Product-catalog history jobs against their reference SQL, plus the laws
every history must keep."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import duck, same_rows
from gemstar.plans import history_jobs
from gemstar.plans.history_jobs import HISTORY_SQL


@pytest.mark.parametrize("name", list(HISTORY_SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    got = getattr(history_jobs, f"{name}_job")(spark, data_dir)
    expected = duck(data_dir).sql(HISTORY_SQL[name]).fetchall()
    same_rows(got.collect(), expected)
    if name != "snapshot_product_changes":
        _laws(got, open_end=name.endswith("open_end"))


def _laws(history, open_end: bool):
    far = F.lit("9999-12-31 00:00:00").cast("timestamp")
    is_open = (F.col("valid_to") == far) if open_end else F.col("valid_to").isNull()
    assert history.groupBy("scd_id").count().filter("count > 1").count() == 0
    per_product = history.groupBy("product_id").agg(F.count_if(is_open).alias("n_open"))
    assert per_product.filter("n_open > 1").count() == 0
    w = Window.partitionBy("product_id").orderBy("valid_from")
    nxt = history.withColumn("_next", F.lead("valid_from").over(w))
    overlap = nxt.filter(F.col("_next").isNotNull() & F.col("valid_to").isNotNull()
                         & (F.col("valid_to") > F.col("_next")))
    assert overlap.count() == 0
