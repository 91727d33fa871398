"""Stored revenue, orders and units per group that grow by what is new.

Beside the totals lies the list of orders already counted in each group, so
that an order whose lines arrive in several deliveries counts once.  New lines
are looked up in both by their groups; older lines are not read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemstar.sources.store import StoredTable, TableStore

MEASURES = ["revenue", "orders", "units"]


def _sums(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    return rows.groupBy(*groups).agg(*[F.sum(m).alias(m) for m in MEASURES])


def _order_list(lines: DataFrame, groups: Sequence[str]) -> DataFrame:
    return lines.filter("order_id is not null").select(*groups, "order_id").distinct()


def add_totals(store: TableStore, tables: dict[str, StoredTable], name: str, lines: DataFrame,
               groups: Sequence[str]) -> dict[str, StoredTable]:
    """The totals ``name`` and their order list with new fact lines added; not published.

    ``lines`` holds the columns ``groups``, where NULL is a group of its own,
    and ``order_id``, ``line_total`` and ``order_quantity``.  Totals that
    ``tables`` does not hold yet are started.
    """
    orders = f"{name}_orders"
    sold = lines.select(*groups, F.col("line_total").alias("revenue"), F.lit(0).cast("long").alias("orders"),
                        F.col("order_quantity").alias("units"))
    listed = _order_list(lines, groups)
    if name not in tables:
        counted = listed.select(*groups, F.lit(None).cast("double").alias("revenue"), F.lit(1).cast("long").alias("orders"),
                                F.lit(None).cast("long").alias("units"))
        return {name: store.new_table(_sums(sold.unionByName(counted), groups), keys=groups),
                orders: store.new_table(listed, keys=[*groups, "order_id"])}

    seen = store.read_files(tables[orders], store.files_holding(tables[orders], listed))
    same = listed["order_id"] == seen["order_id"]
    for g in groups:
        same = same & listed[g].eqNullSafe(seen[g])
    listed_now = store.with_rows(tables[orders], listed.join(seen, same, "left_anti"))
    fresh = store.read_files(listed_now, set(listed_now.files) - set(tables[orders].files))
    counted = fresh.select(*groups, F.lit(None).cast("double").alias("revenue"), F.lit(1).cast("long").alias("orders"),
                           F.lit(None).cast("long").alias("units"))
    new = _sums(sold.unionByName(counted), groups)
    old = store.files_holding(tables[name], lines.select(*groups).distinct())
    return {name: store.with_rows(tables[name], _sums(store.read_files(tables[name], old).unionByName(new), groups), old),
            orders: listed_now}


SUBSETS = ["by_month", "by_country", "by_product"]
CUBE = [*SUBSETS, "month", "country_name", "product_id", "currency"]


def cube_lines(lines: DataFrame) -> DataFrame:
    """Every line once per subset of month, country and product, with the other columns NULL.

    ``lines`` are fact lines with ``country_name``.
    """
    choices = [F.struct(*[F.lit(bool(i >> b & 1)).alias(s) for b, s in enumerate(SUBSETS)]) for i in range(8)]
    values = {"month": F.trunc(F.to_date("order_timestamp"), "month"), "country_name": F.col("country_name"),
              "product_id": F.col("product_id")}
    return (lines.withColumn("_by", F.explode(F.array(*choices))).select(
        "_by.*", *[F.when(F.col(f"_by.{s}"), v).alias(n) for s, (n, v) in zip(SUBSETS, values.items(), strict=True)],
        "currency", "order_id", "line_total", "order_quantity"))
