"""The first build of the star schema, written as tables.

Staging is written once and every dimension and the fact read it back, so
the raw JSON is parsed once per build and each dimension scans only the
columns it needs.  The fact is stored clustered by order time.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemstar.operators import dimensions as dims
from gemstar.operators.facts import build_fact_sales_order
from gemstar.operators.staging import distinct_stored_events, stage_events
from gemstar.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_DEVICE,
    DIM_LOCATION,
    DIM_PRODUCT,
    DIM_STORE,
    FACT_SALES_ORDER,
    STAGING,
)
from gemstar.sources.writers import read_back, write_clustered, write_table

TABLE_ORDER = ["stg_events", "dim_customer", "dim_device", "dim_store", "dim_product",
               "dim_location", "dim_date", "fact_sales_order"]

TABLE_SCHEMAS = {
    "stg_events": STAGING,
    "dim_customer": DIM_CUSTOMER,
    "dim_device": DIM_DEVICE,
    "dim_store": DIM_STORE,
    "dim_product": DIM_PRODUCT,
    "dim_location": DIM_LOCATION,
    "dim_date": DIM_DATE,
    "fact_sales_order": FACT_SALES_ORDER,
}


@dataclass
class StarSchema:
    """Paths of a written star schema and readers for its tables."""

    spark: SparkSession
    root: str
    as_of: _dt.datetime | None = None
    _cache: dict = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> DataFrame:
        return read_back(self.spark, self.path(name), TABLE_SCHEMAS.get(name))

    @property
    def fact(self) -> DataFrame:
        return self.table("fact_sales_order")

    @property
    def staging(self) -> DataFrame:
        return self.table("stg_events")

    def dims(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in TABLE_ORDER if n.startswith("dim_")}


def build_star_schema(spark: SparkSession, raw: DataFrame, places: DataFrame,
                      names: DataFrame, out_dir: str, as_of=None,
                      calendar=dims.DEFAULT_CALENDAR,
                      price_style: str = "legacy") -> StarSchema:
    """Build staging, six dimensions and the fact under ``out_dir``.

    Each table is replaced if it exists, so a rerun over the same input
    writes the same tables (apart from run-time stamps).
    """
    star = StarSchema(spark, out_dir, as_of)
    write_table(stage_events(distinct_stored_events(raw), price_style, dedupe=False), star.path("stg_events"))
    stg = star.staging

    write_table(dims.build_dim_customer(stg), star.path("dim_customer"))
    write_table(dims.build_dim_device(stg), star.path("dim_device"))
    write_table(dims.build_dim_store(stg), star.path("dim_store"))
    write_table(dims.build_dim_product(stg, names, as_of), star.path("dim_product"))
    write_table(dims.build_dim_location(stg, places, as_of), star.path("dim_location"))
    write_table(dims.build_dim_date(spark, *calendar), star.path("dim_date"))

    fact = build_fact_sales_order(stg, star.dims())
    write_clustered(fact, star.path("fact_sales_order"), ["order_timestamp"])
    return star


def table_counts(star: StarSchema) -> DataFrame:
    """One row per written table with the number of rows it holds."""
    parts = [
        star.table(name).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in TABLE_ORDER
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_sql(final_select: str, extra: list[tuple[str, str]] | None = None) -> str:
    """Reference SQL (DuckDB dialect) that rebuilds the star over the raw
    views and then runs ``final_select`` against its tables by name.  ``extra``
    adds named statements after the star's, in order."""
    from gemstar.operators.facts import FACT_SALES_ORDER_SQL
    from gemstar.operators.staging import STG_EVENTS_SQL

    parts = [("stg_events", STG_EVENTS_SQL)]
    parts += [(name, dims.dimension_sql(name)) for name in TABLE_ORDER if name.startswith("dim_")]
    parts.append(("fact_sales_order", FACT_SALES_ORDER_SQL))
    parts += list(extra or [])
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in parts)
    return f"WITH {ctes}\n{final_select}"
