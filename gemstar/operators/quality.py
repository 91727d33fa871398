"""Data-quality checks.  A check returns its failing rows; no rows is a pass.

The declared suite runs all NOT NULL checks of a table in one scan (one
conditional count per column) and all uniqueness checks of a table in one
shuffle (columns are unpivoted into ``(column, value)`` pairs and grouped
once), instead of one job per check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class ContractError(ValueError):
    """A table does not meet its declared schema or constraints."""


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Repeated non-NULL values as ``(unique_field, n_records)``."""
    return (df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("unique_field"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_records"))
            .filter(F.col("n_records") > 1))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Whole rows where ``col`` is NULL."""
    return df.filter(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Values outside ``values`` as ``(value_field, n_records)``; NULL passes."""
    c = F.col(col)
    return (df.filter(c.isNotNull() & ~c.isin(list(values)))
            .groupBy(c.alias("value_field")).agg(F.count(F.lit(1)).cast("bigint").alias("n_records")))


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """One ``from_field`` row per child row whose value has no parent; NULL passes."""
    parents = parent.select(F.col(field).alias("_parent")).filter(F.col("_parent").isNotNull()).distinct()
    kids = child.select(F.col(col).alias("from_field")).filter(F.col("from_field").isNotNull())
    return kids.join(parents, kids["from_field"] == parents["_parent"], "left_anti")


def check_where(df: DataFrame, predicate: Column | str, check, *args) -> DataFrame:
    """Run ``check(subset, *args)`` on the rows meeting ``predicate``."""
    return check(df.filter(predicate), *args)


def check_summary(failures: DataFrame, name: str, warn_if: int = 0, error_if: int = 0,
                  limit: int | None = None) -> DataFrame:
    """Reduce a failing-rows frame to ``(check_name, failures, should_warn, should_error)``.

    ``warn_if`` and ``error_if`` are thresholds the failure count must exceed.
    A ``limit`` caps the counted rows, as a preview of failures would.
    """
    rows = failures.limit(limit) if limit is not None else failures
    n = F.count(F.lit(1)).cast("bigint")
    return rows.agg(n.alias("failures")).select(
        F.lit(name).alias("check_name"),
        "failures",
        (F.col("failures") > warn_if).alias("should_warn"),
        (F.col("failures") > error_if).alias("should_error"),
    )


def measure_failures(failures: DataFrame, name: str, measure: Column | None = None,
                     warn_if: str = "> 0", error_if: str = "> 0") -> DataFrame:
    """Reduce failing rows to one number and compare it with the check's own limits.

    ``measure`` is any aggregate over the failing rows (their count by default;
    0 without rows).  ``warn_if`` and ``error_if`` are comparisons such as
    ``"> 10"`` or ``"between 1 and 5"``.
    """
    measured = failures.agg((F.count("*") if measure is None else measure).alias("failures"))
    return measured.select(
        F.lit(name).alias("check_name"), F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
    ).select("*", F.expr(f"failures {warn_if}").alias("should_warn"), F.expr(f"failures {error_if}").alias("should_error"))


def store_failures(failures: DataFrame, path: str, limit: int | None = None) -> None:
    """Save failing rows as a table (all of them unless ``limit`` is given)."""
    rows = failures.limit(limit) if limit is not None else failures
    rows.write.mode("overwrite").parquet(path)


def source_freshness(df: DataFrame, loaded_at: Column, as_of, predicate=None) -> DataFrame:
    """``(max_loaded_at, snapshotted_at)`` for the rows meeting ``predicate``."""
    rows = df.filter(predicate) if predicate is not None else df
    return rows.agg(F.max(loaded_at).alias("max_loaded_at")).select(
        "max_loaded_at", F.lit(as_of).cast("timestamp").alias("snapshotted_at"))


def schema_diff(actual: StructType, declared: StructType) -> dict[str, list[str]]:
    """Missing, extra and mistyped columns, ignoring order and nullability."""
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    return {
        "missing": [n for n in want if n not in have],
        "extra": [n for n in have if n not in want],
        "mistyped": [f"{n}: {have[n].simpleString()} != {want[n].simpleString()}"
                     for n in want if n in have and have[n] != want[n]],
    }


def enforce_contract(df: DataFrame, declared: StructType,
                     not_null: Sequence[str] = (), unique: Sequence[str] = ()) -> DataFrame:
    """Check names and types, then constraints; return ``df`` in declared order.

    Raises :class:`ContractError` naming every mismatch or violated
    constraint.  The constraint check is one aggregation over the table.
    """
    diff = schema_diff(df.schema, declared)
    if any(diff.values()):
        raise ContractError("schema mismatch: " + "; ".join(
            f"{k} {', '.join(v)}" for k, v in diff.items() if v))
    ordered = df.select(*[f.name for f in declared.fields])
    problems = []
    if not_null:
        counts = ordered.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null]).first()
        problems += [f"{c} has {counts[c]} NULL rows" for c in not_null if counts[c]]
    for c in unique:
        dup = check_unique(ordered, c).limit(1).count()
        if dup:
            problems.append(f"{c} has repeated values")
    if problems:
        raise ContractError("constraint violated: " + "; ".join(problems))
    return ordered


def reconcile_tables(actual: DataFrame, expected: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of one side missing from the other, counting repeats, tagged by side."""
    a = actual.select(*cols)
    e = expected.select(*cols)
    return (a.exceptAll(e).withColumn("side", F.lit("actual"))
            .unionByName(e.exceptAll(a).withColumn("side", F.lit("expected"))))


# ---------------------------------------------------------- declared suite

# The declared checks of the star schema: (model, column, check).
DECLARED_CHECKS = (
    [("stg_events", "event_id", "unique"), ("stg_events", "event_id", "not_null"),
     ("stg_events", "order_timestamp", "not_null")]
    + [(m, c, k) for m, cols in [
        ("dim_customer", ["customer_key", "customer_id"]),
        ("dim_product", ["product_key", "product_id"]),
        ("dim_store", ["store_key", "store_id"]),
        ("dim_device", ["device_key", "device_id"]),
        ("dim_location", ["location_key", "ip"]),
    ] for c in cols for k in ("unique", "not_null")]
    + [("dim_date", "date_key", "unique"), ("dim_date", "date_key", "not_null")]
    + [("dim_date", c, "not_null") for c in ["full_date", "day_of_week", "month_number",
                                            "month_name", "quarter_number", "year_number",
                                            "is_weekend"]]
    + [("fact_sales_order", "sales_order_key", "unique"),
       ("fact_sales_order", "sales_order_key", "not_null")]
    + [("fact_sales_order", c, "not_null") for c in ["order_id", "product_key", "customer_key",
                                                     "date_key", "order_timestamp",
                                                     "order_quantity"]]
)


def _not_null_counts(model: str, df: DataFrame, cols: list[str]) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in cols])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in cols]))
    return counts.select(stacked.alias("s")).select(
        F.lit(model).alias("model"), "s.column_name", F.lit("not_null").alias("check"),
        "s.failures")


def _unique_counts(model: str, df: DataFrame, cols: list[str]) -> DataFrame:
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("p")).select("p.*").filter(F.col("value").isNotNull())
    repeated = (pairs.groupBy("column_name", "value").count()
                .filter(F.col("count") > 1)
                .groupBy("column_name").agg(F.count(F.lit(1)).cast("bigint").alias("failures")))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(repeated, "column_name", "left").select(
        F.lit(model).alias("model"), "column_name", F.lit("unique").alias("check"),
        F.coalesce("failures", F.lit(0).cast("bigint")).alias("failures"))


def run_checks(tables: dict[str, DataFrame], checks=DECLARED_CHECKS) -> DataFrame:
    """Failures and status per declared check, ``(model, column_name, check, failures, status)``."""
    parts = []
    for model in dict.fromkeys(m for m, _, _ in checks):
        df = tables[model]
        nn = [c for m, c, k in checks if m == model and k == "not_null"]
        un = [c for m, c, k in checks if m == model and k == "unique"]
        if nn:
            parts.append(_not_null_counts(model, df, nn))
        if un:
            parts.append(_unique_counts(model, df, un))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


# Reference SQL (DuckDB dialect) for the checks over the star tables by name.
CHECK_UNIQUE_EVENT_ID_SQL = """
SELECT event_id AS unique_field, CAST(count(*) AS BIGINT) AS n_records
FROM stg_events WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

CHECK_NOT_NULL_QUANTITY_SQL = "SELECT * FROM fact_sales_order WHERE order_quantity IS NULL"

CHECK_RELATIONSHIPS_PRODUCT_SQL = """
SELECT s.product_id AS from_field FROM stg_events s
WHERE s.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_names_raw p WHERE p.product_id = s.product_id)"""

CHECK_WHERE_CHECKOUT_TIME_SQL = """
SELECT * FROM stg_events WHERE event_type = 'checkout_success' AND order_timestamp IS NULL"""

STORE_FAILURES_SUMMARY_SQL = """
SELECT 'not_null_fact_sales_order_order_quantity' AS check_name,
       CAST(count(*) AS BIGINT) AS failures, count(*) > 0 AS should_warn,
       count(*) > 0 AS should_error
FROM fact_sales_order WHERE order_quantity IS NULL"""


def declared_checks_sql(checks=DECLARED_CHECKS) -> str:
    """One SELECT per declared check, united."""
    parts = []
    for model, col, kind in checks:
        if kind == "not_null":
            n = f"(SELECT count(*) FROM {model} WHERE {col} IS NULL)"
        else:
            n = (f"(SELECT count(*) FROM (SELECT {col} FROM {model} WHERE {col} IS NOT NULL "
                 f"GROUP BY {col} HAVING count(*) > 1))")
        parts.append(f"SELECT '{model}' AS model, '{col}' AS column_name, '{kind}' AS \"check\", "
                     f"CAST({n} AS BIGINT) AS failures, "
                     f"CASE WHEN {n} = 0 THEN 'pass' ELSE 'fail' END AS status")
    return "\nUNION ALL\n".join(parts)
