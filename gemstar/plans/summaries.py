"""Stored results of queries that are kept up to date."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession

from gemstar import runtime
from gemstar.sources.writers import read_back, write_table


class DefinitionChanged(ValueError):
    """A stored summary was made by another query."""


def keep_summary(spark: SparkSession, path: str, query: str, on_change: str = "replace",
                 **sources: DataFrame) -> DataFrame:
    """Create, refresh or replace the stored result of ``query`` and return it.

    ``query`` is SQL in which ``{name}`` stands for the source of that name.
    Every call stores the query's result over all rows its sources hold now.
    When the summary was made by another query, ``on_change`` decides:
    ``replace`` stores the new query's result, ``warn`` warns and ``fail``
    raises, both leaving the summary as it was.
    """
    if on_change not in ("replace", "warn", "fail"):
        raise ValueError(f"unknown choice {on_change!r}")
    rows, definition = f"{path}/rows", f"{path}/definition"
    text = " ".join(query.split())
    before = runtime.read_marker(spark, definition)
    if before is not None and before != text and on_change != "replace":
        if on_change == "fail":
            raise DefinitionChanged(f"{path} was made by: {before}")
        warnings.warn(f"{path} keeps the result of: {before}", stacklevel=2)
        return read_back(spark, rows)
    result = spark.sql(query, **sources)
    write_table(result, rows)
    runtime.write_marker(spark, definition, text)
    return read_back(spark, rows, result.schema)
