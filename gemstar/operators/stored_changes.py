"""Merges and partition overwrites of tables in a store.

Each change writes new files for the rows that it affects and gives back the
table with them in place of the old ones; files without an affected row stay as
they are.  Readers see the change once the caller publishes it, alone or with
changes to other tables.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gemstar.operators.incremental import batch_bounds, delete_insert, merge_upsert
from gemstar.sources.key_filters import file_name
from gemstar.sources.store import StoredTable, TableStore, part_of
from gemstar.sources.writers import time_partition_value

# How partitions of each batch size are named.
TIME_FORMATS = {"hour": "%Y-%m-%d %H", "day": "%Y-%m-%d", "month": "%Y-%m", "year": "%Y"}


def affected_files(store: TableStore, table: StoredTable, batch: DataFrame, where: Column | None = None,
                   nulls_match: bool = False, among: list[str] | None = None) -> list[str]:
    """Files with a row whose key is in the batch and for which ``where`` holds.

    The key filters leave few files (unless the caller knows them, ``among``);
    of those only the key columns are read.
    """
    maybe = store.files_holding(table, batch) if among is None else among
    if not maybe:
        return []
    rows = store.read_files(table, maybe)
    rows = rows if where is None else rows.filter(where)
    rows = rows.select(*table.keys, file_name(F.col("_metadata.file_path")).alias("_file"))
    wanted = batch.select(*[F.col(k).alias(f"_b_{k}") for k in table.keys])
    same = F.lit(True)
    for k in table.keys:
        same = same & (F.col(k).eqNullSafe(F.col(f"_b_{k}")) if nulls_match else F.col(k) == F.col(f"_b_{k}"))
    return [r[0] for r in rows.join(wanted, same, "left_semi").select("_file").distinct().collect()]


def merge_rows(store: TableStore, table: StoredTable, batch: DataFrame, target_predicate: Column | None = None,
               nulls_match: bool = False, **how) -> StoredTable:
    """The table after :func:`~gemstar.operators.incremental.merge_upsert` on its keys."""
    batch = batch.select(*table.schema.names)
    files = affected_files(store, table, batch, target_predicate, nulls_match)
    merged = merge_upsert(store.read_files(table, files), batch, table.keys, target_predicate=target_predicate,
                          nulls_match=nulls_match, **how)
    return store.with_rows(table, merged, files)


def replace_keys(store: TableStore, table: StoredTable, batch: DataFrame,
                 target_predicate: Column | None = None, among: list[str] | None = None) -> StoredTable:
    """The table after :func:`~gemstar.operators.incremental.delete_insert` on its keys."""
    files = affected_files(store, table, batch, target_predicate, among=among)
    return store.with_rows(
        table, delete_insert(store.read_files(table, files), batch, table.keys, target_predicate), files)


def replace_partitions(store: TableStore, table: StoredTable, batch: DataFrame,
                       values: Sequence | None = None) -> StoredTable:
    """The table without the partitions ``values``, and with the whole batch.

    By default these are the partitions that the batch has rows for.  The
    partition of NULLs is only ever added to.
    """
    if values is None:
        part = F.col(table.part)
        values = [r[0] for r in batch.filter(part.isNotNull()).select(part.cast("string")).distinct().collect()]
    gone = {str(v) for v in values}
    return store.with_rows(table, batch, [f for f in table.files if part_of(f) in gone])


def replace_time_batches(store: TableStore, table: StoredTable, source: DataFrame, time: Column, size: str,
                         start: _dt.datetime, end: _dt.datetime) -> StoredTable:
    """The table with exactly the source's rows of every batch in a window.

    The table's partition column holds the hour, day, month or year (``size``)
    of its time; other partitions raise ``ValueError``.  The window
    ``[start, end)`` (UTC) is widened to whole batches.  Rows outside it and
    rows without a time stay as they are, so a rerun changes nothing.
    """
    text = TIME_FORMATS[size]
    for value in {part_of(f) for f in table.files} - {None}:
        try:
            _dt.datetime.strptime(value, text)
        except ValueError:
            raise ValueError(f"the table is not stored by {size}: {value}") from None
    *starts, after = batch_bounds(size, start, end)
    if not starts:
        return table
    batch = source.filter((time >= F.lit(starts[0])) & (time < F.lit(after))).withColumn(
        table.part, time_partition_value(time, size))
    return replace_partitions(store, table, batch, [at.strftime(text) for at in starts])
