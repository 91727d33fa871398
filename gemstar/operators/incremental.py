"""Incremental loads: merges, delete+insert, partition overwrites, schema
evolution and high-water selection.

Each merge-like load is a function from ``(target, batch)`` to the next table
state.  At scale the batch is small and the target large, so every load only
*touches* target rows whose keys occur in the batch: the batch's keys are
matched against a key-only scan of the target (the build side stays the
small batch, which adaptive execution broadcasts when its measured size
allows), and no full shuffle of the target is needed to find inserts.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import StructType

from gemstar.operators.quality import schema_diff

class MergeError(ValueError):
    """A merge cannot be applied (for example several batch rows per key)."""


class SchemaChangeError(ValueError):
    """A load was refused because the batch's schema differs from the target's."""


def assert_unique_batch(batch: DataFrame, keys: Sequence[str]) -> None:
    """Fail when two batch rows share a non-NULL key."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    dup = (batch.filter(present).groupBy(*keys).count().filter(F.col("count") > 1)
           .limit(1).collect())
    if dup:
        raise MergeError(f"several batch rows share the key {dict(dup[0].asDict())}; "
                         "the merge would be ambiguous")


def merge_upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str] | None,
                 update_columns: Sequence[str] | None = None,
                 exclude_columns: Sequence[str] | None = None,
                 target_predicate: Column | None = None,
                 nulls_match: bool = False,
                 duplicates: str = "fail") -> DataFrame:
    """Update matching target rows from the batch, insert the rest, keep the others.

    A target row matches a batch row when their keys are equal and the
    optional ``target_predicate`` (over the target's columns) holds.  Matched
    rows take the batch's values for ``update_columns`` (default: every
    column, or every column but ``exclude_columns``); unmatched batch rows are
    inserted whole.  Repeated target rows with one key each take the update.
    With no key the merge only inserts.  Several batch rows per key fail.
    Composite keys never match on NULL; a single key matches NULL to NULL
    only when ``nulls_match`` is set.  Several batch rows sharing a key fail
    the merge (``duplicates="fail"``), or only when they would update the
    same target row (``"fail_if_matched"``; unmatched ones are all inserted).
    """
    if update_columns is not None and exclude_columns is not None:
        raise MergeError("give either update_columns or exclude_columns, not both")
    cols = target.columns
    batch = batch.select(*cols)
    if not keys:
        return target.unionByName(batch)
    if duplicates == "fail":
        assert_unique_batch(batch, keys)
    elif duplicates != "fail_if_matched":
        raise ValueError(f"unknown duplicates policy {duplicates!r}")
    if update_columns is None:
        update_columns = [c for c in cols if c not in set(exclude_columns or ())]
    updated = set(update_columns)
    single_null_safe = len(keys) == 1 and nulls_match

    def keys_equal(left: DataFrame, left_names, right: DataFrame, right_names) -> Column:
        cond = None
        for a, z in zip(left_names, right_names):
            c = left[a].eqNullSafe(right[z]) if single_null_safe else (left[a] == right[z])
            cond = c if cond is None else cond & c
        return cond

    b = batch.select(*[F.col(c).alias(f"_b_{c}") for c in cols], F.lit(True).alias("_b_hit"))
    b_keys = [f"_b_{k}" for k in keys]
    ok = (F.coalesce(target_predicate, F.lit(False)) if target_predicate is not None
          else F.lit(True))
    t = target.withColumn("_t_ok", ok)
    joined = t.join(b, keys_equal(t, keys, b, b_keys) & t["_t_ok"], "left")
    hit = F.coalesce(F.col("_b_hit"), F.lit(False))
    next_target = joined.select(*[
        F.when(hit, F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c) if c in updated else F.col(c)
        for c in cols])

    # Keys that matched some target row: a key-only scan of the eligible
    # target rows semi-joined to the (small) batch keys.
    eligible = t.filter("_t_ok").select(*keys)
    batch_keys = b.select(*b_keys)
    matched = eligible.join(batch_keys, keys_equal(eligible, keys, batch_keys, b_keys),
                            "left_semi").distinct()
    if duplicates == "fail_if_matched":
        assert_unique_batch(batch.join(matched, keys_equal(batch, keys, matched, keys),
                                       "left_semi"), keys)
    inserted = batch.join(matched, keys_equal(batch, keys, matched, keys), "left_anti")
    return next_target.unionByName(inserted)


def delete_insert(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                  target_predicate: Column | None = None) -> DataFrame:
    """Delete target rows whose key is in the batch (and meet the predicate),
    then insert the whole batch, repeats included.  NULL keys never match."""
    batch = batch.select(*target.columns)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    batch_keys = batch.filter(present).select(*keys).distinct()
    if target_predicate is None:
        keep = target.join(batch_keys, list(keys), "left_anti")
    else:
        flagged = target.join(batch_keys.withColumn("_hit", F.lit(True)), list(keys), "left")
        doomed = F.coalesce(F.col("_hit"), F.lit(False)) & F.coalesce(target_predicate, F.lit(False))
        keep = flagged.filter(~doomed).select(*target.columns)
    return keep.unionByName(batch)


def append_rows(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Every target row then every batch row, by the target's column names."""
    return target.unionByName(batch.select(*target.columns))


# --------------------------------------------------------------- partitions

def partition_value_filter(part: Column, values: Sequence) -> Column:
    """Rows whose partition value is not listed (NULL counts as not listed)."""
    return ~F.coalesce(part.isin(list(values)), F.lit(False))


def overwrite_static_partitions(target: DataFrame, batch: DataFrame, field: str,
                                values: Sequence) -> DataFrame:
    """Next state: target rows outside the listed partitions, then the whole batch."""
    kept = target.filter(partition_value_filter(F.col(field), values))
    return kept.unionByName(batch.select(*target.columns))


def overwrite_dynamic_partitions(target: DataFrame, batch: DataFrame, field: str) -> DataFrame:
    """Next state: target rows of partitions absent from the batch, then the batch.

    The NULL partition is never replaced; batch rows with a NULL value are
    added to it.
    """
    replaced = batch.select(field).filter(F.col(field).isNotNull()).distinct()
    kept = target.join(replaced, field, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def batch_bounds(size: str, start: _dt.datetime, end: _dt.datetime) -> list[_dt.datetime]:
    """Starts of all hours, days, months or years that touch ``[start, end)``, then the end of the last."""
    first = {"hour": {}, "day": {"hour": 0}, "month": {"hour": 0, "day": 1}, "year": {"hour": 0, "day": 1, "month": 1}}
    bounds = [start.replace(minute=0, second=0, microsecond=0, **first[size])]
    while bounds[-1] < end:
        at = bounds[-1]
        if size in ("hour", "day"):
            bounds.append(at + _dt.timedelta(**{f"{size}s": 1}))
        else:
            months = at.year * 12 + at.month - 1 + (12 if size == "year" else 1)
            bounds.append(at.replace(year=months // 12, month=months % 12 + 1))
    return bounds


# ------------------------------------------------------------ schema changes

def conform_to(batch: DataFrame, schema: StructType) -> DataFrame:
    """The batch in ``schema``'s columns: missing ones NULL, others cast, extras dropped."""
    have = set(batch.columns)
    return batch.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType))
        .alias(f.name) for f in schema.fields])


def load_fixed_schema(target: DataFrame, batch: DataFrame, policy: str = "ignore") -> DataFrame:
    """Rows to append under the target's schema.

    ``ignore`` loads the target's columns only (new ones dropped, missing
    ones NULL, retyped ones cast).  ``fail`` raises, naming added, removed and
    retyped columns.
    """
    if policy == "fail":
        diff = schema_diff(batch.schema, target.schema)
        if any(diff.values()):
            raise SchemaChangeError(
                f"batch schema differs: added {diff['extra']}, removed {diff['missing']}, "
                f"retyped {[m.split(':')[0] for m in diff['mistyped']]}")
    elif policy != "ignore":
        raise ValueError(f"unknown schema policy {policy!r}")
    return conform_to(batch, target.schema)


def append_new_columns_schema(target: StructType, batch: StructType) -> StructType:
    """Target columns in order, then the batch's new columns."""
    names = {f.name for f in target.fields}
    return StructType(list(target.fields) + [f for f in batch.fields if f.name not in names])


def load_append_new_columns(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Every target row then every batch row; new columns added, removed ones kept.

    Columns present in both keep the target's type.
    """
    schema = append_new_columns_schema(target.schema, batch.schema)
    return conform_to(target, schema).unionByName(conform_to(batch, schema))


def sync_all_columns(target: DataFrame, batch: DataFrame,
                     converters: dict[str, Column] | None = None) -> DataFrame:
    """Rewrite the target into the batch's columns and types, then append the batch.

    Dropped columns disappear, new ones are NULL in old rows and retyped ones
    convert with ``converters[name]`` (an expression over the old column) or
    a safe cast.
    """
    converters = converters or {}
    have = set(target.columns)
    rewritten = target.select(*[
        (converters[f.name] if f.name in converters else
         F.col(f.name).try_cast(f.dataType) if f.name in have else
         F.lit(None).cast(f.dataType)).alias(f.name)
        for f in batch.schema.fields])
    return rewritten.unionByName(batch)


def load_after_high_water(target: DataFrame, batch: DataFrame, field: str) -> DataFrame:
    """Batch rows strictly newer than the target's greatest ``field``.

    An empty target (no non-NULL value) loads every batch row.
    """
    timed = isinstance(target.schema[field].dataType, T.TimestampType)
    greatest = F.max(field)
    high = target.agg(F.unix_micros(greatest) if timed else greatest).first()[0]
    if high is None:
        return batch
    # A time passes through Python as a number, so the driver's zone cannot move it.
    return batch.filter(F.col(field) > (F.timestamp_micros(F.lit(high)) if timed else F.lit(high)))
