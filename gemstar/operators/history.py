"""Type-2 history (slowly changing dimensions) of a keyed source table.

Each run compares one full extract of the source with the history's open
versions in a single full outer join on the key, and derives per key the
actions of the run (``insert``, ``update``, ``delete``) and the versions they
produce.  Closed versions never change again, so a stored history keeps them
in an append-only part and rewrites only the (much smaller) open part per
run.

Strategies:

* ``timestamp``: a version opens when the source's update time is strictly
  later than the open version's; NULL is never later.
* ``check``: a version opens when any checked column differs (NULL equals
  only NULL), at the run time.

Options for ``check``: ``invalidate_deletes`` closes the open version of a
key missing from the extract; ``tombstones`` also opens a version flagged
deleted, holding the last values, which closes when the key returns;
``open_end`` marks open versions with a far-future end instead of NULL.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

FAR_FUTURE = _dt.datetime(9999, 12, 31, tzinfo=_dt.timezone.utc)


@dataclass
class Snapshot:
    """How to keep history of a source: key, attributes and strategy."""

    keys: Sequence[str]
    attributes: Sequence[str]
    strategy: str = "check"
    updated_at: str = "updated_at"
    check_cols: Sequence[str] | None = None
    invalidate_deletes: bool = False
    tombstones: bool = False
    open_end: _dt.datetime | None = None

    def checked(self) -> list[str]:
        return list(self.check_cols) if self.check_cols is not None else list(self.attributes)


def history_schema(source: StructType, snap: Snapshot) -> StructType:
    by_name = {f.name: f for f in source.fields}
    ts = by_name[snap.updated_at].dataType
    fields = [StructField("scd_id", StringType(), True)]
    fields += [by_name[k] for k in snap.keys] + [by_name[a] for a in snap.attributes]
    fields += [StructField(n, ts, True) for n in ("scd_updated_at", "valid_from", "valid_to")]
    fields += [StructField("is_deleted", BooleanType(), True)]
    return StructType(fields)


def version_id(keys: Sequence[Column], updated: Column) -> Column:
    """MD5 of key and version time, ``|``-separated, NULL as empty text."""
    parts = [F.coalesce(k.cast("string"), F.lit("")) for k in keys]
    parts.append(F.coalesce(F.date_format(updated, "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("")))
    return F.md5(F.concat_ws("|", *parts))


def latest_per_key(extract: DataFrame, snap: Snapshot) -> DataFrame:
    """One source row per key: the greatest update time (NULL lowest).

    Rows sharing key and extract time are delivered copies, so the remaining
    ties are between equal rows.
    """
    w = Window.partitionBy(*snap.keys).orderBy(F.col(snap.updated_at).desc_nulls_last())
    return extract.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def _is_open(snap: Snapshot) -> Column:
    vt = F.col("valid_to")
    if snap.open_end is not None:
        return vt.isNull() | (vt == F.lit(snap.open_end).cast("timestamp"))
    return vt.isNull()


def _open_value(snap: Snapshot) -> Column:
    return (F.lit(snap.open_end).cast("timestamp") if snap.open_end is not None
            else F.lit(None).cast("timestamp"))


def _joined(open_versions: DataFrame, extract: DataFrame, snap: Snapshot) -> DataFrame:
    """Open versions full-outer-joined with the extract on the key."""
    h = open_versions.select(*[F.col(c).alias(f"h_{c}") for c in open_versions.columns],
                             F.lit(True).alias("h_present"))
    cols = list(snap.keys) + list(snap.attributes) + [snap.updated_at]
    s = latest_per_key(extract.select(*dict.fromkeys(cols)), snap)
    s = s.select(*[F.col(c).alias(f"s_{c}") for c in s.columns], F.lit(True).alias("s_present"))
    cond = None
    for k in snap.keys:
        c = h[f"h_{k}"] == s[f"s_{k}"]
        cond = c if cond is None else cond & c
    return h.join(s, cond, "full_outer")


def _version(snap: Snapshot, side: str, valid_from: Column, scd_updated: Column,
             valid_to: Column, deleted: bool | Column, keys_from: str | None = None) -> Column:
    """A version row built from the history (``h``) or source (``s``) side."""
    kside = keys_from or side
    key_cols = [F.col(f"{kside}_{k}") for k in snap.keys]
    return F.struct(
        version_id(key_cols, scd_updated).alias("scd_id"),
        *[F.col(f"{kside}_{k}").alias(k) for k in snap.keys],
        *[F.col(f"{side}_{a}").alias(a) for a in snap.attributes],
        scd_updated.alias("scd_updated_at"),
        valid_from.alias("valid_from"),
        valid_to.alias("valid_to"),
        (F.lit(deleted) if isinstance(deleted, bool) else deleted).alias("is_deleted"),
    )


def _keep(snap: Snapshot, valid_to: Column | None = None) -> Column:
    """The history side's version unchanged, or closed at ``valid_to``."""
    return F.struct(
        F.col("h_scd_id").alias("scd_id"),
        *[F.col(f"h_{k}").alias(k) for k in snap.keys],
        *[F.col(f"h_{a}").alias(a) for a in snap.attributes],
        F.col("h_scd_updated_at").alias("scd_updated_at"),
        F.col("h_valid_from").alias("valid_from"),
        (valid_to if valid_to is not None else F.col("h_valid_to")).alias("valid_to"),
        F.col("h_is_deleted").alias("is_deleted"),
    )


def _changed(snap: Snapshot, renew: bool = False) -> Column:
    if renew:
        return F.lit(True)
    if snap.strategy == "timestamp":
        return F.coalesce(F.col(f"s_{snap.updated_at}") > F.col("h_scd_updated_at"), F.lit(False))
    cond = F.lit(False)
    for c in snap.checked():
        cond = cond | ~F.col(f"h_{c}").eqNullSafe(F.col(f"s_{c}"))
    return cond


def run_versions(open_versions: DataFrame, extract: DataFrame, run_time, snap: Snapshot,
                 renew: bool = False) -> DataFrame:
    """The versions that replace ``open_versions`` after one run.

    ``renew`` opens a new version for every key of the extract, changed or not.

    Returned rows are the closed-by-this-run and still-open versions (all in
    the history schema, ``is_deleted`` included); previously closed versions
    are not touched and not returned.
    """
    t = F.lit(run_time).cast("timestamp")
    open_v = _open_value(snap)
    j = _joined(open_versions, extract, snap)
    hp = F.coalesce(F.col("h_present"), F.lit(False))
    sp = F.coalesce(F.col("s_present"), F.lit(False))
    deleted = F.coalesce(F.col("h_is_deleted"), F.lit(False))

    if snap.strategy == "timestamp":
        new_at = F.col(f"s_{snap.updated_at}")
        fresh = _version(snap, "s", new_at, new_at, open_v, False)
        renewed = [_keep(snap, new_at), _version(snap, "s", new_at, new_at, open_v, False)]
    else:
        fresh = _version(snap, "s", t, t, open_v, False)
        renewed = [_keep(snap, t), _version(snap, "s", t, t, open_v, False)]

    both = F.when(deleted, F.array(_keep(snap, t), fresh)).when(
        _changed(snap, renew), F.array(*renewed)).otherwise(F.array(_keep(snap)))
    if snap.tombstones:
        gone = F.when(deleted, F.array(_keep(snap))).otherwise(F.array(
            _keep(snap, t), _version(snap, "h", t, t, open_v, True)))
    elif snap.invalidate_deletes:
        gone = F.array(_keep(snap, t))
    else:
        gone = F.array(_keep(snap))
    rows = (F.when(hp & sp, both).when(hp, gone).otherwise(F.array(fresh)))
    return j.select(F.explode(rows).alias("v")).select("v.*")


def run_changes(open_versions: DataFrame, extract: DataFrame, run_time, snap: Snapshot
                ) -> DataFrame:
    """The change set one run applies: ``insert``, ``update`` and ``delete`` rows.

    Attribute values are the new ones for inserts and the current ones
    otherwise; ``valid_from`` is that of the affected version and
    ``valid_to`` the run time for updates and deletes (NULL for inserts).
    """
    t = F.lit(run_time).cast("timestamp")
    j = _joined(open_versions, extract, snap)
    hp = F.coalesce(F.col("h_present"), F.lit(False))
    sp = F.coalesce(F.col("s_present"), F.lit(False))
    nul = F.lit(None).cast("timestamp")

    def action(kind: str, side: str, valid_from: Column, valid_to: Column) -> Column:
        return F.struct(
            *[F.coalesce(F.col(f"h_{k}"), F.col(f"s_{k}")).alias(k) for k in snap.keys],
            F.lit(kind).alias("change_type"),
            *[F.col(f"{side}_{a}").alias(a) for a in snap.attributes],
            valid_from.alias("valid_from"), valid_to.alias("valid_to"))

    insert = action("insert", "s", t, nul)
    update = action("update", "h", F.col("h_valid_from"), t)
    delete = action("delete", "h", F.col("h_valid_from"), t)
    changed = hp & sp & _changed(snap)
    acts = F.array(F.when(changed, update), F.when(changed, insert),
                   F.when(hp & ~sp, delete), F.when(~hp & sp, insert))
    rows = F.filter(acts, lambda x: x.isNotNull())
    return j.select(F.explode(rows).alias("c")).select("c.*")


class HistoryStore:
    """A stored history written once per run.

    Run ``n`` writes one partition ``run=n`` holding the versions it closed
    and the versions open after it (flagged ``is_open``).  The history is
    every closed version of every run plus the open versions of the latest
    run; earlier runs' partitions are never rewritten.  Extract columns in
    ``ignored`` are not kept.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, snap: Snapshot,
                 ignored: Sequence[str] = ()):
        self.spark, self.root, self.schema, self.snap, self.ignored = spark, root, schema, snap, ignored
        self.run = 0

    def _runs(self) -> DataFrame:
        from pyspark.sql.types import IntegerType

        schema = StructType(list(self.schema.fields)
                            + [StructField("is_open", BooleanType(), True),
                               StructField("run", IntegerType(), True)])
        return self.spark.read.schema(schema).parquet(self.root)

    def open_versions(self) -> DataFrame:
        if not self.run:
            return self.spark.createDataFrame([], self.schema)
        rows = self._runs().filter((F.col("run") == self.run) & F.col("is_open"))
        return rows.select(*self.schema.fieldNames())

    def history(self) -> DataFrame:
        if not self.run:
            return self.spark.createDataFrame([], self.schema)
        rows = self._runs().filter(~F.col("is_open") | (F.col("run") == self.run))
        return rows.select(*self.schema.fieldNames())

    def apply(self, extract: DataFrame, run_time) -> None:
        """Run one extract and store its versions as the next run's partition.

        Columns that the history lacks become checked attributes: they are NULL
        in all versions so far, and every key of the extract gets a new version.
        """
        known = {*self.schema.fieldNames(), self.snap.updated_at, *self.ignored}
        new = [f for f in extract.schema.fields if f.name not in known]
        if new:
            self.snap = replace(self.snap, attributes=[*self.snap.attributes, *(f.name for f in new)])
            self.schema = StructType([*self.schema.fields, *new])
        nxt = run_versions(self.open_versions(), extract, run_time, self.snap, renew=bool(new and self.run))
        out = nxt.select(*self.schema.fieldNames()).withColumn("is_open", _is_open(self.snap))
        self.run += 1
        out.write.mode("overwrite").parquet(f"{self.root}/run={self.run}")


def rebuild_history(extracts: DataFrame, run: str, run_times: Sequence[_dt.datetime], snap: Snapshot) -> DataFrame:
    """The history that applying every extract in turn would give, in one pass.

    ``extracts`` holds the rows of all extracts; column ``run`` is the time of
    the extract that a row belongs to, one of ``run_times`` (ascending).
    Versions begin where a key's rows differ from one extract to the next, so
    all rows of a key are shuffled together once, however many extracts there
    are.  Keys are not NULL.  Deleted keys can be followed by ``check`` only.
    """
    if snap.strategy == "timestamp" and (snap.invalidate_deletes or snap.tombstones):
        raise ValueError("deleted keys need the check strategy")
    follow = snap.invalidate_deletes or snap.tombstones
    times = F.array(*[F.lit(t).cast("timestamp") for t in run_times])
    columns = [*dict.fromkeys([*snap.keys, *snap.attributes, snap.updated_at])]
    rows = extracts.select(*columns, F.array_position(times, F.col(run)).alias("_run")).repartition(*snap.keys)
    once = Window.partitionBy(*snap.keys, "_run").orderBy(F.col(snap.updated_at).desc_nulls_last())
    rows = rows.withColumn("_n", F.row_number().over(once)).filter("_n = 1")

    order = Window.partitionBy(*snap.keys).orderBy("_run")
    first = F.lag("_run").over(order).isNull()
    updated = F.col(snap.updated_at)
    if snap.strategy == "timestamp":
        earlier = order.rowsBetween(Window.unboundedPreceding, -1)
        # A first version without an update time is never followed by another.
        starts = first | (F.first(updated).over(earlier).isNotNull() & (updated > F.max(updated).over(earlier)))
        begin = updated
    else:
        starts = first | (F.lit(follow) & (F.lag("_run").over(order) < F.col("_run") - 1))
        for c in snap.checked():
            starts = starts | ~F.col(c).eqNullSafe(F.lag(c).over(order))
        begin = F.get(times, (F.col("_run") - 1).cast("int"))
    rows = (rows.withColumn("_starts", F.coalesce(starts, F.lit(False)))
            .withColumn("_version", F.count_if("_starts").over(order)))
    versions = rows.groupBy(*snap.keys, "_version").agg(
        F.min_by(F.struct(*snap.attributes, begin.alias("_from")), "_run").alias("_first"),
        F.min("_run").alias("_since"), F.max("_run").alias("_until")).select(
        *snap.keys, "_version", "_first.*", "_since", "_until")

    by_version = Window.partitionBy(*snap.keys).orderBy("_version")
    following = F.lead("_from").over(by_version)
    # The extract after the last one that held the version, if there is one.
    missed = F.get(times, F.col("_until").cast("int"))
    versions = versions.withColumns({"_next": following, "_to": missed if follow else following})

    def version(start: Column, end: Column, deleted: bool) -> Column:
        return F.struct(
            version_id([F.col(k) for k in snap.keys], start).alias("scd_id"), *snap.keys, *snap.attributes,
            start.alias("scd_updated_at"), start.alias("valid_from"), F.coalesce(end, _open_value(snap)).alias("valid_to"),
            F.lit(deleted).alias("is_deleted"))

    found = F.array(version(F.col("_from"), F.col("_to"), False))
    if snap.tombstones:
        away = F.col("_to").isNotNull() & ~F.col("_to").eqNullSafe(F.col("_next"))
        found = F.when(away, F.concat(found, F.array(version(F.col("_to"), F.col("_next"), True)))).otherwise(found)
    return versions.select(F.explode(found).alias("v")).select("v.*")
