"""Named tables that change together, in one step.

A store is a folder with immutable data files and numbered versions.  A version
names the files of every table.  Readers take the latest one; writers add files
that no version names yet and then publish the next version, which is a single
rename.  A job that stops before that leaves all tables as they were, and files
that a change does not touch are never written again.

Files of earlier versions stay, so readers can finish and :meth:`TableStore.restore`
can go back.  Clear them by the storage's own rules once no version needs them.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gemstar import runtime
from gemstar.sources.key_filters import build_filters, files_with_keys
from gemstar.sources.writers import _partitioned_write, write_clustered, write_table

PART = "_part"
NO_VALUE = "none"


class StaleVersion(RuntimeError):
    """Another writer has published a version in the meantime; nothing was changed."""


@dataclass(frozen=True)
class StoredTable:
    """What a version knows of a table: its files, columns, indexed keys, partition column and sort order."""

    files: tuple[str, ...]
    schema: StructType
    keys: tuple[str, ...] = ()
    part: str | None = None
    order: tuple[str, ...] = ()


def part_name(value: Column) -> Column:
    """A partition value as part of a file name: its text in hexadecimal digits."""
    return F.coalesce(F.lower(F.hex(value.cast("string"))), F.lit(NO_VALUE))


def part_of(file: str) -> str | None:
    """The partition value of a file, as text."""
    name = next(p for p in file.split("/") if p.startswith(f"{PART}=")).removeprefix(f"{PART}=")
    return None if name == NO_VALUE else bytes.fromhex(name).decode()


class TableStore:
    """The tables under ``root``, a folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def versions(self) -> list[int]:
        return [int(n) for n in runtime.list_dir(self.spark, f"{self.root}/versions") if n.isdigit()]

    def version(self) -> int:
        """Number of the latest version; 0 for an empty store."""
        return max(self.versions(), default=0)

    def tables(self, version: int | None = None) -> dict[str, StoredTable]:
        """All tables of a version, by default the latest."""
        number = self.version() if version is None else version
        if not number:
            return {}
        known = json.loads(runtime.read_file(self.spark, f"{self.root}/versions/{number:012d}"))
        return {name: StoredTable(tuple(runtime.read_file(self.spark, f"{self.root}/lists/{t['list']}").split()),
                                  StructType.fromJson(t["schema"]), tuple(t["keys"]), t["part"], tuple(t["order"]))
                for name, t in known.items()}

    def read_files(self, table: StoredTable, files: Iterable[str] | None = None) -> DataFrame:
        """The rows of a table, or of some of its files."""
        paths = [f"{self.root}/data/{f}" for f in (table.files if files is None else files)]
        if not paths:
            return self.spark.createDataFrame([], table.schema)
        return self.spark.read.schema(table.schema).option("recursiveFileLookup", True).parquet(*paths)

    def read(self, name: str, version: int | None = None) -> DataFrame:
        return self.read_files(self.tables(version)[name])

    def add_files(self, rows: DataFrame, keys: Sequence[str] = (), part: str | None = None,
                  order: Sequence[str] = ()) -> tuple[str, ...]:
        """Write rows as files that no version names yet, with filters over ``keys``; returns their names."""
        name = runtime.unique_name()
        path = f"{self.root}/data/{name}"
        if part:
            _partitioned_write(rows.withColumn(PART, part_name(F.col(part))), path, PART, "overwrite", order)
        elif order:
            write_clustered(rows, path, order)
        else:
            write_table(rows, path)
        written = self.spark.read.schema(rows.schema).option("recursiveFileLookup", True).parquet(path)
        files = tuple(sorted(f[f.rindex(name):] for f in written.inputFiles()))
        if keys and files:
            write_table(build_filters(written, keys), f"{self.root}/filters/{name}")
        return files

    def draft(self, tables: Mapping[str, StoredTable], after: int) -> str:
        """The text of a version like ``after``, but with these tables; readers see it once it is published."""
        text = json.loads(runtime.read_file(self.spark, f"{self.root}/versions/{after:012d}")) if after else {}
        for name, table in tables.items():
            listed = runtime.unique_name()
            runtime.write_marker(self.spark, f"{self.root}/lists/{listed}", "\n".join(table.files))
            text[name] = {"list": listed, "schema": table.schema.jsonValue(), "keys": table.keys,
                          "part": table.part, "order": table.order}
        return json.dumps(text)

    def publish_draft(self, text: str, after: int) -> int:
        """Make a draft the version after ``after``, unless that is no longer the latest."""
        if self.version() != after or not runtime.publish_file(
                self.spark, f"{self.root}/versions/{after + 1:012d}", text):
            raise StaleVersion(f"version {after} of {self.root} is no longer the latest")
        return after + 1

    def publish(self, tables: Mapping[str, StoredTable], after: int) -> int:
        """Make ``tables`` the next version after ``after``, with every other table as it was."""
        return self.publish_draft(self.draft(tables, after), after)

    def restore(self, version: int) -> int:
        """Publish the tables of an earlier version again, as the latest."""
        return self.publish_draft(runtime.read_file(self.spark, f"{self.root}/versions/{version:012d}"), self.version())

    # ------------------------------------------------------------ one table

    def new_table(self, rows: DataFrame, keys: Sequence[str] = (), part: str | None = None,
                  order: Sequence[str] = ()) -> StoredTable:
        """Rows stored as a table that no version names yet.

        ``keys`` are the columns that later changes look rows up by.  With
        ``part``, every file holds one value of that column.  Rows are kept
        sorted by ``order`` over each write's files.
        """
        return StoredTable(self.add_files(rows, keys, part, order), rows.schema, tuple(keys), part, tuple(order))

    def create(self, name: str, rows: DataFrame, **layout) -> int:
        """Store a table, or replace it whole; ``layout`` as in :meth:`new_table`."""
        after = self.version()
        return self.publish({name: self.new_table(rows, **layout)}, after)

    def with_rows(self, table: StoredTable, rows: DataFrame, without: Iterable[str] = ()) -> StoredTable:
        """``table`` with new rows in new files and without some of its files; not published."""
        added = self.add_files(rows.select(*table.schema.names), table.keys, table.part, table.order)
        gone = set(without)
        return replace(table, files=tuple(f for f in table.files if f not in gone) + added)

    def append(self, name: str, rows: DataFrame) -> int:
        after = self.version()
        return self.publish({name: self.with_rows(self.tables(after)[name], rows)}, after)

    def files_holding(self, table: StoredTable, batch: DataFrame) -> list[str]:
        """Files that may hold a key of ``batch`` (which has the table's key columns); all others do not."""
        folders = sorted({f.split("/")[0] for f in table.files})
        if not folders:
            return []
        filters = self.spark.read.schema("file string, bits binary").parquet(
            *[f"{self.root}/filters/{f}" for f in folders])
        current = set(table.files)
        return sorted(r.file for r in files_with_keys(filters, batch, table.keys).collect() if r.file in current)
