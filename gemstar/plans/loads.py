"""Loading later deliveries into a stored star schema.

A delivery is staged with the first build's rules.  The dimensions gain its new
members and take over changed ones (existing keys never move), its checkout
lines are keyed, and lines whose (event_id, product_id) pair is not stored yet
are added.  Loaded lines are never changed.  Only files with a changed member
are written again, and readers see all tables of a load at once.

The fact remembers which delivery each line came with: the number of the
release that it was loaded into.  Lines that were held
back because an earlier delivery had them are kept aside, so that a delivery
can be withdrawn later.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from gemstar import runtime
from gemstar.operators import dimensions as dims
from gemstar.operators.facts import fact_lines, loaded_lines, unseen_lines
from gemstar.operators.keys import unknown_member
from gemstar.operators.staging import filter_checkouts, stage_events
from gemstar.operators.stored_changes import replace_keys
from gemstar.schemas import (
    DIM_CUSTOMER,
    DIM_DEVICE,
    DIM_LOCATION,
    DIM_PRODUCT,
    DIM_STORE,
    FACT_COLUMNS,
    FACT_SALES_ORDER,
    with_field,
)
from gemstar.sources.store import StoredTable, TableStore, part_of
from gemstar.sources.writers import read_back, write_table

# The natural key of every dimension that deliveries extend.
NATURAL_KEYS = {"dim_customer": "customer_id", "dim_device": "device_id", "dim_store": "store_id",
                "dim_product": "product_id", "dim_location": "ip"}
DIM_NAMES = list(NATURAL_KEYS)
FACT = "fact_sales_order"
HELD_BACK = "held_back_lines"
STORED_LINES = with_field(FACT_SALES_ORDER, "delivery", IntegerType())
LINE_LAYOUT = {"keys": ["event_id"], "part": "delivery", "order": ["order_timestamp"]}


@dataclass
class Warehouse:
    """One release of a stored star: what a reader sees until it asks again."""

    store: TableStore
    release: int
    tables: dict[str, StoredTable]

    @classmethod
    def latest(cls, store: TableStore) -> Warehouse:
        release = store.version()
        return cls(store, release, store.tables(release))

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    def table(self, name: str) -> DataFrame:
        return self.store.read_files(self.tables[name])

    def fact(self) -> DataFrame:
        return self.table(FACT).select(*FACT_COLUMNS)

    def dims(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in DIM_NAMES}

    def added(self, tables: dict[str, StoredTable]) -> DataFrame:
        """Fact lines that ``tables`` hold in files new since this release."""
        return self.store.read_files(tables[FACT], set(tables[FACT].files) - set(self.tables[FACT].files))


def store_warehouse(spark: SparkSession, root: str, fact: DataFrame, tables: dict[str, DataFrame]) -> Warehouse:
    """Publish a built star as the first release; its lines are delivery 1."""
    store = TableStore(spark, root)
    none = spark.createDataFrame([], STORED_LINES)
    with ThreadPoolExecutor() as pool:
        new = {name: pool.submit(store.new_table, rows, keys=[NATURAL_KEYS[name]] if name in NATURAL_KEYS else [])
               for name, rows in tables.items()}
        new[FACT] = pool.submit(store.new_table, fact.withColumn("delivery", F.lit(1)), **LINE_LAYOUT)
        new[HELD_BACK] = pool.submit(store.new_table, none, **LINE_LAYOUT)
    store.publish({name: table.result() for name, table in new.items()}, store.version())
    return Warehouse.latest(store)


def empty_warehouse(spark: SparkSession, root: str, as_of=None) -> Warehouse:
    """A star without lines whose dimensions hold only their unknown members."""
    like = {
        "dim_customer": (DIM_CUSTOMER, dims.CUSTOMER_UNKNOWN),
        "dim_device": (DIM_DEVICE, dims.DEVICE_UNKNOWN),
        "dim_store": (DIM_STORE, dims.STORE_UNKNOWN),
        "dim_product": (DIM_PRODUCT, dims.product_unknown(as_of)),
        "dim_location": (DIM_LOCATION, dims.location_unknown(as_of)),
    }
    members = {name: unknown_member(spark.createDataFrame([], schema), values) for name, (schema, values) in like.items()}
    return store_warehouse(spark, root, spark.createDataFrame([], FACT_SALES_ORDER), members)


def refresh_dimension(wh: Warehouse, name: str, stg: DataFrame, places: DataFrame, names: DataFrame,
                      as_of=None) -> StoredTable:
    """A dimension with the new and changed members of a staged delivery; not published."""
    table, natural = wh.tables[name], NATURAL_KEYS[name]
    ids = stg.select(natural).filter(F.col(natural).isNotNull()).distinct()
    files = wh.store.files_holding(table, ids)
    known = wh.store.read_files(table, files).join(ids, natural, "left_semi").select(*table.schema.names)
    if name == "dim_product":
        fresh = dims.refresh_dim_product(known, stg, names, as_of)
    elif name == "dim_location":
        fresh = dims.refresh_dim_location(known, stg, places, as_of)
    else:
        last = dims.max_key(wh.table(name), name.replace("dim_", "") + "_key")
        fresh = getattr(dims, f"refresh_{name}")(known, stg, last_key=last)
    changed = f"{wh.store.root}/changed/{runtime.unique_name()}"
    write_table(fresh.exceptAll(known), changed)
    return replace_keys(wh.store, table, read_back(wh.spark, changed, table.schema), among=files)


def refresh_dimensions(wh: Warehouse, stg: DataFrame, places: DataFrame, names: DataFrame,
                       as_of=None) -> dict[str, StoredTable]:
    """All dimensions with a staged delivery's members; not published."""
    with ThreadPoolExecutor() as pool:
        return dict(zip(DIM_NAMES, pool.map(
            lambda name: refresh_dimension(wh, name, stg, places, names, as_of), DIM_NAMES), strict=True))


def prepare_lines(wh: Warehouse, raw: DataFrame, places: DataFrame, names: DataFrame, work_dir: str,
                  as_of=None) -> tuple[dict[str, StoredTable], DataFrame]:
    """The dimensions as they will be with a delivery, and all of its order lines."""
    staged = f"{work_dir}/stg_batch"
    if not runtime.path_exists(wh.spark, f"{staged}/_SUCCESS"):
        write_table(stage_events(raw), staged)
    stg = read_back(wh.spark, staged)
    new = refresh_dimensions(wh, stg, places, names, as_of)
    members = {name: wh.store.read_files(table) for name, table in new.items()}
    lines = fact_lines(filter_checkouts(stg), members).withColumn("delivery", F.lit(wh.release + 1))
    keyed = f"{wh.store.root}/changed/{runtime.unique_name()}"
    write_table(lines, keyed)
    return new, read_back(wh.spark, keyed, STORED_LINES)


def prepare_delivery(wh: Warehouse, raw: DataFrame, places: DataFrame, names: DataFrame, work_dir: str,
                     as_of=None) -> dict[str, StoredTable]:
    """All tables as they will be with a delivery; nothing is published yet."""
    new, lines = prepare_lines(wh, raw, places, names, work_dir, as_of)
    fact = wh.tables[FACT]
    stored = loaded_lines(wh.store.read_files(fact, wh.store.files_holding(fact, lines)), lines)
    new[FACT] = wh.store.with_rows(fact, unseen_lines(lines, stored))
    new[HELD_BACK] = wh.store.with_rows(wh.tables[HELD_BACK], _lines_in(lines, stored))
    return new


def _lines_in(lines: DataFrame, others: DataFrame) -> DataFrame:
    """The lines whose (event_id, product_id) is among ``others``, where no product equals no product."""
    ids = others.select(F.col("event_id").alias("_e"), F.col("product_id").alias("_p"))
    return lines.join(ids, (F.col("event_id") == F.col("_e")) & F.col("product_id").eqNullSafe(F.col("_p")), "left_semi")


def load_fact_incremental(wh: Warehouse, raw: DataFrame, places: DataFrame, names: DataFrame, work_dir: str,
                          as_of=None) -> Warehouse:
    """Add a delivery to the latest release; returns the new one.

    What a load has prepared is noted in ``work_dir``.  Started again there
    after a stop, it publishes what was ready or prepares what was missing, so
    lines are neither lost nor doubled.
    """
    ready = f"{work_dir}/ready"
    if not runtime.path_exists(wh.spark, ready):
        draft = wh.store.draft(prepare_delivery(wh, raw, places, names, work_dir, as_of), wh.release)
        runtime.publish_file(wh.spark, ready, f"{wh.release}\n{draft}")
    release, draft = runtime.read_file(wh.spark, ready).split("\n", 1)
    if int(release) == wh.store.version():
        wh.store.publish_draft(draft, int(release))
    return Warehouse.latest(wh.store)


def publish_checked(wh: Warehouse, raw: DataFrame, places: DataFrame, names: DataFrame, work_dir: str,
                    as_of=None, most_missing: float = 0.1) -> tuple[Warehouse, bool]:
    """Load a delivery, but keep readers on the old release if it looks broken.

    It does when more than the share ``most_missing`` of the lines that it adds
    have no quantity.  Returns what readers see, and whether it is new.
    """
    new = prepare_delivery(wh, raw, places, names, work_dir, as_of)
    missing, lines = wh.added(new).agg(F.count_if(F.col("order_quantity").isNull()), F.count("*")).first()
    if missing > most_missing * lines:
        return wh, False
    wh.store.publish(new, wh.release)
    return Warehouse.latest(wh.store), True


def withdraw_delivery(wh: Warehouse, delivery: int) -> Warehouse:
    """Take a delivery's lines out of the fact, whichever deliveries came after it.

    Lines that later deliveries brought again come in with the first of those
    deliveries.  Dimensions keep all members.
    """
    fact, held = wh.tables[FACT], wh.tables[HELD_BACK]

    def of_delivery(table: StoredTable) -> list[str]:
        return [f for f in table.files if int(part_of(f)) == delivery]

    gone, own = of_delivery(fact), of_delivery(held)
    later = wh.store.read_files(held, [f for f in held.files if int(part_of(f)) > delivery])
    first = _lines_in(later, wh.store.read_files(fact, gone)).groupBy("event_id", "product_id").agg(
        F.min_by(F.struct(*STORED_LINES.names), "delivery").alias("line")).select("line.*")
    back = f"{wh.store.root}/changed/{runtime.unique_name()}"
    write_table(first, back)
    first = read_back(wh.spark, back, STORED_LINES)
    ids = first.select(F.col("event_id").alias("_e"), F.col("product_id").alias("_p"), F.col("delivery").alias("_d"))
    moved = wh.store.files_holding(held, first)
    still = wh.store.read_files(held, set(moved) - set(own)).join(
        ids, (F.col("event_id") == F.col("_e")) & F.col("product_id").eqNullSafe(F.col("_p"))
        & (F.col("delivery") == F.col("_d")), "left_anti")
    wh.store.publish({FACT: wh.store.with_rows(fact, first, gone),
                      HELD_BACK: wh.store.with_rows(held, still, {*own, *moved})}, wh.release)
    return Warehouse.latest(wh.store)


def correct_lines(wh: Warehouse, lines: DataFrame) -> tuple[dict[str, StoredTable], DataFrame]:
    """Stored lines brought in line with events that were sent again.

    ``lines`` are fact lines of a later delivery.  All stored lines of their
    events give way to them.  Returns the changed table, not published, and one
    row per line of an event known before that was added, removed or changed.
    """
    fact = wh.tables[FACT]
    sent = lines.withColumn("delivery", F.lit(wh.release + 1).cast("int")).select(*STORED_LINES.names)
    stored = wh.store.read_files(fact, wh.store.files_holding(fact, sent)).join(
        sent.select("event_id").distinct(), "event_id", "left_semi")
    values = {"quantity": "order_quantity", "unit_price": "unit_price", "currency": "currency"}

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.col("event_id").alias(f"{name}_event"), F.col("product_id").alias(f"{name}_product"),
                           *[F.col(c).alias(f"{name}_{v}") for v, c in values.items()])

    old = side(stored, "old")
    new = side(sent.join(stored.select("event_id").distinct(), "event_id", "left_semi"), "new")
    pairs = old.join(new, (F.col("old_event") == F.col("new_event"))
                     & F.col("old_product").eqNullSafe(F.col("new_product")), "full")
    same = F.lit(True)
    for v in values:
        same = same & F.col(f"old_{v}").eqNullSafe(F.col(f"new_{v}"))
    change = (F.when(F.col("old_event").isNull(), "added").when(F.col("new_event").isNull(), "removed")
              .when(~same, "changed"))
    changes = pairs.select(
        F.coalesce("old_event", "new_event").alias("event_id"), F.coalesce("old_product", "new_product").alias("product_id"),
        change.alias("change"), *[f"{side}_{v}" for v in values for side in ("old", "new")]).filter("change is not null")
    return {FACT: replace_keys(wh.store, fact, sent)}, changes
