"""Erasing customers from stored events without losing the events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gemstar.functions.columns import present


def bare_id(customer_id: Column) -> Column:
    """A customer id without surrounding white space."""
    return F.regexp_replace(customer_id, r"^\s+|\s+\z", "")


def _marked(events: DataFrame, key: Column, listed: DataFrame, name: str) -> DataFrame:
    """Add ``name``: whether ``key`` is in ``listed`` (one column, distinct values).

    Rows without a key match nothing; a number per event spreads them over the shuffle.
    """
    usable = F.coalesce(present(key), F.lit(False))
    spread = F.when(usable, F.lit(0)).otherwise(F.pmod(F.hash("_id", "time_stamp"), F.lit(10_000)) + 1)
    left = events.withColumn("_key", F.struct(F.when(usable, key).alias("k"), spread.alias("s")))
    right = listed.select(F.struct(F.col(listed.columns[0]).alias("k"), F.lit(0).alias("s")).alias("_key"),
                          F.lit(True).alias("_found"))
    return left.join(right, "_key", "left").withColumn(name, F.coalesce("_found", F.lit(False))).drop("_key", "_found")


def erase_customers(events: DataFrame, requests: DataFrame) -> DataFrame:
    """All events, without the ids, devices and addresses of the customers in ``requests``.

    ``requests`` has one column, ``customer_id``.  Events of a requester lose
    customer, device and address; other events of the requester's devices lose
    device and address.  Every row stays, and a second run changes nothing.
    """
    asked = requests.select(bare_id(F.col("customer_id")).alias("customer_id")).filter(
        present(F.col("customer_id"))).distinct()
    own = _marked(events, bare_id(F.col("user_id_db")), asked, "_own")
    devices = own.filter(F.col("_own") & present(F.col("device_id"))).select("device_id").distinct()
    tagged = _marked(own, F.col("device_id"), devices, "_device")

    def kept(name: str, erased: Column) -> Column:
        return F.when(~erased, F.col(name)).alias(name)

    either = F.col("_own") | F.col("_device")
    erased = {"user_id_db": F.col("_own"), "device_id": either, "ip": either}
    return tagged.select(*(kept(c, erased[c]) if c in erased else F.col(c) for c in events.columns))
