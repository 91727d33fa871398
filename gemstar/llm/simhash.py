"""Near-duplicate documents by the Hamming distance of SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gemstar.llm.common import stored
from gemstar.llm.links import components, near_pairs, shared_buckets, unite, whole_buckets

HASH_SEED = 42
HALF_BITS = 32
# Hashes whose bits are counted at a time, so that very long texts need no more memory.
BLOCK = 65536


def _fingerprint(text: bytes | None, shingle: int) -> int:
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        block = hashes[at:at + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of a text as a 64-bit integer.

    Words are split at ASCII white space after lower-casing A-Z.  A bit is set
    when over half of the hashes of all runs of ``shingle`` words have it set.
    Shorter texts are one run; NULL and texts without words give 0.
    """

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, shingle) for t in texts], dtype="int64")

    return hashed(text.cast("binary"))


def _keys(half: Column, table: int) -> list[Column]:
    """A half's own key, and those with one of its set bits cleared."""
    base = F.lit(table << HALF_BITS)
    cleared = [F.when(half.bitwiseAND(1 << b) != 0, base + half - (1 << b)) for b in range(HALF_BITS)]
    return [base + half, *cleared]


def group_fingerprints(rows: DataFrame, distance: int = 3, key: str = "doc_id",
                       mark: str = "fingerprint") -> DataFrame:
    """Add ``component_id``: the smallest ``key`` reachable over links between fingerprints.

    Two rows are linked when their fingerprints differ in at most ``distance``
    bits (3 at most: one half then differs in one bit at most).  Each half is
    looked up in a table of its own: a fingerprint is entered under its half
    and under every value with one set bit cleared, so two halves one bit apart
    meet under the smaller.  Fingerprints that meet are compared in full.
    Equal fingerprints are looked up once.

    Every row comes back once, repeated rows included; an empty table stays
    empty.
    """
    if not 0 <= distance <= 3:
        raise ValueError("two tables find distances of 0 to 3 bits")
    marks = stored(rows.groupBy(F.col(mark).alias("mark")).agg(F.min(key).alias("id")).where("id is not null"),
                   "fingerprints")
    low = F.col("mark").bitwiseAND((1 << HALF_BITS) - 1)
    high = F.shiftrightunsigned("mark", HALF_BITS)
    entries = marks.select("id", "mark", F.explode(F.array_compact(F.array(
        *_keys(low, 0), *_keys(high, 1)))).alias("bucket"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, groups in whole_buckets(batches):
            ids = table["id"].to_numpy()
            marks = table["mark"].to_numpy().view(np.uint64)
            root = np.arange(len(ids))
            for i, j in near_pairs(groups, table["side"].to_numpy(),
                                   lambda i, j, m=marks: np.bitwise_count(m[i] ^ m[j]) <= distance):
                unite(root, i, j)
            joined = np.flatnonzero(root != np.arange(len(ids)))
            yield pa.RecordBatch.from_pydict({"a": ids[joined], "b": ids[root[joined]]})

    edges = (shared_buckets(entries).repartition("bucket", "part").sortWithinPartitions("bucket", "part")
             .select("bucket", "part", "side", "id", "mark").mapInArrow(linked, "a long, b long"))
    groups = marks.join(components(edges), F.col("id") == F.col("node"), "left").select(
        F.col("mark").alias("_mark"), F.coalesce("component", "id").alias("component_id"))
    return (rows.drop("component_id").join(groups, F.col(mark).eqNullSafe(F.col("_mark")), "left").drop("_mark"))
