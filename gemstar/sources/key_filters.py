"""Filters that tell which files of a table may hold given keys.

Every data file gets one or more Bloom filters over its keys.  They take about
six bytes a row, and a lookup of n keys rules out all but about n in a million
of the files without those keys.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemstar.runtime import cut_lineage

# Keys per filter, and keys looked up at a time.
BLOCK = 1 << 20
BITS_PER_KEY = 32
PROBES = 12


def key_hash(keys: Sequence[str]):
    return F.xxhash64(*keys)


def file_name(path):
    """A file's name within its table store, from Spark's path of it."""
    return F.substring_index(path, "/data/", -1)


def _places(hashes: np.ndarray, size: int, probe: int) -> np.ndarray:
    """The bit of every hash in one probe; ``size`` is a power of two."""
    place = hashes.view(np.uint64) >> np.uint64(32)
    place |= np.uint64(1)
    place *= np.uint64(probe)
    place += hashes.view(np.uint64)
    place &= np.uint64(size - 1)
    return place.view(np.int64)


def build_filters(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``file`` and ``bits`` for rows read straight from files; keys are hashed whole."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def filled(name: str, parts: list[np.ndarray]) -> pa.RecordBatch:
            hashes = np.concatenate(parts)
            bits = np.zeros(1 << (len(hashes) * BITS_PER_KEY - 1).bit_length(), bool)
            for probe in range(PROBES):
                bits[_places(hashes, len(bits), probe)] = True
            return pa.RecordBatch.from_pydict({"file": [name], "bits": [np.packbits(bits).tobytes()]})

        name, parts, size = "", [], 0
        for batch in batches:
            names = batch["file"].dictionary_encode()
            codes, hashes = names.indices.to_numpy(), batch["hash"].to_numpy()
            starts = np.flatnonzero(np.diff(codes, prepend=-1))
            for a, b in zip(starts, [*starts[1:], len(codes)], strict=True):
                now = names.dictionary[int(codes[a])].as_py()
                if parts and (now != name or size >= BLOCK):
                    yield filled(name, parts)
                    parts, size = [], 0
                name = now
                parts.append(hashes[a:b])
                size += b - a
        if parts:
            yield filled(name, parts)

    return rows.select(file_name(F.col("_metadata.file_path")).alias("file"), key_hash(keys).alias("hash")).mapInArrow(
        build, "file string, bits binary")


def files_with_keys(filters: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The ``file`` of every filter that may hold a key of the batch."""

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            parts.append(batch["hash"].to_numpy())
            size += batch.num_rows
            if size >= BLOCK:
                yield pa.RecordBatch.from_pydict({"hashes": [np.concatenate(parts)]})
                parts, size = [], 0
        if size:
            yield pa.RecordBatch.from_pydict({"hashes": [np.concatenate(parts)]})

    # Stored first: a join of two large sides would group the keys again for every part of the filters.
    wanted = cut_lineage(batch.select(key_hash(keys).alias("hash")).mapInArrow(grouped, "hashes array<long>"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = []
            for i in range(batch.num_rows):
                bits = np.frombuffer(batch["bits"][i].as_buffer(), np.uint8)
                left = batch["hashes"][i].values.to_numpy()
                for probe in range(PROBES):
                    if not len(left):
                        break
                    place = _places(left, 8 * len(bits), probe)
                    left = left[(bits[place >> 3] >> (7 - (place & 7))) & 1 > 0]
                if len(left):
                    held.append(batch["file"][i].as_py())
            yield pa.RecordBatch.from_pydict({"file": pa.array(held, pa.string())})

    return filters.crossJoin(wanted).mapInArrow(look_up, "file string").distinct()
