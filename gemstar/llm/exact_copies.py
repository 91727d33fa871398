"""Equal texts, found by exchanging compressed fingerprints instead of texts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemstar.llm import golomb
from gemstar.llm.common import lower_ascii, stored

# Documents whose fingerprints are sent together, and those that one owner compares.
BLOCK = 1 << 20
OWNER_ROWS = 1 << 23
# Spare fingerprint bits: one different text in 2**SPARE_BITS at most is suspected wrongly.
SPARE_BITS = 8


def _send(bits: int, owner_bits: int):
    """Turn batches of ``key`` and ``text`` into one message per block and owner."""

    def messages(keys: pa.Array, digests: bytes, sender: int) -> pa.RecordBatch:
        rows = np.frombuffer(digests, np.uint8).reshape(-1, 32)
        marks = rows[:, :8].copy().view(">u8").ravel().astype(np.uint64) >> np.uint64(64 - bits)
        order = np.argsort(marks, kind="stable")
        marks, rows, keys = marks[order], rows[order], keys.take(pa.array(order))
        owners = (marks >> np.uint64(bits - owner_bits)).astype(np.int64)
        found, starts = np.unique(owners, return_index=True)
        out: dict[str, list] = {n: [] for n in ("sender", "owner", "code", "repeated", "places", "digests", "keys")}
        for owner, a, b in zip(found, starts, [*starts[1:], len(marks)], strict=True):
            own, places, times = np.unique(marks[a:b], return_inverse=True, return_counts=True)
            out["sender"].append(sender)
            out["owner"].append(int(owner))
            out["code"].append(golomb.encode(own - (np.uint64(owner) << np.uint64(bits - owner_bits))))
            out["repeated"].append(np.packbits(times > 1).tobytes())
            out["places"].append(places.astype(np.int32))
            out["digests"].append(rows[a:b].tobytes())
            out["keys"].append(keys.slice(a, b - a))
        lengths = np.cumsum([0, *map(len, out["keys"])]).astype(np.int32)
        out["keys"] = pa.ListArray.from_arrays(lengths, pa.concat_arrays(out["keys"]))
        return pa.RecordBatch.from_pydict(out)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        keys, digests, blocks = [], [], 0
        for batch in batches:
            keys.append(batch["key"])
            digests += [hashlib.sha256((t or b"").lower()).digest() for t in batch["text"].to_pylist()]
            if len(digests) >= BLOCK:
                yield messages(pa.concat_arrays(keys), b"".join(digests), task + blocks)
                keys, digests, blocks = [], [], blocks + 1
        if digests:
            yield messages(pa.concat_arrays(keys), b"".join(digests), task + blocks)

    return send


def _answer(table: pa.Table) -> pa.Table:
    """For all messages to one owner: a bit per fingerprint, set if another sender or row has it too."""
    marks = [golomb.decode(c) for c in table["code"].to_pylist()]
    _, places, times = np.unique(np.concatenate(marks), return_inverse=True, return_counts=True)
    shared = np.split(times[places] > 1, np.cumsum([len(m) for m in marks])[:-1])
    return pa.table({
        "from": table["sender"], "by": table["owner"],
        "suspects": [np.packbits(s | np.unpackbits(np.frombuffer(r, np.uint8), count=len(s)).astype(bool)).tobytes()
                     for s, r in zip(shared, table["repeated"].to_pylist(), strict=True)]})


def _open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document: its key, digest and whether its fingerprint occurs more than once."""
    for batch in batches:
        for i in range(batch.num_rows):
            places = batch["places"][i].values.to_numpy()
            bits = np.unpackbits(np.frombuffer(batch["suspects"][i].as_py(), np.uint8))
            digests = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(32), len(places), [None, pa.py_buffer(batch["digests"][i].as_py())])
            yield pa.RecordBatch.from_pydict({
                "key": batch["keys"][i].values, "digest": digests.cast(pa.binary()),
                "suspect": bits[places].astype(bool)})


def find_copies(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of equal texts that every document belongs to.

    Texts are equal when their bytes are, after lower-casing A-Z.  Returns one
    row per input row: ``key``, ``keep_id`` (greatest key among the equal
    texts), ``group_size``, ``kept`` (whether that is its own key) and
    ``text_sha256`` of the lower-cased text.

    Every task sorts the fingerprints of its documents and sends each owner of
    a fingerprint range a Golomb code of those in it.  Owners answer with one
    bit per fingerprint: set when it occurs elsewhere.  Only the texts behind
    set bits are compared in full, so texts without a copy never move.

    NULL counts as the empty text.  Rows with equal keys and texts share one
    answer.  NULL keys count in ``group_size`` and are never kept unless their
    whole group has none.  Other columns are ignored; an empty table gives an
    empty result.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    total = rows.count()
    owner_bits = max(total // OWNER_ROWS, 16).bit_length()
    bits = min(max(total.bit_length(), owner_bits) + SPARE_BITS, 64)
    kind = documents.schema[key].dataType.simpleString()
    sent = stored(rows.mapInArrow(
        _send(bits, owner_bits), "sender long, owner long, code binary, repeated binary, places array<int>, "
        f"digests binary, keys array<{kind}>"), "fingerprints")
    answers = sent.select("owner", "sender", "code", "repeated").groupBy("owner").applyInArrow(
        _answer, "from long, by long, suspects binary")
    marked = stored(sent.select("sender", "owner", "places", "digests", "keys").join(
        answers, (F.col("sender") == F.col("from")) & (F.col("owner") == F.col("by")))
        .select("places", "digests", "keys", "suspects")
        .mapInArrow(_open, f"key {kind}, digest binary, suspect boolean"), "suspects")

    # Written first, so that its size is known when the join is planned.
    suspects = stored(marked.where("suspect").select(F.col("key").alias("of")).distinct(), "suspect-keys")
    groups = stored(
        documents.select(F.col(key).alias("key"), lower_ascii(F.coalesce(F.col(text), F.lit(""))).alias("text"))
        .join(suspects, F.col("key").eqNullSafe(F.col("of")), "left_semi")
        .groupBy("text").agg(F.max("key").alias("keep"), F.count("*").alias("copies")).where("copies > 1")
        .select(F.unhex(F.sha2("text", 256)).alias("of"), "keep", "copies"), "equal-texts")
    keep = F.when(F.col("copies").isNull(), F.col("key")).otherwise(F.col("keep"))
    return marked.join(groups, F.col("suspect") & (F.col("digest") == F.col("of")), "left").select(
        F.col("key").alias(key), keep.alias("keep_id"), F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("key").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
