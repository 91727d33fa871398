"""Language-model scores of texts from a hashed maximum-entropy model."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemstar.llm.common import stored

END = b""  # closes every text; no word is empty
ALPHA = 0.1
# Every task holds the counts of words that make up at least one token in this
# many, so there are no more such words than that; all others meet their counts in a join.
FREQUENT_WORDS = 500_000
# A word is a path of classes, WIDTH to choose from at every step.  The most frequent words
# have a path each; the last WIDTH paths are for the rarer words, by a hash of their ending.
WIDTH = 16
# Text bytes whose contexts are learned together.  The number of such shares, and
# with it the number of weights, grows with the texts.
SHARE_BYTES = 2_500_000
# Events and blocks of texts that a share unpacks at a time.
EVENTS_AT_ONCE = 1_000_000
BLOCKS_AT_ONCE = 16_384
# Pull of every weight towards zero, in observations.
PRIOR = (2.0, 8.0, 4.0)


def _tokens(text: bytes | None) -> list[bytes]:
    return [*(text or b"").lower().split(), END]


def _ending(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % WIDTH


class Vocabulary(NamedTuple):
    """Frequent words by falling count, and what remains for each group of rarer words."""

    places: dict[bytes, int]
    counts: np.ndarray
    hashes: np.ndarray
    paths: np.ndarray
    rest: np.ndarray  # by ending: smoothed total count of the words without a path of their own
    depth: int
    total: int
    distinct: int

    def log_shares(self) -> list[np.ndarray]:
        """For every step, log shares of the next classes below each class, by word counts alone."""
        own = WIDTH ** self.depth - WIDTH
        sizes = np.full(WIDTH ** self.depth, ALPHA)
        sizes[:min(own, len(self.counts))] += self.counts[:own]
        sizes[own:] = self.rest
        steps = [sizes.reshape(WIDTH ** k, WIDTH, -1).sum(axis=2) for k in range(self.depth)]
        return [np.log(n / n.sum(axis=1, keepdims=True)).astype(np.float32) for n in steps]


def count_words(texts: DataFrame) -> DataFrame:
    """Counts of all tokens of ``text`` (binary): ``word``, ``ending``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "word": pa.array(list(counts), "binary"), "ending": pa.array(map(_ending, counts), "int32"),
                "n": pa.array(counts.values(), "int64")})

        for batch in batches:
            for text in batch["text"].to_pylist():
                counts.update(_tokens(text))
                if len(counts) > 500_000:
                    yield out()
                    counts.clear()
        yield out()

    return (texts.select("text").mapInArrow(count, "word binary, ending int, n long")
            .groupBy("word", "ending").agg(F.sum("n").alias("n")))


def frequent_words(counts: DataFrame) -> Vocabulary:
    """The frequent words and totals over all words."""
    by_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    top = counts.where(F.col("n") * FREQUENT_WORDS >= int(by_ending["n"].sum())).select("word", "n").toPandas()
    top = top.sort_values(["n", "word"], ascending=[False, True])
    words, n = [bytes(w) for w in top["word"]], top["n"].to_numpy(np.float64)
    depth = 2 if len(words) < WIDTH ** 3 else 3
    own = WIDTH ** depth - WIDTH
    endings = np.array([_ending(w) for w in words], np.int64)
    rest = np.full(WIDTH, ALPHA)
    np.add.at(rest, by_ending["ending"].to_numpy(np.int64), by_ending["n"] + ALPHA * by_ending["words"])
    np.subtract.at(rest, endings[:own], n[:own] + ALPHA)
    return Vocabulary(
        dict(zip(words, range(len(words)), strict=True)), n, np.array([zlib.crc32(w) for w in words], np.uint64),
        np.where(np.arange(len(words)) < own, np.arange(len(words)), own + endings), np.maximum(rest, ALPHA), depth,
        int(by_ending["n"].sum()), int(by_ending["words"].sum()))


def _counts(rows: np.ndarray, digit: np.ndarray, seen: np.ndarray, n: int) -> np.ndarray:
    """How often each of the next classes was seen, for each of ``n`` rows."""
    return np.bincount(rows * WIDTH + digit, seen, n * WIDTH).reshape(-1, WIDTH).astype(np.float32)


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group of every key, and the order and starts that list the keys group by group."""
    order = np.argsort(keys, kind="stable")
    new = np.diff(keys[order], prepend=keys[order[:1]]) != 0
    new[:1] = True
    group = np.empty(len(keys), np.int64)
    group[order] = np.cumsum(new) - 1
    return group, order, np.flatnonzero(new)


def _expected(scores: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Counts that a softmax over ``scores`` expects of ``total`` observations per row.

    Scores stay within a few units of log shares, so no exponential overflows.
    """
    counts = np.exp(scores)
    counts *= (total / np.einsum("ij->i", counts))[:, None]
    return counts


def learn_share(events: np.ndarray, seen: np.ndarray, shares: list[np.ndarray]) -> np.ndarray:
    """Log10 probability of each event after gradient updates on the counts ``seen``.

    ``events`` are distinct and sorted; from the top, their bits hold hashes of
    the last word (32) and of the one before (24 less the path), and the path
    of the word that follows.  At every step of the path a softmax adds up the
    weights of the last word, of the one before, and of both together.  Each
    kind of weight follows the gradient of all counts at once, with steps
    scaled by how often its feature occurs.
    """
    depth = len(shares)
    log = np.zeros(len(events))
    before = np.uint64((1 << (24 - 4 * depth)) - 1)
    for step, share in enumerate(shares):
        below = 4 * (depth - step)
        digit = ((events >> np.uint64(below - 4)) & np.uint64(15)).astype(np.int64)
        cells = events >> np.uint64(below)
        new = np.diff(cells, prepend=cells[:1]) != 0
        new[:1] = True
        row, cells = np.cumsum(new) - 1, cells[new]
        node = cells & np.uint64((1 << 4 * step) - 1)
        context = cells >> np.uint64(4 * step)
        counts = _counts(row, digit, seen, len(cells))
        total = np.einsum("ij->i", counts)
        scores = share[node.astype(np.int64)]
        last = context >> np.uint64(24 - 4 * depth)
        for feature, prior in zip((last, context & before, None), PRIOR, strict=True):
            expected = _expected(scores, total)
            if feature is None:
                gap = counts - expected
                expected += counts
                expected *= 0.5
                expected += prior
                gap /= expected
                scores += gap
                continue
            group, order, starts = _groups((feature << np.uint64(4 * step)) | node)
            had, due = _counts(group[row], digit, seen, len(starts)), np.add.reduceat(expected[order], starts, axis=0)
            scores += ((had - due) / ((had + due) / 2 + prior))[group]
        chosen = scores[row, digit]
        np.exp(scores, out=scores)
        log += chosen - np.log(np.einsum("ij->i", scores))[row]
    return log / np.log(10)


def _decoded(blocks: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Some blocks at a time: number of the first, events, places (256 to a block) and whether each trains."""
    events, places, trains, size = [], [], [], 0
    for block, (packed, kept) in enumerate(zip(blocks["events"], blocks["trains"], strict=True)):
        packed = packed.as_py()
        planes = np.frombuffer(pa.decompress(packed[4:], int.from_bytes(packed[:4], "little"), "zstd"), np.uint8)
        own = np.ascontiguousarray(planes.reshape(8, -1).T).view(np.uint64).ravel()
        place = (own & np.uint64(255)).astype(np.int64)
        events.append(own >> np.uint64(8))
        places.append(place + 256 * len(places))
        trains.append(np.unpackbits(np.frombuffer(kept.as_py(), np.uint8))[place])
        size += len(own)
        if size >= EVENTS_AT_ONCE or len(places) == BLOCKS_AT_ONCE or block + 1 == blocks.num_rows:
            yield block + 1 - len(places), np.concatenate(events), np.concatenate(places), np.concatenate(trains)
            events, places, trains, size = [], [], [], 0


def _sum_counts(events: list[np.ndarray], seen: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct events, sorted, and their summed counts."""
    event, order, starts = _groups(np.concatenate(events))
    return np.concatenate(events)[order[starts]], np.bincount(event, np.concatenate(seen), len(starts))


def _score_share(blocks: pa.Table, shares: list[np.ndarray]) -> pa.Table:
    """Learn one share of the contexts, and add up what the events in it score for each text of every block.

    Blocks stay packed but for a few at a time, so a context that makes up much
    of the texts needs little more memory than a rare one.
    """
    distinct, seen = np.empty(0, np.uint64), np.empty(0)
    for _, events, _, trains in _decoded(blocks):
        distinct, seen = _sum_counts([distinct, events], [seen, trains])
    log = learn_share(distinct, seen, shares)
    found = []
    for first, events, places, _ in _decoded(blocks):
        own = log if len(distinct) == 1 else log[np.searchsorted(distinct, events)]
        sums = np.bincount(places, np.broadcast_to(own, len(places)))
        at = np.flatnonzero(sums)
        n = int(places[-1]) // 256 + 1
        ends = np.searchsorted(at, 256 * np.arange(n + 1)).astype(np.int32)
        found.append(pa.table({
            "row": blocks["row"].slice(first, n),
            "places": pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(ends), pa.py_buffer((at & 255).astype(np.uint8))]),
            "sums": pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(4 * ends), pa.py_buffer(sums[at].astype(np.float32))])}))
    return pa.concat_tables(found)


def _add_shares(table: pa.Table) -> pa.Table:
    """What each text of one block scores in all shares together."""
    places = np.frombuffer(b"".join(table["places"].to_pylist()), np.uint8)
    sums = np.bincount(places, np.frombuffer(b"".join(table["sums"].to_pylist()), np.float32))
    at = np.flatnonzero(sums)
    return pa.table({"text_row": table["row"][0].as_py() + at, "events": sums[at]})


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Up to 256 texts at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, 256):
            yield batch.slice(first, 256)


def score_texts(documents: DataFrame, training: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of every text under a model of the texts where ``training`` holds.

    ``training`` is an SQL condition on the rows.  Words are lower-cased (A-Z)
    and split at ASCII white space; an end mark closes every text.  The model
    factors each word into a path of classes and, for rarer words, the word
    among those with a like ending.  Every step of the path is a softmax over
    hashed features of the two words before.

    Every occurrence of a word in its context is sent to the share that owns the
    weights of the word before it.  A share learns from all its training
    occurrences and scores all others with them, so weights never meet in one place,
    their number grows with the texts, and the scores do not depend on how the
    table is split.  A word that would fill a share alone has weights of its own for
    each of several groups of words before it, and each group is a share's.  So every
    weight is learned from all training occurrences of its feature, and equal texts
    score the same.

    Returns one row per input row: ``key``, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (smoothed word
    frequencies alone) and ``score``.  NULL and empty texts are a lone end mark;
    an empty table gives an empty result.  ``documents`` is read more than once
    and must give the same rows each time, as a stored table does.
    """
    binary = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    counts = stored(count_words(documents.where(training).select(binary.alias("text"))), "word-counts")
    words = frequent_words(counts)
    size = documents.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 1)).first()[0] or 0
    n_shares = size // SHARE_BYTES + 1
    base = float(np.log10(words.total + ALPHA * (words.distinct + 1)))
    shares = words.log_shares()
    own_paths = WIDTH ** words.depth - WIDTH

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs, rest = np.log10(np.append(words.counts, 0) + ALPHA), np.log10(words.rest)
        hashes, paths = np.append(words.hashes, np.uint64(0)), np.append(words.paths, 0)
        # Groups of words before a frequent word, each with weights of its own.
        spread = (np.append(words.counts, 0) * n_shares * 4 // max(words.total, 1)).astype(np.uint64) + np.uint64(1)
        end = words.places.get(END, -1)
        for part in _blocks(batches):
            texts = [_tokens(t) for t in part["text"].to_pylist()]
            sizes = np.array([*map(len, texts)])
            tokens = [t for own in texts for t in own]
            code = np.fromiter(map(words.places.get, tokens, repeat(-1)), np.int64, len(tokens))
            unknown = np.flatnonzero(code < 0)
            rare = [tokens[i] for i in unknown]
            word, path = hashes[code], paths[code]
            word[unknown] = [zlib.crc32(w) for w in rare]
            path[unknown] = [own_paths + _ending(w) for w in rare]
            begin = np.cumsum(sizes) - sizes
            text_of = np.repeat(np.arange(len(sizes)), sizes)
            # The end mark of one text stands before the next one's first word.
            last, earlier, many = np.roll(word, 1), np.roll(word, 2), spread[np.roll(code, 1)]
            last[begin], many[begin] = zlib.crc32(END), spread[end]
            earlier[begin] = earlier[np.minimum(begin + 1, len(word) - 1)] = zlib.crc32(END)
            group = (earlier * np.uint64(0x27D4EB2F) >> np.uint64(16)) % many
            last = ((last + group * np.uint64(0x9E3779B1)) * np.uint64(0x85EBCA6B)) & np.uint64(0xFFFFFFFF)
            # Hashes finer than a share needs would only make its blocks larger.
            last &= np.uint64(0xFFFFFFFF << max(0, 15 - n_shares.bit_length()) & 0xFFFFFFFF)
            bits = np.uint64(24 - 4 * words.depth)
            earlier = (earlier * np.uint64(0xC2B2AE35) & np.uint64(0xFFFFFFFF)) >> (np.uint64(32) - bits)
            events = np.sort((((last << bits | earlier) << np.uint64(4 * words.depth) | path.astype(np.uint64)) << np.uint64(8))
                             | text_of.astype(np.uint64))
            share = ((events >> np.uint64(32)) * np.uint64(n_shares) >> np.uint64(32)).astype(np.int64)
            cuts = np.flatnonzero(np.diff(share, prepend=-1))
            packed = []
            for own in np.split(events, cuts[1:]):
                planes = np.ascontiguousarray(own.view(np.uint8).reshape(-1, 8).T).tobytes()
                packed.append(len(planes).to_bytes(4, "little") + pa.compress(planes, "zstd", asbytes=True))
            first = part["row"][0].as_py()
            trains = np.packbits(part["trains"].to_numpy(zero_copy_only=False)).tobytes().ljust(32, b"\0")
            known = np.where(code >= 0, logs[code], 0.0)
            tail = np.where(path >= own_paths, known - rest[np.maximum(path - own_paths, 0)], 0.0)
            n_frequent = np.add.reduceat((code >= 0).astype(np.int64), begin)
            ends = np.cumsum([0, *(sizes - n_frequent)])
            stats = pa.table({
                "share": part["row"].to_numpy() % n_shares, "row": part["row"], "key": part["key"], "n_tokens": sizes,
                "n_frequent": n_frequent, "base": np.add.reduceat(known, begin) - sizes * base,
                "model": np.add.reduceat(tail, begin),
                "rare": pa.array([rare[a:b] for a, b in zip(ends, ends[1:], strict=False)], pa.list_(pa.binary())),
                "events": pa.nulls(len(sizes), pa.binary()), "trains": pa.nulls(len(sizes), pa.binary()),
                "places": pa.nulls(len(sizes), pa.binary()), "sums": pa.nulls(len(sizes), pa.binary())})
            blocks = pa.table({"share": share[cuts], "row": np.full(len(cuts), first), "events": pa.array(packed, pa.binary()),
                               "trains": pa.array([trains] * len(cuts), pa.binary())})
            yield from (pa.concat_tables([stats, blocks], promote_options="default")
                        .select(["share", *names, "events", "trains"]).combine_chunks().to_batches())

    kind = documents.schema[key].dataType.simpleString()
    found = f"row long, key {kind}, n_tokens long, n_frequent long, base double, model double, rare array<binary>, places binary, sums binary"
    names = [part.split()[0] for part in found.split(", ")]

    def learn(table: pa.Table) -> pa.Table:
        parts = [table.filter(pa.compute.is_null(table["events"])).drop_columns(["share", "events", "trains"])]
        blocks = table.filter(pa.compute.is_valid(table["events"]))
        if blocks.num_rows:
            parts.append(_score_share(blocks, shares))
        return pa.concat_tables(parts, promote_options="default").select(names)

    scored = stored(
        documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), binary.alias("text"),
                         F.coalesce(F.expr(training), F.lit(False)).alias("trains"))
        .mapInArrow(encode, f"share long, {found}, events binary, trains binary")
        .groupBy("share").applyInArrow(learn, found), "text-scores")
    # Rarer words: their counts are too many to hold, so they are joined.
    n = F.coalesce("n", F.lit(0))
    rare = (scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
            .join(counts.select("word", "n"), "word", "left").groupBy(F.col("row").alias("of")).agg(
                F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("n_rare"),
                F.sum(F.log10(n + ALPHA) * F.col("times")).alias("log")))
    texts = scored.where("n_tokens is not null").drop("rare", "places", "sums")
    models = (scored.where("n_tokens is null").select("row", "places", "sums")
              .groupBy("row").applyInArrow(_add_shares, "text_row long, events double"))
    log = F.coalesce("log", F.lit(0.0))
    return texts.join(models, F.col("row") == F.col("text_row"), "left").join(rare, F.col("row") == F.col("of"), "left").select(
        F.col("key").alias(key), "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(words.total).cast("long").alias("train_tokens"), (F.col("base") + log).alias("base_score"),
        (F.col("model") + F.coalesce("events", F.lit(0.0)) + log).alias("score"))
