"""Phrases whose words occur together more often than apart, per language."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gemstar.llm import golomb
from gemstar.llm.common import stored

# Every mark that ends a piece of text becomes a full stop, which no word contains.
PIECE_ENDS = bytes.maketrans(b",;:!?\n\v\f\r", b"." * 9)
# Words that a task counts before it sends its counts on.
BLOCK = 1 << 19
# Phrases (repeats included) that one summary covers.
SUMMARY_MASS = 1 << 25
# Spare fingerprint bits, so that few different phrases share one.
SPARE_BITS = 6
# Bits of the filter that tells every task which phrases may be frequent: 32 MB for any corpus.
FILTER_BITS = 28
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordBlock:
    """Texts of one language as word numbers; 0 separates pieces."""

    def __init__(self) -> None:
        self.numbers: defaultdict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.numbers[b"."]  # number 0
        self.texts: list[np.ndarray] = []

    def add(self, text: bytes) -> int:
        words = text.lower().translate(PIECE_ENDS).replace(b".", b" . ").split()
        words.append(b".")
        self.texts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
        return len(words)

    def phrases(self, lang: str, longest: int, wanted: Callable[[np.ndarray], np.ndarray] | None = None
                ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Distinct phrases of one word, two words and so on: word numbers, hashes and counts.

        With ``wanted``, a test of hashes, only phrases that pass it are
        returned, and only they are made longer.  Without it, the word numbers
        are those of single words only.
        """
        codes = np.concatenate(self.texts)
        size = len(self.numbers)
        seed = xxhash.xxh64_intdigest(lang)
        words = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in self.numbers), np.uint64, size)
        counts = np.bincount(codes, minlength=size)
        hashes, members, own = words, np.arange(size)[:, None], codes.copy()
        counts[0] = 0
        for length in range(1, longest + 1):
            keep = counts > 0
            if wanted:
                keep &= wanted(hashes)
            yield members[keep] if wanted else members, hashes[keep], counts[keep]
            if length == longest:
                return
            # A longer phrase starts where this one and the one a word later are kept.
            good = keep[own] & (own >= 0)
            at = np.flatnonzero(good[:-length] & good[1:len(good) - length + 1] & (codes[length:] > 0))
            found, pairs = pd.factorize(own[at] * size + codes[at + length])
            own = np.full(len(codes), -1)
            own[at] = found
            counts = np.bincount(found, minlength=len(pairs))
            if not len(pairs):
                return
            before, last = pairs // size, pairs % size
            hashes = (hashes[before] ^ (hashes[before] >> np.uint64(31))) * MIX + words[last]
            hashes = (hashes ^ (hashes >> np.uint64(29))) * MIX
            if wanted:
                members = np.column_stack([members[before], last])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, WordBlock]]:
    """The texts of a task, by language, in blocks of about :data:`BLOCK` words."""
    blocks: defaultdict[str, WordBlock] = defaultdict(WordBlock)
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            size += blocks[lang.as_py()].add(text.as_py())
            if size >= BLOCK:
                yield blocks
                blocks, size = defaultdict(WordBlock), 0
    if blocks:
        yield blocks


def frequent_filter(texts: DataFrame, longest: int, least: int) -> tuple[np.ndarray, int]:
    """A bit table that holds every phrase occurring ``least`` times or more, and its number of bits (log2).

    Tasks send counts of the phrases in their texts to one Misra-Gries summary
    per range of hashes.  A summary with more counters than its phrases'
    occurrences divided by ``least`` loses no frequent phrase: whenever it is
    full, all counters fall by the same amount, and together those amounts
    stay below ``least``.
    """
    mass = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    owner_bits = max(mass // SUMMARY_MASS, 7).bit_length()
    bits = min(max(mass.bit_length(), owner_bits + 3) + SPARE_BITS, 64)
    filter_bits = min(bits, FILTER_BITS)
    slice_bits = bits - owner_bits

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in _blocks(batches):
            found = [(h >> np.uint64(64 - bits), n.astype(np.uint32)) for lang, block in blocks.items()
                     for _, h, n in block.phrases(lang, longest)]
            blocks.clear()
            marks, counts = (np.concatenate(c) for c in zip(*found, strict=True))
            found.clear()
            order = np.argsort(marks)
            marks, counts = marks[order], counts[order]
            owners = marks >> np.uint64(slice_bits)
            starts = np.flatnonzero(np.diff(owners.astype(np.int64), prepend=-1))
            parts = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(marks)], strict=True)]
            yield pa.RecordBatch.from_pydict({
                "owner": owners[starts].astype(np.int64),
                "code": [golomb.encode(marks[p] & np.uint64((1 << slice_bits) - 1)) for p in parts],
                "repeated": [np.packbits(counts[p] > 1).tobytes() for p in parts],
                "counts": [counts[p][counts[p] > 1].tobytes() for p in parts],
                "mass": pa.array([int(counts[p].sum()) for p in parts], pa.int64())})

    def summarise(table: pa.Table) -> pa.Table:
        capacity = pc.sum(table["mass"]).as_py() // least + 1
        marks, counts, lost, waiting, size = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0, [], 0
        for i in range(table.num_rows):
            more = golomb.decode(table["code"][i].as_py())
            n = np.unpackbits(np.frombuffer(table["repeated"][i].as_py(), np.uint8), count=len(more)).astype(np.int64)
            n[n > 0] = np.frombuffer(table["counts"][i].as_py(), np.uint32)
            n[n == 0] = 1
            waiting.append((more, n))
            size += len(more)
            if size < capacity and i + 1 < table.num_rows:
                continue
            marks, counts = (np.concatenate(c) for c in zip((marks, counts), *waiting, strict=True))
            order = np.argsort(marks, kind="stable")
            marks = marks[order]
            starts = np.flatnonzero(np.concatenate([[True], marks[1:] != marks[:-1]]))
            marks, counts = marks[starts], np.add.reduceat(counts[order], starts)
            if len(marks) > capacity:
                fall = np.partition(counts, -capacity - 1)[-capacity - 1]
                marks, counts, lost = marks[counts > fall], counts[counts > fall] - fall, lost + int(fall)
            waiting, size = [], 0
        table_bits = np.zeros(1 << (filter_bits - owner_bits), bool)
        table_bits[(marks[counts + lost >= least] >> np.uint64(bits - filter_bits)).astype(np.int64)] = True
        return pa.table({"owner": table["owner"][:1], "bits": [np.packbits(table_bits).tobytes()]})

    sent = stored(texts.mapInArrow(send, "owner long, code binary, repeated binary, counts binary, mass long"),
                  "phrase-counts")
    slices = stored(sent.groupBy("owner").applyInArrow(summarise, "owner long, bits binary"), "phrase-filter")
    out = np.zeros((1 << owner_bits, 1 << (filter_bits - owner_bits - 3)), np.uint8)
    for r in slices.toLocalIterator():
        out[r.owner] = np.frombuffer(r.bits, np.uint8)
    return out.ravel(), filter_bits


def count_phrases(texts: DataFrame, longest: int, least: int) -> DataFrame:
    """Exact counts of all phrases of up to ``longest`` words that occur ``least`` times or more.

    ``texts`` has ``lang`` and ``text`` (binary), neither NULL.  Returns
    ``lang``, ``phrase`` (words joined by a space), ``length`` and ``n``; the
    row of length 0 holds the number of words of its language.
    """
    table, bits = frequent_filter(texts, longest, least)
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def wanted(hashes: np.ndarray) -> np.ndarray:
        place = hashes >> np.uint64(64 - bits)
        return (shared.value[place >> np.uint64(3)] >> (7 - (place & np.uint64(7))).astype(np.uint8)) & 1 > 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in _blocks(batches):
            for lang, block in blocks.items():
                words = pa.array(block.numbers, pa.binary())
                total = sum(int(np.count_nonzero(t)) for t in block.texts)
                yield pa.RecordBatch.from_pydict({
                    "lang": [lang], "phrase": [b""], "length": pa.array([0], pa.int32()), "n": [total]})
                for members, _, n in block.phrases(lang, longest, wanted):
                    columns = [words.take(pa.array(c)) for c in members.T]
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([lang] * len(n), pa.string()),
                        "phrase": pc.binary_join_element_wise(*columns, b" "),
                        "length": np.full(len(n), members.shape[1], np.int32), "n": n})

    found = texts.mapInArrow(count, "lang string, phrase binary, length int, n long")
    return (found.groupBy("lang", "phrase", "length").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | (F.col("length") == 0)).withColumn("phrase", F.col("phrase").cast("string")))


def collocations(documents: DataFrame, longest: int = 4, least: int = 30, top: int = 2000, covered: int = 80,
                 lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words per language, by how tightly they hold together.

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line
    ends, and pieces into words at spaces and tabs.  A phrase that occurs ``a``
    times (``least`` or more) and is cut into parts that occur ``l`` and ``r``
    times scores ``floor(2000000 * a / (l + r))``; the cut with the lowest score
    counts, the first of equals.  Phrases inside a longer one that occurs at
    least ``covered`` percent as often are dropped.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n``
    (words of the language) and ``score``.  A NULL language is ``und``; NULL
    and empty texts hold no words; repeated rows count each time; an empty
    table gives an empty result.
    """
    texts = documents.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"),
                             F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    counts = stored(count_phrases(texts, longest, least), "frequent-phrases")
    words = F.split("phrase", " ")
    phrases = counts.where("length > 1").withColumn("words", words)

    def part(start, size):
        return F.array_join(F.slice("words", start, size), " ")

    def parts(name: str) -> DataFrame:
        return counts.where("length > 0").select(
            F.col("lang").alias(f"{name}_lang"), F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))

    whole = F.lit(1).cast("decimal(38,0)")
    cut = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
           .withColumn("left", part(F.lit(1), F.col("k"))).withColumn("right", part(F.col("k") + 1, F.col("length") - F.col("k")))
           .join(parts("l"), (F.col("lang") == F.col("l_lang")) & (F.col("left") == F.col("l_part")))
           .join(parts("r"), (F.col("lang") == F.col("r_lang")) & (F.col("right") == F.col("r_part")))
           .withColumn("up", (F.col("n") * whole * 2000000).cast("decimal(38,0)")).withColumn("down", F.col("l") + F.col("r"))
           .withColumn("score", F.expr("up div down"))
           .groupBy("lang", "phrase", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = (phrases.where("length > 2")
             .withColumn("size", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
             .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)))
             .groupBy(F.col("lang").alias("in_lang"), part(F.col("start"), F.col("size")).alias("in_phrase"))
             .agg(F.max("n").alias("longer")))
    total = counts.where("length = 0").select(F.col("lang").alias("of"), F.col("n").alias("total"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (cut.join(inner, (F.col("lang") == F.col("in_lang")) & (F.col("phrase") == F.col("in_phrase")), "left")
            .where(F.coalesce(F.col("longer") * whole * 100 < F.col("n") * whole * covered, F.lit(True)))
            .select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")
            .withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
            .join(total, F.col("lang") == F.col("of"))
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))
