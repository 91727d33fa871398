"""Packing tokenised documents into as few sequences of a fixed length as possible."""

from __future__ import annotations

import os
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemstar.llm.common import stored, with_rank

END_ID = 1
# Words whose ids a worker keeps.  When the table is full, the half met first stays: it has the frequent ones.
KNOWN_WORDS = 600_000
# Texts whose different words are looked up together.
TEXTS_AT_ONCE = 512
# Ids by word, kept between the tasks of a worker, for one tokenizer at a time.
_known: dict[str, dict[bytes, bytes]] = {}
PUNCTUATION = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
# Lengths over this share of a sequence are packed by configuration, the rest by best fit.
LARGE_SHARE = 1 / 8
# Numbers of size groups to try: few are quick to fill, many round up less.
SIZE_GROUPS = (64, 256)
# A configuration that leaves no more than this many tokens free is good enough.
SLACK = 8


def tokenized_pieces(documents: DataFrame, tokenizer_file: str | None = None, capacity: int = 4096,
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every document in pieces of at most ``capacity`` ids.

    Each document's ids end with one end mark.  Returns ``key``, ``piece``
    (from 0), ``start`` (the document's ids before it), ``length`` and ``ids``
    (32-bit little-endian numbers).  NULL and empty texts are a lone end mark.
    ``tokenizer_file`` is a tokenizer whose words never reach over white space;
    by default the one in the folder TOKENIZER_DIR.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    settings = Path(path).read_text(encoding="utf-8")
    kind = documents.schema[key].dataType

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(settings)
        if settings not in _known:
            _known.clear()
            _known[settings] = {}
        known = _known[settings]
        vocabulary = tokenizer.get_vocab()
        closes = np.zeros(max(vocabulary.values()) + 1, bool)
        closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

        def learn(words: list[bytes]) -> list[bytes]:
            """Ids of new words; closing punctuation has ids of its own, unless it may end a tokenizer's mark."""
            stems = [word.rstrip(PUNCTUATION) for word in words]
            stems = [stem if len(stem) < len(word) and stem[-1:].isalpha() and b"<|" not in word else word
                     for word, stem in zip(words, stems, strict=True)]
            tails = [word[len(stem):] for word, stem in zip(words, stems, strict=True)]
            new = {*stems, *tails}.difference(known)
            # Words of letters are encoded in one go: each ends with its only closing token.
            letters = [p for p in new if p.isalpha() or p.decode().isalpha()]
            ids = np.array(tokenizer.encode(b" ".join(letters).decode(), add_special_tokens=False).ids, "<u4")
            ends = np.flatnonzero(closes[ids]) + 1
            if len(ends) == len(letters):
                whole, ends = ids.tobytes(), (4 * ends).tolist()
                known.update(zip(letters, [whole[at:to] for at, to in pairwise([0, *ends])], strict=True))
                new.difference_update(letters)
            rest = list(new)
            for part, got in zip(rest, tokenizer.encode_batch_fast(
                    [p.decode() for p in rest], add_special_tokens=False), strict=True):
                known[part] = array("I", got.ids).tobytes()
            found = [known[stem] + known[tail] if tail else known[stem] for stem, tail in zip(stems, tails, strict=True)]
            known.update(zip(words, found, strict=True))
            return found

        end = array("I", [END_ID]).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                texts = pc.fill_null(part.column(1), b"").view(pa.string())
                # The tokenizer ignores case, except in its own marks.
                texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
                split = pc.ascii_split_whitespace(texts)
                words = split.flatten().dictionary_encode()
                if len(known) > KNOWN_WORDS:
                    early = dict(islice(known.items(), KNOWN_WORDS // 2))
                    known.clear()
                    known.update(early)
                # Each different word is looked up once.
                different = words.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False).tolist()
                found = list(map(known.get, different))
                new = [i for i, code in enumerate(found) if code is None]
                for i, code in zip(new, learn([different[i] for i in new]), strict=True):
                    found[i] = code
                codes = pa.array(found, pa.large_binary()).take(words.indices)
                _, bounds, data = codes.buffers()
                bounds = np.frombuffer(bounds, np.int64, len(codes) + 1) if len(codes) else np.zeros(1, np.int64)
                cuts = bounds[split.offsets.to_numpy() - split.offsets[0].as_py()].tolist()
                view = memoryview(data or b"")
                rows, pieces, starts, ids = [], [], [], []
                for row, (first, last) in enumerate(pairwise(cuts)):
                    whole = b"".join((view[first:last], end))
                    for piece, start in enumerate(range(0, len(whole), 4 * capacity)):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start // 4)
                        ids.append(whole[start:start + 4 * capacity])
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(rows, "int64")), pa.array(pieces, "int32"),
                    pa.array(starts, "int64"), pa.array([len(x) // 4 for x in ids], "int64"),
                    pa.array(ids, "binary")], names=[key, "piece", "start", "length", "ids"])

    return documents.select(key, F.col(text).cast("binary")).mapInArrow(
        encode, f"`{key}` {kind.simpleString()}, piece int, start long, length long, ids binary")


class _Plan:
    """Places for all pieces, planned by how many pieces each length has.

    Sequences with equal contents are kept as one run, so the work depends on
    the number of different lengths and not on the number of pieces.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = dict(counts)
        self.used: dict[int, int] = defaultdict(int)
        self.sequences = 0
        self.places: list[tuple[int, int, int, int]] = []  # length, first rank, first sequence, offset
        self.gaps: list[int] = []
        self.runs: dict[int, list[tuple[int, int]]] = {}  # by gap: first sequence, how many

    def place(self, length: int, number: int, sequence: int, gap: int) -> None:
        self.places.append((length, self.used[length], sequence, self.capacity - gap))
        self.used[length] += number
        self.left[length] -= number

    def keep(self, gap: int, first: int, number: int) -> None:
        if number and gap:
            if gap not in self.runs:
                insort(self.gaps, gap)
                self.runs[gap] = []
            self.runs[gap].append((first, number))

    def open(self, number: int) -> int:
        self.sequences += number
        return self.sequences - number

    def pack_large(self, smallest: int, size_groups: int) -> None:
        """Linear grouping: equal-sized groups of lengths, rounded up to the largest of each."""
        lengths = sorted((n for n in self.left if n >= smallest and self.left[n]), reverse=True)
        total = sum(self.left[n] for n in lengths)
        size = max(1, -(-total // size_groups))
        groups: list[list[list[int]]] = []
        room = 0
        for length in lengths:
            rest = self.left[length]
            while rest:
                if not room:
                    groups.append([])
                    room = size
                took = min(rest, room)
                groups[-1].append([length, took])
                rest, room = rest - took, room - took
        rounded = [g[0][0] for g in groups]
        counts = [sum(n for _, n in g) for g in groups]
        while any(counts):
            slots = self.best_configuration(rounded, counts)
            times = min(counts[g] // slots.count(g) for g in set(slots))
            segments = [(self.open(times), times, self.capacity)]
            for g in slots:
                counts[g] -= times
                segments = self.substitute(groups[g], segments)
            for first, number, gap in segments:
                self.keep(gap, first, number)

    def best_configuration(self, sizes: list[int], counts: list[int]) -> list[int]:
        """The largest size left with the sizes that fill the rest of a sequence best."""
        first = next(g for g, n in enumerate(counts) if n)
        room = self.capacity - sizes[first]
        fills: dict[int, list[int]] = {0: []}
        for g in range(first, len(sizes)):
            free = counts[g] - (g == first)
            for fill, slots in list(fills.items()):
                for more in range(1, min(free, (room - fill) // sizes[g]) + 1):
                    fills.setdefault(fill + more * sizes[g], slots + [g] * more)
            if max(fills) >= room - SLACK:
                break
        return [first, *fills[max(fills)]]

    def substitute(self, group: list[list[int]], segments: list[tuple[int, int, int]]
                   ) -> list[tuple[int, int, int]]:
        """Put real lengths of a group into one slot of every sequence of ``segments``."""
        done = []
        for first, number, gap in segments:
            while number:
                length, there = group[0]
                took = min(number, there)
                self.place(length, took, first, gap)
                done.append((first, took, gap - length))
                first, number = first + took, number - took
                group[0][1] -= took
                if not group[0][1]:
                    group.pop(0)
        return done

    def pack_small(self) -> None:
        """Best fit: longest first, each into the smallest gap that takes it."""
        for length in sorted((n for n in self.left if self.left[n]), reverse=True):
            while rest := self.left[length]:
                at = bisect_left(self.gaps, length)
                if at == len(self.gaps):
                    number = -(-rest // (self.capacity // length))
                    self.keep(self.capacity, self.open(number), number)
                    continue
                gap = self.gaps[at]
                first, number = self.runs[gap].pop()
                if not self.runs[gap]:
                    del self.runs[gap], self.gaps[at]
                took = min(rest, number)
                self.place(length, took, first, gap)
                self.keep(gap - length, first, took)
                self.keep(gap, first + took, number - took)


def plan_sequences(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, int]:
    """Places for ``counts`` pieces by length, and the number of sequences.

    A place is a row (length, first rank, first sequence, offset): pieces of
    that length go, from that rank on, to consecutive sequences from that one
    on, until the length's next row.
    """
    plans = []
    for size_groups in SIZE_GROUPS:
        plan = _Plan(counts, capacity)
        full = plan.left.get(capacity, 0)
        if full:
            plan.place(capacity, full, plan.open(full), capacity)
        plan.pack_large(int(capacity * LARGE_SHARE), size_groups)
        plan.pack_small()
        plans.append(plan)
    plan = min(plans, key=lambda p: p.sequences)
    return np.array(sorted(plan.places), np.int64).reshape(-1, 4), plan.sequences


def pack_pieces(pieces: DataFrame, capacity: int = 4096, length: str = "length",
                order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces so that few sequences hold them all.

    Lengths (1 to ``capacity``) are counted first.  The counts, at most
    ``capacity`` numbers, are planned by linear grouping: long lengths are
    rounded up within groups of equal size, configurations of the few rounded
    sizes fill sequences, real pieces take their places, and the short pieces
    go to the gaps by best fit.  The n-th piece of a length takes the n-th
    place planned for that length, whatever the number of pieces.

    No piece is cut or dropped, repeated rows included.  Input columns named
    like the new ones are replaced.
    """
    own = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = stored(pieces.select(*own), "pieces")
    counts = {r[0]: r[1] for r in rows.groupBy(length).agg(F.count("*")).collect()}
    places, _ = plan_sequences(counts, capacity)
    # One ascending number per place: lengths first, then ranks.
    starts = places[:, 0] * 2**48 + places[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def placed(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(starts, lengths.to_numpy() * 2**48 + ranks.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": places[at, 2] + ranks.to_numpy() - places[at, 1],
                             "offset": places[at, 3]})

    ranked = with_rank(
        rows.withColumn("_position", F.shiftrightunsigned(F.xxhash64(*order), 2)),
        [length], "_position", list(order), "_rank")
    return ranked.withColumn("_place", placed(length, "_rank")).select(*own, "_place.*")
