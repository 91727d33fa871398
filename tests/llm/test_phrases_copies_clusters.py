"""Phrase mining, exact copies and centroid clustering against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gemstar.llm import centroids, collocations, exact_copies, golomb, jobs

WORDS = "alder Birch cedar élan fir gorse".split()
# Columns named like those the operators use inside.
EXTRA = ["of", "key", "suspect", "words", "n"]


def made_up_texts() -> list[tuple]:
    """Texts invented for the tests, with repeats, marks, odd white space and a very long one."""
    chance = random.Random(4)

    def text(n: int) -> str:
        return "".join(chance.choice(WORDS) + chance.choice([" ", " ", " ", "\t", ". ", "\n", "\x1f", " "]) for _ in range(n))

    rows = [(i, text(30), ["en", "fr", None][i % 3]) for i in range(60)]
    rows += [(100 + i, "Alder BIRCH é", "en") for i in range(40)] + [(200, "alder birch é", None), (201, "alder birch É", "en")]
    return rows + [(300, None, "en"), (301, "", None), (302, text(50000), "en"), (303, " .. ", "de"), (304, "alder", "en")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), "doc_id long, text string, lang string").withColumns({c: F.lit("x") for c in EXTRA}).repartition(5)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("numbers", [[], [0], [7, 7, 7], [0, 1, 2**64 - 1], [5 * i * i for i in range(1000)]])
def test_codes_give_the_numbers_back(numbers):
    assert golomb.decode(golomb.encode(np.array(numbers, np.uint64))).tolist() == numbers


def phrases_by_hand(rows, longest: int, least: int, top: int) -> list[tuple]:
    found, total, out = defaultdict(Counter), Counter(), []
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            found[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    for lang, n in found.items():
        known = {p for p in n if len(p) > 1 and n[p] >= least}
        inside = {p[i:i + k] for p in known for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * n[p] >= 80 * n[p[i:i + k]]}
        scored = []
        for p in known - inside:
            score, k = min((2000000 * n[p] // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -n[p], " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize(("least", "top"), [(2, 2000), (30, 5)])
def test_phrases(docs, monkeypatch, least, top):
    # Small blocks and summaries, so that counts are merged and summaries run full.
    monkeypatch.setattr(collocations, "BLOCK", 500)
    monkeypatch.setattr(collocations, "SUMMARY_MASS", 1 << 14)
    got = collocations.collocations(docs, least=least, top=top).collect()
    assert sorted(map(tuple, got)) == phrases_by_hand(made_up_texts(), 4, least, top)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_exact_copies(docs, monkeypatch):
    monkeypatch.setattr(exact_copies, "BLOCK", 7)
    rows = {r["doc_id"]: r for r in exact_copies.find_copies(docs).collect()}
    groups = defaultdict(list)
    for key, text, _ in made_up_texts():
        groups[lower(text)].append(key)
    assert len(rows) == len(made_up_texts())
    for text, keys in groups.items():
        for key in keys:
            digest = hashlib.sha256(text.encode()).hexdigest()
            assert tuple(rows[key]) == (key, max(keys), len(keys), key == max(keys), digest)
    assert exact_copies.find_copies(docs.limit(0)).count() == 0


def test_copies_without_a_key(spark):
    rows = spark.createDataFrame([(None, "a"), (3, "a"), (3, "a"), (None, "b")], "doc_id long, text string")
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_copies.find_copies(rows).collect()) == {
        (None, 3, 3, False): 1, (3, 3, 3, True): 2, (None, None, 1, True): 1}


@pytest.mark.parametrize("largest", [3, 1 << 26])
def test_nearest_centroid_is_exact(largest):
    chance = np.random.default_rng(largest)
    vectors, middles = chance.integers(-largest, largest, (300, 16)), chance.integers(-largest, largest, (20, 16))
    middles[9] = middles[4]
    vectors[0] = middles[4]
    distance = ((vectors[:, None].astype(object) - middles[None].astype(object)) ** 2).sum(axis=2)
    number, found = centroids.nearest(vectors, middles)
    assert (number == distance.argmin(axis=1)).all() and (found == distance.min(axis=1)).all()


def test_clusters(spark, tmp_path):
    chance = random.Random(1)
    rows = [(i, [chance.gauss(i % 5, 0.3) for _ in range(64)]) for i in range(200)]
    odd = [(900, None), (901, []), (902, [1.0] * 63), (903, [None] + [1.0] * 63), (904, [math.nan] * 64), (905, [1e30] * 64)]
    same = [(300 + i, [0.5] * 64) for i in range(50)]
    table = spark.createDataFrame(rows + odd + same, "vec_id long, embedding array<double>").withColumns({c: F.lit("x") for c in EXTRA})
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {r.vec_id: r for r in jobs.cluster_embeddings(spark, str(tmp_path)).collect()}

    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows + same}
    order = sorted(whole, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    middle = [whole[i] for i in order[:40]]

    def assign() -> dict[int, tuple[int, int]]:
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, m, strict=True)), c) for c, m in enumerate(middle))
                for i, v in whole.items()}

    for _ in range(5):
        members = defaultdict(list)
        for i, (_, c) in assign().items():
            members[c].append(whole[i])
        middle = [[sum(x) // len(x) for x in zip(*members[c], strict=True)] if members[c] else m for c, m in enumerate(middle)]
    last = assign()
    inertia = Counter()
    for distance, c in last.values():
        inertia[c] += distance
    assert got.keys() == whole.keys()
    for i, (distance, c) in last.items():
        digest = hashlib.sha256(",".join(map(str, middle[c])).encode()).hexdigest()
        assert tuple(got[i]) == (i, c, distance, inertia[c], sum(inertia.values()), digest)
    assert centroids.cluster_vectors(table.limit(0)).count() == 0
