"""Language-model scores: exact counts, true probabilities, and no effect of how a table is split."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gemstar.llm import language_model

WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll larch".split()


def texts(n: int) -> list[tuple[int, str | None]]:
    """Made-up word chains, then odd rows."""
    chance, rows = random.Random(2), []
    for i in range(n):
        words = [chance.choice(WORDS)]
        while len(words) < 40:
            words.append(WORDS[(WORDS.index(words[-1]) * 5 + 1) % 12] if chance.random() < 0.7 else chance.choice(WORDS))
        rows.append((i, " ".join(words)))
    return [*rows, (n, None), (n + 1, ""), (n + 2, "Unseen \x0b AMBER"), (n + 2, "Unseen \x0b AMBER"), (n + 3, "birch " * 50_000)]


def test_scores_do_not_depend_on_the_split(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARE_BYTES", 100_000)
    rows = texts(300)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = [sorted(map(tuple, language_model.score_texts(df.repartition(n, "doc_id"), "doc_id < 250").collect()))
             for n in (1, 40)]
    assert len(found[0]) == len(rows)
    assert np.allclose(np.array(found[0], float), np.array(found[1], float), rtol=1e-5)
    held = [r for r in found[0] if 250 <= r[0] < 300]
    assert sum(r[5] for r in held) < 0
    assert sum(r[5] for r in held) > 0.8 * sum(r[4] for r in held)


def test_counts_equal_brute_force(spark):
    rows = texts(30)
    tokens = [[*(t or "").lower().split(), None] for _, t in rows]
    counts = Counter(w for (i, _), own in zip(rows, tokens, strict=True) if i < 25 for w in own)
    n = counts.total()
    expected = sorted((i, len(own), sum(w in counts for w in own), n, sum(
        math.log10((counts[w] + 0.1) / (n + 0.1 * (len(counts) + 1))) for w in own))
        for (i, _), own in zip(rows, tokens, strict=True))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(tuple(r)[:5] for r in language_model.score_texts(df, "doc_id < 25").collect())
    assert [g[:4] for g in got] == [e[:4] for e in expected]
    assert [g[4] for g in got] == pytest.approx([e[4] for e in expected])


def test_empty_tables(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert language_model.score_texts(df.limit(0), "true").count() == 0
    assert language_model.score_texts(df, "false").first().n_known == 0


def test_chances_of_all_next_words_add_up_to_one():
    shares = [np.log(np.full((16 ** k, 16), 1 / 16, np.float32)) for k in range(2)]
    events = (np.uint64(77 << 24 | 5 << 8) + np.arange(256, dtype=np.uint64))
    seen = np.random.default_rng(1).integers(0, 50, 256)
    log = language_model.learn_share(events, seen, shares)
    assert (10 ** log).sum() == pytest.approx(1, abs=1e-5)
    assert np.corrcoef(10 ** log, seen)[0, 1] > 0.9


def test_equal_texts_score_the_same(spark, monkeypatch):
    """Every weight is learned from the whole training texts, whichever row asks for it."""
    monkeypatch.setattr(language_model, "SHARE_BYTES", 10_000)
    chain = texts(300)[:300]
    rows = [*chain, *((1000 + i, text) for i, text in chain[250:])]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    score = {r.doc_id: r.score for r in language_model.score_texts(df, "doc_id < 250").collect()}
    assert [score[i] for i in range(250, 300)] == pytest.approx([score[1000 + i] for i in range(250, 300)], rel=1e-6)


def test_blocks_unpacked_in_parts_score_the_same(monkeypatch):
    chance = np.random.default_rng(3)
    rows = []
    for block in range(5):
        events = np.sort(chance.integers(0, 2**14, 900).astype(np.uint64) << np.uint64(8) | chance.integers(0, 256, 900).astype(np.uint64))
        planes = np.ascontiguousarray(events.view(np.uint8).reshape(-1, 8).T).tobytes()
        rows.append({"row": 1000 * block, "events": len(planes).to_bytes(4, "little") + pa.compress(planes, "zstd", asbytes=True),
                     "trains": b"\x7f" * 32})
    shares = [np.log(np.full((16 ** k, 16), 1 / 16, np.float32)) for k in range(2)]
    whole = language_model._score_share(pa.Table.from_pylist(rows), shares)
    assert whole["row"].to_pylist() == [0, 1000, 2000, 3000, 4000]
    monkeypatch.setattr(language_model, "EVENTS_AT_ONCE", 1000)
    assert language_model._score_share(pa.Table.from_pylist(rows), shares).combine_chunks() == whole.combine_chunks()
