"""The prepared corpus holds the training data itself."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline
from gemstar.llm import packing


def test_packed_sequences_hold_the_tokens(spark):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["amber birch, cedar! " * 2000, "Delta ember.", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = corpus_pipeline.pack(spark, df, "").orderBy("doc_id", "piece").collect()
    got: dict[int, list[int]] = {}
    for r in rows:
        got.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert got == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END_ID] for i, t in enumerate(texts)}
    assert all(len(r.ids) == 4 * r.length and r.offset + r.length <= 4096 for r in rows)
