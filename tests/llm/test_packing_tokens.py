"""Token ids of packed pieces, against the tokenizer itself."""

from __future__ import annotations

import os

import numpy as np
import pytest

from gemstar.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    tokenizers = pytest.importorskip("tokenizers")
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def ids_of(tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]


def test_marks_of_the_tokenizer_stay_whole(spark, tokenizer):
    texts = ["One <|endoftext|> two", "<|startoftext|> Three, four.<|endoftext|>", "five<|endoftext|>. Six (<|startoftext|>)!",
             "a <|b|> c<| d", "Plain words, (quoted) ends..."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in packing.tokenized_pieces(df).collect()}
    assert got == {i: ids_of(tokenizer, t) for i, t in enumerate(texts)}


def test_white_space_and_long_texts_keep_their_ids(spark, tokenizer):
    texts = [None, "", " \t\n ", "\x0b lead\x0c and  trail \r\n", "ÄPFEL, über naïve. 東京 42nd", "Same same SAME same.", "word, " * 50]
    df = spark.createDataFrame(list(enumerate(texts * 100)), "doc_id long, text string").coalesce(1)
    got: dict[int, list[int]] = {}
    for r in packing.tokenized_pieces(df, capacity=16).orderBy("doc_id", "piece").collect():
        own = got.setdefault(r.doc_id, [])
        assert r.start == len(own) and r.length == len(r.ids) // 4 <= 16
        own.extend(np.frombuffer(r.ids, "<u4").tolist())
    assert got == {i: ids_of(tokenizer, t) for i, t in enumerate(texts * 100)}
