"""Windows of a conversation keep to the budget, system turn included."""

from __future__ import annotations

import re

import pytest

from gemstar.llm import chat


@pytest.mark.parametrize(("system", "repeats"), [(5, True), (90, True), (150, False)])
def test_windows_keep_to_the_budget(spark, system, repeats):
    # Made-up turns of up to 40 words.
    turns = [(1, 0, "system", "rule " * system)]
    turns += [(1, i, ("user", "assistant")[i % 2 == 0], f"{i} " + "word " * (i * 7 % 40)) for i in range(1, 60)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.format_windows(df, budget=200, history=60).cache()
    texts = [r.text for r in windows.orderBy("window").collect()]
    sizes = [sum(len(re.findall(r"\w+", t)) + 3 for t in re.findall(r"\|>([^<]*)<\|end", text)) for text in texts]
    assert len(texts) > 5 and max(sizes) <= 200
    assert all(t.startswith("<|system|>") == repeats for t in texts[1:])
    assert [tuple(t) for t in chat.read_windows(windows).first().turns] == [t[2:] for t in turns]
