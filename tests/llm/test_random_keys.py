"""Random keys of every usual alphabet, under the model that a corpus trains."""

from __future__ import annotations

import random

import pytest

from gemstar.llm import secrets

SYLLABLES = "an ber con der ent for gen hin ion ker lich ment nor ous per que ren sch tion und ver wald".split()


def corpus(copies: int) -> list[str]:
    """Made-up prose with long words and, as in most texts, only hexadecimal keys."""
    chance = random.Random(3)
    words = ["".join(chance.choices(SYLLABLES, k=6)) for _ in range(600)]
    keys = ["".join(chance.choices("0123456789abcdef", k=40)) for _ in range(200)]
    return [f"{a} and {b.capitalize()} by {k}" for a, b, k in zip(words[::2], words[1::2], keys + keys, strict=False)] * copies


@pytest.mark.parametrize("copies", [1, 50])
def test_keys_of_every_alphabet_are_found(spark, copies):
    texts = spark.createDataFrame([(t,) for t in corpus(copies)], "text string")
    model = secrets.train_string_model(secrets.labelled_strings(texts))
    chance = random.Random(8)
    # All keys here are made up for the test.
    keys = [(k, "".join(chance.choices(letters, k=20))) for k, letters in enumerate(secrets.KEY_ALPHABETS) for _ in range(200)]
    found = secrets.find_secrets(spark.createDataFrame(keys, "kind int, text string"), model).where("size(secrets) > 0")
    recall = {r.kind: r["count"] / 200 for r in found.groupBy("kind").count().collect()}
    assert all(recall.get(k, 0) >= 0.95 for k in range(len(secrets.KEY_ALPHABETS))), recall
    flagged = secrets.find_secrets(texts.distinct(), model).where("exists(secrets, s -> s.kind = 3)")
    assert flagged.count() == 0


def test_assigned_values_are_secrets_in_whole(spark):
    # Made-up values with signs that unbroken strings do not hold.
    texts = ["token: QWxhZGRpbjpvcGVuIHNlc2FtZQ== end", "secret='eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiIxMjM0NTY3ODkwIn0'", "internationalization", None]
    rows = secrets.labelled_strings(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert sorted((r.string, r.secret) for r in rows) == [
        ("QWxhZGRpbjpvcGVuIHNlc2FtZQ", 1), ("eyJhbGciOiJIUzI1NiJ9", 1), ("eyJzdWIiOiIxMjM0NTY3ODkwIn0", 1), ("internationalization", 0)]
