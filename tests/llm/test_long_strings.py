"""Secret scans of texts that are one very long string or hold thousands of keys."""

from __future__ import annotations

import random
import time

from gemstar.llm import secrets


def test_time_grows_with_the_length_of_a_text(spark):
    chance = random.Random(5)
    letters = secrets.KEY_ALPHABETS[4]
    # Made-up data: an embedded image of a million characters, and thousands of keys in one text.
    image = "".join(chance.choices(letters, k=1_000_000))
    keys = " ".join("".join(chance.choices("0123456789abcdef", k=32)) for _ in range(5000))
    plain = [("internationalization of counterrevolutionaries",)] * 50
    sample = spark.createDataFrame([(image,), (keys,), *plain], "text string")
    begin = time.monotonic()
    assert any(secrets.train_string_model(secrets.labelled_strings(sample)))
    model = secrets.train_string_model(secrets.labelled_strings(spark.createDataFrame(plain, "text string")))
    found = secrets.find_secrets(sample.limit(2), model).collect()
    assert time.monotonic() - begin < 60
    spans = {len(r.text): [(s.start, s.end) for s in r.secrets] for r in found}
    assert spans[len(keys)] == [(33 * i, 33 * i + 32) for i in range(5000)]
    covered = sum(b - a for a, b in spans[len(image)])
    assert covered > 990_000
