"""Toxicity of documents from the words and word pairs that tell toxic documents from others."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gemstar.llm.common import stored
from gemstar.llm.licenses import WORD_BYTES

DISCOUNT = 0.75
# The model is fitted on at most this many labelled documents, dealt by a hash of their key.
TRAINING_ROWS = 20_000
# Documents that must hold an expression, and how far (chi-square) its share of toxic
# documents must be from the average, before the classes stop sharing its probability.
MIN_DOCUMENTS = 3
EVIDENCE = 30.0


class ToxicityModel(NamedTuple):
    """Log-likelihood ratios of expressions, and the calibration of a document's mean ratio."""

    ratios: dict[bytes, float]
    calibration: tuple[float, float, float] = (0.0, 0.0, 0.0)


def _words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def _pairs(words: list[bytes]) -> Iterator[bytes]:
    return map(b" ".join, zip(words, words[1:], strict=False))


def _features(text: bytes | None, ratios: dict[bytes, float]) -> tuple[float, float]:
    """Sum of the ratios over the length, and over its square root."""
    words = _words(text)
    if not words:
        return 0.0, 0.0
    single = [ratios.get(w, 0.0) for w in words]
    total = single[0] + sum(map(ratios.get, _pairs(words), single[1:]))
    return total / len(words), total / len(words) ** 0.5


def _expression_counts(sample: DataFrame) -> DataFrame:
    """Documents per expression, ``half`` and ``toxic``; expressions are words and word pairs."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counts = {}
            for half, toxic, text in zip(frame["half"], frame["toxic"], frame["text"], strict=True):
                words = _words(text)
                counts.setdefault((half, toxic), Counter()).update({*words, *_pairs(words)})
            for (half, toxic), found in counts.items():
                yield pd.DataFrame({"expression": list(found), "half": half, "toxic": toxic,
                                    "n": list(found.values())})

    return (sample.select("half", "toxic", F.col("text").cast("binary").alias("text"))
            .mapInPandas(count, "expression binary, half int, toxic int, n long")
            .groupBy("expression").agg(*(
                F.sum(F.when((F.col("half") == h) & (F.col("toxic") == t), F.col("n")).otherwise(0))
                .alias(f"n{h}{t}") for h in (0, 1) for t in (0, 1))))


def _ratios(counts: pd.DataFrame, plain: np.ndarray, toxic: np.ndarray, totals: np.ndarray) -> dict[bytes, float]:
    """Toxic over ordinary probability of each expression that tells the classes apart.

    Both classes discount their counts and fall back on the same shared
    probability, so a rare or evenly used expression has ratio 0 and is left out.
    """
    both = plain + toxic
    n_plain, n_toxic, kinds = totals
    all_n = max(n_plain + n_toxic, 1)
    expected = both * n_toxic / all_n
    with np.errstate(divide="ignore", invalid="ignore"):
        apart = (toxic - expected) ** 2 / expected / max(n_plain / all_n, 1e-9)
    told = (both >= MIN_DOCUMENTS) & (apart >= EVIDENCE)
    shared = DISCOUNT * kinds / all_n * both / all_n
    chance = [np.maximum(n - DISCOUNT, 0) / max(total, 1) + shared
              for n, total in ((plain, n_plain), (toxic, n_toxic))]
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.log(chance[1] / chance[0])
    return dict(zip(counts["expression"][told].map(bytes), ratio[told].tolist(), strict=True))


def _calibrate(features: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression of the label on the two features, by Newton steps."""
    spread = features.std(axis=0) + 1e-9
    x = np.c_[features / spread, np.ones(len(features))]
    weights = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - 0.1 * weights * [1, 1, 0]
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag([0.1, 0.1, 1e-6])
        weights += np.clip(np.linalg.solve(curve, slope), -5, 5)
    return tuple(weights / [*spread, 1])


def train_toxicity(labelled: DataFrame, key: str = "doc_id", text: str = "text",
                   toxic: str = "toxic", rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit the model on rows with a text and a label of 0 or 1.

    Uses all rows, or the ``rows`` with the smallest hash of their key where
    there are more.  Expressions are counted by the documents that hold them.
    Ratios learned on one half of the rows score the other half, which
    calibrates scores on unseen texts.  Without labelled rows of both kinds
    every text scores one half or the share of the one kind.
    """
    half = F.shiftright(F.abs(F.hash(F.lit(1), key)), 7) % 2
    chosen = labelled.where(F.col(toxic).isin(0, 1)).select(
        F.col(key).alias("key"), F.xxhash64(key).alias("deal"), half.alias("half"), F.col(toxic).cast("int").alias("toxic"))
    chosen = stored(chosen.orderBy("deal", "key").limit(rows).select("key", "half", "toxic").distinct(), "toxicity-rows")
    sample = stored(labelled.select(F.col(key).alias("key"), F.col(text).alias("text")).join(chosen, "key")
                    .select("half", "toxic", "text"), "toxicity-sample")
    counts = stored(_expression_counts(sample), "toxicity-counts")

    cells = ["n00", "n01", "n10", "n11"]
    totals = counts.agg(*(F.sum(c).alias(c) for c in cells), F.count("*").alias("all"), *(
        F.sum((F.col(f"n{h}0") + F.col(f"n{h}1") > 0).cast("int")).alias(f"k{h}") for h in (0, 1))).first()
    if totals["all"] == 0:
        return ToxicityModel({})
    parts = {0: (["n00"], ["n01"], "k0"), 1: (["n10"], ["n11"], "k1"),
             2: (["n00", "n10"], ["n01", "n11"], "all")}
    total = {p: np.array([sum(totals[c] or 0 for c in plain), sum(totals[c] or 0 for c in bad), totals[kinds]], float)
             for p, (plain, bad, kinds) in parts.items()}

    def telling(part: int) -> Column:
        plain, bad, _ = parts[part]
        n, n_bad = sum(F.col(c) for c in plain + bad), sum(F.col(c) for c in bad)
        share = float(total[part][1] / max(total[part][:2].sum(), 1))
        expected = n * share
        return (n >= MIN_DOCUMENTS) & ((n_bad - expected) ** 2 >= 0.999 * EVIDENCE * expected * (1 - share))

    # The rows are bounded, and so are the expressions that tell classes apart.
    kept = counts.where(telling(0) | telling(1) | telling(2)).toPandas()
    ratios = {p: _ratios(kept, kept[plain].sum(axis=1).to_numpy(float), kept[bad].sum(axis=1).to_numpy(float), total[p])
              for p, (plain, bad, _) in parts.items()}

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series, halves: pd.Series) -> pd.Series:
        return pd.Series([_features(t, ratios[1 - h]) for t, h in zip(texts, halves, strict=True)])

    seen = sample.select("toxic", features(F.col("text").cast("binary"), "half").alias("features")).toPandas()
    return ToxicityModel(ratios[2], _calibrate(np.array(seen["features"].tolist()), seen["toxic"].to_numpy(float)))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Chance (0 to 1) that a text is toxic.  NULL and empty texts get the model's base rate."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        a, b, base = model.calibration
        features = np.array([_features(t, model.ratios) for t in texts]).reshape(-1, 2)
        return pd.Series(1 / (1 + np.exp(-np.clip(features @ [a, b] + base, -30, 30))))

    return score(text.cast("binary"))
