"""Toxicity scores from logistic regression trained with FTRL-proximal.

Features are hashed words, word stems, word pairs and pairs with one word
between. Each coordinate has its own learning rate, and the L1 penalty leaves weights only
where the evidence is steady, so the fitted model is a short list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import text_of
from cartwheel.llm.samples import labelled_texts

FEATURE_BITS = 22
STEM_BYTES = 5
SAMPLE_ROWS = 5_000
PASSES = 8
# Everything in ASCII but letters separates words.
_SEPARATE = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def features(text: str) -> np.ndarray:
    """Hashed features of a text, repeats included."""
    words = text.encode("utf-8", "surrogatepass").lower().translate(_SEPARATE).split()
    h = np.fromiter(map(crc32, words), dtype=np.uint64, count=len(words))
    stems = np.fromiter((crc32(w[:STEM_BYTES], 1) for w in words if len(w) > STEM_BYTES), dtype=np.uint64)
    pair = [h[:-gap] * np.uint64(0x9E3779B97F4A7C15) + h[gap:] * np.uint64(0xC2B2AE3D27D4EB4F) + np.uint64(gap)
            for gap in (1, 2)]
    mixed = np.concatenate([h, stems, *pair]) * np.uint64(0xFF51AFD7ED558CCD)
    return (mixed >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


@dataclass(frozen=True)
class Model:
    """Sparse weights: sorted feature numbers, their weights, and the bias."""

    indices: np.ndarray
    weights: np.ndarray
    bias: float

    def dense(self) -> np.ndarray:
        weights = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
        weights[self.indices] = self.weights
        return weights


def fit(rows: list[np.ndarray], labels: np.ndarray, passes: int = PASSES, alpha: float = 3.0, beta: float = 1.0,
        l1: float = 6.0, l2: float = 0.1) -> Model:
    """FTRL-proximal over rows of distinct feature numbers; without rows, a model that scores 0.

    Features of fewer than three rows, or of under a thousandth of them, are left out.
    """
    if not len(rows):
        return Model(np.empty(0, np.int32), np.empty(0, np.float32), -100.0)
    seen = np.zeros(1 << FEATURE_BITS, dtype=np.int32)
    for row in rows:
        seen[row] += 1
    least = max(3, len(rows) / 1000)
    shared = np.flatnonzero(seen >= least)
    rows = [np.searchsorted(shared, row[seen[row] >= least]) for row in rows]
    z, n = np.zeros(len(shared)), np.zeros(len(shared))
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    bias, bias_n = float(np.log(share / (1 - share))), 1.0

    def weights(i: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[i]) * l1 - z[i]
        return np.where(np.abs(z[i]) <= l1, 0.0, shrunk / ((beta + np.sqrt(n[i])) / alpha + l2))

    order = np.random.default_rng(0)
    for _ in range(passes):
        for r in order.permutation(len(rows)):
            i = rows[r]
            w = weights(i)
            error = 1 / (1 + np.exp(-np.clip(bias + w.sum(), -35, 35))) - labels[r]
            root = np.sqrt(n[i] + error * error)
            z[i] += error - (root - np.sqrt(n[i])) / alpha * w
            n[i] = root * root
            bias_n += error * error
            bias -= 0.05 * error / np.sqrt(bias_n)
    dense = weights(slice(None))
    used = np.flatnonzero(dense)
    return Model(shared[used].astype(np.int32), dense[used].astype(np.float32), bias)


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> Model:
    """A model of ``label`` from at most ``sample_rows`` labelled documents; held-out ids are never read.

    Executors turn texts into feature numbers; the driver gets those of the
    sample only and fits the weights in ``PASSES`` passes.
    """
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(features(t)).tobytes() for t in texts])

    sample = labelled_texts(docs, labels, label, sample_rows, id_column, text_column)
    rows = sample.select("id", F.pandas_udf(encode, "binary")("text"), "label").collect()
    rows.sort(key=lambda r: (r[0], r[1]))
    return fit([np.frombuffer(r[1], dtype=np.int32) for r in rows], np.array([r[2] for r in rows]))


def toxicity(model: Model, text: Column) -> Column:
    """The probability that a text is toxic. Each distinct feature counts once."""
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = model.dense()

        def of(value: str) -> float:
            found = features(value)
            found = np.unique(found[weights[found] != 0])
            return 1 / (1 + np.exp(-np.clip(model.bias + float(weights[found].sum()), -35, 35)))

        for texts in batches:
            yield pd.Series([of(t) for t in texts], dtype="float64")

    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(score, "double")(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``score`` (probability of being toxic) and ``predicted`` (1 from ``threshold`` on).

    A missing text counts as empty and scores as the share of toxic labels
    suggests. Without labels every score is practically 0. Columns named
    ``score`` or ``predicted`` are replaced; an empty table gives no rows.
    """
    model = train(docs, labels, id_column, text_column)
    return (docs.withColumn("score", toxicity(model, text_of(text_column)))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
