"""Document quality by attention over passages.

A document is a bag of passages with one label (multiple-instance learning).
Every passage is encoded by which kinds of characters follow each other and by
how well it compresses, which shows markup debris, shouting and loops in any
language. Learned gated attention decides how much each passage counts, and
the weighted sum of the encodings gives the score.
"""

from __future__ import annotations

import string
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import text_of
from cartwheel.llm.samples import labelled_texts

PASSAGE_BYTES = 512
SAMPLE_ROWS = 5_000
HIDDEN, ATTENTION = 24, 12
PASSES = 25

_KINDS = (string.ascii_lowercase, string.ascii_uppercase, string.digits, " ", "\n\r\t", ".,;:", "!?", "'\"()-",
          "|/\\<>[]{}", "#$%&*+=@^_`~")
_KIND = np.full(256, len(_KINDS), dtype=np.int64)  # the last kind: bytes of letters beyond ASCII, and controls
for _k, _chars in enumerate(_KINDS):
    _KIND[list(_chars.encode())] = _k
KINDS = len(_KINDS) + 1
FEATURES = KINDS * KINDS + 2


def encode(text: str) -> np.ndarray:
    """One row of features per passage of the text; an empty text is one empty passage."""
    data = text.encode("utf-8", "surrogatepass")
    passages = max(1, -(-len(data) // PASSAGE_BYTES))
    rows = np.zeros((passages, FEATURES), dtype=np.float32)
    if data:
        kinds = _KIND[np.frombuffer(data, dtype=np.uint8)]
        cell = kinds[:-1] * KINDS + kinds[1:] + np.arange(len(kinds) - 1) // PASSAGE_BYTES * KINDS * KINDS
        pairs = np.bincount(cell, minlength=passages * KINDS * KINDS)
        sizes = np.full(passages, PASSAGE_BYTES)
        sizes[-1] = len(data) - PASSAGE_BYTES * (passages - 1)
        rows[:, :-2] = np.sqrt(pairs.reshape(passages, -1) / sizes[:, None])
        packed = [len(zlib.compress(data[s:s + PASSAGE_BYTES], 1)) for s in range(0, len(data), PASSAGE_BYTES)]
        rows[:, -2] = np.array(packed) / (sizes + 16)
        rows[:, -1] = sizes / PASSAGE_BYTES
    return rows


class Attention:
    """Gated attention over passage encodings, with parameters as plain arrays."""

    def __init__(self, rng: np.random.Generator):
        shapes = {"encode": (FEATURES, HIDDEN), "shift": (HIDDEN,), "gate": (HIDDEN, ATTENTION),
                  "look": (HIDDEN, ATTENTION), "weigh": (ATTENTION,), "judge": (HIDDEN,), "bias": (1,)}
        self.p = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) if len(s) > 1 or k in ("weigh", "judge") else np.zeros(s)
                  for k, s in shapes.items()}
        self.center, self.scale = np.zeros(FEATURES), np.ones(FEATURES)

    def forward(self, x: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Probabilities of bags that begin at ``starts``, and what the gradient needs."""
        p, bag = self.p, np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
        x = (x - self.center) / self.scale
        h = np.tanh(x @ p["encode"] + p["shift"])
        look, gate = np.tanh(h @ p["look"]), 1 / (1 + np.exp(-(h @ p["gate"])))
        e = (look * gate) @ p["weigh"]
        a = np.exp(e - np.maximum.reduceat(e, starts)[bag])
        a /= np.add.reduceat(a, starts)[bag]
        z = np.add.reduceat(a[:, None] * h, starts)
        return 1 / (1 + np.exp(-np.clip(z @ p["judge"] + p["bias"], -35, 35))), (x, bag, h, look, gate, a, z)

    def gradient(self, y: np.ndarray, out: np.ndarray, starts: np.ndarray, seen: tuple) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss."""
        x, bag, h, look, gate, a, z = seen
        p, d = self.p, (out - y) / len(y)
        dz = (d[:, None] * p["judge"])[bag]
        da = (h * dz).sum(1)
        de = a * (da - np.add.reduceat(a * da, starts)[bag])
        dg = de[:, None] * p["weigh"]
        dlook, dgate = dg * gate * (1 - look ** 2), dg * look * gate * (1 - gate)
        dh = (a[:, None] * dz + dlook @ p["look"].T + dgate @ p["gate"].T) * (1 - h ** 2)
        return {"encode": x.T @ dh, "shift": dh.sum(0), "gate": h.T @ dgate, "look": h.T @ dlook,
                "weigh": (look * gate).T @ de, "judge": z.T @ d, "bias": np.array([d.sum()])}


def fit(bags: list[np.ndarray], labels: np.ndarray, passes: int = PASSES, rate: float = 0.01,
        decay: float = 1e-4) -> Attention:
    """Attention weights from document labels, by Adam over small batches; without bags, all scores are 0.5."""
    rng = np.random.default_rng(0)
    model = Attention(rng)
    if not bags:
        model.p["judge"][:] = 0
        return model
    every = np.concatenate(bags)
    model.center, model.scale = every.mean(0), every.std(0) + 1e-2
    first, second = ({k: np.zeros_like(v) for k, v in model.p.items()} for _ in range(2))
    step = 0
    for _ in range(passes):
        for batch in np.array_split(rng.permutation(len(bags)), -(-len(bags) // 64)):
            starts = np.cumsum([0, *(len(bags[i]) for i in batch[:-1])])
            out, seen = model.forward(np.concatenate([bags[i] for i in batch]), starts)
            step += 1
            for k, g in model.gradient(labels[batch], out, starts, seen).items():
                g = g + decay * model.p[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                model.p[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> Attention:
    """A model of ``label`` from at most ``sample_rows`` labelled documents; held-out ids are never read."""
    def encoded(texts: pd.Series) -> pd.Series:
        return pd.Series([encode(t).astype(np.float16).tobytes() for t in texts])

    sample = labelled_texts(docs, labels, label, sample_rows, id_column, text_column)
    rows = sample.select("id", F.pandas_udf(encoded, "binary")("text"), "label").collect()
    rows.sort(key=lambda r: (r[0], r[1]))
    bags = [np.frombuffer(r[1], dtype=np.float16).reshape(-1, FEATURES).astype(np.float32) for r in rows]
    return fit(bags, np.array([r[2] for r in rows]))


def quality(model: Attention, text: Column) -> Column:
    """The probability that a text is good, from all of its passages."""
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([float(model.forward(encode(t), np.array([0]))[0][0]) for t in texts], dtype="float64")

    return F.pandas_udf(score, "double")(text)


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (probability of being good) and ``predicted`` (1 from ``threshold`` on).

    A missing text counts as empty, which is scored as one empty passage.
    Without labels every score is 0.5. Columns named ``score`` or ``predicted``
    are replaced; an empty table gives no rows.
    """
    model = train(docs, labels, id_column, text_column)
    return (docs.withColumn("score", quality(model, text_of(text_column)))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
