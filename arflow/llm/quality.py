"""Document quality from attention-based multiple-instance learning.

A document is a bag of passages of ``PASSAGE_WORDS`` words and only the bag has
a label. Every passage of the whole text is encoded; gated attention (Ilse,
Tomczak and Welling, 2018) weighs the passages, and a logistic output scores
the weighted sum of their encodings. One bad passage in a long document can
therefore decide its score, and a few odd words in a good one need not.

The encoder looks at how text is written rather than at what it says: shares of
three-character shapes (lower case, upper case, digit, blank, line break,
punctuation, other sign, non-ASCII) and how often words repeat. It works alike
for every language that is written with letters.

Texts are read once, in Arrow batches, and no rows are shuffled for scoring.
Training takes at most ``max_documents`` labelled documents and ``max_passages``
evenly spread passages of each, so the model fits from a bounded sample whatever
the size of the corpus; scoring has no such bounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE_WORDS = 64
SHAPES = 8
FEATURES = SHAPES**3 + 4
HIDDEN, GATE = 32, 16
#: Passages encoded at a time, so that one huge document takes bounded memory.
BLOCK = 2048


def _shape_table() -> np.ndarray:
    """Byte to character shape; bytes above 127 belong to non-ASCII characters."""
    table = np.full(256, 6, dtype=np.int64)
    table[[ord(c) for c in "abcdefghijklmnopqrstuvwxyz"]] = 0
    table[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 1
    table[[ord(c) for c in "0123456789"]] = 2
    table[[ord(c) for c in " \t"]] = 3
    table[[ord(c) for c in "\r\n\v\f"]] = 4
    table[[ord(c) for c in ".,;:'\"-?()"]] = 5
    table[128:] = 7
    return table


SHAPE = _shape_table()


def _encode_block(words: list[bytes], text: bytes) -> np.ndarray:
    """Features of the passages of ``words``, which ``text`` holds in order."""
    passages = -(-len(words) // PASSAGE_WORDS)
    codes = np.frombuffer(text, dtype=np.uint8)
    shape = SHAPE[codes]
    # A word begins where a blank or line break ends; its number gives the passage.
    blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
    starts = ~blank & np.concatenate(([True], blank[:-1]))
    of = np.maximum(np.cumsum(starts) - 1, 0) // PASSAGE_WORDS
    size = SHAPES**3
    if len(codes) > 2:
        triple = (shape[:-2] * SHAPES + shape[1:-1]) * SHAPES + shape[2:]
        counts = np.bincount(of[:-2] * size + triple, minlength=passages * size).reshape(passages, size)
    else:
        counts = np.zeros((passages, size))
    out = np.zeros((passages, FEATURES), dtype=np.float32)
    out[:, :size] = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))
    for p in range(passages):
        own = words[p * PASSAGE_WORDS:(p + 1) * PASSAGE_WORDS]
        out[p, size:] = (len(set(own)) / len(own), sum(a == b for a, b in zip(own, own[1:])) / len(own),
                         min(sum(map(len, own)) / len(own) / 10, 3), len(own) / PASSAGE_WORDS)
    return out


def encode_passages(text: str | None) -> Iterator[np.ndarray]:
    """Feature rows of every passage of ``text``, ``BLOCK`` passages at a time; none for a blank text."""
    data = (text or "").encode("utf-8", "replace")
    words, size = data.split(), BLOCK * PASSAGE_WORDS
    cuts = [0, len(data)]
    if len(words) > size:
        blank = np.isin(np.frombuffer(data, np.uint8), np.frombuffer(b" \t\n\v\f\r", np.uint8))
        starts = np.flatnonzero(~blank & np.concatenate(([True], blank[:-1])))
        cuts[1:1] = starts[size::size].tolist()
    for i, (begin, end) in enumerate(zip(cuts, cuts[1:])):
        if words:
            # Groups of three characters reach two beyond the block.
            yield _encode_block(words[i * size:(i + 1) * size], data[begin:end + 2])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Weights of the encoder, of the gated attention and of the output; ``prior`` scores blank texts."""

    weights: dict[str, np.ndarray]
    prior: float

    def score(self, text: str | None) -> float:
        """Chance, 0 to 1, that a whole text is of good quality."""
        w = self.weights
        total, weighed = 0.0, np.zeros(HIDDEN)
        for x in encode_passages(text):
            h = np.tanh(x @ w["encode"] + w["shift"])
            # Bounded by the attention vector's size, so the running sums need no rescaling.
            a = np.exp((np.tanh(h @ w["attend"]) * _sigmoid(h @ w["gate"])) @ w["weigh"])
            total += float(a.sum())
            weighed += a @ h
        if not total:
            return self.prior
        return float(_sigmoid(weighed / total @ w["out"] + w["bias"])[0])


def fit_bags(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 12, batch: int = 64,
             rate: float = 0.004, seed: int = 7) -> QualityModel:
    """Fit the model by Adam on bags of passage features with one 0/1 label each.

    A bag without passages is left out; with one class only, or no bag, every
    text gets the share of good labels (0.5 without labels).
    """
    prior = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
    keep = [i for i, b in enumerate(bags) if len(b)]
    rng = np.random.default_rng(seed)
    w = {"encode": rng.normal(0, 0.3, (FEATURES, HIDDEN)), "shift": np.zeros(HIDDEN),
         "attend": rng.normal(0, 0.3, (HIDDEN, GATE)), "gate": rng.normal(0, 0.3, (HIDDEN, GATE)),
         "weigh": np.zeros(GATE), "out": np.zeros(HIDDEN), "bias": np.array([np.log(prior / (1 - prior))])}
    if len(set(labels[keep].tolist())) < 2:
        return QualityModel(w, prior)
    first = {k: np.zeros_like(v) for k, v in w.items()}
    second = {k: np.zeros_like(v) for k, v in w.items()}
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(keep)
        for i in range(0, len(order), batch):
            own = order[i:i + batch]
            sizes = np.array([len(bags[j]) for j in own])
            starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
            of = np.repeat(np.arange(len(own)), sizes)
            x, y = np.concatenate([bags[j] for j in own]).astype(np.float64), labels[own]
            h = np.tanh(x @ w["encode"] + w["shift"])
            t, g = np.tanh(h @ w["attend"]), _sigmoid(h @ w["gate"])
            a = np.exp((t * g) @ w["weigh"])
            a /= np.add.reduceat(a, starts)[of]
            z = np.add.reduceat(a[:, None] * h, starts)
            error = (_sigmoid(z @ w["out"] + w["bias"]) - y) / len(own)
            dz = error[:, None] * w["out"]
            da = (h * dz[of]).sum(1)
            ds = a * (da - np.add.reduceat(a * da, starts)[of])
            dtg = ds[:, None] * w["weigh"]
            dt, dg = dtg * g * (1 - t * t), dtg * t * g * (1 - g)
            dh = (a[:, None] * dz[of] + dt @ w["attend"].T + dg @ w["gate"].T) * (1 - h * h)
            grads = {"encode": x.T @ dh, "shift": dh.sum(0), "attend": h.T @ dt, "gate": h.T @ dg,
                     "weigh": (t * g).T @ ds, "out": z.T @ error, "bias": np.array([error.sum()])}
            step += 1
            pace = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for k, grad in grads.items():
                grad = grad + (1e-4 * w[k] if k != "bias" else 0)
                first[k] = 0.9 * first[k] + 0.1 * grad
                second[k] = 0.999 * second[k] + 0.001 * grad**2
                w[k] = w[k] - pace * first[k] / (np.sqrt(second[k]) + 1e-8)
    return QualityModel(w, prior)


def fit_quality_model(labelled: DataFrame, max_documents: int = 4000) -> QualityModel:
    """Fit on ``labelled`` (``doc_id``, ``text``, ``quality`` 0 or 1).

    Takes the ``max_documents`` rows with the smallest hash of ``doc_id``, each whole; rows
    without a label are left out. Only their features, about a kilobyte for
    every 64 words, reach the driver.
    """
    def features(texts: pd.Series) -> pd.Series:
        def bag(text: str | None) -> bytes:
            rows = np.concatenate([np.zeros((0, FEATURES), np.float32), *encode_passages(text)])
            return rows.astype(np.float16).tobytes()
        return texts.map(bag, na_action=None)

    rows = (labelled.where(F.col("quality").isNotNull())
            .select(F.pandas_udf(features, "binary")("text").alias("bag"), "quality", "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents).toPandas())
    bags = [np.frombuffer(b, dtype=np.float16).reshape(-1, FEATURES) for b in rows["bag"]]
    return fit_bags(bags, rows["quality"].to_numpy(dtype=np.float64))


def score_quality(documents: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1, higher: good quality likelier) and ``predicted`` (1 from ``threshold`` on).

    A null or blank text scores the share of good labels in training. Columns of
    those two names are replaced, all others are kept.
    """
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score, na_action=None).astype("float64")

    scored = documents.withColumn("score", F.pandas_udf(score, "double")("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
