"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of its hashed terms. The model adds a weight for each
term and a learned interaction for each pair of terms, so an insult next to a
mention of a group can count for more than both alone. Terms that toxic and
clean training documents hold about equally often carry no weight.

Odd input: NULL and empty texts hold no terms and get the model's base rate.
Training rows without text or label are left out; without any training row of
either kind the base rate is 0.1. Repeated rows score alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import bounded_sample, crc_fold, utf8

# ASCII bytes that are neither letters nor digits separate terms.
SEPARATORS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes) -> set[int]:
    """Hashes of the distinct terms of a text, letters A-Z in lower case."""
    return set(map(crc32, set(text.translate(SEPARATORS).lower().split())))


@dataclass(frozen=True)
class FactorizationMachine:
    """score = sigmoid(bias + sum of weights + sum over pairs of factor products)."""

    rows: dict[int, int]      # hashed term -> row of weights and factors
    bias: float
    weights: np.ndarray       # one per term
    factors: np.ndarray       # a short vector per term

    def score(self, text: bytes) -> float:
        at = [self.rows[t] for t in self.rows.keys() & terms(text)]
        v = self.factors[at]
        pairs = 0.5 * float(np.sum(v.sum(axis=0) ** 2 - (v ** 2).sum(axis=0)))
        z = self.bias + float(self.weights[at].sum()) + pairs
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def choose_terms(documents: list[np.ndarray], toxic: np.ndarray, most: int) -> np.ndarray:
    """The terms whose share of toxic documents differs most from that of clean
    ones, measured in standard errors; at least four of them."""
    def shares(of: list[np.ndarray]) -> pd.Series:
        return pd.Series(np.concatenate(of) if of else np.zeros(0, np.int64)).value_counts()

    n1, n0 = max(int(toxic.sum()), 1), max(int((~toxic).sum()), 1)
    table = pd.concat([shares([d for d, y in zip(documents, toxic, strict=True) if y]),
                       shares([d for d, y in zip(documents, toxic, strict=True) if not y])],
                      axis=1).fillna(0.0)
    p = (table.iloc[:, 0] + table.iloc[:, 1] + 0.5) / (n1 + n0 + 1)
    gap = (table.iloc[:, 0] / n1 - table.iloc[:, 1] / n0).abs()
    errors = gap / np.sqrt(p * (1 - p) * (1 / n1 + 1 / n0))
    return np.array(errors[errors >= 4].nlargest(most).index, np.int64)


def fit(documents: list[np.ndarray], toxic: np.ndarray, most_terms: int = 1024,
        size: int = 4, epochs: int = 30, l2: float = 2e-4) -> FactorizationMachine:
    """Fit the machine by logistic loss with Adam steps on small batches.

    documents: hashed terms of each training text; toxic: booleans beside them.
    """
    chosen = choose_terms(documents, toxic, most_terms)
    rows = {int(t): i for i, t in enumerate(chosen)}
    x = np.zeros((len(documents), len(chosen)), np.float32)
    for i, d in enumerate(documents):
        x[i, [rows[t] for t in d.tolist() if t in rows]] = 1
    y = toxic.astype(np.float32)
    rng = np.random.default_rng(7)
    base = (y.sum() + 0.1) / (len(y) + 1)
    params = [np.array([np.log(base / (1 - base))], np.float32), np.zeros(len(chosen), np.float32),
              rng.normal(0, 0.05, (len(chosen), size)).astype(np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(epochs if len(chosen) else 0):
        for batch in np.array_split(rng.permutation(len(y)), max(len(y) // 256, 1)):
            step += 1
            bias, w, v = params
            # Half of the terms are hidden at random, so that each learns to count alone.
            xb = x[batch] * (rng.random((len(batch), len(chosen)), np.float32) < 0.5)
            xv = xb @ v
            z = bias + xb @ w + 0.5 * (np.sum(xv ** 2, axis=1) - xb @ np.sum(v ** 2, axis=1))
            g = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y[batch]) / len(batch)
            grads = [g.sum(keepdims=True), xb.T @ g + l2 * w,
                     xb.T @ (g[:, None] * xv) - v * (xb.T @ g)[:, None] + l2 * v]
            for p, d, (m, s) in zip(params, grads, moments, strict=True):
                m += 0.1 * (d - m)
                s += 0.01 * (d * d - s)
                p -= 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-7)
    return FactorizationMachine(rows, float(params[0][0]), params[1], params[2])


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          most_rows: int = 20_000) -> FactorizationMachine:
    """Fit on labelled rows (key, text, label 0 or 1), at most most_rows of them.

    Spark hashes the texts; the driver gets the distinct terms of the bounded
    sample only.
    """
    @F.pandas_udf("array<long>")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([np.fromiter(terms(t), np.int64) for t in texts], dtype=object)

    rows = (labelled.select(utf8(text).alias("text"), F.col(label).cast("int").alias("label"))
            .select(hashed("text").alias("terms"), "label").toArrow())
    toxic = np.array(rows["label"].to_pylist()) == 1
    return fit([np.array(t.as_py(), np.int64) for t in rows["terms"]], toxic.reshape(-1))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                    key: str = "doc_id", text: str = "text", most_rows: int = 20_000) -> DataFrame:
    """Labelled rows to learn from, at most most_rows: those whose key falls in
    folds 1 to 4 of 5 by CRC-32; fold 0 is held out."""
    chosen = bounded_sample(
        labels.filter((crc_fold(key, 5) != 0) & F.col(label).isNotNull()).select(key, label),
        key, most_rows)
    # The broadcast side holds at most most_rows pairs of numbers.
    return docs.filter(F.col(text).isNotNull()).select(key, text).join(F.broadcast(chosen), key)


def toxicity(text: str | Column, model: FactorizationMachine) -> Column:
    """Column with the probability, 0 to 1, that a text is toxic."""
    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype=float)

    return run(utf8(text))


def score_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Toxicity score and verdict of every document, learnt from labelled ones."""
    model = train(labelled_sample(docs, labels, key=key, text=text), key, text)
    scored = docs.select(F.col(key).alias("doc_id"), (crc_fold(key, 5) == 0).alias("held_out"),
                         toxicity(text, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
