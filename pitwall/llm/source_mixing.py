"""Mixing to target weights when documents belong to domains only softly.

A classifier trained on labelled rows gives every document a probability for
each domain. Projected-gradient least squares then finds a rate for every
document (how often it should be seen) such that the expected number of words
in each domain meets its target. Rates never fall below a given minimum.

Every gradient step needs one vector with a number per domain, which Spark sums
over all documents. A document's rate follows from its own probabilities and
the list of those vectors, so no table of rates is carried along.

Odd input: NULL and empty texts hold no words; they get rates but weigh nothing.
Labelled rows without text or domain are left out. With no labelled row at all
every domain is equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import bounded_sample, stored, utf8


def describe(text: bytes) -> tuple[np.ndarray, int]:
    """Features of a whole text and its number of words: how often each byte
    occurs, the share of distinct words and the mean length of a word."""
    words = text.split()
    letters = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shape = [len(set(words)) / max(len(words), 1), len(text) / max(len(words), 1) / 10]
    return np.concatenate([np.sqrt(letters / max(len(text), 1)), shape]), len(words)


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression over the features of a text."""

    domains: tuple[str, ...]
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray       # features + 1 rows, one column per domain

    def posteriors(self, features: np.ndarray) -> np.ndarray:
        x = np.hstack([(features - self.mean) * self.scale, np.ones((len(features), 1))])
        z = x @ self.weights
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def fit(features: np.ndarray, domain: np.ndarray, domains: tuple[str, ...],
        l2: float = 1e-3) -> DomainClassifier:
    """Fit by gradient descent with momentum until the gradient has vanished."""
    n, k = len(features), len(domains)
    mean = features.mean(axis=0) if n else np.zeros(258)
    scale = 1 / np.maximum(features.std(axis=0), 1e-3) if n else np.ones(258)
    model = DomainClassifier(domains, mean, scale, np.zeros((259, k)))
    if not n:
        return model
    x = np.hstack([(features - mean) * scale, np.ones((n, 1))])
    y = np.eye(k)[domain]
    step = 1 / (0.5 * np.linalg.norm(x.T @ x / n, 2) + l2)
    w = ahead = model.weights
    t = 1.0
    for _ in range(400):
        z = x @ ahead
        e = np.exp(z - z.max(axis=1, keepdims=True))
        gradient = x.T @ (e / e.sum(axis=1, keepdims=True) - y) / n + l2 * ahead
        if np.abs(gradient).max() < 1e-4:
            break
        new, t_new = ahead - step * gradient, (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead = new + (t - 1) / t_new * (new - w)
        w, t = new, t_new
    return DomainClassifier(domains, mean, scale, w)


def train(labelled: DataFrame, domains: tuple[str, ...], text: str = "text",
          domain: str = "domain") -> DomainClassifier:
    """Fit on labelled rows. They must be a bounded sample: the driver gets 258
    features of each."""
    @F.pandas_udf("array<float>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([describe(t)[0].astype(np.float32) for t in texts], dtype=object)

    rows = (labelled.filter(F.col(text).isNotNull() & F.col(domain).isin(*domains))
            .select(features(utf8(text)).alias("x"), F.col(domain).alias("domain")).toArrow())
    x = np.array(rows["x"].combine_chunks().flatten(), np.float64).reshape(-1, 258)
    return fit(x, np.array([domains.index(d) for d in rows["domain"].to_pylist()], int), domains)


@dataclass(frozen=True)
class Mixture:
    """Everything that fixes a document's rate."""

    classifier: DomainClassifier
    steps: np.ndarray         # gradient steps, one row per step and a column per domain
    min_rate: float

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        rate = np.ones(len(posteriors))
        for step in self.steps:
            rate = np.maximum(self.min_rate, rate - posteriors @ step)
        return rate


def domain_probabilities(text: str | Column, classifier: DomainClassifier) -> Column:
    """Column ``struct<n_words, posteriors>`` of a text."""
    @F.pandas_udf("struct<n_words:long,posteriors:array<double>>")
    def run(texts: pd.Series) -> pd.DataFrame:
        described = [describe(t) for t in texts]
        p = classifier.posteriors(np.array([d[0] for d in described]).reshape(-1, 258))
        return pd.DataFrame({"n_words": [d[1] for d in described],
                             "posteriors": pd.Series(list(p), dtype=object)})

    return run(utf8(text))


def least_total(metric: np.ndarray, words: np.ndarray, shares: np.ndarray,
                min_rate: float) -> float:
    """The smallest total, as a multiple of the words there are, at which documents of
    no domain need a rate below min_rate for all domains to reach their shares.

    A domain that no rates could bring to its share does not raise the total.
    """
    # A document of one domain alone gets the rate total * gain - loss.
    gain = metric @ shares * words.sum()
    loss = metric @ words - 1
    possible = gain > 0
    return max(1.0, min_rate, *((min_rate + loss[possible]) / gain[possible]))


def solve(soft: DataFrame, classifier: DomainClassifier, targets: dict[str, float],
          total_factor: float | None = 1.0, min_rate: float = 0.0, tolerance: float = 1e-4,
          most_steps: int = 40) -> Mixture:
    """Find the gradient steps that bring expected words per domain to the targets.

    soft: n_words and posteriors of every document. targets: weights of the
    domains, scaled to a sum of one; the total to reach is total_factor times the
    words there are, or with None the least at which min_rate keeps no domain above its
    target. Each step lowers the squared distance, measured in the
    metric in which an unclipped step would reach the target at once; steps end
    when one lowers it by less than ``tolerance`` of the wanted words squared, or after
    ``most_steps``; each is a pass over the posteriors.
    """
    k = len(classifier.domains)

    def expected(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixture = Mixture(classifier, steps, min_rate)

        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((k, k + 1))
            for b in batches:
                if len(b):
                    p, n = np.array(b["posteriors"].tolist()), b["n_words"].to_numpy(float)
                    total[:, 0] += (n * mixture.rates(p)) @ p
                    total[:, 1:] += (p * n[:, None]).T @ p
            yield pd.DataFrame({"at": range(k * (k + 1)), "value": total.ravel()})

        rows = (soft.select("n_words", "posteriors").mapInPandas(sums, "at int, value double")
                .groupBy("at").agg(F.sum("value").alias("value")).collect())
        out = np.zeros(k * (k + 1))
        for r in rows:
            out[r["at"]] = r["value"]
        out = out.reshape(k, k + 1)
        return out[:, 0], out[:, 1:]

    steps = np.zeros((0, k))
    reached, overlap = expected(steps)
    words = reached.sum()
    if not words:
        return Mixture(classifier, steps, min_rate)
    weights = np.array([targets.get(d, 0.0) for d in classifier.domains])
    shares = weights / weights.sum()
    metric = np.linalg.inv(overlap / words + 1e-6 * np.eye(k)) / words
    if total_factor is None:
        total_factor = least_total(metric, reached, shares, min_rate)
    goal = shares * words * total_factor
    before = np.inf
    while True:
        gap = reached - goal
        distance = gap @ metric @ gap / words / total_factor ** 2
        if before - distance < tolerance or len(steps) == most_steps:
            return Mixture(classifier, steps, min_rate)
        before, steps = distance, np.vstack([steps, metric @ gap])
        reached, _ = expected(steps)


def labelled_domains(docs: DataFrame, labels: DataFrame, domain: Column, key: str = "doc_id",
                     text: str = "text", most_rows: int = 10_000) -> DataFrame:
    """At most most_rows labelled documents with the domain that ``domain``, an
    expression over both tables, names."""
    chosen = bounded_sample(labels, key, most_rows)
    # The broadcast side holds at most most_rows labels.
    used = docs.drop(*{*chosen.columns} - {key, text})
    return used.join(F.broadcast(chosen), key).select(F.col(text).alias("text"),
                                                      domain.alias("domain"))


def copies(rate: Column, key: str | Column) -> Column:
    """Whole number of copies whose expectation is the rate, drawn by the key's hash."""
    chance = F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(1 << 20)) / float(1 << 20)
    return F.floor(rate + chance).cast("int")


def rate_documents(docs: DataFrame, labels: DataFrame, targets: dict[str, float],
                   key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Rate of every document towards target weights of language and quality.

    Domains are named ``<language>-<quality label>``; ``targets`` fixes which exist.
    """
    domains = tuple(sorted(targets))
    classifier = train(labelled_domains(docs, labels, F.concat_ws("-", lang, "quality"), key, text),
                       domains)
    soft = stored(docs.select(F.col(key).alias("doc_id"),
                              domain_probabilities(text, classifier).alias("soft"))
                  .select("doc_id", "soft.*"), "soft_domains")
    mixture = solve(soft, classifier, targets)

    @F.pandas_udf("double")
    def rates(posteriors: pd.Series) -> pd.Series:
        return pd.Series(mixture.rates(np.array(posteriors.tolist()).reshape(-1, len(domains))))

    rated = soft.withColumn("rate", rates("posteriors"))
    return rated.select("doc_id", "n_words",
                        F.map_from_arrays(F.array(*map(F.lit, domains)), "posteriors")
                        .alias("domains"), "rate", copies(F.col("rate"), "doc_id").alias("copies"))


def mix_documents(docs: DataFrame, labels: DataFrame, targets: dict[str, float],
                  total_factor: float | None = None, key: str = "doc_id", text: str = "text",
                  lang: str = "lang") -> DataFrame:
    """The documents, each repeated by its rate but kept at least once, with their
    own columns. Without total_factor the result is as long as the targets need."""
    domains = tuple(sorted(targets))
    classifier = train(labelled_domains(docs, labels, F.concat_ws("-", lang, "quality"), key, text),
                       domains)
    soft = stored(docs.select(domain_probabilities(text, classifier).alias("soft"))
                  .select("soft.*"), "soft_domains")
    mixture = solve(soft, classifier, targets, total_factor, min_rate=1.0)

    @F.pandas_udf("double")
    def rates(texts: pd.Series) -> pd.Series:
        features = np.array([describe(t)[0] for t in texts]).reshape(-1, 258)
        return pd.Series(mixture.rates(classifier.posteriors(features)))

    times = F.array_repeat(F.lit(0), copies(rates(utf8(text)), key))
    copy = "copy_of_" + "_".join(docs.columns)   # no column has this name
    return docs.select("*", F.explode(times).alias(copy)).drop(copy)
