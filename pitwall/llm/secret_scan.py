"""Secret scan: fixed patterns plus a test for random-looking strings.

Three patterns find assignments (``token = "..."``), cloud access keys and long
hexadecimal strings. Beyond them, two first-order character Markov models, one
of random strings and one of ordinary identifiers, judge every other long run
of key characters: a run whose log-likelihood ratio reaches a threshold is a
secret as well. Both models are trained from labelled samples: what the
patterns match is random, short runs outside them are ordinary. Long runs are left
out, so that no secret can teach that it is ordinary. How identifiers join their words
is therefore part of the ordinary model from the start.

Odd input: NULL and empty texts have no spans. Repeated rows are scanned each
on its own. An empty table trains a model of even chances, and other columns
are never touched.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import in_slices

# Pattern kinds, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex")
MARKOV_KIND = "random"
SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

# Characters of keys, and the alphabets in which random keys are commonly written.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
RANDOM_FORMATS = ("0123456789abcdef", "0123456789ABCDEF", ALPHABET[:62], ALPHABET[:64],
                  ALPHABET[:62] + "_-")
MIN_LENGTH = 16
LONG_RUN = re.compile(f"[{ALPHABET}]{{{MIN_LENGTH},}}")
SEPARATORS = "+/_=-"
# Chance that an ordinary identifier joins words at a place, whatever the texts hold: with
# a separator or capital after other characters, with a new word after a separator.
JOINT = np.array([0.5 if c in SEPARATORS else 0.1 for c in ALPHABET])[:, None]
SIZE = len(ALPHABET)
CODES = np.full(256, SIZE, np.int64)  # SIZE stands for every other byte
CODES[np.frombuffer(ALPHABET.encode(), np.uint8)] = np.arange(SIZE)


def pattern_spans(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind index, end, start of the secret value) of every pattern match."""
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text)
                  if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    return sorted(found)


def pair_counts(data: bytes) -> np.ndarray:
    """How often each key character follows each other one, as a flat matrix."""
    codes = CODES[np.frombuffer(data, np.uint8)]
    pairs = codes[:-1] * (SIZE + 1) + codes[1:]
    full = np.bincount(pairs, minlength=(SIZE + 1) ** 2).reshape(SIZE + 1, SIZE + 1)
    return full[:SIZE, :SIZE].ravel()


@dataclass(frozen=True)
class SecretModel:
    """log P(next | previous) under random strings minus that under identifiers."""

    log_ratio: np.ndarray

    def score(self, runs: list[str]) -> np.ndarray:
        """Log-likelihood ratio of each run of key characters (natural log)."""
        if not runs:
            return np.zeros(0)
        ends = np.cumsum([len(r) for r in runs])
        codes = CODES[np.frombuffer("".join(runs).encode(), np.uint8)]
        steps = np.zeros(len(codes))
        steps[1:] = self.log_ratio[codes[:-1], codes[1:]]
        starts = np.concatenate([[0], ends[:-1]])
        steps[starts] = 0.0
        return np.add.reduceat(steps, starts)


def joints(single: np.ndarray) -> np.ndarray:
    """P(next | previous) where words of an identifier are joined, given how often each
    character occurs."""
    separators, capitals = [ALPHABET.index(c) for c in SEPARATORS], slice(0, 26)
    chance = np.zeros((SIZE, SIZE))
    chance[:, separators] = 0.5 / len(separators)
    chance[:, capitals] = 0.5 / 26
    chance[separators] = 0.5 * single / single.sum()
    chance[separators, separators] += 0.5
    return chance


def train(docs: DataFrame, text: str = "text") -> SecretModel:
    """Fit both Markov models on all texts.

    Character pairs are counted in each task and summed by Spark; the driver
    gets at most two numbers for each pair of the fixed alphabet.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, SIZE * SIZE), np.int64)
        for batch in batches:
            for texts in in_slices(batch["text"]):
                values = [t[value:end] for t in texts for _, _, end, value in pattern_spans(t)]
                total[1] += pair_counts("\n".join(values).encode())
                body = "\n".join(texts)
                others = LONG_RUN.findall(body) + [v for v in values if len(v) < MIN_LENGTH]
                total[0] += (pair_counts(body.encode())
                             - pair_counts("\n".join(others).encode()))
        label, pair = np.nonzero(total)
        yield pd.DataFrame({"label": label, "pair": pair, "n": total[label, pair]})

    rows = (docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
            .mapInPandas(count, "label int, pair int, n long")
            .groupBy("label", "pair").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros((2, SIZE, SIZE))
    for r in rows:
        counts[r["label"], r["pair"] // SIZE, r["pair"] % SIZE] += max(r["n"], 0)
    # Every format of random keys weighs the same, the observed secrets included.
    random = np.full((SIZE, SIZE), 1e-6)
    for letters in RANDOM_FORMATS:
        at = CODES[np.frombuffer(letters.encode(), np.uint8)]
        random[np.ix_(at, at)] += 1 / len(at) ** 2
    random += counts[1] / max(counts[1].sum(), 1)
    # Where a pair is rare, the second character's own frequency decides.
    single = counts[0].sum(axis=0) + 0.5
    ordinary = counts[0] + 5 * single / single.sum()
    chance = [m / m.sum(axis=1, keepdims=True) for m in (random, ordinary)]
    joined = (1 - JOINT) * chance[1] + JOINT * joints(single)
    return SecretModel(np.log(chance[0]) - np.log(joined))


def secret_spans(text: str | Column, model: SecretModel, min_log_ratio: float = 12.0) -> Column:
    """Column of every secret in a text: kind, start and end (exclusive) in code
    points, ordered by start and then kind.

    Pattern matches always stay. A run of at least MIN_LENGTH key characters
    that lies in none of them is added as ``random`` when its log-likelihood ratio
    reaches min_log_ratio. It may hold a match, such as hexadecimal digits inside a key.
    """
    @F.pandas_udf(SPANS_TYPE)
    def scan(texts: pd.Series) -> pd.Series:
        base = [pattern_spans(t) for t in texts]
        runs = [(i, m.start(), m.end(), m.group()) for i, t in enumerate(texts)
                for m in LONG_RUN.finditer(t)]
        keep = model.score([r[3] for r in runs]) >= min_log_ratio
        spans = [[(start, kind, end) for start, kind, end, _ in b] for b in base]
        # Matches come by start; reach says how far those up to each one go.
        starts = [[start for start, _, _, _ in b] for b in base]
        reach = [list(accumulate((end for _, _, end, _ in b), max)) for b in base]
        for (i, start, end, _), random in zip(runs, keep, strict=True):
            before = bisect_right(starts[i], start)
            if random and not (before and reach[i][before - 1] >= end):
                spans[i].append((start, len(KINDS), end))
        names = (*KINDS, MARKOV_KIND)
        return pd.Series([[{"kind": names[k], "start": a, "end": b} for a, k, b in sorted(s)]
                          for s in spans], dtype=object)

    column = F.col(text) if isinstance(text, str) else text
    return scan(F.coalesce(column, F.lit("")))


def redact(text: str | Column, spans: str | Column, mark: str = "<secret>") -> Column:
    """The text with every span replaced by a mark; NULL stays NULL.

    Overlapping spans (a hexadecimal string inside an assignment) are replaced
    once, from the start of the first to the end of the last.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for t, spans_of in zip(texts, found, strict=True):
            if t is None or spans_of is None or not len(spans_of):
                out.append(t)
                continue
            parts, at, open_end = [], 0, -1
            for s in spans_of:
                if s["start"] >= open_end:
                    parts += [t[max(at, open_end):s["start"]], mark]
                    at = s["start"]
                open_end = max(open_end, s["end"])
            out.append("".join([*parts, t[open_end:]]))
        return pd.Series(out, dtype=object)

    return cut(text, spans)


def span_text(spans: Column, kinds: tuple[str, ...] | None = None) -> Column:
    """Spans as ``kind:start:end``, joined by commas; only the given kinds."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds)) if kinds else spans
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets of every document: counts by pattern kind, a digest of the pattern
    spans and all spans as text."""
    spans = F.col("spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    found = docs.select(F.col(key).alias("doc_id"),
                        secret_spans(text, train(docs, text)).alias("spans"))
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(span_text(spans, KINDS), 256).alias("base_sha256"),
        span_text(spans).alias("spans"), count(MARKOV_KIND).alias(f"n_{MARKOV_KIND}"))
