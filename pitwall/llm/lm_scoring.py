"""Language-model scores from a weighted backoff automaton over word pairs.

Tokens are words with A-Z in lower case, then one end token per text. The states
of the automaton are contexts: the last token, and the empty context. A state has
an arc for every token seen after it in training. Any other token takes the
failure arc, at a cost, to the empty context, which has an arc for every known
token and one for all unknown ones. A text's score sums the log-probabilities of
one walk over it, from left to right.

The automaton of a large corpus fits no machine, so texts are handled in blocks.
Each block counts its own pairs, Spark adds up the counts by pair, and every block
gets back the counts of the pairs it holds: the part of the automaton that its
texts can reach. Counts travel as packed arrays.

Odd input: NULL and empty texts are one end token. Repeated rows count as often
as they occur. Without training texts every token is unknown, with a probability
of one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import crc_fold, utf8

BLOCK_BYTES = 8_000_000
# No word has this hash: it stands for the end of a text, and for its start as a context.
END = np.uint64(0)
PACKED = "level int, bucket long, block long, keys binary, counts binary"


@dataclass(frozen=True)
class Totals:
    """Training tokens, distinct ones, and those that occur once."""

    tokens: int
    types: int
    once: int


@dataclass(frozen=True)
class Tokens:
    """The tokens of a block of texts, as hashes."""

    words: np.ndarray     # one hash per token
    pairs: np.ndarray     # one hash per token and the token before it
    starts: np.ndarray    # first token of each text

    @classmethod
    def of(cls, texts: pd.Series) -> Tokens:
        from xxhash import xxh3_64_intdigest

        parts, sizes = [], []
        for text in texts:
            words = text.lower().split()
            parts += [np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)), [END]]
            sizes.append(len(words) + 1)
        words = np.concatenate(parts).astype(np.uint64) if parts else np.zeros(0, np.uint64)
        # Every text ends in END, so the token before the first word is END as well.
        before = np.concatenate([[END], words[:-1]]).astype(np.uint64)
        pairs = before * np.uint64(0x9E3779B97F4A7C15) + (words ^ (words >> np.uint64(29)))
        pairs = (pairs ^ (pairs >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return cls(words, pairs, np.cumsum([0, *sizes[:-1]]) if sizes else np.zeros(0, int))

    def levels(self, order: int) -> list[np.ndarray]:
        return [self.words, self.pairs][:order]


def pack(keys: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    """Ascending keys as differences, byte by byte, which compresses well."""
    steps = np.diff(keys, prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes(), counts.astype(np.int64).view(
        np.uint8).reshape(-1, 8).T.tobytes()


def unpack(keys: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, numbers = (np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(8, -1).T)
                      for x in (keys, counts))
    return np.cumsum(steps.view(np.uint64).ravel(), dtype=np.uint64), numbers.view(np.int64).ravel()


def blocks_of(docs: DataFrame, held_out: Column, key: str, text: str) -> tuple[DataFrame, int]:
    """The documents dealt into blocks of about BLOCK_BYTES, and how many blocks."""
    size = docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    n = size // BLOCK_BYTES + 1
    return docs.select(
        F.pmod(F.xxhash64(key, F.lit("block")), F.lit(n)).alias("block"), F.col(key).alias("doc_id"),
        held_out.alias("held_out"), utf8(text).alias("text")), n


def count_in_blocks(blocks: DataFrame, buckets: int, order: int) -> DataFrame:
    """Training counts of every token (level 0) and pair (level 1) of each block, one
    row for each block and range of hashes. Held-out texts ask with a count of 0."""
    def count(block: pd.DataFrame) -> pd.DataFrame:
        tokens, rows = Tokens.of(block["text"]), []
        trained = np.repeat(~block["held_out"].to_numpy(bool),
                            np.diff([*tokens.starts, len(tokens.words)]))
        edges = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)
        for level, hashes in enumerate(tokens.levels(order)):
            keys, place = np.unique(hashes, return_inverse=True)
            counts = np.bincount(place, trained, len(keys)).astype(np.int64)
            cuts = [0, *np.searchsorted(keys, edges), len(keys)]
            rows += [(level, b, block["block"].iloc[0], *pack(keys[i:j], counts[i:j]))
                     for b, (i, j) in enumerate(zip(cuts, cuts[1:], strict=False)) if i < j]
        return pd.DataFrame(rows, columns=["level", "bucket", "block", "keys", "counts"])

    return blocks.groupBy("block").applyInPandas(count, PACKED)


def add_up(bucket: pd.DataFrame) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray,
                                          np.ndarray, np.ndarray]:
    """Each block's (keys, counts) in a bucket, then all keys, their totals, and the
    place of every block's keys among them."""
    parts = [unpack(k, c) for k, c in zip(bucket["keys"], bucket["counts"], strict=True)]
    keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    totals = np.bincount(place, np.concatenate([c for _, c in parts]), len(keys)).astype(np.int64)
    return parts, keys, totals, place


def corpus_totals(blocks: DataFrame, buckets: int) -> Totals:
    """Totals over the tokens of all training texts."""
    def summarize(bucket: pd.DataFrame) -> pd.DataFrame:
        _, _, totals, _ = add_up(bucket)
        return pd.DataFrame({"tokens": [totals.sum()], "types": [(totals > 0).sum()],
                             "once": [(totals == 1).sum()]})

    row = (count_in_blocks(blocks, buckets, 1).groupBy("level", "bucket")
           .applyInPandas(summarize, "tokens long, types long, once long")
           .agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "types", "once")]).first())
    return Totals(*row)


def reachable_counts(blocks: DataFrame, buckets: int) -> DataFrame:
    """For each block, the corpus counts of its tokens and pairs where they differ from
    the block's own."""
    def answer(bucket: pd.DataFrame) -> pd.DataFrame:
        parts, _, totals, place = add_up(bucket)
        rows, at = [], 0
        for block, (keys, counts) in zip(bucket["block"], parts, strict=True):
            total = totals[place[at:at + len(keys)]]
            at += len(keys)
            news = total != counts
            if news.any():
                rows.append((bucket["level"].iloc[0], bucket["bucket"].iloc[0], block,
                             *pack(keys[news], total[news])))
        return pd.DataFrame(rows, columns=["level", "bucket", "block", "keys", "counts"])

    return (count_in_blocks(blocks, buckets, 2).groupBy("level", "bucket")
            .applyInPandas(answer, PACKED))


@dataclass(frozen=True)
class BackoffAutomaton:
    """The part of the automaton that one block's texts can reach.

    Counts belong to the block's tokens in their order: how often each token, its
    context and both together occur in training. ``trust`` is the number of
    observations after which a context counts as much as the empty one.
    """

    totals: Totals
    trust: float

    def empty_context(self, count: np.ndarray) -> np.ndarray:
        """Probability of a token in the empty context. Unknown tokens together are as
        likely as those that training holds once, and stand for as many words and one
        more, among which their chance is divided."""
        n = max(self.totals.tokens, 1)
        unknown = (self.totals.once + 1) / (n + 1) if self.totals.tokens else 1.0
        return np.where(count > 0, (1 - unknown) * count / n, unknown / (self.totals.once + 1))

    def step(self, count: np.ndarray, context: np.ndarray, both: np.ndarray) -> np.ndarray:
        """Probability of each step of the walk: its own arc if the context has one,
        and the failure arc, weighted, followed by an arc of the empty context."""
        failure = self.trust / (context + self.trust)
        return both / (context + self.trust) + failure * self.empty_context(count)


def score_texts(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text",
                trust: float = 300.0) -> DataFrame:
    """Score of every text under a model of those that are not held out.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 under add-one counts of single tokens) and
    score (log10 under the automaton).
    """
    blocks, buckets = blocks_of(docs, held_out, key, text)
    totals = corpus_totals(blocks, buckets)
    automaton = BackoffAutomaton(totals, trust)

    def walk(block: pd.DataFrame, reached: pd.DataFrame) -> pd.DataFrame:
        tokens, found = Tokens.of(block["text"]), []
        trained = np.repeat(~block["held_out"].to_numpy(bool),
                            np.diff([*tokens.starts, len(tokens.words)]))
        for level, hashes in enumerate(tokens.levels(2)):
            keys, place = np.unique(hashes, return_inverse=True)
            counts = np.bincount(place, trained, len(keys))
            for r in reached[reached["level"] == level].itertuples():
                some, total = unpack(r.keys, r.counts)
                counts[np.searchsorted(keys, some)] = total
            found.append(counts[place])
        count, both = found
        ends = count[tokens.words == END][0]  # texts in training: how often a start occurs
        context = np.concatenate([[ends], count[:-1]])
        base = np.log10((count + 1) / (totals.tokens + totals.types + 1))
        score = np.log10(automaton.step(count, context, both))
        sums = [np.add.reduceat(x, tokens.starts) for x in (count > 0, base, score)]
        return pd.DataFrame({
            "doc_id": block["doc_id"], "held_out": block["held_out"],
            "n_tokens": np.diff([*tokens.starts, len(tokens.words)]), "n_known": sums[0],
            "train_tokens": totals.tokens, "base_score": sums[1], "score": sums[2]})

    id_type = dict(blocks.dtypes)["doc_id"]
    return (blocks.groupBy("block").cogroup(reachable_counts(blocks, buckets).groupBy("block"))
            .applyInPandas(walk, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, "
                                 "train_tokens long, base_score double, score double"))


def score_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of all documents; fold 2 of 7, by the CRC-32 of the id, is held out."""
    return score_texts(docs, crc_fold(key, 7) == 2, key, text)
