"""Ranked lexical search: the best documents for each of many items.

Documents are indexed in blocks: for every term that an item asks for, the documents of
the block that hold it and how often. A block is searched item by item. The short posting
lists of an item are added up term by term first. Their sums then act as one more
iterator, with its own largest value as bound, beside the long lists: only documents that
some iterators together can lift over the worst score kept so far are looked at, and they
leave as soon as the remaining bounds cannot lift them. A task keeps the best scores from
block to block, so later blocks skip more.

Terms are runs of letters and digits, where anything beyond ASCII counts as a letter and
only A-Z are lower-cased. All scores are whole numbers, so every run ranks alike.

Odd input: NULL and empty texts have no terms. Rows that repeat an item's id add their
terms to it, and repeated documents are ranked one by one. Documents without an id count
in the statistics but are not ranked. Other columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.common import in_slices, stored, utf8

# ASCII letters and digits stay, A-Z in lower case; other ASCII characters part terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Items whose terms are broadcast at a time; more take several passes.
ITEMS_AT_ONCE = 5_000
# A posting list is short when it holds less than one in so many documents of its block.
SHORT = 16
NO_ID = -(1 << 63)


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def index_blocks(docs: DataFrame, terms: dict[bytes, int], key: str, text: str) -> DataFrame:
    """The documents in blocks.

    ids and lengths hold a number per document; found says how many documents hold each
    term, and places and times list those documents and their counts term by term."""
    number = docs.sparkSession.sparkContext.broadcast(terms)

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            lengths, known, done = [], [np.zeros(0, np.int64)], 0
            for texts in in_slices(frame["text"]):
                words = [terms_of(t) for t in texts]
                size = [len(w) for w in words]
                term = np.fromiter(map(number.value.get, chain(*words), repeat(-1)), np.int64,
                                   sum(size))
                pair = term * len(frame) + np.repeat(np.arange(done, done + len(texts)), size)
                known.append(pair[term >= 0])
                lengths += size
                done += len(texts)
            pair, times = np.unique(np.concatenate(known), return_counts=True)
            found = np.bincount(pair // len(frame), minlength=len(number.value))
            yield pd.DataFrame({
                "ids": [frame["id"].to_numpy(np.int64).tobytes()],
                "lengths": [np.array(lengths, np.int64).tobytes()], "found": [found],
                "places": [(pair % len(frame)).astype(np.int32).tobytes()],
                "times": [times.astype(np.int32).tobytes()],
                "n_docs": [np.count_nonzero(lengths)], "n_terms": [sum(lengths)]})

    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("id"),
                       utf8(text).alias("text"))
    return rows.mapInPandas(run, "ids binary, lengths binary, found array<long>, places binary, "
                                 "times binary, n_docs long, n_terms long")


def term_weights(blocks: DataFrame, n_docs: int) -> list[int]:
    """Weight of every term: the fewer documents hold it, the more it counts."""
    held = blocks.select(F.posexplode("found").alias("term", "n")).groupBy("term").agg(
        F.sum("n").alias("n")).orderBy("term").collect()
    return [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["n"] + 1))) for r in held]


class Best:
    """The best documents of one item so far."""

    def __init__(self, most: int):
        self.most = most
        self.scores = self.ids = np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a document needs to be kept."""
        return max(int(self.scores[-1]), 1) if len(self.scores) == self.most else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[:self.most]
        self.scores, self.ids = scores[order], ids[order]


def search_block(lists: list[tuple[np.ndarray, np.ndarray]], size: int, least: int
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a block, and their scores, that reach at least ``least``.

    lists: for each term its documents, ascending, and what it adds to their scores."""
    short = [x for x in lists if len(x[0]) * SHORT < size]
    iterators = [x for x in lists if len(x[0]) * SHORT >= size]
    if short:
        # Sums stay below 2 ** 53, where floating-point numbers are exact.
        sums = np.bincount(np.concatenate([d for d, _ in short]),
                           np.concatenate([s for _, s in short]), size).astype(np.int64)
        places = np.flatnonzero(sums)
        iterators.append((places, sums[places]))
    bounded = sorted(((int(s.max(initial=0)), d, s) for d, s in iterators), key=lambda x: -x[0])
    # What the iterators from each one on can add at most.
    rest = np.cumsum([0, *(bound for bound, _, _ in reversed(bounded))])[::-1].tolist()
    # A document found in none of the first iterators cannot reach the least score.
    leading = [d for (_, d, _), left in zip(bounded, rest) if left >= least]
    places = reduce(np.union1d, leading, np.zeros(0, np.int64)).astype(np.int64)
    scores = np.zeros(len(places), np.int64)
    for (_, found, adds), left in zip(bounded, rest[1:]):
        at = np.minimum(np.searchsorted(found, places), len(found) - 1)
        scores += np.where(found[at] == places, adds[at], 0)
        hopeful = scores + left >= least
        places, scores = places[hopeful], scores[hopeful]
    return places, scores


def search_blocks(blocks: DataFrame, items: list[list[int]], weights: list[int], n_docs: int,
                  n_terms: int, most: int) -> DataFrame:
    """(item, doc_id, score): the best documents of every item in each task."""
    shared = blocks.sparkSession.sparkContext.broadcast((items, weights))

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items, weights = shared.value
        best = [Best(most) for _ in items]
        for block in chain.from_iterable(f.itertuples() for f in frames):
            ids, lengths = (np.frombuffer(x, np.int64) for x in (block.ids, block.lengths))
            places, times = (np.frombuffer(x, np.int32).astype(np.int64)
                             for x in (block.places, block.times))
            length = 50 + 50 * lengths * n_docs // max(n_terms, 1)
            ends = np.cumsum(block.found)
            adds = np.repeat(weights, block.found) * (
                10**9 * times // (1000 * times + 20 * length[places]))
            for terms, kept in zip(items, best):
                lists = [(places[ends[t] - block.found[t]:ends[t]],
                          adds[ends[t] - block.found[t]:ends[t]]) for t in terms if block.found[t]]
                found, scores = search_block(lists, len(ids), kept.least)
                named = ids[found] != NO_ID
                kept.add(scores[named], ids[found[named]])
        yield pd.DataFrame({"item": np.repeat(np.arange(len(items)), [len(b.ids) for b in best]),
                            "doc_id": np.concatenate([b.ids for b in best]),
                            "score": np.concatenate([b.scores for b in best])})

    return blocks.select("ids", "lengths", "found", "places", "times").mapInPandas(
        run, "item int, doc_id long, score long")


def search_some(docs: DataFrame, items: DataFrame, most: int, key: str, text: str) -> DataFrame:
    """``search`` for so many items that their terms can be broadcast."""
    asked: dict = {}
    for name, words in items.select("item_id", utf8("text")).collect():
        asked.setdefault(name, set()).update(terms_of(bytes(words)))
    terms = {t: i for i, t in enumerate(sorted(set().union(*asked.values())))}
    blocks = stored(index_blocks(docs, terms, key, text), "blocks")
    n_docs, n_terms = blocks.agg(F.coalesce(F.sum("n_docs"), F.lit(0)),
                                 F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = term_weights(blocks, n_docs)
    found = search_blocks(blocks, [sorted(map(terms.get, t)) for t in asked.values()],
                          weights, n_docs, n_terms, most)
    names = items.sparkSession.createDataFrame(
        list(enumerate(asked)), f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= most).join(
        F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, most: int = 50, key: str = "doc_id",
           text: str = "text", items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """The documents with the highest scores above 0 for every item, ranked from 1; equal
    scores come in the order of their ids.

    items: columns item_id and text."""
    passes = -(-items.count() // items_at_once) or 1
    part = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    return reduce(DataFrame.unionAll, [
        search_some(docs, items.filter(part == i) if passes > 1 else items, most, key, text)
        for i in range(passes)])
