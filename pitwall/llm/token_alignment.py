"""Alignment of the tokens of two tokenizers over the same texts.

Tokenizer A is byte-level BPE and B a sentencepiece model that puts a space before each
text, so A gets the text with a space as well. Two tokens are linked where their bytes
overlap, and the places where both tokenizers end a token cut a text into groups.

All texts of a batch are merged in lockstep: one state vector holds a pointer into the A
tokens and one into the B tokens of every text, and each step links the tokens pointed at
and moves past the one that ends first, or past both at a cut. Finished texts leave the
vector. Long texts enter it at several places at once, so that no batch waits for one text.

How often the corpus links a pair of ids is counted in a first pass. The counts grow with
the vocabularies rather than with the corpus; they are broadcast up to a stated number of
pairs and joined beyond it.

Odd input: NULL and empty texts have no tokens, nor have texts whose tokens do not spell
them again (such as those with the character that B uses for a space).
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import cached_property
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.byte_bpe import SPLIT_PATTERN, byte_characters
from pitwall.llm.common import in_slices, stored

# Bytes of a text that one entry of the state vector merges.
SPAN = 256
# Pairs of ids whose counts are broadcast: 12 bytes each.
MOST_BROADCAST = 8_000_000
SPACE = "▁"


class Tokenizers:
    """Both tokenizers; a Python worker builds them once."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.definitions = byte_level, pieces

    def __getstate__(self) -> dict:
        return {"definitions": self.definitions}

    @cached_property
    def a_tokens(self) -> list[bytes]:
        """The bytes of each A id. Ids must follow the order of the merges."""
        model = json.loads(self.definitions[0])["model"]
        made = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)]
                for m in model["merges"]]
        if made != sorted(made):
            raise ValueError("ids of the byte-level tokenizer don't follow its merges")
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        tokens = [b""] * (max(model["vocab"].values()) + 1)
        for token, i in model["vocab"].items():
            tokens[i] = bytes(byte_of[c] for c in token)
        return tokens

    @cached_property
    def a(self):
        import tiktoken

        return tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, special_tokens={}, mergeable_ranks={
            token: i for i, token in enumerate(self.a_tokens) if token})

    @cached_property
    def b(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self.definitions[1])

    @cached_property
    def b_tokens(self) -> list[bytes]:
        """The bytes of each B id."""
        pieces = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        return [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else
                piece.replace(SPACE, " ").encode() for i, piece in enumerate(pieces)]

    @cached_property
    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of each A id and of each B id."""
        return tuple(np.array([len(t) for t in tokens], np.int64)
                     for tokens in (self.a_tokens, self.b_tokens))

    @cached_property
    def types(self) -> tuple[np.dtype, np.dtype]:
        """The smallest number types that hold the ids."""
        return tuple(np.min_scalar_type(len(t)) for t in (self.a_tokens, self.b_tokens))

    @cached_property
    def written(self) -> np.ndarray:
        """Every id as text with a comma, a bar or a semicolon behind it."""
        ids = range(max(map(len, (self.a_tokens, self.b_tokens))))
        return np.array([[f"{i}{mark}" for i in ids] for mark in ",|;"], object)

    def encode(self, text: str | None) -> tuple[bytes, bytes]:
        """A ids and B ids of a text as numbers in a row."""
        if not text:
            return b"", b""
        a, b = self.a.encode_ordinary(" " + text), self.b.encode(text)
        spelled = b" " + text.encode()
        if (b"".join(map(self.a_tokens.__getitem__, a)) != spelled
                or b"".join(map(self.b_tokens.__getitem__, b)) != spelled):
            return b"", b""
        return np.array(a, self.types[0]).tobytes(), np.array(b, self.types[1]).tobytes()


def read_tokenizers(byte_level: str, pieces: str) -> Tokenizers:
    """Tokenizers from a byte-level tokenizer file and a sentencepiece model that the
    driver can open."""
    with open(byte_level, encoding="utf-8") as a, open(pieces, "rb") as b:
        return Tokenizers(a.read(), b.read())


class Batch:
    """The tokens of several texts in a row and what links them.

    ``a`` and ``b`` are the ids; text k has those from a_starts[k] to a_starts[k + 1] and
    from b_starts[k] to b_starts[k + 1]. Link n connects tokens a_linked[n] and
    b_linked[n]; a_cut and b_cut mark tokens that end where both tokenizers do."""

    def __init__(self, tokenizers: Tokenizers, rows: list[tuple[bytes, bytes]]):
        self.a, self.b = (np.frombuffer(b"".join(side), kind).astype(np.int64)
                          for side, kind in zip(zip(*rows), tokenizers.types, strict=True))
        self.a_starts, self.b_starts = (
            np.cumsum([0, *(len(x) // kind.itemsize for x in side)])
            for side, kind in zip(zip(*rows), tokenizers.types, strict=True))
        self.a_ends = np.cumsum(tokenizers.sizes[0][self.a])
        self.b_ends = np.cumsum(tokenizers.sizes[1][self.b])
        self.a_cut, self.b_cut = np.zeros(len(self.a), bool), np.zeros(len(self.b), bool)
        self.a_linked, self.b_linked = self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge all texts in lockstep."""
        if not len(self.a):
            return self.a, self.b
        # All texts lie in a row, and both tokenizers end a token where a text ends.
        bounds = np.concatenate([[0], self.a_ends])[self.a_starts]
        entries = np.union1d(bounds[:-1], np.arange(0, bounds[-1], SPAN))
        entries = entries[entries < bounds[-1]]
        i = np.searchsorted(self.a_ends, entries, "right")
        j = np.searchsorted(self.b_ends, entries, "right")
        stop = np.append((i + j)[1:], len(self.a) + len(self.b))
        a_linked, b_linked = [], []
        while True:
            going = i + j < stop
            if not going.all():
                i, j, stop = i[going], j[going], stop[going]
            if not len(i):
                return np.concatenate(a_linked), np.concatenate(b_linked)
            a_linked.append(i)
            b_linked.append(j)
            a_end, b_end = self.a_ends[i], self.b_ends[j]
            cut = a_end == b_end
            self.a_cut[i[cut]] = self.b_cut[j[cut]] = True
            i, j = i + (a_end <= b_end), j + (b_end <= a_end)

    def pairs(self, b_size: int) -> np.ndarray:
        """One number for the ids of each link."""
        return self.a[self.a_linked] * b_size + self.b[self.b_linked]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums of 64-bit integers over the links of each text."""
        text = np.searchsorted(self.a_starts, self.a_linked, "right") - 1
        low, high = (np.bincount(text, part, len(self.a_starts) - 1).astype(np.int64)
                     for part in (values & 0xFFFFFF, values >> 24))
        return low + (high << 24)

    def groups(self, written: np.ndarray) -> list[str]:
        """The groups of each text: A ids, a bar and B ids, with semicolons between."""
        a_group, b_group = np.cumsum(self.a_cut) - self.a_cut, np.cumsum(self.b_cut) - self.b_cut
        words = np.empty(len(self.a) + len(self.b), object)
        words[np.arange(len(self.a)) + np.searchsorted(b_group, a_group)] = written[
            self.a_cut.astype(int), self.a]
        words[np.arange(len(self.b)) + np.searchsorted(a_group, b_group, "right")] = written[
            self.b_cut * 2, self.b]
        bounds = (self.a_starts + self.b_starts).tolist()
        return ["".join(words[i:j].tolist())[:-1] for i, j in pairwise(bounds)]


def encode_documents(docs: DataFrame, tokenizers: Tokenizers, key: str, text: str) -> DataFrame:
    """doc_id, a number for the row and both tokenizers' ids of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)

    @F.pandas_udf("struct<a:binary,b:binary>")
    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(shared.value.encode, texts), columns=["a", "b"])

    return docs.select(F.col(key).alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                       run(text).alias("t")).select("doc_id", "row", "t.*")


def batches(a: Iterable[bytes], b: Iterable[bytes], tokenizers: Tokenizers) -> Iterator[Batch]:
    """Encoded texts in batches of bounded size."""
    a, b = iter(a), iter(b)
    for some in in_slices(a):
        yield Batch(tokenizers, list(zip(some, b)))


def count_pairs(encoded: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """(pair, n, best): how many links hold each pair of ids, and whether no other pair
    with the same B id has more."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizers)
    size = len(tokenizers.b_tokens)

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for batch in batches(frame["a"], frame["b"], shared.value):
                pair, n = np.unique(batch.pairs(size), return_counts=True)
                yield pd.DataFrame({"pair": pair, "n": n})

    counts = stored(encoded.select("a", "b").mapInPandas(run, "pair long, n long")
                    .groupBy("pair").agg(F.sum("n").alias("n")), "pairs")
    most = counts.groupBy((F.col("pair") % size).alias("b")).agg(F.max("n").alias("most"))
    return counts.join(most, F.col("pair") % size == F.col("b")).select(
        "pair", "n", (F.col("n") == F.col("most")).alias("best"))


def describe(encoded: DataFrame, tokenizers: Tokenizers, counts: pd.DataFrame | None) -> DataFrame:
    """The alignment of every document in numbers. Without counts, n_best and count_sum
    are 0."""
    context = encoded.sparkSession.sparkContext
    shared, size = context.broadcast(tokenizers), len(tokenizers.b_tokens)
    known = context.broadcast(None if counts is None else (
        counts["pair"].to_numpy(), counts["n"].to_numpy(), counts["best"].to_numpy()))

    @F.pandas_udf("struct<n_a:long,n_b:long,n_groups:long,n_links:long,n_best:long,"
                  "count_sum:long,groups_sha256:string>")
    def run(a: pd.Series, b: pd.Series) -> pd.DataFrame:
        parts = []
        for batch in batches(a, b, shared.value):
            one = np.ones(len(batch.a_linked), np.int64)
            n, best = 0 * one, 0 * one
            if known.value:
                pair, inverse = np.unique(batch.pairs(size), return_inverse=True)
                place = np.searchsorted(known.value[0], pair)
                n, best = (column[place][inverse].astype(np.int64) for column in known.value[1:])
            cuts = np.concatenate([[0], np.cumsum(batch.a_cut)])[batch.a_starts]
            parts.append(pd.DataFrame({
                "n_a": np.diff(batch.a_starts), "n_b": np.diff(batch.b_starts),
                "n_groups": np.diff(cuts), "n_links": batch.per_text(one),
                "n_best": batch.per_text(best), "count_sum": batch.per_text(n),
                "groups_sha256": [g and sha256(g.encode()).hexdigest()
                                  for g in batch.groups(shared.value.written)]}))
        return pd.concat(parts)

    return encoded.select("doc_id", "row", run("a", "b").alias("t")).select("doc_id", "row", "t.*")


def join_counts(described: DataFrame, encoded: DataFrame, tokenizers: Tokenizers,
                counts: DataFrame) -> DataFrame:
    """Fill in n_best and count_sum by a join, for counts too large to broadcast."""
    shared, size = encoded.sparkSession.sparkContext.broadcast(tokenizers), len(tokenizers.b_tokens)

    @F.pandas_udf("array<struct<pair:long,times:long>>")
    def links(a: pd.Series, b: pd.Series) -> pd.Series:
        found = (np.unique(Batch(shared.value, [ids]).pairs(size), return_counts=True)
                 for ids in zip(a, b))
        return pd.Series([[{"pair": p, "times": n} for p, n in zip(pair.tolist(), times.tolist())]
                          for pair, times in found], dtype=object)

    sums = (encoded.select("row", F.inline(links("a", "b"))).join(counts, "pair").groupBy("row")
            .agg(F.sum(F.col("times") * F.col("best").cast("long")).alias("n_best"),
                 F.sum(F.col("times") * F.col("n")).alias("count_sum")))
    return described.drop("n_best", "count_sum").join(sums, "row", "left").select(
        *(F.coalesce(c, F.lit(0)).alias(c) if c in sums.columns[1:] else c
          for c in described.columns))


def align_documents(docs: DataFrame, tokenizers: Tokenizers, key: str = "doc_id",
                    text: str = "text", most_broadcast: int = MOST_BROADCAST) -> DataFrame:
    """The alignment of every document in numbers.

    n_a, n_b, n_groups and n_links count tokens, groups and links. The count of a link is
    how many links of the whole corpus hold its pair of ids; count_sum adds these up, and
    n_best counts the links whose pair is the most frequent one for its B id.
    groups_sha256 is the digest of the groups, empty for a document without tokens."""
    encoded = stored(encode_documents(docs, tokenizers, key, text), "encoded")
    counts = stored(count_pairs(encoded, tokenizers), "counts")
    if counts.count() <= most_broadcast:
        out = describe(encoded, tokenizers, counts.toPandas().sort_values("pair"))
    else:
        out = join_counts(describe(encoded, tokenizers, None), encoded, tokenizers, counts)
    return out.drop("row")
