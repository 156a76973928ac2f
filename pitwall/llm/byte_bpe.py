"""Byte-level BPE: texts to token ids and back, for rank files of public tokenizers.

Byte-level BPE writes each byte of a text as one printable character and merges
those. The tokenizers library does the merging over Arrow batches, once for each
word that a Python worker does not remember; decoding reverses the table of bytes, so
characters split over several tokens come back whole. Long texts are read in slices.

Odd input: NULL and empty texts give no ids and decode to nothing; a text of any
length is encoded whole.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.common import Remembered, in_slices

# Split pattern published with the rank files: pieces are encoded one by one.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
# No match of the split pattern reaches over a space before a visible character,
# so texts can be cut there and their parts encoded one by one.
PART_START = re.compile(r"(?= [^\s])")
# Parts and words whose ids a Python worker remembers, and characters read at a time.
REMEMBERED, SLICE = 300_000, 100_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file (base64 token, id per line) that
    the driver can open."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, filter(bytes.strip, lines))}


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where it is
    printable, else the next free one from code point 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(free)) for b in range(256)]


def tokenizer_text(ranks: dict[bytes, int]) -> str:
    """A tokenizer, as JSON, that merges the adjacent pair with the lowest rank first.

    A token can come from any two shorter tokens that spell it, so all such
    pairs are merges, ordered by the rank of their result.
    """
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    chars = byte_characters()
    spelled = {token: "".join(chars[b] for b in token) for token in ranks}
    merges = [(spelled[token[:i]], spelled[token[i:]])
              for token in sorted(ranks, key=ranks.__getitem__) for i in range(1, len(token))
              if token[:i] in ranks and token[i:] in ranks]
    model = models.BPE(vocab={spelled[t]: i for t, i in ranks.items()}, merges=merges,
                       ignore_merges=True)
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer.to_str()


class PartEncoder:
    """Encodes texts part by part and remembers the parts it has seen.

    It is broadcast, so a Python worker keeps one for all its tasks."""

    def __init__(self, definition: str):
        self.definition = definition

    def __getstate__(self) -> dict:
        return {"definition": self.definition}

    @cached_property
    def part_ids(self) -> Remembered:
        """Ids of each part as 32-bit integers."""
        import regex
        from tokenizers import Tokenizer

        model = Tokenizer.from_str(self.definition).model
        words = regex.compile(SPLIT_PATTERN)
        characters = dict(enumerate(byte_characters()))

        def of_word(word: str) -> bytes:
            spelled = word.encode().decode("latin-1").translate(characters)
            return array("i", [token.id for token in model.tokenize(spelled)]).tobytes()

        known = Remembered(of_word, REMEMBERED // 4)

        def of_part(part: str) -> bytes:
            found = words.findall(part)
            # A part of one word is remembered as a part alone.
            return of_word(part) if len(found) == 1 else b"".join(map(known.__getitem__, found))

        return Remembered(of_part, REMEMBERED)

    def slices(self, text: str | None) -> Iterator[np.ndarray]:
        """Ids of a text, slice by slice."""
        start, text = 0, text or ""
        while start < len(text):
            cut = PART_START.search(text, start + SLICE)
            end = cut.start() if cut else len(text)
            parts = PART_START.split(text[start:end])
            yield np.frombuffer(b"".join(map(self.part_ids.__getitem__, parts)), np.int32)
            start = end

    def ids(self, text: str | None) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.int32), *self.slices(text)])


def token_characters(ranks: dict[bytes, int]) -> np.ndarray:
    """For each token id, how many characters begin in the token and whether it starts
    inside one."""
    found = np.zeros((max(ranks.values(), default=-1) + 1, 2), np.int32)
    for token, i in ranks.items():
        inside = [b & 0xC0 == 0x80 for b in token]
        found[i] = len(token) - sum(inside), inside[0]
    return found


def token_starts(ids: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """The code point at which each token starts."""
    begun, inside = characters[ids].T
    return (np.cumsum(begun) - begun - inside).astype(np.int32)


def encode(text: str | Column, ranks: dict[bytes, int], spark: SparkSession,
           offsets: bool = True) -> Column:
    """Column ``struct<ids, starts>``: token ids, and for each token the code
    point where it starts (tokens that share one split character share its
    place). Without offsets, ``starts`` is NULL."""
    encoder = spark.sparkContext.broadcast(PartEncoder(tokenizer_text(ranks)))
    characters = token_characters(ranks) if offsets else None

    @F.pandas_udf("struct<ids:array<int>,starts:array<int>>")
    def run(texts: pd.Series) -> pd.DataFrame:
        ids = [encoder.value.ids(t) for t in texts]
        starts = [token_starts(i, characters) if offsets else None for i in ids]
        return pd.DataFrame({"ids": pd.Series(ids, dtype=object),
                             "starts": pd.Series(starts, dtype=object)})

    return run(text)


def encode_table(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """The key and the token ids of every document.

    Ids leave a Python worker after about a million characters of text, so a batch of
    long texts never has all its ids in memory at once."""
    encoder = docs.sparkSession.sparkContext.broadcast(PartEncoder(tokenizer_text(ranks)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, start = batch.column(0), 0
            for texts in in_slices(value.as_py() or "" for value in batch.column(1)):
                ids = [encoder.value.ids(t) for t in texts]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [keys.slice(start, len(ids)),
                     pa.ListArray.from_arrays(ends, np.concatenate(ids))], names=[key, "ids"])
                start += len(ids)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, ids array<int>")


def token_bytes(ranks: dict[bytes, int]) -> list[bytes | None]:
    """The bytes of each id, read back from the characters that stand for them."""
    byte_of = {ord(c): b for b, c in enumerate(byte_characters())}
    found: list[bytes | None] = [None] * (max(ranks.values(), default=-1) + 1)
    for token, i in ranks.items():
        spelled = token.decode("latin-1").translate(dict(enumerate(byte_characters())))
        found[i] = bytes(map(byte_of.__getitem__, map(ord, spelled)))
    return found


def decode(ids: str | Column, ranks: dict[bytes, int], spark: SparkSession) -> Column:
    """The bytes that token ids stand for; ids outside the vocabulary fail the job."""
    tokens = spark.sparkContext.broadcast(token_bytes(ranks))

    @F.pandas_udf("binary")
    def run(lists: pd.Series) -> pd.Series:
        token = tokens.value.__getitem__
        return pd.Series([b"".join(map(token, x.tolist())) for x in lists], dtype=object)

    return run(ids)


def encode_documents(docs: DataFrame, ranks_path: str, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Token count of every document with digests of its ids, of the text that those
    ids decode to and of the places where its tokens start."""
    spark = docs.sparkSession
    ranks = read_ranks(ranks_path)
    encoder = spark.sparkContext.broadcast(PartEncoder(tokenizer_text(ranks)))
    tokens = spark.sparkContext.broadcast((token_bytes(ranks), token_characters(ranks)))

    @F.pandas_udf("struct<n_tokens:long,ids_sha256:string,decoded_sha256:string,"
                  "starts_sha256:string>")
    def run(texts: pd.Series) -> pd.DataFrame:
        spelled, characters = tokens.value
        rows = []
        for text in texts:
            size, place, digests = 0, 0, [sha256(), sha256(), sha256()]
            for ids in encoder.value.slices(text):
                numbers, comma = ids.tolist(), "," * (size > 0)
                starts = token_starts(ids, characters) + place
                place += int(characters[ids, 0].sum())
                size += len(numbers)
                digests[0].update((comma + ",".join(map(str, numbers))).encode())
                digests[1].update(b"".join(map(spelled.__getitem__, numbers)))
                digests[2].update((comma + ",".join(map(str, starts.tolist()))).encode())
            rows.append((size, *(d.hexdigest() for d in digests)))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256",
                                           "starts_sha256"])

    return docs.select(F.col(key).alias("doc_id"), run(text).alias("t")).select("doc_id", "t.*")
