"""BPE with word ends as a stream: texts to token ids and back in constant memory.

The vocabulary comes from a tokenizer file whose texts are composed (NFC), lower-cased,
cut into words and merged byte by byte, the last byte of a word being marked as its end.
The transducer reads a text piece by piece and gives out a token as soon as no later
text can change it.

How far it must look ahead follows from the merge list. Take a word so far, and two
ways in which it may go on. Their tokens agree up to some place, and only a merge over
that place can move it to the left: by the left half of that merge, which from then on
can only be reached by merges of higher rank whose right half starts with it. The
longest such chain bounds the way back, so tokens that end before it are final.

Odd input: NULL and empty texts have no tokens. White space only separates words. The
names of special tokens in a text are read as those tokens. Words of any length are
encoded whole; only a run of combining marks is held back until it ends.
"""

from __future__ import annotations

import codecs
import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.byte_bpe import byte_characters

# White space of the tokenizer file, and separators that only str.split() takes for it.
SPACES = r"\t-\r \x85\xa0  -     　"
SEPARATORS = "\x1c\x1d\x1e\x1f"
# Words: short forms, letters, one digit, or anything else but white space.
LETTERS, OTHERS = r"\p{L}", rf"[^{SPACES}\p{{L}}\p{{N}}]"
WORDS = rf"'s|'t|'re|'ve|'m|'ll|'d|(?P<letters>{LETTERS}+)|\p{{N}}|(?P<others>{OTHERS}+)"
# Characters read at a time, and length from which a run without white space is encoded in parts.
PIECE, LONG_RUN = 100_000, 200
# Symbols of a long word that are merged at a time, besides those looked ahead at.
BLOCK = 1_000
REMEMBERED = 300_000


def lookahead(merges: list[tuple[str, str]], length: dict[str, int]) -> int:
    """Symbols after a token that decide whether it stays, whatever follows them."""
    reach = dict.fromkeys(length, 0)
    for left, right in reversed(merges):
        # What reaches the merged token also reaches its left half.
        reach[left] = max(reach[left], reach[left + right])
        reach[right] = max(reach[right], reach[left] + length[left])
    return max(reach.values(), default=0)


class Vocabulary:
    """The tables of a tokenizer file and what a Python worker remembers of past words."""

    def __init__(self, definition: str):
        self.definition = definition

    def __getstate__(self) -> dict:
        return {"definition": self.definition}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    @cached_property
    def tables(self) -> tuple:
        """Ranks of merges by left and right id, the id each rank makes, ids of bytes inside and at the
        end of a word, symbols of each id, text of each id, special ids, lookahead."""
        file = json.loads(self.definition)
        ids, end = file["model"]["vocab"], file["model"]["end_of_word_suffix"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in file["model"]["merges"]]
        used: set[str] = set()
        for left, right in merges:
            if left + right in used:
                raise ValueError(f"{left + right!r} is used before the merge that makes it")
            used |= {left, right}
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        length = {token: len(token.removesuffix(end)) for token in ids}
        sizes, names = [[0] * (max([*ids.values(), *special.values()]) + 1) for _ in "ab"]
        for token, i in (ids | special).items():
            sizes[i], names[i] = length.get(token, 0), token
        ranks: list[dict[int, int]] = [{} for _ in names]
        for rank, (left, right) in enumerate(merges):
            ranks[ids[left]][ids[right]] = rank
        return (ranks,
                [ids[a + b] for a, b in merges],
                [ids[c] for c in byte_characters()], [ids[c + end] for c in byte_characters()],
                sizes, names, special, lookahead(merges, length))

    @cached_property
    def patterns(self) -> tuple:
        """Patterns for special names, words, and what continues an unfinished word."""
        import regex

        names = sorted(self.tables[6], key=len, reverse=True)
        return (re.compile(f"({'|'.join(map(re.escape, names)) or '(?!)'})"), regex.compile(WORDS),
                {"letters": regex.compile(LETTERS + "*"), "others": regex.compile(OTHERS + "*")})

    @cached_property
    def plain(self) -> list[bytes]:
        """The bytes each id stands for, with a space at the end of a word."""
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        special, end = self.tables[6], json.loads(self.definition)["model"]["end_of_word_suffix"]
        return [name.encode() if name in special else
                bytes(byte_of[c] for c in name.removesuffix(end)) + b" " * name.endswith(end)
                for name in self.tables[5]]

    def merge(self, symbols: list[int]) -> list[int]:
        """Merge neighbours, the pair of lowest rank first, until none is left."""
        after, becomes = self.tables[:2]
        never = len(becomes)
        ranks = [after[a].get(b, never) for a, b in pairwise(symbols)]
        while ranks and (least := min(ranks)) != never:
            i = ranks.index(least)
            new = symbols[i] = becomes[least]
            del symbols[i + 1], ranks[i]
            if i:
                ranks[i - 1] = after[symbols[i - 1]].get(new, never)
            if i < len(ranks):
                ranks[i] = after[new].get(symbols[i + 1], never)
        return symbols

    @cached_property
    def ids_of_run(self):
        """Ids of a short run of characters without white space, as 32-bit integers."""
        _, _, inside, ending, _, _, special, _ = self.tables
        names, words, _ = self.patterns

        @lru_cache(REMEMBERED)
        def of_word(word: str) -> bytes:
            data = word.encode()
            symbols = [inside[b] for b in data]
            symbols[-1] = ending[data[-1]]
            return array("I", self.merge(symbols)).tobytes()

        @lru_cache(REMEMBERED)
        def of_run(run: str) -> bytes:
            text = lower(run)
            if text.isalpha():
                return of_word(text)
            return b"".join(
                array("I", [special[part]]).tobytes() if part in special else
                b"".join([of_word(match[0]) for match in words.finditer(lower(part))])
                for part in names.split(run))

        return of_run


def lower(text: str) -> str:
    """Composed and in lower case, each character by itself: a final sigma is like others."""
    text = unicodedata.normalize("NFC", text)
    return "σ".join(t.lower() for t in text.split("Σ")) if "Σ" in text else text.lower()


@lru_cache(1)
def joining() -> frozenset[str]:
    """Characters that can be composed with one before them."""
    pairs = (unicodedata.decomposition(chr(c)).split() for c in range(0x110000))
    return frozenset([*(chr(int(p[1], 16)) for p in pairs if len(p) == 2 and p[0][0] != "<"),
                      *map(chr, range(0x1160, 0x1200))])


def runs_of(text: str) -> list[str]:
    """Runs of characters that are no white space."""
    if any(c in text for c in SEPARATORS):
        return re.findall(f"[^{SPACES}]+", text)
    return text.split()


class Encoder:
    """Encodes one text that arrives in pieces.

    ``feed`` takes the next piece and returns the ids, as 32-bit integers, that are
    final by then; the last piece comes with ``last``. What is held back stays small."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.raw = ""                # characters not read yet
        self.inside = False          # whether they continue a run that has been read in part
        self.text = ""               # characters in lower case that may begin a short form
        self.kind = None             # what may continue the unfinished word
        self.word: list[int] = []    # symbols of that word whose tokens are not final

    def feed(self, piece: str, last: bool = False) -> bytes:
        self.raw += piece
        cut = len(self.raw) if last else self.safe_cut()
        text, self.raw = self.raw[:cut], self.raw[cut:]
        runs, out = runs_of(text), []
        if self.inside:
            first = runs.pop(0) if runs and text.startswith(runs[0]) else ""
            self.inside = not last and first == text
            out.append(self.read_run(first, not self.inside))
        unfinished = runs.pop() if not last and runs and text.endswith(runs[-1]) else ""
        short = self.vocabulary.ids_of_run
        if max(map(len, runs), default=0) <= LONG_RUN:
            out += map(short, runs)
        else:
            out += [short(r) if len(r) <= LONG_RUN else self.read_run(r, True) for r in runs]
        if unfinished:
            out.append(self.read_run(unfinished, False))
            self.inside = True
        return b"".join(out)

    def safe_cut(self) -> int:
        """The end of what can be read now: white space or, in a long run, a place where
        neither a composed character nor the name of a special token is cut."""
        if space := re.search(f"[{SPACES}][^{SPACES}]*$", self.raw[-LONG_RUN:]):
            return max(len(self.raw) - LONG_RUN, 0) + space.start() + 1
        special = self.vocabulary.tables[6]
        margin = max(map(len, special), default=0)
        for cut in range(len(self.raw) - margin, LONG_RUN, -1):
            near = self.raw[max(cut - margin, 0):cut + margin]
            if not (unicodedata.combining(self.raw[cut]) or self.raw[cut] in joining()
                    or any(name in near for name in special)):
                return cut
        return 0

    def read_run(self, run: str, last: bool) -> bytes:
        """Ids of the next part of a long run of characters without white space."""
        special, out = self.vocabulary.tables[6], []
        parts = self.vocabulary.patterns[0].split(run)
        for i, part in enumerate(parts):
            if part in special:
                out.append(array("I", [special[part]]).tobytes())
            else:
                out.append(self.read_words(lower(part), last or i < len(parts) - 1))
        return b"".join(out)

    def read_words(self, text: str, last: bool) -> bytes:
        _, words, more = self.vocabulary.patterns
        text, self.text = self.text + text, ""
        at, out = 0, []
        if self.kind:
            at = more[self.kind].match(text).end()
            out.append(self.read_word(text[:at], last or at < len(text), self.kind))
        for match in words.finditer(text, at):
            if not last and match.start() > len(text) - 3:
                self.text = text[match.start():]
                break
            ended = last or match.end() < len(text) or match.lastgroup is None
            out.append(self.read_word(match[0], ended, match.lastgroup))
        return b"".join(out)

    def read_word(self, part: str, ended: bool, kind: str | None) -> bytes:
        """Ids of a word that are final after its next part."""
        _, _, inside, ending, sizes, _, _, ahead = self.vocabulary.tables
        self.word += map(inside.__getitem__, part.encode())
        out, start = array("I"), 0
        while len(self.word) - start > BLOCK + ahead:
            end = start + BLOCK
            for token in self.vocabulary.merge(self.word[start:end + ahead]):
                if start + sizes[token] > end:
                    break
                out.append(token)
                start += sizes[token]
        self.word, self.kind = self.word[start:], kind
        if ended:
            self.word[-1] = ending[inside.index(self.word[-1])]
            out.extend(self.vocabulary.merge(self.word))
            self.word, self.kind = [], None
        return out.tobytes()


class Decoder:
    """Turns the ids of one text, which arrive in pieces, into text.

    Without ``words`` the result is the one that the tokenizer file asks for: it names no
    decoder, so tokens come as the file spells them, with spaces between. With ``words``,
    bytes become characters as soon as these are complete, and ends of words spaces."""

    def __init__(self, vocabulary: Vocabulary, words: bool = False):
        self.vocabulary, self.words, self.gap = vocabulary, words, ""
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: bytes, last: bool = False) -> str:
        numbers = memoryview(ids).cast("I").tolist()
        if self.words:
            plain = b"".join(map(self.vocabulary.plain.__getitem__, numbers))
            return self.characters.decode(plain, last)
        text = self.gap + " ".join(map(self.vocabulary.tables[5].__getitem__, numbers))
        self.gap = self.gap or " " * bool(numbers)
        return text if numbers else ""


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a tokenizer file that the driver can open."""
    with open(path, encoding="utf-8") as file:
        return Vocabulary(file.read())


def pieces(text: str | None) -> Iterator[tuple[str, bool]]:
    """A text in pieces of bounded length, and whether each is the last one."""
    text = text or ""
    for start in range(0, len(text) or 1, PIECE):
        yield text[start:start + PIECE], start + PIECE >= len(text)


def encode(text: str | Column, vocabulary: Vocabulary, spark: SparkSession) -> Column:
    """Token ids of a text column as an array."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("array<int>")
    def run(texts: pd.Series) -> pd.Series:
        def ids(text: str | None) -> np.ndarray:
            encoder = Encoder(shared.value)
            return np.frombuffer(b"".join(encoder.feed(*p) for p in pieces(text)), np.int32)
        return pd.Series([ids(t) for t in texts], dtype=object)

    return run(text)


def decode(ids: str | Column, vocabulary: Vocabulary, spark: SparkSession,
           words: bool = False) -> Column:
    """Text of a column of token ids; see ``Decoder`` for ``words``."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("string")
    def run(lists: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else Decoder(shared.value, words).feed(
            np.asarray(x, np.uint32).tobytes(), True) for x in lists], dtype=object)

    return run(ids)


def encode_documents(docs: DataFrame, path: str, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Token count of every document with digests of its ids (as little-endian 32-bit
    integers) and of the text that those decode to, all computed piece by piece."""
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    @F.pandas_udf("struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>")
    def run(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            encoder, decoder = Encoder(shared.value), Decoder(shared.value)
            size, ids, decoded = 0, sha256(), sha256()
            for piece, last in pieces(value):
                some = encoder.feed(piece, last)
                size += len(some) // 4
                ids.update(some)
                decoded.update(decoder.feed(some, last).encode())
            rows.append((size, ids.hexdigest(), decoded.hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(key).alias("doc_id"), run(text).alias("t")).select("doc_id", "t.*")
