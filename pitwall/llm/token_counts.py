"""Token counts under a unigram vocabulary, with work shared between words.

A word is cut into vocabulary pieces such that the sum of the pieces' scores is
largest. The best score of every prefix of a word depends on that prefix alone,
so the distinct words of a batch form a trie whose nodes are computed once each;
the node where a word ends stores its number of tokens. Words are visited in
sorted order, so only the path to the current node is held in memory.

Odd input: NULL and empty texts have no tokens. Characters that no piece covers
count as one token per UTF-8 byte. Words and texts may be of any length.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import in_slices, utf8

# Words whose counts a Python worker remembers; it starts afresh beyond that.
REMEMBERED_WORDS = 600_000
WORD_START = "▁"


def read_pieces(path: str) -> dict[str, float]:
    """Pieces of a SentencePiece vocabulary with unigram scores.

    Vocabularies list pieces from the most to the least frequent; by Zipf's law a
    piece's probability is taken to be inverse to its place.
    """
    from sentencepiece import SentencePieceProcessor

    vocabulary = SentencePieceProcessor(model_file=path)
    pieces = [vocabulary.id_to_piece(i) for i in range(vocabulary.get_piece_size())
              if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))]
    order = sorted(range(len(pieces)), key=lambda i: -vocabulary.get_score(
        vocabulary.piece_to_id(pieces[i])))
    mass = sum(1 / (rank + 1) for rank in range(len(pieces)))
    return {pieces[i]: -math.log((rank + 1) * mass) for rank, i in enumerate(order)}


class PieceCounter:
    """Counts tokens of words; broadcast, so a Python worker keeps one for all tasks."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.longest = max(map(len, pieces), default=1)
        self.byte_score = min(pieces.values(), default=0.0) - 1.0
        self.known: dict[bytes, int] = {}

    def learn(self, words: set[bytes]) -> None:
        """Count the tokens of new words by one walk over their trie."""
        if len(self.known) + len(words) > REMEMBERED_WORDS:
            self.known.clear()
        new = sorted((WORD_START + w.decode(), w) for w in words if w not in self.known)
        get, longest = self.pieces.get, self.longest
        path, score, tokens = "", [0.0], [0]   # the current node's prefixes and their values
        for word, key in new:
            depth, least = 0, min(len(path), len(word))
            while depth < least and path[depth] == word[depth]:
                depth += 1
            del score[depth + 1:], tokens[depth + 1:]
            for end in range(depth + 1, len(word) + 1):
                size = len(word[end - 1].encode())
                best, count = score[end - 1] + size * self.byte_score, tokens[end - 1] + size
                for start in range(max(0, end - longest), end):
                    piece = get(word[start:end])
                    if piece is not None:
                        total = score[start] + piece
                        if total > best or total == best and tokens[start] + 1 < count:
                            best, count = total, tokens[start] + 1
                score.append(best)
                tokens.append(count)
            path = word
            self.known[key] = tokens[-1]

    def count(self, texts: pd.Series) -> tuple[list[int], list[int]]:
        """Words and tokens of each text."""
        sizes, tokens = [], []
        for some in in_slices(texts):
            words = [t.split() for t in some]
            self.learn(set().union(*words))
            sizes += map(len, words)
            tokens += [sum(map(self.known.__getitem__, w)) for w in words]
        return sizes, tokens


def count_tokens(docs: DataFrame, pieces: dict[str, float], key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """doc_id, n_words and n_tokens of every document."""
    counter = docs.sparkSession.sparkContext.broadcast(PieceCounter(pieces))

    @F.pandas_udf("struct<n_words:long,n_tokens:long>")
    def run(texts: pd.Series) -> pd.DataFrame:
        words, tokens = counter.value.count(texts)
        return pd.DataFrame({"n_words": words, "n_tokens": tokens})

    return docs.select(F.col(key).alias("doc_id"), run(utf8(text)).alias("n")).select("doc_id", "n.*")
