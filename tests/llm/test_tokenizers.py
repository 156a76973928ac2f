"""Streaming BPE and token alignment against the tokenizers' own libraries and brute force.

All texts here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import pytest

from pitwall.llm import token_alignment, word_bpe

SCHEMA = "doc_id long, text string, row int, a string"
PARTS = ["a", "th", "ing", " ", "  ", "\n", "'s", "'re", "'", "'r", "e", "l", "é", "é", "́",
         "日本", "語", "\U0001F600", "9", "½", "²", "Σ", "ΑΣ", "İ", "<|endoftext|>", "<|", "\x1c",
         " ", "ᄒ", "ᅡ", "ᆫ", "!", "...", "_", "\xa0", "ß", "▁", "the", "."]


def vocabulary(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


@pytest.fixture(scope="module")
def texts() -> list:
    rng = random.Random(1)
    made = ["".join(rng.choice(PARTS) * rng.choice((1, 1, 1, 2, 40)) for _ in range(rng.randint(0, 30)))
            for _ in range(400)]
    long = ["".join(rng.choice(["the", "ing", "er", "an", "on"]) for _ in range(4000)), "ha" * 5000,
            "".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(5000)), "é!'re" * 3000,
            " ".join(f"word{i % 700} and" for i in range(20_000))]
    return [None, "", " ", "one", "one", *long, *made]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Rows with NULLs, repeated rows and columns whose names the operators use."""
    rows = [(i, t, 0, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "the", None, None)], SCHEMA)


@pytest.fixture(scope="module")
def words():
    return word_bpe.read_vocabulary(vocabulary("word_bpe_49k.json"))


def test_pieces_of_any_size_give_the_same_tokens(texts, words):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    for text in filter(None, texts):
        want = library.encode(text, add_special_tokens=False).ids
        for size in (1, 7, 300, 5000) if len(text) < 3000 else (777,):
            encoder, decoder = word_bpe.Encoder(words), word_bpe.Decoder(words)
            ids, back, held = b"", "", 0
            for start in range(0, len(text), size):
                last = start + size >= len(text)
                some = encoder.feed(text[start:start + size], last)
                ids, back = ids + some, back + decoder.feed(some, last)
                held = max(held, len(encoder.word), len(encoder.raw), len(encoder.text))
            assert np.frombuffer(ids, np.uint32).tolist() == want
            assert back == library.decode(want, skip_special_tokens=False)
            assert held <= 5000 + word_bpe.BLOCK


def test_lookahead_follows_from_the_merges():
    # "b" joins "c" only where no "d" follows, and "a" joins "b" only where no "c" does.
    merges = [("c", "d"), ("b", "c"), ("a", "b")]
    length = {t: len(t) for t in ("a", "b", "c", "d", "cd", "bc", "ab")}
    assert word_bpe.lookahead(merges, length) == 3
    assert word_bpe.lookahead(merges[:1], length) == 1
    assert word_bpe.lookahead([], length) == 0


def test_word_bpe_of_documents(spark, docs, texts, words):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    found = word_bpe.encode_documents(docs, vocabulary("word_bpe_49k.json")).collect()
    assert len(found) == docs.count()
    for r in found:
        text = "the" if r["doc_id"] is None else texts[r["doc_id"]] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(library.decode(
            ids, skip_special_tokens=False).encode()).hexdigest()
    assert word_bpe.encode_documents(docs.limit(0), vocabulary("word_bpe_49k.json")).isEmpty()
    readable = spark.createDataFrame([("Die  Größe, 日本 \U0001F600!",), (None,)], "text string").select(
        word_bpe.encode("text", words, spark).alias("ids"))
    readable = readable.select(word_bpe.decode("ids", words, spark, words=True))
    assert [r[0] for r in readable.collect()] == ["die größe , 日本 \U0001F600! ", ""]


@pytest.mark.parametrize("broadcast", [10**6, 0])
def test_alignment(docs, texts, broadcast):
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    both = token_alignment.read_tokenizers(vocabulary("byte_bpe_50k.json"),
                                           vocabulary("piece_bpe_32k.model"))
    rows = [*texts, texts[3], "the"]
    links, groups, sizes = [], [], []
    for text in rows:   # every text by two plain pointers
        text = "" if not text or "▁" in text else text
        x, y = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        x_ends = np.cumsum([len(both.a_tokens[i]) for i in x]).tolist()
        y_ends = np.cumsum([len(both.b_tokens[i]) for i in y]).tolist()
        assert not x or x_ends[-1] == y_ends[-1] == len(text.encode()) + 1
        i, j, pairs, cut = 0, 0, [], [([], [])]
        while i < len(x):
            pairs.append((x[i], y[j]))
            step = x_ends[i] <= y_ends[j], y_ends[j] <= x_ends[i]
            cut[-1][0].extend([x[i]] * step[0])
            cut[-1][1].extend([y[j]] * step[1])
            i, j = i + step[0], j + step[1]
            if all(step):
                cut.append(([], []))
        links.append(pairs)
        groups.append(cut[:-1])
        sizes.append((len(x), len(y)))
    count = collections.Counter(p for pairs in links for p in pairs)
    most = collections.Counter()
    for (_, y), n in count.items():
        most[y] = max(most[y], n)
    want = []
    for pairs, cut, size in zip(links, groups, sizes):
        text = ";".join(",".join(map(str, p)) + "|" + ",".join(map(str, q)) for p, q in cut)
        want.append((*size, len(cut), len(pairs), sum(count[p] == most[p[1]] for p in pairs),
                     sum(count[p] for p in pairs), text and hashlib.sha256(text.encode()).hexdigest()))
    got = token_alignment.align_documents(docs, both, most_broadcast=broadcast).collect()
    ids = [*range(len(texts)), 3, None]
    assert sorted(map(tuple, got), key=str) == sorted(
        [(i, *w) for i, w in zip(ids, want)], key=str)
    assert token_alignment.align_documents(docs.limit(0), both, most_broadcast=broadcast).isEmpty()
