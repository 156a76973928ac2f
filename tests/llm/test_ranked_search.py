"""Ranked search against scores computed document by document.

All texts here are made up for the tests.
"""

from __future__ import annotations

import collections
import math
import random
import re

import pytest

from pitwall.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs: list, items: dict, most: int) -> list:
    counted = [(i, collections.Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    held = collections.Counter(t for _, c in counted for t in c)
    out = []
    for item, asked in items.items():
        scores = []
        for i, count in counted:
            m = 100 - 50 + 50 * sum(count.values()) * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (10**9 * count[t] // (1000 * count[t] + 20 * m)) for t in asked if count[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, k, i, -s) for k, (s, i) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("items_at_once", [100, 7])
def test_search(spark, items_at_once):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]   # a few words are in nearly every text
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.choice((3, 30, 90))))) for i in range(900)]
    docs += [(900, None), (901, ""), (902, "É日本 W1-w2_w3é!"), (902, "É日本 W1-w2_w3é!"), (None, "w1 w2"),
             (903, "w5 " * 50_000), (-4, docs[7][1]), *[(1000 + i, "w9 same text") for i in range(40)]]
    rows = [(i, " ".join(rng.choices(words, weights, k=25))) for i in range(20)]
    rows += [(20, None), (21, "nowhere"), (22, "É日本"), (23, "w1"), (23, "w200"), (24, "same"), (None, "w3")]
    items = {}
    for i, t in rows:
        items.setdefault(i, set()).update(terms(t))
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr(
        "*", "1 as score", "2 as item_id").repartition(3)
    asked = spark.createDataFrame(rows, "item_id long, text string").selectExpr("*", "1 as rank")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        got = ranked_search.search(table, asked, 10, items_at_once=items_at_once).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, got), key=str) == brute_force(docs, items, 10)


def test_search_of_nothing(spark):
    docs = spark.createDataFrame([(1, "one")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert ranked_search.search(docs.limit(0), items).isEmpty()
    assert ranked_search.search(docs, items.limit(0)).isEmpty()
    assert ranked_search.search(docs.selectExpr("doc_id", "'' as text"), items).isEmpty()
