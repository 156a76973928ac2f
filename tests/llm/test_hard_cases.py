"""Cases that once leaked a secret, never ended or failed on a column's name.

All texts, keys and addresses here are made up for the tests.
"""

from __future__ import annotations

import random
import string

import pytest
from pyspark.sql import functions as F

from pitwall.llm import private_data, secret_scan, source_mixing


def test_key_around_hexadecimal_digits_is_hidden_whole(spark):
    rng = random.Random(5)
    key = "Qz7Kp9/" + "0123456789abcdef" * 2 + "XyW9kLmQ2pR8tVbN4"
    prose = [" ".join(rng.choice("the main account of each user and host".split()) for _ in range(3000))
             for _ in range(5)]
    texts = [f"see {key} now", "token = " + key[:30], *prose]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = secret_scan.secret_spans("text", secret_scan.train(docs))
    rows = docs.select("doc_id", secret_scan.span_text(spans).alias("s"), secret_scan.redact(
        "text", spans).alias("t")).orderBy("doc_id").collect()
    assert rows[0]["t"] == "see <secret> now" and "hex:" in rows[0]["s"]
    assert rows[1]["s"] == "assign:0:38"
    assert all(r["t"] == text for r, text in zip(rows[2:], prose))


def test_many_short_addresses_get_distinct_surrogates(spark):
    addresses = [f"{a}@{b}.de" for a in string.ascii_lowercase for b in string.ascii_lowercase[:16]]
    docs = spark.createDataFrame(list(enumerate(addresses)), "doc_id long, text string")
    found = [r["text"] for r in private_data.replace_private_data(docs, "key").collect()]
    assert len(set(found)) == len(addresses) and not set(found) & set(addresses)


@pytest.mark.parametrize("rare", [1, 0])
def test_mixing_ends_where_a_domain_is_rare(spark, rare):
    rng = random.Random(6)
    letters = {"en": "the and of ing".split(), "de": "zück schä über ö".split()}
    langs = ["en"] * 99 + ["de"] * rare
    rows = [(i, " ".join(rng.choice(letters[lang]) for _ in range(40)), lang, 5, "x")
            for i, lang in enumerate(langs)]
    # Columns that the labels and Spark's own functions use as well.
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, col string")
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    mixed = source_mixing.mix_documents(docs, labels, {"en-1": 0.5, "de-1": 0.5})
    assert mixed.columns == docs.columns
    assert mixed.select("doc_id").distinct().count() == len(rows)
    if rare:
        assert mixed.where("lang = 'de'").count() > 20
