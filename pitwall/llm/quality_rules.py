"""Quality rules as a short-circuit cascade, in Spark's own functions only.

Every rule rejects bad texts at some cost. On a bounded sample each rule's cost
and the share it rejects are measured; the cascade then tries the rules in order
of rejections per cost and stops at the first that rejects. The order changes
only the speed: a text is kept when no rule rejects it.

Odd input: NULL and empty texts have no words and fail. Texts of any length are
judged whole, repeated rows alike, and an empty table gives an empty result.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import bounded_sample, with_value, words_of

SYMBOLS = r"[#*$%&|<>]"


def count_repeated_words(words: Column) -> Column:
    """Number of words inside a window of three words that occurs twice or more.

    Windows are compared by a 64-bit hash. Only texts with a repeated window
    have theirs sorted, which brings equal ones together.
    """
    def covered(places: Column) -> Column:
        """Words under windows that start at the given ascending places."""
        return F.aggregate(F.transform(places, lambda p, k: F.least(
            F.lit(3), F.coalesce(F.get(places, k + 1) - p, F.lit(3)))),
            F.lit(0), lambda total, n: total + n)

    def repeated(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda w, k: (w["h"] == F.get(ordered, k - 1)["h"])
                         | (w["h"] == F.get(ordered, k + 1)["h"]))
        return with_value(F.sort_array(F.transform(twice, lambda w: w["at"])), covered)

    def compare(windows: Column) -> Column:
        placed = F.transform(windows, lambda h, k: F.struct(h.alias("h"), k.alias("at")))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            with_value(F.sort_array(placed), repeated))

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda k: F.xxhash64(
            F.get(w, k), F.get(w, k + 1), F.get(w, k + 2)))

    return with_value(words, lambda w: F.when(F.size(w) < 3, 0).otherwise(
        with_value(windows(w), compare)))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with the columns that the rules read: words, lines, n_words,
    word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (docs.withColumn("words", words_of(text)).withColumn("lines", lines)
            .withColumn("n_words", F.size("words").cast("long"))
            .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
            .withColumn("n_symbols", F.regexp_count(body, F.lit(SYMBOLS)).cast("long"))
            .withColumn("n_dup_lines",
                        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
            .withColumn("n_repeat_words", count_repeated_words(F.col("words")).cast("long")))


def default_rules(text: str = "text") -> dict[str, Column]:
    """Rules over measured documents; each is true for a text to reject."""
    n, chars = F.col("n_words"), F.col("word_chars")
    body = F.coalesce(F.col(text), F.lit(""))
    return {
        "too_short": n < 50,
        "repeats_itself": 100 * F.col("n_repeat_words") > 50 * n,
        "word_length": (chars < 3 * n) | (chars > 12 * n),
        "symbols": 10 * F.col("n_symbols") > n,
        "same_lines": 2 * F.col("n_dup_lines") > F.size("lines"),
        "capitals": 2 * F.length(F.regexp_replace(body, r"[^\p{Lu}]+", "")) > chars,
        "few_letters": 2 * F.length(F.regexp_replace(body, r"\P{L}+", "")) < chars,
        "few_distinct_words": 10 * F.size(F.array_distinct("words")) < n,
    }


def order_rules(docs: DataFrame, rules: dict[str, Column], key: str = "doc_id",
                text: str = "text", sample_rows: int = 1000) -> list[str]:
    """Names of the rules, most rejections per second first.

    Each rule is timed on at most sample_rows texts, chosen by a hash of their key, with
    the measures that it reads worked out anew. What a job takes that has no rule to try
    is not counted as the rule's cost."""
    sample = bounded_sample(docs.select(key, text), key, sample_rows).coalesce(1).persist()
    measured = measure(sample, text)

    def seconds(rejects: Column) -> tuple[float, int]:
        """Shorter of two runs; the first one compiles the rule."""
        job, times = measured.agg(F.count_if(rejects).alias("n")), []
        for _ in range(2):
            began = time.perf_counter()
            rejected = job.first()["n"]
            times.append(time.perf_counter() - began)
        return min(times), rejected

    try:
        idle, _ = seconds(F.col(text).isNull())
        gain = {}
        for name, rejects in rules.items():
            took, rejected = seconds(rejects)
            cost = max(took - idle, 0.001)
            gain[name] = rejected / cost, -cost
        return sorted(rules, key=gain.__getitem__, reverse=True)
    finally:
        sample.unpersist()


def cascade(rules: dict[str, Column], order: list[str]) -> Column:
    """True as soon as one rule, tried in the given order, rejects the row."""
    verdict = F.lit(False)
    for name in reversed(order):
        verdict = F.when(rules[name], F.lit(True)).otherwise(verdict)
    return verdict


def judge_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measures and verdict of every document."""
    docs = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    rules = default_rules()
    order = order_rules(docs, rules)
    return measure(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (rules["too_short"] | rules["repeats_itself"]).alias("base_failed"),
        (~cascade(rules, order)).alias("kept"))
