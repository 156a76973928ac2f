"""Connected components of links between ids, as repeated joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id.

    links: columns a and b; order, repeats and self-links don't matter. Returns
    (id, root) for every id of a component but its smallest.

    Each round hangs every neighbour of an id onto the smallest of them, first the
    larger neighbours and then the smaller ones, until only stars are left. The
    number of rounds grows with the logarithm of the longest chain, and the links
    never grow in number.
    """
    def hang(pairs: DataFrame) -> DataFrame:
        """Replace the centre of every (centre, other) by its smallest neighbour."""
        least = pairs.groupBy("centre").agg(F.min("other").alias("least"))
        return pairs.join(least.withColumn("least", F.least("least", "centre")), "centre")

    def tidy(pairs: DataFrame) -> DataFrame:
        return (pairs.filter("a <> b").select(F.greatest("a", "b").alias("a"),
                                              F.least("a", "b").alias("b")).distinct())

    def fingerprint(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
                     .first())

    now = stored(tidy(links), "links")
    before, current = None, fingerprint(now)
    while current != before:
        both = now.selectExpr("a as centre", "b as other").unionAll(
            now.selectExpr("b as centre", "a as other"))
        larger = tidy(hang(both).filter("other > centre").selectExpr("other as a", "least as b"))
        down = hang(larger.selectExpr("a as centre", "b as other"))
        now = stored(tidy(down.selectExpr("other as a", "least as b").unionAll(
            down.selectExpr("centre as a", "least as b"))), "links")
        before, current = current, fingerprint(now)
    return now.selectExpr("a as id", "b as root")
