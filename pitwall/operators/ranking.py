"""Ranking operators: rank within a group, global rank of an aggregate, top-k with ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.tables import cut_lineage


def rank_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
                name: str = "rank") -> DataFrame:
    """``rank()`` over a partition: ties share a rank and leave a gap.

    With an empty partition this is the global rank of an aggregate; it
    runs in one task, which is fine for one row per competitor but must not be
    used on raw facts."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(name, F.rank().over(w))


def rank_overall(df: DataFrame, column: str, name: str = "rank") -> DataFrame:
    """``rank()`` of all rows by one column, largest first and NULLs last, without sending
    them to one task.

    Rows are dealt out by ranges of the column, so equal values meet and every range ranks
    by itself; the rows of the ranges before it are added. Only one number per range
    travels. The ranges are stored, as a second deal could draw other borders."""
    order, part = F.desc_nulls_last(column), f"{name}_range"
    dealt = cut_lineage(df.repartitionByRange(order).withColumn(part, F.spark_partition_id()))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    ahead = dealt.groupBy(part).count().select(
        part, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ahead"))
    ranked = rank_within(dealt, [part], [order], name).join(F.broadcast(ahead), part)
    return ranked.select(*df.columns, (F.col(name) + F.col("ahead")).cast("int").alias(name))


def top_ranked(df: DataFrame, rank_col: str, k: int) -> DataFrame:
    """Rows with rank <= k: ties at the boundary add rows, so more than k
    can come back. Filtering right on the rank lets Spark limit each window
    group early."""
    return df.where(F.col(rank_col) <= k)
