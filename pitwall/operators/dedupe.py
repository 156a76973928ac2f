"""Keyed collapse operators: first row per group and latest version per key.

Both are expressed as a grouped ``min``/``max`` over a struct instead of a
``row_number`` window. The aggregate runs a partial (map-side) step before the
shuffle, so a key that holds a huge share of the rows (a flood of exact
repeats, say) is combined where it is read instead of landing whole in one
sort task. Loads in which few rows repeat can gather rows first instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW = "__row"
_ORD = "__ord"
_OWN = "__own"
# Rows that a task can sort in about 100 MB of memory.
ROWS_PER_TASK = 500_000


def _nulls_last_key(columns: Sequence[str]) -> Column:
    """A struct that sorts like ``ORDER BY c1 ASC NULLS LAST, c2 ...``."""
    parts = []
    for i, c in enumerate(columns):
        parts.append(F.col(c).isNull().alias(f"n{i}"))
        parts.append(F.col(c).alias(f"v{i}"))
    return F.struct(*parts)


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per group of ``keys`` (NULL equal to NULL): the first by ``order``
    ascending with NULLs last; rows equal in every ordered column tie-break on the
    remaining columns, so the choice is deterministic."""
    # Each value travels once: as a key, in the order or with the rest of the row.
    source = {c: f"__m.{_ROW}.{c}" for c in df.columns}
    source |= {c: f"__m.{_ORD}.v{i}" for i, c in enumerate(order)} | {c: c for c in keys}
    parts = [_nulls_last_key(order).alias(_ORD)]
    rest = [c for c in df.columns if c not in keys and c not in order]
    if rest:
        parts.append(F.struct(*rest).alias(_ROW))
    picked = df.groupBy(*keys).agg(F.min(F.struct(*parts)).alias("__m"))
    return picked.select(*[F.col(source[c]).alias(c) for c in df.columns])


def has_null(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def gathered(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """The rows with equal ``keys`` brought together. A large table is dealt to more tasks,
    not to larger ones, so each can sort its share in memory; how to deal a small one is
    left to Spark. ``rows`` is about how many there are, if known; else they are counted."""
    tasks = -(-(df.count() if rows is None else rows) // ROWS_PER_TASK)
    if tasks <= 1:
        return df.repartition(*keys)
    return df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), *keys)


def first_per_key_keep_null(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                            gather_by: Sequence[str] = ()) -> DataFrame:
    """``first_per_group`` for rows whose key is complete; rows with a NULL key
    part are all kept unchanged, each as a group of its own, so that the input is
    read once.

    ``gather_by`` names those keys whose rows to bring together before any are compared.
    Where few rows repeat, this saves sorting the whole input on the reading side, and the
    result lies in the order of the keys."""
    own = F.when(has_null(keys), F.monotonically_increasing_id())
    rows = df.withColumn(_OWN, own)
    if gather_by:
        rows = gathered(rows, *gather_by, _OWN)
    return first_per_group(rows, [*keys, _OWN], order).drop(_OWN)


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Per complete key the row with the greatest ``version`` (rows equal in the
    version tie-break on their other columns); rows with a NULL key part never
    match anything and are all kept."""
    cols = df.columns
    complete = df.where(~has_null(keys))
    picked = (complete.groupBy(*keys)
              .agg(F.max(F.struct(F.col(version).alias("__v"),
                                  F.struct(*cols).alias(_ROW))).alias("__m")))
    latest = picked.select(*[F.col(f"__m.{_ROW}.{c}").alias(c) for c in cols])
    return latest.unionByName(df.where(has_null(keys)))


def latest_rows_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Per complete key every row carrying the greatest ``version`` of that key
    (several rows survive when the latest version holds several); rows with a
    NULL key part are all kept."""
    # A row with a NULL key part is a group of its own, so that the input is read once.
    own = F.when(has_null(keys), F.monotonically_increasing_id())
    latest = F.max(version).over(Window.partitionBy(*keys, _OWN))
    return (df.withColumn(_OWN, own).withColumn("__v", latest)
            .where(F.col(_OWN).isNotNull() | (F.col(version) == F.col("__v")))
            .select(*df.columns))


def with_successor(df: DataFrame, keys: Sequence[str], version: str, name: str) -> DataFrame:
    """Add column ``name``: the next ``version`` that holds the row's key, NULL for the
    last one and for rows with a NULL key part, which nothing replaces."""
    following = (df.where(~has_null(keys)).select(*keys, version).distinct()
                 .withColumn(name, F.lead(version).over(
                     Window.partitionBy(*keys).orderBy(version))))
    return df.join(following, [*keys, version], "left")
