"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.layout import run_root

# Words are runs of anything but space, tab, line feed, vertical tab, form feed
# and carriage return: exactly what bytes.split() gives on UTF-8 text.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def utf8(text: str | Column) -> Column:
    """The bytes of a text column; NULL becomes the empty text."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column, F.lit("")).cast("binary")


def crc_fold(key: str | Column, folds: int) -> Column:
    """Fold 0 to folds-1 of a row: the CRC-32 of its key as text, modulo folds.
    A NULL key counts as the empty text."""
    column = F.col(key) if isinstance(key, str) else key
    return F.crc32(F.coalesce(column.cast("string"), F.lit(""))) % folds


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: str | Column) -> Column:
    """The words of a text as an array, by Spark's own functions; NULL has none."""
    column = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    trimmed = F.btrim(column, F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, WHITE_SPACE))


class Remembered(dict):
    """Values of a function by argument, worked out when first asked for. Beyond ``most``
    of them it starts afresh, so it stays bounded."""

    def __init__(self, function: Callable, most: int):
        super().__init__()
        self.function, self.most = function, most

    def __missing__(self, argument):
        value = self.function(argument)
        if len(self) >= self.most:
            self.clear()
        self[argument] = value
        return value


def in_slices(texts: Iterable, size: int = 1_000_000) -> Iterator[list]:
    """Runs of texts with about ``size`` characters or bytes each, so that what is made
    of them word by word stays small."""
    part, held = [], 0
    for text in texts:
        part.append(text)
        held += len(text)
        if held >= size:
            yield part
            part, held = [], 0
    if part:
        yield part


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the cluster's shared checkpoint folder and
    continue from the stored copy. Later steps then read only the columns they
    need, and a lost executor never repeats the work above."""
    spark = df.sparkSession
    path = f"{run_root(spark, name)}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows, chosen by a hash of their key, so that a repeated run
    chooses the same; every row when there are no more."""
    total = rows.count()
    if total <= most:
        return rows
    share = int(most / total * 1_000_000)
    chosen = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < share
    return rows.filter(chosen).limit(most)
