"""Near copies among texts: SetSketch registers, banded, estimated and verified.

A text is its set of word shingles. Each register of its sketch keeps the
smallest of exponentially distributed hashes over the set, on an exponentially
spaced scale; sketches of parts merge by taking maxima, and two sets agree in a
register about as often as they overlap. Texts that agree in a whole band of
registers are candidates. A likelihood over all registers and both set sizes
drops hopeless pairs, and the full sets decide the rest.

Texts with one shingle set form a class and are compared once. Inside a band's
bucket every class is compared with the most central one, its hub, and follows it
when they are linked. Distances between sets obey the triangle inequality, so
followers of two hubs can only be linked when the hubs are not too far apart: most
groups are told apart by one comparison of their hubs, and a group of near copies
costs comparisons in proportion to its size and not to its square. Texts that are
alike only in a passage many share are told apart by their rarest shingles: linked
sets have one of those in common. No link between two groups is lost by either.

Odd input: NULL and empty texts have no shingles and link with nothing. A text of
fewer words than a shingle is one shingle. Rows that repeat an id share its group.
Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.common import in_slices, stored, utf8
from pitwall.llm.link_groups import components

# 24 bands of 5 registers miss a pair of similarity 0.8 with a chance below 0.0001.
BANDS, ROWS = 24, 5
REGISTERS = BANDS * ROWS
# Scale of the registers: value k stands for minima from BASE ** -k to BASE ** (1 - k).
BASE, RATE, TOP = 1.001, 20.0, 65535
_random = np.random.default_rng(20240229)
FACTORS = _random.integers(0, 1 << 63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _random.integers(0, 1 << 63, REGISTERS, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles, letters A-Z in lower case."""
    from xxhash import xxh3_64_intdigest

    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    span = min(width, len(words))
    out = np.full(len(words) - span + 1, span, np.uint64)
    for i in range(span):
        out = mix(out + hashes[i:i + len(out)])
    return np.unique(out)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Register values of a non-empty set."""
    lowest = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for i in range(0, len(hashes), 2048):
        part = hashes[i:i + 2048, None] * FACTORS + SHIFTS
        np.minimum(lowest, part.min(axis=0), out=lowest)
    exponential = -np.log1p(-np.minimum((lowest + 1.0) / 2.0 ** 64, 1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP).astype(">u2")


def plausible(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray,
              similarity: np.ndarray, slack: float = 10.0) -> np.ndarray:
    """Whether pairs may reach a similarity, by the joint likelihood of their registers.

    a, b: registers, one row per pair; the other arrays hold a number per pair. A
    pair is dropped when its best similarity explains the registers e**slack times
    better than any from ``similarity`` on, which happens to one in 100,000 pairs at
    the limit.
    """
    share = (size_a / (size_a + size_b))[:, None]
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    grid = np.linspace(0, 1, 201)[None, :]

    def chance(x: np.ndarray) -> np.ndarray:
        return np.maximum(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9)

    more, less = chance(share - (1 - share) * grid), chance(1 - share - share * grid)
    fit = (above * np.log(more) + below * np.log(less)
           + (REGISTERS - above - below) * np.log(np.maximum(1 - more - less, 1e-9)))
    allowed = np.where(grid >= np.minimum(similarity, 1)[:, None] - 1e-9, fit, -np.inf)
    return fit.max(axis=1) - allowed.max(axis=1) < slack


def sketch_documents(docs: DataFrame, width: int, key: str, text: str) -> DataFrame:
    """doc_id, n_shingles, set_id (equal for equal sets) and registers of every text."""
    @F.pandas_udf("struct<n_shingles:long,set_id:binary,registers:binary>")
    def run(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            s = shingles(t, width)
            rows.append((len(s), blake2b(s.tobytes(), digest_size=16).digest(),
                         sketch(s).tobytes()) if len(s) else (0, None, None))
        return pd.DataFrame(rows, columns=["n_shingles", "set_id", "registers"])

    return docs.select(F.col(key).alias("doc_id"), run(utf8(text)).alias("s")).select(
        "doc_id", "s.*")


def bucket_members(classes: DataFrame) -> DataFrame:
    """(bucket, id, central) for every band of every class that shares its values with
    another. ``central`` adds up the sizes of a class's buckets: in a group of near
    copies it is largest for the text that the others were made from."""
    band = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        i, F.substr("registers", i * 2 * ROWS + 1, F.lit(2 * ROWS))))
    rows = classes.select("id", F.explode(band).alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    members = stored(rows.join(shared, "bucket"), "buckets")
    central = members.groupBy("id").agg(F.sum("n").alias("central"))
    return members.select("bucket", "id").join(central, "id")


def hopeful(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (a, b, least) that may reach a similarity of ``least``, by set sizes and
    registers."""
    @F.pandas_udf("boolean")
    def likely(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series,
               least: pd.Series) -> pd.Series:
        def table(s: pd.Series) -> np.ndarray:
            return np.frombuffer(b"".join(s), ">u2").reshape(-1, REGISTERS)
        numbers = [x.to_numpy(float) for x in (n_a, n_b, least)]
        found = [plausible(table(a[i:i + 1000]), table(b[i:i + 1000]),
                           *(x[i:i + 1000] for x in numbers)) for i in range(0, len(a), 1000)]
        return pd.Series(np.concatenate(found) if found else np.zeros(0, bool))

    def side(name: str) -> DataFrame:
        return classes.select(F.col("id").alias(name), F.col("registers").alias(f"r_{name}"),
                              F.col("n_shingles").alias(f"n_{name}"))

    return stored(
        pairs.join(side("a"), "a").join(side("b"), "b")
        .filter(F.least("n_a", "n_b") >= (F.col("least") - 1e-9) * F.greatest("n_a", "n_b"))
        .filter(likely("r_a", "r_b", "n_a", "n_b", "least")).select("a", "b"), "pairs")


def shingle_sets(docs: DataFrame, wanted: DataFrame, width: int, key: str,
                 text: str) -> DataFrame:
    """(id, s) with the full shingle set of every wanted id. Sets leave a Python worker
    after about a million bytes of text, so those of a whole batch are never held at once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, start = batch.column(0), 0
            for texts in in_slices(value.as_py() for value in batch.column(1)):
                sets = [shingles(t, width).view(np.int64) for t in texts]
                ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(start, len(sets)),
                     pa.ListArray.from_arrays(ends, np.concatenate(sets))], names=["id", "s"])
                start += len(sets)

    found = (docs.select(F.col(key).alias("id"), utf8(text).alias("text"))
             .join(wanted, "id", "left_semi").dropDuplicates(["id"]))
    return stored(found.mapInArrow(
        run, f"id {found.schema['id'].dataType.simpleString()}, s array<long>"), "sets")


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """(bucket, id, n, tail) with the rarest shingles of every set: just so many that two
    sets that overlap by percent of their union have one of them in common. n is the
    size of the set and tail the number of its shingles from this one on, which bounds
    what it can share with a set whose rarer shingles it lacks."""
    rows = sets.select("id", F.size("s").alias("n"), F.explode("s").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("sets"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("sets", "bucket"))
    return (rows.join(shared, "bucket").withColumn("place", place)
            .filter((F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100 - 1e-9) + 1)
                    & (F.col("sets") > 1))
            .select("bucket", "id", "n", (F.col("n") - F.col("place") + 1).alias("tail")))


def verify(pairs: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets overlap by at least percent of their union."""
    likely = hopeful(pairs.withColumn("least", F.lit(percent / 100)), classes)
    common = F.size(F.array_intersect("s_a", "s_b"))
    union = F.size("s_a") + F.size("s_b") - common
    return stored(likely.join(sets.selectExpr("id as a", "s as s_a"), "a")
                  .join(sets.selectExpr("id as b", "s as s_b"), "b")
                  .filter(100 * common >= percent * union).select("a", "b"), "verified")


def mixed_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members (bucket, id, n, tail) with their groups, where a bucket holds several."""
    placed = members.join(groups, "id", "left").select(
        "bucket", "id", "n", "tail", F.coalesce("leader", "id").alias("leader"),
        F.col("leader").isNotNull().cast("int").alias("follows"),
        F.coalesce("root", "id").alias("root"))
    mixed = (placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"))
             .filter("low <> high").select("bucket"))
    return stored(placed.join(mixed, "bucket"), "placed")


def pairs_between_groups(placed: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of classes that share a bucket, are in different groups so far and
    may still be linked.

    Both must have enough shingles left in the bucket's order to overlap by percent.

    With d the largest distance of linked sets, followers of two hubs can only be
    linked when the hubs are within 3 d, and a follower of one hub within 2 d of the
    other.
    """
    distance = 1 - percent / 100
    enough = f"{percent / (100 + percent)} * (n + {{0}}n) <= least(tail, {{0}}tail) + 1e-6"
    heads = stored(placed.groupBy("bucket", "leader").agg(
        F.max("follows").alias("wide"), F.min("root").alias("root"), F.min("n").alias("n"),
        F.max("tail").alias("tail")), "heads")
    other = heads.selectExpr("bucket", "leader as b", "wide as wide_b", "root as root_b",
                             "n as b_n", "tail as b_tail")
    # Groups that meet in a bucket; the pairs stay tied to it, so that members are later
    # compared only with the groups they meet.
    meet = stored(heads.withColumnRenamed("leader", "a").join(other, "bucket")
                  .filter("root < root_b and " + enough.format("b_")), "meetings")
    both = meet.groupBy("a", "b").agg(F.max(F.col("wide") + F.col("wide_b")).alias("wide"))
    close = hopeful(both.select("a", "b", (1 - distance * (1 + F.col("wide"))).alias("least")),
                    classes)
    meet = meet.join(close, ["a", "b"])
    met = meet.select("bucket", "a", "b", "wide_b", "b_n", "b_tail").union(
        meet.select("bucket", "b", "a", "wide", "n", "tail"))
    # Members of a, each against the leader b of another group in one of their buckets.
    facing = stored(placed.select("bucket", F.col("leader").alias("a"), "id", "n", "tail")
                    .join(met, ["bucket", "a"]).filter(enough.format("b_")), "facing")
    within = hopeful(facing.groupBy("id", "b").agg(F.max("wide_b").alias("wide")).select(
        F.col("id").alias("a"), "b", (1 - distance * (1 + F.col("wide"))).alias("least")), classes)
    left = facing.select("bucket", "id", "n", "tail", "a", "b").join(
        within.withColumnRenamed("a", "id"), ["id", "b"])
    right = left.selectExpr("bucket", "id as other", "n as other_n", "tail as other_tail",
                            "a as b", "b as a")
    return left.join(right, ["bucket", "a", "b"]).filter(
        "id > other and " + enough.format("other_")).selectExpr(
        "id as a", "other as b").distinct()


def link_classes(classes: DataFrame, docs: DataFrame, width: int, percent: int, key: str,
                 text: str) -> DataFrame:
    """(id, root) of every class that is linked to a smaller one, directly or not."""
    members = stored(bucket_members(classes), "members")
    hubs = members.groupBy("bucket").agg(F.max_by("id", F.struct("central", "id")).alias("b"))
    to_hubs = members.join(hubs, "bucket").filter("id <> b").select(
        F.col("id").alias("a"), "b").distinct()
    # Texts are read once more, for the sets of all classes that may have links.
    sets = shingle_sets(docs, members.select("id").distinct(), width, key, text)
    near = verify(to_hubs, classes, sets, percent)
    central = members.select(F.col("id").alias("b"), "central").distinct()
    leaders = near.join(central, "b").groupBy(F.col("a").alias("id")).agg(
        F.max_by("b", F.struct("central", "b")).alias("leader"))
    groups = stored(leaders.join(components(near), "id", "full"), "groups")
    undecided = mixed_buckets(members.selectExpr("bucket", "id", "0 as n", "0 as tail"),
                              groups).select("id").distinct()
    rare = rare_shingles(sets.join(undecided, "id", "left_semi"), percent)
    between = stored(pairs_between_groups(mixed_buckets(rare, groups), classes, percent), "between")
    return components(near.union(verify(between, classes, sets, percent)))


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Group of every document: doc_id, n_shingles, component_id and kept.

    Documents are linked when their shingle sets overlap by at least percent of
    their union; component_id is the smallest id reachable by links, and the
    document with that id is kept.
    """
    sketches = stored(sketch_documents(docs, width, key, text), "sketches")
    classes = stored(
        sketches.filter("n_shingles > 0").groupBy("set_id").agg(
            F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"),
            F.first("registers").alias("registers")), "classes")
    roots = link_classes(classes, docs, width, percent, key, text)
    groups = (classes.select("set_id", "id").join(roots, "id", "left")
              .select("set_id", F.coalesce("root", "id").alias("component_id")))
    found = F.coalesce("component_id", "doc_id")
    return (sketches.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left")
            .select("doc_id", "n_shingles", found.alias("component_id"),
                    F.col("doc_id").eqNullSafe(found).alias("kept")))


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """One document of each group of near copies, with the columns it came with. Of rows
    that repeat an id one stays."""
    dropped = near_copies(docs, width, percent, key, text).filter("not kept").select(
        F.col("doc_id").alias(key)).distinct()
    kept = docs.join(dropped, key, "left_anti")
    repeated = stored(docs.groupBy(key).count().filter(f"count > 1 and {key} is not null")
                      .select(key), "repeated")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, key, "left_anti").unionByName(
        kept.join(repeated, key, "left_semi").dropDuplicates([key]))
