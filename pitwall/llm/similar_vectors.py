"""Near copies among embeddings: tiled comparison in PCA order.

Vectors of one label are rotated so that the leading coordinates hold most of the
variance. A tile compares two blocks of vectors: it adds up products of the
leading coordinates first, bounds the rest by the lengths of what is left of both
vectors, and stops for every pair whose cosine can no longer reach the threshold.
Blocks whose first coordinates lie too far apart are never brought together.

A tile returns a number of links for each vector and one link to the smallest
member of each group it finds, never all pairs. Equal vectors are compared once.

Odd input: vectors that are NULL, zero or hold NULL or non-finite components, and
vectors without a label, link with nothing. Vectors of different lengths never
link. Rows that repeat an id count as further vectors with that id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import stored
from pitwall.llm.link_groups import components

BLOCK_ROWS = 2048


def principal_axes(classes: DataFrame) -> dict[int, np.ndarray]:
    """For each length of vectors, the axes of largest variance, first ones first.

    Tasks add up products of coordinates; the driver gets one matrix per length."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["vector"].map(len)):
                x = np.array(rows["vector"].tolist(), np.float64)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                yield pd.DataFrame({"size": size, "at": range(size * size),
                                    "value": (x.T @ x).ravel()})

    rows = (classes.select("vector").mapInPandas(sums, "size int, at int, value double")
            .groupBy("size", "at").agg(F.sum("value").alias("value")).toPandas())
    axes = {}
    for size, r in rows.groupby("size"):
        moments = r.sort_values("at")["value"].to_numpy().reshape(size, size)
        axes[int(size)] = np.linalg.eigh(moments)[1][:, ::-1].copy()
    return axes


def linked(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of all pairs of unit vectors, in PCA order, with a cosine from the
    threshold on, up to rounding."""
    size, limit = a.shape[1], threshold - 1e-9
    cut = max(size // 4, 1)

    def rest(x: np.ndarray, start: int) -> np.ndarray:
        return np.sqrt(np.maximum((x[:, start:] ** 2).sum(axis=1), 0))

    dots = a[:, :cut] @ b[:, :cut].T
    i, j = np.nonzero(dots + np.outer(rest(a, cut), rest(b, cut)) >= limit)
    dots = dots[i, j]
    while cut < size and len(i):
        end = min(cut * 2, size)
        for at in range(0, len(i), 1 << 18):
            some = slice(at, at + (1 << 18))
            dots[some] += np.einsum("ij,ij->i", a[i[some], cut:end], b[j[some], cut:end])
        cut = end
        keep = dots + rest(a, cut)[i] * rest(b, cut)[j] >= limit
        i, j, dots = i[keep], j[keep], dots[keep]
    return i, j


def near_vectors(vectors: DataFrame, threshold: float = 0.93, key: str = "vec_id",
                 vector: str = "embedding", label: str = "label") -> DataFrame:
    """vec_id, n_links, component_id and kept of every vector.

    Vectors of one label are linked when their cosine, in double precision, is at
    least the threshold; component_id is the smallest id reachable by links.
    """
    rows = vectors.select(F.col(key).alias("vec_id"), F.col(vector).alias("vector"),
                          F.col(label).alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0),
                        F.lit(False))
    classes = stored(rows.filter(usable).groupBy("label", "vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    axes = principal_axes(classes)
    # Unit vectors with that cosine differ by at most this much in any coordinate.
    reach = float(np.sqrt(2 - 2 * threshold)) + 1e-6

    @F.pandas_udf("int")
    def slab(v: pd.Series) -> pd.Series:
        first = [float(np.dot(x, axes[len(x)][:, 0]) / np.linalg.norm(np.asarray(x, float)))
                 for x in v]
        return pd.Series(np.floor(np.array(first) / reach).astype(int))

    part = ["label", "size", "slab"]
    placed = stored(classes.withColumn("size", F.size("vector")).withColumn("slab", slab("vector")),
                    "slabs")
    counts = placed.groupBy(*part).agg(
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    around = placed
    for name, step in (("own", 0), ("next", 1), ("last", -1)):
        near = counts.select("label", "size", (F.col("slab") - step).alias("slab"),
                             F.col("blocks").alias(name))
        around = around.join(near, part, "left")
    block = F.pmod(F.xxhash64("id", F.lit("block")), F.col("own")).cast("int")

    def tiles(n: str, tile: Callable[[Column], Column]) -> Column:
        return F.when(F.col(n) > 0, F.transform(F.sequence(F.lit(0), F.col(n) - 1), tile)).otherwise(
            F.array())

    def tile(low: Column, i: Column, high: Column, j: Column, second: Column) -> Column:
        return F.struct(low.alias("slab_a"), i.alias("block_a"), high.alias("slab_b"),
                        j.alias("block_b"), second.alias("second"))

    here = F.col("slab")
    dealt = (around.withColumn("block", block).select(
        "label", "size", "id", "copies", "vector", F.explode(F.concat(
            tiles("own", lambda j: tile(here, F.least("block", j), here, F.greatest("block", j),
                                        F.col("block") > j)),
            tiles("next", lambda j: tile(here, F.col("block"), here + 1, j, F.lit(False))),
            tiles("last", lambda j: tile(here - 1, j, here, F.col("block"), F.lit(True)))))
        .alias("tile")).select("label", "size", "id", "copies", "vector", "tile.*"))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("second", kind="stable").reset_index(drop=True)
        x = np.array(pdf["vector"].tolist(), np.float64)
        norms = np.linalg.norm(x, axis=1)
        unit = (x / norms[:, None]) @ axes[x.shape[1]]
        middle = int((~pdf["second"].to_numpy(bool)).sum())
        one_block = pdf["slab_a"].iloc[0] == pdf["slab_b"].iloc[0] and \
            pdf["block_a"].iloc[0] == pdf["block_b"].iloc[0]
        if one_block:
            i, j = linked(unit, unit, threshold)
            i, j = i[i < j], j[i < j]
        else:
            i, j = linked(unit[:middle], unit[middle:], threshold)
            j = j + middle
        exact = np.concatenate([np.einsum("ij,ij->i", x[i[s:s + (1 << 18)]], x[j[s:s + (1 << 18)]])
                                for s in range(0, max(len(i), 1), 1 << 18)]) / (norms[i] * norms[j])
        i, j = i[exact >= threshold], j[exact >= threshold]
        copies = pdf["copies"].to_numpy()
        links = np.bincount(i, copies[j], len(x)) + np.bincount(j, copies[i], len(x))
        root = pdf["id"].to_numpy().copy()
        while True:
            least = root.copy()
            np.minimum.at(least, i, root[j])
            np.minimum.at(least, j, root[i])
            if (least == root).all():
                break
            root = least
        out = pd.DataFrame({"id": pdf["id"], "links": links.astype(np.int64), "root": root})
        return out[out["links"] > 0]

    id_type = dict(classes.dtypes)["id"]
    found = stored(dealt.groupBy("label", "size", "slab_a", "block_a", "slab_b", "block_b")
                   .applyInPandas(compare, f"id {id_type}, links long, root {id_type}"), "tiles")
    roots = components(found.selectExpr("id as a", "root as b"))
    classed = (classes.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
               .join(roots, "id", "left")
               .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
                       .alias("links"), F.coalesce("root", "id").alias("root")))
    component = F.coalesce("root", "vec_id")
    return (rows.join(classed, ["label", "vector"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    component.cast(id_type).alias("component_id"),
                    F.col("vec_id").eqNullSafe(component).alias("kept")))
