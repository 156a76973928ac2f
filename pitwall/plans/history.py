"""The processed results of any earlier week, and where every delivered row went.

A delivery's rows are versions of their key. A version holds from its delivery until the
next one that carries the key; rows without a complete key are never replaced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall import datasets as ds
from pitwall.operators.dedupe import gathered, has_null, with_successor
from pitwall.plans import ingest

TABLES_IN_ORDER = (ds.RESULTS, ds.QUALIFYING, ds.PIT_STOPS, ds.LAP_TIMES)


def results_history(result_versions: DataFrame) -> DataFrame:
    """Every row that a delivery put into the processed results, with the labels of that
    delivery (valid_from) and of the one that replaced the row (valid_to, NULL while it is
    current)."""
    return with_successor(result_versions, ds.RESULTS.keys, "file_date", "valid_to").select(
        *[c for c in result_versions.columns
          if c not in ("data_source", "file_date", "ingestion_date")],
        F.col("file_date").alias("valid_from"), "valid_to")


def results_at(history: DataFrame, label: str) -> DataFrame:
    """The processed results as they stood after the delivery ``label``."""
    return history.where((F.col("valid_from") <= label) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > label)))


def delivered_versions(raw: DataFrame, dataset: ds.Dataset) -> DataFrame:
    """Label of every row that a delivery stores, and ``last``, that of the last delivery
    which holds its key. One shuffle brings a key's history together; a row with a NULL key
    part is a history of its own."""
    names = {v: k for k, v in dataset.renames.items()}
    keys = [names.get(k, k) for k in dataset.keys]
    stored = ingest.collapse_delivery(raw, dataset) if dataset is ds.RESULTS else raw
    own = F.when(has_null(keys), F.monotonically_increasing_id()).alias("own")
    rows = gathered(stored.select("file_date", *keys, own), *keys[:2], "own", rows=raw.count())
    if dataset is not ds.RESULTS:
        rows = rows.distinct()
    return rows.select("file_date", F.max("file_date").over(
        Window.partitionBy(*keys, "own")).alias("last"))


def reconcile(raw: DataFrame, processed: DataFrame, dataset: ds.Dataset) -> DataFrame:
    """The fate of every row of a fact by delivery; see ``load_reconciliation``."""
    stored = delivered_versions(raw, dataset).groupBy("file_date").agg(
        F.count("*").alias("stored"), F.count_if(F.col("file_date") < F.col("last")).alias("replaced"))
    delivered = raw.groupBy("file_date").agg(F.count("*").alias("rows_delivered"))
    current = processed.groupBy("file_date").agg(F.count("*").alias("current"))

    def number(name: str):
        return F.coalesce(name, F.lit(0).cast("long"))

    rows = delivered.join(stored, "file_date", "left").join(current, "file_date", "left").select(
        F.lit(dataset.name).alias("table_name"), "file_date", "rows_delivered",
        (F.col("rows_delivered") - number("stored")).alias("rows_collapsed"),
        number("replaced").alias("rows_replaced"), number("current").alias("rows_current"))
    return rows.withColumn("balanced", F.expr(
        "rows_delivered = rows_collapsed + rows_replaced + rows_current"))


def load_reconciliation(raw: dict[str, DataFrame], processed: dict[str, DataFrame]) -> DataFrame:
    """For every fact and delivery: rows delivered, rows for which another row of the
    delivery stands, rows replaced by a later delivery and rows in the stored table.

    A correct load is balanced everywhere: a lost or doubled stored row shows."""
    return reduce(DataFrame.unionByName, [reconcile(raw[d.name], processed[d.name], d)
                                          for d in TABLES_IN_ORDER])
