"""The whole warehouse as of the last delivery, from landing tables or raw folders.

``Replay`` derives every processed and presentation table that running the
weekly pipeline over all landed deliveries, in label order, would leave
behind, but as single Spark plans (see ``ingest.replay_fact`` and
``marts.replay_*``). It is the backfill, the audit of the incremental tables
and the input of the analytics. DataFrames are built lazily; nothing is
collected except the latest delivery label, one value.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import datasets as ds
from pitwall.operators import tables
from pitwall.plans import ingest, marts
from pitwall.layout import Layout
from pitwall.sources.files import files_version, read_all_deliveries, read_delivery
from pitwall.sources.landing import read_landing


class Replay:
    """Final tables of the pipeline over the deliveries found under ``root``
    (landing tables), or over the dated raw folders of ``raw`` when given, leaving out
    the deliveries ``without``."""

    def __init__(self, spark: SparkSession, root: str | None = None, data_source: str = "",
                 now=None, raw: Layout | None = None, without: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root
        self.raw_layout = raw
        self.data_source = data_source
        self.now = now
        self.without = without
        self._kept: dict[str, DataFrame] = {}

    _shared: dict = {}

    @classmethod
    def shared(cls, spark: SparkSession, root: str, data_source: str = "") -> "Replay":
        """The session's warehouse over ``root``: reports reuse its materialized
        processed tables until a file under ``root`` changes, so a new delivery
        shows in the next report."""
        key = (id(spark), spark.sparkContext.applicationId, root, data_source,
               files_version(spark, root))
        if key not in cls._shared:
            cls._shared[key] = cls(spark, root, data_source)
        return cls._shared[key]

    @classmethod
    def shared_raw(cls, spark: SparkSession, layout: Layout, data_source: str = "") -> "Replay":
        """As ``shared``, over raw delivery folders."""
        key = (id(spark), spark.sparkContext.applicationId, layout, data_source,
               files_version(spark, layout.raw))
        if key not in cls._shared:
            cls._shared[key] = cls(spark, None, data_source, raw=layout)
        return cls._shared[key]

    @classmethod
    def forget(cls, spark: SparkSession) -> None:
        """Forget the session's shared warehouses, so that the next report builds its
        tables anew."""
        for key in [k for k in cls._shared if k[0] == id(spark)]:
            del cls._shared[key]

    def _keep(self, key: str, build) -> DataFrame:
        """Build a table that later plans reuse once (see ``tables.store``)."""
        if key not in self._kept:
            self._kept[key] = tables.store(build(), key)
        return self._kept[key]

    def raw(self, name: str) -> DataFrame:
        """Every delivery of a fact (rows labelled ``file_date``), or the latest
        snapshot of a dimension, under the declared schema."""
        dataset = ds.BY_NAME[name]
        if dataset.is_fact:
            rows = (read_landing(self.spark, self.root, name) if self.raw_layout is None else
                    read_all_deliveries(self.spark, self.raw_layout, dataset))
            return rows.where(~F.col("file_date").isin(*self.without)) if self.without else rows
        if self.raw_layout is None:
            return read_landing(self.spark, self.root, name)
        return read_delivery(self.spark, self.raw_layout, dataset, self.last_label).drop(
            "file_date")

    @cached_property
    def last_label(self) -> str | None:
        """Latest delivery label carried by any fact row (one aggregated value)."""
        parts = [self.raw(d.name).select("file_date").agg(F.max("file_date").alias("m"))
                 for d in ds.FACTS]
        u = parts[0]
        for p in parts[1:]:
            u = u.unionByName(p)
        row = u.agg(F.max("m").alias("m")).collect()[0]
        return row["m"]

    def processed(self, name: str) -> DataFrame:
        """Processed table: a dimension is the latest snapshot; a fact is every
        delivery upserted in label order."""
        dataset = ds.BY_NAME[name]
        if dataset.is_fact:
            return self._keep(name, lambda: ingest.replay_fact(
                self.raw(name), dataset, self.data_source, self.now))
        return self._keep(name, lambda: ingest.to_processed(
            self.raw(name), dataset, self.data_source, self.last_label, self.now))

    def result_versions(self) -> DataFrame:
        """Each delivery's collapsed results: what each delivery wrote."""
        return self._keep("result_versions", lambda: ingest.delivery_versions(
            self.raw("results"), ds.RESULTS, self.data_source, self.now))

    def race_result_versions(self) -> DataFrame:
        return self._keep("race_result_versions", lambda: marts.enrich_results(
            self.result_versions(), self.processed("races"), self.processed("circuits"),
            self.processed("drivers"), self.processed("constructors"), self.now))

    def race_result(self) -> DataFrame:
        return marts.replay_race_results(self.result_versions(), self.processed("races"),
                                         self.processed("circuits"), self.processed("drivers"),
                                         self.processed("constructors"), self.now)

    def driver_standing(self) -> DataFrame:
        return marts.replay_standings(self.race_result_versions(), "driver")

    def constructor_standing(self) -> DataFrame:
        return marts.replay_standings(self.race_result_versions(), "team")

    def calculated(self) -> DataFrame:
        return marts.replay_calculated(self.result_versions(), self.processed("races"),
                                       self.processed("drivers"), self.processed("constructors"),
                                       self.now)
