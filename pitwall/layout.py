"""Where the warehouse keeps its layers.

Three roots, as in the delivery pipeline: ``raw`` holds the dated delivery
folders, ``processed`` the cleaned and keyed tables, ``presentation`` the
reporting tables. Every path is derived from roots given by the caller; the
library never picks a machine-local folder itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

# Default partition layout: facts are keyed by race, so their partition value
# must be a function of race_id; a coarse bucket keeps the directory count flat
# however many races there are.
DEFAULT_RACES_PER_BUCKET = 100


@dataclass(frozen=True)
class Layout:
    """Roots of the three layers and the layout of the raw deliveries.

    ``raw_pattern`` places one dataset of one delivery: ``{name}`` is the
    dataset, ``{file}`` its file or folder name in a delivery (``results.json``,
    ``lap_times``). The default ``{root}/{file_date}/{file}`` is one folder per
    weekly delivery. A Hive-style ``{root}/{name}/file_date={file_date}`` layout
    works as well and lets a scan of every delivery prune by label. ``suffix`` ends the
    folder name of every stored table.
    """

    raw: str
    processed: str
    presentation: str
    raw_pattern: str = "{root}/{file_date}/{file}"
    races_per_bucket: int = DEFAULT_RACES_PER_BUCKET
    suffix: str = ""

    @classmethod
    def under(cls, root: str, **kw) -> "Layout":
        root = root.rstrip("/")
        return cls(f"{root}/raw", f"{root}/processed", f"{root}/presentation", **kw)

    def raw_path(self, name: str, file_date: str, file: str | None = None) -> str:
        return self.raw_pattern.format(root=self.raw.rstrip("/"), name=name, file=file or name,
                                       file_date=file_date)

    def raw_glob(self, name: str, file: str | None = None) -> str:
        """Path pattern matching the dataset in every delivery."""
        return self.raw_pattern.format(root=self.raw.rstrip("/"), name=name, file=file or name,
                                       file_date="*")

    def label_regex(self, name: str, file: str | None = None) -> str:
        """Regular expression capturing the delivery label from a file path."""
        import re
        return (re.escape(self.raw_pattern).replace(re.escape("{root}"), ".*?")
                .replace(re.escape("{name}"), re.escape(name))
                .replace(re.escape("{file}"), re.escape(file or name))
                .replace(re.escape("{file_date}"), r"(\d{4}-\d{2}-\d{2})"))

    def processed_table(self, name: str) -> str:
        return f"{self.processed.rstrip('/')}/{name}{self.suffix}"

    def presentation_table(self, name: str) -> str:
        return f"{self.presentation.rstrip('/')}/{name}{self.suffix}"

    def control_path(self, name: str) -> str:
        """Small bookkeeping tables (progress log) kept beside the layers."""
        return f"{self.processed.rstrip('/')}/_control/{name}"


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jsc = spark.sparkContext._jsc
    d = jsc.sc().getCheckpointDir()
    return d.get() if d.isDefined() else None


def run_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables under the cluster's shared checkpoint
    folder (or, when none is set, the session's warehouse folder)."""
    import uuid
    base = checkpoint_root(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/pitwall-{name}-{uuid.uuid4().hex[:12]}"
