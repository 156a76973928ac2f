"""Landing tables: raw deliveries already gathered into Parquet.

A landing folder holds one Parquet dataset per raw table under its raw
(camelCase) field names. Fact rows carry ``file_date``, the label of the
weekly delivery that brought them; dimension tables are the latest full
snapshot. Reading through the declared schema keeps types fixed and lets
Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pitwall.datasets import BY_NAME, Dataset

LANDING_PATTERN = "{root}/{name}.parquet"


def landing_schema(dataset: Dataset) -> T.StructType:
    if dataset.is_fact:
        return T.StructType(dataset.schema.fields
                            + [T.StructField("file_date", T.StringType(), True)])
    return dataset.schema


def read_landing(spark: SparkSession, root: str, name: str,
                 pattern: str = LANDING_PATTERN) -> DataFrame:
    """One landing table under its declared schema (plus ``file_date`` for facts)."""
    dataset = BY_NAME[name]
    path = pattern.format(root=root.rstrip("/"), name=name)
    return spark.read.schema(landing_schema(dataset)).parquet(path)
