"""SQL tables over the raw delivery files, read in place under the declared schemas.

Each dataset becomes an external table of the raw database: CSV tables skip
their header (circuits, races) or have none (lap times), JSON tables read one
object per line or, for pit stops and qualifying, whole multi-line files.
Recreating a table drops only its definition, never the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import datasets as ds
from pitwall.layout import Layout

RAW_DATABASE = "racing_raw"


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _quote(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_raw_table(spark: SparkSession, layout: Layout, dataset: ds.Dataset,
                       database: str = RAW_DATABASE) -> str:
    """Drop and recreate one raw table over the dataset in every delivery folder."""
    name = f"{database}.{dataset.name}"
    options = {"path": layout.raw_glob(dataset.name, dataset.file_name), **dataset.options}
    opts = ", ".join(f"{k} {_quote(str(v))}" for k, v in options.items())
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({_ddl(dataset.schema)}) USING {dataset.file_format} "
              f"OPTIONS ({opts})")
    return name


def register_raw_tables(spark: SparkSession, layout: Layout,
                        database: str = RAW_DATABASE) -> DataFrame:
    """Register all eight raw tables and report how many rows each one returns."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    out = None
    for d in ds.ALL:
        name = register_raw_table(spark, layout, d, database)
        part = spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(d.name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out
