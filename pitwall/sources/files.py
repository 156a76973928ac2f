"""File scans of raw deliveries: CSV and JSON, typed, untyped or inferred.

Ingestion always passes the declared schema, so Spark binds CSV columns by
position and JSON fields by name without an extra inference pass. A bad field
becomes NULL and a broken JSON line an all-NULL row (the PERMISSIVE mode).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.datasets import Dataset
from pitwall.layout import Layout


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             header: bool = True, infer: bool = False, path_glob: str | None = None) -> DataFrame:
    """CSV scan. With a schema columns bind by position; without one every
    column is text named by the header or ``_c0...``; ``infer`` derives types
    in an extra pass over the data. ``path_glob`` keeps only file names
    matching a pattern."""
    r = spark.read.option("header", str(bool(header)).lower())
    if schema is not None:
        r = r.schema(schema)
    elif infer:
        r = r.option("inferSchema", "true")
    if path_glob:
        r = r.option("pathGlobFilter", path_glob)
    return r.csv(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None,
              multiline: bool = False, path_glob: str | None = None) -> DataFrame:
    """JSON scan: one object per line or whole files, where a top-level
    array gives one row per element. Without a schema the reader infers
    bigint, struct and string (dates stay text)."""
    r = spark.read.option("multiLine", str(bool(multiline)).lower())
    if schema is not None:
        r = r.schema(schema)
    if path_glob:
        r = r.option("pathGlobFilter", path_glob)
    return r.json(path)


def read_dataset(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    """Read one dataset's files under its declared schema and format options."""
    r = spark.read.schema(dataset.schema)
    for k, v in dataset.options.items():
        r = r.option(k, v)
    return r.format(dataset.file_format).load(path)


def read_delivery(spark: SparkSession, layout: Layout, dataset: Dataset,
                  file_date: str) -> DataFrame | None:
    """The rows of one dated delivery with ``file_date`` stamped on every
    row, or None when the delivery holds no such file."""
    try:
        df = read_dataset(spark, layout.raw_path(dataset.name, file_date, dataset.file_name),
                          dataset)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return None
        raise
    return df.withColumn("file_date", F.lit(file_date))


def read_all_deliveries(spark: SparkSession, layout: Layout, dataset: Dataset) -> DataFrame:
    """Every delivery of a dataset in one scan, each row labelled with the
    delivery folder it came from (taken from the file path)."""
    pattern = layout.label_regex(dataset.name, dataset.file_name)
    df = read_dataset(spark, layout.raw_glob(dataset.name, dataset.file_name), dataset)
    label = F.regexp_extract(F.col("_metadata.file_path"), pattern, 1)
    return df.withColumn("file_date", label)


def schema_report(df: DataFrame) -> list[tuple[int, str, str]]:
    """(ordinal, column name, type name) of a DataFrame's top-level columns."""
    return [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]


def schema_frame(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The schema report as a small DataFrame: one row per top-level column."""
    return spark.createDataFrame(schema_report(df),
                                 "ordinal int, column_name string, data_type string")


def untyped_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with a header read without a schema: every column is text."""
    return read_csv(spark, path, schema=None, header=True)


def inferred_csv_schema(spark: SparkSession, path: str) -> DataFrame:
    """Types the CSV reader infers for a file with a header (an extra pass)."""
    return schema_frame(spark, read_csv(spark, path, header=True, infer=True))


def inferred_json_schema(spark: SparkSession, path: str) -> DataFrame:
    """Types the JSON reader infers for a JSON-lines file (an extra pass)."""
    return schema_frame(spark, read_json(spark, path))


def glob_csv(spark: SparkSession, folder: str, schema: T.StructType,
             pattern: str = "lap_times_split*.csv") -> DataFrame:
    """Headerless CSV files of a folder whose names match ``pattern``, as one
    table under the declared schema; other files are ignored."""
    return read_csv(spark, folder, schema=schema, header=False, path_glob=pattern)


def files_version(spark: SparkSession, folder: str) -> int:
    """A number that changes when any file under a folder is added, removed or
    rewritten, from the names, sizes and times that the file system lists."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    listed = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    seen = []
    while listed.hasNext():
        f = listed.next()
        seen.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return hash(tuple(sorted(seen)))
