"""Table maintenance on plain Parquet: replace, partition overwrite, upsert, merge.

There is no transaction log here, so an upsert is a join plus a dynamic
partition overwrite: only the partitions the source touches are read and
rewritten, every other partition keeps its files. The partition value must be
a function of the merge key (facts use a bucket of ``race_id``), otherwise an
updated row would leave its old copy behind in another partition.

Parquet has no atomic multi-partition commit; the pipeline assumes one writer
at a time, and a delivery is safe to replay (see ``plans.incremental``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators.dedupe import has_null


class DuplicateSourceKeyError(ValueError):
    """Several source rows carry one non-NULL merge key."""


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at a path; neither files nor partitions are looked at."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Current state of a stored table. Passing the schema keeps a
    partition column such as ``file_date`` a string instead of an inferred date."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast to a target schema by name and in its column order: float to
    int truncates, timestamp to date drops the time."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _writer(df: DataFrame, partition_by: Sequence[str], mode: str):
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def _spread_for_write(df: DataFrame, partition_by: Sequence[str], spread_by: Sequence[str]):
    """Cluster rows by partition value so each partition gets few files. The
    rebalance hint lets adaptive execution split a hot partition over several
    tasks and merge small ones, so a bucket holding a huge race is not written
    by one task. ``spread_by`` is kept for callers; the split is automatic."""
    if not partition_by:
        return df
    return df.hint("rebalance", *partition_by)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  spread_by: Sequence[str] = ()) -> None:
    """Full refresh: replace every row of the table, old partitions included, whatever
    overwrite mode the session has; safe to rerun."""
    (_writer(_spread_for_write(df, partition_by, spread_by), partition_by, "overwrite")
     .option("partitionOverwriteMode", "static").parquet(path))


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Partitioned append: adds rows, so a rerun duplicates them."""
    _writer(df, partition_by, "append").parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                       spread_by: Sequence[str] = ()) -> None:
    """Partition overwrite: replace only the partitions present in ``df``;
    creates the table when missing. A dynamic overwrite cannot empty a
    partition that ``df`` does not hold."""
    (_writer(_spread_for_write(df, partition_by, spread_by), partition_by, "overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(path))


def ensure_table(spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: Sequence[str] = ()) -> None:
    """Create an empty typed table when missing; its types govern later writes."""
    if not table_exists(spark, path):
        _writer(spark.createDataFrame([], schema), partition_by, "overwrite").parquet(path)


def touched_values(source: DataFrame, partition_by: Sequence[str]) -> list:
    """Distinct partition values of ``source``: no more than the table has folders."""
    return [tuple(r) for r in source.select(*partition_by).distinct().collect()]


def in_touched_partitions(target: DataFrame, source: DataFrame,
                          partition_by: Sequence[str], values: list | None = None) -> DataFrame:
    """Target rows in the partitions the source touches. Values of a single
    partition column become one filter on the scan; several columns take a
    null-safe semi join. A NULL partition value is matched too, so NULL-key rows
    already stored survive."""
    if len(partition_by) == 1:
        found = [v for v, in (touched_values(source, partition_by) if values is None else values)]
        column = F.col(partition_by[0])
        listed = column.isin([v for v in found if v is not None])
        return target.where(listed | column.isNull() if None in found else listed)
    parts = source.select(*partition_by).distinct()
    cond = None
    for c in partition_by:
        e = target[c].eqNullSafe(parts[c])
        cond = e if cond is None else cond & e
    return target.join(parts, cond, "left_semi")


def read_partitions(spark: SparkSession, path: str, column: str, values: Sequence,
                    schema: T.StructType) -> DataFrame:
    """Stored rows with the given values (numbers or NULL) of the partition column. Only those
    folders are listed, so the cost does not grow with the number of other partitions."""
    names = ",".join("__HIVE_DEFAULT_PARTITION__" if v is None else str(v) for v in values)
    try:
        return (spark.read.option("basePath", path).schema(schema)
                .parquet(f"{path}/{column}={{{names}}}"))
    except AnalysisException:   # none of them is stored yet
        return spark.createDataFrame([], schema)


def stored_partitions(spark: SparkSession, path: str, source: DataFrame,
                      partition_by: Sequence[str], values: list, schema: T.StructType) -> DataFrame:
    """Stored rows in the partitions that the source touches, given its touched values."""
    if len(partition_by) == 1 and isinstance(schema[partition_by[0]].dataType, T.IntegralType):
        return read_partitions(spark, path, partition_by[0], [v for v, in values], schema)
    return in_touched_partitions(read_table(spark, path, schema), source, partition_by, values)


def check_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Reject several source rows for one non-NULL key before touching the target."""
    dup = (source.where(~has_null(keys)).groupBy(*keys).count().where(F.col("count") > 1)
           .limit(1).collect())
    if dup:
        raise DuplicateSourceKeyError(f"several source rows share the key {dup[0].asDict()}")


def upsert(spark: SparkSession, source: DataFrame, path: str, keys: Sequence[str],
           partition_by: Sequence[str], schema: T.StructType | None = None,
           unique_source: bool = True, spread_by: Sequence[str] = (),
           remove: DataFrame | None = None, source_is_materialized: bool = False,
           replayed_by: str | None = None, touched: list | None = None) -> None:
    """Whole-row upsert.

    A stored row whose key equals a source key (``=`` semantics, so a NULL key
    part never matches) is replaced by the source row(s) of that key; other
    source rows are inserted; nothing is deleted. Only the partitions holding
    source rows are read and rewritten. ``unique_source`` rejects several
    source rows for one non-NULL key and leaves the table unchanged; without it
    all source rows of a key replace all stored rows of that key. ``remove``
    lists stored rows (matched on every column, NULL equal to NULL) to drop as
    well, for rows the source supersedes under another key. ``replayed_by``
    names the column that tells deliveries apart: source rows with a NULL key
    part then replace those stored from the same delivery, so loading a delivery
    again adds nothing. ``touched`` hands over the ``touched_values`` of the source
    when the caller has them.
    """
    schema = schema or source.schema
    source = conform(source, schema)
    exists = table_exists(spark, path)
    # A new table reads its source once, unless keys are checked first.
    if not source_is_materialized and (exists or unique_source):
        source = materialize(source)
    if unique_source:
        check_unique_keys(source, keys)
    if not exists:
        replace_table(source, path, partition_by, spread_by)
        return
    if partition_by:
        values = touched_values(source, partition_by) if touched is None else touched
        if values == []:
            return
        target = stored_partitions(spark, path, source, partition_by, values, schema)
    else:
        target = read_table(spark, path, schema)
    source_keys = source.where(~has_null(keys)).select(*keys).distinct()
    kept = target.join(source_keys, list(keys), "left_anti")
    if replayed_by:
        again = source.where(has_null(keys)).select(F.col(replayed_by).alias("_again")).distinct()
        kept = kept.join(again, has_null(keys) & kept[replayed_by].eqNullSafe(again["_again"]),
                         "left_anti")
    if remove is not None:
        gone = conform(remove, schema).alias("r")
        cond = None
        for c in schema.fieldNames():
            e = kept[c].eqNullSafe(gone[c])
            cond = e if cond is None else cond & e
        kept = kept.join(gone, cond, "left_anti")
    combined = conform(kept, schema).unionByName(source)
    if partition_by:
        replace_partitions(combined, path, partition_by, spread_by)
    else:
        _replace_unpartitioned(spark, combined, path)
    if not source_is_materialized:
        release(source)


def _replace_unpartitioned(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Overwriting a path while reading it is not allowed; cut the lineage
    through a checkpoint in the cluster's shared checkpoint folder first."""
    df.checkpoint(eager=True).write.mode("overwrite").parquet(path)


def merge(spark: SparkSession, source: DataFrame, path: str, keys: Sequence[str],
          update_columns: Sequence[str], schema: T.StructType,
          partition_by: Sequence[str] = (), created_column: str | None = None,
          updated_column: str | None = None, now=None, unique_source: bool = True) -> None:
    """Selective merge.

    A stored row matching a source key gets only ``update_columns`` from the
    source plus ``updated_column`` = ``now``; other stored columns (creation
    stamp, names, year) stay. An unmatched source row is inserted with its
    columns, ``created_column`` = ``now`` and the update stamp NULL. Stored rows
    without a match stay. Matching uses presence flags after a full outer join,
    so a NULL key part never matches.
    """
    stamp = F.current_timestamp() if now is None else F.lit(now)
    src = source
    if created_column:
        src = src.withColumn(created_column, stamp)
    if updated_column:
        src = src.withColumn(updated_column, F.lit(None))
    src = conform(src, schema)
    if unique_source:
        check_unique_keys(src, keys)
    ensure_table(spark, path, schema, partition_by)
    if partition_by:
        values = touched_values(src, partition_by)
        if values == []:
            return
        target = stored_partitions(spark, path, src, partition_by, values, schema)
    else:
        target = read_table(spark, path, schema)
    t = target.withColumn("__t", F.lit(True)).alias("t")
    s = src.withColumn("__s", F.lit(True)).alias("s")
    cond = None
    for k in keys:
        e = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = e if cond is None else cond & e
    j = t.join(s, cond, "full_outer")
    matched = F.col("t.__t").isNotNull() & F.col("s.__s").isNotNull()
    only_source = F.col("t.__t").isNull()
    out = []
    for f in schema.fields:
        c = f.name
        if c == updated_column:
            e = (F.when(matched, stamp.cast(f.dataType))
                 .when(only_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")))
        elif c in update_columns:
            e = F.when(matched, F.col(f"s.{c}")).when(only_source, F.col(f"s.{c}")).otherwise(
                F.col(f"t.{c}"))
        else:
            e = F.when(only_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}"))
        out.append(e.cast(f.dataType).alias(c))
    combined = j.select(*out)
    if partition_by:
        replace_partitions(combined, path, partition_by)
    else:
        _replace_unpartitioned(spark, combined, path)


def drop_partitions(spark: SparkSession, table: str, column: str, values: Sequence) -> None:
    """Drop the listed partitions of a catalog table in one statement;
    the values are few (those of one delivery)."""
    if not values:
        return
    specs = ", ".join(f"PARTITION ({column} = {_sql_literal(v)})" for v in values)
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")


def _sql_literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(v)
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def move_last(df: DataFrame, column: str) -> DataFrame:
    """Put one column last, the order a positional insert into a table
    partitioned by that column expects."""
    return df.select(*[c for c in df.columns if c != column], column)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a DataFrame to SQL under a session-scoped name."""
    df.createOrReplaceTempView(name)
    return df


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Name a stored path table in the catalog, picking up its partitions."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    try:
        spark.catalog.recoverPartitions(name)
    except AnalysisException:
        pass
    spark.catalog.refreshTable(name)


def reset_layer(spark: SparkSession, database: str, location: str) -> None:
    """Drop a layer's database and create it anew at a location. The tables that Spark
    manages in it go with their stored data; files of external tables stay."""
    spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame that several later plans reuse, once.

    With a checkpoint folder (the cluster's shared one) the rows are written
    there by columns, which takes a fraction of the room of a checkpoint, and the lineage
    is cut, so a lost executor never recomputes the chain and later plans stay shallow.
    Without one the rows are persisted, which Spark recomputes from lineage if an
    executor goes away."""
    from pitwall.layout import checkpoint_root
    if checkpoint_root(df.sparkSession):
        return store(df, "intermediate")
    return df.persist()


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a table that several later plans read to a fresh run folder and continue from
    the stored copy, so that each plan reads only the columns and rows it needs."""
    from pitwall.layout import run_root
    path = f"{run_root(df.sparkSession, name)}/{name}"
    replace_table(df, path)
    return read_table(df.sparkSession, path, df.schema)


def release(df: DataFrame) -> None:
    """Drop a persisted intermediate once the next one replaces it."""
    if df.is_cached:
        df.unpersist()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store the state of one round of an iterative job and continue from the
    stored copy: a checkpoint in the cluster's checkpoint folder, or else a
    Parquet table in a fresh run folder. Each round then starts from a leaf,
    so plans do not grow with the rounds and a lost executor recomputes at
    most one round."""
    from pitwall.layout import checkpoint_root, run_root
    spark = df.sparkSession
    if checkpoint_root(spark):
        return df.checkpoint(eager=True)
    path = run_root(spark, "state")
    df.write.parquet(path)
    return spark.read.parquet(path)
