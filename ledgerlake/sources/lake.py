"""The partitioned Parquet lake: writes that replace only the partitions
they carry, catalog tables over lake folders, sized writes and
the retention filter."""

from __future__ import annotations

import datetime as _dt
import math
from collections.abc import Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import json_width
from ledgerlake.operators.projections import align_to_schema
from ledgerlake.schemas import PARTITION_COLUMN
from ledgerlake.sources.files import CSV_WRITE_OPTIONS, scan_csv, scan_files
from ledgerlake.sources.workspace import checkpoint_root

# Stored size relative to JSON text, per file format and per compression
# codec; anything else counts as 1.0.
FORMAT_FACTORS = {"parquet": 0.2, "csv": 0.3, "avro": 0.1, "json": 0.8}
CODEC_FACTORS = {"snappy": 0.4, "gzip": 0.3}
BLOCK_MB = 256


def write_partitioned(
    df: DataFrame,
    path: str,
    by: str | Sequence[str] = PARTITION_COLUMN,
    mode: str = "overwrite",
    compression: str = "snappy",
    gather: bool = True,
) -> None:
    """Write Parquet partitioned by ``by``, replacing only the partitions present in ``df``.

    The rows of a partition are gathered in as few tasks as their size allows, so that it does not get a file from every
    task.  ``gather=False`` saves that shuffle where all rows are of one partition.

    Dynamic partition overwrite is set on this write alone; partitions the
    run does not carry keep their files, and an empty run changes nothing.
    """
    by = [by] if isinstance(by, str) else list(by)
    (
        (df.hint("rebalance", *by) if gather else df)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .partitionBy(*by)
        .parquet(path)
    )


def read_lake(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned lake folder with an explicit schema, so partition
    values such as ``20240105`` stay text instead of turning into numbers."""
    return spark.read.schema(schema).parquet(path)


def create_lake_table(
    spark: SparkSession,
    table: str,
    path: str,
    schema: T.StructType,
    partition_columns: Sequence[str] = (PARTITION_COLUMN,),
    compression: str = "snappy",
    database_location: str | None = None,
) -> None:
    """Create the database and an external Parquet table over ``path`` if absent.

    Partition columns are declared with the schema's types (text for the
    load date).  ``database_location`` places a new database's own folder;
    by default it goes under the session's warehouse.
    """
    if "." in table:
        where = f" LOCATION '{database_location}'" if database_location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{table.split('.')[0]}`{where}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(f"`{p}`" for p in partition_columns)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet "
        f"OPTIONS (compression '{compression}') PARTITIONED BY ({parts}) LOCATION '{path}'"
    )


def discover_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Register partitions added to the table's folder since it was created and return the table."""
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


@contextmanager
def _session_conf(spark: SparkSession, key: str, value: str):
    """Set a session setting for the duration of a block and restore it afterwards."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def insert_into_table(
    spark: SparkSession, df: DataFrame, table: str, mode: str = "overwrite", files: int | None = None, compression: str = "snappy"
) -> None:
    """Insert into an existing partitioned catalog table, in Parquet files of about 256 MB.

    Each partition gets as many files as the estimate of :func:`size_estimate` suggests, or ``files``.

    Columns are matched to the table by name ignoring case (extras dropped,
    gaps filled with NULL; a missing partition column is an error), because
    ``insertInto`` itself is positional.  Overwrite replaces only partitions
    present in ``df``: ``insertInto`` ignores the per-write option, so the
    session setting is switched to dynamic for this insert and restored.
    Append adds rows without replacing any.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
    target = spark.table(table).schema
    partition_columns = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    aligned, _ = deal_into_files(align_to_schema(df, target, partition_columns), partition_columns, files, compression)
    with _session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        aligned.write.insertInto(table, overwrite=(mode == "overwrite"))


def size_estimate(df: DataFrame, columns: Sequence[str] | None = None, group_by: Sequence[str] = ()) -> DataFrame:
    """Row count, mean compact-JSON width and estimated MB, optionally per group.

    The estimate is ``rows * mean width / 2**20``.  It is one aggregation,
    computed wherever the rows are, with no sample brought to the driver.
    """
    columns = list(columns or df.columns)
    counted = df.groupBy(*group_by) if group_by else df.groupBy()
    return counted.agg(
        F.count(F.lit(1)).alias("row_count"), F.avg(json_width(columns)).alias("mean_json_length")
    ).withColumn("estimated_mb", F.col("row_count") * F.col("mean_json_length") / F.lit(1048576.0))


def file_count_expr(estimated_mb, file_format: str = "parquet", compression: str = "snappy", block_mb: int = BLOCK_MB):
    """Files for an estimate: one up to a block, else the compressed size in blocks (at least one)."""
    factor = FORMAT_FACTORS.get(file_format, 1.0) * CODEC_FACTORS.get(compression, 1.0)
    sized = F.greatest(F.lit(1), F.floor(estimated_mb * F.lit(factor) / F.lit(block_mb))).cast("int")
    return F.when(estimated_mb <= F.lit(block_mb), F.lit(1)).otherwise(sized)


def file_count(estimated_mb: float, file_format: str = "parquet", compression: str = "snappy", block_mb: int = BLOCK_MB) -> int:
    """The same rule as :func:`file_count_expr` on a driver-side number."""
    if estimated_mb <= block_mb:
        return 1
    factor = FORMAT_FACTORS.get(file_format, 1.0) * CODEC_FACTORS.get(compression, 1.0)
    return max(1, math.floor(estimated_mb * factor / block_mb))


def stored_mb(estimated_mb, file_format: str = "parquet", compression: str = "snappy"):
    """What an estimate in MB of JSON text takes up as files of a format and codec; for a number or a Column."""
    return estimated_mb * FORMAT_FACTORS.get(file_format, 1.0) * CODEC_FACTORS.get(compression, 1.0)


def write_sized(
    df: DataFrame, path: str, files: int | None = None, compression: str = "snappy", mode: str = "overwrite", file_format: str = "parquet"
) -> DataFrame:
    """Write ``df`` as Parquet, CSV or JSON files of about 256 MB each, sized from its JSON width, format and codec.

    ``files`` overrides the estimate.  Returns the one-row estimate
    ``(row_count, mean_json_length, estimated_mb, file_count)``.  Empty
    input writes nothing.  The estimate is one small aggregation whose
    single row comes to the driver to pick the partition count.

    :func:`read_sized` gives every value back unchanged.  As CSV, a row of one column that is NULL can't be told from an empty line.
    """
    row = size_estimate(df).first()
    rows = row["row_count"]
    if rows:
        n = files if files is not None else file_count(row["estimated_mb"], file_format, compression)
        writer = df.repartition(n).write.mode(mode).format(file_format).options(**(CSV_WRITE_OPTIONS if file_format == "csv" else {}))
        writer.option("compression", compression).save(path)
    else:
        n = None
    return df.sparkSession.createDataFrame(
        [(rows, row["mean_json_length"], row["estimated_mb"], n)],
        "row_count bigint, mean_json_length double, estimated_mb double, file_count int",
    )


def read_sized(spark: SparkSession, path: str, schema: T.StructType, file_format: str = "parquet") -> DataFrame:
    """Read what :func:`write_sized` wrote; nothing written gives no rows."""
    if file_format == "csv":
        return scan_csv(spark, path, schema).rows.select(*schema.names)
    return scan_files(spark, path, file_format, schema)


def deal_into_files(rows: DataFrame, by: Sequence[str], files: int | None = None, compression: str = "snappy") -> tuple[DataFrame, DataFrame]:
    """Rows dealt over tasks so that a write partitioned by ``by`` gives each partition its number of files.

    That number is ``files``, or follows the estimate of :func:`size_estimate`.  A row goes to one of its partition's files by a hash of
    all its columns.  Also returns the plan, ``(*by, row_count, mean_json_length, estimated_mb, file_count)`` per partition.
    """
    checkpoint_root(rows.sparkSession)
    by = list(by)
    count = F.lit(files).cast("int") if files is not None else file_count_expr(F.col("estimated_mb"), "parquet", compression)
    sizes = size_estimate(rows, rows.columns, by).withColumn("file_count", count)
    # One row per partition, each with a folder of its own, so one ordered window and a broadcast are small.
    before = Window.orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    plan = sizes.withColumn("_first", F.coalesce(F.sum("file_count").over(before), F.lit(0))).checkpoint()
    total = plan.agg(F.sum("file_count")).first()[0]
    if not total:
        return rows, plan.drop("_first")
    mine = plan.select(*(F.col(c).alias(f"_{c}") for c in by), "file_count", "_first")
    same = reduce(and_, (rows[c].eqNullSafe(mine[f"_{c}"]) for c in by))
    slot = F.pmod(F.xxhash64(*rows.columns), F.col("file_count")) + F.col("_first")
    dealt = rows.join(F.broadcast(mine), same).withColumn("_slot", slot.cast("int")).repartitionById(int(total), "_slot")
    return dealt.select(*rows.columns), plan.drop("_first")


def retain_recent(lake: DataFrame, as_of: _dt.date | str, days: int = 30, by: str = PARTITION_COLUMN) -> DataFrame:
    """Rows whose ``yyyyMMdd`` partition is after ``as_of - days``; nothing is deleted.

    The cutoff is a literal compared with the bare partition column, so a
    partitioned scan prunes the older partitions instead of reading them.
    """
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    cutoff = (as_of - _dt.timedelta(days=days)).strftime("%Y%m%d")
    return lake.where(F.col(by) > F.lit(cutoff))


def partition_row_counts(table: DataFrame, by: str = PARTITION_COLUMN) -> DataFrame:
    """Rows per partition value of a lake table (answered from the partition column alone)."""
    return table.groupBy(by).agg(F.count(F.lit(1)).alias("row_count"))
