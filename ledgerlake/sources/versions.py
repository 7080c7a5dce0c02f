"""A lake whose partitions are replaced safely: readers see all old rows or all new ones.

New rows are written to a version folder of their own, next to what readers use.  A
small log says which version holds each partition, and one file added to it switches
all replaced partitions at once.  A run that stops before leaves the old
rows in use and its version folder unread.  One run at a time may write to a lake.
Replaced versions stay on disk until their owner deletes them.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import row_key
from ledgerlake.schemas import PARTITION_COLUMN
from ledgerlake.sources.files import scan_files
from ledgerlake.sources.lake import deal_into_files
from ledgerlake.sources.workspace import checkpoint_root

#: Up to this many repeated rows are sent to every executor, some 100 bytes each; with more, the lake's rows are shuffled.
BROADCAST_ROWS = 4_000_000

_LOG = "number long, version string, part string"


def _log(spark: SparkSession, path: str) -> DataFrame:
    return scan_files(spark, f"{path}/log", "json", _LOG)


def _held(spark: SparkSession, path: str) -> dict[str, list[str | None]]:
    """The partitions that readers find in each version: a row for each partition, not for its rows."""
    latest = _log(spark, path).groupBy("part").agg(F.max_by("version", "number").alias("version")).collect()
    held = defaultdict(list)
    for row in latest:
        held[row["version"]].append(row["part"])
    return held


def read_current(spark: SparkSession, path: str, schema: T.StructType, by: str = PARTITION_COLUMN) -> DataFrame:
    """The rows in use, read with an explicit schema.  A lake without any gives no rows.

    The partitions are fixed when this is called, so a later switch does not change what the result holds.
    """
    rows = _rows_in_use(spark, path, schema, by)
    return spark.createDataFrame([], schema) if rows is None else rows.select(*schema.names)


def _rows_in_use(spark: SparkSession, path: str, schema: T.StructType, by: str) -> DataFrame | None:
    """The rows in use, as a scan that still knows their files; None without any."""
    held = _held(spark, path)
    if not held:
        return None
    within = T.StructType([*schema.fields, T.StructField("version", T.StringType())])
    in_use = (
        (F.col("version") == version) & reduce(or_, ([F.col(by).isNull()] if None in parts else []) + [F.col(by).isin([p for p in parts if p is not None])])
        for version, parts in held.items()
    )
    return spark.read.schema(within).parquet(f"{path}/rows").where(reduce(or_, in_use))


def stage(df: DataFrame, path: str, by: str = PARTITION_COLUMN, compression: str = "snappy") -> str:
    """Write rows to a new version that no reader uses yet, and return its name."""
    version = uuid.uuid4().hex
    df.write.option("compression", compression).partitionBy(by).parquet(f"{path}/rows/version={version}")
    return version


def switch(spark: SparkSession, path: str, version: str, by: str = PARTITION_COLUMN) -> None:
    """Let readers use a staged version for all partitions that it holds."""
    number = (_log(spark, path).agg(F.max("number")).first()[0] or 0) + 1
    parts = scan_files(spark, f"{path}/rows/version={version}", "parquet", f"{by} string").select(F.col(by).alias("part")).distinct()
    entry = parts.select(F.lit(number).cast("long").alias("number"), F.lit(version).alias("version"), "part")
    entry.coalesce(1).write.mode("append").json(f"{path}/log")  # one file, which appears whole or not at all


def replace_partitions(df: DataFrame, path: str, by: str = PARTITION_COLUMN) -> None:
    """Replace the partitions present in ``df``, all at once; others stay.  No rows change nothing."""
    switch(df.sparkSession, path, stage(df, path, by), by)


def drop_repeats(spark: SparkSession, path: str, schema: T.StructType, by: str = PARTITION_COLUMN) -> str | None:
    """Stage the distinct rows of every partition that holds repeated ones; returns the version to switch to.

    NULLs count as equal.  Copies in different partitions stay.  Without repeats nothing is written and the result is None.

    The text of a row is represented by 16 bytes of its SHA-256, so its columns are not shuffled.  Of equal rows, one stays where it is.
    """
    rows = _rows_in_use(spark, path, schema, by)
    if rows is None:
        return None
    checkpoint_root(spark)
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    keys = ["_text", *(n for n in schema.names if n not in texts)]
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    rows = rows.select(*schema.names, (row_key(*texts) if texts else F.lit(None)).alias("_text"), place.alias("_place"))
    groups = rows.groupBy(*{by: None, **dict.fromkeys(keys)}).agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_kept"))
    repeated = groups.where("_n > 1").select(F.col(by).alias("_part"), *(F.col(k).alias(f"_of_{k}") for k in keys), "_kept").checkpoint()
    faulty = dict(map(tuple, repeated.groupBy("_part").count().collect()))
    if not faulty:
        return None
    chosen = F.col(by).isin([p for p in faulty if p is not None]) | (F.col(by).isNull() if None in faulty else F.lit(False))
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys))
    known = F.broadcast(repeated) if sum(faulty.values()) <= BROADCAST_ROWS else repeated
    kept = rows.where(chosen).join(known, same, "left").where(F.col("_kept").isNull() | (F.col("_kept") == F.col("_place")))
    return stage(kept.select(*schema.names), path, by)


def compact_partitions(
    spark: SparkSession, path: str, schema: T.StructType, by: str = PARTITION_COLUMN, partitions: Sequence[str] | None = None, compression: str = "snappy"
) -> DataFrame:
    """Rewrite partitions, all by default, into Parquet files of about 256 MB, and switch readers to them.

    Returns ``(by, row_count, estimated_mb, file_count)`` per partition rewritten.
    """
    rows = read_current(spark, path, schema, by)
    if partitions is not None:
        rows = rows.where(F.col(by).isin(list(partitions)))
    dealt, plan = deal_into_files(rows, [by], compression=compression)
    switch(spark, path, stage(dealt, path, by, compression), by)
    return plan.select(by, F.col("row_count").cast("bigint"), "estimated_mb", F.col("file_count").cast("int"))
