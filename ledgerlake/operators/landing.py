"""Bookkeeping of the landing area: notifications, file landings and repeats.

A *landing* is one arrival of a file: a distinct ``(source_file,
landed_at)`` pair.  A file can land again under the same key days later;
its rows then repeat with a later ``landed_at``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import normal_address, strip
from ledgerlake.functions.columns import MAX_EVENT_SECONDS, digits_seconds, epoch_ntz
from ledgerlake.operators.projections import typed_value
from ledgerlake.schemas import TXN_COLUMNS, TYPED_COLUMNS

CREATED = "ObjectCreated:Put"
EXPIRED = "LifecycleExpiration:Delete"


def file_arrivals(events: DataFrame) -> DataFrame:
    """One row per object with a creation notice, delivery repeats removed.

    Repeated deliveries share ``event_id`` and are identical, so min, max
    and distinct counts are unaffected by them and one aggregation suffices.
    """
    created = F.col("event_name") == F.lit(CREATED)
    expired = F.col("event_name") == F.lit(EXPIRED)
    latest = F.max(F.when(created, F.struct("event_time", "event_id", "size_bytes")))
    return (
        events.groupBy("object_key")
        .agg(
            F.min(F.when(created, F.col("event_time"))).alias("first_created_at"),
            F.count_distinct(F.when(created, F.col("event_id"))).alias("creation_count"),
            latest["size_bytes"].alias("last_size_bytes"),
            F.min(F.when(expired, F.col("event_time"))).alias("expired_at"),
        )
        .where(F.col("creation_count") > 0)
    )


def landing_reconciliation(events: DataFrame, txns: DataFrame) -> DataFrame:
    """Per key in either feed: creation notices, landed rows and a status.

    Both sides are reduced to one row per key before the full outer join.
    """
    notices = (
        events.where(F.col("event_name") == F.lit(CREATED))
        .groupBy("object_key")
        .agg(F.count_distinct("event_id").alias("notice_count"))
    )
    rows = txns.groupBy(F.col("source_file").alias("object_key")).agg(F.count(F.lit(1)).alias("row_count"))
    joined = notices.join(rows, "object_key", "full_outer").select(
        "object_key",
        F.coalesce("notice_count", F.lit(0)).cast("bigint").alias("notice_count"),
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
    )
    status = (
        F.when(F.col("notice_count") == 0, F.lit("no_notice"))
        .when(F.col("row_count") == 0, F.lit("no_rows"))
        .otherwise(F.lit("ok"))
    )
    return joined.withColumn("status", status)


def file_row_counts(txns: DataFrame) -> DataFrame:
    """Rows per landing, numbered per key in landing order so re-landings stand out."""
    landings = txns.groupBy("source_file", "landed_at").agg(F.count(F.lit(1)).alias("row_count"))
    number = F.row_number().over(Window.partitionBy("source_file").orderBy("landed_at"))
    return landings.withColumn("landing_number", number.cast("int")).withColumn(
        "is_relanding", F.col("landing_number") > 1
    )


def dedupe_transactions(txns: DataFrame) -> DataFrame:
    """One row per distinct 13-column record with its first landing time and copy count.

    NULLs compare equal, as grouping treats them.
    """
    return txns.groupBy(*TXN_COLUMNS).agg(
        F.min("landed_at").alias("first_landed_at"), F.count(F.lit(1)).alias("copies")
    )


def event_time(c: str) -> Column:
    """The time that digits stand for, as milliseconds if there are 13 of them, else as seconds; NULL for other text and after year 9999."""
    number = digits_seconds(c)
    in_ms = F.length(strip(c)) == 13
    seconds = F.when(~in_ms & (number <= MAX_EVENT_SECONDS), F.timestamp_add("SECOND", number, epoch_ntz()))
    return F.when(in_ms, F.timestamp_add("MILLISECOND", number, epoch_ntz())).otherwise(seconds)


def _one_of(c: str, values: Sequence[str]) -> Column:
    """The value that equals the trimmed text ignoring case, else NULL."""
    text = F.lower(strip(c))
    return F.coalesce(*(F.when(text == F.lower(F.lit(v)), F.lit(v)) for v in values), F.lit(None).cast("string"))


def standardize_transactions(txns: DataFrame, value_sets: Mapping[str, Sequence[str]]) -> DataFrame:
    """One typed row per transaction record, however its text was written and however often it landed.

    ``value_sets`` has the accepted spellings of category columns; text that matches none becomes NULL,
    as do numbers and times that can't be read.  ``first_landed_at`` is the earliest landing of the merged rows.
    """
    typed = {c: typed_value(c, kind) for c, kind in TYPED_COLUMNS.items()}
    known = {
        **{c: _one_of(c, values) for c, values in value_sets.items()},
        **typed,
        **{c: normal_address(c) for c in ("sending_address", "receiving_address")},
        "timestamp": event_time("timestamp"),
        "ip_prefix": F.nullif(strip("ip_prefix"), F.lit("")),
    }
    names = {"timestamp": "event_time"}
    rows = txns.select(*(known.get(c, F.col(c)).alias(names.get(c, c)) for c in TXN_COLUMNS), "landed_at")
    return rows.groupBy(*(names.get(c, c) for c in TXN_COLUMNS)).agg(F.min("landed_at").alias("first_landed_at"))
