"""Running aggregates over the landing stream.

Each is a streaming aggregation whose state lives in the checkpoint, run in
update mode: a micro-batch emits only the groups it changed, the sink keeps
them under the batch id, and the current result is, per group, the row of
the latest batch.  Earlier rows are merged away now and then.  Nothing is dropped for arriving late except in
:func:`hourly_sale_totals_with_watermark`, which exists to finalise windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions import event_seconds, seconds_to_ntz, to_number
from ledgerlake.operators.quality import Rule, violation_counts, violation_rows
from ledgerlake.streaming.sinks import RunningResult, latest_per_key, start


def _hourly_totals(path: str) -> RunningResult:
    schema = T.StructType.fromDDL("window_start timestamp_ntz, sale_count long, total_amount double")
    return RunningResult(path, schema, lambda rows: latest_per_key(rows, ["window_start"]))


def _region_risks(path: str) -> RunningResult:
    schema = T.StructType.fromDDL("location_region string, row_count long, avg_risk_score double")
    return RunningResult(path, schema, lambda rows: latest_per_key(rows, ["location_region"]))


def _violations(path: str, rules: Sequence[Rule]) -> RunningResult:
    counters = ["_rows", *(f"_u{i}" for i in range(sum(r.is_row_rule for r in rules)))]
    schema = T.StructType([T.StructField("_k", T.IntegerType()), *(T.StructField(c, T.LongType()) for c in counters)])
    return RunningResult(path, schema, lambda rows: latest_per_key(rows, ["_k"]))


def _hourly_sales(stream: DataFrame) -> DataFrame:
    secs = event_seconds("timestamp")
    return stream.where(F.col("transaction_type") == F.lit("sale")).select(
        secs.alias("_s"), to_number("amount").alias("_a")
    ).where(F.col("_s").isNotNull())


def hourly_sale_totals(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Sales per whole UTC hour of event time, every row counted however late."""
    rows = _hourly_sales(stream)
    hour = seconds_to_ntz(F.floor(F.col("_s") / 3600) * 3600).alias("window_start")
    agg = rows.groupBy(hour).agg(F.count(F.lit(1)).alias("sale_count"), F.sum("_a").alias("total_amount"))
    return start(agg, _hourly_totals(sink).add, checkpoint, output_mode="update", available_now=available_now)


def hourly_sale_totals_result(spark: SparkSession, sink: str) -> DataFrame:
    return _hourly_totals(sink).current(spark).select(
        "window_start",
        F.timestamp_add("HOUR", F.lit(1), F.col("window_start")).alias("window_end"),
        "sale_count",
        "total_amount",
    )


def hourly_sale_totals_with_watermark(
    stream: DataFrame, sink: str, checkpoint: str, delay: str = "6 hours", available_now: bool = True
) -> StreamingQuery:
    """Hourly sale counts finalised by an event-time watermark.

    A window is written once, when the watermark (latest event time seen
    minus ``delay``) passes its end; rows for windows already finalised are
    dropped as too late.  Events dated over a day after they landed come from a wrong
    clock and are left out: one of them would close every window up to its date.
    The file sink is exactly-once through its own log.
    """
    latest = F.col("landed_at") + F.expr("INTERVAL 1 DAY")
    rows = _hourly_sales(stream.where(seconds_to_ntz(event_seconds("timestamp")) <= latest)).withColumn("_t", F.timestamp_seconds("_s"))
    agg = (
        rows.withWatermark("_t", delay)
        .groupBy(F.window("_t", "1 hour"))
        .agg(F.count(F.lit(1)).alias("sale_count"), F.sum("_a").alias("total_amount"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "sale_count",
            "total_amount",
        )
    )
    writer = agg.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(sink)


def region_risk(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running row count and mean numeric risk score per raw region text."""
    agg = stream.groupBy("location_region").agg(
        F.count(F.lit(1)).alias("row_count"), F.avg(to_number("risk_score")).alias("avg_risk_score")
    )
    return start(agg, _region_risks(sink).add, checkpoint, output_mode="update", available_now=available_now)


def region_risk_result(spark: SparkSession, sink: str) -> DataFrame:
    risks = _region_risks(sink).current(spark).select("location_region", "row_count", "avg_risk_score")
    return risks.orderBy(F.col("avg_risk_score").desc_nulls_last(), F.col("location_region").asc_nulls_last())


def quality_counts(
    stream: DataFrame, rules: Sequence[Rule], sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running totals of row-rule violations: one global aggregation whose state is a few counters."""
    agg = violation_counts(stream, rules).withColumn("_k", F.lit(0))
    return start(agg, _violations(sink, rules).add, checkpoint, output_mode="update", available_now=available_now)


def quality_counts_result(spark: SparkSession, sink: str, rules: Sequence[Rule]) -> DataFrame:
    return violation_rows(_violations(sink, rules).current(spark), rules)
