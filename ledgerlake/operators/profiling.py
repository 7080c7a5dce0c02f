"""Column profiles, parse failures and approximate statistics.

Per-column profiles unpivot the data into ``(column, value)`` pairs and
aggregate per pair first: Spark combines repeated values map-side, so the
shuffle carries distinct values per task rather than rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import is_number, to_number
from ledgerlake.schemas import TXN_COLUMNS


def _unpivot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, value)`` for every row and column, values kept as text."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(F.inline(pairs))


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return _unpivot(df, columns).groupBy("column", "value").agg(F.count(F.lit(1)).alias("_n"))


def column_profile(df: DataFrame, columns: Sequence[str] = TXN_COLUMNS) -> DataFrame:
    """Per column: NULL count, exact distinct non-NULL count, shortest and longest value in characters."""
    counts = _value_counts(df, columns)
    present = F.col("value").isNotNull()
    return counts.groupBy("column").agg(
        F.coalesce(F.sum(F.when(~present, F.col("_n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.min(F.length("value")).cast("int").alias("min_length"),
        F.max(F.length("value")).cast("int").alias("max_length"),
    )


def uniqueness_profile(df: DataFrame, columns: Sequence[str] = TXN_COLUMNS) -> DataFrame:
    """Per column: non-NULL count and how many non-NULL values repeat (every copy counted)."""
    counts = _value_counts(df, columns)
    present = F.col("value").isNotNull()
    out = counts.groupBy("column").agg(
        F.coalesce(F.sum(F.when(present, F.col("_n"))), F.lit(0)).cast("bigint").alias("non_null_count"),
        F.coalesce(F.sum(F.when(present & (F.col("_n") > 1), F.col("_n"))), F.lit(0)).cast("bigint").alias(
            "unexpected_count"
        ),
    )
    return out.withColumn(
        "unexpected_percent", F.try_divide(F.col("unexpected_count") * F.lit(100.0), F.col("non_null_count"))
    )


NUMERIC_TEXT_COLUMNS = ["timestamp", "amount", "login_frequency", "session_duration", "risk_score"]


def typed_cast_failures(df: DataFrame, columns: Sequence[str] = NUMERIC_TEXT_COLUMNS) -> DataFrame:
    """Per numeric text column: non-NULL values and those that are not plain numbers. One scan."""
    aggs = []
    for c in columns:
        aggs.append(F.count(c).alias(f"_n_{c}"))
        aggs.append(F.count_if(F.col(c).isNotNull() & ~is_number(c)).alias(f"_f_{c}"))
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"_n_{c}").cast("bigint").alias("non_null_count"),
                F.col(f"_f_{c}").cast("bigint").alias("failure_count"),
            )
            for c in columns
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def approx_distinct_by_column(df: DataFrame, columns: Sequence[str] = TXN_COLUMNS, rsd: float = 0.01) -> DataFrame:
    """Per column, a HyperLogLog++ estimate of distinct non-NULL values.

    The data is unpivoted to ``(column, value)`` on the fly and grouped by
    column, so each column keeps one sketch and the shuffle moves one
    sketch per column and task, whatever the row count.
    """
    return (
        _unpivot(df, columns)
        .groupBy("column")
        .agg(F.approx_count_distinct("value", rsd).cast("bigint").alias("approx_distinct"))
    )


def approx_distinct_receivers_by_region(txns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per raw region text: exact rows and an estimate of distinct receivers."""
    return txns.groupBy("location_region").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("receiving_address", rsd).alias("approx_receivers"),
    )


def approx_risk_quantiles_by_region(txns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per raw region text: numeric risk rows and approximate 50th, 90th and 99th percentiles.

    The rank error of ``percentile_approx`` is at most ``n / accuracy``.
    """
    return (
        txns.select("location_region", to_number("risk_score").alias("_r"))
        .where(F.col("_r").isNotNull())
        .groupBy("location_region")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("_r", [0.5, 0.9, 0.99], accuracy).alias("_q"))
        .select(
            "location_region",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01, slack: float = 0.9) -> DataFrame:
    """Values of ``column`` holding at least ``share`` of all rows, with exact counts.

    Two passes, neither shuffling the full key space.  The first finds
    candidates with Spark's frequent-items summary (per-partition counters
    merged into at most ``1 / (share * slack)`` values, with no false
    negatives); the second counts only those candidates, which a bounded
    ``isin`` keeps to a few counters per task.  NULL values are not
    candidates.
    """
    values = df.select(column).where(F.col(column).isNotNull())
    support = share * slack
    found = values.freqItems([column], support).first()[0]
    candidates = [v for v in found if v is not None]
    total = df.agg(F.count(F.lit(1))).scalar()
    if not candidates:
        return values.where(F.lit(False)).select(column, F.lit(0).cast("bigint").alias("est_count"))
    return (
        values.where(F.col(column).isin(candidates))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("est_count"))
        .where(F.col("est_count") >= F.lit(share) * total)
    )


def repeated_rows(df: DataFrame, landing: Sequence[str] = ("source_file", "landed_at")) -> DataFrame:
    """Per landing holding exact copies: rows, distinct rows and repeated rows."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(*landing)
        .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("repeated_count", F.col("row_count") - F.col("distinct_rows"))
        .where(F.col("repeated_count") > 0)
    )
