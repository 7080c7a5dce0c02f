"""Analytics over landed transactions.

Inputs are DataFrames with the thirteen text data columns (and, where
noted, ``landed_at``).  Text is never trimmed or re-cased unless a function
says so: case and space variants of a category are separate groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import (
    digits_seconds,
    epoch_day,
    event_seconds,
    normal_address,
    ntz_to_seconds,
    to_number,
    strip,
)
from ledgerlake.operators.projections import filter_by_type
from ledgerlake.operators.ranking import order_fields, pick_per_key, sort_desc, top_k


def _latest_order(numeric: bool) -> tuple[list[Column], bool]:
    """Order struct that ranks a receiver's rows, latest first.

    Numeric: largest timestamp number (non-numbers oldest), then largest
    amount number (non-numbers last), then amount text and timestamp text
    ascending with NULL last.  Lexical: greatest timestamp text, then
    greatest amount text, NULL below every text.
    """
    if numeric:
        spec = [
            (F.col("_tn"), True, True),
            (F.col("_an"), True, True),
            (F.col("amount"), False, True),
            (F.col("timestamp"), False, True),
        ]
        return order_fields(spec), False
    return [F.col("timestamp").alias("_v0"), F.col("amount").alias("_v1")], True


def latest_sale_per_receiver(txns: DataFrame, numeric: bool = True, sale_type: str = "sale") -> DataFrame:
    """Each receiver's most recent sale, NULL receiver being one group.

    The type filter runs first, so a later transfer never hides a sale.
    Output: ``receiving_address, timestamp, amount`` as input text.
    """
    # Parse once; the order struct refers to the parsed values several times.
    sales = filter_by_type(txns, sale_type).select(
        "receiving_address",
        "timestamp",
        "amount",
        to_number("timestamp").alias("_tn"),
        to_number("amount").alias("_an"),
    )
    order, largest = _latest_order(numeric)
    return pick_per_key(sales, ["receiving_address"], order, ["timestamp", "amount"], largest=largest)


def top_latest_sales(txns: DataFrame, k: int = 3, order: str = "numeric") -> DataFrame:
    """Among each receiver's latest sale, the ``k`` with the largest amounts.

    ``order="numeric"`` compares timestamps and amounts as numbers, with
    non-numbers last; ``order="lexical"`` compares the raw text.  Ties go to
    the smaller receiving address, NULL last.
    """
    if order not in ("numeric", "lexical"):
        raise ValueError("order must be 'numeric' or 'lexical'")
    numeric = order == "numeric"
    latest = latest_sale_per_receiver(txns, numeric=numeric)
    amount_key = to_number("amount") if numeric else F.col("amount")
    return top_k(
        latest,
        [amount_key.desc_nulls_last(), F.col("receiving_address").asc_nulls_last()],
        k,
        ["receiving_address", "amount", "timestamp"],
    )


def region_risk_ranking(txns: DataFrame) -> DataFrame:
    """Mean numeric risk score per raw region text, highest first, NULL last."""
    agg = txns.groupBy("location_region").agg(F.avg(to_number("risk_score")).alias("avg_risk_score"))
    return sort_desc(agg, "avg_risk_score", "location_region")


def region_risk_by_type(txns: DataFrame) -> DataFrame:
    """Row count and mean numeric risk score per (region, transaction type)."""
    return txns.groupBy("location_region", "transaction_type").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg(to_number("risk_score")).alias("avg_risk_score"),
    )


def anomaly_mix_by_region(txns: DataFrame) -> DataFrame:
    """Rows per (region, anomaly label) and each label's share of its region.

    The share's denominator is a window over the already aggregated pairs,
    so it moves a handful of rows per region, not the data.
    """
    pairs = txns.groupBy("location_region", "anomaly").agg(F.count(F.lit(1)).alias("row_count"))
    region_total = F.sum("row_count").over(Window.partitionBy("location_region"))
    return pairs.withColumn("share", F.col("row_count") / region_total)


def top_receivers_by_sale_volume(txns: DataFrame, k: int = 10, sale_type: str = "sale") -> DataFrame:
    """The ``k`` receivers with the largest total numeric sale amount."""
    per_receiver = (
        filter_by_type(txns, sale_type)
        .where(F.col("receiving_address").isNotNull())
        .groupBy("receiving_address")
        .agg(F.count(F.lit(1)).alias("sale_count"), F.sum(to_number("amount")).alias("total_amount"))
    )
    return top_k(
        per_receiver,
        [F.col("total_amount").desc_nulls_last(), F.col("receiving_address").asc_nulls_last()],
        k,
    )


def daily_sale_volume(txns: DataFrame, sale_type: str = "sale") -> DataFrame:
    """Sales per UTC event day: count and total numeric amount."""
    secs = event_seconds("timestamp")
    return (
        filter_by_type(txns, sale_type)
        .select(secs.alias("_s"), to_number("amount").alias("_a"))
        .where(F.col("_s").isNotNull())
        .groupBy(epoch_day(F.col("_s")).alias("sale_day"))
        .agg(F.count(F.lit(1)).alias("sale_count"), F.sum("_a").alias("total_amount"))
    )


def late_arrivals_report(txns: DataFrame, late_after_seconds: int = 86400) -> DataFrame:
    """Per UTC landing day: rows, rows landed more than a day after their event, and the largest lag."""
    lag = ntz_to_seconds("landed_at") - digits_seconds("timestamp")
    return (
        txns.select(F.to_date("landed_at").alias("landing_day"), lag.alias("_lag"))
        .groupBy("landing_day")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("_lag") > F.lit(late_after_seconds)).alias("late_count"),
            F.max("_lag").alias("max_lag_seconds"),
        )
    )


def address_variants(txns: DataFrame) -> DataFrame:
    """Normal forms (trimmed, lower-cased) written as two or more raw texts.

    Both address columns are pooled.  The first aggregation collapses raw
    texts map-side, so the hot exchange wallet contributes one row per map
    task and raw form to the shuffle.
    """
    pooled = txns.select(
        F.explode(F.array(F.col("sending_address"), F.col("receiving_address"))).alias("raw")
    ).where(F.col("raw").isNotNull())
    per_raw = pooled.groupBy(F.lower(strip("raw")).alias("normal_address"), "raw").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        per_raw.groupBy("normal_address")
        .agg(F.count(F.lit(1)).alias("variant_count"), F.sum("_n").alias("occurrences"))
        .where(F.col("variant_count") >= 2)
    )


def sender_activity_summary(txns: DataFrame) -> DataFrame:
    """Per sender normal form: rows, distinct receivers, numeric total, first and last event second.

    Two-level aggregation: (sender, receiver) first, then sender, which
    counts distinct receivers without a per-sender set and keeps skewed
    senders combined map-side.
    """
    base = txns.select(
        normal_address("sending_address").alias("sender"),
        normal_address("receiving_address").alias("_r"),
        to_number("amount").alias("_a"),
        digits_seconds("timestamp").alias("_t"),
    ).where(F.col("sender").isNotNull())
    pairs = base.groupBy("sender", "_r").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_a").alias("_a"),
        F.min("_t").alias("_lo"),
        F.max("_t").alias("_hi"),
    )
    return pairs.groupBy("sender").agg(
        F.sum("_n").alias("row_count"),
        F.count("_r").alias("distinct_receivers"),
        F.sum("_a").alias("total_amount"),
        F.min("_lo").alias("first_ts"),
        F.max("_hi").alias("last_ts"),
    )
