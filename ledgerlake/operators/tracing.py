"""Following money from wallet to wallet in the order of time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import normal_address, row_key, strip
from ledgerlake.functions.columns import event_seconds, seconds_to_ntz
from ledgerlake.operators.graph import kept_by_source
from ledgerlake.schemas import TXN_COLUMNS
from ledgerlake.sources.workspace import checkpoint_root


def _first_arrivals(transfers: DataFrame) -> DataFrame:
    """``(wallet, since)``: when tainted money first reached each wallet, from ``(src, dst, at, n, bad)``.

    Each round follows only wallets that it was found to reach earlier than known before, and of their transfers only
    those that this newly taints.  So there are as many rounds as transfers on the longest of the first ways.
    """
    reached = transfers.where("bad > 0").groupBy(F.col("dst").alias("wallet")).agg(F.min("at").alias("since")).checkpoint()
    news = reached.withColumn("known", F.lit(None).cast("bigint"))
    kept = kept_by_source(transfers.select("src", "dst", "at"))
    while not news.isEmpty():
        newly = (F.col("at") > F.col("since")) & (F.col("known").isNull() | (F.col("at") <= F.col("known")))
        passed = kept.join(news, kept["src"] == news["wallet"]).where(newly).groupBy("dst").agg(F.min("at").alias("at"))
        merged = reached.join(passed, reached["wallet"] == passed["dst"], "full_outer").select(
            F.coalesce("wallet", "dst").alias("wallet"), F.least("since", "at").alias("since"), F.col("since").alias("known")
        ).checkpoint()
        reached = merged.select("wallet", "since")
        news = merged.where(F.col("known").isNull() | (F.col("since") < F.col("known")))
    kept.unpersist()
    return reached


def trace_tainted_funds(txns: DataFrame, tainted_types: Sequence[str] = ("scam", "phishing")) -> DataFrame:
    """Wallets that money of the given transaction types could have reached, and how much of their inflow it touches.

    ``(address, first_tainted_at, tainted_count, received_count)`` per receiver of a tainted transfer: one of those types, or one
    sent after its sender had received a tainted transfer in an earlier second.  Rows equal in all data
    columns are one transfer; those without both addresses or an event time don't count.
    """
    checkpoint_root(txns.sparkSession)
    rows = txns.select(
        normal_address("sending_address").alias("src"), normal_address("receiving_address").alias("dst"), event_seconds("timestamp").alias("at"),
        F.coalesce(F.lower(strip("transaction_type")).isin(*tainted_types), F.lit(False)).alias("bad"), row_key(*TXN_COLUMNS).alias("row"),
    ).dropna()
    # Equal rows have the same wallets and time, so one shuffle by these finds and counts them.
    transfers = rows.repartition("src", "dst", "at").distinct().groupBy("src", "dst", "at").agg(F.count(F.lit(1)).alias("n"), F.count_if("bad").alias("bad")).checkpoint()
    arrivals = _first_arrivals(transfers)
    # Both sides were written, so adaptive execution can split the transfers of a busy sender.
    sent = transfers.join(arrivals, transfers["src"] == arrivals["wallet"], "left")
    touched = F.when(F.col("at") > F.col("since"), F.col("n")).otherwise(F.col("bad"))
    return sent.groupBy(F.col("dst").alias("address")).agg(
        seconds_to_ntz(F.min(F.when(touched > 0, F.col("at")))).alias("first_tainted_at"), F.sum(touched).alias("tainted_count"), F.sum("n").alias("received_count")
    ).where("tainted_count > 0")
