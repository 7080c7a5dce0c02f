"""What was known about a transaction before it happened, and about a day's sales before all files arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import normal_address, row_key, to_number
from ledgerlake.functions.columns import epoch_day, event_seconds, seconds_to_ntz
from ledgerlake.schemas import TXN_COLUMNS

DAY = 86_400


def _add(a: Column, b: Column) -> Column:
    """Sum of two totals, either of which may be NULL for having nothing to add."""
    return F.coalesce(a + b, a, b)


def _in_days(txns: DataFrame) -> DataFrame:
    """Every transaction once on its own day, and what other rows of its ``wallet`` and ``day`` tell about its past.

    Rows with a ``sender`` are transactions of that day.  Rows with ``to`` tell that the wallet's first transfer to that receiver
    was ``at`` that second.  The others are transactions of the day before.  Senders and receivers are told apart by 16 bytes.
    """
    rows = txns.select(
        normal_address("sending_address").alias("sender"), event_seconds("timestamp").alias("at"), normal_address("receiving_address").alias("receiver"),
        "receiving_address", "transaction_type", "amount", "anomaly", row_key(*TXN_COLUMNS).alias("row"),
    ).dropna(subset=["sender", "at"]).withColumn("wallet", row_key("sender"))
    day = F.floor(F.col("at") / DAY)
    placed = rows.select("*", F.explode(F.array(day, day + 1)).alias("day"))
    only_today = (F.when(F.col("day") == day, F.col(c)).alias(c) for c in ("sender", "receiving_address", "transaction_type", "anomaly"))
    placed = placed.select("wallet", "day", "at", "row", "amount", *only_today)
    firsts = rows.where(F.col("receiver").isNotNull()).groupBy("wallet", row_key("receiver").alias("to")).agg(F.min("at").alias("at")).withColumn("day", day)
    # Equal rows have the same wallet and day, so this one shuffle serves all that is done within a day.  Neither is ever
    # null, but a join by them would else filter one of its sides below the shuffle, which then ran twice.
    return placed.unionByName(firsts, allowMissingColumns=True).where("wallet IS NOT NULL AND day IS NOT NULL").repartition("wallet", "day").distinct()


def history_features(txns: DataFrame) -> DataFrame:
    """Every transaction with what its sender had done in earlier seconds, as features of a fraud model.

    Rows equal in all data columns are one transaction; those without a sender or an event time are left out.
    ``prior_count`` and ``seconds_since_last`` look at the whole past, ``count_1d`` and ``amount_1d`` at the last 86,400 seconds.
    ``new_receiver`` tells whether the sender had never sent there, NULL without a receiver.
    Nothing of the same second or later is used, so a model learns only from what it will have when it judges.

    The day before a moment is its own calendar day up to it, and the day before that from the same time of day on.
    Both are running totals, so each day of a busy sender is sorted by itself and nothing is subtracted.
    """
    own, first = F.col("sender").isNotNull(), F.col("to").isNotNull()
    rows = _in_days(txns)
    past = Window.partitionBy("wallet").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # a row for each day
    days = rows.groupBy("wallet", "day").agg(F.count_if(own).alias("n"), F.max(F.when(own, F.col("at"))).alias("at")).where("n > 0")
    days = days.select("wallet", "day", F.sum("n").over(past).alias("before"), F.max("at").over(past).alias("last_day"))
    within = rows.withColumn("receiver", normal_address("receiving_address")).withColumn("to", F.when(first, F.col("to")).when(F.col("receiver").isNotNull(), row_key("receiver")))
    within = within.select("*", F.when(~own, F.when(F.col("to").isNull(), 1)).alias("from_yesterday"), (F.col("at") % DAY).alias("time"), to_number("amount").alias("value"))
    yesterdays = F.col("from_yesterday") == 1
    same_receiver = Window.partitionBy("wallet", "day", "to")
    earlier = Window.partitionBy("wallet", "day").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    yesterday = Window.partitionBy("wallet", "day").orderBy(F.desc("time")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = within.select(
        "*",
        F.max(F.when(~own, F.col("at"))).over(same_receiver).alias("first"),
        F.sum(F.when(own, 1)).over(earlier).alias("today"),
        F.max(F.when(own, F.col("at"))).over(earlier).alias("last"),
        _add(F.sum(F.when(own, F.col("value"))).over(earlier), F.sum(F.when(yesterdays, F.col("value"))).over(yesterday)).alias("amount_1d"),
        F.sum("from_yesterday").over(yesterday).alias("yesterday"),
    ).where(own)
    return known.join(days, ["wallet", "day"]).select(
        "sender", seconds_to_ntz(F.col("at")).alias("event_time"), "receiving_address", "transaction_type", "amount", "anomaly",
        F.coalesce(_add(F.col("before"), F.col("today")), F.lit(0)).alias("prior_count"),
        (F.col("at") - F.coalesce("last", "last_day")).alias("seconds_since_last"),
        F.coalesce(_add(F.col("yesterday"), F.col("today")), F.lit(0)).alias("count_1d"),
        "amount_1d",
        F.when(F.col("to").isNotNull(), F.coalesce(F.col("first") == F.col("at"), F.lit(False))).alias("new_receiver"),
    )


def sale_total_revisions(txns: DataFrame) -> DataFrame:
    """Each day's sale totals as they stood whenever files had added to them.

    ``(sale_day, known_on, revision, sale_count, total_amount)``: a row for each day on which sales of ``sale_day`` first landed.
    The report that was right on some date is the last revision known by then.  Sales equal in all data columns
    are one, known since the first landed; repeats revise nothing.  ``total_amount`` is NULL until an amount is a number.
    """
    sales = txns.where((F.col("transaction_type") == "sale") & event_seconds("timestamp").isNotNull())
    sales = sales.groupBy(*TXN_COLUMNS).agg(F.min("landed_at").alias("landed_at"))
    known_on = F.to_date(F.col("landed_at").cast("timestamp_ntz"))
    added = sales.groupBy(epoch_day(event_seconds("timestamp")).alias("sale_day"), known_on.alias("known_on")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(to_number("amount")).alias("amount")
    )
    by_day = Window.partitionBy("sale_day").orderBy("known_on")  # a row for each landing day
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return added.select(
        "sale_day", "known_on", F.row_number().over(by_day).alias("revision"), F.sum("n").over(so_far).alias("sale_count"), F.sum("amount").over(so_far).alias("total_amount")
    )
