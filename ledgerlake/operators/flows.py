"""What wallets do over time: funds that return, and sessions of activity.

Both follow events in time order.  One wallet may take part in a third of them, so
its events are cut by day before any window sorts them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import normal_address, row_key, to_number
from ledgerlake.functions.columns import event_seconds, seconds_to_ntz
from ledgerlake.schemas import TXN_COLUMNS

DAY = 86_400


def _day(seconds: str) -> Column:
    return F.floor(F.col(seconds) / DAY)


def round_trip_transfers(txns: DataFrame) -> DataFrame:
    """Pairs of wallets where funds sent one way come back within a day.

    ``(sender, receiver, transfer_count, returned_count, fastest_return_seconds)`` for every pair with a transfer
    that a later one the other way answers, by 1 to 86,400 seconds.  Transfers with equal
    addresses and time are one; rows without two different addresses or an event time don't count.

    The next transfer back lies on the same day or the next.  So each transfer is put into both its own day
    and, as a possible answer only, the day before, and one sort per pair and day finds it.
    """
    sent = txns.select(normal_address("sending_address").alias("sender"), normal_address("receiving_address").alias("receiver"), event_seconds("timestamp").alias("at"))
    sent = sent.where((F.col("sender") != F.col("receiver")) & F.col("at").isNotNull()).distinct()
    forward = F.col("sender") < F.col("receiver")
    placed = sent.select(
        F.least("sender", "receiver").alias("a"), F.greatest("sender", "receiver").alias("b"), forward.alias("forward"), "at", F.explode(F.array(_day("at"), _day("at") - 1)).alias("day")
    )
    later = Window.partitionBy("a", "b", "day").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    back = F.when(F.col("forward"), F.min(F.when(~F.col("forward"), F.col("at"))).over(later)).otherwise(F.min(F.when(F.col("forward"), F.col("at"))).over(later))
    waited = placed.withColumn("wait", back - F.col("at")).where(F.col("day") == _day("at"))
    wait = F.when(F.col("wait") <= DAY, F.col("wait"))
    ends = [F.when(F.col("forward"), F.col(x)).otherwise(F.col(y)).alias(name) for x, y, name in (("a", "b", "sender"), ("b", "a", "receiver"))]
    counted = waited.select(*ends, wait.alias("wait")).groupBy("sender", "receiver")
    return counted.agg(F.count(F.lit(1)).alias("transfer_count"), F.count("wait").alias("returned_count"), F.min("wait").alias("fastest_return_seconds")).where("returned_count > 0")


def _with_session_start(moments: DataFrame, pause: int) -> DataFrame:
    """Rows with a ``sender``, ``day`` and second ``at``, and when the session of that second ``started``.

    Sessions are built within each sender's days, then joined at midnight.
    """
    in_day = Window.partitionBy("sender", "day").orderBy("at")
    begins = F.lag("at").over(in_day).isNull() | (F.col("at") - F.lag("at").over(in_day) > pause)
    daily = moments.withColumn("begin", F.when(begins, F.col("at")))
    daily = daily.withColumn("begin", F.max("begin").over(in_day))
    days = daily.groupBy("sender", "day").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.max("begin").alias("last_begin"))
    by_day = Window.partitionBy("sender").orderBy("day")  # a row for each day
    apart = F.lag("last").over(by_day).isNull() | (F.col("first") - F.lag("last").over(by_day) > pause)
    # The last session that began on a day, or null on days that lie within one.
    began = F.when(F.col("last_begin") > F.col("first"), F.col("last_begin")).when(F.col("apart"), F.col("first"))
    carried = F.last("began", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("apart", apart).withColumn("began", began).withColumn("opened", F.when(F.col("apart"), F.col("first")).otherwise(carried))
    joined = daily.join(days.select("sender", "day", "first", "opened"), ["sender", "day"])
    return joined.select(*moments.columns, F.when(F.col("begin") == F.col("first"), F.col("opened")).otherwise(F.col("begin")).alias("started"))


def sender_sessions(txns: DataFrame, pause: int = 1800) -> DataFrame:
    """Each sending wallet's activity, split at pauses of more than ``pause`` seconds.

    ``(sender, session_start, session_end, row_count, distinct_receivers, total_amount)`` per session.  Rows equal in all data
    columns count once.  ``total_amount`` sums the amounts that are numbers, NULL if none is.  Rows without a sender or an event time don't count.
    """
    events = txns.select(
        normal_address("sending_address").alias("sender"), event_seconds("timestamp").alias("at"), normal_address("receiving_address").alias("receiver"), to_number("amount").alias("amount"), row_key(*TXN_COLUMNS).alias("row")
    ).dropna(subset=["sender", "at"]).withColumn("day", _day("at"))
    # Equal rows have the same sender and day, so one shuffle by these serves all that is done within a day.
    rows = events.repartition("sender", "day").distinct()
    moments = rows.groupBy("sender", "day", "at", "receiver").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    sessions = _with_session_start(moments, pause).groupBy("sender", "started", "receiver").agg(F.max("at").alias("at"), F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    return sessions.groupBy("sender", "started").agg(F.max("at").alias("ended"), F.sum("n").alias("row_count"), F.count("receiver").alias("distinct_receivers"), F.sum("amount").alias("total_amount")).select(
        "sender", seconds_to_ntz(F.col("started")).alias("session_start"), seconds_to_ntz(F.col("ended")).alias("session_end"), "row_count", "distinct_receivers", "total_amount"
    )
