"""Monthly demand of each store, forecast from its past."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.sales import complete_sales

#: How much a month weighs beside the one after it.  0 forecasts the last month again.
DECAYS = (0.0, 0.3, 0.5, 0.7, 0.8, 0.9, 0.95, 0.99)


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _levels(monthly: DataFrame, origins: Sequence[int], decays: Sequence[float]) -> DataFrame:
    """``(store_id, origin, decay, level, last_month)``: weighted mean demand of the months before each origin, those without sales included."""
    past = monthly.withColumn("origin", F.explode(F.array(*map(F.lit, origins)))).where("month < origin")
    past = past.withColumn("decay", F.explode(F.array(*map(F.lit, decays))))
    weighted = F.sum(F.col("quantity") * F.pow("decay", F.col("origin") - 1 - F.col("month")))
    last = F.coalesce(F.sum(F.when(F.col("month") == F.col("origin") - 1, F.col("quantity"))), F.lit(0))
    sums = past.groupBy("store_id", "origin", "decay").agg(weighted.alias("total"), F.min("month").alias("since"), last.alias("last_month"))
    weights = (1 - F.pow("decay", F.col("origin") - F.col("since"))) / (1 - F.col("decay"))
    return sums.select("store_id", "origin", "decay", F.round(F.col("total") / weights, 3).alias("level"), "last_month")  # rounded, as the order of a sum changes its last digits


def forecast_store_demand(sales: DataFrame, start: dt.date, months: int = 3, trials: int = 4, decays: Sequence[float] = DECAYS) -> DataFrame:
    """Forecast of every store's units for ``months`` months from ``start``, beside the actual and the last known month's.

    ``(store_id, month, actual_quantity, naive_quantity, forecast_quantity)`` for stores with a sale before ``start``, the first of a month.
    The forecast is a mean of earlier months in which recent ones weigh more.  How much more is what would have
    forecast best, over all stores, at ``trials`` earlier starts.  Later sales don't influence it.
    Sales without store, date or quantity don't count.
    """
    first = start.year * 12 + start.month - 1
    known = complete_sales(sales, ("store_id", "sale_date", "quantity"))
    monthly = known.groupBy("store_id", _month_number(F.col("sale_date")).alias("month")).agg(F.sum("quantity").alias("quantity"))
    origins = [first - months * i for i in range(trials + 1)]
    levels = _levels(monthly, origins, decays)
    ahead = levels.withColumn("month", F.explode(F.sequence(F.col("origin"), F.col("origin") + months - 1)))
    ahead = ahead.join(monthly, ["store_id", "month"], "left").withColumn("actual", F.coalesce("quantity", F.lit(0)))
    missed = ahead.where(F.col("origin") < first).groupBy("decay").agg(F.sum(F.abs(F.col("level") - F.col("actual"))).alias("error"))
    best = missed.agg(F.min_by("decay", F.struct("error", "decay"))).scalar()
    chosen = ahead.where((F.col("origin") == first) & (F.col("decay") == F.coalesce(best, F.lit(max(decays)))))
    month = F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1))
    return chosen.select("store_id", month.alias("month"), F.col("actual").alias("actual_quantity"), F.col("last_month").alias("naive_quantity"), F.col("level").alias("forecast_quantity"))
