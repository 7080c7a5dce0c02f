"""Sales analytics over ``sales(seller_id, store_id, product_id, sale_date, quantity)``
and ``sellers(seller_id, home_store_id)``.

Every grouping is written so the skewed store (a tenth of all rows) is
combined map-side, and windows only ever run over rows already reduced to
one per (seller, date) or (store, seller).
"""

from __future__ import annotations

from collections.abc import Sequence

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.projections import filter_period, filter_product_period

_KEYS = ("seller_id", "store_id", "sale_date", "quantity")


def complete_sales(sales: DataFrame, columns: tuple[str, ...] = _KEYS) -> DataFrame:
    """Sales whose ``columns`` are all non-NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return sales.where(cond)


def semi_join_stores(sellers: DataFrame, stores: DataFrame) -> DataFrame:
    """Sellers whose home store is in ``stores(store_id)``."""
    return sellers.join(stores, sellers["home_store_id"] == stores["store_id"], "left_semi")


def stores_over_threshold(
    sales: DataFrame, product: str, start, end, threshold: int = 1000
) -> DataFrame:
    """Stores whose summed quantity of ``product`` in the period is strictly above ``threshold``."""
    rows = filter_product_period(sales, product, start, end).where(
        F.col("store_id").isNotNull() & F.col("quantity").isNotNull()
    )
    return (
        rows.groupBy("store_id")
        .agg(F.sum("quantity").alias("total_quantity"))
        .where(F.col("total_quantity") > F.lit(threshold))
    )


def _period_rows(sales, sellers, product_1, product_2, start, end, threshold):
    """P1 and P2 rows shared by both readings of the above-average query."""
    base = complete_sales(sales)
    qualifying = stores_over_threshold(base, product_2, start, end, threshold).select("store_id")
    known = sellers.select("seller_id")
    p1 = filter_product_period(base, product_1, start, end).join(known, "seller_id", "left_semi")
    based_in_qualifying = semi_join_stores(sellers, qualifying).select("seller_id")
    p2 = filter_product_period(base, product_2, start, end).join(based_in_qualifying, "seller_id", "left_semi")
    return p1, p2


def avg_by_store_seller(p1: DataFrame) -> DataFrame:
    """Sum, count and mean quantity per (store, seller)."""
    return p1.groupBy("store_id", "seller_id").agg(
        F.sum("quantity").alias("_sum"), F.count(F.lit(1)).alias("_cnt")
    ).withColumn("avg_quantity", F.col("_sum") / F.col("_cnt"))


def sellers_above_average(
    sales: DataFrame,
    sellers: DataFrame,
    product_1: str = "PROD_1",
    product_2: str = "PROD_2",
    start: _dt.date | str = "2024-01-01",
    end: _dt.date | str = "2024-06-30",
    threshold: int = 1000,
    baseline: str = "peer",
) -> DataFrame:
    """Sellers above an average on both products in a period.

    ``baseline="peer"``: at some store the seller's mean product-1 quantity
    beats the store's mean over all P1 rows, and the seller's mean product-2
    quantity beats the pooled mean of all P2 rows.  ``baseline="own"``: the
    seller has a product-1 sale (any date, any store) above one of their own
    per-store P1 means and a product-2 sale above their own P2 mean.

    P1 rows are product-1 sales in the period by known sellers; P2 rows are
    product-2 sales in the period by sellers whose home store sold more than
    ``threshold`` units of product 2 there.  Means weight rows.
    """
    p1, p2 = _period_rows(sales, sellers, product_1, product_2, start, end, threshold)
    per_store = avg_by_store_seller(p1)
    per_seller_2 = p2.groupBy("seller_id").agg(
        F.sum("quantity").alias("_sum2"), F.count(F.lit(1)).alias("_cnt2")
    ).withColumn("m2", F.col("_sum2") / F.col("_cnt2"))
    if baseline == "peer":
        store_mean = F.sum("_sum").over(Window.partitionBy("store_id")) / F.sum("_cnt").over(
            Window.partitionBy("store_id")
        )
        beat_1 = (
            per_store.withColumn("_store_mean", store_mean)
            .where(F.col("avg_quantity") > F.col("_store_mean"))
            .select("seller_id")
            .distinct()
        )
        # The pooled mean comes from the same per-seller sums, so the scalar
        # subquery reuses their exchange instead of scanning P2 rows again.
        pooled = per_seller_2.agg(F.sum("_sum2") / F.sum("_cnt2")).scalar()
        beat_2 = per_seller_2.where(F.col("m2") > pooled).select("seller_id")
    elif baseline == "own":
        base = complete_sales(sales)
        best_1 = (
            base.where(F.col("product_id") == F.lit(product_1))
            .groupBy("seller_id")
            .agg(F.max("quantity").alias("_q1"))
        )
        lowest_m1 = per_store.groupBy("seller_id").agg(F.min("avg_quantity").alias("_m1"))
        beat_1 = lowest_m1.join(best_1, "seller_id").where(F.col("_q1") > F.col("_m1")).select("seller_id")
        best_2 = (
            base.where(F.col("product_id") == F.lit(product_2))
            .groupBy("seller_id")
            .agg(F.max("quantity").alias("_q2"))
        )
        beat_2 = per_seller_2.join(best_2, "seller_id").where(F.col("_q2") > F.col("m2")).select("seller_id")
    else:
        raise ValueError("baseline must be 'peer' or 'own'")
    return beat_1.join(beat_2, "seller_id", "left_semi").select("seller_id")


def _day_extremes(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key and date with the day's lowest and highest quantity."""
    return rows.groupBy(*keys, "sale_date").agg(F.min("quantity").alias("_lo"), F.max("quantity").alias("_hi"))


def min_pairwise_delta(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per key, the smallest later-minus-earlier quantity over pairs on different dates.

    Exact without the quadratic self-join: for each date, the worst pair
    ending there is the day's lowest sale against the highest sale of any
    earlier date, a running maximum over one row per date.  The window's
    partitions hold one row per date, however many sales a seller has.
    Keys with a single date give no row.
    """
    keys = keys or ["seller_id"]
    rows = rows.where(F.col("sale_date").isNotNull() & F.col("quantity").isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    days = _day_extremes(rows, keys)
    earlier = Window.partitionBy(*keys).orderBy("sale_date").rowsBetween(Window.unboundedPreceding, -1)
    deltas = days.withColumn("_d", F.col("_lo") - F.max("_hi").over(earlier))
    return deltas.groupBy(*keys).agg(F.min("_d").alias("min_delta")).where(F.col("min_delta").isNotNull())


def sellers_rising(sales: DataFrame, product: str = "PROD_1", start="2024-01-01", end="2024-06-30") -> DataFrame:
    """Sellers whose every later sale of ``product`` in the period beats every earlier one."""
    deltas = min_pairwise_delta(filter_product_period(sales, product, start, end))
    return deltas.where(F.col("min_delta") > 0).select("seller_id")


def sellers_rising_by_product(sales: DataFrame, start="2024-01-01", end="2024-06-30") -> DataFrame:
    """For every product at once, the sellers whose quantities strictly rise."""
    deltas = min_pairwise_delta(filter_period(sales, start, end), keys=["product_id", "seller_id"])
    return deltas.where(F.col("min_delta") > 0).select("product_id", "seller_id")


def top_sellers_per_store(
    sales: DataFrame, product: str = "PROD_1", start="2024-01-01", end="2024-06-30", k: int = 3
) -> DataFrame:
    """The ``k`` sellers with the largest total quantity of ``product`` at each store.

    Ranks are dense within a store (ties broken by seller id) and the window
    runs over one row per (store, seller), after the map-side aggregation.
    """
    totals = (
        complete_sales(filter_product_period(sales, product, start, end), ("store_id", "seller_id", "quantity"))
        .groupBy("store_id", "seller_id")
        .agg(F.sum("quantity").alias("total_quantity"))
    )
    rank = F.row_number().over(
        Window.partitionBy("store_id").orderBy(F.col("total_quantity").desc(), F.col("seller_id").asc())
    )
    return (
        totals.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("store_id", F.col("rank").cast("int").alias("rank"), "seller_id", "total_quantity")
    )


def seller_cumulative_quantity(sales: DataFrame) -> DataFrame:
    """Each seller's daily quantity and running total over dates, all products together."""
    daily = (
        complete_sales(sales, ("seller_id", "sale_date", "quantity"))
        .groupBy("seller_id", "sale_date")
        .agg(F.sum("quantity").alias("day_quantity"))
    )
    running = Window.partitionBy("seller_id").orderBy("sale_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_quantity", F.sum("day_quantity").over(running))


def orphan_sales(sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """Sales an inner join to ``sellers`` would drop, per seller id (NULL is one row).

    Sales are reduced to one row per seller before the anti-join, so the join
    moves distinct sellers, not sales.
    """
    per_seller = sales.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("sale_count"), F.sum("quantity").alias("total_quantity")
    )
    return per_seller.join(sellers.select("seller_id"), "seller_id", "left_anti")


def sales_outside_home_store(sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller with a home store: sales, sales away from home, and the away share."""
    per_store = (
        sales.where(F.col("store_id").isNotNull() & F.col("seller_id").isNotNull())
        .groupBy("seller_id", "store_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    homes = sellers.where(F.col("home_store_id").isNotNull()).select("seller_id", "home_store_id")
    joined = per_store.join(homes, "seller_id")
    return (
        joined.groupBy("seller_id", "home_store_id")
        .agg(
            F.sum("_n").alias("sale_count"),
            F.sum(F.when(F.col("store_id") != F.col("home_store_id"), F.col("_n")).otherwise(0)).alias("away_count"),
        )
        .withColumn("away_share", F.col("away_count") / F.col("sale_count"))
    )


def monthly_store_product_totals(sales: DataFrame) -> DataFrame:
    """Sales count and total quantity per (store, product, calendar month)."""
    return (
        sales.where(F.col("sale_date").isNotNull())
        .groupBy("store_id", "product_id", F.trunc("sale_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("sale_count"), F.sum("quantity").alias("total_quantity"))
    )


def seller_product_summary(sales: DataFrame, start="2024-01-01", end="2024-06-30") -> DataFrame:
    """Per (seller, product) in the period: count, sum, mean, min and max quantity."""
    return (
        filter_period(sales, start, end)
        .where(F.col("seller_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("seller_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("sale_count"),
            F.sum("quantity").alias("total_quantity"),
            F.avg("quantity").alias("avg_quantity"),
            F.min("quantity").alias("min_quantity"),
            F.max("quantity").alias("max_quantity"),
        )
    )


def approx_store_median_quantity(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per store: exact sale count and an approximate median quantity.

    ``percentile_approx`` keeps a mergeable quantile summary per store, so a
    store holding a tenth of all rows is summarised map-side; its rank error
    is at most ``count / accuracy``.
    """
    return (
        sales.where(F.col("store_id").isNotNull() & F.col("quantity").isNotNull())
        .groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("sale_count"),
            F.percentile_approx("quantity", 0.5, accuracy).alias("median_quantity"),
        )
    )


def avg_in_qualifying_stores(
    sales: DataFrame, sellers: DataFrame, product: str = "PROD_2", start="2024-01-01", end="2024-06-30", threshold: int = 1000
) -> DataFrame:
    """Mean quantity of ``product`` in the period per seller based in a store that sold more than
    ``threshold`` units of it, counting their sales at any store, unknown ones included."""
    rows = filter_product_period(sales, product, start, end)
    qualifying = rows.groupBy("store_id").agg(F.sum("quantity").alias("_sold")).where(F.col("_sold") > threshold)
    based = semi_join_stores(sellers, qualifying.select("store_id")).select("seller_id")
    return rows.join(based, "seller_id", "left_semi").groupBy("seller_id").agg(F.avg("quantity").alias("avg_quantity"))


def lowest_store_average(sales: DataFrame, sellers: DataFrame, product: str = "PROD_1", start="2024-01-01", end="2024-06-30") -> DataFrame:
    """Per known seller the lowest of their mean quantities per store of sale; an unknown store counts as one store."""
    rows = filter_product_period(sales, product, start, end).join(sellers.select("seller_id"), "seller_id", "left_semi")
    return rows.groupBy("seller_id", "store_id").agg(F.avg("quantity").alias("_mean")).groupBy("seller_id").agg(F.min("_mean").alias("avg_quantity"))


def above_group_average(sales: DataFrame, averages: DataFrame, keys: Sequence[str] = ("seller_id",)) -> DataFrame:
    """Sales strictly above their group's ``avg_quantity`` (equi-join on ``keys``, then a filter).

    ``averages`` has one row per key, so the join never multiplies sales.
    """
    return (
        sales.join(averages.select(*keys, "avg_quantity"), [*keys])
        .where(F.col("quantity") > F.col("avg_quantity"))
        .select(*sales.columns, "avg_quantity")
    )
