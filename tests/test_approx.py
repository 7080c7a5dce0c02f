"""Approximate operators stay inside their stated error bounds on the small tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlake.functions import to_number
from ledgerlake.operators import profiling
from ledgerlake.operators.sales import approx_store_median_quantity
from ledgerlake.sources.tables import read_table


def test_heavy_hitters_bounds(spark, data_root):
    txns = read_table(spark, f"{data_root}/odd", "landed_txns")
    n = txns.count()
    truth = {r[0]: r[1] for r in txns.where(F.col("receiving_address").isNotNull()).groupBy("receiving_address").count().collect()}
    got = {r[0]: r[1] for r in profiling.heavy_hitters(txns, "receiving_address", 0.01).collect()}
    for addr, c in truth.items():
        if c >= 0.01 * n:
            assert addr in got
    for addr, est in got.items():
        assert truth[addr] >= 0.009 * n
        assert abs(est - truth[addr]) <= 0.001 * n


def test_approx_distinct_within_five_percent(spark, data_root):
    txns = read_table(spark, f"{data_root}/odd", "landed_txns")
    got = {r[0]: r[1] for r in profiling.approx_distinct_by_column(txns).collect()}
    for c, est in got.items():
        true = txns.select(c).where(F.col(c).isNotNull()).distinct().count()
        assert abs(est - true) <= max(1, 0.05 * true), (c, est, true)


def _rank_ok(values, v, q):
    n = len(values)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    slack = max(1, 0.01 * n)
    return lo - slack <= q * n <= hi + slack


def test_quantiles_within_rank_error(spark, data_root):
    txns = read_table(spark, f"{data_root}/odd", "landed_txns")
    rows = txns.select("location_region", to_number("risk_score").alias("r")).where(F.col("r").isNotNull()).collect()
    by_region = {}
    for r in rows:
        by_region.setdefault(r[0], []).append(r[1])
    for r in profiling.approx_risk_quantiles_by_region(txns).collect():
        values = by_region[r.location_region]
        assert r.n == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, v, q)


def test_store_median_within_rank_error(spark, data_root):
    sales = read_table(spark, f"{data_root}/odd", "seller_sales")
    rows = sales.where(F.col("store_id").isNotNull() & F.col("quantity").isNotNull()).select("store_id", "quantity").collect()
    by_store = {}
    for r in rows:
        by_store.setdefault(r[0], []).append(r[1])
    for r in approx_store_median_quantity(sales).collect():
        assert r.sale_count == len(by_store[r.store_id])
        assert _rank_ok(by_store[r.store_id], r.median_quantity, 0.5)
