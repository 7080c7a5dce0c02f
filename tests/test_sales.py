"""Sales analytics on hand-made sellers, stores and quantities."""

from __future__ import annotations

import datetime as dt
import random

from ledgerlake.operators.forecasting import forecast_store_demand
from ledgerlake.operators.sales import min_pairwise_delta, sellers_above_average, sellers_rising

SALES = "seller_id string, store_id string, product_id string, sale_date date, quantity bigint"
D = dt.date(2024, 2, 1)


def _above_average_case(spark):
    rows = []
    plan = {
        "a": ("X", [10, 10], [600, 600]),
        "b": ("X", [2, 6], [100, 300]),
        "c": ("Y", [9, 11], [400, 600]),
        "d": ("Y", [1], []),
    }
    for seller, (store, p1, p2) in plan.items():
        rows += [(seller, store, "PROD_1", D, q) for q in p1]
        rows += [(seller, store, "PROD_2", D, q) for q in p2]
    sales = spark.createDataFrame(rows, SALES)
    sellers = spark.createDataFrame([(s, v[0]) for s, v in plan.items()], "seller_id string, home_store_id string")
    return sales, sellers


def test_above_average_peer_and_own(spark):
    sales, sellers = _above_average_case(spark)
    peer = {r[0] for r in sellers_above_average(sales, sellers, baseline="peer").collect()}
    own = {r[0] for r in sellers_above_average(sales, sellers, baseline="own").collect()}
    assert peer == {"a"}
    assert own == {"b"}


RISING = {
    "a": [(1, 1), (2, 2), (3, 5)],
    "b": [(1, 5), (2, 5)],
    "c": [(1, 3)],
    "d": [(1, 1), (1, 4), (2, 3)],
    "e": [(1, 2), (1, 2), (2, 3)],
    "f": [(1, 5), (2, None), (3, 4), (4, 6)],
    "g": [(1, 9), (2, 6), (3, 1)],
    None: [(1, 1), (2, 2)],
}


def _rising_sales(spark, plan):
    rows = [(s, "X", "PROD_1", D + dt.timedelta(days=day), q) for s, pts in plan.items() for day, q in pts]
    return spark.createDataFrame(rows, SALES)


def test_min_pairwise_delta_cases(spark):
    got = {r[0]: r[1] for r in min_pairwise_delta(_rising_sales(spark, RISING)).collect()}
    assert got == {"a": 1, "b": 0, "d": -1, "e": 1, "f": -1, "g": -8}
    assert {r[0] for r in sellers_rising(_rising_sales(spark, RISING)).collect()} == {"a", "e"}


def test_min_pairwise_delta_equals_all_pairs(spark):
    rnd = random.Random(11)
    plan = {}
    for s in range(60):
        plan[str(s)] = [(rnd.randint(0, 6), rnd.choice([None, *range(-3, 10)])) for _ in range(rnd.randint(1, 8))]
    want = {}
    for s, pts in plan.items():
        pts = [p for p in pts if p[1] is not None]
        deltas = [b[1] - a[1] for a in pts for b in pts if a[0] < b[0]]
        if deltas:
            want[s] = min(deltas)
    got = {r[0]: r[1] for r in min_pairwise_delta(_rising_sales(spark, plan)).collect()}
    assert got == want


def test_min_pairwise_delta_has_no_self_join(spark):
    plan = min_pairwise_delta(_rising_sales(spark, RISING))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


def test_qualifying_store_average_and_above_average(spark):
    from ledgerlake.operators.sales import above_group_average, avg_in_qualifying_stores

    sales, sellers = _above_average_case(spark)
    avgs = {r[0]: r[1] for r in avg_in_qualifying_stores(sales, sellers).collect()}
    assert avgs == {"a": 600.0, "b": 200.0}
    above = above_group_average(sales.where("product_id = 'PROD_2'"), avg_in_qualifying_stores(sales, sellers))
    assert sorted({r.seller_id for r in above.collect()}) == ["b"]


def test_forecast_learns_from_earlier_months_only(spark):
    draw, start = random.Random(5), dt.date(2024, 10, 1)
    months = [dt.date(2023 + i // 12, i % 12 + 1, 1) for i in range(24)]
    # Steady stores with noise, one that opened late, one that sold in a single month and one that opens after the start.
    rows = [("s", f"steady {k}", "P", m.replace(day=draw.randrange(1, 29)), 100 * k + draw.randrange(-40, 40)) for k in range(1, 61) for m in months]
    rows += [("s", "late", "P", dt.date(2024, 9, 30), 7), ("s", "once", "P", dt.date(2023, 1, 1), 21), ("s", "once", "P", None, 5), ("s", "once", "P", dt.date(2023, 1, 1), None)]
    after = [("s", "future", "P", start, 9), ("s", "late", "P", dt.date(2024, 11, 30), -3)]
    forecast = lambda r: {(x.store_id, x.month): x for x in forecast_store_demand(spark.createDataFrame(r, SALES), start).collect()}
    got, earlier = forecast(rows + after), forecast([r for r in rows if r[3] and r[3] < start])
    assert len(got) == 62 * 3 and {k: v.forecast_quantity for k, v in got.items()} == {k: v.forecast_quantity for k, v in earlier.items()}
    assert [tuple(got["late", m])[2:] for m in months[-3:]] == [(0, 7, 7.0), (-3, 7, 7.0), (0, 7, 7.0)]
    assert got["once", start].naive_quantity == 0 and 0 <= got["once", start].forecast_quantity < 2
    missed = lambda c: sum(abs(r.actual_quantity - r[c]) for r in got.values())
    assert missed("forecast_quantity") < missed("naive_quantity")
    assert forecast([("s", "late", "P", dt.date(2024, 9, 30), 7)])["late", start].forecast_quantity == 7  # nothing to try decays on
    assert forecast(after) == {}
