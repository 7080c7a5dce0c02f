"""Latest sale per receiver and the top three, on hand-made rows with ties,
text-versus-number traps and a bad number."""

from __future__ import annotations

from ledgerlake.operators.transactions import latest_sale_per_receiver, top_latest_sales
from ledgerlake.schemas import TXN_COLUMNS


def _txns(spark, rows):
    full = []
    for addr, ts, amount, kind in rows:
        rec = dict.fromkeys(TXN_COLUMNS)
        rec.update(receiving_address=addr, timestamp=ts, amount=amount, transaction_type=kind)
        full.append(tuple(rec[c] for c in TXN_COLUMNS))
    return spark.createDataFrame(full, ", ".join(f"`{c}` string" for c in TXN_COLUMNS))


EDGE_ROWS = [
    ("a", "999", "500.0", "sale"),  # older, but later as text
    ("a", "1000", "100.0", "sale"),
    ("a", "2000", "900.0", "transfer"),  # the type filter comes first
    ("b", "1000", "9.0", "sale"),  # small, but large as text
    ("c", "1000", "20.0", "sale"),
    ("c", "1000", "30.0", "sale"),  # wins the tie on time
    ("d", "1000", "none", "sale"),  # bad number
]


def test_numeric_order(spark):
    got = [tuple(r) for r in top_latest_sales(_txns(spark, EDGE_ROWS), order="numeric").collect()]
    assert got == [("a", "100.0", "1000"), ("c", "30.0", "1000"), ("b", "9.0", "1000")]


def test_lexical_order(spark):
    got = [tuple(r) for r in top_latest_sales(_txns(spark, EDGE_ROWS), order="lexical").collect()]
    assert got == [("d", "none", "1000"), ("b", "9.0", "1000"), ("a", "500.0", "999")]


def test_null_receiver_is_one_group_and_case_counts(spark):
    rows = [(None, "5", "1", "sale"), (None, "7", "2", "sale"), ("A", "1", "3", "sale"), ("a", "1", "4", "Sale")]
    got = {r["receiving_address"]: (r["timestamp"], r["amount"]) for r in latest_sale_per_receiver(_txns(spark, rows)).collect()}
    assert got == {None: ("7", "2"), "A": ("1", "3")}


def test_fewer_receivers_than_k(spark):
    assert top_latest_sales(_txns(spark, [("x", "1", "1", "sale")])).count() == 1


def test_partitioning_does_not_change_result(spark):
    df = _txns(spark, EDGE_ROWS * 3)
    one = [tuple(r) for r in top_latest_sales(df.repartition(1)).collect()]
    many = [tuple(r) for r in top_latest_sales(df.repartition(7)).collect()]
    assert one == many


def test_no_python_and_partial_aggregation(spark):
    plan = top_latest_sales(_txns(spark, EDGE_ROWS))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert "partial_min" in plan
