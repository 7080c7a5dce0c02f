"""Returned transfers and sessions against all pairs and plain loops, at the exact limits."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerlake.functions.columns import ntz_to_seconds, row_key
from ledgerlake.operators import flows
from ledgerlake.operators.history import history_features, sale_total_revisions
from ledgerlake.operators.landing import standardize_transactions
from ledgerlake.operators.tracing import trace_tainted_funds
from ledgerlake.schemas import LANDED_SCHEMA, TXN_COLUMNS
from tests.plans import split_joins

DAY = 86_400


def _txns(spark, rows):
    """Landed rows from ``(timestamp, sender, receiver, amount)``; the other columns are NULL."""
    made = spark.createDataFrame(rows, "timestamp string, sending_address string, receiving_address string, amount string")
    return made.select(*(F.col(c) if c in made.columns else F.lit(None).cast("string").alias(c) for c in TXN_COLUMNS))


def _random_rows(seed, wallets="abc", n=600, days=4):
    draw = random.Random(seed)
    moments = [d * DAY + s for d in range(days) for s in (0, 1, 2, 1799, 1800, 1801, 3600, 3601, DAY - 1, DAY - 1800)]
    spell = lambda w: draw.choice([w, w.upper(), f" {w}\t"])
    return [(str(draw.choice([draw.choice(moments), draw.randrange(days * DAY)])), spell(draw.choice(wallets)), spell(draw.choice(wallets)), draw.choice(["1.5", "2", "none", None])) for _ in range(n)]


ODD = [("5", None, "b", "1"), ("5", "a", " ", "1"), ("N/A", "a", "b", "1"), (None, "a", "b", "1"), ("99999999999999", "a", "b", "1"), ("7", "a", "a", "1")]


def test_returned_transfers_match_all_pairs(spark):
    rows = [*_random_rows(1), *ODD, ("0", "x", "y", "1"), (str(DAY), "y", "x", "1"), (str(10 * DAY), "p", "q", "1"), (str(11 * DAY + 1), "q", "p", "1")]
    sent = {(s.strip().lower(), r.strip().lower(), int(t)) for t, s, r, _ in rows if s and r and (r.strip()) and t and t.isdigit() and int(t) < 10**12}
    want = {}
    for pair in {(s, r) for s, r, _ in sent if s != r}:
        own, back = ([t for s, r, t in sent if (s, r) == p] for p in (pair, pair[::-1]))
        waits = [min(w) for t in own if (w := [b - t for b in back if 1 <= b - t <= DAY])]
        if waits:
            want[pair] = (len(own), len(waits), min(waits))
    got = {(r.sender, r.receiver): tuple(r)[2:] for r in flows.round_trip_transfers(_txns(spark, rows)).collect()}
    assert got == want and got["x", "y"] == (1, 1, DAY) and ("p", "q") not in got
    assert flows.round_trip_transfers(_txns(spark, rows).where("false")).count() == 0


def test_sessions_match_a_loop_over_each_sender(spark):
    busy = [(str(1000 + 1800 * i), "busy", "r", "1") for i in range(200)]  # one session over several days
    rows = [*_random_rows(2, n=150), *busy, (str(1000 + 1800 * 200 + 1), "busy", "r", "1"), *ODD]
    events = defaultdict(list)
    for t, s, r, amount in set(rows):
        if s and t and t.isdigit() and int(t) < 10**12:
            events[s.strip().lower()].append((int(t), (r or "").strip().lower(), amount))
    want = []
    for sender, own in events.items():
        own.sort(key=lambda e: e[0])
        sessions = [[own[0]]]
        for event in own[1:]:
            if event[0] - sessions[-1][-1][0] > 1800:
                sessions.append([])
            sessions[-1].append(event)
        for found in sessions:
            amounts = [float(a) for _, _, a in found if a not in (None, "none")]
            want.append((sender, found[0][0], found[-1][0], len(found), len({r for _, r, _ in found} - {""}), sum(amounts) if amounts else None))
    got = flows.sender_sessions(_txns(spark, rows * 2)).withColumns({c: ntz_to_seconds(c) for c in ("session_start", "session_end")})
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert sum(w[0] == "busy" for w in want) == 2


def test_busiest_wallet_is_spread_over_tasks(spark):
    # One wallet makes half of all transactions; no task may get a large part of them.
    rows = spark.range(60_000).select(
        (F.col("id") * 37).cast("string").alias("timestamp"),
        F.when(F.col("id") % 2 == 0, "hub").otherwise(F.col("id").cast("string")).alias("sending_address"),
        F.lit("r").alias("receiving_address"),
        F.lit("1").alias("amount"),
    )
    txns = rows.select(*(F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in TXN_COLUMNS))
    sessions = flows.sender_sessions(txns)
    assert sessions.where("sender = 'hub'").agg(F.sum("row_count")).first()[0] == 30_000
    plan = sessions._jdf.queryExecution().executedPlan().toString()
    sorted_by_time = [line for line in plan.splitlines() if re.search(r"Window .*\[at#", line)]
    assert sorted_by_time and all(re.search(r"\[sender#\d+, day#\d+L?\], \[at#", line) for line in sorted_by_time)


def test_row_keys_tell_rows_apart(spark):
    rows = [("a", None), (None, "a"), ("", "a"), ("a", ""), (None, None), ("", ""), ("1:a", None), ("a", "-"), ("a-", None), ("a1:b", ""), ("a", "b")]
    keys = spark.createDataFrame(rows * 2, "x string, y string").select(row_key("x", "y").alias("key"))
    assert sorted(r["count"] for r in keys.groupBy("key").count().collect()) == [2] * len(rows)


def test_sessions_move_transactions_by_sender_and_day_first(spark):
    with split_joins(spark):
        plan = flows.sender_sessions(_txns(spark, _random_rows(3)))
        plan._jdf.collectToPython()
        final = plan._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    # Equal rows, moments and sessions of a day are all found where the first shuffle put them.
    assert "hashpartitioning(timestamp" not in final and not re.search(r"hashpartitioning\(sender#\d+, at#", final)


def test_transactions_in_other_spellings_are_one(spark):
    record = {"timestamp": "1700000000", "sending_address": "0xA", "receiving_address": "0xb", "amount": "5", "transaction_type": "sale", "location_region": "Asia", "ip_prefix": "10.1", "login_frequency": "3", "risk_score": "0"}
    same = [{}, {"timestamp": " 1700000000000\t"}, {"sending_address": "0xa "}, {"amount": "+5.000"}, {"transaction_type": "\tSALE"}, {"location_region": "asia"}, {"ip_prefix": " 10.1"}, {"login_frequency": "3.7"}, {"risk_score": "-0.0"}]
    other = [{"amount": "none", "transaction_type": "refund"}, {"amount": "NaN", "transaction_type": None}]
    rows = [tuple((record | change).get(c) for c in TXN_COLUMNS) + (f"f{i}", dt.datetime(2024, 1, 1 + i)) for i, change in enumerate([*same, *other])]
    txns = spark.createDataFrame(rows, LANDED_SCHEMA)
    got = sorted(standardize_transactions(txns, {"transaction_type": ["sale", "transfer"], "location_region": ["Asia"]}).collect(), key=lambda r: r.amount is None)
    assert [(r.amount, r.transaction_type, r.location_region, r.login_frequency, r.sending_address) for r in got] == [(5.0, "sale", "Asia", 3, "0xa"), (None, None, "Asia", 3, "0xa")]
    assert str(got[0].event_time) == "2023-11-14 22:13:20"
    assert [r.first_landed_at.day for r in got] == [1, 10]


def test_history_features_match_a_loop_over_earlier_transactions(spark):
    rows = [*_random_rows(3, n=200), *ODD, ("0", "x", "y", "1e3"), ("0", "x", "z", "7"), (str(DAY), "x", "y", ".5"), (str(DAY + 1), "x", "", "+2.")]
    number = lambda a: float(a) if a not in (None, "none", "1e3") else None
    events = [(s.strip().lower(), int(t), (r or "").strip().lower(), a) for t, s, r, a in set(rows) if s and t and t.isdigit() and int(t) < 10**12]
    want = []
    for sender, at, receiver, amount in events:
        past = [e for e in events if e[0] == sender and e[1] < at]
        day = [e for e in past if at - e[1] <= DAY]
        amounts = [number(e[3]) for e in day if number(e[3]) is not None]
        new = all(e[2] != receiver for e in past) if receiver else None
        want.append((sender, at, amount, len(past), at - max(e[1] for e in past) if past else None, len(day), sum(amounts) if amounts else None, new))
    got = history_features(_txns(spark, rows * 2)).withColumn("event_time", ntz_to_seconds("event_time"))
    columns = ["sender", "event_time", "amount", "prior_count", "seconds_since_last", "count_1d", "amount_1d", "new_receiver"]
    assert sorted(map(tuple, got.select(columns).collect()), key=str) == sorted(want, key=str)
    assert ("x", DAY, ".5", 2, DAY, 2, 7.0, False) in want and ("x", DAY + 1, "+2.", 3, 1, 1, 0.5, None) in want


def test_history_features_shuffle_transactions_once(spark):
    with split_joins(spark):
        plan = history_features(_txns(spark, _random_rows(3)))
        plan._jdf.collectToPython()
        final = plan._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    # All that is done within a day reads the one shuffle of whole transactions.
    assert re.search(r"ReusedExchange \[wallet.*REPARTITION_BY_COL", final) and "hashpartitioning(timestamp" not in final


def _transfers(spark, rows):
    """Landed rows from ``(timestamp, sender, receiver, transaction type)``."""
    return _txns(spark, [(*r[:3], "1") for r in rows]).limit(0).unionByName(
        spark.createDataFrame(rows, "timestamp string, sending_address string, receiving_address string, transaction_type string"), allowMissingColumns=True
    )


def test_taint_follows_transfers_in_time_order(spark):
    rows = [
        ("10", "thief", "a", " SCAM"), ("10", "a", "same second", "sale"), ("11", "A ", "b", "sale"), ("9", "b", "too early", "sale"), ("12", "b", "c", "transfer"),
        ("50", "thief", "late", "phishing"), ("13", "c", "late", "sale"), ("14", "late", "d", None), ("13", "late", "e", "sale"), ("15", "d", "a", "sale"), ("5", "z", "a", "sale"),
        ("12", "a", None, "scam"), ("x", "a", "f", "scam"),
    ]
    got = trace_tainted_funds(_transfers(spark, rows * 2)).withColumn("first_tainted_at", ntz_to_seconds("first_tainted_at"))
    assert {tuple(r) for r in got.collect()} == {("a", 10, 2, 3), ("b", 11, 1, 1), ("c", 12, 1, 1), ("late", 13, 2, 2), ("d", 14, 1, 1)}
    chain = [("0", "w0", "w1", "scam"), *((str(i), f"w{i}", f"w{i + 1}", "sale") for i in range(1, 12))]
    assert trace_tainted_funds(_transfers(spark, chain)).count() == 12
    assert trace_tainted_funds(_transfers(spark, chain[1:])).count() == 0


def test_tracing_splits_a_busy_sender(spark):
    seconds = spark.range(0, 200_000, 1, 8).select(
        F.col("id").cast("string").alias("timestamp"),
        F.when(F.col("id") % 3 > 0, "hub").otherwise(F.concat(F.lit("wallet "), "id")).alias("sending_address"),
        F.concat(F.lit("receiver "), "id").alias("receiving_address"),
        F.when(F.col("id") % 100 == 0, "scam").alias("transaction_type"),
    )
    txns = _transfers(spark, [("1", "a", "hub", "scam")]).unionByName(seconds, allowMissingColumns=True)
    with split_joins(spark) as is_split:
        assert is_split(trace_tainted_funds(txns))


def test_late_files_revise_totals_of_past_days(spark):
    day = lambda d, hour=12: dt.datetime(2024, 1, d, hour)
    sale = {"timestamp": "1704067200", "transaction_type": "sale"}  # 2024-01-01
    landed = [
        ({"amount": "none"}, day(1)), ({"amount": "5"}, day(2, 0)), ({"amount": "5"}, day(4)), ({"amount": "-1.5"}, day(2, 23)), ({"amount": "7"}, day(5)),
        ({"amount": "9", "transaction_type": "Sale"}, day(6)), ({"timestamp": "1704153600"}, day(5)), ({"timestamp": "soon"}, day(5)),
    ]
    rows = [tuple((sale | change).get(c) for c in TXN_COLUMNS) + ("f", at) for change, at in landed]
    got = sorted(sale_total_revisions(spark.createDataFrame(rows, LANDED_SCHEMA)).collect())
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    known = lambda d: dt.date(2024, 1, d)
    assert [tuple(r) for r in got] == [(first, known(1), 1, 1, None), (first, known(2), 2, 3, 3.5), (first, known(5), 3, 4, 10.5), (second, known(5), 1, 1, None)]


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], LANDED_SCHEMA)
    assert all(job(empty).count() == 0 for job in (history_features, sale_total_revisions, trace_tainted_funds))
