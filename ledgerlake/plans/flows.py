"""Jobs over the landed transactions that follow wallets through time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import flows, history, tracing
from ledgerlake.sources.tables import read_table


def round_trip_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.round_trip_transfers(read_table(spark, data_dir, "landed_txns"))


def sender_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.sender_sessions(read_table(spark, data_dir, "landed_txns"))


def transaction_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table of a fraud model: each transaction with its sender's earlier behaviour."""
    return history.history_features(read_table(spark, data_dir, "landed_txns"))


def trace_scam_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """When scam and phishing money could first have reached each wallet."""
    return tracing.trace_tainted_funds(read_table(spark, data_dir, "landed_txns"))


def sale_total_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late files restated each day's sale totals."""
    return history.sale_total_revisions(read_table(spark, data_dir, "landed_txns"))


# Oracle SQL (DuckDB dialect), stated by pairs of rows and by one window per sender.
_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_EVENTS = f"""
SELECT nullif(lower(trim(sending_address, {_SPACE})), '') AS s, nullif(lower(trim(receiving_address, {_SPACE})), '') AS r,
       CASE WHEN regexp_full_match(trim("timestamp", {_SPACE}), '[0-9]+') THEN TRY_CAST(trim("timestamp", {_SPACE}) AS BIGINT) END AS t,
       CASE WHEN regexp_full_match(trim(amount, {_SPACE}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(amount, {_SPACE}) AS DOUBLE) END AS amount
"""

ROUND_TRIP_TRANSFERS_SQL = f"""
WITH t AS (SELECT DISTINCT s, r, t FROM ({_EVENTS} FROM landed_txns) WHERE s <> r AND t <= 253402300799),
w AS (SELECT a.s, a.r, a.t, min(b.t - a.t) AS wait FROM t a LEFT JOIN t b ON b.s = a.r AND b.r = a.s AND b.t > a.t AND b.t <= a.t + 86400 GROUP BY ALL)
SELECT s AS sender, r AS receiver, count(*)::BIGINT AS transfer_count, count(wait)::BIGINT AS returned_count, min(wait)::BIGINT AS fastest_return_seconds
FROM w GROUP BY ALL HAVING count(wait) > 0
"""

SENDER_SESSIONS_SQL = f"""
WITH d AS (SELECT DISTINCT * EXCLUDE (source_file, landed_at) FROM landed_txns),
e AS (SELECT * FROM ({_EVENTS} FROM d) WHERE s IS NOT NULL AND t <= 253402300799),
b AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY s ORDER BY t) <= 1800 THEN 0 ELSE 1 END AS new FROM e),
n AS (SELECT *, sum(new) OVER (PARTITION BY s ORDER BY t ROWS UNBOUNDED PRECEDING) AS number FROM b)
SELECT s AS sender, make_timestamp(min(t) * 1000000) AS session_start, make_timestamp(max(t) * 1000000) AS session_end,
       count(*)::BIGINT AS row_count, count(DISTINCT r)::BIGINT AS distinct_receivers, sum(amount) AS total_amount
FROM n GROUP BY s, number
"""

# Every earlier transaction of the sender is paired with each one.
TRANSACTION_HISTORY_FEATURES_SQL = f"""
WITH d AS (SELECT row_number() OVER () AS i, * FROM (SELECT DISTINCT * EXCLUDE (source_file, landed_at) FROM landed_txns)),
e AS (SELECT * FROM ({_EVENTS.rstrip()}, i, receiving_address, transaction_type, amount AS written, anomaly FROM d) WHERE s IS NOT NULL AND t <= 253402300799)
SELECT a.s AS sender, make_timestamp(any_value(a.t) * 1000000) AS event_time, any_value(a.receiving_address) AS receiving_address,
       any_value(a.transaction_type) AS transaction_type, any_value(a.written) AS amount, any_value(a.anomaly) AS anomaly,
       count(b.i)::BIGINT AS prior_count, min(a.t - b.t)::BIGINT AS seconds_since_last,
       count(b.i) FILTER (a.t - b.t <= 86400)::BIGINT AS count_1d, sum(b.amount) FILTER (a.t - b.t <= 86400) AS amount_1d,
       CASE WHEN any_value(a.r) IS NOT NULL THEN count(*) FILTER (b.r = a.r) = 0 END AS new_receiver
FROM e a LEFT JOIN e b ON b.s = a.s AND b.t < a.t GROUP BY a.i, a.s
"""

# Taint is passed on transfer by transfer.
TRACE_SCAM_FUNDS_SQL = f"""
WITH RECURSIVE d AS (SELECT DISTINCT * EXCLUDE (source_file, landed_at) FROM landed_txns),
e AS (SELECT * FROM ({_EVENTS.rstrip()}, coalesce(lower(trim(transaction_type, {_SPACE})) IN ('scam', 'phishing'), false) AS bad FROM d)
      WHERE s IS NOT NULL AND r IS NOT NULL AND t <= 253402300799),
w AS (SELECT DISTINCT r, t FROM e WHERE bad UNION SELECT e.r, e.t FROM w JOIN e ON e.s = w.r AND e.t > w.t),
f AS (SELECT r AS wallet, min(t) AS since FROM w GROUP BY r)
SELECT r AS address, make_timestamp(min(t) FILTER (bad OR t > since) * 1000000) AS first_tainted_at,
       count(*) FILTER (bad OR t > since)::BIGINT AS tainted_count, count(*)::BIGINT AS received_count
FROM e LEFT JOIN f ON wallet = s GROUP BY r HAVING count(*) FILTER (bad OR t > since) > 0
"""

SALE_TOTAL_REVISIONS_SQL = f"""
WITH d AS (SELECT * EXCLUDE (source_file, landed_at), min(landed_at)::DATE AS known_on FROM landed_txns WHERE transaction_type = 'sale' GROUP BY ALL),
e AS (SELECT make_timestamp(t * 1000000)::DATE AS sale_day, known_on, amount FROM ({_EVENTS.rstrip()}, known_on FROM d) WHERE t <= 253402300799),
k AS (SELECT sale_day, known_on, (row_number() OVER (PARTITION BY sale_day ORDER BY known_on))::INTEGER AS revision FROM (SELECT DISTINCT sale_day, known_on FROM e))
SELECT k.sale_day, k.known_on, revision,
       count(*)::BIGINT AS sale_count, sum(amount) AS total_amount
FROM k JOIN e ON e.sale_day = k.sale_day AND e.known_on <= k.known_on GROUP BY ALL
"""
