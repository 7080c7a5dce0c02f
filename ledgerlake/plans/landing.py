"""Jobs over the landing bookkeeping: notifications (``landing_events``) and landed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import landing, profiling
from ledgerlake.operators.quality import IN_LIST, rules_from_table
from ledgerlake.sources.tables import read_table


def file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.file_arrivals(read_table(spark, data_dir, "landing_events"))


def landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.landing_reconciliation(
        read_table(spark, data_dir, "landing_events"), read_table(spark, data_dir, "landed_txns")
    )


def file_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.file_row_counts(read_table(spark, data_dir, "landed_txns"))


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.dedupe_transactions(read_table(spark, data_dir, "landed_txns"))


def standardize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed rows in one spelling and typed, with the categories that the default rule suite accepts."""
    rules = rules_from_table(read_table(spark, data_dir, "dq_rules"), "default")
    accepted = {r.column: r.value_set for r in rules if r.name == IN_LIST}
    return landing.standardize_transactions(read_table(spark, data_dir, "landed_txns"), accepted)


def repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.repeated_rows(read_table(spark, data_dir, "landed_txns"))


# Oracle SQL (DuckDB dialect).
FILE_ARRIVALS_SQL = """
WITH e AS (SELECT DISTINCT * FROM landing_events),
c AS (SELECT * FROM e WHERE event_name = 'ObjectCreated:Put'),
x AS (SELECT object_key, min(event_time) AS expired_at FROM e
      WHERE event_name = 'LifecycleExpiration:Delete' GROUP BY object_key)
SELECT c.object_key, min(event_time) AS first_created_at, count(DISTINCT event_id)::BIGINT AS creation_count,
       arg_max(size_bytes, (event_time, event_id)) AS last_size_bytes, any_value(x.expired_at) AS expired_at
FROM c LEFT JOIN x USING (object_key) GROUP BY c.object_key
"""

LANDING_RECONCILIATION_SQL = """
WITH n AS (SELECT object_key, count(DISTINCT event_id) AS notice_count FROM landing_events
           WHERE event_name = 'ObjectCreated:Put' GROUP BY object_key),
r AS (SELECT source_file AS object_key, count(*) AS row_count FROM landed_txns GROUP BY source_file)
SELECT object_key, coalesce(notice_count, 0)::BIGINT AS notice_count, coalesce(row_count, 0)::BIGINT AS row_count,
       CASE WHEN coalesce(notice_count, 0) = 0 THEN 'no_notice'
            WHEN coalesce(row_count, 0) = 0 THEN 'no_rows' ELSE 'ok' END AS status
FROM n FULL OUTER JOIN r USING (object_key)
"""

FILE_ROW_COUNTS_SQL = """
WITH l AS (SELECT source_file, landed_at, count(*)::BIGINT AS row_count FROM landed_txns GROUP BY ALL)
SELECT *, (row_number() OVER (PARTITION BY source_file ORDER BY landed_at))::INTEGER AS landing_number,
       row_number() OVER (PARTITION BY source_file ORDER BY landed_at) > 1 AS is_relanding
FROM l
"""

DEDUPE_TRANSACTIONS_SQL = """
SELECT "timestamp", sending_address, receiving_address, amount, transaction_type, location_region, ip_prefix,
       login_frequency, session_duration, purchase_pattern, age_group, risk_score, anomaly,
       min(landed_at) AS first_landed_at, count(*)::BIGINT AS copies
FROM landed_txns GROUP BY ALL
"""

REPEATED_ROWS_SQL = """
WITH d AS (SELECT *, count(*) AS c FROM landed_txns GROUP BY ALL)
SELECT source_file, landed_at, sum(c)::BIGINT AS row_count, count(*)::BIGINT AS distinct_rows,
       (sum(c) - count(*))::BIGINT AS repeated_count
FROM d GROUP BY source_file, landed_at HAVING sum(c) > count(*)
"""
