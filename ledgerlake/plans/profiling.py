"""Profiling and approximate-statistics jobs over the landed transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import profiling
from ledgerlake.sources.tables import read_table


def _txns(spark, data_dir):
    return read_table(spark, data_dir, "landed_txns")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_profile(_txns(spark, data_dir))


def typed_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.typed_cast_failures(_txns(spark, data_dir))


def approx_distinct_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_distinct_by_column(_txns(spark, data_dir))


def approx_distinct_receivers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_distinct_receivers_by_region(_txns(spark, data_dir))


def approx_risk_quantiles_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_risk_quantiles_by_region(_txns(spark, data_dir))


def heavy_hitter_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receivers taking at least 1% of all transaction rows."""
    return profiling.heavy_hitters(_txns(spark, data_dir), "receiving_address", share=0.01)


# Oracle SQL (DuckDB dialect) for the exact profiles.
_TXN_TEXT = (
    '"timestamp", sending_address, receiving_address, amount, transaction_type, location_region, '
    "ip_prefix, login_frequency, session_duration, purchase_pattern, age_group, risk_score, anomaly"
)

COLUMN_PROFILE_SQL = f"""
WITH v AS (SELECT * FROM (SELECT {_TXN_TEXT} FROM landed_txns)
           UNPIVOT INCLUDE NULLS (val FOR col IN ({_TXN_TEXT})))
SELECT col AS "column", count(*) FILTER (WHERE val IS NULL)::BIGINT AS null_count,
       count(DISTINCT val)::BIGINT AS distinct_count,
       min(length(val))::INTEGER AS min_length, max(length(val))::INTEGER AS max_length
FROM v GROUP BY col
"""

_NUM = "regexp_full_match(trim({c}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')"

TYPED_CAST_FAILURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"column\", count({c})::BIGINT AS non_null_count, "
    f"(count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {_NUM.format(c=c)}))::BIGINT AS failure_count "
    f"FROM landed_txns"
    for name, c in [
        ("timestamp", '"timestamp"'),
        ("amount", "amount"),
        ("login_frequency", "login_frequency"),
        ("session_duration", "session_duration"),
        ("risk_score", "risk_score"),
    ]
)
