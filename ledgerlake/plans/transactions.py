"""Jobs over the landed transactions table (``landed_txns``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import transactions as tx
from ledgerlake.operators.projections import project_raw
from ledgerlake.sources.sinks import write_result
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.workspace import scratch_path


def _txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_txns")


def _written(spark: SparkSession, df: DataFrame, purpose: str, target: str | None) -> DataFrame:
    """Write ``df`` to ``target`` (default: a fresh shared folder) and read it back."""
    target = target or scratch_path(spark, purpose)
    write_result(df, target)
    return spark.read.parquet(target) if "/" in target else spark.table(target)


def top_latest_sales(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Top three latest sales by amount, numeric ordering, written to ``target``."""
    result = tx.top_latest_sales(project_raw(_txns(spark, data_dir)), k=3, order="numeric")
    return _written(spark, result, "top_latest_sales", target)


def top_latest_sales_lexical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three latest sales with the original text ordering."""
    return tx.top_latest_sales(project_raw(_txns(spark, data_dir)), k=3, order="lexical")


def latest_sale_per_receiver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every receiver's most recent sale."""
    return tx.latest_sale_per_receiver(_txns(spark, data_dir))


def region_risk_ranking(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Mean risk score per region, highest first, written to ``target``."""
    result = tx.region_risk_ranking(project_raw(_txns(spark, data_dir)))
    written = _written(spark, result, "region_risk_ranking", target)
    return written.orderBy(written["avg_risk_score"].desc_nulls_last(), written["location_region"].asc_nulls_last())


def region_risk_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.region_risk_by_type(_txns(spark, data_dir))


def anomaly_mix_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.anomaly_mix_by_region(_txns(spark, data_dir))


def top_receivers_by_sale_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.top_receivers_by_sale_volume(_txns(spark, data_dir), k=10)


def daily_sale_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.daily_sale_volume(_txns(spark, data_dir))


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.late_arrivals_report(_txns(spark, data_dir))


def address_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.address_variants(_txns(spark, data_dir))


def sender_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.sender_activity_summary(_txns(spark, data_dir))


# Oracle SQL (DuckDB dialect, tables as views under their names) that
# states each job's result independently of its Spark plan; tests compare
# the two.  A number is the trimmed text when it matches the plain decimal
# pattern; an event time is trimmed all-digit text.
def _num(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') "
        f"THEN TRY_CAST(trim({c}) AS DOUBLE) END"
    )


def _digits(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END"


LATEST_SALE_PER_RECEIVER_SQL = f"""
WITH s AS (
  SELECT receiving_address, "timestamp", amount, {_num('"timestamp"')} AS tn, {_num('amount')} AS an
  FROM landed_txns WHERE transaction_type = 'sale'),
l AS (
  SELECT *, row_number() OVER (PARTITION BY receiving_address
    ORDER BY tn DESC NULLS LAST, an DESC NULLS LAST, amount ASC NULLS LAST, "timestamp" ASC NULLS LAST) AS rn
  FROM s)
SELECT receiving_address, "timestamp", amount FROM l WHERE rn = 1
"""

TOP_LATEST_SALES_SQL = f"""
WITH s AS (
  SELECT receiving_address, "timestamp", amount, {_num('"timestamp"')} AS tn, {_num('amount')} AS an
  FROM landed_txns WHERE transaction_type = 'sale'),
l AS (
  SELECT *, row_number() OVER (PARTITION BY receiving_address
    ORDER BY tn DESC NULLS LAST, an DESC NULLS LAST, amount ASC NULLS LAST, "timestamp" ASC NULLS LAST) AS rn
  FROM s)
SELECT receiving_address, amount, "timestamp" FROM l WHERE rn = 1
ORDER BY an DESC NULLS LAST, receiving_address ASC NULLS LAST LIMIT 3
"""

TOP_LATEST_SALES_LEXICAL_SQL = """
WITH l AS (
  SELECT receiving_address, amount, "timestamp", row_number() OVER (PARTITION BY receiving_address
    ORDER BY "timestamp" DESC NULLS LAST, amount DESC NULLS LAST) AS rn
  FROM landed_txns WHERE transaction_type = 'sale')
SELECT receiving_address, amount, "timestamp" FROM l WHERE rn = 1
ORDER BY amount DESC NULLS LAST, receiving_address ASC NULLS LAST LIMIT 3
"""

REGION_RISK_RANKING_SQL = f"""
SELECT location_region, avg({_num('risk_score')}) AS avg_risk_score
FROM landed_txns GROUP BY location_region
ORDER BY avg_risk_score DESC NULLS LAST, location_region ASC NULLS LAST
"""

REGION_RISK_BY_TYPE_SQL = f"""
SELECT location_region, transaction_type, count(*)::BIGINT AS row_count,
       avg({_num('risk_score')}) AS avg_risk_score
FROM landed_txns GROUP BY location_region, transaction_type
"""

ANOMALY_MIX_BY_REGION_SQL = """
SELECT location_region, anomaly, count(*)::BIGINT AS row_count,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY location_region) AS share
FROM landed_txns GROUP BY location_region, anomaly
"""

TOP_RECEIVERS_BY_SALE_VOLUME_SQL = f"""
SELECT receiving_address, count(*)::BIGINT AS sale_count, sum({_num('amount')}) AS total_amount
FROM landed_txns WHERE transaction_type = 'sale' AND receiving_address IS NOT NULL
GROUP BY receiving_address
ORDER BY total_amount DESC NULLS LAST, receiving_address ASC LIMIT 10
"""

DAILY_SALE_VOLUME_SQL = f"""
WITH s AS (
  SELECT {_digits('"timestamp"')} AS sec, {_num('amount')} AS a
  FROM landed_txns WHERE transaction_type = 'sale')
SELECT DATE '1970-01-01' + CAST(sec // 86400 AS INTEGER) AS sale_day,
       count(*)::BIGINT AS sale_count, sum(a) AS total_amount
FROM s WHERE sec IS NOT NULL AND sec <= 253402300799 GROUP BY 1
"""

LATE_ARRIVALS_REPORT_SQL = f"""
WITH s AS (
  SELECT CAST(landed_at AS DATE) AS landing_day,
         epoch_us(landed_at) // 1000000 - {_digits('"timestamp"')} AS lag
  FROM landed_txns)
SELECT landing_day, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE lag > 86400)::BIGINT AS late_count,
       max(lag)::BIGINT AS max_lag_seconds
FROM s GROUP BY landing_day
"""

ADDRESS_VARIANTS_SQL = """
WITH p AS (
  SELECT sending_address AS raw FROM landed_txns
  UNION ALL SELECT receiving_address FROM landed_txns),
q AS (SELECT lower(trim(raw)) AS normal_address, raw FROM p WHERE raw IS NOT NULL)
SELECT normal_address, count(DISTINCT raw)::BIGINT AS variant_count, count(*)::BIGINT AS occurrences
FROM q GROUP BY normal_address HAVING count(DISTINCT raw) >= 2
"""

SENDER_ACTIVITY_SUMMARY_SQL = f"""
WITH b AS (
  SELECT NULLIF(lower(trim(sending_address)), '') AS sender,
         NULLIF(lower(trim(receiving_address)), '') AS r,
         {_num('amount')} AS a, {_digits('"timestamp"')} AS t
  FROM landed_txns)
SELECT sender, count(*)::BIGINT AS row_count, count(DISTINCT r)::BIGINT AS distinct_receivers,
       sum(a) AS total_amount, min(t) AS first_ts, max(t) AS last_ts
FROM b WHERE sender IS NOT NULL GROUP BY sender
"""
