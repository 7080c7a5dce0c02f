"""Quality jobs: rule suites from ``dq_rules`` applied to the landed
transactions and to the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import is_number, strip
from ledgerlake.operators import profiling
from ledgerlake.operators.projections import project_raw, stamp_landing_date
from ledgerlake.operators.quality import FaultyRules, custom_rule, rules_from_table, split_by_rules, suite_report
from ledgerlake.schemas import PARTITION_COLUMN, TXN_COLUMNS
from ledgerlake.sources.files import scan_files
from ledgerlake.sources.lake import write_partitioned
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.workspace import scratch_path


def _txns(spark, data_dir):
    return read_table(spark, data_dir, "landed_txns")


def _suite(spark, data_dir, name):
    return rules_from_table(read_table(spark, data_dir, "dq_rules"), name)


def dq_suite_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default suite over all landed rows."""
    return suite_report(project_raw(_txns(spark, data_dir)), _suite(spark, data_dir, "default"))


def dq_suite_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extended suite (more completeness, a prefix list and sender uniqueness)."""
    return suite_report(project_raw(_txns(spark, data_dir)), _suite(spark, data_dir, "extended"))


def dq_suite_broken(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why the suite ``broken`` can't run: a row for each faulty rule that the error names."""
    faults = []
    try:
        suite_report(project_raw(_txns(spark, data_dir)), _suite(spark, data_dir, "broken"))
    except FaultyRules as error:
        faults = [(rule.rule_id, rule.column, rule.name, fault) for rule, fault in error.faults]
    return spark.createDataFrame(faults, "rule_id long, column_name string, rule_name string, fault string")


def dq_sales_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales suite over the typed sales fact."""
    return suite_report(read_table(spark, data_dir, "seller_sales"), _suite(spark, data_dir, "sales"))


def dq_report_by_load_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default suite per UTC landing day, as daily loads would report it."""
    rows = stamp_landing_date(_txns(spark, data_dir)).select(*TXN_COLUMNS, PARTITION_COLUMN)
    return suite_report(rows, _suite(spark, data_dir, "default"), group_by=[PARTITION_COLUMN])


def amount_is_number(c):
    """Holds for plain decimal numbers that are not negative."""
    return is_number(c) & (strip(c).try_cast("double") >= 0)


def timestamp_is_epoch_seconds(c):
    """Holds for exactly ten digits: epoch seconds between 2001 and 2286."""
    return c.rlike(r"^[0-9]{10}\z")


CUSTOM_RULES = [
    custom_rule("amount_is_number", "amount", amount_is_number),
    custom_rule("timestamp_is_epoch_seconds", "timestamp", timestamp_is_epoch_seconds),
]


def dq_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """User predicate rules in the standard report."""
    return suite_report(_txns(spark, data_dir), CUSTOM_RULES)


def dq_uniqueness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.uniqueness_profile(_txns(spark, data_dir))


def quarantine_failed_rows(spark: SparkSession, data_dir: str, lake: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Write rows passing the default row rules to the lake and the others to a
    quarantine folder with the same partitioning; return the quarantine.

    Every row lands in exactly one of the two places.
    """
    rules = _suite(spark, data_dir, "default")
    rows = stamp_landing_date(_txns(spark, data_dir))
    passing, failing = split_by_rules(rows, rules)
    lake = lake or scratch_path(spark, "lake")
    quarantine = quarantine or scratch_path(spark, "quarantine")
    write_partitioned(passing, lake)
    write_partitioned(failing, quarantine)
    return scan_files(spark, quarantine, "parquet", failing.schema).drop(PARTITION_COLUMN)


# Oracle SQL (DuckDB dialect) for the suite reports.  The rules are read
# from dq_rules and joined to every (column, value) of the unpivoted data,
# so one statement covers any suite of the three built-in rule kinds.
def _split_columns(columns: str) -> list[str]:
    depth, part, parts = 0, "", []
    for ch in columns:
        depth += ch == "("
        depth -= ch == ")"
        if ch == "," and depth == 0:
            parts.append(part)
            part = ""
        else:
            part += ch
    return parts + [part]


def _suite_report_sql(table: str, suite: str, columns: str, group: str = "") -> str:
    g = f"{group}, " if group else ""
    gsel = f"vc.{group}, " if group else ""
    names = ", ".join(
        '"' + part.strip().split(" AS ")[-1].strip().strip('"') + '"' for part in _split_columns(columns)
    )
    return f"""
WITH r AS (SELECT * FROM dq_rules WHERE suite = '{suite}' AND rule_name IS NOT NULL),
v AS (SELECT * FROM (SELECT {g}{columns} FROM {table})
      UNPIVOT INCLUDE NULLS (val FOR col IN ({names}))),
vc AS (SELECT {g}col, val, count(*) AS c FROM v GROUP BY ALL),
stats AS (
  SELECT {gsel}r.rule_id, r.column_name, r.rule_dimension, r.rule_name, sum(c) AS n,
    sum(CASE
      WHEN r.rule_name = 'check_if_not_null' THEN CASE WHEN val IS NULL THEN c ELSE 0 END
      WHEN r.rule_name = 'check_if_unique' THEN CASE WHEN val IS NOT NULL AND c > 1 THEN c ELSE 0 END
      ELSE CASE WHEN val IS NOT NULL AND NOT list_contains(r.value_set, val) THEN c ELSE 0 END END) AS u,
    sum(CASE WHEN r.rule_name = 'check_if_not_null' OR val IS NOT NULL THEN c ELSE 0 END) AS d
  FROM r JOIN vc ON vc.col = r.column_name GROUP BY ALL)
SELECT {g}column_name AS "column", rule_dimension AS dimension,
  CASE WHEN u = 0 THEN 'PASSED' ELSE 'FAILED' END AS status,
  CASE rule_name WHEN 'check_if_not_null' THEN 'expect_column_values_to_not_be_null'
                 WHEN 'check_if_unique' THEN 'expect_column_values_to_be_unique'
                 ELSE 'expect_column_values_to_be_in_set' END AS expectation_type,
  u::BIGINT AS unexpected_count, n::BIGINT AS element_count,
  CASE WHEN d > 0 THEN u * 100.0 / d END AS unexpected_percent,
  CASE WHEN d > 0 THEN 100.0 - u * 100.0 / d END AS percent
FROM stats
"""


_TXN_TEXT = (
    '"timestamp", sending_address, receiving_address, amount, transaction_type, location_region, '
    "ip_prefix, login_frequency, session_duration, purchase_pattern, age_group, risk_score, anomaly"
)

DQ_SUITE_REPORT_SQL = _suite_report_sql("landed_txns", "default", _TXN_TEXT)
DQ_SUITE_EXTENDED_SQL = _suite_report_sql("landed_txns", "extended", _TXN_TEXT)
DQ_SALES_SUITE_SQL = _suite_report_sql(
    "seller_sales",
    "sales",
    "CAST(seller_id AS VARCHAR) AS seller_id, CAST(store_id AS VARCHAR) AS store_id, "
    "CAST(product_id AS VARCHAR) AS product_id, CAST(sale_date AS VARCHAR) AS sale_date, "
    "CAST(quantity AS VARCHAR) AS quantity",
)
DQ_REPORT_BY_LOAD_DAY_SQL = _suite_report_sql(
    "(SELECT *, strftime(landed_at, '%Y%m%d') AS anomesdia FROM landed_txns)", "default", _TXN_TEXT, "anomesdia"
)

DQ_CUSTOM_RULES_SQL = """
WITH t AS (
  SELECT count(*) AS n, count(amount) AS da, count("timestamp") AS dt,
    count(*) FILTER (WHERE amount IS NOT NULL AND NOT coalesce(
      regexp_full_match(trim(amount), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
      AND TRY_CAST(trim(amount) AS DOUBLE) >= 0, false)) AS ua,
    count(*) FILTER (WHERE "timestamp" IS NOT NULL AND NOT regexp_full_match("timestamp", '[0-9]{10}')) AS ut
  FROM landed_txns),
r AS (
  SELECT 'amount' AS "column", 'amount_is_number' AS expectation_type, ua AS u, n, da AS d FROM t
  UNION ALL SELECT 'timestamp', 'timestamp_is_epoch_seconds', ut, n, dt FROM t)
SELECT "column", 'Validity' AS dimension, CASE WHEN u = 0 THEN 'PASSED' ELSE 'FAILED' END AS status,
  expectation_type, u::BIGINT AS unexpected_count, n::BIGINT AS element_count,
  CASE WHEN d > 0 THEN u * 100.0 / d END AS unexpected_percent,
  CASE WHEN d > 0 THEN 100.0 - u * 100.0 / d END AS percent
FROM r
"""

DQ_UNIQUENESS_PROFILE_SQL = f"""
WITH v AS (SELECT * FROM (SELECT {_TXN_TEXT} FROM landed_txns)
           UNPIVOT INCLUDE NULLS (val FOR col IN ({_TXN_TEXT}))),
vc AS (SELECT col, val, count(*) AS c FROM v GROUP BY ALL)
SELECT col AS "column",
  sum(CASE WHEN val IS NOT NULL THEN c ELSE 0 END)::BIGINT AS non_null_count,
  sum(CASE WHEN val IS NOT NULL AND c > 1 THEN c ELSE 0 END)::BIGINT AS unexpected_count,
  CASE WHEN sum(CASE WHEN val IS NOT NULL THEN c ELSE 0 END) > 0 THEN
    sum(CASE WHEN val IS NOT NULL AND c > 1 THEN c ELSE 0 END) * 100.0
    / sum(CASE WHEN val IS NOT NULL THEN c ELSE 0 END) END AS unexpected_percent
FROM vc GROUP BY col
"""

QUARANTINE_FAILED_ROWS_SQL = """
WITH f AS (
  SELECT *, list_sort(list_filter([
    CASE WHEN "timestamp" IS NULL THEN 'timestamp' END,
    CASE WHEN sending_address IS NULL THEN 'sending_address' END,
    CASE WHEN receiving_address IS NULL THEN 'receiving_address' END,
    CASE WHEN transaction_type NOT IN ('purchase', 'transfer', 'sale', 'phishing', 'scam') THEN 'transaction_type' END,
    CASE WHEN location_region NOT IN ('North America', 'South America', 'Europe', 'Africa', 'Asia') THEN 'location_region' END,
    CASE WHEN purchase_pattern NOT IN ('high_value', 'focused', 'random') THEN 'purchase_pattern' END,
    CASE WHEN age_group NOT IN ('new', 'established', 'veteran') THEN 'age_group' END,
    CASE WHEN anomaly NOT IN ('low_risk', 'moderate_risk', 'high_risk') THEN 'anomaly' END
  ], lambda x: x IS NOT NULL)) AS failed_columns
  FROM landed_txns)
SELECT * FROM f WHERE len(failed_columns) > 0
"""

DQ_SUITE_BROKEN_SQL = """
SELECT * FROM (
  SELECT rule_id, column_name, rule_name,
         CASE WHEN rule_name NOT IN ('check_if_not_null', 'check_if_unique', 'check_if_values_in_list') THEN 'unknown_rule'
              WHEN rule_name = 'check_if_values_in_list' AND value_set IS NULL THEN 'missing_value_set'
              WHEN rule_name = 'check_if_values_in_list' AND list_count(value_set) < len(value_set) THEN 'null_in_value_set' END AS fault
  FROM dq_rules WHERE suite = 'broken' AND rule_name IS NOT NULL)
WHERE fault IS NOT NULL
"""
