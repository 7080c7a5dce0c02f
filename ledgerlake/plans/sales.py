"""Jobs over the sales fact (``seller_sales``) and seller dimension (``sellers``).

The default period is the first half of 2024, product 1 is ``PROD_1`` and
product 2 is ``PROD_2``; every job takes them as keyword arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import forecasting
from ledgerlake.operators import sales as ops
from ledgerlake.operators.projections import filter_product_period
from ledgerlake.sources.tables import read_table

START, END = "2024-01-01", "2024-06-30"


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "seller_sales")


def _sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sellers")


def sellers_above_average_peer(spark: SparkSession, data_dir: str, start=START, end=END, threshold=1000) -> DataFrame:
    return ops.sellers_above_average(
        _sales(spark, data_dir), _sellers(spark, data_dir), "PROD_1", "PROD_2", start, end, threshold, "peer"
    )


def sellers_above_average_own(spark: SparkSession, data_dir: str, start=START, end=END, threshold=1000) -> DataFrame:
    return ops.sellers_above_average(
        _sales(spark, data_dir), _sellers(spark, data_dir), "PROD_1", "PROD_2", start, end, threshold, "own"
    )


def avg_in_qualifying_stores(spark: SparkSession, data_dir: str, start=START, end=END, threshold=1000) -> DataFrame:
    """Mean product-2 quantity of sellers whose home store sells much of it."""
    return ops.avg_in_qualifying_stores(_sales(spark, data_dir), _sellers(spark, data_dir), "PROD_2", start, end, threshold)


def above_group_average(spark: SparkSession, data_dir: str, start=START, end=END, threshold=1000) -> DataFrame:
    """The sales that beat their own seller's average, as evidence for who is above average."""
    sales, sellers = _sales(spark, data_dir), _sellers(spark, data_dir)
    first = ops.lowest_store_average(sales, sellers, "PROD_1", start, end).withColumn("product_id", F.lit("PROD_1"))
    second = ops.avg_in_qualifying_stores(sales, sellers, "PROD_2", start, end, threshold).withColumn("product_id", F.lit("PROD_2"))
    return ops.above_group_average(sales, first.unionByName(second), ["seller_id", "product_id"])


def store_demand_forecast(spark: SparkSession, data_dir: str, start=dt.date(2024, 10, 1), months=3) -> DataFrame:
    """Each store's monthly units for the last quarter of 2024, forecast from the months before it."""
    return forecasting.forecast_store_demand(_sales(spark, data_dir), start, months)


def sellers_rising(spark: SparkSession, data_dir: str, product="PROD_1", start=START, end=END) -> DataFrame:
    return ops.sellers_rising(_sales(spark, data_dir), product, start, end)


def stores_over_threshold(spark: SparkSession, data_dir: str, product="PROD_2", start=START, end=END, threshold=1000) -> DataFrame:
    return ops.stores_over_threshold(_sales(spark, data_dir), product, start, end, threshold)


def min_pairwise_delta(spark: SparkSession, data_dir: str, product="PROD_1", start=START, end=END) -> DataFrame:
    return ops.min_pairwise_delta(filter_product_period(_sales(spark, data_dir), product, start, end))


def sellers_rising_by_product(spark: SparkSession, data_dir: str, start=START, end=END) -> DataFrame:
    return ops.sellers_rising_by_product(_sales(spark, data_dir), start, end)


def top_sellers_per_store(spark: SparkSession, data_dir: str, product="PROD_1", start=START, end=END) -> DataFrame:
    return ops.top_sellers_per_store(_sales(spark, data_dir), product, start, end, k=3)


def seller_cumulative_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.seller_cumulative_quantity(_sales(spark, data_dir))


def approx_store_median_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_store_median_quantity(_sales(spark, data_dir))


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.orphan_sales(_sales(spark, data_dir), _sellers(spark, data_dir))


def sales_outside_home_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sales_outside_home_store(_sales(spark, data_dir), _sellers(spark, data_dir))


def monthly_store_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.monthly_store_product_totals(_sales(spark, data_dir))


def seller_product_summary(spark: SparkSession, data_dir: str, start=START, end=END) -> DataFrame:
    return ops.seller_product_summary(_sales(spark, data_dir), start, end)


# Oracle SQL (DuckDB dialect) stating each job's result; the pairwise
# queries use the plain quadratic self-join that the Spark plan avoids.
_PERIOD = "sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'"

STORES_OVER_THRESHOLD_SQL = f"""
SELECT store_id, sum(quantity)::BIGINT AS total_quantity FROM seller_sales
WHERE product_id = 'PROD_2' AND {_PERIOD} AND store_id IS NOT NULL AND quantity IS NOT NULL
GROUP BY store_id HAVING sum(quantity) > 1000
"""

_PRODUCT_1 = f"""
WITH sold AS (
  SELECT seller_id, sale_date, quantity FROM seller_sales
  WHERE product_id = 'PROD_1' AND {_PERIOD} AND seller_id IS NOT NULL AND quantity IS NOT NULL)
"""

# For each sale, the least sold on any day after it; a sale on the last day has no such day.
MIN_PAIRWISE_DELTA_SQL = _PRODUCT_1 + """
SELECT seller_id,
       min((SELECT min(later.quantity) FROM sold later WHERE later.seller_id = sold.seller_id AND later.sale_date > sold.sale_date) - quantity)::BIGINT AS min_delta
FROM sold GROUP BY seller_id HAVING count(DISTINCT sale_date) > 1
"""

# Sellers with several days of sales, less those who ever sold no more than on some day before.
SELLERS_RISING_SQL = _PRODUCT_1 + """
SELECT seller_id FROM sold GROUP BY seller_id HAVING count(DISTINCT sale_date) > 1
EXCEPT
SELECT seller_id FROM sold WHERE EXISTS (
  SELECT 1 FROM sold past WHERE past.seller_id = sold.seller_id AND past.sale_date < sold.sale_date AND past.quantity >= sold.quantity)
"""

# The least of each day must exceed the most of all days before.
SELLERS_RISING_BY_PRODUCT_SQL = f"""
WITH days AS (
  SELECT product_id, seller_id, sale_date, min(quantity) AS lowest, max(quantity) AS highest FROM seller_sales
  WHERE {_PERIOD} AND product_id IS NOT NULL AND seller_id IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL),
steps AS (
  SELECT product_id, seller_id, lowest - max(highest) OVER (
    PARTITION BY product_id, seller_id ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS rise
  FROM days)
SELECT product_id, seller_id FROM steps GROUP BY ALL HAVING min(rise) > 0
"""

_ABOVE_AVERAGE_BASE = f"""
WITH base AS (
  SELECT * FROM seller_sales
  WHERE seller_id IS NOT NULL AND store_id IS NOT NULL AND sale_date IS NOT NULL AND quantity IS NOT NULL
    AND {_PERIOD}),
q AS (SELECT store_id FROM base WHERE product_id = 'PROD_2' GROUP BY store_id HAVING sum(quantity) > 1000),
p1 AS (SELECT * FROM base WHERE product_id = 'PROD_1' AND seller_id IN (SELECT seller_id FROM sellers)),
p2 AS (SELECT * FROM base WHERE product_id = 'PROD_2'
       AND seller_id IN (SELECT seller_id FROM sellers WHERE home_store_id IN (SELECT store_id FROM q))),
m1 AS (SELECT store_id, seller_id, avg(quantity) AS m FROM p1 GROUP BY store_id, seller_id),
m2 AS (SELECT seller_id, avg(quantity) AS m FROM p2 GROUP BY seller_id)
"""

SELLERS_ABOVE_AVERAGE_PEER_SQL = _ABOVE_AVERAGE_BASE + """,
a AS (SELECT DISTINCT m1.seller_id FROM m1
      JOIN (SELECT store_id, avg(quantity) AS m FROM p1 GROUP BY store_id) t USING (store_id) WHERE m1.m > t.m),
b AS (SELECT seller_id FROM m2 WHERE m > (SELECT avg(quantity) FROM p2))
SELECT seller_id FROM a WHERE seller_id IN (SELECT seller_id FROM b)
"""

SELLERS_ABOVE_AVERAGE_OWN_SQL = _ABOVE_AVERAGE_BASE + """,
a AS (SELECT DISTINCT m1.seller_id FROM m1 JOIN seller_sales v ON v.seller_id = m1.seller_id
      WHERE v.product_id = 'PROD_1' AND v.quantity > m1.m),
b AS (SELECT DISTINCT m2.seller_id FROM m2 JOIN seller_sales v ON v.seller_id = m2.seller_id
      WHERE v.product_id = 'PROD_2' AND v.quantity > m2.m)
SELECT seller_id FROM a WHERE seller_id IN (SELECT seller_id FROM b)
"""

TOP_SELLERS_PER_STORE_SQL = f"""
WITH t AS (
  SELECT store_id, seller_id, sum(quantity)::BIGINT AS total_quantity FROM seller_sales
  WHERE product_id = 'PROD_1' AND {_PERIOD}
    AND store_id IS NOT NULL AND seller_id IS NOT NULL AND quantity IS NOT NULL
  GROUP BY store_id, seller_id),
r AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY total_quantity DESC, seller_id) AS rk FROM t)
SELECT store_id, rk::INTEGER AS rank, seller_id, total_quantity FROM r WHERE rk <= 3
"""

SELLER_CUMULATIVE_QUANTITY_SQL = """
WITH d AS (
  SELECT seller_id, sale_date, sum(quantity)::BIGINT AS day_quantity FROM seller_sales
  WHERE seller_id IS NOT NULL AND sale_date IS NOT NULL AND quantity IS NOT NULL
  GROUP BY seller_id, sale_date)
SELECT seller_id, sale_date, day_quantity,
       (sum(day_quantity) OVER (PARTITION BY seller_id ORDER BY sale_date))::BIGINT AS cumulative_quantity
FROM d
"""

ORPHAN_SALES_SQL = """
SELECT seller_id, count(*)::BIGINT AS sale_count, sum(quantity)::BIGINT AS total_quantity
FROM seller_sales WHERE seller_id IS NULL OR seller_id NOT IN (SELECT seller_id FROM sellers)
GROUP BY seller_id
"""

SALES_OUTSIDE_HOME_STORE_SQL = """
SELECT s.seller_id, h.home_store_id, count(*)::BIGINT AS sale_count,
       (count(*) FILTER (WHERE s.store_id <> h.home_store_id))::BIGINT AS away_count,
       (count(*) FILTER (WHERE s.store_id <> h.home_store_id))::DOUBLE / count(*) AS away_share
FROM seller_sales s JOIN sellers h ON s.seller_id = h.seller_id
WHERE h.home_store_id IS NOT NULL AND s.store_id IS NOT NULL
GROUP BY s.seller_id, h.home_store_id
"""

MONTHLY_STORE_PRODUCT_TOTALS_SQL = """
SELECT store_id, product_id, CAST(date_trunc('month', sale_date) AS DATE) AS month,
       count(*)::BIGINT AS sale_count, sum(quantity)::BIGINT AS total_quantity
FROM seller_sales WHERE sale_date IS NOT NULL GROUP BY ALL
"""

SELLER_PRODUCT_SUMMARY_SQL = f"""
SELECT seller_id, product_id, count(*)::BIGINT AS sale_count, sum(quantity)::BIGINT AS total_quantity,
       avg(quantity) AS avg_quantity, min(quantity) AS min_quantity, max(quantity) AS max_quantity
FROM seller_sales WHERE {_PERIOD} AND seller_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY seller_id, product_id
"""

_BUSY_STORES = """
WITH period AS (SELECT * FROM seller_sales WHERE sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'),
busy AS (
  SELECT seller_id, (SELECT avg(p.quantity) FROM period p WHERE p.seller_id = sellers.seller_id AND p.product_id = 'PROD_2') AS avg_quantity
  FROM sellers
  WHERE (SELECT sum(quantity) FROM period p WHERE p.store_id = home_store_id AND p.product_id = 'PROD_2') > 1000
    AND seller_id IN (SELECT seller_id FROM period WHERE product_id = 'PROD_2'))
"""

AVG_IN_QUALIFYING_STORES_SQL = _BUSY_STORES + "SELECT seller_id, avg_quantity FROM busy"

ABOVE_GROUP_AVERAGE_SQL = _BUSY_STORES + """
, means AS (
  SELECT DISTINCT seller_id, 'PROD_1' AS product_id, min(avg(quantity)) OVER (PARTITION BY seller_id) AS avg_quantity
  FROM period WHERE product_id = 'PROD_1' AND seller_id IN (SELECT seller_id FROM sellers) GROUP BY seller_id, store_id
  UNION ALL SELECT seller_id, 'PROD_2', avg_quantity FROM busy)
SELECT s.seller_id, s.store_id, s.product_id, s.sale_date, s.quantity, m.avg_quantity
FROM seller_sales s JOIN means m USING (seller_id, product_id) WHERE s.quantity > m.avg_quantity
"""
