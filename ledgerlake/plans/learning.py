"""Learning jobs over the landed transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import learning
from ledgerlake.sources.tables import read_table


def anomaly_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.anomaly_classifier(read_table(spark, data_dir, "landed_txns"))


def risk_score_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.risk_score_regression(read_table(spark, data_dir, "landed_txns"))


def wallet_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.wallet_behavior_clusters(read_table(spark, data_dir, "landed_txns"))
