"""Learning jobs: the classifier beats the majority label on held-out landings."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlake.operators.learning import anomaly_classifier, risk_score_regression, wallet_behavior_clusters
from ledgerlake.sources.tables import read_table


def test_classifier_beats_majority_baseline(spark, data_root):
    txns = read_table(spark, f"{data_root}/sf0.01", "landed_txns")
    row = anomaly_classifier(txns).first()
    assert row.train_rows > 0 and row.test_rows > 0
    assert row.accuracy >= row.baseline_accuracy


def test_category_with_a_thousand_values_trains(spark, data_root):
    txns = read_table(spark, f"{data_root}/sf0.001", "landed_txns")
    many = txns.withColumn("ip_prefix", F.pmod(F.xxhash64("timestamp", "amount"), F.lit(1000)).cast("string"))
    assert anomaly_classifier(many).first().train_rows > 0


def test_regression_and_clusters_run(spark, data_root):
    txns = read_table(spark, f"{data_root}/sf0.01", "landed_txns")
    reg = risk_score_regression(txns).first()
    assert reg.rmse is not None and reg.rmse <= reg.baseline_rmse * 1.05
    clusters = wallet_behavior_clusters(txns)
    assert clusters.count() == clusters.select("address").distinct().count()
