"""Learning from transaction features with Spark ML.

Features come from the raw text columns: plain decimal numbers become
doubles (with a missing-value flag, since trees split on the sentinel),
categories are indexed with an "unknown" bucket for values unseen in
training.  Models train and score on the executors; only fitted model
parameters and one-row metrics reach the driver.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import normal_address, strip, to_number

NUMERIC_FEATURES = ["amount", "login_frequency", "session_duration", "risk_score"]
CATEGORY_FEATURES = ["transaction_type", "location_region", "ip_prefix", "purchase_pattern", "age_group"]
LABELS = ["low_risk", "moderate_risk", "high_risk"]
TRAIN_BEFORE = _dt.datetime(2024, 6, 1)


def feature_frame(txns: DataFrame, numeric: Sequence[str], label: str | None = None) -> DataFrame:
    """Numeric columns parsed (NULL as -1 plus a flag) and categories kept as text."""
    cols = []
    for c in numeric:
        v = to_number(c)
        cols.append(F.coalesce(v, F.lit(-1.0)).alias(f"num_{c}"))
        cols.append(v.isNull().cast("double").alias(f"missing_{c}"))
    # A hash needs no pass over the data and takes any number of values; trees cut its range where values differ.
    cats = [F.pmod(F.xxhash64(F.coalesce(F.col(c), F.lit("<null>"))), F.lit(1 << 20)).cast("double").alias(f"cat_{c}") for c in CATEGORY_FEATURES]
    extra = [F.col(label)] if label else []
    return txns.select("landed_at", *cols, *cats, *extra)


def _assembler(numeric: Sequence[str]) -> VectorAssembler:
    inputs = [f"num_{c}" for c in numeric] + [f"missing_{c}" for c in numeric] + [f"cat_{c}" for c in CATEGORY_FEATURES]
    return VectorAssembler(inputCols=inputs, outputCol="features")


def split_by_landing(rows: DataFrame, cutoff: _dt.datetime = TRAIN_BEFORE) -> tuple[DataFrame, DataFrame]:
    """Rows landed before ``cutoff`` train; rows landed on or after it test."""
    at = F.lit(cutoff.isoformat(" ")).cast("timestamp_ntz")
    return rows.where(F.col("landed_at") < at), rows.where(F.col("landed_at") >= at)


def anomaly_classifier(txns: DataFrame, seed: int = 7) -> DataFrame:
    """Train a random forest for the anomaly label; report held-out accuracy next to
    the accuracy of always answering the most frequent training label."""
    rows = feature_frame(txns.where(F.col("anomaly").isin(LABELS)), NUMERIC_FEATURES, "anomaly")
    train, test = split_by_landing(rows)
    label = StringIndexer(inputCol="anomaly", outputCol="label")
    forest = RandomForestClassifier(numTrees=30, maxDepth=8, maxBins=64, seed=seed)
    model = Pipeline(stages=[_assembler(NUMERIC_FEATURES), label, forest]).fit(train)
    majority = (
        train.groupBy("anomaly").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.asc("anomaly")).first()
    )
    majority_label = majority["anomaly"] if majority else None
    labels = model.stages[-2].labels
    scored = model.transform(test.withColumnRenamed("anomaly", "_truth").withColumn("anomaly", F.lit(LABELS[0])))
    predicted = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1)
    metrics = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("_truth") == F.lit(majority_label)).cast("double")).alias("baseline_accuracy"),
        F.avg((F.col("_truth") == predicted).cast("double")).alias("accuracy"),
    )
    return metrics.select(
        F.lit(train.count()).cast("bigint").alias("train_rows"),
        F.col("test_rows").cast("bigint"),
        "baseline_accuracy",
        "accuracy",
    )


def risk_score_regression(txns: DataFrame, seed: int = 7) -> DataFrame:
    """Predict the numeric risk score from the other features (not the anomaly label,
    which is derived from it); report test RMSE and R² next to a mean-only baseline."""
    others = [c for c in NUMERIC_FEATURES if c != "risk_score"]
    labelled = txns.withColumn("label", to_number("risk_score")).where(F.col("label").isNotNull())
    rows = feature_frame(labelled, others, "label")
    train, test = split_by_landing(rows)
    forest = RandomForestRegressor(numTrees=30, maxDepth=8, maxBins=64, seed=seed)
    model = Pipeline(stages=[_assembler(others), forest]).fit(train)
    mean = train.agg(F.avg("label")).first()[0]
    err = F.col("prediction") - F.col("label")
    scored = model.transform(test)
    return scored.agg(
        F.lit(train.count()).cast("bigint").alias("train_rows"),
        F.count(F.lit(1)).cast("bigint").alias("test_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sqrt(F.avg((F.col("label") - F.lit(mean)) ** 2)).alias("baseline_rmse"),
        (F.lit(1.0) - F.avg(err * err) / F.avg((F.col("label") - F.lit(mean)) ** 2)).alias("r2"),
    )


TYPES = ["purchase", "transfer", "sale", "phishing", "scam"]


def wallet_features(txns: DataFrame) -> DataFrame:
    """Per sending wallet (normal form): activity, amounts, type mix, session habits."""
    amount = to_number("amount")
    aggs = [
        F.count(F.lit(1)).alias("row_count"),
        F.avg(F.log1p(F.greatest(amount, F.lit(0.0)))).alias("mean_log_amount"),
        F.avg(to_number("session_duration")).alias("mean_session"),
        F.avg(to_number("login_frequency")).alias("mean_logins"),
        F.avg(to_number("risk_score")).alias("mean_risk"),
        F.approx_count_distinct("location_region").alias("regions"),
    ] + [F.avg((F.lower(strip("transaction_type")) == F.lit(t)).cast("double")).alias(f"share_{t}") for t in TYPES]
    per_wallet = txns.select("*", normal_address("sending_address").alias("address")).where(
        F.col("address").isNotNull()
    )
    out = per_wallet.groupBy("address").agg(*aggs)
    filled = [F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in out.columns if c not in ("address", "row_count")]
    return out.select("address", F.log1p("row_count").alias("log_rows"), "row_count", *filled)


def wallet_behavior_clusters(txns: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """K-means clusters of standardised wallet behaviour: ``(address, cluster, row_count)``."""
    features = wallet_features(txns)
    inputs = [c for c in features.columns if c not in ("address", "row_count")]
    assembler = VectorAssembler(inputCols=inputs, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(features)
    return model.transform(features).select("address", F.col("cluster").cast("int"), "row_count")
