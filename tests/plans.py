"""Looking at the plans that adaptive execution arrives at."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_SMALL = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
}


@contextmanager
def split_joins(spark: SparkSession) -> Iterator[Callable[[DataFrame], bool]]:
    """Gives a check that runs a DataFrame and tells whether a join of it split a frequent key, with limits fit for small data."""
    before = {k: spark.conf.get(k, None) for k in _SMALL}
    for k, v in _SMALL.items():
        spark.conf.set(k, v)

    def is_split(df: DataFrame) -> bool:
        df._jdf.collectToPython()
        return "skew=true" in df._jdf.queryExecution().executedPlan().toString()

    try:
        yield is_split
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
