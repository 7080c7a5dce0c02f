"""Streaming jobs on small hand-made landings, restarted between landings."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T
from ledgerlake.operators.transactions import latest_sale_per_receiver
from ledgerlake.schemas import LANDED_SCHEMA, TXN_COLUMNS
from ledgerlake.streaming import announced
from tests.plans import split_joins

T0 = dt.datetime(2024, 1, 1, 12)


def _row(recv, ts, amount, kind="sale", region="Asia", landed=T0, source="landing/a.csv"):
    rec = dict.fromkeys(TXN_COLUMNS)
    rec.update(receiving_address=recv, timestamp=ts, amount=amount, transaction_type=kind, location_region=region)
    rec["risk_score"] = "10"
    return tuple(rec[c] for c in TXN_COLUMNS) + (source, landed)


WAVES = [
    [_row("r1", "100", "5"), _row("r1", "100", "5"), _row("r2", "50", "7", region=None)],
    [_row("r1", "200", "1", landed=T0 + dt.timedelta(days=1), source="landing/b.csv"),
     _row("r2", "50", "7", region=None, landed=T0 + dt.timedelta(days=2), source="landing/a.csv")],
    [_row(None, "300", "2", landed=T0 + dt.timedelta(days=3), source="landing/c.csv")],
]


def _all_rows(spark):
    return spark.createDataFrame([r for w in WAVES for r in w], LANDED_SCHEMA)


def _csv(path, header, lines, when):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(",".join(header) + "\n" + "".join(",".join(line) + "\n" for line in lines))
    stamp = (when - dt.datetime(1970, 1, 1)).total_seconds()
    os.utime(path, (stamp, stamp))


HEADER = ",".join(TXN_COLUMNS) + "\n"


def _land(folder, name, rows, modified=None):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as file:
        file.write(HEADER + "".join(",".join([str(r)] + ["x"] * (len(TXN_COLUMNS) - 1)) + "\n" for r in rows))
    if modified:
        os.utime(path, (modified, modified))


def test_rows_stay_where_they_are_when_files_are_announced(spark):
    landed = spark.range(100).select(F.concat(F.lit("file "), F.col("id") % 5).alias("source_file"), "id")
    found = announced._of_files(landed, spark.createDataFrame([("file 1",)], "source_file string"))
    with split_joins(spark):  # nothing is small enough to be broadcast unasked
        assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
        assert found.count() == 20
