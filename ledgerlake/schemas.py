"""Schemas of the landed transactions, the lake table, the sales tables and the quality report."""

from __future__ import annotations

from pyspark.sql import types as T

# The thirteen data columns of a landed transaction file, in header order.
TXN_COLUMNS = [
    "timestamp",
    "sending_address",
    "receiving_address",
    "amount",
    "transaction_type",
    "location_region",
    "ip_prefix",
    "login_frequency",
    "session_duration",
    "purchase_pattern",
    "age_group",
    "risk_score",
    "anomaly",
]

# Landing bookkeeping carried next to the data columns.
LANDING_COLUMNS = ["source_file", "landed_at"]

PARTITION_COLUMN = "anomesdia"

# Raw typing: every data column is text.
RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in TXN_COLUMNS])

LANDED_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
    ]
)

# The local (typed) variant casts four columns.
TYPED_COLUMNS = {
    "amount": T.DoubleType(),
    "login_frequency": T.IntegerType(),
    "session_duration": T.DoubleType(),
    "risk_score": T.DoubleType(),
}

TYPED_SCHEMA = T.StructType(
    [T.StructField(c, TYPED_COLUMNS.get(c, T.StringType()), True) for c in TXN_COLUMNS]
)

# The lake table: raw columns plus the load-date partition as text.
LAKE_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField(PARTITION_COLUMN, T.StringType(), True)])

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("column", T.StringType(), True),
        T.StructField("dimension", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("expectation_type", T.StringType(), True),
        T.StructField("unexpected_count", T.LongType(), True),
        T.StructField("element_count", T.LongType(), True),
        T.StructField("unexpected_percent", T.DoubleType(), True),
        T.StructField("percent", T.DoubleType(), True),
    ]
)

REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]
