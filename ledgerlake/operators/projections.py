"""Projections and filters: fixed column sets, typing, load-date stamping,
schema alignment and the row filters the analytics start from."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import to_number
from ledgerlake.schemas import PARTITION_COLUMN, TXN_COLUMNS, TYPED_COLUMNS


def _require(df: DataFrame, columns: list[str]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks required columns: {missing}")


def project_raw(df: DataFrame, columns: list[str] = TXN_COLUMNS) -> DataFrame:
    """Select the data columns in order, as text; extra columns are dropped.

    A missing column is an error, raised before any data is read.
    """
    _require(df, columns)
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns])


def typed_value(c: str, dtype: T.DataType) -> Column:
    """Parse text into ``dtype`` without ever failing the job.

    Doubles take the value of a plain decimal number; integers take its
    whole part truncated toward zero ('3.7' gives 3) and NULL beyond range.
    """
    value = to_number(c)
    if isinstance(dtype, T.IntegerType):
        return F.when(
            (value > F.lit(-2147483649.0)) & (value < F.lit(2147483648.0)),
            F.when(value >= 0, F.floor(value)).otherwise(F.ceil(value)).cast("int"),
        )
    if isinstance(dtype, T.DoubleType):
        return value
    raise TypeError(f"unsupported typed column type: {dtype}")


def project_typed(df: DataFrame, typed: dict[str, T.DataType] | None = None) -> DataFrame:
    """The data columns with numeric columns typed; unparseable numbers become NULL."""
    typed = TYPED_COLUMNS if typed is None else typed
    _require(df, TXN_COLUMNS)
    return df.select(
        *[
            typed_value(c, typed[c]).alias(c) if c in typed else F.col(c).cast("string").alias(c)
            for c in TXN_COLUMNS
        ]
    )


def stamp_load_date(df: DataFrame, load_date: _dt.date | str | None = None, column: str = PARTITION_COLUMN) -> DataFrame:
    """Add the run's load date as ``yyyyMMdd`` text.

    The date is fixed once, on the driver, so every action of a run agrees
    even across midnight.  Pass it explicitly for reproducible loads.
    """
    if load_date is None:
        load_date = _dt.datetime.now(_dt.timezone.utc).date()
    if isinstance(load_date, str):
        load_date = _dt.date.fromisoformat(load_date)
    return df.withColumn(column, F.lit(load_date.strftime("%Y%m%d")))


def stamp_landing_date(df: DataFrame, landed_at: str = "landed_at", column: str = PARTITION_COLUMN) -> DataFrame:
    """Add the UTC landing date of each row as ``yyyyMMdd`` text."""
    return df.withColumn(column, F.date_format(F.to_date(F.col(landed_at)), "yyyyMMdd"))


def align_to_schema(df: DataFrame, target: T.StructType, partition_columns: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Match ``df`` to ``target`` by column name, ignoring case.

    Columns come out in target order with target types; input columns the
    target lacks are dropped, and target columns the input lacks are added
    as typed NULLs.  A missing partition column is an error instead, since a
    NULL partition value would silently misfile every row.
    """
    by_lower = {}
    for name in df.columns:
        by_lower.setdefault(name.lower(), name)
    missing_parts = [p for p in partition_columns if p.lower() not in by_lower]
    if missing_parts:
        raise ValueError(f"input lacks partition columns: {missing_parts}")
    out = []
    for field in target.fields:
        source = by_lower.get(field.name.lower())
        if source is None:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            out.append(F.col(f"`{source}`").cast(field.dataType).alias(field.name))
    return df.select(*out)


def filter_by_type(df: DataFrame, value: str = "sale", column: str = "transaction_type") -> DataFrame:
    """Rows whose type is exactly ``value``; case and spaces count, NULL drops."""
    return df.where(F.col(column) == F.lit(value))


def filter_product_period(
    sales: DataFrame,
    product: str,
    start: _dt.date | str,
    end: _dt.date | str,
) -> DataFrame:
    """Sales of one product (exact text) with ``start <= sale_date <= end``."""
    return sales.where(
        (F.col("product_id") == F.lit(product))
        & F.col("sale_date").between(F.lit(_as_date(start)), F.lit(_as_date(end)))
    )


def filter_period(sales: DataFrame, start: _dt.date | str, end: _dt.date | str) -> DataFrame:
    """Sales with ``start <= sale_date <= end``."""
    return sales.where(F.col("sale_date").between(F.lit(_as_date(start)), F.lit(_as_date(end))))


def _as_date(d: _dt.date | str) -> _dt.date:
    return _dt.date.fromisoformat(d) if isinstance(d, str) else d
