"""Latest row per key, top-k and sorted output.

The latest row per key is an aggregate, not a window: each key keeps the
minimum (or maximum) of a struct whose leading fields encode the order.
Spark combines that map-side before the shuffle, so a key holding a third
of all rows still sends one row per map task, where a ``row_number``
window would sort and move every row of the key into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_fields(spec: Sequence[tuple[Column, bool, bool]]) -> list[Column]:
    """Struct fields whose ascending order is the requested order.

    ``spec`` lists ``(expression, descending, nulls_last)``; descending
    expressions must be numeric.  Each entry becomes a NULL flag followed by
    the (possibly negated) value, so the struct's natural ascending order,
    as used by ``min``, is exactly the requested order.
    """
    fields = []
    for i, (expr, descending, nulls_last) in enumerate(spec):
        flag = expr.isNull() if nulls_last else expr.isNotNull()
        fields.append(flag.alias(f"_n{i}"))
        fields.append((-expr if descending else expr).alias(f"_v{i}"))
    return fields


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    payload: Sequence[str],
    largest: bool = False,
) -> DataFrame:
    """One row per distinct ``keys``: the row whose ``order`` struct is smallest
    (or largest with ``largest=True``); NULL keys form one group.

    Output columns are ``keys`` followed by ``payload``.  Rows that tie on the
    whole order struct and the payload are indistinguishable, so the result is
    deterministic.
    """
    agg = F.max if largest else F.min
    best = agg(F.struct(*order, *[F.col(c).alias(c) for c in payload])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_best")[c].alias(c) for c in payload])


def top_k(df: DataFrame, order: Sequence[Column], k: int, columns: Sequence[str] | None = None) -> DataFrame:
    """The first ``k`` rows in ``order``.

    Sort and limit stay adjacent so Spark plans a per-partition top-k and a
    small merge instead of a global sort.
    """
    out = df.orderBy(*order).limit(k)
    return out.select(*columns) if columns else out


def sort_desc(df: DataFrame, by: str, *tie_breakers: str) -> DataFrame:
    """Global sort, ``by`` descending with NULLs last, then the tie breakers ascending."""
    return df.orderBy(F.col(by).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tie_breakers])
