"""Writing a result to a caller-chosen target."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_result(df: DataFrame, target: str, mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Write ``df`` to ``target``: a path (anything with a '/') or a catalog table name.

    Results are written as they are; no repartitioning is forced, so a small
    ranked result stays a small file and a large one keeps its parallelism.
    """
    writer = df.write.mode(mode).format(fmt)
    if "/" in target:
        writer.save(target)
    else:
        writer.saveAsTable(target)
