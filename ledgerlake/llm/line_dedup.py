"""Lines that many documents repeat, such as menus, notices and license headers.

Lines are exploded, normalised and hashed; a line is repeated if enough documents
hold it.  It stays in one document and is taken out of the others, whose
remaining lines are put together again by position.  Only hashes are shuffled
to find the repeated lines, and a line in every document is counted before the shuffle.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.workspace import scratch_path

_SPACE = " \t\n\x0b\x0c\r"


def _keys(text: Column) -> Column:
    """What tells the lines of a text apart: A-Z in lower case, without ASCII white space at the ends."""
    lines = F.split(F.translate(text, ascii_uppercase, ascii_lowercase), "\n")
    return F.transform(lines, lambda line: F.btrim(line, F.lit(_SPACE)))


def _hashed(line: str) -> list[Column]:
    """128 bits that stand for a line."""
    return [F.xxhash64(line).alias("hash"), F.xxhash64(F.lit(1), line).alias("hash2")]


def drop_repeated_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """``(id, text, n_lines, n_dropped)``: every text without the lines that others repeat.

    A line of ``min_chars`` characters or more that ``min_docs`` documents hold stays only in the
    document with the largest id, there as often as it occurs.  ``n_lines`` counts the lines before dropping.

    A null or empty text is one empty line.  Every row counts as a document, also one that
    repeats an id; rows that share the largest id all keep the line.  A null id is smaller
    than any other.  An empty table gives no rows.  Other columns are not read.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.xxhash64(text).alias("version"))
    long_enough = F.length("line") >= min_chars

    held = rows.select("id", F.explode(F.array_distinct(_keys(F.col("text")))).alias("line")).where(long_enough)
    counts = held.select("id", *_hashed("line")).groupBy("hash", "hash2").agg(F.count(F.lit(1)).alias("n_docs"), F.max("id").alias("keeper"))
    path = scratch_path(docs.sparkSession, "repeated-lines")
    counts.where(F.col("n_docs") >= min_docs).drop("n_docs").write.parquet(path)
    # Read back, so that the join shuffles both sides anew and adaptive execution can split a frequent line.
    repeated = docs.sparkSession.read.parquet(path)

    placed = rows.select("id", "version", F.posexplode(_keys(F.col("text"))).alias("at", "line")).where(long_enough)
    dropped = (
        placed.select("id", "version", "at", *_hashed("line"))
        .join(repeated, ["hash", "hash2"])
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("id").alias("of"), F.col("version").alias("of_version"))
        .agg(F.sort_array(F.collect_set("at")).alias("dropped"))
    )
    same_row = F.col("id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version"))
    lines = rows.join(dropped, same_row, "left").select(
        "id", F.split("text", "\n").alias("lines"), F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped")
    )
    # What lies between one dropped line and the next.
    before, after = F.concat(F.array(F.lit(-1)), "dropped"), F.concat("dropped", F.array(F.size("lines")))
    between = F.zip_with(before, after, lambda a, b: F.slice("lines", a + 2, b - a - 1))
    return lines.select(
        "id",
        F.array_join(F.flatten(between), "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
    )
