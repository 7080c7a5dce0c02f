"""Passages copied word for word from earlier documents, and where each comes from.

A word is copied if some run of ``min_words`` words around it also occurs in a document with a
smaller id.  Every such window is compared, yet few are written down: of the
shingles in a window the one with the smallest hash is its anchor, and equal windows have equal
anchors.  About eighteen windows in a row share an anchor; together they are its context.  Where an anchor has a
single context, however many documents hold it, all its windows come from
the first of them.  Only where contexts differ are windows compared one by one, once for all documents with the same context.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.textarrays import scatter
from ledgerlake.sources.workspace import scratch_path

ANCHOR_WORDS = 16
_SPACES = np.array([*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000], dtype=np.uint32)
_BASE = 0x9E3779B97F4A7C15


class _Sequence:
    """Hashes of any stretch of a sequence, each from two running sums."""

    def __init__(self, values: np.ndarray):
        powers = np.full(len(values) + 1, _BASE, dtype=np.uint64)
        inverse = np.full(len(values) + 1, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
        powers[0] = inverse[0] = 1
        self._inverse = np.cumprod(inverse)
        self._sums = np.append(np.uint64(0), np.cumsum((values.astype(np.uint64) + np.uint64(1)) * np.cumprod(powers)[:-1]))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return scatter((self._sums[ends] - self._sums[starts]) * self._inverse[starts], 63)


def _words(texts: list[str]) -> tuple[_Sequence, np.ndarray]:
    """The lower-cased words of texts as one sequence, and where in it each text begins and the last ends."""
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    edges = np.diff(np.isin(codes, _SPACES, invert=True).astype(np.int8), prepend=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    text_starts = np.cumsum([0, *(len(t) + 1 for t in lowered)])
    return _Sequence(_Sequence(codes).hashes(starts, ends)), np.searchsorted(starts, text_starts)


def _blocks(column: pa.Array, max_chars: int = 1 << 20) -> Iterator[tuple[int, list[str]]]:
    """Whole texts in order, about ``max_chars`` characters at a time."""
    first, size, texts = 0, 0, []
    for text in column:
        texts.append(text.as_py())
        size += len(texts[-1])
        if size >= max_chars:
            yield first, texts
            first, size, texts = first + len(texts), 0, []
    if texts:
        yield first, texts


def contexts(texts: list[str], min_words: int) -> tuple[np.ndarray, ...]:
    """Text number, anchor, context, first window and number of windows, for every anchor of the texts."""
    words, bounds = _words(texts)
    n = int(bounds[-1])
    if n < min_words:
        return (np.zeros(0, np.int64),) * 5
    places = np.arange(n - ANCHOR_WORDS + 1)
    shingles = words.hashes(places, places + ANCHOR_WORDS)
    lowest, span, width = (shingles >> 27 << 27) | places, 1, min_words - ANCHOR_WORDS + 1
    while span < width:
        step = min(span, width - span)
        lowest, span = np.minimum(lowest[:-step], lowest[step:]), span + step
    owner = np.searchsorted(bounds, np.arange(n), side="right") - 1
    at = np.flatnonzero(owner[: n - min_words + 1] == owner[min_words - 1 :])  # windows within one text
    anchor = lowest[at] & ((1 << 27) - 1)
    new = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(at, prepend=-1) != 1))
    first, size = at[new], np.diff(np.append(new, len(at)))
    return owner[first], shingles[anchor[new]], words.hashes(first, first + size - 1 + min_words), first - bounds[owner[first]], size


def copied_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 50) -> DataFrame:
    """``(id, start_word, word_count, source_id)``: the longest runs of words copied from documents with smaller ids.

    Words are what white space separates, in lower case, counted from 1.  ``source_id`` is the smallest id of a text
    that has the first ``min_words`` words of the run; later parts may come from others.  A text that
    repeats itself copies nothing.  Null, empty and short texts and rows with a null id have no passages.  Equal
    rows count once; different texts with the same id are judged each by itself and don't copy from each other.
    Other columns are not read.
    """
    spark = docs.sparkSession
    if min_words < ANCHOR_WORDS:
        raise ValueError(f"passages need {ANCHOR_WORDS} words or more")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).dropna().withColumn("version", F.xxhash64("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def written(frame: DataFrame, purpose: str) -> DataFrame:
        """Read back, so that joins shuffle both sides anew and adaptive execution can split a frequent key."""
        path = scratch_path(spark, purpose)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _blocks(batch["text"]):
                owner, *found = contexts(texts, min_words)
                own = [batch[c].take(pa.array(owner + first)) for c in ("id", "version")]
                yield pa.RecordBatch.from_arrays([*own, *(pa.array(c.astype(np.int64)) for c in found)], ["id", "version", "anchor", "context", "first", "size"])

    held = written(rows.mapInArrow(find, f"id {kind}, version long, anchor long, context long, first long, size long"), "passage-anchors")
    origins = held.groupBy("anchor", "context").agg(F.min(F.struct("id", "version", "first", "size")).alias("origin"), F.max("id").alias("last"))
    origins = written(origins.select("anchor", "context", "origin.*", "last"), "passage-origins")
    unclear = written(origins.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"), "passage-unclear")
    wanted = origins.join(unclear, "anchor").groupBy("id", "version").agg(F.collect_list(F.struct("anchor", "context", "first", "size")).alias("wanted"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in _blocks(batch["text"]):
                words, bounds = _words(texts)
                lists = batch["wanted"].slice(start, len(texts))
                asked = lists.flatten()
                anchor, context, first, size = (asked.field(i).to_numpy(zero_copy_only=False) for i in range(4))
                owner = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy(zero_copy_only=False))
                entry = np.repeat(np.arange(len(size)), size)
                offset = np.arange(len(entry)) - np.repeat(np.cumsum(size) - size, size)
                at = (bounds[owner] + first)[entry] + offset
                columns = [anchor[entry], context[entry], offset, words.hashes(at, at + min_words)]
                ids = batch["id"].take(pa.array(owner[entry] + start))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["id", "anchor", "context", "offset", "window"])

    asked = rows.join(wanted, ["id", "version"]).select("id", "text", "wanted")
    windows = written(asked.mapInArrow(compare, f"id {kind}, anchor long, context long, offset long, window long"), "passage-windows")
    earliest = written(windows.groupBy("anchor", "window").agg(F.min("id").alias("source"), F.max("id").alias("last")).where("source < last").drop("last"), "passage-sources")
    # A context's windows that others have too; the rest come from its own first document.
    shared = windows.join(earliest, ["anchor", "window"]).where("source < id").groupBy("anchor", "context").agg(F.collect_set(F.struct("offset", "source")).alias("shared"))
    known = origins.select("anchor", "context", F.col("id").alias("origin"), "last").join(shared, ["anchor", "context"], "left")
    known = written(known.where(F.col("shared").isNotNull() | (F.col("origin") < F.col("last"))), "passage-contexts")

    ahead = F.filter("shared", lambda s: s["offset"] == 0)
    whole = F.array(F.struct(F.lit(0).cast("long").alias("offset"), F.col("size").alias("n"), F.coalesce(F.try_element_at(ahead, F.lit(1))["source"], F.col("origin")).alias("source")))
    parts = F.transform("shared", lambda s: F.struct(s["offset"].alias("offset"), F.lit(1).cast("long").alias("n"), s["source"].alias("source")))
    copied = held.join(known, ["anchor", "context"]).select("id", "version", "first", F.explode(F.when(F.col("id") > F.col("origin"), whole).otherwise(parts)).alias("part"))
    copied = copied.select("id", "version", (F.col("first") + F.col("part.offset")).alias("first"), (F.col("first") + F.col("part.offset") + F.col("part.n") + min_words - 1).alias("end"), "part.source")
    in_text = Window.partitionBy("id", "version").orderBy("first")
    apart = F.coalesce(F.col("first") > F.lag("end").over(in_text), F.lit(True))
    runs = copied.withColumn("apart", apart).withColumn("run", F.count_if("apart").over(in_text.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return runs.groupBy("id", "version", "run").agg(F.min("first").alias("first"), F.max("end").alias("end"), F.min_by("source", "first").alias("source_id")).select(
        "id", (F.col("first") + 1).alias("start_word"), (F.col("end") - F.col("first")).alias("word_count"), "source_id"
    )
