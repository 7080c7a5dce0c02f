"""Texts that contain passages of benchmark questions or answers.

All windows of ten consecutive benchmark words go into one Aho-Corasick
automaton, which reads each normalised text once.  Normalising keeps every
character in place, so a hit is reported where it stands in the original text.
A benchmark too large for one automaton is read in parts, one pass each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.workspace import checkpoint_root

#: Characters of benchmark text in one automaton, which takes up to about 1 KB for each.
PART_CHARS = 500_000

#: Digits, letters (A-Z in lower case) and all bytes beyond ASCII stay, everything else becomes a space.
_NORMAL = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def normal_text(text: str) -> str:
    """The text with words in lower case and a space for every other character, at the same positions."""
    return text.encode().translate(_NORMAL).decode()


def _words(text: str) -> list[str]:
    return [w for w in normal_text(text).split(" ") if w]


class BenchmarkWindows:
    """The automaton over every window of some benchmark items ``(name, text)``."""

    def __init__(self, items: tuple[tuple[str | None, str | None], ...], window: int) -> None:
        found: dict[str, tuple[int, set[str | None]]] = {}
        for name, text in items:
            words = _words(text or "")
            for first in range(max(1, len(words) - window + 1) if words else 0):
                own = words[first : first + window]
                found.setdefault(f" {' '.join(own)} ", (len(own), set()))[1].add(name)
        self._automaton = ahocorasick.Automaton()
        for text, value in found.items():
            self._automaton.add_word(text, value)
        self._automaton.make_automaton()
        self._empty = not found

    def find(self, words: list[str]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Where windows occur, as (first word, last word + 1), and the items that have them."""
        if self._empty or not words:
            return [], set()
        matches = list(self._automaton.iter(f" {' '.join(words)} "))
        if not matches:
            return [], set()
        ends = np.cumsum([len(w) + 1 for w in words])  # where the space after each word stands
        after = np.searchsorted(ends, [end for end, _ in matches]) + 1
        return [(end - size, end) for end, (_, (size, _)) in zip(after.tolist(), matches)], set().union(*(own for _, (_, own) in matches))


@lru_cache(maxsize=1)
def _windows(items: tuple[tuple[str | None, str | None], ...], window: int) -> BenchmarkWindows:
    return BenchmarkWindows(items, window)


def _merged(occurrences: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or adjoining stretches of words as one."""
    found: list[tuple[int, int]] = []
    for first, end in sorted(occurrences):
        if found and first <= found[-1][1]:
            found[-1] = (found[-1][0], max(end, found[-1][1]))
        else:
            found.append((first, end))
    return found


def _positions(text: str, stretches: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Stretches of words as character positions in the original text."""
    if not stretches:
        return []
    word = np.frombuffer(normal_text(text).encode("utf-32-le"), dtype="<u4") != 32
    edges = np.diff(word.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    return [{"start": int(starts[first]), "end": int(ends[end - 1])} for first, end in stretches]


def _parts(benchmark: DataFrame, item_column: str, text_column: str) -> tuple[int, Callable[[int], tuple]]:
    """How many automata the benchmark takes, and the items ``(name, text)`` of each."""
    items = benchmark.select(F.col(item_column).cast("string").alias("name"), F.col(text_column).alias("text")).where(F.col("text").isNotNull())
    count = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARS))
    own = F.pmod(F.xxhash64("name", "text"), F.lit(count))
    return count, lambda part: tuple(sorted(((r["name"], r["text"]) for r in items.where(own == part).collect()), key=repr))


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = 10,
) -> DataFrame:
    """``(id, n_words, n_hit, items, passages)`` for every row, repeated rows and null ids included.

    A word is hit if it lies in any occurrence of a window.  ``items`` lists the
    benchmark items, as sorted strings, whose windows occur; a null item id
    isn't listed, though its words count as hit.  ``passages`` gives start and end of each
    stretch of hit words in the original text.  A null text has no words.
    An empty benchmark hits nothing.  Other columns are not read.
    """
    count, part = _parts(benchmark, item_column, item_text_column)
    state = docs.select(
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        F.array().cast("array<array<int>>").alias("found"),
        F.array().cast("array<string>").alias("items"),
    )
    kind = state.schema["id"].dataType.simpleString()
    result = f"id {kind}, n_words long, n_hit long, items array<string>, passages array<struct<start:int,end:int>>"

    def scan(own: tuple, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            windows = _windows(own, window)
            for batch in batches:
                rows = []
                for text, found, names in zip(*(batch[c].to_pylist() for c in ("text", "found", "items"))):
                    words = _words(text or "")
                    more, new = windows.find(words)
                    found = _merged([*map(tuple, found), *more])
                    names = sorted({*names, *new} - {None})
                    if last:
                        rows.append((len(words), sum(b - a for a, b in found), names, _positions(text or "", found)))
                    else:
                        rows.append((text, found, names))
                kinds = (pa.int64(), pa.int64(), pa.list_(pa.string()), _SPANS) if last else (pa.string(), pa.list_(pa.list_(pa.int32())), pa.list_(pa.string()))
                names = ("n_words", "n_hit", "items", "passages") if last else ("text", "found", "items")
                columns = [pa.array(column, k) for column, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
                yield pa.RecordBatch.from_arrays([batch["id"], *columns], ["id", *names])

        return run

    for i in range(count - 1):
        checkpoint_root(docs.sparkSession)
        state = state.mapInArrow(scan(part(i), False), state.schema).checkpoint()
    return state.mapInArrow(scan(part(count - 1), True), result)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text", window: int = 10
) -> DataFrame:
    """The rows of ``docs`` without any benchmark window, with all their columns and no shuffle."""
    count, part = _parts(benchmark, item_column, item_text_column)
    at = docs.columns.index(text_column)

    def keep(own: tuple) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            windows = _windows(own, window)
            for batch in batches:
                yield batch.filter(pa.array([not windows.find(_words(t or ""))[0] for t in batch.column(at).to_pylist()], pa.bool_()))

        return run

    for i in range(count):
        docs = docs.mapInArrow(keep(part(i)), docs.schema)
    return docs
