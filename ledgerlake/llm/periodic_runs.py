"""Stretches of text that repeat themselves, word for word: "buy now buy now buy now".

A stretch of words with period q is a row of squares: some words followed by the
same words again.  Squares are caught online.  Whenever a power-of-two block of
words is complete, a catcher for it begins to compare the words appended
after it with the block, for as long as the second half of a square could begin.  A
block that returns q words later is extended in both directions as long as words q apart are
the same, and the squares met on the way merge into one run.  Catchers of
all block sizes together find every period with ``n log n`` comparisons for n
words.  Those of one size are evaluated as one array operation for many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MIX = np.uint64(0x9E3779B97F4A7C15)

#: Words whose runs are searched together.  A longer text is searched alone.
_TOGETHER = 1 << 18


def _same_for(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements two arrays have in common before the first difference."""
    size, done = min(len(a), len(b)), 0
    step = 16
    while done < size:
        differs = a[done : min(done + step, size)] != b[done : min(done + step, size)]
        if differs.any():
            return done + int(differs.argmax())
        done, step = done + step, 4 * step
    return size


def find_runs(words: np.ndarray, longest: int, min_words: int = 12) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a sequence of word numbers.

    A run has ``min_words`` words and two periods at least, and can't be extended.  Texts may be searched together if
    numbers that occur once stand between them; ``longest`` is the length of the longest of them.
    """
    n, runs = len(words), {}
    run_start = np.full(n, n)  # of the runs that hold a word and whose period fits in a block, the earliest start
    larger = []  # runs of other periods
    block, windows = 1, words.astype(np.uint64) * _MIX  # windows[i] stands for the words i to i + block - 1

    def double() -> None:
        nonlocal block, windows
        joined = (windows ^ (windows >> np.uint64(29))) * _MIX
        joined[: n - block] += windows[block:]
        block, windows = 2 * block, joined

    def cover(start: int, length: int) -> None:
        run_start[start : start + length] = np.minimum(run_start[start : start + length], start)

    while 4 * block - 1 <= (min_words + 1) // 2:  # so many words at least return one period later, enough to hold a whole block
        double()
    first = True
    while (first or 2 * block <= longest) and block < n:
        rows = np.append(windows, np.zeros(-n % block, dtype=np.uint64)).reshape(-1, block)
        caught = []
        for later in range(0 if first else 1, 4):  # blocks between that of the catcher and the words compared with it
            at = np.flatnonzero(rows[later:] == rows[: len(rows) - later, :1]) if later < len(rows) else np.zeros(0, np.int64)
            starts = at // block * block
            caught.append(np.stack([later * block + at % block, starts]))
        periods, starts = np.concatenate(caught, axis=1)
        inside = (periods > 0) & (starts + periods + block <= n)
        periods, starts = periods[inside], starts[inside]
        new = run_start[starts + periods + block - 1] > starts  # else the block returned because a smaller period did
        periods, starts = periods[new], starts[new]
        order = np.lexsort((starts, periods))
        periods, starts = periods[order], starts[order]
        for period, a, b in zip(*_groups(periods)):
            left = starts[a:b]
            while len(left := left[run_start[left + period + block - 1] > left]):
                at = int(left[0])
                end = at + _same_for(words[at:], words[at + period :])
                start = at - _same_for(words[:at][::-1], words[: at + period][::-1])
                length = end - start + period
                if length >= max(min_words, 2 * period) and (start, length) not in runs:
                    runs[start, length] = period  # later ones are its multiples
                    if period <= block:
                        cover(start, length)
                    else:
                        larger.append((start, length))
                left = left[np.searchsorted(left, max(end, at + 1)) :]
        first = False
        double()
        for run in larger:
            if runs[run] <= block:
                cover(*run)
        larger = [r for r in larger if runs[r] > block]
    return sorted(((start, length, period) for (start, length), period in runs.items()), key=lambda r: (r[0], r[2]))


def _groups(values: np.ndarray) -> tuple[list[int], list[int], list[int]]:
    """The distinct values of a sorted array, and where each begins and ends."""
    begins = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)
    return values[begins].tolist(), begins.tolist(), [*begins[1:].tolist(), len(values)]


def runs_of_texts(texts: list[list[bytes]], min_words: int = 12) -> list[list[tuple[int, int, int]]]:
    """The runs of every text, given as its words."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    order = sorted((i for i, t in enumerate(texts) if len(t) >= min_words), key=lambda i: len(texts[i]))
    while order:
        some, size = [], 0
        while order and (not some or size + len(texts[order[-1]]) <= _TOGETHER):
            some.append(order.pop())
            size += len(texts[some[-1]]) + 1
        numbers: dict[bytes, int] = {}
        for i in some:
            numbers.update(dict.fromkeys(texts[i], 0))
        numbers = dict(zip(numbers, range(len(numbers))))
        words, starts, at = np.empty(size, dtype=np.int64), [], 0
        for k, i in enumerate(some):
            starts.append(at)
            end = at + len(texts[i])
            words[at:end] = np.fromiter(map(numbers.__getitem__, texts[i]), dtype=np.int64, count=end - at)
            words[end] = len(numbers) + k
            at = end + 1
        for start, length, period in find_runs(words, len(texts[some[0]]), min_words):
            k = int(np.searchsorted(starts, start, side="right")) - 1
            found[some[k]].append((start - starts[k], length, period))
    return found


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 12) -> DataFrame:
    """``(id, n_words, runs, text)``: the runs of every text, and its words without their repetitions.

    ``runs`` lists start, length and smallest period in words, by start and period; words are separated by ASCII white space
    and counted from 0.  ``text`` joins by single spaces all words but those that a run holds after its first period.

    Null and empty texts have no words and no runs, and their text is empty.  Rows that repeat an id keep
    their rows, null ids too.  An empty table gives no rows.  Other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                texts = [(t or b"").split() for t in batch.column(1).to_pylist()]
                found, kept = runs_of_texts(texts, min_words), []
                for words, runs in zip(texts, found):
                    if runs:
                        keep = np.ones(len(words), dtype=bool)
                        for start, length, period in runs:
                            keep[start + period : start + length] = False
                        words = [words[i] for i in np.flatnonzero(keep)]
                    kept.append(b" ".join(words))
                runs = pa.array([[dict(zip(("start", "length", "period"), r)) for r in runs] for runs in found], _RUNS)
                counts = pa.array([len(t) for t in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0), counts, runs, pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "runs", "text"])

    return rows.mapInArrow(run, f"id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
