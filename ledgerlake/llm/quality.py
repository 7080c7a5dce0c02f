"""Text quality without labelled texts: several rough labellers, weighed against each other.

Each labeller votes good or bad, or abstains, by one property of a text.
Expectation-maximisation (after Dawid and Skene, 1979) estimates from the votes alone
how far each can be trusted, and so how likely a text with given votes is good.
Poor texts differ: one shouts, another repeats itself.  So every labeller has its own
kind of poor text, on which the others may vote good.
These likelihoods are the labels of a linear scorer over hashed character trigrams,
which also judges texts on which the labellers abstain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.calibration import fit_curve
from ledgerlake.llm.textarrays import TextBlock, blocks, categories, scatter

#: What a labeller measures: (name, bad beyond, good within); larger measures are worse.
LABELLERS = (
    ("symbols", 0.03, 0.01),  # symbols, control characters, and ASCII punctuation other than .,;:!?'"()-
    ("capitals", 0.30, 0.15),  # letters in upper case
    ("exclamations", 0.02, 0.005),  # characters that are ! or ?
    ("repetition", 0.25, 0.10),  # words equal to the word before them
    ("digits", 0.50, 0.15),  # characters that are digits
)
#: Share of good texts on which a labeller votes bad, at most.  Votes alone cannot tell
#: a labeller's frequent errors from a kind of poor text that it alone sees.
FALSE_ALARMS = 0.002

_DECORATION = [ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"]


@cache
def _symbols() -> np.ndarray:
    """For every code point whether it counts as a symbol.  In no script do marks or ordinary punctuation."""
    found = np.isin(categories(), [ord("S"), ord("C")])
    found[[ord(c) for c in "\t\n\r\u00ad\u200b\u200c\u200d\u200e\u200f\u2060\ufeff"]] = False  # line ends and invisible joiners
    found[_DECORATION] = True
    return found


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray  # by trigram bucket: log-odds of good
    bits: int
    intercept: float
    slope: float


def _per_text(block: TextBlock, marks: np.ndarray) -> np.ndarray:
    return np.add.reduceat(marks.astype(np.int64), block.text_starts[:-1])


def _repeats(block: TextBlock) -> np.ndarray:
    """Whether each word equals the word before it in the same text."""
    words = block.word_hashes(40)
    return np.append(False, (words[1:] == words[:-1]) & (block.word_text[1:] == block.word_text[:-1]))[: len(words)]


def votes(block: TextBlock) -> np.ndarray:
    """Text x labeller: 2 good, 1 bad, 0 abstains."""
    codes = block.codes
    chars = np.maximum(np.diff(block.text_starts) - 1, 1)
    letters = np.maximum(_per_text(block, block.letter), 1)
    words = np.maximum(block.words_per_text(), 1)
    measures = (
        _per_text(block, _symbols()[codes]) / chars,
        _per_text(block, block.letter & (codes != block.lower)) / letters,
        _per_text(block, (codes == 33) | (codes == 63)) / chars,
        np.bincount(block.word_text, _repeats(block), minlength=block.n_texts) / words,
        _per_text(block, (codes >= 48) & (codes <= 57)) / chars,
    )
    return np.stack([np.where(m > bad, 1, np.where(m <= good, 2, 0)) for m, (_, bad, good) in zip(measures, LABELLERS)], axis=1)


def _pattern(votes_: np.ndarray) -> np.ndarray:
    """The votes on each text as one number, in base 3."""
    return votes_ @ 3 ** np.arange(len(LABELLERS))


def likely_good(counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """For every pattern of votes, how likely its texts are good, given how often each pattern occurs.

    A text is good or has the fault of one labeller that votes bad on it.  Starts by trusting
    every bad vote, and alternates between estimating what each labeller votes
    on texts of each kind and judging the patterns by that.
    """
    each = np.arange(len(counts))[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    cast = np.stack([each == v for v in range(3)], axis=2).astype(float)
    possible = np.insert((each == 1).astype(float), 0, 1, axis=1)  # pattern x kind; the first kind is good
    share = np.where((each == 1).any(axis=1, keepdims=True), np.insert(possible[:, 1:], 0, 0, axis=1), possible)
    share /= share.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        mass = counts[:, None] * share
        sizes = mass.sum(axis=0)
        rates = (np.einsum("pk,pjv->kjv", mass, cast) + 1) / (sizes[:, None, None] + 3)
        rates[0, :, 1] = np.minimum(rates[0, :, 1], FALSE_ALARMS)
        odds = np.log((sizes + 1) / (counts.sum() + len(sizes))) + np.einsum("pjv,kjv->pk", cast, np.log(rates))
        likely = possible * np.exp(odds - odds.max(axis=1, keepdims=True))
        before, share = share, likely / likely.sum(axis=1, keepdims=True)
        if np.abs(share - before).max() < 1e-6:
            break
    return share[:, 0]


def _trigram_buckets(block: TextBlock, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of the characters as they are, and where those of each text begin.

    The characters of a word that equals the one before it count as one feature of their own.
    """
    codes = block.codes.astype(np.uint64)
    keys = (np.roll(codes, 1) << np.uint64(42)) | (codes << np.uint64(21)) | np.roll(codes, -1)
    keys[block.letter] *= ~np.repeat(_repeats(block), block.ends - block.starts)
    return scatter(keys, bits), block.text_starts[:-1]


def _mean_weight(block: TextBlock, weights: np.ndarray, bits: int) -> np.ndarray:
    buckets, first = _trigram_buckets(block, bits)
    return np.add.reduceat(weights[buckets].astype(np.float64), first) / np.diff(block.text_starts)


def fit_quality(docs: DataFrame, text_column: str = "text", bits: int = 18) -> QualityModel:
    """Learn from all texts of ``docs``; null reads as empty.

    Three passes: votes, trigrams weighted by the votes' verdict, and the scale
    of the scores.  The driver receives counts per vote pattern, trigram bucket and score step.
    """
    texts = docs.select(F.col(text_column).alias("text"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(3 ** len(LABELLERS), dtype=np.int64)
        for batch in batches:
            for _, block in blocks(batch.column(0).to_pylist()):
                counts += np.bincount(_pattern(votes(block)), minlength=len(counts))
        yield pa.RecordBatch.from_pydict({"pattern": np.flatnonzero(counts), "n": counts[counts > 0]})

    found = texts.mapInArrow(vote, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(3 ** len(LABELLERS))
    counts[found["pattern"].to_numpy()] = found["n"].to_numpy()
    good = likely_good(counts)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << bits))
        for batch in batches:
            for _, block in blocks(batch.column(0).to_pylist()):
                buckets, _ = _trigram_buckets(block, bits)
                share = np.repeat(good[_pattern(votes(block))] / np.diff(block.text_starts), np.diff(block.text_starts))
                every = np.repeat(1 / np.diff(block.text_starts), np.diff(block.text_starts))
                totals[0] += np.bincount(buckets, share, minlength=1 << bits)
                totals[1] += np.bincount(buckets, every - share, minlength=1 << bits)
        seen = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_pydict({"bucket": seen, "good": totals[0, seen], "bad": totals[1, seen]})

    table = (
        texts.mapInArrow(gather, "bucket long, good double, bad double").groupBy("bucket").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).toArrow()
    )
    sums = np.zeros((2, 1 << bits))
    for row, name in enumerate(("good", "bad")):
        sums[row, table["bucket"].to_numpy()] = table[name].to_numpy()
    share = (sums + 0.01) / (sums.sum(axis=1, keepdims=True) + 0.01 * (1 << bits))
    weights = np.where(sums.any(axis=0), np.log(share[0] / share[1]), 0.0).astype(np.float32)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in blocks(batch.column(0).to_pylist()):
                step = np.round(_mean_weight(block, weights, bits), 2)
                yield pa.RecordBatch.from_pydict({"score": step, "good": good[_pattern(votes(block))]})

    steps = texts.mapInArrow(spread, "score double, good double").groupBy("score").agg(F.sum("good").alias("good"), F.count("*").alias("n")).toArrow()
    x, positive, n = (steps[c].to_numpy().astype(float) for c in ("score", "good", "n"))
    return QualityModel(weights, bits, *fit_curve(x, positive, n - positive, start=(0.0, 1.0)))


def score_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, score)`` for every row, repeated rows and null ids included.

    ``score`` is the probability that the text is good.  Null and empty texts
    are scored as the single line end they consist of.  Other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in blocks(batch.column(1).to_pylist()):
                z = model.intercept + model.slope * _mean_weight(block, model.weights, model.bits)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, block.n_texts), pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))], ["id", "score"])

    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double")
