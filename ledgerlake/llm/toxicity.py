"""Toxic passages, found as the maximum-scoring segments of a text.

Every word has a score: the log-odds of meeting it in toxic rather than clean
texts, with a Dirichlet prior that pulls rare words towards zero (Monroe et
al., 2008), less a small drift that makes ordinary text score below zero.
Stems are counted beside whole words, so an unseen form of an insult has the
score of its stem.  One
linear scan (Ruzzo and Tompa, 1999) then finds every maximal segment.  By the
extreme-value law of such segments (Karlin and Altschul, 1990), a segment of
score S in a text of n words is expected ``n * exp(-scale * S)`` times by
chance, up to a constant.  The evidence of a text adds up what its segments
exceed chance by, and a logistic curve over its logarithm, fitted on labelled
texts that the word scores have not seen, turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.calibration import fit_curve
from ledgerlake.llm.textarrays import TextBlock, blocks


#: Numbers of first letters that are counted as stems.
STEM_LETTERS = (4, 5, 6, 7)


@dataclass(frozen=True)
class ToxicityModel:
    token_scores: np.ndarray  # by bucket of word or stem
    bits: int
    scale: float  # of the extreme-value law
    intercept: float
    slope: float


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of a sequence as (first, last + 1, score), in order.

    Ruzzo and Tompa's algorithm; only positive scores start a step, so the
    Python loop is as long as their number.
    """
    total = np.cumsum(scores, dtype=np.float64)
    found: list[list[float]] = []  # first, end, total before, total after, nearest earlier segment with less before it
    for at in np.flatnonzero(scores > 0).tolist():
        after = float(total[at])
        first, before = at, after - float(scores[at])
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                j = int(found[j][4])
            if j < 0 or found[j][3] >= after:
                found.append([first, at + 1, before, after, j])
                break
            first, before = int(found[j][0]), found[j][2]
            del found[j:]
    return [(int(s[0]), int(s[1]), s[3] - s[2]) for s in found]


def _word_log_odds(toxic: np.ndarray, clean: np.ndarray, prior: float) -> np.ndarray:
    """Log of how much more frequent each word is in toxic than in clean texts.

    Every word starts with ``prior`` imagined occurrences, shared between the
    classes by their size, so a word met once or twice stays near zero.
    """
    n_toxic, n_clean = max(toxic.sum(), 1), max(clean.sum(), 1)
    of_toxic, of_clean = prior * n_toxic / (n_toxic + n_clean), prior * n_clean / (n_toxic + n_clean)
    return np.log((toxic + of_toxic) / of_toxic) - np.log((clean + of_clean) / of_clean)


def _chance_scale(scores: np.ndarray, counts: np.ndarray) -> float:
    """The positive root of E[exp(scale * score)] = 1 over the words of clean texts, by bisection."""
    share = counts / max(counts.sum(), 1)
    low, high = 1e-3, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        if (share * np.exp(np.minimum(middle * scores, 500.0))).sum() > 1:
            high = middle
        else:
            low = middle
    return (low + high) / 2


def _word_scores(block: TextBlock, model: ToxicityModel) -> np.ndarray:
    """The largest score among each word and its stems."""
    return model.token_scores[block.stem_hashes(model.bits, STEM_LETTERS)].max(axis=0)


def _segments(block: TextBlock, model: ToxicityModel) -> Iterator[tuple[float, list[tuple[int, int, float]]]]:
    """For each text: evidence, and the segments beyond chance as character positions with their excess."""
    scores = _word_scores(block, model)
    first = np.searchsorted(block.word_text, np.arange(block.n_texts + 1))
    hits = np.concatenate([[0], np.cumsum(scores > 0)])
    for i in range(block.n_texts):
        a, b = first[i], first[i + 1]
        if hits[a] == hits[b]:
            yield 0.0, []
            continue
        chance = np.log(b - a)
        spans = [
            (int(block.starts[a + s] - block.text_starts[i]), int(block.ends[a + e - 1] - block.text_starts[i]), excess)
            for s, e, score in maximal_segments(scores[a:b])
            if (excess := float(model.scale * score - chance)) > 0
        ]
        yield sum(s[2] for s in spans), spans


def fit_toxicity(
    labelled: DataFrame,
    text_column: str = "text",
    label_column: str = "toxic",
    bits: int = 20,
    prior: float = 15.0,
    drift: float = 1.5,
) -> ToxicityModel:
    """Learn word scores from four fifths of the labelled texts and the curve from the rest.

    Rows whose text or label is null are skipped; a label other than 0 counts as toxic.  The
    fold of a text is a hash of the text, so copies stay together.  The driver
    receives one pair of counts per word bucket, ``2**bits`` at most, and one
    per step of evidence.
    """
    rows = (
        labelled.select(F.col(text_column).alias("text"), (F.col(label_column) != 0).alias("toxic"))
        .dropna()
        .withColumn("for_curve", F.pmod(F.xxhash64("text"), F.lit(5)) == 0)
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << bits), dtype=np.int64)
        for batch in batches:
            toxic = np.array(batch.column(1).to_pylist(), dtype=bool)
            for first, block in blocks(batch.column(0).to_pylist()):
                of_toxic, keys = toxic[first + block.word_text], block.stem_hashes(bits, STEM_LETTERS)
                new = keys != keys[0]  # a word no longer than the stem is not counted again
                new[0] = True
                totals[1] += np.bincount(keys[new & of_toxic], minlength=1 << bits)
                totals[0] += np.bincount(keys[new & ~of_toxic], minlength=1 << bits)
        seen = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_pydict({"bucket": seen, "clean": totals[0, seen], "toxic": totals[1, seen]})

    counts = (
        rows.where(~F.col("for_curve"))
        .select("text", "toxic")
        .mapInArrow(count, "bucket long, clean long, toxic long")
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .toArrow()
    )
    clean, toxic = np.zeros(1 << bits), np.zeros(1 << bits)
    clean[counts["bucket"].to_numpy()] = counts["clean"].to_numpy()
    toxic[counts["bucket"].to_numpy()] = counts["toxic"].to_numpy()
    scores = (_word_log_odds(toxic, clean, prior) - drift).astype(np.float32)
    model = ToxicityModel(scores, bits, 1.0, 0.0, 1.0)
    unseen = rows.where("for_curve")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in blocks(batch.column(0).to_pylist()):
                steps, n = np.unique(np.round(_word_scores(block, model) * 20), return_counts=True)
                yield pa.RecordBatch.from_pydict({"score": steps.astype(float) / 20, "n": n})

    ordinary = (
        unseen.where(~F.col("toxic")).select("text").mapInArrow(spread, "score double, n long").groupBy("score").agg(F.sum("n").alias("n")).toArrow()
    )
    model = replace(model, scale=_chance_scale(ordinary["score"].to_numpy(), ordinary["n"].to_numpy()))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = [e for _, block in blocks(batch.column(0).to_pylist()) for e, _ in _segments(block, model)]
            yield pa.RecordBatch.from_arrays([pa.array(np.round(np.log1p(np.array(evidence, dtype=float)), 1)), batch.column(1)], ["evidence", "toxic"])

    steps = (
        unseen.select("text", "toxic")
        .mapInArrow(weigh, "evidence double, toxic boolean")
        .groupBy("evidence")
        .agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean"))
        .toArrow()
    )
    intercept, slope = fit_curve(*(steps[c].to_numpy().astype(float) for c in ("evidence", "toxic", "clean")), start=(-3.0, 1.0))
    return replace(model, intercept=intercept, slope=slope)


def _probabilities(evidence: np.ndarray, model: ToxicityModel) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(model.intercept + model.slope * np.log1p(evidence), -30, 30)))


def score_toxicity(texts: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, score, passages)`` for every row, repeated rows and null ids included.

    ``score`` is the probability that the text is toxic.  ``passages`` lists
    start, end and evidence of every segment beyond chance, as character
    positions in the text.  Null and empty texts have no passage and the lowest
    score the model gives.  Other columns of ``texts`` are not read.
    """
    rows = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    passage = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("evidence", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in blocks(batch.column(1).to_pylist()):
                evidence, spans = zip(*_segments(block, model))
                found = [[{"start": a, "end": b, "evidence": e} for a, b, e in own] for own in spans]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, block.n_texts), pa.array(_probabilities(np.array(evidence), model)), pa.array(found, passage)],
                    ["id", "score", "passages"],
                )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, score double, passages array<struct<start:int,end:int,evidence:double>>")


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns and no shuffle."""
    at = docs.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = [e for _, block in blocks(batch.column(at).to_pylist()) for e, _ in _segments(block, model)]
            yield batch.filter(pa.array(_probabilities(np.array(evidence, dtype=float), model) < threshold))

    return docs.mapInArrow(keep, docs.schema)
