"""Language labels for spans of text, learned from labelled texts.

A word is scored for every language by its letter trigrams (word edges
count as letters), a naive Bayes model over hashed trigrams.  The script of a
word first narrows the languages it can belong to.  Viterbi's algorithm then
finds the labelling of all words with the best total score, where each change
of language costs a fixed penalty, so that a few foreign-looking words do not
break a span while a passage in another language does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.textarrays import SCRIPTS, TextBlock, blocks, code_tables, scatter

#: Score of a word for a language whose labelled texts hardly use the word's script.
_RULED_OUT = -1e4


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    trigram_scores: np.ndarray  # bucket x language, log probability
    uses_script: np.ndarray  # script x language
    bits: int


def _trigrams(block: TextBlock, bits: int) -> np.ndarray:
    """The bucket of the trigram around every letter, in text order."""
    letters = np.where(block.letter, block.lower, 0).astype(np.uint64)
    before, after = np.roll(letters, 1), np.roll(letters, -1)
    at = block.letter
    return scatter((before[at] << np.uint64(42)) | (letters[at] << np.uint64(21)) | after[at], bits)


def fit_languages(
    labelled: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    bits: int = 18,
    smoothing: float = 0.1,
    min_script_share: float = 0.01,
) -> LanguageModel:
    """Count trigrams and scripts per language over all labelled rows.

    Rows whose text or language is null are skipped.  What reaches the driver
    is one count per language and bucket, at most ``2**bits`` for a language.
    Without any labelled row the model knows no language.
    """
    _, _, script_of = code_tables()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), dtype=object)
            for first, block in blocks(texts):
                own = langs[first : first + block.n_texts]
                text_of = np.repeat(np.arange(block.n_texts), np.diff(block.text_starts))[block.letter]
                keys, scripts = _trigrams(block, bits), script_of[block.codes[block.letter]]
                for lang in set(own):
                    mine = (own == lang)[text_of]
                    total = totals.setdefault(lang, np.zeros((1 << bits) + len(SCRIPTS), dtype=np.int64))
                    total[: 1 << bits] += np.bincount(keys[mine], minlength=1 << bits)
                    total[1 << bits :] += np.bincount(scripts[mine], minlength=len(SCRIPTS))
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(seen), pa.string()), "bucket": seen, "n": total[seen]})

    rows = labelled.select(F.col(text_column).alias("text"), F.col(lang_column).cast("string").alias("lang")).dropna()
    counts = (
        rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    names = counts["lang"].to_pylist()
    languages = tuple(sorted(set(names)))
    number = {lang: i for i, lang in enumerate(languages)}
    table = np.zeros(((1 << bits) + len(SCRIPTS), len(languages)))
    table[counts["bucket"].to_numpy(), [number[lang] for lang in names]] = counts["n"].to_numpy()
    trigrams, scripts = table[: 1 << bits], table[1 << bits :]
    scores = np.log((trigrams + smoothing) / (trigrams.sum(0) + smoothing * (1 << bits)))
    uses = scripts >= min_script_share * np.maximum(scripts.sum(0), 1)
    return LanguageModel(languages, scores.astype(np.float32), uses, bits)


def _word_scores(block: TextBlock, model: LanguageModel) -> np.ndarray:
    """Word x language: the summed log probability of the word's trigrams, for languages of its script."""
    sizes = block.ends - block.starts
    scores = np.add.reduceat(model.trigram_scores[_trigrams(block, model.bits)], np.cumsum(sizes) - sizes, axis=0)
    possible = model.uses_script[code_tables()[2][block.codes[block.starts]]]
    known = possible.any(axis=1)
    return np.where(possible | ~known[:, None], scores, _RULED_OUT)


def best_labels(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi's algorithm over many sequences at once.

    ``scores`` holds the rows of all sequences one after another, ``counts``
    the length of each.  Returns the label of every row that gives the largest
    sum of scores less ``penalty`` for each change within a sequence.  The
    sequences advance together, the longest first, so the number of numpy
    steps is the length of the longest one.
    """
    order = np.argsort(-counts, kind="stable")
    first, sizes = (np.cumsum(counts) - counts)[order], counts[order]
    steps = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(steps), side="left")
    state = np.zeros((len(sizes), scores.shape[1]))
    came = np.zeros(scores.shape, dtype=np.int16)
    same = np.arange(scores.shape[1], dtype=np.int16)
    for t in range(steps):
        n = active[t]
        before, rows = state[:n], first[:n] + t
        top = before.argmax(axis=1)
        switch = before[np.arange(n), top] - penalty
        stays = before >= switch[:, None]
        came[rows] = np.where(stays, same, top[:, None])
        state[:n] = np.where(stays, before, switch[:, None]) + scores[rows]
    labels = np.zeros(len(scores), dtype=np.int16)
    label = state.argmax(axis=1).astype(np.int16)
    for t in range(steps - 1, -1, -1):
        rows = first[: active[t]] + t
        labels[rows] = label[: active[t]]
        label[: active[t]] = came[rows, label[: active[t]]]
    return labels


_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])


def _label_block(block: TextBlock, model: LanguageModel, penalty: float) -> tuple[pa.Array, pa.Array, pa.Array]:
    """For each text: main language, its share of the letters, the labelled spans."""
    n, names = block.n_texts, np.array([*model.languages, "und"], dtype=object)
    if not len(block.starts) or not model.languages:
        nothing = pa.ListArray.from_arrays(pa.array(np.zeros(n + 1, dtype=np.int32)), pa.array([], _SPAN))
        return pa.array(["und"] * n), pa.array(np.zeros(n)), nothing
    labels = best_labels(_word_scores(block, model), block.words_per_text(), penalty)
    letters = np.zeros((n, len(model.languages)))
    np.add.at(letters, (block.word_text, labels), block.ends - block.starts)
    total = letters.sum(axis=1)
    main = np.where(total > 0, letters.argmax(axis=1), len(model.languages))
    share = np.where(total > 0, letters.max(axis=1) / np.maximum(total, 1), 0.0)
    opens = np.flatnonzero(np.diff(labels, prepend=-1).astype(bool) | np.diff(block.word_text, prepend=-1).astype(bool))
    closes = np.append(opens[1:], len(labels)) - 1
    base = block.text_starts[block.word_text[opens]]
    spans = pa.StructArray.from_arrays(
        [
            pa.array((block.starts[opens] - base).astype(np.int32)),
            pa.array((block.ends[closes] - base).astype(np.int32)),
            pa.array(names[labels[opens]], pa.string()),
        ],
        fields=list(_SPAN),
    )
    offsets = np.searchsorted(block.word_text[opens], np.arange(n + 1)).astype(np.int32)
    return pa.array(names[main], pa.string()), pa.array(share), pa.ListArray.from_arrays(pa.array(offsets), spans)


def label_languages(
    texts: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text", penalty: float = 12.0
) -> DataFrame:
    """``(id, lang, share, spans)`` for every row, repeated rows and null ids included.

    ``lang`` is the language with most letters (the first by name among equals),
    ``share`` the part of the letters it has.  ``spans`` lists start, end and
    language of each stretch in one language, as character positions in the
    text.  A text that is null or has no letter is ``und`` with share 0 and no
    span.  Other columns of ``texts`` are not read.
    """
    rows = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in blocks(batch.column(1).to_pylist()):
                found = _label_block(block, model, penalty)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, block.n_texts), *found], ["id", "lang", "share", "spans"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(label, f"id {kind}, lang string, share double, spans array<struct<start:int,end:int,lang:string>>")
