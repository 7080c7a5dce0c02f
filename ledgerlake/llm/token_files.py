"""Token-id files: documents as entropy-coded ids in document order.

The files are Parquet, one row a segment of about a million ids of whole
documents, so Spark writes them atomically to any store and reads them in
parallel.  A segment holds a frequency table and independently coded blocks
(:mod:`ledgerlake.llm.rans`): ``states`` and ``word_counts`` are the checkpoints at
which decoding can begin, ``checksums`` verify each block.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm import rans
from ledgerlake.llm.bpe import byte_symbols

SEGMENT_TOKENS = 1 << 20

#: Encoded words kept by a Python worker, about 150 bytes each.
REMEMBERED_WORDS = 1_500_000

_CODED = {
    "symbols": "binary",
    "frequencies": "binary",
    "states": "binary",
    "words": "binary",
    "word_counts": "binary",
    "checksums": "binary",
}
_KINDS = {"symbols": "<u4", "frequencies": "<u4", "states": "<u8", "words": "<u4", "word_counts": "<i8", "checksums": "<u4"}


#: From the bytes of a word, read as Latin-1, to the characters that stand for them in the vocabulary.
_SYMBOLS = dict(enumerate(byte_symbols()))


class _Words(dict):
    """Ids, as little-endian bytes, of words between spaces."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer, self._model = tokenizer, tokenizer.model
        alike = lambda a, *b: self._ask(a) == b"".join(map(self._ask, b))
        self._ignores_case = alike("Word", "word")
        self._splits_marks = alike("word.", "word", ".") and alike("word,", "word", ",")
        self._merges_letters = all(self._ask(w) == self._merge(w) for w in ("word", "a", "straße", "éclairçà"))

    def _ask(self, word: str) -> bytes:
        ids = self._tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _merge(self, word: str) -> bytes:
        """The ids of a word that needs neither normalising nor splitting."""
        ids = [t.id for t in self._model.tokenize(word.encode().decode("latin-1").translate(_SYMBOLS))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        if not word or max(word) >= "\u0130":  # before it a letter has one lower case and one normal form, and no marks follow it
            ids = self._ask(word)
        elif self._splits_marks and word[-1] in ".," and word[:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        elif word.isalpha():
            if self._ignores_case and not word.islower() and word != word.lower():
                ids = self[word.lower()]
            else:
                ids = self._merge(word) if self._merges_letters else self._ask(word)
        else:
            ids = self._ask(word)
        self[word] = ids
        return ids


class _WordEncoder:
    """Ids of whole texts from a tokenizer that never looks across a space.

    Each distinct word goes through the tokenizer once for as long as it is
    remembered.  One text of every batch is also encoded whole, and a
    difference raises an error.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks of an executor in parallel
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = _Words(self._tokenizer)

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        ids = [b"".join(map(self._known.__getitem__, t.replace("\n", " ").split(" "))) for t in texts]
        shortest = min(range(len(texts)), key=lambda i: (len(texts[i]) < 200, len(texts[i])))
        whole = self._tokenizer.encode(texts[shortest], add_special_tokens=False).ids
        if np.frombuffer(ids[shortest], dtype="<u4").tolist() != whole:
            raise ValueError("this tokenizer looks across spaces; its texts can't be encoded word by word")
        return ids


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> _WordEncoder:
    return _WordEncoder(tokenizer_json)


def write_token_files(
    texts: DataFrame, path: str, tokenizer_json: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Write the ids of every text, each followed by ``end_id``, to a new folder in ascending order of ids.

    Texts are spread over the files by ranges of their id; null ids come first, equal ids in
    order of text.  Null texts read as empty, so they have only the end id.  An
    empty table gives files without rows.  Other columns of ``texts`` are not read.
    """
    rows = texts.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    end = np.array([end_id], dtype="<u4").tobytes()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        names, ids, size = [], [], 0
        encoder = _encoder(tokenizer_json)

        def segment() -> pa.RecordBatch:
            coded = rans.encode(np.frombuffer(b"".join(ids), dtype="<u4"))
            lengths = pa.array([[len(i) // 4 for i in ids]], pa.list_(pa.int32()))
            parts = {name: pa.array([getattr(coded, name).astype(_KINDS[name]).tobytes()], pa.binary()) for name in _CODED}
            return pa.RecordBatch.from_pydict(
                {"file": pa.array([task], pa.int32()), "segment": pa.array([number], pa.int32()), "n_tokens": [size], "ids": pa.ListArray.from_arrays([0, len(names)], pa.array(names, id_type)), "lengths": lengths, **parts}
            )

        for whole in batches:
            id_type = whole.schema.field(0).type
            for first in range(0, whole.num_rows, 250):
                batch = whole.slice(first, 250)
                for name, found in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                    names.append(name)
                    ids.append(found + end)
                    size += len(ids[-1]) // 4
                    if size >= SEGMENT_TOKENS:
                        yield segment()
                        names, ids, size, number = [], [], 0, number + 1
        if ids:
            yield segment()

    schema = f"file int, segment int, n_tokens long, ids array<{kind}>, lengths array<int>, " + ", ".join(f"{n} {k}" for n, k in _CODED.items())
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(code, schema).write.parquet(path)


def _segment(row: pa.RecordBatch) -> rans.Segment:
    parts = {n: np.frombuffer(row[n][0].as_buffer(), dtype=_KINDS[n]) for n in _CODED}
    parts["states"] = parts["states"].reshape(-1, rans.LANES)
    return rans.Segment(**parts, n_tokens=row["n_tokens"][0].as_py())


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(id, start, n_tokens, ids)`` of every document in the files at ``path``.

    ``start`` counts the ids of all documents before it, ``ids`` holds
    little-endian unsigned 32-bit integers.  A damaged block raises an error.
    """
    files = spark.read.parquet(path)
    kind = files.schema["ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                ids = rans.decode(_segment(one)).tobytes()
                names, lengths = one["ids"].flatten(), one["lengths"].flatten().to_numpy().astype(np.int64)
                ends = np.cumsum(lengths)
                offsets = pa.py_buffer(np.append(0, ends * 4).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        names,
                        pa.array(ends - lengths + one["base"][0].as_py()),
                        pa.array(lengths),
                        pa.Array.from_buffers(pa.binary(), len(names), [None, offsets, pa.py_buffer(ids)]),
                    ],
                    ["id", "start", "n_tokens", "ids"],
                )

    in_file = Window.partitionBy("file").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    over_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    before = lambda w: F.coalesce(F.sum("n_tokens").over(w), F.lit(0))
    sizes = files.select("file", "segment", "n_tokens")
    file_starts = sizes.groupBy("file").agg(F.sum("n_tokens").alias("n_tokens")).select("file", before(over_files).alias("file_start"))
    starts = sizes.withColumn("base", before(in_file)).join(file_starts, "file").select("file", "segment", (F.col("base") + F.col("file_start")).alias("base"))
    located = files.join(starts, ["file", "segment"])  # before decoding, while segments are small
    return located.mapInArrow(decode, f"id {kind}, start long, n_tokens long, ids binary")


def read_documents(spark: SparkSession, path: str, wanted: Sequence) -> DataFrame:
    """``(id, n_tokens, ids)`` of the documents at ``path`` whose id is one of ``wanted``.

    Decoding begins at the last checkpoint before each document and ends at the first behind it.
    Ids that no document has give no rows.
    """
    files = spark.read.parquet(path)
    kind = files.schema["ids"].dataType.elementType.simpleString()
    asked = F.array(*map(F.lit, wanted)).cast(f"array<{kind}>")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                coded, names = _segment(one), one["ids"].flatten()
                ends = np.cumsum(one["lengths"].flatten().to_numpy().astype(np.int64))
                starts = np.append(0, ends[:-1])
                at = [i for i, name in enumerate(names.to_pylist()) if name in wanted]
                ids = [rans.decode(coded, int(starts[i]), int(ends[i])).tobytes() for i in at]
                yield pa.RecordBatch.from_arrays([names.take(pa.array(at, pa.int64())), pa.array((ends - starts)[at]), pa.array(ids, pa.binary())], ["id", "n_tokens", "ids"])

    return files.where(F.arrays_overlap("ids", asked)).mapInArrow(decode, f"id {kind}, n_tokens long, ids binary")
