"""Byte-level BPE encoding and decoding from a tokenizer's JSON file.

A piece of text starts as a doubly linked list of its bytes' symbols.  A
priority queue holds the neighbouring pairs that have a merge, lowest rank
first and leftmost among equals; an entry whose symbols have changed since is
skipped.  Decoding concatenates the byte strings of the vocabulary.  Encoded
words are remembered by each Python worker, up to a fixed number.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level tokenizers cut text into pieces before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

#: White space that a piece may hold together with what precedes a space.
_LONG_SPACE = re.compile(r"\s\s(?:\s|\Z)")

#: Encoded words kept by a Python worker, about 150 bytes each.
REMEMBERED_WORDS = 1_500_000


def byte_symbols() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: printable Latin-1 characters
    stand for themselves, the others take the code points from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class _SpacedWords(dict):
    """Ids, as little-endian bytes, of words with a space before them."""

    def __init__(self, bpe: BytePairEncoder) -> None:
        self._bpe = bpe

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if word[-1:] in (".", ",") and word[:-1].isalpha():  # the mark is a piece of its own
            ids = self[word[:-1]] + self._bpe.encode_pieces(word[-1])
        elif word.isalpha():
            ids = self._bpe.encode_piece(" " + word)
        else:
            ids = self._bpe.encode_pieces(" " + word)
        self[word] = ids
        return ids


class BytePairEncoder:
    """Encodes and decodes as the JSON file of a byte-level BPE tokenizer says."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        vocabulary = model["vocab"]
        self._byte_ids = [vocabulary[symbol] for symbol in byte_symbols()]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self._merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._ranks: list[dict[int, int]] = [{} for _ in range(max(vocabulary.values()) + 1)]  # by left id, then right id
        for rank, (left, right, _) in enumerate(self._merges):
            self._ranks[left][right] = rank
        self._strings = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()}
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._strings |= {i: content.encode() for content, i in self._special.items()}
        self._find_special = re.compile("(" + "|".join(re.escape(s) for s in sorted(self._special, key=len, reverse=True)) + ")")
        self._spaced = _SpacedWords(self)

    def merge(self, data: bytes) -> list[int]:
        """The ids of one piece."""
        ids = [self._byte_ids[b] for b in data]
        n, ranks = len(ids), self._ranks
        shift = n.bit_length()  # an entry is the rank, then the position of the left symbol
        queue = [rank << shift | i for i, (a, b) in enumerate(zip(ids, ids[1:])) if (rank := ranks[a].get(b)) is not None]
        if not queue:
            return ids
        after, before, position = list(range(1, n + 1)), list(range(-1, n)), (1 << shift) - 1
        heapify(queue)
        while queue:
            entry = heappop(queue)
            left = entry & position
            a, b, merged = self._merges[entry >> shift]
            right = after[left]
            if right == n or ids[left] != a or ids[right] != b:
                continue  # one of the two symbols has been merged since
            ids[left], ids[right] = merged, -1
            after[left] = following = after[right]
            before[following] = left
            if following < n and (rank := ranks[merged].get(ids[following])) is not None:
                heappush(queue, rank << shift | left)
            previous = before[left]
            if previous >= 0 and (rank := ranks[ids[previous]].get(merged)) is not None:
                heappush(queue, rank << shift | previous)
        return [i for i in ids if i >= 0]

    def encode_pieces(self, text: str) -> bytes:
        return b"".join(map(self.encode_piece, PIECES.findall(text)))

    def encode_piece(self, piece: str) -> bytes:
        ids = self.merge(piece.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        found = []
        for part in self._find_special.split(text) if self._special else [text]:
            if part in self._special:
                found.append(self._special[part].to_bytes(4, "little"))
            elif _LONG_SPACE.search(part):
                found.append(self.encode_pieces(part))
            elif part:  # no piece reaches across a space, so words can be encoded one by one
                first, *rest = part.split(" ")
                found.append(self.encode_pieces(first))
                found.extend(map(self._spaced.__getitem__, rest))
        return b"".join(found)

    def decode(self, ids: bytes) -> str:
        """The text of little-endian ids; bytes that are no valid UTF-8 read as U+FFFD."""
        return b"".join(map(self._strings.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> BytePairEncoder:
    return BytePairEncoder(tokenizer_json)


def encode_texts(texts: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, ids, n_tokens, ids_sha256, decoded_sha256)`` for every row, repeated rows and null ids included.

    ``tokenizer_json`` is the content of the tokenizer's file, so executors need
    not see the file.  ``ids`` holds little-endian unsigned 32-bit integers,
    ``decoded_sha256`` is the hash of the text decoded from them.  Null texts
    read as empty and have no tokens.  Other columns of ``texts`` are not read.
    """
    rows = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(tokenizer_json)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                ids = [bpe.encode(t or "") for t in batch.column(1).to_pylist()]
                decoded = [hashlib.sha256(bpe.decode(i).encode()).hexdigest() for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array([hashlib.sha256(i).hexdigest() for i in ids]), pa.array(decoded)],
                    ["id", "ids", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, ids binary, n_tokens long, ids_sha256 string, decoded_sha256 string")
