"""Exact duplicates, found by radix tries over whole texts.

Texts are dealt to partitions by length and content hash.  In each partition a
compressed radix trie (Patricia trie) takes the full byte strings; the end of a
text keeps the identifier of the copy that stays.  The same trie runs before
the shuffle, so a text that a third of all rows share leaves a task once.
After the shuffle the texts arrive sorted, and whenever the trie has grown to
its limit, all subtrees that lie before the current text are written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text that a trie holds before it hands on what is complete.
TRIE_BYTES = 64 << 20


class RadixTrie:
    """A compressed trie from byte strings to ``[kept identifier, rows, content hash]`` entries."""

    def __init__(self, keep_largest: bool) -> None:
        self._better = max if keep_largest else min
        self._root: list = [b"", {}, None]  # label, children by first byte, entry
        self.held = 0

    def add(self, text: bytes, name: Any, rows: int, content: str) -> None:
        """Count ``rows`` more copies of ``text``, the best of which is ``name``."""
        node, at = self._root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                node[1][text[at]] = [text[at:], {}, [name, rows, content]]
                self.held += len(text) - at
                return
            label = child[0]
            if not text.startswith(label, at):
                shared = _shared_length(label, text, at)
                lower = [label[shared:], child[1], child[2]]
                child[:] = [label[:shared], {label[shared]: lower}, None]
            node, at = child, at + len(child[0])
        entry = node[2]
        if entry is None:
            node[2] = [name, rows, content]
            return
        if entry[0] is None or name is not None:
            entry[0] = name if entry[0] is None else self._better(name, entry[0])
        entry[1] += rows

    def take(self, before: bytes | None = None) -> Iterator[tuple[bytes, list]]:
        """Remove entries and return them with their texts: all of them, or only those in subtrees that
        the path to ``before`` does not enter."""
        node, at = self._root, 0
        while True:
            ahead = node[1].get(before[at]) if before is not None and at < len(before) else None
            if ahead is not None and not before.startswith(ahead[0], at):
                ahead = None
            for byte in [b for b, child in node[1].items() if child is not ahead]:
                yield from self._walk(node[1].pop(byte), before[:at] if at else b"")
            if ahead is None:
                break
            node, at = ahead, at + len(ahead[0])
        if before is None and self._root[2]:
            entry, self._root[2] = self._root[2], None
            yield b"", entry

    def _walk(self, top: list, prefix: bytes) -> Iterator[tuple[bytes, list]]:
        stack = [(top, prefix)]
        while stack:
            (label, children, entry), above = stack.pop()
            text = above + label
            self.held -= len(label)
            if entry is not None:
                yield text, entry
            stack.extend((child, text) for child in children.values())


def _shared_length(label: bytes, text: bytes, at: int) -> int:
    """Length of the common prefix of ``label`` and ``text[at:]``, by bisection."""
    low, high = 1, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == text[at + low : at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _owners(rows: DataFrame, keep_largest: bool) -> DataFrame:
    """``(n_bytes, text_sha256, keep_id, group_size)`` for every distinct text of ``rows(id, text, n_bytes, text_sha256)``."""
    kind = rows.schema["id"].dataType.simpleString()

    def tries(with_text: bool, is_sorted: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trie, id_type = RadixTrie(keep_largest), None

            def batch_of(found: Iterator[tuple[bytes, list]]) -> Iterator[pa.RecordBatch]:
                texts, entries, size = [], [], 0
                for text, entry in found:
                    texts.append(text)
                    entries.append(entry)
                    size += len(text)
                    if size > 4 << 20 or len(texts) == 10_000:
                        yield record(texts, entries)
                        texts, entries, size = [], [], 0
                if texts:
                    yield record(texts, entries)

            def record(texts: list[bytes], entries: list[list]) -> pa.RecordBatch:
                names, counts, content = zip(*entries)
                columns = {"text": pa.array(texts, pa.binary())} if with_text else {}
                columns |= {"id": pa.array(names, id_type), "rows": pa.array(counts, pa.int64()), "text_sha256": pa.array(content)}
                return pa.RecordBatch.from_pydict(columns | {"n_bytes": pa.array(map(len, texts), pa.int32())})

            for batch in batches:
                id_type = batch.schema.field("id").type
                for text, name, n, content in zip(*(batch[c].to_pylist() for c in ("text", "id", "rows", "text_sha256"))):
                    trie.add(text, name, n, content)
                    if trie.held > TRIE_BYTES:
                        yield from batch_of(trie.take(text if is_sorted else None))
            yield from batch_of(trie.take())

        return run

    counted = rows.select("text", "id", F.lit(1).cast("long").alias("rows"), "text_sha256", "n_bytes")
    combined = counted.mapInArrow(tries(True, False), f"text binary, id {kind}, rows long, text_sha256 string, n_bytes int")
    dealt = combined.repartition("n_bytes", "text_sha256").sortWithinPartitions("text")
    final = dealt.mapInArrow(tries(False, True), f"id {kind}, rows long, text_sha256 string, n_bytes int")
    return final.select("n_bytes", "text_sha256", F.col("id").alias("keep_id"), F.col("rows").alias("group_size"))


def _keyed(docs: DataFrame, id_column: str, text_column: str, *more: Column) -> DataFrame:
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    return docs.select(F.col(id_column).alias("id"), text.alias("text"), F.length(text).alias("n_bytes"), F.sha2(text, 256).alias("text_sha256"), *more)


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest") -> DataFrame:
    """``(id, keep_id, group_size, kept, text_sha256)`` for every row.

    Rows with the same text form a group; null reads as empty.  Of a group the
    row with the ``keep``, "smallest" or "largest", id stays.  A null id stays only in a
    group without other ids.  Rows that repeat both id and text are all marked
    as kept or not; :func:`drop_copies` leaves one of them.  Other columns are not read.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    rows = _keyed(docs, id_column, text_column)
    owners = _owners(rows, keep == "largest")
    return rows.drop("text").join(owners, ["n_bytes", "text_sha256"]).select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest") -> DataFrame:
    """One row for each distinct text, with all columns of ``docs``; see :func:`mark_copies` for which.

    Documents meet their owners by id and text, so no partition collects the copies of a frequent text.
    """
    owners = _owners(_keyed(docs, id_column, text_column), keep == "largest")
    named = lambda column: F.coalesce(F.col(column).cast("string"), F.lit("")).alias("name")
    rows = _keyed(docs, id_column, text_column, F.struct(*docs.columns).alias("row")).select("text_sha256", named("id"), "row")
    stays = rows.join(owners.select("text_sha256", named("keep_id")), ["text_sha256", "name"])
    return stays.dropDuplicates(["text_sha256", "name"]).select("row.*")
