"""Near-duplicate texts by SimHash fingerprints.

Fingerprints within ``max_bits`` bits share at least ``8 - max_bits`` of their
eight bytes.  An inverted index lists fingerprints under the bytes they hold at
given positions.  The eight positions are cut into ``max_bits + 2`` blocks, of
which such a pair shares at least two whole ones, so a list for every two blocks
brings each pair together.  Within a list, the positional bytes that pairs share
are tallied; pairs that reach the guaranteed minimum are verified bit by bit.

A crowded list is split by further bytes, up to the guaranteed minimum.  That
leaves ``8 * max_bits`` bits free, which bounds the distinct fingerprints of a
list.  Each list yields the links that connect it, not all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.graph import connected_components
from ledgerlake.sources.workspace import checkpoint_root, scratch_path

#: Shingles hashed at a time, which bounds memory for long texts.
_CHUNK = 1 << 16
#: Fingerprints from which on a list is split by further bytes.
_CROWDED = 4096


def fingerprint(text: bytes | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a UTF-8 text.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A bit is set if over half the shingles' XXH64 hashes have it.  A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    first = np.append(0, ends[:-1] + 1)
    n = max(1, len(words) - shingle_words + 1)
    spans = list(zip(first[:n].tolist(), ends[-n:].tolist()))
    ones, digest = np.zeros(64, dtype=np.int64), xxhash.xxh64_intdigest
    for start in range(0, n, _CHUNK):
        hashes = np.array([digest(joined[a:b], seed) for a, b in spans[start : start + _CHUNK]], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3) -> DataFrame:
    """``(id, fingerprint)`` for every row; the fingerprint's bits are in a signed long."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def connecting_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Pairs of positions within ``max_bits`` bits that connect whatever such pairs connect: a spanning forest."""
    left, links = np.arange(len(values)), []
    while len(left):
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            at = queue.pop()
            differing = values[left] ^ values[at]
            shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = shared >= 8 - max_bits
            near[near] = np.bitwise_count(differing[near]) <= max_bits
            found, left = left[near].tolist(), left[~near]
            links += [(at, other) for other in found]
            queue += found
    return links


def _mask(positions: Iterable[int]) -> int:
    """The bits of the bytes at ``positions``, as a signed long."""
    return int(np.uint64(sum(0xFF << 8 * p for p in positions)).astype(np.int64))


def list_masks(max_bits: int) -> dict[int, list[int]]:
    """The bytes that name a list, and for each choice the larger ones that split it when it is crowded."""
    blocks = np.array_split(np.arange(8), min(8, max_bits + 2))
    coarse = [set(np.concatenate(c).tolist()) for c in combinations(blocks, len(blocks) - max_bits)]
    fine = [set(c) for c in combinations(range(8), 8 - max_bits)]
    return {_mask(c): [_mask(f) for f in fine if c <= f] for c in coarse}


def _lists(nodes: DataFrame, max_bits: int) -> DataFrame:
    """``(prints, names)``: fingerprints that share the bytes of a list, and their nodes."""
    spark, masks = nodes.sparkSession, list_masks(max_bits)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))  # few rows now, but each gives many
    held = F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bytes")
    entries = nodes.repartition(tasks, "fingerprint").withColumn("mask", F.explode(F.lit(list(masks)))).select("*", held)
    path = scratch_path(spark, "crowded-lists")  # written, so that Spark knows its size before it joins
    sizes = entries.groupBy("mask", "bytes").count()
    sizes.where(F.col("count") >= _CROWDED).select("mask", "bytes", F.lit(True).alias("crowded")).write.parquet(path)
    finer = F.create_map(*(F.lit(x) for item in masks.items() for x in item))[F.col("mask")]
    return (
        entries.join(spark.read.parquet(path), ["mask", "bytes"], "left")
        .select("fingerprint", "node", F.explode(F.when(F.col("crowded"), finer).otherwise(F.array("mask"))).alias("mask"))
        .groupBy("mask", held)
        .agg(F.collect_list(F.struct("fingerprint", "node")).alias("entries"))
        .where(F.size("entries") > 1)
        .select(F.col("entries.fingerprint").alias("prints"), F.col("entries.node").alias("names"))
    )


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """``(id, fingerprint, component)`` for every row.

    ``component`` is the smallest id reachable over links between fingerprints that
    differ in at most ``max_bits`` bits.  Texts that are null or have no word
    have fingerprint 0 and link like any other.  Rows that repeat an id keep
    their rows; a null id never names a component, so it is null where no row of the fingerprint has an id.
    Other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, id_column, text_column, shingle_words).checkpoint()
    nodes = prints.dropna(subset=["id"]).groupBy("fingerprint").agg(F.min("id").alias("node")).checkpoint()
    kind = nodes.schema["node"].dataType.simpleString()

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            pairs = [
                (names[a], names[b])
                for values, names in zip(frame["prints"], frame["names"])
                for a, b in connecting_links(np.asarray(values, dtype=np.int64).view(np.uint64), max_bits)
            ]
            yield pd.DataFrame(pairs, columns=["src", "dst"])

    links = _lists(nodes, max_bits).mapInPandas(link, f"src {kind}, dst {kind}").distinct()
    groups = connected_components(nodes.select(F.col("node").alias("id")), links)
    named = nodes.join(groups.withColumnRenamed("id", "node"), "node").select("fingerprint", "component").checkpoint()
    return prints.join(named, "fingerprint", "left").select("id", "fingerprint", "component")


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its group, and those without an id, with all their columns."""
    groups = near_duplicate_groups(docs, id_column, text_column, shingle_words, max_bits)
    dropped = groups.where(F.col("component") != F.col("id")).select(F.col("id").alias("dropped id")).distinct()
    return docs.join(dropped, docs[id_column] == dropped["dropped id"], "left_anti")
