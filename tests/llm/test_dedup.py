"""Exact and near copies against brute force over all pairs."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash

from ledgerlake.llm import exact_dedup, simhash
from tests.llm.conftest import ODD_TEXTS


def test_trie_counts_copies_and_hands_on_complete_subtrees():
    draw = random.Random(3)
    texts = sorted("".join(draw.choices("ab", k=draw.randrange(8))).encode() for _ in range(500))
    trie, found = exact_dedup.RadixTrie(keep_largest=False), []
    for i, text in enumerate(texts):
        trie.add(text, i, 1, "")
        if i % 7 == 0:
            found += trie.take(text)
    found += trie.take()
    assert trie.held == 0
    assert {t: (e[0], e[1]) for t, e in found} == {t: (texts.index(t), texts.count(t)) for t in texts}
    assert len(found) == len(set(texts))


def test_copies_match_grouping_by_text(documents):
    rows = [(i, t) for i, t in ODD_TEXTS if i is not None] + [(10, None), (11, "One"), (12, "one ")]
    got = exact_dedup.mark_copies(documents(rows), keep="largest").collect()
    assert len(got) == len(rows)
    for name, text in rows:
        same = [i for i, t in rows if (t or "") == (text or "")]
        row = next(r for r in got if r.id == name)
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), name == max(same))
        assert row.text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_dropping_copies_leaves_each_text_once_with_all_columns(documents):
    docs = documents(ODD_TEXTS)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted({t or "" for _, t in ODD_TEXTS})
    assert exact_dedup.drop_copies(docs.where("false")).count() == 0


def _slow_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\r\x0b\x0c":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    pieces = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in pieces]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("crowded", [4096, 3])
def test_near_copy_groups_match_all_pairs(documents, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "_CROWDED", crowded)
    draw = random.Random(5)
    base = [f"w{draw.randrange(1000)}" for _ in range(400)]
    rows = list(ODD_TEXTS)
    for i in range(20, 120):
        own = list(base)
        for _ in range(draw.randrange(4)):
            own[draw.randrange(400)] = f"v{draw.randrange(1000)}"
        rows.append((i, " ".join(own)))
    got = {(r.id, r.fingerprint & (1 << 64) - 1): r.component for r in simhash.near_duplicate_groups(documents(rows)).collect()}
    prints = {(i, _slow_fingerprint(t)) for i, t in rows}
    assert set(got) == prints
    group = {p: {p} for p in prints}
    for a in prints:
        for b in prints:
            if (a[1] ^ b[1]).bit_count() <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for p in group[b]:
                    group[p] = group[a]
    named = {p: min((i for i, _ in g if i is not None), default=None) for p, g in group.items()}
    assert got == named


def test_links_connect_what_all_pairs_connect():
    values = np.array([0, 3, 15, 12, 1 << 40, (1 << 40) | 1, 7 << 50], dtype=np.uint64)
    links = simhash.connecting_links(values, 2)
    assert len(links) == 5  # all but the last value
    assert all((int(values[a]) ^ int(values[b])).bit_count() <= 2 for a, b in links)


@pytest.mark.parametrize("max_bits", range(8))
def test_close_fingerprints_share_a_list_and_a_part_of_it(max_bits):
    draw = random.Random(max_bits)
    masks = simhash.list_masks(max_bits)
    for _ in range(500):
        differing = sum(1 << bit for bit in draw.sample(range(64), max_bits))
        met = [parts for mask, parts in masks.items() if not differing & mask]
        assert met and all(any(not differing & part for part in parts) for parts in met)
