"""Token ids against the tokenizers library, and round trips."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlake.llm import bpe, rans, token_files
from tests.llm.conftest import ODD_TEXTS

TRICKY = ["a  b", "a   b", "a  ", " \n a", "it's  he'll 'x", "x<|endoftext|> y", "\x1c a\x85b\xa0c", "á É ½٣", "", "The end.\nNew, line."]


def _read(folder, name):
    with open(os.path.join(folder, name), encoding="utf-8") as file:
        return file.read()


def test_encoding_matches_library(documents, tokenizer_dir):
    spec = _read(tokenizer_dir, "byte_bpe_50k.json")
    library, own = Tokenizer.from_str(spec), bpe.BytePairEncoder(spec)
    for text in [*TRICKY, *(t or "" for _, t in ODD_TEXTS)]:
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == want
        assert own.decode(own.encode(text)) == library.decode(want, skip_special_tokens=False)
    got = bpe.encode_texts(documents(ODD_TEXTS), spec).collect()
    assert len(got) == len(ODD_TEXTS)
    assert {r.id: r.n_tokens for r in got}[1] == 0


@pytest.mark.parametrize("n", [0, 1, 33, 16_384, 50_001])
def test_coder_round_trip(n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % 49_000).astype(np.uint32)
    coded = rans.encode(ids)
    assert rans.decode(coded).tolist() == ids.tolist()
    for start, end in ((n // 3, n // 2), (n - 1, n), (0, 1)):
        assert rans.decode(coded, max(0, start), min(end, n)).tolist() == ids[max(0, start) : end].tolist()


def test_damaged_block_is_noticed():
    coded = rans.encode(np.arange(5000, dtype=np.uint32) % 91)
    coded.words[100] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        rans.decode(coded)


def test_token_files_hold_documents_in_order(spark, documents, tokenizer_dir, scratch):
    spec = _read(tokenizer_dir, "word_bpe_49k.json")
    rows = sorted({(i, t) for i, t in ODD_TEXTS if i is not None} | {(20 + i, t) for i, t in enumerate(TRICKY)}, key=lambda r: r[0])
    token_files.write_token_files(documents(rows), f"{scratch}/files", spec, end_id=1)
    got = sorted(token_files.read_token_files(spark, f"{scratch}/files").collect(), key=lambda r: r.start)
    library, start = Tokenizer.from_str(spec), 0
    for row, (name, text) in zip(got, rows, strict=True):
        want = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        assert (row.id, row.start, row.n_tokens) == (name, start, len(want))
        assert zlib.crc32(row.ids) == zlib.crc32(want.tobytes())
        start += len(want)
    found = {r.id: r for r in token_files.read_documents(spark, f"{scratch}/files", [8, 25, 999]).collect()}
    assert found.keys() == {8, 25}
    assert all((found[r.id].n_tokens, found[r.id].ids) == (r.n_tokens, r.ids) for r in got if r.id in found)


def test_ids_of_words_in_many_scripts_match_library(tokenizer_dir):
    spec, draw = _read(tokenizer_dir, "word_bpe_49k.json"), random.Random(23)
    library, own = Tokenizer.from_str(spec), token_files._WordEncoder(spec)
    words = ["BELEDİYESİ", "ırmak", "İ", "ह\u0915\u093c", "\u0958", "हक़", "और", "שָׁלוֹם", "עברית", "e\u0301", "É", "ﬁn", "ΑΣ", "ς", "K", "漢字", "don't", "ab", "Straße", "\u0301", "Å", "가", "ᄀ"]
    marks = ["", ".", ",", "!", "'s", "\u0301", "\u093c", "…", "”", "\u00a0", "-", "7"]
    for _ in range(4000):
        text = "".join(draw.choice(words) + draw.choice(marks) + draw.choice([" ", " ", "\n", "", "\t", "  "]) for _ in range(draw.randrange(1, 9)))
        assert np.frombuffer(own.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text
