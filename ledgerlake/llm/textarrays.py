"""Many texts as one numpy array of code points, so that words are found and hashed without a Python loop.

Texts are lower-cased code point by code point (those whose lower case is
longer than one character stay as they are), so every position found here is
also a position in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from unicodedata import category

import numpy as np

#: First code point after the last assigned letter; all above it count as this non-letter.
CODE_END = 0x323B0

#: Unicode ranges of the scripts told apart: first code point, last code point, script.
SCRIPT_RANGES = (
    (0x0041, 0x024F, "latin"),
    (0x0370, 0x03FF, "greek"),
    (0x0400, 0x052F, "cyrillic"),
    (0x0530, 0x058F, "armenian"),
    (0x0590, 0x05FF, "hebrew"),
    (0x0600, 0x077F, "arabic"),
    (0x0900, 0x097F, "devanagari"),
    (0x0980, 0x09FF, "bengali"),
    (0x0B80, 0x0BFF, "tamil"),
    (0x0E00, 0x0E7F, "thai"),
    (0x10A0, 0x10FF, "georgian"),
    (0x1100, 0x11FF, "hangul"),
    (0x1E00, 0x1EFF, "latin"),
    (0x1F00, 0x1FFF, "greek"),
    (0x3040, 0x30FF, "kana"),
    (0x3400, 0x9FFF, "han"),
    (0xAC00, 0xD7AF, "hangul"),
    (0x20000, 0x323AF, "han"),
)
SCRIPTS = ("other", *dict.fromkeys(name for _, _, name in SCRIPT_RANGES))

_MIX = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(1024, 0x100000001B3, dtype=np.uint64))


@cache
def code_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every code point: its lower case, whether it is a letter, the number of its script in SCRIPTS."""
    lower = np.arange(CODE_END + 1, dtype=np.uint32)
    letter = np.zeros(CODE_END + 1, dtype=bool)
    for code in range(CODE_END):
        char = chr(code)
        if char.isalpha():
            letter[code] = True
            low = char.lower()
            if len(low) == 1:
                lower[code] = ord(low)
    script = np.zeros(CODE_END + 1, dtype=np.uint8)
    for first, last, name in SCRIPT_RANGES:
        script[first : last + 1] = SCRIPTS.index(name)
    return lower, letter, script


@cache
def categories() -> np.ndarray:
    """For every code point the first letter of its Unicode category, as a number: L letter, M mark, N number, P punctuation, S symbol, Z space, C other."""
    return np.frombuffer("".join(category(chr(code))[0] for code in range(CODE_END + 1)).encode(), dtype=np.uint8)


@dataclass
class TextBlock:
    """Consecutive texts of a batch and their words: maximal runs of letters and the marks that combine with them."""

    codes: np.ndarray  # code points of all texts, each followed by a line feed
    text_starts: np.ndarray  # where each text begins in codes; one more entry marks the end
    lower: np.ndarray
    letter: np.ndarray
    starts: np.ndarray  # where each word begins in codes
    ends: np.ndarray
    word_text: np.ndarray  # the text that each word belongs to

    @property
    def n_texts(self) -> int:
        return len(self.text_starts) - 1

    def words_per_text(self) -> np.ndarray:
        return np.bincount(self.word_text, minlength=self.n_texts)

    def word_hashes(self, bits: int) -> np.ndarray:
        """A hash of each lower-cased word, from 0 to 2**bits - 1."""
        return self.stem_hashes(bits, ())[0]

    def stem_hashes(self, bits: int, lengths: tuple[int, ...]) -> np.ndarray:
        """Row 0: a hash of each lower-cased word.  Then a row for each length: a hash of the first
        letters of the words longer than that, the hash of the whole word for the others."""
        sizes = self.ends - self.starts
        first = np.cumsum(sizes) - sizes
        place = np.arange(sizes.sum()) - np.repeat(first, sizes)
        sums = np.zeros(len(place) + 1, dtype=np.uint64)
        np.cumsum(self.lower[self.letter].astype(np.uint64) * _POWERS[place & 1023], out=sums[1:])
        whole = sums[first + sizes] - sums[first]
        stems = [np.where(sizes > n, sums[first + np.minimum(n, sizes)] - sums[first] + np.uint64(n), whole) for n in lengths]
        return scatter(np.stack([whole, *stems]), bits)


def scatter(keys: np.ndarray, bits: int) -> np.ndarray:
    """Spread 64-bit keys evenly over 2**bits buckets."""
    mixed = (keys ^ (keys >> np.uint64(31))) * _MIX
    mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX
    return (mixed >> np.uint64(64 - bits)).astype(np.int64)


def read_block(texts: list[str | None]) -> TextBlock:
    """Lay texts out one after another; null reads as empty."""
    texts = [t or "" for t in texts]
    joined = "\n".join(texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    codes = np.minimum(codes, CODE_END)
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1
    text_starts = np.concatenate([[0], np.cumsum(sizes)])
    lower, letter, _ = code_tables()
    is_letter = letter[codes]
    is_mark = categories()[codes] == ord("M") if codes.max() >= 0x300 else None  # the first marks are there
    if is_mark is not None and is_mark.any():
        place = np.arange(len(codes))
        last_letter = np.maximum.accumulate(np.where(is_letter, place, -1))
        is_letter = is_letter | is_mark & (last_letter > np.maximum.accumulate(np.where(is_letter | is_mark, -1, place)))
    edges = np.diff(is_letter.astype(np.int8), prepend=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    word_text = np.searchsorted(text_starts, starts, side="right") - 1
    return TextBlock(codes, text_starts, lower[codes], is_letter, starts, ends, word_text)


def blocks(texts: list[str | None], max_chars: int = 1 << 20) -> Iterator[tuple[int, TextBlock]]:
    """Whole texts in order, in blocks of about ``max_chars`` characters; a longer text has a block of its own."""
    first = size = 0
    for i, text in enumerate(texts):
        if i > first and size + len(text or "") > max_chars:
            yield first, read_block(texts[first:i])
            first, size = i, 0
        size += len(text or "") + 1
    if first < len(texts):
        yield first, read_block(texts[first:])
