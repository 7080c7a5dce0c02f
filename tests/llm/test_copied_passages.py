"""Copied passages against a search for every window in every earlier text."""

from __future__ import annotations

import random
import re

from ledgerlake.llm.copied_passages import copied_passages
from tests.llm.conftest import ODD_TEXTS

SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def _every_window(rows, n):
    texts = {(i, t): [w.lower() for w in SPACE.split(t) if w] for i, t in rows if i is not None and t}
    first = {}
    for (i, _), words in texts.items():
        for k in range(len(words) - n + 1):
            window = tuple(words[k : k + n])
            first[window] = min(i, first.get(window, i))
    found = []
    for (i, _), words in texts.items():
        end = -1
        for k in range(len(words) - n + 1):
            source = first[tuple(words[k : k + n])]
            if source < i:
                if k > end:
                    found.append([i, k + 1, 0, source])
                end = k + n
                found[-1][2] = end + 1 - found[-1][1]
    return sorted(map(tuple, found))


def _texts(draw, n_docs, n_words):
    """Texts put together from pieces of a few common ones and words of their own."""
    common = [[draw.choice("abcdefgh") + str(draw.randrange(30)) for _ in range(n_words)] for _ in range(4)]
    for i in range(n_docs):
        words = []
        for _ in range(draw.randrange(1, 7)):
            source, at = draw.choice(common), draw.randrange(n_words)
            words += source[at : at + draw.choice([10, 49, 50, 51, 90, 200])]
            words += [f"own{draw.random()}" for _ in range(draw.choice([0, 0, 1, 2, 60]))]
        yield draw.choice([i, i + 1000]), "".join(w + draw.choice([" ", "\n", "\u00a0", " \u3000"]) for w in words)


def test_copied_passages_match_a_search_for_every_window(documents):
    draw = random.Random(23)
    rows = [*_texts(draw, 150, 250)]
    text = " ".join(f"W{i}" for i in range(50))
    rows += [(2000, text), (2001, text.upper()), (2002, f"{text} {text}"), (2003, text[:-1]), (2002, "other " + text), *((3000 + i, "x " * 70) for i in range(3)), (4000, "y " * 500)]
    rows += [r for r in ODD_TEXTS if r not in rows] + rows[:5]
    want = _every_window(set(rows), 50)
    got = sorted(map(tuple, copied_passages(documents(rows)).collect()))
    assert got == want and len(want) > 100
    assert (2001, 1, 50, 2000) in want and (2002, 1, 100, 2000) in want and not any(i in (2003, 4000) for i, *_ in want)
    assert copied_passages(documents(rows).where("false")).count() == 0
