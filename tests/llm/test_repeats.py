"""Repeated lines, repeating stretches and spelling variants against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from ledgerlake.llm import line_dedup, periodic_runs, spellings
from tests.llm.conftest import ODD_TEXTS


def _key(line: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in line).strip(" \t\n\x0b\x0c\r")


def test_repeated_lines_stay_in_the_document_with_the_largest_id_only(documents):
    draw = random.Random(11)
    lines = [f"Line number {i} of the notice" for i in range(30)] + ["short", "", "ÄÖ" * 10, "äö" * 10, "x" * 19, "y" * 20]
    spell = [lambda s: s, str.upper, lambda s: f" \t{s}\r", lambda s: f" {s}"]
    rows = [(i, "\n".join(draw.choice(spell)(draw.choice(lines)) for _ in range(draw.randrange(12)))) for i in range(120)]
    rows += [(1000 + i if i is not None else None, t) for i, t in ODD_TEXTS] + [(2000, "y" * 20 + "\n" + "Y" * 20 + "\nz")]
    holders = defaultdict(list)
    for name, text in rows:
        for key in {_key(line) for line in (text or "").split("\n")}:
            holders[key].append(-1 if name is None else name)
    want = Counter()
    for name, text in rows:
        own = (text or "").split("\n")
        gone = lambda k: len(k) >= 20 and len(holders[k]) >= 3 and max(holders[k]) != name
        kept = [line for line in own if not gone(_key(line))]
        want[name, "\n".join(kept), len(own), len(own) - len(kept)] += 1
    got = line_dedup.drop_repeated_lines(documents(rows))
    assert got.columns == ["id", "text", "n_lines", "n_dropped"]
    assert Counter(map(tuple, got.collect())) == want
    assert line_dedup.drop_repeated_lines(documents(rows).where("false")).count() == 0


def test_line_dedup_runs_without_python_and_can_split_a_frequent_line(documents):
    plan = line_dedup.drop_repeated_lines(documents(ODD_TEXTS))._jdf.queryExecution().executedPlan().toString()
    assert not any(word in plan for word in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop"))


def _slow_runs(words: list, min_words: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_words, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_match_a_search_over_all_periods():
    draw = random.Random(13)
    texts = []
    for _ in range(400):
        words = draw.choices([b"a", b"b", b"c", b"d"][: draw.randrange(1, 5)], k=draw.randrange(90))
        for _ in range(draw.randrange(3)):
            at = draw.randrange(len(words) + 1)
            words[at:at] = words[at : at + draw.randrange(1, 20)] * draw.randrange(6)
        texts.append(words)
    fibonacci = [[b"a"], [b"b"]]
    while len(fibonacci[-1]) < 400:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts += [*fibonacci, [b"w"] * 300, []]
    for min_words in (2, 5, 12, 30):
        got = periodic_runs.runs_of_texts(texts, min_words)
        assert got == [_slow_runs(t, min_words) for t in texts]


def test_collapsed_texts_lose_repetitions_only(documents):
    rows = [*ODD_TEXTS, (20, "so " + "buy now " * 6 + "or later"), (21, "a b c " * 3), (22, "a b c\n" * 5)]
    got = periodic_runs.collapse_runs(documents(rows))
    assert got.columns == ["id", "n_words", "runs", "text"]
    found = {r.id: r for r in got.where("id >= 7").collect()}
    assert (found[20].text, found[20].n_words, [tuple(r) for r in found[20].runs]) == ("so buy now or later", 15, [(1, 12, 2)])
    assert (found[21].text, found[21].runs) == ("a b c a b c a b c", [])
    assert (found[22].text, found[8].text, [tuple(r) for r in found[8].runs]) == ("a b c", "word", [(0, 30_000, 1)])
    assert got.count() == len(rows)
    assert periodic_runs.collapse_runs(documents(rows).where("false")).count() == 0


def _one_edit(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}


def test_spelling_variants_match_all_pairs(documents):
    draw = random.Random(17)
    letters, counts = "abé", Counter()
    for _ in range(60):
        word = "".join(draw.choices(letters, k=draw.randrange(7, 12)))
        counts[word] += draw.choice([2, 30, 400])
        for _ in range(8):
            word = draw.choice(sorted(_one_edit(word, letters)))
            counts[word] += draw.choice([1, 2, 3, 25])
    text = " ".join(draw.choice([w, w.replace("a", "A")]) for w, n in counts.items() for _ in range(n))
    rows = [(1, text[: len(text) // 2]), (2, text[len(text) // 2 :].replace(" ", "; ")), *ODD_TEXTS[:7]]
    known = Counter()
    for _, t in rows:
        for run in "".join(c if c.isascii() and c.isalpha() or "À" <= c <= "ÿ" else " " for c in t or "").split():
            known["".join(c.lower() if c.isascii() else c for c in run)] += 1
    known = {w: n for w, n in known.items() if len(w) >= 7 and n >= 2}
    want, forms = {}, {}
    for word, n in known.items():
        near = [w for w in _one_edit(word, letters) if w in known and w != word]
        best = min(near, key=lambda w: (-known[w], w), default=None)
        forms[word] = best if best and known[best] >= 10 * n else None
        want[word] = (n, len(near), forms[word], known[best] if forms[word] else None)
    def root(word):
        return root(forms[word]) if forms[word] else word
    got = spellings.group_spellings(spellings.count_words(documents(rows))).collect()
    assert len(got) == len(known) > 100
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in got} == {w: (*v, root(w)) for w, v in want.items()}
    assert any(v[2] and forms[v[2]] for v in want.values())  # chains of two steps occur
    assert spellings.group_spellings(spellings.count_words(documents(rows).where("false"))).count() == 0
