"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from eventmart.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def by_hand(counts: Counter) -> dict:
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    form = {}
    for a, found in near.items():
        best = min(found, key=lambda b: (-counts[b], b), default=None)
        form[a] = best if best is not None and counts[best] >= 10 * counts[a] else None
    out = {}
    for a in counts:
        root = a
        while form[root] is not None:
            root = form[root]
        out[a] = (form[a], root, counts[a], len(near[a]), counts[form[a]] if form[a] else None)
    return out


@pytest.mark.parametrize("small", [100_000, 0])
def test_variants(spark, small, monkeypatch):
    monkeypatch.setattr(spelling, "SMALL_LEVEL", small)  # 0: every level's edges are shuffled
    rng = random.Random(small)
    counts: Counter = Counter()
    for _ in range(60):
        word = "".join(rng.choices("abÀ", k=rng.randint(7, 9)))
        counts[word] += rng.choice([2, 3, 30, 400, 5000])
        for _ in range(3):
            at, letter = rng.randrange(len(word)), rng.choice(["", "a", "é", "ÿ"])
            counts[word[:at] + letter + word[at + rng.randint(0, 1) :]] += rng.choice([1, 1, 2, 20])
    for n in range(36, 46):
        counts["ab" * (n // 2) + "c" * (n % 2)] += rng.choice([2, 40])
    counts["x" * 1500] += 2
    counts["y" + "x" * 1499] += 50
    rows = [(w, n - n // 2) for w, n in counts.items()] + [(w, n // 2) for w, n in counts.items()] + [(None, 9)]
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long"))
    kept = Counter({w: n for w, n in counts.items() if len(w) >= 7 and n >= 2})
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == by_hand(kept)
    assert sum(v is not None for v, *_ in by_hand(kept).values()) > 5


def test_word_counts(spark):
    texts = {1: "Straßen STRASSEN strassen, naïveté×÷ short ÉCOLIERS écoliers", 2: None, 3: "", 4: "abcdefg " * 50_000, 5: "ab1cdefghi_jklmnopq"}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id int, text string, word int")
    got = {(r["doc_id"], r["word"]): r["n"] for r in spelling.word_counts(docs).collect()}
    want: Counter = Counter()
    for i, text in texts.items():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            if len(run) >= 7:
                want[i, re.sub("[A-Z]", lambda m: m[0].lower(), run)] += 1
    assert got == want
    assert spelling.spelling_variants(spelling.word_counts(docs.where("false"))).count() == 0
