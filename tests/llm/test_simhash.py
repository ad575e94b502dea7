"""SimHash groups against all pairs."""

from __future__ import annotations

import random
import re

import pytest
from xxhash import xxh64_intdigest

from eventmart.llm import simhash


def by_hand(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict) -> dict:
    """The smallest key reached over links of at most four bits, from all pairs."""
    found = {k: k for k in prints}
    for a in prints:
        for b in prints:
            if found[a] != found[b] and (prints[a] ^ prints[b]).bit_count() <= 4:
                low, high = sorted((found[a], found[b]))
                found = {k: low if g == high else g for k, g in found.items()}
    return found


def test_near_copies(spark):
    rng = random.Random(3)
    words = lambda n: ["".join(rng.choices("abcdefÉgh", k=5)) for _ in range(n)]
    base = words(300)
    texts = [" ".join(base), " ".join(base).upper(), None, "", " \n\t", "one", "ONE", "two words", "a b c d", "a b c d e", "x " * 90_000]
    for i in range(12):
        near = list(base)
        near[20 * i] = "changed"
        texts.append("\u000b".join(near))
    texts += [" ".join(words(rng.randint(1, 60))) for _ in range(40)]
    made = [(i - 3, t, "x") for i, t in enumerate(texts)]
    got = simhash.near_copies(spark.createDataFrame(made + [(None, texts[0], "x")], "doc_id long, text string, print string").repartition(3)).collect()
    prints = {i: by_hand(t) for i, t, _ in made}
    want = {i: (f"{prints[i]:016x}", g) for i, g in groups(prints).items()}
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got if r["doc_id"] is not None} == want
    assert [r["component_id"] for r in got if r["doc_id"] is None] == [None]
    assert simhash.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("seed", range(2))
def test_near_fingerprints(spark, seed):
    """Chains and crowds of fingerprints: steps of up to six bits from common centres."""
    rng = random.Random(seed)
    prints = {0, 2**64 - 1}
    for _ in range(12):
        at = rng.getrandbits(64)
        for _ in range(40):
            flipped = sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6)))
            prints.add(at ^ flipped)
            if rng.random() < 0.3:
                at ^= flipped
    signed = lambda p: p - (p >> 63 << 64)
    by_value = {signed(p): p for p in prints}
    rows = spark.createDataFrame([(p,) for p in by_value], "print long")
    found = {p: p for p in by_value} | {r["node"]: r["component"] for r in simhash.near_fingerprints(rows).collect()}
    assert found == groups(by_value)


def test_a_bucket_is_never_too_wide():
    for count in (1, 1000, 10**6, 10**9):
        masks = simhash._masks(count, 4)
        kept = [(m & (2**64 - 1)).bit_count() for m in masks]
        assert min(kept) >= min(12, count.bit_length()) and len(set(masks)) == len(masks)
