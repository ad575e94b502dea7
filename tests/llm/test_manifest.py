"""The dataset manifest against a plain version of the same tree."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from eventmart.llm import manifest


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    """All levels of a tree, leaves first."""
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i : i + 8])) for i in range(0, len(out[-1]), 8)])
    return out


def siblings(tree: list[list[str]], pos: int) -> list[str]:
    found = []
    for level in tree[:-1]:
        run = range(pos - pos % 8, min(pos - pos % 8 + 8, len(level)))
        found += [level[q] for q in run if q != pos]
        pos //= 8
    return found


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: a language with two parts of leaves, small ones, and odd rows."""
    made = [(i, f"Text {i}", "en", "web", 6) for i in range(4200)]
    made += [(10_000 + i, f"Text {i} é" * (i % 5), ("de", "", None)[i % 3], None, None) for i in range(60)]
    made += [(5, "Text 5", "en", "web", 6), (None, "no id", "fr", "web", 5), (7, None, "nl", "x", 0), (8, "y" * 200_000, "nl", "x", 1)]
    return made + [(20_000 + i, "one", f"l{i}", "x", 3) for i in range(9)]


def test_manifest_equals_a_plain_tree(spark, rows):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema).repartition(5).withColumn("leaf", F.lit("clash"))
    copies = docs.withColumn("copy", F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")))
    got = sorted((r.asDict() for r in manifest.verify_copies(copies, "copy").collect()), key=str)

    said = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda i, text, lang, source, n: digest("".join(map(said, (i, source, lang, n, text))))
    groups: dict = {}
    for i, text, lang, source, n in rows:
        copy = text.lower() if text is not None and i is not None and i % 3 == 0 else text
        groups.setdefault(lang, []).append((i is not None, i or 0, leaf(i, text, lang, source, n), leaf(i, copy, lang, source, n)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels([r[2] for r in sorted(groups[g])]) for g in order}
    top = levels([trees[g][-1][0] for g in order])
    want = []
    for at, g in enumerate(order):
        for pos, (has_id, i, true, shown) in enumerate(sorted(groups[g])):
            proof = siblings(trees[g], pos) + siblings(top, at)
            folded, place, depth = shown, pos, at
            for tree, here in ((trees[g], place), (top, depth)):
                for level in tree[:-1]:
                    first = here - here % 8
                    folded = digest("".join(level[first:here]) + folded + "".join(level[here + 1 : first + 8]))
                    here //= 8
            want.append({"doc_id": i if has_id else None, "leaf": true, "subroot": trees[g][-1][0], "root": top[-1][0],
                         "proof_sha256": digest("".join(proof)), "folded_root": folded, "verified": folded == top[-1][0]})
    assert got == sorted(want, key=str)
    assert {r["verified"] for r in got} == {True, False}


def test_proofs_of_some_rows(spark, rows):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema)
    whole = manifest.Manifest(docs.select("doc_id", "lang", manifest.document_digest().alias("leaf")))
    few = whole.leaves.where("doc_id in (3, 4100, 10001)")
    assert whole.prove(few).where("not verified").count() == 0
    every = {r["doc_id"]: r for r in whole.prove(siblings=True).collect()}
    for r in whole.prove(few, siblings=True).collect():
        assert r == every[r["doc_id"]] and digest("".join(r["proof"])) == r["proof_sha256"]


def test_few_missing_nodes():
    # leaves 0 to 7 and 9 of 20: seven of the second run and the third run's node
    assert sorted(manifest._missing(1, [*range(8), 9], 20, 1)) == [(1, 0, 8), *[(1, 0, i) for i in range(10, 16)], (1, 1, 2)]


def test_empty_and_single(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    assert manifest.verify_copies(spark.createDataFrame([], schema), "text").count() == 0
    (only,) = manifest.verify_copies(spark.createDataFrame([(1, None, None, None, None)], schema), "text").collect()
    assert only["leaf"] == only["root"] == only["subroot"] == digest("1:1----") and only["proof_sha256"] == digest("")
