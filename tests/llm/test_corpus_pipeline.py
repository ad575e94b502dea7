"""The whole corpus pipeline on small made-up tables."""

from __future__ import annotations

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, source string, lang string, n_chars long, text string, toxicity string, _source string"


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path, monkeypatch):
    # Made-up texts: "grubble" and "snark" stand for insults, and the address belongs to nobody.
    monkeypatch.setenv("PSEUDONYM_KEY", "a key for this test")
    chance = random.Random(3)
    words = lambda n: " ".join("".join(chance.choices("abcdefgh", k=5)) for _ in range(n))
    texts = {i: f"{words(20)} {'grubble snark' if i % 3 == 0 else words(2)} {words(20)}" for i in range(300)}
    item = f"{words(20)}. {words(6)}."
    texts |= {
        1000: texts[1],
        1001: f"{words(100)} {item} {words(50)}",
        1002: f"{words(30)} write to jo.doe@example.com",
        1003: None,
        1004: "",
    }
    rows = [(i, "made", None, len(t or ""), t, "kept", "too") for i, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i % 3 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}

    assert sorted(got) == [i for i in range(300) if i % 3] + [1002, 1003, 1004]
    assert all(got[i]["text"] == texts[i] for i in got if i != 1002)
    assert "jo.doe@" not in got[1002]["text"] and got[1002]["text"].endswith("@example.com")
    assert all(r["decoded"] == (r["text"] or "") and r["toxicity"] == "kept" and r["_source"] == "too" for r in got.values())


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
