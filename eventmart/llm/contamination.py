"""Passages of test items inside training documents.

The test items are indexed like documents of a search engine, and every passage of the training corpus is
a query: BM25 scores an item for the passage's words.  Scores are divided by the score of the item's own
text, so one threshold holds for short and long items.

Scoring follows block-max WAND: items stand in blocks, each word has its largest weight in each block, and
only blocks whose largest weights add up to the threshold are scored item by item.  The bound is taken for
all passages of a batch at once.  Items above the threshold are then compared word run by word run, their
question (all sentences but the last) and their answer (the last sentence) each on its own.

Items are indexed in parts of about :data:`PART_ITEMS`, and the corpus is searched once for each part, so
the index that a task holds has a fixed size however many items there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm.text_arrays import IS_MARK, chunks, split_words
from eventmart.sources.tables import read_table

PART_ITEMS = 4000
BLOCK_ITEMS = 8
SCORE = 0.6  # of the score of the item's own text
OVERLAP = 0.6  # of the word runs of the question, and of the answer
RUN = 3
K1, B = 1.2, 0.75


def _runs(words: np.ndarray) -> set[tuple[int, ...]]:
    size = min(RUN, len(words))
    return {tuple(words[i : i + size].tolist()) for i in range(len(words) - size + 1)} if size else set()


def _hashes(texts: list[str]) -> list[np.ndarray]:
    words = split_words([t.lower() for t in texts], between=IS_MARK)
    return [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]


class ItemIndex:
    """An inverted index of test items; items without words match nothing."""

    def __init__(self, items: list[tuple[int, str]]):
        found = [(i, t, w) for (i, t), w in zip(items, _hashes([t for _, t in items]), strict=True) if len(w)]
        found.sort(key=lambda x: (len(x[2]), x[0]))  # items of like length share blocks, which tightens the bounds
        self.ids = [i for i, _, _ in found]
        self.terms = np.unique(np.concatenate([w for _, _, w in found])) if found else np.zeros(0, np.uint64)
        self.longest = max((len(w) for _, _, w in found), default=1)
        mean = np.mean([len(w) for _, _, w in found]) if found else 1.0
        weights = np.zeros((len(self.terms), len(found)), np.float32)
        for n, (_, _, words) in enumerate(found):
            at, times = np.unique(np.searchsorted(self.terms, words), return_counts=True)
            weights[at, n] = times * (K1 + 1) / (times + K1 * (1 - B + B * len(words) / mean))
        holding = (weights > 0).sum(1, keepdims=True)
        weights *= np.log1p((len(found) - holding + 0.5) / (holding + 0.5))
        weights /= np.maximum(weights.sum(0, keepdims=True), 1e-9)
        edges = np.arange(0, len(found), BLOCK_ITEMS)
        self.block_max = np.maximum.reduceat(weights, edges, axis=1) if found else np.zeros((0, 0), np.float32)
        # One more row, of zeros, stands for words that no item has.
        self.block_max = np.vstack([self.block_max, np.zeros((1, len(edges)), np.float32)])
        self.weights = np.vstack([weights, np.zeros((1, len(found)), np.float32)])
        halves = [re.split(r"(?<=[.!?])\s+", t.strip()) for _, t, _ in found]
        self.questions = [_runs(w) for w in _hashes([" ".join(h[:-1]) or h[-1] for h in halves])]
        self.answers = [_runs(w) for w in _hashes([h[-1] for h in halves])]

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == hashes, at, len(self.terms))

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, int, float, float, float]]:
        """Text number, item, score, question overlap and answer overlap of every match.

        Passages are twice as long as the longest item and half overlap, so that an item lies in one of them
        whole wherever it begins.
        """
        if not self.ids:
            return
        words = split_words([(t or "").lower() for t in texts], between=IS_MARK)
        terms = self.term_numbers(words.hashes)
        steps = [np.arange(a, b, self.longest) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        starts = np.concatenate(steps)
        if not len(starts):
            return
        text_of = np.repeat(np.arange(len(texts)), [len(s) for s in steps])
        bound = np.empty((len(starts), self.block_max.shape[1]), np.float32)
        for i in range(0, len(starts), 2000):  # a step's words at a time, so that the table stays small
            begin, end = starts[i], starts[i + 2000] if i + 2000 < len(starts) else len(terms)
            bound[i : i + 2000] = np.add.reduceat(self.block_max[terms[begin:end]], starts[i : i + 2000] - begin, axis=0)
        same = np.append(text_of[1:] == text_of[:-1], False)
        bound[:-1] += bound[1:] * same[:-1, None]
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for i in np.flatnonzero((bound >= SCORE).any(1)):
            text = text_of[i]
            end = min(starts[i] + 2 * self.longest, words.first[text + 1])
            distinct = np.unique(terms[starts[i] : end])
            runs = None
            blocks = np.flatnonzero(self.block_max[distinct].sum(0) >= SCORE - 1e-4)
            for block in blocks:
                items = slice(block * BLOCK_ITEMS, (block + 1) * BLOCK_ITEMS)
                scores = self.weights[distinct, items].sum(0)
                for k in np.flatnonzero(scores >= SCORE - 1e-4):
                    n = block * BLOCK_ITEMS + k
                    passage = words.hashes[starts[i] : end]
                    if runs is None:
                        runs = {size: {tuple(r) for r in np.lib.stride_tricks.sliding_window_view(passage, size).tolist()} for size in range(1, min(RUN, len(passage)) + 1)}
                    shares = [
                        len(part & runs.get(len(next(iter(part))), set())) / len(part) if part else 1.0
                        for part in (self.questions[n], self.answers[n])
                    ]
                    if min(shares) >= OVERLAP:
                        key = int(text), self.ids[n]
                        best[key] = max(best.get(key, (0.0, 0.0, 0.0)), (float(scores[k]), *shares))
        for (text, item), found in best.items():
            yield text, item, *found


def find_test_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pairs of a document and a test item whose text it holds.

    ``items`` has ``item_id`` and ``text``.  Returns ``doc_id``, ``item_id``, ``score``, ``question_overlap`` and
    ``answer_overlap``, one row for a pair.  Null and empty texts match nothing.
    """
    spark = docs.sparkSession
    usable = items.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    parts = max(1, -(-usable.count() // PART_ITEMS))
    found = []
    for part in range(parts):
        rows = usable.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
        index = spark.sparkContext.broadcast(ItemIndex([tuple(r) for r in rows]))

        def matches(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                texts, ids = batch["text"].tolist(), batch["doc_id"].tolist()
                rows = [
                    (ids[piece.start + text], *rest)
                    for piece in chunks(texts)
                    for text, *rest in index.value.search(texts[piece])
                ]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
        searched = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null and text <> ''")
        found.append(searched.mapInPandas(matches, schema))
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(
        *[F.max(c).alias(c) for c in ("score", "question_overlap", "answer_overlap")]
    )


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how closely it matches."""
    return find_test_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
