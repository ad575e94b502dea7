"""Toxic spans and document scores from a linear-chain conditional random field.

Each word of a text is tagged as toxic or not.  The tagger is trained from labels of whole documents:
words and word beginnings that occur in toxic documents far more often than chance allows mark the
toxic words of those documents, and the field is fitted to these tagged words.  Forward-backward gives
each word's probability; a document's score is a logistic function of the largest and of the summed
probability, weighted to the share of toxic documents among all labelled ones.

Training uses the whole texts of a bounded number of labelled documents (:data:`SAMPLE_DOCS` of each class),
which the driver holds.  Scoring reads every whole text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import nsmallest

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventmart.sources.tables import read_table

SAMPLE_DOCS = {1: 2500, 0: 5000}
SEGMENT = 48  # most words of a training sequence
AROUND = 4  # plain words before and after a telling one in its sequence
KNOWN_WORDS = 200_000  # words that a task keeps before it starts afresh
CELLS = 1_500_000  # words times documents that are tagged at once

_WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[str]:
    """The lower-case word and its first four to six letters."""
    word = word.lower()
    return [word, *(f"{word[:n]}-" for n in (4, 5, 6) if len(word) >= n)]


def _forward_backward(odds: np.ndarray, active: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward share of tag 1, backward share of tag 1, and probability of tag 1, each by place and sequence.

    ``odds[t, s]`` favours tag 1 for word ``t`` of sequence ``s``.  Sequences come longest first, so that
    the first ``active[t]`` of them have a word ``t``.  ``step[i, j]`` weighs tag ``j`` after tag ``i``.
    """
    n = len(odds)
    ahead, behind = np.zeros_like(odds), np.full_like(odds, 0.5)
    ahead[0] = odds[0] * step[0, 1] / (step[0, 0] + odds[0] * step[0, 1])
    for t in range(1, n):
        k = active[t]
        one = ahead[t - 1, :k]
        to_one = (step[0, 1] + one * (step[1, 1] - step[0, 1])) * odds[t, :k]
        ahead[t, :k] = to_one / (to_one + step[0, 0] + one * (step[1, 0] - step[0, 0]))
    for t in range(n - 2, -1, -1):
        k = active[t + 1]
        one = odds[t + 1, :k] * behind[t + 1, :k]
        zero = 1 - behind[t + 1, :k]
        from_one = step[1, 0] * zero + step[1, 1] * one
        behind[t, :k] = from_one / (from_one + step[0, 0] * zero + step[0, 1] * one)
    both = ahead * behind
    return ahead, behind, both / (both + (1 - ahead) * (1 - behind))


@dataclass
class Tagger:
    """Weights of the features, of any word, and of tag pairs; and of the document score."""

    weights: dict[str, float]
    bias: float
    step: np.ndarray
    document: np.ndarray = field(default_factory=lambda: np.zeros(3))
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"known": {}}

    def _odds(self, word: str) -> float:
        value = math.exp(min(30.0, self.bias + sum(self.weights.get(f, 0.0) for f in word_features(word))))
        if len(self.known) >= KNOWN_WORDS:
            self.known.clear()
        if len(word) < 50:
            self.known[word] = value
        return value

    def tag(self, texts: list[str | None]) -> list[np.ndarray]:
        """The probability that each word of each text is toxic."""
        known = self.known.get
        odds = [np.array([known(w) or self._odds(w) for w in _WORD.findall(t or "")]) for t in texts]
        out = [np.zeros(0)] * len(texts)
        order = sorted((i for i in range(len(texts)) if len(odds[i])), key=lambda i: -len(odds[i]))
        while order:
            longest = len(odds[order[0]])
            group, order = order[: max(1, CELLS // longest)], order[max(1, CELLS // longest) :]
            sizes = np.array([len(odds[i]) for i in group])
            table = np.ones((longest, len(group)))
            for s, i in enumerate(group):
                table[: sizes[s], s] = odds[i]
            active = np.searchsorted(-sizes, -np.arange(longest), side="left")
            tagged = _forward_backward(table, active, self.step)[2]
            for s, i in enumerate(group):
                out[i] = tagged[: sizes[s], s].copy()
        return out

    @staticmethod
    def evidence(tagged: list[np.ndarray]) -> np.ndarray:
        return np.array([[1.0, p.max(initial=0.0), math.log1p(p[p > 0.05].sum())] for p in tagged]).reshape(-1, 3)

    def score(self, tagged: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.evidence(tagged) @ self.document))


def _telling_features(texts: list[str], toxic: list[int]) -> set[str]:
    """Features of toxic texts that chance does not explain.

    Of texts that share one of their rarest-looking word runs only the first counts, or else copies of
    one toxic text would make all its words look toxic.
    """
    seen: set[int] = set()
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    sizes = [0, 0]
    for text, label in zip(texts, toxic, strict=True):
        words = _WORD.findall(text)
        distinct = {" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))}
        runs = nsmallest(4, map(xxh64_intdigest, distinct))
        if not seen.isdisjoint(runs):
            continue
        seen.update(runs)
        sizes[label] += 1
        counts[label].update({f for w in set(words) for f in word_features(w)})
    if not all(sizes):
        return set()
    share = sizes[1] / sum(sizes)
    needed = math.log(100 * max(1, len(counts[1])))
    found = set()
    for feature, n in counts[1].items():
        total = n + counts[0][feature]
        q = n / total
        if q < 0.9:
            continue
        surprise = n * math.log(q / share) + (total - n) * math.log((1 - q) / (1 - share) if q < 1 else 1.0)
        if surprise > needed:
            found.add(feature)
    return found


def _segments(traits: list[tuple[int, ...]]) -> Iterator[tuple[tuple[int, ...], ...]]:
    """Cut a text, given by the features of its words, into sequences: each telling word with those around it, and the rest."""
    begin = 0
    while begin < len(traits):
        telling = next((i for i in range(begin, len(traits)) if traits[i]), len(traits) + AROUND)
        plain = max(begin, telling - AROUND)
        for i in range(begin, plain, SEGMENT):
            yield tuple(traits[i : min(i + SEGMENT, plain)])
        begin = end = plain
        last = telling
        while end < min(len(traits), begin + SEGMENT) and end - last <= AROUND:
            last = end if traits[end] else last
            end += 1
        if end > begin:
            yield tuple(traits[begin:end])
        begin = end


def fit_tagger(texts: list[str], toxic: list[int], class_weights: tuple[float, float] = (1.0, 1.0), rounds: int = 120) -> Tagger:
    """Fit tagger and document score to labelled texts (1: toxic)."""
    names = sorted(_telling_features(texts, toxic))
    number = {f: i for i, f in enumerate(names)}
    # Most segments equal many others; equal ones are fitted once, with their number as weight.
    numbers: Counter[tuple[tuple[tuple[int, ...], ...], int]] = Counter()
    known: dict[str, tuple[int, ...]] = {}
    for text, label in zip(texts, toxic, strict=True):
        words = _WORD.findall(text)
        for word in words:
            if word not in known:
                known[word] = tuple(number[f] for f in word_features(word) if f in number)
        for segment in _segments([known[w] for w in words]):
            numbers[segment, label] += 1
    segments = sorted(numbers, key=lambda s: (-len(s[0]), s))
    weights, bias, pairs = np.zeros(len(names) + 1), -4.0, np.zeros((2, 2))
    if segments:
        longest = len(segments[0][0])
        traits = np.full((longest, len(segments), 4), len(names))
        tags = np.zeros((longest, len(segments)))
        real = np.zeros((longest, len(segments)), bool)
        for s, (each, label) in enumerate(segments):
            real[: len(each), s] = True
            tags[: len(each), s] = [label and bool(ids) for ids in each]
            for t, ids in enumerate(each):
                traits[t, s, : len(ids)] = ids
        active, next_real = real.sum(1), real[1:]
        times = np.array([numbers[s] for s in segments], float)
        total = (real * times).sum()
        moments = [np.zeros(len(names) + 6), np.zeros(len(names) + 6)]
        for i in range(1, rounds + 1):  # gradient ascent with momentum on the penalised likelihood
            odds = np.where(real, np.exp(np.minimum(30, bias + weights[traits].sum(2))), 1.0)
            step = np.exp(pairs)
            ahead, behind, p = _forward_backward(odds, active, step)
            off = np.where(real, tags - p, 0.0) * times
            gradient = np.zeros(len(names) + 6)
            gradient[: len(names) + 1] = np.bincount(traits.ravel(), np.repeat(off.ravel(), 4), len(names) + 1)
            gradient[len(names)] = 0
            gradient[len(names) + 1] = off.sum()
            first = np.stack([1 - ahead[:-1], ahead[:-1]])
            second = np.stack([1 - behind[1:], odds[1:] * behind[1:]])
            joint = first[:, None] * step[:, :, None, None] * second[None]
            joint /= joint.sum((0, 1))
            seen = np.stack([1 - tags, tags])
            gradient[-4:] = ((seen[:, None, :-1] * seen[None, :, 1:] - joint) * next_real * times).sum((2, 3)).ravel()
            gradient[: len(names)] -= 0.5 * weights[:-1]
            gradient[-4:] -= 0.5 * pairs.ravel()
            gradient /= total
            moments = [0.9 * moments[0] + 0.1 * gradient, 0.99 * moments[1] + 0.01 * gradient**2]
            change = 0.1 * (moments[0] / (1 - 0.9**i)) / (np.sqrt(moments[1] / (1 - 0.99**i)) + 1e-9)
            weights[:-1] += change[: len(names)]
            bias += change[len(names) + 1]
            pairs += change[-4:].reshape(2, 2)
    tagger = Tagger(dict(zip(names, weights[:-1].tolist(), strict=True)), float(bias), np.exp(pairs))
    x, y = tagger.evidence(tagger.tag(texts)), np.array(toxic, float)
    w = np.where(y == 1, class_weights[1], class_weights[0]) if len(y) else np.zeros(0)
    for _ in range(30):  # Newton steps of a penalised logistic regression
        p = 1 / (1 + np.exp(-x @ tagger.document))
        penalty = np.diag([1e-3, 1e-2, 1e-2]) * max(1.0, w.sum() / 1000)
        slope = x.T @ (w * (y - p)) - penalty @ tagger.document
        tagger.document = tagger.document + np.linalg.solve((x.T * (w * p * (1 - p))) @ x + penalty, slope)
    return tagger


def held_out(key: Column) -> Column:
    """Whether a document's label stays out of training (a quarter of all)."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame) -> Tagger:
    """Fit a tagger to the labelled documents that are not held out.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``.  Null ids, texts and labels
    are left out.  Without labels of both classes, every document gets the same score.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
    sizes = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    parts = [
        usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        for label, most in SAMPLE_DOCS.items()
    ]
    chosen = parts[0].union(parts[1]).select("doc_id", "toxic").distinct()  # a few thousand rows at most
    known = docs.select("doc_id", "text").where("text is not null")
    rows = sorted(tuple(r) for r in known.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").collect())
    taken = Counter(r[2] for r in rows)
    weights = tuple(sizes.get(label, 0) / max(1, taken[label]) for label in (0, 1))
    return fit_tagger([r[1] for r in rows], [r[2] for r in rows], weights)


def score_documents(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_spans`` (characters of words more likely toxic than not).

    A null or empty text has the score of a text without any toxic word.  Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf("toxicity double, toxic_spans array<struct<begin: int, end: int>>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            scores, spans = [], []
            for at in range(0, len(batch), 1000):
                texts = batch.iloc[at : at + 1000].tolist()
                tagged = model.tag(texts)
                scores.append(model.score(tagged))
                for value, p in zip(texts, tagged, strict=True):
                    words = list(_WORD.finditer(value)) if (p > 0.5).any() else []
                    spans.append([{"begin": words[i].start(), "end": words[i].end()} for i in np.flatnonzero(p > 0.5)])
            yield pd.DataFrame({"toxicity": np.concatenate([*scores, np.zeros(0)]), "toxic_spans": spans})

    made = ("toxicity", "toxic_spans")
    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")
    kept = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in made]
    return docs.select(row, scored(docs[text]).alias("new")).select(*kept, *[F.col(f"new.{c}") for c in made])


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; ``predicted`` is 1 from a score of 0.3 on."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    tagger = train(docs, read_table(spark, tables_dir, "labels"))
    return score_documents(docs, tagger).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"),
        "toxic_spans",
    )
