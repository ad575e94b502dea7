"""Removal of passages that an earlier document holds already.

A window is a run of consecutive words.  Every word that lies in a window which also starts in a
document with a smaller id is removed, so the first document keeps its text.  Neighbouring windows
together are the longest exact repeats.

Every window is looked up by an anchor, a block of half its length: of the blocks inside a window the one
with the smallest hash.  Equal windows have equal anchors, and neighbouring windows mostly share one, so
they travel to the same task as one run.  There windows are compared by a 64-bit hash besides the anchor's
own, and the smallest document id of each is found.

A block that very many documents hold would bring all of them to one task.  A sample shows which blocks are
common; these are anchors only of windows without any other block.  Such windows are copies of few texts, so
each chunk of documents settles its own repeats among them and sends on the earliest.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm.text_arrays import Words, chunks, mix, split_words
from eventmart.sources.tables import read_table

WINDOW = 50
SHARE_BYTES = 8_000_000  # text whose windows one task compares
SAMPLED = 1024  # one document in so many is searched for common blocks
COMMON = 8  # so often the sample holds a common block
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LAST = np.uint64(2**64 - 1)
_LATE = np.uint64(2**63)  # ranks from here on are those of common blocks

SPAN = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("n_windows", "<i4")])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``values[i : i + width]`` for each ``i``; beyond the end nothing counts."""
    least, have = values.copy(), 1
    while have < width:
        step = min(have, width - have)
        least[:-step] = np.minimum(least[:-step], least[step:])
        have += step
    return least


def common_blocks(docs: DataFrame, blocks: Callable[[list[str]], np.ndarray]) -> np.ndarray:
    """The sorted hashes of blocks that a sample of ``docs`` holds often; ``blocks`` hashes those of some texts.

    Any list gives the same repeats, it only has to be the same for all documents.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for piece in chunks(texts):
                found, times = np.unique(blocks(texts[piece]), return_counts=True)
                yield pd.DataFrame({"block": found.view(np.int64), "times": times})

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0).select("text")
    counted = sample.mapInPandas(count, "block long, times long").groupBy("block").agg(F.sum("times").alias("times"))
    found = counted.where(F.col("times") >= COMMON).select("block").toPandas()
    return np.sort(found["block"].to_numpy(np.int64).view(np.uint64))


def anchor_ranks(blocks: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The order in which blocks become anchors: by hash, common ones last."""
    ranks = blocks >> np.uint64(1)
    if len(common):
        ranks[common[np.minimum(np.searchsorted(common, blocks), len(common) - 1)] == blocks] |= _LATE
    return ranks


def is_common(anchors: np.ndarray) -> np.ndarray:
    return anchors >= _LATE


def earliest(hashes: np.ndarray, anchors: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each window the least place of all windows equal to it."""
    order = np.argsort(hashes)
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (anchors[order][1:] != anchors[order][:-1])
    edges = np.flatnonzero(new)
    least = np.empty(len(order), np.int64)
    if len(order):
        least[order] = np.repeat(np.minimum.reduceat(places[order], edges), np.diff(np.append(edges, len(order))))
    return least


def anchored_windows(words: Words, window: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and anchor of every window."""
    at, hashes = words.windows(window)
    block = (window + 1) // 2
    places, blocks = words.windows(block)
    spread = np.full(len(words.starts), _LAST)
    spread[places] = anchor_ranks(blocks, common)
    return at, hashes, sliding_minimum(spread, window - block + 1)[at]


def runs_of(at: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and length of each run of neighbouring places with equal values in ``same``."""
    new = np.ones(len(at), bool)
    new[1:] = np.diff(at) != 1
    for values in same:
        new[1:] |= values[1:] != values[:-1]
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(at)))


def _dealt(docs: DataFrame, window: int, shares: int) -> DataFrame:
    """The windows of all documents, packed by chunk of documents and share of the anchors.

    Repeats that a chunk has settled itself come without hashes, as ``settled`` runs.
    """
    common = common_blocks(docs, lambda texts: split_words(texts).windows((window + 1) // 2)[1])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["doc_id"].to_numpy(np.int64)
            for piece in chunks(texts):
                words = split_words(texts[piece])
                at, hashes, anchors = anchored_windows(words, window, common)
                own = ids[piece]
                rows = []
                late = np.flatnonzero(is_common(anchors))
                if len(late):
                    doc = np.searchsorted(words.first, at[late], side="right") - 1
                    gone = late[own[doc] > earliest(hashes[late], anchors[late], own[doc])]
                    first, sizes = runs_of(at[gone])
                    doc = np.searchsorted(words.first, at[gone[first]], side="right") - 1
                    settled = np.rec.fromarrays([own[doc], at[gone[first]] - words.first[doc], sizes], dtype=SPAN)
                    rows.append((int(mix(own[:1].view(np.uint64))[0] % np.uint64(shares)), *[b""] * 5, settled.tobytes()))
                    at, hashes, anchors = (np.delete(x, gone) for x in (at, hashes, anchors))
                first, sizes = runs_of(at, anchors)
                anchors, starts = anchors[first], at[first]
                doc = np.searchsorted(words.first, starts, side="right") - 1
                share = (mix(anchors) % np.uint64(shares)).astype(np.int32)
                order = np.argsort(share, kind="stable")
                edges = np.flatnonzero(np.diff(share[order], prepend=-1))
                for runs in np.split(order, edges[1:]) if len(order) else []:
                    n = sizes[runs]
                    each = np.repeat(first[runs] - np.cumsum(n) + n, n) + np.arange(n.sum())
                    columns = (hashes[each], own[doc[runs]], anchors[runs], starts[runs] - words.first[doc[runs]], n)
                    kinds = ("<u8", "<i8", "<u8", "<i4", "<i4")
                    rows.append((int(share[runs[0]]), *(c.astype(k).tobytes() for c, k in zip(columns, kinds, strict=True)), b""))
                yield pd.DataFrame(rows, columns=["share", "hashes", "docs", "anchors", "starts", "sizes", "settled"])

    schema = "share int, hashes binary, docs binary, anchors binary, starts binary, sizes binary, settled binary"
    return docs.mapInPandas(pack, schema)


def with_settled(group: pd.DataFrame, docs: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pd.DataFrame:
    """The given runs of repeats and those that came settled: ``doc_id``, ``start``, ``n_windows``."""
    settled = np.frombuffer(b"".join(group["settled"]), SPAN)
    found = zip(SPAN.names, (docs, starts, sizes), strict=True)
    return pd.DataFrame({name: np.concatenate([values, settled[name]]) for name, values in found})


def _repeats(group: pd.DataFrame) -> pd.DataFrame:
    """Runs of windows that also start in an earlier document: ``doc_id``, ``start``, ``n_windows``."""
    read = lambda name, kind: np.frombuffer(b"".join(group[name]), kind)
    hashes, sizes = read("hashes", "<u8"), read("sizes", "<i4")
    run = np.repeat(np.arange(len(sizes)), sizes)
    docs, anchors = read("docs", "<i8")[run], read("anchors", "<u8")[run]
    place = read("starts", "<i4")[run] + np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    gone = np.flatnonzero(docs > earliest(hashes, anchors, docs))
    first, n = runs_of(gone, run[gone])
    return with_settled(group, docs[gone[first]], place[gone[first]], n)


def repeated_spans(docs: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Runs of words that an earlier document holds too: ``doc_id``, ``start``, ``n_windows``.

    The windows that start at the words ``start`` to ``start + n_windows - 1`` are repeats.  Rows without
    id or text have none.  Rows that share an id count as one document.
    """
    named = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    named = named.where("doc_id is not null and text <> ''")
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = _dealt(named, window, max(1, total // SHARE_BYTES))
    return dealt.groupBy("share").applyInPandas(_repeats, "doc_id long, start int, n_windows int")


def _kept(text: str | None, spans, window: int) -> tuple[str, int, int]:
    """The words that stay, joined by single spaces; the number of all words, and of those removed."""
    words = _WORD.findall(text or "")
    if spans is None:
        return " ".join(words), len(words), 0
    marks = np.zeros(len(words) + 1, np.int32)
    for span in spans:
        marks[span["start"]] += 1
        marks[min(len(words), span["start"] + span["n_windows"] + window - 1)] -= 1
    keep = np.cumsum(marks[:-1]) == 0
    return " ".join([w for w, k in zip(words, keep.tolist(), strict=True) if k]), len(words), int((~keep).sum())


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``kept`` (remaining words, single spaces), ``n_words``, ``n_removed``.

    A null text has no words.
    """
    spans = repeated_spans(docs, window, key, text).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n_windows")).alias("spans"))

    @F.pandas_udf("kept string, n_words long, n_removed long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, runs in batches:
            rows = [_kept(t, s, window) for t, s in zip(texts, runs, strict=True)]
            yield pd.DataFrame(rows, columns=["kept", "n_words", "n_removed"])

    named = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    return named.join(spans, "doc_id", "left").select("doc_id", cut("text", "spans").alias("new")).select("doc_id", "new.*")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document has and loses to earlier documents, and a digest of what stays."""
    kept = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "utf-8"), 256).alias("kept_sha256"))
