"""Removal of long byte strings that occur earlier in the corpus.

A window is a string of 100 bytes inside one document.  Every byte of a window that also starts earlier (in
a document with a smaller id, or further left in the same one) is removed; the first occurrence stays.

Windows are sent to tasks by an anchor, the short block inside them with the smallest hash, so equal windows
meet and neighbouring ones travel together as one stretch of text.  First only a 64-bit hash of each stretch
travels: all windows of a stretch that occurs earlier as a whole are repeats.  Text follows for one stretch of
each kind, and only where different ones share an anchor; their windows are compared one by one, by a 64-bit
hash besides the anchor's own.

Blocks that very many documents hold are anchors only of windows without any other block, so that they do not
bring all these documents to one task.  Of the windows left with such an anchor, each chunk of documents
settles its own repeats and sends on the earliest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm.repeated_passages import (
    SPAN,
    anchor_ranks,
    common_blocks,
    earliest,
    is_common,
    runs_of,
    sliding_minimum,
    with_settled,
)
from eventmart.llm.text_arrays import byte_ranges, byte_windows, chunks, mix
from eventmart.sources.tables import read_table

WINDOW = 100
BLOCK = 24
SHARE_BYTES = 3_000_000  # text whose windows one task compares
SHARE_STRETCHES = 16_000_000  # text whose stretches one task compares
CHUNK = 1_500_000


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers from each start on, ``sizes`` of them."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins and how long it is."""
    encoded = [t.encode() for t in texts]
    sizes = np.array([len(e) for e in encoded])
    return np.frombuffer(b"".join(encoded), np.uint8), np.cumsum(sizes) - sizes, sizes


def _by_share(anchors: np.ndarray, shares: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each share with the indices of its anchors."""
    share = (mix(anchors) % np.uint64(shares)).astype(np.int32)
    order = np.argsort(share, kind="stable")
    edges = np.flatnonzero(np.diff(share[order], prepend=-1))
    for own in np.split(order, edges[1:]) if len(order) else []:
        yield int(share[own[0]]), own


def _dealt(docs: DataFrame, window: int, shares: int) -> DataFrame:
    """Hashes of the stretches of text around each anchor, packed by chunk of documents and share of the anchors.

    Repeats that a chunk has settled itself come as ``settled`` runs.
    """

    def blocks_of(texts: list[str]) -> np.ndarray:
        raw, offsets, sizes = _joined(texts)
        return byte_windows(raw, BLOCK)[_ranges(offsets, np.maximum(0, sizes - BLOCK + 1))]

    common = common_blocks(docs, blocks_of)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["doc_id"].to_numpy(np.int64)
            for piece in chunks(texts, CHUNK):
                raw, offsets, sizes = _joined(texts[piece])
                at = _ranges(offsets, np.maximum(0, sizes - window + 1))
                if not len(at):
                    continue
                own, rows = ids[piece], []
                blocks = anchor_ranks(byte_windows(raw, BLOCK), common)
                anchors = sliding_minimum(blocks, window - BLOCK + 1)[at]
                late = np.flatnonzero(is_common(anchors))
                if len(late):
                    doc = np.searchsorted(offsets, at[late], side="right") - 1
                    turn = np.argsort(np.argsort(own, kind="stable"))  # of each document in the order of the corpus
                    place = (turn[doc] << 32) + at[late] - offsets[doc]
                    gone = late[place > earliest(byte_windows(raw, window)[at[late]], anchors[late], place)]
                    doc = np.searchsorted(offsets, at[gone], side="right") - 1
                    first, n = runs_of(at[gone], doc)
                    settled = np.rec.fromarrays([own[doc[first]], at[gone[first]] - offsets[doc[first]], n], dtype=SPAN)
                    rows.append((int(mix(own[:1].view(np.uint64))[0] % np.uint64(shares)), *[b""] * 6, settled.tobytes()))
                    at, anchors = np.delete(at, gone), np.delete(anchors, gone)
                new = np.ones(len(at), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (np.diff(at) != 1) | np.isin(at[1:], offsets)
                first = np.flatnonzero(new)
                # Where a window begins with its anchor and the next one still has it, the anchor occurs again.
                again = (blocks[at] == anchors) & ~np.append(new[1:], True)
                periodic = np.logical_or.reduceat(again, first)
                n, begin, anchor = np.diff(np.append(first, len(at))), at[first], anchors[first]
                doc = np.searchsorted(offsets, begin, side="right") - 1
                stretch = byte_ranges(raw, begin, begin + n + window - 1)
                columns = (own[doc], anchor, stretch, begin - offsets[doc], n, periodic)
                for share, runs in _by_share(anchor, shares):
                    rows.append((share, *(c[runs].astype(k).tobytes() for c, k in zip(columns, kinds, strict=True)), b""))
                yield pd.DataFrame(rows, columns=["share", "docs", "anchors", "stretches", "starts", "sizes", "periodic", "settled"])

    kinds = ("<i8", "<u8", "<u8", "<i4", "<i4", "?")
    schema = "share int, docs binary, anchors binary, stretches binary, starts binary, sizes binary, periodic binary, settled binary"
    return docs.mapInPandas(pack, schema)


def _compare_stretches(group: pd.DataFrame) -> pd.DataFrame:
    """Runs of windows that start earlier too, and ``open`` ones, whose windows have to be compared one by one."""
    read = lambda name, kind: np.frombuffer(b"".join(group[name]), kind)
    docs, anchors, stretches = read("docs", "<i8"), read("anchors", "<u8"), read("stretches", "<u8")
    starts, sizes = read("starts", "<i4"), read("sizes", "<i4")
    order = np.lexsort((starts, docs, stretches, anchors))
    new = np.diff(anchors[order], prepend=~anchors[order[:1]]) != 0
    first = new | (np.diff(stretches[order], prepend=~stretches[order[:1]]) != 0)  # of equal stretches
    kinds = np.add.reduceat(first.astype(np.int64), np.flatnonzero(new)) if len(order) else first
    is_open = first & ((kinds[np.cumsum(new) - 1] > 1) | read("periodic", "?")[order])
    told = ~first | is_open
    found = with_settled(group, *(x[order[told]] for x in (docs, starts, sizes)))
    n_settled = len(found) - told.sum()
    found["anchor"] = np.append(anchors[order[told]].view(np.int64), np.zeros(n_settled, np.int64))
    found["open"] = np.append(is_open[told], np.zeros(n_settled, bool))
    return found


def _texts_of_stretches(docs: DataFrame, window: int, shares: int) -> DataFrame:
    """The text of the given stretches of each document, packed by chunk of documents and share of the anchors."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        squeeze = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            batch = batch[batch["text"].notna()]
            texts = batch["text"].tolist()
            for piece in chunks(texts, CHUNK):
                raw, offsets, _ = _joined(texts[piece])
                part, rows = batch.iloc[piece], []
                starts, n, anchors = (np.concatenate(part[c].tolist()) for c in ("starts", "sizes", "anchors"))
                doc = np.repeat(np.arange(len(part)), part["starts"].map(len))
                begin, ids = offsets[doc] + starts, part["doc_id"].to_numpy(np.int64)[doc]
                anchors = anchors.view(np.uint64)
                for share, runs in _by_share(anchors, shares):
                    text = raw[_ranges(begin[runs], n[runs] + window - 1)].tobytes()
                    columns = zip((ids, anchors, starts, n), ("<i8", "<u8", "<i4", "<i4"), strict=True)
                    rows.append((share, squeeze.compress(text), *(c[runs].astype(k).tobytes() for c, k in columns)))
                yield pd.DataFrame(rows, columns=["share", "texts", "docs", "anchors", "starts", "sizes"])

    return docs.mapInPandas(pack, "share int, texts binary, docs binary, anchors binary, starts binary, sizes binary")


def _compare_windows(group: pd.DataFrame, window: int) -> pd.DataFrame:
    """Runs of windows that start earlier too: ``doc_id``, ``start``, ``n_windows``."""
    read = lambda name, kind: np.frombuffer(b"".join(group[name]), kind)
    docs, anchors, starts = read("docs", "<i8"), read("anchors", "<u8"), read("starts", "<i4")
    sizes = read("sizes", "<i4").astype(np.int64)
    unpack = zstandard.ZstdDecompressor()
    raw = np.frombuffer(b"".join(unpack.decompress(t) for t in group["texts"]), np.uint8)
    begins = np.cumsum(sizes + window - 1) - (sizes + window - 1)
    hashes = byte_windows(raw, window)[_ranges(begins, sizes)]
    run = np.repeat(np.arange(len(sizes)), sizes)
    place = _ranges(starts.astype(np.int64), sizes)
    by_place = np.lexsort((starts, docs))  # runs in the order of the corpus
    rank = np.empty(len(docs), np.int64)
    rank[by_place] = np.cumsum(sizes[by_place]) - sizes[by_place]
    rank = rank[run] + place - starts[run]
    gone = np.flatnonzero(rank > earliest(hashes, anchors[run], rank))
    first, n = runs_of(gone, run[gone])
    return pd.DataFrame({"doc_id": docs[run[gone[first]]], "start": place[gone[first]], "n_windows": n})


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``kept`` (binary), ``n_bytes``, ``n_removed``, ``n_spans``.

    ``kept`` can begin or end inside a character.  A null text has no bytes.  Ids should be unique; rows without
    one are kept as they are.
    """
    named = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    usable = named.where(f"doc_id is not null and octet_length(text) >= {window}")
    total = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = _dealt(usable, window, max(1, total // SHARE_STRETCHES)).groupBy("share")
    runs = dealt.applyInPandas(_compare_stretches, "doc_id long, start int, n_windows int, anchor long, open boolean")
    runs = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n_windows", "anchor", "open")).alias("runs"))
    # Both uses below read the same shuffled texts.  A filter instead of the null texts would have them shuffled twice.
    with_runs = named.join(runs, "doc_id", "left").select(
        "doc_id", "text", F.filter("runs", lambda r: r["open"]).alias("open"), F.filter("runs", lambda r: ~r["open"]).alias("closed")
    )
    undecided = with_runs.select(
        "doc_id", F.when(F.size("open") > 0, F.col("text")).alias("text"), F.col("open.start").alias("starts"),
        F.col("open.n_windows").alias("sizes"), F.col("open.anchor").alias("anchors"),
    )

    def repeats(group: pd.DataFrame) -> pd.DataFrame:
        return _compare_windows(group, window)

    spans = _texts_of_stretches(undecided, window, max(1, total // SHARE_BYTES)).groupBy("share")
    spans = spans.applyInPandas(repeats, "doc_id long, start int, n_windows int")
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n_windows")).alias("spans"))

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, starts, sizes in batches:
            rows = []
            for value, begin, n in zip(texts, starts, sizes, strict=True):
                raw = np.frombuffer((value or "").encode(), np.uint8)
                marks = np.zeros(len(raw) + 1, np.int32)
                np.add.at(marks, begin, 1)
                np.add.at(marks, begin + n + window - 1, -1)
                gone = np.cumsum(marks[:-1]) > 0
                n_spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                rows.append((raw[~gone].tobytes(), len(raw), int(gone.sum()), n_spans))
            yield pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    def both(field: str) -> F.Column:
        none = F.array().cast("array<int>")
        return F.concat(F.coalesce(F.col(f"closed.{field}"), none), F.coalesce(F.col(f"spans.{field}"), none))

    cut_texts = with_runs.join(spans, "doc_id", "left").select("doc_id", cut("text", both("start"), both("n_windows")).alias("new"))
    return cut_texts.select("doc_id", "new.*")


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes each document has and loses to earlier text, and a digest of what stays."""
    kept = remove_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
