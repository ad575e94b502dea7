"""SentencePiece encoding that keeps track of the source text.

A SentencePiece model first normalises a text: at each place the longest prefix listed in its compiled
character map is exchanged, spaces become U+2581, and one is put in front.  :class:`Normaliser` does this
itself and records which source bytes each normalised byte stands for, so that every piece can be traced
back to a span of the original text.

Pieces never join two words where no piece of the vocabulary has a space mark behind another character.
Texts are then encoded word by word, and each task keeps the words that it has seen.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from eventmart.sources.tables import read_table

MARK = "▁"
_WORDS = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
KNOWN_WORDS = 80_000  # words that a task keeps before it starts afresh
TOGETHER = 200  # documents whose ids a task holds at once


class Normaliser:
    """The normalisation that a model's specification describes, with source positions."""

    def __init__(self, spec):
        blob = spec.precompiled_charsmap
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.trie = np.frombuffer(blob[4 : 4 + size], "<u4").tolist() if size else []
        self.targets = blob[4 + size :] if size else b""
        self.prefix, self.squeeze, self.escape = spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces

    def _longest(self, source: bytes, at: int) -> tuple[int, int]:
        """Length of the longest listed prefix at a place, and where its target begins (0 if none).

        A node of the double array holds its label in the low byte, an offset above bit 10 (scaled by 256 if
        bit 9 is set), and in bit 8 whether a value follows.
        """
        trie, found = self.trie, (0, 0)
        offset = lambda unit: (unit >> 10) << ((unit & 0x200) >> 6)
        node = offset(trie[0])
        for i in range(at, len(source)):
            node ^= source[i]
            if node >= len(trie) or trie[node] & 0x800000FF != source[i]:
                break
            unit = trie[node]
            node ^= offset(unit)
            if unit & 0x100:
                found = i + 1 - at, trie[node] & 0x7FFFFFFF
        return found

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the source byte where it begins."""
        source = text.encode("utf-8")
        mark = MARK.encode() if self.escape else b" "
        if not self.trie and not self.squeeze:
            raw = np.frombuffer(source, np.uint8)
            width = np.where(raw == 0x20, len(mark), 1)
            start = np.repeat(np.arange(len(raw)), width)
            lead = [0] * len(mark) if self.prefix and source else []
            out = text.replace(" ", mark.decode())
            return mark.decode() * bool(lead) + out, np.concatenate([lead, start, [len(source)]]).astype(np.int64)
        parts: list[tuple[bytes, int]] = []
        at = 0
        while at < len(source):
            length, target = self._longest(source, at) if self.trie else (0, 0)
            if length:
                new = self.targets[target : self.targets.index(b"\0", target)]
            else:
                first = source[at]
                length = 1 + (first >= 0xC0) + (first >= 0xE0) + (first >= 0xF0)
                new = source[at : at + length]
            parts.append((new, at))
            at += length
        out, starts = bytearray(), []
        blank = self.squeeze  # spaces at the beginning go
        if self.squeeze and not any(new.strip(b" ") for new, _ in parts):
            parts = []
        for new, begin in parts:
            for byte in new:
                if byte == 0x20 and blank and self.squeeze:
                    continue
                if not out and self.prefix:
                    out += mark
                    starts += [begin] * len(mark)
                blank = byte == 0x20
                add = mark if blank else bytes([byte])
                out += add
                starts += [begin] * len(add)
        while self.squeeze and out.endswith(mark):
            del out[-len(mark) :], starts[-len(mark) :]
        return out.decode("utf-8"), np.array([*starts, len(source)], np.int64)


@dataclass(slots=True)
class Word:
    ids: list[int]
    said: str  # the ids in decimal, joined by commas
    sizes: list[int]  # normalised bytes of each piece


class Encoder:
    """Encodes texts with one model, and traces pieces back to source bytes."""

    def __init__(self, model: bytes):
        proto = ModelProto()
        proto.ParseFromString(model)
        self.library = SentencePieceProcessor(model_proto=model)
        self.normalise = Normaliser(proto.normalizer_spec)
        self.byte_piece = [p.type == p.BYTE for p in proto.pieces]
        self.unknown = self.library.unk_id()
        self.size = [1 if b else len(p.piece.encode()) for b, p in zip(self.byte_piece, proto.pieces, strict=True)]
        spec = proto.normalizer_spec
        # Word by word gives the same pieces only where no piece reaches over the start of a word.
        self.by_word = (
            spec.add_dummy_prefix
            and spec.escape_whitespaces
            and not (spec.precompiled_charsmap or spec.remove_extra_whitespaces)
            and not proto.trainer_spec.treat_whitespace_as_suffix
            and proto.trainer_spec.model_type == proto.trainer_spec.BPE
            and not any(re.search(f"[^{MARK}]{MARK}", p.piece) for p in proto.pieces if p.type != p.CONTROL)
        )
        self.known: dict[str, Word] = {}

    def _word(self, word: str) -> Word:
        if word == MARK:
            ids = [self.library.piece_to_id(MARK)]
        else:
            ids = self.library.encode(word[1:] if self.by_word else word)
        sizes = [self.size[i] for i in ids]
        if self.unknown in ids:  # without byte pieces, an unknown piece can be of any length
            pieces = self.library.encode(word[1:] if self.by_word else word, out_type=str)
            sizes = [len(p.encode()) for p in pieces]
        found = Word(ids, ",".join(map(str, ids)), sizes)
        if self.by_word and len(word) < 100:
            if len(self.known) >= KNOWN_WORDS:
                self.known.clear()
            self.known[word] = found
        return found

    def words(self, text: str, normalised: str) -> list[Word]:
        if not self.by_word:
            return [self._word(text)] if text else []
        known = self.known.get
        return [known(w) or self._word(w) for w in _WORDS.findall(normalised)]

    def encode(self, text: str) -> tuple[list[int], np.ndarray]:
        """The ids of a text, and the source bytes ``[begin, end)`` of each piece.

        The space mark in front of the text stands for no source byte.
        """
        normalised, source = self.normalise(text)
        words = self.words(text, normalised)
        ends = np.cumsum([0, *chain.from_iterable(w.sizes for w in words)])
        return list(chain.from_iterable(w.ids for w in words)), np.stack([source[ends[:-1]], source[ends[1:]]], 1)

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


@lru_cache(maxsize=2)
def _encoder(file_name: str) -> Encoder:
    with open(SparkFiles.get(file_name), "rb") as file:
        return Encoder(file.read())


def _shipped(spark: SparkSession, model_path: str) -> str:
    """Hand the model file to every executor; tasks open it by the name returned."""
    spark.sparkContext.addFile(model_path)
    return os.path.basename(model_path)


def encode_documents(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``, ``piece_ends`` and ``decoded``; a null text is an empty one.

    A piece ends before the byte of the source text that ``piece_ends`` names, and begins where the one before ends.

    Columns of ``docs`` with one of these names are replaced.
    """
    name = _shipped(docs.sparkSession, model_path)

    made = ["ids", "piece_ends", "decoded"]
    kept = [c for c in docs.columns if c not in made]
    source = "_" * max(map(len, [*docs.columns, ""])) + "source"  # longer than any column of docs

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):  # ids take several times the room of their text
                part = batch.slice(at, TOGETHER)
                ids, ends, decoded = [], [], []
                for value in part.column(source).to_pylist():
                    own, spans = encoder.encode(value or "")
                    ids.append(np.array(own, np.int32))
                    ends.append(spans[:, 1].astype(np.int32))
                    decoded.append(encoder.decode(own))
                new = [pa.array(ids, pa.list_(pa.int32())), pa.array(ends, pa.list_(pa.int32())), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *new], [*kept, *made])

    schema = docs.select(*[docs[f"`{c}`"] for c in kept]).schema
    schema = schema.add("ids", ArrayType(IntegerType())).add("piece_ends", ArrayType(IntegerType())).add("decoded", "string")
    return docs.select(*[docs[f"`{c}`"] for c in kept], docs[text].alias(source)).mapInArrow(encoded, schema)


def encoding_digests(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``, ``n_bytes_spanned``.

    The digests of encoding and decoding a corpus, to compare runs or tokenizer versions without storing
    ids.  ``n_bytes_spanned`` counts the source bytes that the pieces cover, all of them if none is lost.
    """
    name = _shipped(docs.sparkSession, model_path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string, n_bytes_spanned long")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(name)
        for batch in batches:
            rows = []
            for value in batch:
                text = value or ""
                normalised, source = encoder.normalise(text)
                words = encoder.words(text, normalised)
                ids = list(chain.from_iterable([w.ids for w in words]))
                covered = int(source[sum([sum(w.sizes) for w in words])]) - int(source[0])
                said = ",".join([w.said for w in words])
                rows.append((len(ids), sha256(said.encode()).hexdigest(), sha256(encoder.decode(ids).encode()).hexdigest(), covered))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", "n_bytes_spanned"])

    return docs.select(F.col(key).alias("doc_id"), digests(F.col(text)).alias("d")).select("doc_id", "d.*")


def document_encodings(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded with the 32,000-piece model of ``tokenizer_dir``.

    The folder defaults to the environment variable ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encoding_digests(docs, os.path.join(folder, "piece_bpe_32k.model"))
