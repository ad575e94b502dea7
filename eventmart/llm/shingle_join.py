"""Similarity join of documents on the Jaccard likeness of their word shingles.

1. Each document becomes the set of its shingles.  Documents with the same set form a class, and one of
   them stands for it from here on.
2. Classes meet in tiles: a tile holds sets with equal minima under several hash functions.  A pair at
   the threshold shares one of its :data:`TILES` tiles but for a chance below one in a billion.
3. A class is first compared with a few pivots of its tiles.  This links most of a group of near copies to
   one another without forming its pairs.
4. In tiles whose classes are still apart, sets of like size are compared by bitmaps: bit ``h`` of a set's map
   is the parity of its shingles that hash to ``h``, so the number of differing bits is at most the number of
   differing shingles, which bounds the overlap from above.
5. Pairs within the bound are compared exactly, by intersecting the sorted sets: first the likeliest few of
   each set, then, among classes that are still apart, all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm.links import components
from eventmart.llm.text_arrays import chunks, mix, split_words
from eventmart.runtime import reliable_checkpoint
from eventmart.sources.tables import read_table

SHINGLE = 4
PERCENT = 85
TILES, ROWS = 32, 4  # at a likeness of 0.85: (1 - 0.85**4)**32 = 6e-11
PIVOTS = 2  # members of a tile that all others are compared with first
TOGETHER = 2048  # sets whose bitmaps are compared with each other in one task
FIRST_PARTNERS = 4  # likeliest partners of a set that are compared first

_FACTORS = np.random.default_rng(7).integers(1, 2**63, TILES * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _sets(texts: list[str | None], size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Number and sorted shingle hashes of each text."""
    for piece in chunks(texts):
        words = split_words(texts[piece], fold_case=True)
        at, hashes = words.windows(size)
        edges = np.searchsorted(at, words.first)
        for i in range(piece.stop - piece.start):
            begin, end = words.first[i], words.first[i + 1]
            if 0 < end - begin < size:  # a short text is one shingle, which no full one equals
                powers = np.arange(1, end - begin + 1, dtype=np.uint64) * np.uint64(2)
                yield piece.start + i, mix((mix(words.hashes[begin:end] + powers)).sum(keepdims=True))
            else:
                yield piece.start + i, np.unique(hashes[edges[i] : edges[i + 1]])


def _tiles(each: np.ndarray) -> list[int]:
    """The tiles of a set: hashes of :data:`ROWS` minima each."""
    least = np.full(len(_FACTORS), np.uint64(2**64 - 1))
    for i in range(0, len(each), 2000):
        least = np.minimum(least, (each[i : i + 2000, None] * _FACTORS).min(0))
    rows = mix(least).reshape(TILES, ROWS) * np.array([1, 3, 5, 7], np.uint64)
    return mix(rows.sum(1) + np.arange(TILES, dtype=np.uint64)).view(np.int64).tolist()


def _parity(each: np.ndarray) -> bytes:
    """The bitmap of a set, as wide as the set is large (to the next power of two)."""
    width = max(256, 1 << (len(each) - 1).bit_length())
    bits = np.bincount((each >> np.uint64(20)) % np.uint64(width), minlength=width) & 1
    return np.packbits(bits.astype(bool)).tobytes()


def _described(docs: DataFrame, size: int) -> DataFrame:
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for i, each in _sets(batch["text"].tolist(), size):
                same = mix(each ^ np.uint64(0x5851F42D4C957F2D)).sum() if len(each) else 0
                key = f"{int(each.sum()) % 2**64:x}-{int(same) % 2**64:x}-{len(each)}"
                rows.append((batch["doc_id"][i], len(each), key, _tiles(each) if len(each) else []))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "tiles"])

    return docs.mapInPandas(describe, "doc_id long, n_shingles long, set_key string, tiles array<long>")


def _likely_partners(met: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of each class with the :data:`PIVOTS` tile pivots that it shares most tiles with."""
    pivots = met.select(F.col("id").alias("a"), "weight", F.explode("pivots").alias("b")).where("a <> b")
    counted = pivots.groupBy("a", "b").agg(F.sum("weight").alias("count"))  # a class has at most TILES * PIVOTS of them
    ranked = counted.groupBy("a").agg(F.sort_array(F.collect_list(F.struct("count", "b")), asc=False).alias("ranked"))
    return ranked.select("a", F.explode(F.slice("ranked.b", 1, PIVOTS)).alias("b"))


def _open_tiles(met: DataFrame, parts: DataFrame) -> DataFrame:
    """Members (``tile``, ``id``, ``n_shingles``, ``part``) of the tiles whose members do not all belong together yet."""
    part = F.coalesce("component", "id")
    members = met.join(parts.withColumnRenamed("node", "id"), "id", "left").select("tile", "id", "n_shingles", part.alias("part"))
    apart = members.groupBy("tile").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high")
    return members.join(apart.select("tile"), "tile")


def _near(sizes_a, sizes_b, percent: int):
    """The fewest shared shingles of two sets at the threshold."""
    total = percent * (sizes_a + sizes_b)
    return F.ceil(total / (100 + percent)) if isinstance(total, Column) else -(-total // (100 + percent))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs`` (``a``, ``b``) whose sets reach the threshold."""
    one, other = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"set_{c}")) for c in ("a", "b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(one, "a").join(other, "b").where(shared >= _near(F.size("set_a"), F.size("set_b"), percent)).select("a", "b")


def _folded(maps: np.ndarray, width: int) -> np.ndarray:
    """Bitmaps brought to half their width where ``width`` asks for it; the last axis holds the words of a map."""
    return maps if maps.shape[-1] == width else maps[..., :width] ^ maps[..., width:]


def _within_bound(members: DataFrame, percent: int, most: int | None) -> DataFrame:
    """Pairs (``a``, ``b``) of a tile that are still apart and that sizes and bitmaps do not rule out.

    Each set gets its ``most`` likeliest partners by bitmap, or all; ``cut`` tells that it has more.  Sets of the
    part with most members look for none, as those of all other parts do.  A tile with many members is cut into
    blocks, and each pair of blocks is a task of its own.
    """
    blocks = members.groupBy("tile").agg(F.ceil(F.count("*") / TOGETHER).alias("n"))
    own = F.pmod(F.xxhash64("id"), "n")
    dealt = members.join(blocks, "tile").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    dealt = dealt.select("tile", "id", "part", "n_shingles", "parity", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        ids, parts, sizes, own = (group[c].to_numpy() for c in ("id", "part", "n_shingles", "own"))
        one_block = key[1].as_py() == key[2].as_py()
        maps = [np.frombuffer(p, "<u8") for p in group["parity"].to_pylist()]
        widths = np.array([len(m) for m in maps])
        tables = {w: np.flatnonzero(widths == w) for w in np.unique(widths).tolist()}
        tables = {w: (at, np.stack([maps[i] for i in at])) for w, at in tables.items()}
        names, counts = np.unique(parts, return_counts=True)
        found: dict[tuple[int, int], bool] = {}
        for i in np.flatnonzero(parts != names[counts.argmax()]):
            partners, room = [], []
            for width in (widths[i] // 2, widths[i], widths[i] * 2):
                if width not in tables:
                    continue
                at, table = tables[width]
                fit = (parts[at] != parts[i]) & (100 * np.minimum(sizes[at], sizes[i]) >= percent * np.maximum(sizes[at], sizes[i]))
                near = np.flatnonzero(fit if one_block else fit & (own[at] != own[i]))
                shared = min(width, widths[i])
                differ = np.bitwise_count(_folded(table[near], shared) ^ _folded(maps[i], shared)).sum(1, dtype=np.int64)
                partners.append(at[near])
                room.append(sizes[at[near]] + sizes[i] - 2 * _near(sizes[at[near]], sizes[i], percent) - differ)
            partners, room = np.concatenate(partners), np.concatenate(room)
            partners, room = partners[room >= 0], room[room >= 0]
            for j in partners[np.argsort(-room, kind="stable")[:most]]:
                pair = max(ids[i], ids[j]), min(ids[i], ids[j])
                found[pair] = found.get(pair, False) or (most is not None and len(partners) > most)
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, "int64"), "b": pa.array(b, "int64"), "cut": pa.array(found.values(), "bool")})

    pairs = dealt.groupBy("tile", "low", "high").applyInArrow(compare, "a long, b long, cut boolean")
    return pairs.groupBy("a", "b").agg(F.max("cut").alias("cut"))


def similar_groups(docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``.

    Two documents link when their shingle sets share at least ``percent`` of their union; ``component_id`` is
    the smallest id that a document reaches over links.  ``percent`` should be 80 or more, for which the
    tiles are made.  A text with fewer words than a shingle is one shingle; a null or empty one has none and
    links with nothing.  Rows without an id stay out of the join and have no component.
    """
    named = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    described = reliable_checkpoint(_described(named, shingle))
    alike = [F.first(c).alias(c) for c in ("n_shingles", "tiles")]  # equal sets have equal tiles
    classes = described.where("doc_id is not null and n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("id"), *alike)
    ones = classes.dropDuplicates(["id"])
    tiles = ones.select("id", "n_shingles", F.explode("tiles").alias("tile"))
    pivots = F.array(*[F.min(F.struct(F.xxhash64("id", F.lit(i)), "id"))["id"] for i in range(PIVOTS)])
    members = [F.count("*").alias("members"), *[F.bit_xor(F.xxhash64("id", F.lit(i))).alias(f"same{i}") for i in range(2)]]
    crowded = tiles.groupBy("tile").agg(*members, pivots.alias("pivots")).where("members > 1")
    # near copies meet in many tiles: of those with the same members, one is kept and counts for all
    kept = crowded.groupBy("members", "same0", "same1").agg(F.min("tile").alias("tile"), F.count("*").alias("weight"), F.first("pivots").alias("pivots"))
    met = reliable_checkpoint(tiles.join(kept.select("tile", "weight", "pivots"), "tile"))

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(batch["doc_id"][i], each.view(np.int64), _parity(each)) for i, each in _sets(batch["text"].tolist(), shingle)]
            yield pd.DataFrame(rows, columns=["id", "shingles", "parity"])

    texts = named.join(met.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sets = reliable_checkpoint(texts.mapInPandas(packed, "id long, shingles array<long>, parity binary").dropDuplicates(["id"]))

    parts = components(_verified(_likely_partners(met), sets, percent))
    for most in (FIRST_PARTNERS, None):
        members = _open_tiles(met, parts).join(sets.select("id", "parity"), "id")
        pairs = reliable_checkpoint(_within_bound(members, percent, most))
        links = reliable_checkpoint(_verified(pairs.select("a", "b"), sets, percent))
        if not links.isEmpty():  # what belongs together already counts as linked to its smallest member
            parts = components(links.union(parts.select("node", "component")))
        if pairs.where("cut").isEmpty():
            break
    joined = described.join(classes.select("set_key", "id"), "set_key", "left").join(parts.withColumnRenamed("node", "id"), "id", "left")
    own_id = F.when(F.col("n_shingles") > 0, F.coalesce("component", "id")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own_id).alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return similar_groups(read_table(spark, tables_dir, "documents"))
