"""Near copies by SimHash fingerprints.

A text's fingerprint has a bit set where most hashes of its word shingles have it, so texts that share most
shingles differ in few bits.  Fingerprints that differ in :data:`DISTANCE` bits at most are linked:

1. Equal fingerprints form a class, which counts once from here on.
2. The 64 bits are cut into blocks.  Two near fingerprints agree in all but :data:`DISTANCE` of the blocks, so they
   share a bucket for at least one choice of that many blocks to leave out.
3. Each member of a bucket is first compared with a few pivots of the bucket, which links most of a large group of near copies
   without forming its pairs.
4. In buckets whose members are still apart, those outside the largest part are compared with all the others.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from eventmart.llm.links import components
from eventmart.runtime import reliable_checkpoint
from eventmart.sources.tables import read_table

SHINGLE = 4
DISTANCE = 4
SEED = 42
PIVOTS = 4  # members of a bucket that all others are compared with first
TOGETHER = 50_000  # shingles whose bits are counted at once


def simhash(text: str | None, size: int = SHINGLE) -> int:
    """The fingerprint of a text as a signed 64-bit number; a text without words has 0.

    A-Z count as a-z.  Shingles are ``size`` words joined by single spaces, repeats included; a text with fewer words
    is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - size + 1)
    shingles = map(b" ".join, zip(*[words[i:] for i in range(size)], strict=False)) if len(words) >= size else [b" ".join(words)]
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    counts = np.zeros(64, np.int64)
    for i in range(0, n, TOGETHER):
        some = np.fromiter(hashes, np.uint64, min(TOGETHER, n - i))
        counts += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


@F.pandas_udf(LongType())
def fingerprint(texts: pd.Series) -> pd.Series:
    return pd.Series([simhash(t) for t in texts], dtype="int64")


def _masks(count: int, distance: int) -> list[int]:
    """Bits that stay when ``distance`` blocks are left out, for every choice of blocks.

    There are as many blocks as it takes for a bucket's bits to number all ``count`` fingerprints, so that few meet by chance.
    """
    blocks = distance + 1
    while 64 * (blocks - distance) // blocks < count.bit_length():
        blocks += 1
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    each = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:], strict=False)]
    return [int(np.uint64(sum(kept)).astype(np.int64)) for kept in combinations(each, blocks - distance)]


def _near(a: str, b: str, distance: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance


def near_fingerprints(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Groups of fingerprints (``print``, distinct) that reach each other over steps of ``distance`` bits at most.

    Returns ``node`` and ``component`` for each fingerprint that is near another one.
    """
    masks = _masks(prints.count(), distance)
    buckets = F.explode(F.array(*[F.struct(F.lit(i).alias("choice"), F.col("print").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)]))
    placed = prints.select("print", buckets.alias("bucket")).select("print", "bucket.*")
    bucket = ["choice", "bits"]
    orders = [F.xxhash64(F.lit(i)) for i in range(PIVOTS)]  # the bits that count as set when the least member is looked for
    pivots = F.array(*[F.min(F.col("print").bitwiseXOR(order)).bitwiseXOR(order) for order in orders])
    crowded = placed.groupBy(*bucket).agg(F.min("print").alias("low"), F.max("print").alias("high"), pivots.alias("pivots"))
    met = reliable_checkpoint(placed.join(crowded.where("low <> high").select(*bucket, "pivots"), bucket))

    stars = met.select(F.col("print").alias("a"), F.explode(F.array_distinct("pivots")).alias("b"))
    parts = components(stars.where(F.col("a") != F.col("b")).where(_near("a", "b", distance)))
    members = met.join(parts, F.col("print") == F.col("node"), "left").select(*bucket, "print", F.coalesce("component", "print").alias("part"))
    sizes = members.groupBy(*bucket, "part").agg(F.count("*").alias("n")).groupBy(*bucket)
    apart = sizes.agg(F.max(F.struct("n", "part"))["part"].alias("largest"), F.count("*").alias("parts")).where("parts > 1")
    members = reliable_checkpoint(members.join(apart.select(*bucket, "largest"), bucket))
    few = members.where("part <> largest").select(*bucket, F.col("print").alias("a"), F.col("part").alias("part_a"))
    others = members.select(*bucket, F.col("print").alias("b"), F.col("part").alias("part_b"))
    links = few.join(others, bucket).where(F.col("part_a") != F.col("part_b")).where(_near("a", "b", distance))
    links = reliable_checkpoint(links.select(F.col("part_a").alias("a"), F.col("part_b").alias("b")).distinct())
    if links.isEmpty():
        return parts
    return components(links.union(parts.select("node", "component")))


def near_copies(docs: DataFrame, distance: int = DISTANCE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``.

    ``component_id`` is the smallest id reached over links between near fingerprints.  Texts without words, null ones
    included, have fingerprint zero and link like any other.  Rows that share an id are linked by their own texts; rows
    without an id link with nothing and have no component.
    """
    rows = reliable_checkpoint(docs.select(F.col(key).cast("long").alias("doc_id"), fingerprint(F.col(text)).alias("print")))
    classes = reliable_checkpoint(rows.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("id")))
    parts = near_fingerprints(classes.select("print"), distance)
    named = classes.join(parts, F.col("print") == F.col("node"), "left").select("print", "id", F.coalesce("component", "print").alias("part"))
    named = reliable_checkpoint(named)
    least = named.groupBy("part").agg(F.min("id").alias("component_id"))
    found = rows.join(named.join(least, "part").select("print", "component_id"), "print", "left")
    own = F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), own.alias("component_id"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and the groups of near copies among them."""
    return near_copies(read_table(spark, tables_dir, "documents"))
