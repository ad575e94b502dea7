"""Shards of bounded size by extendible hashing.

A row belongs to a bucket named by the leading bits of its hash.  A bucket over the byte limit is
split on its next bit, and only that bucket, until every bucket fits.  The directory is found from
a histogram of bytes by hash prefix, :data:`STEP_BITS` bits at a time: each pass counts only rows of
buckets that are still too large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.runtime import reliable_checkpoint
from eventmart.sources.tables import read_table

STEP_BITS = 10
SHARD_BYTES = 64 * 1024 * 1024


def _prefix(hashed: Column, bits: int) -> Column:
    return F.shiftrightunsigned(hashed, 64 - bits)


def _directory(cells: DataFrame, low: int, high: int, limit: int) -> DataFrame:
    """For each prefix of ``high`` bits: the fewest leading bits that name a bucket within the limit.

    ``cells`` has ``cell`` and ``cell_bytes``; ``depth`` is null where even the whole prefix is too large.
    """
    levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(low), F.lit(high)))).withColumn(
        "bucket", F.expr(f"shiftrightunsigned(cell, {high} - depth)")
    )
    fitting = levels.groupBy("depth", "bucket").agg(F.sum("cell_bytes").alias("bucket_bytes"))
    fitting = fitting.where(F.col("bucket_bytes") <= limit)
    return (
        levels.join(fitting, ["depth", "bucket"], "left")
        .groupBy("cell")
        .agg(F.min(F.when(F.col("bucket_bytes").isNotNull(), F.col("depth"))).alias("depth"))
    )


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``shard``, ``n_bytes``.

    ``shard`` is the bucket's hash prefix written in bits (``""``: everything fits in one shard).  The
    UTF-8 bytes of the texts of a shard sum to ``limit`` at most; a null text has none.  Rows with equal
    keys can part, as the text is hashed too.  Only rows equal in key and text cannot be told apart: they
    share a shard, as a single text over the limit has one, with all 64 bits in its name.
    """
    rows = docs.select(
        F.col(key).alias("doc_id"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        F.xxhash64(F.col(key), F.col(text)).alias("hashed"),
    )
    placed = rows.withColumn("found", F.lit(None).cast("int"))
    open_rows, low = rows, 0
    while low < 64:
        high = min(low + STEP_BITS, 64)
        cells = open_rows.groupBy(_prefix(F.col("hashed"), high).alias("cell")).agg(F.sum("n_bytes").alias("cell_bytes"))
        directory = reliable_checkpoint(_directory(cells, low, high, limit))
        placed = (
            placed.withColumn("cell", _prefix(F.col("hashed"), high))
            .join(directory, "cell", "left")
            .withColumn("found", F.coalesce("found", "depth"))
            .drop("cell", "depth")
        )
        too_large = directory.where(F.col("depth").isNull()).select("cell")
        if too_large.isEmpty():
            break
        open_rows = open_rows.withColumn("cell", _prefix(F.col("hashed"), high)).join(too_large, "cell", "left_semi").drop("cell")
        low = high
    bits = F.lpad(F.bin("hashed"), 64, "0")
    return placed.select("doc_id", F.substring(bits, F.lit(1), F.coalesce("found", F.lit(64))).alias("shard"), "n_bytes")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, at most 64 MiB of text each."""
    return assign_shards(read_table(spark, tables_dir, "documents"))
