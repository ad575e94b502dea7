"""Document fingerprints from spot signatures.

A spot is a very common word ("the", "und", "de"); its signature is the chain of the next two words that are
not common themselves.  Spots are dense in running prose and rare in lists, menus and boilerplate, so two
texts with the same prose have similar sets of signatures.  A text without any complete chain is described
by its words instead.  Fingerprints are compared by Jaccard likeness, which the lengths of both sets bound
from above: pairs beyond the bound are not intersected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmart.sources.tables import read_table

#: Very common words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that a for on "
    "der die und den von das mit "
    "de la le et des les un une "
    "que el en y los las"
).split()

_COMMON = f"(?:{'|'.join(COMMON_WORDS)})"
_GAP, _LETTER = r"[^\p{L}\p{N}]++", r"[\p{L}\p{N}]"
_SKIP = rf"{_GAP}(?:{_COMMON}{_GAP})*+"
_SPOT = rf"(?<!{_LETTER}){_COMMON}(?={_SKIP}({_LETTER}++{_SKIP}{_LETTER}++))"


def spot_signatures(text: Column) -> Column:
    """The sorted set of 32-bit signature hashes of a text; null and wordless texts have none."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    chains = F.regexp_extract_all(lowered, F.lit(_SPOT), F.lit(1))
    words = F.regexp_extract_all(lowered, F.lit(rf"({_LETTER}++)"), F.lit(1))
    hashed = F.transform(chains, lambda c: F.hash(F.regexp_replace(c, _SKIP, " ")))
    return F.array_sort(F.array_distinct(F.when(F.size(chains) > 0, hashed).otherwise(F.transform(words, lambda w: F.hash(w)))))


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard likeness of two fingerprints, 0 where their lengths alone keep it below ``at_least``.

    Two empty fingerprints are alike.
    """
    short, long = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return (
        F.when(long == 0, 1.0)
        .when((short == 0) | (short < at_least * long), 0.0)
        .otherwise(shared / (short + long - shared))
    )


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_*`` of some columns, taken from the row with the next larger key (after the last: the first).

    Rows are dealt to ranges of the key, and the first row of each range is also sent to the range before it.
    """
    n = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(key, [i / n for i in range(1, n)], 10 * n)).first()[0] or []
    cuts = F.array(*[F.lit(c) for c in sorted(set(cuts))]).cast("array<long>")
    ranged = docs.withColumn("_range", F.size(F.filter(cuts, lambda c: c <= F.col(key))))
    heads = ranged.select(key, "_range").groupBy("_range").agg(F.min(key).alias("_head"))
    # One row per range, so these windows and the broadcast stay small.
    before = heads.withColumn("_before", F.lag("_range").over(Window.orderBy("_range")))
    before = before.withColumn("_before", F.coalesce("_before", F.max("_range").over(Window.partitionBy())))
    sent = ranged.join(F.broadcast(before.select(F.col("_head").alias(key), "_before")), key, "left")
    sent = sent.withColumn("_copy", F.explode(F.array(F.lit(False), F.lit(True)))).where("not _copy or _before is not null")
    sent = sent.withColumn("_range", F.when(F.col("_copy"), F.col("_before")).otherwise(F.col("_range")))
    order = Window.partitionBy("_range").orderBy("_copy", key)
    followed = sent.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return followed.where("not _copy").drop("_range", "_before", "_copy")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and a half-edited copy, and compare them with each other and the next document.

    The copy's last half is replaced by the beginning of the next document.  ``near_edited`` shows how far a
    fingerprint follows an edit, ``near_next`` how well it tells unrelated texts apart.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs.withColumn("spots", spot_signatures(F.col("text"))), "doc_id", ["text", "spots"])
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half))
    made = pairs.select("doc_id", size.cast("long").alias("n_chars"), edited.alias("edited"), "spots", "next_spots")
    made = made.withColumn("edited_spots", spot_signatures(F.col("edited")))
    said = lambda c: F.array_join(F.col(c).cast("array<string>"), " ")
    return made.select(
        "doc_id",
        "n_chars",
        F.sha2(F.encode("edited", "utf-8"), 256).alias("edited_sha256"),
        said("spots").alias("fingerprint"),
        said("edited_spots").alias("edited_fingerprint"),
        likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
        likeness(F.col("spots"), F.col("next_spots")).alias("near_next"),
    )
