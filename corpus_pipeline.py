"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before kept.  Toxic documents go first, then near copies, then
documents that hold benchmark items; personal data is replaced in the rest, and the last stage encodes it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import contamination, pieces, pseudonyms, shingle_join, toxicity
from eventmart.runtime import scratch_dir
from eventmart.sources.tables import read_table

TOXIC = 0.3
NEAR_COPY_PERCENT, NEAR_COPY_SHINGLE = 80, 5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity is below :data:`TOXIC`; the labels of ``sf_dir`` train the scorer."""
    tagger = toxicity.train(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    rows = docs.select(F.struct("*").alias("row"), "text")  # columns named like the scores stay as they are
    return toxicity.score_documents(rows, tagger).where(F.col("toxicity") < TOXIC).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and all without words or id."""
    groups = shingle_join.similar_groups(docs, NEAR_COPY_PERCENT, NEAR_COPY_SHINGLE)
    dropped = groups.where("component_id <> doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no item of the benchmark."""
    found = contamination.find_test_items(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Exchange personal data for pseudonyms of the same format; ``n_chars`` follows the text.

    The environment variable ``PSEUDONYM_KEY`` holds the key.
    """
    changed = pseudonyms.pseudonymise_documents(docs, pseudonyms.configured_key())
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids, the source byte where each piece ends, and the decoded text.  ``TOKENIZER_DIR`` names the model's folder."""
    return pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark items", drop_benchmark_items),
    ("personal data", replace_personal_data),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written to a new folder of the shared scratch space."""
    docs, folder = read_table(spark, sf_dir, "documents"), scratch_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
