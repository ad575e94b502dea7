"""Spelling variants: words that differ in one letter, and the common form that each rare one belongs to.

The words of a corpus form a trie, kept as a table of edges.  All words walk down it together, one letter a
step, as rows (word, letters left, node); each step is a join of these rows with the edges of one level.  Where a word
leaves its own path, it has used its one edit: another letter in place of its own, or its own letter left
out.  From there on every letter must match.  Walks that end with a word have found a neighbour.

Near the root almost every letter has an edge, so edits there would start many walks in vain.  Words are therefore also
walked backwards, and each walk edits only the second half of its word: an edit in the first half is in the second half of the
reversed word.  An edge below which only one word is left holds the rest of that word and ends the walk.

A step costs about as much for one word as for many, so the few words of more than :data:`LONG` letters don't walk: two of them
are neighbours if they are equal with one letter left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.text_arrays import chunks
from eventmart.operators.keys import assign_dense_keys
from eventmart.runtime import reliable_checkpoint

LEAST_LETTERS = 7
LEAST_COUNT = 2
TIMES = 10  # a form is at least so many times as frequent as its variants
SMALL_LEVEL = 100_000  # edges of a level that every task may hold
LONG = 40  # letters that a word has at most to walk the trie
STEPS = 8  # levels walked before the rows are written down


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The words of each document and how often it has them: ``doc_id``, ``word``, ``n``.

    Words are whole runs of Latin letters, of ``least_letters`` at least; A-Z count as a-z.
    """
    word = re.compile(rf"[a-zÀ-ÿ]{{{least_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for piece in chunks(texts):
                rows, words, counts = [], [], []
                for i in range(piece.start, piece.stop):
                    lowered = (texts[i] or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
                    found = Counter(word.findall(lowered))
                    rows += [i] * len(found)
                    words += found.keys()
                    counts += found.values()
                ids = batch.column(0).take(pa.array(rows, "int64"))
                yield pa.record_batch([ids, pa.array(words, "string"), pa.array(counts, "int64")], ["doc_id", "word", "n"])

    return docs.select(F.col(key).cast("long").alias("doc_id"), text).mapInArrow(count, "doc_id long, word string, n long")


def _prefix(letters) -> F.Column:
    return F.xxhash64("backwards", F.substring("word", F.lit(1), letters))


def _edges(words: DataFrame) -> DataFrame:
    """The trie below nodes with two words or more: ``level``, ``node``, ``letter``, ``child``; ``leaf`` and ``tail`` where one word is left.

    A word ends with an empty letter.  It stands in the trie from the first level at which another one can be edited to it.
    """
    level = F.col("level")
    first = F.greatest(F.lit(0), F.floor((F.length("word") - 1) / 2)).cast("int")
    steps = words.withColumn("level", F.explode(F.sequence(first, F.length("word"))))
    steps = steps.select("level", _prefix(level).alias("node"), F.substring("word", level + 1, F.lit(1)).alias("letter"), _prefix(level + 1).alias("child"), "backwards", "id")
    edges = steps.groupBy("level", "node", "letter").agg(F.min("child").alias("child"), F.min("id").alias("leaf"), F.first("backwards").alias("backwards"), F.count("*").alias("words"))
    nodes = edges.groupBy("level", "node").agg(F.sum("words").alias("below")).where("below > 1")
    edges = edges.join(nodes, ["level", "node"]).withColumn("leaf", F.when(F.col("words") == 1, F.col("leaf")))
    tails = words.select(F.col("id").alias("leaf"), "backwards", "word")
    edges = edges.join(tails, ["leaf", "backwards"], "left")
    return edges.select("level", "node", "letter", "child", "leaf", F.substring("word", level + 2, F.length("word")).alias("tail"))


def _neighbours(words: DataFrame) -> DataFrame:
    """Ids ``a`` and ``b`` of words one edit apart."""
    ways = F.array(F.struct(F.lit(False).alias("backwards"), "word"), F.struct(F.lit(True).alias("backwards"), F.reverse("word").alias("word")))
    words = words.select("id", F.inline(ways))
    edges = reliable_checkpoint(_edges(words))
    sizes = {r["level"]: r["count"] for r in edges.groupBy("level").count().collect()}  # one row a letter
    walks = words.select(F.col("id").alias("a"), F.lit("").alias("rest"), F.lit(0).cast("long").alias("node"), F.lit(None).cast("long").alias("b")).where("false")
    found = walks.select("a", "b")
    for level in sorted(sizes):
        small = sizes[level] <= SMALL_LEVEL
        edge = edges.where(F.col("level") == level).select(F.col("node").alias("at"), "letter", "child", "leaf", "tail")
        edge = F.broadcast(edge) if small else edge
        own = F.substring("word", level + 1, 1)
        after = F.substring("word", F.lit(level + 2), F.length("word"))
        edited = (F.length("word") > level) & (F.length("word") <= 2 * level + 1)
        here = words.where(edited).select(F.col("id").alias("a"), after.alias("rest"), _prefix(F.lit(level)).alias("node"), own.alias("own"))

        # the word's own letter is left out, unless the next one is the same: then that one is
        without = here.where(F.substring("rest", 1, 1) != F.col("own")).select("a", "rest", "node", F.lit(None).cast("long").alias("b"))
        moving = walks.union(without).withColumn("next", F.when(F.col("b").isNull(), F.substring("rest", 1, 1)))
        moved = moving.join(edge, (F.col("node") == F.col("at")) & (F.col("next") == F.col("letter")), "left")
        moved = moved.withColumn("rest", F.substring("rest", F.lit(2), F.length("rest")))
        ended = F.col("b").isNotNull()
        moved = moved.where(ended | F.col("child").isNotNull() & (F.col("leaf").isNull() | (F.col("rest") == F.col("tail"))))
        moved = moved.select("a", "rest", F.when(ended, F.col("node")).otherwise(F.col("child")).alias("node"), F.coalesce("b", "leaf").alias("b"))

        # another letter takes its place; the word with the smaller one looks for the other
        replaced = here.join(edge, F.col("node") == F.col("at")).where("letter > own and (leaf is null or rest = tail)")
        walks = moved.union(replaced.select("a", "rest", "child", "leaf"))
        if not small or level % STEPS == STEPS - 1:
            walks = reliable_checkpoint(walks)
            found = found.union(walks.where("b is not null").select("a", "b"))
            walks = walks.where("b is null")
    return found.union(walks.where("b is not null").select("a", "b"))


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """Follow ``form`` from each ``word`` to the last one; ``most`` is the highest count of a word."""
    roots, covered = forms.select("word", F.col("form").alias("root")), 1
    while covered < len(str(most)):  # every step goes to a word ten times as frequent
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        roots = reliable_checkpoint(roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root")))
        covered *= 2
    return roots


def _long_neighbours(words: DataFrame) -> DataFrame:
    """Ids ``a`` and ``b`` of long words one edit apart: they are equal once a letter of either or both is left out."""
    without = F.transform(F.sequence(F.lit(1), F.length("word")), lambda i: F.xxhash64(F.concat(F.substring("word", F.lit(1), i - 1), F.substring("word", i + 1, F.length("word")))))
    keys = words.select("id", F.explode(F.array_distinct(F.array_append(without, F.xxhash64("word")))).alias("key"))
    pairs = keys.withColumnRenamed("id", "a").join(keys.withColumnRenamed("id", "b"), "key").where("a < b").select("a", "b").distinct()
    one, other = (words.select(F.col("id").alias(c), F.col("word").alias(f"word_{c}")) for c in ("a", "b"))
    return pairs.join(one, "a").join(other, "b").where(F.levenshtein("word_a", "word_b", 1) == 1).select("a", "b")


def spelling_variants(counts: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """One row per word of ``counts`` (``word``, ``n``) with enough letters and occurrences in all.

    ``n_near`` counts the words that differ in exactly one inserted, deleted or replaced letter.  ``form`` is the most
    frequent of them (ties: the first in code-point order) if it occurs :data:`TIMES` as often as the word, and
    ``form_n`` its count; ``root`` follows the forms to the last, and is the word itself where there is none.  Null words are
    left out.
    """
    words = counts.where(F.length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)
    # ids ascend from the most frequent word, so the least id of some words is the best form among them
    words = reliable_checkpoint(assign_dense_keys(reliable_checkpoint(words), [F.desc("n"), F.asc("word")], "id", 0))
    short = words.where(F.length("word") <= LONG).select("id", "word")
    pairs = _neighbours(short).union(_long_neighbours(words.where(F.length("word") >= LONG)))
    pairs = reliable_checkpoint(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    near = pairs.union(pairs.select("b", "a")).groupBy("a").agg(F.count("*").alias("n_near"), F.min("b").alias("best"))
    best = words.select(F.col("id").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    forms = near.join(words.select(F.col("id").alias("a"), "n"), "a").join(best, "best")
    often = F.col("form_n") >= TIMES * F.col("n")
    forms = forms.select(F.col("a").alias("id"), "n_near", F.when(often, F.col("form")).alias("form"), F.when(often, F.col("form_n")).alias("form_n"))
    rows = words.join(forms, "id", "left").select("word", "form", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
    rows = reliable_checkpoint(rows)
    roots = _roots(rows.where("form is not null"), rows.agg(F.max("n")).first()[0] or 0)
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
