"""Licence notices in documents, found by a trained paragraph classifier.

A paragraph (a line of text) is described by its words and word pairs.  A multinomial logistic regression
tells licence families from ordinary text; it is trained on notices made from :data:`NOTICES`, on short
mentions of the names in :data:`NAMES`, and on paragraphs of the corpus itself that share no long word run with any notice.  The class of ordinary text is
calibrated on paragraphs that were kept out of training, by a second regression that turns the margin
between the best family and ordinary text into a probability.  A prediction counts once its words are
compared with the family's notices: at least :data:`CONFIRMED` of a notice's words must be there.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.sources.tables import read_table

#: Short notices by which works name their licence, by family.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
}
#: Names of each family in short mentions; the first is its SPDX identifier.
NAMES = {
    "Apache-2.0": ["Apache-2.0", "Apache License 2.0", "Apache"],
    "MIT": ["MIT"],
    "GPL-3.0": ["GPL-3.0", "GPLv3", "GNU GPL"],
    "BSD-3-Clause": ["BSD-3-Clause", "BSD"],
    "MPL-2.0": ["MPL-2.0", "Mozilla Public License"],
    "CC-BY-4.0": ["CC-BY-4.0"],
    "CC-BY-SA-4.0": ["CC-BY-SA-4.0"],
    "CC-BY-NC-4.0": ["CC-BY-NC-4.0"],
}
MENTIONS = ["License: {}", "{}-licensed"]
for _family, _names in NAMES.items():
    NOTICES[_family].append(f"SPDX-License-Identifier: {_names[0]}")
FAMILIES = ["none", *NOTICES]
CONFIRMED = 0.8
SAMPLE_PARAGRAPHS = 10_000  # ordinary paragraphs for training and calibration
NUM_FEATURES = 1 << 14


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1)))


def paragraphs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The non-blank lines of each text: ``doc_id``, ``paragraph`` (from 0), ``line``."""
    lines = docs.select(F.col(key).alias("doc_id"), F.posexplode(F.split(text, "\n")).alias("paragraph", "line"))
    return lines.where("trim(line) <> ''")


def _notice_rows(spark: SparkSession) -> DataFrame:
    rows = [(FAMILIES.index(family), notice) for family, notices in NOTICES.items() for notice in notices]
    rows += [(FAMILIES.index(family), said.format(name)) for family, names in NAMES.items() for name in names for said in MENTIONS]
    return spark.createDataFrame(rows, "label int, notice string")


def _mentions_notice(line: Column) -> Column:
    """Whether a line has two neighbouring words of some notice; such lines do not serve as ordinary text."""
    pairs = {
        (a, b)
        for notices in NOTICES.values()
        for notice in notices
        for words in ["".join(c if c.isalnum() else " " for c in notice.lower()).split()]
        for a, b in zip(words, words[1:], strict=False)
        if len(a + b) > 8 or "cc" in (a, b)
    }
    return F.lower(line).rlike(r"(?<![\p{L}\p{N}])(?:" + "|".join(rf"{a}[^\p{{L}}\p{{N}}]+{b}" for a, b in sorted(pairs)) + r")(?![\p{L}\p{N}])")


class LicenceClassifier:
    """Families and calibrated probabilities of paragraphs."""

    def __init__(self, docs: DataFrame):
        """Train on notices, in varied surroundings, and a bounded sample of ordinary paragraphs of ``docs``."""
        spark = docs.sparkSession
        lines = paragraphs(docs).where(~_mentions_notice(F.col("line"))).withColumn("line", F.substring("line", 1, 500))
        plain = lines.orderBy(F.xxhash64("doc_id", "paragraph"), "doc_id", "paragraph").limit(SAMPLE_PARAGRAPHS)
        plain = plain.select(F.lit(0).alias("label"), "line")
        plain = plain.withColumn("held", F.pmod(F.xxhash64("line"), F.lit(4)) == 0).cache()
        start = F.split(F.substring("line", 1, 60), " ")
        borrowed = plain.where("line is not null").limit(200).select(F.array_join(F.slice(start, 1, 3), " ").alias("around"), "held")
        notices = _notice_rows(spark).crossJoin(F.broadcast(borrowed))  # a few thousand rows, whatever the corpus
        varied = notices.select("label", F.concat_ws(" ", "notice", "around").alias("line"), "held")
        whole = _notice_rows(spark).select("label", F.col("notice").alias("line"), F.explode(F.array(F.lit(True), F.lit(False))).alias("held"))
        known = plain.union(varied).union(whole).cache()
        self.features = Pipeline(stages=[
            RegexTokenizer(inputCol="line", outputCol="words", pattern=r"[^\p{L}\p{N}]+"),
            NGram(inputCol="words", outputCol="word_pairs"),
            SQLTransformer(statement="SELECT *, array_distinct(concat(words, word_pairs)) AS terms FROM __THIS__"),
            HashingTF(inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES, binary=True),
            LogisticRegression(maxIter=40, regParam=0.001, family="multinomial"),
        ]).fit(known.where("not held"))
        held = self._margins(known.where("held")).select("margin", (F.col("label") > 0).cast("double").alias("is_notice"))
        assemble = VectorAssembler(inputCols=["margin"], outputCol="margins")
        calibration = LogisticRegression(featuresCol="margins", labelCol="is_notice", regParam=0.01).fit(assemble.transform(held))
        self.slope, self.offset = float(calibration.coefficients[0]), float(calibration.intercept)
        known.unpersist()
        plain.unpersist()

    def _margins(self, lines: DataFrame) -> DataFrame:
        scored = self.features.transform(lines).withColumn("raw", vector_to_array("rawPrediction"))
        families = F.slice("raw", 2, len(FAMILIES))
        scored = scored.withColumn("best", F.array_max(families)).withColumn("place", F.array_position(families, F.col("best")))
        return scored.withColumn("margin", F.col("best") - F.element_at("raw", 1))

    def notices(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """Paragraphs taken for licence notices: ``doc_id``, ``paragraph``, ``family``, ``probability``, ``likeness``, ``confirmed``."""
        lines = paragraphs(docs, key, text)
        probability = 1 / (1 + F.exp(-(F.col("margin") * self.slope + self.offset)))
        said = F.array(*[F.array(*[_words(F.lit(n)) for n in notices]) for notices in NOTICES.values()])
        own = _words(F.col("line"))
        shares = F.transform(F.element_at(said, F.col("place").cast("int")), lambda n: F.size(F.array_intersect(n, own)) / F.size(n))
        # A plain filter would be moved below the scores and compute them several times for every line.
        found = F.when(F.col("probability") >= 0.5, F.array(F.struct("place", "probability")))
        scored = self._margins(lines).withColumn("probability", probability)
        return (
            scored.select("doc_id", "paragraph", "line", F.explode_outer(found).alias("found"))
            .where("found is not null")
            .select("doc_id", "paragraph", "line", "found.*")
            .withColumn("likeness", F.array_max(shares))
            # Text of unknown words only may get any score.
            .withColumn("likeness", F.explode(F.when(F.col("likeness") > 0, F.array("likeness"))))
            .select(
                "doc_id",
                "paragraph",
                F.element_at(F.array(*map(F.lit, NOTICES)), F.col("place").cast("int")).alias("family"),
                "probability",
                "likeness",
                (F.col("likeness") >= CONFIRMED).alias("confirmed"),
            )
        )


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return LicenceClassifier(docs).notices(docs)
