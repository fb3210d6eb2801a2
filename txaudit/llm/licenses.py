"""Licence notices in documents.

A logistic regression on hashed word n-grams names the licence family of every
line, of every paragraph of several lines, and of the sentences and word windows
of longer ones, or none. Its threshold is calibrated on ordinary text, and a
prediction stands only if the text holds most words of a notice of that family.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txaudit.llm.text import literal_rows
from txaudit.sources.tables import read_table

#: Common wordings of short licence notices, by family.
NOTICES = {
    "apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "You may not use this file except in compliance with the Apache License."),
    "mit": ("Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
            " software and associated documentation files."),
    "bsd": ("Distributed under the BSD license.",
            "Redistribution and use in source and binary forms, with or without modification, are"
            " permitted provided that the following conditions are met."),
    "gpl": ("This work is licensed under the GNU General Public License, version 3.",
            "You can redistribute it and/or modify it under the terms of the GNU General Public"
            " License as published by the Free Software Foundation."),
    "lgpl": ("Licensed under the GNU Lesser General Public License, version 2.1.",
             "This library is free software under the GNU Lesser General Public License.",
             "You can redistribute it and/or modify it under the terms of the GNU Lesser General"
             " Public License as published by the Free Software Foundation."),
    "agpl": ("Licensed under the GNU Affero General Public License, version 3.",
             "You can redistribute it and/or modify it under the terms of the GNU Affero General"
             " Public License as published by the Free Software Foundation."),
    "epl-2.0": ("This program is made available under the terms of the Eclipse Public License 2.0.",),
    "mpl-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License,"
                " v. 2.0.",),
    "cc-by": ("Licensed under CC BY 4.0.",
              "This work is licensed under a Creative Commons Attribution 4.0 International"
              " License."),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike License."),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial"
                 " License."),
    "public-domain": ("This work is dedicated to the public domain under CC0 1.0.",),
    "all-rights-reserved": ("All rights reserved.",
                            "Copyright 2020 the authors. All rights reserved."),
}
FAMILIES = (None, *NOTICES)
#: Ordinary paragraphs that the model is fitted on, and as many again for the threshold, at most.
SAMPLE = 5000
#: Least share of a notice's words that a paragraph must hold.
LEAST_SIMILARITY = 0.6
#: The same for a sentence or window, which may be cut out of a notice of another family.
LEAST_PIECE_SIMILARITY = 0.8
#: Words in the windows that longer sentences are cut into, for short and long notices.
WINDOWS = (16, 48)
#: Every notice holds one of these.
TELLING = "(?i)licen[sc]e|redistribut|permission|reserved|public domain|\\bCC BY"
_SPLIT = r"[^\p{L}\p{N}]+"


def _similarities(text):
    """For each family, the largest share of the words of one of its notices that
    ``text`` holds."""
    words = [[sorted({w for w in re.split(r"[\W_]+", n.lower()) if w}) for n in own]
             for own in NOTICES.values()]
    literal = lambda own: F.array(*map(F.lit, own))
    known = literal(sorted({w for own in words for n in own for w in n}))
    share = lambda held, n: F.size(F.array_intersect(held, literal(n))) / len(n)
    # A variable of a lambda is worked out once, however often it is used.
    return F.transform(
        F.array(F.array_intersect(known, F.split(F.lower(text), _SPLIT))),
        lambda held: F.array(*(F.array_max(F.array(*(share(held, n) for n in own)))
                               for own in words)))[0]


def notices(spark: SparkSession) -> DataFrame:
    """The training notices: every wording whole and without each quarter of its
    words; ``label`` is the family's place in FAMILIES."""
    rows = []
    for label, wordings in enumerate(NOTICES.values(), 1):
        for text in wordings:
            words = text.split()
            cut = max(1, len(words) // 4)
            rows += [{"paragraph": " ".join(words[:i] + words[i + cut:]), "label": float(label)}
                     for i in range(0, len(words), cut)] if len(words) > 6 else []
            rows += [{"paragraph": p, "label": float(label)} for p in (text, text.lower(), text)]
    return literal_rows(spark, rows, "paragraph string, label double")


def paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The lines with a word of each text, and its paragraphs of several such lines
    in a row: id, ``text_hash``, ``line`` and ``last_line`` (from 0), ``paragraph``,
    and ``whole``, false for a line with others beside it."""
    def units(lines, solid):
        places = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: F.get(solid, i))
        beside = lambda i: F.coalesce(F.get(solid, i), F.lit(False))
        unit = lambda first, last, text, whole: F.struct(
            first.alias("line"), last.alias("last_line"), text.alias("paragraph"),
            whole.alias("whole"))
        joined = F.zip_with(
            F.filter(places, lambda i: ~beside(i - 1)), F.filter(places, lambda i: ~beside(i + 1)),
            lambda i, k: unit(i, k, F.array_join(F.slice(lines, i + 1, k - i + 1), "\n"),
                              F.lit(True)))
        return F.concat(
            F.transform(places, lambda i: unit(i, i, F.get(lines, i),
                                               ~beside(i - 1) & ~beside(i + 1))),
            F.filter(joined, lambda u: u["last_line"] > u["line"]))

    # Variables of lambdas are worked out once, however often they are used.
    found = F.transform(F.array(F.split(docs[text_col], "\n", -1)), lambda lines: F.transform(
        F.array(F.transform(lines, lambda x: x.rlike(r"[\p{L}\p{N}]"))),
        lambda solid: units(lines, solid))[0])[0]
    return docs.where(docs[text_col].isNotNull()).select(
        docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("text_hash"), F.inline(found))


def pieces(units: DataFrame) -> DataFrame:
    """The sentences of whole ``paragraphs`` with a telling word; longer sentences as
    overlapping windows of their words. ``line`` and ``last_line`` are the paragraph's."""
    def windows(words, size):
        last = F.greatest(F.size(words) - 1 - size // 2, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last, F.lit(size // 2)),
                           lambda i: F.array_join(F.slice(words, i + 1, size), " "))

    sentences = F.split("paragraph", r"(?<=[.!?;])\s+(?=\p{Lu})")
    cut = F.flatten(F.transform(sentences, lambda s: F.transform(
        F.array(F.split(s, r"\s+")),
        lambda words: F.concat(*(windows(words, size) for size in WINDOWS)))[0]))
    telling = F.filter(F.array_distinct(cut), lambda x: x.rlike(TELLING))
    return units.where("whole").withColumn("paragraph", F.explode(telling))


def train(spark: SparkSession, ordinary: DataFrame, features: int = 1 << 13) -> PipelineModel:
    """Fit the classifier on the notices and ``ordinary`` paragraphs."""
    rows = notices(spark).unionByName(ordinary.select("paragraph", F.lit(0.0).alias("label")))
    return Pipeline(stages=[
        RegexTokenizer(pattern=_SPLIT, inputCol="paragraph", outputCol="words"),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS grams FROM __THIS__"),
        HashingTF(numFeatures=features, binary=True, inputCol="grams", outputCol="features"),
        LogisticRegression(family="multinomial", regParam=0.001, maxIter=40),
    ]).fit(rows)


def _families(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the likeliest family but none, and its probability."""
    scored = model.transform(rows).select(*rows.columns,
                                          vector_to_array("probability").alias("all"))
    likely = F.slice("all", 2, len(NOTICES))
    return (scored.withColumn("probability", F.array_max(likely))
            .withColumn("family", F.element_at(F.array(*map(F.lit, NOTICES)),
                                               F.array_position(likely, F.array_max(likely))
                                               .cast("int"))).drop("all"))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  sample: int = SAMPLE) -> DataFrame:
    """The licence notices in ``docs``: id, ``line`` and ``last_line``,
    ``paragraph``, ``family``, ``probability`` and ``similarity``.

    A notice is a line, or a paragraph of several lines none of which is a notice
    of the same family by itself. Of a family found in neither, the best sentence
    or word window of the paragraph is the notice, so a paragraph may name several
    families.

    At most ``sample`` ordinary paragraphs fit the model and as many others set
    its threshold, those of the documents with the smallest hashes. Null and
    empty texts have no paragraphs.
    """
    spark = docs.sparkSession
    few = docs.select(docs[id_col].alias("id")).distinct().orderBy(F.xxhash64("id"), "id").limit(
        sample // 5)
    sampled = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).join(
        F.broadcast(few), "id", "left_semi")
    lines = paragraphs(sampled, "id", "text").withColumn("n", F.xxhash64("paragraph"))
    # Notices among the sampled paragraphs are no ordinary text.
    ordinary = lines.where(F.array_max(_similarities("paragraph")) < LEAST_SIMILARITY) \
        .select("n", "paragraph").distinct().orderBy("n", "paragraph").limit(2 * sample).cache()
    model = train(spark, ordinary.where("n % 2 = 0"))
    seen = _families(model, ordinary.where("n % 2 != 0"))
    limit = seen.agg(F.max("probability")).first()[0] or 0.0
    ordinary.unpersist()
    # Only texts with a telling word can hold a notice, and of their parts only what
    # holds most words of some notice needs to be classified.
    units = paragraphs(docs.where(docs[text_col].rlike(TELLING)), id_col, text_col).where(
        F.col("paragraph").rlike(TELLING))
    kinds = units.withColumn("kind", F.when(F.col("line") == F.col("last_line"), 0).otherwise(1)) \
        .unionByName(pieces(units).withColumn("kind", F.lit(2)))
    least = F.when(F.col("kind") == 2, LEAST_PIECE_SIMILARITY).otherwise(LEAST_SIMILARITY)
    place = F.array_position(F.array(*map(F.lit, NOTICES)), F.col("family")).cast("int")
    found = _families(model, kinds.withColumn("close", _similarities("paragraph"))
                      .where(F.array_max("close") >= least)) \
        .where(F.col("probability") > F.lit(min(0.5, limit))) \
        .withColumn("similarity", F.element_at("close", place)).where(F.col("similarity") >= least)
    # The last line notice of the family at or before a paragraph's end.
    before = Window.partitionBy("id", "text_hash", "family").orderBy("last_line").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    single = F.max(F.when(F.col("kind") == 0, F.col("line"))).over(before)
    # The whole paragraph comes before its pieces, and these by their likeness.
    rank = F.struct("kind", -F.col("similarity"), -F.col("probability"), "paragraph")
    best = F.min(rank).over(Window.partitionBy("id", "text_hash", "family", "line", "last_line"))
    return found.withColumn("single", single).withColumn("best", rank == best).where(
        "kind = 0 OR best AND (single IS NULL OR single < line)").select(
        F.col("id").alias(id_col), "line", "last_line", "paragraph", "family", "probability",
        "similarity")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents table."""
    return find_licenses(read_table(spark, data_dir, "documents"))
