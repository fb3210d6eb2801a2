"""The documents table made into training sequences, stage by stage.

Each stage takes the documents that the one before has left, and all but the
last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txaudit.llm import decontamination, line_dedup, packing, shingle_join, toxicity
from txaudit.session import work_dir
from txaudit.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't look toxic. Null texts stay.

    Toxic documents are few, so many with clear signs are still more likely ordinary than
    not. Here a toxic document kept is worse than an ordinary one lost, so the limit is
    the one that tells both classes apart best, whatever their numbers."""
    model = toxicity.train_on_labels(docs, read_table(spark, data_dir, "labels"))
    return docs.where(docs["text"].isNull()
                      | (toxicity.score_column(docs, model) < model.limit))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that ten or more share, but for the first of
    each. Documents of which no word is left go; those that had none stay."""
    had = docs.withColumn("_had_words", F.coalesce(F.col("text").rlike(r"\S"), F.lit(False)))
    left = line_dedup.drop_lines(had, min_documents=10)
    return left.where(~F.col("_had_words") | F.col("text").rlike(r"\S")).drop("_had_words")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id.
    Documents without words or without an id stay."""
    groups = shingle_join.near_duplicates(docs)
    return docs.join(groups.where("component_id != doc_id").select("doc_id"), "doc_id",
                     "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark table."""
    return decontamination.without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of all documents, with their places in sequences of 2048."""
    return packing.pack_texts(docs, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table. Each result is written to the
    session's shared folder and read again, so a lost executor costs one stage
    at most."""
    docs = read_table(spark, data_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"{number}_{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
