"""Shards of bounded size by extendible hashing.

A shard is named by the leading bits of its documents' hashes. One bit more
splits a shard only where it exceeds the byte limit, so shards of very
different depth stand side by side, and growth moves few documents.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txaudit.session import materialize
from txaudit.sources.tables import read_table

_BITS = 64


def shard_documents(docs: DataFrame, limit_bytes: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes`` of its text, ``shard`` (the bits
    that its hash begins with; empty if all fit one shard) and ``shard_bytes``.

    The limit holds for every shard but those of a single document that is
    itself larger, or of rows equal in id and text, which no bit tells apart.
    A null text has 0 bytes; null ids are hashed like any other.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    rest = materialize(docs.select(
        docs[id_col], F.octet_length(text).cast("long").alias("n_bytes"),
        F.lpad(F.bin(F.xxhash64(docs[id_col], text)), _BITS, "0").alias("bits")))
    done = None
    depth = 0
    while True:
        total = rest.agg(F.sum("n_bytes")).first()[0]
        if total is None and done is not None:
            return done
        # Enough bits for nearly all shards at once; what still exceeds the limit goes on.
        to = min(_BITS, depth + 6 + max(0, math.ceil(math.log2((total or 0) / limit_bytes + 1))))
        shards = _fitting_prefixes(rest, depth, to, limit_bytes)
        rest = materialize(rest.withColumn("cell", F.substring("bits", 1, to))
                           .join(shards, "cell", "left").drop("cell"))
        placed = rest.where("shard IS NOT NULL").drop("bits")
        done = placed if done is None else done.unionByName(placed)
        rest = rest.where("shard IS NULL").select(id_col, "n_bytes", "bits")
        depth = to


def _fitting_prefixes(rows: DataFrame, depth: int, to: int, limit_bytes: int) -> DataFrame:
    """For each group of ``rows`` with the first ``to`` bits in common
    (``cell``), its ``shard``: the shortest beginning, of ``depth`` bits or
    more, under which all rows fit the limit. Cells without one are left out.

    Rows are summed once, by cell; the sums by shorter beginnings come from the
    cells, of which there are a bounded number for each shard.
    """
    cells = materialize(rows.groupBy(F.substring("bits", 1, to).alias("cell")).agg(
        F.sum("n_bytes").alias("n_bytes"), F.min("bits").alias("low"), F.max("bits").alias("high")))
    levels = cells.select("*", F.explode(F.sequence(F.lit(depth), F.lit(to))).alias("length")) \
        .withColumn("shard", F.expr("substring(cell, 1, length)"))
    fitting = (levels.groupBy("shard")
               .agg(F.sum("n_bytes").alias("shard_bytes"), F.min("low").alias("low"),
                    F.max("high").alias("high"))
               .where((F.col("shard_bytes") <= limit_bytes) | (F.col("low") == F.col("high")))
               .select("shard", "shard_bytes"))
    return (levels.select("cell", "length", "shard").join(fitting, "shard").groupBy("cell")
            .agg(F.min(F.struct("length", "shard", "shard_bytes")).alias("best"))
            .select("cell", "best.shard", "best.shard_bytes"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in shards of at most 64 MiB of text."""
    return shard_documents(read_table(spark, data_dir, "documents"), 64 << 20)
