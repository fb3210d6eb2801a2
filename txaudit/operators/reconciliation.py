"""What became of every message of the broker feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txaudit.operators.medallion import classify
from txaudit.sources.feed import decode_messages

_PLACE = ["topic", "partition"]
# Offsets that one task looks through for gaps.
_BLOCK = 1_000_000


def missing_offsets(messages: DataFrame) -> DataFrame:
    """``topic``, ``partition``, ``desde``, ``hasta``: each run of offsets that no
    message has, between the first and last of its partition.

    Offsets are looked through block by block; the first offset of the next block
    that has any closes a block."""
    offsets = (messages.select(*_PLACE, "offset").distinct()
               .withColumn("_block", F.floor(F.col("offset") / F.lit(_BLOCK))))
    blocks = offsets.groupBy(*_PLACE, "_block").agg(F.min("offset").alias("_first"))
    closing = blocks.select(*_PLACE, "_block", F.lead("_first").over(
        Window.partitionBy(*_PLACE).orderBy("_block")).alias("_closing"))
    following = F.lead("offset").over(Window.partitionBy(*_PLACE, "_block").orderBy("offset"))
    return (offsets.withColumn("_next", following).join(closing, [*_PLACE, "_block"])
            .withColumn("_next", F.coalesce("_next", "_closing"))
            .where(F.col("_next") > F.col("offset") + 1)
            .select(*_PLACE, (F.col("offset") + 1).alias("desde"),
                    (F.col("_next") - 1).alias("hasta")))


def feed_reconciliation(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per topic and partition: first and last offset, how many between them are
    missing, and how many messages were rejected, repeat an event, are in the ledger
    or are new to it. Stored copies of a message count once."""
    bronze = decode_messages(messages.dropDuplicates([*_PLACE, "offset"]), keep=["topic"])
    judged = classify(bronze).select(*_PLACE, "offset", "kafka_timestamp", "event_id",
                                     F.col("motivo").isNotNull().alias("_bad"))
    first = F.min(F.struct("kafka_timestamp", "partition", "offset", "topic")).alias("_first")
    kept = (judged.where(~F.col("_bad")).groupBy("event_id").agg(first)
            .join(ledger.select("event_id", F.lit(True).alias("_held")).distinct(), "event_id",
                  "left")
            .groupBy("_first.topic", "_first.partition")
            .agg(F.count("_held").alias("en_libro"), F.count("*").alias("_kept")))
    totals = judged.groupBy(*_PLACE).agg(
        F.min("offset").alias("primer_offset"), F.max("offset").alias("ultimo_offset"),
        F.count("*").alias("total_mensajes"), F.count_if("_bad").alias("rechazados"))
    joined = totals.join(kept, _PLACE, "left").na.fill(0, ["en_libro", "_kept"])
    return joined.select(
        *_PLACE, "primer_offset", "ultimo_offset",
        (F.col("ultimo_offset") - F.col("primer_offset") + 1 - F.col("total_mensajes"))
        .alias("faltantes"), "total_mensajes", "rechazados",
        (F.col("total_mensajes") - F.col("rechazados") - F.col("_kept")).alias("repetidos"),
        "en_libro", (F.col("_kept") - F.col("en_libro")).alias("nuevos"))
