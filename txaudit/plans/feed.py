"""Batch jobs over the broker feed and the ledger's seals.

``as_of`` is the load time stamped on Silver, Gold and ledger rows; it
defaults to a fixed instant so that reruns give identical tables.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txaudit.operators import medallion as md
from txaudit.operators import reconciliation as rc
from txaudit.operators import seals
from txaudit.plans.common import as_of_or_default, ledger_now
from txaudit.session import path_exists, work_dir
from txaudit.sources.feed import decode_messages
from txaudit.sources.tables import (FEED, LEDGER, append_rows, read_jdbc, read_table,
                                    spread)


def bronze_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows of the whole feed, read as a batch."""
    return decode_messages(spread(read_table(spark, data_dir, FEED)))


def silver_batch(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Silver rows of the whole feed, read as a batch."""
    return md.silver(bronze_batch(spark, data_dir), as_of_or_default(as_of))


def event_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every feed message failing Silver validation, with its first reason,
    appended to a quarantine table and returned as written."""
    path = os.path.join(out_dir or work_dir(spark, "event_quarantine"), "cuarentena")
    md.quarantine(md.classify(bronze_batch(spark, data_dir))).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def gold_monthly(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                 out_dir: str | None = None) -> DataFrame:
    """Monthly Gold summary of Silver, replacing the Gold table (data and
    schema) and returned as written."""
    as_of = as_of_or_default(as_of)
    path = os.path.join(out_dir or work_dir(spark, "gold_monthly"), "gold")
    (md.gold_monthly(md.silver(bronze_batch(spark, data_dir), as_of), as_of)
     .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path)


def ledger_load(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                target: str | None = None, properties: dict | None = None) -> DataFrame:
    """Append the Silver events missing from the ledger, conformed to its
    columns, to ``target`` (a Parquet ledger table, by default a fresh one
    under the run folder, or a ``jdbc:`` URL of the serving database).
    The anti-join runs before the write, so stored rows never change.
    Returns the appended rows."""
    as_of = as_of_or_default(as_of)
    held = read_table(spark, data_dir, LEDGER).select("event_id")
    jdbc = target is not None and target.startswith("jdbc:")
    path = None if jdbc else (target or os.path.join(work_dir(spark, "ledger_load"), LEDGER))
    if jdbc:
        held = held.unionByName(read_jdbc(spark, target, LEDGER, properties=properties)
                                .select("event_id"))
    elif path_exists(spark, path):
        held = held.unionByName(spark.read.parquet(path).select("event_id"))
    appended = md.ledger_load(md.silver(bronze_batch(spark, data_dir), as_of), held, as_of)
    staged = os.path.join(work_dir(spark, "ledger_load"), "appended")
    appended.write.mode("overwrite").parquet(staged)
    rows = spark.read.parquet(staged)
    if jdbc:
        append_rows(rows, target, LEDGER, properties)
    else:
        append_rows(rows, path)
    return rows


def silver_strict(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """Silver rows of the whole feed with currencies validated as received; the
    rejected messages go to a quarantine table beside the Silver table."""
    root = out_dir or work_dir(spark, "silver_strict")
    classified = md.classify(bronze_batch(spark, data_dir), strict=True)
    md.quarantine(classified).write.parquet(os.path.join(root, "cuarentena"))
    path = os.path.join(root, "silver")
    (md.first_arrival(md.valid_events(classified, as_of_or_default(as_of)))
     .select(*md.SILVER_COLUMNS).write.parquet(path))
    return spark.read.parquet(path)


def feed_reconciliation(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Every feed message accounted for per topic and partition; the ranges of
    missing offsets are written to a table."""
    messages = spread(read_table(spark, data_dir, FEED))
    path = os.path.join(out_dir or work_dir(spark, "feed_reconciliation"), "offsets_faltantes")
    rc.missing_offsets(messages).write.parquet(path)
    return rc.feed_reconciliation(messages, read_table(spark, data_dir, LEDGER))


def late_arrivals(spark: SparkSession, data_dir: str, demora_horas: float = 24.0) -> DataFrame:
    """Late broker arrivals per business month."""
    return md.late_arrivals(silver_batch(spark, data_dir), demora_horas)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per day and reason."""
    return md.quarantine_summary(bronze_batch(spark, data_dir))


def event_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seal check of every feed event as received."""
    return seals.event_verify(bronze_batch(spark, data_dir))


def event_seal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh seal of every current-ledger event."""
    return seals.event_seal(ledger_now(spark, data_dir))


def ledger_seal_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored against recomputed seal of every current-ledger event."""
    return seals.ledger_seal_verify(ledger_now(spark, data_dir))


def event_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  sink_format: str = "text", options: dict | None = None) -> DataFrame:
    """Seal every current-ledger event and publish it as one keyless UTF-8
    JSON message.

    With ``sink_format="kafka"`` (and ``kafka.bootstrap.servers`` and
    ``topic`` in ``options``) the messages go to a topic; the producer
    settings ``acks=all`` and retries make a failed send retry instead of
    vanishing.  The default text sink writes one message per line under
    ``out_dir``; a failed task is retried by Spark and its output committed
    once.  Returns the messages as published, read back from a text sink.
    """
    messages = seals.event_messages(ledger_now(spark, data_dir))
    if sink_format == "kafka":
        opts = {"kafka.acks": "all", "kafka.retries": "3", **(options or {})}
        messages.select("value").write.format("kafka").options(**opts).save()
        return messages
    path = out_dir or os.path.join(work_dir(spark, "event_publish"), "messages")
    messages.select("value").write.mode("overwrite").text(path)
    back = spark.read.text(path)
    return back.select(F.get_json_object("value", "$.event_id").alias("event_id"), "value")
