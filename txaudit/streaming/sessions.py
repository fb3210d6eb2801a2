"""Sessions of an account's payments, kept current as Silver grows.

A session holds payments of one account that follow each other within a pause.
Each Silver batch makes the sessions of the months it touches anew, so a late
event may extend a session, join two or start one, and a row that Silver has
replaced is not counted twice. No state is kept between batches but the stored
table. There, sessions end with their month; reading joins them across it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txaudit.streaming.medallion import (replace_months, silver_schema, silver_stream,
                                         touched_months, with_trigger)

PAUSE = dt.timedelta(minutes=30)
SESSION_COLUMNS = ["cuenta_id", "inicio", "fin", "n_eventos", "n_rechazadas", "monto_total"]


def _micros(column: str):
    """A naive timestamp as microseconds, whatever the session's time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(column))


def join_sessions(parts: DataFrame, pause: dt.timedelta, *keys: str) -> DataFrame:
    """``parts`` of sessions, joined where at most ``pause`` lies between the end of
    one and the start of the next of the same ``cuenta_id`` and ``keys``. Parts must
    not overlap."""
    by = ["cuenta_id", *keys]
    order = Window.partitionBy(*by).orderBy("inicio")
    gap = _micros("inicio") - F.lag(_micros("fin")).over(order)
    starts = F.when(gap <= pause // dt.timedelta(microseconds=1), 0).otherwise(1)
    return (parts.withColumn("_new", starts).withColumn("_session", F.sum("_new").over(order))
            .groupBy(*by, "_session")
            .agg(F.min("inicio").alias("inicio"), F.max("fin").alias("fin"),
                 *(F.sum(c).alias(c) for c in SESSION_COLUMNS[3:]))
            .select(*SESSION_COLUMNS, *keys))


def account_sessions(events: DataFrame, pause: dt.timedelta = PAUSE, *keys: str) -> DataFrame:
    """The sessions of ``events`` by ``cuenta_id``, where it is not null, and ``keys``.

    Events in the same slot of time, as long as the pause, always share a session.
    They are added up first, so the payments of a busy account never meet in one
    task, only its slots do.
    """
    slot = F.floor(_micros("timestamp") / F.lit(max(1, pause // dt.timedelta(microseconds=1))))
    slots = (events.filter(F.col("cuenta_id").isNotNull())
             .groupBy("cuenta_id", *keys, slot.alias("_slot"))
             .agg(F.min("timestamp").alias("inicio"), F.max("timestamp").alias("fin"),
                  F.count(F.lit(1)).alias("n_eventos"),
                  F.count_if(F.col("estado") == "REJECTED").alias("n_rechazadas"),
                  F.sum(F.col("monto").cast("double")).alias("monto_total")))
    return join_sessions(slots, pause, *keys)


def session_batch_writer(silver_path: str, sessions_path: str, pause: dt.timedelta):
    """The ``foreachBatch`` function of the session stream."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        silver = spark.read.schema(silver_schema(spark)).parquet(silver_path)
        months = touched_months(batch, silver, sessions_path)
        if months:
            replace_months(account_sessions(silver.filter(F.col("periodo").isin(months)), pause,
                                            "periodo"), months, sessions_path)

    return write


def run_sessions(spark: SparkSession, silver_path: str, sessions_path: str, checkpoint: str,
                 pause: dt.timedelta = PAUSE, trigger: str | None = None,
                 files_per_batch: int | None = None):
    """Start the session query over the Silver table."""
    writer = (silver_stream(spark, silver_path, files_per_batch).writeStream
              .foreachBatch(session_batch_writer(silver_path, sessions_path, pause))
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


def read_sessions(spark: SparkSession, sessions_path: str,
                  pause: dt.timedelta = PAUSE) -> DataFrame:
    """The stored sessions, whole also where they pass from one month into the next."""
    return join_sessions(spark.read.parquet(sessions_path), pause)
