"""Shared pieces of the runnable jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txaudit.operators.ledger import current_ledger
from txaudit.sources.tables import LEDGER, read_table

# Run time stamped on outputs when the caller gives none: a fixed instant,
# so that repeated runs over the same tables give identical results.
DEFAULT_AS_OF = dt.datetime(2024, 10, 1, 12, 0, 0)

# The reduced ledger as SQL (one row per event_id, latest load first, nulls
# lowest), shared by the reference queries of the ledger jobs.
CURRENT_LEDGER_CTE = """current_ledger AS (
  SELECT event_id, cliente_id, cuenta_id, monto, moneda, estado, "timestamp",
         hash_evento, procesado_en
  FROM transacciones_procesadas
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY
    procesado_en DESC NULLS LAST, estado DESC NULLS LAST, monto DESC NULLS LAST,
    hash_evento DESC NULLS LAST, cliente_id DESC NULLS LAST, cuenta_id DESC NULLS LAST,
    moneda DESC NULLS LAST, "timestamp" DESC NULLS LAST) = 1)"""

# Default month of the monthly jobs: that of the latest business time in the
# ledger file.
LATEST_MONTH_CTE = """latest_month AS (
  SELECT date_trunc('month', max("timestamp")) AS lo,
         date_trunc('month', max("timestamp")) + INTERVAL 1 MONTH AS hi
  FROM transacciones_procesadas)"""


def as_of_or_default(as_of: dt.datetime | None) -> dt.datetime:
    return DEFAULT_AS_OF if as_of is None else as_of


def ledger_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current ledger (one row per event) of the tables in ``data_dir``."""
    return current_ledger(read_table(spark, data_dir, LEDGER))


def latest_month(spark: SparkSession, data_dir: str) -> tuple[int, int]:
    """(year, month) of the latest business time in the ledger file."""
    row = read_table(spark, data_dir, LEDGER).agg(F.max("timestamp").alias("t")).first()
    if row is None or row["t"] is None:
        raise ValueError("the ledger is empty: give year and month explicitly")
    return row["t"].year, row["t"].month


def resolve_month(spark, data_dir, year, month) -> tuple[int, int]:
    if year is None or month is None:
        return latest_month(spark, data_dir)
    return year, month
