"""Monthly regulatory statistics of the ledger.

Amounts of all currencies are added as they are: the ledger carries no
exchange rates, and the regulatory totals are defined over stored values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txaudit.operators.ledger import in_month, period_label, period_of

DEFAULT_UMBRAL = 10_000_000

STATS_COLUMNS = ["periodo", "total_transacciones", "total_monto", "monto_promedio",
                 "aprobadas", "rechazadas", "revertidas", "en_usd", "sobre_umbral_cmf"]


def _stats_aggregates(umbral) -> list:
    monto = F.col("monto")
    estado = F.col("estado")
    return [
        F.count(F.lit(1)).alias("total_transacciones"),
        F.coalesce(F.sum(monto), F.lit(0).cast("decimal(28,2)")).alias("total_monto"),
        F.coalesce(F.avg(monto).cast("double"), F.lit(0.0)).alias("monto_promedio"),
        F.count_if(estado == "APPROVED").alias("aprobadas"),
        F.count_if(estado == "REJECTED").alias("rechazadas"),
        F.count_if(estado == "REVERSED").alias("revertidas"),
        F.count_if(F.col("moneda") == "USD").alias("en_usd"),
        F.count_if(monto >= F.lit(umbral)).alias("sobre_umbral_cmf"),
    ]


def period_stats(current: DataFrame, year: int, month: int,
                 umbral=DEFAULT_UMBRAL) -> DataFrame:
    """Statistics of one calendar month of the current ledger: exactly one row,
    zeros for an empty month (a global aggregate always yields one row)."""
    rows = current.filter(in_month(F.col("timestamp"), year, month))
    return (rows.agg(*_stats_aggregates(umbral))
            .select(F.lit(period_label(year, month)).alias("periodo"), "*"))


def all_period_stats(current: DataFrame, umbral=DEFAULT_UMBRAL) -> DataFrame:
    """``period_stats`` of every month with ledger rows, one row per month,
    in one aggregation pass."""
    return (current.groupBy(period_of(F.col("timestamp")).alias("periodo"))
            .agg(*_stats_aggregates(umbral)))
