"""Stored regulatory reports: status panels and reconciliation.

The hash-length rule (a stored hash counts as intact when it has the 64
characters of a SHA-256 hex digest) is what the serving panels show; it
does not look at the document.  ``report_verify`` in ``documents``
recomputes the seal itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txaudit.operators.alerts import check_limit, classify_alerts
from txaudit.operators.ledger import period_of
from txaudit.operators.statistics import DEFAULT_UMBRAL, all_period_stats

STORED_COLUMNS = ["reporte_id", "periodo", "total_transacciones", "total_monto_clp",
                  "total_alertas", "hash_integridad", "fecha_generacion", "contenido_json"]


def hash_length_ok(h: Column) -> Column:
    return h.isNotNull() & (F.length(h) == 64)


def _label(h: Column, ok: str, bad: str) -> Column:
    return F.when(hash_length_ok(h), F.lit(ok)).otherwise(F.lit(bad))


def _newest_first(reports: DataFrame) -> DataFrame:
    return reports.orderBy(F.col("fecha_generacion").desc(), F.col("reporte_id").desc())


def report_lookup(reports: DataFrame, report_id: str) -> DataFrame:
    """The whole stored row of one report (zero rows when unknown)."""
    return reports.filter(F.col("reporte_id") == F.lit(report_id)).select(*STORED_COLUMNS)


def report_status(reports: DataFrame, report_id: str) -> DataFrame:
    """Hash-length status of one stored report."""
    h = F.col("hash_integridad")
    return (reports.filter(F.col("reporte_id") == F.lit(report_id))
            .select("reporte_id", "periodo", h.alias("hash_almacenado"),
                    _label(h, "ÍNTEGRO ✓", "COMPROMETIDO ✗").alias("estado")))


def recent_reports(reports: DataFrame, limite: int = 12) -> DataFrame:
    """The newest stored reports without their documents."""
    check_limit(limite, 1, 50)
    return (_newest_first(reports).limit(limite)
            .select(*STORED_COLUMNS[:-1],
                    _label(F.col("hash_integridad"), "ÍNTEGRO", "COMPROMETIDO")
                    .alias("estado_integridad")))


def integrity_panel(reports: DataFrame, size: int = 12) -> DataFrame:
    """Dashboard panel of the newest stored reports with an OK or alert flag."""
    return (_newest_first(reports).limit(size)
            .select("reporte_id", "periodo", "fecha_generacion", "hash_integridad",
                    _label(F.col("hash_integridad"), "OK ✓", "ALERTA ✗").alias("estado")))


def report_reconciliation(reports: DataFrame, current: DataFrame, clientes: DataFrame,
                          umbral=DEFAULT_UMBRAL) -> DataFrame:
    """Stored report totals against the same month recomputed from the
    current ledger.  Statistics and alert counts are aggregated per month
    once, then joined to the (few) stored reports."""
    months = reports.select("periodo").distinct()
    current = (current.withColumn("_periodo", period_of(F.col("timestamp")))
               .join(months.withColumnRenamed("periodo", "_periodo"), "_periodo", "left_semi")
               .drop("_periodo"))
    stats = all_period_stats(current, umbral).select(
        "periodo", F.col("total_transacciones").alias("_n"), F.col("total_monto").alias("_m"))
    alerts = (classify_alerts(current, clientes, umbral, carry_kyc=False)
              .groupBy(period_of(F.col("timestamp")).alias("periodo"))
              .agg(F.count(F.lit(1)).alias("_a")))
    joined = (reports.select("reporte_id", "periodo", "total_transacciones",
                             "total_monto_clp", "total_alertas")
              .join(stats, "periodo", "left").join(alerts, "periodo", "left"))
    n = F.coalesce("_n", F.lit(0).cast("bigint"))
    m = F.coalesce("_m", F.lit(0).cast("decimal(28,2)"))
    a = F.coalesce("_a", F.lit(0).cast("bigint"))
    cuadra = ((F.col("total_transacciones") == n) & (F.col("total_monto_clp") == m)
              & (F.col("total_alertas") == a))
    return joined.select("reporte_id", "periodo", "total_transacciones",
                         n.alias("transacciones_ledger"), "total_monto_clp",
                         m.alias("monto_ledger"), "total_alertas", a.alias("alertas_ledger"),
                         F.coalesce(cuadra, F.lit(False)).alias("cuadra"))
