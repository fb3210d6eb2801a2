"""Serving and dashboard jobs: lookups, pages, prediction panels, stored
report panels and reconciliation.

Lookups without an explicit key use a key taken from the tables: the
smallest ``event_id`` of the ledger, the smallest ``cuenta_id`` of the
accounts, and the newest stored report.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txaudit.operators import lookups as lk
from txaudit.operators import predictions as pr
from txaudit.operators import reports as rp
from txaudit.operators import risk as rk
from txaudit.operators import summaries as sm
from txaudit.plans.common import CURRENT_LEDGER_CTE, LATEST_MONTH_CTE, ledger_now, resolve_month
from txaudit.session import work_dir
from txaudit.sources.tables import (ACCOUNTS, CUSTOMERS, LEDGER, PREDICTIONS, REPORTS,
                                    read_table)


def _first_key(df: DataFrame, column: str) -> str:
    row = df.agg(F.min(column).alias("k")).first()
    if row is None or row["k"] is None:
        raise ValueError(f"no {column} to look up")
    return row["k"]


def newest_report_id(reports: DataFrame) -> str:
    row = (reports.orderBy(F.col("fecha_generacion").desc(), F.col("reporte_id").desc())
           .select("reporte_id").first())
    if row is None:
        raise ValueError("no stored report")
    return row["reporte_id"]


def transaction_detail(spark: SparkSession, data_dir: str, event_id: str | None = None) -> DataFrame:
    ledger = read_table(spark, data_dir, LEDGER)
    key = event_id if event_id is not None else _first_key(ledger, "event_id")
    return lk.transaction_detail(ledger, read_table(spark, data_dir, CUSTOMERS),
                                 read_table(spark, data_dir, ACCOUNTS), key)


def account_profile(spark: SparkSession, data_dir: str, account_id: str | None = None) -> DataFrame:
    cuentas = read_table(spark, data_dir, ACCOUNTS)
    key = account_id if account_id is not None else _first_key(cuentas, "cuenta_id")
    return lk.account_profile(cuentas, read_table(spark, data_dir, CUSTOMERS), key)


def account_stats(spark: SparkSession, data_dir: str, account_id: str | None = None) -> DataFrame:
    cuentas = read_table(spark, data_dir, ACCOUNTS)
    key = account_id if account_id is not None else _first_key(cuentas, "cuenta_id")
    return lk.account_stats(read_table(spark, data_dir, LEDGER), cuentas, key)


def account_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.account_dashboard(read_table(spark, data_dir, LEDGER),
                                read_table(spark, data_dir, ACCOUNTS),
                                read_table(spark, data_dir, CUSTOMERS))


def transaction_search(spark: SparkSession, data_dir: str, cuenta_id: str | None = None,
                       estado: str | None = None, fecha_desde=None, fecha_hasta=None,
                       limite: int = 50, offset: int = 0) -> DataFrame:
    return lk.transaction_search(read_table(spark, data_dir, LEDGER), cuenta_id, estado,
                                 fecha_desde, fecha_hasta, limite, offset)


def period_transactions(spark: SparkSession, data_dir: str, year: int | None = None,
                        month: int | None = None) -> DataFrame:
    year, month = resolve_month(spark, data_dir, year, month)
    return lk.period_transactions(read_table(spark, data_dir, LEDGER), year, month)


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.model_summary(read_table(spark, data_dir, PREDICTIONS))


def daily_predictions(spark: SparkSession, data_dir: str, dias: int = 30) -> DataFrame:
    return pr.daily_predictions(read_table(spark, data_dir, PREDICTIONS), dias)


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.risk_bands(read_table(spark, data_dir, PREDICTIONS))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.monthly_trend(read_table(spark, data_dir, PREDICTIONS))


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly drift of the stored probabilities against the first month."""
    return pr.prediction_drift(read_table(spark, data_dir, PREDICTIONS))


def top_predictions(spark: SparkSession, data_dir: str, solo_sospechosas: bool = False,
                    limite: int = 50) -> DataFrame:
    return pr.top_predictions(read_table(spark, data_dir, PREDICTIONS), solo_sospechosas, limite)


def ledger_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger totals by month, currency, status and account type, with all subtotals."""
    return sm.ledger_subtotals(ledger_now(spark, data_dir), read_table(spark, data_dir, ACCOUNTS))


def active_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct active customers of every span of months, from the monthly summaries in
    ``out_dir``, to which the ledger's new months are added first."""
    path = os.path.join(out_dir or work_dir(spark, "active_customers"), "clientes_activos")
    sm.store_active_customers(ledger_now(spark, data_dir), path)
    return sm.active_customers(spark.read.parquet(path))


def report_lookup(spark: SparkSession, data_dir: str, report_id: str | None = None) -> DataFrame:
    reports = read_table(spark, data_dir, REPORTS)
    key = report_id if report_id is not None else newest_report_id(reports)
    return rp.report_lookup(reports, key)


def report_status(spark: SparkSession, data_dir: str, report_id: str | None = None) -> DataFrame:
    reports = read_table(spark, data_dir, REPORTS)
    key = report_id if report_id is not None else newest_report_id(reports)
    return rp.report_status(reports, key)


def recent_reports(spark: SparkSession, data_dir: str, limite: int = 12) -> DataFrame:
    return rp.recent_reports(read_table(spark, data_dir, REPORTS), limite)


def integrity_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.integrity_panel(read_table(spark, data_dir, REPORTS))


def customer_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity, rule alerts and model scores of every customer."""
    return rk.customer_risk_profile(ledger_now(spark, data_dir),
                                    read_table(spark, data_dir, CUSTOMERS),
                                    read_table(spark, data_dir, PREDICTIONS))


def account_velocity(spark: SparkSession, data_dir: str, ventana_dias: int = 30,
                     factor: float = 3.0, minimo: int = 5) -> DataFrame:
    """Daily activity of every account against its trailing baseline."""
    return rk.account_velocity(ledger_now(spark, data_dir), ventana_dias, factor, minimo)


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.report_reconciliation(read_table(spark, data_dir, REPORTS),
                                    ledger_now(spark, data_dir),
                                    read_table(spark, data_dir, CUSTOMERS))


_SEARCH_COLS = 'event_id, cliente_id, cuenta_id, monto, moneda, estado, "timestamp", hash_evento'

SMALLEST_EVENT_DETAIL_SQL = f"""
WITH {CURRENT_LEDGER_CTE}
SELECT l.*, c.nombre, c.kyc_status, a.tipo_cuenta, a.saldo
FROM current_ledger l
LEFT JOIN clientes c ON l.cliente_id = c.cliente_id
LEFT JOIN cuentas a ON l.cuenta_id = a.cuenta_id
WHERE l.event_id = (SELECT min(event_id) FROM transacciones_procesadas)
"""

SMALLEST_ACCOUNT_PROFILE_SQL = """
SELECT a.cuenta_id, a.tipo_cuenta, a.saldo, c.nombre, c.kyc_status
FROM cuentas a LEFT JOIN clientes c ON a.cliente_id = c.cliente_id
WHERE a.cuenta_id = (SELECT min(cuenta_id) FROM cuentas)
"""

_ACCOUNT_STATS_SELECT = """
  coalesce(count(l.event_id), 0) AS total_transacciones,
  coalesce(sum(l.monto), 0) AS monto_total,
  coalesce(avg(l.monto), 0) AS monto_promedio,
  coalesce(max(l.monto), 0) AS monto_maximo,
  count(*) FILTER (WHERE l.estado = 'APPROVED') AS aprobadas,
  count(*) FILTER (WHERE l.estado = 'REJECTED') AS rechazadas,
  count(*) FILTER (WHERE l.estado = 'REVERSED') AS revertidas,
  min(l."timestamp") AS primera_transaccion,
  max(l."timestamp") AS ultima_transaccion"""

SMALLEST_ACCOUNT_STATS_SQL = f"""
WITH {CURRENT_LEDGER_CTE}
SELECT a.cuenta_id, {_ACCOUNT_STATS_SELECT}
FROM cuentas a LEFT JOIN current_ledger l ON l.cuenta_id = a.cuenta_id
WHERE a.cuenta_id = (SELECT min(cuenta_id) FROM cuentas)
GROUP BY a.cuenta_id
"""

ACCOUNT_DASHBOARD_SQL = f"""
WITH {CURRENT_LEDGER_CTE}
SELECT a.cuenta_id, any_value(a.tipo_cuenta) AS tipo_cuenta, any_value(a.saldo) AS saldo,
  any_value(c.nombre) AS nombre, any_value(c.kyc_status) AS kyc_status, {_ACCOUNT_STATS_SELECT}
FROM cuentas a LEFT JOIN clientes c ON a.cliente_id = c.cliente_id
LEFT JOIN current_ledger l ON l.cuenta_id = a.cuenta_id
GROUP BY a.cuenta_id
"""

NEWEST_TRANSACTIONS_PAGE_SQL = f"""
WITH {CURRENT_LEDGER_CTE}
SELECT {_SEARCH_COLS} FROM current_ledger
ORDER BY "timestamp" DESC, event_id LIMIT 50
"""

LATEST_MONTH_TRANSACTIONS_SQL = f"""
WITH {CURRENT_LEDGER_CTE}, {LATEST_MONTH_CTE}
SELECT {_SEARCH_COLS} FROM current_ledger, latest_month m
WHERE "timestamp" >= m.lo AND "timestamp" < m.hi
ORDER BY "timestamp", event_id
"""

MODEL_SUMMARY_SQL = """
SELECT count(*) AS total_evaluadas, sum(prediccion_binaria) AS total_alertas,
  round(100 * sum(prediccion_binaria)::DECIMAL(20,0) / nullif(count(*), 0), 2)::DECIMAL(5,2)
    AS tasa_alerta_pct,
  round(100 * (count(*) FILTER (WHERE prediccion_binaria = 0 AND probabilidad_sospechosa > 0.3))
    ::DECIMAL(20,0) / nullif(count(*), 0), 2)::DECIMAL(5,2) AS tasa_falso_positivo_pct,
  min(timestamp_prediccion) AS primera_prediccion, max(timestamp_prediccion) AS ultima_prediccion
FROM predicciones_modelo
"""

DAILY_PREDICTIONS_SQL = """
SELECT CAST(timestamp_prediccion AS DATE) AS fecha, sum(prediccion_binaria) AS sospechosas,
  sum(1 - prediccion_binaria) AS legitimas, count(*) AS total
FROM predicciones_modelo GROUP BY 1 ORDER BY 1 DESC LIMIT 30
"""

RISK_BANDS_SQL = """
SELECT CASE WHEN probabilidad_sospechosa >= 0.9 THEN '90-100% (Crítico)'
            WHEN probabilidad_sospechosa >= 0.7 THEN '70-90%  (Alto)'
            WHEN probabilidad_sospechosa >= 0.5 THEN '50-70%  (Medio)'
            ELSE '0-50%   (Bajo)' END AS rango_riesgo,
  count(*) AS cantidad,
  round(avg(probabilidad_sospechosa::DECIMAL(20,12)) * 100, 1)::DECIMAL(4,1) AS prob_promedio_pct
FROM predicciones_modelo WHERE prediccion_binaria = 1 GROUP BY 1 ORDER BY 3 DESC
"""

MONTHLY_TREND_SQL = """
SELECT strftime(timestamp_prediccion, '%Y-%m') AS mes, count(*) AS total_evaluadas,
  sum(prediccion_binaria) AS alertas,
  round(100 * sum(prediccion_binaria)::DECIMAL(20,0) / count(*), 2)::DECIMAL(5,2)
    AS tasa_alerta_pct
FROM predicciones_modelo GROUP BY 1 ORDER BY 1 DESC
"""

TOP_PREDICTIONS_SQL = """
SELECT id, transaction_id, probabilidad_sospechosa, prediccion_binaria, timestamp_prediccion
FROM predicciones_modelo ORDER BY probabilidad_sospechosa DESC, id LIMIT 50
"""

_NEWEST_REPORT = """(SELECT reporte_id FROM reportes_regulatorios
  ORDER BY fecha_generacion DESC, reporte_id DESC LIMIT 1)"""

NEWEST_REPORT_LOOKUP_SQL = f"""
SELECT * FROM reportes_regulatorios WHERE reporte_id = {_NEWEST_REPORT}
"""

NEWEST_REPORT_STATUS_SQL = f"""
SELECT reporte_id, periodo, hash_integridad AS hash_almacenado,
  CASE WHEN hash_integridad IS NOT NULL AND length(hash_integridad) = 64
       THEN 'ÍNTEGRO ✓' ELSE 'COMPROMETIDO ✗' END AS estado
FROM reportes_regulatorios WHERE reporte_id = {_NEWEST_REPORT}
"""

RECENT_REPORTS_SQL = """
SELECT reporte_id, periodo, total_transacciones, total_monto_clp, total_alertas,
  hash_integridad, fecha_generacion,
  CASE WHEN hash_integridad IS NOT NULL AND length(hash_integridad) = 64
       THEN 'ÍNTEGRO' ELSE 'COMPROMETIDO' END AS estado_integridad
FROM reportes_regulatorios ORDER BY fecha_generacion DESC, reporte_id DESC LIMIT 12
"""

INTEGRITY_PANEL_SQL = """
SELECT reporte_id, periodo, fecha_generacion, hash_integridad,
  CASE WHEN hash_integridad IS NOT NULL AND length(hash_integridad) = 64
       THEN 'OK ✓' ELSE 'ALERTA ✗' END AS estado
FROM reportes_regulatorios ORDER BY fecha_generacion DESC, reporte_id DESC LIMIT 12
"""

REPORT_RECONCILIATION_SQL = f"""
WITH {CURRENT_LEDGER_CTE},
stats AS (SELECT strftime("timestamp", '%Y-%m') AS periodo, count(*) AS n, sum(monto) AS m
          FROM current_ledger GROUP BY 1),
alerts AS (
  SELECT strftime(l."timestamp", '%Y-%m') AS periodo, count(*) AS a
  FROM current_ledger l LEFT JOIN clientes c ON l.cliente_id = c.cliente_id
  WHERE l.monto >= 10000000 OR c.kyc_status = 'BLOCKED'
     OR (l.estado = 'REJECTED' AND l.monto >= 1000000)
  GROUP BY 1)
SELECT r.reporte_id, r.periodo, r.total_transacciones,
  coalesce(s.n, 0) AS transacciones_ledger, r.total_monto_clp,
  coalesce(s.m, 0) AS monto_ledger, r.total_alertas, coalesce(a.a, 0) AS alertas_ledger,
  coalesce(r.total_transacciones = coalesce(s.n, 0) AND r.total_monto_clp = coalesce(s.m, 0)
           AND r.total_alertas = coalesce(a.a, 0), false) AS cuadra
FROM reportes_regulatorios r LEFT JOIN stats s ON r.periodo = s.periodo
LEFT JOIN alerts a ON r.periodo = a.periodo
"""

CUSTOMER_RISK_PROFILE_SQL = f"""
WITH {CURRENT_LEDGER_CTE},
activity AS (SELECT cliente_id, count(*) AS n, sum(monto) AS m FROM current_ledger
             GROUP BY cliente_id),
alerts AS (
  SELECT l.cliente_id,
    count(*) FILTER (WHERE l.monto >= 10000000) AS a1,
    count(*) FILTER (WHERE l.monto < 10000000 AND c.kyc_status = 'BLOCKED') AS a2,
    count(*) FILTER (WHERE l.monto < 10000000 AND c.kyc_status IS DISTINCT FROM 'BLOCKED'
                     AND l.estado = 'REJECTED' AND l.monto >= 1000000) AS a3
  FROM current_ledger l LEFT JOIN clientes c ON l.cliente_id = c.cliente_id
  GROUP BY l.cliente_id),
latest AS (SELECT transaction_id, prediccion_binaria, probabilidad_sospechosa
  FROM predicciones_modelo QUALIFY row_number() OVER (PARTITION BY transaction_id
    ORDER BY timestamp_prediccion DESC, id DESC) = 1),
scores AS (SELECT l.cliente_id, count(*) AS e, sum(p.prediccion_binaria) AS s,
                  max(p.probabilidad_sospechosa) AS pm
  FROM latest p JOIN current_ledger l ON p.transaction_id = l.event_id GROUP BY l.cliente_id)
SELECT c.cliente_id, c.kyc_status, coalesce(a.n, 0) AS transacciones,
  coalesce(a.m, 0) AS monto_total, coalesce(al.a1, 0) AS n_umbral_cmf,
  coalesce(al.a2, 0) AS n_cliente_bloqueado, coalesce(al.a3, 0) AS n_rechazo_alto_monto,
  coalesce(s.e, 0) AS evaluadas, coalesce(s.s, 0) AS sospechosas, s.pm AS prob_maxima
FROM clientes c LEFT JOIN activity a ON a.cliente_id = c.cliente_id
LEFT JOIN alerts al ON al.cliente_id = c.cliente_id
LEFT JOIN scores s ON s.cliente_id = c.cliente_id
"""

PREDICTION_DRIFT_SQL = """
WITH c AS (SELECT strftime(timestamp_prediccion, '%Y-%m') AS mes,
                  least(floor(probabilidad_sospechosa * 10), 9)::INT AS bin,
                  count(*) AS n, sum(probabilidad_sospechosa) AS s
           FROM predicciones_modelo GROUP BY 1, 2),
m AS (SELECT mes, sum(n) AS total, sum(s) / sum(n) AS prob_media FROM c GROUP BY mes),
g AS (SELECT m.mes, m.total, m.prob_media, b.bin FROM m, range(10) b(bin)),
sh AS (SELECT g.*, greatest(coalesce(c.n, 0) / g.total, 1e-6) AS share
       FROM g LEFT JOIN c ON c.mes = g.mes AND c.bin = g.bin),
base AS (SELECT bin, share AS base FROM sh WHERE mes = (SELECT min(mes) FROM m))
SELECT sh.mes, any_value(sh.total) AS total_evaluadas, any_value(sh.prob_media) AS prob_media,
       sum((sh.share - base.base) * ln(sh.share / base.base)) AS psi
FROM sh JOIN base ON sh.bin = base.bin GROUP BY sh.mes ORDER BY sh.mes
"""

ACCOUNT_VELOCITY_SQL = f"""
WITH {CURRENT_LEDGER_CTE},
daily AS (SELECT cuenta_id, CAST("timestamp" AS DATE) AS fecha, count(*) AS transacciones,
                 sum(monto) AS monto_total
          FROM current_ledger WHERE cuenta_id IS NOT NULL GROUP BY 1, 2),
b AS (SELECT *, coalesce(sum(transacciones) OVER (PARTITION BY cuenta_id ORDER BY fecha
        RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) / 30.0
        AS media_diaria_previa FROM daily)
SELECT cuenta_id, fecha, transacciones, monto_total, media_diaria_previa,
  CASE WHEN media_diaria_previa > 0 THEN transacciones / media_diaria_previa END AS razon,
  transacciones >= 5 AND coalesce(transacciones / nullif(media_diaria_previa, 0) >= 3, true)
    AS rafaga
FROM b
"""

LEDGER_SUBTOTALS_SQL = f"""
WITH {CURRENT_LEDGER_CTE},
keyed AS (SELECT strftime(c."timestamp", '%Y-%m') AS periodo, c.moneda, c.estado, a.tipo_cuenta,
                 c.monto, c.cliente_id
          FROM current_ledger c LEFT JOIN cuentas a ON a.cuenta_id = c.cuenta_id)
SELECT concat_ws(',', CASE WHEN grouping(periodo) = 0 THEN 'periodo' END,
    CASE WHEN grouping(moneda) = 0 THEN 'moneda' END, CASE WHEN grouping(estado) = 0 THEN 'estado' END,
    CASE WHEN grouping(tipo_cuenta) = 0 THEN 'tipo_cuenta' END) AS dimensiones,
  periodo, moneda, estado, tipo_cuenta, count(*) AS n_transacciones, sum(monto) AS monto_total,
  count(DISTINCT cliente_id) AS n_clientes
FROM keyed GROUP BY CUBE (periodo, moneda, estado, tipo_cuenta)
"""
