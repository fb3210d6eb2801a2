"""Jobs of the monthly regulatory statistics and alerts.

Each job takes the Spark session and the folder of the audit tables and
returns a DataFrame.  The monthly jobs default to the month of the latest
business time in the ledger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txaudit.operators import alerts as al
from txaudit.operators import sequences
from txaudit.operators import statistics as st
from txaudit.operators import structuring as sr
from txaudit.plans.common import (CURRENT_LEDGER_CTE, LATEST_MONTH_CTE, ledger_now,
                                  resolve_month)
from txaudit.operators.ledger import current_ledger_where, in_month
from txaudit.sources.tables import CUSTOMERS, LEDGER, PREDICTIONS, read_table


def month_ledger(spark: SparkSession, data_dir: str, year: int, month: int) -> DataFrame:
    """Current-ledger rows of one month, reducing only the loads of events
    that have a load in that month."""
    return current_ledger_where(read_table(spark, data_dir, LEDGER),
                                in_month(F.col("timestamp"), year, month))


def period_stats(spark: SparkSession, data_dir: str, year: int | None = None,
                 month: int | None = None, umbral=st.DEFAULT_UMBRAL) -> DataFrame:
    """Statistics of one calendar month of the current ledger."""
    year, month = resolve_month(spark, data_dir, year, month)
    return st.period_stats(month_ledger(spark, data_dir, year, month), year, month, umbral)


def all_period_stats(spark: SparkSession, data_dir: str, umbral=st.DEFAULT_UMBRAL) -> DataFrame:
    """Statistics of every month of the current ledger."""
    return st.all_period_stats(ledger_now(spark, data_dir), umbral)


def period_alerts(spark: SparkSession, data_dir: str, year: int | None = None,
                  month: int | None = None, umbral=al.DEFAULT_UMBRAL,
                  alto_monto=al.DEFAULT_ALTO_MONTO) -> DataFrame:
    """Regulatory alerts of one month, largest amount first."""
    year, month = resolve_month(spark, data_dir, year, month)
    return al.period_alerts(month_ledger(spark, data_dir, year, month),
                            read_table(spark, data_dir, CUSTOMERS),
                            year, month, umbral, alto_monto)


def structuring_alerts(spark: SparkSession, data_dir: str, umbral=al.DEFAULT_UMBRAL,
                       ventana: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Events that complete a large amount split into several transactions."""
    return sr.structuring_alerts(ledger_now(spark, data_dir), umbral, ventana)


def alert_prior_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the model last said about the customer before each alert."""
    current = ledger_now(spark, data_dir)
    alerts = al.classify_alerts(current, read_table(spark, data_dir, CUSTOMERS), carry_kyc=False)
    return sequences.prior_scores(alerts, current, read_table(spark, data_dir, PREDICTIONS))


def retried_rejections(spark: SparkSession, data_dir: str,
                       ventana: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Rejected payments whose customer had others approved soon after."""
    return sequences.retried_rejections(ledger_now(spark, data_dir), ventana)


def top_alerts(spark: SparkSession, data_dir: str, limite: int = 50,
               umbral=al.DEFAULT_UMBRAL, alto_monto=al.DEFAULT_ALTO_MONTO) -> DataFrame:
    """The largest alerted events over all time."""
    return al.top_alerts(ledger_now(spark, data_dir), read_table(spark, data_dir, CUSTOMERS),
                         limite, umbral, alto_monto)


def alert_counts_by_period(spark: SparkSession, data_dir: str, umbral=al.DEFAULT_UMBRAL,
                           alto_monto=al.DEFAULT_ALTO_MONTO) -> DataFrame:
    """Alert counts and amounts per month and type."""
    return al.alert_counts_by_period(ledger_now(spark, data_dir),
                                     read_table(spark, data_dir, CUSTOMERS), umbral, alto_monto)


def customer_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per customer over all time."""
    return al.customer_alert_summary(ledger_now(spark, data_dir),
                                     read_table(spark, data_dir, CUSTOMERS))


_ALERTS_CTE = """alerts AS (
  SELECT l.*, c.kyc_status,
    CASE WHEN l.monto >= 10000000 THEN 'UMBRAL_CMF'
         WHEN c.kyc_status = 'BLOCKED' THEN 'CLIENTE_BLOQUEADO'
         WHEN l.estado = 'REJECTED' AND l.monto >= 1000000 THEN 'RECHAZO_ALTO_MONTO'
    END AS tipo_alerta
  FROM current_ledger l LEFT JOIN clientes c ON l.cliente_id = c.cliente_id)"""

LATEST_MONTH_STATS_SQL = f"""
WITH {CURRENT_LEDGER_CTE}, {LATEST_MONTH_CTE}
SELECT strftime(m.lo, '%Y-%m') AS periodo,
  count(l.event_id) AS total_transacciones,
  coalesce(sum(l.monto), 0) AS total_monto,
  coalesce(avg(l.monto), 0) AS monto_promedio,
  count(*) FILTER (WHERE l.estado = 'APPROVED') AS aprobadas,
  count(*) FILTER (WHERE l.estado = 'REJECTED') AS rechazadas,
  count(*) FILTER (WHERE l.estado = 'REVERSED') AS revertidas,
  count(*) FILTER (WHERE l.moneda = 'USD') AS en_usd,
  count(*) FILTER (WHERE l.monto >= 10000000) AS sobre_umbral_cmf
FROM latest_month m LEFT JOIN current_ledger l
  ON l."timestamp" >= m.lo AND l."timestamp" < m.hi
GROUP BY m.lo
"""

MONTHLY_STATS_SQL = f"""
WITH {CURRENT_LEDGER_CTE}
SELECT strftime("timestamp", '%Y-%m') AS periodo,
  count(*) AS total_transacciones, sum(monto) AS total_monto, avg(monto) AS monto_promedio,
  count(*) FILTER (WHERE estado = 'APPROVED') AS aprobadas,
  count(*) FILTER (WHERE estado = 'REJECTED') AS rechazadas,
  count(*) FILTER (WHERE estado = 'REVERSED') AS revertidas,
  count(*) FILTER (WHERE moneda = 'USD') AS en_usd,
  count(*) FILTER (WHERE monto >= 10000000) AS sobre_umbral_cmf
FROM current_ledger GROUP BY 1
"""

LATEST_MONTH_ALERTS_SQL = f"""
WITH {CURRENT_LEDGER_CTE}, {LATEST_MONTH_CTE}, {_ALERTS_CTE}
SELECT event_id, cliente_id, monto, moneda, estado, "timestamp", kyc_status, tipo_alerta
FROM alerts, latest_month m
WHERE tipo_alerta IS NOT NULL AND "timestamp" >= m.lo AND "timestamp" < m.hi
ORDER BY monto DESC, event_id
"""

TOP_ALERTS_SQL = f"""
WITH {CURRENT_LEDGER_CTE}, {_ALERTS_CTE}
SELECT event_id, cliente_id, cuenta_id, monto, moneda, estado, "timestamp", kyc_status,
       tipo_alerta
FROM alerts WHERE tipo_alerta IS NOT NULL
ORDER BY monto DESC, event_id LIMIT 50
"""

ALERT_COUNTS_BY_PERIOD_SQL = f"""
WITH {CURRENT_LEDGER_CTE}, {_ALERTS_CTE}
SELECT strftime("timestamp", '%Y-%m') AS periodo, tipo_alerta, count(*) AS cantidad,
       sum(monto) AS monto_total, max(monto) AS monto_maximo
FROM alerts WHERE tipo_alerta IS NOT NULL GROUP BY 1, 2
"""

CUSTOMER_ALERT_SUMMARY_SQL = f"""
WITH {CURRENT_LEDGER_CTE}, {_ALERTS_CTE}
SELECT cliente_id, max(kyc_status) AS kyc_status,
  count(*) FILTER (WHERE tipo_alerta = 'UMBRAL_CMF') AS n_umbral_cmf,
  count(*) FILTER (WHERE tipo_alerta = 'CLIENTE_BLOQUEADO') AS n_cliente_bloqueado,
  count(*) FILTER (WHERE tipo_alerta = 'RECHAZO_ALTO_MONTO') AS n_rechazo_alto_monto,
  count(*) AS total_alertas, sum(monto) AS monto_alertas, max("timestamp") AS ultima_alerta
FROM alerts WHERE tipo_alerta IS NOT NULL GROUP BY cliente_id
"""

SPLIT_AMOUNTS_WITHIN_A_DAY_SQL = f"""
WITH {CURRENT_LEDGER_CTE}
SELECT event_id, cliente_id, "timestamp", monto, count(*) OVER w AS n_transacciones,
  sum(monto) OVER w AS monto_ventana, min("timestamp") OVER w AS inicio_ventana
FROM current_ledger WHERE cliente_id IS NOT NULL AND monto > 0 AND monto < 10000000
WINDOW w AS (PARTITION BY cliente_id ORDER BY "timestamp"
  RANGE BETWEEN INTERVAL 86399999999 MICROSECONDS PRECEDING AND CURRENT ROW)
QUALIFY sum(monto) OVER w >= 10000000
"""

LAST_SCORE_BEFORE_ALERTS_SQL = f"""
WITH {CURRENT_LEDGER_CTE}, {_ALERTS_CTE},
scores AS (
  SELECT c.cliente_id, p.transaction_id, p.probabilidad_sospechosa, p.prediccion_binaria,
         p.timestamp_prediccion, p.id
  FROM predicciones_modelo p JOIN current_ledger c ON c.event_id = p.transaction_id)
SELECT a.event_id, a.cliente_id, a."timestamp", a.tipo_alerta, s.transaction_id,
       s.probabilidad_sospechosa, s.prediccion_binaria, s.timestamp_prediccion
FROM alerts a LEFT JOIN scores s
  ON s.cliente_id = a.cliente_id AND s.timestamp_prediccion < a."timestamp"
WHERE a.tipo_alerta IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a.event_id
  ORDER BY s.timestamp_prediccion DESC NULLS LAST, s.id DESC) = 1
"""

APPROVED_WITHIN_AN_HOUR_SQL = f"""
WITH {CURRENT_LEDGER_CTE}
SELECT r.event_id, r.cliente_id, r."timestamp", r.monto, count(*) AS n_aprobadas,
  sum(a.monto) AS monto_aprobado,
  arg_min(a.event_id, struct_pack(t := a."timestamp", e := a.event_id)) AS siguiente_event_id,
  (epoch_us(min(a."timestamp")) - epoch_us(r."timestamp")) // 1000000 AS espera_s
FROM current_ledger r JOIN current_ledger a ON a.cliente_id = r.cliente_id
  AND a."timestamp" > r."timestamp" AND a."timestamp" <= r."timestamp" + INTERVAL 1 HOUR
WHERE r.estado = 'REJECTED' AND a.estado = 'APPROVED'
GROUP BY r.event_id, r.cliente_id, r."timestamp", r.monto
"""
