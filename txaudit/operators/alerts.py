"""Rule-based regulatory alerts.

Each current-ledger event gets the first rule that holds, in this order:

1. ``monto >= umbral`` (the regulator's reporting threshold): ``UMBRAL_CMF``;
2. the customer's KYC status is exactly ``BLOCKED``: ``CLIENTE_BLOQUEADO``;
3. ``estado`` is exactly ``REJECTED`` and ``monto >= alto_monto``:
   ``RECHAZO_ALTO_MONTO``.

Events matching no rule raise nothing.  Thresholds apply to ``monto`` in
whatever currency it is stated.

Only rule 2 needs the customer table, and only its blocked customers.  So
the ledger is joined to that (usually small) set, alerts are
classified, and only the alerted rows are joined to all customers to carry
their ``kyc_status``; the full ledger never meets the full customer table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txaudit.operators.ledger import in_month, period_of

DEFAULT_UMBRAL = 10_000_000
DEFAULT_ALTO_MONTO = 1_000_000

UMBRAL_CMF = "UMBRAL_CMF"
CLIENTE_BLOQUEADO = "CLIENTE_BLOQUEADO"
RECHAZO_ALTO_MONTO = "RECHAZO_ALTO_MONTO"

ALERT_COLUMNS = ["event_id", "cliente_id", "monto", "moneda", "estado", "timestamp",
                 "kyc_status", "tipo_alerta"]


def alert_rule(monto: Column, blocked: Column, estado: Column,
               umbral=DEFAULT_UMBRAL, alto_monto=DEFAULT_ALTO_MONTO) -> Column:
    """The first matching alert type, or null."""
    return (F.when(monto >= F.lit(umbral), F.lit(UMBRAL_CMF))
            .when(blocked, F.lit(CLIENTE_BLOQUEADO))
            .when((estado == "REJECTED") & (monto >= F.lit(alto_monto)),
                  F.lit(RECHAZO_ALTO_MONTO)))


def blocked_customers(clientes: DataFrame) -> DataFrame:
    return (clientes.filter(F.col("kyc_status") == "BLOCKED")
            .select("cliente_id", F.lit(True).alias("_bloqueado")))


def with_kyc(rows: DataFrame, clientes: DataFrame) -> DataFrame:
    """``rows`` plus the customer's ``kyc_status`` (null for null or unknown
    customers); the customer table's key is unique, so no row multiplies."""
    kyc = clientes.select(F.col("cliente_id").alias("_cid"), "kyc_status")
    return (rows.join(kyc, rows["cliente_id"] == kyc["_cid"], "left").drop("_cid"))


def classify_alerts(rows: DataFrame, clientes: DataFrame, umbral=DEFAULT_UMBRAL,
                    alto_monto=DEFAULT_ALTO_MONTO, carry_kyc: bool = True) -> DataFrame:
    """Alerted ``rows`` with ``tipo_alerta`` (and ``kyc_status`` unless
    ``carry_kyc`` is false) added."""
    blocked = blocked_customers(clientes)
    flagged = rows.join(blocked, "cliente_id", "left")
    rule = alert_rule(F.col("monto"), F.coalesce(F.col("_bloqueado"), F.lit(False)),
                      F.col("estado"), umbral, alto_monto)
    alerted = (flagged.withColumn("tipo_alerta", rule)
               .filter(F.col("tipo_alerta").isNotNull()).drop("_bloqueado"))
    return with_kyc(alerted, clientes) if carry_kyc else alerted


def period_alerts(current: DataFrame, clientes: DataFrame, year: int, month: int,
                  umbral=DEFAULT_UMBRAL, alto_monto=DEFAULT_ALTO_MONTO) -> DataFrame:
    """Alerts of one calendar month, largest amount first, then ``event_id``."""
    rows = current.filter(in_month(F.col("timestamp"), year, month))
    return (classify_alerts(rows, clientes, umbral, alto_monto)
            .select(*ALERT_COLUMNS)
            .orderBy(F.col("monto").desc(), F.col("event_id").asc()))


def check_limit(value: int, low: int, high: int, name: str = "limite") -> int:
    if isinstance(value, bool) or not isinstance(value, int) or not low <= value <= high:
        raise ValueError(f"{name} must be an integer from {low} to {high}, got {value!r}")
    return value


def top_alerts(current: DataFrame, clientes: DataFrame, limite: int = 50,
               umbral=DEFAULT_UMBRAL, alto_monto=DEFAULT_ALTO_MONTO) -> DataFrame:
    """The ``limite`` (1 to 200) largest alerted events over all time, with
    their account.  ``orderBy().limit()`` plans a per-partition top-k."""
    check_limit(limite, 1, 200)
    cols = ALERT_COLUMNS[:2] + ["cuenta_id"] + ALERT_COLUMNS[2:]
    return (classify_alerts(current, clientes, umbral, alto_monto).select(*cols)
            .orderBy(F.col("monto").desc(), F.col("event_id").asc()).limit(limite))


def alert_counts_by_period(current: DataFrame, clientes: DataFrame,
                           umbral=DEFAULT_UMBRAL, alto_monto=DEFAULT_ALTO_MONTO) -> DataFrame:
    """Count, total and largest alerted amount per month and alert type."""
    alerts = classify_alerts(current, clientes, umbral, alto_monto, carry_kyc=False)
    return (alerts.groupBy(period_of(F.col("timestamp")).alias("periodo"), "tipo_alerta")
            .agg(F.count(F.lit(1)).alias("cantidad"),
                 F.sum("monto").alias("monto_total"),
                 F.max("monto").alias("monto_maximo")))


def customer_alert_summary(current: DataFrame, clientes: DataFrame,
                           umbral=DEFAULT_UMBRAL, alto_monto=DEFAULT_ALTO_MONTO) -> DataFrame:
    """Alerts per customer over all time, by type, with KYC status.

    The aggregate combines on the map side first, so a customer holding a
    large share of all events costs one partial row per task, not a hot
    partition.  Alerts without customer form one row with a null key.
    """
    alerts = classify_alerts(current, clientes, umbral, alto_monto, carry_kyc=False)
    tipo = F.col("tipo_alerta")
    per_customer = (alerts.groupBy("cliente_id")
            .agg(F.count_if(tipo == UMBRAL_CMF).alias("n_umbral_cmf"),
                 F.count_if(tipo == CLIENTE_BLOQUEADO).alias("n_cliente_bloqueado"),
                 F.count_if(tipo == RECHAZO_ALTO_MONTO).alias("n_rechazo_alto_monto"),
                 F.count(F.lit(1)).alias("total_alertas"),
                 F.sum("monto").alias("monto_alertas"),
                 F.max("timestamp").alias("ultima_alerta")))
    return (with_kyc(per_customer, clientes)
            .select("cliente_id", "kyc_status", "n_umbral_cmf", "n_cliente_bloqueado",
                    "n_rechazo_alto_monto", "total_alertas", "monto_alertas", "ultima_alerta"))
