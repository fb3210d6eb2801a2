"""Account and transaction lookups for serving.

A lookup that finds nothing returns an empty DataFrame, not an error.
Stored values are returned unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txaudit.operators.alerts import check_limit
from txaudit.operators.ledger import current_ledger, current_ledger_where, in_month, ntz

SEARCH_COLUMNS = ["event_id", "cliente_id", "cuenta_id", "monto", "moneda", "estado",
                  "timestamp", "hash_evento"]
ACCOUNT_STATS_COLUMNS = ["total_transacciones", "monto_total", "monto_promedio",
                         "monto_maximo", "aprobadas", "rechazadas", "revertidas",
                         "primera_transaccion", "ultima_transaccion"]


def _customer_names(clientes: DataFrame) -> DataFrame:
    return clientes.select(F.col("cliente_id").alias("_cid"), "nombre", "kyc_status")


def transaction_detail(ledger: DataFrame, clientes: DataFrame, cuentas: DataFrame,
                       event_id: str) -> DataFrame:
    """One current-ledger transaction with its customer's name and KYC status
    and its account's type and balance; the key filter reaches the scan."""
    tx = current_ledger(ledger.filter(F.col("event_id") == F.lit(event_id)))
    cust = _customer_names(clientes)
    acct = cuentas.select(F.col("cuenta_id").alias("_aid"), "tipo_cuenta", "saldo")
    return (tx.join(cust, tx["cliente_id"] == cust["_cid"], "left")
            .join(acct, tx["cuenta_id"] == acct["_aid"], "left")
            .select(*tx.columns, "nombre", "kyc_status", "tipo_cuenta", "saldo"))


def account_profiles(cuentas: DataFrame, clientes: DataFrame) -> DataFrame:
    """Type and balance of every account with its owner's name and KYC status."""
    cust = _customer_names(clientes)
    return (cuentas.join(cust, cuentas["cliente_id"] == cust["_cid"], "left")
            .select("cuenta_id", "tipo_cuenta", "saldo", "nombre", "kyc_status"))


def account_profile(cuentas: DataFrame, clientes: DataFrame, account_id: str) -> DataFrame:
    """``account_profiles`` of one account (zero rows when unknown)."""
    return account_profiles(cuentas.filter(F.col("cuenta_id") == F.lit(account_id)), clientes)


def _account_aggregates() -> list:
    estado = F.col("estado")
    return [
        F.count(F.lit(1)).alias("total_transacciones"),
        F.sum("monto").alias("monto_total"),
        F.avg("monto").cast("double").alias("monto_promedio"),
        F.max("monto").alias("monto_maximo"),
        F.count_if(estado == "APPROVED").alias("aprobadas"),
        F.count_if(estado == "REJECTED").alias("rechazadas"),
        F.count_if(estado == "REVERSED").alias("revertidas"),
        F.min("timestamp").alias("primera_transaccion"),
        F.max("timestamp").alias("ultima_transaccion"),
    ]


def _fill_idle(df: DataFrame) -> DataFrame:
    """Idle accounts: zero counts and amounts, null times."""
    return df.select(
        F.col("cuenta_id"),
        *[c for c in df.columns if c != "cuenta_id" and c not in ACCOUNT_STATS_COLUMNS],
        F.coalesce("total_transacciones", F.lit(0).cast("bigint")).alias("total_transacciones"),
        F.coalesce("monto_total", F.lit(0).cast("decimal(28,2)")).alias("monto_total"),
        F.coalesce("monto_promedio", F.lit(0.0)).alias("monto_promedio"),
        F.coalesce("monto_maximo", F.lit(0).cast("decimal(18,2)")).alias("monto_maximo"),
        F.coalesce("aprobadas", F.lit(0).cast("bigint")).alias("aprobadas"),
        F.coalesce("rechazadas", F.lit(0).cast("bigint")).alias("rechazadas"),
        F.coalesce("revertidas", F.lit(0).cast("bigint")).alias("revertidas"),
        "primera_transaccion", "ultima_transaccion")


def account_stats(ledger: DataFrame, cuentas: DataFrame, account_id: str) -> DataFrame:
    """Transaction statistics of one account over the current ledger; zero
    rows when the account is not in ``cuentas``."""
    acct = cuentas.filter(F.col("cuenta_id") == F.lit(account_id)).select("cuenta_id").distinct()
    tx = current_ledger_where(ledger, F.col("cuenta_id") == F.lit(account_id))
    stats = tx.groupBy("cuenta_id").agg(*_account_aggregates())
    return _fill_idle(acct.join(stats, "cuenta_id", "left"))


def account_dashboard(ledger: DataFrame, cuentas: DataFrame, clientes: DataFrame) -> DataFrame:
    """Profile and statistics of every account in one table.  The ledger is
    aggregated per account first (partial aggregation absorbs a hot
    account), so the join to accounts sees one row per account."""
    stats = current_ledger(ledger).groupBy("cuenta_id").agg(*_account_aggregates())
    profiles = account_profiles(cuentas, clientes)
    return _fill_idle(profiles.join(stats, "cuenta_id", "left"))


def _date_start(value) -> str:
    return (value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))).isoformat()


def transaction_search(ledger: DataFrame, cuenta_id: str | None = None,
                       estado: str | None = None, fecha_desde=None, fecha_hasta=None,
                       limite: int = 50, offset: int = 0) -> DataFrame:
    """A page of current-ledger transactions, newest first.

    Null or empty filters are ignored; ``estado`` is upper-cased; both dates
    are inclusive.  ``orderBy().offset().limit()`` plans a top-k that never
    sorts the whole ledger.
    """
    check_limit(limite, 1, 500)
    if isinstance(offset, bool) or not isinstance(offset, int) or offset < 0:
        raise ValueError(f"offset must be a non-negative integer, got {offset!r}")
    preds = []
    if cuenta_id:
        preds.append(F.col("cuenta_id") == F.lit(cuenta_id))
    if estado:
        preds.append(F.col("estado") == F.lit(estado.upper()))
    if fecha_desde:
        preds.append(F.col("timestamp") >= ntz(_date_start(fecha_desde) + " 00:00:00"))
    if fecha_hasta:
        day_after = (dt.date.fromisoformat(_date_start(fecha_hasta)) + dt.timedelta(days=1))
        preds.append(F.col("timestamp") < ntz(day_after.isoformat() + " 00:00:00"))
    if preds:
        pred = preds[0]
        for p in preds[1:]:
            pred = pred & p
        rows = current_ledger_where(ledger, pred)
    else:
        rows = current_ledger(ledger)
    return (rows.select(*SEARCH_COLUMNS)
            .orderBy(F.col("timestamp").desc(), F.col("event_id").asc())
            .offset(offset).limit(limite))


def period_transactions(ledger: DataFrame, year: int, month: int) -> DataFrame:
    """All current-ledger transactions of one month, oldest first."""
    rows = current_ledger_where(ledger, in_month(F.col("timestamp"), year, month))
    return (rows.select(*SEARCH_COLUMNS)
            .orderBy(F.col("timestamp").asc(), F.col("event_id").asc()))
