"""Golden values on a ten-transaction seed fixture built in the test.

Names, national IDs and e-mail addresses are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from txaudit.functions.seals import ledger_seal
from txaudit.operators import alerts as al
from txaudit.operators import lookups as lk
from txaudit.operators import reports as rp
from txaudit.operators import statistics as st
from txaudit.operators.ledger import current_ledger

LEDGER_DDL = ("event_id string, cliente_id string, cuenta_id string, monto decimal(18,2), "
              "moneda string, estado string, timestamp timestamp_ntz, hash_evento string, "
              "procesado_en timestamp_ntz")

SEED = [("EVT-00001", "CLI-001", 150000, "CLP", "APPROVED"),
        ("EVT-00002", "CLI-002", 85000, "CLP", "APPROVED"),
        ("EVT-00003", "CLI-003", 11500000, "CLP", "REJECTED"),
        ("EVT-00004", "CLI-004", 500000, "USD", "REJECTED"),
        ("EVT-00005", "CLI-005", 320000, "CLP", "APPROVED"),
        ("EVT-00006", "CLI-001", 2800000, "CLP", "REVERSED"),
        ("EVT-00007", "CLI-002", 45000, "CLP", "APPROVED"),
        ("EVT-00008", "CLI-003", 9200000, "USD", "REJECTED"),
        ("EVT-00009", "CLI-005", 780000, "CLP", "APPROVED"),
        ("EVT-00010", "CLI-001", 125000, "CLP", "APPROVED")]
ACCOUNT = {"CLI-001": "CTA-001234", "CLI-002": "CTA-001235", "CLI-003": "CTA-001236",
           "CLI-004": "CTA-001237", "CLI-005": "CTA-001238"}


@pytest.fixture(scope="module")
def ledger(spark):
    rows = []
    for i, (e, c, m, cur, s) in enumerate(SEED):
        ts = dt.datetime(2024, 5, 10, 9, 0, 0) + dt.timedelta(hours=i)
        rows.append((e, c, ACCOUNT[c], Decimal(m), cur, s, ts, "x" * 64, dt.datetime(2024, 6, 1)))
    return spark.createDataFrame(rows, LEDGER_DDL)


@pytest.fixture(scope="module")
def clientes(spark):
    kyc = {"CLI-001": "VERIFIED", "CLI-002": "VERIFIED", "CLI-003": "PENDING",
           "CLI-004": "BLOCKED", "CLI-005": "VERIFIED"}
    return spark.createDataFrame(
        [(c, f"Persona {c}", None, None, k, dt.datetime(2020, 1, 1)) for c, k in kyc.items()],
        "cliente_id string, nombre string, rut string, email string, kyc_status string, "
        "fecha_registro timestamp_ntz")


@pytest.fixture(scope="module")
def cuentas(spark):
    tipo = {"CLI-001": "corriente", "CLI-002": "vista", "CLI-003": "corriente",
            "CLI-004": "ahorro", "CLI-005": "corriente"}
    return spark.createDataFrame(
        [(ACCOUNT[c], c, t, Decimal(1000), dt.datetime(2020, 1, 1)) for c, t in tipo.items()],
        "cuenta_id string, cliente_id string, tipo_cuenta string, saldo decimal(18,2), "
        "fecha_apertura timestamp_ntz")


def test_period_stats(ledger):
    r = st.period_stats(current_ledger(ledger), 2024, 5).first()
    assert r["total_transacciones"] == 10
    assert r["total_monto"] == Decimal("25505000.00")
    assert r["monto_promedio"] == 2550500.0
    assert (r["aprobadas"], r["rechazadas"], r["revertidas"]) == (6, 3, 1)
    assert (r["en_usd"], r["sobre_umbral_cmf"]) == (2, 1)


def test_empty_month_gives_one_row_of_zeros(ledger):
    r = st.period_stats(current_ledger(ledger), 2023, 12).collect()
    assert len(r) == 1 and r[0]["total_transacciones"] == 0
    assert r[0]["total_monto"] == 0 and r[0]["monto_promedio"] == 0.0


def test_period_alerts_order_and_types(ledger, clientes):
    rows = al.period_alerts(current_ledger(ledger), clientes, 2024, 5).collect()
    assert [(r["event_id"], r["tipo_alerta"]) for r in rows] == [
        ("EVT-00003", "UMBRAL_CMF"), ("EVT-00008", "RECHAZO_ALTO_MONTO"),
        ("EVT-00004", "CLIENTE_BLOQUEADO")]
    top = al.top_alerts(current_ledger(ledger), clientes, 2).collect()
    assert [r["event_id"] for r in top] == ["EVT-00003", "EVT-00008"]


def test_alert_thresholds_are_inclusive(spark, clientes):
    rows = [("A", "CLI-001", Decimal("9999999.99"), "REJECTED"),
            ("B", "CLI-001", Decimal("10000000.00"), "APPROVED"),
            ("C", "CLI-001", Decimal("999999.99"), "REJECTED"),
            ("D", "CLI-001", Decimal("1000000.00"), "REJECTED"),
            ("E", None, Decimal("5"), "APPROVED"),
            ("F", "CLI-999", Decimal("5"), "APPROVED")]
    df = spark.createDataFrame(
        [(e, c, "CTA", m, "CLP", s, dt.datetime(2024, 5, 1), None, dt.datetime(2024, 6, 1))
         for e, c, m, s in rows], LEDGER_DDL)
    got = {r["event_id"]: r["tipo_alerta"] for r in al.classify_alerts(df, clientes).collect()}
    assert got == {"A": "RECHAZO_ALTO_MONTO", "B": "UMBRAL_CMF", "D": "RECHAZO_ALTO_MONTO"}


def test_account_stats(ledger, cuentas):
    r = lk.account_stats(ledger, cuentas, "CTA-001234").first()
    assert r["total_transacciones"] == 3 and r["monto_total"] == Decimal("3075000.00")
    assert r["monto_promedio"] == 1025000.0 and r["monto_maximo"] == Decimal("2800000.00")
    assert (r["aprobadas"], r["rechazadas"], r["revertidas"]) == (2, 0, 1)
    assert lk.account_stats(ledger, cuentas, "CTA-NONE").count() == 0


def test_idle_account_has_zeros(spark, ledger, cuentas):
    extra = spark.createDataFrame([("CTA-IDLE", "CLI-001", "vista", Decimal(0),
                                    dt.datetime(2020, 1, 1))], cuentas.schema)
    r = lk.account_stats(ledger, cuentas.unionByName(extra), "CTA-IDLE").first()
    assert r["total_transacciones"] == 0 and r["monto_total"] == 0
    assert r["primera_transaccion"] is None


def test_report_hash_length_rule(spark):
    reports = spark.createDataFrame(
        [(f"RPT-{i}", "2024-05", 1, Decimal(1), 0, "a" * n, dt.datetime(2024, 6, i + 1), None)
         for i, n in enumerate([32, 64, 63])],
        "reporte_id string, periodo string, total_transacciones bigint, "
        "total_monto_clp decimal(20,2), total_alertas bigint, hash_integridad string, "
        "fecha_generacion timestamp_ntz, contenido_json string")
    got = {r["reporte_id"]: r["estado"] for r in rp.integrity_panel(reports).collect()}
    assert got == {"RPT-0": "ALERTA ✗", "RPT-1": "OK ✓", "RPT-2": "ALERTA ✗"}
    assert rp.report_status(reports, "RPT-0").first()["estado"] == "COMPROMETIDO ✗"
    assert rp.report_status(reports, "nope").count() == 0
    with pytest.raises(ValueError):
        rp.recent_reports(reports, 51)


def test_seal_vectors(spark):
    rows = [("CLI-003", "CTA-001236", "REJECTED", "EVT-00003", "CLP", Decimal("11500000"),
             dt.datetime(2025, 6, 10, 14, 32, 1),
             "eb04f2d6dbf2bdcfd7d4783fe7b0fa88164ac3b388ee7c6e7e0f50de085b70be"),
            ("CLI-0000000042", "CTA-0000000077", "REJECTED",
             "e7a1c0de-0000-4000-8000-000000000001", "CLP", Decimal("11500000"),
             dt.datetime(2024, 5, 10, 14, 32, 1),
             "0afc9d9b52229846fc2f4112d274c0b447b591e822dc045a68e6112ff500afe5")]
    df = spark.createDataFrame(rows, "c string, a string, s string, e string, m string, "
                                     "n decimal(18,2), t timestamp_ntz, want string")
    got = df.select(ledger_seal(*[F.col(x) for x in "casemnt"]).alias("h"), "want").collect()
    assert all(r["h"] == r["want"] for r in got)
