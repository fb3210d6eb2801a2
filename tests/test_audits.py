"""Access and integrity audits on small tables built in the test (catalog
names, roles, people and identifiers are made up for the test)."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from txaudit.operators import access as ac
from txaudit.operators import integrity as ig

COLS = "table_catalog string, table_schema string, table_name string, column_name string, " \
       "data_type string, ordinal_position int"


def test_sensitive_columns_first_keyword(spark):
    cols = spark.createDataFrame([
        ("c1", "auditoria", "t", "cuenta_id", "text", 1),
        ("c1", "auditoria", "t", "ruta_archivo", "text", 2),
        ("c1", "auditoria", "t", "EMAIL_ALTERNO", "text", 3),
        ("c1", "auditoria", "t", "fecha", "date", 4),
        ("c1", "pg_catalog", "t", "nombre", "text", 1)], COLS)
    got = {r["column_name"]: r["motivo"] for r in ac.sensitive_columns(cols).collect()}
    assert got == {"cuenta_id": "cuenta", "ruta_archivo": "rut", "EMAIL_ALTERNO": "email"}


def test_privilege_policy(spark):
    policy = spark.createDataFrame([
        ("lector", "SELECT", True), ("lector", "DELETE", False),
        ("escritor", "SELECT", True), ("escritor", "INSERT", True),
        ("ausente", "SELECT", True)], "role string, privilege_type string, required boolean")
    cols = spark.createDataFrame([("c1", "s", "t", "x", "text", 1),
                                  ("c2", "s", "t", "x", "text", 1)], COLS)
    roles = spark.createDataFrame([("c1", "lector"), ("c1", "escritor"), ("c2", "escritor")],
                                  "table_catalog string, rolname string")
    grants = spark.createDataFrame([
        ("c1", "lector", "s", "t", "DELETE"), ("c1", "lector", "s", "t", "DELETE"),
        ("c1", "escritor", "s", "t", "SELECT"), ("c1", "ausente", "s", "t", "SELECT"),
        ("c2", "otro", "s", "t", "SELECT")],
        "table_catalog string, grantee string, table_schema string, table_name string, "
        "privilege_type string")
    privs = ac.role_privileges(policy, roles, grants, cols)
    got = {(r["table_catalog"], r["rol"]): (r["existe"], list(r["privilegios"]))
           for r in privs.collect()}
    assert got[("c1", "lector")] == (True, ["DELETE"])
    assert got[("c1", "ausente")] == (False, ["SELECT"])
    assert got[("c2", "escritor")] == (True, [])
    assert len(got) == 6
    v = {(r["table_catalog"], r["rol"], r["privilegio"]): r["tipo"]
         for r in ac.privilege_violations(policy, privs).collect()}
    assert v == {("c1", "lector", "DELETE"): "ALERTA", ("c1", "lector", "SELECT"): "ADVERTENCIA",
                 ("c1", "escritor", "INSERT"): "ADVERTENCIA"}
    s = ac.audit_summary(ac.sensitive_columns(cols), ac.privilege_violations(policy, privs),
                         privs).first()
    assert (s["alertas"], s["advertencias"], s["roles_verificados"], s["roles_presentes"]) == \
        (1, 2, 6, 3)
    assert s["aprobado"] is False


def test_mask_pii_keeps_rows_and_shape(spark):
    rows = [("CLI-1", "Ana  Pérez 2", "12.345.678-5", "ana@ejemplo.cl", "VERIFIED",
             dt.datetime(2020, 1, 1)),
            ("CLI-2", "JOSÉ Díaz", None, None, "PENDING", dt.datetime(2020, 1, 2))]
    df = spark.createDataFrame(rows, "cliente_id string, nombre string, rut string, "
                                     "email string, kyc_status string, fecha_registro timestamp_ntz")
    out = {r["cliente_id"]: r for r in ig.mask_pii(df, "sal").collect()}
    assert out["CLI-1"]["nombre"] == "Xxx  Xxxxx n"
    assert out["CLI-2"]["nombre"] == "XXXX́ Xxxx"
    assert out["CLI-1"]["rut"] == hashlib.sha256(b"sal12.345.678-5").hexdigest()
    assert out["CLI-2"]["rut"] is None and out["CLI-2"]["email"] is None


def test_immutability_diff(spark):
    ddl = ("event_id string, cliente_id string, cuenta_id string, monto decimal(18,2), "
           "moneda string, estado string, timestamp timestamp_ntz, hash_evento string, "
           "procesado_en timestamp_ntz")
    t = dt.datetime(2024, 1, 1)
    before = spark.createDataFrame([
        ("E1", None, "A", Decimal(1), "CLP", "APPROVED", t, None, t),
        ("E2", "C", "A", Decimal(2), "CLP", "APPROVED", t, "h", t),
        ("E3", "C", "A", Decimal(3), "CLP", "APPROVED", t, "h", t),
        ("E3", "C", "A", Decimal(3), "CLP", "APPROVED", t, "h", t)], ddl)
    after = spark.createDataFrame([
        ("E1", None, "A", Decimal(1), "CLP", "APPROVED", t, None, t),
        ("E2", "C", "A", Decimal(2), "CLP", "REVERSED", t, "h", t),
        ("E4", "C", "A", Decimal(4), "CLP", "APPROVED", t, "h", t)], ddl)
    got = {r["event_id"]: (r["cambio"], r["estado_despues"])
           for r in ig.immutability_diff(before, after).collect()}
    assert got == {"E2": ("ACTUALIZADA", "REVERSED"), "E3": ("ELIMINADA", None)}


def test_constraint_rules(spark):
    df = spark.createDataFrame([
        (1, "T1", -0.5, 2, dt.datetime(2024, 1, 1)), (2, "T2", None, 1, dt.datetime(2024, 1, 1))],
        "id bigint, transaction_id string, probabilidad_sospechosa double, "
        "prediccion_binaria int, timestamp_prediccion timestamp_ntz")
    got = sorted((r["clave"], r["regla"], r["valor"])
                 for r in ig.table_violations(df, "predicciones_modelo").collect())
    assert got == [("1", "prediccion_binaria_check", "2"),
                   ("1", "probabilidad_sospechosa_check", "-0.5"),
                   ("2", "probabilidad_sospechosa_not_null", None)]
