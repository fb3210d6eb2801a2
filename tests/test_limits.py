"""Rules that must hold for many categories and roles, odd scores and texts,
and for jobs that run twice."""

import datetime as dt

from txaudit.operators import access, documents, features, ledger
from txaudit.plans import reporting


def test_one_hot_of_many_categories(spark):
    rows = spark.range(10_001).selectExpr(
        "string(id) AS event_id", "concat('M', id) AS moneda", "'OK' AS kyc_status",
        "string(null) AS tipo_cuenta")
    categories = features.fit_categories(rows)
    assert len(categories["moneda"]) == 10_001
    got = features.one_hot(rows.limit(2), categories)
    assert got.count() == 2 * 10_002
    assert got.where("valor = 1").count() == 4


def test_role_privileges_of_many_roles(spark):
    policy = spark.range(10_001).selectExpr("concat('r', id) AS role")
    roles = spark.createDataFrame([("c", "r7")], "table_catalog string, rolname string")
    grants = spark.createDataFrame([("c", "r7", "SELECT")],
                                   "table_catalog string, grantee string, privilege_type string")
    got = access.role_privileges(policy, roles, grants, roles.select("table_catalog"))
    assert got.count() == 10_001
    assert got.where("existe").first()["privilegios"] == ["SELECT"]


def test_export_keeps_line_breaks(spark, scratch):
    texts = {"2024-01": '{"a":\n 1}\n\n', "2024-02": "{}"}
    rows = [(f"RPT-{m}-000000", m, 1, 1, "h", dt.datetime(2024, 3, 1), t) for m, t in texts.items()]
    reports = spark.createDataFrame(rows, "reporte_id string, periodo string, total_alertas long,"
                                          " total_transacciones long, hash_integridad string,"
                                          " fecha_generacion timestamp_ntz, contenido_json string")
    got = documents.export_documents(reports, scratch + "/export").collect()
    assert {r["periodo"]: r["contenido_json"] for r in got} == texts


def test_reports_are_stored_once(spark, sf001, scratch):
    first = reporting.regulatory_report(spark, sf001, out_dir=scratch)
    assert first.count() > 0
    assert reporting.regulatory_report(spark, sf001, out_dir=scratch).count() == 0
    stored = spark.read.parquet(scratch + "/reportes_regulatorios")
    assert stored.count() == stored.select("reporte_id").distinct().count() == first.count()


def test_current_ledger_sorts_once(spark, sf001):
    rows = ledger.current_ledger(spark.read.parquet(sf001 + "/transacciones_procesadas.parquet"))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("Sort [") <= 1
