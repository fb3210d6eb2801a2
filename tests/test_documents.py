"""Report documents: a built report verifies as intact, an edited one as
altered; canonical text keeps tokens as written; export rewrites only the
exported months."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from txaudit.functions.canonical_json import canonical_text
from txaudit.operators import documents as dc
from txaudit.operators.ledger import current_ledger
from txaudit.sources.tables import CUSTOMERS, LEDGER, REPORTS, read_table

AS_OF = dt.datetime(2024, 7, 1, 8, 30, 15)


def test_canonical_text_sorts_keys_and_keeps_tokens():
    doc = '{"b": 1.50, "a": {"z": "\\u00e9", "y": [3, 1e5]}, "hash_integridad": "x"}'
    assert canonical_text(doc, "hash_integridad") == '{"a": {"y": [3, 1e5], "z": "\\u00e9"}, "b": 1.50}'
    assert canonical_text("[1, 2]") is None
    assert canonical_text('{"a": 1') is None
    assert canonical_text(None) is None


@pytest.mark.parametrize("bad", [
    '{"a": --1}', '{"a": 01}', '{"a": 1.}', '{"a": +1}', '{"a": 1e}', '{"a": "\\x"}', '{"a": "\\u12"}',
    '{"a": "\n"}', '{"a" 1}', '{"a": 1,}', '{,}', '{"a": [1,]}', '{"a": [1}}', '{"a": 1} 2', '{} {}',
    '{"a": 1]', "{a: 1}", '{"a": tru}', '{"a": 1 2}', "", "  ", "null", '"text"', '{"a": }', '{"a"}', "}"])
def test_malformed_documents_are_no_objects(bad):
    assert canonical_text(bad) is None


def test_canonical_text_equals_sorted_json():
    for value in ({}, {"b": [], "a": {}}, {"é": [1, [2, {"z": None, "y": True}]], "a\"b": "\\"},
                  {"n": [0, -1, 2.5, 1e300], "k": {"b": {"d": 1, "c": [{}]}, "a": "x, y: z"}}):
        for text in (json.dumps(value), json.dumps(value, indent=2) + "\n"):
            assert canonical_text(text) == json.dumps(value, sort_keys=True)


def test_deep_nesting():
    deep = '{"a": ' + "[" * 50_000 + "]" * 50_000 + "}"
    assert canonical_text(deep) == deep
    assert canonical_text('{"a": ' * 3000 + "1" + "}" * 2999) is None


def test_built_reports_verify_and_edits_are_caught(spark, sf01):
    current = current_ledger(read_table(spark, sf01, LEDGER))
    sealed = dc.report_seal(dc.report_build(current, read_table(spark, sf01, CUSTOMERS), AS_OF))
    stored = dc.stored_rows(sealed, AS_OF).cache()
    rows = stored.collect()
    assert rows and all(r["reporte_id"].endswith("-083015") for r in rows)
    for r in rows:
        doc = json.loads(r["contenido_json"])
        assert doc["hash_integridad"] == r["hash_integridad"]
        assert doc["total_alertas_regulatorias"] == len(doc["alertas_regulatorias"])
        montos = [Decimal(str(a["monto"])) for a in doc["alertas_regulatorias"]]
        assert montos == sorted(montos, reverse=True)
    verdicts = {r["verificacion"] for r in dc.report_verify(stored).collect()}
    assert verdicts == {dc.INTEGRO}
    edited = stored.withColumn("contenido_json",
                               F.regexp_replace("contenido_json", '"aprobadas": ', '"aprobadas": 1'))
    assert {r["verificacion"] for r in dc.report_verify(edited).collect()} == {dc.ALTERADO}
    empty = stored.withColumn("contenido_json", F.lit(None).cast("string"))
    assert {r["verificacion"] for r in dc.report_verify(empty).collect()} == {dc.SIN_CONTENIDO}


def test_requested_empty_month_gets_zero_report(spark, sf01):
    current = current_ledger(read_table(spark, sf01, LEDGER))
    built = dc.report_build(current, read_table(spark, sf01, CUSTOMERS), AS_OF,
                            months=["1999-01"]).first()
    assert built["estadisticas"]["total_transacciones"] == 0
    assert built["alertas_regulatorias"] == [] and built["total_alertas_regulatorias"] == 0


def test_new_reports_are_stored_once(spark, sf01):
    current = current_ledger(read_table(spark, sf01, LEDGER))
    sealed = dc.report_seal(dc.report_build(current, read_table(spark, sf01, CUSTOMERS), AS_OF))
    first = dc.new_reports(sealed, read_table(spark, sf01, REPORTS), AS_OF).cache()
    assert first.count() > 0
    again = dc.new_reports(sealed, read_table(spark, sf01, REPORTS).unionByName(first), AS_OF)
    assert again.count() == 0


def test_export_rewrites_only_exported_months(spark, sf01, scratch):
    reports = read_table(spark, sf01, REPORTS)
    path = os.path.join(scratch, "export")
    first = dc.export_documents(reports, path)
    chosen = dc.current_documents(reports)
    assert sorted(map(tuple, first.collect())) == sorted(
        map(tuple, chosen.select("periodo", "reporte_id", "contenido_json").collect()))
    one_month = reports.filter(F.col("periodo") == "2024-06").withColumn(
        "contenido_json", F.lit('{"reporte_id": "nuevo"}')).withColumn(
        "fecha_generacion", F.lit("2030-01-01 00:00:00").cast("timestamp_ntz"))
    second = dc.export_documents(one_month, path)
    assert [(r["periodo"], r["contenido_json"]) for r in second.collect()] == [
        ("2024-06", '{"reporte_id": "nuevo"}')]
    on_disk = {r["periodo"]: r["value"].rstrip("\n") for r in
               spark.read.option("wholetext", "true").text(path)
               .select(F.col("periodo").cast("string").alias("periodo"), "value").collect()}
    before = {r["periodo"]: r["contenido_json"] for r in first.collect()}
    assert set(on_disk) == set(before)
    assert on_disk["2024-06"] == '{"reporte_id": "nuevo"}'
    assert all(on_disk[p] == v for p, v in before.items() if p != "2024-06")


def test_built_reports_agree_with_statistics_and_alerts(spark, sf01):
    from txaudit.operators import alerts as al
    from txaudit.operators import statistics as st
    current = current_ledger(read_table(spark, sf01, LEDGER)).cache()
    clientes = read_table(spark, sf01, CUSTOMERS)
    built = {r["periodo"]: r for r in dc.report_build(current, clientes, AS_OF).collect()}
    stats = {r["periodo"]: r for r in st.all_period_stats(current).collect()}
    assert set(built) == set(stats)
    for p, r in built.items():
        e = r["estadisticas"]
        assert e["total_transacciones"] == stats[p]["total_transacciones"]
        assert e["total_monto_clp"] == stats[p]["total_monto"]
        assert float(e["monto_promedio"]) == pytest.approx(stats[p]["monto_promedio"], abs=0.006)
        y, m = (int(x) for x in p.split("-"))
        want = [(a["event_id"], a["tipo_alerta"])
                for a in al.period_alerts(current, clientes, y, m).collect()]
        assert [(a["event_id"], a["tipo_alerta"]) for a in r["alertas_regulatorias"]] == want
        assert r["total_alertas_regulatorias"] == len(want)
