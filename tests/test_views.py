"""The dashboard's views and the report check, by name."""

from __future__ import annotations

import os

from txaudit.plans import serving, views
from txaudit.sources.tables import PREDICTIONS, REPORTS, read_table, table_path


def test_views_equal_their_jobs(spark, sf01):
    views.register_views(spark, sf01)
    jobs = {"vista_resumen_modelo": serving.model_summary(spark, sf01),
            "vista_distribucion_diaria": serving.daily_predictions(spark, sf01, 100_000),
            "vista_alertas_por_rango": serving.risk_bands(spark, sf01),
            "vista_tendencia_mensual": serving.monthly_trend(spark, sf01),
            "vista_integridad_reportes": serving.integrity_panel(spark, sf01)
            .withColumnRenamed("estado", "estado_integridad")}
    for name, want in jobs.items():
        got = spark.table(name)
        assert got.columns == want.columns
        assert [str(r) for r in got.collect()] == [str(r) for r in want.collect()]


def test_a_view_shows_rows_added_later(spark, sf001, scratch):
    for name in (PREDICTIONS, REPORTS):
        read_table(spark, sf001, name).write.parquet(table_path(scratch, name))
    views.register_views(spark, scratch)
    before = spark.table("vista_resumen_modelo").first()["total_evaluadas"]
    read_table(spark, sf001, PREDICTIONS).limit(3).write.mode("append").parquet(
        table_path(scratch, PREDICTIONS))
    assert spark.table("vista_resumen_modelo").first()["total_evaluadas"] == before + 3


def test_cells_and_report_check(spark, odd_dir):
    cells = views.dashboard_views(spark, odd_dir)
    assert cells.count() == cells.select("vista", "fila", "columna").distinct().count()
    checked = views.report_check_function(spark, odd_dir).collect()
    reports = read_table(spark, odd_dir, REPORTS)
    assert len(checked) == reports.count()
    one = checked[0]
    assert spark.sql(f"SELECT * FROM verificar_reporte('{one['reporte_id']}')").collect() == [one]
    assert spark.sql("SELECT * FROM verificar_reporte('none')").count() == 0
    assert spark.sql("SELECT * FROM verificar_reporte(NULL)").count() == 0
    assert serving.report_status(spark, odd_dir, one["reporte_id"]).collect() == [one]
