"""The dashboard's views and the report check, by name, for SQL users.

All are stated in SQL over the tables' paths, so that each use reads the tables
as they are then. They last as long as the session.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txaudit.functions.jsontext import naive_iso
from txaudit.sources.tables import PREDICTIONS, REPORTS, read_table, table_path

_RATE = """CAST(round(try_divide(CAST({part} AS DECIMAL(20,0)) * 100,
    CAST(count(*) AS DECIMAL(20,0))), 2) AS DECIMAL(5,2))"""
_ALERT_RATE = _RATE.format(part="sum(prediccion_binaria)")

# Each view's key column (None: a single row) and query.
VIEWS = {
    "vista_resumen_modelo": (None, f"""
SELECT count(*) AS total_evaluadas, sum(prediccion_binaria) AS total_alertas,
  {_ALERT_RATE} AS tasa_alerta_pct,
  {_RATE.format(part="count_if(prediccion_binaria = 0 AND probabilidad_sospechosa > 0.3D)")}
    AS tasa_falso_positivo_pct,
  min(timestamp_prediccion) AS primera_prediccion, max(timestamp_prediccion) AS ultima_prediccion
FROM {{predictions}}"""),
    "vista_distribucion_diaria": ("fecha", """
SELECT fecha, alertas AS sospechosas, total - alertas AS legitimas, total
FROM (SELECT to_date(timestamp_prediccion) AS fecha, count_if(prediccion_binaria = 1) AS alertas,
        count(*) AS total
      FROM {predictions} GROUP BY ALL)
ORDER BY fecha DESC"""),
    "vista_alertas_por_rango": ("rango_riesgo", """
SELECT CASE WHEN probabilidad_sospechosa >= 0.9D THEN '90-100% (Crítico)'
            WHEN probabilidad_sospechosa >= 0.7D THEN '70-90%  (Alto)'
            WHEN probabilidad_sospechosa >= 0.5D THEN '50-70%  (Medio)'
            ELSE '0-50%   (Bajo)' END AS rango_riesgo,
  count(*) AS cantidad,
  CAST(round(avg(CAST(probabilidad_sospechosa AS DECIMAL(20,12))) * 100, 1) AS DECIMAL(4,1))
    AS prob_promedio_pct
FROM {predictions} WHERE prediccion_binaria = 1 GROUP BY 1 ORDER BY 3 DESC"""),
    "vista_tendencia_mensual": ("mes", f"""
SELECT date_format(timestamp_prediccion, 'yyyy-MM') AS mes, count(*) AS total_evaluadas,
  sum(prediccion_binaria) AS alertas, {_ALERT_RATE} AS tasa_alerta_pct
FROM {{predictions}} GROUP BY 1 ORDER BY 1 DESC"""),
    "vista_integridad_reportes": ("reporte_id", """
SELECT reporte_id, periodo, fecha_generacion, hash_integridad,
  CASE WHEN length(hash_integridad) = 64 THEN 'OK ✓' ELSE 'ALERTA ✗' END AS estado_integridad
FROM {reports} ORDER BY fecha_generacion DESC, reporte_id DESC LIMIT 12"""),
}

REPORT_CHECK = """
CREATE OR REPLACE TEMPORARY FUNCTION verificar_reporte(id STRING)
RETURNS TABLE (reporte_id STRING, periodo STRING, hash_almacenado STRING, estado STRING)
RETURN SELECT r.reporte_id, r.periodo, r.hash_integridad,
  CASE WHEN length(r.hash_integridad) = 64 THEN 'ÍNTEGRO ✓' ELSE 'COMPROMETIDO ✗' END
FROM {reports} r WHERE r.reporte_id = verificar_reporte.id"""


def _tables(data_dir: str) -> dict[str, str]:
    def by_path(name: str) -> str:
        return f"parquet.`{table_path(data_dir, name).replace('`', '``')}`"

    return {"predictions": by_path(PREDICTIONS), "reports": by_path(REPORTS)}


def register_views(spark: SparkSession, data_dir: str) -> None:
    """The five dashboard views as temporary views."""
    for name, (_, query) in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query.format(**_tables(data_dir))}")


def register_report_check(spark: SparkSession, data_dir: str) -> None:
    """The table function ``verificar_reporte(id)``: a stored report's status."""
    spark.sql(REPORT_CHECK.format(**_tables(data_dir)))


def _cells(view: DataFrame, name: str, key: str | None) -> DataFrame:
    """One row per row and column of a view, but for its key."""
    def text(column: str, kind: str):
        c = F.col(column)
        return naive_iso(c) if kind.startswith("timestamp") else c.cast("string")

    cells = F.array(*[F.struct(F.lit(c).alias("columna"), text(c, kind).alias("valor"))
                      for c, kind in view.dtypes if c != key])
    row = F.lit("") if key is None else F.col(key).cast("string")
    return (view.select(F.lit(name).alias("vista"), row.alias("fila"), F.explode(cells).alias("_c"))
            .select("vista", "fila", "_c.columna", "_c.valor"))


def dashboard_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the dashboard's views and read them back, cell by cell."""
    register_views(spark, data_dir)
    return reduce(DataFrame.unionByName,
                  [_cells(spark.table(name), name, key) for name, (key, _) in VIEWS.items()])


def report_check_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``verificar_reporte`` and call it for every stored report."""
    register_report_check(spark, data_dir)
    ids = read_table(spark, data_dir, REPORTS).select("reporte_id").distinct()
    return spark.sql("SELECT f.* FROM {ids} i, LATERAL verificar_reporte(i.reporte_id) f", ids=ids)
