"""Integrity and access audit jobs.

Jobs that keep their findings write them as tables in a fresh folder under
the session's shared checkpoint folder (or ``out_dir``) and return the
summary read back from storage.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txaudit.operators import access as ac
from txaudit.operators import integrity as ig
from txaudit.operators import leaks, linkage, merkle, seals
from txaudit.plans.common import ledger_now
from txaudit.session import work_dir
from txaudit.sources.tables import (ACCOUNTS, CATALOG_COLUMNS, CATALOG_ROLES, CUSTOMERS, FEED,
                                    GRANTS, LEDGER, LEDGER_SNAPSHOT, PREDICTIONS, REPORTS,
                                    ROLE_POLICY, read_table, spread)

RELATIONAL = [CUSTOMERS, ACCOUNTS, LEDGER, REPORTS, PREDICTIONS]


def _relational(spark, data_dir) -> dict[str, DataFrame]:
    return {t: read_table(spark, data_dir, t) for t in RELATIONAL}


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ig.constraint_violations(_relational(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return ig.duplicate_keys(_relational(spark, data_dir))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return ig.orphan_keys(_relational(spark, data_dir))


def linked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of customers who share a national ID, an e-mail address or an account."""
    return linkage.linked_customers(read_table(spark, data_dir, CUSTOMERS),
                                    read_table(spark, data_dir, LEDGER))


def immutability_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return ig.immutability_diff(read_table(spark, data_dir, LEDGER_SNAPSHOT),
                                read_table(spark, data_dir, LEDGER))


def ledger_integrity_audit(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Scorecard of all integrity controls; the detailed findings of each
    control are written as tables next to the scorecard."""
    out = out_dir or work_dir(spark, "ledger_integrity_audit")
    tables = _relational(spark, data_dir)
    findings = {
        "violaciones": ig.constraint_violations(tables),
        "duplicados": ig.duplicate_keys(tables),
        "huerfanos": ig.orphan_keys(tables),
        "sellos": seals.ledger_seal_verify(ledger_now(spark, data_dir))
        .filter(F.col("sello") != "VALIDO"),
    }
    for name, df in findings.items():
        df.write.mode("overwrite").parquet(os.path.join(out, name))
    stored = {k: spark.read.parquet(os.path.join(out, k)) for k in findings}
    card = ig.integrity_scorecard(tables, stored["violaciones"], stored["duplicados"],
                                  stored["huerfanos"], stored["sellos"])
    card.write.mode("overwrite").parquet(os.path.join(out, "scorecard"))
    return spark.read.parquet(os.path.join(out, "scorecard"))


def mask_pii(spark: SparkSession, data_dir: str, sal: str = "txaudit",
             out_dir: str | None = None) -> DataFrame:
    """Write the masked customer table and return it read back."""
    path = os.path.join(out_dir or work_dir(spark, "mask_pii"), "clientes_enmascarados")
    ig.mask_pii(read_table(spark, data_dir, CUSTOMERS), sal).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ledger_anonymize(spark: SparkSession, data_dir: str, clave: str | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Write a copy of the current ledger without customer identities and return
    it read back. Without ``clave`` a random key is used once and forgotten."""
    path = os.path.join(out_dir or work_dir(spark, "ledger_anonymize"), "libro_anonimo")
    ig.anonymize_ledger(ledger_now(spark, data_dir),
                        secrets.token_hex() if clave is None else clave).write.parquet(path)
    return spark.read.parquet(path)


def seal_merkle_root(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one digest per month over the current ledger's seals, for later
    comparison, and return them read back."""
    path = os.path.join(out_dir or work_dir(spark, "seal_merkle_root"), "raices")
    merkle.monthly_seal_roots(ledger_now(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def _catalog(spark, data_dir):
    return (read_table(spark, data_dir, ROLE_POLICY), read_table(spark, data_dir, CATALOG_ROLES),
            read_table(spark, data_dir, GRANTS), read_table(spark, data_dir, CATALOG_COLUMNS))


def sensitive_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where national IDs and e-mail addresses really stand, in all text columns."""
    tables = _relational(spark, data_dir)
    for name in (LEDGER_SNAPSHOT, FEED):
        tables[name] = read_table(spark, data_dir, name)
    return leaks.sensitive_values({n: spread(t) for n, t in tables.items()}, as_text=("value",))


def sensitive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ac.sensitive_columns(read_table(spark, data_dir, CATALOG_COLUMNS))


def role_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    return ac.role_privileges(*_catalog(spark, data_dir))


def privilege_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    policy, roles, grants, columns = _catalog(spark, data_dir)
    return ac.privilege_violations(policy, ac.role_privileges(policy, roles, grants, columns))


def direct_pii_check(spark: SparkSession, data_dir: str, table_catalog: str | None = None,
                     table_schema: str = "auditoria",
                     table_name: str = "predicciones_modelo") -> DataFrame:
    """Direct-identifier check of one table; the catalog defaults to the
    first catalog (in name order) of the inventory."""
    columns = read_table(spark, data_dir, CATALOG_COLUMNS)
    if table_catalog is None:
        table_catalog = columns.agg(F.min("table_catalog").alias("c")).first()["c"]
    return ac.direct_pii_check(columns, table_catalog, table_schema, table_name)


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    policy, roles, grants, columns = _catalog(spark, data_dir)
    privs = ac.role_privileges(policy, roles, grants, columns)
    return ac.audit_summary(ac.sensitive_columns(columns), ac.privilege_violations(policy, privs),
                            privs)


def security_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole access audit: finding tables and per-catalog verdicts are
    written; a missing or unreadable input raises instead of passing."""
    out = out_dir or work_dir(spark, "security_audit")
    policy, roles, grants, columns = _catalog(spark, data_dir)
    findings = {"columnas_sensibles": ac.sensitive_columns(columns),
                "privilegios_rol": ac.role_privileges(policy, roles, grants, columns)}
    for name, df in findings.items():
        df.write.mode("overwrite").parquet(os.path.join(out, name))
    sensitive = spark.read.parquet(os.path.join(out, "columnas_sensibles"))
    privs = spark.read.parquet(os.path.join(out, "privilegios_rol"))
    violations = ac.privilege_violations(policy, privs)
    violations.write.mode("overwrite").parquet(os.path.join(out, "violaciones"))
    violations = spark.read.parquet(os.path.join(out, "violaciones"))
    verdicts = ac.security_audit(columns, sensitive, violations, privs)
    verdicts.write.mode("overwrite").parquet(os.path.join(out, "veredictos"))
    return spark.read.parquet(os.path.join(out, "veredictos"))


CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'clientes' AS tabla, cliente_id AS clave, r.regla, r.valor FROM clientes,
  LATERAL (VALUES ('nombre_not_null', nombre IS NULL, NULL),
                  ('kyc_status_not_null', kyc_status IS NULL, NULL),
                  ('fecha_registro_not_null', fecha_registro IS NULL, NULL),
                  ('kyc_status_check', kyc_status NOT IN ('VERIFIED','PENDING','BLOCKED'),
                   kyc_status)) r(regla, roto, valor)
  WHERE r.roto
UNION ALL
SELECT 'cuentas', cuenta_id, r.regla, r.valor FROM cuentas,
  LATERAL (VALUES ('cliente_id_not_null', cliente_id IS NULL, NULL),
                  ('tipo_cuenta_not_null', tipo_cuenta IS NULL, NULL),
                  ('saldo_not_null', saldo IS NULL, NULL),
                  ('fecha_apertura_not_null', fecha_apertura IS NULL, NULL),
                  ('tipo_cuenta_check', tipo_cuenta NOT IN ('corriente','vista','ahorro'),
                   tipo_cuenta)) r(regla, roto, valor)
  WHERE r.roto
UNION ALL
SELECT 'transacciones_procesadas', event_id, r.regla, r.valor FROM transacciones_procesadas,
  LATERAL (VALUES ('monto_not_null', monto IS NULL, NULL),
                  ('moneda_not_null', moneda IS NULL, NULL),
                  ('estado_not_null', estado IS NULL, NULL),
                  ('timestamp_not_null', "timestamp" IS NULL, NULL),
                  ('hash_evento_not_null', hash_evento IS NULL, NULL),
                  ('procesado_en_not_null', procesado_en IS NULL, NULL),
                  ('monto_check', monto <= 0, CAST(monto AS VARCHAR)),
                  ('estado_check', estado NOT IN ('PENDING','APPROVED','REJECTED','REVERSED'),
                   estado)) r(regla, roto, valor)
  WHERE r.roto
UNION ALL
SELECT 'reportes_regulatorios', reporte_id, r.regla, NULL FROM reportes_regulatorios,
  LATERAL (VALUES ('periodo_not_null', periodo IS NULL),
                  ('total_transacciones_not_null', total_transacciones IS NULL),
                  ('total_monto_clp_not_null', total_monto_clp IS NULL),
                  ('total_alertas_not_null', total_alertas IS NULL),
                  ('hash_integridad_not_null', hash_integridad IS NULL),
                  ('fecha_generacion_not_null', fecha_generacion IS NULL)) r(regla, roto)
  WHERE r.roto
UNION ALL
SELECT 'predicciones_modelo', CAST(id AS VARCHAR), r.regla, r.valor FROM predicciones_modelo,
  LATERAL (VALUES ('id_not_null', id IS NULL, NULL),
                  ('transaction_id_not_null', transaction_id IS NULL, NULL),
                  ('probabilidad_sospechosa_not_null', probabilidad_sospechosa IS NULL, NULL),
                  ('prediccion_binaria_not_null', prediccion_binaria IS NULL, NULL),
                  ('timestamp_prediccion_not_null', timestamp_prediccion IS NULL, NULL),
                  ('probabilidad_sospechosa_check',
                   probabilidad_sospechosa NOT BETWEEN 0 AND 1,
                   CAST(probabilidad_sospechosa AS VARCHAR)),
                  ('prediccion_binaria_check', prediccion_binaria NOT IN (0, 1),
                   CAST(prediccion_binaria AS VARCHAR))) r(regla, roto, valor)
  WHERE r.roto
"""

DUPLICATE_KEYS_SQL = """
SELECT 'clientes' AS tabla, 'cliente_id' AS columna, cliente_id AS valor, count(*) AS repeticiones
  FROM clientes WHERE cliente_id IS NOT NULL GROUP BY cliente_id HAVING count(*) > 1
UNION ALL SELECT 'clientes', 'rut', rut, count(*) FROM clientes WHERE rut IS NOT NULL
  GROUP BY rut HAVING count(*) > 1
UNION ALL SELECT 'cuentas', 'cuenta_id', cuenta_id, count(*) FROM cuentas
  WHERE cuenta_id IS NOT NULL GROUP BY cuenta_id HAVING count(*) > 1
UNION ALL SELECT 'transacciones_procesadas', 'event_id', event_id, count(*)
  FROM transacciones_procesadas WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
UNION ALL SELECT 'reportes_regulatorios', 'reporte_id', reporte_id, count(*)
  FROM reportes_regulatorios WHERE reporte_id IS NOT NULL GROUP BY reporte_id HAVING count(*) > 1
UNION ALL SELECT 'predicciones_modelo', 'id', CAST(id AS VARCHAR), count(*)
  FROM predicciones_modelo WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

ORPHAN_KEYS_SQL = """
SELECT 'cuentas' AS tabla, 'cliente_id' AS columna, cliente_id AS valor, count(*) AS filas
  FROM cuentas WHERE cliente_id IS NOT NULL
  AND cliente_id NOT IN (SELECT cliente_id FROM clientes WHERE cliente_id IS NOT NULL)
  GROUP BY cliente_id
UNION ALL SELECT 'transacciones_procesadas', 'cliente_id', cliente_id, count(*)
  FROM transacciones_procesadas WHERE cliente_id IS NOT NULL
  AND cliente_id NOT IN (SELECT cliente_id FROM clientes WHERE cliente_id IS NOT NULL)
  GROUP BY cliente_id
UNION ALL SELECT 'transacciones_procesadas', 'cuenta_id', cuenta_id, count(*)
  FROM transacciones_procesadas WHERE cuenta_id IS NOT NULL
  AND cuenta_id NOT IN (SELECT cuenta_id FROM cuentas WHERE cuenta_id IS NOT NULL)
  GROUP BY cuenta_id
"""

IMMUTABILITY_DIFF_SQL = """
WITH b AS (SELECT DISTINCT * FROM transacciones_corte),
a AS (SELECT DISTINCT * FROM transacciones_procesadas),
changed AS (SELECT * FROM b WHERE NOT EXISTS (
  SELECT 1 FROM a WHERE a.event_id IS NOT DISTINCT FROM b.event_id
   AND a.cliente_id IS NOT DISTINCT FROM b.cliente_id
   AND a.cuenta_id IS NOT DISTINCT FROM b.cuenta_id AND a.monto IS NOT DISTINCT FROM b.monto
   AND a.moneda IS NOT DISTINCT FROM b.moneda AND a.estado IS NOT DISTINCT FROM b.estado
   AND a."timestamp" IS NOT DISTINCT FROM b."timestamp"
   AND a.hash_evento IS NOT DISTINCT FROM b.hash_evento
   AND a.procesado_en IS NOT DISTINCT FROM b.procesado_en)),
latest AS (SELECT event_id, monto, estado FROM transacciones_procesadas
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY procesado_en DESC NULLS LAST,
    estado DESC NULLS LAST, monto DESC NULLS LAST) = 1)
SELECT c.event_id, c.procesado_en,
  CASE WHEN l.event_id IS NOT NULL THEN 'ACTUALIZADA' ELSE 'ELIMINADA' END AS cambio,
  c.monto AS monto_antes, l.monto AS monto_despues, c.estado AS estado_antes,
  l.estado AS estado_despues
FROM changed c LEFT JOIN latest l ON c.event_id = l.event_id
"""

_SENSITIVE_CASE = "CASE " + " ".join(
    f"WHEN contains(lower(column_name), '{k}') THEN '{k}'" for k in ac.SENSITIVE_KEYWORDS) + " END"

SENSITIVE_COLUMNS_SQL = f"""
SELECT * FROM (SELECT table_catalog, table_schema, table_name, column_name, data_type,
  {_SENSITIVE_CASE} AS motivo
  FROM columnas_catalogo WHERE table_schema NOT IN ('pg_catalog', 'information_schema'))
WHERE motivo IS NOT NULL
"""

ROLE_PRIVILEGES_SQL = """
WITH cats AS (SELECT DISTINCT table_catalog FROM columnas_catalogo),
roles AS (SELECT DISTINCT role AS rol FROM politica_roles),
held AS (SELECT table_catalog, grantee AS rol, list_sort(list(DISTINCT privilege_type)) AS p
         FROM privilegios GROUP BY 1, 2)
SELECT c.table_catalog, r.rol,
  EXISTS (SELECT 1 FROM roles_catalogo x WHERE x.table_catalog = c.table_catalog
          AND x.rolname = r.rol) AS existe,
  coalesce(h.p, []::VARCHAR[]) AS privilegios
FROM cats c CROSS JOIN roles r
LEFT JOIN held h ON h.table_catalog = c.table_catalog AND h.rol = r.rol
"""

PRIVILEGE_VIOLATIONS_SQL = f"""
WITH rp AS ({ROLE_PRIVILEGES_SQL}),
pol AS (SELECT DISTINCT role, privilege_type, required FROM politica_roles)
SELECT rp.table_catalog, rp.rol, pol.privilege_type AS privilegio,
  CASE WHEN NOT pol.required THEN 'ALERTA' ELSE 'ADVERTENCIA' END AS tipo
FROM rp JOIN pol ON pol.role = rp.rol
WHERE rp.existe AND (
  (NOT pol.required AND list_contains(rp.privilegios, pol.privilege_type)) OR
  (pol.required AND NOT list_contains(rp.privilegios, pol.privilege_type)
   AND len(rp.privilegios) > 0))
"""

DIRECT_PII_CHECK_SQL = """
SELECT column_name, data_type, ordinal_position,
  (contains(lower(column_name), 'nombre') OR contains(lower(column_name), 'rut')
   OR contains(lower(column_name), 'email') OR contains(lower(column_name), 'telefono')
   OR contains(lower(column_name), 'direccion')) AS contiene_pii
FROM columnas_catalogo
WHERE table_catalog = (SELECT min(table_catalog) FROM columnas_catalogo)
  AND table_schema = 'auditoria' AND table_name = 'predicciones_modelo'
ORDER BY ordinal_position
"""

AUDIT_SUMMARY_SQL = f"""
WITH s AS ({SENSITIVE_COLUMNS_SQL}), v AS ({PRIVILEGE_VIOLATIONS_SQL}),
rp AS ({ROLE_PRIVILEGES_SQL})
SELECT (SELECT count(*) FROM s) AS columnas_sensibles,
  (SELECT count(*) FROM v WHERE tipo = 'ALERTA') AS alertas,
  (SELECT count(*) FROM v WHERE tipo = 'ADVERTENCIA') AS advertencias,
  (SELECT count(*) FROM rp) AS roles_verificados,
  (SELECT count(*) FROM rp WHERE existe) AS roles_presentes,
  (SELECT count(*) FROM v WHERE tipo = 'ALERTA') = 0 AS aprobado
"""

SECURITY_AUDIT_SQL = f"""
WITH s AS ({SENSITIVE_COLUMNS_SQL}), v AS ({PRIVILEGE_VIOLATIONS_SQL}),
rp AS ({ROLE_PRIVILEGES_SQL}),
pii AS (SELECT table_catalog, count(DISTINCT (table_schema, table_name)) AS n
  FROM columnas_catalogo WHERE contains(lower(column_name), 'nombre')
  OR contains(lower(column_name), 'rut') OR contains(lower(column_name), 'email')
  OR contains(lower(column_name), 'telefono') OR contains(lower(column_name), 'direccion')
  GROUP BY 1)
SELECT c.table_catalog,
  (SELECT count(*) FROM s WHERE s.table_catalog = c.table_catalog) AS columnas_sensibles,
  (SELECT count(*) FROM v WHERE v.table_catalog = c.table_catalog AND tipo = 'ALERTA') AS alertas,
  (SELECT count(*) FROM v WHERE v.table_catalog = c.table_catalog AND tipo = 'ADVERTENCIA')
    AS advertencias,
  (SELECT count(*) FROM rp WHERE rp.table_catalog = c.table_catalog AND existe)
    AS roles_presentes,
  coalesce((SELECT n FROM pii WHERE pii.table_catalog = c.table_catalog), 0) AS tablas_con_pii,
  (SELECT count(*) FROM v WHERE v.table_catalog = c.table_catalog AND tipo = 'ALERTA') = 0
    AS aprobado
FROM (SELECT DISTINCT table_catalog FROM columnas_catalogo) c
"""
