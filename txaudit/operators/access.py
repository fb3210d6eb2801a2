"""Access audit of database catalogs: personal-data columns and role grants.

The column inventory, roles, grants and policy of any number of catalogs are
DataFrames, so one job audits all catalogs at once.  Only column names are
read, never values.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Keywords of sensitive column names, in match order: the first one contained
# in the lower-cased name is the reason reported.
SENSITIVE_KEYWORDS = ["nombre", "rut", "email", "correo", "telefono", "direccion", "cuenta",
                      "cuenta_id", "cliente_id", "monto", "saldo", "password", "contrasena",
                      "token", "kyc", "dni", "pasaporte"]
# Keywords of direct personal identifiers.
DIRECT_PII_KEYWORDS = ["nombre", "rut", "email", "telefono", "direccion"]
SYSTEM_SCHEMAS = ["pg_catalog", "information_schema"]

ALERTA = "ALERTA"
ADVERTENCIA = "ADVERTENCIA"


def first_keyword(name: Column, keywords: list[str]) -> Column:
    """The first keyword (in list order) that the lower-cased name contains."""
    low = F.lower(name)
    out = None
    for kw in keywords:
        out = (F.when(low.contains(kw), F.lit(kw)) if out is None
               else out.when(low.contains(kw), F.lit(kw)))
    return out


def sensitive_columns(columns: DataFrame, keywords: list[str] | None = None) -> DataFrame:
    """Columns outside the system schemas whose names suggest personal or
    financial data, with the first matching keyword as ``motivo``.  The
    keyword list is a fixed expression, so the scan stays a narrow map."""
    kws = SENSITIVE_KEYWORDS if keywords is None else keywords
    flagged = (columns.filter(~F.col("table_schema").isin(SYSTEM_SCHEMAS))
               .withColumn("motivo", first_keyword(F.col("column_name"), kws)))
    return (flagged.filter(F.col("motivo").isNotNull())
            .select("table_catalog", "table_schema", "table_name", "column_name",
                    "data_type", "motivo"))


def policy_roles(policy: DataFrame) -> list[str]:
    """The distinct roles the policy names, sorted."""
    return [r["role"] for r in policy.select("role").distinct().orderBy("role").collect()]


def role_privileges(policy: DataFrame, roles: DataFrame, grants: DataFrame,
                    columns: DataFrame) -> DataFrame:
    """For each catalog and each role the policy names: whether the role
    exists and its sorted distinct privileges over all tables."""
    catalogs = columns.select("table_catalog").distinct()
    pairs = catalogs.select("table_catalog", F.explode(F.from_json(
        F.lit(json.dumps(policy_roles(policy))), "array<string>")).alias("rol"))
    present = roles.select("table_catalog", F.col("rolname").alias("rol"),
                           F.lit(True).alias("_existe")).distinct()
    held = (grants.groupBy("table_catalog", F.col("grantee").alias("rol"))
            .agg(F.sort_array(F.collect_set("privilege_type")).alias("_privs")))
    return (pairs.join(present, ["table_catalog", "rol"], "left")
            .join(held, ["table_catalog", "rol"], "left")
            .select("table_catalog", "rol",
                    F.coalesce("_existe", F.lit(False)).alias("existe"),
                    F.coalesce("_privs", F.array().cast("array<string>")).alias("privilegios")))


def privilege_violations(policy: DataFrame, role_privs: DataFrame) -> DataFrame:
    """Forbidden privileges held (``ALERTA``) and required privileges missing
    (``ADVERTENCIA``, only for a role holding some privilege) of existing
    roles; an absent role raises nothing."""
    rules = policy.select(F.col("role").alias("rol"), F.col("privilege_type").alias("privilegio"),
                          "required").distinct()
    existing = role_privs.filter("existe")
    checks = existing.join(rules, "rol")
    holds = F.array_contains(F.col("privilegios"), F.col("privilegio"))
    tipo = (F.when(~F.col("required") & holds, F.lit(ALERTA))
            .when(F.col("required") & ~holds & (F.size("privilegios") > 0), F.lit(ADVERTENCIA)))
    return (checks.withColumn("tipo", tipo).filter(F.col("tipo").isNotNull())
            .select("table_catalog", "rol", "privilegio", "tipo"))


def direct_pii_flag(name: Column) -> Column:
    low = F.lower(name)
    flag = F.lit(False)
    for kw in DIRECT_PII_KEYWORDS:
        flag = flag | low.contains(kw)
    return flag


def direct_pii_check(columns: DataFrame, catalog: str, schema: str, table: str) -> DataFrame:
    """One table's columns in order, marking direct personal identifiers."""
    return (columns.filter((F.col("table_catalog") == catalog)
                           & (F.col("table_schema") == schema) & (F.col("table_name") == table))
            .select("column_name", "data_type", "ordinal_position",
                    direct_pii_flag(F.col("column_name")).alias("contiene_pii"))
            .orderBy("ordinal_position"))


def audit_summary(sensitive: DataFrame, violations: DataFrame, role_privs: DataFrame) -> DataFrame:
    """One-row verdict: passes when no forbidden privilege is held."""
    tagged = (sensitive.select(F.lit("s").alias("k"), F.lit(None).cast("string").alias("tipo"),
                               F.lit(None).cast("boolean").alias("existe"))
              .unionByName(violations.select(F.lit("v").alias("k"), "tipo",
                                             F.lit(None).cast("boolean").alias("existe")))
              .unionByName(role_privs.select(F.lit("r").alias("k"),
                                             F.lit(None).cast("string").alias("tipo"), "existe")))
    k = F.col("k")
    return (tagged.agg(
        F.count_if(k == "s").alias("columnas_sensibles"),
        F.count_if((k == "v") & (F.col("tipo") == ALERTA)).alias("alertas"),
        F.count_if((k == "v") & (F.col("tipo") == ADVERTENCIA)).alias("advertencias"),
        F.count_if(k == "r").alias("roles_verificados"),
        F.count_if((k == "r") & F.col("existe")).alias("roles_presentes"))
        .withColumn("aprobado", F.col("alertas") == 0))


def security_audit(columns: DataFrame, sensitive: DataFrame, violations: DataFrame,
                   role_privs: DataFrame) -> DataFrame:
    """Per-catalog verdict of the access audit."""
    catalogs = columns.select("table_catalog").distinct()
    s = sensitive.groupBy("table_catalog").agg(F.count(F.lit(1)).alias("columnas_sensibles"))
    v = violations.groupBy("table_catalog").agg(
        F.count_if(F.col("tipo") == ALERTA).alias("alertas"),
        F.count_if(F.col("tipo") == ADVERTENCIA).alias("advertencias"))
    r = role_privs.groupBy("table_catalog").agg(F.count_if("existe").alias("roles_presentes"))
    pii = (columns.filter(direct_pii_flag(F.col("column_name")))
           .select("table_catalog", "table_schema", "table_name").distinct()
           .groupBy("table_catalog").agg(F.count(F.lit(1)).alias("tablas_con_pii")))
    out = catalogs
    for part in (s, v, r, pii):
        out = out.join(part, "table_catalog", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "table_catalog",
        *[F.coalesce(c, zero).alias(c) for c in ["columnas_sensibles", "alertas", "advertencias",
                                                  "roles_presentes", "tablas_con_pii"]],
        (F.coalesce("alertas", zero) == 0).alias("aprobado"))
