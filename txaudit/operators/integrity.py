"""Integrity audits of the relational tables.

File tables enforce no NOT NULL, CHECK, key or foreign-key rule, so each rule
becomes an audit returning the offending rows.  Comparisons are exact: no
trimming, case folding or reformatting.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txaudit.functions.seals import ALTERADO, AUSENTE, seal_status
from txaudit.operators.ledger import LEDGER_COLUMNS
from txaudit.operators.seals import ledger_hash

# Declared rules of the relational schema: (table, column, kind, allowed
# values or bounds).  kind is "not_null", "in", "positive" or "between".
NOT_NULL = {
    "clientes": ["nombre", "kyc_status", "fecha_registro"],
    "cuentas": ["cliente_id", "tipo_cuenta", "saldo", "fecha_apertura"],
    "transacciones_procesadas": ["monto", "moneda", "estado", "timestamp", "hash_evento",
                                 "procesado_en"],
    "reportes_regulatorios": ["periodo", "total_transacciones", "total_monto_clp",
                              "total_alertas", "hash_integridad", "fecha_generacion"],
    "predicciones_modelo": ["id", "transaction_id", "probabilidad_sospechosa",
                            "prediccion_binaria", "timestamp_prediccion"],
}
CHECKS = {
    "clientes": [("kyc_status", "in", ["VERIFIED", "PENDING", "BLOCKED"])],
    "cuentas": [("tipo_cuenta", "in", ["corriente", "vista", "ahorro"])],
    "transacciones_procesadas": [("monto", "positive", None),
                                 ("estado", "in", ["PENDING", "APPROVED", "REJECTED",
                                                   "REVERSED"])],
    "predicciones_modelo": [("probabilidad_sospechosa", "between", (0, 1)),
                            ("prediccion_binaria", "in", [0, 1])],
}
TABLE_ORDER = ["clientes", "cuentas", "transacciones_procesadas", "reportes_regulatorios",
               "predicciones_modelo"]
# Primary and unique keys audited for repeats.
KEYS = [("clientes", "cliente_id"), ("clientes", "rut"), ("cuentas", "cuenta_id"),
        ("transacciones_procesadas", "event_id"), ("reportes_regulatorios", "reporte_id"),
        ("predicciones_modelo", "id")]
# Foreign keys: (child table, column, parent table, parent column).
RELATIONS = [("cuentas", "cliente_id", "clientes", "cliente_id"),
             ("transacciones_procesadas", "cliente_id", "clientes", "cliente_id"),
             ("transacciones_procesadas", "cuenta_id", "cuentas", "cuenta_id")]


def _check_holds(c: Column, kind: str, arg) -> Column:
    """The CHECK expression; a null value passes, as in SQL."""
    if kind == "in":
        return c.isin(arg)
    if kind == "positive":
        return c > 0
    return c.between(arg[0], arg[1])


def rules_of(table: str) -> list[tuple[str, str, Column]]:
    """(rule name, column, violation predicate) of every rule of one table."""
    out = [(f"{c}_not_null", c, F.col(c).isNull()) for c in NOT_NULL.get(table, [])]
    for c, kind, arg in CHECKS.get(table, []):
        out.append((f"{c}_check", c,
                    F.col(c).isNotNull() & ~_check_holds(F.col(c), kind, arg)))
    return out


def table_violations(df: DataFrame, table: str) -> DataFrame:
    """One row per (row, broken rule) of one table, in a single pass: each row
    builds the array of its broken rules, which is exploded."""
    broken = F.array_compact(F.array(*[
        F.when(pred, F.struct(F.lit(name).alias("regla"),
                              F.col(col).cast("string").alias("valor")))
        for name, col, pred in rules_of(table)]))
    key = df.columns[0]
    return (df.select(F.col(key).cast("string").alias("clave"), F.explode(broken).alias("v"))
            .select(F.lit(table).alias("tabla"), "clave", "v.regla", "v.valor"))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every broken NOT NULL or CHECK rule of every table."""
    parts = [table_violations(tables[t], t) for t in TABLE_ORDER if t in tables]
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null key values held by two or more rows (whole-row repeats
    included).  Counting combines on the map side before the shuffle."""
    parts = []
    for table, col in KEYS:
        if table in tables:
            parts.append(tables[table].filter(F.col(col).isNotNull())
                         .groupBy(F.col(col).cast("string").alias("valor")).count()
                         .filter(F.col("count") > 1)
                         .select(F.lit(table).alias("tabla"), F.lit(col).alias("columna"),
                                 "valor", F.col("count").alias("repeticiones")))
    return reduce(DataFrame.unionByName, parts)


def orphan_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null foreign-key values with no exactly equal parent key.  Child
    values are counted first, so the anti-join sees one row per value."""
    parts = []
    for child, col, parent, pcol in RELATIONS:
        counts = (tables[child].filter(F.col(col).isNotNull())
                  .groupBy(F.col(col).alias("valor")).count())
        parents = tables[parent].select(F.col(pcol).alias("valor"))
        parts.append(counts.join(parents, "valor", "left_anti")
                     .select(F.lit(child).alias("tabla"), F.lit(col).alias("columna"),
                             "valor", F.col("count").alias("filas")))
    return reduce(DataFrame.unionByName, parts)


def immutability_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ledger rows updated or deleted between two snapshots; new rows pass.

    Both snapshots are reduced to distinct whole rows; a before row with no
    equal after row (null-safe on every column) is ``ACTUALIZADA`` when the
    after snapshot still holds its ``event_id``, else ``ELIMINADA``.  The
    after values come from that event's latest after row.
    """
    cols = before.columns
    b = before.distinct()
    a = after.select(*cols).distinct()
    cond = reduce(lambda x, y: x & y, [b[c].eqNullSafe(a[c]) for c in cols])
    changed = b.join(a, cond, "left_anti")
    latest = (after.groupBy("event_id")
              .agg(F.max(F.struct("procesado_en", "estado", "monto")).alias("l"))
              .select(F.col("event_id").alias("_eid"),
                      F.col("l.monto").alias("monto_despues"),
                      F.col("l.estado").alias("estado_despues")))
    joined = changed.join(latest, changed["event_id"] == latest["_eid"], "left")
    return joined.select(
        "event_id", "procesado_en",
        F.when(F.col("_eid").isNotNull(), F.lit("ACTUALIZADA")).otherwise(F.lit("ELIMINADA"))
        .alias("cambio"),
        F.col("monto").alias("monto_antes"), "monto_despues",
        F.col("estado").alias("estado_antes"), "estado_despues")


def integrity_scorecard(tables: dict[str, DataFrame], violations: DataFrame,
                        duplicates: DataFrame, orphans: DataFrame,
                        seals: DataFrame) -> DataFrame:
    """One row per control with its finding count, zero counts included."""
    spark = violations.sparkSession
    controls = []
    for t in TABLE_ORDER:
        if t in tables:
            controls += [(t, name) for name, _c, _p in rules_of(t)]
    controls += [(t, f"duplicado_{c}") for t, c in KEYS]
    controls += [(t, f"huerfano_{c}") for t, c, _p, _pc in RELATIONS]
    controls += [("transacciones_procesadas", "sello_alterado"),
                 ("transacciones_procesadas", "sello_ausente")]
    catalog = spark.createDataFrame(controls, "tabla string, control string")
    counts = reduce(DataFrame.unionByName, [
        violations.groupBy("tabla", F.col("regla").alias("control")).agg(
            F.count(F.lit(1)).alias("n")),
        duplicates.groupBy("tabla", F.concat(F.lit("duplicado_"), "columna").alias("control"))
        .agg(F.count(F.lit(1)).alias("n")),
        orphans.groupBy("tabla", F.concat(F.lit("huerfano_"), "columna").alias("control"))
        .agg(F.count(F.lit(1)).alias("n")),
        seals.filter(F.col("sello").isin(ALTERADO, AUSENTE))
        .groupBy(F.lit("transacciones_procesadas").alias("tabla"),
                 F.concat(F.lit("sello_"), F.lower("sello")).alias("control"))
        .agg(F.count(F.lit(1)).alias("n")),
    ])
    return (catalog.join(counts, ["tabla", "control"], "left")
            .select("tabla", "control", F.coalesce("n", F.lit(0)).cast("bigint")
                    .alias("hallazgos"))
            .withColumn("aprobado", F.col("hallazgos") == 0))


def mask_name(c: Column) -> Column:
    """Upper-case letters to ``X``, lower-case to ``x``, digits to ``n``;
    everything else, combining marks included, unchanged (length kept)."""
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(
        c, r"\p{Lu}", "X"), r"\p{Ll}", "x"), r"\p{Nd}", "n")


def pseudonym(c: Column, sal: str) -> Column:
    """Lower-case hex SHA-256 of ``sal`` + value; null stays null."""
    return F.sha2(F.concat(F.lit(sal), c), 256)


def mask_pii(clientes: DataFrame, sal: str) -> DataFrame:
    """The customer table with names masked and national ID and e-mail
    pseudonymised, every row kept; the input is not modified."""
    return clientes.select("cliente_id", mask_name(F.col("nombre")).alias("nombre"),
                           pseudonym(F.col("rut"), sal).alias("rut"),
                           pseudonym(F.col("email"), sal).alias("email"),
                           "kyc_status", "fecha_registro")


def keyed_pseudonym(c: Column, clave: str) -> Column:
    """Lower-case hex HMAC-SHA256 of the value under ``clave``; null stays null."""
    key = clave.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, c.cast("binary")), 256))), 256)


def anonymize_ledger(current: DataFrame, clave: str) -> DataFrame:
    """The current ledger with keyed pseudonyms for customers and accounts.

    Each row is sealed anew, as the old seal would let a guessed customer be
    confirmed; ``sello_original`` says whether the stored seal was right."""
    checked = current.withColumn("sello_original",
                                 seal_status(F.col("hash_evento"), ledger_hash(current)))
    hidden = (checked.withColumn("cliente_id", keyed_pseudonym(F.col("cliente_id"), clave))
              .withColumn("cuenta_id", keyed_pseudonym(F.col("cuenta_id"), clave)))
    return (hidden.withColumn("hash_evento", ledger_hash(hidden))
            .select(*LEDGER_COLUMNS, "sello_original"))
