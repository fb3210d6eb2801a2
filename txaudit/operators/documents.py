"""Regulatory report documents: build, seal, verify, store and export.

One document per month holds the month's statistics and its alerts.  Its
seal is the lower-case hex SHA-256 of the canonical text of the document
without its seal: members sorted by key at every depth, ``", "`` and ``": "``
separators, non-ASCII written as ``\\uXXXX``.  Decimal amounts are written
exactly as their decimal text.

Every alert's JSON text is built on the executors, row by row; a month's
alerts are then gathered, ordered (amount descending, then ``event_id``)
and joined into the month's document.  A document is one JSON value by
definition, so its final concatenation and digest happen once per month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txaudit.functions.canonical_json import canonical_without_seal
from txaudit.functions.jsontext import json_object, json_string, naive_iso
from txaudit.functions.seals import sha256_hex
from txaudit.operators.alerts import DEFAULT_ALTO_MONTO, classify_alerts
from txaudit.operators.ledger import ntz, period_of
from txaudit.operators.statistics import DEFAULT_UMBRAL

# Default author named in the report header.
GENERADO_POR = "txaudit, informe regulatorio mensual"

INTEGRO = "INTEGRO"
ALTERADO = "ALTERADO"
SIN_CONTENIDO = "SIN_CONTENIDO"

STAT_FIELDS = ["total_transacciones", "total_monto_clp", "monto_promedio", "aprobadas",
               "rechazadas", "revertidas", "en_usd", "sobre_umbral_cmf"]
ALERT_LIST_TYPE = ("array<struct<event_id:string,cliente_id:string,monto:decimal(18,2),"
                   "moneda:string,estado:string,timestamp:string,tipo_alerta:string>>")
ALERT_FIELDS = ["event_id", "cliente_id", "monto", "moneda", "estado", "timestamp",
                "tipo_alerta"]


def _as_of_text(as_of: dt.datetime) -> tuple[str, str]:
    iso = as_of.strftime("%Y-%m-%dT%H:%M:%S") + (f".{as_of.microsecond:06d}"
                                                 if as_of.microsecond else "")
    return iso, as_of.strftime("%H%M%S")


def _months_frame(spark: SparkSession, current: DataFrame, months) -> DataFrame:
    if months is None:
        return current.select(period_of(F.col("timestamp")).alias("periodo")).distinct()
    return spark.createDataFrame([(m,) for m in months], "periodo string")


def report_build(current: DataFrame, clientes: DataFrame, as_of: dt.datetime,
                 months: list[str] | None = None, generado_por: str = GENERADO_POR,
                 normativa: list[str] | None = None, umbral=DEFAULT_UMBRAL,
                 alto_monto=DEFAULT_ALTO_MONTO) -> DataFrame:
    """One nested document per month (every ledger month by default); a
    requested month without ledger rows gets a document of zeros."""
    spark = current.sparkSession
    iso, hhmmss = _as_of_text(as_of)
    wanted = _months_frame(spark, current, months)
    rows = current.withColumn("periodo", period_of(F.col("timestamp")))
    if months is not None:
        rows = rows.join(F.broadcast(wanted), "periodo", "left_semi")
    monto, estado = F.col("monto"), F.col("estado")
    stats = rows.groupBy("periodo").agg(
        F.count(F.lit(1)).alias("total_transacciones"),
        F.sum(monto).alias("total_monto_clp"),
        F.round(F.sum(monto) / F.count(monto), 2).cast("decimal(20,2)").alias("monto_promedio"),
        F.count_if(estado == "APPROVED").alias("aprobadas"),
        F.count_if(estado == "REJECTED").alias("rechazadas"),
        F.count_if(estado == "REVERSED").alias("revertidas"),
        F.count_if(F.col("moneda") == "USD").alias("en_usd"),
        F.count_if(monto >= F.lit(umbral)).alias("sobre_umbral_cmf"))
    alert_rows = classify_alerts(rows, clientes, umbral, alto_monto, carry_kyc=False)
    item = F.struct(
        F.col("event_id"), F.col("cliente_id"), F.col("monto"), F.col("moneda"),
        F.col("estado"), naive_iso(F.col("timestamp")).alias("timestamp"),
        F.col("tipo_alerta"))
    alerts = (alert_rows.groupBy("periodo")
              .agg(F.sort_array(F.collect_list(F.struct(
                  (-F.col("monto")).alias("k1"), F.col("event_id").alias("k2"),
                  item.alias("a")))).alias("_sorted")))
    zero = F.lit(0).cast("bigint")
    built = (wanted.join(stats, "periodo", "left").join(alerts, "periodo", "left"))
    estadisticas = F.struct(
        F.coalesce("total_transacciones", zero).alias("total_transacciones"),
        F.coalesce("total_monto_clp", F.lit(0).cast("decimal(28,2)")).alias("total_monto_clp"),
        F.coalesce("monto_promedio", F.lit(0).cast("decimal(20,2)")).alias("monto_promedio"),
        *[F.coalesce(c, zero).alias(c) for c in STAT_FIELDS[3:]])
    lista = F.coalesce(F.transform("_sorted", lambda s: s["a"]), F.array().cast(ALERT_LIST_TYPE))
    return built.select(
        F.concat(F.lit("RPT-"), F.col("periodo"), F.lit("-" + hhmmss)).alias("reporte_id"),
        "periodo",
        F.lit(iso).alias("generado_en"),
        F.lit(generado_por).alias("generado_por"),
        F.array(*[F.lit(n) for n in normativa or []]).cast("array<string>").alias("normativa"),
        estadisticas.alias("estadisticas"),
        F.size(lista).cast("bigint").alias("total_alertas_regulatorias"),
        lista.alias("alertas_regulatorias"))


def _string_list(arr: Column) -> Column:
    return F.concat(F.lit("["),
                    F.array_join(F.transform(arr, lambda s: json_string(s, True)), ", "),
                    F.lit("]"))


def _number(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def _alert_json(a: Column, sort_keys: bool) -> Column:
    tokens = {
        "event_id": json_string(a["event_id"], True),
        "cliente_id": json_string(a["cliente_id"], True),
        "monto": _number(a["monto"]),
        "moneda": json_string(a["moneda"], True),
        "estado": json_string(a["estado"], True),
        "timestamp": json_string(a["timestamp"], True),
        "tipo_alerta": json_string(a["tipo_alerta"], True),
    }
    keys = sorted(tokens) if sort_keys else ALERT_FIELDS
    return json_object([(k, tokens[k]) for k in keys])


def _document_members(doc: DataFrame, sort_keys: bool) -> list[tuple[str, Column]]:
    e = F.col("estadisticas")
    stat_keys = sorted(STAT_FIELDS) if sort_keys else STAT_FIELDS
    members = {
        "reporte_id": json_string(F.col("reporte_id"), True),
        "periodo": json_string(F.col("periodo"), True),
        "generado_en": json_string(F.col("generado_en"), True),
        "generado_por": json_string(F.col("generado_por"), True),
        "normativa": _string_list(F.col("normativa")),
        "estadisticas": json_object([(k, _number(e[k])) for k in stat_keys]),
        "total_alertas_regulatorias": _number(F.col("total_alertas_regulatorias")),
        "alertas_regulatorias": F.concat(
            F.lit("["),
            F.array_join(F.transform("alertas_regulatorias",
                                     lambda a: _alert_json(a, sort_keys)), ", "),
            F.lit("]")),
    }
    order = ["reporte_id", "periodo", "generado_en", "generado_por", "normativa",
             "estadisticas", "total_alertas_regulatorias", "alertas_regulatorias"]
    keys = sorted(order) if sort_keys else order
    return [(k, members[k]) for k in keys]


def sealed_text(built: DataFrame) -> Column:
    """Canonical text that the seal covers (the document without its seal)."""
    return json_object(_document_members(built, sort_keys=True))


def report_seal(built: DataFrame) -> DataFrame:
    """``report_build`` rows with ``hash_integridad`` and the stored JSON
    document ``contenido_json`` (document order, seal last)."""
    sealed = built.withColumn("hash_integridad", sha256_hex(sealed_text(built)))
    doc = json_object(_document_members(sealed, sort_keys=False)
                      + [("hash_integridad", json_string(F.col("hash_integridad"), True))])
    return sealed.withColumn("contenido_json", doc)


def stored_rows(sealed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Sealed documents in the stored-report table's columns."""
    e = F.col("estadisticas")
    ts = ntz(as_of.strftime("%Y-%m-%d %H:%M:%S.%f"))
    return sealed.select(
        "reporte_id", "periodo",
        e["total_transacciones"].alias("total_transacciones"),
        e["total_monto_clp"].cast("decimal(20,2)").alias("total_monto_clp"),
        F.col("total_alertas_regulatorias").alias("total_alertas"),
        "hash_integridad", ts.alias("fecha_generacion"), "contenido_json")


def new_reports(sealed: DataFrame, stored: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Stored-report rows for report IDs not stored yet; stored rows never
    change, so a rerun with the same ``as_of`` adds nothing."""
    return stored_rows(sealed, as_of).join(stored.select("reporte_id"), "reporte_id",
                                           "left_anti")


def report_verify(reports: DataFrame) -> DataFrame:
    """Recomputed seal of every stored report against its stored hash."""
    canon = canonical_without_seal(F.col("contenido_json"))
    checked = reports.select("reporte_id", "periodo", "hash_integridad",
                             F.when(F.col("contenido_json").isNotNull(), canon).alias("_c"))
    computed = sha256_hex(F.col("_c"))
    return checked.select(
        "reporte_id", "periodo", "hash_integridad", computed.alias("hash_calculado"),
        F.when(F.col("_c").isNull(), F.lit(SIN_CONTENIDO))
        .when(computed == F.col("hash_integridad"), F.lit(INTEGRO))
        .otherwise(F.lit(ALTERADO)).alias("verificacion"))


def current_documents(reports: DataFrame) -> DataFrame:
    """Per month, the stored row with a document and the latest
    ``fecha_generacion`` (ties to the greatest ``reporte_id``)."""
    best = F.max(F.struct("fecha_generacion", "reporte_id", "contenido_json")).alias("b")
    return (reports.filter(F.col("contenido_json").isNotNull()).groupBy("periodo").agg(best)
            .select("periodo", F.col("b.reporte_id").alias("reporte_id"),
                    F.col("b.contenido_json").alias("contenido_json")))


def export_documents(reports: DataFrame, path: str) -> DataFrame:
    """Write each month's current document as one UTF-8 JSON file in a
    folder per ``periodo``, replacing only the exported months' earlier
    files, and return the files read back with their report IDs."""
    chosen = current_documents(reports)
    (chosen.select("periodo", F.col("contenido_json").alias("value"))
     .repartition("periodo")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("periodo").text(path))
    spark = reports.sparkSession
    back = (spark.read.text(path, wholetext=True)
            .select(F.col("periodo").cast("string").alias("periodo"),
                    F.regexp_replace(F.col("value"), r"\n\z", "").alias("contenido_json")))
    return (back.join(chosen.select("periodo", "reporte_id"), "periodo")
            .select("periodo", "reporte_id", "contenido_json"))
