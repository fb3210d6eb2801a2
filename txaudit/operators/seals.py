"""Seal verification of feed events and of the ledger, and sealed publishing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txaudit.functions.jsontext import json_object, json_string, naive_iso, shortest_decimal
from txaudit.functions.seals import ledger_seal, seal_status, seal_text, sha256_hex
from txaudit.sources.feed import monto_as_text


def received_seal(bronze: DataFrame) -> DataFrame:
    """``bronze`` plus ``hash_calculado``: the seal recomputed from the fields
    exactly as received (the amount as sent, text amounts as JSON strings,
    the timestamp text unchanged)."""
    # Only a payload without a numeric amount can carry it as text, so the
    # payload is parsed again for those rows alone.
    text_monto = F.when(F.col("monto").isNull(), monto_as_text(F.col("raw_value")))
    monto_token = F.when(text_monto.isNotNull(), json_string(text_monto)) \
        .otherwise(shortest_decimal(F.col("monto")))
    ts_token = json_string(F.col("timestamp"))
    seal = sha256_hex(seal_text(F.col("cliente_id"), F.col("cuenta_id"), F.col("estado"),
                                F.col("event_id"), F.col("moneda"), monto_token, ts_token))
    return bronze.withColumn("hash_calculado", seal)


def event_verify(bronze: DataFrame) -> DataFrame:
    """Seal check of every feed event with an ``event_id``, repeats included."""
    checked = received_seal(bronze.filter(F.col("event_id").isNotNull()))
    return checked.select("partition", "offset", "event_id", "hash_evento", "hash_calculado",
                          seal_status(F.col("hash_evento"), F.col("hash_calculado"))
                          .alias("sello"))


def ledger_hash(df: DataFrame) -> Column:
    """The seal of each ledger row, computed from its fields."""
    return ledger_seal(F.col("cliente_id"), F.col("cuenta_id"), F.col("estado"),
                       F.col("event_id"), F.col("moneda"), F.col("monto"), F.col("timestamp"))


def event_seal(current: DataFrame) -> DataFrame:
    """Fresh seal of every current-ledger event."""
    return current.select("event_id", ledger_hash(current).alias("hash_calculado"))


def ledger_seal_verify(current: DataFrame) -> DataFrame:
    """Stored seal against a recomputed one for every current-ledger event;
    ``procesado_en`` takes no part in the seal."""
    computed = ledger_hash(current)
    return current.select("event_id", "hash_evento", computed.alias("hash_calculado"),
                          seal_status(F.col("hash_evento"), computed).alias("sello"))


def event_messages(current: DataFrame) -> DataFrame:
    """One keyless message per current-ledger event: the producer's JSON text
    with a fresh seal, non-ASCII escaped."""
    ts = F.when(F.col("timestamp").isNotNull(),
                F.concat(F.lit('"'), naive_iso(F.col("timestamp")), F.lit('"')))
    value = json_object([
        ("event_id", json_string(F.col("event_id"), True)),
        ("cliente_id", json_string(F.col("cliente_id"), True)),
        ("cuenta_id", json_string(F.col("cuenta_id"), True)),
        ("monto", F.coalesce(shortest_decimal(F.col("monto").cast("double")), F.lit("null"))),
        ("moneda", json_string(F.col("moneda"), True)),
        ("estado", json_string(F.col("estado"), True)),
        ("timestamp", F.coalesce(ts, F.lit("null"))),
        ("hash_evento", json_string(ledger_hash(current), True)),
    ])
    return current.select("event_id", value.alias("value"))
