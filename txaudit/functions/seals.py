"""SHA-256 seals of events.

An event's seal is the lower-case hex SHA-256 of the UTF-8 text

    {"cliente_id": C, "cuenta_id": A, "estado": S, "event_id": E,
     "moneda": M, "monto": N, "timestamp": T}

(keys sorted, ``", "`` and ``": "`` separators, non-ASCII kept), the form in
which the producer sealed each event before sending it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txaudit.functions.jsontext import (json_object, json_raw, json_string, naive_iso,
                                        shortest_decimal)

SEALED_KEYS = ["cliente_id", "cuenta_id", "estado", "event_id", "moneda", "monto", "timestamp"]

VALIDO = "VALIDO"
ALTERADO = "ALTERADO"
AUSENTE = "AUSENTE"


def seal_text(cliente_id: Column, cuenta_id: Column, estado: Column, event_id: Column,
              moneda: Column, monto_token: Column, timestamp_token: Column) -> Column:
    """The sealed text; ``monto_token`` and ``timestamp_token`` are JSON tokens."""
    return json_object([
        ("cliente_id", json_string(cliente_id)),
        ("cuenta_id", json_string(cuenta_id)),
        ("estado", json_string(estado)),
        ("event_id", json_string(event_id)),
        ("moneda", json_string(moneda)),
        ("monto", json_raw(monto_token)),
        ("timestamp", json_raw(timestamp_token)),
    ])


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def ledger_seal(cliente_id: Column, cuenta_id: Column, estado: Column, event_id: Column,
                moneda: Column, monto: Column, timestamp: Column) -> Column:
    """Seal of stored ledger fields: the decimal amount as its double's shortest
    form, the naive timestamp as ISO text."""
    monto_token = shortest_decimal(monto.cast("double"))
    ts_token = F.when(timestamp.isNotNull(),
                      F.concat(F.lit('"'), naive_iso(timestamp), F.lit('"')))
    return sha256_hex(seal_text(cliente_id, cuenta_id, estado, event_id, moneda,
                                monto_token, ts_token))


def seal_status(stored: Column, computed: Column) -> Column:
    """``AUSENTE`` without a stored seal, ``VALIDO`` on an exact match, else
    ``ALTERADO`` (a truncated or upper-case hash does not match)."""
    return (F.when(stored.isNull(), F.lit(AUSENTE))
            .when(stored == computed, F.lit(VALIDO))
            .otherwise(F.lit(ALTERADO)))
