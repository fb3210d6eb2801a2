"""Plain-Python statement of the feed rules, row by row, used as the
brute-force reference for the Spark feed operators."""

from __future__ import annotations

import hashlib
import json
import math
import re
from decimal import Decimal

FIELDS = ["event_id", "cliente_id", "cuenta_id", "monto", "moneda", "estado", "timestamp",
          "hash_evento"]
TS = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$")


def load(raw: str | None):
    if raw is None:
        return None
    try:
        obj = json.loads(raw)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def decode(raw):
    obj = load(raw)
    out = {}
    for f in FIELDS:
        v = None if obj is None else obj.get(f)
        if f == "monto":
            out[f] = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        else:
            out[f] = v if isinstance(v, str) else None
    return obj, out


def shortest(x: float) -> str:
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    r = repr(x)
    if "e" in r:
        r = format(Decimal(r), "f")
        if "." not in r:
            r += ".0"
    return r


def js(v):
    return "null" if v is None else json.dumps(v, ensure_ascii=False)


def received_seal(obj, ev):
    m = obj.get("monto") if obj else None
    if isinstance(m, str):
        n = json.dumps(m, ensure_ascii=False)
    elif ev["monto"] is not None:
        n = shortest(ev["monto"])
    else:
        n = "null"
    text = ("{" + f'"cliente_id": {js(ev["cliente_id"])}, "cuenta_id": {js(ev["cuenta_id"])}, '
            f'"estado": {js(ev["estado"])}, "event_id": {js(ev["event_id"])}, '
            f'"moneda": {js(ev["moneda"])}, "monto": {n}, "timestamp": {js(ev["timestamp"])}' + "}")
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def seal_label(stored, computed):
    if stored is None:
        return "AUSENTE"
    return "VALIDO" if stored == computed else "ALTERADO"


def parse_ts(text):
    import datetime as dt
    if text is None or not TS.match(text):
        return None
    try:
        return dt.datetime.fromisoformat(text.replace(" ", "T"))
    except ValueError:
        return None


def reason(obj, ev):
    if obj is None:
        return "json"
    if ev["event_id"] is None:
        return "event_id"
    m = ev["monto"]
    if m is None or math.isnan(m) or math.isinf(m):
        return "monto"
    from decimal import ROUND_HALF_UP
    if Decimal(repr(m)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) <= 0:
        return "monto"
    if parse_ts(ev["timestamp"]) is None:
        return "timestamp"
    if ev["moneda"] is None or ev["moneda"].strip(" ").upper() not in (
            "CLP", "USD", "EUR", "GBP", "BRL"):
        return "moneda"
    if ev["estado"] not in ("PENDING", "APPROVED", "REJECTED", "REVERSED"):
        return "estado"
    return None
