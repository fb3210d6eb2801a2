"""Published messages: producer field order, ASCII-only text, and a seal that
decoding the message and sealing its seven fields reproduces."""

from __future__ import annotations

import hashlib
import json

from txaudit.plans import feed

ORDER = ["event_id", "cliente_id", "cuenta_id", "monto", "moneda", "estado", "timestamp",
         "hash_evento"]
SEALED = ["cliente_id", "cuenta_id", "estado", "event_id", "moneda", "monto", "timestamp"]


def test_published_messages_reseal(spark, sf01, scratch):
    rows = feed.event_publish(spark, sf01, out_dir=scratch).collect()
    assert rows
    ids = set()
    for r in rows:
        assert r["value"].isascii()
        doc = json.loads(r["value"])
        assert list(doc) == ORDER and doc["event_id"] == r["event_id"]
        text = json.dumps({k: doc[k] for k in SEALED}, ensure_ascii=False)
        assert hashlib.sha256(text.encode()).hexdigest() == doc["hash_evento"]
        ids.add(r["event_id"])
    assert len(ids) == len(rows)
