"""Feed decoding, validation and seal checks against a row-by-row Python
statement of the same rules, over the whole feed table."""

from __future__ import annotations

import datetime as dt

import pytest

import feed_reference as ref
from txaudit.operators import seals
from txaudit.sources.feed import MESSAGE_SCHEMA, decode_messages, is_json_object
from txaudit.sources.tables import FEED, read_table


@pytest.fixture(scope="module")
def messages(spark, sf01):
    return read_table(spark, sf01, FEED)


@pytest.fixture(scope="module")
def reference_rows(messages):
    rows = []
    for r in messages.select("value", "partition", "offset").collect():
        raw = None if r["value"] is None else bytes(r["value"]).decode("utf-8", "replace")
        obj, ev = ref.decode(raw)
        rows.append((r["partition"], r["offset"], raw, obj, ev))
    return rows


def test_bronze_keeps_every_row_and_field(messages, reference_rows):
    bronze = decode_messages(messages)
    assert bronze.count() == messages.count()
    got = {(r["partition"], r["offset"], r["raw_value"]): r for r in bronze.collect()}
    for part, off, raw, _obj, ev in reference_rows:
        row = got[(part, off, raw)]
        for f in ref.FIELDS:
            a, b = row[f], ev[f]
            if f == "monto" and a is not None and b is not None and a != a:
                assert b != b
            else:
                assert a == b, (f, raw, a, b)


def test_event_verify_matches_python_seal(messages, reference_rows):
    got = {(r["partition"], r["offset"]): (r["hash_calculado"], r["sello"])
           for r in seals.event_verify(decode_messages(messages)).collect()}
    want = {}
    for p, o, _raw, obj, ev in reference_rows:
        if obj is not None and ev["event_id"] is not None:
            h = ref.received_seal(obj, ev)
            want[(p, o)] = (h, ref.seal_label(ev["hash_evento"], h))
    assert got == want
    labels = {v[1] for v in want.values()}
    assert {"VALIDO", "ALTERADO", "AUSENTE"} <= labels


# Payloads made up for this test: (text, is one JSON object, cliente_id, monto).
PAYLOADS = [
    ('{"cliente_id": "a", "monto": 1.5}', True, "a", 1.5),
    ('\n\t{"cliente_id": "a", "monto": 2}\r\n', True, "a", 2.0),
    ("{'cliente_id': 'a', 'monto': 1}", False, None, None),
    ('{"cliente_id": "a"} tail', False, None, None),
    ('{"cliente_id": "a"}{"cliente_id": "b"}', False, None, None),
    ('{"cliente_id": "a"}, {"cliente_id": "b"}', False, None, None),
    ('{"cliente_id": "a"}, {"h": 1}] tail', False, None, None),
    ('{"cliente_id": "a", "monto": "NaN"}', True, "a", None),
    ('{"cliente_id": "a", "monto": "Infinity"}', True, "a", None),
    ('{"cliente_id": 7, "monto": -Infinity}', True, None, float("-inf")),
    ('{"cliente_id": "a", "cliente_id": "b", "monto": 1e3}', True, "b", 1000.0),
    ('{"cliente_id": {"x": [1]}, "monto": true, "otro": [1, {"y": null}]}', True, None, None),
    ('[{"cliente_id": "a"}]', False, None, None),
    ("{}", True, None, None), ("", False, None, None), ("null", False, None, None),
    (None, False, None, None),
]


def test_payloads_are_decoded_strictly(spark):
    rows = [(None if p is None else p.encode(), "t", 0, i, dt.datetime(2024, 1, 1))
            for i, (p, *_rest) in enumerate(PAYLOADS)]
    decoded = decode_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    got = {r["offset"]: (r["obj"], r["cliente_id"], r["monto"]) for r in decoded.withColumn(
        "obj", is_json_object(decoded["raw_value"])).collect()}
    assert got == {i: tuple(rest) for i, (_p, *rest) in enumerate(PAYLOADS)}


def test_not_a_number_is_kept_beside_a_wrong_type(spark):
    row = (b'{"cliente_id": 7, "monto": NaN}', "t", 0, 0, dt.datetime(2024, 1, 1))
    got = decode_messages(spark.createDataFrame([row], MESSAGE_SCHEMA)).first()
    assert got["cliente_id"] is None and got["monto"] != got["monto"]
