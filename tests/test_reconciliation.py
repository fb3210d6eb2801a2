"""Feed reconciliation, strict intake and the ledger without identities."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

from pyspark.sql import functions as F

from txaudit.operators import integrity as ig
from txaudit.operators import reconciliation as rc
from txaudit.operators.ledger import current_ledger
from txaudit.operators.seals import ledger_seal_verify
from txaudit.plans import feed
from txaudit.sources.feed import MESSAGE_SCHEMA
from txaudit.sources.tables import LEDGER, read_table


def test_every_message_is_accounted_for(spark):
    # Payloads are made up for the test.
    def payload(event, currency="CLP"):
        return bytearray((f'{{"event_id": "{event}", "monto": 5, "moneda": "{currency}", '
                          '"estado": "APPROVED", "timestamp": "2024-05-01T10:00:00"}').encode())

    def at(minute):
        return dt.datetime(2024, 5, 1, 10, minute)

    rows = [(payload("E1"), "a", 0, 10, at(2)), (payload("E1"), "a", 0, 10, at(2)),
            (payload("E2"), "a", 0, 13, at(3)), (bytearray(b"{"), "a", 0, 2_000_000, at(4)),
            (payload("E1"), "b", 0, 5, at(1)), (payload("E3", "XXX"), "b", 0, 6, at(1))]
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    ledger = spark.createDataFrame([("E2",), ("E2",), ("E9",)], "event_id string")
    got = {tuple(r) for r in rc.feed_reconciliation(messages, ledger).collect()}
    assert got == {("a", 0, 10, 2_000_000, 1_999_988, 3, 1, 1, 1, 0),
                   ("b", 0, 5, 6, 0, 2, 1, 0, 0, 1)}
    gaps = {tuple(r) for r in rc.missing_offsets(messages).collect()}
    assert gaps == {("a", 0, 11, 12), ("a", 0, 14, 1_999_999)}


def test_new_events_are_those_loaded(spark, sf01):
    total = feed.feed_reconciliation(spark, sf01).agg(F.sum("nuevos")).first()[0]
    assert total == feed.ledger_load(spark, sf01).count()


def test_strict_silver_keeps_currencies_as_received(spark, sf01):
    strict, silver = feed.silver_strict(spark, sf01), feed.silver_batch(spark, sf01)
    assert 0 < strict.count() < silver.count()
    assert strict.join(silver, "event_id", "left_anti").count() == 0
    assert strict.where(~F.col("moneda").isin("CLP", "USD", "EUR", "GBP", "BRL")).count() == 0


def test_anonymous_ledger(spark, odd_dir):
    current = current_ledger(read_table(spark, odd_dir, LEDGER)).cache()
    hidden = ig.anonymize_ledger(current, "made-up key").cache()
    assert hidden.count() == current.count()
    assert ledger_seal_verify(hidden).where("sello != 'VALIDO'").count() == 0
    pairs = current.select("event_id", F.col("cliente_id").alias("c")).join(hidden, "event_id")
    for r in pairs.limit(50).collect():
        assert r["cliente_id"] == (r["c"] and hmac.new(b"made-up key", r["c"].encode(),
                                                       hashlib.sha256).hexdigest())
