"""Seal text built by Spark equals Python's own JSON and SHA-256 for
generated values, including quotes, backslashes, control characters,
non-ASCII text, nulls, zero microseconds and amounts of every magnitude."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from txaudit.functions.jsontext import json_string, naive_iso, shortest_decimal
from txaudit.functions.seals import ledger_seal

texts = st.one_of(st.none(), st.text(max_size=12))
amounts = st.decimals(min_value=Decimal("-9999999999.99"), max_value=Decimal("9999999999.99"),
                      places=2, allow_nan=False)
times = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2090, 1, 1))


def python_seal(c, a, s, e, m, n, t):
    doc = {"cliente_id": c, "cuenta_id": a, "estado": s, "event_id": e, "moneda": m,
           "monto": None if n is None else float(n),
           "timestamp": None if t is None else t.isoformat()}
    text = json.dumps(doc, sort_keys=True, ensure_ascii=False)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(texts, texts, texts, texts, texts, st.one_of(st.none(), amounts),
                          st.one_of(st.none(), times)), min_size=1, max_size=40))
def test_ledger_seal_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "c string, a string, s string, e string, m string, "
                                     "n decimal(18,2), t timestamp_ntz")
    got = [r[0] for r in df.select(ledger_seal(*[F.col(x) for x in "casemnt"])).collect()]
    assert got == [python_seal(*r) for r in rows]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=20)), min_size=1, max_size=50))
def test_json_string_both_forms(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(json_string(F.col("v")).alias("a"), json_string(F.col("v"), True).alias("b"))
    for (a, b), v in zip(got.collect(), values):
        assert a == ("null" if v is None else json.dumps(v, ensure_ascii=False))
        assert b == ("null" if v is None else json.dumps(v))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, min_value=1e-300,
                          max_value=1e300), min_size=1, max_size=50))
def test_shortest_decimal_round_trips(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d double")
    for (text,), v in zip(df.select(shortest_decimal(F.col("d"))).collect(), values):
        assert float(text) == v
        assert "e" not in text.lower() and "." in text


def test_naive_iso_drops_zero_micros(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5),),
                                (dt.datetime(2024, 1, 2, 3, 4, 5, 120),)], "t timestamp_ntz")
    assert [r[0] for r in df.select(naive_iso(F.col("t"))).collect()] == [
        "2024-01-02T03:04:05", "2024-01-02T03:04:05.000120"]
