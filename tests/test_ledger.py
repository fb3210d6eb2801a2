"""The current ledger: the reduction rule, and the pruned read with its result."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from txaudit.operators.ledger import current_ledger, current_ledger_where, in_month
from txaudit.sources.tables import LEDGER, read_table

DDL = ("event_id string, cliente_id string, cuenta_id string, monto decimal(18,2), "
       "moneda string, estado string, timestamp timestamp_ntz, hash_evento string, "
       "procesado_en timestamp_ntz")


def test_latest_load_wins_with_null_lowest_ties(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    ts = dt.datetime(2024, 1, 5)
    rows = [("E", "C", "A", Decimal(1), "CLP", "APPROVED", ts, "h", t1),
            ("E", "C", "A", Decimal(2), "CLP", "APPROVED", ts, "h", t2),
            ("E", "C", "A", Decimal(3), "CLP", None, ts, "h", t2),
            ("F", "C", "A", Decimal(5), "CLP", "REJECTED", ts, None, t1),
            ("F", "C", "A", Decimal(5), "CLP", "REJECTED", ts, "z", t1),
            ("F", "C", "A", Decimal(5), "CLP", "REJECTED", ts, "z", t1)]
    got = {r["event_id"]: (r["monto"], r["hash_evento"])
           for r in current_ledger(spark.createDataFrame(rows, DDL)).collect()}
    assert got == {"E": (Decimal(2), "h"), "F": (Decimal(5), "z")}


def test_pruned_read_equals_full_reduction(spark, sf01):
    ledger = read_table(spark, sf01, LEDGER)
    pred = in_month(F.col("timestamp"), 2024, 3)
    full = current_ledger(ledger).filter(pred)
    pruned = current_ledger_where(ledger, pred)
    assert full.count() > 0
    assert full.exceptAll(pruned).count() == 0 and pruned.exceptAll(full).count() == 0
