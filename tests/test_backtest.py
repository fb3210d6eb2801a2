"""Monthly backtest on made-up transactions whose amount decides their status."""

from __future__ import annotations

import datetime as dt

from txaudit.plans.training import backtest

ROWS = ("event_id string, monto double, moneda string, estado string, timestamp timestamp_ntz, "
        "kyc_status string, tipo_cuenta string")


def month_rows(month, n, seed, bad=True):
    out = []
    for i in range(n):
        amount = float((i * 37 + seed) % 100)
        out.append((f"{month}-{i}", amount, "CLP" if month < 4 else "USD",
                    "REJECTED" if bad and amount > 70 else "APPROVED",
                    dt.datetime(2024, month, 1 + i % 28, i % 24), "VERIFIED", None))
    return out


def test_months_are_tested_on_earlier_ones(spark):
    rows = month_rows(1, 40, 1, bad=False) + month_rows(2, 60, 2) + month_rows(3, 50, 3)
    rows += month_rows(4, 30, 4)
    run = lambda data: [tuple(r) for r in backtest(
        spark.createDataFrame(data, ROWS).coalesce(1), trees=5, depth=4).collect()]
    got = run(rows)
    assert [r[:4] for r in got] == [
        (f"2024-{m:02}", sum(x[4].month < m for x in rows), sum(x[4].month == m for x in rows),
         sum(x[4].month == m and x[3] == "REJECTED" for x in rows)) for m in (2, 3, 4)]
    assert got[0][4:] == (None,) * 4                 # January holds one class only
    assert got[1][4] > 0.9 and got[2][4] > 0.9
    changed = [r if r[4].month < 4 else (*r[:3], "REVERSED", *r[4:]) for r in rows]
    assert run(changed)[:2] == got[:2]               # April doesn't reach back
