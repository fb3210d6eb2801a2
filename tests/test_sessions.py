"""Sessions of made-up payments against a plain version."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from txaudit.streaming import sessions as ss

MINUTE = dt.timedelta(minutes=1)
EVENT = "event_id string, cuenta_id string, monto double, estado string, timestamp timestamp_ntz"


def made_payments(n=400):
    """Most belong to one account; gaps crowd around half an hour and a month's end."""
    rng = random.Random(12)
    at, rows = dt.datetime(2024, 1, 31, 12), []
    for i in range(n):
        at += rng.choice([0, 1, 15, 30, 30, 30, 31]) * MINUTE + rng.choice(
            [0, 0, 1]) * dt.timedelta(microseconds=1)
        rows.append((f"e{i}", rng.choice(["busy"] * 4 + ["b", None]), float(i),
                     rng.choice(["REJECTED", "APPROVED"]), at))
    return rows


def plain_sessions(rows, pause=30 * MINUTE):
    out = []
    for _, account, amount, status, at in sorted(
            (r for r in rows if r[1] is not None), key=lambda r: (r[1], r[4])):
        if not out or out[-1][0] != account or at - out[-1][2] > pause:
            out.append([account, at, at, 0, 0, 0.0])
        s = out[-1]
        s[2], s[3], s[4], s[5] = at, s[3] + 1, s[4] + (status == "REJECTED"), s[5] + amount
    return sorted(map(tuple, out))


@pytest.mark.parametrize("minutes", [0, 1, 30, 600])
def test_sessions_of_a_table(spark, minutes):
    rows = made_payments()
    got = ss.account_sessions(spark.createDataFrame(rows, EVENT), minutes * MINUTE)
    assert sorted(map(tuple, got.collect())) == plain_sessions(rows, minutes * MINUTE)
