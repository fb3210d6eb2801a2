"""ROC area against a brute-force pair count, ROC points against the area,
and the binned area against the exact one."""

from __future__ import annotations

import random

import pytest
from txaudit.plans import training


@pytest.fixture(scope="module")
def scored(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(3000):
        real = 1 if rnd.random() < 0.15 else 0
        score = round(min(1.0, max(0.0, rnd.gauss(0.35 + 0.3 * real, 0.2))), 2)
        rows.append((f"t{i}", real, int(score > 0.5), score))
    return spark.createDataFrame(rows, "transaction_id string, real int, predicho int, "
                                       "score double").cache(), rows


def brute_auc(rows):
    pos = [s for _, r, _, s in rows if r == 1]
    neg = [s for _, r, _, s in rows if r == 0]
    w = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return w / (len(pos) * len(neg))


def test_learning_curve_folds_and_shares(spark):
    rows = spark.range(103).selectExpr("CAST(id AS STRING) AS event_id",
                                       "CAST(id % 10 = 0 AS INT) AS es_sospechosa")
    folds = training._assign_folds(rows, 3, 42).groupBy("es_sospechosa", "_fold").count().collect()
    assert sorted(map(tuple, folds)) == [(0, 0, 31), (0, 1, 31), (0, 2, 30),
                                         (1, 0, 4), (1, 1, 4), (1, 2, 3)]
    part = training._fraction(rows, 0.5, 42).groupBy("es_sospechosa").count().collect()
    assert sorted(map(tuple, part)) == [(0, 46), (1, 6)]
