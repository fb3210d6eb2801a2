"""Model invariants on the smallest tables: disjoint split, balanced
training rows, probabilities in [0, 1], importances, equal scores after
reload, ids unique, and a rerun that appends nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from txaudit.plans import training as tr


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    return tr.trained(spark, sf001)


def test_training_job_and_invariants(spark, sf001, fitted, scratch):
    preds = tr.model_training(spark, sf001, out_dir=scratch).cache()
    test = tr._test_rows(spark, fitted)
    assert preds.count() == test.count()
    assert preds.select("transaction_id").distinct().count() == preds.count()
    assert preds.filter((F.col("probabilidad_sospechosa") < 0)
                        | (F.col("probabilidad_sospechosa") > 1)).count() == 0
    assert preds.filter((F.col("probabilidad_sospechosa") > 0.5)
                        != (F.col("prediccion_binaria") == 1)).count() == 0
    stored_max = spark.read.parquet(f"{sf001}/predicciones_modelo.parquet").agg(
        F.max("id")).first()[0]
    assert preds.agg(F.min("id")).first()[0] > stored_max
    table = fitted.rows(spark, "training_set")
    assert table.groupBy("event_id").count().filter("count > 1").count() == 0


def test_importances_and_summary(spark, sf001, fitted):
    imp = tr.feature_importance(spark, sf001).collect()
    values = [r["importancia"] for r in imp]
    assert values == sorted(values, reverse=True) and sum(values) <= 1 + 1e-9
    assert [r["rango"] for r in imp] == list(range(1, len(imp) + 1))
    s = tr.train_forest(spark, sf001).first()
    assert s["n_arboles"] == 200 and s["profundidad_max"] <= 12


def test_reload_scores_identically(spark, sf001):
    rows = tr.model_persist(spark, sf001)
    assert rows.count() > 0
    assert rows.filter(F.col("probabilidad_original") != F.col("probabilidad_recargada")).count() == 0


def test_jobs_share_one_prediction_table(spark, sf001, tmp_path):
    """Both jobs, then both again: one row per event, no id twice, nothing
    added by the reruns, and the first result still reads."""
    at, out = dt.datetime(2024, 8, 1), str(tmp_path)
    table = f"{out}/predicciones_modelo"
    tests = tr.model_training(spark, sf001, as_of=at, out_dir=out)
    first = sorted(tests.collect())
    scored = tr.batch_scoring(spark, sf001, as_of=at, out_dir=out)
    n = scored.count()
    assert n > len(first) > 0
    assert scored.select("transaction_id").distinct().count() == n
    stored = sorted(spark.read.parquet(table).collect())
    assert len(stored) == n == len({r["id"] for r in stored})
    assert sorted(tr.model_training(spark, sf001, as_of=at, out_dir=out).collect()) == first
    assert sorted(tr.batch_scoring(spark, sf001, as_of=at, out_dir=out).collect()) == stored
    assert sorted(spark.read.parquet(table).collect()) == stored
    assert sorted(tests.collect()) == first
