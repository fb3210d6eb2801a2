"""Training, scoring and persistence jobs of the classifier.

``model_training`` is the whole job: training set and labels, seeded
stratified split, preprocessing fitted on the training rows only, SMOTE on
the training rows, a 200-tree forest, scoring of the held-out rows, the
saved model (preprocessing included) and the appended test predictions.
The prepared rows are written as a table before fitting, which cuts the
lineage and lets a lost executor recompute from storage.

Within one session the fitted model of a data folder is kept while its
tables stay as they are, so the scoring, importance and persistence jobs
reuse it instead of refitting.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txaudit.operators import explanations as ex
from txaudit.operators import features as fe
from txaudit.operators import metrics as mt
from txaudit.operators import model as md
from txaudit.operators import profiling as pf
from txaudit.operators import sampling as sp
from txaudit.operators.ledger import ntz, period_of
from txaudit.plans.common import as_of_or_default
from txaudit.plans.modeling import training_rows
from txaudit.session import materialize, path_exists, work_dir
from txaudit.sources.tables import (ACCOUNTS, CUSTOMERS, LEDGER, PREDICTIONS, read_table,
                                    table_path)


@dataclasses.dataclass
class Trained:
    folder: str
    spec: fe.FeatureSpec
    forest: object
    model: PipelineModel
    model_path: str
    rows_fitted: int

    def rows(self, spark, name):
        return spark.read.parquet(os.path.join(self.folder, name))


PREDICTION_COLUMNS = ["id", "transaction_id", "probabilidad_sospechosa", "prediccion_binaria",
                      "timestamp_prediccion"]

_FITTED: dict = {}


def _key(spark: SparkSession, data_dir: str):
    """Session, folder and state of the files that the model is trained on;
    only file names, sizes and times are read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([table_path(data_dir, name) for name in (LEDGER, CUSTOMERS, ACCOUNTS)])
             .agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))))
    return (spark.sparkContext.applicationId, data_dir, *files.first())


def prepare(spark: SparkSession, data_dir: str, folder: str, prueba: float = 0.2,
            semilla: int = 42) -> None:
    """Write the training set with its split as a table."""
    rows = training_rows(spark, data_dir)
    split = sp.stratified_split(fe.label_suspicious(rows), prueba, semilla)
    (rows.join(split.select("event_id", "es_sospechosa", "conjunto"), "event_id")
     .write.mode("overwrite").parquet(os.path.join(folder, "training_set")))


def fit(train: DataFrame, k: int = 5, semilla: int = 42, **forest_params):
    """Preprocessing fitted on ``train``, SMOTE, forest; returns
    (spec, forest, balanced row count)."""
    spec = fe.FeatureSpec.fit(train)
    balanced = materialize(sp.smote(materialize(spec.transform(train)), k, semilla))
    forest = md.fit_forest(balanced, **forest_params)
    return spec, forest, balanced.count()


def trained(spark: SparkSession, data_dir: str) -> Trained:
    """The fitted model of ``data_dir`` in this session, fitting it once."""
    key = _key(spark, data_dir)
    if key not in _FITTED:
        folder = work_dir(spark, "model_training")
        prepare(spark, data_dir, folder)
        table = spark.read.parquet(os.path.join(folder, "training_set"))
        train = table.filter(F.col("conjunto") == "entrenamiento")
        spec, forest, n = fit(train)
        model = md.full_model(spec, forest)
        path = os.path.join(folder, "model")
        model.write().overwrite().save(path)
        _FITTED[key] = Trained(folder, spec, forest, model, path, n)
    return _FITTED[key]


def _test_rows(spark, t: Trained) -> DataFrame:
    return t.rows(spark, "training_set").filter(F.col("conjunto") == "prueba")


def score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted model applied to the held-out rows."""
    t = trained(spark, data_dir)
    return md.score(t.model, _test_rows(spark, t), ["event_id", "es_sospechosa"])


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row describing the fitted forest."""
    t = trained(spark, data_dir)
    s = md.forest_summary(t.forest, t.rows_fitted)
    return spark.createDataFrame(
        [(s["n_arboles"], s["profundidad_max"], s["n_caracteristicas"], s["filas_entrenamiento"])],
        "n_arboles int, profundidad_max int, n_caracteristicas int, filas_entrenamiento bigint")


def feature_importance(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    t = trained(spark, data_dir)
    return spark.createDataFrame(md.importances(t.forest, t.spec.names, top),
                                 "rango int, caracteristica string, importancia double")


def model_persist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the whole model over the previous copy, load it back and score
    the held-out rows with both."""
    t = trained(spark, data_dir)
    path = os.path.join(t.folder, "model_persisted")
    t.model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    rows = _test_rows(spark, t)
    a = md.score(t.model, rows).select("event_id",
                                       F.col("probabilidad_sospechosa").alias("probabilidad_original"))
    b = md.score(loaded, rows).select("event_id",
                                      F.col("probabilidad_sospechosa").alias("probabilidad_recargada"))
    return a.join(b, "event_id")


def append_predictions(scored: DataFrame, given: DataFrame, as_of: dt.datetime,
                       path: str) -> DataFrame:
    """Append to the prediction table at ``path`` one row per scored event
    that has none at ``as_of``, neither there nor in the ``given``
    predictions.  Ids continue after the largest stored id.  Returns the
    stored prediction of every scored event at ``as_of``, so a rerun adds
    nothing and returns the same rows; stored files are never rewritten."""
    spark = scored.sparkSession
    at = ntz(as_of.strftime("%Y-%m-%d %H:%M:%S.%f"))

    def stored() -> DataFrame:
        rows = given.select(*PREDICTION_COLUMNS)
        if path_exists(spark, path):
            rows = rows.unionByName(spark.read.parquet(path))
        return rows

    before = stored()
    last = before.agg(F.max("id")).first()[0]
    first_id = 0 if last is None else last + 1
    done = before.filter(F.col("timestamp_prediccion") == at).select(
        F.col("transaction_id").alias("event_id"))
    (scored.join(done, "event_id", "left_anti")
     .select((F.lit(first_id) + F.monotonically_increasing_id()).alias("id"),
             F.col("event_id").alias("transaction_id"), "probabilidad_sospechosa",
             "prediccion_binaria", at.alias("timestamp_prediccion"))
     .write.mode("append").parquet(path))
    events = scored.select(F.col("event_id").alias("transaction_id"))
    return (stored().filter(F.col("timestamp_prediccion") == at)
            .join(events, "transaction_id", "left_semi").select(*PREDICTION_COLUMNS))


def _append_metrics(evaluation: DataFrame, as_of: dt.datetime, path: str) -> None:
    """Append the metrics of the run at ``as_of`` unless they are stored."""
    spark = evaluation.sparkSession
    at = ntz(as_of.strftime("%Y-%m-%d %H:%M:%S.%f"))
    if path_exists(spark, path) and not (
            spark.read.parquet(path).filter(F.col("evaluado_en") == at).isEmpty()):
        return
    evaluation.withColumn("evaluado_en", at).write.mode("append").parquet(path)


def model_training(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """The whole training job; returns the stored test predictions."""
    as_of = as_of_or_default(as_of)
    t = trained(spark, data_dir)
    out = out_dir or t.folder
    table = t.rows(spark, "training_set")
    train = table.filter(F.col("conjunto") == "entrenamiento")
    pf.null_profile(train.drop("es_sospechosa", "conjunto")).write.mode("overwrite").parquet(
        os.path.join(out, "perfil_nulos"))
    pf.amount_profile(train).write.mode("overwrite").parquet(os.path.join(out, "perfil_monto"))
    scored = md.score(t.model, _test_rows(spark, t), ["event_id", "es_sospechosa"])
    evaluation = mt.model_evaluation(scored.select(
        F.col("event_id").alias("transaction_id"), F.col("es_sospechosa").alias("real"),
        F.col("prediccion_binaria").alias("predicho"),
        F.col("probabilidad_sospechosa").alias("score")))
    _append_metrics(evaluation, as_of, os.path.join(out, "metricas_modelo"))
    return append_predictions(scored, read_table(spark, data_dir, PREDICTIONS), as_of,
                              os.path.join(out, PREDICTIONS))


def batch_scoring(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """Score every ledger event with the saved model into the same prediction
    table as the training job; returns the stored prediction of each event.
    A rerun with the same ``as_of`` appends nothing."""
    as_of = as_of_or_default(as_of)
    t = trained(spark, data_dir)
    model = PipelineModel.load(t.model_path)
    scored = md.score(model, training_rows(spark, data_dir))
    return append_predictions(scored, read_table(spark, data_dir, PREDICTIONS), as_of,
                              os.path.join(out_dir or t.folder, PREDICTIONS))


def prediction_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feature contributed to the score of every ledger event that the saved
    model finds suspicious."""
    t = trained(spark, data_dir)
    scored = md.score(PipelineModel.load(t.model_path), training_rows(spark, data_dir),
                      ["event_id", "features"]).filter("prediccion_binaria = 1")
    return ex.explain(scored, ex.load_trees(spark, t.model_path), t.spec.names)


def backtest(rows: DataFrame, parallelism: int = 3, **forest_params) -> DataFrame:
    """For each month of training-set ``rows`` but the first: preprocessing, balancing and
    forest fitted on all earlier months, measured on that month.

    The months' models are fitted as concurrent Spark jobs. A month's result depends on
    the rows up to it alone. Where the earlier months hold one class only, there is no
    model and the measures are null.
    """
    spark = rows.sparkSession
    path = os.path.join(work_dir(spark, "monthly_backtest"), "rows")
    (rows.withColumn("periodo", period_of(F.col("timestamp")))
     .withColumn("es_sospechosa", fe.suspicious_label(F.col("estado"))).write.parquet(path))
    table = spark.read.parquet(path)
    months = table.groupBy("periodo").agg(F.count("*").alias("n"),
                                          F.sum("es_sospechosa").alias("n1")).orderBy("periodo").collect()

    def run(k: int) -> tuple:
        month, before = months[k], months[:k]
        n, n1 = sum(m["n"] for m in before), sum(m["n1"] for m in before)
        measures = (None,) * 4
        if 0 < n1 < n:
            spec, forest, _ = fit(table.filter(F.col("periodo") < month["periodo"])
                                  .drop("periodo", "es_sospechosa"), **forest_params)
            scored = materialize(md.score(
                md.full_model(spec, forest), table.filter(F.col("periodo") == month["periodo"]),
                ["es_sospechosa"]).select(
                    F.col("es_sospechosa").alias("real"), F.col("prediccion_binaria").alias("predicho"),
                    F.col("probabilidad_sospechosa").alias("score")))
            m = mt.model_evaluation(scored).first()
            measures = (m["auc"], m["precision"], m["recall"], m["f1"])
        return (month["periodo"], n, month["n"], month["n1"], *measures)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(run, range(1, len(months))))
    return spark.createDataFrame(results, "periodo string, n_entrenamiento long, n_prueba long, "
                                          "sospechosas long, auc double, precision double, "
                                          "recall double, f1 double")


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model as it would have done in practice, month by month."""
    return backtest(training_rows(spark, data_dir))


LEARNING_FRACTIONS = [0.1 + i * 0.9 / 7 for i in range(8)]


def _f1(scored: DataFrame) -> float:
    return mt.binary_metrics(scored.select(
        F.col("es_sospechosa").alias("real"), F.col("prediccion_binaria").alias("predicho"),
        F.col("probabilidad_sospechosa").alias("score"))).first()["f1"]


def learning_curve(spark: SparkSession, data_dir: str, folds: int = 3,
                   fractions: list[float] | None = None, parallelism: int = 6,
                   semilla: int = 42) -> DataFrame:
    """Training and validation F1 at eight training sizes over three
    stratified folds of the training rows (before balancing): 24 fits of the
    whole preprocessing, SMOTE and forest, run as concurrent Spark jobs."""
    fractions = LEARNING_FRACTIONS if fractions is None else fractions
    t = trained(spark, data_dir)
    train = t.rows(spark, "training_set").filter(F.col("conjunto") == "entrenamiento")
    folded = _assign_folds(train, folds, semilla)
    path = os.path.join(t.folder, "folds")
    folded.write.mode("overwrite").parquet(path)
    folded = spark.read.parquet(path)

    def run(cell):
        frac, k = cell
        pool = folded.filter(F.col("_fold") != k)
        held = folded.filter(F.col("_fold") == k)
        subset = _fraction(pool, frac, semilla)
        n = subset.count()
        spec, forest, _ = fit(subset)
        model = md.full_model(spec, forest)
        keep = ["event_id", "es_sospechosa"]
        return (frac, k, n, _f1(md.score(model, subset, keep)), _f1(md.score(model, held, keep)))

    cells = [(f, k) for f in fractions for k in range(folds)]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(run, cells))
    df = spark.createDataFrame(results, "fraccion double, fold int, n long, f1_tr double, "
                                        "f1_va double")
    return (df.groupBy("fraccion")
            .agg(F.avg("n").alias("n_entrenamiento"),
                 F.avg("f1_tr").alias("f1_entrenamiento_media"),
                 F.stddev_pop("f1_tr").alias("f1_entrenamiento_desv"),
                 F.avg("f1_va").alias("f1_validacion_media"),
                 F.stddev_pop("f1_va").alias("f1_validacion_desv"))
            .orderBy("fraccion"))


def _assign_folds(rows: DataFrame, folds: int, semilla: int) -> DataFrame:
    """Stratified folds: per class, rows ordered by a seeded key are dealt
    into ``folds`` nearly equal groups (quota selection, no global sort)."""
    sizes = {r["es_sospechosa"]: r["count"]
             for r in rows.groupBy("es_sospechosa").count().collect()}
    keyed = rows.withColumn("_k", sp.seeded_key(semilla, F.lit("fold"), F.col("event_id")))
    out = keyed.withColumn("_fold", F.lit(folds - 1))
    taken = {c: 0 for c in sizes}
    for k in range(folds - 1):
        quota = {c: taken[c] + sizes[c] // folds + (1 if k < sizes[c] % folds else 0)
                 for c in sizes}
        chosen = sp.select_smallest(keyed.select("event_id", "es_sospechosa", "_k"),
                                    "es_sospechosa", "_k", quota)
        marks = chosen.select("event_id", F.col("_elegido").alias(f"_in{k}"))
        out = out.join(marks, "event_id")
        taken = quota
    fold = F.lit(folds - 1)
    for k in reversed(range(folds - 1)):
        fold = F.when(F.col(f"_in{k}"), F.lit(k)).otherwise(fold)
    return out.withColumn("_fold", fold).drop("_k", *[f"_in{k}" for k in range(folds - 1)])


def _fraction(pool: DataFrame, frac: float, semilla: int) -> DataFrame:
    """A stratified, seeded share ``frac`` of ``pool`` (at least one row of
    each class)."""
    sizes = {r["es_sospechosa"]: r["count"]
             for r in pool.groupBy("es_sospechosa").count().collect()}
    quotas = {c: max(1, min(n, round(frac * n))) for c, n in sizes.items()}
    keyed = pool.withColumn("_k", sp.seeded_key(semilla, F.lit("size"), F.col("event_id")))
    chosen = sp.select_smallest(keyed, "es_sospechosa", "_k", quotas)
    return chosen.filter("_elegido").drop("_k", "_elegido")
