"""Model-data, evaluation and training jobs of the suspicious-transaction
classifier."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txaudit.operators import calibration as cb
from txaudit.operators import features as fe
from txaudit.operators import metrics as mt
from txaudit.operators import profiling as pf
from txaudit.operators import sampling as sp
from txaudit.operators.ledger import ntz
from txaudit.plans.common import CURRENT_LEDGER_CTE, as_of_or_default, ledger_now
from txaudit.session import materialize, work_dir
from txaudit.sources.tables import ACCOUNTS, CUSTOMERS, PREDICTIONS, read_table


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.training_set(ledger_now(spark, data_dir), read_table(spark, data_dir, CUSTOMERS),
                           read_table(spark, data_dir, ACCOUNTS))


def training_rows_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """``training_rows`` written once, for jobs that run several actions."""
    return materialize(training_rows(spark, data_dir))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_rows(spark, data_dir)


def label_suspicious(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.label_suspicious(training_rows(spark, data_dir))


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.time_features(training_rows(spark, data_dir))


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.impute_mode(training_rows(spark, data_dir))


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = training_rows_stored(spark, data_dir)
    imputed = rows.withColumn("tipo_cuenta", fe.impute("tipo_cuenta", fe.fit_mode(rows)))
    return fe.one_hot(imputed, fe.fit_categories(imputed))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.standardize(training_rows(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.assemble_features(training_rows_stored(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str, prueba: float = 0.2,
                     semilla: int = 42) -> DataFrame:
    rows = training_rows_stored(spark, data_dir)
    return sp.stratified_split(fe.label_suspicious(rows), prueba, semilla)


def smote(spark: SparkSession, data_dir: str, k: int = 5, semilla: int = 42) -> DataFrame:
    """SMOTE over the training rows of the split (features of all rows)."""
    rows = training_rows_stored(spark, data_dir)
    split = sp.stratified_split(fe.label_suspicious(rows), 0.2, 42)
    train = materialize(
        fe.assemble_features(rows)
        .join(split.filter(F.col("conjunto") == "entrenamiento").select("event_id"), "event_id"))
    return sp.smote(train, k, semilla)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.class_weights(fe.label_suspicious(training_rows(spark, data_dir)))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.null_profile(training_rows(spark, data_dir))


def amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.amount_profile(training_rows(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str, columna: str = "estado") -> DataFrame:
    return pf.value_counts(training_rows(spark, data_dir), columna)


def amount_quantiles_approx(spark: SparkSession, data_dir: str,
                            cuantiles: list[float] | None = None) -> DataFrame:
    return pf.amount_quantiles_approx(ledger_now(spark, data_dir), "monto", cuantiles)


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.scored_set(read_table(spark, data_dir, PREDICTIONS), ledger_now(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.confusion_matrix(scored(spark, data_dir))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.binary_metrics(scored(spark, data_dir))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.class_report(scored(spark, data_dir))


def auc_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.auc_gini(scored(spark, data_dir))


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.roc_points(scored(spark, data_dir))


def auc_binned(spark: SparkSession, data_dir: str, bins: int = 1000) -> DataFrame:
    return mt.auc_binned(scored(spark, data_dir), bins)


def model_evaluation(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Evaluation of the stored predictions in one row, appended with its
    evaluation time to a metrics table."""
    row = mt.model_evaluation(scored(spark, data_dir))
    at = as_of_or_default(as_of).strftime("%Y-%m-%d %H:%M:%S.%f")
    path = os.path.join(out_dir or work_dir(spark, "model_evaluation"), "metricas_modelo")
    row.withColumn("evaluado_en", ntz(at)).write.mode("append").parquet(path)
    return row


def score_calibration(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The true probability behind each stored score. The mapping is saved as
    ``calibracion`` in ``out_dir``, to convert later scores with."""
    totals = materialize(cb.score_totals(scored(spark, data_dir)))
    model = cb.fit_calibration(totals)
    model.save(os.path.join(out_dir or work_dir(spark, "score_calibration"), "calibracion"))
    return cb.calibrate(totals, model)


TRAINING_SET_CTE = f"""{CURRENT_LEDGER_CTE},
training AS (
  SELECT l.event_id, CAST(l.monto AS DOUBLE) AS monto, l.moneda, l.estado, l."timestamp",
         c.kyc_status, a.tipo_cuenta
  FROM current_ledger l LEFT JOIN clientes c ON l.cliente_id = c.cliente_id
  LEFT JOIN cuentas a ON l.cuenta_id = a.cuenta_id
  WHERE l.estado IS NOT NULL)"""

TRAINING_SET_SQL = f"WITH {TRAINING_SET_CTE} SELECT * FROM training"

LABEL_SUSPICIOUS_SQL = f"""WITH {TRAINING_SET_CTE}
SELECT event_id, CAST(coalesce(estado IN ('REJECTED', 'REVERSED'), false) AS INTEGER)
  AS es_sospechosa FROM training"""

TIME_FEATURES_SQL = f"""WITH {TRAINING_SET_CTE}
SELECT event_id, hour("timestamp") AS hora_del_dia, isodow("timestamp") - 1 AS dia_semana,
  CASE WHEN isodow("timestamp") >= 6 THEN 1 ELSE 0 END AS es_fin_semana FROM training"""

_MODE = """(SELECT tipo_cuenta FROM training WHERE tipo_cuenta IS NOT NULL
  GROUP BY tipo_cuenta ORDER BY count(*) DESC, tipo_cuenta LIMIT 1)"""

IMPUTE_MODE_SQL = f"""WITH {TRAINING_SET_CTE}
SELECT event_id, coalesce(tipo_cuenta, {_MODE}) AS tipo_cuenta FROM training"""

ONE_HOT_SQL = f"""WITH {TRAINING_SET_CTE},
imputed AS (SELECT event_id, moneda, kyc_status, coalesce(tipo_cuenta, {_MODE}) AS tipo_cuenta
            FROM training),
cats AS (SELECT DISTINCT 'moneda' AS col, moneda AS v FROM imputed WHERE moneda IS NOT NULL
  UNION SELECT DISTINCT 'kyc_status', kyc_status FROM imputed WHERE kyc_status IS NOT NULL
  UNION SELECT DISTINCT 'tipo_cuenta', tipo_cuenta FROM imputed WHERE tipo_cuenta IS NOT NULL)
SELECT i.event_id, cats.col || '_' || cats.v AS indicador,
  CAST(coalesce(CASE cats.col WHEN 'moneda' THEN i.moneda = cats.v
                        WHEN 'kyc_status' THEN i.kyc_status = cats.v
                        ELSE i.tipo_cuenta = cats.v END, false) AS INTEGER) AS valor
FROM imputed i CROSS JOIN cats"""

STANDARDIZE_SQL = f"""WITH {TRAINING_SET_CTE},
s AS (SELECT avg(monto) AS m, stddev_pop(monto) AS sd FROM training
      WHERE monto IS NOT NULL AND NOT isnan(monto))
SELECT event_id, CASE WHEN monto IS NULL OR isnan(monto) THEN NULL
  WHEN s.sd = 0 THEN 0.0 ELSE (monto - s.m) / s.sd END AS monto_norm
FROM training, s"""

CLASS_WEIGHTS_SQL = f"""WITH {TRAINING_SET_CTE},
l AS (SELECT CAST(coalesce(estado IN ('REJECTED', 'REVERSED'), false) AS INTEGER) AS y
      FROM training),
c AS (SELECT y AS es_sospechosa, count(*) AS filas FROM l GROUP BY y)
SELECT es_sospechosa, filas,
  (SELECT count(*) FROM l) / ((SELECT count(*) FROM c) * filas) AS peso FROM c"""

NULL_PROFILE_SQL = f"""WITH {TRAINING_SET_CTE},
n AS (SELECT count(*) FILTER (WHERE event_id IS NULL) AS event_id,
  count(*) FILTER (WHERE monto IS NULL OR isnan(monto)) AS monto,
  count(*) FILTER (WHERE moneda IS NULL) AS moneda,
  count(*) FILTER (WHERE estado IS NULL) AS estado,
  count(*) FILTER (WHERE "timestamp" IS NULL) AS "timestamp",
  count(*) FILTER (WHERE kyc_status IS NULL) AS kyc_status,
  count(*) FILTER (WHERE tipo_cuenta IS NULL) AS tipo_cuenta FROM training)
SELECT columna, nulos FROM (UNPIVOT n ON COLUMNS(*) INTO NAME columna VALUE nulos)
WHERE nulos > 0"""

AMOUNT_PROFILE_SQL = f"""WITH {TRAINING_SET_CTE}
SELECT count(*) AS n, avg(monto) AS media, quantile_cont(monto, 0.25) AS p25,
  quantile_cont(monto, 0.5) AS mediana, quantile_cont(monto, 0.75) AS p75,
  stddev_samp(monto) AS desviacion
FROM training WHERE monto IS NOT NULL AND NOT isnan(monto)"""

VALUE_COUNTS_SQL = f"""WITH {TRAINING_SET_CTE}
SELECT estado AS valor, count(*) AS frecuencia FROM training WHERE estado IS NOT NULL
GROUP BY estado ORDER BY frecuencia DESC, valor"""

SCORED_SET_CTE = f"""{CURRENT_LEDGER_CTE},
latest AS (SELECT transaction_id, prediccion_binaria AS predicho,
                  probabilidad_sospechosa AS score FROM predicciones_modelo
  QUALIFY row_number() OVER (PARTITION BY transaction_id
                             ORDER BY timestamp_prediccion DESC, id DESC) = 1),
scored AS (SELECT p.transaction_id, CAST(l.estado IN ('REJECTED', 'REVERSED') AS INTEGER) AS real,
  p.predicho, p.score FROM latest p JOIN current_ledger l ON p.transaction_id = l.event_id),
counts AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE real = 0 AND predicho = 0) AS tn,
  count(*) FILTER (WHERE real = 0 AND predicho = 1) AS fp,
  count(*) FILTER (WHERE real = 1 AND predicho = 0) AS fn,
  count(*) FILTER (WHERE real = 1 AND predicho = 1) AS tp FROM scored)"""

CONFUSION_MATRIX_SQL = f"""WITH {SCORED_SET_CTE}
SELECT 0 AS real, 0 AS predicho, tn AS cantidad FROM counts
UNION ALL SELECT 0, 1, fp FROM counts UNION ALL SELECT 1, 0, fn FROM counts
UNION ALL SELECT 1, 1, tp FROM counts"""

BINARY_METRICS_SQL = f"""WITH {SCORED_SET_CTE}
SELECT coalesce((tp + tn) / nullif(n, 0), 0) AS accuracy,
  coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
  coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
  coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1 FROM counts"""

_AUC = """(SELECT sum(p.real * 1.0 * ((n.real = 0) AND n.score < p.score)::INT
   + p.real * 0.5 * ((n.real = 0) AND n.score = p.score)::INT) FROM scored p, scored n
   WHERE p.real = 1 AND n.real = 0)"""

AUC_GINI_SQL = f"""WITH {SCORED_SET_CTE},
g AS (SELECT score, count(*) FILTER (WHERE real = 1) AS pos,
             count(*) FILTER (WHERE real = 0) AS neg FROM scored GROUP BY score),
c AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g),
t AS (SELECT sum(pos) AS P, sum(neg) AS N, sum(pos * (below + neg / 2.0)) AS w FROM c)
SELECT P AS positivos, N AS negativos,
  CASE WHEN P > 0 AND N > 0 THEN w / (P * N) END AS auc,
  CASE WHEN P > 0 AND N > 0 THEN 2 * w / (P * N) - 1 END AS gini FROM t"""

ROC_POINTS_SQL = f"""WITH {SCORED_SET_CTE},
g AS (SELECT score, count(*) FILTER (WHERE real = 1) AS pos,
             count(*) FILTER (WHERE real = 0) AS neg FROM scored GROUP BY score),
t AS (SELECT sum(pos) AS P, sum(neg) AS N FROM g)
SELECT score AS umbral,
  sum(neg) OVER (ORDER BY score DESC) / nullif(t.N, 0) AS fpr,
  sum(pos) OVER (ORDER BY score DESC) / nullif(t.P, 0) AS tpr
FROM g, t ORDER BY umbral DESC"""
