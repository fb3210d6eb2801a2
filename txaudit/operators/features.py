"""Training data of the suspicious-transaction classifier.

The label is a status proxy: a transaction counts as suspicious when it was
rejected or reversed; it is not confirmed fraud.  Fitted values (the mode of
the account type, the amount's mean and deviation, the category lists) are
small aggregates computed by Spark and then applied as literals, so applying
them is a narrow map over the rows.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


CATEGORICAL = ["moneda", "kyc_status", "tipo_cuenta"]
TIME_FEATURES = ["hora_del_dia", "dia_semana", "es_fin_semana"]
SUSPICIOUS_STATUSES = ["REJECTED", "REVERSED"]


def training_set(current: DataFrame, clientes: DataFrame, cuentas: DataFrame) -> DataFrame:
    """Each current-ledger transaction with a status, with its customer's KYC
    status and its account's type; the narrow lookup sides are broadcast
    when their size allows."""
    kyc = clientes.select(F.col("cliente_id").alias("_cid"), "kyc_status")
    tipo = cuentas.select(F.col("cuenta_id").alias("_aid"), "tipo_cuenta")
    tx = current.filter(F.col("estado").isNotNull())
    return (tx.join(kyc, tx["cliente_id"] == kyc["_cid"], "left")
            .join(tipo, tx["cuenta_id"] == tipo["_aid"], "left")
            .select("event_id", F.col("monto").cast("double").alias("monto"), "moneda", "estado",
                    "timestamp", "kyc_status", "tipo_cuenta"))


def suspicious_label(estado: Column) -> Column:
    return F.coalesce(estado.isin(SUSPICIOUS_STATUSES), F.lit(False)).cast("int")


def label_suspicious(rows: DataFrame) -> DataFrame:
    return rows.select("event_id", suspicious_label(F.col("estado")).alias("es_sospechosa"))


def time_columns(ts: Column) -> list[Column]:
    """Hour, weekday (Monday 0) and weekend flag of a naive timestamp."""
    dia = F.weekday(ts)
    return [F.hour(ts).alias("hora_del_dia"), dia.alias("dia_semana"),
            (dia >= 5).cast("int").alias("es_fin_semana")]


def time_features(rows: DataFrame) -> DataFrame:
    return rows.select("event_id", *time_columns(F.col("timestamp")))


def fit_mode(rows: DataFrame, column: str = "tipo_cuenta") -> str | None:
    """Most frequent non-null value; a tie goes to the smallest value."""
    row = (rows.filter(F.col(column).isNotNull()).groupBy(column).count()
           .orderBy(F.col("count").desc(), F.col(column).asc()).first())
    return None if row is None else row[column]


def impute(column: str, mode: str | None) -> Column:
    return F.coalesce(F.col(column), F.lit(mode).cast("string")).alias(column)


def impute_mode(rows: DataFrame) -> DataFrame:
    return rows.select("event_id", impute("tipo_cuenta", fit_mode(rows)))


def fit_categories(rows: DataFrame, columns: list[str] = CATEGORICAL) -> dict[str, list[str]]:
    """Distinct non-null values of each column, in code-point order."""
    out = {}
    for c in columns:
        vals = rows.filter(F.col(c).isNotNull()).select(c).distinct().collect()
        out[c] = sorted((r[c] for r in vals), key=lambda s: s.encode("utf-32-be"))
    return out


def indicator_names(categories: dict[str, list[str]]) -> list[str]:
    return [f"{c}_{v}" for c in CATEGORICAL for v in categories.get(c, [])]


def indicator_columns(categories: dict[str, list[str]]) -> list[Column]:
    """One 0/1 column per category; null and unseen values give all zeros."""
    return [F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0))
            for c in CATEGORICAL for v in categories.get(c, [])]


def one_hot(rows: DataFrame, categories: dict[str, list[str]]) -> DataFrame:
    """Long form: one row per (event_id, indicator)."""
    def indicators(c: str) -> Column:
        # One array literal for a column, so that thousands of values stay one expression.
        values = F.from_json(F.lit(json.dumps(categories.get(c, []))), "array<string>")
        return F.transform(values, lambda v: F.struct(
            F.concat(F.lit(f"{c}_"), v).alias("indicador"),
            F.coalesce((F.col(c) == v).cast("int"), F.lit(0)).alias("valor")))

    pairs = F.concat(*map(indicators, CATEGORICAL))
    return (rows.select("event_id", F.explode(pairs).alias("p"))
            .select("event_id", F.col("p.indicador").alias("indicador"),
                    F.col("p.valor").alias("valor")))


def fit_scaler(rows: DataFrame, column: str = "monto") -> tuple[float | None, float | None]:
    """Mean and population deviation of the non-null, non-NaN values."""
    x = F.col(column)
    row = (rows.filter(x.isNotNull() & ~F.isnan(x))
           .agg(F.avg(x).alias("m"), F.stddev_pop(x).alias("s")).first())
    return row["m"], row["s"]


def standardized(column: str, mean: float | None, sd: float | None) -> Column:
    x = F.col(column)
    valid = x.isNotNull() & ~F.isnan(x)
    if mean is None or sd is None:
        value = F.lit(None).cast("double")
    elif sd == 0 or math.isnan(sd):
        value = F.lit(0.0)
    else:
        value = (x - F.lit(mean)) / F.lit(sd)
    return F.when(valid, value).alias("monto_norm")


def standardize(rows: DataFrame) -> DataFrame:
    mean, sd = fit_scaler(rows)
    return rows.select("event_id", standardized("monto", mean, sd))


class FeatureSpec:
    """Fitted preprocessing: account-type mode, amount scaler and categories.

    ``transform`` turns training-set rows into the model's feature vector,
    in the fixed order: ``monto_norm``, the three time features, then the
    indicators of ``moneda``, ``kyc_status`` and ``tipo_cuenta``.
    """

    def __init__(self, mode, mean, sd, categories):
        self.mode, self.mean, self.sd, self.categories = mode, mean, sd, categories

    @classmethod
    def fit(cls, rows: DataFrame) -> "FeatureSpec":
        mode = fit_mode(rows)
        imputed = rows.withColumn("tipo_cuenta", impute("tipo_cuenta", mode))
        mean, sd = fit_scaler(rows)
        return cls(mode, mean, sd, fit_categories(imputed))

    @property
    def names(self) -> list[str]:
        return ["monto_norm", *TIME_FEATURES, *indicator_names(self.categories)]

    def vector(self) -> Column:
        ts = F.col("timestamp")
        t = time_columns(ts)
        return F.array(standardized("monto", self.mean, self.sd),
                       *[c.cast("double") for c in t],
                       *[c.cast("double") for c in indicator_columns(self.categories)])

    def transform(self, rows: DataFrame) -> DataFrame:
        imputed = rows.withColumn("tipo_cuenta", impute("tipo_cuenta", self.mode))
        return imputed.select("event_id", self.vector().alias("caracteristicas"),
                              suspicious_label(F.col("estado")).alias("es_sospechosa"))


def assemble_features(rows: DataFrame) -> DataFrame:
    """Feature vectors of all rows, with preprocessing fitted on all of them."""
    return FeatureSpec.fit(rows).transform(rows)


def class_weights(labels: DataFrame, label: str = "es_sospechosa") -> DataFrame:
    """Weight n / (classes × class count) per class."""
    counts = labels.groupBy(label).agg(F.count(F.lit(1)).alias("filas"))
    # A window over the few class rows (one per class) gives n and c.
    every = Window.partitionBy()
    w = F.sum("filas").over(every) / (F.count(F.lit(1)).over(every) * F.col("filas"))
    return counts.select(label, "filas", w.cast("double").alias("peso"))
