"""Large amounts split into several transactions below the reporting threshold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txaudit.operators.ledger import ntz
from txaudit.operators.statistics import DEFAULT_UMBRAL

_NEVER = "9999-12-31 00:00:00"


def structuring_alerts(current: DataFrame, umbral=DEFAULT_UMBRAL,
                       ventana: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Ledger events below ``umbral`` that bring their customer's total over the
    last ``ventana`` to ``umbral`` or more, with the count, total and first time of
    that window. A transaction exactly ``ventana`` old is no longer in it; those at
    the same instant are. Rows without customer or a positive amount take no part.

    Time is cut into spans as long as the window, so a window reaches into one span
    before its own at most. A customer's work is therefore split by span, and running
    totals, from which amounts are taken off as they leave, read each row once.
    """
    length = ventana // dt.timedelta(microseconds=1)
    if length <= 0:
        raise ValueError("ventana must be positive")
    small = (current.where(F.col("cliente_id").isNotNull() & (F.col("monto") > 0)
                           & (F.col("monto") < F.lit(umbral)))
             .select("event_id", "cliente_id", "timestamp", "monto",
                     F.timestamp_diff("MICROSECOND", ntz("1970-01-01 00:00:00"),
                                      F.col("timestamp")).alias("_us"))
             .withColumn("_span", F.floor(F.col("_us") / F.lit(length))))
    # The next row tells where a window starts once this one has left it.
    in_order = Window.partitionBy("cliente_id", "_span").orderBy("_us", "event_id")
    small = small.withColumn("_next", F.coalesce(F.lead("timestamp").over(in_order), ntz(_NEVER)))

    def step(span, time, sign, own, following):
        return F.struct((F.col("_span") + span).alias("span"), time.alias("us"),
                        F.lit(sign).alias("sign"), F.lit(own).alias("own"),
                        following.alias("next"))

    none = F.lit(None).cast("timestamp_ntz")
    us = F.col("_us")
    steps = small.withColumn("_s", F.explode(F.array(
        step(0, us, 1, True, none), step(1, us, 1, False, none),
        step(1, us + F.lit(length), -1, False, F.col("_next")))))
    upto = (Window.partitionBy("cliente_id", "_s.span").orderBy("_s.us")
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    following = F.max("_s.next").over(upto)
    own_first = F.min(F.when(F.col("_s.own"), F.col("timestamp"))).over(upto)
    first = (F.when(following.isNull(), F.min("timestamp").over(upto))
             .when(following == ntz(_NEVER), own_first).otherwise(following))
    return (steps.select("event_id", "cliente_id", "timestamp", "monto",
                         F.sum(F.col("_s.sign").cast("bigint")).over(upto).alias("n_transacciones"),
                         F.sum(F.when(F.col("_s.sign") > 0, F.col("monto"))
                               .otherwise(-F.col("monto"))).over(upto).cast("decimal(28,2)")
                         .alias("monto_ventana"),
                         first.alias("inicio_ventana"), F.col("_s.own").alias("_own"))
            .where(F.col("_own") & (F.col("monto_ventana") >= F.lit(umbral))).drop("_own"))
