"""The current ledger and calendar-month ranges.

The ledger file table keeps every load of an event: whole-row repeats and
reloads with a later ``procesado_en``.  Every ledger query first reduces it
to one row per ``event_id``: the latest load wins, ties going to the greatest
``estado``, then ``monto``, then ``hash_evento`` (nulls lowest), then the
remaining columns, so the choice is total and independent of partitioning.

The reduction is one ``groupBy(event_id)`` with ``max(struct(...))``: struct
ordering compares fields left to right with nulls lowest, which is exactly
the rule, and the aggregate runs partially on the map side before the
shuffle, so repeated loads are collapsed before they are exchanged.
``event_id`` keys are near-unique, so the shuffle has no hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEDGER_COLUMNS = ["event_id", "cliente_id", "cuenta_id", "monto", "moneda", "estado",
                  "timestamp", "hash_evento", "procesado_en"]

# Order of preference among loads of one event, most significant first.
_PREFERENCE = ["procesado_en", "estado", "monto", "hash_evento",
               "cliente_id", "cuenta_id", "moneda", "timestamp"]


def current_ledger(ledger: DataFrame) -> DataFrame:
    """One row per ``event_id`` with the nine ledger columns (see module doc)."""
    best = F.max(F.struct(*[F.col(c) for c in _PREFERENCE])).alias("best")
    # Dealt out before it is grouped, the ledger is sorted once; few loads repeat,
    # so combining them on the map side first would only add a second sort.
    return (ledger.repartition("event_id").groupBy("event_id").agg(best)
            .select("event_id", *[F.col(f"best.{c}").alias(c) for c in LEDGER_COLUMNS[1:]]))


def ntz(text: str) -> Column:
    """A naive timestamp literal, independent of the session time zone."""
    return F.lit(text).cast("timestamp_ntz")


def month_bounds(year: int, month: int) -> tuple[str, str]:
    """First instant of the month and of the next, as naive timestamp text."""
    if not 1 <= month <= 12:
        raise ValueError(f"month must be 1 to 12, got {month}")
    nxt_y, nxt_m = (year + 1, 1) if month == 12 else (year, month + 1)
    return f"{year:04d}-{month:02d}-01 00:00:00", f"{nxt_y:04d}-{nxt_m:02d}-01 00:00:00"


def in_month(ts: Column, year: int, month: int) -> Column:
    """Half-open month range on a naive timestamp; a range, unlike ``year()``
    and ``month()``, is pushed down to the Parquet scan."""
    lo, hi = month_bounds(year, month)
    return (ts >= ntz(lo)) & (ts < ntz(hi))


def period_of(ts: Column) -> Column:
    """``yyyy-MM`` of a timestamp."""
    return F.date_format(ts, "yyyy-MM")


def period_label(year: int, month: int) -> str:
    return f"{year:04d}-{month:02d}"


def current_ledger_where(ledger: DataFrame, predicate: Column) -> DataFrame:
    """Current-ledger rows that satisfy ``predicate``.

    An event's current row can only satisfy the predicate if one of its loads
    does, so only the events with a matching load are reduced. The predicate
    reaches the scan that finds them, and adaptive execution picks the join.
    """
    candidates = ledger.filter(predicate).select("event_id")
    return current_ledger(ledger.join(candidates, "event_id", "left_semi")).filter(predicate)
