"""Decoding of the broker feed.

A message carries a UTF-8 JSON payload in ``value``.  The eight event fields
are read by name from the payload when it is a JSON object.  A missing
field, a JSON null, a value of another JSON type, or a payload that is not a
JSON object gives null; a number written as text gives a null ``monto``,
while ``NaN`` stays ``NaN``.  Strings are kept exactly as sent.

A payload is parsed once, with ``from_json``, inside an array that a hash of
the payload closes: ``[payload, {"h": hash}]``.  The hash is found as second
and last element only if the payload is exactly one JSON value, so text after
the object, or a second object, is seen.  The fields are read as variants,
which keep their JSON type: a number sent where text is expected is not
turned into text, nor the text ``"NaN"`` into a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EVENT_FIELDS = ["event_id", "cliente_id", "cuenta_id", "monto", "moneda", "estado",
                "timestamp", "hash_evento"]
TEXT_FIELDS = [f for f in EVENT_FIELDS if f != "monto"]

# The event schema applied on read (money is a double on the wire).
EVENT_SCHEMA = T.StructType([
    T.StructField(f, T.DoubleType() if f == "monto" else T.StringType()) for f in EVENT_FIELDS])

# Schema of the broker messages as a file stream delivers them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

BRONZE_COLUMNS = EVENT_FIELDS + ["raw_value", "kafka_timestamp", "offset", "partition"]

_CLOSING = "h"
_PAYLOAD_SCHEMA = T.ArrayType(T.StructType(
    [T.StructField(f, T.VariantType()) for f in EVENT_FIELDS]
    + [T.StructField(_CLOSING, T.VariantType())]))
# NaN and Infinity, which producers may write, are accepted as numbers.
_PARSE_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}


def _closing(raw: Column) -> Column:
    return F.xxhash64(raw)


def _parse(raw: Column) -> Column:
    closed = F.concat(F.lit("["), raw, F.lit(f', {{"{_CLOSING}": '), _closing(raw).cast("string"),
                      F.lit("}]"))
    return F.from_json(closed, _PAYLOAD_SCHEMA, _PARSE_OPTIONS)


def _payload(raw: Column, parsed: Column) -> Column:
    """The fields of a payload that is one JSON object, else null."""
    closing = F.try_variant_get(F.get(parsed, F.lit(1))[_CLOSING], "$", "bigint")
    whole = (F.size(parsed) == 2) & (closing == _closing(raw)) & raw.rlike(r"^[ \t\n\r]*\{")
    return F.when(whole, F.get(parsed, F.lit(0)))


def _text(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _number(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return F.when(kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL"),
                  F.try_variant_get(value, "$", "double"))


def is_json_object(raw: Column) -> Column:
    """True when ``raw`` is one JSON object (``NaN``/``Infinity`` allowed)."""
    return _payload(raw, _parse(raw)).isNotNull()


def decode_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Bronze rows: the eight event fields, the payload text and the broker
    coordinates of every message, one row per message row, nothing dropped.
    Columns of ``messages`` named in ``keep`` stay as well."""
    keep = keep or []
    staged = messages.select(
        F.col("value").cast("string").alias("raw_value"),
        F.col("timestamp").alias("kafka_timestamp"), "offset", "partition", *keep)
    staged = staged.withColumn("_parsed", _parse(F.col("raw_value")))
    staged = staged.withColumn("_event", _payload(F.col("raw_value"), F.col("_parsed")))
    fields = [(_number if f == "monto" else _text)(F.col("_event")[f]).alias(f)
              for f in EVENT_FIELDS]
    return staged.select(*fields, "raw_value", "kafka_timestamp", "offset", "partition", *keep)


def monto_as_text(raw: Column) -> Column:
    """``monto`` when the payload sends it as a JSON string, else null."""
    return _text(_payload(raw, _parse(raw))["monto"])
