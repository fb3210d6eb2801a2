"""JSON text built from columns, byte for byte, for seals and messages.

``to_json`` cannot produce the sealed form: it drops nulls, writes no spaces
after separators and prints ``11500000.0`` as ``1.15E7``.  These helpers
build the text with string expressions that stay inside whole-stage code
generation:

* strings are JSON strings with quote, backslash and control characters
  escaped (short escapes for ``\\b \\f \\n \\r \\t``, ``\\u00xx`` otherwise),
  non-ASCII kept or, with ``ascii_only``, written as lower-case ``\\uxxxx``
  escapes of its UTF-16 code units (so characters beyond the basic plane
  become surrogate pairs; DEL is escaped too, as JSON writers do in ASCII
  mode);
* numbers are the shortest decimal that reads back as the same double, with
  at least one fractional digit (``150000.0``, ``387766.77``), ``NaN`` and
  ``Infinity`` as such;
* naive timestamps are ``yyyy-MM-ddTHH:mm:ss`` plus ``.ffffff`` when the
  microseconds are not zero;
* null is ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Short escapes of JSON, in the order they are applied (backslash first).
_SHORT_ESCAPES = [("\\", "\\\\"), ('"', '\\"'), ("\b", "\\b"), ("\f", "\\f"),
                  ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")]
_SHORT_CODES = {ord(a) for a, _ in _SHORT_ESCAPES}
_NEEDS_ESCAPE = '[\\x00-\\x1f"\\\\]'
_NON_ASCII = "[^\\x00-\\x7e]"


def _escape_body(c: Column) -> Column:
    out = c
    for plain, escaped in _SHORT_ESCAPES:
        out = F.replace(out, F.lit(plain), F.lit(escaped))
    for code in range(0x20):
        if code not in _SHORT_CODES:
            out = F.replace(out, F.lit(chr(code)), F.lit(f"\\u{code:04x}"))
    return F.when(c.rlike(_NEEDS_ESCAPE), out).otherwise(c)


def _ascii_escape(c: Column) -> Column:
    """Non-ASCII characters of ``c`` as ``\\uxxxx`` escapes of UTF-16 units."""
    units = F.regexp_extract_all(F.hex(F.encode(c, "UTF-16BE")), F.lit("(.{4})"), 1)
    as_text = F.transform(
        units,
        lambda u: F.when(u < F.lit("007F"), F.char(F.conv(u, 16, 10).cast("bigint")))
        .otherwise(F.concat(F.lit("\\u"), F.lower(u))))
    return F.when(c.rlike(_NON_ASCII), F.array_join(as_text, "")).otherwise(c)


def json_string(c: Column, ascii_only: bool = False) -> Column:
    """``c`` as a JSON string token, or ``null``."""
    body = _escape_body(c)
    if ascii_only:
        body = _ascii_escape(body)
    return F.when(c.isNull(), F.lit("null")).otherwise(F.concat(F.lit('"'), body, F.lit('"')))


def shortest_decimal(d: Column) -> Column:
    """A double as its shortest round-trip decimal in plain notation with at
    least one fractional digit; ``NaN``, ``Infinity``, ``-Infinity`` as such.

    Starts from the JVM's shortest form (``1.15E7``, ``1.0E-5``) and moves
    the decimal point by the exponent.
    """
    s = d.cast("string")
    neg = s.startswith("-")
    body = F.when(neg, F.substr(s, F.lit(2), F.length(s))).otherwise(s)
    mant = F.substring_index(body, "E", 1)
    exp = F.substring_index(body, "E", -1).try_cast("int")
    int_digits = F.substring_index(mant, ".", 1)
    frac_digits = F.regexp_replace(F.substring_index(mant, ".", -1), "0+$", "")
    digits = F.concat(int_digits, frac_digits)
    point = F.length(int_digits) + exp
    n = F.length(digits)
    expanded = (
        F.when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
        .when(point > 0, F.concat(F.substr(digits, F.lit(1), point), F.lit("."),
                                  F.substr(digits, point + 1, n)))
        .otherwise(F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)))
    sign = F.when(neg, F.lit("-")).otherwise(F.lit(""))
    inf = float("inf")
    return (F.when(d.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(d), F.lit("NaN"))
            .when(d == F.lit(inf), F.lit("Infinity"))
            .when(d == F.lit(-inf), F.lit("-Infinity"))
            .when(body.contains("E"), F.concat(sign, expanded))
            .otherwise(s))


def naive_iso(ts: Column) -> Column:
    """A naive timestamp as ``yyyy-MM-ddTHH:mm:ss[.ffffff]`` text (null stays null)."""
    frac = F.date_format(ts, "SSSSSS")
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
                    F.when(frac != "000000", F.concat(F.lit("."), frac)).otherwise(F.lit("")))


def json_raw(text: Column) -> Column:
    """An already-formed JSON token, or ``null``."""
    return F.coalesce(text, F.lit("null"))


def json_object(members: list[tuple[str, Column]]) -> Column:
    """``{"k": v, ...}`` with ``", "`` and ``": "`` separators, members in the
    given order; each value must already be a JSON token."""
    parts: list[Column] = [F.lit("{")]
    for i, (key, value) in enumerate(members):
        parts.append(F.lit(("" if i == 0 else ", ") + f'"{key}": '))
        parts.append(value)
    parts.append(F.lit("}"))
    return F.concat(*parts)
