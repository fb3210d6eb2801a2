"""Canonical text of a stored JSON document, for re-checking its seal.

The canonical text keeps every string and number token exactly as written
in the stored document (so escapes and number spellings survive), sorts
object members by key in code-point order at every depth, keeps array order,
and joins with ``", "`` and ``": "`` and no other white space.

Stored documents are single JSON texts of bounded size (one per report), so
this is a per-row helper run as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Ship this module's code with the UDF, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WS = " \t\n\r"
#: A string, number, literal or sign of JSON, and the white space before it.
_TOKEN = re.compile(r"""[ \t\n\r]*+(?:
    (?P<string>"(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9A-Fa-f]{4}))*+")
    |(?P<plain>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null|NaN|-?Infinity)
    |(?P<sign>[][{},:]))""", re.VERBOSE)


def _parse(text: str) -> dict | list | str | None:
    """The value that ``text`` holds: an object as {"members": [(key, key as written,
    value)]}, an array as a list, all else as written; None if it is not JSON.

    Open objects and arrays are kept on a stack of their own, so that no depth of
    nesting is too great."""
    whole: list = []
    opened: list = [whole]
    key = None
    due = "value"
    i, end = 0, len(text.rstrip(_WS))
    while i < end:
        m = _TOKEN.match(text, i)
        if m is None or due == "nothing":
            return None
        i, token = m.end(), m[m.lastgroup]
        holder = opened[-1]
        if due in ("key", "key or end") and m["string"]:
            key, due = (json.loads(token), token), "colon"
        elif due == "colon" and token == ":":
            due = "value"
        elif due in ("value", "value or end") and (not m["sign"] or token in "[{"):
            value = token if not m["sign"] else [] if token == "[" else {"members": []}
            if isinstance(holder, dict):
                holder["members"].append((*key, value))
            else:
                holder.append(value)
            if m["sign"]:
                opened.append(value)
                due = "value or end" if token == "[" else "key or end"
            else:
                due = "comma or end"
        elif due == "comma or end" and token == ",":
            due = "key" if isinstance(holder, dict) else "value"
        elif due.endswith("or end") and token == ("}" if isinstance(holder, dict) else "]"):
            opened.pop()
            due = "comma or end"
        else:
            return None
        if len(opened) == 1:
            due = "nothing"
    return whole[0] if due == "nothing" else None


def _write(value: dict | list | str) -> str:
    out, left = [], [value]
    while left:
        node = left.pop()
        if isinstance(node, str):
            out.append(node)
            continue
        if isinstance(node, dict):
            members = sorted(node["members"], key=lambda m: m[0])
            parts = [part for _, raw, v in members for part in (", ", f"{raw}: ", v)]
            ends = "{}"
        else:
            parts, ends = [part for v in node for part in (", ", v)], "[]"
        left += [ends[1], *reversed(parts[1:]), ends[0]]
    return "".join(out)


def canonical_text(doc: str | None, drop_key: str | None = None) -> str | None:
    """Canonical text of ``doc`` without its top-level member ``drop_key``;
    None when ``doc`` is null or not one JSON object."""
    node = None if doc is None else _parse(doc)
    if not isinstance(node, dict):
        return None
    return _write({"members": [m for m in node["members"] if drop_key is None or m[0] != drop_key]})


@pandas_udf(StringType())
def canonical_without_seal(docs: pd.Series) -> pd.Series:
    """Canonical text of each report document without ``hash_integridad``."""
    return docs.map(lambda d: canonical_text(d, "hash_integridad"))
