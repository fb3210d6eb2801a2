"""National IDs and e-mail addresses in the values of text columns, whatever the
columns are called."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txaudit.operators.access import SENSITIVE_KEYWORDS, first_keyword

# An ID is looked for at each of its possible starts, so one that begins with the
# check digit of another is seen too.
_ID = (r"(?<![A-Za-z0-9.])(?=((?:[0-9]{7,8}|[0-9]{1,2}\.[0-9]{3}\.[0-9]{3})-[0-9Kk])"
       r"(?![A-Za-z0-9]))[0-9]")
_ADDRESS = r"[A-Za-z0-9]@[A-Za-z0-9-]+\.[A-Za-z]{2}"
# Weights of an ID's digits, from the right.
_WEIGHTS = (2, 3, 4, 5, 6, 7, 2, 3)


def _check_digit_fits(found: Column) -> Column:
    digits = F.lpad(F.translate(F.substring_index(found, "-", 1), ".", ""), 8, "0")
    total = reduce(lambda a, b: a + b, (F.substring(digits, 8 - i, 1).cast("int") * w
                                        for i, w in enumerate(_WEIGHTS)))
    right = F.substring(F.lit("0123456789K0"), F.lit(12) - total % 11, F.lit(1))
    return F.upper(F.substring_index(found, "-", -1)) == right


def holds_national_id(text: Column) -> Column:
    """Whether ``text`` holds a national ID with the right check digit."""
    return F.exists(F.regexp_extract_all(text, F.lit(_ID), F.lit(1)), _check_digit_fits)


def holds_address(text: Column) -> Column:
    """Whether ``text`` holds an e-mail address."""
    return text.rlike(_ADDRESS)


def sensitive_values(tables: dict[str, DataFrame], as_text: tuple[str, ...] = ()) -> DataFrame:
    """For every string column of ``tables``, and the binary columns named in
    ``as_text`` as UTF-8: its values, how many hold an ID or an address, and whether
    its name alone would have given it away. Each table is read once."""
    found = []
    for name, table in tables.items():
        columns = [f.name for f in table.schema.fields
                   if f.dataType.typeName() in ("string", "varchar", "char") or f.name in as_text]
        if not columns:
            continue
        text = {c: table[c].cast("string") for c in columns}
        totals = table.agg(*(F.struct(
            F.lit(name).alias("tabla"), F.lit(c).alias("columna"), F.count(x).alias("n_valores"),
            F.count_if(holds_national_id(x)).alias("con_rut"),
            F.count_if(holds_address(x)).alias("con_email"),
            first_keyword(F.lit(c), SENSITIVE_KEYWORDS).isNotNull().alias("por_nombre")).alias(c)
            for c, x in text.items()))
        found.append(totals.select(F.inline(F.array(*(totals[c] for c in columns)))))
    return reduce(DataFrame.unionByName, found)
