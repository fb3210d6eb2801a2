"""National IDs and addresses in made-up values."""

from __future__ import annotations

import pytest

from txaudit.operators.leaks import sensitive_values

# Invented for the test: text, whether it holds an ID, whether it holds an address.
VALUES = [
    ("12345678-5", True, False), ("12.345.678-5", True, False), ("12345678-4", False, False),
    ("see 12345678-5, please", True, False), ("x12345678-5", False, False),
    (".12345678-5", False, False), ("12345678-5x", False, False), ("12345678-5.", True, False),
    ("12.345678-5", False, False), ("112345678-5", False, False),
    ("12345678-4 and 12345678-5", True, False), ("ana@example.org", False, True),
    ("ana@example", False, False), ("@example.org", False, False), ("ana @example.org", False, False),
    ("ana@example.o", False, False), ("", False, False), (None, None, None),
]


def check_digit(number: int) -> str:
    total = sum(int(d) * w for d, w in zip(reversed(str(number)), (2, 3, 4, 5, 6, 7, 2, 3)))
    return {11: "0", 10: "K"}.get(11 - total % 11, str(11 - total % 11))


@pytest.mark.parametrize("text,has_id,has_address", VALUES)
def test_one_value(spark, text, has_id, has_address):
    row = sensitive_values({"t": spark.createDataFrame([(text, 1)], "note string, n int")}).first()
    assert tuple(row) == ("t", "note", int(text is not None), int(bool(has_id)),
                          int(bool(has_address)), False)


def test_check_digits_in_bytes_and_overlapping_ids(spark):
    numbers = [1_000_000 + 7_919 * i for i in range(2000)]
    rows = [(f"{n}-{d}".encode(), f"{n}-{d.lower()}") for n in numbers for d in "0123456789K"]
    got = sensitive_values({"t": spark.createDataFrame(rows, "value binary, email string")},
                           as_text=("value",)).collect()
    assert [tuple(r) for r in got] == [("t", "value", 22000, 2000, 0, False),
                                       ("t", "email", 22000, 2000, 0, True)]
    inner = f"5.345.678-{check_digit(5345678)}"
    both = spark.createDataFrame([(f"12345678-{inner}",), (f"12345679-{inner}",)], "a string")
    assert sensitive_values({"t": both}).first()["con_rut"] == 2
