"""Customers, IDs and addresses here are made up for the tests."""

from __future__ import annotations

import random

from txaudit.operators.linkage import components, linked_customers

CUSTOMERS = "cliente_id string, rut string, email string, kyc_status string"


def union_find(nodes, links):
    parent = {n: n for n in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in nodes}


def test_components_equal_union_find(spark):
    rng = random.Random(6)
    names = [f"n{k:04}" for k in range(900)]
    shuffled = rng.sample(names[:300], 300)
    links = list(zip(shuffled, shuffled[1:]))                       # one long chain
    links += [("n0300", n) for n in names[301:500]]                 # a star
    links += [tuple(rng.sample(names[500:], 2)) for _ in range(180)] + links[:9]
    want = {a: r for a, r in union_find(names, links).items() if a != r}
    got = components(spark.createDataFrame(links, "a string, b string").repartition(3))
    assert dict(map(tuple, got.collect())) == want


def test_linked_by_id_address_and_account(spark):
    clientes = spark.createDataFrame([
        ("C1", "12.345.678-k", None, "VERIFIED"), ("C2", "12345678K", " Ana@X.cl ", "BLOCKED"),
        ("C3", None, "ana@x.cl", "PENDING"), ("C4", "-", "  ", "BLOCKED"), ("C5", "", "", "BLOCKED"),
        ("C6", "1-9", "b@x.cl", "blocked"), ("C7", None, None, "VERIFIED")], CUSTOMERS)
    ledger = spark.createDataFrame(
        [("C6", "A1"), ("C7", "A1"), ("C7", "A1"), ("C9", "A2"), ("C4", "A2"), ("C5", None),
         (None, "A1"), ("C1", "a1")], "cliente_id string, cuenta_id string")
    got = sorted(map(tuple, linked_customers(clientes, ledger).collect()))
    assert got == [("C1", "C1", "VERIFIED", 3, 1), ("C2", "C1", "BLOCKED", 3, 1),
                   ("C3", "C1", "PENDING", 3, 1), ("C6", "C6", "blocked", 2, 0),
                   ("C7", "C6", "VERIFIED", 2, 0)]
    assert linked_customers(clientes.limit(0), ledger).count() == 0
