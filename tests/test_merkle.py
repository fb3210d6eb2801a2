"""Merkle roots against a plain tree, over more leaves than one block holds."""

from __future__ import annotations

import hashlib

from txaudit.operators.merkle import merkle_roots


def _root(level: list[bytes]) -> str:
    while len(level) > 1:
        level = [hashlib.sha256(b"".join(level[i:i + 2])).digest() if i + 1 < len(level)
                 else level[i] for i in range(0, len(level), 2)]
    return level[0].hex()


def test_roots_equal_a_plain_tree(spark):
    sizes = {"one": 1, "three": 3, "block": 1024, "more": 2500}
    leaves = {g: [hashlib.sha256(f"{g}{i}".encode()).digest() for i in range(n)]
              for g, n in sizes.items()}
    leaves["abc"] = [hashlib.sha256(c).digest() for c in (b"a", b"b", b"c")]
    rows = [(g, f"{i:05d}", leaf.hex()) for g, found in leaves.items()
            for i, leaf in enumerate(found)]
    df = spark.createDataFrame(rows + [(None, "x", "00")], "g string, k string, seal string")
    got = {r["g"]: (r["n"], r["root"])
           for r in merkle_roots(df.repartition(5), "g", "k", "seal").collect()}
    assert got == {g: (len(found), _root(found)) for g, found in leaves.items()}
    assert got["abc"][1] == "7075152d03a5cd92104887b476862778ec0c87be5c2fa1c0a90f87c49fad6eff"


def test_no_leaves(spark):
    df = spark.createDataFrame([], "g string, k string, seal string")
    assert merkle_roots(df, "g", "k", "seal").count() == 0
