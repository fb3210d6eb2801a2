import hashlib
import math
import random

import numpy as np
import pytest
from txaudit.llm.vector_codes import compress, nearest


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """Codes, errors and codebook hash by comparing every part with every entry."""
    kept = sorted((i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def find(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            own = {}
            for v in cut:
                own.setdefault(find(v[p], books[p])[1], []).append(v[p])
            books[p] = [[sum(c) // len(own[k]) for c in zip(*own[k])] if k in own else e
                        for k, e in enumerate(books[p])]
    found = [[find(v[p], books[p]) for p in range(parts)] for v in cut]
    totals = {}
    for (_, _, label), own in zip(kept, found):
        totals[label] = totals.get(label, 0) + sum(d for d, _ in own)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode())
    return [(i, "".join(f"{k:02x}" for _, k in own), sum(d for d, _ in own), totals[label],
             digest.hexdigest()) for (i, _, label), own in zip(kept, found)]


def made_vectors(n, width=8, seed=3):
    rng = random.Random(seed)
    rows = [(i, [round(rng.gauss(0, 0.2), 2) for _ in range(width)], rng.choice([0, 1, None]))
            for i in range(n)]
    return rows + [(n, None, 1), (n + 1, [None] * width, 1), (n + 2, [math.nan] * width, 2),
                   (n + 3, [math.inf] + [0.0] * (width - 1), 2), (n + 4, [], 0),
                   (n + 5, rows[0][1], 0), (n + 6, [100.0, -100.0] * (width // 2), 1)]


@pytest.mark.parametrize("n", [5, 700])
def test_codes_equal_a_full_comparison(spark, n):
    rows = made_vectors(n)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int") \
        .selectExpr("*", "'x' AS code", "'x' AS vector", "0 AS id").repartition(3)
    got = sorted(map(tuple, compress(table).collect()))
    exact = [(i, v and [x if x is None else float(np.float32(x)) for x in v], label)
             for i, v, label in rows]
    assert got == plain_codes(exact)


@pytest.mark.parametrize("spread", [1, 400, 1 << 25])
def test_search_finds_the_nearest_entry(spread):
    rng = np.random.default_rng(1)
    parts = rng.integers(-spread, spread + 1, (900, 4))
    entries = rng.integers(-spread, spread + 1, (200, 4))
    code, distance = nearest(parts, entries)
    full = ((parts[:, None].astype(object) - entries[None]) ** 2).sum(2)
    assert (distance == full.min(1)).all()
    assert code.tolist() == [row.tolist().index(min(row)) for row in full]


def test_extreme_and_uneven_vectors(spark):
    rows = [(i, [3e38, -3e38, 1.0, 2.0, 3.0], 1) for i in range(3)] + [(9, [1.0], 1)]
    got = compress(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert [r["error"] for r in got.collect()] == [0, 0, 0]


def test_no_vectors(spark):
    none = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    assert compress(none).count() == 0
    assert compress(none.limit(0)).columns == compress(none).columns
