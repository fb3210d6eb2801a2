import random

import brute
from txaudit.llm.shingle_join import connected, near_duplicates


def test_equals_brute_force(documents, rows):
    got = sorted(map(tuple, near_duplicates(documents).collect()))
    assert got == brute.components([r[:2] for r in rows])


def test_links_close_to_the_bound(spark):
    """Made-up sets of all sizes, each with copies just within and beyond 75 %."""
    rng = random.Random(2)
    texts = []
    for size in [5, 6, 7, 8, 9, 11, 14, 20, 33, 60, 150, 400] * 3:
        words = [f"w{rng.randrange(10**6)}" for _ in range(size + 4)]
        texts.append(" ".join(words))
        for cut in {max(1, round(size * share)) for share in (0.2, 0.24, 0.25, 0.26, 0.3)}:
            texts.append(" ".join(words[cut:]))
            texts.append(" ".join(words[:-cut // 2] + ["new"] * (cut // 3)))
    docs = list(enumerate(texts))
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    assert sorted(map(tuple, near_duplicates(frame).collect())) == brute.components(docs)


def test_shared_passage_links_nothing(spark):
    rng = random.Random(3)
    passage = " ".join(f"p{i}" for i in range(60))
    docs = [(i, " ".join(f"w{rng.randrange(10**6)}" for _ in range(50)) + " " + passage)
            for i in range(300)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert near_duplicates(frame).where("component_id != doc_id").count() == 0


def test_chain_is_one_component(spark):
    edges = spark.range(1, 300).selectExpr("id AS a", "id - 1 AS b").repartition(3)
    got = connected(edges).collect()
    assert {r["node"] for r in got} == set(range(1, 300))
    assert {r["component"] for r in got} == {0}


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(4, "a b c"), (4, "a b c"), (None, "a b c"), (9, "A B C")],
                                 "doc_id long, text string")
    got = near_duplicates(docs).collect()
    assert {(r["doc_id"], r["component_id"]) for r in got} == {(4, 4), (9, 4), (None, 4)}
    assert len(got) == 4


def test_no_rows(no_documents):
    assert near_duplicates(no_documents).count() == 0
