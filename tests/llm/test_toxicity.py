import random

import numpy as np
from brute import made_words
from txaudit.llm.toxicity import _Codes, best_limit, score_column, train

#: Stand-ins for insults, made up for the test.
MARKS = ["glorp", "vexnar", "drubble"]


def made_labelled(n, seed):
    rng = random.Random(seed)
    for i in range(n):
        words = made_words(rng, rng.randint(30, 200)).split()
        toxic = int(i % 4 == 0)
        for _ in range(4 * toxic):
            words[rng.randrange(len(words))] = rng.choice(MARKS)
        yield i, " ".join(words), toxic


def test_unseen_texts(spark):
    learn = spark.createDataFrame(list(made_labelled(400, 1)), "doc_id long, text string, toxic int")
    model = train(learn.drop("toxic"), learn.select("doc_id", "toxic"))
    new = spark.createDataFrame(list(made_labelled(200, 2)), "doc_id long, text string, toxic int")
    got = new.select("toxic", score_column(new, model).alias("score")).collect()
    right = sum((r["score"] >= 0.5) == bool(r["toxic"]) for r in got)
    assert right >= 190


def test_odd_texts_and_labels(spark, documents, no_documents):
    learn = spark.createDataFrame([*made_labelled(100, 1), (500, None, 1), (501, "x", None)],
                                  "doc_id long, text string, toxic int")
    model = train(learn.drop("toxic"), learn.select("doc_id", "toxic"))
    scores = [r[0] for r in documents.select(score_column(documents, model)).collect()]
    assert len(scores) == documents.count() and all(0 <= s <= 1 for s in scores)
    assert no_documents.select(score_column(no_documents, model)).count() == 0


def test_nothing_to_learn_from(spark, documents):
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    model = train(documents, labels)
    assert {r[0] for r in documents.select(score_column(documents, model)).collect()} == {0.0}


def right_calls(spark, rows):
    """The share of the last third of ``rows`` that a model of the others tells right."""
    docs = spark.createDataFrame([(i, t, y) for i, (t, y) in enumerate(rows)],
                                 "doc_id long, text string, toxic int")
    cut = 2 * len(rows) // 3
    learn, new = docs.where(docs["doc_id"] < cut), docs.where(docs["doc_id"] >= cut)
    model = train(learn.drop("toxic"), learn.select("doc_id", "toxic"))
    got = new.select("toxic", score_column(new, model).alias("score")).collect()
    return sum((r["score"] >= 0.5) == bool(r["toxic"]) for r in got) / len(got)


def test_words_that_begin_alike_differ():
    codes = _Codes()
    assert codes.of("worthless") != codes.of("worthwhile") and codes.of("worth") not in codes.of("worthless")


def test_scripts_without_spaces(spark):
    # Random characters; the one fixed pair or word is made up as the insult.
    for letters, insult in (([chr(0x4E00 + k) for k in range(300)], "甲癸"),
                            ([chr(0x0E01 + k) for k in range(40)], "โง่ง")):
        rng, rows = random.Random(4), []
        for i in range(450):
            clauses = ["".join(rng.choices(letters, k=20)) for _ in range(8)]
            if i % 3 == 0:
                clauses = [c[:12] + insult + c[12:] for c in clauses]
            rows.append(("。".join(clauses), int(i % 3 == 0)))
        assert right_calls(spark, rows) >= 0.95


def test_insults_that_begin_like_ordinary_words(spark):
    rng, rows = random.Random(3), []
    for i in range(450):
        words = made_words(rng, 60).split()
        for _ in range(4):  # made-up stand-ins for 'worthless' and 'worthy'
            words[rng.randrange(60)] = "glorpless" if i % 3 == 0 else "glorpy"
        rows.append((" ".join(words), int(i % 3 == 0)))
    assert right_calls(spark, rows) >= 0.95


def test_rare_insults(spark):
    # Made-up insults, each in one of fifty toxic texts.
    rng, rows = random.Random(5), []
    insults = ["".join(rng.choices("klmnoprstuvwxyz", k=5)) for _ in range(50)]
    for i in range(4500):
        words = made_words(rng, 40).split()
        for _ in range(4 * (i % 3 == 0)):
            words[rng.randrange(40)] = insults[i // 3 % 50]
        rows.append((" ".join(words), int(i % 3 == 0)))
    assert right_calls(spark, rows) >= 0.95


def test_the_limit_lies_above_texts_without_signs():
    # Most ordinary texts score 0.12, as do a few toxic ones; other toxic texts score more.
    scores = np.array([0.12] * 90 + [0.3] * 2 + [0.12, 0.2, 0.3, 0.9])
    labels = np.array([0] * 92 + [1] * 4)
    assert best_limit(scores, labels) == 0.2
    assert best_limit(np.array([0.1, 0.2, 0.7, 0.8]), np.array([0, 0, 1, 1])) == 0.7
