import random

import pytest
from brute import made_words

#: Extra columns with names that the operators use for their own.
CLASHING = ("id", "doc", "pos", "line", "body", "bitmap", "label", "group", "distance", "bits",
            "shard", "node", "key", "n", "host", "length", "piece", "paragraph")


def made_rows():
    """Texts made up for the tests: ordinary ones, near and exact copies, shared
    lines, one very long text, and the odd cases of a real table."""
    rng = random.Random(5)
    texts = [made_words(rng, rng.randint(1, 120)) for _ in range(60)]
    base = made_words(rng, 100).split()
    for k in range(12):
        copy = list(base)
        for _ in range(k % 4):
            copy[rng.randrange(100)] = "changed"
        texts.append(" ".join(copy))
    shared = "A line that many documents hold."
    texts += [made_words(rng, 30) + f"\n {shared.upper() if k % 2 else shared}\t\n" + made_words(rng, 9)
              for k in range(14)]
    texts += [texts[3]] * 4
    texts += [None, "", " \n\t\n", "\n", "one", "Two words", "É é\x1cß", "x " * 3000,
              made_words(rng, 20000), "a b c d e a b c d e", "same line\nsame line\nsame line",
              "%%% ### $$$ && <> | * " * 9]
    return [(i, t, ("en", "de", None)[i % 3], ("a", None)[i % 2]) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def rows():
    return made_rows()


@pytest.fixture(scope="session")
def documents(spark, rows):
    from pyspark.sql import functions as F

    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return docs.withColumns({c: F.lit("extra") for c in CLASHING}).repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)
