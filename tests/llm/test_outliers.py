import random

import brute
import numpy as np
from txaudit.llm.outliers import judge_documents, robust_distances, text_statistics

FIELDS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_statistics_equal_brute_force(documents, rows):
    got = text_statistics(documents).select("doc_id", *FIELDS).collect()
    assert sorted(map(tuple, got)) == sorted((r[0], *brute.statistics(r[1])) for r in rows)


def test_base_rules_and_every_row(documents, rows):
    got = {r["doc_id"]: r for r in judge_documents(documents).collect()}
    assert len(got) == len(rows)
    for doc, text, *_ in rows:
        n, *_, repeated = brute.statistics(text)
        assert got[doc]["base_failed"] == (n < 10 or 100 * repeated > 20 * n)
        assert not (got[doc]["base_failed"] and got[doc]["kept"])


def test_outliers_do_not_hide_each_other(spark):
    """A fifth of the made-up vectors lie far off in one place. They must not
    draw the centre or the spread to themselves."""
    rng = np.random.default_rng(1)
    rows = [("g", False, *map(float, rng.normal(size=5))) for _ in range(400)]
    rows += [("g", True, *map(float, 12 + rng.normal(size=5))) for _ in range(100)]
    frame = spark.createDataFrame(rows, "group string, far boolean, x0 double, x1 double,"
                                        " x2 double, x3 double, x4 double")
    got = robust_distances(frame).collect()
    near = [r["distance"] for r in got if not r["far"]]
    far = [r["distance"] for r in got if r["far"]]
    assert max(near) < 40 < 200 < min(far)


def test_symbols_are_rejected_and_plain_text_kept(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8)))
    plain = [" ".join(word() for _ in range(rng.randint(30, 300))) for _ in range(200)]
    junk = [" ".join(word() + "%%%" for _ in range(100)) for _ in range(10)]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(plain + junk)],
                                 "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"] for r in judge_documents(docs).where("kept").collect()}
    assert kept == set(range(200))


def test_no_rows(no_documents):
    assert judge_documents(no_documents).count() == 0
