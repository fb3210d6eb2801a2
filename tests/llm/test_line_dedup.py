import brute
from txaudit.llm.line_dedup import drop_lines, line_report


def test_report_equals_brute_force(documents, rows):
    for least in (2, 10):
        got = line_report(documents, min_documents=least, keep_first=False).collect()
        assert sorted(map(tuple, got)) == brute.recurring_lines([r[:2] for r in rows], least)


def test_first_occurrence_stays(spark):
    docs = spark.createDataFrame([(i, f"Shared\nown {i}\n shared ") for i in range(9)],
                                 "doc_id long, text string").repartition(4)
    texts = [r["text"] for r in drop_lines(docs).collect()]
    assert sorted(len(t.split("\n")) for t in texts) == [1] * 8 + [2]
    assert all("own" in t for t in texts)


def test_a_line_in_most_ranges_is_one_line(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "'hot' AS text").repartition(7)
    report = line_report(docs, min_documents=3000, keep_first=False)
    assert report.where("n_dropped = 1").count() == 3000
    assert line_report(docs, min_documents=3001).where("n_dropped = 1").count() == 0


def test_repeated_rows_and_other_columns_stay(spark, documents):
    left = drop_lines(documents)
    assert left.columns == documents.columns and left.count() == documents.count()
    twice = spark.createDataFrame([(1, "a\nb")] * 2, "doc_id long, text string")
    assert [r["text"] for r in drop_lines(twice).collect()] == ["a\nb"] * 2


def test_no_rows(no_documents):
    assert line_report(no_documents).count() == 0
