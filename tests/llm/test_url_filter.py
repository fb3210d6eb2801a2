import pytest
from txaudit.llm.url_filter import judge_urls, labelled_urls, train

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("shop.org/a", "block")]


@pytest.fixture(scope="module")
def judged(spark):
    urls = ["http://A.Example.NET/en/1?q#f", "https://b.net/x", "https://b.net", "x.net/en/", None,
            "ftp://notexample.net/en/1", "http://casino-bets.example.com/en/4", "http://shop.org/ab",
            "http://www.readingroom.example.org/fr/2", "http://shop.org?u=http://b.net/", "http://",
            "http://b.net/x"]
    pages = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(urls)],
                                  "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "rule string, action string")
    got = judge_urls(pages, rules, train(labelled_urls(spark))).collect()
    assert len(got) == len(urls)
    return {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got}


def test_rules(judged):
    assert judged[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert judged[1] == ("b.net", "/x", "net/", "block") == judged[11]
    assert judged[2][:3] == ("b.net", "", None)
    assert judged[5] == ("notexample.net", "/en/1", "net/", "block")
    assert judged[7][2:] == ("shop.org/a", "block")
    assert judged[9][:3] == ("shop.org", "", None)


def test_addresses_without_host(judged):
    assert judged[3] == judged[4] == judged[10] == ("", "", None, "allow")


def test_classifier(judged):
    assert judged[6][2:] == (None, "block")
    assert judged[8][2:] == (None, "allow")
