"""Blocking of web addresses: rules by host and path, and a classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled addresses.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txaudit.llm.text import ascii_lower, literal_rows
from txaudit.sources.tables import read_table

#: Name parts of hosts that serve gambling, pills, adult pages, spam or tracking.
BLOCKED_PARTS = (
    "casino", "poker", "slots", "bets", "betting", "jackpot", "lottery", "roulette",
    "pills", "pharma", "viagra", "cialis", "adult", "xxx", "porn", "sex", "escort",
    "spam", "farm", "ads", "track", "tracker", "click", "popup", "banner", "malware",
    "phish", "warez", "crack", "keygen", "loan", "payday", "win", "free", "cheap", "x",
)
#: Name parts of ordinary hosts.
ALLOWED_PARTS = (
    "news", "library", "school", "garden", "history", "museum", "recipes", "weather", "travel",
    "science", "council", "theatre", "music", "books", "forum", "health", "sports", "city",
    "street", "bridge", "river", "mountain", "other", "thread", "nation", "station", "writer",
    "reader", "thing", "there", "tion", "ther", "ing", "and", "shore", "north", "mother", "wander",
)
#: Blocked (allowed) host and path beginnings; the longest that fits an address decides.
RULES = (("net/", "block"), ("example.net/en/", "allow"),
         ("example.com/de/", "block"), ("org/fr/", "allow"))

_SUBDOMAINS = ("", "www.", "m.", "blog.")
_PATHS = ("/en/1234", "/de/77/", "/fr/a.html", "/", "/es/5012", "/index.html", "/en/9/", "/fr/310")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The training table of some hundred addresses: two name parts of one
    kind make a host, each part with the next eight of its list; ``label`` 1 is
    to be blocked."""
    rows = []
    for label, parts, join in ((1.0, BLOCKED_PARTS, "-"), (0.0, ALLOWED_PARTS, "")):
        for i, part in enumerate(parts):
            for k in range(8):
                other = parts[(i + k + 1) % len(parts)]
                host = f"{_SUBDOMAINS[(i + k) % 4]}{part}{join}{other}.example"
                rows.append({"host": f"{host}.{('com', 'org', 'net')[(i + k) % 3]}",
                             "path": _PATHS[k], "label": label})
    return literal_rows(spark, rows, "host string, path string, label double")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    known = F.coalesce(F.instr(url, "://") > 0, F.lit(False))
    rest = F.substring(url, F.instr(url, "://") + 3, F.length(url))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return (F.when(known, ascii_lower(host)).otherwise(""), F.when(known, path).otherwise(""))


def train(urls: DataFrame, features: int = 1 << 14) -> PipelineModel:
    """Fit the classifier on ``host``, ``path`` and ``label``. ``urls`` is a
    small labelled table, not the corpus."""
    grams = [NGram(n=n, inputCol="chars", outputCol=f"grams{n}") for n in (3, 4, 5)]
    return Pipeline(stages=[
        SQLTransformer(statement="SELECT *, concat('^', host, '$', lower(path)) AS address"
                                 " FROM __THIS__"),
        RegexTokenizer(gaps=False, pattern="(?s).", toLowercase=False, inputCol="address",
                       outputCol="chars"),
        *grams,
        SQLTransformer(statement="SELECT *, concat(grams3, grams4, grams5) AS grams"
                                 " FROM __THIS__"),
        HashingTF(numFeatures=features, binary=True, inputCol="grams", outputCol="features"),
        LogisticRegression(regParam=0.01, maxIter=50),
    ]).fit(urls)


def longest_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``action`` of each distinct address that
    a rule fits. A rule is a host and the beginning of a path; it fits the host
    and its subdomains, and the longest one wins.

    Hosts are looked up by each of their endings, so any number of rules costs
    one hash join.
    """
    parts = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(parts)),
                          lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    split = rules.select("rule", "action", F.regexp_extract("rule", "^[^/]*", 0).alias("ending"),
                         F.regexp_extract("rule", "/.*$", 0).alias("beginning"))
    return (addresses.select("host", "path").distinct()
            .select("host", "path", F.explode(endings).alias("ending"))
            .join(split, "ending").where(F.col("path").startswith(F.col("beginning")))
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule"), "rule", "action")).alias("best"))
            .select("host", "path", "best.rule", "best.action"))


def judge_urls(pages: DataFrame, rules: DataFrame, model: PipelineModel, id_col: str = "page_id",
               url_col: str = "url", block_from: float = 0.8) -> DataFrame:
    """Per row of ``pages``: id, ``host``, ``path``, the ``rule`` that fits (or
    null), ``verdict`` (allow or block) and ``spam_probability``, the
    classifier's, which blocks from ``block_from`` on. Null addresses and those without ``://`` have an empty host
    and path and are allowed."""
    host, path = host_and_path(pages[url_col])
    pages = pages.select(pages[id_col], host.alias("host"), path.alias("path"))
    ruled = longest_rules(pages, rules)
    scored = model.transform(pages.select("host", "path").distinct()).select(
        "host", "path", vector_to_array("probability")[1].alias("spam_probability"))
    judged = scored.join(ruled, ["host", "path"], "left")
    by_model = F.when((F.col("spam_probability") >= block_from) & (F.col("host") != ""),
                      "block").otherwise("allow")
    return pages.join(judged, ["host", "path"], "left").select(
        id_col, "host", "path", "rule", F.coalesce("action", by_model).alias("verdict"),
        "spam_probability")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's address judged by RULES, else by the classifier."""
    rules = literal_rows(spark, [{"rule": r, "action": a} for r, a in RULES],
                         "rule string, action string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules, train(labelled_urls(spark)))
