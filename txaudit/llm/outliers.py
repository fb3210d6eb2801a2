"""Quality rules for documents, and outliers among those that pass.

Fixed rules reject texts that are too short or repeat themselves. The others
are described by a vector of statistics. For every language and source, the
minimum covariance determinant estimates centre and spread from the most
central three quarters of the vectors, and documents far from the centre by
Mahalanobis distance are rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txaudit.llm.text import SPACES, words
from txaudit.session import materialize
from txaudit.sources.tables import read_table

WINDOW = 5
#: Share of a group's vectors that the estimates rest on.
CORE = 0.75
#: Sources with fewer usable documents are estimated together, by language.
MIN_GROUP = 100
STEPS = 4
#: Least standard deviation of each statistic, so that one that hardly varies
#: in a group doesn't reject every document in which it differs a little.
SPREAD = {"x0": 1.0, "x1": 0.1, "x2": 0.3, "x3": 0.5, "x4": 0.7}
#: Median of the chi-squared distribution with as many degrees of freedom.
_MEDIAN = 4.351
#: Squared distance from which a document is an outlier.
CUTOFF = 120.0


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    and ``n_repeat_words`` of each text; all 0 for null and empty texts.

    Repeated windows are found by sorting the hashes of a text's windows, and
    only in texts that have any.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    df = docs.withColumns({
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "_lines": lines, "_words": words(text)})
    df = df.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_grams": F.slice(
            F.transform("_words", lambda w, i: F.xxhash64(
                w, *(F.get("_words", i + k) for k in range(1, WINDOW)))),
            1, F.greatest(F.size("_words") - (WINDOW - 1), F.lit(0)))}).drop("_lines", "_words")
    df = df.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_grams")) < F.size("_grams"),
        F.sort_array(F.transform("_grams", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda p, k: p["h"] == F.get("_sorted", k)["h"]
    df = df.withColumn("_at", F.sort_array(F.transform(
        F.filter("_sorted", lambda p, k: F.coalesce(same(p, k - 1), F.lit(False))
                 | F.coalesce(same(p, k + 1), F.lit(False))), lambda p: p["i"])))
    new = F.transform("_at", lambda p, k: F.least(
        F.lit(WINDOW), F.coalesce(F.get("_at", k + 1) - p, F.lit(WINDOW))))
    return df.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(new, F.lit(0), lambda a, n: a + n), F.lit(0)).cast("long")).drop(
        "_grams", "_sorted", "_at")


def _vector() -> dict[str, Column]:
    """The statistics as roughly normal figures that don't grow with length."""
    n = F.greatest("n_words", F.lit(1))
    rate = lambda c: F.log1p(100 * F.col(c) / n)
    return {"x0": F.log1p("n_words"), "x1": F.log1p(F.col("word_chars") / n),
            "x2": rate("n_symbols"), "x3": rate("n_dup_lines"), "x4": rate("n_repeat_words")}


def _moments(rows: DataFrame) -> DataFrame:
    """Centre and the Cholesky factor of the covariance matrix, per group."""
    xs = list(SPREAD)
    pairs = [(a, b) for i, a in enumerate(xs) for b in xs[:i + 1]]
    sums = rows.groupBy("group").agg(
        *(F.avg(x).alias(f"m_{x}") for x in xs),
        *(F.covar_pop(a, b).alias(f"c_{a}_{b}") for a, b in pairs))
    for i, a in enumerate(xs):
        for j, b in enumerate(xs[:i + 1]):
            rest = F.col(f"c_{a}_{b}") - reduce(
                lambda s, k: s + F.col(f"l_{a}_{k}") * F.col(f"l_{b}_{k}"), xs[:j], F.lit(0.0))
            sums = sums.withColumn(f"l_{a}_{b}", rest / F.col(f"l_{b}_{b}") if a != b else F.sqrt(
                F.greatest(rest, F.lit(0.0)) + SPREAD[a] ** 2))
    return sums.drop(*(f"c_{a}_{b}" for a, b in pairs))


def _distances(rows: DataFrame, moments: DataFrame) -> DataFrame:
    """``rows`` with ``distance``, the squared Mahalanobis distance."""
    df = rows.join(moments, "group")
    xs = list(SPREAD)
    for i, a in enumerate(xs):
        df = df.withColumn(f"z_{a}", (F.col(a) - F.col(f"m_{a}") - reduce(
            lambda s, b: s + F.col(f"l_{a}_{b}") * F.col(f"z_{b}"), xs[:i], F.lit(0.0)))
            / F.col(f"l_{a}_{a}"))
    return df.withColumn("distance", reduce(
        lambda s, x: s + F.col(f"z_{x}") ** 2, xs, F.lit(0.0))).select(*rows.columns, "distance")


def _quantile(rows: DataFrame, share: float, name: str) -> DataFrame:
    return rows.groupBy("group").agg(
        F.percentile_approx("distance", F.lit(share), F.lit(10_000)).alias(name))


def robust_distances(rows: DataFrame) -> DataFrame:
    """``rows`` (with ``group`` and the vector) with ``distance``: squared, from
    the centre of the group's core, scaled so that its median is that of normal
    data. Each step estimates from the vectors nearest to the last centre, which
    never raises the determinant."""
    middle = rows.groupBy("group").agg(
        *(F.percentile_approx(x, F.lit(0.5), F.lit(10_000)).alias(f"m_{x}") for x in SPREAD))
    start = rows.join(middle, "group").withColumn("distance", reduce(
        lambda s, x: s + ((F.col(x) - F.col(f"m_{x}")) / SPREAD[x]) ** 2, SPREAD, F.lit(0.0)))
    distances = start.select(*rows.columns, "distance")
    for _ in range(STEPS):
        cut = _quantile(distances, CORE, "cut")
        core = distances.join(cut, "group").where("distance <= cut")
        distances = _distances(rows, materialize(_moments(core)))
    scale = _quantile(distances, 0.5, "middle")
    return distances.join(scale, "group").withColumn("distance", F.col("distance") / F.greatest(
        F.col("middle") / _MEDIAN, F.lit(0.25))).drop("middle")


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Per row of ``docs``: id, statistics, ``base_failed`` (fewer than 10 words,
    or over a fifth of the words repeated), ``kept`` and ``distance`` (null if
    ``base_failed``).

    Null languages and sources are groups of their own; sources with fewer than
    MIN_GROUP usable documents are put together by language.
    """
    own = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"),
                      F.to_json(F.struct(docs[lang_col].alias("l"))).alias("lang"),
                      F.to_json(F.struct(docs[lang_col].alias("l"), docs[source_col].alias("s")))
                      .alias("own_group"))
    stats = text_statistics(own).drop("text").withColumns(_vector()).withColumn(
        "base_failed", (F.col("n_words") < 10)
        | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    stats = materialize(stats)
    sizes = stats.where("NOT base_failed").groupBy("own_group").count()
    usable = stats.where("NOT base_failed").join(sizes, "own_group").withColumn(
        "group", F.when(F.col("count") >= MIN_GROUP, F.col("own_group")).otherwise(F.col("lang")))
    out = ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
           "base_failed"]
    judged = robust_distances(usable).select(
        *out, (F.col("distance") <= CUTOFF).alias("kept"), "distance")
    failed = stats.where("base_failed").select(
        *out, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance"))
    return judged.unionByName(failed).withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return judge_documents(read_table(spark, data_dir, "documents"))
