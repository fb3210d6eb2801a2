"""Spelling variants: words that differ by one character, found by an index of
variable-length grams.

A word, with a mark at either end, has one gram from each of its characters on. A gram
starts with two characters and grows while it is too frequent to tell words apart, up
to a greatest length; the dictionary holds the frequent grams, those that grow. How a
gram grows depends on its own characters alone, so an edit affects just the grams
that span its place. Of two words one edit apart, all other grams are the same and lie
equally far from the start or the end. So for each place of an edit the lists of the
grams it leaves are merged by joining on one hash of them all, and the pairs found are
verified.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txaudit.session import work_dir
from txaudit.sources.tables import read_table

#: A to Z and the letters of Latin-1, one byte each; the lower case of A-Z only.
_LETTERS = re.compile(rb"[a-z\xC0-\xFF]+")
_HELD_WORDS = 200_000
_HELD_LETTERS = 1 << 20
_SHORTEST, _LONGEST = 2, 3
#: A gram is frequent in more than one word of so many.
_FREQUENT = 2000
_START, _END = "^", "$"


def _typed(word: bytes, seed: int, every: int) -> bytes:
    """``word``, or the word without one letter if its hash falls so."""
    text = word if word.isascii() else word.decode("latin-1").encode()
    h = zlib.crc32(text, seed)
    if h % every:
        return word
    at = h % len(word)
    return word[:at] + word[at + 1:]


def word_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                typo_every: int | None = None) -> DataFrame:
    """How often each word (runs of Latin letters, A-Z in lower case) occurs in all
    whole texts: ``word`` and ``n``. Null texts have no words.

    With ``typo_every``, one in so many pairs of document and word is misspelt: it
    lacks the letter that a CRC-32 of both chooses. This gives known variants to
    measure a search on.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_pydict({
                "word": pa.array([w.decode("latin-1") for w in held], pa.string()),
                "n": pa.array(held.values(), pa.int64())})
            held.clear()
            return out

        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                own = _LETTERS.findall((text.as_py() or "").encode("latin-1", "replace").lower())
                if typo_every:
                    seed = zlib.crc32(f"{doc.as_py() or ''}:".encode())
                    for word, n in Counter(own).items():
                        held[_typed(word, seed, typo_every)] += n
                else:
                    held.update(own)
                if len(held) > _HELD_WORDS:
                    yield flush()
        yield flush()

    return (docs.select(docs[id_col].cast("string"), docs[text_col])
            .mapInArrow(count, "word string, n long")
            .where("word != ''").groupBy("word").agg(F.sum("n").alias("n")))


def frequent_grams(words: DataFrame) -> set[str]:
    """The grams, shorter than the longest, that more than one word of ``_FREQUENT``
    holds. Of two characters each, they are fewer than a hundred squared."""
    marked = F.concat(F.lit(_START), "word", F.lit(_END))
    grams = F.concat(*(F.transform(F.sequence(F.lit(1), F.length(marked) - (size - 1)),
                                   lambda at: F.substring(marked, at, F.lit(size)))
                       for size in range(_SHORTEST, _LONGEST)))
    least = words.count() / _FREQUENT
    held = words.select(F.explode(F.array_distinct(grams)).alias("gram")).groupBy("gram").count()
    return {r["gram"] for r in held.where(F.col("count") > least).collect()}


def grams(marked: str, frequent: set[str]) -> list[tuple[int, int]]:
    """Start and end of each gram of a marked word."""
    out = []
    for start in range(len(marked) - _SHORTEST + 1):
        end = start + _SHORTEST
        while end < min(len(marked), start + _LONGEST) and marked[start:end] in frequent:
            end += 1
        out.append((start, end))
    return out


@lru_cache(maxsize=1 << 18)
def _number(*token: object) -> int:
    return int.from_bytes(hashlib.blake2b(repr(token).encode(), digest_size=8).digest(), "little")


def merged_lists(word: str, frequent: set[str]) -> Iterator[tuple[int, int, int]]:
    """For each place of an edit, what it leaves of ``word``: the letter from 1 on, 1 if
    the edit takes this letter and 0 if it lies before it, and the sum of the hashes of
    all grams that it doesn't reach. Those before it go by their distance from the
    start, those after it by that from the end."""
    marked = _START + word + _END
    size = len(marked)
    before, after = [0] * (size + 1), [0] * (size + 2)
    for start, end in grams(marked, frequent):
        before[end] += _number(marked[start:end], start)
        after[start] = _number(marked[start:end], start - size)
    before, after = list(accumulate(before)), list(accumulate(reversed(after)))[::-1]
    for at in range(1, size):
        for taken in (0, 1):
            if at + taken < size:
                total = before[at] + after[at + taken] + _number(at, size - taken)
                yield at, taken, (total & (1 << 64) - 1) - (1 << 63)


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of ``words`` (``word``, ``n``) that differ by exactly one inserted,
    deleted or replaced character, in both directions: ``word``, ``near``, ``near_n``.

    A word is listed twice for each of its letters, so the index grows with the square
    of a word's length. It is far larger than the words that Spark estimates it by, so
    the join is told to sort it and never to broadcast it."""
    frequent = frequent_grams(words)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema({"merged": pa.int64(), "word": pa.string(), "n": pa.int64(),
                           "at": pa.int32(), "taken": pa.int32()})

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), kinds)], schema=kinds)

        for batch in batches:
            rows, held = [], 0
            for word, n in zip(*(c.to_pylist() for c in batch.columns)):
                for at, taken, merged in merged_lists(word, frequent):
                    rows.append((merged, word, n, at, taken))
                    held += len(word)
                    if held > _HELD_LETTERS:
                        yield table(rows)
                        rows, held = [], 0
            if rows:
                yield table(rows)

    lists = words.select("word", "n").mapInArrow(
        index, "merged long, word string, n long, at int, taken int")
    a, b = lists.alias("a"), lists.alias("b")

    def left(side: str) -> Column:
        """The word without what the edit takes."""
        return F.expr(f"concat(left({side}.word, {side}.at - 1),"
                      f" substring({side}.word, {side}.at + {side}.taken))")

    # A letter taken from a run of equal ones gives the same word wherever it stood;
    # only the first place counts.
    first = F.expr("""a.taken = b.taken OR a.at = 1 OR
        substring(if(a.taken = 1, a.word, b.word), a.at, 1) != substring(a.word, a.at - 1, 1)""")
    return (a.join(b.hint("merge"), (F.col("a.merged") == F.col("b.merged")) & (F.col("a.at") == F.col("b.at"))
                   & (F.col("a.taken") + F.col("b.taken") > 0)
                   & (F.col("a.word") != F.col("b.word")) & (left("a") == left("b")) & first)
            .select("a.word", F.col("b.word").alias("near"), F.col("b.n").alias("near_n")))


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """``words`` (``word``, each once, and ``n``) with the word that each is a variant of.

    ``form`` is the most frequent word one edit away (of equally frequent ones the first
    in code-point order) if it is at least ``ratio`` times as frequent, and ``form_n`` its
    frequency; ``root`` follows the forms to the last one and is the word itself where
    there is none; ``n_near`` counts the words one edit away.

    Every joined table grows with the vocabulary, and none is broadcast.
    """
    spark = words.sparkSession
    folder = work_dir(spark, "spellings")
    words.select("word", "n").write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")) \
        .write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    found = words.join(near.hint("merge"), "word", "left").withColumn("has_form", F.coalesce(
        -F.col("best.less") >= ratio * F.col("n"), F.lit(False)))
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                         F.when(F.col("has_form"), F.col("best.near")).alias("form"),
                         F.when(F.col("has_form"), -F.col("best.less")).alias("form_n"))
    found.write.parquet(f"{folder}/forms")
    found = spark.read.parquet(f"{folder}/forms")
    steps = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Each form is ``ratio`` times as frequent as the one before, so chains are short,
    # and every round doubles the part of them that a step covers.
    most = words.agg(F.max("n")).first()[0] or 1
    for k in range(max(1, math.ceil(math.log(most, ratio))).bit_length()):
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps.join(ahead.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root")) \
            .write.parquet(f"{folder}/roots{k}")
        steps = spark.read.parquet(f"{folder}/roots{k}")
    return found.join(steps.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants among the words of six letters or more that the documents table,
    with one word in 199 misspelt, holds five times or more."""
    words = word_counts(read_table(spark, data_dir, "documents"), typo_every=199)
    return group_variants(words.where((F.length("word") >= 6) & (F.col("n") >= 5)))
