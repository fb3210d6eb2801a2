"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Those in their usual form are found by their form and are the seeds. The words around
seeds give patterns, such as "phone :" before a number. Patterns and everything that
looks a little like an identifier make up a graph, which is scored in rounds: a pattern
by how many of its instances are known to be of one kind, an instance by its best
pattern. Instances of patterns with high confidence are identifiers too, in forms that
no seed has: numbers without a country code, addresses in a local network, mistyped
cards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txaudit.session import work_dir
from txaudit.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
_EMAIL, _IP, _CARD, _PHONE = range(4)

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits that doesn't begin an address doesn't hold the beginning of one.
_ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
_CALL = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")

#: What may be an identifier: anything around an @, groups of digits, and groups of
#: hexadecimal digits with colons.
_AROUND = re.compile(r"@[^\s@<>()\[\]{},;:\"']+")
_DIGITS = re.compile(r"(?<!\w)\(?[0-9](?:[ ()./-]{0,2}[0-9]){2,}(?!\w)")
_COLONS = re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])")
_TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]")
#: Characters on either side of an instance that its patterns are taken from.
_REACH = 60

Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    doubled = "0246813579"
    return not (sum(map(int, digits[-1::-2])) + sum(int(doubled[int(d)]) for d in digits[-2::-2])) % 10


def _around_signs(text: str, local: str | None, domain: re.Pattern) -> Iterator[tuple[int, int]]:
    """Each @ with the run before it (of ``local`` characters, or up to white space) and
    what ``domain`` matches from it on. The text is gone through once."""
    end, sign = 0, text.find("@")
    while sign >= 0:
        head = text[end:sign]
        size = len(head) - len(head.rstrip(local)) if local else len((head.split() or [""])[-1]) \
            if head[-1:].strip() else 0
        found = domain.match(text, sign) if size else None
        if found:
            yield sign - size, found.end()
        end = found.end() if found else sign + 1
        sign = text.find("@", end)


def seeds(text: str) -> list[Span]:
    """Identifiers of the usual form, as (start, kind, end), in order."""
    found = [(a, _EMAIL, b) for a, b in _around_signs(text, _LOCAL, _DOMAIN)]
    for m in _ADDRESS.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            found.append((m.start(), _IP, m.end()))
    for m in _NUMBER.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), _CARD, m.end()))
    for m in _CALL.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), _PHONE, m.end()))
    return sorted(found)


def _likely(text: str, taken: list[Span]) -> list[tuple[int, int, list[int]]]:
    """What may be an identifier and overlaps none of ``taken`` nor each other: start,
    end and the kinds that it can be of. Short numbers can be of none; they show what
    else a pattern stands beside."""
    found = [(a, b, [_EMAIL]) for a, b in _around_signs(text, None, _AROUND)]
    found += [(m.start(), m.end(), [_IP]) for m in _COLONS.finditer(text) if m[0].strip(":")]
    for m in _DIGITS.finditer(text):
        n = sum(map(str.isdigit, m[0]))
        found.append((m.start(), m.end(), [k for k, low, high in ((_CARD, 12, 19), (_PHONE, 7, 15))
                                           if low <= n <= high]))
    out, end = [], 0
    taken = sorted((a, b) for a, _, b in taken)
    at = 0
    for start, stop, kinds in sorted(found):
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if start >= end and (at == len(taken) or taken[at][0] >= stop):
            out.append((start, stop, kinds))
            end = stop
    return out


def patterns(text: str, start: int, end: int) -> list[str]:
    """The two words or signs before an instance, and the one before with the one after."""
    before = ["^", "^", *_TOKEN.findall(text[max(0, start - _REACH):start].lower())]
    after = [*_TOKEN.findall(text[end:end + _REACH].lower())[:1], "$"]
    return [f"{before[-2]} {before[-1]} _", f"{before[-1]} _ {after[0]}"]


def _instance(text: str) -> str:
    """An instance without what differs between ways to write it."""
    return text.lower() if "@" in text or ":" in text else "".join(filter(str.isdigit, text))


def _scan(docs: DataFrame, id_col: str, text_col: str, keep_text: bool) -> DataFrame:
    """Per document its ``seeds``, and all ``instances`` with their patterns."""
    kind = docs.schema[id_col].dataType.simpleString()
    span = "start int, kind int, end int"

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            base, instances = [], []
            for text in batch["text"]:
                if not text or not _MARK.search(text):
                    base.append([])
                    instances.append([])
                    continue
                own = seeds(text)
                base.append([dict(zip(("start", "kind", "end"), s)) for s in own])
                rows = [(a, b, [k], True) for a, k, b in own]
                rows += [(*found, False) for found in _likely(text, own)]
                instances.append([{
                    "start": a, "end": b, "kinds": kinds, "seed": seed,
                    "instance": _instance(text[a:b]), "patterns": patterns(text, a, b)}
                    for a, b, kinds, seed in rows])
            out = batch if keep_text else batch[["id"]]
            yield out.assign(seeds=base, instances=instances)

    text = ", text string" if keep_text else ""
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInPandas(
        scan, f"id {kind}{text}, seeds array<struct<{span}>>, instances array<struct<start int,"
              " end int, kinds array<int>, seed boolean, instance string, patterns array<string>>>")


def confident_patterns(links: DataFrame, known: DataFrame, confidence: float) -> DataFrame:
    """The patterns that stand beside one kind of identifier: ``pattern``, ``kind``, ``score``.

    ``links`` joins each pattern with each of its instances once, ``known`` gives instances
    a kind and a score. A pattern's score is the summed score of one kind over the number
    of all its instances and one more, so few instances never suffice.
    """
    scored = links.join(known, "instance", "left")
    sums = scored.groupBy("pattern").agg(F.count("*").alias("n"), *(
        F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)).alias(name)
        for k, name in enumerate(KINDS)))
    best = F.greatest(*(F.struct((F.col(name) / (F.col("n") + 1)).alias("score"),
                                 F.lit(k).alias("kind")) for k, name in enumerate(KINDS)))
    return sums.select("pattern", best.alias("best")).select("pattern", "best.*") \
        .where(F.col("score") >= confidence)


def find_identifiers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     confidence: float = 0.8, rounds: int = 3, keep_text: bool = False) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``seeds`` (identifiers of the usual form) and
    ``found`` (those that patterns discover), as arrays of start, kind (a place in
    ``KINDS``) and end, counted in code points; with ``keep_text`` also ``text``.

    Null and empty texts hold none. Copies of a text count once as evidence but are each
    searched. A discovered identifier is reported wherever it occurs, and never overlaps
    a seed.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "identifiers")
    _scan(docs, id_col, text_col, keep_text).withColumn("row", F.monotonically_increasing_id()) \
        .write.parquet(f"{folder}/scan")
    scan = spark.read.parquet(f"{folder}/scan")
    instances = scan.select("row", F.explode("instances").alias("i")).select("row", "i.*")
    # What is a seed in one place is known in all, in whatever way it is written there.
    instances.groupBy("instance").agg(
        F.min(F.when(F.col("seed"), F.col("kinds")[0])).alias("kind")).where("kind IS NOT NULL") \
        .withColumn("score", F.lit(1.0)).write.parquet(f"{folder}/known0")
    instances.select(F.explode("patterns").alias("pattern"), "instance", "kinds").groupBy(
        "pattern", "instance").agg(F.first("kinds").alias("kinds")).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    certain = known = spark.read.parquet(f"{folder}/known0")
    for k in range(1, rounds + 1):
        strong = confident_patterns(links.drop("kinds"), known, confidence)
        reached = links.join(strong, "pattern").where(F.array_contains("kinds", F.col("kind")))
        best = reached.join(certain, "instance", "left_anti").groupBy("instance").agg(
            F.max(F.struct("score", "kind")).alias("best")).select("instance", "best.kind", "best.score")
        certain.unionByName(best).write.parquet(f"{folder}/known{k}")
        known = spark.read.parquet(f"{folder}/known{k}")
    span = F.struct("start", "kind", "end")
    found = instances.where("NOT seed").join(known, "instance").where(
        F.array_contains("kinds", F.col("kind"))).groupBy("row").agg(F.collect_list(span).alias("found"))
    return scan.join(found, "row", "left").select(
        "id", *(["text"] if keep_text else []), "seeds",
        F.coalesce("found", F.array().cast("array<struct<start:int,kind:int,end:int>>"))
        .alias("found"))


def mask_identifiers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     **options) -> DataFrame:
    """The id and text of each row, with every identifier replaced by its kind in
    brackets. Null texts stay null; of overlapping identifiers the first is named."""
    @F.pandas_udf("string")
    def mask(text: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for t, own in zip(text, spans):
            parts, at = [], 0
            for s in own if t is not None else ():
                if s["start"] >= at:
                    parts += [t[at:s["start"]], f"[{KINDS[s['kind']]}]"]
                at = max(at, s["end"])
            out.append(t if t is None else "".join(parts) + t[at:])
        return pd.Series(out, dtype=object)

    all_spans = F.sort_array(F.concat("seeds", "found"))
    return find_identifiers(docs, id_col, text_col, keep_text=True, **options).select(
        F.col("id").alias(id_col), mask("text", all_spans).alias(text_col))


def _listed(spans: Column) -> Column:
    """Spans as text: kind:start:end by start, then kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"], s["end"])), ",")


def document_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in the documents table: the number of identifiers of the usual form,
    a hash of their places, and the places of all that were found."""
    found = find_identifiers(read_table(spark, data_dir, "documents"))
    counts = [F.size(F.filter("seeds", lambda s: s["kind"] == k)).cast("long").alias(f"n_{name}")
              for k, name in enumerate(KINDS)]
    return found.select(F.col("id").alias("doc_id"), *counts,
                        F.sha2(_listed(F.col("seeds")).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.concat("seeds", "found")).alias("spans"))
