"""Benchmark passages in documents, found in spite of small edits.

By the q-gram lemma, a text with at most ``k`` edits of a passage of ``n``
characters shares at least ``n - q + 1 - k * q`` of its q-grams with it, all on
nearly the same diagonal. Shared q-grams are counted in overlapping bands of
diagonals; what reaches the bound is verified by an alignment within the band.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txaudit.llm.text import mix, slices
from txaudit.sources.tables import read_table

Q = 10
#: Edits allowed, as a share of a passage's characters.
EDITS = 0.06
#: Characters of passages that one scan of the documents looks for.
BLOCK = 4_000_000
_FILTER_BITS = 22
#: No character of any text.
_NOTHING = 0xFFFFFFFF
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _characters(text: str) -> np.ndarray:
    """Code points in lower case, one for each of the text's, and white space as
    blanks."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(x if len(x.lower()) != 1 else x.lower() for x in text)
    c = np.frombuffer(low.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    c[(c >= 9) & (c <= 13)] = 32
    return c


def _grams(characters: np.ndarray) -> np.ndarray:
    """A hash of each q-gram, from those of its halves."""
    n = len(characters) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    one = characters.astype(np.uint64) + np.uint64(1)
    two = one[:-1] + one[1:] * _BASE
    four = two[:-2] + two[2:] * _BASE ** 2
    eight = four[:-4] + four[4:] * _BASE ** 4
    return mix(eight[:n] + two[8:8 + n] * _BASE ** 8)


@dataclass
class PassageIndex:
    """The q-grams of a block of passages, with their places."""

    ids: list
    texts: list[np.ndarray]
    hashes: np.ndarray
    first: np.ndarray
    item: np.ndarray
    place: np.ndarray
    edits: np.ndarray
    bound: np.ndarray

    @classmethod
    def of(cls, passages: list[tuple[object, str]]) -> PassageIndex:
        texts = [_characters(t) for _, t in passages]
        grams = [_grams(t) for t in texts]
        n = np.array([len(g) for g in grams], np.int64)
        # As many edits as leave at least one q-gram whole.
        edits = np.minimum((EDITS * (n + Q - 1)).astype(np.int64), np.maximum(n - 1, 0) // Q)
        every = np.concatenate(grams)
        order = np.argsort(every, kind="stable")
        hashes, first = np.unique(every[order], return_index=True)
        return cls([i for i, _ in passages], texts, hashes, np.append(first, len(every)),
                   np.repeat(np.arange(len(n)), n)[order],
                   np.concatenate([np.arange(k) for k in n])[order], edits, n - edits * Q)

    def __post_init__(self) -> None:
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def __reduce__(self):
        return PassageIndex, (self.ids, self.texts, self.hashes, self.first, self.item,
                              self.place, self.edits, self.bound)

    def regions(self, characters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passage, first diagonal and number of diagonals of each band in which
        the shared q-grams reach the bound."""
        grams = _grams(characters)
        at = np.flatnonzero(self.filter[grams >> np.uint64(64 - _FILTER_BITS)])
        where = np.searchsorted(self.hashes, grams[at])
        where[where == len(self.hashes)] = 0
        same = self.hashes[where] == grams[at]
        at, where = at[same], where[same]
        count = self.first[where + 1] - self.first[where]
        entry = np.repeat(self.first[where] - np.cumsum(count) + count, count) \
            + np.arange(count.sum())
        item = self.item[entry]
        # Diagonals of one match differ by at most 2 * edits; every such range
        # lies within one band of twice its length.
        step = 2 * self.edits[item] + 1
        diagonal = np.repeat(at, count) - self.place[entry] + (1 << 20)
        band = diagonal // step
        key = (item << 40) + band
        keys, hits = np.unique(np.concatenate((key, key - 1)), return_counts=True)
        item = keys >> 40
        keep = hits >= self.bound[item]
        item, band = item[keep], (keys & ((1 << 40) - 1))[keep]
        step = 2 * self.edits[item] + 1
        return item, band * step - (1 << 20), 2 * step


def _align(patterns: list[np.ndarray], windows: list[np.ndarray],
           widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits of each pattern within its window, and where that match
    ends. A match may begin at any of the first ``width`` characters and stays
    within as many diagonals."""
    longest, width = max(map(len, patterns)), int(widths.max())
    p = np.full((len(patterns), longest), -1, np.int64)
    t = np.full((len(patterns), longest + width + 1), -2, np.int64)
    for k, (a, b) in enumerate(zip(patterns, windows)):
        p[k, :len(a)] = a
        t[k, :min(len(b), t.shape[1])] = b[:t.shape[1]]
    steps = np.arange(width)
    row = np.where(steps < widths[:, None], 0, 1 << 20)
    edits = np.zeros(len(patterns), np.int64)
    ends = np.zeros(len(patterns), np.int64)
    lengths = np.array([len(a) for a in patterns])
    for i in range(longest):
        new = row + (t[:, i:i + width] != p[:, i:i + 1])
        new[:, :-1] = np.minimum(new[:, :-1], row[:, 1:] + 1)
        row = np.minimum.accumulate(new - steps, axis=1) + steps
        for k in np.flatnonzero(lengths == i + 1):
            edits[k] = row[k].min()
            ends[k] = i + 1 + row[k].argmin()
    return edits, ends


def find_passages(text: str | None, index: PassageIndex) -> list[tuple[int, int, int, int]]:
    """Each passage of ``index`` in ``text``: its number, start, end, edits."""
    characters = _characters(text or "")
    item, first, width = index.regions(characters)
    if not len(item):
        return []
    slack = index.edits[item]
    # A match that lacks characters runs on diagonals before the text's first one, so
    # the text is preceded by places that match nothing.
    start, widths = first - slack, width + 2 * slack
    ahead = max(0, -int(start.min()))
    padded = np.concatenate((np.full(ahead, _NOTHING, np.uint32), characters))
    texts = [index.texts[i] for i in item]
    edits, ends = _align(texts, [padded[ahead + s:ahead + s + len(p) + w + 1] for s, p, w in
                                 zip(start, texts, widths)], widths)
    found = {}
    for k in np.flatnonzero(edits <= slack):
        end = int(min(max(start[k] + ends[k], 0), len(characters)))
        # The same alignment backwards from the end gives the start.
        spare = int(slack[k])
        back = np.concatenate((np.full(spare, _NOTHING, np.uint32),
                               characters[max(0, end - len(texts[k]) - spare):end][::-1]))
        _, length = _align([texts[k][::-1]], [back], np.array([1 + 2 * spare]))
        begin = max(0, end - int(min(length[0], len(back)) - spare))
        found[(int(item[k]), end)] = (int(item[k]), begin, end, int(edits[k]))
    return sorted(found.values())


def passage_blocks(benchmark: DataFrame, id_col: str = "item_id",
                   text_col: str = "text") -> Iterator[PassageIndex]:
    """The benchmark in indexed blocks of bounded size; each is looked for in a
    scan of its own. Passages of fewer than Q characters match nothing."""
    block: list[tuple[object, str]] = []
    size = 0
    rows = benchmark.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .where(F.length("text") >= Q)
    for row in rows.toLocalIterator():
        block.append((row["id"], row["text"]))
        size += len(row["text"])
        if size >= BLOCK:
            yield PassageIndex.of(block)
            block, size = [], 0
    if block:
        yield PassageIndex.of(block)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """Every benchmark passage in ``docs``: document id, ``item_id``, ``start``
    and ``end`` (in characters) and ``edits``.

    Null and empty texts hold none; rows with equal texts are all reported. An
    empty benchmark gives no rows.
    """
    own = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kinds = [d.schema[c].dataType.simpleString() for d, c in
             ((docs, id_col), (benchmark, item_col))]
    schema = f"id {kinds[0]}, item_id {kinds[1]}, start long, end long, edits long"
    found = own.sparkSession.createDataFrame([], schema)
    for index in passage_blocks(benchmark, item_col):
        def scan(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(doc, index.ids[i], *span) for doc, text in zip(batch["id"], batch["text"])
                        for i, *span in find_passages(text, index)]
                out = pd.DataFrame(rows, columns=["id", "item_id", "start", "end", "edits"])
                yield out.astype({"id": batch["id"].dtype}) if rows else out.iloc[:0]
        found = found.unionByName(own.mapInPandas(scan, schema))
    return found.withColumnsRenamed({"id": id_col, "item_id": item_col})


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    def clean(index: PassageIndex):
        def judge(text: pa.Array) -> pa.Array:
            return pa.array([not find_passages(t, index) for part in slices(text, 200) for t in part],
                            pa.bool_())
        return F.arrow_udf(judge, "boolean")

    for index in passage_blocks(benchmark):
        docs = docs.where(clean(index)(docs[text_col]))
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of the benchmark table in the documents table."""
    return find_leaks(read_table(spark, data_dir, "documents"),
                      read_table(spark, data_dir, "benchmark"))
