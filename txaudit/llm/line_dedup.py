"""Removal of lines that recur across documents.

Line hashes, not texts, are dealt out by range and sorted by hash, document and
position. Each range is read in that order; lines to drop come back as one
compressed bitmap per document, which is then laid over the text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import zip_longest

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txaudit.llm.text import SPACES, ascii_lower
from txaudit.session import materialize
from txaudit.sources.tables import read_table

_LINE = "line_hash long, doc long, pos int"


def _documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each text with the number that stands for its document: a hash of id and
    text, so that rows with one id and different texts stay apart."""
    text = F.coalesce(docs[text_col], F.lit(""))
    return docs.select(F.xxhash64(docs[id_col], text).alias("doc"), text.alias("body"))


def _runs(table: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of each run of one hash, the end of the last, and the number of
    documents in each; rows are in order of hash and document."""
    h, doc = table["line_hash"], table["doc"]
    new = np.concatenate(([True], h[1:] != h[:-1]))
    starts = np.flatnonzero(new)
    new_doc = new | np.concatenate(([True], doc[1:] != doc[:-1]))
    return starts, np.append(starts[1:], len(h)), np.add.reduceat(new_doc.astype(np.int64), starts)


def _whole(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray] | None:
    """All rows of one range. A range is an even share of the lines, whatever
    their keys, as one key's lines may go on in the next."""
    rows = [b for b in batches if b.num_rows]
    if not rows:
        return None
    table = pa.Table.from_batches(rows)
    return {name: table.column(name).to_numpy() for name in table.column_names}


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last run of a range, which may go on beyond it."""
    from pyspark import TaskContext

    table = _whole(batches)
    if table is None:
        return
    starts, ends, documents = _runs(table)
    part = TaskContext.get().partitionId()
    ids = sorted({0, len(starts) - 1})
    yield pa.RecordBatch.from_pydict({
        "part": pa.array([part] * len(ids), pa.int32()),
        "line_hash": pa.array([int(table["line_hash"][starts[i]]) for i in ids], pa.int64()),
        "first_doc": pa.array([int(table["doc"][starts[i]]) for i in ids], pa.int64()),
        "last_doc": pa.array([int(table["doc"][ends[i] - 1]) for i in ids], pa.int64()),
        "documents": pa.array([int(documents[i]) for i in ids], pa.int64())})


def _joined_edges(edges: list) -> tuple[dict[int, int], dict[int, int]]:
    """Of hashes whose lines lie in several ranges: the number of documents,
    and the range that holds the first line."""
    documents: dict[int, int] = {}
    home: dict[int, int] = {}
    previous = None
    for e in sorted(edges, key=lambda e: (e.part, e.line_hash)):
        goes_on = previous is not None and previous.line_hash == e.line_hash
        same = goes_on and previous.last_doc == e.first_doc
        documents[e.line_hash] = documents.get(e.line_hash, 0) + e.documents - same
        home.setdefault(e.line_hash, e.part)
        previous = e
    return documents, home


def recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    min_documents: int = 2, keep_first: bool = True) -> DataFrame:
    """The lines to drop, as (doc, pos): those whose key is in at least
    ``min_documents`` documents, but for its first line if ``keep_first``.

    A line's key is the line without white space at its ends, A-Z lower-cased;
    lines without a key never recur.
    """
    key = ascii_lower(F.btrim(F.col("line"), F.lit(SPACES)))
    lines = (_documents(docs, id_col, text_col)
             .select("doc", F.posexplode(F.split("body", "\n", -1)).alias("pos", "line"))
             .where(key != "").select(F.xxhash64(key).alias("line_hash"), "doc", "pos"))
    # Written first, as finding the ranges would otherwise read every text again.
    lines = materialize(materialize(lines).repartitionByRange("line_hash", "doc", "pos")
                        .sortWithinPartitions("line_hash", "doc", "pos"))
    edges = lines.mapInArrow(_edges, "part int, line_hash long, first_doc long, last_doc long,"
                                     " documents long").collect()
    spread, home = _joined_edges(edges)

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        table = _whole(batches)
        if table is None:
            return
        starts, ends, documents = _runs(table)
        first_here = np.ones(len(starts), bool)
        for i in {0, len(starts) - 1}:
            h = int(table["line_hash"][starts[i]])
            documents[i] = spread[h]
            first_here[i] = home[h] == TaskContext.get().partitionId()
        gone = np.repeat(documents >= min_documents, ends - starts)
        if keep_first:
            gone[starts[first_here]] = False
        yield pa.RecordBatch.from_pydict({"doc": table["doc"][gone], "pos": table["pos"][gone]})

    return lines.mapInArrow(drop, "doc long, pos int")


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 min_documents: int = 2, keep_first: bool = True) -> DataFrame:
    """One row per document that loses lines: its number ``doc``, and
    ``bitmap``, zlib-compressed, with a bit for each line up to the last one
    that goes: 1 keeps it, 0 drops it. Documents without a row keep all."""

    @F.pandas_udf("binary")
    def pack(positions: pd.Series) -> pd.Series:
        def bits(p: np.ndarray) -> bytes:
            flags = np.ones(int(p.max()) + 1, np.uint8)
            flags[p] = 0
            return zlib.compress(np.packbits(np.append(flags, np.ones(-len(flags) % 8, np.uint8)))
                                 .tobytes())
        return positions.map(bits)

    return (recurring_lines(docs, id_col, text_col, min_documents, keep_first)
            .groupBy("doc").agg(F.collect_list("pos").alias("positions"))
            .select("doc", pack("positions").alias("bitmap")))


def _kept(text: str, bitmap: bytes | None) -> tuple[str, int, int]:
    lines = text.split("\n")
    if bitmap is None:
        return text, len(lines), 0
    bits = np.frombuffer(zlib.decompress(bitmap), np.uint8)
    kept = [line for line, keep in zip_longest(lines, np.unpackbits(bits)[:len(lines)],
                                               fillvalue=1) if keep]
    return "\n".join(kept), len(lines), len(lines) - len(kept)


def drop_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               min_documents: int = 2, keep_first: bool = True) -> DataFrame:
    """``docs`` without the lines that recur: all columns and rows, with the
    lines left joined by line breaks in ``text_col``.

    A null or empty text is one empty line and stays as it is. Rows with equal
    id and text count as one document and lose the same lines. Other columns
    are not read.
    """
    bitmaps = keep_bitmaps(docs, id_col, text_col, min_documents, keep_first)

    @F.pandas_udf("string")
    def apply(text: pd.Series, bitmap: pd.Series) -> pd.Series:
        return pd.Series([t if t is None or b is None else _kept(t, b)[0]
                          for t, b in zip(text, bitmap)], dtype=object)

    text = docs[text_col]
    number = F.xxhash64(docs[id_col], F.coalesce(text, F.lit("")))
    joined = docs.join(bitmaps, number == bitmaps["doc"], "left")
    return joined.select(*(apply(text, bitmaps["bitmap"]).alias(c) if c == text_col else docs[c]
                           for c in docs.columns))


def line_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                min_documents: int = 2, keep_first: bool = True) -> DataFrame:
    """Per row of ``docs``: its id, ``n_lines``, ``n_dropped`` and
    ``kept_sha256``, the hash of the text that is left."""
    bitmaps = keep_bitmaps(docs, id_col, text_col, min_documents, keep_first)

    @F.pandas_udf("n_lines long, n_dropped long, kept_sha256 string")
    def report(text: pd.Series, bitmap: pd.Series) -> pd.DataFrame:
        rows = (_kept(t, b) for t, b in zip(text, bitmap))
        return pd.DataFrame([(n, gone, hashlib.sha256(t.encode()).hexdigest())
                             for t, n, gone in rows],
                            columns=["n_lines", "n_dropped", "kept_sha256"])

    text = F.coalesce(docs[text_col], F.lit(""))
    joined = docs.join(bitmaps, F.xxhash64(docs[id_col], text) == bitmaps["doc"], "left")
    return joined.select(docs[id_col], report(text, bitmaps["bitmap"]).alias("r")).select(
        id_col, "r.*")


def recurring_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table without any line that ten documents or more share."""
    return line_report(read_table(spark, data_dir, "documents"), min_documents=10,
                       keep_first=False)
