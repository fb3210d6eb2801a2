"""Words, shingles and columns shared by the corpus operators.

Words are runs of anything but the six ASCII white-space characters. The numpy
helpers hash whole Arrow batches of texts at once, so no Python loop runs over
words or characters.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[ord(c) for c in SPACES]] = True
_BYTE = np.arange(256, dtype=np.uint64)
_BYTE[65:91] += np.uint64(32)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    return F.translate(text, UPPER, LOWER)


def words(text: Column) -> Column:
    """The words of ``text``; none for null and for white space alone."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(
        F.split(bare, "[ \\t\\n\\x0B\\f\\r]+"))


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every bit of the input moves half of the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(_BYTE + np.uint64(1))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    size = 1 << max(16, (n - 1).bit_length())
    if size not in _powers:
        _powers.clear()
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            t = np.full(size, base, np.uint64)
            t[0] = 1
            tables.append(np.multiply.accumulate(t))
        _powers[size] = tuple(tables)
    return _powers[size]


def chunks(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, int]]:
    """Row ranges of ``batch`` of about CHUNK_BYTES of text each, so that the
    arrays of one step stay small whatever the batch holds."""
    text = batch.column(column)
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(text), 0)))
    start = 0
    while start < len(ends):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + CHUNK_BYTES, "right")))
        yield start, stop
        start = stop


def slices(text: pa.Array, rows: int) -> Iterator[list[str | None]]:
    """The texts as lists of ``rows`` each, so that only a few at a time are
    Python strings beside the batch that they come from."""
    for start in range(0, len(text), rows):
        yield text.slice(start, rows).to_pylist()


def text_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins (with the
    end at last); null is an empty text."""
    text = pc.fill_null(text, "").cast(pa.large_string())
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
    if text.buffers()[2] is None or not len(text):
        return np.zeros(0, np.uint8), np.zeros(len(text) + 1, np.int64)
    data = np.frombuffer(text.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def word_hashes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, A-Z lower-cased, and where each text's words
    begin (with the end at last)."""
    data, bounds = text_bytes(text)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    solid = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.concatenate(([False], solid[:-1]))
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    after = np.concatenate((solid[1:], [False]))
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    power, inverse = _power_tables(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[:len(data)], out=total[1:])
    return (mix((total[ends] - total[starts]) * inverse[starts]),
            np.searchsorted(starts, bounds))


def shingle_hashes(text: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every window of ``size`` words, and where each text's windows
    begin. A text with fewer words has one window, of all its words; a text
    without words has none."""
    word, bounds = word_hashes(text)
    counts = np.diff(bounds)
    windows = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    out = np.concatenate(([0], np.cumsum(windows)))
    row = np.repeat(np.arange(len(counts)), windows)
    first = np.arange(out[-1]) - out[row] + bounds[row]
    length = np.minimum(counts[row], size)
    padded = np.concatenate((word, np.zeros(size, np.uint64)))
    value = length.astype(np.uint64)
    for k in range(size):
        value = mix(value * np.uint64(_BASE) + np.where(k < length, padded[first + k], 0))
    return value, out


def literal_rows(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table of ``rows`` that Spark itself parses from one literal."""
    return spark.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))
