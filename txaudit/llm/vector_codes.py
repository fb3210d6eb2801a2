"""Product codes of embedding vectors, found by equal-average search.

A vector is cut into equal parts, and each part is written as the number of the
nearest entry of its own codebook. The sums of two points' components, squared
gap over dimension, never exceed their squared distance. So the entries are kept
in order of their sums, and a part's search starts at its own sum and goes
outward until no entry beyond can be as near as the best one found.

All arithmetic is on whole numbers, so codes, errors and codebooks don't depend
on how the rows are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txaudit.session import work_dir
from txaudit.sources.tables import read_table, spread

#: Components beyond this count as this, so that squared errors fit 64 bits.
LIMIT = 1 << 26
#: Parts of similar sums that search together, and entries they look at in one step.
_TILE, _STEP = 256, 32


def _distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of every part to every entry."""
    largest = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    if 4 * parts.shape[1] * int(largest) ** 2 < 1 << 53:  # doubles hold every step exactly
        p, e = parts.astype(float), entries.astype(float)
        return ((p * p).sum(1)[:, None] - 2 * (p @ e.T) + (e * e).sum(1)).astype(np.int64)
    return ((parts[:, None, :] - entries[None]) ** 2).sum(2)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` the number of the nearest row of ``entries``, the
    lowest of equally near ones, and its squared distance. Both are int64."""
    dims = parts.shape[1]
    by_sum = np.argsort(entries.sum(1), kind="stable")
    sums = entries.sum(1)[by_sum]
    own = parts.sum(1)
    order = np.argsort(own, kind="stable")
    best = np.full(len(parts), np.iinfo(np.int64).max)
    code = np.zeros(len(parts), np.int64)

    def look(rows: np.ndarray, low: int, high: int) -> None:
        """Compares ``rows`` with the entries from ``low`` to ``high`` in order of sums."""
        numbers = np.sort(by_sum[low:high])
        found = _distances(parts[rows], entries[numbers])
        at = found.argmin(1)
        distance, number = found[np.arange(len(rows)), at], numbers[at]
        nearer = (distance < best[rows]) | ((distance == best[rows]) & (number < code[rows]))
        best[rows[nearer]], code[rows[nearer]] = distance[nearer], number[nearer]

    def near(rows: np.ndarray, gap: np.ndarray) -> np.ndarray:
        """Whether an entry whose sum differs by ``gap`` may be as near as the best."""
        return gap <= np.sqrt(best[rows].astype(float) * dims) * (1 + 1e-12)

    for start in range(0, len(parts), _TILE):
        tile = order[start:start + _TILE]
        low = max(0, int(np.searchsorted(sums, own[tile[0]])) - _STEP // 2)
        high = min(len(sums), int(np.searchsorted(sums, own[tile[-1]], "right")) + _STEP // 2)
        look(tile, low, high)
        down = up = tile
        while low and len(down := down[near(down, own[down] - sums[low - 1])]):
            look(down, max(0, low - _STEP), low)
            low = max(0, low - _STEP)
        while high < len(sums) and len(up := up[near(up, sums[high] - own[up])]):
            look(up, high, high + _STEP)
            high += _STEP
    return code, best


@dataclass
class Codebooks:
    """The entries of each part's codebook: part, entry, component."""

    entries: np.ndarray

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes (row, part) and squared distances of whole-number ``vectors``."""
        cut = vectors.reshape(len(vectors), len(self.entries), -1)
        found = [nearest(cut[:, p], own) for p, own in enumerate(self.entries)]
        return (np.stack([code for code, _ in found], 1),
                np.stack([distance for _, distance in found], 1))

    def sha256(self) -> str:
        """Hash of all components in decimal, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def whole_vectors(rows: DataFrame, vector_col: str, scale: int = 1024) -> DataFrame:
    """``rows`` whose vector holds finite numbers only, with the vector's components
    as ``floor(scale * x)``."""
    usable = F.col(vector_col).isNotNull() & F.forall(
        vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform(vector_col, lambda x: F.greatest(F.lit(-LIMIT), F.least(
        F.lit(LIMIT), F.floor(x.cast("double") * scale))).cast("int"))
    return rows.where(usable).withColumn(vector_col, whole)


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _totals(vectors: DataFrame, books: Codebooks) -> list:
    """Of every entry that is some part's nearest: part, entry, number and component
    sums of those parts."""
    width = books.entries.shape[2]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(books.entries.shape, np.int64)
        counts = np.zeros(books.entries.shape[:2], np.int64)
        for batch in batches:
            v = _matrix(batch.column(0))
            codes, _ = books.encode(v)
            for p, own in enumerate(np.split(v, len(sums), axis=1)):
                size = counts.shape[1]
                counts[p] += np.bincount(codes[:, p], minlength=size)
                for k in range(width):
                    sums[p, :, k] += np.bincount(codes[:, p], own[:, k], size).astype(np.int64)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()),
            "n": counts[part, entry], **{f"s{k}": sums[part, entry, k] for k in range(width)}})

    kinds = "".join(f", s{k} long" for k in range(width))
    return (vectors.mapInArrow(add, f"part int, entry int, n long{kinds}").groupBy("part", "entry")
            .agg(F.sum("n"), *(F.sum(f"s{k}") for k in range(width))).collect())


def train(vectors: DataFrame, order_col: str, vector_col: str, parts: int = 4,
          entries: int = 256, rounds: int = 4) -> Codebooks | None:
    """Codebooks of whole-number ``vectors``: they start as the parts of the first
    ``entries`` rows by ``order_col``, and each round moves every entry to the mean
    (rounded down) of the parts nearest to it. None if there are no rows."""
    first = vectors.orderBy(F.col(order_col).asc_nulls_last(), vector_col).limit(entries).collect()
    if not first:
        return None
    start = np.array([r[vector_col] for r in first], np.int64)
    books = Codebooks(start.reshape(len(start), parts, -1).transpose(1, 0, 2).copy())
    for _ in range(rounds):
        moved = books.entries.copy()
        for part, entry, n, *sums in _totals(vectors.select(vector_col), books):
            moved[part, entry] = np.array(sums) // n
        books = Codebooks(moved)
    return books


def encode(vectors: DataFrame, books: Codebooks, vector_col: str) -> DataFrame:
    """``vectors`` with ``code``, two hexadecimal digits for each part, and ``error``,
    the squared distance to what the code stands for, in place of the vector."""
    others = [c for c in vectors.columns if c != vector_col]

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, distance = books.encode(_matrix(batch.column(len(others))))
            text = [bytes(row).hex() for row in found.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(text, pa.string()), pa.array(distance.sum(1))],
                names=[*others, "code", "error"])

    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in vectors.schema
                    if f.name != vector_col)
    return vectors.select(*others, vector_col).mapInArrow(codes, f"{kinds}code string, error long")


def compress(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
             label_col: str = "label", parts: int = 4) -> DataFrame:
    """Each usable vector's code and error, the summed error of all vectors with its
    label, and the hash of the codebooks.

    Vectors that are null or hold null or non-finite components are left out, and so
    are those without components or of another length than most, as their codes
    couldn't be compared. A length that ``parts`` doesn't divide is filled up with
    zeros. Components beyond ``LIMIT`` / 1024
    count as that. Repeated rows are rows of their own. A label's error is null where
    it doesn't fit 64 bits.
    """
    spark = rows.sparkSession
    folder = work_dir(spark, "vector-codes")
    named = rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                        F.col(vector_col).alias("vector"))
    whole_vectors(spread(named), "vector").where(F.size("vector") > 0).write.parquet(
        f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    lengths = vectors.groupBy(F.size("vector").alias("n")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("n")).first()
    size = usual["n"] if usual else 0
    vectors = vectors.where(F.size("vector") == size).withColumn(
        "vector", F.concat("vector", F.array_repeat(F.lit(0), -size % parts)))
    books = train(vectors, "id", "vector", parts)
    if books is None:
        return vectors.select(F.col("id").alias(id_col), F.lit("").alias("code"),
                              F.lit(0).cast("long").alias("error"),
                              F.lit(0).cast("long").alias("label_error"),
                              F.lit("").alias("codebooks_sha256"))
    encode(vectors, books, "vector").write.parquet(f"{folder}/codes")
    codes = spark.read.parquet(f"{folder}/codes")
    # Written, so that Spark knows its size when it chooses how to join it.
    codes.groupBy(F.col("label").alias("of")).agg(F.expr("try_sum(error)").alias("label_error")) \
        .write.parquet(f"{folder}/labels")
    labels = spark.read.parquet(f"{folder}/labels")
    return codes.join(labels, codes["label"].eqNullSafe(labels["of"])).select(
        F.col("id").alias(id_col), "code", "error", "label_error",
        F.lit(books.sha256()).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings table in codes of four parts."""
    return compress(read_table(spark, data_dir, "embeddings"))
