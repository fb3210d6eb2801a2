"""Near-duplicate documents by a parity-sketch join on word shingles.

1. Documents with equal sets of shingles are one class; one of them stands for it.
2. Shingles meet in buckets, which tell each document the ones that others hold
   too. A set that shares too few of its shingles can't link to any.
3. The rest are dealt into parts by shingle hash, with the exclusive-or of each
   part's hashes as its parity. Sets that differ in at most ``k`` shingles differ
   in at most ``k`` parts, where ``k`` follows from the sizes: a join on band of
   sizes, part and parity, by the rarest ``k + 1``, finds every pair.
4. One-bit parities bound the difference of a pair from below; what passes is
   verified on the shingles themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from txaudit.llm.text import chunks, mix, shingle_hashes
from txaudit.session import materialize
from txaudit.sources.tables import read_table

WORDS = 5
#: Two documents link from this similarity on: 100 * common >= PERCENT * all.
PERCENT = 75
#: Shingles in a bucket, about.
BUCKET = 2_000_000
_ROWS = 4096
_HASH_BITS = 52
_SKETCH_BITS = 2048
#: Largest ratio of the sizes of two linked sets, and of those in one band.
_RATIO = 100 / PERCENT
_BAND = _RATIO ** 2
_ANY = np.int64(-1 << 63)
_FEW, _TILE = 30, 1000


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per piece of ``batch`` (id, text): its row range, the row of each distinct
    shingle within it and the shingle's hash, in order."""
    for start, end in chunks(batch, 1):
        for first in range(start, end, _ROWS):
            stop = min(end, first + _ROWS)
            hashes, bounds = shingle_hashes(batch.column(1).slice(first, stop - first), WORDS)
            row = np.repeat(np.arange(stop - first, dtype=np.uint64), np.diff(bounds))
            both = (row << np.uint64(_HASH_BITS)) | (hashes >> np.uint64(64 - _HASH_BITS))
            both = np.unique(both)
            yield (first, stop, (both >> np.uint64(_HASH_BITS)).astype(np.int64),
                   both & np.uint64((1 << _HASH_BITS) - 1))


def _prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and two 64-bit hashes of each document's set."""
    for batch in batches:
        for first, stop, row, shingle in _sets(batch):
            size = np.bincount(row, minlength=stop - first)
            low, high = np.zeros(stop - first, np.uint64), np.zeros(stop - first, np.uint64)
            np.add.at(low, row, mix(shingle + np.uint64(1)))
            np.bitwise_xor.at(high, row, mix(shingle ^ np.uint64(0x5DEECE66D)))
            yield pa.RecordBatch.from_pydict({
                "id": batch.column(0).slice(first, stop - first), "n_shingles": size,
                "low": low.view(np.int64), "high": high.view(np.int64)})


def _binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Slices of ``values`` between ``offsets`` as a binary column."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
        None, pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(values))])


def _bucketed(buckets: int):
    """Deals the shingles of each piece into buckets, with their documents.

    A shingle that several documents of a piece hold is shared for certain.
    Its bucket only hears that it exists; the documents' own entries go on by
    document. So a shingle in a third of all documents fills no bucket.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, _, row, shingle in _sets(batch):
                doc = ids[first + row].astype(np.int64)
                order = np.argsort(shingle, kind="stable")
                doc, shingle = doc[order], shingle[order]
                new = np.concatenate(([True], shingle[1:] != shingle[:-1])) \
                    if len(shingle) else np.zeros(0, bool)
                starts = np.flatnonzero(new)
                several = np.repeat(np.diff(np.append(starts, len(shingle))) > 1,
                                    np.diff(np.append(starts, len(shingle))))
                yield from _rows(shingle[several], doc[several],
                                 buckets + (mix(doc[several].view(np.uint64))
                                            % np.uint64(buckets)).astype(np.int64), np.uint64)
                once = new
                doc = np.where(several, _ANY, doc)[once]
                yield from _rows(shingle[once] // np.uint64(buckets), doc,
                                 (shingle[once] % np.uint64(buckets)).astype(np.int64), np.uint32)
    return deal


def _rows(shingle: np.ndarray, doc: np.ndarray, bucket: np.ndarray,
          kind: type) -> Iterator[pa.RecordBatch]:
    if not len(bucket):
        return
    order = np.lexsort((doc, bucket))  # runs of one document take little room
    bucket = bucket[order]
    starts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
    offsets = np.append(starts, len(bucket))
    yield pa.RecordBatch.from_pydict({
        "bucket": bucket[starts], "shingles": _binary(shingle[order].astype(kind), offsets),
        "docs": _binary(doc[order], offsets)})


def _shared(buckets: int):
    """Of one bucket: the shingles that several documents hold, by document."""
    def find(table: pa.Table) -> pa.Table:
        bucket = table.column("bucket")[0].as_py()
        kind = np.uint32 if bucket < buckets else np.uint64
        join = lambda c, t: np.frombuffer(b"".join(table.column(c).to_pylist()), t)
        shingle, doc = join("shingles", kind), join("docs", np.int64)
        if bucket < buckets:
            order = np.argsort(shingle, kind="stable")
            shingle, doc = shingle[order], doc[order]
            starts = np.flatnonzero(np.concatenate(([True], shingle[1:] != shingle[:-1])))
            size = np.diff(np.append(starts, len(shingle)))
            known = np.logical_or.reduceat(doc == _ANY, starts)
            keep = np.repeat((size > 1) | known, size) & (doc != _ANY)
            shingle = shingle[keep].astype(np.int64) * buckets + bucket
            doc = doc[keep]
        else:
            # As whole as the others, which have lost their highest bits.
            shingle = ((shingle // np.uint64(buckets)) & np.uint64(0xFFFFFFFF)).astype(np.int64) \
                * buckets + (shingle % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(doc, kind="stable")
        shingle, doc = shingle[order], doc[order]
        starts = np.flatnonzero(np.concatenate(([True], doc[1:] != doc[:-1]))) if len(doc) \
            else np.zeros(0, np.int64)
        return pa.table({"node": pa.array(doc[starts], pa.int64()), "shingles": pa.ListArray
                         .from_arrays(np.append(starts, len(doc)).astype(np.int32),
                                      pa.array(shingle, pa.int64()))})
    return find


def _bands(size: int) -> list[int]:
    """The bands of sizes in which a set meets its partners: its own, and the
    next if a set in that can be similar enough."""
    own = int(np.floor(np.log(size) / np.log(_BAND) + 1e-9))
    return [own, own + 1] if size * _RATIO >= _BAND ** (own + 1) - 1e-6 else [own]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filled parts of each set as join keys, by band; with the number of
    them, and ``most``, in how many of them a partner can differ."""
    for batch in batches:
        rows = []
        for node, n, own in zip(batch.column(0).to_numpy(), batch.column(1).to_numpy(),
                                batch.column(2)):
            shingle = mix(own.values.to_numpy().view(np.uint64))
            for band in _bands(n):
                largest = int(np.ceil(_BAND ** (band + 1)))
                # Shingles that only this document holds are part of any difference.
                most = int((n + min(largest, n * _RATIO)) * (100 - PERCENT)
                           // (100 + PERCENT)) - (n - len(shingle))
                if most < 0:
                    continue
                part = shingle % np.uint64(max(64, int(0.45 * largest)))
                order = np.argsort(part)
                part = part[order]
                starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
                parity = np.bitwise_xor.reduceat(shingle[order], starts)
                key = mix(parity ^ mix(part[starts] + (np.uint64(band) << np.uint64(40))))
                rows.append((key.view(np.int64), *(np.full(len(key), x) for x in
                                                   (node, band, len(key), most))))
        if rows:
            yield pa.RecordBatch.from_pydict({
                name: pa.array(np.concatenate(c), kind) for name, kind, c in zip(
                    ("key", "node", "band", "filled", "most"),
                    (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()), zip(*rows))})


def _join_keys(sets: DataFrame) -> DataFrame:
    """``key``, ``node`` and ``count``, the number of sets with that key, such that
    any two sets that may link share a key.

    Of two sets that differ in ``most`` parts at most, the ``most + 1`` rarest
    keys hold a common one. Rare keys leave little to compare, and passages that
    many documents share make common ones.
    """
    every = materialize(sets.mapInArrow(
        _sketches, "key long, node long, band int, filled int, most int"))
    groups = every.groupBy("key").count().where("count > 1")
    own = Window.partitionBy("node", "band")
    return materialize(every.join(groups, "key").select(
        "*", F.row_number().over(own.orderBy("count", "key")).alias("rank"),
        F.count("*").over(own).alias("common"))
        .where("rank <= most + 1 - (filled - common)").select("key", "node", "count"))


@F.pandas_udf(ArrayType(LongType()))
def _bits(sets: pd.Series) -> pd.Series:
    """A parity of one bit for each of _SKETCH_BITS hash values, as 64-bit words."""
    def sketch(own: np.ndarray) -> np.ndarray:
        place = mix(np.asarray(own, np.int64).view(np.uint64)) % np.uint64(_SKETCH_BITS)
        odd = np.bincount(place.astype(np.int64), minlength=_SKETCH_BITS) % 2
        return np.packbits(odd.astype(np.uint8)).view(np.int64)
    return sets.map(sketch)


@F.pandas_udf(LongType())
def _common(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b)],
                     dtype="int64")


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar enough. Only pairs that
    their bit sketches leave open are compared by their shingles."""
    side = lambda x, *columns: sets.select(F.col("node").alias(x), *(
        F.col(c).alias(f"{c}_{x}") for c in columns))
    differ = F.aggregate(F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                         F.lit(0), lambda total, x: total + x) + F.col("alone_a") + F.col("alone_b")
    size = F.col("n_a") + F.col("n_b")
    sketched = ("n", "alone", "bits")
    close = (pairs.join(side("a", *sketched), "a").join(side("b", *sketched), "b")
             .where((100 + PERCENT) * differ <= (100 - PERCENT) * size).select("a", "b", "n_a", "n_b"))
    common = _common("shingles_a", "shingles_b")
    return (close.join(side("a", "shingles"), "a").join(side("b", "shingles"), "b")
            .select("a", "b", "n_a", "n_b", common.alias("common"))
            .where((100 + PERCENT) * F.col("common") >= PERCENT * size).select("a", "b"))


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that ``edges`` (a, b) lead
    to. Each round hangs every node's larger neighbours, then its smaller ones,
    on the smallest of them, until nothing moves."""
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a != b").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                            F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        edges = materialize(
            small.select("a", F.col("low").alias("b")).unionByName(
                small.select(F.col("b").alias("a"), F.col("low").alias("b")))
            .where("a != b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now


def _close(table: pa.Table) -> pa.Table:
    """Pairs of two components whose bit sketches allow a link, in one tile."""
    table = table.combine_chunks()
    node, component, n, alone = (table.column(c).to_numpy() for c in
                                 ("node", "component", "n", "alone"))
    bits = np.stack(table.column("bits").to_numpy()).view(np.uint64)
    found = []
    for i in range(0, len(node), 64):
        block = slice(i, i + 64)
        differ = sum(np.bitwise_count(bits[block, None, k] ^ bits[None, :, k]).astype(np.int64)
                     for k in range(bits.shape[1])) + alone[block, None] + alone[None, :]
        x, y = np.nonzero(
            ((100 + PERCENT) * differ <= (100 - PERCENT) * (n[block, None] + n[None, :]))
            & (component[block, None] != component[None, :]) & (node[block, None] < node[None, :]))
        found.append((node[block][x], node[y]))
    a, b = (np.concatenate(c) for c in zip(*found))
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _open_pairs(rest: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs of ``rest`` (key, node, component, size of the key's group) with
    one key and two components.

    Few sets to a key are joined. More are compared in tiles of _TILE by _TILE
    sketches, and only the pairs that may link become rows.
    """
    few = rest.where(F.col("size") <= _FEW)
    side = lambda x: few.select("key", F.col("node").alias(x), F.col("component").alias(f"c_{x}"))
    joined = side("a").join(side("b"), "key").where("a < b AND c_a != c_b").select("a", "b")
    slots = F.ceil(F.col("size") / _TILE)
    own = F.pmod(F.xxhash64("node"), slots)
    tiled = (rest.where(F.col("size") > _FEW)
             .select("key", "node", "component", own.alias("own"),
                     F.explode(F.sequence(F.lit(0).cast("long"), slots - 1)).alias("other"))
             .join(sets.select("node", "n", "alone", "bits"), "node")
             .groupBy("key", F.least("own", "other").alias("row"),
                      F.greatest("own", "other").alias("column"))
             .applyInArrow(_close, "a long, b long"))
    return joined.unionByName(tiled).distinct()


def _candidates(own: DataFrame, prints: DataFrame, classes: DataFrame) -> DataFrame:
    """The sets that may link: ``node``, its size ``n`` and the ``shingles`` that
    other documents hold too."""
    total = prints.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(32, total // BUCKET)
    shared = (own.mapInArrow(_bucketed(buckets), "bucket long, shingles binary, docs binary")
              .groupBy("bucket").applyInArrow(_shared(buckets), "node long, shingles array<long>"))
    return (shared.groupBy("node").agg(F.flatten(F.collect_list("shingles")).alias("shingles"))
            .join(classes.select("node", F.col("n_shingles").alias("n")), "node")
            .where(100 * F.size("shingles") >= PERCENT * F.col("n"))
            .select("node", "n", "shingles"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles`` (distinct windows of five
    words) and ``component_id``, the smallest id that links lead to.

    A text of fewer words is one shingle; one without words, or null, has none
    and links to nothing. Rows with equal texts link. Ids are whole numbers;
    rows without one get no component.
    """
    own = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    prints = materialize(own.mapInArrow(
        _prints, "id long, n_shingles long, low long, high long"))
    classes = materialize(prints.where("n_shingles > 0 AND id IS NOT NULL")
                          .groupBy("low", "high", "n_shingles").agg(F.min("id").alias("node")))
    sets = _candidates(own.where("id IS NOT NULL"), prints, classes)
    sets = materialize(sets.select("node", "n", "shingles", _bits("shingles").alias("bits"),
                                   (F.col("n") - F.size("shingles")).alias("alone")))
    keys = _join_keys(sets)

    # First, each set against the most typical of those that it shares a key with,
    # by how many sets hold its keys. Copies with edits of their own meet at the
    # text that they come from, without all their pairs.
    typical = keys.groupBy("node").agg(F.sum("count").alias("weight"))
    weighted = materialize(keys.join(typical, "node").select("key", "node", "weight"))
    leads = weighted.groupBy("key").agg(F.max(F.struct("weight", -F.col("node"))).alias("lead"))
    pairs = weighted.join(leads, "key").select(
        F.col("node").alias("a"), (-F.col("lead.col2")).alias("b")).where("a != b").distinct()
    links = materialize(_links(pairs, sets))
    parts = connected(links)

    # Then all pairs that share a key but no component yet.
    placed = weighted.join(parts, "node", "left").select(
        "key", "node", F.coalesce("component", "node").alias("component"))
    open_keys = placed.groupBy("key").agg(F.min("component").alias("x"),
                                          F.max("component").alias("y"),
                                          F.count("*").alias("size")).where("x != y")
    rest = materialize(placed.join(open_keys.select("key", "size"), "key"))
    pairs = _open_pairs(rest, sets)
    parts = connected(links.unionByName(_links(pairs, sets)))

    named = classes.join(parts, "node", "left").select(
        "low", "high", F.coalesce("component", "node").alias("component"))
    return prints.join(named, ["low", "high"], "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
        .alias("component_id"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate components of the documents table."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
