"""Packing of tokenised documents into training sequences of a fixed length.

Documents are cut into pieces only where they are longer than a sequence. The
pieces are dealt out into even shares. In each, they first fill sequences in their
order; then a local search exchanges pieces between sequences, so that the emptiest
ones fill the gaps of the others, and those left without pieces go.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txaudit.llm.text import slices
from txaudit.session import work_dir
from txaudit.sources.tables import read_table

#: Pieces that one task packs: enough that its last, half-empty sequence does not matter.
SHARE = 50_000
_CACHED_WORDS = 400_000
#: Below this, letters have one form only, and a word of them is a token of its own.
_LATIN_END = "\u0250"
#: White space to Python but not to the tokenizer's pattern.
_ODD_SPACE = re.compile("[\x1c-\x1f]")


class _Encoder:
    """Token ids of texts as little-endian unsigned 32-bit integers.

    The tokenizer never joins characters across white space, so each word is
    encoded once and looked up from then on. Where it drops case and keeps
    punctuation apart, words that differ in those alone are encoded once too.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.letters: dict[str, str] = {}
        self.drops_case = self.encode("Ab") == self.encode("ab")
        self.splits = self.encode("ab,") == self.encode("ab") + self.encode(",")
        self.plain = all(self.letters_only(w) == self.encode(w) for w in ("ab", "stra\u00dfe", "\u00e9a"))

    def encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def letters_only(self, word: str) -> bytes:
        """The ids of a word of Latin letters, which needs no normalising or splitting."""
        if not word.isascii():
            for c in set(word).difference(self.letters):
                self.letters[c] = "".join(
                    t for t, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(c))
            word = "".join(map(self.letters.__getitem__, word))
        return np.array([t.id for t in self.tokenizer.model.tokenize(word)], "<u4").tobytes()

    def word(self, word: str) -> bytes:
        found = self.known.get(word)
        if found is None:
            bare = word.rstrip(",.")
            if self.splits and bare != word and bare.isalpha():
                found = self.word(bare) + self.word(word[len(bare):])
            elif (self.plain and word.isalpha() and max(word) < _LATIN_END
                  and (not self.drops_case or word == word.lower())):
                found = self.letters_only(word)
            else:
                found = self.encode(word)
            self.known[word] = found
        return found

    def __call__(self, text: str) -> bytes:
        if _ODD_SPACE.search(text):
            return self.encode(text)
        # Python writes a capital sigma at the end of a word in a form of its own.
        words = (text.lower() if self.drops_case and "\u03a3" not in text else text).split()
        if len(self.known) > _CACHED_WORDS:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.word(word)
        return b"".join(map(self.known.__getitem__, words))


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = 2048, end_id: int = 0, keep_ids: bool = True) -> DataFrame:
    """The token ids of each text, ended by ``end_id``, in pieces of at most
    ``capacity``: document id, ``piece`` from 0, ``start``, ``length``, ``ids_crc32`` and,
    if wanted, ``ids`` (little-endian unsigned 32-bit integers).

    A null or empty text is its end id alone. ``tokenizer`` is the path of a
    tokenizers file that every executor can read.
    """
    end = np.array([end_id], "<u4").tobytes()
    names = ["id", "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else [])]
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Made for each task, so that an idle worker holds no words.
        encoder = _Encoder(tokenizer)
        for batch in batches:
            for at, texts in enumerate(slices(batch.column(1), 500)):
                rows = []
                for row, text in enumerate(texts, 500 * at):
                    ids = encoder(text or "") + end
                    for k, i in enumerate(range(0, len(ids), 4 * capacity)):
                        piece = ids[i:i + 4 * capacity]
                        rows.append((row, k, k * capacity, len(piece) // 4, zlib.crc32(piece), piece)
                                    [:len(names)])
                row, *own = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), *map(pa.array, own, kinds)], names)

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
            .mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long"
                        + (", ids binary" if keep_ids else ""))
            .withColumnRenamed("id", id_col))


def in_order(lengths: list[int], capacity: int) -> list[list[int]]:
    """Sequences as lists of piece numbers, each filled until the next piece is too long."""
    bins, room = [], 0
    for i, length in enumerate(lengths):
        if length > room:
            bins.append([])
            room = capacity
        bins[-1].append(i)
        room -= length
    return bins


class _Pool:
    """Pieces that may be taken, by length, with the sequences that hold them."""

    def __init__(self):
        self.by_length: dict[int, dict[int, int]] = {}
        self.lengths = 0  # bit n is set while there is a piece of length n

    def add(self, length: int, piece: int, giver: int) -> None:
        self.by_length.setdefault(length, {})[piece] = giver
        self.lengths |= 1 << length

    def longest(self, most: int) -> int:
        """The greatest length up to ``most``; -1 if there is none."""
        return (self.lengths & (2 << most) - 1).bit_length() - 1

    def last(self, length: int) -> int:
        return next(reversed(self.by_length[length]))

    def take(self, length: int, piece: int) -> int:
        own = self.by_length[length]
        if len(own) == 1:
            self.lengths ^= 1 << length
        return own.pop(piece)


def local_search(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Fewer sequences of the same pieces, as far as exchanges find them.

    The fullest sequence with a gap comes first. It takes from all emptier ones the piece
    that leaves it the smallest gap, outright or in exchange for one or two of its own,
    and goes on until nothing makes its gap smaller; then comes the next. Each step moves
    tokens from an emptier sequence to a fuller one, so the sum of squared fills grows and
    the search ends; sequences left empty go.
    """
    bins = [list(b) for b in bins]
    fill = [sum(lengths[i] for i in b) for b in bins]
    steps = 1
    while steps:
        steps = 0
        order = sorted((b for b in range(len(bins)) if 0 < fill[b] < capacity), key=fill.__getitem__)
        pool = _Pool()
        for b in order:
            for i in bins[b]:
                pool.add(lengths[i], i, b)
        for b in reversed(order):
            for i in bins[b]:
                pool.take(lengths[i], i)
            while 0 < fill[b] < capacity:
                gap = capacity - fill[b]
                own = sorted(bins[b], key=lengths.__getitem__)
                # Of pieces of one length, two are enough to choose from.
                own = [i for k, i in enumerate(own) if k < 2 or lengths[own[k - 2]] != lengths[i]]
                best, swap = 0, ()
                for offer in chain([()], ((i,) for i in own), combinations(own, 2)):
                    out = sum(lengths[i] for i in offer)
                    gained = pool.longest(out + gap) - out
                    if gained > best:
                        best, swap = gained, offer
                        if gained == gap:
                            break
                if not best:
                    break
                length = best + sum(lengths[i] for i in swap)
                piece = pool.last(length)
                giver = pool.take(length, piece)
                bins[giver].remove(piece)
                bins[b].append(piece)
                for i in swap:
                    bins[b].remove(i)
                    bins[giver].append(i)
                    pool.add(lengths[i], i, giver)
                fill[b] += best
                fill[giver] -= best
                steps += 1
    return [b for b in bins if b]


def pack(pieces: DataFrame, capacity: int = 2048, share: int = SHARE) -> DataFrame:
    """``pieces`` (any columns, with ``length`` of at most ``capacity``) with
    ``sequence_id`` and ``offset``: their places in as few sequences as the
    search finds. Sequence ids are unique and leave gaps; offsets do not.
    Equal rows are packed each on its own; no rows give no rows.
    """
    spark = pieces.sparkSession
    path = f"{work_dir(spark, 'packing')}/pieces"
    pieces.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("own")) \
        .write.parquet(path)
    pieces = spark.read.parquet(path)
    tasks = max(1, -(-pieces.count() // share))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        rows = [b for b in batches if len(b)]
        if not rows:
            return
        # The order in which a task gets its rows may differ when it is run again.
        rows = pd.concat(rows).sort_values("row", ignore_index=True)
        lengths = rows["length"].tolist()
        bins = local_search(in_order(lengths, capacity), lengths, capacity)
        order = np.array([i for b in bins for i in b])
        sizes = np.array(lengths)[order]
        sequence = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        total = np.cumsum(sizes) - sizes
        first = np.flatnonzero(np.diff(sequence, prepend=-1))
        yield pd.DataFrame({
            "of": rows["row"].to_numpy()[order],
            "sequence_id": sequence + (TaskContext.get().partitionId() << 32),
            "offset": total - np.repeat(total[first], np.diff(np.append(first, len(order))))})

    places = pieces.select("row", "own.length").repartition(tasks, "row").mapInPandas(
        place, "of long, sequence_id long, offset long")
    return pieces.join(places, pieces["row"] == places["of"]).select("own.*", "sequence_id", "offset")


def packed_sequences(docs: DataFrame, tokenizer: str, **options) -> DataFrame:
    """The packed training sequences themselves: ``sequence_id`` and ``ids``,
    the token ids of its pieces in order (little-endian unsigned 32-bit)."""
    pieces = token_pieces(docs, tokenizer, **options)
    return (pack(pieces, options.get("capacity", 2048)).groupBy("sequence_id")
            .agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"))
            .select("sequence_id", F.expr("aggregate(pieces, X'', (a, p) -> a || p.ids)")
                    .alias("ids")))


def pack_texts(docs: DataFrame, tokenizer_dir: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Where each piece of ``docs`` lies in sequences of 2048 tokens, with the
    CRC-32 of its ids and, if wanted, the ids. ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs, tokenizer, keep_ids=keep_ids))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_texts(read_table(spark, data_dir, "documents"))
