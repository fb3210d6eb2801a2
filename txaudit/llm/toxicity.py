"""Toxicity by compression distance.

Two zstandard dictionaries are trained on labelled documents. The ordinary one comes
from ordinary text, the toxic one from those words of toxic text that ordinary text
doesn't hold as often; without this choice it would mostly learn ordinary words, as
toxic documents mostly hold such. A window of words that gets shorter with both than
with the ordinary one alone speaks for toxicity; how often windows do so, and by how
much, gives the score, through thresholds calibrated on labelled documents that the
dictionaries haven't seen.

Every word is written as an eight-byte code before it is compressed, so a match
is a whole word or none. A long word has a second code, of how it begins, which it
shares with its inflected forms but with no shorter word. Scripts without spaces
don't mark words; their text is written as codes of overlapping n-grams.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txaudit.llm.text import slices
from txaudit.sources.tables import read_table

#: Labelled documents of each class that a model is fitted on, at most.
SAMPLE = 4000
WINDOW_CODES = 16
_CODE = 8
#: A word with more letters also has a code of its first ones.
_STEM = 5
#: Letters and signs of scripts without spaces, by the length of their n-grams:
#: Han and kana, where a character says much, and Thai, Lao, Burmese and Khmer.
_UNSPACED = {
    2: "\u3005-\u3007\u3041-\u3096\u309d-\u309f\u30a1-\u30fa\u30fc-\u30ff\u31f0-\u31ff\u3400-\u4dbf"
       "\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff",
    3: "\u0e01-\u0e3a\u0e40-\u0e4e\u0e81-\u0ebd\u0ec0-\u0ecd\u0edc-\u0edf\u1000-\u103f\u1050-\u108f"
       "\u1780-\u17d3\u17dc\u17dd",
}
_RUNS = re.compile("|".join([*(f"([{letters}]+)" for letters in _UNSPACED.values()),
                             f"[^{''.join(_UNSPACED.values())}]+"]))
#: Vowel signs and accents that are characters of their own belong to the word.
_SIGNS = "".join(c for c in map(chr, range(0x300, 0x10000)) if unicodedata.category(c)[0] == "M")
_WORD = re.compile(rf"[^\W\d_]+(?:[{_SIGNS}]+[^\W\d_]*)*")
_LEVEL = 3
_CACHED_WORDS = 200_000
#: Bytes of the ordinary dictionary, and the most of the toxic one.
_SIZE = 16 << 10
#: Bytes saved in a window from which it counts, for the features of a text.
_STEPS = (2, 3, 4, 5, 6, 8, 10, 14)
#: Least toxic documents with a marked word, and the test value that chance
#: passes once in a thousand words (chi-squared, one degree of freedom).
_LEAST_DOCUMENTS, _SIGNIFICANT = 3, 10.83


def _parts(word: str) -> list[str]:
    """``word`` itself, or the n-grams of what it holds of scripts without spaces
    and the words between."""
    out = []
    for run in _RUNS.finditer(word):
        text, n = run[0], list(_UNSPACED)[run.lastindex - 1] if run.lastindex else len(run[0])
        out += [text[i:i + n] for i in range(max(1, len(text) - n + 1))]
    return out


class _Codes(dict):
    """Codes of words, kept from one text to the next. A run of letters of a
    script without spaces has the codes of all its n-grams."""

    def __missing__(self, word: str) -> bytes:
        if max(word) > "\u0e00" and (parts := _parts(word)) != [word]:
            return b"".join([self[p] for p in parts])
        if len(self) > _CACHED_WORDS:
            self.clear()
        code = hashlib.blake2b(word.encode(), digest_size=_CODE).digest()
        if len(word) > _STEM:
            code += hashlib.blake2b(f"{word[:_STEM]}-".encode(), digest_size=_CODE).digest()
        self[word] = code
        return code

    def of(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, _WORD.findall((text or "").lower())))


def _split(codes: bytes, size: int) -> list[bytes]:
    return [codes[i:i + size] for i in range(0, len(codes), size)]


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary; of very few samples, their own beginning."""
    try:
        return zstandard.train_dictionary(size, samples, k=_CODE, d=_CODE).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    own = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    how = zstandard.ZstdCompressionParameters.from_level(
        _LEVEL, source_size=WINDOW_CODES * _CODE, dict_size=len(content), min_match=6,
        write_content_size=False, write_checksum=False, write_dict_id=False)
    own.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(dict_data=own, compression_params=how)


@dataclass
class ToxicityModel:
    """Both dictionaries and the calibration; ``weights`` is empty where there was nothing
    to learn from, and all scores are then 0. ``limit`` is the score, one half at most,
    that tells toxic from ordinary texts best if both classes count alike."""

    ordinary: bytes = b""
    toxic: bytes = b""
    centre: np.ndarray = field(default_factory=lambda: np.zeros(0))
    scale: np.ndarray = field(default_factory=lambda: np.zeros(0))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    limit: float = 0.5

    def features(self, texts: Iterable[bytes]) -> np.ndarray:
        # Both share the ordinary part, so ordinary text costs the same in either.
        plain, both = _compressor(self.ordinary), _compressor(self.ordinary + self.toxic)
        rows = []
        for codes in texts:
            windows = _split(codes, WINDOW_CODES * _CODE) or [b""]
            saved = np.array([len(plain.compress(w)) - len(both.compress(w)) for w in windows])
            hits = (saved[:, None] >= np.array(_STEPS)).sum(0)
            rows.append(np.concatenate((hits / len(saved), np.log1p(hits), [
                np.log(len(saved)), min(20, saved.max()), saved.mean(), saved.clip(0).mean()])))
        return np.array(rows)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        if not len(self.weights) or not texts:
            return np.zeros(len(texts))
        return self.chances(self.features(texts))

    def chances(self, features: np.ndarray) -> np.ndarray:
        x = (features - self.centre) / self.scale
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a ridge logistic regression, the intercept last."""
    x = np.c_[x, np.ones(len(x))]
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
    return w


def _marked_words(toxic: Counter, ordinary: Counter, n_toxic: int, n_ordinary: int) -> set[bytes]:
    """Words that stand in more toxic documents than chance allows, by a
    likelihood-ratio test on how many documents of each class hold them."""
    words = [c for c, k in toxic.items() if k >= _LEAST_DOCUMENTS]
    k, m = (np.array([count[c] for c in words], float) for count in (toxic, ordinary))
    expected = (k + m) * n_toxic / (n_toxic + n_ordinary)
    ratio = 2 * (k * np.log(k / expected) + m * np.log(np.maximum(m, 1) / (k + m - expected)))
    return {c for c, yes in zip(words, (k > expected) & (ratio > _SIGNIFICANT)) if yes}


def best_limit(scores: np.ndarray, labels: np.ndarray) -> float:
    """The score from which on texts are best called toxic: the shares of toxic texts at or
    above it and of ordinary ones below it sum to the most. Of equals, the highest."""
    ordinary, toxic = (np.sort(scores[labels == y]) for y in (0, 1))
    right = np.searchsorted(ordinary, toxic) / len(ordinary) - np.searchsorted(toxic, toxic) / len(toxic)
    return float(toxic[len(toxic) - 1 - np.argmax(right[::-1])])


def fit(texts: list[str | None], labels: list[int], toxic_share: float) -> ToxicityModel:
    """A model from a sample of texts; ``toxic_share`` is the share of toxic
    documents among all, for which the scores are calibrated."""
    codes = _Codes()
    rows = [(codes.of(t), y) for t, y in zip(texts, labels)]
    learn = [r for i, r in enumerate(rows) if i % 3]
    check = [r for i, r in enumerate(rows) if not i % 3]
    found = {y: Counter(c for t, label in learn if label == y for c in set(_split(t, _CODE)))
             for y in (0, 1)}
    n = Counter(y for _, y in learn)
    if not n[0] or not n[1] or len({y for _, y in check}) < 2:
        return ToxicityModel()
    windows = [[w for t, label in learn if label == y for w in _split(t, WINDOW_CODES * _CODE)]
               for y in (0, 1)]
    if not windows[1]:
        return ToxicityModel()
    marked = _marked_words(found[1], found[0], n[1], n[0])
    left = [b"".join(c for c in _split(w, _CODE) if c in marked) for w in windows[1]]
    # Nothing is found in a dictionary's last bytes, so they are zeros.
    model = ToxicityModel(_dictionary(windows[0], _SIZE), _dictionary(
        [w for w in left if w], min(_SIZE, 8 * _CODE * max(32, len(marked)))) + bytes(2 * _CODE))
    x = model.features(t for t, _ in check)
    y = np.array([y for _, y in check])
    model.centre, model.scale = x.mean(0), x.std(0) + 1e-6
    model.weights = _logistic((x - model.centre) / model.scale, y)
    share = min(max(toxic_share, 1e-4), 1 - 1e-4)
    model.weights[-1] += np.log(share / (1 - share)) - np.log(y.mean() / (1 - y.mean()))
    model.limit = min(0.5, best_limit(model.chances(x), y))
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", sample: int = SAMPLE) -> ToxicityModel:
    """Fit a model on at most ``sample`` labelled documents of each class, those
    with the smallest hashes of their ids. Null labels are left out."""
    own = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    counts = {r["label"]: r["count"] for r in
              own.where("label IN (0, 1)").groupBy("label").count().collect()}
    chosen = [own.where(F.col("label") == y).orderBy(F.xxhash64("id"), "id").limit(sample)
              for y in (0, 1)]
    # Bounded by ``sample``, so it can go to every task and no text is shuffled.
    picked = F.broadcast(chosen[0].unionByName(chosen[1]))
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")) \
        .join(picked, "id").collect()
    rows.sort(key=lambda r: (hashlib.md5(str(r["id"]).encode()).digest(), r["text"] or ""))
    return fit([r["text"] for r in rows], [r["label"] for r in rows],
               counts.get(1, 0) / max(1, sum(counts.values())))


def score_column(docs: DataFrame, model: ToxicityModel, text_col: str = "text"):
    """The score of each whole text, from 0 to 1; null texts count as empty."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codes = _Codes()
        for text in batches:
            out = [model.scores([codes.of(t) for t in part]) for part in slices(text, 200)]
            yield pa.array(np.concatenate(out) if out else [], pa.float64())

    return score(docs[text_col])


def held_out(doc_id):
    """Whether a document is kept from training: one in five, by id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of ``labels``, without the held-out documents."""
    return train(docs, labels.where(~held_out(labels["doc_id"])))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity: doc_id, held_out, score and predicted."""
    docs = read_table(spark, data_dir, "documents")
    model = train_on_labels(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"),
                         score_column(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
