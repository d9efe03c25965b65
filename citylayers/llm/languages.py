"""Language of whole texts from averaged subword embeddings.

A word's subwords are its byte n-grams, hashed to rows of an embedding table.
A text is the average of its subwords' embeddings; a linear softmax turns it
into language probabilities.  Embeddings and softmax are trained by stochastic
gradient descent in numpy.  Held-back passages calibrate the probabilities and
the threshold below which a prediction counts as unsure.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..storage import read_table
from .bytescan import LETTER_BYTES, WordCache, Words, mix, slices
from .staging import staged

#: Expected number of documents of each language to learn from, and characters read of each.
SAMPLE_DOCS = 800
SAMPLE_CHARS = 400

GRAMS = (2, 3, 4)
BUCKETS = 1 << 15
WIDTH = 16
UNKNOWN = "und"


def subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every subword and where each word's subwords begin.

    Subwords are n-grams of the lower-cased word with a mark at both ends.
    """
    marked = [b"<" + w.lower() + b">" for w in words]
    raw = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    at = np.concatenate([[0], np.cumsum(sizes)])
    left = np.repeat(at[1:], sizes) - np.arange(len(raw))
    found, place = [], []
    value = np.zeros(len(raw), np.uint64)
    for n in range(1, max(GRAMS) + 1):
        value = value[: len(raw) - n + 1] * np.uint64(257) + raw[n - 1 :] + np.uint64(1)
        if n in GRAMS:
            inside = np.flatnonzero(left[: len(value)] >= n)
            found.append((mix(value[inside] + np.uint64(n << 40)) % np.uint64(BUCKETS)).astype(np.int64))
            place.append(inside)
    place = np.concatenate(place)
    order = np.argsort(place, kind="stable")
    return np.concatenate(found)[order], np.searchsorted(place[order], at[:-1])


class WordScores(WordCache):
    """Summed language scores and number of subwords of each distinct word."""

    def __init__(self, table: np.ndarray, bits: int = 19):
        super().__init__(bits)
        self.table = table
        self.values = np.zeros((1 << 12, table.shape[1]), np.float32)

    def clear(self) -> None:
        pass

    def add(self, words: list[bytes]) -> None:
        buckets, at = subwords(words)
        sums = np.add.reduceat(self.table[buckets], at, axis=0)
        if self.size + len(sums) > len(self.values):
            self.values = np.concatenate([self.values[: self.size], np.zeros((self.size + 2 * len(sums), self.table.shape[1]), np.float32)])
        self.values[self.size : self.size + len(sums)] = sums


@dataclass
class LanguageModel:
    languages: list[str]
    embeddings: np.ndarray
    softmax: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    sure_from: float = 0.0
    _scores: WordScores | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_scores": None}

    def logits(self, text: pa.Array) -> np.ndarray:
        """Softmax inputs of each text's average embedding; the average and the softmax's weights commute."""
        if self._scores is None:
            table = np.column_stack([self.embeddings @ self.softmax, np.ones(len(self.embeddings))])
            self._scores = WordScores(table.astype(np.float32))
        words = Words(text, LETTER_BYTES)
        rows = self._scores.rows(words.hashes(), words.text)
        out = np.zeros((len(text), len(self.languages) + 1))
        full = np.flatnonzero(np.diff(words.first))
        if len(full):
            out[full] = np.add.reduceat(self._scores.values[rows].astype(np.float64), words.first[full], axis=0)
        return out[:, :-1] / np.maximum(out[:, -1:], 1) + self.bias

    def probabilities(self, text: pa.Array) -> np.ndarray:
        return _softmax(self.sharpness * self.logits(text))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[str], languages: list[str], epochs: int = 3, rate: float = 0.5, precision: float = 0.99) -> LanguageModel:
    """Learn from passages and their languages; every fifth passage calibrates.

    Predictions are sure from the lowest probability at which they were right
    in a share ``precision`` of the held-back passages.  Without any text to
    learn from, every text is ``und``.
    """
    names = sorted(set(languages)) or [UNKNOWN]
    rng = np.random.default_rng(11)
    y = np.array([names.index(x) for x in languages])
    bags = []
    for t in texts:
        w = Words(pa.array([t], pa.string()), LETTER_BYTES)
        bags.append(subwords([w.text(i) for i in range(len(w.start))])[0] if len(w.start) else np.zeros(0, np.int64))
    usable = np.array([i for i, b in enumerate(bags) if len(b)], np.int64)
    held = usable[usable % 5 == 4]
    learn = usable[usable % 5 != 4]
    model = LanguageModel(names, rng.normal(0, 0.1, (BUCKETS, WIDTH)), rng.normal(0, 0.1, (WIDTH, len(names))), np.zeros(len(names)))
    for epoch in range(epochs):
        order, pace = rng.permutation(learn), rate * (1 - epoch / epochs)
        for i in range(0, len(order), 16):
            rows = order[i : i + 16]
            sizes = np.array([len(bags[r]) for r in rows])
            ids = np.concatenate([bags[r] for r in rows])
            mean = np.add.reduceat(model.embeddings[ids], np.cumsum(sizes) - sizes, axis=0) / sizes[:, None]
            error = _softmax(mean @ model.softmax + model.bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            back = error @ model.softmax.T / sizes[:, None]
            sort = np.argsort(ids, kind="stable")
            used, first = np.unique(ids[sort], return_index=True)
            model.embeddings[used] -= pace * 8 * np.add.reduceat(np.repeat(back, sizes, axis=0)[sort], first, axis=0)
            model.softmax -= pace * mean.T @ error / len(rows) * 4
            model.bias -= pace * error.mean(axis=0)
    if len(held):
        x, right = model.logits(pa.array([texts[i] for i in held])), y[held]
        grid = np.geomspace(0.1, 30, 60)
        model.sharpness = float(min(grid, key=lambda s: -np.log(_softmax(s * x)[np.arange(len(right)), right] + 1e-12).mean()))
        p = _softmax(model.sharpness * x)
        order = np.argsort(-p.max(axis=1))
        good = np.cumsum(p.argmax(axis=1)[order] == right[order]) / np.arange(1, len(order) + 1)
        passing = np.flatnonzero(good >= precision)
        model.sure_from = float(p.max(axis=1)[order][passing[-1]]) if len(passing) else 1.0
    return model


def learn_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS) -> LanguageModel:
    """Learn from a bounded sample of documents with a known language.

    About ``sample_docs`` documents of each language are taken by a hash of
    their id, and of each one passage of at most ``sample_chars`` characters
    from a hashed place.  Rows without id, text or language are left out.
    """
    known = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("t"), F.col(lang).alias("l")).where("id is not null and t is not null and l is not null")
    sizes = known.groupBy("l").agg(F.count("*").alias("n"))
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    start = F.pmod(F.xxhash64("id", F.lit("place")), F.greatest(F.length("t") - sample_chars, F.lit(0)) + 1) + 1
    # passages are cut first, and the few sizes have a known size, so that no whole text is shuffled by language
    passages = known.select("id", "l", draw.alias("draw"), F.substr("t", start.cast("int"), F.lit(sample_chars)).alias("t"))
    chosen = passages.join(staged(sizes, "languages/sizes"), "l").where(F.col("draw") * F.col("n") < sample_docs)
    rows = chosen.select("id", "l", "t").collect()
    rows.sort(key=lambda r: (r.id, r.l, r.t))
    return train([r.t for r in rows], [r.l for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``lang_pred``, ``score`` (its calibrated probability) and ``sure`` from whole texts.

    NULL texts and texts without a letter get ``und``, 0 and false.  Columns
    of these names in ``docs`` are replaced.
    """
    docs = docs.drop("lang_pred", "score", "sure")
    kept = [f for f in docs.schema.fields if keep_text or f.name != text]
    schema = T.StructType([*kept, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("sure", T.BooleanType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], object)
        for whole in batches:
            for batch in slices(whole, text):
                column = batch.column(text)
                p = known.probabilities(column)
                best, score = p.argmax(axis=1), p.max(axis=1)
                # a word byte outside ASCII may belong to a sign; only such rows need a closer look
                plain = Words(column, _ASCII_LETTERS)
                for r in np.flatnonzero(np.diff(plain.first) == 0):
                    if not any(c.isalpha() for c in column[r].as_py() or ""):
                        best[r], score[r] = len(names) - 1, 0.0
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(f.name) for f in kept), pa.array(names[best], pa.string()), pa.array(score), pa.array((score >= known.sure_from) & (best < len(names) - 1))],
                    names=[f.name for f in schema.fields],
                )

    return docs.mapInArrow(run, schema)


_ASCII_LETTERS = LETTER_BYTES.copy()
_ASCII_LETTERS[128:] = False


def id_fold(doc_id: str, folds: int) -> Column:
    """A fold number from the CRC of the id as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, by a model that never saw fold 2 of 4."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = learn_languages(docs.where(id_fold("doc_id", 4) != 2))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (id_fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "sure")
