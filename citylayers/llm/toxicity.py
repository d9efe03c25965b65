"""Toxicity scores by compression distance.

Two zstandard dictionaries share a base of common words; one adds words of
ordinary text, the other words that toxic text uses far more often.  A window
(one word with the space around it) that compresses much better with the
toxic dictionary than with the ordinary one is close to toxic text.  A
document's distances become a probability with thresholds calibrated on
labelled documents that neither dictionary has seen.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..storage import read_table
from .bytescan import FOLDED_CODES, WordCache, Words, slices
from .languages import id_fold

#: Expected number of labelled documents of each label to learn from, and characters read of each.
SAMPLE_DOCS = 3000
SAMPLE_CHARS = 5000

_DICTIONARY_BYTES = 16384
_FIRST_BIN, _BINS = -6, 24
#: Ends every window and both dictionaries, so that each window compresses to a match at least.
_TAIL = bytes(128 + (37 * i + 11) % 95 for i in range(48))


def _words(text: str) -> list[bytes]:
    w = Words(pa.array([text], pa.string()))
    return [w.text(i).lower() for i in range(len(w.start))]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        5, min_match=4, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0
    )
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=params)


class WindowDistances(WordCache):
    """Distance of each distinct window to toxic text, as a bin; higher is closer."""

    def __init__(self, toxic: bytes, ordinary: bytes, bits: int = 20):
        super().__init__(bits)
        self.toxic, self.ordinary = _compressor(toxic), _compressor(ordinary)
        self.least = len(self.toxic.compress(b" " + _TAIL))
        self.bins = np.zeros(1 << bits, np.uint8)

    def clear(self) -> None:
        pass

    def add(self, words: list[bytes]) -> None:
        windows = [b" " + w.lower() + b" " + _TAIL for w in words]
        toxic, ordinary = (
            np.array([len(c.compress(w)) for w in windows]) - self.least for c in (self.toxic, self.ordinary)
        )
        bins = np.clip(2 * ordinary - 3 * toxic - _FIRST_BIN, 0, _BINS - 1).astype(np.uint8)
        if self.size + len(bins) > len(self.bins):
            self.bins = np.concatenate([self.bins, np.zeros(len(bins) + len(self.bins), np.uint8)])
        self.bins[self.size : self.size + len(bins)] = bins


@dataclass
class ToxicityModel:
    """Both dictionaries and the weights that turn distances into a probability."""

    toxic: bytes
    ordinary: bytes
    threshold: int = _BINS
    weights: list[float] = field(default_factory=lambda: [0.0, 0.0, 0.0])
    _distances: WindowDistances | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_distances": None}

    def features(self, text: pa.Array) -> np.ndarray:
        """For each text the closest window's bin and the number of windows at the threshold or closer."""
        if self._distances is None:
            self._distances = WindowDistances(self.toxic, self.ordinary)
        words = Words(text)
        rows = self._distances.rows(words.hashes(FOLDED_CODES), words.text)
        bins = self._distances.bins[rows]
        out = np.zeros((len(text), 2))
        full = np.flatnonzero(np.diff(words.first))
        if len(full):
            at = words.first[full]
            out[full, 0] = np.maximum.reduceat(bins, at)
            out[full, 1] = np.add.reduceat((bins >= self.threshold).astype(np.int64), at)
        return out

    def score(self, text: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._inputs(self.features(text)) @ np.array(self.weights), -30, 30)))

    def _inputs(self, found: np.ndarray) -> np.ndarray:
        beyond = np.clip(found[:, 0] - self.threshold + 0.5, -4, 4)
        return np.column_stack([np.ones(len(found)), beyond, np.log1p(found[:, 1])])


def _support(texts: list[str]) -> tuple[Counter, int]:
    """How often each word follows a different word; copies of a passage count once."""
    before: dict[bytes, set[bytes]] = defaultdict(set)
    for text in texts:
        words = _words(text)
        for a, b in zip([b"", *words], words):
            before[b].add(a)
    counts = Counter({w: len(s) for w, s in before.items()})
    return counts, max(1, sum(counts.values()))


def train(texts: list[str], labels: list[int], toxic_share: float | None = None) -> ToxicityModel:
    """Build the dictionaries from three quarters of the labelled texts and calibrate on the rest.

    ``toxic_share`` is the share of toxic texts to expect, where the sample has
    another one.  When the texts to calibrate on do not have both labels, nothing
    tells texts apart: all get the share of toxic ones, below 0.5.
    """
    held = [i % 4 == 3 for i in range(len(texts))]
    part = lambda y, h: [t for t, l, x in zip(texts, labels, held) if l == y and x == h]
    toxic, n_toxic = _support(part(1, False))
    ordinary, n_ordinary = _support(part(0, False))
    # words that toxic text uses over six times as often, the most frequent last (nearest)
    own = sorted((w for w, k in toxic.items() if k >= 3 and k / n_toxic > 6 * (ordinary[w] + 0.5) / n_ordinary), key=lambda w: (toxic[w], w))
    common = sorted((w for w, k in ordinary.items() if k >= 4), key=lambda w: (ordinary[w], w))
    special = (b" " + b" ".join(own) + b" ")[-_DICTIONARY_BYTES:]
    shared = b" ".join(common) + b" "
    base, rest = shared[-_DICTIONARY_BYTES:], shared[:-_DICTIONARY_BYTES][-len(special) :]
    model = ToxicityModel(special + base + _TAIL, rest + base + _TAIL)

    y = np.array([l for l, h in zip(labels, held) if h] or [0.0], float)
    kept = pa.record_batch([pa.array([t for t, h in zip(texts, held) if h] or [""], pa.string())], ["t"])
    # in slices, as the tables behind word hashes grow with the text scanned at once
    features = lambda: np.concatenate([model.features(b.column("t")) for b in slices(kept, "t")])
    closest = features()[:, 0]
    if 0 < y.sum() < len(y):
        expected = y.mean() if toxic_share is None else min(max(toxic_share, 0.01), 0.99)
        each = np.where(y == 1, expected / y.mean(), (1 - expected) / (1 - y.mean()))
        errors = [each[(closest >= k) != (y == 1)].sum() for k in range(_BINS)]
        model.threshold = int(np.argmin(errors))
        x = model._inputs(features())
        w = np.zeros(3)
        for _ in range(50):  # ridge-regularised Newton steps of a logistic regression
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            grad = x.T @ (each * (p - y)) + 0.1 * w
            w -= np.linalg.solve((x * (each * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), grad)
        model.weights = w.tolist()
    else:
        share = min(max(sum(labels) / max(1, len(labels)), 1e-3), 0.49)
        model.weights = [math.log(share / (1 - share)), 0.0, 0.0]
    model._distances = None
    return model


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    learn_from: Column | None = None,
    sample_docs: int = SAMPLE_DOCS,
    sample_chars: int = SAMPLE_CHARS,
) -> ToxicityModel:
    """Learn from a bounded sample of labelled documents.

    About ``sample_docs`` documents of each label are taken by a hash of their
    id, and of each a passage of at most ``sample_chars`` characters that
    begins at a hashed place.  Rows without id, text or label are left out.
    ``learn_from`` is a condition on ``doc_id`` that a row must meet to be
    learned from.
    """
    known = labels.select(F.col(doc_id).alias("_id"), F.col(label).alias("_y")).where("_id is not null and _y in (0, 1)")
    if learn_from is not None:
        known = known.withColumnRenamed("_id", doc_id).where(learn_from).withColumnRenamed(doc_id, "_id")
    sizes = {r._y: r.n for r in known.groupBy("_y").agg(F.count("*").alias("n")).collect()}
    draw = F.pmod(F.xxhash64("_id"), F.lit(1 << 30))
    share = F.when(F.col("_y") == 1, sample_docs / max(1, sizes.get(1, 0))).otherwise(sample_docs / max(1, sizes.get(0, 0)))
    chosen = known.where(draw < share * (1 << 30))
    body = F.col(text)
    start = F.pmod(F.xxhash64(F.col(doc_id), F.lit("place")), F.greatest(F.length(body) - sample_chars, F.lit(0)) + 1)
    # the sample has a bounded number of short rows
    rows = (
        docs.select(F.col(doc_id), body)
        .join(F.broadcast(chosen), F.col(doc_id) == F.col("_id"))
        .select(F.col("_id"), F.col("_y"), F.substr(body, (start + 1).cast("int"), F.lit(sample_chars)).alias("t"))
        .where(F.col("t").isNotNull())
        .collect()
    )
    rows.sort(key=lambda r: (r._id, r._y, r.t))
    return train([r.t for r in rows], [r._y for r in rows], sizes.get(1, 0) / max(1, sum(sizes.values())))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``toxicity`` (0 to 1, higher for toxic text), read from the whole text.

    NULL and empty texts get the score of a text without windows.  An earlier
    column ``toxicity`` is replaced.
    """
    docs = docs.drop("toxicity")
    kept = [f for f in docs.schema.fields if keep_text or f.name != text]
    schema = T.StructType([*kept, T.StructField("toxicity", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, text):
                scores = shared.value.score(batch.column(text))
                yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(scores)], names=[f.name for f in schema.fields])

    return docs.mapInArrow(run, schema)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of fold 0 of 5."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = learn_toxicity(docs, read_table(spark, root, "labels"), learn_from=id_fold("doc_id", 5) != 0)
    scored = score_toxicity(docs, model, keep_text=False)
    return scored.select(
        "doc_id",
        (id_fold("doc_id", 5) == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
