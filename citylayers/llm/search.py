"""Ranked lexical search: the best documents for each query text.

Documents are kept as vectors of their query terms.  A task indexes a few
thousand of them at a time.  Each term's posting list is cut into blocks of
similar documents, and a block is summarised by the largest value of every
term among its documents, so a query's score with the summary is never below
the score of a document inside.  A query skips the blocks whose summary stays
below its 50th best score so far, and scores the documents of the others
exactly.  Skipping therefore never changes a result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..storage import read_table
from .bytescan import Words, slices
from .staging import staged

BEST = 50
#: Bytes of query text that tasks get at once; each such part is one pass over the documents.
QUERY_BYTES = 16 << 20
#: Documents that a task indexes at once, and values in their table.
DOCUMENTS = 4096
TABLE_VALUES = 1 << 24
#: Terms of the queries that are answered with one index.
TERMS = 4096
#: Documents a block has on average.
BLOCK = 32
SKETCH = 32
#: Groups in which a query's best documents are first merged.
MERGE_GROUPS = 64
_NO_ID = np.iinfo(np.int64).min


class Queries:
    """Terms of a part of the queries: ``terms`` holds the hashes of all in order, ``own`` places in it by query."""

    def __init__(self, texts: list[list[str]]):
        hashes = [np.unique(Words(pa.array(t, pa.string())).hashes()) for t in texts]
        self.terms = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]))
        self.own = [np.searchsorted(self.terms, h) for h in hashes]

    def sets(self, most: int) -> Iterator[tuple[list[int], np.ndarray]]:
        """The queries in sets with at most ``most`` terms (or one query), each with its terms."""
        numbers: list[int] = []
        terms = np.zeros(0, np.int64)
        for q in (q for q, own in enumerate(self.own) if len(own)):
            both = np.union1d(terms, self.own[q])
            if numbers and len(both) > most:
                yield numbers, terms
                numbers, both = [], self.own[q]
            numbers, terms = [*numbers, q], both
        if numbers:
            yield numbers, terms


def term_vectors(docs: DataFrame, queries: Queries) -> DataFrame:
    """``id``, number of ``words``, and places and counts of the query terms of every row of ``id`` and ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(queries.terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        for whole in batches:
            for batch in slices(whole, "text"):
                words = Words(batch.column("text"))
                hashes = words.hashes()
                place = np.minimum(np.searchsorted(terms, hashes), max(len(terms) - 1, 0))
                known = terms[place] == hashes if len(terms) else np.zeros(len(hashes), bool)
                key, count = np.unique(words.doc[known] * len(terms) + place[known], return_counts=True)
                at = np.searchsorted(key, np.arange(batch.num_rows + 1) * len(terms)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id"),
                        pa.array(np.diff(words.first), pa.int64()),
                        pa.ListArray.from_arrays(at, (key % max(len(terms), 1)).astype(np.int32)),
                        pa.ListArray.from_arrays(at, count.astype(np.int32)),
                    ],
                    names=["id", "words", "terms", "counts"],
                )

    return docs.mapInArrow(run, "id long, words long, terms array<int>, counts array<int>")


def document_frequencies(vectors: DataFrame, terms: int) -> np.ndarray:
    """Number of documents that hold each query term; their number of values is bounded by the queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten(), minlength=terms)
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], names=["term", "n"])

    found = vectors.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(terms, np.int64)
    out[found["term"].to_numpy()] = found["n"].to_numpy()
    return out


class Index:
    """Posting lists of a table of documents, in blocks with summaries.

    ``values`` has a row for each document and a column for each term.
    """

    def __init__(self, values: np.ndarray):
        self.values = values
        self.most = values.max(axis=0)
        draw = np.random.default_rng(0).normal(size=(values.shape[1], SKETCH)).astype(np.float32)
        sketch = values.astype(np.float32) @ draw
        self.sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents of a term by block, where the blocks begin and end, and their summaries.

        Each document joins the most similar of some documents spread over the list.
        """
        if term not in self.lists:
            docs = np.flatnonzero(self.values[:, term])
            heads = docs[:: BLOCK]
            block = (self.sketch[docs] @ self.sketch[heads].T).argmax(axis=1)
            order = np.argsort(block, kind="stable")
            starts = np.flatnonzero(np.diff(block[order], prepend=-1))
            docs, bounds = docs[order], np.append(starts, len(docs))
            summaries = np.stack([self.values[docs[a:b]].max(axis=0) for a, b in zip(bounds, bounds[1:])])
            self.lists[term] = docs, bounds, summaries
        return self.lists[term]

    def search(self, terms: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of all whose score may be among the best, ``least`` being the score to reach.

        Terms are taken from the one that can add most.  When all that are left cannot
        reach the score together, no other document can.
        """
        reach = weights * self.most[terms]
        order = np.argsort(reach, kind="stable")
        together = np.cumsum(reach[order])
        fresh = np.ones(len(self.values), bool)
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for k in range(len(terms) - 1, -1, -1):
            if together[k] < least:
                break
            members, bounds, summaries = self.blocks(int(terms[order[k]]))
            kept = summaries[:, terms].astype(np.int64) @ weights >= least
            found = members[np.repeat(kept, np.diff(bounds))]
            found = found[fresh[found]]
            fresh[found] = False
            own = self.values[np.ix_(found, terms)].astype(np.int64) @ weights
            docs, scores = np.append(docs, found[own >= least]), np.append(scores, own[own >= least])
            if len(scores) > BEST:
                least = max(least, int(np.partition(scores, -BEST)[-BEST]))
                docs, scores = docs[scores >= least], scores[scores >= least]
        return docs, scores


def _best(ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:BEST]
    return ids[order], scores[order]


def _search(vectors: DataFrame, queries: Queries, weights: np.ndarray, documents: int, all_words: int) -> DataFrame:
    """The best documents of every task for each query: ``query``, ``id`` and ``score``."""
    shared = vectors.sparkSession.sparkContext.broadcast((queries, weights))

    def answer(table: pa.Table, best: dict[int, tuple[np.ndarray, np.ndarray]]) -> None:
        queries, weights = shared.value
        ids = table["id"].fill_null(int(_NO_ID)).to_numpy()
        length = 50 + 50 * table["words"].to_numpy() * documents // all_words
        terms, counts = (table[c].combine_chunks() for c in ("terms", "counts"))
        doc = np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy())
        terms, counts = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
        value = (1_000_000_000 * counts // (1000 * counts + 20 * length[doc])).astype(np.int32)
        for numbers, used in queries.sets(TERMS):
            column = np.full(len(queries.terms), -1)
            column[used] = np.arange(len(used))
            here = column[terms] >= 0
            size = max(1, TABLE_VALUES // len(used))
            for first in range(0, len(ids), size):
                part = here & (doc >= first) & (doc < first + size)
                values = np.zeros((min(size, len(ids) - first), len(used)), np.int32)
                values[doc[part] - first, column[terms[part]]] = value[part]
                index = Index(values)
                for q in numbers:
                    known = best.get(q, (np.zeros(0, np.int64), np.zeros(0, np.int64)))
                    least = max(1, int(known[1][-1])) if len(known[1]) == BEST else 1
                    docs, scores = index.search(column[queries.own[q]], weights[queries.own[q]], least)
                    best[q] = _best(np.append(known[0], ids[first + docs]), np.append(known[1], scores))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for first in range(0, batch.num_rows, DOCUMENTS):
                held.append(batch.slice(first, DOCUMENTS))
                if sum(b.num_rows for b in held) >= DOCUMENTS:
                    answer(pa.Table.from_batches(held), best)
                    held = []
        if held:
            answer(pa.Table.from_batches(held), best)
        for q, (ids, scores) in best.items():
            ids = pa.array(ids, mask=ids == _NO_ID)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), q)), ids, pa.array(scores)], names=["query", "id", "score"])

    return vectors.where(F.size("terms") > 0).mapInArrow(run, "query long, id long, score long")


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
    query_bytes: int = QUERY_BYTES,
) -> DataFrame:
    """The 50 highest-scoring documents of each query: ``query_id``, ``rank``, ``doc_id`` and ``score``.

    Terms are runs of digits, letters and non-ASCII characters; A-Z count as
    a-z.  A rare term weighs more than a common one, and an occurrence counts
    less the more there are and the longer the document is.  Equal scores rank
    by ascending id, documents without an id first.  Only scores above 0 are returned.

    Queries that repeat an id are one query with the terms of all.  NULL and
    empty texts have no terms: as documents they are never found, as queries
    they find nothing.  Repeated documents each take a rank.  ``doc_id`` must
    be a long.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    asked = queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text")).where(F.length("text") > 0).distinct()
    parts = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // query_bytes
    found = None
    for p in range(parts):
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == p).groupBy("id").agg(F.collect_list("text").alias("texts")).collect()
        terms = Queries([r.texts for r in part])
        vectors = staged(term_vectors(rows, terms), "search/vectors")
        documents, all_words = vectors.agg(F.count_if(F.col("words") > 0), F.coalesce(F.sum("words"), F.lit(0))).first()
        frequency = document_frequencies(vectors, len(terms.terms))
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in frequency.tolist()], np.int64)
        best = _search(vectors, terms, weights, documents, max(all_words, 1))
        names = docs.sparkSession.createDataFrame([(q, r.id) for q, r in enumerate(part)], f"query long, {query_id} {asked.schema['id'].dataType.simpleString()}")
        best = best.join(F.broadcast(names), "query")
        found = best if found is None else found.unionByName(best)
    order = [F.desc("score"), F.asc_nulls_first("id")]
    group = F.pmod(F.xxhash64("id"), F.lit(MERGE_GROUPS))
    for keys in ([query_id, "_group"], [query_id]):
        found = found.withColumn("_group", group).withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= BEST)
    return found.select(query_id, "rank", F.col("id").alias(doc_id), "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The documents most like each benchmark item."""
    return search_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
