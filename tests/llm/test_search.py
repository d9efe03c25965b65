"""Ranked search against a plain scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from citylayers.llm import search


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranking(docs, queries):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    asked = {}
    for q, text in queries:
        asked.setdefault(q, set()).update(terms(text))
    out = []
    for q, own in asked.items():
        scores = []
        for i, c in counted:
            m = 50 + 50 * c.total() * n // total if total else 0
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in own if c[t])
            scores.append((-s, i is not None, i or 0, i))
        out += [(q, r, i, -s) for r, (s, _, _, i) in enumerate(sorted(scores)[:50], 1) if s < 0]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    text = lambda n: " ".join(rng.choices(vocabulary, weights, k=n))
    docs = [(i, text(rng.choice([1, 5, 40, 300]))) for i in range(900)]
    docs += [(900, None), (901, ""), (902, "..."), (903, docs[3][1]), (904, docs[3][1]), (904, docs[3][1]), (None, "Überall W7"), (905, text(20000))]
    queries = [(1, docs[2][1]), (2, "w0 w1, W2"), (2, "w300"), (3, None), (4, ""), (5, "nowhere"), (None, "überall w399"), (7, text(60)), (8, "w0")]
    return docs, queries


@pytest.mark.parametrize("small", [False, True])
def test_ranks_match_plain_scores(spark, tables, monkeypatch, small):
    if small:  # several parts of the queries, sets of terms and indexes
        for name, value in {"DOCUMENTS": 100, "TERMS": 20, "TABLE_VALUES": 1500, "BLOCK": 4}.items():
            monkeypatch.setattr(search, name, value)
    docs, queries = tables
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    got = search.search_documents(df, asked, query_bytes=200 if small else search.QUERY_BYTES).collect()
    assert sorted(map(tuple, got), key=str) == ranking(docs, queries)


def test_empty_tables(spark, tables):
    docs, asked = (spark.createDataFrame(rows, f"{name} long, text string") for rows, name in zip(tables, ("doc_id", "item_id"), strict=True))
    assert search.search_documents(docs.limit(0), asked).count() == 0 == search.search_documents(docs, asked.limit(0)).count()
