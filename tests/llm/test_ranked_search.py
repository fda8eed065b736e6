"""Ranked search against scoring every document, on texts made up for the test."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest

from weatherlens.llm import queries, ranked_search

DOCS, ITEMS = "doc_id long, text string, score string", "item_id long, text string, rank string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(docs, items, most=50):
    counts = [(k, Counter(terms(t))) for k, t in docs if k is not None]
    counts = [(k, c) for k, c in counts if c]
    n_docs, n_words = len(counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for k, c in counts:
            m = 100 - 50 + 50 * c.total() * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if t in c)
            scores += [(-score, k)] if score > 0 else []
        out += [(item, n, k, -s) for n, (s, k) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out)


def texts():
    rng = random.Random(9)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(3000)] + ["Élan", "élan", "É9", "x_y", "don't", "a\x00b", "\xa0"]
    docs = [(k, " ".join(rng.choices(words, k=rng.choice([1, 5, 40, 300])))) for k in range(900)]
    docs += [(2000 + k, "w1 w2 w1 same score") for k in range(80)] + [(7, "w1 shares an id"), (3000, None), (3001, ""), (3002, "..."), (None, "w1 no id"), (3003, "W1 " * 50_000)]
    items = [(k, " ".join(rng.choices(words, k=rng.choice([1, 3, 30])))) for k in range(40)] + [(90, "w1 same"), (91, "nowhere"), (92, ""), (90, "W2 w2!")]
    return docs, items


@pytest.mark.parametrize("shard, step", [(1 << 16, 512), (100, 4)])
def test_equals_scoring_every_document(spark, monkeypatch, shard, step):
    docs, items = texts()
    monkeypatch.setattr(ranked_search, "FIRST_STEP", step)
    monkeypatch.setattr(ranked_search, "SHARD_DOCUMENTS", shard)
    table = spark.createDataFrame([(*d, "clash") for d in docs], DOCS).repartition(3)
    asked = spark.createDataFrame([(*i, "clash") for i in [*items, (None, "w1"), (93, None)]], ITEMS)
    assert sorted(map(tuple, ranked_search.ranked_search(table, asked).collect())) == expected(docs, items)


def test_reading_stops_early():
    import numpy as np

    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, key):
            out = super().__getitem__(key)
            Counted.read += np.size(out) if isinstance(key, slice) else 0
            return out

    n = 50_000
    impacts = np.sort(np.random.default_rng(1).integers(1, 1000, n))[::-1].copy()
    impacts[:60] += 10**6
    docs = np.arange(n).view(Counted)
    found, scores = ranked_search.best_documents([(docs, impacts)], n, np.arange(n), 50)
    assert len(found) == 50 and scores.min() > 10**6 and Counted.read < 5000


def test_blocks_of_queries_and_empty_tables(spark, monkeypatch):
    docs, items = texts()
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 400)
    table, asked = spark.createDataFrame([(*d, "") for d in docs], DOCS), spark.createDataFrame([(*i, "") for i in items], ITEMS)
    assert sorted(map(tuple, ranked_search.ranked_search(table, asked, 3).collect())) == expected(docs, items, 3)
    assert ranked_search.ranked_search(table.limit(0), asked).isEmpty()
    assert ranked_search.ranked_search(table, asked.limit(0)).isEmpty()


def test_whole_tables(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs, items = (list(map(tuple, spark.read.parquet(f"{odd}/{t}.parquet").select(k, "text").collect()))
                   for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    got = queries.benchmark_search(spark, odd)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == expected(docs, items)
