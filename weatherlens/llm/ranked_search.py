"""Ranked word search: the highest-scoring documents of each query, exactly.

Documents are gathered into shards of a bounded size. A shard holds, for every term that
a query uses, the list of its documents with that term. Each task sorts its shard's lists by
impact, the term's part of a document's score, and reads them from the top in growing steps
(no random access). What was read gives each document a lower bound; what its unread lists
could still add gives an upper bound. Once no unseen document can reach a query's best ones,
reading goes on only for documents whose upper bound still can, until the best, their order
and their scores are certain. The best of all shards then meet per query.

Queries are taken in blocks, each with its own pass over the documents, so the table of
terms that every task gets stays small however many queries there are.

Defined cases: null texts have no terms; documents or queries without an id are left out;
documents that share an id are ranked each by its own text; a query without a match has no
row, and repeated queries have one ranking each.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherlens.llm.storage import stored
from weatherlens.llm.words import slices

#: Documents and postings of a shard at most, and bytes of query texts in one block.
SHARD_DOCUMENTS, SHARD_POSTINGS, QUERY_BYTES = 1 << 16, 4_000_000, 16 << 20
#: Entries read from each list in the first step; every step reads four times as many.
FIRST_STEP = 512
_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
_OTHER = re.compile(rb"[^0-9a-z\x80-\xff]")
_PIECE = 1 << 20
_BITS = np.arange(256)[:, None] >> np.arange(8) & 1
_IMPACTS = 1 << 20  # more than any impact before its term's weight


def term_counts(text: str | None) -> Counter:
    """Occurrences of each term; of capitals only A to Z are folded. Long texts are read piece by piece."""
    data, counts, start = (text or "").encode().lower(), Counter(), 0
    while start < len(data):
        end = start + _PIECE
        cut = _OTHER.search(data, end) if end < len(data) else None
        end = cut.start() if cut else len(data)
        counts.update(_TERM.findall(data, start, end))
        start = end
    return counts


def _shards(numbers: dict[bytes, int]):
    """Turn texts into shards: ids, lengths, and (term, document, occurrences) of the terms in ``numbers``."""
    names = ["n_docs", "n_words", "ids", "lengths", "terms", "docs", "times", "found"]
    types = [pa.int64(), pa.int64(), *[pa.binary()] * 5, pa.list_(pa.int64())]

    def shard(ids: list, lengths: list, found: list) -> pa.RecordBatch:
        term, doc, times = np.array(found, np.int64).reshape(-1, 3).T
        order = np.argsort(term, kind="stable")
        packed = [np.array(ids, np.int64), np.array(lengths, np.int64), term[order].astype(np.uint32), doc[order].astype(np.uint16), times[order].astype(np.uint32)]
        row = [len(ids), sum(lengths), *[x.tobytes() for x in packed], np.bincount(term, minlength=len(numbers)).tolist()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, found = [], [], []
        for batch in batches:
            for part in slices(batch, "text"):
                for doc_id, text in zip(part.column("id").to_pylist(), part.column("text").to_pylist()):
                    counts = term_counts(text)
                    if counts:
                        found += [(numbers[t], len(ids), counts[t]) for t in counts.keys() & numbers.keys()]
                        ids.append(doc_id)
                        lengths.append(counts.total())
                    if len(ids) == SHARD_DOCUMENTS or len(found) >= SHARD_POSTINGS:
                        yield shard(ids, lengths, found)
                        ids, lengths, found = [], [], []
        if ids:
            yield shard(ids, lengths, found)

    return run


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` best documents (equal scores by id) and their scores, from lists of documents with falling impacts."""
    low, seen = np.zeros(n_docs, np.int64), np.zeros((-(-len(lists) // 8), n_docs), np.uint8)  # a bit for each list
    open_docs = None  # the only documents that may still be among the best, once that is known
    at, step = [0] * len(lists), FIRST_STEP
    while True:
        for k, (docs, impacts) in enumerate(lists):
            part, gain = docs[at[k]:at[k] + step], impacts[at[k]:at[k] + step]
            if open_docs is not None:
                of_use = np.flatnonzero(open_docs[part])
                part, gain = part[of_use], gain[of_use]
            low[part] += gain
            seen[k // 8, part] |= np.uint8(1 << k % 8)
            at[k] = min(len(docs), at[k] + step)
        next_gain = np.zeros(8 * len(seen), np.int64)
        next_gain[:len(lists)] = [impacts[a] if a < len(docs) else 0 for a, (docs, impacts) in zip(at, lists)]
        known = np.flatnonzero(low if open_docs is None else open_docs & (low > 0))
        line = np.partition(low[known], -most)[-most] if len(known) >= most else 0
        if next_gain.sum() < line or not next_gain.any():
            # No unseen document can come in. Those that can't reach the line go, too.
            missing = next_gain.sum() - sum((_BITS @ gain)[bits[known]] for gain, bits in zip(next_gain.reshape(-1, 8), seen))
            known, missing = (x[low[known] + missing >= line] for x in (known, missing))
            if not missing.any():
                order = np.lexsort((ids[known], -low[known]))[:most]
                return known[order], low[known[order]]
            open_docs = np.zeros(n_docs, bool)
            open_docs[known] = True
        step *= 4


def _search(queries: list[tuple[int, list[int]]], weights: np.ndarray, n_docs: int, n_words: int, most: int):
    """The best documents of each query within each shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["lengths"], np.int64)
                term, doc, times = (np.frombuffer(row[c], t).astype(np.int64) for c, t in (("terms", np.uint32), ("docs", np.uint16), ("times", np.uint32)))
                norm = 50 + 50 * lengths * n_docs // n_words
                impact = 1_000_000_000 * times // (1000 * times + 20 * norm[doc])
                order = np.argsort(term * _IMPACTS + (_IMPACTS - 1 - impact), kind="stable")
                term, doc, impact = term[order], doc[order], impact[order] * weights[term[order]]
                edges = np.searchsorted(term, np.arange(len(weights) + 1))
                out = []
                for number, (name, terms) in enumerate(queries):
                    lists = [(doc[edges[t]:edges[t + 1]], impact[edges[t]:edges[t + 1]]) for t in terms if edges[t] < edges[t + 1] and weights[t]]
                    if lists:
                        found, scores = best_documents(lists, len(ids), ids, most)
                        out.append((np.full(len(found), number), np.full(len(found), name), ids[found], scores))
                if out:
                    columns = [np.concatenate(c) for c in zip(*out)]
                    yield pa.RecordBatch.from_arrays([pa.array(c[columns[3] > 0]) for c in columns], ["number", "query_id", "doc_id", "score"])

    return run


def _block_ranking(texts: DataFrame, queries: list[tuple[int, str]], most: int) -> DataFrame:
    terms = [sorted(term_counts(text)) for _, text in queries]
    numbers = {t: k for k, t in enumerate(sorted(set().union(*terms)))}
    spark = texts.sparkSession
    schema = "n_docs long, n_words long, ids binary, lengths binary, terms binary, docs binary, times binary, found array<long>"
    shards = stored(texts.mapInArrow(_shards(numbers), schema), "shards")
    n_docs, n_words = shards.agg(F.sum("n_docs"), F.sum("n_words")).first()
    found = "query_id long, rank int, doc_id long, score long"
    if not n_docs or not numbers:
        return spark.createDataFrame([], found)
    # One row for each term of the block: bounded by QUERY_BYTES.
    counts = dict(shards.select(F.posexplode("found")).groupBy("pos").agg(F.sum("col")).collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * counts[k] + 1))) for k in range(len(numbers))], np.int64)
    wanted = [(name, [numbers[t] for t in own]) for (name, _), own in zip(queries, terms)]
    best = shards.mapInArrow(_search(wanted, weights, n_docs, n_words, most), "number long, query_id long, doc_id long, score long")
    order = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("query_id", "rank", "doc_id", "score")


def _blocks(queries: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Queries in blocks of about ``QUERY_BYTES``; only one block is on the driver at a time."""
    block, size = [], 0
    for row in queries.orderBy("id", "text").toLocalIterator():
        if block and size + len(row.text) > QUERY_BYTES:
            yield block
            block, size = [], 0
        block.append((row.id, row.text))
        size += len(row.text)
    if block:
        yield block


def ranked_search(docs: DataFrame, queries: DataFrame, most: int = 50, doc_id: str = "doc_id", query_id: str = "item_id",
                  text: str = "text") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``doc_id`` and ``score`` of each query's ``most`` best documents."""
    texts = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    asked = queries.where(F.col(query_id).isNotNull() & F.col(text).isNotNull()).select(
        F.col(query_id).cast("long").alias("id"), F.col(text).alias("text"))
    parts = [_block_ranking(texts, block, most) for block in _blocks(asked)]
    if not parts:
        return docs.sparkSession.createDataFrame([], "query_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, parts)
