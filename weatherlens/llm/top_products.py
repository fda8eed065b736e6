"""Exact highest inner products by reading sorted lists in step.

Candidates are dealt to blocks. In a block every coordinate has a list of
the candidates sorted by value, read from the top for positive and from the
bottom for negative query coordinates. Each step reads the next part of
every list and adds it to the scores known so far; the last values read
bound what is still missing. Queries stop as soon as few candidates can
still be among their best, and candidates that no open query can want are
skipped from then on. Only the scores of the last few are completed; no
candidate is looked up before that.

Components become ``floor(scale * x)``; scores are their integer products.

Defined cases: vectors that are null, empty or hold null or non-finite
components take no part, nor do rows without an id; vectors of different
lengths don't meet; ties go to the smaller id. Rows that share an id are
candidates and queries of their own, but never meet each other. An empty
table has an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE, BEST = 256, 5
#: Candidates and queries that meet in one block, and queries that read the lists together.
CANDIDATES, QUERIES, TOGETHER = 8192, 8192, 256
#: Parts of the lists read after each step, and candidates a query may stop with for each one it asks for.
STEPS, OPEN = (1 / 4, 3 / 8, 1 / 2, 5 / 8, 3 / 4, 7 / 8, 1), 20


class Lists:
    """The sorted lists of a block of candidates, one a coordinate."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        self.order = np.argsort(-values, axis=0, kind="stable")
        self.sorted = np.take_along_axis(values, self.order, axis=0)

    def best(self, query_ids: np.ndarray, queries: np.ndarray, best: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Query id, candidate ids and scores of the ``best`` candidates of each query."""
        n, size = self.values.shape
        reach = float(np.abs(self.values).max(axis=0).astype(float) @ np.abs(queries).max(axis=0).astype(float))
        kind = np.float32 if reach < 2**22 else np.float64  # sums below 2**24 (2**53) are exact
        slack = 0 if reach < 2**51 else reach * 1e-12
        lists = self.sorted.astype(kind)
        wanted, waiting, read, out = np.arange(n), np.arange(len(query_ids)), 0, []
        place = np.arange(n)  # of each candidate among the wanted ones, -1 if no query wants it
        known = np.zeros((n, len(waiting)), kind)
        unread = np.ones((2, n, size), kind)  # from the top, from the bottom
        for step in STEPS:
            upto = max(1, int(n * step))
            q = queries[waiting].astype(kind)
            sides = (np.maximum(q, 0), slice(read, upto), upto - 1), (np.minimum(q, 0), slice(n - upto, n - read), n - upto)
            for side, (weight, part, _) in enumerate(sides):
                for c in range(size):
                    rows, values = place[self.order[part, c]], lists[part, c]
                    rows, values = rows[rows >= 0], values[rows >= 0]
                    known[rows] += values[:, None] * weight[:, c]
                    unread[side, rows, c] = 0
            read = upto
            high = known + sum(unread[side] @ (weight * lists[last]).T for side, (weight, _, last) in enumerate(sides))
            low = known + sum(unread[side] @ (weight * lists[end]).T for side, ((weight, _, _), end) in enumerate(zip(sides, (-1, 0))))
            own = self.ids[wanted][:, None] == query_ids[waiting]
            high[own] = low[own] = -np.inf
            least = np.partition(low, -best, axis=0)[-best] if len(wanted) > best else np.full(len(waiting), -np.inf)
            possible = (high >= least - slack) & ~own
            done = (possible.sum(axis=0) <= OPEN * best) | (read == n)
            for k in np.flatnonzero(done):
                rows = wanted[possible[:, k]]
                scores = self.values[rows] @ queries[waiting[k]]
                first = np.lexsort((self.ids[rows], -scores))[:best]
                out.append((np.full(len(first), query_ids[waiting[k]]), self.ids[rows[first]], scores[first]))
            waiting, still = waiting[~done], possible[:, ~done].any(axis=1)
            if not len(waiting):
                break
            wanted, known, unread = wanted[still], known[still][:, ~done], unread[:, still]
            place = np.full(n, -1)
            place[wanted] = np.arange(len(wanted))
        return out


def _matrix(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    ids = rows.field("id").to_numpy(zero_copy_only=False)
    return ids, rows.field("values").flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)


def _search(best: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                lists = Lists(*_matrix(batch.column("candidates")[k].values))
                ids, queries = _matrix(batch.column("queries")[k].values)
                for a in range(0, len(ids), TOGETHER):
                    found = lists.best(ids[a:a + TOGETHER], queries[a:a + TOGETHER], best)
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["query_id", "vec_id", "score"])

    return run


def _blocks(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Rows gathered in blocks of about ``size``, and the number of blocks."""
    blocks = max(1, -(-rows.count() // size))
    return (rows.groupBy(F.size("values").alias("dimension"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias(f"{name}_block"))
            .agg(F.collect_list(F.struct("id", "values")).alias(name)), blocks)


def _grid(rows: DataFrame) -> DataFrame:
    """Every block of ``candidates`` beside every block of ``queries``.

    Each pair of blocks has a key of its own, so the pairs spread over all tasks.
    """
    queries, n = _blocks(rows.where("asks"), QUERIES, "queries")
    candidates, m = _blocks(rows, CANDIDATES, "candidates")
    candidates = candidates.withColumn("queries_block", F.explode(F.expr(f"sequence(0L, {n - 1}L)")))
    queries = queries.withColumn("candidates_block", F.explode(F.expr(f"sequence(0L, {m - 1}L)")))
    return candidates.join(queries, ["dimension", "queries_block", "candidates_block"]).select("candidates", "queries")


def top_products(vectors: DataFrame, is_query: Column, id_column: str = "vec_id", vector_column: str = "embedding",
                 best: int = BEST, scale: int = SCALE) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``best`` other rows for each row that ``is_query``.

    Every block of queries meets every block of candidates by an equality join.
    """
    sound = F.expr("id is not null and size(vector) > 0 and "
                   "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))")
    rows = (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), is_query.alias("asks"))
            .where(sound).withColumn("values", F.transform("vector", lambda x: F.floor(x.cast("double") * scale))))
    found = _grid(rows).mapInArrow(_search(best), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("query_id", "rank", "vec_id", "score"))
