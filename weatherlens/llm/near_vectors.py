"""Near-duplicate vectors by spherical-cap filters.

Filter directions form a structured random product code: a rotated vector is
cut into blocks, each block has a few random unit directions, and a filter
is one choice from every block. List decoding finds all filters whose cap
contains a vector without trying each one. Vectors that share a label and a
filter are compared, and a pair counts in the first filter that both share.
The code grows with the number of vectors, so caps keep a similar content.

A cap that holds many vectors (a large group of near copies) is cut into
parts, and each pair of parts is compared in a task of its own. Exact copies
stand for one vector with a weight.

Links are exact (cosine in double precision, never below the threshold);
that both ends share a filter is very likely, not certain.

Defined cases: null vectors, zero vectors and vectors with null or
non-finite components link with nothing, nor does a null label or id;
vectors of different lengths never link. Vectors that share an id are told
apart and count one by one. An empty table has an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weatherlens.llm import postings
from weatherlens.llm.links import components
from weatherlens.llm.storage import stored
from weatherlens.llm.words import mix

THRESHOLD = 0.98
#: Blocks of the code, filters expected for each vector, least filters for each, vectors expected in a cap, and the most compared at once.
BLOCKS, FILTERS, LEAST_FILTERS, CAP, PART = 3, 24, 8, 32, 1024
_BLOCK = "bucket long, entries long, payload binary, members binary"


def product_code(dimension: int, directions: int, seed: int = 7) -> tuple[np.ndarray, list[np.ndarray]]:
    """A rotation, and for each block of coordinates its unit directions (one a column)."""
    rng = np.random.default_rng((seed, dimension, directions))
    rotation = np.linalg.qr(rng.standard_normal((dimension, dimension)))[0]
    parts = [rng.standard_normal((len(x), directions)) for x in np.array_split(np.arange(dimension), min(BLOCKS, dimension))]
    return rotation, [x / np.linalg.norm(x, axis=0) for x in parts]


def list_decode(scores: list[np.ndarray], least: float) -> tuple[np.ndarray, np.ndarray]:
    """All (row, filter) whose block scores add up to ``least`` or more.

    Blocks join one at a time; a partial choice goes on only while the best
    directions of the blocks to come can still lift it to ``least``.
    """
    directions = scores[0].shape[1]
    best = [s.max(axis=1) for s in scores]
    rows, code, total = np.arange(len(scores[0])), np.zeros(len(scores[0]), np.int64), np.zeros(len(scores[0]))
    for k, own in enumerate(scores):
        order = np.argsort(-own, axis=1)
        ranked = np.take_along_axis(own, order, axis=1)
        needed = least - sum(best[k + 1:], np.zeros(len(own)))
        found, rank = [], 0
        while len(rows) and rank < directions:
            lifted = total + ranked[rows, rank]
            good = lifted >= needed[rows]
            rows, code, total = rows[good], code[good], total[good]
            found.append((rows, code * directions + order[rows, rank], lifted[good]))
            rank += 1
        rows, code, total = (np.concatenate(x) for x in zip(*found)) if found else (rows, code, total)
    return rows, code


def _filters_of(unit: np.ndarray, directions: int) -> list[np.ndarray]:
    rotation, code = product_code(unit.shape[1], directions)
    turned, edges = unit @ rotation, np.cumsum([0, *(len(x) for x in code)])
    scores = [turned[:, a:b] @ x / np.sqrt(len(code)) for a, b, x in zip(edges, edges[1:], code)]
    share = min(0.5, FILTERS / directions ** len(code))
    least = NormalDist().inv_cdf(1 - share) / np.sqrt(unit.shape[1])
    out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(unit)
    open_rows = np.arange(len(unit))
    while len(open_rows):  # vectors in few caps get wider ones
        rows, found = list_decode([s[open_rows] for s in scores], least)
        order = np.lexsort((found, rows))
        counts = np.bincount(rows, minlength=len(open_rows))
        for k, x in zip(open_rows, np.split(found[order], np.cumsum(counts)[:-1])):
            out[k] = x
        open_rows = open_rows[counts < min(LEAST_FILTERS, directions ** len(code))]
        least -= 0.25 / np.sqrt(unit.shape[1])
    return out


def _assign(directions: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            size = np.diff(vectors.offsets.to_numpy())
            filters: list = [None] * batch.num_rows
            for n in np.unique(size):
                rows = np.flatnonzero(size == n)
                v = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, n)
                for a in range(0, len(rows), 512):
                    unit = v[a:a + 512] / np.linalg.norm(v[a:a + 512], axis=1, keepdims=True)
                    for k, x in zip(rows[a:a + 512], _filters_of(unit, directions)):
                        filters[k] = x
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(filters, pa.list_(pa.int64()))],
                                             [*batch.schema.names, "filters"])

    return run


def _member_blocks(buckets: int):
    """Cells with their members; a vector travels once to each bucket that needs it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column("cells")
            row = np.repeat(np.arange(batch.num_rows), np.diff(cells.offsets.to_numpy()))
            key, side = (cells.flatten().field(c).to_numpy(zero_copy_only=False) for c in ("key", "side"))
            hashes = mix(key.view(np.uint64))
            order = postings.hash_order(hashes)
            members = batch.select(["id", "copies", "vector", "filters"])
            for k, n, data, used in postings.blocks(hashes[order], row[order], side[order], buckets):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, members.schema) as writer:
                    writer.write_batch(members.take(pa.array(used)))
                yield pa.RecordBatch.from_pylist([{"bucket": k, "entries": n, "payload": data,
                                                   "members": sink.getvalue().to_pybytes()}])

    return run


def _compare(ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, filters: list[np.ndarray],
             side: np.ndarray, shared_filter: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Weight of the links of each member of a cell that count here, and the smallest id its links lead to."""
    norm = np.linalg.norm(vectors, axis=1)
    linked = vectors @ vectors.T >= threshold * norm[:, None] * norm
    linked &= side[:, None] != side if side.any() else ~np.eye(len(ids), dtype=bool)
    if not linked.any():
        return np.zeros(len(ids), np.int64), ids
    names, number = np.unique(np.concatenate(filters), return_inverse=True)
    shared = np.zeros((len(ids), len(names)), np.float32)
    shared[np.repeat(np.arange(len(ids)), [len(x) for x in filters]), number] = 1
    here = int(np.searchsorted(names, shared_filter))
    first = ~(shared[:, :here] @ shared[:, :here].T > 0)
    root, before = ids, None
    while before is None or (root != before).any():
        before = root
        root = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
    return (linked & first) @ copies, root


def _links(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        hashes, sides, rows, members, at = [], [], [], [], 0
        for row in table.to_pylist():
            h, r, s = postings.entries(row["payload"], row["entries"])
            members.append(pa.ipc.open_stream(row["members"]).read_all())
            hashes.append(h), sides.append(s), rows.append(r + at)
            at += members[-1].num_rows
        members = pa.concat_tables(members).combine_chunks()
        h, s, r = (np.concatenate(x) for x in (hashes, sides, rows))
        order = np.argsort(h)
        h, s, r = h[order], s[order], r[order]
        ids, copies = (members.column(c).to_numpy() for c in ("id", "copies"))
        vectors, filters = (members.column(c).to_numpy(zero_copy_only=False) for c in ("vector", "filters"))
        heads = np.flatnonzero(np.append(True, h[1:] != h[:-1]))
        out = [(np.zeros(0, np.int64),) * 3]
        for a, b in zip(heads.tolist(), np.append(heads[1:], len(h)).tolist()):
            if b - a > 1:
                own = r[a:b]
                weight, root = _compare(ids[own], copies[own], np.stack(vectors[own]).astype(float),
                                        list(filters[own]), s[a:b] & 3, int(s[a]) >> 2, threshold)
                some = (weight > 0) | (root != ids[own])
                out.append((ids[own][some], weight[some], root[some]))
        return pa.table(dict(zip(("id", "links", "root"), (np.concatenate(x) for x in zip(*out)))))

    return run


def _cells(assigned: DataFrame) -> DataFrame:
    """For each vector the comparisons it takes part in: one a filter, more where a cap is cut into parts.

    ``side`` holds the filter and, in its last two bits, which of two different parts the vector is in.
    """
    caps = assigned.select("id", "label", F.size("vector").alias("size"), F.explode("filters").alias("filter"))
    large = (caps.groupBy("label", "size", "filter").agg(F.ceil(F.count("*") / PART).alias("parts"))
             .where("parts > 1"))
    dealt = (caps.join(large, ["label", "size", "filter"], "left")
             .withColumn("own", F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1))))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))))
    key = F.xxhash64("label", "size", "filter", F.least("own", "other"), F.greatest("own", "other"))
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    place = F.col("filter") * 4 + side
    return dealt.groupBy("id").agg(F.collect_list(F.struct(key.alias("key"), place.alias("side"))).alias("cells"))


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                           label_column: str = "label", threshold: float = THRESHOLD) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of each vector."""
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"),
                          F.col(vector_column).alias("vector"))
    sound = F.expr("label is not null and id is not null and exists(vector, x -> x != 0) "
                   "and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))")
    classes = stored(rows.where(sound).groupBy("label", "vector")
                     .agg(F.min("id").alias("least"), F.count("*").alias("copies"))
                     .withColumn("id", F.monotonically_increasing_id()), "vectors")  # ids may repeat, these numbers don't
    most = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    directions = min(1000, max(2, int(np.ceil((most * FILTERS / CAP) ** (1 / BLOCKS)))))  # filters fit 30 bits
    schema = T.StructType([*classes.schema.fields, T.StructField("filters", T.ArrayType(T.LongType()))])
    assigned = stored(classes.mapInArrow(_assign(directions), schema), "caps")
    buckets = max(1, -(-assigned.count() * FILTERS // 200_000))
    found = stored(assigned.join(_cells(assigned), "id").select("id", "copies", "vector", "filters", "cells")
                   .mapInArrow(_member_blocks(buckets), _BLOCK)
                   .groupBy("bucket").applyInArrow(_links(threshold), "id long, links long, root long"), "links")
    groups = components(found.select("id", "root")).withColumnRenamed("node", "id")
    weights = found.groupBy("id").agg(F.sum("links").alias("links"))
    grouped = (classes.join(weights, "id", "left").join(groups, "id", "left")
               .withColumn("root", F.coalesce("component", "id")).drop("component", "id"))
    known = grouped.join(grouped.groupBy("root").agg(F.min("least").alias("component")), "root")
    out = rows.join(known, (rows["label"] == known["label"]) & (rows["vector"] == known["vector"]) & rows["id"].isNotNull(), "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias("vec_id"),
                      F.coalesce(F.col("links") + F.col("copies") - 1, F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), (F.col("id") == component).alias("kept"))
