"""The trie of all conversations' beginnings, with totals of every subtree.

A node stands for one sequence of turns that conversations begin with. Two 64-bit
fingerprints name it: each turn's fingerprint depends on its place, and those of a
sequence are combined step by step, so no text has to move along the trie.

Subtree totals are rolled up by bands of depths. A node's own share is counted with
its first member conversation, which then adds it up for all of that path's nodes in the
same band. Where paths are longer than a band, the complete totals of a band's top nodes
are handed to the path above them, band by band from the deepest. A task therefore never
needs more of a conversation than one band, and the number of rounds is the number of bands.

Defined cases: rows without a conversation id are left out; null roles and texts count as
empty; turns with equal numbers follow each other by role, then text; repeated rows are turns
of their own; an empty table has no node.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherlens.llm.storage import stored

#: Least height of a band; deeper tries get as many bands as a band has depths.
BAND = 32
_KEY = ["depth", "k1", "k2"]
_TURN = ["t1", "t2", "words"]


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` (from 1), the turn's fingerprints ``t1`` and ``t2`` and its number of ``words``."""
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return rows.select("conv_id", F.row_number().over(order).alias("depth"), F.xxhash64(F.lit(1), "role", "text").alias("t1"),
                       F.xxhash64(F.lit(2), "text", "role").alias("t2"),
                       F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))


def with_shared_beginnings(turns: DataFrame, group: int = 20, most: int = 4) -> DataFrame:
    """Numbered turns in which each conversation begins like the first of its group.

    Conversation ``c`` takes the first ``crc32(c) % most`` turns from conversation ``c - c % group`` in place
    of as many of its own. A row with depth 0 stands for each conversation, also for one without turns.
    """
    first = (F.col("conv_id") - F.col("conv_id") % group).alias("base")
    taken = F.crc32(F.col("conv_id").cast("string")) % most
    heads = turns.where((F.col("conv_id") % group == 0) & (F.col("depth") < most)).groupBy(F.col("conv_id").alias("base")).agg(
        F.array_sort(F.collect_list(F.struct("depth", *_TURN))).alias("head"))
    rows = turns.select("*", first, taken.alias("taken")).join(heads, "base", "left")
    given = F.coalesce(F.least(F.col("taken"), F.size("head")), F.lit(0))
    rows = rows.withColumn("given", F.greatest(given, F.lit(0)).cast("int"))
    own = rows.where("depth > taken").select("conv_id", (F.col("given") + F.col("depth") - F.col("taken")).cast("int").alias("depth"), *_TURN)
    top = F.struct(F.lit(0).alias("depth"), F.lit(0).cast("long").alias("t1"), F.lit(0).cast("long").alias("t2"), F.lit(0).cast("long").alias("words"))
    taken_turns = F.when(F.col("given") > 0, F.concat(F.array(top), F.slice("head", 1, F.greatest("given", F.lit(1))))).otherwise(F.array(top))
    begins = rows.where("depth = 1").select("conv_id", F.explode(taken_turns).alias("turn")).select("conv_id", "turn.*")
    return own.unionByName(begins)


def _paths(turns: DataFrame) -> DataFrame:
    """Each conversation's nodes from the root down; ``ends`` marks the last."""
    along = Window.partitionBy("conv_id").orderBy("depth")
    placed = [F.when(F.col("depth") > 0, F.xxhash64("depth", t)).otherwise(F.lit(0).cast("long")).alias(t) for t in ("t1", "t2")]
    rows = turns.select("conv_id", "depth", *placed, "words")
    return rows.select("conv_id", "depth", F.bit_xor("t1").over(along).alias("k1"), F.bit_xor("t2").over(along).alias("k2"),
                       "t1", "t2", "words", F.lead("depth").over(along).isNull().alias("ends"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's conversation ids; rows arrive sorted by node and id, so one digest is open at a time."""
    node, digest = None, None

    def closed() -> pa.RecordBatch:
        types = (pa.int32(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((*node, digest.hexdigest()), types)], [*_KEY, "ends_sha256"])

    for batch in batches:
        for *key, conv in zip(*(c.to_pylist() for c in batch.columns)):
            if key != node:
                if node:
                    yield closed()
                node, digest = key, hashlib.sha256(str(conv).encode())
            else:
                digest.update(b",%d" % conv)
    if node:
        yield closed()


def _handed_up(paths: DataFrame, shares: DataFrame, height: int, of_band_above: bool) -> DataFrame:
    """Sums of ``shares`` (by conversation and depth) for the nodes of the same band on their paths, or of the band above."""
    band = F.floor(F.col("depth") / height).cast("int")
    if of_band_above:
        rows = paths.join(shares.select("conv_id", (band - 1).alias("band"), "leaves", "saved"), "conv_id").where(band == F.col("band"))
        return rows.groupBy(*_KEY).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    below = Window.partitionBy("conv_id", "band").orderBy(F.desc("depth"))
    rows = paths.withColumn("band", band).join(shares, ["conv_id", "depth"], "left")
    sums = rows.select(*_KEY, F.sum("leaves").over(below).alias("leaves"), F.sum("saved").over(below).alias("saved"))
    return sums.where("leaves is not null").groupBy(*_KEY).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def _subtree_totals(paths: DataFrame, nodes: DataFrame, height: int) -> DataFrame:
    """``leaves`` and ``saved`` of each node's whole subtree."""
    shares = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"),
                          ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    totals = _handed_up(paths, shares, height, False)
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    if deepest < height:
        return totals
    totals, first = stored(totals, "band-totals"), nodes.select(*_KEY, "conv_id")
    done = []
    for band in range(deepest // height, -1, -1):
        own = totals.where(F.floor(F.col("depth") / height) == band)
        if done:
            tops = done[-1].where(F.col("depth") == (band + 1) * height).join(first, _KEY)
            own = own.unionByName(_handed_up(paths, tops, height, True)).groupBy(*_KEY).agg(
                F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        done.append(stored(own, "band"))
    whole = done[0]
    for part in done[1:]:
        whole = whole.unionByName(part)
    return whole


def conversation_trie(turns: DataFrame, band: int = BAND) -> DataFrame:
    """One row per node of the trie of numbered ``turns``, which include a row of depth 0 per conversation.

    ``conv_id`` is the node's first member, ``saved_tokens`` the words that sharing the subtree's turns saves,
    ``ends_sha256`` a digest of the conversations that end at the node.
    """
    paths = stored(_paths(turns), "paths")
    nodes = paths.groupBy(*_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"),
        F.max(F.col("k1").bitwiseXOR(F.col("t1"))).alias("p1"), F.max(F.col("k2").bitwiseXOR(F.col("t2"))).alias("p2"))
    nodes = stored(nodes, "nodes")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, _KEY, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "nodes")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = _subtree_totals(paths, nodes, max(band, math.isqrt(deepest)))
    ends = (paths.where("ends").select(*_KEY, "conv_id").repartition(*_KEY).sortWithinPartitions(*_KEY, "conv_id")
            .mapInArrow(_digests, "depth int, k1 long, k2 long, ends_sha256 string"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("p1"), F.col("k2").alias("p2"),
                           F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals, _KEY).join(ends, _KEY, "left").join(parents, ["depth", "p1", "p2"], "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                    F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
