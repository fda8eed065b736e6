"""Best-fit packing of tokenised documents into sequences of fixed length.

Only documents longer than a sequence are cut; their last pieces are full.
The others are packed in bulk-synchronous rounds. A round sorts all waiting
pieces and all gaps by size in one distributed order and matches each gap
with the largest piece below it that no smaller gap takes, as brackets are
matched: a running count over the order gives each piece and each gap a
level, and on its level a piece is followed by its gap. Filled gaps shrink
and the next round begins. New sequences are gaps of full length. A level
has at most two rows for each size, so no group grows with the corpus.

Short pieces of equal length travel as runs, which are halved when they no
longer fit; rounds are therefore few. Runs name pieces by their rank among
those of their length, which Spark computes from counts of each partition.

Defined cases: a null text counts as empty; an empty document has the end
token only; rows that share an id are documents of their own; an empty table
has no sequences. Very long texts are encoded whole, one at a time.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherlens.llm.byte_bpe import vocabulary
from weatherlens.llm.storage import small_batches, stored

LENGTH, END = 1024, 2
#: Pieces of equal length begin in runs of at most one of so many parts of a sequence.
RUNS = 8
_RUN = "is_gap boolean, space long, size long, number long, pieces long"
_PLACED = ("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


def cut(n: int, length: int) -> list[tuple[int, int]]:
    """Start and length of each piece of a document of ``n`` tokens; only the first may be short."""
    head = n % length or length
    return [(0, head), *((a, length) for a in range(head, n, length))]


def _tokenise(path: str, length: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, seen = vocabulary(path), Counter()
        for batch in batches:
            rows = []
            for doc, text, part in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "part"))):
                ids = np.append(bpe.encode(text or ""), end).astype("<u4")
                for k, (start, n) in enumerate(cut(len(ids), length)):
                    rows.append((doc, k, start, n, zlib.crc32(ids[start:start + n]), part, seen[n]))
                    seen[n] += 1
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])

    return run


def _levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count pieces up and gaps down along the order of one partition."""
    at = 0
    for batch in batches:
        gap = batch.column("is_gap").to_numpy(zero_copy_only=False)
        level = at + np.cumsum(np.where(gap, -1, 1))
        at = int(level[-1]) if len(level) else at
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(level + gap, pa.int64())], [*batch.schema.names, "level"])


def match(runs: DataFrame) -> DataFrame:
    """Find for each gap the largest run of pieces that fits and that no smaller gap takes.

    ``runs`` has ``is_gap``, ``space`` (tokens of the run, or left in the
    gap), ``size`` and ``pieces`` (of a run), and ``number`` (the run's first
    rank, or the gap's sequence). Adds ``gap`` and ``sequence`` to runs that
    found one, and leaves out the gaps that were taken.
    """
    spark, order = runs.sparkSession, ["space", "is_gap", "size", "number"]
    ordered = stored(runs.repartitionByRange(*order).sortWithinPartitions(*order)
                     .mapInArrow(_levels, f"{_RUN}, level long")
                     .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), "order")
    change = ordered.groupBy("part").agg(F.sum(F.when(F.col("is_gap"), -1).otherwise(1)).alias("change")).collect()
    ends = np.cumsum([0, *(r["change"] for r in sorted(change))]).tolist()  # one number a partition
    before = spark.createDataFrame([(r["part"], n) for r, n in zip(sorted(change), ends)], "part int, before long")
    level = Window.partitionBy("level").orderBy("place")
    follower = F.lead(F.struct("is_gap", "space", "number")).over(level)
    beside = (ordered.join(F.broadcast(before), "part").withColumn("level", F.col("level") + F.col("before"))
              .select(*runs.columns, follower.alias("next"), F.lag("is_gap").over(level).alias("after_gap")))
    found = ~F.col("is_gap") & F.col("next.is_gap")
    return stored(beside.where(~F.col("is_gap") | F.coalesce("after_gap", F.lit(True)))
                  .select(*runs.columns, F.when(found, F.col("next.space")).alias("gap"),
                          F.when(found, F.col("next.number")).alias("sequence")), "matched")


def _halves(runs: DataFrame) -> DataFrame:
    half = F.floor(F.col("pieces") / 2)
    parts = F.array(F.struct(F.col("number"), half.alias("pieces")),
                    F.struct((F.col("number") + half).alias("number"), (F.col("pieces") - half).alias("pieces")))
    return (runs.select("is_gap", "size", F.explode(parts).alias("part")).where("part.pieces > 0")
            .selectExpr("is_gap", "part.pieces * size as space", "size", "part.number as number", "part.pieces as pieces"))


def best_fit(counts: DataFrame, length: int) -> DataFrame:
    """``length``, ``rank``, ``sequence_id`` and ``offset`` of all pieces shorter than ``length``.

    ``counts`` has the number ``n`` of pieces of each ``length``. Sequences are numbered from 0.
    """
    spark = counts.sparkSession
    run = F.greatest(F.lit(1), F.floor(F.lit(length // RUNS) / F.col("length")))
    waiting = (counts.where(F.col("length") < length)
               .select("length", "n", run.alias("most"), F.explode(F.expr(f"sequence(0L, n - 1, greatest(1L, {length // RUNS} div length))")).alias("number"))
               .withColumn("pieces", F.least("most", F.col("n") - F.col("number")))
               .selectExpr("false as is_gap", "pieces * length as space", "length as size", "number", "pieces"))
    tokens, alone = waiting.agg(F.sum("space"), F.count_if(F.col("space") > length // 2)).first()
    gaps, new, opened, placed = spark.createDataFrame([], _RUN), max(-(-(tokens or 0) // length), alone), 0, []
    waits, full = F.expr("not is_gap and sequence is null"), F.col("sequence").isNotNull()
    while tokens:
        fresh = spark.range(opened, opened + new).selectExpr("true as is_gap", f"{length}L as space", "0L as size", "id as number", "0L as pieces")
        opened += new
        matched = match(waiting.unionByName(gaps).unionByName(fresh))
        placed.append(matched.where(full).select("size", "number", "pieces", "sequence", (length - F.col("gap")).alias("offset")))
        gaps = (matched.where("is_gap").select(*gaps.columns)
                .unionByName(matched.where(full & F.expr("gap > space")).selectExpr(
                    "true as is_gap", "gap - space as space", "0L as size", "sequence as number", "0L as pieces")))
        waiting = matched.where(waits).select(*gaps.columns)
        now = matched.agg(F.sum(F.when(waits, F.col("space"))).alias("tokens"), F.min(F.when(waits, F.col("size"))).alias("least"),
                          F.max(F.when(waits, F.col("pieces"))).alias("longest"), F.count_if(waits).alias("runs"), F.count_if(full).alias("placed"),
                          F.max(F.expr("if(is_gap, space, gap - space)")).alias("room")).first()
        tokens, new = now["tokens"], 0
        few = now["placed"] < now["runs"] / 8
        if tokens and few and now["longest"] > 1 and now["least"] <= now["room"]:
            waiting = _halves(waiting)
        elif tokens and (few or now["least"] > now["room"]):  # no piece, or hardly one, fits into a gap
            new = -(-tokens // length)
    runs = reduce(DataFrame.unionByName, placed) if placed else spark.createDataFrame([], "size long, number long, pieces long, sequence long, offset long")
    return (runs.select("*", F.explode(F.expr("sequence(0L, pieces - 1)")).alias("k"))
            .selectExpr("size as length", "number + k as rank", "sequence as sequence_id", "offset + k * size as offset"))


def pack(docs: DataFrame, vocabulary_path: str, id_column: str = "doc_id", text_column: str = "text",
         length: int = LENGTH, end: int = END) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` of each piece."""
    rows = small_batches(docs).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                       F.spark_partition_id().alias("part"))
    pieces = stored(rows.mapInArrow(_tokenise(vocabulary_path, length, end), _PIECE), "pieces")
    counts = stored(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "piece-counts")
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    ranked = (pieces.join(counts.select("part", "length", before.alias("before")).hint("merge"), ["part", "length"])
              .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank")))
    places = best_fit(counts.groupBy("length").agg(F.sum("n").alias("n")), length)
    short = ranked.where(F.col("length") < length).join(places, ["length", "rank"])
    full = ranked.where(F.col("length") == length)  # each is a sequence of its own, numbered below 0
    return (short.select(*_PLACED).unionByName(
        full.withColumn("sequence_id", -1 - F.col("rank")).withColumn("offset", F.lit(0).cast("long")).select(*_PLACED)))
