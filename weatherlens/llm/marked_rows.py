"""Join many wide rows with marks that only some of them have.

A bitmap of hashed keys shows which rows may have a mark. Only these are shuffled to meet
the marks; all others stay where they are. The bitmap takes 8 MB at most. With more keys than
it can tell apart more rows move, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH = "_key_hash"
Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def key_bitmap(keys: DataFrame) -> np.ndarray:
    """The hashed rows of ``keys`` as a bitmap."""
    bits = 1 << int(min(26, max(16, (16 * keys.count()).bit_length())))
    slot = F.pmod(F.xxhash64(*keys.columns), F.lit(bits))
    words = (keys.select(F.floor(slot / 32).alias("word"), (slot % 32).cast("int").alias("bit"))
             .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toPandas())
    out = np.zeros(bits // 32, np.uint32)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype(np.uint32)
    return out


def _where(bitmap: np.ndarray, marked: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = np.mod(batch.column(_HASH).to_numpy(), 32 * len(bitmap))
            yield batch.filter(pa.array((bitmap[slot // 32] >> (slot % 32).astype(np.uint32) & 1 == 1) == marked)).drop_columns(_HASH)

    return run


def _near_marks(rows: DataFrame, marks: DataFrame, keys: list[str], bitmap: np.ndarray, how: str) -> DataFrame:
    found = rows.withColumn(_HASH, F.xxhash64(*keys)).mapInArrow(_where(bitmap, True), rows.schema).join(marks, keys, how)
    return found.select(*rows.columns, *[c for c in marks.columns if c not in keys])


def with_marks(rows: DataFrame, marks: DataFrame, keys: list[str]) -> DataFrame:
    """The ``rows`` that have a mark, with the other columns of ``marks``, which is read twice. Keys hold no nulls."""
    return _near_marks(rows, marks, keys, key_bitmap(marks.select(*keys)), "inner")


def map_marked(rows: DataFrame, marks: DataFrame, keys: list[str], step: Step, schema: str) -> DataFrame:
    """What ``step`` makes of all ``rows``, with the other columns of ``marks`` where one may exist.

    ``marks`` has one row per key and is read twice; keys hold no nulls. Batches of rows that stay where
    they are lack its columns. Such rows are told apart and mapped in one pass, so a task needs one Python
    process for them and not two.
    """
    bitmap = key_bitmap(marks.select(*keys))
    unmarked = _where(bitmap, False)
    rest = rows.withColumn(_HASH, F.xxhash64(*keys)).mapInArrow(lambda batches: step(unmarked(batches)), schema)
    return _near_marks(rows, marks, keys, bitmap, "left").mapInArrow(step, schema).unionByName(rest)
