"""Fixed-stride shards of token sequences in a keyed global order.

Each task joins its documents into one stream of token ids and cuts it into
sequences of equal length. A Feistel network, a permutation of a power of
four, gives every sequence a slot; results beyond the number of sequences
are permuted again until they fall within it (cycle walking), so slots have
no gap. Slots are dealt to shards in ranges. A shard is a plain file of
records of one size, so slot ``s`` is found by a division and one seek, and
training can stop and go on at any slot.

The texts are tokenised twice: once to count sequences, once to write them.
That is cheaper than storing all ids in between. A shard is written under a
temporary name and then renamed, so a task that runs again replaces it.

Defined cases: null texts count as empty; every document ends with the end
token; the last sequence of a task is filled up with end tokens; without
documents there is no shard.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlens.llm.byte_bpe import vocabulary
from weatherlens.llm.storage import stored
from weatherlens.llm.words import mix

LENGTH, END, SHARD_ROWS, ROUNDS = 1024, 50256, 8192, 6
_RECORD = "slot long, shard long, ids_crc32 long, doc_ids array<bigint>, ids binary"


def slots(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """The slot of each sequence number below ``count``: a permutation chosen by ``key``."""
    half = np.uint64(max(1, -(-int(count - 1).bit_length() // 2)))
    mask = np.uint64((1 << int(half)) - 1)
    round_keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % 2**63))
    out, open_rows = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(open_rows):
        left, right = out[open_rows] >> half, out[open_rows] & mask
        for k in round_keys:
            left, right = right, left ^ (mix(right + k) & mask)
        out[open_rows] = left << half | right
        open_rows = open_rows[out[open_rows] >= count]
    return out.astype(np.int64)


def _sequences(batches: Iterator[pa.RecordBatch], path: str, length: int, end: int) -> Iterator[tuple[np.ndarray, list]]:
    """Sequences of a task's documents, each with the ids of the documents in it."""
    bpe, waiting, size, docs = vocabulary(path), [], 0, []
    for batch in batches:
        for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
            ids = np.append(bpe.encode(text or ""), np.uint32(end))
            waiting.append(ids)
            size += len(ids)
            docs.append(doc)
            if size >= length:
                stream = np.concatenate(waiting)
                for a in range(0, size - length + 1, length):
                    yield stream[a:a + length], docs
                    docs = [doc]
                waiting, size = [stream[size - size % length:]], size % length
                docs = docs if size else []
    if size:
        yield np.append(np.concatenate(waiting), np.full(length - size, end, np.uint32)), docs


def _count(path: str, length: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, tokens = None, 0
        bpe = vocabulary(path)
        for batch in batches:
            part = batch.column("part")[0].as_py() if batch.num_rows else part
            tokens += batch.num_rows + sum(len(bpe.encode(t or "")) for t in batch.column("text").to_pylist())
        if part is not None:
            yield pa.RecordBatch.from_pylist([{"part": part, "n": -(-tokens // length)}])

    return run


def _records(path: str, length: int, end: int, kind: str, first: dict[int, int], count: int, key: int, shard_rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = None

        def watched() -> Iterator[pa.RecordBatch]:
            nonlocal number
            for batch in batches:
                if number is None and batch.num_rows:
                    number = first[batch.column("part")[0].as_py()]
                yield batch

        rows = []
        for ids, docs in _sequences(watched(), path, length, end):
            rows.append((number, zlib.crc32(data := ids.astype(kind).tobytes()), docs, data))
            number += 1
            if len(rows) == 1000:
                yield _batch(rows, count, key, shard_rows)
                rows = []
        if rows:
            yield _batch(rows, count, key, shard_rows)

    return run


def _batch(rows: list[tuple], count: int, key: int, shard_rows: int) -> pa.RecordBatch:
    numbers, crc, docs, data = zip(*rows)
    slot = slots(np.array(numbers), count, key)
    return pa.RecordBatch.from_arrays(
        [pa.array(slot), pa.array(slot // shard_rows), pa.array(crc, pa.int64()), pa.array(docs, pa.list_(pa.int64())),
         pa.array(data, pa.binary())], ["slot", "shard", "ids_crc32", "doc_ids", "ids"])


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, named by a path or by an address that Spark uses too."""
    if "://" not in folder and not folder.startswith("file:"):
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        shard, file, draft = None, None, ""

        def close() -> None:
            if file is not None:
                file.close()
                store.move(draft, f"{root}/{shard:08d}.bin")

        for batch in batches:
            for own, data in zip(batch.column("shard").to_pylist(), batch.column("ids").to_pylist()):
                if own != shard:
                    close()
                    shard, draft = own, f"{root}/{own:08d}.{uuid.uuid4().hex}.draft"
                    file = store.open_output_stream(draft)
                file.write(data)
            yield batch.select(["slot", "shard", "ids_crc32", "doc_ids"])
        close()

    return run


def write_training_order(docs: DataFrame, vocabulary_path: str, folder: str, key: int, id_column: str = "doc_id",
                         text_column: str = "text", length: int = LENGTH, end: int = END,
                         shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Write the shards to ``folder``; return ``slot``, ``shard``, ``ids_crc32`` and ``doc_ids`` of each sequence.

    ``docs`` must give the same partitions each time it is computed, as a
    table read from files does.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                       F.spark_partition_id().alias("part"))
    counts = rows.select("part", "text").mapInArrow(_count(vocabulary_path, length, end), "part long, n long").toPandas()
    counts = counts.sort_values("part")
    count = int(counts["n"].sum())
    first = dict(zip(counts["part"].tolist(), (counts["n"].cumsum() - counts["n"]).tolist()))
    kind = "<u2" if vocabulary(vocabulary_path).size <= 1 << 16 else "<u4"
    store, root = _open(folder)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(f"{root}/order.json") as file:
        file.write(json.dumps({"sequences": count, "length": length, "kind": kind, "shard_rows": shard_rows, "key": key}).encode())
    records = rows.mapInArrow(_records(vocabulary_path, length, end, kind, first, count, key, shard_rows), _RECORD)
    dealt = records.repartition(max(1, -(-count // shard_rows)), "shard").sortWithinPartitions("shard", "slot")
    return stored(dealt.mapInArrow(_write(folder), _RECORD.rpartition(",")[0]), "training-order")


def read_from(folder: str, slot: int = 0) -> Iterator[np.ndarray]:
    """The sequences from ``slot`` on, in training order."""
    store, root = _open(folder)
    with store.open_input_stream(f"{root}/order.json") as file:
        order = json.loads(file.read())
    stride = order["length"] * np.dtype(order["kind"]).itemsize
    while slot < order["sequences"]:
        shard, row = divmod(slot, order["shard_rows"])
        with store.open_input_file(f"{root}/{shard:08d}.bin") as file:
            file.seek(row * stride)
            while data := file.read(stride):
                yield np.frombuffer(data, order["kind"])
                slot += 1
