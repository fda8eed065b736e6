"""Packed hash postings: many (hash, row, place) entries in a few large rows.

A task turns its rows into one block for each hash range ("bucket"). Within
a block entries are sorted by hash, and hashes are kept as differences in
byte planes and compressed, so the shuffle moves about eight bytes an entry
instead of a row. Blocks of one bucket meet in one task; the number of buckets follows
the number of entries, so a bucket stays small at every input size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Entries that one bucket is planned to hold, and entries that a task gathers before it writes blocks.
BUCKET_ENTRIES, CHUNK_ENTRIES = 1_500_000, 1_000_000
_CODEC = "zstd"
#: Rows that a block can tell apart.
MOST_ROWS = 1 << 16


def buckets_for(entries: int) -> int:
    return max(1, -(-int(entries) // BUCKET_ENTRIES))


def hash_order(hashes: np.ndarray) -> np.ndarray:
    """Positions in hash order, equal hashes in their given order.

    Sorts the upper bits together with the position, which is several times
    faster than a stable sort. Hashes that differ in the lower bits only may
    mix; readers of blocks don't rely on their order.
    """
    if not len(hashes):
        return np.zeros(0, np.int64)
    low = np.uint64((1 << max(1, int(len(hashes) - 1).bit_length())) - 1)
    keys = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    return (keys & low).astype(np.int64)


def _planes(values: np.ndarray) -> bytes:
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _values(data: bytes, kind: type, count: int) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, count).T.copy().view(kind).ravel()


def pack_keys(ids: np.ndarray, versions: np.ndarray) -> bytes:
    """Document keys in a few bytes each: ids as differences, versions of 32 bits."""
    return pa.compress(_planes(np.diff(ids, prepend=np.int64(0))) + _planes(versions.astype(np.int32)),
                       codec=_CODEC, asbytes=True)


def unpack_keys(data: bytes, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and versions as given to ``pack_keys``."""
    data = pa.decompress(data, 12 * count, codec=_CODEC, asbytes=True)
    return (np.cumsum(_values(data[:8 * count], np.int64, count), dtype=np.int64),
            _values(data[8 * count:], np.int32, count).astype(np.int64))


def blocks(hashes: np.ndarray, rows: np.ndarray, places: np.ndarray, buckets: int) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
    """Bucket, number of entries, packed entries and the rows they come from.

    ``hashes`` must be in ``hash_order``. The upper 32 bits choose the bucket.
    """
    number = ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    edges = np.searchsorted(number, np.arange(buckets + 1, dtype=np.uint64))
    for k in np.flatnonzero(np.diff(edges)):
        part = slice(edges[k], edges[k + 1])
        used, local = np.unique(rows[part], return_inverse=True)
        h = hashes[part]
        steps = np.diff(h, prepend=np.uint64(0))
        payload = _planes(steps) + _planes(local.astype(np.uint16)) + _planes(places[part].astype(np.uint32))
        yield int(k), len(h), pa.compress(payload, codec=_CODEC, asbytes=True), used


def entries(payload: bytes, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, row numbers and places of a packed block."""
    payload = pa.decompress(payload, 14 * count, codec=_CODEC, asbytes=True)
    a, b = 8 * count, 10 * count
    return (np.cumsum(_values(payload[:a], np.uint64, count), dtype=np.uint64),
            _values(payload[a:b], np.uint16, count).astype(np.int64),
            _values(payload[b:], np.uint32, count).astype(np.int64))
