"""Removal of bytes in long strings that occur more than once, anywhere.

As in induced suffix sorting, few suffixes are examined first and what they show is carried
back to the suffixes before them. Only equality matters here, so suffixes get names
(128-bit hashes) instead of ranks, and Spark's shuffles compare them.

1. Every string of ``LENGTH`` bytes has an anchor, the place of its smallest hashed part of
   ``LENGTH / 2`` bytes. Equal strings have equal anchors, and about a hundred consecutive
   strings share one.
2. Strings with one anchor form a stretch. If a stretch occurs twice as a whole, all of its
   strings do.
3. Where one anchor part occurs in different stretches, some of their strings may still be
   equal. One copy of each such stretch names its strings one by one.

The bytes that repeated strings cover go. Only texts with such strings move to meet them.

Defined cases: texts are taken as UTF-8 bytes; null counts as empty; texts shorter than
``LENGTH`` stay whole; rows that share an id, or have none, are documents of their own; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlens.llm.marked_rows import map_marked, with_marks
from weatherlens.llm.storage import small_batches, stored
from weatherlens.llm.words import BYTE_BASE, WORD_BASE, mix, polynomial_tables, slices, text_bytes

LENGTH = 400
#: Strings that are examined at once; place numbers within such a piece fit into ``_PLACE`` bits.
PIECE, _PLACE = 1 << 17, 18
#: Different stretches that meet in one task; more of them with one anchor part are compared string by string.
TOGETHER = 20_000
_KEY = ["id", "version"]
_STRETCH = "id long, version int, lo long, hi long, a long, c long, again boolean"
_NAMES = ["id", "version", "lo", "hi", "a", "c", "again"]
_LAST_ID = 2**63 - 1


class Hashes:
    """Two independent hashes of any span of some bytes."""

    def __init__(self, raw: np.ndarray):
        self._parts = []
        letters = raw.astype(np.uint64) + np.uint64(1)
        for base in (BYTE_BASE, WORD_BASE):
            up, down = polynomial_tables(base, len(raw) + 1)
            sums = np.zeros(len(raw) + 1, np.uint64)
            np.cumsum(letters * up[:len(raw)], out=sums[1:])
            self._parts.append((sums, down))

    def of(self, begin: np.ndarray, end: np.ndarray, which: int) -> np.ndarray:
        sums, down = self._parts[which]
        return mix((sums[end] - sums[begin]) * down[begin])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def stretches(raw: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Text number, first and last start, and both names of each stretch, piece by piece."""
    part = length // 2
    begins, ends = offsets[:-1], offsets[1:] - length + 1  # a text's strings start in this range
    for at in range(0, len(raw) - length + 1, PIECE):
        n = min(PIECE, len(raw) - length + 1 - at)
        steps = np.zeros(n + 1, np.int64)
        some = (ends > begins) & (ends > at) & (begins < at + n)
        np.add.at(steps, np.maximum(begins[some] - at, 0), 1)
        np.add.at(steps, np.minimum(ends[some] - at, n), -1)
        starts = np.flatnonzero(np.cumsum(steps[:-1]))
        if not len(starts):
            continue
        hashes = Hashes(raw[at:at + n + length - 1])
        places = np.arange(n + length - part, dtype=np.uint64)
        low = np.uint64((1 << _PLACE) - 1)
        keys = (hashes.of(places.astype(np.int64), places.astype(np.int64) + part, 0) & ~low) | places
        anchor = (_smallest(keys, length - part + 1)[starts] & low).astype(np.int64)
        fresh = np.append(True, (np.diff(anchor) != 0) | (np.diff(starts) != 1))
        lo, hi = starts[fresh], starts[np.append(fresh[1:], True)]
        place = anchor[fresh]
        shape = ((place - lo) * length + hi - lo).astype(np.uint64)
        a = hashes.of(place, place + part, 0)
        c = mix(hashes.of(lo, hi + length, 1) + shape)
        text = np.searchsorted(offsets, lo + at, side="right") - 1
        yield text, lo + at - begins[text], hi + at - begins[text], a, c


def _joined(text: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of starts, those that touch or overlap joined."""
    order = np.lexsort((lo, text))
    text, lo, hi = text[order], lo[order], hi[order]
    reach = np.maximum.accumulate(hi + text * (1 << 40)) - text * (1 << 40)
    fresh = np.append(True, (text[1:] != text[:-1]) | (lo[1:] > reach[:-1] + 1))
    return text[fresh], lo[fresh], reach[np.append(fresh[1:], True)]


def _find_stretches(length: int):
    """One row for each different stretch of some texts, and ranges of starts known to repeat within them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                found = list(stretches(*text_bytes(piece.column("text")), length))
                if not found:
                    continue
                text, lo, hi, a, c = (np.concatenate(x) for x in zip(*found))
                ids, versions = (piece.column(k).to_numpy() for k in _KEY)
                order = np.lexsort((c, a))
                text, lo, hi, a, c = (x[order] for x in (text, lo, hi, a, c))
                same = np.append((a[1:] == a[:-1]) & (c[1:] == c[:-1]), False)
                first, again = ~np.append(False, same[:-1]), same | np.append(False, same[:-1])
                one = text[first]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                    ids[one], versions[one], lo[first], hi[first], a[first].view(np.int64), c[first].view(np.int64), again[first])], _NAMES)
                if again.any():
                    text, lo, hi = _joined(text[again], lo[again], hi[again])
                    none = pa.nulls(len(lo), pa.int64())
                    yield pa.RecordBatch.from_arrays([*map(pa.array, (ids[text], versions[text], lo, hi)), none, none,
                                                      pa.array(np.ones(len(lo), bool))], _NAMES)

    return run


def _cut_stretches(length: int):
    """The bytes of each listed stretch of a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, version, text, listed in zip(*(batch.column(c) for c in (*_KEY, "text", "listed"))):
                data, listed = text.as_buffer(), listed.as_py()
                cut = [data[s["lo"]:s["hi"] + length].to_pybytes() for s in listed]
                columns = [pa.array([s[k] for s in listed], t) for k, t in (("a", pa.int64()), ("others", pa.int64()), ("lo", pa.int64()))]
                yield pa.RecordBatch.from_arrays([pa.array([key.as_py()] * len(cut), pa.int64()), pa.array([version.as_py()] * len(cut), pa.int32()),
                                                  *columns, pa.array(cut, pa.binary())], [*_KEY, "a", "others", "lo", "data"])

    return run


def _strings(stretches: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Stretch number, place in the stretch and both names of each string; some hundred stretches are hashed at once."""
    out = []
    for at in range(0, len(stretches), 256):
        data = stretches.slice(at, 256).to_pylist()
        counts = np.array([len(x) - length + 1 for x in data])
        stretch = np.repeat(np.arange(len(data)), counts)
        place = np.arange(len(stretch)) - np.repeat(np.cumsum(counts) - counts, counts)
        hashes, begin = Hashes(np.frombuffer(b"".join(data), np.uint8)), np.arange(len(stretch)) + stretch * (length - 1)
        out.append((stretch + at, place, hashes.of(begin, begin + length, 0), hashes.of(begin, begin + length, 1)))
    return tuple(np.concatenate(x) for x in zip(*out))


def _compare(length: int):
    """Starts of the strings that several stretches of one bucket share."""

    def run(table: pa.Table) -> pa.Table:
        stretch, place, a, c = _strings(table.column("data").combine_chunks(), length)
        order = np.lexsort((c, a))
        same = np.append((np.diff(a[order]) == 0) & (np.diff(c[order]) == 0), False)
        found = order[same | np.append(False, same[:-1])]
        stretch, lo, hi = _joined(stretch[found], place[found], place[found])
        ids, versions, start = (table.column(k).to_numpy()[stretch] for k in (*_KEY, "lo"))
        return pa.table({"id": ids, "version": versions, "lo": start + lo, "hi": start + hi})

    return run


def _name_strings(length: int):
    """One row with both names for each string of the stretches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                stretch, place, a, c = _strings(part.column("data"), length)
                ids, versions, start = (part.column(k).to_numpy()[stretch] for k in (*_KEY, "lo"))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, versions, start + place, a.view(np.int64), c.view(np.int64))], [*_KEY, "lo", "a", "c"])

    return run


def _shared_strings(texts: DataFrame, listed: DataFrame, length: int) -> DataFrame:
    """Ranges of equal strings in stretches that differ as a whole."""
    each = stored(listed.groupBy(*_KEY).agg(F.collect_list(F.struct("a", "others", "lo", "hi")).alias("listed")), "listed")
    cut = with_marks(texts, each, _KEY).mapInArrow(
        _cut_stretches(length), "id long, version int, a long, others long, lo long, data binary")
    cut = stored(cut, "stretches")
    few, many = cut.where(F.col("others") <= TOGETHER), cut.where(F.col("others") > TOGETHER)
    buckets = 1 + few.count() // TOGETHER
    ranges = "id long, version int, lo long, hi long"
    found = few.groupBy(F.pmod(F.xxhash64("a"), F.lit(buckets)).alias("bucket")).applyInArrow(_compare(length), ranges)
    if many.isEmpty():
        return found
    strings = stored(many.mapInArrow(_name_strings(length), "id long, version int, lo long, a long, c long"), "strings")
    repeated = strings.groupBy("a", "c").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return found.unionByName(strings.join(repeated, ["a", "c"]).select(*_KEY, "lo", F.col("lo").alias("hi")))


def repeated_ranges(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Ranges ``lo`` to ``hi`` of places where strings start that occur more than once.

    ``texts`` has ``id``, ``version`` and ``text``, the first two without nulls.
    """
    found = stored(texts.mapInArrow(_find_stretches(length), _STRETCH), "stretches")
    named, known = found.where("a is not null"), found.where("a is null")
    anchors = named.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("a")
    named = stored(named.join(anchors, "a"), "repeated-anchors")
    names = stored(named.groupBy("a", "c").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*_KEY, "lo", "hi")).alias("one")), "names")
    whole = named.join(names.where("n > 1").select("a", "c"), ["a", "c"])
    different = names.groupBy("a").agg(F.count(F.lit(1)).alias("others")).where("others > 1")
    shared = _shared_strings(texts, names.join(different, "a").select("a", "others", "one.*"), length)
    columns = [*_KEY, "lo", "hi"]
    return known.select(columns).unionByName(whole.select(columns)).unionByName(shared.select(columns))


def _without_ranges(text_column: str, length: int):
    """Size, removed bytes, removed runs and the bytes left of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            found = batch.column("ranges") if "ranges" in batch.schema.names else pa.nulls(len(row))
            for part in slices(pa.RecordBatch.from_arrays([row.field(text_column), row, found], ["text", "row", "ranges"]), "text"):
                out = []
                for text, ranges in zip(part.column("text").to_pylist(), part.column("ranges").to_pylist()):
                    data, left, runs, last = (text or "").encode(), [], 0, -1
                    for r in sorted(ranges or (), key=lambda r: r["lo"]):
                        if r["lo"] > last:
                            left.append(data[max(last, 0):r["lo"]])
                            runs += 1
                        last = max(last, r["hi"] + length)
                    left.append(data[max(last, 0):])
                    kept = b"".join(left)
                    out.append((len(data), len(data) - len(kept), runs, kept))
                types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("row"), *[pa.array(c, t) for c, t in zip(zip(*out), types)]], ["row", *_ADDED])

    return run


_ADDED = ["n_bytes", "n_removed", "n_spans", "kept"]


def drop_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the bytes left.

    Input columns with one of these names are replaced.
    """
    rest = [c for c in small_batches(docs).columns if c not in _ADDED]
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in rest]).alias("row"),
                        F.coalesce(F.col(f"`{id_column}`").cast("long"), F.lit(_LAST_ID)).alias("id"),
                        F.hash(text_column).alias("version"), F.col(f"`{text_column}`").alias("text"))
    ranges = stored(repeated_ranges(keyed.select(*_KEY, "text"), length).groupBy(*_KEY).agg(
        F.collect_set(F.struct("lo", "hi")).alias("ranges")), "ranges")
    schema = f"row {keyed.schema['row'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"
    return map_marked(keyed.drop("text"), ranges, _KEY, _without_ranges(text_column, length), schema).select("row.*", *_ADDED)
