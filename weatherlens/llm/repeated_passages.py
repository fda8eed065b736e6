"""Removal of passages that already occur earlier in the corpus.

Every run of ``width`` consecutive words gets a polynomial (Rabin-Karp) hash.
Windows with equal hashes meet in one task, the earliest one stays, and all
others become removal intervals; overlapping intervals merge, and the words
that they cover go. "Earlier" means a smaller document id or, within one
document, an earlier start.

A task first drops repeats within its own chunk, so even a passage that a
third of all documents share reaches the comparing task only once a chunk.
Only texts with a removal interval are shuffled to meet it.

Defined cases: a null or empty text has no words; a text with fewer words
than ``width`` has no window and stays whole; rows without an id come after
all others; rows that share an id count as one document, and exact copies
among them share their removals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlens.llm import postings
from weatherlens.llm.marked_rows import map_marked
from weatherlens.llm.storage import small_batches, stored
from weatherlens.llm.words import slices, window_hashes, word_hashes

WIDTH = 20
_BLOCK = "bucket long, entries long, payload binary, docs long, keys binary"
#: An interval of words as one number: its begin in the upper half, its end in the lower.
_INTERVAL = "id long, version long, span long"
_LAST_ID = 2**63 - 1


def _merged(rows: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, begin and end of the spans that windows starting at ``starts`` cover."""
    order = np.lexsort((starts, rows))
    rows, starts = rows[order], starts[order]
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (rows[1:] != rows[:-1]) | (starts[1:] > starts[:-1] + width)
    heads = np.flatnonzero(fresh)
    tails = np.append(heads[1:], len(rows)) - 1
    return rows[heads], starts[heads], starts[tails] + width


def _window_blocks(width: int, buckets: int):
    """Turn texts into blocks of window hashes, and into intervals known to repeat within a chunk."""

    def chunk(parts: list, ids: list, versions: list) -> Iterator[pa.RecordBatch]:
        hashes, rows, starts = (np.concatenate(x) for x in zip(*parts))
        ids, versions = np.concatenate(ids), np.concatenate(versions)
        if np.any(ids[1:] < ids[:-1]):
            by_id = np.argsort(ids, kind="stable")
            rank = np.empty(len(ids), np.int64)
            rank[by_id] = np.arange(len(ids))
            ids, versions, rows = ids[by_id], versions[by_id], rank[rows]
            order = np.argsort(rows, kind="stable")
            hashes, rows, starts = hashes[order], rows[order], starts[order]
        order = postings.hash_order(hashes)
        hashes, rows, starts = hashes[order], rows[order], starts[order]
        again = np.zeros(len(hashes), bool)
        # The same place can appear twice only where rows share an id.
        again[1:] = (hashes[1:] == hashes[:-1]) & ((ids[rows[1:]] != ids[rows[:-1]]) | (starts[1:] > starts[:-1]))
        out = [(k, n, data, len(used), postings.pack_keys(ids[used], versions[used]))
               for k, n, data, used in postings.blocks(hashes[~again], rows[~again], starts[~again], buckets)]
        if again.any():
            r, a, b = _merged(rows[again], starts[again], width)
            spans = np.concatenate((a, b)).astype(np.uint32).tobytes()
            out.append((buckets + int(ids[0]) % buckets, -len(r), spans, len(r),
                        postings.pack_keys(ids[r], versions[r])))
        names = ["bucket", "entries", "payload", "docs", "keys"]
        for row in out:
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.binary()))],
                names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, ids, versions, entries, rows = [], [], [], 0, 0
        for batch in batches:
            for piece in slices(batch, "text"):
                hashes, text, start = window_hashes(*word_hashes(piece.column("text")), width)
                if entries and (entries + len(hashes) > postings.CHUNK_ENTRIES
                                or rows + piece.num_rows > postings.MOST_ROWS):
                    yield from chunk(parts, ids, versions)
                    parts, ids, versions, entries, rows = [], [], [], 0, 0
                if len(hashes):
                    parts.append((hashes, text + rows, start))
                    ids.append(piece.column("id").to_numpy())
                    versions.append(piece.column("version").to_numpy())
                    entries, rows = entries + len(hashes), rows + piece.num_rows
        if entries:
            yield from chunk(parts, ids, versions)

    return run


def _repeats(width: int):
    """All intervals of one bucket whose windows occur earlier."""

    def run(table: pa.Table) -> pa.Table:
        parts, known, docs, n_docs = [], [], [], 0
        for row in table.to_pylist():
            ids, versions = postings.unpack_keys(row["keys"], row["docs"])
            if row["entries"] < 0:
                a, b = np.frombuffer(row["payload"], np.uint32).astype(np.int64).reshape(2, -1)
                known.append((ids, versions, a, b))
            else:
                hashes, rows, starts = postings.entries(row["payload"], row["entries"])
                parts.append((hashes, (rows + n_docs).astype(np.int32), starts.astype(np.int32)))
                docs.append((ids, versions))
                n_docs += len(ids)
        if parts:
            hashes = np.concatenate([p[0] for p in parts])
            order = np.argsort(hashes)
            same = hashes[order][1:] == hashes[order][:-1]
            shared = np.zeros(len(hashes), bool)
            shared[1:] |= same
            shared[:-1] |= same
            picked = order[shared]
            h, r, s = (np.concatenate([p[k] for p in parts])[picked] for k in range(3))
            i, v = (np.concatenate(x)[r] for x in zip(*docs))
            s = s.astype(np.int64)
            order = np.lexsort((v, s, i, h))
            h, i, v, s = h[order], i[order], v[order], s[order]
            head = np.ones(len(h), bool)
            head[1:] = h[1:] != h[:-1]
            lead = np.maximum.accumulate(np.where(head, np.arange(len(h)), 0))
            late = (i != i[lead]) | (s != s[lead])
            known.append((i[late], v[late], s[late], s[late] + width))
        columns = [np.concatenate(x) for x in zip(*known)] if known else [np.zeros(0, np.int64)] * 4
        return pa.table({"id": columns[0], "version": columns[1], "span": columns[2] << 32 | columns[3]})

    return run


def _kept(text: str | None, spans: list[int] | None) -> tuple[int, int, str]:
    """Number of words, number removed, and the words left."""
    words = (text or "").encode().split()
    left = words
    if spans:
        begins, ends = np.divmod(np.array(spans), 1 << 32)
        steps = np.zeros(len(words) + 1, np.int64)
        np.add.at(steps, begins, 1)
        np.add.at(steps, ends, -1)
        left = [w for w, covered in zip(words, np.cumsum(steps)[:-1].tolist()) if not covered]
    return len(words), len(words) - len(left), b" ".join(left).decode()


def _keep_words(text_column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            spans = batch.column("spans") if "spans" in batch.schema.names else pa.nulls(len(row))
            whole = pa.RecordBatch.from_arrays([row.field(text_column), row, spans], ["text", "row", "spans"])
            for part in slices(whole, "text"):
                n_words, n_removed, kept = zip(*map(_kept, *(
                    part.column(c).to_pylist() for c in ("text", "spans"))))
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                     pa.array(kept, pa.string())], ["row", "n_words", "n_removed", "kept_text"])

    return run


def repeated_intervals(keyed: DataFrame, width: int = WIDTH) -> DataFrame:
    """Word intervals that repeat earlier ones, for rows of ``id``, ``version`` and ``text``."""
    size = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = postings.buckets_for(size // 6)
    return (keyed.select("id", "version", "text").mapInArrow(_window_blocks(width, buckets), _BLOCK)
            .groupBy("bucket").applyInArrow(_repeats(width), _INTERVAL))


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           width: int = WIDTH) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``, the words left joined by one blank.

    Input columns with one of these three names are replaced.
    """
    added = ("n_words", "n_removed", "kept_text")
    rest = [c for c in small_batches(docs).columns if c not in added]
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in rest]).alias("row"),
                        F.coalesce(F.col(id_column).cast("long"), F.lit(_LAST_ID)).alias("id"),
                        F.hash(text_column).cast("long").alias("version"), F.col(text_column).alias("text"))
    spans = stored(repeated_intervals(keyed, width).groupBy("id", "version")
                   .agg(F.collect_list("span").alias("spans")), "removals")
    out = f"row {keyed.schema['row'].dataType.simpleString()}, n_words long, n_removed long, kept_text string"
    return map_marked(keyed.drop("text"), spans, ["id", "version"], _keep_words(text_column), out).select("row.*", *added)


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    width: int = WIDTH) -> DataFrame:
    """``docs`` with repeated passages cut from their texts.

    Texts without a repeat keep their own white space. Documents of which
    nothing is left go. A column ``n_chars`` follows the new text.
    """
    cut = F.col("n_removed") > 0
    out = (drop_repeated_passages(docs, id_column, text_column, width)
           .where(~cut | (F.col("kept_text") != ""))
           .withColumn(text_column, F.when(cut, F.col("kept_text")).otherwise(F.col(text_column))))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(cut, F.length(text_column).cast("long")).otherwise(F.col("n_chars")))
    return out.select(docs.columns)
