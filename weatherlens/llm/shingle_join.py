"""Near-duplicate texts: a Jaccard join on word shingles by prefix filtering.

A text's set holds the hashes of its distinct runs of ``WIDTH`` words. Two
texts link when 100 * intersection >= ``PERCENT`` * union. If they do, then
under *any* fixed order of all shingles their prefixes (the first
``n - ceil(n * PERCENT / 100) + k`` shingles) share at least ``k`` shingles.
The join uses two orders, each with frequent shingles last and the rest
shuffled by its own hash, and verifies only pairs that share enough prefix
shingles under both. ``k`` is one and a twentieth of the set.

Steps:

1. Count all shingles in a fixed number of hashed counters. They decide
   which shingles count as frequent, and so only the speed, never the result.
2. Profile each text: size, signature of the set, both prefixes. Texts with
   equal signatures form a class, and one representative goes on.
3. Link neighbours among the texts that share one of their first few prefix
   shingles. This finds most groups of near copies with a number of pairs
   that grows with the group, not with its square.
4. Run the prefix filters on all representatives, for pairs that no links
   join yet, and verify what passes both orders. Pairs within a group are
   not needed: the result is the connected component.

Defined cases: upper case A-Z equals lower case; a text of fewer words than
``WIDTH`` has its whole word sequence as its one shingle; null, empty and
blank texts have no shingle and link with nothing; rows without an id link
with nothing and have a null component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlens.llm import postings
from weatherlens.llm.links import components
from weatherlens.llm.storage import small_batches, stored
from weatherlens.llm.words import mix, slices, window_hashes, word_hashes

WIDTH, PERCENT = 5, 80
#: Hashed counters of shingles, and prefix shingles used for the first links.
COUNTERS, FIRST_LINKS = 1 << 17, 8
#: Partners that one block compares with one text.
MOST_COMPARED = 4096
_TOKEN_BITS, _KEY_BYTES, _SET_BYTES = 52, 6, 7
_MASK = np.uint64((1 << _TOKEN_BITS) - 1)
_MOST_ROWS = 1 << (64 - _TOKEN_BITS)
_SALTS = (0x51ED270B, 0x2545F491)
_PROFILE = "id long, n long, low long, high long, first binary, a binary, b binary"
_PARTNER = np.dtype([("id", "<i8"), ("shared", "<i4"), ("needed", "<i4")])
_BLOCK = "bucket long, entries long, payload binary, ids binary, sizes binary, groups binary, weights binary"


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text, and where each text's shingles start (one more for the end)."""
    words, first = word_hashes(texts, fold_case=True)
    hashes, text, _ = window_hashes(words, first, WIDTH)
    parts = [(text.astype(np.uint64) << np.uint64(_TOKEN_BITS)) | (hashes >> np.uint64(64 - _TOKEN_BITS))]
    lengths = np.diff(first)
    for width in np.unique(lengths[(lengths > 0) & (lengths < WIDTH)]):
        hashes, text, _ = window_hashes(words, first, int(width))
        whole = lengths[text] == width
        hashes = mix(hashes[whole] + np.uint64(width))
        parts.append((text[whole].astype(np.uint64) << np.uint64(_TOKEN_BITS))
                     | (hashes >> np.uint64(64 - _TOKEN_BITS)))
    keys = np.concatenate(parts)
    keys.sort()
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    edges = np.arange(len(texts), dtype=np.uint64) << np.uint64(_TOKEN_BITS)
    return keys & _MASK, np.append(np.searchsorted(keys, edges), len(keys))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from slices(batch, "text", most_rows=_MOST_ROWS)


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for piece in _pieces(batches):
        tokens, _ = shingle_sets(piece.column("text"))
        counts += np.bincount((tokens % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])


def frequency_levels(docs: DataFrame) -> np.ndarray:
    """For each hashed counter, 0 for ordinary shingles, up to 7 for the most frequent ones.

    The table has ``COUNTERS`` entries whatever the size of the corpus.
    """
    sums = (docs.select("text").mapInArrow(_count_shingles, "slot long, n long")
            .groupBy("slot").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(COUNTERS)
    counts[sums["slot"]] = sums["n"]
    usual = np.median(counts)
    noise = 8 * np.sqrt(usual) + 16
    return np.clip(np.ceil(np.log2(np.maximum(counts - usual, 1) / noise)), 0, 7).astype(np.uint8)


def needed(n: np.ndarray) -> np.ndarray:
    """Prefix shingles that a text of ``n`` shingles must share with a similar text of that size or more."""
    return 1 + n // 20


def _prefixes(tokens: np.ndarray, first: np.ndarray, levels: np.ndarray, salt: int) -> list[bytes]:
    """The packed prefix of each text under one order: by level, then by a salted hash."""
    sizes = np.diff(first)
    text = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    level = levels[(tokens % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64)
    bits = np.uint64(8 * _KEY_BYTES - 3)
    keys = (text << np.uint64(_TOKEN_BITS)) | (level << bits) | (mix(tokens + np.uint64(salt)) >> (np.uint64(64) - bits))
    keys.sort()
    packed = (keys & _MASK).view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES]
    lengths = np.minimum(sizes, sizes - -(-sizes * PERCENT // 100) + needed(sizes))
    return [packed[a:a + k].tobytes() if n else b"" for a, k, n in zip(first[:-1], lengths, sizes)]


def _keys(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // _KEY_BYTES, 8), np.uint8)
    out[:, :_KEY_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, _KEY_BYTES)
    return out.view(np.uint64).ravel()


def _profiles(levels: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            tokens, first = shingle_sets(piece.column("text"))
            sums = []
            for salt in _SALTS:
                total = np.zeros(len(tokens) + 1, np.uint64)
                np.cumsum(mix(tokens * np.uint64(salt | 1)), out=total[1:])
                sums.append((total[first[1:]] - total[first[:-1]]).view(np.int64))
            a, b = (_prefixes(tokens, first, levels, salt) for salt in _SALTS)
            start = [x[:FIRST_LINKS * _KEY_BYTES] for x in a]
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(np.diff(first)), *map(pa.array, sums),
                 *(pa.array(x, pa.binary()) for x in (start, a, b))], ["id", "n", "low", "high", "first", "a", "b"])

    return run


def _first_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [_keys(x).view(np.int64) for x in batch.column("first").to_pylist()]
        row = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(keys)), batch.column("id").take(pa.array(row)),
             batch.column("n").take(pa.array(row))], ["key", "id", "n"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of consecutive rows with one key whose sizes allow a link."""
    last = [np.zeros(0, np.int64)] * 3
    for batch in batches:
        key, ids, n = (np.concatenate((x, batch.column(k).to_numpy())) for k, x in enumerate(last))
        near = (key[1:] == key[:-1]) & (100 * n[:-1] >= PERCENT * n[1:]) & (ids[1:] != ids[:-1])
        x, y = ids[:-1][near], ids[1:][near]
        yield pa.RecordBatch.from_arrays([pa.array(x), pa.array(y), pa.array([v.tobytes() for v in y], pa.binary())],
                                         ["x", "y", "others"])
        last = [key[-1:], ids[-1:], n[-1:]]


def _first_pairs(profiles: DataFrame) -> DataFrame:
    """Texts that are neighbours by size among those with one of their first shingles, for two such shingles."""
    rows = profiles.select("id", "n", "first").mapInArrow(_first_keys, "key long, id long, n long")
    shared = rows.repartitionByRange("key", "n", "id").sortWithinPartitions("key", "n", "id")
    pairs = shared.mapInArrow(_neighbours, "x long, y long, others binary").groupBy("x", "y").agg(
        F.first("others").alias("others"), F.count("*").alias("times"))
    return pairs.where("times > 1").select("x", F.col("y").alias("leader"), "others")


def _prefix_blocks(column: str, buckets: int):
    def chunk(keys: list, rows: list) -> Iterator[pa.RecordBatch]:
        hashes = mix(np.concatenate(keys))
        row = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
        order = postings.hash_order(hashes)
        table = np.array(rows, np.int64).reshape(-1, 4)
        for k, n, data, used in postings.blocks(hashes[order], row[order], np.zeros(len(row), np.int64), buckets):
            part = table[used]
            yield pa.RecordBatch.from_pylist([{"bucket": k, "entries": n, "payload": data,
                                               "ids": part[:, 0].tobytes(), "sizes": part[:, 1].tobytes(),
                                               "groups": part[:, 2].tobytes(), "weights": part[:, 3].tobytes()}])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, rows, entries = [], [], 0
        for batch in batches:
            for data, *row in zip(*(batch.column(c).to_pylist() for c in (column, "id", "n", "group", "weight"))):
                keys.append(_keys(data))
                rows.append(row)
                entries += len(keys[-1])
                if entries >= postings.CHUNK_ENTRIES or len(rows) == postings.MOST_ROWS:
                    yield from chunk(keys, rows)
                    keys, rows, entries = [], [], 0
        if rows:
            yield from chunk(keys, rows)

    return run


def _candidates(table: pa.Table) -> pa.Table:
    """For texts of one bucket: those in other groups that share keys and may link by size.

    Of a pair, the text in the smaller group lists the other one, so a text
    outside a large group lists its members and not the reverse.
    """
    keys, texts, rows, n_rows = [], [], [], 0
    for row in table.to_pylist():
        hashes, local, _ = postings.entries(row["payload"], row["entries"])
        rows.append([np.frombuffer(row[c], np.int64) for c in ("ids", "sizes", "groups", "weights")])
        keys.append(hashes)
        texts.append((local + n_rows).astype(np.int32))
        n_rows += len(rows[-1][0])
    key, text = np.concatenate(keys), np.concatenate(texts)
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    order = order[np.append(False, same) | np.append(same, False)]
    key, text = key[order], text[order]  # few keys are shared, and only these need their texts' values
    ids, sizes, groups, weights = (np.concatenate(x)[text] for x in zip(*rows))
    order = np.lexsort((ids, sizes, key))
    key, ids, sizes, groups, weights = key[order], ids[order], sizes[order], groups[order], weights[order]
    heads = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    listed: dict[int, list] = {}
    for a, b in zip(heads.tolist(), np.append(heads[1:], len(key)).tolist()):
        g = groups[a:b]
        if (g == g[0]).all():
            continue
        n, i, w = sizes[a:b], ids[a:b], weights[a:b]
        low = np.searchsorted(n, -(-n * PERCENT // 100)).tolist()
        high = np.searchsorted(n, n * 100 // PERCENT, side="right").tolist()
        heaviest = w == w.max()
        # A single heaviest group lists nobody; of several, each may have to list the others.
        for k in np.flatnonzero(~heaviest | (g[heaviest] != g[heaviest][0]).any()).tolist():
            if high[k] - low[k] > 1:
                part = slice(low[k], high[k])
                later = (w[part] > w[k]) | (w[part] == w[k]) & (i[part] > i[k])
                other = np.flatnonzero(later & (g[part] != g[k]))
                if len(other):
                    listed.setdefault(a + k, []).append(other + a + low[k])
    found: dict[int, list] = {}
    for row, other in listed.items():
        found.setdefault(int(ids[row]), []).append((row, np.concatenate(other)))
    out = []
    for x, runs in found.items():
        other = np.concatenate([o for _, o in runs])
        names, at, times = np.unique(ids[other], return_index=True, return_counts=True)
        partners = np.empty(len(names), _PARTNER)
        partners["id"], partners["shared"] = names, times
        partners["needed"] = np.minimum(needed(sizes[other[at]]), needed(sizes[runs[0][0]]))
        out.append((x, partners.tobytes()))
    return pa.table([pa.array(c, t) for c, t in zip(zip(*out) if out else ([], []), (pa.int64(), pa.binary()))],
                    names=["x", "others"])


def _prefix_partners(rows: DataFrame, column: str, buckets: int) -> DataFrame:
    return (rows.select("id", "n", "group", "weight", column).mapInArrow(_prefix_blocks(column, buckets), _BLOCK)
            .groupBy("bucket").applyInArrow(_candidates, "x long, others binary"))


def _enough(parts: list[bytes]) -> np.ndarray:
    """Partners that share enough prefix shingles, over all buckets of one order."""
    found = np.frombuffer(b"".join(parts), _PARTNER)
    names, at, number = np.unique(found["id"], return_index=True, return_inverse=True)
    return names[np.bincount(number, found["shared"], len(names)) >= found["needed"][at]]


def _in_both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partners that pass the filters of both orders.

    The partner with the largest id leads. Most texts of a large group have the same few leaders,
    whatever groups earlier links have made; very long lists have more of them, to use more tasks.
    """
    for batch in batches:
        rows = []
        for x, a, b in zip(*(batch.column(c).to_pylist() for c in ("x", "a", "b"))):
            if a and b and len(both := np.intersect1d(_enough(a), _enough(b), assume_unique=True)):
                spread = -(-len(both) // MOST_COMPARED)
                rows.append((x, int(both[-1 - x % spread]), both.tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows) if rows else ([], [], []), (pa.int64(), pa.int64(), pa.binary()))], ["x", "leader", "others"])


def _prefix_filters(rows: DataFrame, buckets: int) -> DataFrame:
    """Texts with their possible partners: those that pass the prefix filter of both orders."""
    found = (_prefix_partners(rows, "a", buckets).withColumn("a", F.col("others"))
             .unionByName(_prefix_partners(rows, "b", buckets).withColumn("b", F.col("others")), allowMissingColumns=True))
    lists = found.groupBy("x").agg(F.collect_list("a").alias("a"), F.collect_list("b").alias("b"))
    return lists.mapInArrow(_in_both, "x long, leader long, others binary")


def _id_bitmap(ids: DataFrame) -> np.ndarray:
    """Hashed ids as a bitmap of at most 8 MB, for a first filter."""
    bits = 1 << int(min(26, max(16, (16 * ids.count()).bit_length())))
    slot = F.pmod(F.xxhash64("id"), F.lit(bits))
    words = (ids.select(F.floor(slot / 32).alias("word"), (slot % 32).cast("int").alias("bit"))
             .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toPandas())
    out = np.zeros(bits // 32, np.uint32)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype(np.uint32)
    return out


def _packed_sets(bitmap: np.ndarray):
    """The shingle sets of the rows that the bitmap lets pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = np.mod(batch.column("hash").to_numpy(), 32 * len(bitmap))
            batch = batch.filter(pa.array((bitmap[slot // 32] >> (slot % 32).astype(np.uint32)) & 1 == 1))
            for piece in slices(batch, "text", most_rows=_MOST_ROWS):
                tokens, first = shingle_sets(piece.column("text"))
                packed = tokens.view(np.uint8).reshape(-1, 8)[:, :_SET_BYTES]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("id"), pa.array([packed[a:b].tobytes() for a, b in zip(first[:-1], first[1:])],
                                                  pa.binary())], ["id", "tokens"])

    return run


def _dealt(texts: int):
    """One row for each text that a block of comparisons needs; a text's own row lists its partners.

    A block is closed once it needs ``texts`` texts, so it doesn't grow with a group of copies.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, opened = TaskContext.get().partitionId() << 40, 0
        now: dict[int, tuple[int, set[int]]] = {}  # for each part of the partners, the open block and its texts
        for batch in batches:
            rows = []
            for x, others in zip(*(batch.column(c).to_pylist() for c in ("x", "others"))):
                others = np.frombuffer(others, np.int64)
                parts = 1 << (-(-len(others) // min(texts, MOST_COMPARED)) - 1).bit_length()
                part = others % parts
                for k in range(parts):
                    some = others[part == k]
                    if not len(some):
                        continue
                    if k not in now or len(now[k][1]) >= texts:
                        now[k] = first + opened, set()
                        opened += 1
                    block, sent = now[k]
                    rows.append((block, x, some.tobytes()))
                    new = set(some.tolist()) - sent
                    sent |= new | {x}
                    rows += [(block, y, None) for y in new]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else ([], [], []), (pa.int64(), pa.int64(), pa.binary()))], ["block", "id", "others"])

    return run


def _numbered_tokens(sets: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """Size of each packed set, a number for each of its tokens, and how many numbers there are.

    A block's sets can hold ten million tokens, so they are read where they are and large arrays go early.
    """
    sets = sets.cast(pa.large_binary())
    offsets = np.frombuffer(sets.buffers()[1], np.int64)[sets.offset:sets.offset + len(sets) + 1]
    raw = np.frombuffer(sets.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    tokens = np.zeros((len(raw) // _SET_BYTES, 8), np.uint8)
    tokens[:, :_SET_BYTES] = raw.reshape(-1, _SET_BYTES)
    tokens = tokens.view(np.uint64).ravel()
    order = np.argsort(tokens)
    tokens = tokens[order]
    fresh = np.append(True, tokens[1:] != tokens[:-1])
    del tokens
    numbers = np.empty(len(order), np.int32)
    numbers[order] = np.cumsum(fresh, dtype=np.int32) - 1
    return np.diff(offsets) // _SET_BYTES, numbers, int(fresh.sum())


def _compared(table: pa.Table) -> pa.Table:
    """Links of one block: for each text at most one into every group."""
    ids, groups = table.column("id").to_numpy(), table.column("group").to_numpy()
    others = table.column("others").to_pylist()
    n, tokens, names = _numbered_tokens(table.column("tokens").combine_chunks())
    first, marks = np.cumsum(n) - n, np.zeros(names, bool)
    by_id = np.argsort(ids, kind="stable")
    links = []
    for row, partners in enumerate(others):
        if partners is None:
            continue
        at = by_id[np.searchsorted(ids, np.frombuffer(partners, np.int64), sorter=by_id)]
        sizes, own = n[at], tokens[first[row]:first[row] + n[row]]
        edges = np.cumsum(sizes) - sizes
        marks[own] = True
        both = np.add.reduceat(marks[tokens[np.repeat(first[at] - edges, sizes) + np.arange(sizes.sum())]], edges, dtype=np.int64)
        marks[own] = False
        at = at[100 * both >= PERCENT * (n[row] + sizes - both)]
        at = at[np.unique(groups[at], return_index=True)[1]]
        links += [(ids[row], y) for y in ids[at]]
    return pa.table({"x": pa.array([x for x, _ in links], pa.int64()), "y": pa.array([y for _, y in links], pa.int64())})


def similar_pairs(docs: DataFrame, partners: DataFrame, groups: DataFrame, texts: int) -> DataFrame:
    """Links (x, y) between texts and those of their possible ``partners`` whose sets are similar enough.

    ``docs`` has id and text, ``groups`` the group that each id belongs to by
    earlier links. Comparisons are dealt to blocks of about ``texts`` texts, those
    with one leader next to each other; each text travels once to
    each block that needs it, and pairs exist only in a block's memory.
    """
    # Not rebalanced: each task that got some texts of a large group would send for all of their partners again.
    near = partners.repartition("leader").sortWithinPartitions("leader", "x")
    needed = stored(near.mapInArrow(_dealt(texts), "block long, id long, others binary"), "compared")
    sets = (docs.select("id", "text", F.xxhash64("id").alias("hash"))
            .mapInArrow(_packed_sets(_id_bitmap(needed.select("id"))), "id long, tokens binary"))
    return (needed.join(groups, "id").join(sets, "id").select("block", "id", "group", "others", "tokens")
            .groupBy("block").applyInArrow(_compared, "x long, y long"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id that links lead to) of each row."""
    rows = small_batches(docs).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    levels = frequency_levels(rows)
    profiles = stored(rows.mapInArrow(_profiles(levels), _PROFILE), "profiles")
    with_set = profiles.where("n > 0 and id is not null")
    classes = stored(with_set.groupBy("n", "low", "high").agg(F.min("id").alias("least")), "classes")
    alone = classes.select(F.col("least").alias("id"), F.col("least").alias("group"), "n", "low", "high")
    texts = rows.where("id is not null")
    shingles, sets = classes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    in_block = max(2, postings.BUCKET_ENTRIES * sets // max(1, shingles))

    first = with_set.select("id", "n", "low", "high", "first").join(alone, ["id", "n", "low", "high"])
    links = stored(similar_pairs(texts, _first_pairs(first), alone.select("id", "group"), in_block), "links")
    groups = alone.join(components(links).withColumnRenamed("node", "id"), "id", "left")
    groups = stored(groups.withColumn("group", F.coalesce("component", "group")).drop("component"), "groups")
    weighted = groups.join(groups.groupBy("group").agg(F.count("*").alias("weight")), "group")
    chosen = with_set.drop("first").join(weighted, ["id", "n", "low", "high"])
    partners = _prefix_filters(chosen, postings.buckets_for(shingles // 4))
    more = stored(similar_pairs(texts, partners, groups.select("id", "group"), in_block), "links")
    groups = components(links.unionByName(more))

    return (profiles.join(classes, ["n", "low", "high"], "left")
            .join(groups.withColumnRenamed("node", "least"), "least", "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "least", "id")).alias("component_id")))
