"""Removal of repeated strings against comparing all strings, on texts made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from weatherlens.llm import queries, repeated_bytes


def expected(texts, length=400):
    data = [(t or "").encode() for t in texts]
    seen = Counter(hash(d[i:i + length]) for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d) + 1)
        end = 0
        for i in range(len(d) - length + 1):
            if seen[hash(d[i:i + length])] > 1:
                gone[max(i, end):i + length] = b"\x01" * (i + length - max(i, end))
                end = i + length
        runs = sum(gone[i] and not gone[i - 1] for i in range(len(d)))
        out.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def texts():
    rng = random.Random(12)

    def text(n):
        return "".join(rng.choices("abcdefgh é", k=n))

    passage, other = text(380), text(700)
    base = [text(3000) for _ in range(6)]
    out = [*base, base[0], base[1][:1500] + "X" + base[1][1501:], base[2][100:2500], base[3][:399], base[3][1000:1000 + 400], base[4] + base[4]]
    out += [text(rng.randrange(300)) + other[k:k + 500] + text(rng.randrange(300)) for k in range(0, 200, 9)]
    out += [text(150) + passage + text(150) for _ in range(20)]  # too short to go by itself
    out += ["y" * 5000, "y" * 401, "y" * 400 + "z", "ab" * 700, None, "", "short", text(200) + "ß" * 300, "q" + "ß" * 300, text(150_000)]
    return out


@pytest.mark.parametrize("together, piece", [(20_000, 1 << 17), (3, 1000)])
def test_equals_comparing_all_strings(spark, monkeypatch, together, piece):
    monkeypatch.setattr(repeated_bytes, "TOGETHER", together)
    monkeypatch.setattr(repeated_bytes, "PIECE", piece)
    rows = texts()
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(rows)], "doc_id long, text string, kept string").repartition(5)
    want = expected(rows)
    for r in repeated_bytes.drop_repeated_bytes(docs).collect():
        assert (r.text, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == (rows[r.doc_id], *want[r.doc_id]), r.doc_id


def test_rows_with_one_id_and_empty_tables(spark):
    a, b = ("".join(random.Random(k).choices("abcdef", k=900)) for k in (1, 2))
    docs = spark.createDataFrame([(1, a), (1, a), (2, b), (2, b[:450] + "-"), (None, b[500:]), (None, "x")], "doc_id long, text string")
    got = sorted((r.n_bytes, r.n_removed) for r in repeated_bytes.drop_repeated_bytes(docs).collect())
    assert got == [(1, 0), (400, 400), (451, 450), (900, 850), (900, 900), (900, 900)]
    assert repeated_bytes.drop_repeated_bytes(docs.limit(0)).isEmpty()


def test_whole_table(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    want = sorted((r.doc_id, *w[:3], hashlib.sha256(w[3]).hexdigest()) for r, w in zip(rows, expected([r.text for r in rows])))
    assert sorted(map(tuple, queries.repeated_byte_removal(spark, odd).collect())) == want
