"""The trie of conversations against one built in plain Python, on turns made up for the test."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib

import pytest

from weatherlens.llm import conversation_trie, queries

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def rebuilt(rows):
    """Each conversation's turns, beginning like the first of its group."""
    own = {}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            own.setdefault(conv, []).append((turn is not None, turn or 0, (role or "").encode(), (text or "").encode()))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    taken = {c: zlib.crc32(str(c).encode()) % 4 for c in own}
    return {c: own.get(c - int(math.fmod(c, 20)), [])[:taken[c]] + turns[taken[c]:] for c, turns in own.items()}


def expected(convs):
    members, children = {}, {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        words = len(re.findall(rb"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[b] for b in below) or 1
        saved[node] = sum(saved[b] for b in below) + (len(members[node]) - 1) * words
    out = []
    for node, m in members.items():
        ends = ",".join(str(c) for c in sorted(m) if len(convs[c]) == len(node))
        out.append((min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children.get(node, [])), leaves[node], saved[node],
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def turns():
    """Shared beginnings, exact copies, a long one, nulls, repeated rows and equal turn numbers."""
    rng = random.Random(6)
    rows = []
    for c in [*range(90), 205, -7, 10**12]:
        for t in range(rng.choice([1, 2, 3, 5, 8])):
            rows.append((c, t, "user" if t % 2 == 0 else "assistant", rng.choice(["yes", "no  way\tout", "é\xa0x", ""]), "clash"))
    rows += [(400 + c, t, "user", f"same {t}", "") for c in range(30) for t in range(6)]
    rows += [(500 + c, t, "user", f"long {min(t, 60 + c)}", "") for c in range(3) for t in range(70)]
    rows += [(3, None, None, None, None), (3, 1, "user", "b", ""), (3, 1, "user", "a", ""), (3, 1, "user", "a", ""), (None, 1, "user", "lost", "")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("band", [4, 16, 1000])
def test_trie_of_shared_beginnings(spark, band):
    rows = turns()
    table = conversation_trie.numbered_turns(spark.createDataFrame(rows, SCHEMA).repartition(3))
    out = conversation_trie.conversation_trie(conversation_trie.with_shared_beginnings(table), band)
    assert sorted(map(tuple, out.collect()), key=str) == expected(rebuilt(rows))


def test_whole_tables(spark, workdir):
    spark.createDataFrame([], SCHEMA).write.parquet(os.path.join(workdir, "conversations.parquet"))
    assert queries.shared_conversation_beginnings(spark, workdir).isEmpty()
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = [(*r, "") for r in spark.read.parquet(f"{odd}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    got = queries.shared_conversation_beginnings(spark, odd).collect()
    assert sorted(map(tuple, got), key=str) == expected(rebuilt(rows))
