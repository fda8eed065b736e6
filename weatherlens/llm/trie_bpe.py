"""Byte-pair encoding and decoding with word ends, over a trie of distinct words.

The distinct words of a batch, in sorted order, are the leaves of a trie in
depth-first order. Each node knows the last token of its prefix's encoding;
a node's state follows from its ancestors' states, so a prefix that many
words share is encoded once. A token can end a prefix if it may stand right
after the last token of what precedes it, which the merge ranks along the
touching edges of both tokens decide. Exactly one token qualifies.

Encodings equal those of the ``tokenizers`` library for the same file, with
special tokens in texts recognised and none added. Decoding gives the
tokens joined by blanks, as the library does for a file without a decoder.

Defined cases: a null text counts as empty and has no token; very long texts are encoded whole;
rows that share an id stay apart; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlens.llm.byte_bpe import byte_characters
from weatherlens.llm.words import slices

#: Words whose encodings a process keeps.
KEPT_WORDS = 350_000
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
_NEVER = 1 << 60


def _sizes(table: dict[str, int]) -> dict[str, tuple]:
    """The sizes of the tokens that can end a text with given last two characters, longest first.

    After any other two characters only the last one alone can be a token.
    """
    found: dict[str, set] = {}
    for token in table:
        found.setdefault(token[-2:], set()).add(len(token))
    single = {t for t in found if len(t) == 1}
    return {t: tuple(sorted({*s, 1} if t[-1] in single else s, reverse=True)) for t, s in found.items() if len(t) == 2}


class TrieBpe:
    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {k: t for t, k in [*vocab.items(), *special.items()]}
        self._special = {t: np.array([k], "<u4").tobytes() for t, k in special.items()}
        self._split = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self._bytes = {b: c for b, c in enumerate(byte_characters())}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self._rank = {(vocab[a], vocab[b]): n for n, (a, b) in enumerate(merges)}
        made = {vocab[a + b]: (vocab[a], vocab[b], n) for n, (a, b) in reversed([*enumerate(merges)])}
        # From the token itself inwards: each part at its edge, and the rank of the merge that uses the part up.
        self._left, self._right, usable = {}, {}, {}
        for token in sorted(self.tokens, key=lambda t: made[t][2] if t in made else -1):
            a, b, rank = made.get(token, (None, None, None))
            self._left[token] = [(token, _NEVER)] + ([(p, min(r, rank) if r == _NEVER else r) for p, r in self._left[a]] if token in made else [])
            self._right[token] = [(token, _NEVER)] + ([(p, min(r, rank) if r == _NEVER else r) for p, r in self._right[b]] if token in made else [])
            usable[token] = token not in made or usable[a] and usable[b] and self._apart(a, b, rank)
        plain = {t: k for t, k in vocab.items() if t not in special and usable[k]}
        self._inner = {t: k for t, k in plain.items() if not t.endswith(suffix)}
        self._ending = {t[:-len(suffix)]: k for t, k in plain.items() if t.endswith(suffix)}
        self._size = {k: len(t) for table in (self._inner, self._ending) for t, k in table.items()}
        self._inner_sizes, self._ending_sizes = _sizes(self._inner), _sizes(self._ending)
        self._follows: dict[int, bool] = {}
        self._known: dict[str, bytes] = {}

    def _apart(self, a: int, b: int, until: int = _NEVER) -> bool:
        """Whether no merge joins parts of ``a`` and ``b`` before the merge ``until``.

        Parts at the touching edges can merge while both exist; of two equal
        merges the left one comes first.
        """
        for x, x_used in self._right[a]:
            for y, y_used in self._left[b]:
                rank = self._rank.get((x, y))
                if rank is not None and rank < until and rank < x_used and rank <= y_used:
                    return False
        return True

    def _last(self, word: str, end: int, states: list[int], table: dict[str, int], sizes: dict[str, tuple]) -> int:
        """The last token of the encoding of ``word[:end]``, given those of all shorter prefixes."""
        follows = self._follows
        for size in sizes.get(word[max(0, end - 2):end], (1,)):
            start = end - size
            if start < 0 or (token := table.get(word[start:end])) is None:
                continue
            if not start:
                return token
            pair = states[start - 1] << 32 | token
            if pair not in follows:
                follows[pair] = self._apart(states[start - 1], token)
            if follows[pair]:
                return token
        raise ValueError(f"the vocabulary can't encode {word!r}")

    def _learn(self, words: set[str]) -> None:
        """Encode new words in one depth-first walk; ``states`` is the path from the root."""
        if len(self._known) + len(words) > KEPT_WORDS:
            self._known.clear()
        if len(self._follows) > KEPT_WORDS:
            self._follows.clear()
        shown = sorted(("".join(map(self._bytes.__getitem__, w.encode())), w) for w in words)
        before, states = "", []
        for word, own in shown:
            shared, most = 0, min(len(states), len(word) - 1)
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del states[shared:]
            for end in range(shared + 1, len(word)):
                states.append(self._last(word, end, states, self._inner, self._inner_sizes))
            before = word
            ids, at = [self._last(word, len(word), states, self._ending, self._ending_sizes)], len(word)
            while at := at - self._size[ids[-1]]:
                ids.append(states[at - 1])
            self._known[own] = np.array(ids[::-1], "<u4").tobytes()

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = []
        for text in texts:
            parts = self._split.split(text) if self._split and any(s in text for s in self._special) else [text]
            words: list = []
            for part in parts:
                if part in self._special:
                    words.append((part,))
                else:
                    words += _WORDS.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
            split.append(words)
        new = {w for words in split for w in set(words) if w.__class__ is str}
        if not new <= self._known.keys():
            missing = new - self._known.keys()
            if len(self._known) + len(missing) > KEPT_WORDS:
                missing = new
            self._learn(missing)
        known, out = self._known, []
        for words in split:
            try:
                data = b"".join(map(known.__getitem__, words))
            except KeyError:
                data = b"".join(known[w] if w.__class__ is str else self._special[w[0]] for w in words)
            out.append(np.frombuffer(data, "<u4"))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids``, joined by blanks."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def vocabulary(path: str) -> TrieBpe:
    """The vocabulary of ``path``, loaded once a process."""
    return TrieBpe(path)


#: Bytes of text that are split into words at once.
TEXT_BYTES = 1 << 20


def _encode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(path)
        for batch in batches:
            for part in slices(batch, "text", TEXT_BYTES):
                ids = bpe.encode_batch([t or "" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([x.tobytes() for x in ids], pa.binary())], ["doc_id", "ids"])

    return run


def encode(docs: DataFrame, vocabulary_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of each text."""
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_encode(vocabulary_path), "doc_id long, ids binary")


def decode(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """``encoded`` with the ``decoded`` text of its ``ids``."""
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in encoded.schema)}, decoded string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(vocabulary_path)
        for whole in batches:
            for a in range(0, whole.num_rows, 1000):
                batch = whole.slice(a, 1000)
                texts = [bpe.decode(np.frombuffer(x or b"", "<u4")) for x in batch.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, schema)


def round_trip_digests(docs: DataFrame, vocabulary_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``n_tokens`` and SHA-256 digests of each text's ids and of the text decoded from them.

    Encodes and decodes in one step, so that a worker holds one vocabulary and ids don't travel.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(vocabulary_path)
        for batch in batches:
            for part in slices(batch, "text", TEXT_BYTES):
                ids = bpe.encode_batch([t or "" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([len(x) for x in ids], pa.int64()), pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                     pa.array([hashlib.sha256(bpe.decode(x).encode()).hexdigest() for x in ids], pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
