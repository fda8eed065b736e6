"""Token ids of texts under a byte-level BPE vocabulary file.

Reads the JSON file of the ``tokenizers`` library and encodes with the same
ids through ``tiktoken``, which is several times faster. Texts that contain a
special token's string get that token's id, as that library does by default.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class ByteBpe:
    """Encodes texts; one instance serves a whole worker process."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte = {c: b for b, c in enumerate(byte_characters())}
        ranks = {bytes(map(byte.__getitem__, token)): k for token, k in spec["model"]["vocab"].items() if token not in special}
        self.size = 1 + max([*ranks.values(), *special.values()])
        self._special = tuple(special)
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        allowed = set(self._special) if any(s in text for s in self._special) else set()
        return self._encoding.encode_to_numpy(text, allowed_special=allowed, disallowed_special=())


@lru_cache(maxsize=2)
def vocabulary(path: str) -> ByteBpe:
    """The vocabulary of ``path``, loaded once a process."""
    return ByteBpe(path)
