"""Words and word shingles of whole texts, as 64-bit hashes.

A word is a maximal run of characters other than the ASCII white space
``\x20 \x09-\x0D``; upper-case A-Z count as lower case.  Texts are handled as
UTF-8 bytes, for which ``bytes.lower`` and ``bytes.split`` mean exactly that.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from lakebatch.llm.memory import remember_in

#: Words remembered by one Python worker between batches.
KNOWN_WORDS = 300_000

_FACTORS = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """Hash of each word, computed once; forgets all when it holds too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = WordHashes()


def text_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column."""
    return column.cast(pa.binary()).to_pylist()


def word_hashes(text: bytes | None, lower: bool = True) -> np.ndarray:
    """One hash for each word of the text, in order."""
    remember_in(_HASHES)
    words = (text or b"").lower().split() if lower else (text or b"").split()
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive words."""
    n = len(hashes) - width + 1
    out = np.full(max(n, 0), width, np.uint64)
    for i in range(width if n > 0 else 0):
        out += hashes[i:i + n] * _FACTORS[i % 64]
        out ^= out >> np.uint64(29)
    return out


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct shingles of ``width`` words; a shorter text is one shingle.

    A text without words, or none at all, has the empty set.
    """
    hashes = word_hashes(text)
    return np.unique(windows(hashes, min(width, len(hashes)))) if len(hashes) else hashes
