"""Words, word hashes and shingles of whole texts, as numpy arrays."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_MULTIPLY = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(31)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (wrapping multiply and xor-shift)."""
    values = values * _MULTIPLY
    return (values ^ (values >> _SHIFT)) * _MULTIPLY


def whitespace_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased; other characters stay as they are."""
    return text.lower().split()


_LETTERS_AND_DIGITS = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if c >= 0x80 or 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A else 32
    for c in range(256)
)


def plain_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lower-cased."""
    return text.translate(_LETTERS_AND_DIGITS).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(words: list[bytes], length: int) -> np.ndarray:
    """Sorted distinct hashes of ``length`` consecutive words; a shorter text is one shingle."""
    hashes = hash_words(words)
    if not len(hashes):
        return hashes
    length = min(length, len(hashes))
    n = len(hashes) - length + 1
    out = np.full(n, length, np.uint64)
    for i in range(length):
        out = mix(out ^ hashes[i : i + n])
    return np.unique(out)
