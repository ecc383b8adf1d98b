"""Words and shingles of a text as 64-bit hashes, for use inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

#: ASCII white space, as a class for Spark's regular expressions; everything else belongs to words.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                         0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can be used on their own."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def shingle_hashes(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles of a UTF-8 text, A-Z lower-cased.

    A text with fewer words is one shingle; a text without words, or none at all, has no shingle.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for k in range(width):
        total = (total ^ hashes[k:k + count]) * _MULTIPLIERS[k % len(_MULTIPLIERS)]
        total ^= total >> np.uint64(29)
    return np.unique(mix(total))
