"""Word hashes of whole texts inside Arrow tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

# Odd multipliers that tie a hash to its place in a shingle.
_PLACES = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column in UTF-8; null texts are empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash per word, with A-Z in lower case.

    On bytes, ``lower`` and ``split`` know only ASCII: words are runs of anything
    but the space and the controls from tab to carriage return.
    """
    tokens = text.lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingles(hashes: np.ndarray, size: int = 5) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one run, an empty one none."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    n = len(hashes) - size + 1
    out = np.full(n, size, dtype=np.uint64)
    for i in range(size):
        out += hashes[i : i + n] * _PLACES[i]
    return mixed(out)
