"""Word and substring hashes of whole text batches, computed on flat byte arrays.

A batch of texts is one byte buffer with offsets, as Arrow stores it.  All
hashes come from prefix sums of a polynomial over that buffer, so no word or
substring becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse modulo 2**64
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_CODES = np.random.default_rng(20240229).integers(1, 1 << 64, size=256, dtype=np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

# Bytes that separate words: ASCII white space, or everything but letters, digits and non-ASCII bytes.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = ~np.isin(
    np.arange(256), [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]
)


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 64-bit integers that spreads every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def text_blocks(texts: pa.Array, most_bytes: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of whole texts of about ``most_bytes``.

    Yields (first row, bytes, offsets); a null is an empty text, and one text
    longer than the bound is a block of its own.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + n + 1]
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < n:
        end = int(np.searchsorted(bounds, bounds[start] + most_bytes, side="right")) - 1
        end = min(n, max(end, start + 1))
        yield start, flat[bounds[start] : bounds[end]], bounds[start : end + 1] - bounds[start]
        start = end


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word of a block, and the number of words of each text.

    A word is a longest run of bytes that are not separators; it never crosses
    the border between two texts.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~separators[data]
    begins = inside[1:] & ~inside[:-1]
    ends = ~inside[1:] & inside[:-1]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    joined = borders[inside[borders] & inside[borders + 1]]
    begins[joined] = True
    ends[joined] = True
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends)
    counts = np.diff(np.searchsorted(starts, offsets))
    return starts, stops, counts


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hash`` gives the hash of any byte range."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges ``[start, stop)``; equal bytes hash equally anywhere."""
    return mix((sums[stops] - sums[starts]) * powers(_BASE_INVERSE, len(sums))[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word with A-Z in lower case, and the number of words of each text."""
    starts, stops, counts = words(data, offsets, separators)
    return span_hash(prefix_hash(LOWER[data]), starts, stops), counts


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive hashes (``len(hashes) - length + 1`` values)."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        out = out * _BASE + hashes[k : k + n]
    return mix(out)
