"""Word and shingle hashes of whole texts, computed with numpy straight from Arrow string buffers.

Words are maximal runs of bytes other than ASCII white space (or other separators), with A-Z lower-cased. A word's hash is a polynomial
over its bytes modulo 2**64, so a whole buffer is hashed with a few array operations. Work goes through
pieces of about a megabyte cut at white space, so memory stays bounded for texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

_U = np.uint64
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# All of ASCII but its letters and digits.
PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
BASE = 0x9E3779B97F4A7C15


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_BYTE = _byte_values()


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    out = np.ones(n, dtype=np.uint64)
    np.multiply.accumulate(np.full(n - 1, base, dtype=np.uint64), out=out[1:])
    return out


_power_cache: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _power_cache or len(_power_cache["up"]) < n:
        size = max(n, PIECE_BYTES + 4096)
        _power_cache["up"] = powers(BASE, size)
        _power_cache["down"] = powers(pow(BASE, -1, 2**64), size)
    return _power_cache["up"], _power_cache["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offsets of its rows in them (null texts are empty)."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _hash_piece(data: np.ndarray, breaks: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start positions of the words in ``data``; a word also ends at each position in ``breaks``."""
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = breaks[(breaks > 0) & (breaks < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * up[:len(data)], out=sums[1:])
    return mix((sums[stop] - sums[start]) * down[start]), start


def _cut(data: np.ndarray, target: int, end: int, separators: np.ndarray) -> int:
    """The first separator at or after ``target``, or ``end``."""
    while target < end:
        window = separators[data[target:min(end, target + 65536)]]
        if window.any():
            return target + int(window.argmax())
        target += 65536
    return end


def word_groups(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, last row + 1, word hashes, word offsets of the rows)`` for runs of rows.

    A run holds about a megabyte of text, or one longer text, which is hashed piece by piece.
    """
    data, offsets = text_buffer(texts)
    row, rows = 0, len(texts)
    while row < rows:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, side="right")) - 1)
        last = min(last, rows)
        lo, hi = int(offsets[row]), int(offsets[last])
        if last > row + 1 or hi - lo <= PIECE_BYTES:
            hashes, starts = _hash_piece(data[lo:hi], offsets[row:last] - lo, separators)
            bounds = np.searchsorted(starts, offsets[row:last + 1] - lo)
        else:
            parts, at = [], lo
            while at < hi:
                cut = _cut(data, min(at + PIECE_BYTES, hi), hi, separators)
                parts.append(_hash_piece(data[at:cut], np.zeros(0, np.int64), separators)[0])
                at = cut
            hashes = np.concatenate(parts)
            bounds = np.array([0, len(hashes)])
        yield row, last, hashes, bounds.astype(np.int64)
        row = last


def shingles(words: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words of each row, and the rows' offsets in them.

    A row of one to ``k - 1`` words gives one shingle, its whole sequence; a row without words gives none.
    """
    counts = np.diff(bounds)
    sizes = np.where(counts >= k, counts - k + 1, (counts > 0).astype(np.int64))
    out = np.zeros(len(counts) + 1, dtype=np.int64)
    np.cumsum(sizes, out=out[1:])
    if not out[-1]:
        return np.zeros(0, np.uint64), out
    first = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], sizes)
    length = np.repeat(np.minimum(counts, k), sizes)
    total = length.astype(np.uint64) * _U(0xD6E8FEB86659FD93)
    for i in range(k):
        weight = _U((2 * i + 1) * 0xA0761D6478BD642F % 2**64)
        part = words[np.minimum(first + i, len(words) - 1)] * weight
        total += part if i == 0 else np.where(length > i, part ^ (part >> _U(29)), _U(0))
    return mix(total), out
