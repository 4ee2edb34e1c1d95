"""Words and word windows of whole texts as 64-bit hashes, computed on Arrow buffers.

A word is a run of bytes outside the white space ``\\x20 \\x09-\\x0D``. Texts are
taken in slices of about ``SLICE_BYTES``, so memory is bounded by the slice and
the longest single text, not by the size of an Arrow batch.

A word's hash is a polynomial over random per-byte values modulo 2**64. With an
odd base the polynomial has an inverse, so one prefix sum over the bytes yields
the hash of every word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(
    1, 1 << 63, 256, dtype=np.uint64
)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_SPACES = [32, 9, 10, 11, 12, 13]
# Classes of bytes; a word is a longest run of one class other than 0.
_PLAIN = np.ones(256, dtype=np.int8)
_PLAIN[_SPACES] = 0
_PUNCTUATED = _PLAIN.copy()
_PUNCTUATED[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 2
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64, kept per process for the usual slice size."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        size = max(size, SLICE_BYTES + 1)
        known = np.full(size, base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if size <= 4 * SLICE_BYTES:
            _powers[base] = known
    return known[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value; one-to-one."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@dataclass
class Words:
    """The words of consecutive rows. Words of row i are ``bounds[i]:bounds[i + 1]``."""

    first_row: int
    bounds: np.ndarray
    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    data: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.bounds))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Start positions and hashes of all windows of ``width`` words inside one row."""
        count = len(self.hashes) - width + 1
        if count <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        row = self.row_of_word()
        starts = np.flatnonzero(row[:count] == row[width - 1 :])
        return starts, window_hashes(self.hashes, width)[starts]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive word hashes."""
    count = len(hashes) - width + 1
    total = np.zeros(max(count, 0), dtype=np.uint64)
    for i in range(width):
        total *= np.uint64(_BASE)
        total += hashes[i : i + len(total)]
    return mix(total)


def word_slices(texts: pa.Array, lower: bool = False, punctuation: bool = False, breaks: bytes = b"") -> Iterator[Words]:
    """The words of a string column, slice by slice; a null text has none.

    With ``lower``, A-Z count as a-z. With ``punctuation``, runs of ASCII
    punctuation are words of their own. The ASCII characters ``breaks`` separate
    words as white space does.
    """
    kinds = (_PUNCTUATED if punctuation else _PLAIN).copy()
    kinds[list(breaks)] = 0
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield _words(row, offsets[row : stop + 1] - offsets[row], data[offsets[row] : offsets[stop]], lower, kinds)
        row = stop


def _words(first_row: int, offsets: np.ndarray, data: np.ndarray, lower: bool, kinds: np.ndarray) -> Words:
    size = len(data)
    kind = kinds[data]
    border = np.ones(size + 1, dtype=bool)
    np.not_equal(kind[1:], kind[:-1], out=border[1:-1])
    border[offsets] = True  # a word ends where its text ends
    edges = np.flatnonzero(border)
    begin, end = edges[:-1], edges[1:]
    inside = kind[begin] != 0
    begin, end = begin[inside], end[inside]
    sums = np.zeros(size + 1, dtype=np.uint64)
    values = (_LOWER_VALUES if lower else _BYTE_VALUES)[data]
    values *= _power_table(_BASE, size + 1)[:size]
    np.cumsum(values, out=sums[1:])
    hashes = mix((sums[end] - sums[begin]) * _power_table(_INVERSE, size + 1)[begin])
    return Words(first_row, np.searchsorted(begin, offsets), hashes, begin, end, data)
