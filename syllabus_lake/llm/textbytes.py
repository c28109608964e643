"""Vectorised hashing of UTF-8 text straight from Arrow buffers.

Texts of an Arrow batch lie in one byte buffer, so words and byte windows of
many documents are hashed by a few numpy passes without creating Python strings.
The hash of a byte range is a polynomial in an odd 64-bit base over random byte
values, taken modulo 2**64 and mixed; it depends on the bytes alone, not on
where they stand, so equal ranges anywhere in the corpus have equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(20260109).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = _VALUES.copy()
_LOWER[65:91] = _VALUES[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
# Everything in ASCII but letters and digits, for words without their punctuation.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
# Scripts written without spaces between words, as ranges of code points: Thai to Tibetan, Burmese, Khmer, Tai, Balinese,
# Javanese, Chinese, Japanese and Yi.  Punctuation and wide forms that stand among them part words like spaces.
_UNSPACED = (
    (0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19FF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F), (0x2E80, 0x2FDF), (0x3005, 0x3007),
    (0x3021, 0x312F), (0x31A0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xA000, 0xA4CF), (0xA980, 0xA9FF), (0xAA60, 0xAADF), (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F), (0x1AFF0, 0x1B16F), (0x20000, 0x3FFFF),
)
_WIDE_PUNCTUATION = ((0x3000, 0x3004), (0x3008, 0x3020), (0x3030, 0x3030), (0x30FB, 0x30FB), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65))
_KINDS = np.zeros(0x40000, dtype=np.uint8)
for _kind, _ranges in ((1, _UNSPACED), (2, _WIDE_PUNCTUATION)):
    for _low, _high in _ranges:
        _KINDS[_low : _high + 1] = _kind

# Bytes hashed at once; temporary arrays take about 60 bytes for each.
BLOCK = 1 << 18


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, kept for later calls."""
    if len(_tables.get("p", ())) < n:
        size = max(n, BLOCK + 4096)
        _tables["p"], _tables["q"] = _powers(_BASE, size), _powers(_INVERSE, size)
    return _tables["p"], _tables["q"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class RangeHasher:
    """Hashes of any byte ranges of one block, from prefix sums."""

    def __init__(self, data: np.ndarray, values: np.ndarray = _VALUES):
        p, self._inverse = powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values[data] * p[: len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of the ``width`` bytes from every position that has so many."""
        n = max(0, len(self._sums) - width)
        return mix((self._sums[width:] - self._sums[:n]) * self._inverse[:n])


def text_slices(column: pa.Array, max_bytes: int = BLOCK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of at most ``max_bytes`` together (or one longer text).

    Yields the first row's index, the bytes and the offsets of the texts in
    them.  A NULL text counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def _unspaced(data: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(length, characters, punctuation)``: where characters of scripts without spaces, and their punctuation, start, by length in bytes."""
    for length, low, high in ((3, 0xE0, 0xF0), (4, 0xF0, 0xF1)):
        at = np.flatnonzero((data >= low) & (data < high))
        at = at[at + length <= len(data)]
        code = data[at].astype(np.int64) & (0x0F if length == 3 else 0x07)
        for i in range(1, length):
            code = code << 6 | data[at + i] & 0x3F
        kind = _KINDS[code]
        yield length, at[kind == 1], at[kind == 2]


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _SPACE, by_character: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts of a slice, and each text's bounds in them.

    A word is a run of bytes other than ``separators`` (space, tab, newline,
    vertical tab, form feed and carriage return), with A-Z read as a-z.  With
    ``by_character``, each character of a script without spaces is a word.
    """
    inside = ~separators[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    for length, characters, punctuation in _unspaced(data) if by_character else ():
        cut[characters] = cut[characters + length] = True
        for i in range(length):
            inside[punctuation + i] = False
    starts = np.flatnonzero(inside & (cut[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (cut[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):  # a block holds whole words, so a very long text takes bounded memory
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK, side="right")))
        low = starts[at]
        block = RangeHasher(data[low : ends[to - 1]], _LOWER)
        hashes[at:to] = block(starts[at:to] - low, ends[at:to] - low)
        at = to
    return hashes, np.searchsorted(starts, offsets)
