"""Exact words of whole texts as Arrow arrays, cut from UTF-8 bytes without creating Python strings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Texts cut into words at once, in bytes; temporary arrays take about ten bytes for each.
SLICE = 8 << 20
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
SAME = np.arange(256, dtype=np.uint8)
LOWER = SAME.copy()
LOWER[65:91] += 32


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES, fold: np.ndarray = SAME) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts of a slice (see ``text_slices``), and each text's bounds in them.

    A word is a maximal run of bytes other than ``separators`` within one text;
    ``fold`` replaces its bytes, for instance A-Z by a-z.
    """
    inside = ~separators[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside & (cut[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (cut[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    bounds = np.zeros(len(starts) + 1, dtype=np.int64)
    np.cumsum(ends - starts, out=bounds[1:])
    found = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(fold[data[inside]])])
    return found, np.searchsorted(starts, offsets)


def owners(bounds: np.ndarray) -> np.ndarray:
    """The text that each word belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
