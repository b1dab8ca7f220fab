"""MinHash signatures by one permutation, for many sets at once."""

from __future__ import annotations

import numpy as np


_BORROWED = np.uint32(0x9E3779B1)  # added for each bin between a borrowed value and its own bin


def signatures(hashes: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` minima per set, whose 64-bit element hashes lie between consecutive ``bounds``.

    Each element falls into one bin and the least of each bin is kept; an empty bin
    takes the value of the next filled one. An empty set has only zeros.
    """
    n = len(bounds) - 1
    empty = np.uint32(0xFFFFFFFF)
    table = np.full(n * size, empty, np.uint32)
    rows = np.repeat(np.arange(n) * size, np.diff(bounds))
    bins = ((hashes & np.uint64(0xFFFFFF)) * np.uint64(size) >> np.uint64(24)).astype(np.int64)
    np.minimum.at(table, rows + bins, np.minimum((hashes >> np.uint64(32)).astype(np.uint32), empty - 1))
    table = table.reshape(n, size)
    twice = np.concatenate([table, table], axis=1)
    filled = np.where(twice != empty, np.arange(2 * size), 2 * size)
    source = np.minimum.accumulate(filled[:, ::-1], axis=1)[:, ::-1][:, :size]
    some = np.diff(bounds) > 0
    out = np.zeros((n, size), np.uint32)
    out[some] = np.take_along_axis(twice[some], source[some], axis=1)
    # A borrowed value is told apart from the bin's own by how far away it came from.
    return out + ((source - np.arange(size)) * some[:, None]).astype(np.uint32) * _BORROWED


def own_values(table: np.ndarray) -> np.ndarray:
    """Which values of each signature are not borrowed from the next bin."""
    return table != np.roll(table, -1, axis=1) + _BORROWED


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Exact Jaccard similarity of two arrays of distinct values; two empty ones are equal."""
    if not len(a) and not len(b):
        return 1.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)
