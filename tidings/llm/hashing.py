"""64-bit hashes of words and word sequences, computed with numpy straight from Arrow string columns.

A word is a run of bytes other than the six ASCII blanks (space and 0x09 to 0x0D). Hashes depend on the text alone, so
they agree between executors and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(2029).integers(0, 1 << 64, 256, dtype=np.uint64)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


class Words(NamedTuple):
    """The words of consecutive rows: row i of the slice owns ``hashes[bounds[i]:bounds[i + 1]]``."""

    first_row: int
    bounds: np.ndarray
    hashes: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(cls, name, np.multiply.accumulate(factors))
        return cls.up, cls.down


def word_slices(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """Hash the words of a string column; a null counts as empty text. ``lower`` folds A-Z first.

    Rows are taken in slices of about a megabyte, which bounds the memory whatever the batch size.
    """
    column = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    codes = _BYTE_CODES[_LOWER] if lower else _BYTE_CODES
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        part, limits = data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        yield _hash_words(row, part, limits, codes)
        row = end


def _hash_words(row: int, data: np.ndarray, limits: np.ndarray, codes: np.ndarray) -> Words:
    if not len(data):
        return Words(row, np.zeros(len(limits), np.int64), np.zeros(0, np.uint64))
    blank = _BLANK[data]
    fresh = np.empty(len(data), bool)
    fresh[0] = True
    fresh[1:] = blank[:-1]
    fresh[limits[:-1][limits[:-1] < len(data)]] = True
    starts = np.flatnonzero(fresh & ~blank)
    bounds = np.searchsorted(starts, limits)
    if not len(starts):
        return Words(row, bounds, np.zeros(0, np.uint64))
    up, down = _Powers.upto(len(data))
    terms = codes[data]
    terms[blank] = 0
    terms *= up[: len(data)]
    return Words(row, bounds, mixed(np.add.reduceat(terms, starts) * down[starts]))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words, by its first word."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    return range_hashes(prefix_sums(words), np.arange(len(words) - length + 1), length)


def prefix_sums(words: np.ndarray) -> np.ndarray:
    up, _ = _Powers.upto(len(words) + 1)
    out = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[: len(words)], out=out[1:])
    return out


def range_hashes(sums: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """Hashes of the word ranges that begin at ``starts``, from ``prefix_sums``; equal words give equal hashes."""
    _, down = _Powers.upto(len(sums))
    return mixed((sums[starts + lengths] - sums[starts]) * down[starts] + np.asarray(lengths).astype(np.uint64))


def signed(x: np.ndarray) -> pa.Array:
    """Unsigned hashes as the 64-bit integers that Spark stores."""
    return pa.array(np.ascontiguousarray(x).view(np.int64))
