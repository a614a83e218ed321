"""Vectorised word splitting, rolling hashes and anchors over Arrow text columns.

Functions take whole batches of texts laid end to end in one byte array, so
the work per byte is a handful of numpy operations. Hashes are 64 bits wide
and depend on the bytes alone, never on the batch they were computed in.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)
NO_HASH = U64(0xFFFFFFFFFFFFFFFF)

# A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.int64).astype(U64) * U64(2) + U64(1)

PIECE_BYTES = 1 << 18


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=U64)
    out[0] = 1
    return np.cumprod(out, dtype=U64)


def powers(base: int, size: int) -> np.ndarray:
    """base ** 0 .. base ** (size - 1), modulo 2 ** 64."""
    return _powers(base, max(1 << 16, 1 << int(size).bit_length()))[:size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> U64(30))
    h *= U64(0xBF58476D1CE4E5B9)
    h ^= h >> U64(27)
    h *= U64(0x94D049BB133111EB)
    h ^= h >> U64(31)
    return h


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring windows laid side by side."""
    return mix(left * U64(BASE) + (right ^ U64(0xD1B54A32D192ED03)))


def text_pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) for runs of whole texts of about ``limit`` bytes; null texts are empty.

    A single text longer than the limit makes a piece of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1)
        yield first, raw[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the index of each text's first word (one more entry at the end)."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(IS_SPACE[data], out=inside[:-1])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = ~inside
    stops[1:] &= inside[:-1]
    stops[0] = False
    cut = offsets[1:-1]
    cut = cut[(cut > 0) & (cut < len(data))]
    touching = cut[inside[cut] & inside[cut - 1]]  # a word at a text's end meets one at the next text's start
    begins[touching] = True
    stops[touching] = True
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops), np.searchsorted(starts, offsets)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which the hash of any byte range follows."""
    sums = np.empty(len(data) + 1, dtype=U64)
    sums[0] = 0
    np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges [start, end)."""
    h = (sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(sums))[starts]
    return mix(h + (ends - starts).astype(U64) * U64(0xA24BAED4963EE407))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, byte start and byte end of every word, and the index of each text's first word."""
    starts, ends, firsts = split_words(data, offsets)
    return range_hashes(prefix_hashes(data), starts, ends), starts, ends, firsts


def window_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all windows of ``length`` symbols (those that fit), built from windows of half the length."""
    if length == 1:
        return symbols
    half = window_hashes(symbols, length // 2)
    n = max(0, len(symbols) - length + 1)
    joined = join_hashes(half[:n], half[length // 2:length // 2 + n])
    return joined if length % 2 == 0 else join_hashes(joined, symbols[length - 1:length - 1 + n])


def sliding(best, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` (np.minimum or np.maximum) over every run of ``width`` values."""
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out = best(out[:-step], out[step:])
        done += step
    return out


def anchors(hashes: np.ndarray, limits: np.ndarray, seed: int, window: int) -> np.ndarray:
    """Positions of seeds that are the smallest of some window, a choice equal windows share.

    ``hashes`` has the hash of the seed (``seed`` symbols) at each position,
    ``limits`` the end of the text that each position lies in. Every window
    of ``window`` symbols inside one text holds at least one chosen seed, at
    the same place wherever its content recurs.
    """
    spots = window - seed + 1
    if len(hashes) < spots:
        return np.zeros(0, dtype=np.int64)
    smallest = sliding(np.minimum, hashes, spots)
    at = np.arange(len(smallest))
    smallest = np.where(at + window <= limits[:len(smallest)], smallest, U64(0))
    padded = np.zeros(len(hashes) + spots - 1, dtype=U64)
    padded[spots - 1:spots - 1 + len(smallest)] = smallest
    return np.flatnonzero((sliding(np.maximum, padded, spots) == hashes) & (hashes != 0))
