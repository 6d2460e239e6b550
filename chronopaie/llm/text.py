"""Words and word n-grams of Arrow text columns as 64-bit hashes.

Texts stay UTF-8 bytes in the Arrow buffers; words are found and hashed for a
run of texts at a time with a few numpy passes, so no Python object is made
per word. Runs hold a bounded number of bytes (or one text, if it is longer).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 20

_random = np.random.default_rng(20240607)
_BYTE_CODES = _random.integers(1, 2**64 - 1, 256, dtype=np.uint64)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]
_BASE = int(_random.integers(2**62, 2**63, dtype=np.uint64)) | 1
_STEPS = _random.integers(2**62, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def byte_class(*ranges: tuple[int, int], inverted: bool = False) -> np.ndarray:
    """A table of 256 booleans that holds for bytes in ``ranges`` (ends included)."""
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return ~table if inverted else table


#: Anything but ASCII white space.
NON_SPACE = byte_class((0x20, 0x20), (0x09, 0x0D), inverted=True)
#: ASCII letters and digits, and every non-ASCII character.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


class Run(NamedTuple):
    """Consecutive rows of a column: their bytes, and where each row's bytes begin and end."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of a run: byte positions, hashes, and where each row's words begin and end."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[Run]:
    """Split a string column into runs of whole rows; null rows have no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    bounds = bounds[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + run_bytes, "right")) - 1)
        last = min(last, len(column))
        yield Run(first, last, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers["up"]) < size:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Polynomial hashes of byte spans given in order, a bounded block of spans at a time."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        begin = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, begin + RUN_BYTES, "right")))
        block = data[begin:ends[upto - 1]]
        up, down = _power_tables(len(block) + 1)
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(codes[block] * up[:len(block)], out=sums[1:])
        low, high = starts[at:upto] - begin, ends[at:upto] - begin
        out[at:upto] = (sums[high] - sums[low]) * down[low]
        at = upto
    return mixed(out)


def words(run: Run, word_bytes: np.ndarray, fold_case: bool = True) -> Words:
    """Longest spans of ``word_bytes`` in each row; with ``fold_case``, A-Z hash as a-z."""
    inside = word_bytes[run.data]
    edges = run.bounds[:-1][run.bounds[:-1] < run.bounds[1:]]
    before = np.zeros(len(inside), bool)
    before[1:] = inside[:-1]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(inside), bool)
    after[:-1] = inside[1:]
    after[edges[1:] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    hashes = _hash_spans(run.data, starts, ends, _FOLDED_CODES if fold_case else _BYTE_CODES)
    return Words(starts, ends, hashes, np.searchsorted(starts, run.bounds))


def spans(run: Run, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte spans given in order, A-Z as a-z."""
    return _hash_spans(run.data, starts, ends, _FOLDED_CODES)


def ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive items; none when there are fewer."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total += hashes[k:k + count] * _STEPS[k % 64] if k < 64 else mixed(hashes[k:k + count] + np.uint64(k))
    return mixed(total)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct ``size``-word shingles; fewer words count whole, as one shingle."""
    if not len(hashes):
        return hashes
    return np.unique(ngrams(hashes, min(size, len(hashes))))
