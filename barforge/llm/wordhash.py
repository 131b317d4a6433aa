"""Words of text columns as 64-bit hashes, computed for whole Arrow batches at once.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return; A-Z count as a-z. Hashes are polynomial in the word's
bytes, so one running sum over a buffer gives the hash of every word in it, and
they are the same in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; the arrays in use take about 60 times as much memory.
CHUNK_BYTES = 2_000_000

BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@cache
def _byte_tables(letters: bool) -> tuple[np.ndarray, np.ndarray]:
    """Whether a byte belongs to a word, and the number it stands for."""
    in_word = np.ones(256, bool)
    in_word[[0x20, *range(0x09, 0x0E)]] = False
    if letters:
        in_word[:128] = [chr(i).isalnum() for i in range(128)]
    lower = np.arange(256)
    lower[65:91] += 32
    return in_word, mix((lower + 1).astype(np.uint64) * np.uint64(BASE))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    up, down = np.full(size, BASE, np.uint64), np.full(size, pow(BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the row offsets into them; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(batch: pa.RecordBatch, text: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows with about ``size`` bytes of text each; a longer text comes alone."""
    if not batch.num_rows:
        return
    _, offsets = text_buffer(batch.column(text))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def word_hashes(column: pa.Array, letters: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in row order, and for each row where its words start (one more than rows).

    With ``letters``, ASCII signs end a word too, so that it is found whatever stands beside it.
    """
    data, offsets = text_buffer(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    in_word, values = _byte_tables(letters)
    inside = in_word[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True  # rows lie end to end, so a word also ends where its row does
    before = np.concatenate(([False], inside[:-1]))
    starts = np.flatnonzero(inside & (~before | first[:-1]))
    after = np.concatenate((inside[1:], [False]))
    ends = np.flatnonzero(inside & (~after | first[1:])) + 1
    return _hashed(values[data], starts, ends), np.searchsorted(starts, offsets)


def word_counts(column: pa.Array) -> np.ndarray:
    """Number of words in each row; none in a null text."""
    data, offsets = text_buffer(column)
    if not len(data):
        return np.zeros(len(column), np.int64)
    inside = _byte_tables(False)[0][data]
    new = inside.copy()
    new[1:] &= ~inside[:-1]
    starts = offsets[:-1][np.diff(offsets) > 0]
    new[starts] = inside[starts]  # a word also starts where its row does
    return np.diff(np.searchsorted(np.flatnonzero(new), offsets))


def _hashed(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _powers(1 << max(16, len(values).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * up[: len(values)], dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * down[starts])


def spans_hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of spans of bytes, upper and lower case apart."""
    return _hashed(mix((np.arange(256) + 1).astype(np.uint64) * np.uint64(BASE))[data], starts, ends)


def row_numbers(bounds: np.ndarray) -> np.ndarray:
    """For each item the row it belongs to, from where rows start."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with the sums of their counts."""
    if not len(keys):
        return keys, counts.astype(np.int64)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    at = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[at], np.add.reduceat(counts[order].astype(np.int64), at)
