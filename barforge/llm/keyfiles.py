"""Sets of keys and tables of small numbers in few bytes, searched in place in the shared folder.

Keys are spread evenly over their range. So their first bytes need not be stored:
they say in which of many short runs a key lies, and only the rest is written.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from barforge.llm.sharedfiles import load, save

PADDING = 17


def by_number(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different small number, and the places of all of them in this order, one array for each."""
    order = np.argsort(numbers.astype(np.min_scalar_type(int(numbers.max(initial=0)))), kind="stable")
    at = np.flatnonzero(np.diff(numbers[order], prepend=-1))
    return numbers[order[at]], np.split(order, at[1:]) if len(at) else []


def spread(keys: np.ndarray, bits: int) -> np.ndarray:
    """Different numbers below ``2**bits`` for different keys below it, spread evenly."""
    x, half, mask = keys.astype(np.uint64), np.uint64(bits // 2), np.uint64(2**bits - 1)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x ^= x >> half
        x *= np.uint64(factor)
        x &= mask
    return x ^ x >> half


def save_keys(folder: str, name: str, keys: np.ndarray, limit: int) -> None:
    """Store ascending distinct keys below ``limit``."""
    shift = next(b for b in range(1, 65) if limit - 1 >> b <= len(keys) // 4)
    runs = np.arange((limit - 1 >> shift) + 2, dtype=np.uint64)
    save(folder, f"{name}-runs", np.searchsorted(keys >> np.uint64(shift), runs).astype(np.uint32))
    rest = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : (shift + 7) // 8]
    # Each key is read together with the bytes after it, also the one after the last.
    save(folder, name, np.concatenate((rest.ravel(), np.zeros(PADDING - 1, np.uint8), np.array([shift], np.uint8))))


def key_count(folder: str, name: str) -> int:
    """How many keys are stored; none where nothing was."""
    try:
        return int(load(folder, f"{name}-runs")[-1])
    except FileNotFoundError:
        return 0


def find_keys(folder: str, name: str, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of keys in a stored set, and whether they are there."""
    size = key_count(folder, name)
    if not size:
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    runs, data = load(folder, f"{name}-runs"), load(folder, name)
    shift, width = np.uint64(data[-1]), (len(data) - PADDING) // size
    known, mask = np.ndarray(size + 1, "<u8", data, strides=(width,)), np.uint64(2 ** (8 * width) - 1)
    run, rest = (keys >> shift).astype(np.int64), keys & mask
    at, left = runs[run].astype(np.int64), runs[run + 1].astype(np.int64)
    left -= at
    there = left > 0
    for _ in range((int(left.max(initial=1)) - 1).bit_length()):
        half = left >> 1
        at += half * (known[at + half - 1] & mask < rest)
        left -= half
    return at, there & (known[at] & mask == rest)


def save_table(folder: str, name: str, table: np.ndarray, bits: int) -> None:
    """Store rows of numbers with ``bits`` bits each; rows with greater ones are kept whole beside them."""
    most = 2**bits - 1
    large = np.flatnonzero((table >= most).any(axis=1))
    kind = np.min_scalar_type(2 ** (bits * table.shape[1]) - 1)
    small = np.zeros(len(table), np.uint64)
    for i, column in enumerate(table.T):
        small |= column.astype(np.uint64) << np.uint64(bits * i)
    small[large] = most
    save(folder, name, small.astype(kind))
    save(folder, f"{name}-large", np.column_stack((large, table[large])).astype(np.int64))


def table_rows(folder: str, name: str, at: np.ndarray, bits: int) -> np.ndarray:
    """Rows of a stored table."""
    small, large, most = load(folder, name)[at].astype(np.int64), load(folder, f"{name}-large"), 2**bits - 1
    out = np.stack([small >> bits * i & most for i in range(large.shape[1] - 1)], axis=1)
    apart = np.flatnonzero(out[:, 0] == most)
    out[apart] = large[np.searchsorted(large[:, 0], at[apart]), 1:]
    return out


def packed_columns(shard: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row for each shard with its part of the columns of 32-bit numbers, the first of them ascending."""
    ids, parts = by_number(shard)
    columns = [c.astype("<u4") for c in columns]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int32()), pa.array([_squeezed([c[x] for c in columns]) for x in parts], pa.binary())],
        names=["shard", "data"],
    )


def _squeezed(columns: list[np.ndarray]) -> bytes:
    """Steps of the first column and the others, all first bytes before all second ones, compressed."""
    steps = np.diff(columns[0], prepend=columns[0].dtype.type(0))
    data = np.stack([steps, *columns[1:]]).view(np.uint8).reshape(len(columns), -1, 4).transpose(0, 2, 1).tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpacked_columns(rows: list[bytes], columns: int) -> np.ndarray:
    """The columns of all rows of a shard, end to end."""
    parts = []
    for row in rows:
        data = pa.decompress(row[8:], int.from_bytes(row[:8], "little"), "zstd", asbytes=True)
        part = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(columns, 4, -1).transpose(0, 2, 1)).view("<u4")[:, :, 0]
        part[0] = np.cumsum(part[0], dtype=np.uint32)
        parts.append(part)
    return np.concatenate(parts, axis=1)
