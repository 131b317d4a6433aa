"""Counts of 64-bit keys, summed in tasks and then by shard."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from barforge.llm.wordhash import summed

#: Distinct keys that a counting task holds before it passes them on.
FLUSH = 4_000_000
SHARD_ROW = "shard int, keys binary, counts binary"


def packed(keys: np.ndarray, counts: np.ndarray, shard: np.ndarray) -> pa.RecordBatch:
    """One row for each shard with its keys and counts."""
    order = np.argsort(shard, kind="stable")
    keys, counts, shard = keys[order], counts[order].astype(np.uint32), shard[order]
    ids, at = np.unique(shard, return_index=True)
    ends = np.append(at[1:], len(keys))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids, pa.int32()),
            pa.array([keys[a:b].tobytes() for a, b in zip(at, ends)], pa.binary()),
            pa.array([counts[a:b].tobytes() for a, b in zip(at, ends)], pa.binary()),
        ],
        names=["shard", "keys", "counts"],
    )


def counted(parts: Iterator[np.ndarray], shard_of: Callable[[np.ndarray], np.ndarray], most: int = 2**32 - 1) -> Iterator[pa.RecordBatch]:
    """Counts of equal keys, summed in the task before they are sent on, as ``most`` if they are greater."""
    keys, counts, new, waiting = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0
    for part in parts:
        new.append(summed(part, np.ones(len(part), np.int64)))
        waiting += len(new[-1][0])
        if waiting > FLUSH // 4:
            keys, counts = summed(np.concatenate([keys, *(k for k, _ in new)]), np.concatenate([counts, *(c for _, c in new)]))
            new, waiting = [], 0
            if len(keys) > FLUSH:
                yield packed(keys, np.minimum(counts, most), shard_of(keys))
                keys, counts = keys[:0], counts[:0]
    keys, counts = summed(np.concatenate([keys, *(k for k, _ in new)]), np.concatenate([counts, *(c for _, c in new)]))
    if len(keys):
        yield packed(keys, np.minimum(counts, most), shard_of(keys))


def merged(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of all rows in ascending order with the sums of their counts."""
    keys = np.concatenate([np.frombuffer(x, np.uint64) for x in rows["keys"]])
    return summed(keys, np.concatenate([np.frombuffer(x, np.uint32) for x in rows["counts"]]))
