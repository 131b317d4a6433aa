"""Document fingerprints from prefix polynomial hashes.

A text's prefix array holds, for each position, the polynomial hash of all code
points before it, modulo two primes. Two entries give the hash of any span, so
spans of any two texts can be compared in constant time and their longest
common extension found by binary search.

A fingerprint keeps the length, the hash of the whole text and the hashes of up
to 32 prefixes and suffixes at multiples of a power of two. Equal texts have
equal fingerprints, and two fingerprints alone tell how much of the beginning
and the end their texts share, to within a 16th of the length.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from barforge.llm.wordhash import chunks

PRIMES = (2**31 - 1, 2**31 - 19)
BASES = (1_000_003_567, 1_400_305_337)
#: Most prefixes (and suffixes) that a fingerprint holds.
MARKS = 32


@cache
def _powers(size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each prime, powers of its base and of the base's inverse."""

    def powers(base: int, prime: int) -> np.ndarray:
        out = np.ones(1, np.uint64)
        while len(out) < size:
            out = np.concatenate((out, out * np.uint64(pow(base, len(out), prime)) % np.uint64(prime)))
        return out

    return [(powers(b, p), powers(pow(b, -1, p), p)) for b, p in zip(BASES, PRIMES)]


class PrefixHashes:
    """Prefix array of one text."""

    def __init__(self, text: str | None):
        points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.length = len(points)
        self.powers = _powers(1 << max(12, self.length.bit_length()))
        self.sums = []
        for (up, _), prime in zip(self.powers, PRIMES):
            sums = np.zeros(self.length + 1, np.uint64)
            np.cumsum(points * up[: self.length] % np.uint64(prime), out=sums[1:])
            self.sums.append(sums % np.uint64(prime))

    def span(self, start, end):
        """Hash of the code points from ``start`` up to ``end``; takes numbers or arrays."""
        start, end = np.asarray(start), np.asarray(end)
        parts = [
            (s[end] + np.uint64(p) - s[start]) % np.uint64(p) * down[start] % np.uint64(p)
            for s, (_, down), p in zip(self.sums, self.powers, PRIMES)
        ]
        return parts[0] << np.uint64(31) | parts[1]


def common_extension(a: PrefixHashes, b: PrefixHashes, i: int = 0, j: int = 0) -> int:
    """Length of the longest span that starts at ``i`` in one text and at ``j`` in the other."""
    low, high = 0, min(a.length - i, b.length - j)
    while low < high:
        mid = (low + high + 1) // 2
        if a.span(i, i + mid) == b.span(j, j + mid):
            low = mid
        else:
            high = mid - 1
    return low


def fingerprint(hashes: PrefixHashes) -> str:
    """Length, step, hash of the text, prefix marks and suffix marks, joined by colons."""
    n = hashes.length
    step = 1 << max(0, (n // (MARKS + 1)).bit_length())
    at = np.arange(step, n + 1, step)
    prefixes, suffixes = hashes.span(np.zeros_like(at), at), hashes.span(n - at, np.full_like(at, n))
    marks = ("".join(f"{x & 0xFFFFFFFFFF:010x}" for x in part.tolist()) for part in (prefixes, suffixes))
    return ":".join([f"{n:x}", f"{step:x}", f"{int(hashes.span(0, n)):016x}", *marks])


def likeness(a: str, b: str) -> float:
    """Share of the longer text that lies in the common beginning and end, from two fingerprints.

    1 for equal texts, two empty ones included; 0 where nothing is shared.
    """
    if a == b:
        return 1.0
    (n, step, _, *marks), (m, other, _, *others) = a.split(":"), b.split(":")
    n, m, step, other = (int(x, 16) for x in (n, m, step, other))
    wide, shared = max(step, other), 0
    for mine, theirs in zip(marks, others):
        low, high = 0, min(n, m) // wide
        while low < high:
            mid = (low + high + 1) // 2
            x, y = (mid * wide // step - 1) * 10, (mid * wide // other - 1) * 10
            if mine[x : x + 10] == theirs[y : y + 10]:
                low = mid
            else:
                high = mid - 1
        shared += low * wide
    return min(shared, n, m) / max(n, m)


@F.pandas_udf(StringType())
def fingerprint_of(text: pd.Series) -> pd.Series:
    """Fingerprint of a text column; null counts as empty."""
    return pd.Series([fingerprint(PrefixHashes(x)) for x in text], dtype=object)


@F.pandas_udf(DoubleType())
def likeness_of(a: pd.Series, b: pd.Series) -> pd.Series:
    """Likeness of two fingerprint columns; null where either is null."""
    return pd.Series([None if x is None or y is None else likeness(x, y) for x, y in zip(a, b)], dtype=float)


@F.pandas_udf(LongType())
def common_beginning(a: pd.Series, b: pd.Series) -> pd.Series:
    """Exact number of code points with which both texts begin, by binary search over their prefix arrays."""
    return pd.Series([common_extension(PrefixHashes(x), PrefixHashes(y)) for x, y in zip(a, b)], dtype="int64")


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a fingerprint for each text column: ``columns`` maps text columns to new ones.

    Every row gets a result, repeated ones the same. A new name that exists
    already is replaced; all other columns stay.
    """
    new: dict[str, Column] = {to: fingerprint_of(F.col(text).cast("string")) for text, to in columns.items()}
    return docs.withColumns(new)


def fingerprint_texts(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """As :func:`add_fingerprints`, but without the text columns, which so need not come back from the workers.

    Texts are hashed in slices of about two megabytes, whatever the size of a batch.
    """
    texts = docs.withColumns({c: F.col(c).cast("string") for c in columns})
    others = [c for c in docs.columns if c not in columns and c not in columns.values()]

    def run(batches):
        for b in batches:
            for c in chunks(b, next(iter(columns))):
                found = [pa.array([fingerprint(PrefixHashes(x.as_py())) for x in c.column(text)], pa.string()) for text in columns]
                yield pa.RecordBatch.from_arrays([*(c.column(o) for o in others), *found], names=[*others, *columns.values()])

    schema = StructType([*(docs.schema[o] for o in others), *(StructField(to, StringType()) for to in columns.values())])
    return texts.mapInArrow(run, schema)
