"""Best-fit packing of documents into training sequences, with conflicts.

Sequences hold a fixed number of tokens. A document longer than that fills whole
sequences by itself; its rest, like any shorter document, goes to the open
sequence with the least room that it fits into. No sequence gets two pieces of
one source or of one group of duplicates. Open sequences are kept in order of
their room, each with a bitmap of sources and one of groups; the search starts
at the first with enough room and goes on until a sequence has neither bit.

Documents are dealt to lots at random, so that a large source or group is spread
evenly, and each lot is packed by itself.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.llm.components import stored

#: Documents packed together, on average.
LOT = 8_000


class OpenBins:
    """Open sequences by room, with bitmaps of what they hold."""

    def __init__(self, size: int):
        self.room, self.number = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.sources, self.groups = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
        self.count = 0

    def take(self, length: int, source: np.uint64, group: np.uint64) -> tuple[int, int, np.uint64, np.uint64] | None:
        """Remove and return the tightest sequence with room for ``length`` and without either bit."""
        at, step = int(np.searchsorted(self.room[: self.count], length)), 64
        while at < self.count:
            part = slice(at, min(at + step, self.count))
            free = np.flatnonzero(((self.sources[part] & source) | (self.groups[part] & group)) == 0)
            if len(free):
                i = at + int(free[0])
                found = int(self.room[i]), int(self.number[i]), self.sources[i], self.groups[i]
                for x in (self.room, self.number, self.sources, self.groups):
                    x[i : self.count - 1] = x[i + 1 : self.count]
                self.count -= 1
                return found
            at, step = part.stop, step * 4
        return None

    def put(self, room: int, number: int, sources: np.uint64, groups: np.uint64) -> None:
        i = int(np.searchsorted(self.room[: self.count], room, side="right"))
        for x, value in ((self.room, room), (self.number, number), (self.sources, sources), (self.groups, groups)):
            x[i + 1 : self.count + 1] = x[i : self.count]
            x[i] = value
        self.count += 1


def pack(lengths: np.ndarray, sources: np.ndarray, groups: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Row, first token, number of tokens, sequence and place in it of each piece; longest rest first.

    ``sources`` and ``groups`` are hashes, of which 6 bits choose the bit of a
    64-bit map: rows that only share the bit are kept apart as well.
    """
    bins, out, made = OpenBins(len(lengths) + 1), [], 0
    for i in np.flatnonzero(lengths >= capacity):
        for start in range(0, int(lengths[i]) - capacity + 1, capacity):
            out.append((int(i), start, capacity, made, 0))
            made += 1
    rest = lengths % capacity
    for i in np.argsort(-rest, kind="stable"):
        n = int(rest[i])
        if not n:
            break
        source, group = (np.uint64(1) << np.uint64(int(x) & 63) for x in (sources[i], groups[i]))
        found = bins.take(n, source, group)
        if found is None:
            found, made = (capacity, made, np.uint64(0), np.uint64(0)), made + 1
        room, number, in_sources, in_groups = found
        out.append((int(i), int(lengths[i]) - n, n, number, capacity - room))
        if room > n:
            bins.put(room - n, number, in_sources | source, in_groups | group)
    return out


def pack_documents(
    docs: DataFrame, length: Column, source: Column, group: Column, capacity: int = 1024, key: str = "doc_id", lot: int = LOT
) -> DataFrame:
    """One row for each piece: the key, ``piece``, ``start``, ``tokens``, ``bin_id`` and ``bin_start``.

    ``start`` counts tokens within the document, ``bin_start`` within the
    sequence ``bin_id``. Documents with a null length or none are in no
    sequence. A null source or group conflicts with nothing but itself;
    repeated rows are packed each.
    """
    items = docs.select(F.col(key).alias("key"), length.cast("long").alias("n"), F.xxhash64(source).alias("source"), F.xxhash64(group).alias("group")).where("n > 0")
    items = stored(items, "lengths")
    lots = max(1, -(-items.count() // lot))
    items = items.withColumn("lot", F.pmod(F.xxhash64("key", "source", "group", F.lit(1)), F.lit(lots)).cast("int"))
    kind = items.schema["key"].dataType.simpleString()

    def pack_lot(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["key", "n", "source", "group"], ignore_index=True)  # the same result when a task is repeated
        pieces = pack(rows["n"].to_numpy(), rows["source"].to_numpy(), rows["group"].to_numpy(), capacity)
        out = pd.DataFrame(pieces, columns=["row", "start", "tokens", "bin", "bin_start"])
        return pd.DataFrame(
            {
                "key": rows["key"].to_numpy()[out["row"]],
                "piece": out["start"] // capacity,
                "start": out["start"],
                "tokens": out["tokens"],
                "bin_id": int(rows["lot"].iloc[0]) * (1 << 32) + out["bin"],
                "bin_start": out["bin_start"],
            }
        )

    schema = f"key {kind}, piece long, start long, tokens long, bin_id long, bin_start long"
    return items.groupBy("lot").applyInPandas(pack_lot, schema).withColumnRenamed("key", key)
