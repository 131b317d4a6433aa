"""Byte-pair encoding that encodes each shared chunk of text once.

Texts are cut where white space begins and where other ASCII signs follow a
letter or digit, but never within a run of white space or signs that goes on from
beyond ASCII, as tokenizers split such runs by what comes after them. A chunk is known by
its rolling hash, taken from one running sum over many texts, and only chunks
that a task has not met before go through the tokenizer. Two chunks may encode
differently together than apart; this depends on the signs around the cut. So
each different join is encoded once as a whole, and where the result does not
agree with its two halves, the chunks are encoded again in one piece.

This gives exactly what the tokenizer gives for whole texts, for every
tokenizer that first splits text by looking at neighbouring signs, as
byte-level ones do.
"""

from __future__ import annotations

import hashlib
import os
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barforge.llm.wordhash import chunks, spans_hashed, text_buffer

#: Chunks that a worker remembers before it starts anew.
MAX_CHUNKS = 2_000_000
#: 0 for bytes of letters and digits, 1 for other ASCII signs, 2 for white space.
KIND_OF_BYTE = np.array([2 if i == 32 or 9 <= i <= 13 else int(i < 128 and not chr(i).isalnum()) for i in range(256)], np.int8)


@cache
def tokenizer(path: str) -> Tokenizer:
    """The tokenizer in a file, without truncation and padding; read once in each worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core already
    found = Tokenizer.from_file(path)
    found.no_truncation()
    found.no_padding()
    return found


def _tail(text: str) -> str:
    """The last letter or digit and all signs and white space after it."""
    at = len(text) - 1
    while at > 0 and not text[at].isalnum():
        at -= 1
    return text[at:]


def _may_cut(data: np.ndarray, at: np.ndarray, space: np.ndarray) -> np.ndarray:
    """Whether a text may be cut at places after a sign beyond ASCII; ``space`` tells where white space follows."""
    one, two, three, four = (data[at - i].astype(np.int64) for i in range(1, 5))
    rest = (one & 63) | (two & 63) << 6
    wide = np.where(three >= 0xC0, rest | (three & 15) << 12, rest | (three & 63) << 12 | (four & 7) << 18)
    signs, which = np.unique(np.where(two >= 0xC0, (one & 63) | (two & 31) << 6, wide), return_inverse=True)
    signs = [chr(min(x, 0x10FFFF)) for x in signs.tolist()]
    blank, letter = np.array([x.isspace() for x in signs], bool), np.array([x.isalnum() for x in signs], bool)
    return np.where(space, ~blank[which], letter[which])


class ChunkEncoder:
    """Encodes text columns and remembers the chunks it has met."""

    def __init__(self, path: str):
        self.tokenizer = tokenizer(path)
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.joins: dict[tuple[str, str], bool] = {}
        self.edges: dict[str, int] = {"": 0}
        self.names = [""]
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # sorted hashes
        self.places = np.zeros(0, np.int64)  # and where each one's ids and edges are
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.heads, self.tails = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _edge(self, text: str) -> int:
        if text not in self.edges:
            self.edges[text] = len(self.names)
            self.names.append(text)
        return self.edges[text]

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        """Encode new chunks and keep their ids, their end from the last letter on and their beginning up to the first."""
        ids = self._encode(texts)
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(ids), np.int32)))
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum([len(x) for x in ids])))
        heads = [self._edge(t[: len(t) - len(t.lstrip()) + 1]) for t in texts]
        places = np.arange(len(self.heads), len(self.heads) + len(texts))
        self.heads, self.tails = np.append(self.heads, heads), np.append(self.tails, [self._edge(_tail(t)) for t in texts])
        known, places = np.concatenate((self.known, hashes)), np.concatenate((self.places, places))
        order = np.argsort(known)
        self.known, self.places = known[order], places[order]

    def _agrees(self, tail: int, head: int) -> bool:
        """Whether the signs around a cut encode the same together as apart."""
        pair = self.names[tail], self.names[head]
        if pair not in self.joins:
            whole, left, right = self._encode([pair[0] + pair[1], *pair])
            self.joins[pair] = whole == left + right
        return self.joins[pair]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows one after another, and where rows start."""
        data, offsets = text_buffer(column)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        kind = KIND_OF_BYTE[data]
        cut = np.concatenate(([False], (kind[1:] > 0) & (kind[1:] != kind[:-1]) & ((kind[:-1] == 0) | (kind[1:] == 2))))
        beyond = np.flatnonzero(cut[1:] & (data[:-1] > 127)) + 1
        if len(beyond):
            cut[beyond] = _may_cut(data, beyond, kind[beyond] == 2)
        raw = data.tobytes()
        for token in self.added:  # stay whole
            at = raw.find(token)
            while at >= 0:
                cut[at + 1 : at + len(token)] = False
                at = raw.find(token, at + len(token))
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        hashes = spans_hashed(data, starts, ends)
        distinct, first, chunk = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > MAX_CHUNKS:
            self.forget()
        at = np.minimum(np.searchsorted(self.known, distinct), max(len(self.known) - 1, 0))
        new = np.flatnonzero(self.known[at] != distinct) if len(self.known) else np.arange(len(distinct))
        if len(new):
            self._learn(distinct[new], [raw[starts[i] : ends[i]].decode("utf-8", "replace") for i in first[new]])
        place = self.places[np.searchsorted(self.known, distinct)][chunk]

        # A join lies between two chunks of one row.
        inner = np.ones(len(starts), bool)
        inner[np.searchsorted(starts, offsets[:-1][offsets[:-1] < offsets[1:]])] = False
        right = np.flatnonzero(inner)
        width = len(self.names)
        joins, which = np.unique(self.tails[place[right - 1]] * width + self.heads[place[right]], return_inverse=True)
        agrees = np.array([self._agrees(j // width, j % width) for j in joins.tolist()], bool)
        broken = right[~agrees[which]] if len(right) else right

        sizes = self.starts[place + 1] - self.starts[place]
        where = np.repeat(self.starts[place] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        ids, chunk_starts = self.ids[where], np.concatenate(([0], np.cumsum(sizes)))
        if len(broken):
            ids, chunk_starts = self._repair(raw, starts, ends, ids, chunk_starts, broken)
        return ids, chunk_starts[np.searchsorted(starts, offsets)]

    def _repair(self, raw: bytes, starts, ends, ids, chunk_starts, broken) -> tuple[np.ndarray, np.ndarray]:
        """Encode chunks again in one piece across joins that do not agree."""
        parts = np.split(ids, chunk_starts[1:-1])
        runs = np.split(broken, np.flatnonzero(np.diff(broken) > 1) + 1)
        texts = [raw[starts[r[0] - 1] : ends[r[-1]]].decode("utf-8", "replace") for r in runs]
        for run, found in zip(runs, self._encode(texts)):
            parts[run[0] - 1] = np.asarray(found, np.int32)
            for i in run:
                parts[i] = ids[:0]
        return np.concatenate(parts), np.concatenate(([0], np.cumsum([len(x) for x in parts])))


def encode_texts(text: Column, path: str) -> Column:
    """Token ids of a text column as ``array<int>``, without special tokens around; null counts as empty."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder, parts, sizes = _encoder(path), [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for c in chunks(pa.RecordBatch.from_arrays([texts], names=["text"])):
            ids, starts = encoder.encode(c.column(0))
            parts.append(ids)
            sizes.append(np.diff(starts))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(parts)))

    return encode(F.coalesce(text.cast("string"), F.lit("")))


@cache
def _encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)


def decode_ids(ids: Column, path: str) -> Column:
    """Text of an id column, special tokens included; null stays null."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        out = []
        for i in range(0, len(rows), 256):
            part = rows.slice(i, 256)
            texts = tokenizer(path).decode_batch([x or [] for x in part.to_pylist()], skip_special_tokens=False)
            out += [None if null else t for t, null in zip(texts, part.is_null().to_pylist())]
        return pa.array(out, pa.string())

    return decode(ids)


def ids_digest(ids: Column) -> Column:
    """SHA-256 of the ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("string")
    def digest(rows: pa.Array) -> pa.Array:
        values = rows.values.to_numpy(zero_copy_only=False).astype("<u4")
        bounds = rows.offsets.to_numpy()
        return pa.array([hashlib.sha256(values[a:b].tobytes()).hexdigest() for a, b in zip(bounds[:-1], bounds[1:])], pa.string())

    return digest(ids)
