"""Interpolated modified Kneser-Ney trigram model: counted in Spark, mapped by workers.

Training takes two passes. The first counts words; each shard of the hash range
becomes a sorted array of word hashes, and frequent words get small numbers. The
second translates texts into numbers and counts runs of three words, which are
divided by their first two, their context. Each shard's contexts and triples
become key files. A pair that ends a triple is the context of the next word, so
what is known of pairs stands beside the contexts. Scoring maps the files into
memory and finds the words of many texts at once by binary search, so that no
worker ever holds the model.

A text is two start tokens, its words in lower case and one end token. The model gives

    p(w | t u) = max(c(t u w) - C(c(t u w)), 0) / c(t u) + g(t u) * p(w | u)
    p(w | u)   = max(l(u w) - D(l(u w)), 0) / l(u) + g(u) * p(w)
    p(w)       = max(l(w) - E(l(w)), 0) / L + g * 1 / (V + 1)

with c counts, l(u w) and l(w) the number of different words seen before, l(u)
and L their sums over w, C, D and E the discounts for counts of one, two and
more, and g the discounted share. V + 1 leaves room for one unseen word. With no training text every word
has probability 1. Null texts count as empty; repeated rows count as often as
they occur; columns other than the two named are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.llm.keycounts import SHARD_ROW, counted, merged
from barforge.llm.keyfiles import by_number, find_keys, key_count, packed_columns, save_keys, save_table, spread, table_rows, unpacked_columns
from barforge.llm.sharedfiles import load, mounted_folder, save
from barforge.llm.wordhash import chunks, row_numbers, summed, word_hashes

END = np.uint64(0x5851F42D4C957F2D)
#: Tokens whose triples are counted at once; with two more, their places fit in 21 bits.
RUN = 2_000_000
PACKED_ROW = "shard int, data binary"


@dataclass
class TrigramModel:
    """Where the arrays are, and the few numbers that hold for the whole model."""

    folder: str
    shards: int
    start: int  #: number of the start token, greater than those of all words
    words: int
    tokens: int
    texts: int
    pairs: int = 0
    top_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    low_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    low_share: float = 1.0

    @property
    def bits(self) -> int:
        """Bits of a token's number."""
        return self.start.bit_length()


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Equal parts of the hash range, in order."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with the end token after each row's words, and where rows start."""
    hashes, bounds = word_hashes(column)
    rows = len(bounds) - 1
    out = np.full(len(hashes) + rows, END)
    out[np.arange(len(hashes)) + row_numbers(bounds)] = hashes
    return out, bounds + np.arange(rows + 1)


def _pairs(first: np.ndarray, second: np.ndarray, bits: int) -> np.ndarray:
    return first.astype(np.uint64) << np.uint64(bits) | second.astype(np.uint64)


def _places(model: TrigramModel, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shards of pairs of tokens and their keys there."""
    keys = spread(_pairs(first, second, model.bits), 2 * model.bits)
    own = keys // np.uint64(model.shards)
    return (keys - own * np.uint64(model.shards)).astype(np.int64), own


def _triple_keys(model: TrigramModel, contexts: int, at: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, int]:
    """Keys of words after the contexts at these places of a shard, and how many bits they have."""
    bits = model.bits + contexts.bit_length()
    return spread(_pairs(at, words, model.bits), bits), bits


def _by_shard(shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard that occurs, with the places where it does."""
    ids, parts = by_number(shard)
    return zip(ids.tolist(), parts)


def _numbered(model: TrigramModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of different tokens, -1 for words outside the vocabulary, the place of each token there, and where rows start."""
    tokens, bounds = _tokens(column)
    hashes, place = np.unique(tokens, return_inverse=True)
    out = np.full(len(hashes), -1, np.int64)
    for s, part in _by_shard(_shard(hashes, model.shards)):
        if (known := _stored(model.folder, f"words-{s}")) is not None:
            at = np.minimum(np.searchsorted(known, hashes[part]), len(known) - 1)
            ranks = load(model.folder, f"ranks-{s}")[at].astype(np.int64)
            out[part] = np.where(known[at] == hashes[part], ranks * model.shards + s, -1)
    return out, place, bounds


def _before(values: np.ndarray, bounds: np.ndarray, start: int) -> np.ndarray:
    """For each token the value of the one before it, ``start`` for the first of a row."""
    out = np.roll(values, 1)
    out[bounds[:-1]] = start
    return out


def _counted_triples(model: TrigramModel, tokens: np.ndarray) -> pa.RecordBatch:
    """Counts of the triples in a run of tokens, in which two start tokens come before each text."""
    distinct, place = np.unique(tokens, return_inverse=True)
    place = place.astype(np.uint64)
    keys = place[:-2] << np.uint64(42) | place[1:-1] << np.uint64(21) | place[2:]
    keys = np.sort(keys[tokens[2:] != model.start])
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    first, second, third = (distinct[(keys[at] >> np.uint64(b) & np.uint64(2**21 - 1)).astype(np.int64)] for b in (42, 21, 0))
    return packed_columns(_places(model, first, second)[0], first, second, third, np.diff(np.append(at, len(keys))))


def _discounts(n: np.ndarray) -> np.ndarray:
    """Discounts for counts of 0, 1, 2 and 3 or more, from how many have a count of 1 to 4."""
    if not n[0]:
        return np.zeros(4)
    y = n[0] / (n[0] + 2 * n[1])
    rest = [i + 1 - (i + 2) * y * n[i + 1] / n[i] if n[i] else 0.0 for i in range(1, 3)]
    d = np.array([0.0, 1 - 2 * y * n[1] / n[0], *rest])
    return np.clip(d, 0, [0, 1, 2, 3])


def _ones(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4, and how many there are."""
    return np.append(np.bincount(np.minimum(counts, 5), minlength=6)[1:5], len(counts))


def train_trigrams(docs: DataFrame, text: str = "text", shards: int | None = None) -> TrigramModel:
    """Count the model over all texts of ``docs``; its arrays go to the shared folder.

    ``shards`` (by default the session's number of shuffle partitions) sets how
    finely words and pairs are divided; a task merges one shard at a time.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = mounted_folder(spark, "trigrams")
    texts = docs.select(F.col(text).cast("string").alias("text"))

    def count_words(batches):
        parts = (_tokens(c.column(0))[0] for b in batches for c in chunks(b))
        yield from counted(parts, lambda keys: _shard(keys, shards))

    def store_words(rows: pd.DataFrame) -> pd.DataFrame:
        keys, counts = merged(rows)
        shard = int(rows["shard"].iloc[0])
        order = np.argsort(-counts, kind="stable")
        ranks = np.empty(len(keys), np.uint32)
        ranks[order] = np.arange(len(keys))
        save(folder, f"words-{shard}", keys)
        save(folder, f"ranks-{shard}", ranks)
        save_table(folder, f"counts-{shard}", counts[order, None], 16)
        texts = int(counts[keys == END].sum())
        return pd.DataFrame({"words": [len(keys)], "tokens": [int(counts.sum())], "texts": [texts]})

    stored = (
        texts.mapInArrow(count_words, SHARD_ROW)
        .groupBy("shard")
        .applyInPandas(store_words, "words long, tokens long, texts long")
        .collect()  # one row for each shard
    )
    start = shards * max((r.words for r in stored), default=0)
    model = TrigramModel(folder, shards, start, *(sum(r[k] for r in stored) for k in ("words", "tokens", "texts")))
    if start >= 2**32:
        raise ValueError("a word's number has 32 bits: the corpus has too many different words")
    if not model.words:
        return model

    def count_triples(batches):
        held, waiting = [], 0
        for b in batches:
            for c in chunks(b):
                numbers, place, bounds = _numbered(model, c.column(0))
                held.append(np.insert(numbers[place], np.repeat(bounds[:-1], 2), start))
                waiting += len(held[-1])
                while waiting > RUN + 2:
                    tokens = np.concatenate(held)
                    yield _counted_triples(model, tokens[: RUN + 2])
                    held, waiting = [tokens[RUN:]], waiting - RUN
        if waiting:
            yield _counted_triples(model, np.concatenate(held))

    def store_triples(rows: pd.DataFrame) -> pd.DataFrame:
        """Stores a shard's contexts and triples and returns the pairs that these end with, once for each word before."""
        shard = int(rows["shard"].iloc[0])
        first, second, third, counts = unpacked_columns(rows["data"], 4)
        contexts, at = np.unique(_places(model, first, second)[1], return_inverse=True)
        keys, bits = _triple_keys(model, len(contexts), at, third)
        order = np.argsort(keys)
        new = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
        counts = np.add.reduceat(counts[order].astype(np.int64), new)
        order = order[new]
        save_keys(folder, f"contexts-{shard}", contexts, 2 ** (2 * model.bits) // shards + 1)
        save_keys(folder, f"triples-{shard}", keys[order], 2**bits)
        save_table(folder, f"triple-counts-{shard}", counts[:, None], 8)
        save(folder, f"triple-ones-{shard}", _ones(counts))
        at = at[order]
        kinds = [np.bincount(at[np.minimum(counts, 3) == i], minlength=len(contexts)) for i in (1, 2, 3)]
        total = np.bincount(at, counts, len(contexts)).astype(np.int64)
        save_table(folder, f"context-tallies-{shard}", np.column_stack((total, *kinds)), 4)
        ends, seen = np.unique(_pairs(second[order], third[order], 32), return_counts=True)
        u, w = ends >> np.uint64(32), ends & np.uint64(2**32 - 1)
        return packed_columns(_places(model, u, w)[0], u, w, seen).to_pandas()

    def store_pairs(rows: pd.DataFrame) -> pd.DataFrame:
        """Stores how many words stand before a shard's pairs and returns what the pairs add to the tallies of words.

        These are, for a word as second of a pair, the different words before it;
        for a word as first, the pairs with a count of 1, 2 and more, and the sum of counts.
        """
        shard = int(rows["shard"].iloc[0])
        u, w, counts = unpacked_columns(rows["data"], 3)
        pairs, counts = summed(_pairs(u, w, 32), counts)
        u, w = pairs >> np.uint64(32), pairs & np.uint64(2**32 - 1)
        keys = _places(model, u, w)[1]
        at, there = find_keys(folder, f"contexts-{shard}", keys)
        seen = np.zeros((key_count(folder, f"contexts-{shard}"), 1), np.int64)
        seen[at[there], 0] = counts[there]
        save_table(folder, f"pair-counts-{shard}", seen, 8)
        last = np.flatnonzero(~there)  # pairs at the end of texts
        last = last[np.argsort(keys[last])]
        save(folder, f"last-pairs-{shard}", keys[last])
        save(folder, f"last-counts-{shard}", counts[last])
        save(folder, f"pair-ones-{shard}", _ones(counts))
        words, place = np.unique(np.concatenate((u, w)), return_inverse=True)
        before, after = place[: len(u)], place[len(u) :]
        kinds = [np.bincount(before[np.minimum(counts, 3) == i], minlength=len(words)) for i in (1, 2, 3)]
        tallies = np.bincount(after, minlength=len(words)), *kinds, np.bincount(before, counts, len(words))
        return packed_columns((words % np.uint64(shards)).astype(np.int64), words, *tallies).to_pandas()

    def store_tallies(rows: pd.DataFrame) -> pd.DataFrame:
        shard = int(rows["shard"].iloc[0])
        words, *columns = unpacked_columns(rows["data"], 6)
        table = np.column_stack([np.bincount(words // shards, c) for c in columns]).astype(np.int64)
        save_table(folder, f"tallies-{shard}", table, 12)
        seen = table[:, 0]
        return pd.DataFrame({"low": [[*_ones(seen[seen > 0]).tolist(), int((seen >= 3).sum())]]})

    sums = (
        texts.mapInArrow(count_triples, PACKED_ROW)
        .groupBy("shard")
        .applyInPandas(store_triples, PACKED_ROW)
        .groupBy("shard")
        .applyInPandas(store_pairs, PACKED_ROW)
        .groupBy("shard")
        .applyInPandas(store_tallies, "low array<long>")
        .collect()  # one row for each shard
    )
    low = np.sum([r.low for r in sums], axis=0, dtype=float)
    triples, pairs = (
        np.sum([x for s in range(shards) if (x := _stored(folder, f"{name}-ones-{s}")) is not None], axis=0) for name in ("triple", "pair")
    )
    model.pairs = int(pairs[4])
    model.top_discounts, model.discounts, model.low_discounts = (_discounts(n[:4].astype(float)) for n in (triples, pairs, low))
    model.low_share = float(model.low_discounts[1:] @ [low[0], low[1], low[5]]) / model.pairs
    return model


def _stored(folder: str, name: str) -> np.ndarray | None:
    """An array, or nothing where no training text fell into its shard."""
    try:
        return load(folder, name)
    except FileNotFoundError:
        return None


def _word_tallies(model: TrigramModel, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts and tallies of distinct tokens."""
    counts, tallies = np.zeros(len(numbers), np.int64), np.zeros((len(numbers), 5), np.int64)
    for s, part in _by_shard(np.where(numbers < 0, -1, numbers % model.shards) + 1):
        if s:
            tallies[part] = table_rows(model.folder, f"tallies-{s - 1}", numbers[part] // model.shards, 12)
            part = part[numbers[part] < model.start]
            if len(part):
                counts[part] = table_rows(model.folder, f"counts-{s - 1}", numbers[part] // model.shards, 16)[:, 0]
    return counts, tallies


def _pair_counts(model: TrigramModel, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """How many words stood before pairs in training; as contexts their shards, places (-1: none) and tallies."""
    shard, keys = _places(model, first, second)
    counts, place, tallies = np.zeros(len(keys), np.int64), np.full(len(keys), -1), np.zeros((len(keys), 4), np.int64)
    for s, part in _by_shard(shard):
        at, there = find_keys(model.folder, f"contexts-{s}", keys[part])
        pairs = _stored(model.folder, f"last-pairs-{s}")
        if pairs is not None and len(pairs):
            last = np.minimum(np.searchsorted(pairs, keys[part]), len(pairs) - 1)
            counts[part] = np.where(pairs[last] == keys[part], load(model.folder, f"last-counts-{s}")[last], 0)
        part, at = part[there], at[there]
        if len(part):
            place[part] = at
            tallies[part] = table_rows(model.folder, f"context-tallies-{s}", at, 4)
            if pairs is not None:
                counts[part] = table_rows(model.folder, f"pair-counts-{s}", at, 8)[:, 0]
    return counts, shard, place, tallies


def _triple_counts(model: TrigramModel, shard: np.ndarray, place: np.ndarray, words: np.ndarray) -> np.ndarray:
    """How often words followed the contexts at these places in training."""
    counts = np.zeros(len(words), np.int64)
    for s, part in _by_shard(shard):
        keys, _ = _triple_keys(model, key_count(model.folder, f"contexts-{s}"), place[part], words[part])
        at, there = find_keys(model.folder, f"triples-{s}", keys)
        counts[part[there]] = table_rows(model.folder, f"triple-counts-{s}", at[there], 8)[:, 0]
    return counts


def _scores(model: TrigramModel, column: pa.Array) -> list[np.ndarray]:
    """Tokens, known tokens, unigram score with one added, and model score of each row."""
    if not model.words:
        n = np.diff(_tokens(column)[1])
        return [n, np.zeros_like(n), np.zeros(len(n)), np.zeros(len(n))]
    distinct, token, bounds = _numbered(model, column)
    start, distinct = len(distinct), np.append(distinct, model.start)
    counts, tallies = _word_tallies(model, distinct)
    before = _before(token, bounds, start)
    base = np.log10((counts + 1) / (model.tokens + model.words + 1))[token]

    seen, after = tallies[:, 0], tallies[:, 4]
    low = np.maximum(seen - model.low_discounts[np.minimum(seen, 3)], 0) / model.pairs + model.low_share / (model.words + 1)
    share = np.where(after > 0, tallies[:, 1:4] @ model.discounts[1:] / np.maximum(after, 1), 1.0)

    # A pair of tokens is the context of the next one; two start tokens are that of a text's first.
    pairs, pair = np.unique(_pairs(np.append(before, start), np.append(token, start), 32), return_inverse=True)
    first, second = (distinct[x.astype(np.int64)] for x in (pairs >> np.uint64(32), pairs & np.uint64(2**32 - 1)))
    known = np.flatnonzero((first >= 0) & (second >= 0))
    found = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64), np.full(len(pairs), -1), np.zeros((len(pairs), 4), np.int64)
    for whole, part in zip(found, _pair_counts(model, first[known], second[known])):
        whole[known] = part
    c, shard, place, own = found
    pair, context = pair[:-1], _before(pair[:-1], bounds, pair[-1])
    high = np.maximum(c - model.discounts[np.minimum(c, 3)], 0)[pair] / np.maximum(after, 1)[before]
    middle = high + share[before] * low[token]

    total = np.maximum(own[:, 0], 1)
    rest = np.where(own[:, 0] > 0, own[:, 1:] @ model.top_discounts[1:] / total, 1.0)
    numbers = distinct[token]
    held, c = np.flatnonzero((place[context] >= 0) & (numbers >= 0)), np.zeros(len(numbers), np.int64)
    c[held] = _triple_counts(model, shard[context[held]], place[context[held]], numbers[held])
    score = np.log10(np.maximum(c - model.top_discounts[np.minimum(c, 3)], 0) / total[context] + rest[context] * middle)
    rows = bounds[:-1]
    return [np.diff(bounds), np.add.reduceat((numbers >= 0).astype(np.int64), rows), np.add.reduceat(base, rows), np.add.reduceat(score, rows)]


def score_texts(docs: DataFrame, model: TrigramModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text: one row for each input row.

    Columns: the key, ``n_tokens``, ``n_known`` (tokens of the vocabulary),
    ``base_score`` (log10 probability under single words with one added to each
    count), ``score`` (under the model) and ``perplexity``.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()

    def score(batches):
        for b in batches:
            for c in chunks(b):
                n, known, base, own = _scores(model, c.column("text"))
                columns = [pa.array(x) for x in (n, known, base, own, 10 ** (-own / n))]
                yield pa.RecordBatch.from_arrays([c.column("key"), *columns], names=["key", "n_tokens", "n_known", "base_score", "score", "perplexity"])

    schema = f"key {kind}, n_tokens long, n_known long, base_score double, score double, perplexity double"
    return source.mapInArrow(score, schema).withColumnRenamed("key", key)
