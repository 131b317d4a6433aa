"""Phrases of two and three words that stand together more often than their parts suggest.

Texts are split at stops and line breaks into pieces, and pieces at spaces and
tabs into words, A-Z in lower case. Each language is counted by itself.

1. Words are counted, and those with ``least`` occurrences numbered.
2. Only phrases whose beginning and end are frequent can be frequent. Tasks walk
   their texts through the tries of the phrases found so far, from all positions
   at once, and propose each phrase that is one word longer and has both parts.
   What is proposed ``least`` times becomes the tries' next level.
3. A last pass walks all positions through the finished tries, level by level,
   counts the slots that phrases end in, and sums the counts of all tasks.

Proposals need not be counted beyond ``least``, so tasks send on small numbers.
Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.llm.components import stored
from barforge.llm.keycounts import FLUSH, SHARD_ROW, counted, merged, packed
from barforge.llm.sharedfiles import mapped, mounted_folder, save
from barforge.llm.wordhash import chunks, mix, spans_hashed, text_buffer
from barforge.llm.wordtries import WordTries

STOPS = b".,;:!?\n\x0b\f\r"
GAPS = b" \t"
LONGEST = 3


@cache
def _bytes() -> tuple[np.ndarray, np.ndarray]:
    """Each byte in lower case, and whether it belongs to a word (0), is a gap (1) or a stop (2)."""
    kinds = np.zeros(256, np.uint8)
    kinds[list(GAPS)], kinds[list(STOPS)] = 1, 2
    return np.frombuffer(bytes(range(256)).lower(), np.uint8), kinds


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the texts, where words start and end, their rows, and whether the next word follows in the same piece."""
    data, offsets = text_buffer(column)
    lower, kinds = _bytes()
    data, kind = lower[data], kinds[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = kind == 0
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    rows = np.searchsorted(offsets, starts, side="right") - 1
    piece = np.cumsum(kind == 2)[starts]
    follows = np.zeros(len(starts), bool)
    follows[:-1] = (rows[1:] == rows[:-1]) & (piece[1:] == piece[:-1])
    return data, starts, ends, rows, follows


def _keys(batch: pa.RecordBatch, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hash of each word and its language."""
    langs, at = text_buffer(batch.column("lang"))
    return mix(spans_hashed(data, starts, ends) + mix(spans_hashed(langs, at[:-1], at[1:]) + np.uint64(1))[rows])


def _count_words(docs: DataFrame) -> DataFrame:
    def count(batches):
        for b in batches:
            for c in chunks(b):
                data, starts, ends, rows, _ = _words(c.column("text"))
                keys, at, n = np.unique(_keys(c, data, starts, ends, rows), return_index=True, return_counts=True)
                text = data.tobytes()
                words = [text[i:j].decode() for i, j in zip(starts[at].tolist(), ends[at].tolist())]
                columns = [c.column("lang").take(pa.array(rows[at])), pa.array(words, pa.string()), pa.array(keys.view(np.int64)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "key", "n"])

    counts = docs.mapInArrow(count, "lang string, word string, key long, n long")
    return stored(counts.groupBy("lang", "word", "key").agg(F.sum("n").alias("n")), "word-counts")


class _Vocabulary:
    """Numbers of frequent words, by their hashes: shards of the hash range as sorted arrays in the shared folder."""

    def __init__(self, folder: str, shards: int):
        self.folder, self.shards, self.first = folder, shards, np.zeros(shards + 1, np.int64)

    def number(self, words: DataFrame) -> DataFrame:
        """Add the column ``number`` to words with their hash in ``key``."""

        def store(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("key", ignore_index=True)
            save(self.folder, f"words-{rows['shard'].iloc[0]}", rows["key"].to_numpy())
            return rows.assign(number=rows.index)

        shard = F.pmod("key", F.lit(self.shards)).cast("int").alias("shard")
        kept = words.select("lang", "word", "key", "n", shard).groupBy("shard").applyInPandas(store, "lang string, word string, key long, n long, shard int, number long")
        kept = stored(kept, "words")
        for r in kept.groupBy("shard").count().collect():  # one row for each shard
            self.first[r["shard"] + 1] = r["count"]
        self.first = np.cumsum(self.first)
        first = F.element_at(F.lit(self.first.tolist()), F.col("shard") + 1)
        return kept.select("lang", "word", "n", (first + F.col("number")).alias("number"))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of words, -1 for those that are not frequent."""
        keys, place = np.unique(keys.view(np.int64), return_inverse=True)
        shard, out = keys % self.shards, np.full(len(keys), -1, np.int64)
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(self.shards + 1))
        for s in np.flatnonzero(np.diff(cuts) * np.diff(self.first)):
            own, known = order[cuts[s] : cuts[s + 1]], mapped(self.folder, f"words-{s}")
            at = np.minimum(np.searchsorted(known, keys[own]), len(known) - 1)
            out[own] = np.where(known[at] == keys[own], at + self.first[s], -1)
        return out[place]


def _longer_phrases(docs: DataFrame, vocabulary: _Vocabulary, tries: WordTries, least: int, level: int) -> DataFrame:
    """Grow the tries by all phrases of ``level`` words that may be frequent, and return these.

    ``phrase`` names the slot that a phrase ends in, ``head`` that of its other words, ``last`` is its last word.
    """
    n = tries.tries

    def propose(batches):
        def parts():
            for b in batches:
                for c in chunks(b):
                    *words, follows = _words(c.column("text"))
                    numbers = vocabulary.find(_keys(c, *words))
                    known = tries.walk(numbers, follows, level - 1)[-1]
                    at = np.flatnonzero(follows & (known >= 0))
                    at = at[known[at + 1] >= 0]
                    yield ((known[at] * n + numbers[at] % n) << 32 | numbers[at + level - 1]).astype(np.uint64)

        # Spread evenly: phrases that start with one very common word meet only once the rare ones are gone.
        yield from counted(parts(), lambda keys: (mix(keys) % np.uint64(n)).astype(np.int64), least)

    def keep(rows: pd.DataFrame) -> pd.DataFrame:
        keys, counts = merged(rows)
        keys, counts = keys[counts >= least], counts[counts >= least]
        return packed(keys, counts, (keys >> np.uint64(32)).astype(np.int64) % n).to_pandas()

    def grow(rows: pd.DataFrame) -> pd.DataFrame:
        keys, trie = merged(rows)[0].astype(np.int64), int(rows["shard"].iloc[0])
        head, last = keys >> 32, keys & (2**32 - 1)
        ends = tries.grow(trie, level, head // n, last)
        return pd.DataFrame({"trie": trie, "phrase": ends * n + trie, "head": head, "last": last, "level": level})

    proposed = docs.mapInArrow(propose, SHARD_ROW).groupBy("shard").applyInPandas(keep, SHARD_ROW)
    found = stored(proposed.groupBy("shard").applyInPandas(grow, "trie int, phrase long, head long, last long, level int"), "phrases")
    for r in found.select("trie").distinct().collect():  # one row for each trie
        tries.levels[r.trie] = level
    return found


def _count_phrases(docs: DataFrame, vocabulary: _Vocabulary, tries: WordTries) -> DataFrame:
    """Number of occurrences ``a`` of each ``phrase`` of the tries."""
    n = tries.tries

    def count(batches):
        waiting, size = [], 0

        def sums():
            ends = np.concatenate(waiting or [np.zeros(0, np.int64)])
            order = np.argsort(ends % n, kind="stable")
            cuts = np.searchsorted(ends[order] % n, np.arange(n + 1))
            found = [(trie, np.bincount(ends[order[cuts[trie] : cuts[trie + 1]]] // n)) for trie in np.flatnonzero(np.diff(cuts))]
            if found:
                phrases = np.concatenate([np.flatnonzero(counts) * n + trie for trie, counts in found]).astype(np.uint64)
                yield packed(phrases, np.concatenate([counts[counts > 0] for _, counts in found]), (mix(phrases) % np.uint64(n)).astype(np.int64))

        for b in batches:
            for c in chunks(b):
                *words, follows = _words(c.column("text"))
                numbers = vocabulary.find(_keys(c, *words))
                for slots in tries.walk(numbers, follows, LONGEST)[1:]:
                    at = np.flatnonzero(slots >= 0)
                    waiting.append(slots[at] * n + numbers[at] % n)
                    size += len(at)
                if size > FLUSH:
                    yield from sums()
                    waiting, size = [], 0
        yield from sums()

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        phrases, counts = merged(rows)
        return pd.DataFrame({"phrase": phrases.astype(np.int64), "a": counts})

    return docs.mapInArrow(count, SHARD_ROW).groupBy("shard").applyInPandas(add, "phrase long, a long")


def association(a: Column | str, left: Column | str, right: Column | str) -> Column:
    """``floor(1000000 * a * a / (left * right))`` in exact arithmetic, for counts below 10**15."""
    a, left, right = (F.col(x).cast("decimal(15,0)") if isinstance(x, str) else x.cast("decimal(15,0)") for x in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), left * right)


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 10, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase occurs ``a`` times, at least ``least``. Cut in two, its parts occur
    ``l`` and ``r`` times and its score is that of :func:`association`; the cut
    with the lowest score counts, of equal ones the first. A phrase within a
    longer one that occurs half as often or more is left out. ``n`` is the
    number of words of the language. Phrases are ordered by score, count and
    letters.

    A null text is empty, a null language ``und``. Repeated rows count as often as they occur; other columns are ignored.
    """
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("string").alias("text"))
    counts = _count_words(docs)
    folder = mounted_folder(spark, "phrases")
    vocabulary = _Vocabulary(folder, shards)
    words = vocabulary.number(counts.where(F.col("n") >= least))
    tries = WordTries(folder, shards, int(vocabulary.first[-1]))
    phrases = _longer_phrases(docs, vocabulary, tries, least, 2)
    phrases = phrases.union(_longer_phrases(docs, vocabulary, tries, least, 3))
    phrases = stored(phrases.join(_count_phrases(docs, vocabulary, tries), "phrase").where(F.col("a") >= least), "phrase-counts")

    def word(name: str, number: str) -> DataFrame:
        return words.select(F.col("number").alias(number), F.col("word").alias(f"text_{name}"), F.col("n").alias(f"n_{name}"))

    # A phrase of one word is named by the word's number.
    pairs = phrases.where("level = 2").select("phrase", F.col("head").alias("one"), F.col("last").alias("two"), "a")
    triples = phrases.where("level = 3").select("phrase", F.col("head"), F.col("last").alias("three"), "a")
    front = pairs.select(F.col("phrase").alias("head"), "one", "two", F.col("a").alias("a_front"))
    back = pairs.select(F.col("one").alias("two"), F.col("two").alias("three"), F.col("a").alias("a_back"))
    triples = stored(triples.join(front, "head").join(back, ["two", "three"]), "phrases-of-three")

    around = triples.select("one", "two", "a").union(triples.select("two", "three", "a")).groupBy("one", "two").agg(F.max("a").alias("around"))
    pairs = pairs.join(around, ["one", "two"], "left").where("around is null or 100 * around < 50 * a")
    first = words.select(F.col("number").alias("one"), "lang", F.col("word").alias("text_one"), F.col("n").alias("n_one"))
    pairs = pairs.join(first, "one").join(word("two", "two"), "two")
    pairs = pairs.select("lang", F.concat_ws(" ", "text_one", "text_two").alias("phrase"), "a", F.col("n_one").alias("l"), F.col("n_two").alias("r"))
    triples = triples.join(first, "one").join(word("two", "two"), "two").join(word("three", "three"), "three")
    later = association("a", "a_front", "n_three") < association("a", "n_one", "a_back")
    triples = triples.select(
        "lang",
        F.concat_ws(" ", "text_one", "text_two", "text_three").alias("phrase"),
        "a",
        F.when(later, F.col("a_front")).otherwise(F.col("n_one")).alias("l"),
        F.when(later, F.col("n_three")).otherwise(F.col("a_back")).alias("r"),
    )
    scored = pairs.union(triples).withColumn("score", association("a", "l", "r"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(counts.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
