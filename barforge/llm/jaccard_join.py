"""Groups of documents whose word n-grams overlap, by an exact Jaccard join.

Each text becomes the set of its distinct shingles (runs of ``words`` words,
A-Z in lower case; a shorter text is one shingle). Two documents link when the
intersection of their sets has at least ``percent`` hundredths of the union, and
a group is what links connect. The join goes from cheap to exact:

1. Texts with the same words form one class, so copies are compared once.
2. Shingles have one common order, rare ones first. Two sets that link share one
   of their first ``n - ceil(n * percent / 100) + 1`` shingles, and two if both
   prefixes are one longer, and so on. Each document lengthens its prefix as far
   as the estimated cost of its candidates advises, and a pair must share as many
   more. Documents connected by such pairs form a cluster.
3. Within a cluster prefixes are chosen anew by what is common there, and pairs
   that share enough are compared in full. Large clusters are compared block by
   block in separate tasks, which send on the links that connect something new.

Rarity comes from a table of counts of fixed size, summed over all documents;
it orders shingles and cannot lose a link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.llm.components import connected_components, join_stored, numbered, stored, with_mark
from barforge.llm.wordhash import chunks, mix, word_hashes

#: Places in the table of counts by which shingles are ordered.
PLACES = 1 << 20
#: Parts in which tasks send their counts.
PARTS = 64
#: Documents of a cluster that are compared with each other, or with another block, in one step.
BLOCK = 1024
#: Text bytes hashed at once: few enough for the arrays in use to stay in a processor's cache.
CHUNK = 500_000
STEP = np.uint64(0xD6E8FEB86659FD93)
#: Cost of comparing two whole sets, in postings read.
VERIFY_COST = 8
#: A shingle that more documents have in their prefix connects them without counting pairs.
FEW = 32


def shingles(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes of all rows with where rows start, and the word hashes likewise."""
    hashes, bounds = word_hashes(column)
    sizes = np.diff(bounds)
    counts = np.where(sizes >= words, sizes - words + 1, np.minimum(sizes, 1))
    starts = np.concatenate(([0], np.cumsum(counts)))
    first = np.repeat(bounds[:-1] - starts[:-1], counts) + np.arange(starts[-1])
    runs = np.full(len(hashes), words, np.uint64)
    for i in range(words):
        runs *= STEP
        runs[: max(0, len(hashes) - i)] += hashes[i:]
    out = runs[first]
    short = np.flatnonzero((sizes > 0) & (sizes < words))
    at, left = bounds[:-1][short], sizes[short]
    own = left.astype(np.uint64)
    for i in range(words if len(short) else 0):
        own = own * STEP + np.where(left > i, hashes[np.minimum(at + i, len(hashes) - 1)], 0).astype(np.uint64)
    out[starts[:-1][short]] = own
    return mix(out), starts, hashes, bounds


def _rarity(docs: DataFrame, words: int) -> np.ndarray:
    """For each place of the table its count over all shingles, in 32,768 steps at most."""

    def count(batches):
        table, waiting = np.zeros(PLACES, np.int64), [np.zeros(0, np.int64)]
        for b in batches:
            for c in chunks(b, size=CHUNK):
                waiting.append((shingles(c.column("text"), words)[0] % np.uint64(PLACES)).astype(np.int64))
                if sum(map(len, waiting)) > PLACES:
                    table += np.bincount(np.concatenate(waiting), minlength=PLACES)
                    waiting = waiting[:1]
        table += np.bincount(np.concatenate(waiting), minlength=PLACES)
        rows = [x.tobytes() for x in np.split(table, PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(rows, pa.binary())], names=["part", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        table = sum(np.frombuffer(x, np.int64) for x in rows["counts"])
        return pd.DataFrame({"part": rows["part"].iloc[:1], "counts": [table.tobytes()]})

    counts = docs.select("text").mapInArrow(count, "part int, counts binary")
    rows = counts.groupBy("part").applyInPandas(add, "part int, counts binary").collect()  # 8 megabytes in all
    table = np.zeros((PARTS, PLACES // PARTS), np.int64)
    for r in rows:
        table[r.part] = np.frombuffer(r.counts, np.int64)
    # Most places have about the average count, where steps must be fine; the few above 16 times that are equally common.
    step = max(1, int(table.mean()) * 16 >> 15)
    return np.minimum(table.ravel() // step, 2**15 - 1).astype(np.uint16)


def _ordered(hashes: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Shingles as numbers that sort the rare ones first."""
    common = rarity[(hashes % np.uint64(PLACES)).astype(np.int64)].astype(np.int64)
    return common << 48 | (hashes >> np.uint64(16)).astype(np.int64)


def _needed(sizes, percent: int):
    """Fewest shingles that a set of this size shares with one that it links to."""
    return -(-sizes * percent // 100)


def _matches(read: np.ndarray, base: int, needed: int) -> int:
    """Shingles by which to lengthen a prefix of ``base``, so that finding and comparing candidates costs least.

    ``read`` has the postings up to each shingle. Each candidate takes up as
    many of them as a pair must share.
    """
    if not needed:
        return 0
    options = 1 << np.arange(needed.bit_length())
    return int(options[np.argmin(read[base + options - 1] * (1 + VERIFY_COST / options))])


def _sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """For each document its numbers of words and shingles, a digest of its words, its prefix and the column ``kept``."""
    rarity = docs.sparkSession.sparkContext.broadcast(_rarity(docs, words))
    kind, kept = (docs.schema[c].dataType.simpleString() for c in ("id", "kept"))

    def describe(batches):
        for b in batches:
            for c in chunks(b, size=CHUNK):
                found, starts, hashes, bounds = shingles(c.column("text"), words)
                found = _ordered(found, rarity.value)
                sizes, digests, prefixes, matches = [], [], [], []
                for i in range(c.num_rows):
                    own = np.unique(found[starts[i] : starts[i + 1]])
                    sizes.append(len(own))
                    digests.append(hashlib.blake2b(hashes[bounds[i] : bounds[i + 1]].tobytes(), digest_size=16).digest())
                    needed = _needed(len(own), percent)
                    matches.append(_matches(np.cumsum(own >> 48), len(own) - needed, needed))
                    prefixes.append(own[: len(own) - needed + matches[-1]])
                ends = np.concatenate(([0], np.cumsum([len(x) for x in prefixes])))
                flat = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(prefixes)))
                yield pa.RecordBatch.from_arrays(
                    [
                        c.column("id"),
                        c.column("kept"),
                        pa.array(np.diff(bounds), pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.array(matches, pa.int32()),
                        pa.array(digests, pa.binary()),
                        flat,
                    ],
                    names=["id", "kept", "words", "n", "matches", "content", "prefix"],
                )

    return docs.mapInArrow(describe, f"id {kind}, kept {kept}, words long, n long, matches int, content binary, prefix array<long>")


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of consecutive rows that are equal in ``keys``."""
    rest = None
    for b in batches:
        table = pa.Table.from_batches([b])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        if not table.num_rows:
            continue
        columns = [table.column(k).to_numpy() for k in keys]
        cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        for start, end in zip(np.concatenate(([0], cuts[:-1])), cuts):
            yield table.slice(start, end - start)
        rest = table.slice(cuts[-1] if len(cuts) else 0)
    if rest is not None and rest.num_rows:
        yield rest


class _Sets:
    """Shingle sets of a few documents, with prefixes as long as their candidates' cost advises."""

    def __init__(self, codes: np.ndarray, starts: np.ndarray, spread: np.ndarray, percent: int):
        """``codes`` sorts each set by rarity; ``spread`` has the number of sets with each code."""
        self.codes, self.starts, self.sizes = codes, starts, np.diff(starts)
        self.needed = _needed(self.sizes, percent)
        read = np.concatenate(([0], np.cumsum(spread[codes])))
        base, best = starts[:-1] + self.sizes - self.needed, np.full(len(self.sizes), np.inf)
        self.matches = np.ones(len(self.sizes), np.int64)
        more = 1
        while more <= self.needed.max(initial=0):
            postings = read[np.minimum(base + more, starts[1:])] - read[starts[:-1]]
            cost = np.where(more <= self.needed, postings + VERIFY_COST * postings / more, np.inf)
            self.matches = np.where(cost < best, more, self.matches)
            best, more = np.minimum(best, cost), more * 2
        ends = base + self.matches
        inside = np.arange(len(codes)) < np.repeat(ends, self.sizes)
        self.prefix, self.prefix_starts = codes[inside], np.concatenate(([0], np.cumsum(ends - starts[:-1])))


def _links(ids: np.ndarray, side: np.ndarray, found: np.ndarray, starts: np.ndarray, percent: int) -> list[tuple]:
    """Links between the two sides (or within the only one) that connect documents not connected yet."""
    sizes = np.diff(starts)
    row = np.repeat(np.arange(len(ids)), sizes)
    order = np.lexsort((found, row))
    row, found = row[order], found[order]
    new = np.concatenate(([True], (found[1:] != found[:-1]) | (row[1:] != row[:-1])))
    row, found = row[new], found[new]
    _, codes, spread = np.unique(found, return_inverse=True, return_counts=True)
    place = np.empty(len(spread), np.int64)
    place[np.argsort(spread, kind="stable")] = np.arange(len(spread))
    codes = place[codes]
    codes = codes[np.lexsort((codes, row))]
    sets = _Sets(codes, np.searchsorted(row, np.arange(len(ids) + 1)), np.sort(spread), percent)

    root = np.arange(len(ids))
    marked, out = np.zeros(len(spread), bool), []
    two_sides = side.any() and not side.all()
    for i in range(len(ids) - 1):
        other = side != side[i] if two_sides else np.ones(len(ids), bool)
        other[: i + 1] = False
        other &= (root != root[i]) & (100 * np.minimum(sets.sizes, sets.sizes[i]) >= percent * np.maximum(sets.sizes, sets.sizes[i]))
        if not other.any():
            continue
        own = sets.prefix[sets.prefix_starts[i] : sets.prefix_starts[i + 1]]
        marked[own] = True
        shared = np.add.reduceat(marked[sets.prefix], sets.prefix_starts[:-1], dtype=np.int64)
        marked[own] = False
        other &= shared >= np.minimum(sets.matches, sets.matches[i])
        if not other.any():
            continue
        own = sets.codes[sets.starts[i] : sets.starts[i + 1]]
        marked[own] = True
        candidates = np.flatnonzero(other)
        if len(candidates) > len(ids) // 8:
            both = np.add.reduceat(marked[sets.codes], sets.starts[:-1], dtype=np.int64)[candidates]
        else:
            both = np.array([np.count_nonzero(marked[sets.codes[sets.starts[j] : sets.starts[j + 1]]]) for j in candidates])
        for j in candidates[100 * both >= percent * (sets.sizes[i] + sets.sizes[candidates] - both)]:
            if root[j] != root[i]:
                out.append((ids[i], ids[j]))
                root[root == root[j]] = root[i]
        marked[own] = False
    return out


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Edges ``a`` and ``b`` that connect all documents that may link."""
    postings = sets.select("id", "n", "matches", F.explode("prefix").alias("shingle"))
    shared = stored(postings.groupBy("shingle").agg(F.count("*").alias("documents")).where("documents > 1"), "shared-shingles")
    postings = stored(postings.join(shared, "shingle"), "shared-postings")

    # Few documents have most shared shingles: each pair of them is counted.
    a, b = (postings.where(F.col("documents") <= FEW).select("shingle", *(F.col(c).alias(f"{c}_{x}") for c in ("id", "n", "matches"))) for x in "ab")
    alike = f"id_a > id_b and 100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)"
    pairs = a.join(b, "shingle").where(alike).groupBy("id_a", "id_b").agg(F.count("*").alias("shared"), F.min(F.least("matches_a", "matches_b")).alias("matches"))
    pairs = pairs.where("shared >= matches").select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))

    # Documents with a more common one meet at the first of about their size: sizes of sets that link are at most one step apart.
    step = F.floor(F.log("n") / float(np.log(100 / percent)) if percent < 100 else F.col("n"))
    common = postings.where(F.col("documents") > FEW).select("id", "shingle", F.explode(F.array(step, step + 1)).alias("size"))
    first = common.groupBy("shingle", "size").agg(F.min("id").alias("hub"))
    met = common.join(first, ["shingle", "size"]).where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    return pairs.union(met)


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80, keep: Sequence[str] = ()) -> DataFrame:
    """One row for each input row: the key, ``n_shingles``, ``component_id``, ``n_words`` and the columns named in ``keep``.

    ``component_id`` is the smallest key that links reach, the row's own
    included. Texts that are null or hold no word have no shingles and link with
    nothing. Rows with the same key count as one document. Rows without a key
    take no part in links and have no component. Other columns are ignored.
    """
    kept = F.struct(*keep) if keep else F.lit(0)
    source = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"), kept.alias("kept"))
    sets = numbered(_sets(source, words, percent), "shingle-sets")
    full = sets.where("n > 0 and id is not null")
    classes = full.groupBy("content").agg(F.min("id").alias("node"))
    own = stored(full.select("row", "id", "content").join(classes, "content").select("row", "id", "node"), "text-classes")

    copies = own.where("id != node")  # they need no candidates of their own
    near = _candidates(with_mark(full, copies, "copy").where("not copy"), percent)
    # Ids whose every text another id stands for need no comparison.
    leading = own.groupBy("id").agg(F.max(F.col("id") == F.col("node")).alias("leads")).where("leads")
    clusters = connected_components(near).join(leading.select(F.col("id").alias("node")), "node", "left_semi")
    clusters = stored(clusters, "clusters")

    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    mine = F.pmod(F.xxhash64("node"), "blocks")
    members = clusters.join(blocks, "component").select(F.col("node").alias("id"), "component", "blocks", mine.alias("mine"))
    members = stored(members, "cluster-blocks")
    pair = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.struct(F.least("mine", o).alias("i"), F.greatest("mine", o).alias("j"))))
    compared = (
        join_stored(source, members, ["id"])
        .select("id", "text", "component", "mine", pair.alias("p"))
        .select("id", "text", "component", "p.i", "p.j", (F.col("mine") == F.col("p.j")).alias("side"))
        .repartition("component", "i", "j")
        .sortWithinPartitions("component", "i", "j", "id")
    )
    kind = source.schema["id"].dataType.simpleString()

    def compare(batches):
        for group in _groups(batches, ["component", "i", "j"]):
            group = group.combine_chunks().to_batches()[0]
            parts, starts = [], [0]
            for c in chunks(group, size=CHUNK):
                found, at, *_ = shingles(c.column("text"), words)
                parts.append(found)
                starts.extend((at[1:] + starts[-1]).tolist())
            sizes = np.diff(starts)
            filled = np.flatnonzero(sizes)  # a repeated key may come with an empty text
            ids, side = group.column("id").to_numpy(zero_copy_only=False)[filled], group.column("side").to_numpy(zero_copy_only=False)[filled]
            links = _links(ids, side, np.concatenate(parts), np.concatenate(([0], np.cumsum(sizes[filled]))), percent) if len(filled) > 1 else []
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*links)], names=["a", "b"])

    links = compared.mapInArrow(compare, f"a {kind}, b {kind}")
    groups = connected_components(links.union(own.select("id", "node"))).withColumnRenamed("node", "id")
    component = F.when(F.col("n") > 0, F.coalesce("component", "id")).otherwise(F.col("id"))
    return sets.join(groups, "id", "left").select(
        F.col("id").alias(key),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.col("words").alias("n_words"),
        *(F.col("kept")[c].alias(c) for c in keep),
    )
