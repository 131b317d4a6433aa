"""Exact top-k search by inner product, reading sorted lists only in order.

Each dimension has a list of all vectors in a block, ordered by that component.
A query reads each list from the end that suits the sign of its own component,
a stretch at a time, and never looks a vector up. What has been read of a
vector, with the best and the worst that may still come, bounds its score. Once
no vector but those in sight can reach the k-th lower bound, the others are
left, and the missing entries of those in sight complete their scores.

Queries and vectors meet block by block, so that no task holds more than one
block of each, and each block's best go through one small sort per query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries of a block.
BLOCK, QUERIES = 4096, 1024
#: Shares of the lists after which bounds are compared.
DEPTHS = (0.25, 0.5, 0.75, 1.0)


class SortedLists:
    """One list for each dimension, in ascending order of the component."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        order = np.argsort(vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(vectors, order, axis=0)
        self.rank = np.empty_like(order)
        np.put_along_axis(self.rank, order, np.arange(len(vectors))[:, None], axis=0)

    def read(self, queries: np.ndarray, start: int, end: int) -> np.ndarray:
        """What entries ``start`` to ``end`` of each list add to the score of each vector."""
        n = len(self.vectors)
        falling = np.where((self.rank >= n - end) & (self.rank < n - start), self.vectors, 0)
        rising = np.where((self.rank >= start) & (self.rank < end), self.vectors, 0)
        return falling @ np.maximum(queries, 0).T + rising @ np.minimum(queries, 0).T

    def rest(self, queries: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Least and most that lists add for each vector beyond their first ``end`` entries."""
        n = len(self.vectors)
        if end >= n:
            return np.zeros((n, len(queries))), np.zeros((n, len(queries)))
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        unread_up, unread_down = (self.rank < n - end).astype(float), (self.rank >= end).astype(float)
        most = unread_up @ (up * self.sorted[n - end - 1]).T + unread_down @ (down * self.sorted[end]).T
        least = unread_up @ (up * self.sorted[0]).T + unread_down @ (down * self.sorted[-1]).T
        return least, most


def best_in_block(lists: SortedLists, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """Query, vector and score of each query's k best other vectors; ties go to the smaller id.

    ``ids`` ascend.
    """
    n = len(ids)
    own = ids[:, None] == query_ids[None, :]
    score, done, out = np.zeros((n, len(queries))), 0, []
    active = np.arange(len(queries))
    for depth in DEPTHS:
        end = max(done, int(np.ceil(n * depth)))
        score += lists.read(queries[active], done, end)
        done = end
        least, most = lists.rest(queries[active], done)
        low, high = np.where(own[:, active], -np.inf, score + least), np.where(own[:, active], -np.inf, score + most)
        bar = np.partition(low, n - k, axis=0)[n - k] if n > k else np.full(len(active), -np.inf)
        in_sight = (high >= bar) & ~own[:, active]
        ready = (in_sight.sum(axis=0) <= 4 * k) | (done >= n)
        for c in np.flatnonzero(ready):
            left = np.flatnonzero(in_sight[:, c])
            final = lists.vectors[left] @ queries[active[c]]
            best = np.lexsort((ids[left], -final))[:k]
            out += [(query_ids[active[c]], ids[left[i]], final[i]) for i in best]
        active, score = active[~ready], score[:, ~ready]
        if not len(active):
            break
    return out


def _blocks(vectors: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Rows of at most about ``size`` vectors each, and their number."""
    count = max(1, -(-vectors.count() // size))

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        table = np.stack(rows["vector"].to_numpy()).astype(np.float64)
        return pd.DataFrame({name: [int(rows["block"].iloc[0])], f"{name}_ids": [rows["id"].to_numpy(np.int64).tobytes()], f"{name}_table": [table.tobytes()]})

    blocks = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
    return blocks.groupBy("block").applyInPandas(gather, f"{name} int, {name}_ids binary, {name}_table binary"), count


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k best vectors for each query by inner product: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Both tables have ``id`` (long) and ``vector`` (array of double, one length
    for all). A vector with the id of the query is no answer to it; ties go to
    the smaller id. Rows with a null id or vector, or with a component that is
    null or not finite, take no part. Of rows with the same id, the one with
    the greatest vector counts. Scores are exact where products of components
    are whole numbers below 2**53.
    """

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = df.select("id", F.col("vector").cast("array<double>").alias("vector")).where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite)
        return rows.groupBy("id").agg(F.max("vector").alias("vector"))

    candidates, _ = _blocks(usable(vectors), BLOCK, "candidate")
    asked, parts = _blocks(usable(queries), QUERIES, "query")
    # Each block of vectors goes to every block of queries.
    pairs = candidates.withColumn("query", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).join(asked, "query").repartition("candidate", "query")

    def search(frames):
        for frame in frames:
            for r in frame.itertuples():
                ids, query_ids = np.frombuffer(r.candidate_ids, np.int64), np.frombuffer(r.query_ids, np.int64)
                lists = SortedLists(np.frombuffer(r.candidate_table).reshape(len(ids), -1))
                table = np.frombuffer(r.query_table).reshape(len(query_ids), -1)
                for i in range(0, len(query_ids), 128):
                    found = best_in_block(lists, ids, table[i : i + 128], query_ids[i : i + 128], k)
                    yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    found = pairs.mapInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
