"""Connected components of a graph whose edges lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.session import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which survives lost executors."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")  # whole texts take much less room than by default
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """Store a table with a number for each row in ``row``, which holds where keys are missing or repeated."""
    return stored(df.withColumn("row", F.monotonically_increasing_id()), name)


def with_mark(rows: DataFrame, chosen: DataFrame, mark: str) -> DataFrame:
    """Add the column ``mark``: whether ``chosen`` has the number of this :func:`numbered` row.

    Each executor gets the chosen numbers as bits, 64 in a row, so that no text is moved.
    """
    block, bit = F.shiftright("row", 6).alias("_block"), F.col("row").bitwiseAND(63).cast("int").alias("_bit")
    bits = chosen.select(block, bit).groupBy("_block").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    found = rows.select("*", block, bit).join(F.broadcast(bits), "_block", "left")
    return found.withColumn(mark, F.coalesce(F.getbit("_bits", F.col("_bit")) == 1, F.lit(False))).drop("_block", "_bit", "_bits")


#: Most rows of a table that each executor gets whole.
BROADCAST_ROWS = 500_000


def join_stored(big: DataFrame, small: DataFrame, on: list[str]) -> DataFrame:
    """Inner join that moves no row of ``big`` while the stored table ``small`` has few narrow rows."""
    return big.join(F.broadcast(small) if small.count() <= BROADCAST_ROWS else small, on)


#: Groups with more than this part of all rows are large.
LARGE_PART = 1000


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of stored rows with one row for each group, whose ``size`` counts the group's rows.

    Fewer than a thousand groups can hold more than a thousandth of all rows
    each. They go to all tasks, so that no group is joined in one place.
    """
    large = F.col("size") * LARGE_PART > F.lit(rows.count())
    everywhere = F.broadcast(groups.where(large))
    others = rows.join(F.broadcast(groups.where(large).select(keys)), keys, "left_anti")
    return rows.join(everywhere, keys).unionByName(others.join(groups.where(~large), keys))


def connected_components(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (columns ``a`` and ``b``) the smallest node that it reaches.

    Returns ``node`` and ``component``. In turn, each node links its larger
    neighbours, then itself and its smaller ones, to the smallest node it
    knows; after a few rounds only stars are left. Edges with a null end and
    edges from a node to itself have no effect on others; no row is held per
    component in one place.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(edges.where("a != b").distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        edges = stored(small.union(least).distinct(), "edges")
