"""Exact copies of texts, found through an extendible-hash index in the shared folder.

Each text has a 64-bit hash, whose leading bits name a place in the directory.
A bucket starts with the whole hash range; while it holds more than ``capacity``
keys the directory doubles and the bucket splits, so crowded ranges get deeper
buckets. One task owns a bucket and writes its keys in order, different texts
with the same hash as a chain. Wherever a hash stands for several rows their
whole texts are compared, byte for byte.

Copies are counted where they are read, so a text that fills a third of the
table moves once for each task, not once for each row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.llm.components import BROADCAST_ROWS, join_groups, stored
from barforge.session import fresh_path

#: Keys that a bucket holds before it splits.
CAPACITY = 50_000
#: Most doublings of the directory; a bucket of this depth takes any number of keys.
DEPTH = 16


def _directory(entries: DataFrame, capacity: int) -> DataFrame:
    """For each of the 65,536 places of the directory that is in use, the ``bucket`` it points to.

    A bucket has the number 1 followed by the bits that its keys begin with.
    """
    places = stored(entries.groupBy(_place()).agg(F.count("*").alias("keys")), "directory-places")
    doublings = F.explode(F.sequence(F.lit(0), F.lit(DEPTH))).alias("depth")
    bucket = F.expr(f"(1 << depth) | shiftright(place, {DEPTH} - depth)").alias("bucket")
    levels = places.select("place", "keys", doublings).select("place", "keys", "depth", bucket)
    fitting = levels.groupBy("depth", "bucket").agg(F.sum("keys").alias("keys")).where((F.col("keys") <= capacity) | (F.col("depth") == DEPTH))
    return levels.join(fitting.select("bucket"), "bucket").groupBy("place").agg(F.min("bucket").alias("bucket"))


def _place() -> Column:
    return F.shiftrightunsigned("hash", 64 - DEPTH).cast("int").alias("place")


def build_index(rows: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Index of the texts behind ``rows`` (``row``, ``id``, ``hash`` and ``digest``), stored by bucket.

    One entry for each text: ``hash``, ``digest``, the number of rows ``size``,
    the greatest id ``keep_id`` and a row that has it, ``keep_row``.
    """
    last = F.coalesce(F.max_by("row", "id"), F.max("row"))
    entries = stored(
        rows.groupBy("hash", "digest").agg(F.count("*").alias("size"), F.max("id").alias("keep_id"), last.alias("keep_row")), "text-keys"
    )
    owned = entries.withColumn("place", _place()).join(F.broadcast(_directory(entries, capacity)), "place").drop("place")
    path = fresh_path(rows.sparkSession, "text-index")
    owned.repartition("bucket").sortWithinPartitions("bucket", "hash", "digest").write.partitionBy("bucket").parquet(path)
    return rows.sparkSession.read.schema(owned.schema).parquet(path)


def _compare_bytes(texts: DataFrame, index: DataFrame) -> None:
    """Raise ``ValueError`` unless each chain of the index has as many entries as there are texts with its hash."""
    chains = index.groupBy("hash").agg(F.count("*").alias("entries"), F.sum("size").alias("rows")).where("rows > 1")
    chains = stored(chains.select("hash", "entries"), "text-chains")
    if chains.count() <= BROADCAST_ROWS:  # beyond that all texts are compared, which costs more and finds the same
        texts = texts.join(F.broadcast(chains.select("hash")), "hash", "left_semi")
    found = texts.distinct().groupBy("hash").agg(F.count("*").alias("texts"))
    if not found.join(chains, "hash").where("texts != entries").isEmpty():
        raise ValueError("different texts share their hash and their digest")


def exact_copies(
    docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, hashed: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """One row for each input row: the key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when all their bytes are; null counts as empty. Of equal
    texts the row with the greatest key is kept, any one of them if rows repeat
    that key. Rows without a key are kept only if no copy has one. Other columns
    are ignored.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), hashed(content).alias("hash"), F.sha2(content, 256).alias("digest"))
    rows = stored(rows, "text-hashes")
    index = build_index(rows, capacity)
    _compare_bytes(docs.select(hashed(content).alias("hash"), content.alias("text")), index)
    found = join_groups(rows, index.drop("bucket"), ["hash", "digest"])
    return found.select(
        F.col("id").alias(key),
        "keep_id",
        F.col("size").alias("group_size"),
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
