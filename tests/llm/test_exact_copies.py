"""The index of exact copies against a dictionary of texts."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from barforge.llm.exact_copies import build_index, exact_copies


def weak(text):
    """Gives many texts the same hash, so that chains grow long."""
    return F.shiftleft(F.char_length(text).cast("long"), 50)


@pytest.mark.parametrize("hashed", [F.xxhash64, weak])
def test_copies_equal_a_dictionary(spark, texts, hashed):
    odd = ["x" * 300_000, "x" * 299_999 + "y", "Same", "same", "same ", "same"]
    rows = dict(enumerate(texts + odd))
    groups = defaultdict(list)
    for i, t in rows.items():
        groups[t or ""].append(i)
    table = spark.createDataFrame(list(rows.items()), "doc_id long, text string").withColumns({"size": F.lit(1), "hash": F.lit("clash")})
    found = exact_copies(table.repartition(5), capacity=10, hashed=hashed).collect()
    assert len(found) == len(rows)
    for r in found:
        text = rows[r.doc_id] or ""
        own = groups[text]
        assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.doc_id == max(own))
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_one_row_stays_where_ids_are_missing_or_repeated(spark, no_docs):
    rows = [(None, "a"), (2, "a"), (2, "a"), (1, "a"), (None, "b"), (None, "b"), (None, None), (5, "")]
    found = exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((r.group_size, r.doc_id or 0) for r in found if r.kept)
    assert len(found) == len(rows) and kept == [(2, 0), (2, 5), (4, 2)]
    assert exact_copies(no_docs).count() == 0


def test_overfull_buckets_split(spark):
    # 300 keys start with the same four bits, 20 with others.
    rows = spark.range(320).selectExpr("id row", "id", "if(id < 300, id << 40, (id - 310) << 60) hash", "cast(id as string) digest")
    index = build_index(rows, capacity=30)
    sizes = {r.bucket: r["count"] for r in index.groupBy("bucket").count().collect()}
    assert sum(sizes.values()) == 320
    depths = {b.bit_length() - 1 for b in sizes}
    assert max(depths) == 16 and min(depths) <= 4
    assert all(n <= 30 for b, n in sizes.items() if b.bit_length() - 1 < 16)
