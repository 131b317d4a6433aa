"""Stored key sets and number tables against plain arrays, and the room they take."""

from __future__ import annotations

import os

import numpy as np
import pytest

from barforge.llm.keyfiles import find_keys, packed_columns, save_keys, save_table, spread, table_rows, unpacked_columns
from barforge.llm.language_model import train_trigrams


@pytest.mark.parametrize("bits", [2, 9, 41, 64])
def test_keys_are_found(tmp_path, bits):
    rng = np.random.default_rng(bits)
    plain = np.unique(rng.integers(0, 2**bits - 1, 3000, np.uint64, endpoint=True))
    keys = np.sort(spread(plain, bits))
    assert len(np.unique(keys)) == len(plain) and int(keys[-1]) < 2**bits
    for known in (keys[::2], keys[:1], keys[-1:]):
        save_keys(str(tmp_path), f"keys-{len(known)}-{known[0]}", known, 2**bits)
        at, there = find_keys(str(tmp_path), f"keys-{len(known)}-{known[0]}", keys)
        assert (there == np.isin(keys, known)).all() and (known[at[there]] == keys[there]).all()
    assert not find_keys(str(tmp_path), "none", keys)[1].any()


def test_tables_keep_great_numbers(tmp_path):
    table = np.array([[0, 1], [14, 15], [15, 0], [2**40, 3], [7, 7]])
    save_table(str(tmp_path), "table", table, 4)
    assert (table_rows(str(tmp_path), "table", np.array([4, 3, 1, 0, 2, 3]), 4) == table[[4, 3, 1, 0, 2, 3]]).all()


def test_columns_come_back_by_shard():
    first, second = np.array([0, 5, 5, 2**32 - 1]), np.array([9, 2**31, 0, 1])
    rows = packed_columns(np.array([300, 2, 300, 2]), first, second).to_pylist()
    assert [r["shard"] for r in rows] == [2, 300]
    assert unpacked_columns([r["data"] for r in rows], 2).tolist() == [[5, 2**32 - 1, 0, 5], [2**31, 1, 9, 0]]


def test_model_takes_few_bytes_for_each_triple(spark):
    """Made-up words in random order, so that hardly any triple repeats."""
    rng = np.random.default_rng(1)
    rows = [(" ".join(f"w{x}" for x in rng.integers(0, 5000, 2000)),) for _ in range(100)]
    model = train_trigrams(spark.createDataFrame(rows, "text string"), shards=2)
    size = sum(os.path.getsize(f"{model.folder}/{name}") for name in os.listdir(model.folder))
    assert size < 16 * model.tokens
