"""Phrases and their tries against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from barforge.llm.phrases import association, collocations
from barforge.llm.wordtries import WordTries


def plain_collocations(rows, least, best):
    counts = defaultdict(Counter)
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\f\r]", lower):
            words = [w for w in re.split("[ \t]+", piece) if w]
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found, n = [], sum(c for p, c in f.items() if len(p) == 1)
        for p, a in f.items():
            if len(p) == 1 or a < least or any(len(q) == 3 and p in (q[:2], q[1:]) and 100 * c >= 50 * a for q, c in f.items() if c >= least and len(p) == 2):
                continue
            score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:best])]
    return out


def test_phrases_equal_plain_counts(spark, texts, no_docs):
    rng = random.Random(3)
    made = [" ".join(rng.choice(["New York", "new york city", "ça va", "the", "of the", "river,", "a\tb", "stone. Green", "é\xa0è", "x\x00y"]) for _ in range(60)) for _ in range(40)]
    rows = [(t, lang) for i, t in enumerate(texts + made) for lang in [(None, "en", "fr", "und", "é")[i % 5]]]
    table = spark.createDataFrame(rows, "text string, lang string").withColumns({"word": F.lit(1), "n": F.lit("clash")}).repartition(4)
    found = [tuple(r) for r in collocations(table, least=4, best=50).collect()]
    assert len(found) > 100 and sorted(found) == sorted(plain_collocations(rows, 4, 50))
    assert collocations(no_docs).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [(10**12 - 1, 10**12, 10**12 + 7), (3, 3, 3), (10, 123, 4567)]
    found = spark.createDataFrame(rows, "a long, l long, r long").select(association("a", "l", "r")).collect()
    assert [r[0] for r in found] == [1_000_000 * a * a // (l * r) for a, l, r in rows]


def test_tries_hold_exactly_their_phrases(tmp_path):
    rng = np.random.default_rng(4)
    words, n = 70_000, 3
    tries = WordTries(str(tmp_path), n, words)
    pairs = np.unique(np.concatenate((rng.integers(0, words, (20_000, 2)), np.stack([np.full(9_000, 7), np.arange(0, 63_000, 7)], 1))), axis=0)
    ends = {}
    for trie in range(n):
        own = pairs[pairs[:, 0] % n == trie]
        slots = tries.grow(trie, 2, own[:, 0] // n, own[:, 1])
        ends |= {(trie, int(s)): tuple(p) for s, p in zip(slots, own.tolist())}
        tries.levels[trie] = 2
    assert len(ends) == len(pairs)
    known, text = set(map(tuple, pairs.tolist())), rng.integers(-1, words, 40_000)
    text[: 2 * len(pairs)] = np.concatenate((pairs.ravel(), text))[: len(text)][: 2 * len(pairs)]
    follows = np.append(rng.random(len(text) - 1) < 0.9, False)
    slots = tries.walk(text, follows, 2)[1]
    for i in range(len(text) - 1):
        pair = (int(text[i]), int(text[i + 1]))
        assert (slots[i] >= 0) == bool(follows[i] and pair in known)
        assert slots[i] < 0 or ends[pair[0] % n, int(slots[i])] == pair
