"""Language model, fingerprints, encoding and toxicity against plain computations."""

from __future__ import annotations

import hashlib
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barforge.llm.bpe import decode_ids, encode_texts, ids_digest
from barforge.llm.fingerprints import PrefixHashes, add_fingerprints, common_extension, fingerprint, fingerprint_texts, likeness
from barforge.llm.language_model import score_texts, train_trigrams
from barforge.llm.toxicity import toxicity, train_toxicity


def tokens(text):
    return (text or "").encode().lower().split() + ["end"]


def plain_model(train):
    """Interpolated modified Kneser-Ney probabilities from dictionaries."""
    triples, words = Counter(), Counter()
    for t in train:
        own = ["start", "start", *tokens(t)]
        words.update(own[2:])
        triples.update(zip(own, own[1:], own[2:]))
    pairs = Counter((u, w) for _, u, w in triples)
    seen = Counter((w,) for _, w in pairs)

    def discounts(counts):
        n = [sum(c == i for c in counts) for i in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        d = [1 - 2 * y * n[1] / n[0], *(i + 1 - (i + 2) * y * n[i + 1] / n[i] if n[i] else 0.0 for i in (1, 2))]
        return [0.0, *(min(max(x, 0), i + 1) for i, x in enumerate(d))]

    levels = []
    for counts in (seen, pairs, triples):
        cut, total, given_up = discounts(counts.values()), Counter(), defaultdict(float)
        for key, c in counts.items():
            total[key[:-1]] += c
            given_up[key[:-1]] += cut[min(c, 3)]
        levels.append((counts, cut, total, given_up))

    def probability(t, u, w):
        p = 1 / (len(words) + 1)
        for (counts, cut, total, given_up), context in zip(levels, ((), (u,), (t, u))):
            if total[context]:
                c = counts[*context, w]
                p = max(c - cut[min(c, 3)], 0) / total[context] + given_up[context] / total[context] * p
        return p

    return probability, words


def test_scores_equal_a_plain_model(docs, texts):
    model = train_trigrams(docs.where("doc_id % 3 > 0"), shards=3)
    probability, words = plain_model([t for i, t in enumerate(texts) if i % 3])
    vocabulary = [*words, "never seen"]
    for context in (("start", "start"), ("start", b"the"), (b"of", b"the"), (b"never seen", b"the"), (b"the", b"never seen")):
        assert sum(probability(*context, w) for w in vocabulary) == pytest.approx(1)
    total = sum(words[w] for w in vocabulary)
    assert model.tokens == total
    rows = score_texts(docs, model).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens(texts[r.doc_id])
        assert r.n_tokens == len(own) and r.n_known == sum(words[w] > 0 for w in own)
        assert r.score == pytest.approx(sum(math.log10(probability(*x)) for x in zip(["start", "start", *own], ["start", *own], own)))
        assert r.base_score == pytest.approx(sum(math.log10((words[w] + 1) / (total + len(vocabulary))) for w in own))


def test_scores_without_training_text(docs, no_docs):
    model = train_trigrams(no_docs)
    assert {r.score for r in score_texts(docs, model).collect()} == {0.0}
    assert score_texts(no_docs, model).count() == 0


def test_prefix_hashes_find_equal_spans():
    a, b = "the green river walks under stones", "a green river walks by"
    x, y = PrefixHashes(a), PrefixHashes(b)
    assert x.span(4, 15) == y.span(2, 13) and x.span(4, 15) != y.span(3, 14)
    assert common_extension(x, y, 4, 2) == len("green river walks ")
    assert common_extension(x, y) == 0


def test_fingerprints_tell_likeness(docs, texts):
    rows = add_fingerprints(docs, {"text": "key"}).select("doc_id", "key").collect()
    marks = {r.doc_id: r.key for r in rows}
    for i, t in enumerate(texts):
        for j, u in enumerate(texts):
            assert (marks[i] == marks[j]) == ((t or "") == (u or ""))
    long = "".join(chr(97 + i * i % 23) for i in range(4000))
    own, edited = fingerprint(PrefixHashes(long)), fingerprint(PrefixHashes(long[:1000] + "#" * 1000 + long[2000:]))
    assert 0.65 <= likeness(own, edited) <= 0.75
    assert likeness(own, fingerprint(PrefixHashes("?" * 300))) == 0
    assert likeness(own, fingerprint(PrefixHashes(""))) == 0


def test_encoding_equals_the_tokenizer(spark, docs, texts):
    more = ["x<|endoftext|>  y\n\n z", "it's we'll 12ab  \r\n", "a   b", "<|endoftext|>"]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame([(1000 + i, t) for i, t in enumerate(more)], "doc_id long, text string"))
    expected = dict(enumerate(texts)) | {1000 + i: t for i, t in enumerate(more)}
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        plain = Tokenizer.from_file(path)
        ids = docs.select("doc_id", encode_texts(F.col("text"), path).alias("ids"))
        for r in ids.select("doc_id", "ids", decode_ids(F.col("ids"), path).alias("text"), ids_digest(F.col("ids")).alias("digest")).collect():
            own = plain.encode(expected[r.doc_id] or "", add_special_tokens=False).ids
            assert r.ids == own
            assert r.text == plain.decode(own, skip_special_tokens=False)
            assert r.digest == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in own)).hexdigest()


def test_toxicity_of_texts_not_trained_on(spark, docs, texts):
    # Made up: "rotten" stands for an insult, and only some texts with it are known to be toxic.
    rows = [(i, f"{texts[i % 60]} rotten {texts[(i * 7) % 60]}" if i % 5 == 0 else texts[i % 60], True if i % 10 == 0 else None if i % 3 else False) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")
    model = train_toxicity(table.where("doc_id < 400"), table.where("doc_id < 400 and toxic is not null").select("doc_id", "toxic"))
    scored = table.where("doc_id >= 400").select("doc_id", toxicity(F.col("text"), model).alias("score")).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 5 == 0) for r in scored) >= 0.95 * len(scored)
    assert all(0 <= r.score < 0.5 for r in docs.select(toxicity(F.col("text"), model).alias("score")).collect())


def test_toxicity_without_toxic_texts(docs, no_docs):
    for table in (docs, no_docs):
        model = train_toxicity(table, table.select("doc_id", F.lit(None).cast("boolean").alias("toxic")))
        assert {r.score < 0.5 for r in docs.select(toxicity(F.col("text"), model).alias("score")).collect()} == {True}
    assert no_docs.select(toxicity(F.col("text"), model)).count() == 0


def test_fingerprints_without_their_texts(docs, no_docs):
    both = fingerprint_texts(docs.withColumn("again", F.col("text")), {"text": "mark", "again": "key"})
    assert set(both.columns) == {"doc_id", "source", "lang", "id", "mark", "key"}
    expected = {r.doc_id: r.mark for r in add_fingerprints(docs, {"text": "mark"}).collect()}
    assert {r.doc_id: r.mark for r in both.collect()} == expected == {r.doc_id: r.key for r in both.collect()}
    assert fingerprint_texts(no_docs, {"text": "mark"}).count() == 0
