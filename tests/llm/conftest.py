"""Small document tables for the corpus operators, odd rows included."""

from __future__ import annotations

import random

import pytest

WORDS = "the of and to in is that it for on as with be by are this river stone lamp green walk under seven cloud paper".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ".", ","]) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Plain, repeated, slightly changed, empty, null, odd and very long texts, made up for the tests."""
    rng = random.Random(5)
    plain = [sentence(rng, rng.randint(1, 120)) for _ in range(60)]
    changed = [t.replace("river", "lake", 1) + " end" for t in plain[:20]]
    odd = ["", " \t\r\n ", None, "a", "É  ü   x 😀", "x" * 5000, sentence(rng, 20_000)]
    return plain + plain[:10] + changed + odd


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "en", "x", 0) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, source string, lang string, key string, id int"
    return spark.createDataFrame(rows, schema).repartition(5)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
