"""Small rows that every corpus operator must take: all of them made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, mark string, size int"


@pytest.fixture(scope="session")
def sentence():
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 8))) for _ in range(400)]
    return lambda n: " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark, sentence):
    """Nulls, empty and long texts, repeated rows and columns whose names operators use themselves."""
    text, more = sentence(120), ("en", "s", 1, "x", "y", 3)
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, text), (5, text.upper()), (6, text + " end"), (7, sentence(30_000)),
            (8, "é漢 <|endoftext|> ½ ▁ |"), (8, "é漢 <|endoftext|> ½ ▁ |"), (None, text), (9, sentence(3))]
    return spark.createDataFrame([(i, t, *(more if i != 4 else [None] * 6)) for i, t in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
