"""Small documents for the operators on language-model data. All texts, credentials and labels are made up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, score string"


@pytest.fixture(scope="session")
def words():
    """A function that makes up a text of so many words from a seed."""

    def make(count: int, seed: int, letters: str = "abcdefgh") -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(count))

    return make


@pytest.fixture(scope="session")
def docs(spark):
    """A function that makes a table of documents from (doc_id, text) rows, with a column that clashes with results."""

    def make(rows, lang="en"):
        return spark.createDataFrame([(i, text, lang, None, "own") for i, text in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_rows(words):
    """Null, empty, blank, one-word, very long and repeated texts."""
    long = words(60_000, 5)
    return [(1, None), (2, ""), (3, " \t\n"), (4, "word"), (5, "word"), (6, long), (7, long), (8, "é" * 10), (9, "x" * 2_000_000), (10, "a b"), (10, "a b")]
