"""Small tables of documents.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

WORDS = "the of river stone and walk to garden light in morning was house tree with bird".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def odd_texts() -> list:
    """Null, empty and blank texts, odd spaces, symbols, repeated rows and a long text."""
    rng = random.Random(3)
    long = sentence(rng, 9_000)
    return [None, "", " ", "\n\t ", "one", "a b", " lead", "trail ", "two  spaces   three",
            "line\none\r\nline\none\n", "É à ß 日本語 текст", "x" * 3_000, long, long, long + " end",
            "same words here now again", "Same  WORDS here now again", "same words here now again",
            "<|endoftext|> it's 12,5 % !!", "a a a a a a a a", "\u3000wide\u00a0space",
            *[sentence(rng, n) for n in (3, 5, 40, 60, 200)]]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with a null and a repeated id, and columns whose names clash."""
    rows = [(i, t, "s", 0, "d", i, 1.0, "b") for i, t in enumerate(odd_texts)]
    rows += [(None, "without an id", None, 0, "d", 0, 1.0, "b"), (5, "id again", None, 0, "d", 0, 1.0, "b")]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, n int, digest string, start long, "
              "rate double, bucket string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("doc_id < 0")
