"""Small documents that the tests make up, with the odd rows every operator must bear."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, digest string, rank int, component string"

LONG_TEXT = " ".join(f"word{i % 977}x{i}" for i in range(30_000))
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "Two words",
    "the quick brown fox jumps over the lazy dog by the river " * 8,
    "THE quick brown fox jumps over the lazy dog by the river " * 8,
    "日本語のテキスト 😀 café au  lait   <|endoftext|> ▁ \x00 \x1f end ",
    "x" * 50_000,
    LONG_TEXT,
    LONG_TEXT,
]


def documents(spark, texts, first_id=0):
    """Rows with ascending ids and extra columns named like the operators' own."""
    rows = [(first_id + i, t, "en", f"host{i % 3}", "own", i, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, with the last row given twice."""
    docs = documents(spark, ODD_TEXTS)
    return docs.unionByName(docs.where(f"doc_id = {len(ODD_TEXTS) - 1}")).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def piece_model(tokenizer_dir):
    return os.path.join(tokenizer_dir, "piece_bpe_32k.model")
