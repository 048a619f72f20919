"""Small made-up documents with the odd cases every operator must take."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash string, node long, text_sha256 string"


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table from (doc_id, text[, lang]) tuples, with extra columns whose names operators use inside."""

    def make(rows, partitions: int = 3):
        full = [(r[0], r[1], r[2] if len(r) > 2 else "en", "s", None, "x", 1, "y") for r in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(partitions)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    long_text = "many words without an end, " * 60_000
    rows = [(1, None), (2, ""), (3, "   \n"), (4, "one"), (5, "one"), (5, "one"), (6, "¡Olé! 日本語 😀"), (7, long_text), (None, "no id"), (8, "x" * 300_000), (9, "a b\tc  d e <|endoftext|> f")]
    return make_docs(rows)
