"""Small tables for the text jobs, made up for the tests."""

from __future__ import annotations

import os

import pytest

#: Texts that jobs must take without failing: null, empty, white space, repeated, very long, beyond ASCII.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "One two",
    "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron",
    "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron",
    "x" * 70_000,
    "again " * 30_000,
    "Straße   ÄÖ 漢字 \U0001f600 naïve café",
]


@pytest.fixture
def table_dir(spark, tmp_path):
    """A function that writes tables, given as name=(rows, schema), and returns their folder."""

    def write(**tables):
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


@pytest.fixture
def odd_documents():
    """Rows of documents with odd texts, one without an id, and their schema."""
    rows = [(i, text, "en", "made-up") for i, text in enumerate(ODD_TEXTS)]
    return [*rows, (None, "a text without an id", None, None)], "doc_id bigint, text string, lang string, source string"


@pytest.fixture(scope="session")
def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
