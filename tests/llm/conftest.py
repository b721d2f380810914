"""Rows that the operator tests share: odd texts, repeated rows and clashing columns."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, row long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build documents from texts or (doc_id, text) pairs; two columns have names that operators use themselves."""
    def make(texts):
        pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "own", 1) for i, t in pairs], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, white space, one word, one very long word, a long text, and characters beyond the usual."""
    long_text = " ".join(f"word{i % 997}" for i in range(30_000))
    return [None, "", " \n\t", "one", "x" * 50_000, long_text, long_text, "naïve 🙂 café ß", "漢字" * 300, "a\nb\na\nb"]


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
