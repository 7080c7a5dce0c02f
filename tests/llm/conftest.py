"""Helpers for tests on small hand-made texts.  All texts here are invented for the tests."""

from __future__ import annotations

import os

import pytest

# Spark's Python workers import the library from the same place as the tests.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])


@pytest.fixture
def documents(spark):
    """Makes a table of (doc_id, text) rows with extra columns whose names clash with those of results."""

    def make(rows):
        rows = [(i, t, "x", "y", 1) for i, t in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, id string, keep_id string, n_tokens int")

    return make


@pytest.fixture(scope="session")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


ODD_TEXTS = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "one"), (5, "one"), (None, "one two three"), (7, "ß É 漢字 🙂 <|endoftext|>"), (8, "word " * 30_000)]
