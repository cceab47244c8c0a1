import os

import pytest

# Texts are made up for these tests.  The table also has columns that are named like those
# the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, size long, part int, count long, list long, removed_lines int, lang_pred string"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table of (id, text) or (id, text, source, lang) rows."""

    def make(rows):
        full = [(r[0], r[1], r[3] if len(r) > 3 else "en", r[2] if len(r) > 2 else "a", None, 1, 2, 3, 4, 5, 6, "x") for r in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls, empty and blank texts, repeated rows and ids, ties, and a very long text."""
    long_text = " ".join(f"word{i}" for i in range(60_000))
    return [
        (1, "the same words in the same order"), (2, "the same words in the same order"), (2, "the same words in the same order"),
        (3, None), (4, ""), (5, " \t\n"), (None, "a text without an id"), (6, long_text), (7, "é", None, None), (8, "x", None, "de"), (9, "12345 !!"),
    ]


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
