from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, word string, hash long, row long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from (doc_id, text, lang, source) rows, with extra columns that jobs use as names themselves."""

    def build(rows: list[tuple]):
        full = [(*row, *([None] * (4 - len(row))), 7, "extra", 7, 7) for row in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return build


ODD_TEXTS = [None, "", " \t\n", "ok", "Ünïcode word \U0001f600", "a\x00b <|endoftext|>", "word " * 30_000, "x" * 200_000]
"""Made up for the tests: missing, empty, blank, one word, beyond ASCII, control characters, very long."""


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """One document for each odd text, each delivered twice, and one without an id."""
    rows = [(i, text, "en", "host") for i, text in enumerate(ODD_TEXTS)]
    return [*rows, *rows, (None, "no id here at all", None, None)]
