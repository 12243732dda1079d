"""Rows with every oddity that the corpus operators promise to handle."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls everywhere, empty, blank and very long texts, repeated rows, clashing names."""
    long_text = "\n".join(f"line {i} of a very long text about number {i * i}" for i in range(20_000))
    rows = [
        (1, "the same words in two rows\nand a second line\nand a third", "en"),
        (1, "the same words in two rows\nand a second line\nand a third", "en"),
        (2, None, None), (3, "", "en"), (4, " \n\t ", "de"), (5, long_text, "en"),
        (None, "a text without an id", "en"), (6, "one", None), (None, None, None),
        (7, "the same words in two rows\nand a second line\nand a third", "fr"), (8, "é ß 日本 \u0000 x", "de"),
    ]
    # Names that the operators use inside.
    return spark.createDataFrame(
        [(i, t, lang, "x", 7, None, "y") for i, t, lang in rows],
        "doc_id long, text string, lang string, blob string, component_id int, row string, words string")
