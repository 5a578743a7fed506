"""Small tables that the tests of the corpus operators build; all texts are made up."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def prose():
    """A function that makes up a text of so many words; equal seeds give equal texts."""

    def make(seed: int, words: int) -> str:
        draw = random.Random(seed)
        return " ".join("".join(draw.choice("abcdeinorst") for _ in range(draw.randint(2, 7))) for _ in range(words))

    return make


@pytest.fixture(scope="session")
def odd_documents(spark, prose):
    """Documents with nulls, empty, blank, very long and repeated texts, repeated and null ids, and clashing column names."""
    long = prose(1, 9000)
    rows = [
        (1, prose(2, 80), 0.5, "x"), (2, prose(2, 80), 0.1, "y"), (2, prose(2, 80), 0.1, "y"), (3, None, None, None),
        (4, "", 1.0, "x"), (5, " \n\t ", None, "x"), (6, long, 0.2, "z"), (7, long + " end", 0.3, "z"),
        (None, prose(3, 60), 0.4, None), (None, prose(3, 60), 0.4, None), (8, "é ü\nword  two   three \n", 0.0, "x"), (9, "one", None, "x"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, score double, row string")
