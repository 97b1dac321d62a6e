"""Small document tables for the corpus operators. All texts, secrets and licences in them are made up."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, id string"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from (doc_id, text) pairs, with extra columns whose names the operators use inside."""
    def make(rows):
        return spark.createDataFrame(
            [(i, t, "en", None if i is None else f"s{i % 3}", len(t or ""), "x", "y") for i, t in rows], COLUMNS)
    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Missing ids and texts, an empty text, repeated rows, one id with two texts, a very long text, odd characters."""
    pick = random.Random(5)
    long = " ".join(pick.choice(["alpha", "beta", "gamma", "delta", "it"]) for _ in range(30_000))
    return [(None, "a text without an id, long enough to be kept"), (None, None), (1, None), (2, ""), (3, " \n\t\n "),
            (4, "a shared line of text\nand one more"), (4, "a shared line of text\nand one more"), (5, "one id"),
            (5, "two texts"), (6, long), (7, "é▁ 𝟙 x\x00y ﬁ"), (8, "A SHARED LINE OF TEXT  \nunlike the rest"),
            (9, long), (-3, "a negative id\n\n\n"), (10, "aaaa" * 400)]
