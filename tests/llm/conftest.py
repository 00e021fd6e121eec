import random

import pytest


def words(seed, count):
    """Made-up prose of short words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(count))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls in every column, empty and long texts, copies, repeated rows, and
    columns named like those that the operators add."""
    text, long = words(1, 80), words(2, 30_000)
    rows = [
        (1, text, "en", "a"), (2, text, "en", "a"), (3, text + " more", "en", "b"), (3, text + " more", "en", "b"), (4, None, "en", "a"),
        (5, "", None, None), (6, long, "fr", "b"), (None, words(3, 50), "fr", None), (8, " \n\t ", "fr", "c"), (9, "123 !!", None, "c"),
        (None, None, None, None),
    ]
    return spark.createDataFrame(
        [(*r, 0, "x", 1.5, True, "y", 7, "z") for r in rows],
        "doc_id long, text string, lang string, source string, n_chars long, row string, score double, kept boolean, key string, size long, part string",
    )
