import os

import pytest

LONG = "lorem ipsum dolor " * 30_000


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: nulls in every column, empty, blank and very long texts, repeated rows, extra columns."""
    base = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(1, base, "en", "a"), (1, base, "en", "a"), (2, base.upper(), "en", "b"), (3, None, "en", "a"),
            (4, "", None, "a"), (5, " \t\n ", "en", None), (6, LONG, "en", "b"), (None, base + " more", None, None),
            (7, "a", "en", "a"), (8, "12 34 !?", "en", "b"), (9, "é\nüß 漢字", "de", "a")]
    extra = [(*r, "x", 1.5, 7, True) for r in rows]
    return spark.createDataFrame(extra, "doc_id long, text string, lang string, source string, "
                                        "kept string, score double, size long, start boolean")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
