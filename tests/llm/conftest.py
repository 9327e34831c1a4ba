"""Small tables for the document operators. All texts are made up for the tests."""

import pytest
from texts import prose


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, very long, equal and nearly equal texts, and a column whose name clashes."""
    base = prose(1, 120)
    texts = [None, "", "   \n ", "one", base, base, base.replace("river", "rover", 1), prose(2, 30_000),
             base.upper(), "Ünïcödé 你好 " + prose(3, 40), prose(4, 60) + "\n" + base, "x" * 5000]
    return spark.createDataFrame([(i, t, "en", None, "kept") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, n_chars long, component string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
