import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, line string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (id, text) pairs, with two columns that operators don't know."""

    def make(rows):
        full = [(i, t, "en", f"src{k % 3}", len(t or ""), "x", "y") for k, (i, t) in enumerate(rows)]
        return spark.createDataFrame(full, SCHEMA).repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up odd rows: nulls in every column, empty and long texts, repeats."""
    rows = [
        (1, "", "en", "a", 0, None, None),
        (2, None, None, None, None, None, None),
        (None, "a text without an id that has some words", "en", "a", 1, "x", "y"),
        (None, None, None, None, None, None, None),
        (3, "repeated row of a document with words", "en", "a", 1, "x", "y"),
        (3, "repeated row of a document with words", "en", "a", 1, "x", "y"),
        (4, "word " * 40_000 + "\n" + "x" * 50_000, "en", "b", 1, "x", "y"),
        (5, "\n\n \n\r\n", "fr", "b", 1, "x", "y"),
        (6, "\u00e9\u00df \U0001f600 \u4e2d\u6587 \u0301", "zh", "c", 1, "x", "y"),
    ]
    return spark.createDataFrame(rows, SCHEMA)
