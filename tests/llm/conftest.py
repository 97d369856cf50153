import os

import pytest

# Text made up for the tests.
ODD_ROWS = [
    (1, "One two three four five six."),
    (2, None),
    (3, ""),
    (4, " \n\t "),
    (5, "One two three four five six."),
    (5, "One two three four five six."),
    (6, "?!… 123 ###"),
    (None, "A row without an id"),
    (None, None),
    (7, "Ünïcode ßtraße 日本語 \U0001f600 naïve\x00null"),
    (8, "many words of one long text " * 20_000),
    (9, "x" * 300_000),
    (5, "The same id with another text"),
]
CLASHING = "node long, part string, known int, removed string, bucket int, label string, kept_id int, weight int, run int, lang string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd rows, with further columns named like those that operators add for themselves."""
    rows = [(*r, *[None] * 9, "en") for r in ODD_ROWS]
    return spark.createDataFrame(rows, f"doc_id long, text string, {CLASHING}").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tokenizer():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def texts(small):
    """Texts of the small dataset by doc_id."""
    import duckdb

    rows = duckdb.sql(f"select doc_id, coalesce(text, '') from '{small}/documents.parquet' order by doc_id").fetchall()
    return dict(rows)
