"""Small tables with odd rows, made up for the tests."""

import pytest
from pyspark.sql import functions as F

DOCUMENTS = "doc_id long, text string, lang string, kept boolean, start long, component_id string"
LONG = " ".join(f"w{k % 997}x{k % 13}" for k in range(30_000))
ODD_TEXTS = [
    None, "", "   \n\t ", "one", "Word", "word ", "the same few words here again", "the  same few\nwords here again",
    LONG, LONG + " end", "ünïcödé 漢字 \U0001f600 text", "\x01 odd \x02 marks \x1c in text", "<|endoftext|> as text", "a\n\nb\n", "!!! ??? 123",
]  # fmt: null, blank, short, equal, long, foreign and control characters


@pytest.fixture(scope="session")
def documents(spark):
    """Odd texts, some twice under other ids, one whole row twice, one without id.
    Extra columns carry names that the operators use themselves."""
    from tickvault.llm.staging import for_workers

    rows = [(k, text) for k, text in enumerate(ODD_TEXTS * 2)] + [(3, "one"), (None, "a row without an id")]
    rows = [(k, text, "en" if text and k != 5 else None, True, 7, "x") for k, text in rows]
    return for_workers(spark.createDataFrame(rows, DOCUMENTS).repartition(3, F.rand(1)))


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.where("false")
