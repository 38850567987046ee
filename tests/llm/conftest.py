import os

import pytest

# Made-up rows: null, empty, wordless and very long texts, copies, repeated ids and null in every other column.
PROSE = ("The river town held its market under the old bridge every week . "
         "Farmers came early and left late , and nobody minded the rain at all .")
ODD = [
    (1, PROSE, "en", "a"), (2, PROSE, "en", "a"), (3, PROSE.replace("rain", "snow"), "en", None), (4, None, None, None),
    (5, "", "en", ""), (6, " \n\t ", None, "b"), (7, "1234 !!", "de", "b"), (8, "Zu", "de", "b"), (8, "Zu", "de", "b"),
    (9, "a  b \n\n<|endoftext|> </s> \U0001D49C\u00a0é", "fr", "é"), (10, "word " * 60_000, "en", "a"), (11, "x" * 50_000, None, "a"),
]
SCHEMA = "doc_id long, text string, lang string, source string"
# Columns that operators add themselves.
CLASHING = ("score", "size", "shard", "slot", "spans", "n_words", "fingerprint", "start", "target", "ids", "words", "number", "kept")


@pytest.fixture(scope="session")
def odd_documents(spark):
    docs = spark.createDataFrame(ODD, SCHEMA).selectExpr("*", "length(text) as n_chars")
    return docs.selectExpr("*", *(f"'own' as {c}" for c in CLASHING))


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
