from __future__ import annotations

import pytest

# Made-up rows with an extra column whose name operators use inside, repeated rows, and odd texts.
ODD_TEXTS = [None, "", " \n\t ", "one", "one two three four", "a b c d e f g h", "a b c d e f g h", "x" * 5000,
             "word " * 4000]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, text, "s", "clash") for i, text in enumerate(ODD_TEXTS)]
    rows += [(None, "no id", None, None), (5, "a b c d e f g h", "s", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
