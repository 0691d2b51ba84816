"""Small invented documents with odd rows: nulls, empty texts, repeats and clashing column names."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    words = [f"w{i}" for i in range(120)]
    text = " ".join(words)
    near = " ".join(["changed"] + words[1:])
    rows = [(1, text), (2, text.replace(" ", " \n ", 1)), (3, near), (4, None), (5, ""), (6, " ".join(reversed(words))),
            (7, "one two"), (7, "one two"), (None, text), (9, "▁ odd  spaces \n"), (10, "long " * 9000)]
    return spark.createDataFrame([(i, t, "en", None if i == 6 else f"s{(i or 0) % 3}", len(t or "")) for i, t in rows], SCHEMA)


@pytest.fixture()
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
