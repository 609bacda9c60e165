import os

import pytest

#: Made-up rows that no real text would hold together: nulls, repeats, white space, marks, long words.
ODD_TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog near the old mill by the river today.", "en", "a"),
    (2, "The  quick brown\tfox jumps over the lazy dog near the old mill by the river today.", "en", "a"),
    (3, None, None, None),
    (4, "", "en", None),
    (5, " \n\t ", None, "b"),
    (6, "one two three four five six one two three four five six\nsame line here\nsame line here", "en", "b"),
    (7, "é" * 60 + " ÉTÉ café, naïve İstanbul ΑΣ <|endoftext|> x   y", "fr", "c"),
    (8, "word " * 3000, "en", "a"),
    (9, "q" * 5000, "de", "c"),
    (10, "$$$ ### *** don't I'll 12345 ½ 日本語。", None, "b"),
    (11, "Der schnelle braune Fuchs springt über den faulen Hund bei der alten Mühle am Fluss.", "de", "c"),
]


@pytest.fixture(scope="session")
def odd(spark):
    """The odd rows in several partitions, with columns named like those of results."""
    rows = [(*row, "x", 0) for row in ODD_TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string, size int").repartition(3)


@pytest.fixture(scope="session")
def small(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))


@pytest.fixture(params=["odd", "small", "empty"])
def docs(request, odd, small):
    """Odd rows, generated documents, and none at all."""
    return {"odd": odd, "small": small, "empty": odd.limit(0)}[request.param]


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def texts_of(docs):
    return {row.doc_id: row.text or "" for row in docs.select("doc_id", "text").collect()}
