import os

import pytest
from text_rows import ODD_TEXTS, make


@pytest.fixture(scope="session")
def corpus(spark):
    """Texts of the small table and odd ones made up for the tests, by id."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")
    texts = [r.text for r in spark.read.parquet(path).select("doc_id", "text").orderBy("doc_id").collect()]
    long_one = " ".join(texts[i] or "" for i in range(0, 60)) + "\n" + "word " * 3000
    return texts + ODD_TEXTS + [long_one, long_one + " end", texts[0], texts[0]]


@pytest.fixture(scope="session")
def docs(spark, corpus):
    return make(spark, corpus).repartition(5).persist()
