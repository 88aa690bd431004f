import os

import corpus_pipeline

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_stages_keep_columns_and_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).persist()
        assert docs.columns == COLUMNS, name
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left <= ids and len(left) > 0.5 * len(ids), name
        ids = left
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*COLUMNS, "token_ids", "n_tokens"]
    assert {r.doc_id for r in result.collect()} == ids


def test_odd_rows(spark):
    """Made-up rows: missing values, repeated rows, an extra column named like a result."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(1, text, None, None, None, "x"), (1, text, None, None, None, "x"), (2, text, "en", "s", 1, None),
            (None, text + " z", None, None, 5, "y"), (None, text.replace("w", "v"), None, None, 5, "y"),
            (3, None, None, None, None, None), (4, "", None, None, 0, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, candidates string")
    for table, want in ((docs, [None, 1]), (docs.limit(0), [])):
        for name, stage in corpus_pipeline.STAGES:
            table = stage(spark, table, folder)
        assert sorted((r.doc_id for r in table.collect()), key=str) == sorted(want, key=str)


def test_near_duplicates_are_decided_per_row(spark):
    """Made-up rows: an id that a copy and another text share, and copies without an id."""
    text = lambda letter: " ".join(f"{letter}{i}" for i in range(80))
    rows = [(1, text("a"), "en"), (2, text("a"), "en"), (2, text("b"), "en"), (None, text("b"), "en"), (None, text("c"), "en"),
            (None, text("c"), "en"), (None, text("c"), "de"), (3, text("d"), "en"), (3, text("d"), "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    left = corpus_pipeline.near_duplicates(spark, docs, "").collect()
    assert sorted((r.text[0], r.doc_id) for r in left) == [("a", 1), ("b", 2), ("c", None), ("d", 3)]
