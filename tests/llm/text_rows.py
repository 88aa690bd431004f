"""Rows that the tests of text operators share."""

DOC = "doc_id long, text string, lang string, pos long, doc string"
ODD_TEXTS = [
    None, "", " ", "\n", "\n\n", "one", "a b c", "\t x \r\n\x0b", "aaaaaaaaaaaaaaaaaaaaaaaaa", "Straße ÀÉ naïve 你好 \U0001f600 é",
    "a b c\x1c\x1d\x85d e", "<|endoftext|> <s> </s> it's we'll", "    deep\n\n   indent  \t\t tabs   ", "\x00nul",
]


def make(spark, texts):
    """Documents with columns whose names operators also use; the last row is repeated."""
    rows = [(i, t, None if i % 3 else "xx", i, "d") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC)
