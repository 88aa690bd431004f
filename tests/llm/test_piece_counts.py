import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from visitlens.llm import piece_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


def test_documents(docs, corpus, library):
    got = {r.doc_id: r.n for r in docs.select("doc_id", piece_counts.count_pieces(F.col("text"), PATH).alias("n")).collect()}
    assert got == {i: len(library.encode(t or "")) for i, t in enumerate(corpus)}


def test_random_texts_in_small_chunks(library, monkeypatch):
    """Made-up strings of common letters, spaces, rare characters and special strings."""
    rng = random.Random(4)
    letters = ["a", "e", "t", "h", "in", "on", "s", " ", "  ", " the", "\n", "é", "你", "\U0001f600", "▁", "<s>", "<0x41>", ".", "1", "\t"]
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 40))) for _ in range(8000)]
    texts += [" " * 45, "x" + " " * 37 + "the", "a" * 3000, "the" * 2000]
    want = [len(ids) for ids in library.encode(texts)]
    counter = piece_counts.PieceCounter(PATH)
    assert [counter.count(t) for t in texts] == want
    for size in (1, 3, 10):
        monkeypatch.setattr(piece_counts, "CHUNK", size)
        assert [counter.count(t) for t in texts[::7]] == want[::7]
