import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from visitlens.llm import byte_bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(PATH, "rb"))}
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_ids_and_round_trip(docs, corpus, library):
    one = docs.select("doc_id", byte_bpe.encode(F.col("text"), PATH).alias("ids"))
    one = one.select("doc_id", "ids", byte_bpe.decode(F.col("ids"), PATH).alias("back"))
    both = docs.select("doc_id", byte_bpe.round_trip(F.col("text"), PATH).alias("r")).selectExpr("doc_id", "r.ids", "r.decoded AS back")
    for r in one.union(both).collect():
        text = corpus[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert r.back.decode() == text


def test_long_and_random_pre_tokens(library, monkeypatch):
    """Made-up runs without spaces, with ties and overlapping pairs."""
    rng, bpe = random.Random(3), byte_bpe.ByteBPE(PATH)
    texts = ["a" * 5001, "ab" * 3000, "é" * 999, "".join(rng.choice("aeinrst") for _ in range(20_000))]
    texts += ["".join(rng.choice("ab é\n\t'sn1! \x1c") for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    want = library.encode_ordinary_batch(texts)
    unpacked = lambda texts: [np.frombuffer(x, "<u4").tolist() for x in bpe.encode(texts)]
    assert unpacked(texts) == want
    assert [unpacked([t])[0] for t in texts[:40]] == want[:40]
    monkeypatch.setattr(byte_bpe, "CUT", 5)
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 20)
    for together in (1, 3, 10**9):
        monkeypatch.setattr(byte_bpe, "TOGETHER", together)
        assert unpacked(texts[4:]) == want[4:]


def test_queue_gives_the_lowest_rank():
    queue, rng = byte_bpe.RankQueue(50_000), random.Random(1)
    held = {rng.randrange(50_000) for _ in range(500)}
    for rank in held:
        queue.add(rank, [1, 0])
    for rank in sorted(held):
        assert queue.first() == rank
        assert queue.take(rank) == [0, 1]
    assert queue.first() == -1
