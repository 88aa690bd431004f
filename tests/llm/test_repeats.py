import random
from collections import Counter

import numpy as np
import pytest
from text_rows import make

from visitlens.llm import anchors, byte_repeats, passages
from visitlens.llm.byte_repeats import remove_repeated_bytes, suffix_ranks
from visitlens.llm.passages import remove_repeated_passages


def covered(parts, window):
    """For each sequence, which symbols lie in a window that also starts elsewhere."""
    seen = Counter(tuple(p[i : i + window]) for p in parts for i in range(len(p) - window + 1))
    out = []
    for p in parts:
        hit = [False] * len(p)
        for i in range(len(p) - window + 1):
            if seen[tuple(p[i : i + window])] > 1:
                hit[i : i + window] = [True] * window
        out.append(hit)
    return out


def check(spark, texts, words=35, size=400):
    df = make(spark, texts).repartition(4)
    split = [(t or "").encode().split() for t in texts]
    got = {r.doc.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeated_passages(df, words).collect()}
    marks = covered(split, words)
    left = lambda p, hit: [x for x, h in zip(p, hit) if not h]
    assert got == {i: (b" ".join(left(p, h)).decode(), len(p), sum(h)) for i, (p, h) in enumerate(zip(split, marks))}
    raw = [(t or "").encode() for t in texts]
    got = {r.doc.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeated_bytes(df, size).collect()}
    hits = covered(raw, size)
    spans = lambda hit: sum(h and not before for h, before in zip(hit, [False, *hit]))
    assert got == {i: (bytes(left(p, h)), len(p), sum(h), spans(h)) for i, (p, h) in enumerate(zip(raw, hits))}
    return sum(map(sum, marks)), sum(map(sum, hits))


def test_documents(spark, corpus):
    texts = corpus[:80] + corpus[-18:]
    texts += [" ".join(corpus[i].split()[5:60] + corpus[i + 1].split()[-50:]) for i in range(20, 40)]
    assert min(check(spark, texts)) > 5000


def test_made_up_texts_with_many_repeats(spark, monkeypatch):
    """Few words and letters, short windows, small parts and blocks."""
    rng = random.Random(8)
    passage = [" ".join(rng.choice(["a", "bb", "c", "dd e", "é"]) for _ in range(30)) for _ in range(6)]
    texts = [" ".join(rng.choices(passage, k=3)) + rng.choice("xyz") * 3 for _ in range(60)] + ["a " * 90, "a" * 200, None, ""]
    check(spark, texts, 7, 20)
    monkeypatch.setattr(passages, "BLOCK", 3)
    monkeypatch.setattr(byte_repeats, "BLOCK", 3)
    check(spark, texts, 7, 20)


def test_common_phrase_in_different_texts(spark, monkeypatch):
    """A made-up phrase shorter than the window, in more texts than a block holds: only the two copies go."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    texts = [" ".join([*(word() for _ in range(4)), "the same phrase", *(word() for _ in range(4))]) for _ in range(40)]
    monkeypatch.setattr(passages, "BLOCK", 3)
    monkeypatch.setattr(byte_repeats, "BLOCK", 3)
    monkeypatch.setattr(byte_repeats, "GRAM", 8)
    assert check(spark, texts, 7, 30) == (0, 0)
    assert check(spark, [*texts, texts[0]], 7, 30) == (22, 2 * len(texts[0]))


def test_runs_hold_every_window_once():
    """Runs cut at the ends of parts still hold every window once."""
    rng = np.random.default_rng(3)
    symbols = rng.integers(0, 3, 500).astype(np.uint8)
    every = anchors.anchor_runs(anchors.Hashes(symbols), np.array([200, 200, 500]), 20, 5)
    windows = sorted(i for a, b in zip(every.first, every.last) for i in range(a, b + 1))
    assert windows == [*range(181), *range(200, 481)]


@pytest.mark.parametrize("size,letters", [(0, 2), (1, 2), (2, 1), (3, 1), (10, 1), (50, 2), (301, 2), (400, 3), (999, 200), (1000, 1)])
def test_suffix_ranks(size, letters):
    s = np.random.default_rng(size).integers(1, letters + 1, size)
    order = sorted(range(size), key=lambda i: s[i:].tolist())
    assert np.argsort(suffix_ranks(s)).tolist() == order


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(120))
    df = spark.createDataFrame([(1, text), (1, text), (None, "x " + text[:200]), (2, "alone")], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeated_passages(df).collect()) == [0, 52, 120, 120]
    assert sorted(r.n_removed for r in remove_repeated_bytes(df).collect()) == [0, 0, len(text), len(text)]
    assert remove_repeated_passages(df.limit(0)).count() == remove_repeated_bytes(df.limit(0)).count() == 0
