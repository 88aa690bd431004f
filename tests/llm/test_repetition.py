import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from visitlens.llm import repetition


def plain_lengths(words):
    n, out = len(words), [0] * len(words)
    for i in range(n):
        for j in range(n):
            k = 0
            while i != j and max(i, j) + k < n and words[i + k] == words[j + k]:
                k += 1
            out[i] = max(out[i], k)
    return out


def test_lengths_same_as_comparing_all_suffixes():
    rng = np.random.default_rng(5)
    texts = [rng.integers(0, v, n) for v, n in ((1, 9), (2, 40), (3, 70), (50, 90), (1, 1), (4, 0), (9, 33))]
    texts.append(np.tile(rng.integers(0, 9, 11), 6))
    words, text = np.concatenate(texts), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    assert repetition.repeat_lengths(words, text).tolist() == [x for t in texts for x in plain_lengths(t.tolist())]


def test_memory_of_a_text_that_repeats_itself():
    n = 400_000
    tracemalloc.start()
    longest = repetition.repeat_lengths(np.zeros(n, np.int32), np.zeros(n, np.int64))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert longest[0] == n - 1 and longest[1] == n - 1 and longest[-1] == 1
    assert peak < 100 * n


def test_measures(docs, corpus):
    got = {r.doc_id: r.q for r in docs.select("doc_id", repetition.quality(F.col("text")).alias("q")).collect()}
    assert len(got) == len(corpus)
    for i, text in enumerate(corpus):
        text, q = text or "", got[i]
        words = text.encode().split()
        threes = {}
        for k in range(len(words) - 2):
            threes.setdefault(tuple(words[k : k + 3]), []).append(k)
        repeated = {k + d for ks in threes.values() if len(ks) > 1 for k in ks for d in range(3)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        assert (q.n_words, q.n_repeat_words) == (len(words), len(repeated))
        assert q.word_chars == sum(len(w.decode()) for w in words)
        assert q.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert q.n_dup_lines == len(lines) - len(set(lines))
        assert q.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (q.kept and q.base_failed)


def test_long_repeats_fail(spark):
    """Made-up words: a clean text, one with a passage three times, one with a long passage twice, some with a scattered sentence."""
    words = [f"w{i}" for i in range(400)]
    texts = [words, words[:300] + words[:50] * 2, words + words[:150]]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "i int, text string")
    rows = df.select("i", repetition.quality(F.col("text")).alias("q")).orderBy("i").collect()
    assert [(r.q.n_covered_words, r.q.longest_repeat, r.q.kept) for r in rows] == [(0, 0, True), (150, 50, False), (300, 150, False)]
    line, fill = [f"s{i}" for i in range(19)], iter(words)
    for n in (10, 13, 19):
        scattered = [w for _ in range(190 // n) for w in [*line[:n], *(next(fill) for _ in range(n + 2))]]
        fill = iter(words)
        q = spark.createDataFrame([(" ".join(scattered),)], "text string").select(repetition.quality(F.col("text")).alias("q")).first().q
        assert (q.base_failed, q.longest_repeat, q.kept) == (False, n, False)
    assert df.limit(0).select(repetition.quality(F.col("text"))).count() == 0
