import random

import numpy as np
from test_simhash import groups
from text_rows import make

from visitlens.llm import set_joins
from visitlens.llm.set_joins import cheapest_boundary, least_overlap, scan_links, similar_sets, word_runs


def plain_set(text, size=4):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def partners(a, b, percent=85):
    return bool(a and b) and 100 * len(a & b) >= percent * len(a | b)


def changed_copies(seed, texts):
    """Copies made up for the tests, with a few words left out, changed or added."""
    rng, found = random.Random(seed), []
    for text in texts:
        words = (text or "").split()
        for _ in range(rng.randrange(4)):
            if words:
                words[rng.randrange(len(words))] = rng.choice(["", "new", "two words"])
        found.append(" ".join(words + ["end"] * rng.randrange(3)))
    return found


def short_texts(seed):
    """Made up for the tests: 3 to 32 words, of which the end differs."""
    rng = random.Random(seed)
    return [" ".join(f"{k % 4}w{i}" for i in range(rng.randrange(3, 32))) + " x" * rng.randrange(3) for k in range(120)]


def test_groups_same_as_all_pairs(spark, corpus, monkeypatch):
    texts = corpus[:70] + corpus[-18:]
    texts += changed_copies(1, texts) + changed_copies(2, texts[:40]) + short_texts(3)
    sets = [plain_set(t) for t in texts]
    want = groups(range(len(texts)), lambda a, b: partners(sets[a], sets[b]))
    linked = [i for i in want if want[i] != i]
    assert len([i for i in linked if len(sets[i]) > 24]) > 20 and len([i for i in linked if len(sets[i]) < 20]) > 20
    docs = make(spark, texts).repartition(3)
    for boundary, block in ((None, 4000), (0, 3), (20, 4000)):
        if boundary is not None:
            monkeypatch.setattr(set_joins, "cheapest_boundary", lambda *a: boundary)
        got = {r.doc_id: (r.n, r.component_id) for r in similar_sets(docs, block=block).collect()}
        assert got == {i: (len(sets[i]), want[i]) for i in want}, (boundary, block)


def test_least_overlap_is_exact():
    for n in range(1, 60):
        for m in range(1, 60):
            want = next((c for c in range(min(n, m) + 1) if 100 * c >= 85 * (n + m - c)), min(n, m) + 1)
            assert min(least_overlap(n, m, 85), min(n, m) + 1) == want


def test_boundary_follows_cost():
    assert cheapest_boundary({8: 1000}, 85) >= 8
    assert cheapest_boundary({24: 1000}, 85) < 24


def test_long_text_in_slices(monkeypatch):
    text = b" ".join(b"w%d" % (i % 700) for i in range(3000))
    whole = word_runs(text)
    monkeypatch.setattr(set_joins, "SLICE", 64)
    assert len(whole) == 700 and np.array_equal(word_runs(text), whole)


def test_scan_connects_a_chain():
    sets = [np.arange(i, i + 40, dtype=np.uint64) for i in range(30)]
    assert len(scan_links(sets, 85)) == 29
    assert scan_links([s[::2] + np.uint64(100 * i) for i, s in enumerate(sets)], 85) == []


def test_missing_ids_and_empty_table(spark):
    rows = [(None, "a b c d e f"), (5, "A b c d e  f"), (5, "a b c d e f"), (None, "x y z"), (7, None), (8, " "), (3, "x Y z"), (None, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.n, r.component_id) for r in similar_sets(df).collect()), key=str)
    assert got == sorted([(None, 3, 5), (5, 3, 5), (5, 3, 5), (None, 1, 3), (3, 1, 3), (7, 0, 7), (8, 0, 8), (None, 0, None)], key=str)
    assert similar_sets(df.limit(0)).count() == 0
