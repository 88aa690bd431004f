import numpy as np
import xxhash
from text_rows import make

from visitlens.llm.components import connected_components
from visitlens.llm.simhash import chain_masks, fingerprint, near_duplicates, near_links


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    """Smallest reachable node, by visiting all pairs."""
    root = {n: n for n in nodes}
    for _ in nodes:
        before = dict(root)
        for a in nodes:
            for b in nodes:
                if linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root
    return root


def test_groups_same_as_all_pairs(spark, corpus):
    texts = corpus[:90] + corpus[-18:]
    texts += [t + " more" for t in texts[:30]] + [" ".join(t.split()[1:]) for t in texts[:30]]
    prints = [plain_fingerprint(t) for t in texts]
    assert [fingerprint(t.encode() if t is not None else None) for t in texts] == prints
    want = groups(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert len(set(want.values())) < len(texts)
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in near_duplicates(make(spark, texts)).collect()}
    assert got == {i: (prints[i], want[i]) for i in want}


def test_every_close_pair_shares_a_mask():
    rng = np.random.default_rng(1)
    for max_bits in (0, 1, 2, 4, 7):
        masks = chain_masks(max_bits)
        for _ in range(3000):
            differ = sum(1 << int(b) for b in rng.choice(64, max_bits, replace=False))
            assert any(not differ & m for m in masks)


def test_dense_bucket_in_blocks(spark):
    """Many fingerprints around one centre, also when buckets are dealt out as blocks."""
    rng = np.random.default_rng(2)
    prints = sorted({sum(1 << int(b) for b in rng.choice(62, 3)) for _ in range(300)})
    df = spark.createDataFrame([(p, p) for p in prints], "fingerprint long, id long")
    want = groups(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    for block in (7, 1000):
        links = near_links(df, 4, block).persist()
        assert links.distinct().count() < 25 * len(prints)
        got = {r.node: r.component for r in connected_components(links).collect()}
        assert {p: got.get(p, p) for p in prints} == want


def test_long_chain_is_one_component(spark):
    path = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 100), (205, 201)], "a long, b long")
    got = {r.node: r.component for r in connected_components(path).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {205: 201}


def test_missing_ids_and_empty_table(spark):
    rows = [(None, "a b c d e f"), (5, "a b c d e f"), (5, "a b c d e f"), (None, "x y z"), (7, None), (8, " ")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicates(df).collect()), key=str)
    assert got == sorted([(None, 5), (5, 5), (5, 5), (None, None), (7, 7), (8, 7)], key=str)
    assert near_duplicates(df.limit(0)).count() == 0
