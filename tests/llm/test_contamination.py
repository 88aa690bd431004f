import os
import re

from text_rows import make

from visitlens.llm.contamination import find_benchmark_passages


def words(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def brute(texts, items):
    out = {}
    for i, text in enumerate(texts):
        ws, hit, ids = words(text), set(), set()
        for item, passage in items:
            ps = words(passage)
            n = min(13, len(ps))
            runs = {tuple(ps[k : k + n]) for k in range(len(ps) - n + 1)} if ps else set()
            for k in range(len(ws) - n + 1) if n else ():
                if tuple(ws[k : k + n]) in runs:
                    hit |= set(range(k, k + n))
                    ids.add(str(item))
        out[i] = (len(ws), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(ws))
    return out


def result(df):
    return {r.doc.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in df.collect()}


def test_same_as_comparing_everything(spark, corpus):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "benchmark.parquet")
    table = spark.read.parquet(path)
    items = [(r.item_id, r.text) for r in table.collect()]
    passage = items[3][1]
    items += [(900, "naïve 你好"), (901, passage), (902, None), (903, "..."), (904, "E"), (905, " ".join(corpus[5].split()[3:40]))]
    texts = corpus + [passage, passage.upper() + " x", "pre " * 400 + passage, " ".join(passage.split()[:12]), passage[1:] + passage]
    got = find_benchmark_passages(make(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    want = brute(texts, items)
    assert sum(c for *_, c in want.values()) > 5
    assert result(got) == want


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert find_benchmark_passages(make(spark, ["a"]).limit(0), items).count() == 0
    assert result(find_benchmark_passages(make(spark, ["a b c"]), items.limit(0))) == {0: (3, 0, [], False)}
    assert result(find_benchmark_passages(make(spark, ["a B, c", None]), items)) == {0: (3, 3, ["1"], True), 1: (0, 0, [], False)}
