from collections import Counter

from text_rows import make

from visitlens.llm.common_lines import drop_common_lines


def brute(texts, min_docs, min_chars):
    key = lambda line: line.encode().strip(b" \t\n\x0b\f\r").lower()
    lines = [(t or "").split("\n") for t in texts]
    seen = Counter(k for ls in lines for k in {key(x) for x in ls})
    common = {k for k, n in seen.items() if n >= min_docs and len(k.decode()) >= min_chars}
    kept = [[x for x in ls if key(x) not in common] for ls in lines]
    return {i: ("\n".join(k), len(ls), len(ls) - len(k)) for i, (k, ls) in enumerate(zip(kept, lines))}


def result(df):
    return {r.doc.doc_id: (r.text, r.n_lines, r.n_dropped) for r in df.collect()}


def test_same_as_counting_in_memory(docs, corpus):
    for min_docs, min_chars in ((3, 1), (10, 1), (2, 4)):
        want = brute(corpus, min_docs, min_chars)
        assert any(n for *_, n in want.values())
        assert result(drop_common_lines(docs, min_docs, min_chars)) == want


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "Menu\nx"), (1, "Menu\nx"), (1, "menu \ny"), (None, "MENU\nz"), (None, "w")]
    got = drop_common_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_docs=4)
    assert sorted(r.text for r in got.collect()) == ["w", "x", "x", "y", "z"]


def test_empty_table_and_input_columns(spark):
    assert drop_common_lines(make(spark, ["a"]).limit(0)).count() == 0
    row = drop_common_lines(make(spark, ["a"])).first()
    assert row.doc.asDict() == {"doc_id": 0, "text": "a", "lang": "xx", "pos": 0, "doc": "d"}
