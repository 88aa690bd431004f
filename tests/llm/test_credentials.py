import re

from text_rows import make

from visitlens.llm.credentials import CERTAIN, find_credentials


def brute(text):
    out = []
    rules = [
        ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 0, 20), ("hex", "[0-9a-f]+", 0, 0, 24)]
    for rank, (kind, pattern, flags, group, least) in enumerate(rules):
        out += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text or "", flags) if len(m[group]) >= least]
    return sorted(out)


def spans_of(df):
    return {r.doc.doc_id: [tuple(s) for s in r.spans] for r in df.collect()}


ACCESS = "AKIA" + "B2" * 8  # all credentials below are made up for the tests
KEY = "q9Zr+T4xVb7Lw2Ns8/KdY3mHc6Jf1GpQ5eRu"


def test_certain_kinds_same_as_regular_expressions(spark, corpus):
    texts = corpus + [
        "secret=token:abcdefgh", "É\U0001f600 Password = 'hunter2222' and password: 'abc' API_KEY=aaaaaa", ACCESS * 2 + " AKIAAKIA" + "C" * 14,
        "0123456789abcdef" * 3 + "g" + "a" * 23, "token=" * 5 + "x", "PASSWD:::: secret==abcdef"] + ["api-key=zzzzzzz apikey='zzzzzzz'"] * 3
    got = spans_of(find_credentials(make(spark, texts)))
    certain = {i: [s for s in spans if s[3] in CERTAIN] for i, spans in got.items()}
    assert certain == {i: brute(t) for i, t in enumerate(texts)}
    assert sum(map(bool, certain.values())) > 8


def test_weak_parts_need_their_complement(spark):
    far = " word" * 100
    texts = [
        f"account: build-bot {KEY} https://db.example/x", f"account: build-bot{far} {KEY}", KEY, "https://db.example/x",
        f"{ACCESS}\n{KEY}", "user: ada, https://db.example/x", f"user=ada password=hunter22 redis://h:1 {far} redis://h:2"]
    got = spans_of(find_credentials(make(spark, texts)))
    kinds = {i: [s[3] for s in spans] for i, spans in got.items()}
    assert kinds == {0: ["identifier", "key", "endpoint"], 1: [], 2: [], 3: [], 4: ["access", "key"], 5: [],
                     6: ["identifier", "assign", "endpoint"]}


def test_long_words_paths_and_addresses_are_no_keys(spark):
    plain = [
        "user: bob\n" + "-" * 60, "login: required\n/usr/share/doc/python3/examples/ReadmeFirst2024/index",
        "account: yes https://shop.example/articles/2024/10-ways-to-cook-an-egg-in-5-minutes/SummaryOfAllComments",
        "user_name: ada data_2024_01_02_part_0003_of_0010_v1a THIS_IS_A_VERY_LONG_NAME_OF_A_CONSTANT"]
    keys = [f"user: bob {k}" for k in (KEY, "Zx81kQpA0vTn5LrB7yWc2MdH9sJf4GeU", "a8f-K2pQ_x7Vt3Zb-9LmW4cR1_nYs6HdJ0gTe")]
    got = spans_of(find_credentials(make(spark, plain + keys)))
    assert [[s[3] for s in got[i]] for i in range(7)] == [[]] * 4 + [["identifier", "key"]] * 3


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, f"x {ACCESS}"), (1, f"x {ACCESS}"), (1, ACCESS), (None, ACCESS), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.doc.doc_id), [s.start for s in r.spans]) for r in find_credentials(df).collect())
    assert got == [("1", [0]), ("1", [2]), ("1", [2]), ("None", []), ("None", [0])]
    assert find_credentials(df.limit(0)).count() == 0
