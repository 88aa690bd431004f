import os
from collections import defaultdict

from visitlens.llm.chats import format_conversations

SCHEMA = "conv_id long, turn long, role string, text string, n long"


def brute(rows):
    turns = defaultdict(set)
    for conv, turn, role, text, *_ in rows:
        turns[conv].add((turn, role, text))
    order = lambda t: tuple((v is not None, v if v is not None else 0) if i == 0 else (v is not None, v or "") for i, v in enumerate(t))
    seqs = {c: tuple(t[1:] for t in sorted(ts, key=order)) for c, ts in turns.items()}
    begun = {s[:k] for s in seqs.values() for k in range(1, len(s))}
    out, same = {}, defaultdict(list)
    for c, s in seqs.items():
        same[s].append(c)
    for s, convs in same.items():
        if s not in begun:
            text = "".join(f"<|im_start|>{r if r is not None else 'unknown'}\n{t or ''}<|im_end|>\n" for r, t in s)
            out[min(convs)] = (len(s), len(convs), text)
    return out


def result(df):
    return {r.conv_id: (r.n_turns, r.n_copies, r.text) for r in df.collect()}


def test_table(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "conversations.parquet"))
    rows = [tuple(r) for r in table.collect()]
    want = brute(rows)
    assert result(format_conversations(table)) == want


def test_made_up_snapshots(spark):
    """Invented turns: growing snapshots, equal logs, missing values, repeated rows."""
    a, b, c = ("user", "Hi"), ("assistant", "Hello"), ("user", None)
    logs = {1: [a], 2: [a, b], 3: [a, b, c], 4: [a, b, c], 5: [b, a], 6: [a, a], 7: [(None, "Hi")], 8: [a, ("assistant", "")], 9: [a, ("assistant", None)]}
    rows = [(k, i, *t, 0) for k, turns in logs.items() for i, t in enumerate(turns)]
    rows += [rows[3], (10, None, "user", "first", 1), (10, 0, "user", "second", 2), (11, 0, "user", "tie b", 1), (11, 0, "user", "tie a", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = result(format_conversations(df))
    assert got == brute(rows)
    assert set(got) == {3, 5, 6, 7, 8, 9, 10, 11} and got[3][1] == 2
    assert format_conversations(df.limit(0)).count() == 0


def test_turns_without_a_conversation(spark):
    """Invented turns: those without an id go on like a named conversation, which stays."""
    rows = [(1, 0, "user", "Hi", 0), (1, 1, "assistant", "Hello", 0), (2, 0, "user", "Bye", 0)]
    loose = [(None, *r[1:]) for r in rows[:2]] + [(None, 2, "user", "More", 0)]
    got = result(format_conversations(spark.createDataFrame(rows + loose, SCHEMA)))
    assert got == brute(rows) and set(got) == {1, 2}
