import numpy as np

from visitlens.ml import recommend


def test_best_items_settle_ties_by_item(spark, monkeypatch):
    """Made-up factors of which many are equal, scored in one block and in several."""
    rng = np.random.default_rng(6)
    users, items = rng.integers(0, 3, (23, 2)), rng.integers(0, 3, (31, 2))
    table = lambda m: spark.createDataFrame([(i, [float(x) for x in r]) for i, r in enumerate(m)], "id int, features array<float>")
    scores = users @ items.T
    want = {(u, n + 1): (i, float(scores[u, i])) for u in range(23)
            for n, i in enumerate(sorted(range(31), key=lambda i: (-scores[u, i], i))[:4])}
    for sizes in ((2048, 8192), (5, 7)):
        monkeypatch.setattr(recommend, "USERS", sizes[0])
        monkeypatch.setattr(recommend, "ITEMS", sizes[1])
        got = {(r._u, r.place): (r._i, r.score) for r in recommend.best_items(table(users), table(items), 4).collect()}
        assert got == want
