import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from visitlens.ml import models as ML
from visitlens.ml.clustering import Segmentation
from visitlens.ml.forecasting import _psi, fit_orders, fit_series, forecast_by_key, forecast_series
from visitlens.ml.recommend import Recommender
from visitlens.operators import metrics as M


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(600):
        x = float(rng.normal())
        cat = ["a", "b", "c", None][i % 4]
        y = int(x + (0.8 if cat == "a" else 0.0) + rng.normal(scale=0.3) > 0.5)
        rows.append((f"k{i}", x if i % 17 else None, cat, y))
    return spark.createDataFrame(rows, "key string, x double, cat string, y int")


def test_classifier_recovers_planted_signal_and_reloads(spark, planted, scratch):
    train, test = ML.holdout_split(planted, F.col("key"))
    prep = ML.Prepared(train, "y", ["cat"], ["x"])
    est = ML.classifiers("y", trees=20)
    fitted = ML.fit_all(prep, {"logistic_regression": est["logistic_regression"], "random_forest": est["random_forest"]})
    for name, model in fitted.items():
        scored = ML.score_classifier(model, prep, test, keep=["key"])
        auc = M.roc_auc(scored)
        assert auc > 0.85, (name, auc)
    paths = ML.save_models(fitted, scratch)
    again = ML.load_model(paths["logistic_regression"])
    a = ML.score_classifier(fitted["logistic_regression"], prep, test, keep=["key"]).orderBy("key").collect()
    b = ML.score_classifier(again, prep, test, keep=["key"]).orderBy("key").collect()
    assert [r["score"] for r in a] == pytest.approx([r["score"] for r in b], abs=1e-12)


def test_unseen_category_scores(spark, planted):
    prep = ML.Prepared(planted, "y", ["cat"], ["x"])
    model = ML.fit_all(prep, {"lr": ML.classifiers("y")["logistic_regression"]})["lr"]
    odd = spark.createDataFrame([("z1", None, "never-seen", 1), ("z2", 0.3, None, 0)], planted.schema)
    rows = ML.score_classifier(model, prep, odd).collect()
    assert len(rows) == 2 and all(0.0 <= r["score"] <= 1.0 for r in rows)


def test_missing_column_is_named(spark, planted):
    with pytest.raises(ValueError, match="nope"):
        ML.Prepared(planted, "y", ["cat"], ["x", "nope"])


def test_linear_model_matches_closed_form(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=200)
    y = 3.0 * x + 1.0 + rng.normal(scale=0.1, size=200)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    prep = ML.Prepared(df, "y", [], ["x"])
    model = ML.fit_all(prep, {"linear": ML.regressors("y")["linear"]})["linear"]
    slope, intercept = np.polyfit(x, y, 1)
    lr = model.stages[-1]
    assert lr.coefficients[0] == pytest.approx(slope, rel=1e-6)
    assert lr.intercept == pytest.approx(intercept, rel=1e-6)


def test_forecast_laws():
    rng = np.random.default_rng(11)
    y = np.zeros(200)
    for t in range(1, 200):
        y[t] = 5 + 0.6 * (y[t - 1] - 5) + rng.normal()
    model = fit_series(y)
    values, se = forecast_series(y, model, 30)
    assert len(values) == 30 and np.all(se >= 0) and np.all(np.diff(se) >= -1e-12)
    assert model["p"] >= 1 or model["q"] >= 1
    const = fit_series(np.full(50, 7.0))
    v, s = forecast_series(np.full(50, 7.0), const, 5)
    assert np.allclose(v, 7.0) and np.allclose(s, 0.0)


def test_forecast_by_key_is_per_series(spark):
    days = [f"2017-01-{d:02d}" for d in range(1, 31)]
    rows = [("a", d, float(i % 7)) for i, d in enumerate(days)] + [("b", d, 1.0) for d in days[::2]]
    df = spark.createDataFrame(rows, "k string, day string, value double").withColumn("day", F.to_date("day"))
    fc, rep = forecast_by_key(df, ["k"], "2017-01-01", "2017-01-30", 10)
    out = fc.collect()
    assert len(out) == 20
    for r in out:
        assert r["prediction_interval_lower_bound"] <= r["forecast_value"] <= r["prediction_interval_upper_bound"]
    alone, _ = forecast_by_key(df.where("k = 'a'"), ["k"], "2017-01-01", "2017-01-30", 10)
    a1 = sorted((r["forecast_timestamp"], r["forecast_value"]) for r in out if r["k"] == "a")
    a2 = sorted((r["forecast_timestamp"], r["forecast_value"]) for r in alone.collect())
    assert a1 == a2
    assert rep.count() == 2


def test_recommender_recovers_planted_tastes(spark):
    rows = []
    for u in range(40):
        group = u % 2
        for it in range(4):
            if (u + it) % 3:
                rows.append((f"u{u}", f"g{group}_i{it}", 3))
    df = spark.createDataFrame(rows, "user string, item string, n long")
    rec = Recommender(df, "user", "item", "n", rank=4, max_iter=15)
    out = {r["user_id"]: r["top_5_recommendations"] for r in rec.recommend(5).collect()}
    assert len(out) == 40
    items = {r[1] for r in rows}
    for u, recs in out.items():
        names = [e["item_id"] for e in recs]
        scores = [e["predicted_interaction_count_confidence"] for e in recs]
        assert len(names) == len(set(names)) == 5 and set(names) <= items
        assert all(a >= b for a, b in zip(scores, scores[1:]))
        assert names[0].startswith(f"g{int(u[1:]) % 2}_")
    m = rec.ranking_metrics(5)
    assert 0 <= m["mean_average_precision"] <= 1 and 0 <= m["ndcg"] <= 1
    # brute force from the collected lists: precision at each hit over min(|bought|, k),
    # binary-gain DCG over the ideal DCG, and the mean 1-based position of hits
    bought = {}
    for u, it, _ in rows:
        bought.setdefault(u, set()).add(it)
    aps, ndcgs, positions = [], [], []
    for u, recs in out.items():
        names, lab = [e["item_id"] for e in recs], bought[u]
        found, prec, dcg = 0, 0.0, 0.0
        for i, name in enumerate(names):
            if name in lab:
                found += 1
                prec += found / (i + 1)
                dcg += 1 / np.log(i + 2)
                positions.append(i + 1)
        aps.append(prec / min(len(lab), 5))
        ndcgs.append(dcg / sum(1 / np.log(i + 2) for i in range(min(len(lab), 5))))
    assert m["mean_average_precision"] == pytest.approx(np.mean(aps), abs=1e-9)
    assert m["ndcg"] == pytest.approx(np.mean(ndcgs), abs=1e-9)
    assert m["average_rank"] == pytest.approx(np.mean(positions), abs=1e-9)


def test_segmentation_assigns_nearest_centroid(spark):
    rng = np.random.default_rng(2)
    centers = np.array([[0, 0], [10, 0], [0, 10], [10, 10], [5, 20]], dtype=float)
    pts = np.vstack([c + rng.normal(scale=0.5, size=(30, 2)) for c in centers])
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pts], "a double, b double")
    seg = Segmentation(df, ["a", "b"], k=5)
    assigned = seg.assign().select("a", "b", "cluster").collect()
    assert len({r["cluster"] for r in assigned}) == 5
    cents = seg.centers_in_input_units()
    for r in assigned:
        d = [np.hypot(r["a"] - c[0], r["b"] - c[1]) for c in cents]
        assert d[r["cluster"] - 1] <= min(d) + 1e-9
    sil = M.centroid_silhouette(df, ["a", "b"], [(i, tuple(c)) for i, c in enumerate(cents, 1)]).first()
    assert sil["silhouette"] > 0.8


def test_linear_weights_have_intercept_and_category_rows(spark, planted):
    prep = ML.Prepared(planted, "y", ["cat"], ["x"])
    model = ML.fit_all(prep, {"lr": ML.classifiers("y")["logistic_regression"]})["lr"]
    rows = {r[0]: r for r in ML.linear_weights(model, prep).collect()}
    assert set(rows) == {"cat", "x", "Intercept"}
    assert rows["cat"][1] is None and {c for c, _ in rows["cat"][2]} == {"a", "b", "c", None}
    assert rows["x"][1] > 0 and rows["x"][2] is None


def test_centroid_profile_pivots_and_sorts(spark):
    long = spark.createDataFrame([(1, "f", 1.0), (1, "g", 5.0), (2, "f", 3.0), (2, "g", 0.0)],
                                 "centroid_id long, feature string, numerical_value double")
    rows = M.centroid_profile(long, ["f", "g"]).collect()
    assert [(r["centroid_id"], r["f"], r["g"]) for r in rows] == [(2, 3.0, 0.0), (1, 1.0, 5.0)]


def test_class_weights_balance_both_classes(spark):
    df = spark.createDataFrame([(1,)] * 3 + [(0,)] * 12, "y int")
    rows = df.select("y", ML.class_weights(df, "y").alias("w")).groupBy("y").agg(F.sum("w").alias("w")).collect()
    assert {r.y: r.w for r in rows} == {0: 7.5, 1: 7.5}


def test_hashed_mlp_scores_unseen_categories(spark, planted):
    model = ML.train_mlp(planted, "y", ["cat"], ["x"], hidden=(8,), num_features=32)
    odd = spark.createDataFrame([("z1", None, "never-seen", 1), ("z2", 0.3, None, 0)], planted.schema)
    rows = model.transform(ML.cast_numeric(odd, ["x"])).select("probability").collect()
    assert len(rows) == 2


def test_split_counts_match_tree_structure(spark, planted, scratch):
    prep = ML.Prepared(planted, "y", ["cat"], ["x"])
    model = ML.fit_all(prep, {"rf": ML.classifiers("y", trees=5)["random_forest"]})["rf"]
    path = ML.save_models({"rf": model}, scratch)["rf"]
    got = {r["feature"]: r["importance_weight"] for r in ML.split_counts(spark, path, prep, "rf").collect()}
    forest = model.stages[-1]
    internal = sum(t.numNodes - (t.numNodes + 1) // 2 for t in forest.trees)
    assert sum(got.values()) == internal and set(got) <= {"cat", "x"}


def test_likelihood_same_as_of_the_whole_covariance():
    """The series' covariance matrix, from a long sum of psi weights, gives the likelihood in closed form."""
    rng = np.random.default_rng(3)
    noise, w = rng.normal(size=220), np.zeros(220)
    for t in range(2, 220):
        w[t] = 0.5 * w[t - 1] + 0.3 * w[t - 2] + noise[t] + 0.4 * noise[t - 1]
    w = w[100:] + 7
    fits = fit_orders(w)
    for fit in fits:
        psi = _psi(fit["phi"], fit["theta"], 4000)
        by_lag = np.array([psi[: 4000 - lag] @ psi[lag:] for lag in range(len(w))]) * fit["sigma2"]
        covariance = by_lag[np.abs(np.subtract.outer(np.arange(len(w)), np.arange(len(w))))]
        rest = w - fit["mean"]
        closed = -0.5 * (len(w) * np.log(2 * np.pi) + np.linalg.slogdet(covariance)[1] + rest @ np.linalg.solve(covariance, rest))
        assert fit["loglik"] == pytest.approx(closed, abs=1e-4)
        assert fit["aic"] == pytest.approx(2 * (fit["p"] + fit["q"] + 2) - 2 * closed, abs=1e-3)
    likely = {(f["p"], f["q"]): f["loglik"] for f in fits}
    assert all(likely[p + 1, q] > likely[p, q] - 1e-3 for p in range(2) for q in range(3))  # more freedom never fits worse


def test_predictions_keep_the_input(spark, planted):
    prep = ML.Prepared(planted, "y", ["cat"], ["x"])
    model = ML.fit_all(prep, {"lr": ML.classifiers("y")["logistic_regression"]})["lr"]
    rows = spark.createDataFrame([("a", 3, "p", 0.1), (None, None, "q", 0.2)], "cat string, x int, prediction string, features double")
    out = ML.predict(model, prep, rows)
    assert out.dtypes[:4] == rows.dtypes and out.columns[4:] == ["predicted_y", "probability_y"]
    got = {r.prediction: r for r in out.collect()}
    assert got["p"].predicted_y == 1 and got["p"].probability_y > 0.9 and 0 <= got["q"].probability_y <= 1
