import numpy as np
import pytest
from pyspark.sql import functions as F

from table_checks import ODD, SF, assert_matches_sql, duck
from visitlens.operators import metrics as M
from visitlens.plans import evaluation as P

CASES = [
    (P.classification_metrics, P.CLASSIFICATION_METRICS_SQL),
    (P.confusion_matrix, P.CONFUSION_MATRIX_SQL),
    (P.roc_curve, P.ROC_CURVE_SQL),
    (P.regression_metrics, P.REGRESSION_METRICS_SQL),
    (P.actual_vs_predicted, P.ACTUAL_VS_PREDICTED_SQL),
    (P.centroid_silhouette, P.CENTROID_SILHOUETTE_SQL),
    (P.clustering_metrics, P.CLUSTERING_METRICS_SQL),
    (P.export_parse_audit, P.EXPORT_PARSE_AUDIT_SQL),
]


@pytest.mark.parametrize("data_dir", [SF, ODD], ids=["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_evaluation_matches_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_auc_matches_pairwise_count(spark):
    rng = np.random.default_rng(7)
    scores = np.round(rng.random(300), 2)
    labels = (rng.random(300) < scores).astype(int)
    df = spark.createDataFrame([(int(y), float(s)) for y, s in zip(labels, scores)], "label int, score double")
    pos, neg = scores[labels == 1], scores[labels == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert abs(M.roc_auc(df) - brute) < 1e-12


def test_auc_one_class_is_null(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.9)], "label int, score double")
    assert M.roc_auc(df) is None


def test_pca_matches_numpy(spark):
    out = {(r[0], r[1], r[2]): r[3:] for r in P.pca_components(spark, ODD).collect()}
    pts = P.segment_points(spark, ODD).toPandas()
    x = pts[P.POINT_FEATURES].to_numpy(dtype=float)
    z = (x - x.mean(0)) / np.where(x.std(0, ddof=1) > 0, x.std(0, ddof=1), 1)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False))
    order = np.argsort(-vals)[:3]
    comps = []
    for i in order:
        v = vecs[:, i]
        comps.append(v if v[np.argmax(np.abs(v))] > 0 else -v)
    proj = z @ np.array(comps).T
    for row, key in zip(proj, zip(pts.customer_id, pts.device_type, pts.country)):
        assert np.allclose(out[key], row, atol=1e-8)


def test_approx_daily_visitors_within_bounds(spark):
    got = {r[0]: r[1] for r in P.approx_daily_visitors(spark, ODD).collect()}
    con = duck(ODD)
    exact = dict(con.execute("SELECT date, count(DISTINCT fullVisitorId) FROM web_sessions GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n
        if n < 100:
            assert got[d] == n


def test_approx_percentiles_ranks(spark):
    rows = P.approx_revenue_percentiles(spark, ODD).orderBy("percentile").collect()
    con = duck(ODD)
    vals = sorted(v for (v,) in con.execute(
        "SELECT coalesce(totals.transactionRevenue, 0) / 1e6 FROM web_sessions "
        "WHERE date BETWEEN '20160801' AND '20170731'").fetchall())
    n = len(vals)
    assert [r[0] for r in rows] == [50, 80, 90, 95, 99]
    prev = -1
    for p, v in rows:
        target = int(np.ceil(p / 100 * n))
        lo = next(i for i, x in enumerate(vals, 1) if x >= v - 1e-9)
        hi = max(i for i, x in enumerate(vals, 1) if x <= v + 1e-9)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
        assert v >= prev
        prev = v


def test_order_statistics_exact_on_heavy_ties(spark):
    from visitlens.functions import stats

    vals = [0.0] * 5000 + [float(i) for i in range(1, 2001)] + [None] * 7
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    srt = sorted(v for v in vals if v is not None)
    ranks = [1, 3000, 5000, 5001, 6000, 7000]
    got = stats.order_statistics(df, "x", ranks, collect_limit=100, accuracy=50)
    assert got == {r: srt[r - 1] for r in ranks}
    assert stats.median(df, "x") == float(np.median(srt))


def test_order_statistics_many_columns_share_passes(spark):
    from visitlens.functions import stats

    rng = np.random.default_rng(9)
    a = [0.0] * 3000 + [float(v) for v in rng.integers(1, 500, 1500)]
    b = [float(v) for v in rng.normal(size=4500)]
    rows = [(x, y if i % 11 else None) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "a double, b double")
    sa = sorted(a)
    sb = sorted(y for _, y in rows if y is not None)
    got = stats.order_statistics_many(df, {"a": [1, 3000, 3001, 4500], "b": [1, 7, len(sb)]},
                                      collect_limit=60, accuracy=40)
    assert got["a"] == {r: sa[r - 1] for r in [1, 3000, 3001, 4500]}
    assert got["b"] == {r: sb[r - 1] for r in [1, 7, len(sb)]}
    med = stats.medians(df, ["a", "b"])
    assert med["a"] == float(np.median(sa)) and med["b"] == pytest.approx(float(np.median(sb)), abs=0)


@pytest.mark.parametrize("data_dir", [SF, ODD], ids=["sf0.001", "odd"])
def test_parsed_exports_match_sql(spark, data_dir):
    from visitlens.plans import exports

    assert_matches_sql(exports.parsed_session_exports(spark, data_dir), data_dir, exports.PARSED_SESSION_EXPORTS_SQL)


def test_parsed_exports_keep_hits_nested(spark):
    from visitlens.plans import exports

    parsed = exports.parse_exports(spark, ODD)
    assert parsed.schema["hits"].dataType.elementType["product"] is not None
    row = parsed.where("size(hits) > 0").select(F.col("hits")[0]["hitNumber"].alias("n")).first()
    assert row["n"] == 1


def test_quality_of_many_clusters(spark):
    """Twelve thousand centroids, against distances worked out one by one."""
    rng = np.random.default_rng(2)
    places, x = rng.uniform(0, 1000, (12_000, 2)), rng.uniform(0, 1000, (300, 2))
    points = spark.createDataFrame(x.tolist(), "u double, v double")
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(places.tolist())], "id int, u double, v double")
    centroids = M.collect_centroids(table, "id", ["u", "v"])
    apart = np.linalg.norm(x[:, None] - places, axis=2)
    own, near = apart.argmin(axis=1), np.sort(apart, axis=1)[:, :2]
    got = M.centroid_silhouette(points, ["u", "v"], centroids).first()
    assert got["clusters"] == 12_000 and got["silhouette"] == pytest.approx((1 - near[:, 0] / near[:, 1]).mean())
    mean = {i: near[own == i, 0].mean() for i in set(own.tolist())}
    worst = [max((mean[i] + mean[j]) / np.linalg.norm(places[i] - places[j]) for j in mean if j != i) for i in mean]
    got = M.clustering_metrics(points, ["u", "v"], centroids).first()
    assert got["davies_bouldin_index"] == pytest.approx(np.mean(worst))
    assert got["mean_squared_distance"] == pytest.approx((near[:, 0] ** 2).mean())
