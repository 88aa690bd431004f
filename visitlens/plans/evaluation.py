"""Evaluation jobs with fixed stand-in scores, clustering quality, components and sketches.

The stand-in score ``min(1, pageviews / 20)`` and prediction ``5 x pageviews`` make metric
operators checkable without a model; the same operators evaluate the trained models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.columns import flag
from visitlens.operators import cleaning as C
from visitlens.operators import metrics as M
from visitlens.operators import sketches as K
from visitlens.plans import features as PF
from visitlens.plans.reports import YEAR
from visitlens.session import materialize

POINT_FEATURES = ["total_revenue", "transaction_count", "avg_transaction_value", "avg_session_duration"]


def standin_scored(spark: SparkSession, data_dir: str, start: str = YEAR[0], end: str = YEAR[1]) -> DataFrame:
    """Session facts with a label, a stand-in score, actual revenue and a stand-in prediction."""
    f = PF.session_facts_of(spark, data_dir, start, end)
    pv = F.coalesce(F.col("pageviews"), F.lit(0))
    return f.select(
        flag(F.col("transactions") > 0).alias("label"),
        F.least(F.lit(1.0), pv / F.lit(20.0)).alias("score"),
        F.col("revenue").alias("actual"),
        (F.lit(5.0) * pv).alias("predicted"),
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, accuracy, F1, ROC AUC and log loss of the stand-in score."""
    return M.classification_metrics(standin_scored(spark, data_dir), "label", "score")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the stand-in rule ``score >= 0.5``."""
    scored = standin_scored(spark, data_dir).withColumn("prediction", flag(F.col("score") >= 0.5))
    return M.confusion_matrix(scored, "pageview_rule", "label", "prediction")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall and false-positive rate of the stand-in score at 21 thresholds."""
    return M.roc_curve(standin_scored(spark, data_dir), "label", "score")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error metrics of the stand-in revenue prediction."""
    return M.regression_metrics(standin_scored(spark, data_dir), "actual", "predicted")


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and means per stand-in prediction bin of width 10."""
    return M.actual_vs_predicted(standin_scored(spark, data_dir), "actual", "predicted")


_SCORED_SQL = f"""
WITH f AS ({PF._FACTS_SQL})
SELECT CASE WHEN transactions > 0 THEN 1 ELSE 0 END AS label,
       least(1.0, coalesce(pageviews, 0)::DOUBLE / 20.0) AS score,
       revenue AS actual, 5.0 * coalesce(pageviews, 0)::DOUBLE AS predicted
FROM f
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH d AS ({_SCORED_SQL}),
c AS (SELECT count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp,
             count(*) FILTER (WHERE score >= 0.5 AND label = 0) AS fp,
             count(*) FILTER (WHERE score < 0.5 AND label = 0) AS tn,
             count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn, count(*) AS n,
             avg(-(label * ln(least(greatest(score, 1e-15), 1 - 1e-15))
                   + (1 - label) * ln(1 - least(greatest(score, 1e-15), 1 - 1e-15)))) AS ll FROM d),
g AS (SELECT score, sum(label) AS pos, sum(1 - label) AS neg FROM d GROUP BY score),
r AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
             AS below FROM g),
a AS (SELECT CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
                  ELSE sum(pos * (below + 0.5 * neg))::DOUBLE / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS auc FROM r),
m AS (SELECT tp::DOUBLE / nullif(tp + fp, 0) AS p, tp::DOUBLE / nullif(tp + fn, 0) AS r,
             (tp + tn)::DOUBLE / nullif(n, 0) AS acc, ll FROM c)
SELECT p AS precision, r AS recall, acc AS accuracy,
       CASE WHEN p + r = 0 THEN NULL ELSE 2 * p * r / (p + r) END AS f1_score, auc AS roc_auc, ll AS log_loss
FROM m, a
"""

CONFUSION_MATRIX_SQL = f"""
WITH d AS ({_SCORED_SQL})
SELECT 'pageview_rule' AS model, label::BIGINT AS actual, (CASE WHEN score >= 0.5 THEN 1 ELSE 0 END)::BIGINT AS predicted,
       count(*)::BIGINT AS count
FROM d GROUP BY 2, 3
"""

ROC_CURVE_SQL = f"""
WITH d AS ({_SCORED_SQL}), t AS (SELECT unnest([{", ".join(repr(t) for t in M.thresholds())}]) AS threshold),
c AS (SELECT t.threshold, count(*) FILTER (WHERE d.score >= t.threshold AND d.label = 1) AS tp,
             count(*) FILTER (WHERE d.score >= t.threshold AND d.label = 0) AS fp,
             count(*) FILTER (WHERE d.label = 1) AS p, count(*) FILTER (WHERE d.label = 0) AS n
      FROM t, d GROUP BY t.threshold)
SELECT threshold::DOUBLE AS threshold, tp::DOUBLE / nullif(p, 0) AS recall, fp::DOUBLE / nullif(n, 0)
       AS false_positive_rate, tp::BIGINT AS true_positives, fp::BIGINT AS false_positives,
       (n - fp)::BIGINT AS true_negatives, (p - tp)::BIGINT AS false_negatives
FROM c
"""

REGRESSION_METRICS_SQL = f"""
WITH d AS (SELECT actual AS a, predicted AS p, actual - predicted AS e FROM ({_SCORED_SQL}))
SELECT avg(abs(e)) AS mean_absolute_error, avg(e * e) AS mean_squared_error, sqrt(avg(e * e)) AS root_mean_squared_error,
       avg(pow(ln(1 + greatest(a, 0)) - ln(1 + greatest(p, 0)), 2)) AS mean_squared_log_error,
       median(abs(e))::DOUBLE AS median_absolute_error,
       CASE WHEN var_pop(a) = 0 THEN NULL ELSE 1 - sum(e * e) / (var_pop(a) * count(*)) END AS r2_score,
       CASE WHEN var_pop(a) = 0 THEN NULL ELSE 1 - var_pop(e) / var_pop(a) END AS explained_variance
FROM d
"""

ACTUAL_VS_PREDICTED_SQL = f"""
SELECT floor(predicted / 10)::BIGINT AS bin, count(*)::BIGINT AS rows, avg(actual) AS mean_actual,
       avg(predicted) AS mean_predicted
FROM ({_SCORED_SQL}) GROUP BY 1 ORDER BY 1
"""


# --- clustering quality on stand-in centroids ------------------------------------------------

def segment_points(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = PF.segmentation_features_of(spark, data_dir)
    cond = None
    for f in POINT_FEATURES:
        c = F.col(f).isNotNull()
        cond = c if cond is None else cond & c
    return seg.where(cond)


def device_centroids(points: DataFrame) -> list[tuple]:
    """Mean point per non-NULL device type, ordered by device type."""
    cents = (points.where(F.col("device_type").isNotNull()).groupBy("device_type")
             .agg(*[F.avg(f).alias(f) for f in POINT_FEATURES]))
    return M.collect_centroids(cents, "device_type", POINT_FEATURES)


def centroid_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centroid silhouette of segmentation points around their device-type mean points."""
    pts = materialize(segment_points(spark, data_dir))
    return M.centroid_silhouette(pts, POINT_FEATURES, device_centroids(pts))


def clustering_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Davies-Bouldin index and mean squared distance around device-type mean points."""
    pts = materialize(segment_points(spark, data_dir))
    return M.clustering_metrics(pts, POINT_FEATURES, device_centroids(pts))


def _squared_distance_sql(a: str, b: str) -> str:
    return " + ".join(f"pow({a}.{f} - {b}.{f}, 2)" for f in POINT_FEATURES)


_DIST = _squared_distance_sql("p", "c")
_ASSIGNED_SQL = f"""
WITH p0 AS ({PF._SEGMENTATION_SQL}),
p AS (SELECT row_number() OVER () AS pid, * FROM p0 WHERE {" AND ".join(f"{f} IS NOT NULL" for f in POINT_FEATURES)}),
c AS (SELECT device_type, {", ".join(f"avg({f}) AS {f}" for f in POINT_FEATURES)} FROM p
      WHERE device_type IS NOT NULL GROUP BY device_type),
d AS (SELECT p.pid, c.device_type AS cid, sqrt({_DIST}) AS dist,
             row_number() OVER (PARTITION BY p.pid ORDER BY sqrt({_DIST}), c.device_type) AS rk
      FROM p, c),
x AS (SELECT pid, max(CASE WHEN rk = 1 THEN dist END) AS a, max(CASE WHEN rk = 1 THEN cid END) AS cid,
             min(CASE WHEN rk > 1 THEN dist END) AS b FROM d GROUP BY pid)
"""

CENTROID_SILHOUETTE_SQL = _ASSIGNED_SQL + """
SELECT CASE WHEN (SELECT count(*) FROM c) < 2 THEN NULL
            ELSE avg(CASE WHEN greatest(a, b) = 0 THEN NULL ELSE (b - a) / greatest(a, b) END) END AS silhouette,
       (SELECT count(*) FROM p)::BIGINT AS points, (SELECT count(*) FROM c)::BIGINT AS clusters
FROM x
"""

CLUSTERING_METRICS_SQL = _ASSIGNED_SQL + f""",
s AS (SELECT cid, avg(a) AS si FROM x GROUP BY cid),
cc AS (SELECT c.* FROM c JOIN s ON c.device_type = s.cid),
pair AS (SELECT s1.cid, max((s1.si + s2.si) / sqrt({_squared_distance_sql('c1', 'c2')})) AS worst
         FROM s s1 JOIN s s2 ON s1.cid <> s2.cid JOIN cc c1 ON c1.device_type = s1.cid
              JOIN cc c2 ON c2.device_type = s2.cid GROUP BY s1.cid)
SELECT (SELECT avg(worst) FROM pair) AS davies_bouldin_index, (SELECT avg(a * a) FROM x) AS mean_squared_distance
"""


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """First three principal components of the four standardized segmentation features."""
    pts = materialize(segment_points(spark, data_dir))
    means, sds, comps = M.principal_components(pts, POINT_FEATURES, 3)
    return pts.select("customer_id", "device_type", "country", *M.project(pts, POINT_FEATURES, means, sds, comps))


# --- sketches and audits ------------------------------------------------------------------

def approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct visitors per day over the whole table."""
    return K.approx_daily_visitors(PF.sessions(spark, data_dir, ["fullVisitorId"]))


def approx_revenue_percentiles(spark: SparkSession, data_dir: str, start: str = YEAR[0], end: str = YEAR[1]) -> DataFrame:
    """Approximate percentiles of per-session revenue over a year."""
    return K.approx_percentiles(PF.customer_transactions_of(spark, data_dir, start, end), "revenue")


def export_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and unparseable JSON values per export date and column."""
    from visitlens.sources.sessions import read_exports, table_path

    return C.export_parse_audit(read_exports(spark, table_path(data_dir, "session_exports")))


EXPORT_PARSE_AUDIT_SQL = "\nUNION ALL ".join(
    f"""SELECT date, '{c}' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE {c} IS NULL)::BIGINT
    AS null_values, count(*) FILTER (WHERE {c} IS NOT NULL AND NOT (CASE WHEN json_valid({c})
    THEN json_type({c}) = '{kind}' ELSE false END))::BIGINT AS bad_values FROM session_exports GROUP BY date"""
    for c, kind in (("device", "OBJECT"), ("geoNetwork", "OBJECT"), ("hits", "ARRAY"), ("totals", "OBJECT"),
                    ("trafficSource", "OBJECT")))


# The jobs of this module: each takes (spark, data_dir) and returns one DataFrame.
JOBS = (
    "classification_metrics",
    "confusion_matrix",
    "roc_curve",
    "regression_metrics",
    "actual_vs_predicted",
    "centroid_silhouette",
    "clustering_metrics",
    "pca_components",
    "approx_daily_visitors",
    "approx_revenue_percentiles",
    "export_parse_audit",
)
