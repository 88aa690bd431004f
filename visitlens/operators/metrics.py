"""Model-free evaluation over scored DataFrames.

Metrics take a table of (label, score or prediction) rows rather than a model, so any
scorer can be evaluated and a fixed stand-in score can be checked exactly. Each metric is
one or a few distributed aggregations; only the resulting figures come back.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions import stats
from visitlens.functions.ordering import before_each_part, in_ranges

CLASSIFICATION_COLUMNS = "precision double, recall double, accuracy double, f1_score double, roc_auc double, " \
                         "log_loss double"
REGRESSION_COLUMNS = ("mean_absolute_error double, mean_squared_error double, root_mean_squared_error double, "
                      "mean_squared_log_error double, median_absolute_error double, r2_score double, "
                      "explained_variance double")


def _div(a, b):
    return None if a is None or not b else a / b


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score") -> float | None:
    """Exact ROC AUC: the chance a random positive scores above a random negative, ties half.

    Rows are reduced to distinct scores with positive and negative counts. Negatives ranked
    below each score come from a two-level prefix sum: totals of ranges that hold about equally many
    scores, plus a running sum inside each, so no single task orders all scores.
    """
    y = F.col(label).cast("long")
    d = (scored.select(F.col(score).cast("double").alias("s"), y.alias("y")).where("s IS NOT NULL AND y IS NOT NULL")
         .groupBy("s").agg(F.sum("y").alias("pos"), F.sum(1 - F.col("y")).alias("neg")))
    placed = in_ranges(d, "s")
    earlier = before_each_part(placed, F.sum("neg"))
    w = Window.partitionBy("_part").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("neg").over(w), F.lit(0)) + F.col("_before")
    u = placed.join(F.broadcast(earlier), "_part").select("pos", "neg", (F.col("pos") * (below + F.lit(0.5) * F.col("neg"))).alias("u"))
    row = u.agg(F.sum("u").alias("u"), F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    placed.unpersist()
    return float(row["u"]) / (float(row["P"]) * float(row["N"])) if row["P"] and row["N"] else None


def classification_metrics(scored: DataFrame, label: str = "label", score: str = "score",
                           threshold: float = 0.5) -> DataFrame:
    """Precision, recall, accuracy, F1, ROC AUC and log loss; predicted positive when score >= threshold."""
    y = F.col(label).cast("long")
    s = F.col(score).cast("double")
    pred = s >= F.lit(threshold)
    p = F.least(F.greatest(s, F.lit(1e-15)), F.lit(1 - 1e-15))
    row = scored.agg(
        F.count_if(pred & (y == 1)).alias("tp"), F.count_if(pred & (y == 0)).alias("fp"),
        F.count_if(~pred & (y == 0)).alias("tn"), F.count_if(~pred & (y == 1)).alias("fn"),
        F.count(F.lit(1)).alias("n"),
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
    ).first()
    tp, fp, tn, fn, n = row["tp"], row["fp"], row["tn"], row["fn"], row["n"]
    precision = _div(tp, tp + fp)
    recall = _div(tp, tp + fn)
    f1 = None if precision is None or recall is None or precision + recall == 0 else \
        2 * precision * recall / (precision + recall)
    out = (precision, recall, _div(tp + tn, n), f1, roc_auc(scored, label, score), row["log_loss"])
    return scored.sparkSession.createDataFrame([tuple(None if v is None else float(v) for v in out)],
                                               CLASSIFICATION_COLUMNS)


def confusion_matrix(scored: DataFrame, name: str, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``model, actual, predicted, count`` for the combinations that occur."""
    return (scored.groupBy(F.col(label).cast("bigint").alias("actual"),
                           F.col(prediction).cast("bigint").alias("predicted"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.lit(name).alias("model"), "actual", "predicted", "count"))


def thresholds(step: float = 0.05) -> list[float]:
    n = int(round(1 / step))
    return [round(i * step, 10) for i in range(n + 1)]


def roc_curve(scored: DataFrame, label: str = "label", score: str = "score", points=None) -> DataFrame:
    """Recall, false-positive rate and the four counts per threshold, from one aggregation."""
    points = thresholds() if points is None else points
    y = F.col(label).cast("long")
    s = F.col(score).cast("double")
    aggs = [F.count_if(y == 1).alias("P"), F.count_if(y == 0).alias("N")]
    for i, t in enumerate(points):
        aggs += [F.count_if((s >= F.lit(t)) & (y == 1)).alias(f"tp{i}"),
                 F.count_if((s >= F.lit(t)) & (y == 0)).alias(f"fp{i}")]
    row = scored.agg(*aggs)
    rows = []
    for i, t in enumerate(points):
        tp, fp = F.col(f"tp{i}"), F.col(f"fp{i}")
        fn, tn = F.col("P") - tp, F.col("N") - fp
        rows.append(F.struct(F.lit(float(t)).alias("threshold"), F.try_divide(tp.cast("double"), F.col("P")).alias("recall"),
                             F.try_divide(fp.cast("double"), F.col("N")).alias("false_positive_rate"),
                             tp.alias("true_positives"), fp.alias("false_positives"),
                             tn.alias("true_negatives"), fn.alias("false_negatives")))
    return row.select(F.inline(F.array(*rows)))


def regression_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Seven error metrics, errors being actual minus predicted; NULL where undefined."""
    a = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    e = a - p
    base = scored.select(a.alias("a"), p.alias("p"), e.alias("e"), F.abs(e).alias("ae"))
    row = base.agg(
        F.avg("ae").alias("mae"), F.avg(F.col("e") * F.col("e")).alias("mse"),
        F.avg(F.pow(F.log1p(F.greatest(F.col("a"), F.lit(0.0))) - F.log1p(F.greatest(F.col("p"), F.lit(0.0))), 2))
        .alias("msle"),
        F.sum(F.col("e") * F.col("e")).alias("sse"), F.var_pop("a").alias("va"), F.var_pop("e").alias("ve"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    med = stats.median(base, "ae")
    sst = None if row["va"] is None else row["va"] * row["n"]
    r2 = None if not sst else 1 - row["sse"] / sst
    ev = None if not row["va"] else 1 - row["ve"] / row["va"]
    rmse = None if row["mse"] is None else math.sqrt(row["mse"])
    out = (row["mae"], row["mse"], rmse, row["msle"], med, r2, ev)
    return scored.sparkSession.createDataFrame([tuple(None if v is None else float(v) for v in out)],
                                               REGRESSION_COLUMNS)


def actual_vs_predicted(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                        width: float = 10.0) -> DataFrame:
    """Rows and mean actual and predicted value per prediction bin of ``width``."""
    return (scored.groupBy(F.floor(F.col(prediction) / F.lit(width)).cast("bigint").alias("bin"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(label).alias("mean_actual"),
                 F.avg(prediction).alias("mean_predicted"))
            .orderBy("bin"))


# --- clustering quality --------------------------------------------------------------

def collect_centroids(centroids: DataFrame, key: str, features: list[str]) -> list[tuple]:
    """Bring back a centroid table, ordered by key: a few numbers for each cluster, none for the points."""
    return [(r[key], tuple(float(r[f]) for f in features)) for r in centroids.orderBy(key).collect()]


def assign_nearest(points: DataFrame, features, centroids: list[tuple]) -> DataFrame:
    """Add ``_cluster`` (1-based position in ``centroids``, ties to the first), ``_a`` (distance
    to it) and ``_b`` (distance to the nearest other centroid) with built-in array functions.

    ``features`` is a list of numeric columns or one array column.
    """
    cents = F.from_json(F.lit(json.dumps([[float(v) for v in vec] for _, vec in centroids])), "array<array<double>>")
    if isinstance(features, (list, tuple)):
        x = F.array(*[F.col(f).cast("double") for f in features])
    else:
        x = features

    def dist(c):
        return F.sqrt(F.aggregate(F.zip_with(x, c, lambda u, v: (u - v) * (u - v)), F.lit(0.0), lambda acc, z: acc + z))

    with_d = points.withColumn("_d", F.transform(cents, dist))
    a = F.array_min("_d")
    b = F.element_at(F.array_sort("_d"), 2) if len(centroids) > 1 else F.lit(None).cast("double")
    return with_d.select("*", F.array_position("_d", a).cast("int").alias("_cluster"), a.alias("_a"),
                         b.alias("_b")).drop("_d")


def centroid_silhouette(points: DataFrame, features: list[str], centroids: list[tuple]) -> DataFrame:
    """Mean of (b - a) / max(a, b) over points, in the units of the features."""
    spark = points.sparkSession
    if not centroids:
        return spark.createDataFrame([(None, 0, 0)], "silhouette double, points bigint, clusters bigint")
    assigned = assign_nearest(points, features, centroids)
    s = F.try_divide(F.col("_b") - F.col("_a"), F.greatest("_a", "_b"))
    row = assigned.agg(F.avg(s).alias("sil"), F.count(F.lit(1)).alias("n")).first()
    sil = row["sil"] if len(centroids) >= 2 else None
    return spark.createDataFrame([(sil, row["n"], len(centroids))], "silhouette double, points bigint, clusters bigint")


def clustering_metrics(points: DataFrame, features: list[str], centroids: list[tuple]) -> DataFrame:
    """Davies-Bouldin index over non-empty clusters and mean squared distance to the own centroid."""
    spark = points.sparkSession
    schema = "davies_bouldin_index double, mean_squared_distance double"
    if not centroids:
        return spark.createDataFrame([(None, None)], schema)
    assigned = assign_nearest(points, features, centroids)
    per = {r["_cluster"]: r["s"] for r in assigned.groupBy("_cluster").agg(F.avg("_a").alias("s")).collect()}
    msd = assigned.agg(F.avg(F.col("_a") * F.col("_a"))).first()[0]
    used = sorted(per)
    db = None
    if len(used) >= 2:
        vecs = np.array([centroids[i - 1][1] for i in used], dtype=float)
        spread = np.array([per[i] for i in used])
        worst = []
        for vec, own in zip(vecs, spread):
            apart = np.linalg.norm(vecs - vec, axis=1)
            if (apart > 0).any():
                worst.append(((spread + own)[apart > 0] / apart[apart > 0]).max())
        db = float(np.mean(worst)) if worst else None
    return spark.createDataFrame([(db, None if msd is None else float(msd))], schema)


def centroid_profile(centroids: DataFrame, features: list[str], key: str = "centroid_id") -> DataFrame:
    """Long-form centroids (``key, feature, numerical_value``) pivoted to one row per cluster,
    sorted by the first feature, largest first."""
    return (centroids.groupBy(key).pivot("feature", features).agg(F.max("numerical_value"))
            .orderBy(F.col(features[0]).desc(), key))


def principal_components(df: DataFrame, features: list[str], k: int = 3) -> tuple[list, list, np.ndarray]:
    """Means, sample deviations and the top-``k`` unit eigenvectors (rows) of the covariance of
    the standardized features, each signed so its largest-magnitude loading is positive.

    The covariance matrix comes from one aggregation; the small eigenproblem is solved locally.
    """
    n = len(features)
    aggs = [F.avg(f).alias(f"m{i}") for i, f in enumerate(features)]
    aggs += [F.stddev_samp(f).alias(f"s{i}") for i, f in enumerate(features)]
    aggs += [F.covar_samp(features[i], features[j]).alias(f"c{i}_{j}") for i in range(n) for j in range(i, n)]
    row = df.agg(*aggs).first()
    means = [row[f"m{i}"] for i in range(n)]
    sds = [row[f"s{i}"] for i in range(n)]
    cov = np.zeros((n, n))
    for i in range(n):
        for j in range(i, n):
            c = row[f"c{i}_{j}"]
            ok = sds[i] and sds[j] and c is not None and not math.isnan(sds[i]) and not math.isnan(sds[j])
            cov[i, j] = cov[j, i] = c / (sds[i] * sds[j]) if ok else 0.0
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals, kind="stable")[:k]
    comps = []
    for idx in order:
        v = vecs[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append(v)
    return means, sds, np.array(comps)


def project(df: DataFrame, features: list[str], means, sds, comps, prefix: str = "principal_component_") -> list:
    """Column expressions of the projections of standardized features on the components."""
    z = []
    for f, m, s in zip(features, means, sds):
        if m is None or not s or math.isnan(s):
            z.append(F.lit(0.0))
        else:
            z.append((F.col(f).cast("double") - F.lit(float(m))) / F.lit(float(s)))
    out = []
    for c, v in enumerate(comps):
        expr = F.lit(0.0)
        for zi, w in zip(z, v):
            expr = expr + zi * F.lit(float(w))
        out.append(expr.alias(f"{prefix}{c + 1}"))
    return out
