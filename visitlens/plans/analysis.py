"""Segmentation, value clusters, product recommendations and revenue forecasts."""

from __future__ import annotations

import os

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.columns import yyyymmdd_to_date
from visitlens.ml.clustering import Segmentation, kmeans_on_prepared
from visitlens.ml.forecasting import backtest, forecast_by_key
from visitlens.ml.recommend import Recommender
from visitlens.operators import metrics as M
from visitlens.plans import features as PF
from visitlens.plans.evaluation import POINT_FEATURES
from visitlens.plans.reports import YEAR
from visitlens.sources.sinks import output_root, save_table


def customer_segmentation(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five segments of per-session customers on value and duration, directly and after three
    principal components.

    Side tables: ``customer_segmentation_centroids`` (variant, centroid_id, feature,
    numerical_value in input units) and ``customer_segmentation_silhouette``.
    """
    seg = PF.segmentation_features_of(spark, data_dir)
    direct = Segmentation(seg, POINT_FEATURES, k)
    pca = Segmentation(seg, POINT_FEATURES, k, components=3)
    key = ["customer_id", "device_type", "country"]
    # One table goes through both models: keys may be NULL or repeated, so no join could match them.
    out = direct.assign(name="cluster_direct").select(*key, *POINT_FEATURES, "cluster_direct")
    out = pca.assign(out, name="cluster_pca").select(*key, "cluster_direct", "cluster_pca")
    cents = direct.centroid_rows("direct") + pca.centroid_rows("pca")
    cent_df = save_table(spark.createDataFrame(cents, "variant string, centroid_id bigint, feature string, "
                                                      "numerical_value double"), "customer_segmentation_centroids")
    save_table(M.centroid_profile(cent_df.where("variant = 'direct'"), POINT_FEATURES),
               "customer_segmentation_profile")
    sil = []
    for name, model in (("direct", direct), ("pca", pca)):
        centers = [(i, tuple(c)) for i, c in enumerate(model.centers_in_space(), start=1)]
        row = M.centroid_silhouette(model.prepared.select(vector_to_array(model.space).alias("_x")),
                                    F.col("_x"), centers).first()
        sil.append((name, row["silhouette"], row["points"], row["clusters"]))
    save_table(spark.createDataFrame(sil, "variant string, silhouette double, points bigint, clusters bigint"),
               "customer_segmentation_silhouette")
    return out


VALUE_CATEGORIES = ["device_type_cat", "country_cat"]
VALUE_NUMBERS = ["normalized_transaction_count", "normalized_avg_revenue"]


def value_clusters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """K-means on customer value features (categories one-hot).

    Side tables: ``value_clusters_centroids`` (centroid_id, feature, numerical_value) and
    ``value_clusters_quality`` (Davies-Bouldin index, mean squared distance).
    """
    df = PF.customer_value_features_of(spark, data_dir)
    model, prepared, centroids = kmeans_on_prepared(df, VALUE_CATEGORIES, VALUE_NUMBERS, k)
    out = model.transform(prepared).select("customer_id", "transaction_date",
                                           (F.col("_cluster") + 1).cast("bigint").alias("cluster_id"))
    centers = [(i, tuple(float(v) for v in c)) for i, c in enumerate(model.clusterCenters(), start=1)]
    save_table(centroids, "value_clusters_centroids")
    pts = prepared.select(vector_to_array("features").alias("_x"))
    save_table(M.clustering_metrics(pts, F.col("_x"), centers), "value_clusters_quality")
    return out


def product_recommendations(spark: SparkSession, data_dir: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """Implicit-feedback tastes from July purchases; each buyer's ``k`` best-scored items.

    The model and its id tables are saved; ranking metrics are stored as table
    ``product_recommendations_ranking``.
    """
    inter = PF.user_item_interactions_of(spark, data_dir)
    rec = Recommender(inter, "fullVisitorId", "item_id", "interaction_count")
    rec.save(os.path.join(output_root(spark, out_dir), "product_recommendations", "model"))
    save_table(_ranking_frame(spark, rec, k), "product_recommendations_ranking")
    return rec.recommend(k)


def _ranking_frame(spark: SparkSession, rec: Recommender, k: int) -> DataFrame:
    m = rec.ranking_metrics(k)
    return spark.createDataFrame([(m["mean_average_precision"], m["ndcg"], m["average_rank"])],
                                 "mean_average_precision double, ndcg double, average_rank double")


def ranking_metrics(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """How well the July recommender ranks what buyers bought: one row with mean average
    precision and NDCG at ``k`` over all buyers, and the average 1-based position of a bought
    item among the top ``k`` recommendations (NULL when none is recommended)."""
    inter = PF.user_item_interactions_of(spark, data_dir)
    return _ranking_frame(spark, Recommender(inter, "fullVisitorId", "item_id", "interaction_count"), k)


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the July recommender fits each purchase: its score of every buyer and bought item.

    1 stands for a bought item. The mean squared error is stored as table ``score_pairs_error``.
    """
    inter = PF.user_item_interactions_of(spark, data_dir)
    rec = Recommender(inter, "fullVisitorId", "item_id", "interaction_count")
    score = F.col("predicted_interaction_count_confidence")
    out = rec.score_pairs(inter, "interaction_count").select(
        F.col("fullVisitorId").alias("user_id"), "item_id", "interaction_count", score, ((1 - score) * (1 - score)).alias("squared_error"))
    save_table(out.agg(F.avg("squared_error").alias("mean_squared_error")), "score_pairs_error")
    return out


def _daily_series(spark, data_dir, keys: dict, start=YEAR[0], end=YEAR[1]) -> DataFrame:
    fields = ["totals.transactionRevenue", *keys.values()]
    s = PF.sessions(spark, data_dir, fields, start, end)
    rev = F.coalesce(F.col("totals.transactionRevenue"), F.lit(0))
    days = (s.groupBy(*[F.col(v).alias(k) for k, v in keys.items()], yyyymmdd_to_date("date").alias("day"))
            .agg((F.sum(rev) / F.lit(1_000_000.0)).alias("value")))
    if keys:
        return days
    # A whole shop has a series even without a single visit: days without rows count as 0.
    return days.union(spark.range(1).select(yyyymmdd_to_date(F.lit(start)), F.lit(0.0)))


def revenue_forecast(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    """Daily revenue for the 30 days after the year ends, with 80% intervals.

    The fit report (order, log-likelihood, AIC, variance, MAE, RMSE) is stored as table
    ``revenue_forecast_fit``.
    """
    fc, rep = forecast_by_key(_daily_series(spark, data_dir, {}), [], YEAR[0], YEAR[1], horizon)
    save_table(rep.drop("_all") if "_all" in rep.columns else rep, "revenue_forecast_fit")
    return fc.orderBy("forecast_timestamp")


def revenue_forecast_by_device(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    """One forecast per device category (NULL a series of its own), 30 days, 80% intervals."""
    fc, rep = forecast_by_key(_daily_series(spark, data_dir, {"device_type": "device.deviceCategory"}),
                              ["device_type"], YEAR[0], YEAR[1], horizon)
    save_table(rep, "revenue_forecast_by_device_fit")
    return fc.orderBy("device_type", "forecast_timestamp")


def revenue_forecast_backtest(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    """How good the revenue forecast would have been at the start of each month of 2017, beside a plain mean."""
    origins = [f"2017-{month:02d}-01" for month in range(1, 8)]
    return backtest(_daily_series(spark, data_dir, {}), YEAR[0], origins, horizon).orderBy("origin")


def customer_value_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-value classification, value clusters and the revenue forecast, summarized as
    ``part, name, metric, value`` rows (the parts' own tables are stored as well)."""
    from visitlens.plans.models import high_value_comparison

    rows = []
    comp = high_value_comparison(spark, data_dir)
    for r in comp.metrics.collect():
        for m in ("precision", "recall", "accuracy", "f1_score", "roc_auc", "log_loss"):
            rows.append(("classification", r["model"], m, r[m]))
    value_clusters(spark, data_dir)
    q = spark.table("value_clusters_quality").first()
    rows += [("clustering", "kmeans", "davies_bouldin_index", q[0]), ("clustering", "kmeans", "mean_squared_distance", q[1])]
    fc = revenue_forecast(spark, data_dir)
    fit = spark.table("revenue_forecast_fit").first()
    rows += [("forecast", "arima", m, None if fit[m] is None else float(fit[m]))
             for m in ("p", "d", "q", "log_likelihood", "aic", "variance", "mae", "rmse")]
    total = fc.agg(F.sum("forecast_value")).first()[0]
    rows.append(("forecast", "arima", "next_30_days_revenue", total))
    return spark.createDataFrame(rows, "part string, name string, metric string, value double")


# The jobs of this module: each takes (spark, data_dir) and returns one DataFrame.
JOBS = (
    "customer_segmentation",
    "value_clusters",
    "product_recommendations",
    "ranking_metrics",
    "score_pairs",
    "revenue_forecast",
    "revenue_forecast_by_device",
    "revenue_forecast_backtest",
    "customer_value_analysis",
)
