"""Jobs that train models: their rows, the laws their results keep, and the tables and models they leave."""

import datetime
import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from table_checks import SF

from visitlens.functions.columns import in_holdout
from visitlens.ml.models import score_regressor
from visitlens.operators import features as FT
from visitlens.operators import metrics as M
from visitlens.plans import analysis, models, preparation
from visitlens.plans import features as PF
from visitlens.sources.sessions import read_sessions, table_path

THREE = {"logistic_regression", "random_forest", "boosted_trees"}


def check_classifiers(rows, names):
    assert {r.model for r in rows} == names and len(rows) == len(names)
    for r in rows:
        for m in ("precision", "recall", "accuracy", "f1_score", "roc_auc"):
            assert r[m] is None or 0 <= r[m] <= 1
        assert r.log_loss >= 0
        if r.f1_score:
            assert r.f1_score == pytest.approx(2 * r.precision * r.recall / (r.precision + r.recall))


def check_regressors(rows, names):
    assert {r.model for r in rows} == names and len(rows) == len(names)
    for r in rows:
        assert r.root_mean_squared_error == pytest.approx(math.sqrt(r.mean_squared_error))
        assert r.root_mean_squared_error >= r.mean_absolute_error >= 0
        assert r.explained_variance is None or r.explained_variance >= r.r2_score - 1e-9


def holdout(df, key):
    return df.where(in_holdout(F.col(key), 20, 42))


def check_confusion(spark, job, features, label):
    """The counts of each model add up to the visitors held out, by their true class."""
    counts = spark.table(f"{job}_confusion").groupBy("model", "actual").agg(F.sum("count").alias("n")).collect()
    want = {r[0]: r["count"] for r in holdout(features, "fullVisitorId").groupBy(F.col(label).cast("int")).count().collect()}
    for name in THREE:
        assert {int(r.actual): r.n for r in counts if r.model == name} == want


def test_conversion_and_churn(spark, scratch):
    for job, features, label in ((models.conversion_prediction, PF.conversion_features_of, "has_converted"),
                                 (models.churn_prediction, PF.churn_features_of, "churned")):
        check_classifiers(job(spark, SF, scratch).collect(), THREE)
        df = features(spark, SF)
        check_confusion(spark, job.__name__, df, label)
        importances = spark.table(f"{job.__name__}_importances")
        inputs = set(df.columns) - {"fullVisitorId", label}
        assert {r.feature for r in importances.where("model = 'random_forest'").collect()} == inputs
        assert importances.where("importance < 0 OR importance IS NULL").count() == 0
        weights = spark.table(f"{job.__name__}_weights").where("processed_input = 'Intercept'")
        assert weights.count() == 1


def test_purchase_prediction_saves_models_that_score_alike(spark, scratch):
    rows = {r.model: r for r in models.purchase_prediction(spark, SF, scratch).collect()}
    check_classifiers(list(rows.values()), THREE | {"neural_network"})
    assert rows["logistic_regression"].roc_auc > 0.6
    facts = FT.purchase_features(PF.session_facts_of(spark, SF))
    saved = PipelineModel.load(f"{scratch}/purchase_prediction/models/logistic_regression")
    scored = saved.transform(holdout(facts, "session_id").withColumns(
        {c: F.col(c).cast("double") for c in models.PURCHASE_NUMBERS}))
    again = M.classification_metrics(scored.select(
        F.col("made_purchase").alias("label"), models.ML.positive_probability().alias("score"))).first()
    assert again.roc_auc == pytest.approx(rows["logistic_regression"].roc_auc)


def test_revenue_prediction(spark, scratch):
    rows = models.revenue_prediction(spark, SF, scratch).collect()
    check_regressors(rows, {"linear", "ridge", "lasso", "random_forest"})
    importances = {r.feature: r.importance for r in spark.table("revenue_prediction_importances").collect()}
    assert set(importances) == {*models.PURCHASE_CATEGORIES, *models.PURCHASE_NUMBERS}
    assert sum(importances.values()) == pytest.approx(1)
    load = lambda name: np.array(PipelineModel.load(f"{scratch}/revenue_prediction/models/{name}").stages[-1].coefficients)
    plain, ridge, lasso = map(load, ("linear", "ridge", "lasso"))
    assert np.linalg.norm(ridge) < np.linalg.norm(plain)
    assert (lasso == 0).sum() >= (plain == 0).sum()


def test_high_value_prediction_and_clusters(spark, scratch):
    rows = models.high_value_prediction(spark, SF, scratch).collect()
    check_classifiers(rows, {"logistic_regression", "random_forest"})
    curves = spark.table("high_value_prediction_roc")
    assert {r.model for r in curves.select("model").distinct().collect()} == {r.model for r in rows}
    inputs = PF.customer_value_features_of(spark, SF)
    found = analysis.value_clusters(spark, SF)
    assert found.columns == ["customer_id", "transaction_date", "cluster_id"]
    assert found.count() == inputs.count() and found.where("cluster_id NOT BETWEEN 1 AND 5").count() == 0
    centers = spark.table("value_clusters_centroids")
    assert centers.groupBy("centroid_id").count().select("count").distinct().count() == 1
    quality = spark.table("value_clusters_quality").first()
    assert quality[0] > 0 and quality[1] >= 0


def test_campaign_models_are_ranked_and_used_again(spark, scratch, monkeypatch):
    rows = models.campaign_optimization(spark, SF, scratch).collect()
    check_classifiers(rows, THREE | {"neural_network"})
    order = sorted(rows, key=lambda r: (r.f1_score is None, -(r.f1_score or 0), r.model))
    assert [r["rank"] for r in order] == [1, 2, 3, 4]

    def no_training(*args, **kwargs):
        raise AssertionError("the saved model should be used")

    monkeypatch.setattr(models, "compare_classifiers", no_training)
    scored = models.score_campaign_scenarios(spark, SF, scratch).collect()
    assert len({r.scenario_id for r in scored}) == len(scored) == 64
    assert all(0 <= r.probability <= 1 and r.predicted_made_purchase == (r.probability >= 0.5) for r in scored)


def check_forecast(rows):
    assert [r.forecast_timestamp for r in rows] == [datetime.date(2017, 8, 1) + datetime.timedelta(i) for i in range(30)]
    widths = [r.prediction_interval_upper_bound - r.prediction_interval_lower_bound for r in rows]
    assert all(b >= a - 1e-9 for a, b in zip(widths, widths[1:])) and widths[0] >= 0
    for r in rows:
        assert r.prediction_interval_lower_bound <= r.forecast_value <= r.prediction_interval_upper_bound
        assert r.standard_error >= 0 and r.confidence_level == 0.8


def test_forecasts(spark):
    check_forecast(analysis.revenue_forecast(spark, SF).collect())
    assert spark.table("revenue_forecast_fit").count() == 1
    by_device = {}
    for r in analysis.revenue_forecast_by_device(spark, SF).collect():
        by_device.setdefault(r.device_type, []).append(r)
    year = read_sessions(spark, table_path(SF, "web_sessions"), ["device.deviceCategory"], *PF.YEAR)
    assert set(by_device) == {r[0] for r in year.select("device.deviceCategory").distinct().collect()}
    for rows in by_device.values():
        check_forecast(rows)


def test_forecast_of_a_table_without_visits(spark, scratch):
    read_sessions(spark, table_path(SF, "web_sessions")).limit(0).write.parquet(f"{scratch}/web_sessions.parquet")
    rows = analysis.revenue_forecast(spark, scratch).collect()
    check_forecast(rows)
    assert {r.forecast_value for r in rows} == {0.0}


def test_customer_value_analysis(spark):
    rows = analysis.customer_value_analysis(spark, SF).collect()
    found = {(r.part, r.name, r.metric): r.value for r in rows}
    assert len(found) == len(rows) and {r.part for r in rows} == {"classification", "clustering", "forecast"}
    total = analysis.revenue_forecast(spark, SF).agg(F.sum("forecast_value")).first()[0]
    assert found["forecast", "arima", "next_30_days_revenue"] == pytest.approx(total)


def test_prepare_sessions_exports_every_row(spark, scratch):
    pairs = preparation.prepare_sessions(spark, SF, scratch).collect()
    assert all(abs(r.correlation) > 0.9 and r.feature_1 != r.feature_2 for r in pairs) and pairs
    table = spark.read.csv(f"{scratch}/prepare_sessions/features_csv", header=True, inferSchema=True)
    assert table.count() == read_sessions(spark, table_path(SF, "web_sessions"), ["visitId"]).count()
    scaled = table.agg(F.avg("session_duration_seconds"), F.stddev_pop("session_duration_seconds")).first()
    assert scaled[0] == pytest.approx(0, abs=1e-9) and scaled[1] == pytest.approx(1)


def test_sales_regression(spark, scratch):
    check_regressors(models.sales_regression(spark, SF, scratch).collect(), {"random_forest"})
    top = spark.table("sales_regression_importances")
    assert top.count() == 10 and {r.feature for r in top.collect()} <= set(models.SALES_FEATURES)
    held = holdout(models.sales_table(spark, SF), "session_id").count()
    assert spark.table("sales_regression_bins").agg(F.sum("rows")).first()[0] == held
