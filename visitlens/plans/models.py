"""Prediction workflows: train several models on a feature table and compare them on a holdout.

Every workflow splits rows by the md5 bucket of their key (20% held out), fits the
preparation once on the training rows, fits each model on the kept prepared table, and
evaluates all models on the same held-out rows with the model-free metric operators.
Fitted models are saved under the output folder (by default inside the session's
warehouse) together with side tables such as importances and confusion counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.columns import session_key
from visitlens.ml import models as ML
from visitlens.operators import metrics as M
from visitlens.plans import features as PF
from visitlens.session import materialize
from visitlens.sources.sessions import read_scenarios, read_sessions, require_fields, table_path, table_version
from visitlens.sources.sinks import output_root, path_exists, save_table

CLASSIFIER_ROWS = "model string, " + M.CLASSIFICATION_COLUMNS
REGRESSOR_ROWS = "model string, " + M.REGRESSION_COLUMNS


def _out(spark, out_dir, workflow) -> str:
    return os.path.join(output_root(spark, out_dir), workflow)


class Comparison:
    """Result of a classifier or regressor comparison: metric rows and fitted parts."""

    def __init__(self, metrics: DataFrame, models: dict, prep: ML.Prepared, scored: dict, root: str):
        self.metrics, self.models, self.prep, self.scored, self.root = metrics, models, prep, scored, root


def compare_classifiers(spark: SparkSession, df: DataFrame, key, label: str, categorical: list[str],
                        numeric: list[str], names: list[str], workflow: str, out_dir: str | None = None,
                        trees: int = 100) -> Comparison:
    train, test = ML.holdout_split(df, key)
    prep = ML.Prepared(train, label, categorical, numeric, out_dir=out_dir)
    estimators = ML.classifiers(label, trees)
    fitted = ML.fit_all(prep, {n: estimators[n] for n in names if n != "neural_network"})
    if "neural_network" in names:
        fitted["neural_network"] = ML.train_mlp(train, label, categorical, numeric)
    test = materialize(test)
    rows, scored = [], {}
    for name, model in fitted.items():
        s = materialize(ML.score_classifier(model, prep, test))
        scored[name] = s
        rows.append((name, *M.classification_metrics(s, "label", "score").first()))
    root = _out(spark, out_dir, workflow)
    ML.save_models(fitted, os.path.join(root, "models"))
    metrics = spark.createDataFrame(rows, CLASSIFIER_ROWS)
    return Comparison(metrics, fitted, prep, scored, root)


def compare_regressors(spark: SparkSession, df: DataFrame, key, label: str, categorical: list[str],
                       numeric: list[str], estimators: dict, workflow: str, out_dir: str | None = None) -> Comparison:
    train, test = ML.holdout_split(df, key)
    prep = ML.Prepared(train, label, categorical, numeric, out_dir=out_dir)
    fitted = ML.fit_all(prep, estimators)
    test = materialize(test)
    rows, scored = [], {}
    for name, model in fitted.items():
        s = materialize(ML.score_regressor(model, prep, test))
        scored[name] = s
        rows.append((name, *M.regression_metrics(s, "label", "prediction").first()))
    root = _out(spark, out_dir, workflow)
    ML.save_models(fitted, os.path.join(root, "models"))
    return Comparison(spark.createDataFrame(rows, REGRESSOR_ROWS), fitted, prep, scored, root)


def _importance_table(spark, comp: Comparison, names=None, absolute=True) -> DataFrame:
    rows = []
    for name, model in comp.models.items():
        if names is None or name in names:
            rows += ML.importances(model, comp.prep, name, absolute)
    return spark.createDataFrame(rows, "model string, feature string, importance double")


def _confusion_table(comp: Comparison) -> DataFrame:
    out = None
    for name, s in comp.scored.items():
        c = M.confusion_matrix(s, name, "label", "prediction")
        out = c if out is None else out.unionByName(c)
    return out


# --- purchase and revenue from session features ----------------------------------------------

PURCHASE_CATEGORIES = ["traffic_source_cat", "device_type_cat", "country_cat"]
PURCHASE_NUMBERS = ["normalized_pageviews", "normalized_time_on_site"]
CLASSIFIER_NAMES = ["logistic_regression", "random_forest", "boosted_trees", "neural_network"]


def purchase_prediction(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Four purchase classifiers on session features, compared on held-out sessions."""
    from visitlens.operators import features as FT

    require_fields(spark, table_path(data_dir, "web_sessions"), ["date", *PF.FACT_FIELDS])
    df = FT.purchase_features(PF.session_facts_of(spark, data_dir))
    comp = compare_classifiers(spark, df, F.col("session_id"), "made_purchase", PURCHASE_CATEGORIES,
                               PURCHASE_NUMBERS, CLASSIFIER_NAMES, "purchase_prediction", out_dir)
    return comp.metrics


def revenue_prediction(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Linear, ridge, lasso and forest revenue regressors compared on held-out sessions.

    The forest's importances are stored as table ``revenue_prediction_importances``.
    """
    from visitlens.operators import features as FT

    facts = PF.session_facts_of(spark, data_dir)
    df = FT.purchase_features(facts).select("session_id", *PURCHASE_CATEGORIES, *PURCHASE_NUMBERS, "revenue")
    comp = compare_regressors(spark, df, F.col("session_id"), "revenue", PURCHASE_CATEGORIES, PURCHASE_NUMBERS,
                              ML.regressors("revenue"), "revenue_prediction", out_dir)
    imp = _importance_table(spark, comp, ["random_forest"]).select("feature", "importance")
    save_table(imp, "revenue_prediction_importances")
    save_table(ML.split_counts(spark, os.path.join(comp.root, "models", "random_forest"), comp.prep, "random_forest"),
               "revenue_prediction_split_counts")
    return comp.metrics


# --- visitor conversion and churn ---------------------------------------------------------

VISITOR_CATEGORIES = ["device_category", "country", "traffic_medium"]
VISITOR_NUMBERS = ["num_visits", "avg_time_on_site", "avg_pageviews", "total_pageviews", "total_time_on_site"]
THREE = ["logistic_regression", "random_forest", "boosted_trees"]


def _visitor_workflow(spark, df, label, numbers, workflow, out_dir) -> DataFrame:
    comp = compare_classifiers(spark, df, F.col("fullVisitorId"), label, VISITOR_CATEGORIES, numbers, THREE,
                               workflow, out_dir)
    save_table(_confusion_table(comp), f"{workflow}_confusion")
    save_table(_importance_table(spark, comp), f"{workflow}_importances")
    weights = ML.linear_weights(comp.models["logistic_regression"], comp.prep)
    save_table(weights.select(F.lit("logistic_regression").alias("model"), "*"), f"{workflow}_weights")
    return comp.metrics


def conversion_prediction(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which visitors convert, from a month of visits; confusion counts and importances are
    stored as tables ``conversion_prediction_confusion`` and ``conversion_prediction_importances``."""
    df = PF.conversion_features_of(spark, data_dir)
    return _visitor_workflow(spark, df, "has_converted", VISITOR_NUMBERS + ["days_since_first_visit"],
                             "conversion_prediction", out_dir)


def churn_prediction(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which visitors churn (inactive more than 30 days at 2017-08-01), with confusion counts
    and importances stored as tables."""
    df = PF.churn_features_of(spark, data_dir)
    return _visitor_workflow(spark, df, "churned", VISITOR_NUMBERS + ["days_as_customer", "total_transactions"],
                             "churn_prediction", out_dir)


# --- customer value ---------------------------------------------------------------------------

VALUE_CATEGORIES = ["device_type_cat", "country_cat"]
VALUE_NUMBERS = ["normalized_transaction_count", "normalized_avg_revenue"]


def high_value_comparison(spark, data_dir, out_dir=None) -> Comparison:
    df = PF.customer_value_features_of(spark, data_dir)
    comp = compare_classifiers(spark, df, F.col("customer_id"), "high_value_status", VALUE_CATEGORIES,
                               VALUE_NUMBERS, ["logistic_regression", "random_forest"], "high_value_prediction",
                               out_dir)
    curves = None
    for name, s in comp.scored.items():
        c = M.roc_curve(s, "label", "score").select(F.lit(name).alias("model"), "*")
        curves = c if curves is None else curves.unionByName(c)
    save_table(curves, "high_value_prediction_roc")
    save_table(_importance_table(spark, comp, ["random_forest"]), "high_value_prediction_importances")
    return comp


def high_value_prediction(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Logistic regression and a forest classifying high-value customers; ROC curves and the
    forest's importances are stored as tables."""
    return high_value_comparison(spark, data_dir, out_dir).metrics


# --- campaigns ------------------------------------------------------------------------------

CAMPAIGN_CATEGORIES = ["source", "medium", "campaign"]
CAMPAIGN_NUMBERS = ["day_of_week", "month", "normalized_users", "normalized_pageviews"]


def campaign_key():
    return F.concat_ws("|", F.date_format("date", "yyyyMMdd"), F.coalesce("source", F.lit("")),
                       F.coalesce("medium", F.lit("")), F.coalesce("campaign", F.lit("")))


def _campaign_folder(spark: SparkSession, data_dir: str, out_dir: str | None) -> str:
    """Where the campaign models of the present session table are kept."""
    version = table_version(read_sessions(spark, table_path(data_dir, "web_sessions")))
    return os.path.join(_out(spark, out_dir, "campaign_optimization"), version)


def campaign_optimization(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Four classifiers on daily campaign performance, ranked by F1; the best is saved."""
    df = PF.campaign_performance_of(spark, data_dir)
    comp = compare_classifiers(spark, df, campaign_key(), "made_purchase", CAMPAIGN_CATEGORIES, CAMPAIGN_NUMBERS,
                               CLASSIFIER_NAMES, "campaign_optimization", out_dir)
    rows = sorted(comp.metrics.collect(), key=lambda r: (r["f1_score"] is None, -(r["f1_score"] or 0), r["model"]))
    root = _campaign_folder(spark, data_dir, out_dir)
    comp.models[rows[0]["model"]].write().overwrite().save(os.path.join(root, "best_model"))
    spark.range(1).write.mode("overwrite").parquet(os.path.join(root, "finished"))
    return spark.createDataFrame([(*r, i + 1) for i, r in enumerate(rows)], CLASSIFIER_ROWS + ", rank bigint")


def score_campaign_scenarios(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the hand-written campaign rows with the rank-1 campaign classifier.

    The saved model is used. Only if there is none for the present session table, all four are trained.
    """
    root = _campaign_folder(spark, data_dir, out_dir)
    if not path_exists(spark, os.path.join(root, "finished", "_SUCCESS")):
        campaign_optimization(spark, data_dir, out_dir)
    model = ML.load_model(os.path.join(root, "best_model"))
    scen = ML.cast_numeric(read_scenarios(spark, table_path(data_dir, "campaign_scenarios")), CAMPAIGN_NUMBERS)
    p1 = ML.positive_probability()
    return model.transform(scen).select(
        "scenario_id", (p1 >= 0.5).cast("bigint").alias("predicted_made_purchase"), p1.alias("probability"))


# --- sales regression on engineered session features -------------------------------------------

SALES_FEATURES = ["pageviews_per_session", "is_bounce", "is_mobile", "is_tablet", "is_desktop", "is_organic_search",
                  "is_paid_search", "is_referral", "is_us", "avg_pageviews_per_session", "conversion_rate",
                  "day_of_week", "is_weekend", "month", "quarter"]


def sales_table(spark, data_dir, start=PF.YEAR[0], end=PF.YEAR[1]) -> DataFrame:
    """Session flags and ratios by row with the session key and the transactions label."""
    from visitlens.operators import features as FT

    fields = sorted(set(PF.FLAG_FIELDS + PF.RATIO_FIELDS))
    s = PF.sessions(spark, data_dir, fields, start, end)
    visitors = PF.visitor_hit_features_of(spark, data_dir, start, end)
    return FT.with_visitor_hits(s, visitors).select(
        session_key().alias("session_id"), *FT.session_flag_columns(), *FT.ratio_columns("hits"),
        F.coalesce(F.col("totals.transactions"), F.lit(0)).cast("double").alias("totals_transactions"))


def sales_model_matrix(spark: SparkSession, data_dir: str, label: str = "totals_transactions", features=tuple(SALES_FEATURES),
                       exclude=(), out_dir: str | None = None) -> DataFrame:
    """Training rows for sales regression from session totals alone, also written as CSV with a header.

    Gaps are filled from the sessions of the same date. The result has the session's key,
    ``label`` and those of ``features`` not in ``exclude``; a column that doesn't exist is named.
    """
    from visitlens.operators import features as FT
    from visitlens.operators.cleaning import require_columns
    from visitlens.sources.sinks import write_csv

    fields = sorted({"fullVisitorId", "visitId", *PF.FLAG_FIELDS, "totals.visits", "totals.transactions", "totals.transactionRevenue"})
    require_fields(spark, table_path(data_dir, "web_sessions"), ["date", *fields])
    table = FT.fill_from_same_day(PF.sessions(spark, data_dir, fields, *PF.YEAR)).select(
        session_key().alias("session_id"), F.col("totals.transactions").alias("totals_transactions"),
        *FT.session_flag_columns(), *FT.ratio_columns("totals"))
    wanted = ["session_id", label, *[f for f in features if f not in exclude]]
    require_columns(table, wanted)
    out = table.select(*wanted)
    write_csv(out, os.path.join(_out(spark, out_dir, "sales_model_matrix"), "csv"))
    return out


SALES_MODEL_MATRIX_SQL = """
WITH s AS (
  SELECT fullVisitorId || visitId AS session_id, date, strptime(date, '%Y%m%d') AS day, totals.pageviews AS pageviews, totals.visits AS visits,
         coalesce(totals.bounces, 0) AS bounces, coalesce(totals.transactions, 0) AS transactions, device.deviceCategory AS device,
         trafficSource.medium AS medium, geoNetwork.country AS country
  FROM web_sessions WHERE date BETWEEN '20160801' AND '20170731'
),
value AS (
  SELECT date, 'device' AS kind, device AS v FROM s UNION ALL SELECT date, 'medium', medium FROM s UNION ALL SELECT date, 'country', country FROM s
),
ranked AS (
  SELECT date, kind, v, row_number() OVER (PARTITION BY date, kind ORDER BY count(*) DESC, v) AS place
  FROM value WHERE v IS NOT NULL GROUP BY date, kind, v
),
day AS (
  SELECT date, max(v) FILTER (kind = 'device') AS device, max(v) FILTER (kind = 'medium') AS medium, max(v) FILTER (kind = 'country') AS country
  FROM ranked WHERE place = 1 GROUP BY date
),
middle AS (SELECT date, median(pageviews) AS pageviews, median(visits) AS visits FROM s GROUP BY date),
f AS (
  SELECT session_id, s.day, bounces, transactions, coalesce(s.pageviews, m.pageviews)::DOUBLE AS pageviews,
         coalesce(s.visits, m.visits)::DOUBLE AS visits, coalesce(s.device, d.device) AS device,
         coalesce(s.medium, d.medium) AS medium, coalesce(s.country, d.country) AS country
  FROM s LEFT JOIN day d ON d.date = s.date LEFT JOIN middle m ON m.date = s.date
)
SELECT session_id, transactions AS totals_transactions, pageviews AS pageviews_per_session, (bounces > 0)::BIGINT AS is_bounce,
       coalesce(device = 'mobile', false)::BIGINT AS is_mobile, coalesce(device = 'tablet', false)::BIGINT AS is_tablet,
       coalesce(device = 'desktop', false)::BIGINT AS is_desktop, coalesce(medium = 'organic', false)::BIGINT AS is_organic_search,
       coalesce(medium = 'cpc', false)::BIGINT AS is_paid_search, coalesce(medium = 'referral', false)::BIGINT AS is_referral,
       coalesce(country = 'United States', false)::BIGINT AS is_us,
       pageviews / if(visits = 0, 1, visits) AS avg_pageviews_per_session, transactions / if(visits = 0, 1, visits) AS conversion_rate,
       isodow(day) - 1 AS day_of_week, (isodow(day) > 5)::BIGINT AS is_weekend, month(day) AS month, quarter(day) AS quarter
FROM f
"""


def sales_regression(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A 100-tree forest predicting transactions per session from fifteen engineered features.

    Side outputs: the feature table as CSV with a header, the ten most important features
    (table ``sales_regression_importances``) and actual-versus-predicted bins (table
    ``sales_regression_bins``).
    """
    from pyspark.ml.regression import RandomForestRegressor

    from visitlens.operators.cleaning import impute_median
    from visitlens.sources.sinks import write_csv

    require_fields(spark, table_path(data_dir, "web_sessions"),
                   sorted({"date", *PF.FLAG_FIELDS, *PF.RATIO_FIELDS, *PF.VISITOR_HIT_FIELDS}))
    table = materialize(sales_table(spark, data_dir))  # medians and training read it again
    table = materialize(impute_median(table, SALES_FEATURES))
    root = _out(spark, out_dir, "sales_regression")
    write_csv(table, os.path.join(root, "features_csv"))
    est = {"random_forest": RandomForestRegressor(featuresCol=ML.FEATURES, labelCol="totals_transactions",
                                                  numTrees=100, seed=ML.SEED)}
    comp = compare_regressors(spark, table, F.col("session_id"), "totals_transactions", [], SALES_FEATURES, est,
                              "sales_regression", out_dir)
    imp = _importance_table(spark, comp).orderBy(F.col("importance").desc(), "feature").limit(10)
    save_table(imp.select("feature", "importance"), "sales_regression_importances")
    save_table(M.actual_vs_predicted(comp.scored["random_forest"], "label", "prediction", 1.0), "sales_regression_bins")
    return comp.metrics


# The jobs of this module: each takes (spark, data_dir) and returns one DataFrame.
JOBS = (
    "purchase_prediction",
    "revenue_prediction",
    "conversion_prediction",
    "churn_prediction",
    "high_value_prediction",
    "campaign_optimization",
    "score_campaign_scenarios",
    "sales_model_matrix",
    "sales_regression",
)
