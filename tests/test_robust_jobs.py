"""Jobs on input that lacks values, classes or columns, and tables that an earlier application left."""

import os
import uuid

import numpy as np
import pytest
from table_checks import ODD, SF, assert_matches_sql
from pyspark.sql import functions as F

from visitlens.ml import models as ML
from visitlens.ml.forecasting import fit_series
from visitlens.operators.cleaning import parse_json_columns
from visitlens.plans import analysis, models, reports
from visitlens.plans.features import segmentation_features_of
from visitlens.sources.sinks import save_table


def test_table_replaced_although_the_catalog_forgot_it(spark):
    name = f"forgotten_{uuid.uuid4().hex[:8]}"
    folder = os.path.join(spark.conf.get("spark.sql.warehouse.dir").replace("file:", "", 1), name)
    spark.range(3).write.parquet(folder)  # a managed table's folder without its catalog entry
    assert save_table(spark.range(5), name).count() == 5
    assert save_table(spark.range(4), name).count() == spark.table(name).count() == 4


@pytest.mark.parametrize("data_dir", [SF, ODD])
def test_every_customer_row_gets_both_segments(spark, data_dir):
    out = analysis.customer_segmentation(spark, data_dir)
    assert out.count() == segmentation_features_of(spark, data_dir).count()
    assert out.where("cluster_direct IS NULL OR cluster_pca IS NULL").count() == 0


def test_training_without_values_or_positives(spark):
    rows = spark.range(60).select(F.lit(0).alias("y"), F.lit(None).cast("double").alias("x"), (F.col("id") % 7).alias("z"),
                                  F.lit("a").alias("c"))
    prep = ML.Prepared(rows, "y", ["c"], ["x", "z"])
    for name in ("logistic_regression", "random_forest", "boosted_trees"):
        model = prep.full(ML.classifiers("y", trees=3)[name].fit(prep.train))
        got = ML.score_classifier(model, prep, rows).agg(F.max("score"), F.max("prediction")).first()
        assert got[0] < 0.5 and got[1] == 0


def test_order_of_noise_and_of_a_planted_series():
    rng = np.random.default_rng(7)
    orders = [fit_series(rng.normal(1000, 300, 365)) for _ in range(20)]
    assert sum((m["p"], m["d"], m["q"]) == (0, 0, 0) for m in orders) > 10
    y = np.zeros(600)
    for t in range(2, 600):
        y[t] = 0.5 * y[t - 1] + 0.35 * y[t - 2] + rng.normal()
    found = fit_series(y)
    assert found["p"] == 2 and found["d"] == 0


def test_missing_column_is_named(spark, scratch):
    table = spark.read.parquet(os.path.join(SF, "web_sessions.parquet")).limit(20)
    table.drop("device").write.parquet(os.path.join(scratch, "web_sessions.parquet"))
    for job in (models.purchase_prediction, models.sales_regression):
        with pytest.raises(ValueError, match="device.deviceCategory"):
            job(spark, scratch)


def test_text_after_a_json_record_is_not_valid(spark):
    """Made-up damaged records."""
    texts = ['{"hits":"3"}', '{"hits":"3"} x', '{"hits":"3"},{"hits":"4"}', '{"hits":', None, ' {"hits":4} ']
    df = spark.createDataFrame([(t,) for t in texts], "totals string")
    got = parse_json_columns(df, {"totals": spark.createDataFrame([], "t struct<hits: bigint>").schema["t"].dataType})
    assert [r.totals and r.totals.hits for r in got.collect()] == [3, None, None, None, None, 4]


@pytest.mark.parametrize("data_dir", [SF, ODD])
def test_product_performance(spark, data_dir):
    assert_matches_sql(reports.product_performance(spark, data_dir), data_dir, reports.PRODUCT_PERFORMANCE_SQL)
