"""Jobs that score purchases, test the forecast on the past and build the sales matrix."""

import numpy as np
import pytest
from table_checks import ODD, SF, assert_matches_sql
from pyspark.sql import functions as F

from visitlens.ml.forecasting import backtest
from visitlens.plans import analysis, models
from visitlens.plans.features import user_item_interactions_of


@pytest.mark.parametrize("data_dir", [SF, ODD])
def test_sales_matrix_matches_sql(spark, data_dir, scratch):
    out = models.sales_model_matrix(spark, data_dir, out_dir=scratch)
    assert_matches_sql(out, data_dir, models.SALES_MODEL_MATRIX_SQL)


def test_sales_matrix_columns_are_parameters(spark, scratch):
    out = models.sales_model_matrix(spark, SF, "conversion_rate", ["is_us", "month"], ["month"], scratch)
    assert out.columns == ["session_id", "conversion_rate", "is_us"]
    with pytest.raises(ValueError, match="no_such"):
        models.sales_model_matrix(spark, SF, features=["no_such"], out_dir=scratch)


@pytest.mark.parametrize("data_dir", [SF, ODD])
def test_every_purchase_is_scored(spark, data_dir):
    out = analysis.score_pairs(spark, data_dir)
    pairs = user_item_interactions_of(spark, data_dir)
    assert out.count() == pairs.count()
    assert out.where("predicted_interaction_count_confidence IS NULL OR squared_error < 0").count() == 0
    error = out.agg(F.avg("squared_error")).first()[0]
    assert spark.table("score_pairs_error").first()[0] == pytest.approx(error, nan_ok=True)


def test_forecast_totals_ignore_later_days(spark):
    """A made-up series that jumps at the origin, and one without any day."""
    rng = np.random.default_rng(3)
    values = rng.normal(100, 5, 130).tolist()
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value double").select(
        F.date_add(F.lit("2017-01-01").cast("date"), F.col("i")).alias("day"), "value")
    jump = rows.withColumn("value", F.when(F.col("day") >= "2017-04-11", 1000.0).otherwise(F.col("value")))
    a, b = (backtest(x, "20170101", ["2017-04-11"]).first() for x in (rows, jump))
    assert a.forecast_total == b.forecast_total and b.actual_total == pytest.approx(30_000)
    assert a.interval_coverage > 0.5 and b.interval_coverage == 0
    assert a.mean_absolute_error >= abs(a.actual_total - a.forecast_total) / 30
    assert b.baseline_absolute_error == pytest.approx(1000 - np.mean(values[:100]))
    empty = backtest(rows.limit(0), "20170101", ["2017-04-11", "2017-05-11"]).collect()
    assert [r.actual_total for r in empty] == [0, 0]


def test_backtest_has_one_row_per_month(spark):
    rows = analysis.revenue_forecast_backtest(spark, SF).collect()
    assert [r.origin.month for r in rows] == list(range(1, 8))
