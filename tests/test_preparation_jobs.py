"""Cleaning and feature jobs over whole session tables, and the joins and statistics below them."""

import os

import pytest
from table_checks import ODD, SF
from pyspark.sql import functions as F

from visitlens import schema as S
from visitlens.functions import stats
from visitlens.operators import cleaning as C
from visitlens.operators import features as FT
from visitlens.plans import preparation


def sessions(spark, data_dir):
    return spark.read.schema(S.SESSION).parquet(os.path.join(data_dir, "web_sessions.parquet"))


def gaps(df, skip):
    """How many columns besides ``skip`` hold a NULL."""
    return [c for c, n in df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns if c not in skip]).first().asDict().items() if n]


@pytest.mark.parametrize("data_dir", [SF, ODD])
def test_cleaned_sessions_are_complete_and_scaled(spark, data_dir):
    raw = sessions(spark, data_dir)
    cleaned = preparation.clean_sessions(spark, data_dir)
    assert cleaned.count() == raw.count()
    assert not gaps(cleaned, [*C.ID_COLUMNS, "date"])
    found = cleaned.agg(F.avg("totals_pageviews"), F.stddev_pop("totals_pageviews")).first()
    assert found[0] == pytest.approx(0, abs=1e-6) and found[1] == pytest.approx(1, abs=1e-6)
    hits = raw.agg(F.sum(F.greatest(F.size("hits"), F.lit(0)))).first()[0]
    assert spark.table("clean_sessions_hits").count() == hits


@pytest.mark.parametrize("strategy", ["mean", "median"])
def test_cleaned_table_has_plain_filled_columns(spark, strategy):
    table = preparation.clean_and_engineer(spark, SF, strategy)
    assert all(C.type_class(f.dataType) != "complex" for f in table.schema)
    assert not gaps(table, [*C.ID_COLUMNS, "date"])


def test_engineered_features_keep_every_session_row(spark):
    table = preparation.engineer_features(spark, SF)
    raw = sessions(spark, SF)
    keys = ["fullVisitorId", "visitId"]
    assert table.select(keys).exceptAll(raw.select(keys)).count() == raw.select(keys).exceptAll(table.select(keys)).count() == 0


def test_engineered_features_of_sessions_without_hits(spark, scratch):
    sessions(spark, SF).drop("hits").write.parquet(os.path.join(scratch, "web_sessions.parquet"))
    table = preparation.engineer_features(spark, scratch)
    assert table.count() == sessions(spark, SF).count()
    assert table.columns == ["fullVisitorId", "visitId", *FT.SESSION_FLAG_COLUMNS, *FT.RATIO_COLUMNS]
    assert table.where("conversion_rate > 0").count() == sessions(spark, SF).where("totals.transactions > 0 AND totals.visits IS NOT NULL").count()


def test_sessions_of_a_busy_visitor_are_joined_in_parts(spark):
    setting = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    for name, value in setting.items():
        spark.conf.set(name, value)
    try:
        visitor = F.when(F.col("id") % 3 == 0, "busy").otherwise(F.col("id").cast("string")).alias("fullVisitorId")
        rows = spark.range(0, 60_000, 1, 8).select(visitor, F.col("id").alias("visitId"))
        visitors = rows.groupBy("fullVisitorId").agg(F.count("*").alias("num_transactions"), F.max("visitId").alias("total_revenue"))
        joined = FT.with_visitor_hits(rows, visitors)
        assert len(joined.where("num_transactions = 20000").collect()) == 20_000
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in setting:
            spark.conf.unset(name)


def test_exact_ranks_although_distinct_values_are_underestimated(spark, monkeypatch):
    monkeypatch.setattr(stats.F, "approx_count_distinct", lambda c: F.min(F.lit(1)))
    values = spark.range(3000).select(F.col("id").cast("double").alias("x"))
    assert stats.order_statistics(values, "x", [1, 1500, 3000], collect_limit=20) == {1: 0.0, 1500: 1499.0, 3000: 2999.0}
