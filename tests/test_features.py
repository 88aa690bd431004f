import pytest
from pyspark.sql import functions as F

from table_checks import ODD, SF, assert_matches_sql
from visitlens.plans import features as P

CASES = [
    (P.session_facts, P.SESSION_FACTS_SQL),
    (P.purchase_features, P.PURCHASE_FEATURES_SQL),
    (P.revenue_features, P.REVENUE_FEATURES_SQL),
    (P.customer_transactions, P.CUSTOMER_TRANSACTIONS_SQL),
    (P.high_value_customers, P.HIGH_VALUE_CUSTOMERS_SQL),
    (P.customer_value_features, P.CUSTOMER_VALUE_FEATURES_SQL),
    (P.segmentation_features, P.SEGMENTATION_FEATURES_SQL),
    (P.conversion_features, P.CONVERSION_FEATURES_SQL),
    (P.churn_features, P.CHURN_FEATURES_SQL),
    (P.user_item_interactions, P.USER_ITEM_INTERACTIONS_SQL),
    (P.campaign_performance, P.CAMPAIGN_PERFORMANCE_SQL),
    (P.session_flags, P.SESSION_FLAGS_SQL),
    (P.extract_hits, P.EXTRACT_HITS_SQL),
    (P.visitor_hit_features, P.VISITOR_HIT_FEATURES_SQL),
    (P.ratio_features, P.RATIO_FEATURES_SQL),
    (P.quantile_segments, P.QUANTILE_SEGMENTS_SQL),
    (P.log_revenue_target, P.LOG_REVENUE_TARGET_SQL),
    (P.daily_revenue, P.DAILY_REVENUE_SQL),
    (P.correlated_pairs, P.CORRELATED_PAIRS_SQL),
    (P.profile_columns, P.PROFILE_COLUMNS_SQL),
    (P.empty_columns, P.EMPTY_COLUMNS_SQL),
    (P.train_test_split, P.TRAIN_TEST_SPLIT_SQL),
    (P.impute_session_facts, P.IMPUTE_SESSION_FACTS_SQL),
    (P.standard_scale_facts, P.STANDARD_SCALE_FACTS_SQL),
    (P.label_encode_categories, P.LABEL_ENCODE_CATEGORIES_SQL),
]


@pytest.mark.parametrize("data_dir", [SF, ODD], ids=["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feature_table_matches_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_split_is_stable_under_repartitioning(spark):
    a = P.train_test_split(spark, ODD)
    b = a.repartition(7, F.rand(seed=3))
    assert sorted(a.collect()) == sorted(b.collect())


def test_empty_columns_lists_visitor_id(spark):
    names = [r["column_name"] for r in P.empty_columns(spark, SF).collect()]
    assert "visitorId" in names


def test_scaled_facts_have_unit_deviation(spark):
    df = P.standard_scale_facts(spark, ODD)
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in ("pageviews", "revenue")],
                 *[F.stddev_pop(c).alias(f"s_{c}") for c in ("pageviews", "revenue")]).first()
    assert abs(row["m_pageviews"]) < 1e-9 and abs(row["s_pageviews"] - 1) < 1e-9
    assert abs(row["m_revenue"]) < 1e-9 and abs(row["s_revenue"] - 1) < 1e-9
