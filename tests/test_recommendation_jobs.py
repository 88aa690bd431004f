import pytest

from table_checks import ODD
from visitlens.plans import analysis
from visitlens.plans.features import user_item_interactions_of


def test_recommendation_jobs_cover_every_buyer(spark, scratch):
    buyers = {r[0] for r in user_item_interactions_of(spark, ODD).select("fullVisitorId").distinct().collect()}
    recs = analysis.product_recommendations(spark, ODD, out_dir=scratch).collect()
    assert {r["user_id"] for r in recs} == buyers
    for r in recs:
        items = [e["item_id"] for e in r["top_5_recommendations"]]
        scores = [e["predicted_interaction_count_confidence"] for e in r["top_5_recommendations"]]
        assert 1 <= len(items) <= 5 and len(items) == len(set(items))
        assert all(a >= b for a, b in zip(scores, scores[1:]))

    m = analysis.ranking_metrics(spark, ODD).collect()
    assert len(m) == 1
    assert 0 <= m[0]["mean_average_precision"] <= 1 and 0 <= m[0]["ndcg"] <= 1
    assert 1 <= m[0]["average_rank"] <= 5
    stored = spark.table("product_recommendations_ranking").first()
    assert stored["ndcg"] == pytest.approx(m[0]["ndcg"], abs=1e-9)
