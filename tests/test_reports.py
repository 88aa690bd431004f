import pytest

from table_checks import ODD, SF, assert_matches_sql
from visitlens.plans import reports as P

CASES = [
    (P.traffic_kpi_report, P.TRAFFIC_KPI_REPORT_SQL),
    (P.traffic_source_distribution, P.TRAFFIC_SOURCE_DISTRIBUTION_SQL),
    (P.engagement_by_device, P.ENGAGEMENT_BY_DEVICE_SQL),
    (P.engagement_by_country, P.ENGAGEMENT_BY_COUNTRY_SQL),
    (P.engagement_depth, P.ENGAGEMENT_DEPTH_SQL),
    (P.content_engagement, P.CONTENT_ENGAGEMENT_SQL),
    (P.user_flow, P.USER_FLOW_SQL),
    (P.engagement_by_loyalty, P.ENGAGEMENT_BY_LOYALTY_SQL),
    (P.event_engagement, P.EVENT_ENGAGEMENT_SQL),
    (P.time_to_purchase, P.TIME_TO_PURCHASE_SQL),
    (P.cross_device_usage, P.CROSS_DEVICE_USAGE_SQL),
    (P.conversion_by_source, P.CONVERSION_BY_SOURCE_SQL),
    (P.conversion_by_device, P.CONVERSION_BY_DEVICE_SQL),
    (P.conversion_by_country, P.CONVERSION_BY_COUNTRY_SQL),
    (P.session_funnel, P.SESSION_FUNNEL_SQL),
]


@pytest.mark.parametrize("data_dir", [SF, ODD], ids=["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_reports_read_narrow_schema(spark):
    plan = P.content_engagement(spark, SF)._jdf.queryExecution().executedPlan().toString()
    assert "pageTitle" not in plan and "eventInfo" not in plan
    assert "PushedFilters" in plan and "date" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_user_flow_merges_copies(spark):
    from pyspark.sql import functions as F
    from visitlens.operators.reports import page_transitions
    from visitlens.schema import SESSION

    def hit(n, path, kind="PAGE"):
        return {"hitNumber": n, "type": kind, "page": {"pagePath": path, "pageTitle": None}}

    rows = [
        # two copies of one visit, so each hit repeats and pairs with its own copy
        {"fullVisitorId": "1", "visitId": 10, "date": "20170101", "hits": [hit(2, "/b"), hit(1, "/a")]},
        {"fullVisitorId": "1", "visitId": 10, "date": "20170101", "hits": [hit(1, "/a"), hit(2, "/b")]},
        {"fullVisitorId": "2", "visitId": 10, "date": "20170101", "hits": [hit(1, "/a"), hit(2, "/e", "EVENT"),
                                                                          hit(3, None), hit(4, "/a")]},
        {"fullVisitorId": "3", "visitId": 11, "date": "20170101", "hits": None},
        {"fullVisitorId": "3", "visitId": 12, "date": "20170101", "hits": []},
    ]
    df = spark.createDataFrame(rows, SESSION)
    got = {(r[0], r[1]): r[2] for r in page_transitions(df).collect()}
    assert got == {("/a", "/a"): 1, ("/a", "/b"): 1, ("/b", "/b"): 1, (None, "/a"): 1}
    assert page_transitions(df.repartition(3, F.rand())).count() == 4


@pytest.mark.parametrize("op", ["engagement_depth", "user_flow", "cross_device_usage", "time_to_purchase",
                                "content_engagement", "event_engagement", "session_funnel"])
def test_reports_do_not_depend_on_partitioning(spark, op):
    from pyspark.sql import functions as F
    from table_checks import rows_of
    from visitlens.operators import reports as R
    from visitlens.sources.sessions import read_sessions

    s = read_sessions(spark, f"{ODD}/web_sessions.parquet", start="20170101", end="20170331")
    fn = getattr(R, op)
    assert rows_of(fn(s)) == rows_of(fn(s.repartition(7, F.rand(seed=1))))


def test_session_funnel_counts_each_session_once(spark):
    import datetime
    from visitlens.operators.reports import session_funnel
    from visitlens.schema import SESSION

    def hit(code):
        return {"hitNumber": 1, "type": "PAGE", "eCommerceAction": {"action_type": code}}

    d1, d2 = "20170101", "20170102"
    rows = [
        # one session delivered twice: detail view and add to cart, counted once
        {"fullVisitorId": "1", "visitId": 10, "date": d1, "hits": [hit("2"), hit("3")]},
        {"fullVisitorId": "1", "visitId": 10, "date": d1, "hits": [hit("3"), hit("2")]},
        # the same visit id under another visitor is another session; a NULL code reaches nothing
        {"fullVisitorId": "2", "visitId": 10, "date": d1, "hits": [hit(None), hit("6")]},
        {"fullVisitorId": "3", "visitId": 11, "date": d1, "hits": None},
        {"fullVisitorId": "3", "visitId": 12, "date": d1, "hits": []},
        # a visit split over two rows of one day merges its steps; on the next day it counts again
        {"fullVisitorId": "4", "visitId": 13, "date": d1, "hits": [hit("1")]},
        {"fullVisitorId": "4", "visitId": 13, "date": d1, "hits": [hit("5"), hit("4"), hit("0")]},
        {"fullVisitorId": "4", "visitId": 13, "date": d2, "hits": [hit("6")]},
    ]
    got = [tuple(r) for r in session_funnel(spark.createDataFrame(rows, SESSION)).collect()]
    assert got == [(datetime.date(2017, 1, 1), 5, 1, 1, 1, 1, 1),
                   (datetime.date(2017, 1, 2), 1, 0, 0, 0, 0, 1)]
