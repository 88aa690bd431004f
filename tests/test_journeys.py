"""Reports over many sessions of a visitor, against SQL and on small made-up sessions."""

import os
import re

import pytest
from table_checks import ODD, SF, assert_matches_sql, rows_of

from visitlens import schema as S
from visitlens.operators import journeys as J
from visitlens.plans import journeys


@pytest.mark.parametrize("data_dir", [SF, ODD])
@pytest.mark.parametrize("name", journeys.JOBS)
def test_matches_sql(spark, data_dir, name):
    assert_matches_sql(getattr(journeys, name)(spark, data_dir), data_dir, getattr(journeys, f"{name.upper()}_SQL"))


def hit(action, skus, time=0, order=None, price=2_000_000):
    products = [{"productSKU": s, "productPrice": price} for s in skus]
    return {"time": time, "eCommerceAction": {"action_type": action}, "transaction": {"transactionId": order}, "product": products}


def session(visitor, start, date, source=None, revenue=None, hits=()):
    return {"fullVisitorId": visitor, "visitId": start, "visitStartTime": start, "date": date, "hits": list(hits),
            "trafficSource": {"source": source}, "totals": {"transactionRevenue": revenue}}


@pytest.fixture()
def save(spark, scratch):
    def run(rows):
        spark.createDataFrame(rows, S.SESSION).write.parquet(os.path.join(scratch, "web_sessions.parquet"))
        return scratch

    return run


def test_cart_is_cleared_only_from_the_latest_add_on(spark, save):
    """Made-up carts: bought before the last add, at the same moment, and removed in a later session."""
    folder = save([
        session("a", 10, "20170101", hits=[hit("3", ["x", "y", None]), hit("6", ["x"], 5), hit("3", ["x"], 9, price=3_000_000)]),
        session("a", 20, "20170102", hits=[hit("4", ["y"], None), hit("3", ["z"], 7), hit("6", ["z"], 7)]),
        session("b", 5, "20170102", hits=[hit("6", ["x"])]),
    ])
    assert rows_of(journeys.abandoned_carts(spark, folder)) == [("a", "x", 10_009, 3.0)]


def test_orders_may_span_rows_and_repeat(spark, save):
    one = session("a", 1, "20170101", hits=[hit("6", ["x", "y", "x"], order="o1"), hit("6", ["z"], order="o2")])
    folder = save([one, one, session("b", 2, "20170101", hits=[hit("6", ["z"], order="o1"), hit("6", ["q"])])])
    assert rows_of(journeys.bought_together(spark, folder)) == [("x", "y", 1, 1.0, 1.0, 2.0), ("x", "z", 1, 1.0, 0.5, 1.0), ("y", "z", 1, 1.0, 0.5, 1.0)]


def test_revenue_is_credited_whole(spark, save):
    """One visitor's made-up path over several days, with a tie and a repeated row."""
    day = 86_400
    last = session("a", 3 * day, "20170104", "mail", 6_000_000)
    folder = save([
        session("a", 10, "20170101", "ads"), session("a", day, "20170102", None, 2_000_000), last, last,
        session("a", 4 * day, "20170105", "late"), session("b", 1, "20170101", "none")])
    assert rows_of(journeys.channel_attribution(spark, folder)) == sorted([
        ("ads", None, 8.0, 0.0, 3.0), (None, None, 0.0, 2.0, 3.0), ("mail", None, 0.0, 6.0, 2.0),
        ("late", None, 0.0, 0.0, 0.0), ("none", None, 0.0, 0.0, 0.0)], key=repr)


def test_attribution_shuffles_no_hits(spark, save, monkeypatch, capsys):
    """Too many buyers for a broadcast; one made-up session with a hit is enough to see the plan."""
    folder, kept = save([session("a", 1, "20170101", "ads", 1_000_000, [hit("6", ["x"])])]), []
    monkeypatch.setattr(J, "materialize", lambda df: kept.append(df) or df)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        journeys.channel_attribution(spark, folder)
        kept[0].explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffled = re.findall(r"Exchange\s*\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert shuffled and not [columns for columns in shuffled if "hits#" in columns]


def test_months_without_a_return_have_a_row(spark, save):
    folder = save([session("a", 1, "20161231"), session("a", 2, "20170228", None, 1_000_000), session("b", 3, "20161201")])
    got = [(r.months_since_first, r.cohort_visitors, r.active_visitors, r.retention_rate, r.revenue)
           for r in journeys.cohort_retention(spark, folder).orderBy("months_since_first").collect()]
    assert got == [(0, 2, 2, 1.0, 0.0), (1, 2, 0, 0.0, 0.0), (2, 2, 1, 0.5, 1.0)]


@pytest.mark.parametrize("name", journeys.JOBS)
def test_empty_table_gives_no_rows(spark, save, name):
    assert getattr(journeys, name)(spark, save([])).count() == 0
