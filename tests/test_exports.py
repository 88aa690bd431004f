"""Merging exported sessions into the session table, and scoring them."""

import json
import os

import pytest
from table_checks import ODD, SF, assert_matches_sql, rows_of
from pyspark.sql import functions as F

from visitlens import schema as S
from visitlens.ml import models as ML
from visitlens.operators import metrics as M
from visitlens.plans import exports

KEYS = exports.SESSION_KEYS


@pytest.mark.parametrize("data_dir", [SF, ODD])
def test_merge_matches_sql_and_keeps_known_sessions(spark, data_dir):
    report = exports.merge_session_exports(spark, data_dir)
    assert_matches_sql(report, data_dir, exports.MERGE_SESSION_EXPORTS_SQL)
    merged = spark.table("merged_sessions")
    assert merged.schema == S.SESSION
    assert merged.count() == merged.select(KEYS).distinct().count()
    known = spark.read.schema(S.SESSION).parquet(os.path.join(data_dir, "web_sessions.parquet"))
    assert merged.intersect(known).count() == known.select(KEYS).distinct().count()


def test_records_come_from_readable_copies(spark):
    # made-up exports: two copies of one session, each damaged in another place, and a known session
    texts = {"totals": '{"visits":"1","pageviews":4}', "trafficSource": '{"source":"mail"}', "device": "{}", "geoNetwork": "{}", "hits": "[]"}
    row = lambda visitor, **new: (visitor, 1, 1, 5, "20170101", *({**texts, **new}).values())
    raw = spark.createDataFrame(
        [row("a", totals="{broken"), row("a", trafficSource="[]"), row("b"), row(None, hits="{}")], S.EXPORT)
    exported = exports.exported_sessions(raw)
    by_visitor = {r.fullVisitorId: r for r in exported.collect()}
    assert (by_visitor["a"].exported_rows, by_visitor["a"].totals.pageviews, by_visitor["a"].trafficSource.source) == (2, 4, "mail")
    assert by_visitor["a"].totals.visits == 1 and by_visitor[None].hits is None
    known = spark.createDataFrame([("b", 1, 7, 1, 5, "20170101", None, None, None, None, None)] * 2, S.SESSION)
    merged = exports.merged_sessions(known, exported)
    assert merged.schema == S.SESSION
    assert {(r.fullVisitorId, r.visitorId, r.totals is None) for r in merged.collect()} == {("a", None, False), ("b", 7, True), (None, None, False)}
    assert rows_of(exports.merged_sessions(merged, exported)) == rows_of(merged)


def test_only_sessions_with_copies_are_grouped(spark, capsys):
    """Made-up sessions: a known one standing twice, one in both tables, and one that stands alone in each."""
    row = lambda visitor, visits: (visitor, 1, visits, 1, 5, "20170101", None, None, None, None, None)
    known = spark.createDataFrame([row("a", 1), row("a", 2), row("b", 3), row("c", 4)], S.SESSION)
    text = lambda visitor: (visitor, 1, 1, 5, "20170101", '{"visits":1}', "{}", "{}", "{}", "[]")
    exported = exports.exported_sessions(spark.createDataFrame([text("b"), text("d")], S.EXPORT)).localCheckpoint()
    merged = exports.merged_sessions(known, exported)
    assert rows_of(merged) == rows_of(exports.merged_sessions(known, exported, few=0))
    assert [(r.fullVisitorId, r.visitorId) for r in merged.orderBy("fullVisitorId").collect()] == [("a", 2), ("b", 3), ("c", 4), ("d", None)]
    capsys.readouterr()
    merged.explain()
    alone = capsys.readouterr().out.partition("Union")[2].partition("LeftAnti")
    assert alone[1] and "Exchange" not in alone[0]


def test_exports_are_scored_by_the_saved_model(spark, scratch, monkeypatch):
    scored = exports.score_exported_sessions(spark, SF, scratch)
    raw = spark.read.parquet(os.path.join(SF, "session_exports.parquet"))
    first = rows_of(scored)
    assert len(first) == raw.count()
    assert all(0 <= p <= 1 and predicted == (p >= 0.5) for _, _, predicted, p in first)

    def refuse(*_):
        raise AssertionError("trained again")

    monkeypatch.setattr(ML, "Prepared", refuse)
    assert rows_of(exports.score_exported_sessions(spark, SF, scratch)) == first


def test_scores_of_sessions_and_of_their_exports_agree(spark, scratch):
    """Sessions written as JSON get the scores that tell buyers from others."""
    sessions = spark.read.schema(S.SESSION).parquet(os.path.join(SF, "web_sessions.parquet"))
    sessions.write.parquet(os.path.join(scratch, "web_sessions.parquet"))
    as_text = sessions.select(*KEYS, *[F.to_json(c).alias(c) for c in (*S.RECORD_COLUMNS, "hits")])
    as_text.write.parquet(os.path.join(scratch, "session_exports.parquet"))
    scored = exports.score_exported_sessions(spark, scratch, scratch).where("made_purchase IS NOT NULL")
    found = M.classification_metrics(scored.withColumn("made_purchase", F.col("made_purchase").cast("double")), "made_purchase", "probability").first()
    assert found["roc_auc"] > 0.7


def test_missing_export_column_is_named(spark, scratch):
    spark.createDataFrame([("a", 1, json.dumps({}))], "fullVisitorId string, visitId long, totals string").write.parquet(
        os.path.join(scratch, "session_exports.parquet"))
    with pytest.raises(ValueError, match="device"):
        exports.score_exported_sessions(spark, scratch, scratch)
