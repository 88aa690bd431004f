from table_checks import SF

from visitlens.operators.cleaning import impute_constant
from visitlens.plans import features as PF
from visitlens.sources.sessions import preview, read_sessions, table_path


def test_preview_is_the_same_each_time(spark):
    rows = read_sessions(spark, table_path(SF, "web_sessions"), ["fullVisitorId", "visitId"])
    first = [tuple(r) for r in preview(rows, 7, rows.columns).collect()]
    assert len(first) == 7 and first == [tuple(r) for r in preview(rows.repartition(5), 7, rows.columns).collect()]


def test_impute_constant(spark):
    df = spark.createDataFrame([(None, None), ("x", "y")], "a string, b string")
    assert {tuple(r) for r in impute_constant(df, ["a"]).collect()} == {("missing", None), ("x", "y")}


def test_hits_are_not_multiplied_to_count_distinct_values(spark):
    plan = PF.visitor_hit_features_of(spark, SF)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Expand" not in plan
