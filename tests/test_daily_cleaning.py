"""Sessions cleaned day by day, and the store that rewrites changed days only."""

import os

import pytest
from pyspark.sql import functions as F
from table_checks import ODD, SF, assert_matches_sql, rows_of

from visitlens.plans import preparation
from visitlens.sources.day_store import DayStore


def files_of(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names}


@pytest.mark.parametrize("data_dir", [SF, ODD])
def test_cleaned_by_day_same_as_sql(spark, scratch, data_dir):
    assert_matches_sql(preparation.clean_sessions_by_day(spark, data_dir, scratch), data_dir, preparation.CLEAN_SESSIONS_BY_DAY_SQL)


def test_new_rows_change_their_own_date_only(spark, scratch):
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    table = os.path.join(source, "web_sessions.parquet")
    all_rows = spark.read.parquet(os.path.join(SF, "web_sessions.parquet")).withColumn(
        "date", F.concat(F.substring("date", 1, 6), F.lit("01")))  # a month's few visits on one day
    late = (F.col("date") == "20170301") & (F.col("visitId") % 2 == 0)
    all_rows.where(F.col("date").between("20170201", "20170401") & ~late).write.parquet(table)
    before = rows_of(preparation.clean_sessions_by_day(spark, source, out))
    kept = files_of(out)
    assert rows_of(preparation.clean_sessions_by_day(spark, source, out)) == before and files_of(out) == kept

    all_rows.where(late).write.mode("append").parquet(table)
    after = preparation.clean_sessions_by_day(spark, source, out)
    new = set(files_of(out)) - set(kept)
    assert {k: v for k, v in files_of(out).items() if k in kept} == kept
    assert {d for path in new for d in path.split(os.sep) if d.startswith("day=")} == {"day=20170301"}
    day = lambda rows: [r for r in rows if str(r[1]) != "2017-03-01"]
    assert day(rows_of(after)) == day(before) and after.count() > len(before)


def test_store_forgets_days_gone_from_the_source(spark, scratch):
    store = DayStore(spark, scratch)
    make = lambda rows: rows.select("x", F.col("date").alias("day"))
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "date string, x int")
    assert store.read("x int").count() == 0
    assert store.update(rows, make) == ["a", "b"] and store.update(rows.orderBy("x"), make) == []
    assert store.update(rows.distinct(), make) == ["a"]
    assert store.update(rows.where("x = 2"), make) == [] and rows_of(store.read("x int")) == [(2,)]
    assert store.update(rows.limit(0), make) == [] and store.read("x int").count() == 0
