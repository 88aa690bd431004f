import os

import pytest
from pyspark.sql import functions as F

from table_checks import ODD, rows_of
from visitlens.operators import cleaning as C
from visitlens.sources import sessions as SS
from visitlens.sources import sinks as K


def test_csv_round_trip_flattens_records(spark, scratch):
    df = spark.createDataFrame([(1, "a", (2, "x"), [1, 2]), (2, None, None, None)],
                               "id long, name string, rec struct<n:long, s:string>, arr array<long>")
    path = K.write_csv(df, os.path.join(scratch, "csv"))
    back = K.read_csv(spark, path, "id long, name string, rec_n long, rec_s string, arr string")
    assert rows_of(back) == rows_of(K.flatten_for_csv(df))


def test_chunked_extract_numbers_days_and_samples_by_key(spark, scratch):
    s = SS.read_sessions(spark, os.path.join(ODD, "web_sessions.parquet"), ["fullVisitorId", "visitId"])
    path = K.extract_sessions(s, os.path.join(scratch, "chunks"), "20170101", "20170114", chunk_days=7)
    back = K.load_chunks(spark, path)
    chunks = {(r["date"], r["chunk"]) for r in back.select("date", "chunk").distinct().collect()}
    assert all(c == (1 if d <= "20170107" else 2) for d, c in chunks)
    assert back.count() == s.where("date BETWEEN '20170101' AND '20170114'").count()
    sampled = K.load_chunks(spark, K.extract_sessions(s, os.path.join(scratch, "sample"), "20160801", "20170731",
                                                      fraction=0.1))
    twice = K.load_chunks(spark, K.extract_sessions(s.repartition(5), os.path.join(scratch, "again"),
                                                    "20160801", "20170731", fraction=0.1))
    assert rows_of(sampled.select("fullVisitorId", "visitId")) == rows_of(twice.select("fullVisitorId", "visitId"))
    total = s.where("date BETWEEN '20160801' AND '20170731'").count()
    assert 0.05 * total < sampled.count() < 0.15 * total


def test_load_chunks_fails_without_chunks(spark, scratch):
    with pytest.raises(FileNotFoundError):
        K.load_chunks(spark, os.path.join(scratch, "nothing-here"))


def test_narrow_types_keeps_values_that_would_overflow(spark):
    df = spark.createDataFrame([(1, 3_000_000_000, None), (2, 5, None)], "a long, b long, c long")
    out = C.narrow_types(df)
    types = {f.name: f.dataType.simpleString() for f in out.schema.fields}
    assert types == {"a": "int", "b": "bigint", "c": "int"}
    assert rows_of(out) == rows_of(df)


def test_narrow_types_rounds_no_double(spark):
    df = spark.createDataFrame([(0.5, 0.1, None, float("nan")), (-2.0, 1.0, None, 1e300)], "a double, b double, c double, d double")
    out = C.narrow_types(df)
    assert [f.dataType.simpleString() for f in out.schema] == ["float", "double", "float", "double"]
    assert rows_of(out) == rows_of(df)


def test_columns_take_the_type_of_their_class(spark):
    df = spark.createDataFrame([("20170102", "12", 7, "Peru", "x", 1.5), (None, "?", None, None, None, None)],
                               "date string, totals_hits string, trafficSource_source long, geoNetwork_country string, other string, totals_visits double")
    out = C.coerce_types(df)
    assert dict(out.dtypes) == {"date": "date", "totals_hits": "bigint", "trafficSource_source": "string", "geoNetwork_country": "string",
                                "other": "string", "totals_visits": "double", "country": "string"}
    assert [tuple(r)[1:] for r in out.collect()] == [(12, "7", "Peru", "x", 1.5, "Peru"), (None,) * 6]


def test_scan_day_reads_only_that_day(spark):
    df = SS.scan_day(spark, os.path.join(ODD, "web_sessions.parquet"), "20170801", ["visitId"])
    assert {r["date"] for r in df.select("date").distinct().collect()} <= {"20170801"}
    assert df.columns == ["visitId", "date"]


def test_profile_counts_empty_arrays_as_values(spark):
    df = spark.createDataFrame([([],), (None,), ([1],)], "hits array<long>")
    row = C.profile_columns(df).first()
    assert (row["type_class"], row["row_count"], row["non_null_count"]) == ("complex", 3, 2)


def test_sample_rows_is_repeatable(spark):
    df = spark.range(2000).withColumn("k", F.col("id").cast("string"))
    a = C.sample_rows(df, F.col("k"), 0.1)
    b = C.sample_rows(df.repartition(7), F.col("k"), 0.1)
    assert rows_of(a) == rows_of(b) and 100 < a.count() < 300
