import os

import pyarrow.parquet as pq

from table_checks import ODD, assert_matches_sql, rows_of
from visitlens.streaming.daily_kpis import STREAMING_DAILY_KPIS_SQL, run_daily_kpis, streaming_daily_kpis


def test_stream_matches_batch_distinct_rows(spark, scratch):
    assert_matches_sql(streaming_daily_kpis(spark, ODD, os.path.join(scratch, "kpis")), ODD, STREAMING_DAILY_KPIS_SQL)


def test_restart_resumes_without_double_counting(spark, scratch):
    table = pq.read_table(os.path.join(ODD, "web_sessions.parquet"))
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    n = table.num_rows
    # Three deliveries: the last repeats rows of the first and carries late rows of early days.
    parts = [table.slice(0, n // 2), table.slice(n // 2, n // 4), table.slice(0, n // 8),
             table.slice(n // 2 + n // 4, n - (n // 2 + n // 4))]
    root = os.path.join(scratch, "state")
    for i, part in enumerate(parts[:2]):
        pq.write_table(part, os.path.join(src, f"part-{i}.parquet"))
    first = run_daily_kpis(spark, src, root, max_files_per_trigger=1)
    assert first.count() > 0
    for i, part in enumerate(parts[2:], start=2):
        pq.write_table(part, os.path.join(src, f"part-{i}.parquet"))
    again = run_daily_kpis(spark, src, root, max_files_per_trigger=1)
    assert_matches_sql(again, ODD, STREAMING_DAILY_KPIS_SQL)
    third = run_daily_kpis(spark, src, root)
    assert rows_of(third) == rows_of(again)
