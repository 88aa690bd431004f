"""Per-day traffic totals maintained from sessions read as a stream.

Each micro-batch is handled in ``foreachBatch``:

1. Rows are identified by a SHA-256 of their full JSON form, so exact re-deliveries
   collapse while rows differing in any field all count.
2. The batch's new rows are found with an anti-join against the rows already kept, read
   only for the months the batch touches (partition pruning by month, then a date
   filter), and stored under ``seen/batch=<id>/month=<yyyyMM>``. A batch replayed after
   a failure overwrites its own folder and ignores it in the anti-join, so it is idempotent.
3. The totals of the touched dates are recomputed from the kept rows and merged with the
   previous totals of the other dates; the per-day table (one row per date) is written as
   version ``kpis/batch=<id>``, and readers take the latest version. Late rows update their
   own day however late they come.

Together with the stream checkpoint this gives exactly-once totals across restarts.
Memory is never held in streaming state: what the job remembers lives in Parquet files
in the output folder.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from visitlens import schema as S
from visitlens.sources.sinks import is_file, list_names, output_root, path_exists

KPI_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("sessions", T.LongType()), T.StructField("visits", T.LongType()),
    T.StructField("visitors", T.LongType()), T.StructField("pageviews", T.LongType()),
    T.StructField("transactions", T.LongType()), T.StructField("revenue", T.DoubleType()),
])
SEEN_SCHEMA = T.StructType([
    T.StructField("row_hash", T.StringType()), T.StructField("fullVisitorId", T.StringType()),
    T.StructField("visitId", T.LongType()), T.StructField("pageviews", T.LongType()),
    T.StructField("transactions", T.LongType()), T.StructField("revenue_m", T.LongType()),
    T.StructField("date", T.StringType()), T.StructField("batch", T.LongType()), T.StructField("month", T.StringType()),
])
KPI_COLUMNS = ["date", "sessions", "visits", "visitors", "pageviews", "transactions", "revenue"]


def keyed_rows(sessions: DataFrame) -> DataFrame:
    """The fields the totals need, plus a content hash identifying the row."""
    row_json = F.to_json(F.struct(*[F.col(c) for c in sessions.columns]))
    return sessions.select(
        F.sha2(row_json, 256).alias("row_hash"), "date", "fullVisitorId", "visitId",
        F.col("totals.pageviews").alias("pageviews"), F.col("totals.transactions").alias("transactions"),
        F.col("totals.transactionRevenue").alias("revenue_m"),
    )


def daily_totals(rows: DataFrame) -> DataFrame:
    """Per-day totals over distinct kept rows."""
    return rows.groupBy("date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("visitId").alias("visits"),
        F.count_distinct("fullVisitorId").alias("visitors"),
        F.coalesce(F.sum("pageviews"), F.lit(0)).cast("bigint").alias("pageviews"),
        F.coalesce(F.sum("transactions"), F.lit(0)).cast("bigint").alias("transactions"),
        (F.coalesce(F.sum("revenue_m"), F.lit(0)) / F.lit(1_000_000.0)).alias("revenue"),
    )


class DailyKpiSink:
    """``foreachBatch`` handler keeping the distinct rows and the per-day totals under ``root``."""

    def __init__(self, root: str):
        self.seen = os.path.join(root, "seen")
        self.kpis = os.path.join(root, "kpis")

    def _read(self, spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
        if not path_exists(spark, path):
            return None
        return spark.read.schema(schema).parquet(path)

    def _latest(self, spark: SparkSession, before: int) -> DataFrame | None:
        """The per-day table of the newest version older than batch ``before``."""
        versions = sorted(int(d.split("=", 1)[1]) for d in list_names(spark, self.kpis)
                          if d.startswith("batch=") and int(d.split("=", 1)[1]) < before
                          and path_exists(spark, os.path.join(self.kpis, d, "_SUCCESS")))
        if not versions:
            return None
        return spark.read.schema(KPI_SCHEMA).parquet(os.path.join(self.kpis, f"batch={versions[-1]}"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The batch is read twice (its dates, then its new rows); keep it so its files are
        # read and its rows hashed once. Blocks lost with an executor are recomputed.
        batch = (batch.dropDuplicates(["date", "row_hash"]).withColumn("month", F.substring("date", 1, 6))
                 .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            self._merge(batch, batch_id)
        finally:
            batch.unpersist()

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dates = [r["date"] for r in batch.select("date").distinct().collect()]
        if not dates:
            return
        months = sorted({d[:6] for d in dates})
        seen = self._read(spark, self.seen, SEEN_SCHEMA)
        new = batch
        if seen is not None:
            earlier = seen.where((F.col("batch") < F.lit(batch_id)) & F.col("month").isin(months)
                                 & F.col("date").isin(dates))
            new = batch.join(earlier.select("date", "row_hash"), ["date", "row_hash"], "left_anti")
        (new.select("row_hash", "fullVisitorId", "visitId", "pageviews", "transactions", "revenue_m", "date", "month")
         .hint("rebalance", "month").write.mode("overwrite").partitionBy("month")
         .parquet(os.path.join(self.seen, f"batch={batch_id}")))
        kept = self._read(spark, self.seen, SEEN_SCHEMA)
        touched = kept.where((F.col("batch") <= F.lit(batch_id)) & F.col("month").isin(months)
                             & F.col("date").isin(dates))
        fresh = daily_totals(touched).select(*KPI_SCHEMA.fieldNames())
        previous = self._latest(spark, batch_id)
        if previous is not None:
            fresh = previous.where(~F.col("date").isin(dates)).unionByName(fresh)
        fresh.coalesce(1).write.mode("overwrite").parquet(os.path.join(self.kpis, f"batch={batch_id}"))

    def result(self, spark: SparkSession) -> DataFrame:
        df = self._latest(spark, 2 ** 62)
        if df is None:
            return spark.createDataFrame([], KPI_SCHEMA).select(*KPI_COLUMNS)
        return df.select(*KPI_COLUMNS)


def run_daily_kpis(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every session file under ``source`` not seen before and return the per-day table.

    ``root`` holds the stream checkpoint, the kept rows and the totals; running again
    after new files arrive (or after a failure) resumes from the checkpoint.
    """
    reader = spark.readStream.schema(S.SESSION)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = keyed_rows(reader.parquet(source))
    sink = DailyKpiSink(root)
    q = (stream.writeStream.foreachBatch(sink)
         .option("checkpointLocation", os.path.join(root, "checkpoint"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return sink.result(spark)


def streaming_daily_kpis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-day totals of ``web_sessions`` under ``data_dir``, maintained as a stream.

    Without ``out_dir`` the state lives under the session's warehouse, in a folder named
    for the source, so a later run only processes files it has not seen.
    """
    source = os.path.join(data_dir, "web_sessions.parquet")
    if out_dir is None:
        tag = hashlib.md5(source.encode()).hexdigest()[:12]
        out_dir = os.path.join(output_root(spark), "streaming_daily_kpis", tag)
    if is_file(spark, source):
        source = os.path.join(os.path.dirname(source), "web_sessions*.parquet")
    return run_daily_kpis(spark, source, out_dir)


STREAMING_DAILY_KPIS_SQL = """
WITH d AS (SELECT DISTINCT * FROM web_sessions)
SELECT date, count(*)::BIGINT AS sessions, count(DISTINCT visitId)::BIGINT AS visits,
       count(DISTINCT fullVisitorId)::BIGINT AS visitors,
       coalesce(sum(totals.pageviews), 0)::BIGINT AS pageviews,
       coalesce(sum(totals.transactions), 0)::BIGINT AS transactions,
       coalesce(sum(totals.transactionRevenue), 0)::DOUBLE / 1000000.0::DOUBLE AS revenue
FROM d GROUP BY date
"""
