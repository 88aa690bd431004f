"""Approximate aggregates with bounded memory: distinct visitors per day and revenue percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Below this estimated count a day's distinct visitors are counted exactly.
EXACT_BELOW = 1000


def approx_daily_visitors(s: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct non-NULL visitors per date: a HyperLogLog++ estimate (relative standard
    error ``rsd``), replaced by the exact count for days whose estimate is small.

    Only the rows of the small days are shuffled for the exact count, so the exact pass
    stays cheap however large the busy days are.
    """
    est = s.groupBy("date").agg(F.approx_count_distinct("fullVisitorId", rsd).alias("est"))
    small_days = est.where(F.col("est") < F.lit(EXACT_BELOW)).select("date")
    exact = (s.join(small_days, "date", "left_semi")
             .groupBy("date").agg(F.count_distinct("fullVisitorId").alias("exact")))
    return (est.join(exact, "date", "left")
            .select("date", F.coalesce(F.col("exact"), F.col("est")).cast("double").alias("approx_visitors")))


PERCENTILES = (50, 80, 90, 95, 99)


def approx_percentiles(df: DataFrame, column: str, percentiles=PERCENTILES, accuracy: int = 10_000) -> DataFrame:
    """Values at the given percentiles from one Greenwald-Khanna sketch (rank error <= n / accuracy)."""
    row = df.agg(F.percentile_approx(column, [p / 100 for p in percentiles], accuracy).alias("q"))
    return row.select(F.inline(F.arrays_zip(F.array(*[F.lit(p).cast("bigint") for p in percentiles]).alias("percentile"),
                                            F.col("q").cast("array<double>").alias(column))))
