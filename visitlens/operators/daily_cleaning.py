"""Cleaning each day's sessions with figures of that day alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions.columns import session_key, yyyymmdd_to_date
from visitlens.functions.ordering import with_position

#: Counters that exports leave out when they are zero.
ZERO_FIELDS = ("totals.bounces", "totals.transactions", "totals.transactionRevenue", "totals.totalTransactionRevenue")
MEDIAN_FIELDS = ("totals.visits", "totals.hits", "totals.pageviews", "totals.timeOnSite")
CATEGORY_FIELDS = ("trafficSource.source", "trafficSource.medium", "trafficSource.campaign", "device.deviceCategory", "geoNetwork.country")

flat_name = lambda field: field.replace(".", "_")
NUMBERS = [flat_name(f) for f in MEDIAN_FIELDS + ZERO_FIELDS]
CATEGORIES = [flat_name(f) for f in CATEGORY_FIELDS]
CLEAN_COLUMNS = "session_id string, date date, " + ", ".join([f"{c} double" for c in NUMBERS] + [f"{c} bigint" for c in CATEGORIES])


def _filled(s: DataFrame) -> DataFrame:
    """Flat sessions whose gaps hold 0, the date's median or its most frequent value."""
    figures = s.groupBy("date").agg(
        *[F.median(f).alias(f"_{flat_name(f)}") for f in MEDIAN_FIELDS],
        *[F.mode(f, True).alias(f"_{flat_name(f)}") for f in CATEGORY_FIELDS])
    known = lambda f: F.coalesce(F.col(f), F.col(f"_{flat_name(f)}"))
    return s.join(figures, "date").select(
        session_key().alias("session_id"), "date", *[known(f).cast("double").alias(flat_name(f)) for f in MEDIAN_FIELDS],
        *[F.coalesce(F.col(f), F.lit(0)).cast("double").alias(flat_name(f)) for f in ZERO_FIELDS],
        *[known(f).alias(flat_name(f)) for f in CATEGORY_FIELDS])


def _codes(filled: DataFrame) -> DataFrame:
    """``date``, ``kind`` (a category column), ``value`` and its place among the date's values.

    All different values are sorted together across the cluster; a date's own count starts at
    the first of its places.
    """
    named = F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in CATEGORIES])
    values = filled.select("date", F.inline(named)).where("value IS NOT NULL").distinct()
    placed = with_position(values, "date", "kind", "value")
    first = placed.groupBy("date", "kind").agg(F.min("position").alias("first"))
    return placed.join(first, ["date", "kind"]).select("date", "kind", "value", (F.col("position") - F.col("first")).alias("code"))


def clean_by_day(s: DataFrame) -> DataFrame:
    """Each session row filled, standardized and encoded by the figures of its date.

    Missing counters become 0, other numbers the date's median and categories its most frequent
    value, the smallest of equal ones. Numbers are then standardized with the date's mean and
    population deviation (0 where all are equal), and categories become their place among the
    date's sorted values. A field without any value on a date stays NULL there. Figures are one
    row per date, and the rows themselves are never gathered by date, so a busy day is no hot key.
    """
    filled = _filled(s)
    figures = filled.groupBy("date").agg(*[f(c).alias(f"{n}_{c}") for c in NUMBERS for n, f in (("mean", F.avg), ("spread", F.stddev_pop))])
    scaled = lambda c: F.when(F.col(f"spread_{c}") == 0, F.col(c) * 0).otherwise((F.col(c) - F.col(f"mean_{c}")) / F.col(f"spread_{c}"))
    out, codes = filled.join(figures, "date"), _codes(filled)
    for c in CATEGORIES:
        of_column = codes.where(F.col("kind") == c).select("date", F.col("value").alias(c), F.col("code").alias(f"code_{c}"))
        out = out.join(of_column, ["date", c], "left")
    return out.select("session_id", yyyymmdd_to_date("date").alias("date"), *[scaled(c).alias(c) for c in NUMBERS],
                      *[F.col(f"code_{c}").alias(c) for c in CATEGORIES])
