"""Cleaning and feature-engineering workflows over the whole session table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators import cleaning as C
from visitlens.operators import daily_cleaning as D
from visitlens.operators import features as FT
from visitlens.plans import features as PF
from visitlens.session import materialize
from visitlens.sources.day_store import DayStore
from visitlens.sources.sessions import table_path
from visitlens.sources.sinks import output_root, save_table, write_csv

VISITOR_COLUMNS = ("total_hits", "avg_time_per_hit", "max_time_per_hit", "num_entrance_pages", "num_exit_pages",
                   "num_unique_events", "num_transactions", "total_revenue", "num_unique_products_viewed")


def clean_sessions(spark: SparkSession, data_dir: str, encode: bool = True) -> DataFrame:
    """Flattened, coerced, imputed, scaled and encoded sessions (table ``clean_sessions``);
    the matching per-hit table is stored as ``clean_sessions_hits``."""
    flat, hits = C.clean_sessions(PF.sessions(spark, data_dir), encode)
    save_table(hits, "clean_sessions_hits")
    return save_table(flat, "clean_sessions")


def clean_sessions_by_day(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sessions of the year, each cleaned by the figures of its own date, so that new days join
    the table without touching earlier ones.

    The rows are stored by date under ``out_dir``. A later run cleans only dates whose sessions
    have changed since, and leaves the files of all others as they are.
    """
    fields = ["fullVisitorId", "visitId", *D.MEDIAN_FIELDS, *D.ZERO_FIELDS, *D.CATEGORY_FIELDS]
    source = hashlib.sha256(table_path(data_dir, "web_sessions").encode()).hexdigest()[:16]
    store = DayStore(spark, os.path.join(output_root(spark, out_dir), "clean_sessions_by_day", source))
    store.update(PF.sessions(spark, data_dir, fields, *PF.YEAR),
                 lambda s: D.clean_by_day(s).withColumn("day", F.date_format("date", "yyyyMMdd")))
    return store.read(D.CLEAN_COLUMNS)


def _clean_by_day_sql() -> str:
    flat = ", ".join(f"{f} AS {D.flat_name(f)}" for f in D.MEDIAN_FIELDS + D.ZERO_FIELDS + D.CATEGORY_FIELDS)
    medians, zeros = map(D.flat_name, D.MEDIAN_FIELDS), map(D.flat_name, D.ZERO_FIELDS)
    filled = [f"coalesce({c}::DOUBLE, median({c}) OVER day) AS {c}" for c in medians]
    filled += [f"coalesce({c}, 0)::DOUBLE AS {c}" for c in zeros]
    filled += [f"""coalesce({c}, (SELECT m.{c} FROM s m WHERE m.date = s.date AND m.{c} IS NOT NULL
        GROUP BY m.{c} ORDER BY count(*) DESC, m.{c} LIMIT 1)) AS {c}""" for c in D.CATEGORIES]
    scaled = [f"CASE WHEN stddev_pop({c}) OVER day = 0 THEN {c} * 0 ELSE ({c} - avg({c}) OVER day) / stddev_pop({c}) OVER day END AS {c}"
              for c in D.NUMBERS]
    codes = [f"CASE WHEN {c} IS NOT NULL THEN dense_rank() OVER (PARTITION BY date ORDER BY {c} NULLS LAST) - 1 END AS {c}" for c in D.CATEGORIES]
    return f"""
WITH s AS (SELECT fullVisitorId || visitId::VARCHAR AS session_id, date, {flat}
           FROM web_sessions WHERE date BETWEEN '{PF.YEAR[0]}' AND '{PF.YEAR[1]}'),
f AS (SELECT session_id, date, {", ".join(filled)} FROM s WINDOW day AS (PARTITION BY date))
SELECT session_id, strptime(date, '%Y%m%d')::DATE AS date, {", ".join(scaled + codes)}
FROM f WINDOW day AS (PARTITION BY date)
"""


CLEAN_SESSIONS_BY_DAY_SQL = _clean_by_day_sql()


def clean_and_engineer(spark: SparkSession, data_dir: str, strategy: str = "mean") -> DataFrame:
    """Flattened sessions without arrays or empty columns, narrowed, imputed (``mean`` or
    ``median`` and mode) and with calendar columns (table ``clean_and_engineer``)."""
    return save_table(C.clean_and_engineer(PF.sessions(spark, data_dir), strategy), "clean_and_engineer")


def engineered_frame(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Per session row: calendar and behaviour flags, the visitor's hit features, per-visit
    ratios and quantile segments, computed by row from one scan plus the visitor table.

    A session table without a ``hits`` column has no visitor features and segments, and its
    ratios come from the sessions' own totals.
    """
    fields = sorted(set(PF.FLAG_FIELDS + PF.RATIO_FIELDS))
    s = PF.sessions(spark, data_dir, fields, start, end)
    if "hits" not in spark.read.parquet(table_path(data_dir, "web_sessions")).columns:
        return s.select("fullVisitorId", "visitId", *FT.session_flag_columns(), *FT.ratio_columns("totals"))
    visitors = materialize(PF.visitor_hit_features_of(spark, data_dir, start, end))
    rows = materialize(FT.with_visitor_hits(s, visitors, VISITOR_COLUMNS).select(
        "fullVisitorId", "visitId", *FT.session_flag_columns(), *FT.ratio_columns("hits"),
        *[F.col(c).alias(f"visitor_{c}") for c in VISITOR_COLUMNS],
        F.coalesce(F.col("total_revenue"), F.lit(0)).alias("rev"),
        F.coalesce(F.col("total_hits"), F.lit(0)).alias("nhits")))
    return rows.select("*", *FT.quantile_segment_columns(rows)).drop("rev", "nhits")


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full per-session feature table (table ``engineer_features``)."""
    return save_table(engineered_frame(spark, data_dir), "engineer_features")


def prepare_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     threshold: float = 0.9) -> DataFrame:
    """Engineer the session features, scale numbers and encode categories, export the table as
    CSV with a header, and return the feature pairs with absolute correlation above ``threshold``.

    Correlations are taken on the unscaled values (scaling does not change them).
    """
    feats = materialize(engineered_frame(spark, data_dir))
    numeric = [f.name for f in feats.schema.fields
               if C.type_class(f.dataType) == "numeric" and f.name not in ("fullVisitorId", "visitId")]
    cats = [f.name for f in feats.schema.fields if C.type_class(f.dataType) == "categorical"
            and f.name != "fullVisitorId"]
    export = C.label_encode(C.standard_scale(feats, numeric), cats)
    write_csv(export, os.path.join(output_root(spark, out_dir), "prepare_sessions", "features_csv"))
    return FT.correlated_pairs(feats, numeric, threshold)


# The jobs of this module: each takes (spark, data_dir) and returns one DataFrame.
JOBS = (
    "clean_sessions",
    "clean_sessions_by_day",
    "clean_and_engineer",
    "engineer_features",
    "prepare_sessions",
)
