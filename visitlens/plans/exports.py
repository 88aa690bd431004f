"""Session exports (records and hits as JSON text) parsed, merged into the session table and scored."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens import schema as S
from visitlens.functions import stats
from visitlens.functions.columns import flag, session_key
from visitlens.ml import models as ML
from visitlens.operators import cleaning as C
from visitlens.operators import features as FT
from visitlens.plans.features import FACT_FIELDS, session_facts_of
from visitlens.plans.models import PURCHASE_CATEGORIES, PURCHASE_NUMBERS
from visitlens.session import materialize
from visitlens.sources.sessions import read_exports, read_sessions, require_fields, table_path, table_version
from visitlens.sources.sinks import output_root, path_exists, save_table

#: Rows that agree in these are copies of one session.
SESSION_KEYS = ["fullVisitorId", "visitId", "visitNumber", "visitStartTime", "date"]
#: Up to so many sessions with copies, every task gets their hashes (8 bytes each) to tell them from the rest.
FEW_COPIED = 4_000_000


def parse_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports with their JSON columns parsed to the nested session records and hits."""
    return C.parse_json_columns(read_exports(spark, table_path(data_dir, "session_exports")))


def parsed_session_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export row: ids, the four records flattened and the number of parsed hits.

    A record whose text is not valid JSON gives NULL fields; numbers written as quoted
    text are read as numbers.
    """
    parsed = parse_exports(spark, data_dir)
    flat = C.flatten_sessions(parsed)
    return flat.select(
        "fullVisitorId", "visitId", "visitNumber", "visitStartTime", "date",
        *[c for c in flat.columns if c.split("_")[0] in S.RECORD_COLUMNS],
        F.size("hits").cast("bigint").alias("hit_count"),
    ).withColumn("hit_count", F.when(F.col("hit_count") >= 0, F.col("hit_count")))


def _field_sql(record: str, field: str, kind: str) -> str:
    ok = f"CASE WHEN json_valid({record}) THEN json_type({record}) = 'OBJECT' ELSE false END"
    value = f"json_extract_string({record}, '$.{field}')"
    if kind == "bigint":
        value = f"TRY_CAST({value} AS BIGINT)"
    return f"CASE WHEN {ok} THEN {value} END AS {record}_{field}"


def _parsed_sql() -> str:
    cols = []
    for record, st in (("totals", S.TOTALS), ("trafficSource", S.TRAFFIC_SOURCE), ("device", S.DEVICE),
                       ("geoNetwork", S.GEO_NETWORK)):
        for f in st.fields:
            cols.append(_field_sql(record, f.name, "bigint" if f.dataType.typeName() == "long" else "text"))
    hits = ("CASE WHEN (CASE WHEN json_valid(hits) THEN json_type(hits) = 'ARRAY' ELSE false END) "
            "THEN json_array_length(hits)::BIGINT END AS hit_count")
    return ("SELECT fullVisitorId, visitId, visitNumber, visitStartTime, date,\n       "
            + ",\n       ".join(cols) + f",\n       {hits}\nFROM session_exports")


PARSED_SESSION_EXPORTS_SQL = _parsed_sql()


# --- merging exports into the session table ---------------------------------------------------

def exported_sessions(exports: DataFrame) -> DataFrame:
    """One row per exported session: ``exported_rows``, and each record from a copy in which it
    is readable, or NULL."""
    return C.parse_json_columns(exports).groupBy(*SESSION_KEYS).agg(
        F.count("*").alias("exported_rows"), *[F.max(c).alias(c) for c in C.EXPORT_JSON_COLUMNS])


def merged_sessions(sessions: DataFrame, exported: DataFrame, few: int = FEW_COPIED) -> DataFrame:
    """One row per session of either table, in the layout of ``sessions``, whose rows win.

    One grouping both drops copies and finds the sessions in both tables; copies are reduced
    before the shuffle, so a session repeated many times is no burden. Sessions that stand only once
    need no grouping: if at most ``few`` have copies, just those are shuffled with their hits.
    """
    rest = [f for f in sessions.schema.fields if f.name not in SESSION_KEYS]
    new = F.struct(*[(F.col(f.name) if f.name in exported.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in rest])
    none = F.lit(None).cast(sessions.select(F.struct(*[f.name for f in rest])).schema[0].dataType)
    both = sessions.select(*SESSION_KEYS, F.struct(*[f.name for f in rest]).alias("known"), none.alias("new")).union(
        exported.select(*SESSION_KEYS, none.alias("known"), new.alias("new")))
    layout = [F.col(c if c in SESSION_KEYS else f"session.{c}") for c in sessions.columns]

    def one_each(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*SESSION_KEYS).agg(F.coalesce(F.max("known"), F.max("new")).alias("session")).select(*layout)

    # Copies have equal hashes. A chance equality only sends a session through the grouping.
    key = F.xxhash64(*SESSION_KEYS).alias("key")
    copied = materialize(sessions.select(key).union(exported.select(key)).groupBy("key").count().where("count > 1").select("key"))
    if copied.count() > few:
        return one_each(both)
    found = both.withColumn("key", key)
    single = found.join(F.broadcast(copied), "key", "left_anti").select(*SESSION_KEYS, F.coalesce("known", "new").alias("session"))
    return single.select(*layout).union(one_each(found.join(F.broadcast(copied), "key", "left_semi")))


def merge_session_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge exported sessions into the session table and report per export date what was merged.

    The merged sessions are stored as table ``merged_sessions``, and values that are not JSON of
    the expected kind, with their session and column, as ``unreadable_export_values``.
    """
    exports = read_exports(spark, table_path(data_dir, "session_exports"))
    path = table_path(data_dir, "web_sessions")
    exported = materialize(exported_sessions(exports))
    save_table(merged_sessions(read_sessions(spark, path), exported), "merged_sessions")
    unreadable = C.json_values(exports, SESSION_KEYS).where("value IS NOT NULL AND NOT valid").drop("valid")
    save_table(unreadable, "unreadable_export_values")

    missing = F.greatest(*[F.col(c).isNull() for c in C.EXPORT_JSON_COLUMNS])
    known = read_sessions(spark, path, SESSION_KEYS).select(
        *SESSION_KEYS, F.lit(True).alias("known"), F.lit(0).cast("long").alias("exported_rows"), F.lit(False).alias("incomplete"))
    both = known.union(exported.select(*SESSION_KEYS, F.lit(False), "exported_rows", missing))
    each = both.groupBy(*SESSION_KEYS).agg(
        F.bool_or("known").alias("known"), F.sum("exported_rows").alias("exported_rows"), F.bool_or("incomplete").alias("incomplete"))
    return each.groupBy("date").agg(
        F.sum("exported_rows").alias("exported_rows"),
        F.count_if(F.col("exported_rows") > 0).alias("exported_sessions"),
        F.count_if("incomplete").alias("incomplete_sessions"),
        F.count_if(~F.col("known")).alias("new_sessions"),
        F.count("*").alias("merged_sessions"),
    ).where("exported_rows > 0")


def _merge_sql() -> str:
    keys = ", ".join(SESSION_KEYS)
    ok = " AND ".join(
        f"bool_or(CASE WHEN json_valid({c}) THEN json_type({c}) = '{'ARRAY' if c == 'hits' else 'OBJECT'}' ELSE false END)"
        for c in C.EXPORT_JSON_COLUMNS)
    return f"""WITH rows AS (
    SELECT {keys}, false AS known, count(*) AS n, NOT ({ok}) AS incomplete FROM session_exports GROUP BY ALL
    UNION ALL SELECT DISTINCT {keys}, true, 0, false FROM web_sessions),
each AS (SELECT {keys}, bool_or(known) AS known, sum(n) AS n, bool_or(incomplete) AS incomplete FROM rows GROUP BY {keys})
SELECT date, sum(n)::BIGINT AS exported_rows, count(*) FILTER (WHERE n > 0) AS exported_sessions,
       count(*) FILTER (WHERE incomplete) AS incomplete_sessions, count(*) FILTER (WHERE NOT known) AS new_sessions,
       count(*) AS merged_sessions
FROM each GROUP BY date HAVING sum(n) > 0"""


MERGE_SESSION_EXPORTS_SQL = _merge_sql()


# --- scoring exports --------------------------------------------------------------------------

def _normalizer(facts: DataFrame) -> SQLTransformer:
    """A model stage that normalizes with the mean and deviation of ``facts``, which it keeps."""
    found = stats.moments(facts, ["pageviews", "time_on_site"])

    def zscore(c: str) -> str:
        mean, sd = found[c]["mean"], found[c]["sd"]
        return f"({c} - {mean!r}D) / {sd!r}D" if mean is not None and sd else "CAST(NULL AS DOUBLE)"

    return SQLTransformer(statement="SELECT *, " + ", ".join(
        f"{zscore(c)} AS normalized_{c}" for c in ("pageviews", "time_on_site")) + " FROM __THIS__")


def purchase_scorer(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> PipelineModel:
    """The logistic purchase classifier for the present session table, trained only if none is saved.

    A saved model belongs to the files of the table, by their names, sizes and times of change.
    """
    path = table_path(data_dir, "web_sessions")
    root = os.path.join(output_root(spark, out_dir), "score_exported_sessions", table_version(read_sessions(spark, path)))
    model_path, finished = os.path.join(root, "model"), os.path.join(root, "finished")
    if not path_exists(spark, os.path.join(finished, "_SUCCESS")):
        require_fields(spark, path, ["date", *FACT_FIELDS])
        facts = session_facts_of(spark, data_dir)
        train, _ = ML.holdout_split(FT.purchase_features(facts), F.col("session_id"))
        prep = ML.Prepared(train, "made_purchase", PURCHASE_CATEGORIES, PURCHASE_NUMBERS, out_dir=out_dir)
        fitted = ML.classifiers("made_purchase")["logistic_regression"].fit(prep.train)
        PipelineModel([_normalizer(facts), *prep.full(fitted).stages]).write().overwrite().save(model_path)
        spark.range(1).write.mode("overwrite").parquet(finished)
    return ML.load_model(model_path)


def score_exported_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The chance of a purchase for every exported row, by the classifier trained on the session table.

    Unreadable records count as NULL and, like values never seen in training, are scored too.
    """
    path = table_path(data_dir, "session_exports")
    columns = ["fullVisitorId", "visitId", *S.RECORD_COLUMNS]
    require_fields(spark, path, columns)
    model = purchase_scorer(spark, data_dir, out_dir)
    rows = C.parse_json_columns(read_exports(spark, path).select(columns)).select(
        session_key().alias("session_id"),
        F.when(F.col("totals").isNotNull(), flag(F.col("totals.transactions") > 0)).alias("made_purchase"),
        F.col("trafficSource.source").alias("traffic_source_cat"), F.col("device.deviceCategory").alias("device_type_cat"),
        F.col("geoNetwork.country").alias("country_cat"),
        F.col("totals.pageviews").alias("pageviews"), F.col("totals.timeOnSite").alias("time_on_site"))
    chance = ML.positive_probability()
    return model.transform(rows).select(
        "session_id", "made_purchase", flag(chance >= 0.5).alias("predicted_made_purchase"), chance.alias("probability"))


# The jobs of this module: each takes (spark, data_dir) and returns one DataFrame.
JOBS = (
    "parsed_session_exports",
    "merge_session_exports",
    "score_exported_sessions",
)
