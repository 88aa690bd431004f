"""Cleaning and preparation: parse, flatten, profile, coerce, impute, scale and encode.

Column classes and statistics are fitted once over the whole input (never per chunk),
gathered for all columns in one aggregation and applied in one ``select``. Counters where
NULL means zero (bounces, transactions, revenue) are filled with 0 before any statistic
is fitted, and flags, ratios and joins are derived from raw values before encoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens import schema as S
from visitlens.functions import stats
from visitlens.functions.columns import hash_bucket, session_key, yyyymmdd_to_date
from visitlens.functions.ordering import with_position
from visitlens.session import materialize

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def type_class(dt: T.DataType) -> str:
    """numeric, categorical (text), boolean, date or complex (arrays, records, maps)."""
    if isinstance(dt, NUMERIC_TYPES):
        return "numeric"
    if isinstance(dt, T.StringType):
        return "categorical"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    if isinstance(dt, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "date"
    return "complex"


def require_columns(df: DataFrame, cols) -> DataFrame:
    """Reject input lacking any of ``cols`` (dotted paths allowed), naming the missing ones."""
    missing = []
    for c in cols:
        try:
            df.select(F.col(c)).schema
        except Exception:
            missing.append(c)
    if missing:
        raise ValueError(f"input lacks required columns: {', '.join(missing)}")
    return df


# --- JSON exports -----------------------------------------------------------------------

EXPORT_JSON_COLUMNS = {"totals": S.TOTALS, "trafficSource": S.TRAFFIC_SOURCE, "device": S.DEVICE,
                       "geoNetwork": S.GEO_NETWORK, "hits": T.ArrayType(S.HIT, True)}


def _string_leaves(dt: T.DataType) -> T.DataType:
    """The same shape with every leaf read as text, so quoted and unquoted numbers both parse."""
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _string_leaves(f.dataType), True) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_string_leaves(dt.elementType), True)
    return T.StringType()


def parse_json_columns(df: DataFrame, schemas: dict | None = None) -> DataFrame:
    """Parse JSON text columns with declared schemas; other columns pass through.

    Text that is not strict JSON of the expected kind (an object, or an array for arrays)
    gives a NULL record. Leaves are read as text and converted with ``try_cast``, so
    ``"hits":"3"`` and ``"hits":3`` both give 3 and an unreadable number gives NULL.
    """
    schemas = EXPORT_JSON_COLUMNS if schemas is None else schemas

    def parse(name):
        dt = schemas[name]
        text = F.col(name)
        parsed = F.from_json(text, _string_leaves(dt), STRICT_JSON).try_cast(dt)
        return F.when(_json_valid(text, isinstance(dt, T.ArrayType)), parsed).alias(name)

    return df.select(*[parse(c) if c in schemas else F.col(c) for c in df.columns])


STRICT_JSON = {"allowSingleQuotes": "false"}


def _json_valid(text, is_array: bool):
    """Strict JSON of the expected kind: an object, or an array; single quotes are not JSON."""
    kind = "array<string>" if is_array else "map<string,string>"
    # The parser stops behind the first value; inside brackets, anything after it shows.
    inside = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{kind}>", STRICT_JSON)
    return F.from_json(text, kind, STRICT_JSON).isNotNull() & (F.coalesce(F.size(inside), F.lit(0)) == 1)


def json_values(exports: DataFrame, keep: list[str]) -> DataFrame:
    """The JSON columns below each other: the columns ``keep``, ``column_name``, ``value`` and
    whether it is ``valid`` JSON of the expected kind (false for NULL)."""
    return exports.select(*keep, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                 F.coalesce(_json_valid(F.col(c), isinstance(kind, T.ArrayType)), F.lit(False)).alias("valid"))
        for c, kind in sorted(EXPORT_JSON_COLUMNS.items())
    ])))


def export_parse_audit(exports: DataFrame) -> DataFrame:
    """Per export date and JSON column: rows, NULL values and non-NULL values that are not
    valid JSON of the expected kind (an object, or an array for ``hits``)."""
    return (json_values(exports, ["date"]).groupBy("date", "column_name")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("value").isNull()).alias("null_values"),
                 F.count_if(F.col("value").isNotNull() & ~F.col("valid")).alias("bad_values"))
            .orderBy("date", "column_name"))


# --- flattening and profiles -----------------------------------------------------------

def flatten_sessions(df: DataFrame, records=S.RECORD_COLUMNS) -> DataFrame:
    """Replace each record column by ``parent_child`` columns, appended after the rest in
    record order; records absent from the input are skipped."""
    present = [r for r in records if r in df.columns and isinstance(df.schema[r].dataType, T.StructType)]
    keep = [F.col(c) for c in df.columns if c not in present]
    flat = [F.col(f"{r}.{f.name}").alias(f"{r}_{f.name}") for r in present for f in df.schema[r].dataType.fields]
    return df.select(*keep, *flat)


def profile_columns(df: DataFrame) -> DataFrame:
    """Row count, type class and non-NULL count per column, from one aggregation."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"_n{i}")
                                                      for i, f in enumerate(fields)])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).cast("bigint").alias("column_position"), F.lit(f.name).alias("column_name"),
                 F.lit(type_class(f.dataType)).alias("type_class"), F.col("_rows").alias("row_count"),
                 F.col(f"_n{i}").alias("non_null_count"))
        for i, f in enumerate(fields)
    ])))


def empty_columns(df: DataFrame) -> DataFrame:
    """Columns that are NULL in every row (an empty array or text is a value)."""
    return profile_columns(df).where("non_null_count = 0").select("column_position", "column_name")


def drop_empty_columns(df: DataFrame) -> DataFrame:
    gone = [r["column_name"] for r in empty_columns(df).collect()]
    return df.drop(*gone)


def drop_complex_columns(df: DataFrame) -> DataFrame:
    """Remove array, map and record columns (decided from the schema; no scan)."""
    return df.drop(*[f.name for f in df.schema.fields if type_class(f.dataType) == "complex"])


# --- hits -------------------------------------------------------------------------------

HIT_COLUMNS = (
    "session_id", "fullVisitorId", "visitId", "date", "hitNumber", "time", "hour", "minute",
    "isEntrance", "isExit", "page_pagePath", "page_pageTitle", "eventInfo_eventCategory",
    "eventInfo_eventAction", "eventInfo_eventLabel", "transaction_transactionId",
    "transaction_transactionRevenue", "item_productName", "item_productCategory", "item_productSKU",
    "item_itemRevenue",
)


def extract_hits(s: DataFrame, columns=HIT_COLUMNS) -> DataFrame:
    """One row per hit with the session's ids and date and 17 flattened hit fields.

    Numbers are coerced leniently, and a NULL entrance or exit flag is false. ``columns``
    picks a subset, so a caller reading a narrow schema only needs the fields it asks for.
    """
    def num(c):
        return F.col(f"h.{c}").try_cast("bigint")

    exprs = {
        "session_id": lambda: session_key(), "fullVisitorId": lambda: F.col("fullVisitorId"),
        "visitId": lambda: F.col("visitId"), "date": lambda: yyyymmdd_to_date("date"),
        "hitNumber": lambda: num("hitNumber"), "time": lambda: num("time"), "hour": lambda: num("hour"),
        "minute": lambda: num("minute"),
        "isEntrance": lambda: F.coalesce(F.col("h.isEntrance"), F.lit(False)),
        "isExit": lambda: F.coalesce(F.col("h.isExit"), F.lit(False)),
        "page_pagePath": lambda: F.col("h.page.pagePath"), "page_pageTitle": lambda: F.col("h.page.pageTitle"),
        "eventInfo_eventCategory": lambda: F.col("h.eventInfo.eventCategory"),
        "eventInfo_eventAction": lambda: F.col("h.eventInfo.eventAction"),
        "eventInfo_eventLabel": lambda: F.col("h.eventInfo.eventLabel"),
        "transaction_transactionId": lambda: F.col("h.transaction.transactionId"),
        "transaction_transactionRevenue": lambda: num("transaction.transactionRevenue"),
        "item_productName": lambda: F.col("h.item.productName"),
        "item_productCategory": lambda: F.col("h.item.productCategory"),
        "item_productSKU": lambda: F.col("h.item.productSKU"),
        "item_itemRevenue": lambda: num("item.itemRevenue"),
    }
    session_cols = {"session_id": ["fullVisitorId", "visitId"], "fullVisitorId": ["fullVisitorId"],
                    "visitId": ["visitId"], "date": ["date"]}
    keep = sorted({c for name in columns for c in session_cols.get(name, [])})
    h = s.select(*keep, F.explode("hits").alias("h"))
    return h.select(*[exprs[c]().alias(c) for c in columns])


# --- coercion, narrowing ----------------------------------------------------------------

FLAT_TYPES = {f"{record.name}_{field.name}": field.dataType for record in S.SESSION.fields
              if isinstance(record.dataType, T.StructType) for field in record.dataType.fields}
FLAT_TYPES |= {f.name: f.dataType for f in S.SESSION.fields if type_class(f.dataType) != "complex"}


def coerce_types(df: DataFrame, date_col: str = "date", kinds: dict[str, T.DataType] | None = None) -> DataFrame:
    """Give each column the type of its class: numbers, text and the date.

    ``kinds`` names the types, by default those of a flattened session. A text column that should
    hold numbers is read leniently, so an unreadable one becomes NULL; a number where text is
    due becomes text. Columns that ``kinds`` doesn't name, or whose class is right, stay as they are.
    ``geoNetwork_country`` is also copied to ``country``, unless that exists.
    """
    kinds = FLAT_TYPES if kinds is None else kinds
    fixed = {}
    for f in df.schema.fields:
        if f.name == date_col:
            if type_class(f.dataType) == "categorical":
                fixed[f.name] = yyyymmdd_to_date(f.name)
        elif f.name in kinds and type_class(f.dataType) not in ("complex", type_class(kinds[f.name])):
            fixed[f.name] = F.col(f.name).try_cast(kinds[f.name])
    if "geoNetwork_country" in df.columns and "country" not in df.columns:
        fixed["country"] = fixed.get("geoNetwork_country", F.col("geoNetwork_country"))
    return df.withColumns(fixed)


def narrow_types(df: DataFrame) -> DataFrame:
    """Cast 64-bit numbers to 32 bits, only in columns where every value stays the same.

    One aggregation decides for all columns. Money in millionths above about 2,147 units keeps
    its type, as do doubles such as 0.1, which a float would round.
    """
    narrow = {f.name: "int" if isinstance(f.dataType, T.LongType) else "float"
              for f in df.schema.fields if isinstance(f.dataType, (T.LongType, T.DoubleType))}
    if not narrow:
        return df
    back = {"int": "long", "float": "double"}
    same = lambda c, to: F.col(c).eqNullSafe(F.col(c).try_cast(to).cast(back[to]))
    fits = df.agg(*[F.coalesce(F.bool_and(same(c, to)), F.lit(True)).alias(c) for c, to in narrow.items()]).first()
    return df.withColumns({c: F.col(c).cast(to) for c, to in narrow.items() if fits[c]})


# --- imputation, scaling, encoding ---------------------------------------------------

def impute_median(df: DataFrame, cols) -> DataFrame:
    """Fill NULLs with the interpolated median of the column's non-NULL values."""
    fills = stats.medians(df, list(cols))
    return df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(fills[c])).alias(c)
                       if c in fills and fills[c] is not None else F.col(c) for c in df.columns])


def impute_mean(df: DataFrame, cols) -> DataFrame:
    """Fill NULLs with the column mean (one aggregation for all columns)."""
    cols = list(cols)
    if not cols:
        return df
    row = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(row[c])).alias(c)
                       if c in cols and row[c] is not None else F.col(c) for c in df.columns])


def impute_mode(df: DataFrame, cols) -> DataFrame:
    """Fill NULLs with the most frequent value, ties to the smallest."""
    modes = stats.most_frequent(df, list(cols))
    return df.select(*[F.coalesce(F.col(c), F.lit(modes[c]).cast(df.schema[c].dataType)).alias(c)
                       if c in modes and modes[c] is not None else F.col(c) for c in df.columns])


def impute_constant(df: DataFrame, cols, value: str = "missing") -> DataFrame:
    return df.fillna(value, subset=list(cols))


def standard_scale(df: DataFrame, cols) -> DataFrame:
    """Z-score with the population deviation; a constant column becomes 0."""
    cols = list(cols)
    m = stats.moments(df, cols)
    return df.select(*[stats.standardize(F.col(c), m[c]["mean"], m[c]["sdp"]).alias(c) if c in cols
                       else F.col(c) for c in df.columns])


def dense_codes(values: DataFrame, col: str, keep_null: bool = False) -> DataFrame:
    """Zero-based code of each distinct non-NULL value in ascending order, as ``(col, code)``.

    The distinct values are range-sorted across the cluster and numbered with per-partition
    offsets, so no single task or the driver holds all values. With ``keep_null`` a NULL
    value, if present, takes the last code.
    """
    distinct = values.select(col).distinct()
    if not keep_null:
        distinct = distinct.where(F.col(col).isNotNull())
    return with_position(distinct, F.col(col).asc_nulls_last(), name="code")


def dense_codes_many(df: DataFrame, cols: list[str]) -> dict[str, DataFrame]:
    """Code tables ``(value, code)`` of several text columns from one distributed sort.

    All (column, value) pairs are stacked, deduplicated and range-sorted together, numbered
    with per-partition offsets, and each column's codes are shifted to start at 0.
    """
    from visitlens.session import materialize

    stacked = (df.select(F.explode(F.array(*[F.struct(F.lit(i).alias("c"), F.col(c).cast("string").alias("v"))
                                             for i, c in enumerate(cols)])).alias("e"))
               .select("e.c", "e.v").where(F.col("v").isNotNull()).distinct())
    codes = materialize(with_position(stacked, "c", "v", name="idx"))
    bounds = {r["c"]: r["lo"] for r in codes.groupBy("c").agg(F.min("idx").alias("lo")).collect()}
    out = {}
    for i, c in enumerate(cols):
        lo = bounds.get(i, 0)
        table = codes.where(F.col("c") == i).select(F.col("v").alias("_value"), (F.col("idx") - F.lit(lo)).alias("code"))
        out[c] = table
    return out


def label_encode(df: DataFrame, cols, suffix: str = "") -> DataFrame:
    """Replace (or add with ``suffix``) each column by its zero-based code in sorted value order.

    Text is compared exactly; NULL keeps a NULL code. The code tables hold one row per
    distinct value, come from one shared sort, and are joined back on the value.
    """
    cols = list(cols)
    if not cols:
        return df
    tables = dense_codes_many(df, cols)
    out = df
    for c in cols:
        t = tables[c].withColumnRenamed("code", f"{c}__code")
        out = out.join(t, out[c] == t["_value"], "left").drop("_value")
    exprs = []
    for c in df.columns:
        if c in cols:
            if suffix:
                exprs += [F.col(c), F.col(f"{c}__code").alias(f"{c}{suffix}")]
            else:
                exprs.append(F.col(f"{c}__code").alias(c))
        else:
            exprs.append(F.col(c))
    return out.select(*exprs)


def sample_rows(df: DataFrame, key, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Repeatable sample: keys whose md5 bucket falls below ``fraction``; stable under repartitioning."""
    return df.where(hash_bucket(key, seed, 10_000) < F.lit(int(round(fraction * 10_000))))


# --- session facts: impute, scale, encode ------------------------------------------------

FACT_CATEGORIES = ("traffic_source", "traffic_medium", "device_type", "country")


def impute_session_facts(facts: DataFrame) -> DataFrame:
    """Counts by median, transactions by 0, categories by their most frequent value."""
    med = stats.medians(facts, ["pageviews", "time_on_site"])
    modes = stats.most_frequent(facts, list(FACT_CATEGORIES))

    def fill_num(c):
        x = F.col(c).cast("double")
        return (x if med[c] is None else F.coalesce(x, F.lit(float(med[c])))).alias(c)

    def fill_cat(c):
        return (F.col(c) if modes[c] is None else F.coalesce(F.col(c), F.lit(modes[c]))).alias(c)

    return facts.select(
        "session_id", *[fill_cat(c) for c in FACT_CATEGORIES], fill_num("pageviews"), fill_num("time_on_site"),
        F.coalesce(F.col("transactions"), F.lit(0)).cast("bigint").alias("transactions"), "revenue",
    )


def standard_scale_facts(imputed: DataFrame) -> DataFrame:
    cols = ["pageviews", "time_on_site", "transactions", "revenue"]
    m = stats.moments(imputed, cols)
    return imputed.select("session_id", *[stats.standardize(F.col(c), m[c]["mean"], m[c]["sdp"]).alias(c)
                                          for c in cols])


def label_encode_categories(imputed: DataFrame) -> DataFrame:
    coded = label_encode(imputed.select("session_id", *FACT_CATEGORIES), list(FACT_CATEGORIES), "_code")
    return coded.select("session_id", *[f"{c}_code" for c in FACT_CATEGORIES])


# --- whole-table cleaning ----------------------------------------------------------------

ZERO_WHEN_NULL = ("totals_bounces", "totals_transactions", "totals_transactionRevenue",
                  "totals_totalTransactionRevenue")
ID_COLUMNS = ("fullVisitorId", "visitId", "visitorId", "session_id")


def clean_sessions(s: DataFrame, encode: bool = True) -> tuple[DataFrame, DataFrame]:
    """Flatten, coerce, drop empty columns, fill counters where NULL means 0, impute the
    other numbers by median and categories by mode, then (unless ``encode=False``) scale
    numbers and encode categories. Returns the session table and the matching hit table.

    Ids and the date are never scaled or encoded.
    """
    hits = extract_hits(s)
    flat = materialize(coerce_types(flatten_sessions(s.drop("hits"))))  # every later step reads it
    flat = drop_empty_columns(flat)
    flat = flat.fillna(0, subset=[c for c in ZERO_WHEN_NULL if c in flat.columns])
    num = [f.name for f in flat.schema.fields if type_class(f.dataType) == "numeric" and f.name not in ID_COLUMNS]
    cat = [f.name for f in flat.schema.fields if type_class(f.dataType) == "categorical" and f.name not in ID_COLUMNS]
    flat = impute_mode(impute_median(flat, num), cat)
    if encode:
        flat = label_encode(standard_scale(flat, num), cat)
    return flat, hits


def clean_and_engineer(s: DataFrame, strategy: str = "mean") -> DataFrame:
    """Flatten, drop arrays and empty columns, narrow number types, fill counters where
    NULL means 0, impute numbers by ``mean`` or ``median`` and categories by mode, and add
    calendar columns. The session id is kept for splitting."""
    from visitlens.operators.features import calendar_features

    flat = flatten_sessions(s).withColumn("session_id", session_key())
    flat = materialize(drop_complex_columns(flat))  # every later step reads it
    flat = drop_empty_columns(flat)
    flat = flat.fillna(0, subset=[c for c in ZERO_WHEN_NULL if c in flat.columns])
    flat = narrow_types(flat)
    num = [f.name for f in flat.schema.fields if type_class(f.dataType) == "numeric" and f.name not in ID_COLUMNS]
    cat = [f.name for f in flat.schema.fields
           if type_class(f.dataType) == "categorical" and f.name not in ID_COLUMNS + ("date",)]
    if strategy == "mean":
        flat = impute_mean(flat, num)
    elif strategy == "median":
        flat = impute_median(flat, num)
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    flat = impute_mode(flat, cat)
    d = yyyymmdd_to_date("date")
    return flat.select("*", *calendar_features(d))
