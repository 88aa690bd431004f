"""Feature tables derived from sessions: facts, customers, visitors, interactions, campaigns.

Global statistics (means, deviations, percentiles) come from ``visitlens.functions.stats``
as one-row aggregates applied with literals, so attaching them costs no join. Grouped
tables use plain ``groupBy().agg()``, whose map-side partial aggregation keeps a hot
visitor from skewing the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions import stats
from visitlens.functions.columns import (
    flag, millionths_to_units, ratio, session_key, yyyymmdd_to_date,
)


def _revenue():
    return F.col("totals.transactionRevenue")


def session_facts(s: DataFrame) -> DataFrame:
    """One flat row per session row: channel, device, country, counts and revenue in units."""
    return s.select(
        session_key().alias("session_id"),
        F.col("trafficSource.source").alias("traffic_source"),
        F.col("trafficSource.medium").alias("traffic_medium"),
        F.col("device.deviceCategory").alias("device_type"),
        F.col("geoNetwork.country").alias("country"),
        F.col("totals.pageviews").alias("pageviews"),
        F.col("totals.timeOnSite").alias("time_on_site"),
        F.col("totals.transactions").alias("transactions"),
        millionths_to_units(F.coalesce(_revenue(), F.lit(0))).alias("revenue"),
    )


def _with_categories_and_zscores(facts: DataFrame) -> DataFrame:
    m = stats.moments(facts, ["pageviews", "time_on_site"])
    return facts.select(
        "*",
        F.col("traffic_source").alias("traffic_source_cat"),
        F.col("device_type").alias("device_type_cat"),
        F.col("country").alias("country_cat"),
        stats.zscore(F.col("pageviews"), m["pageviews"]["mean"], m["pageviews"]["sd"]).alias("normalized_pageviews"),
        stats.zscore(F.col("time_on_site"), m["time_on_site"]["mean"], m["time_on_site"]["sd"])
        .alias("normalized_time_on_site"),
    )


def purchase_features(facts: DataFrame) -> DataFrame:
    """Session facts plus category copies, sample z-scores and ``made_purchase``."""
    return _with_categories_and_zscores(facts).withColumn("made_purchase", flag(F.col("transactions") > 0))


def revenue_features(facts: DataFrame) -> DataFrame:
    """Training rows for revenue regression; ``revenue`` is the label."""
    return _with_categories_and_zscores(facts).select(
        "traffic_source_cat", "device_type_cat", "country_cat",
        "normalized_pageviews", "normalized_time_on_site", "revenue",
    )


def customer_transactions(s: DataFrame, key=None) -> DataFrame:
    """Revenue rows with date, device and country; the customer is the session by default."""
    return s.select(
        (session_key() if key is None else key).alias("customer_id"),
        millionths_to_units(F.coalesce(_revenue(), F.lit(0))).alias("revenue"),
        yyyymmdd_to_date("date").alias("transaction_date"),
        F.col("device.deviceCategory").alias("device_type"),
        F.col("geoNetwork.country").alias("country"),
    )


def customer_totals(t: DataFrame) -> DataFrame:
    """Per customer: total revenue, rows and mean revenue per row."""
    return t.groupBy("customer_id").agg(
        F.sum("revenue").alias("total_revenue"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.avg("revenue").alias("avg_revenue_per_transaction"),
    )


def label_high_value(totals: DataFrame, q: float = 0.8) -> DataFrame:
    """``high_value_status`` = 1 for totals strictly above the nearest-rank ``q`` percentile."""
    cut = stats.nearest_rank(totals, "total_revenue", q)
    status = flag(F.col("total_revenue") > F.lit(cut)) if cut is not None else F.lit(0).cast("bigint")
    return totals.withColumn("high_value_status", status)


def high_value_customers(t: DataFrame, q: float = 0.8) -> DataFrame:
    return label_high_value(customer_totals(t), q)


def customer_value_features(t: DataFrame, customers: DataFrame) -> DataFrame:
    """Transaction rows with their customer's totals and two z-scores taken over customers."""
    m = stats.moments(customers, ["transaction_count", "avg_revenue_per_transaction"])
    c = customers.select(
        "customer_id", "total_revenue", "transaction_count", "avg_revenue_per_transaction", "high_value_status",
        stats.zscore(F.col("transaction_count"), m["transaction_count"]["mean"], m["transaction_count"]["sd"])
        .alias("normalized_transaction_count"),
        stats.zscore(F.col("avg_revenue_per_transaction"), m["avg_revenue_per_transaction"]["mean"],
                     m["avg_revenue_per_transaction"]["sd"]).alias("normalized_avg_revenue"),
    )
    return t.join(c, "customer_id", "inner").select(
        "customer_id", "total_revenue", "transaction_count", "avg_revenue_per_transaction", "high_value_status",
        "device_type", "country",
        F.col("device_type").alias("device_type_cat"), F.col("country").alias("country_cat"),
        "normalized_transaction_count", "normalized_avg_revenue", "transaction_date",
    )


def segmentation_features(s: DataFrame) -> DataFrame:
    """Per (customer, device, country): revenue, paid rows, mean value and duration range."""
    rev = F.coalesce(_revenue(), F.lit(0))
    tos = F.col("totals.timeOnSite")
    return (s.groupBy(session_key().alias("customer_id"),
                      F.col("device.deviceCategory").alias("device_type"),
                      F.col("geoNetwork.country").alias("country"))
            .agg(millionths_to_units(F.sum(rev)).alias("total_revenue"),
                 F.count(_revenue()).alias("transaction_count"),
                 millionths_to_units(F.avg(rev)).alias("avg_transaction_value"),
                 F.max(tos).alias("max_session_duration"),
                 F.min(tos).alias("min_session_duration"),
                 F.avg(tos).alias("avg_session_duration"))
            .select("customer_id", "total_revenue", "transaction_count", "avg_transaction_value",
                    "max_session_duration", "min_session_duration", "avg_session_duration",
                    "device_type", "country"))


def _visitor_activity(s: DataFrame, extra: list) -> DataFrame:
    d = yyyymmdd_to_date("date")
    return s.groupBy("fullVisitorId").agg(
        F.max(flag(F.col("totals.transactions") > 0)).alias("has_converted"),
        F.count_distinct("date").alias("num_visits"),
        F.avg("totals.timeOnSite").alias("avg_time_on_site"),
        F.avg("totals.pageviews").alias("avg_pageviews"),
        F.max("device.deviceCategory").alias("device_category"),
        F.max("geoNetwork.country").alias("country"),
        F.max("trafficSource.medium").alias("traffic_medium"),
        F.sum("totals.pageviews").alias("total_pageviews"),
        F.sum("totals.timeOnSite").alias("total_time_on_site"),
        F.min(d).alias("_first"), F.max(d).alias("_last"),
        *extra,
    )


def conversion_features(s: DataFrame) -> DataFrame:
    """Per visitor: converted flag, distinct visit days, engagement and the visit span."""
    return _visitor_activity(s, []).select(
        "fullVisitorId", "has_converted", "num_visits", "avg_time_on_site", "avg_pageviews",
        "device_category", "country", "traffic_medium", "total_pageviews", "total_time_on_site",
        F.datediff("_last", "_first").cast("bigint").alias("days_since_first_visit"),
    )


def churn_features(s: DataFrame, as_of: str = "2017-08-01", inactive_days: int = 30) -> DataFrame:
    """Per visitor: ``churned`` when the last visit is more than ``inactive_days`` before ``as_of``."""
    act = _visitor_activity(s, [F.sum("totals.transactions").alias("total_transactions")])
    gap = F.datediff(F.to_date(F.lit(as_of)), F.col("_last"))
    return act.select(
        "fullVisitorId", flag(gap > F.lit(inactive_days)).alias("churned"), "num_visits",
        "avg_time_on_site", "avg_pageviews", "device_category", "country", "traffic_medium",
        "total_pageviews", "total_time_on_site",
        F.datediff("_last", "_first").cast("bigint").alias("days_as_customer"), "total_transactions",
    )


def user_item_interactions(s: DataFrame) -> DataFrame:
    """Purchased quantity and revenue per visitor and item (SKU, '_', product name)."""
    bought = s.select("fullVisitorId", F.explode(F.filter(
        "hits", lambda h: h["eCommerceAction"]["action_type"] == F.lit("6"))).alias("h"))
    products = bought.select("fullVisitorId", F.explode("h.product").alias("p")).select(
        "fullVisitorId",
        F.concat(F.col("p.productSKU"), F.lit("_"), F.col("p.v2ProductName")).alias("item_id"),
        F.col("p.productQuantity").alias("q"), F.col("p.productPrice").alias("price"),
    )
    return (products.groupBy("fullVisitorId", "item_id")
            .agg(F.sum("q").alias("interaction_count"),
                 millionths_to_units(F.sum(F.col("price") * F.col("q"))).alias("total_revenue"))
            .where(F.col("interaction_count") > 0))


def campaign_performance(s: DataFrame) -> DataFrame:
    """Daily users, pageviews and revenue per channel, z-scored over all channel-days.

    Channel-days with a NULL campaign take part in the statistics and are dropped after.
    The grouped table is small (days x channels) and feeds both the statistics and the
    output, so it is kept for the second use.
    """
    from visitlens.session import materialize

    g = (s.groupBy("date", F.col("trafficSource.source").alias("source"),
                   F.col("trafficSource.medium").alias("medium"),
                   F.col("trafficSource.campaign").alias("campaign"))
         .agg(F.count_distinct("fullVisitorId").alias("users"),
              F.sum("totals.pageviews").alias("pageviews"),
              millionths_to_units(F.sum(_revenue())).alias("revenue"),
              F.sum("totals.transactions").alias("_tx")))
    g = materialize(g)
    m = stats.moments(g, ["users", "pageviews", "revenue"])
    d = yyyymmdd_to_date("date")
    return g.where(F.col("campaign").isNotNull()).select(
        d.alias("date"), "source", "medium", "campaign",
        *[stats.zscore(F.col(c), m[c]["mean"], m[c]["sd"]).alias(f"normalized_{c}")
          for c in ("users", "pageviews", "revenue")],
        flag(F.col("_tx") > 0).alias("made_purchase"),
        F.dayofweek(d).cast("bigint").alias("day_of_week"),
        F.month(d).cast("bigint").alias("month"),
    )


def calendar_features(date_col) -> list:
    """Weekday (Monday = 0), weekend flag, month and quarter of a date column."""
    wd = F.weekday(date_col)
    return [
        wd.cast("bigint").alias("day_of_week"),
        flag(wd >= 5).alias("is_weekend"),
        F.month(date_col).cast("bigint").alias("month"),
        F.quarter(date_col).cast("bigint").alias("quarter"),
    ]


SESSION_FLAG_COLUMNS = (
    "day_of_week", "is_weekend", "month", "quarter", "session_duration_seconds", "pageviews_per_session",
    "is_bounce", "is_mobile", "is_tablet", "is_desktop", "is_organic_search", "is_paid_search",
    "is_referral", "is_us",
)


def session_flag_columns() -> list:
    dev = F.col("device.deviceCategory")
    med = F.col("trafficSource.medium")
    return [
        *calendar_features(yyyymmdd_to_date("date")),
        F.col("totals.timeOnSite").alias("session_duration_seconds"),
        F.col("totals.pageviews").alias("pageviews_per_session"),
        flag(F.col("totals.bounces") > 0).alias("is_bounce"),
        flag(dev == "mobile").alias("is_mobile"),
        flag(dev == "tablet").alias("is_tablet"),
        flag(dev == "desktop").alias("is_desktop"),
        flag(med == "organic").alias("is_organic_search"),
        flag(med == "cpc").alias("is_paid_search"),
        flag(med == "referral").alias("is_referral"),
        flag(F.col("geoNetwork.country") == "United States").alias("is_us"),
    ]


def session_flags(s: DataFrame) -> DataFrame:
    """Per session row: calendar, duration, pageviews and exact-match 0/1 flags."""
    return s.select("fullVisitorId", "visitId", *session_flag_columns())


def fill_from_same_day(s: DataFrame) -> DataFrame:
    """Sessions with the gaps in their totals and categories filled from the same date.

    Transactions and bounces become 0, pageviews and visits the date's median, and categories
    its most frequent value, the smallest of equal ones. A date without a value keeps NULL.
    The figures are one row per date, so the join is small on that side.
    """
    medians = {"pageviews": "totals.pageviews", "visits": "totals.visits"}
    modes = {"deviceCategory": "device.deviceCategory", "medium": "trafficSource.medium", "country": "geoNetwork.country"}
    by_day = s.groupBy("date").agg(
        *[F.median(c).alias(f"_{n}") for n, c in medians.items()], *[F.mode(c, True).alias(f"_{n}") for n, c in modes.items()])
    filled = {n: F.coalesce(F.col(c), F.col(f"_{n}")).alias(n) for n, c in {**medians, **modes}.items()}
    zero = lambda n: F.coalesce(f"totals.{n}", F.lit(0)).alias(n)
    return s.join(by_day, "date").select(
        "fullVisitorId", "visitId", "date",
        F.struct(filled["visits"], filled["pageviews"], "totals.timeOnSite", zero("bounces"), zero("transactions"),
                 "totals.transactionRevenue").alias("totals"),
        F.struct(filled["medium"]).alias("trafficSource"), F.struct(filled["deviceCategory"]).alias("device"),
        F.struct(filled["country"]).alias("geoNetwork"))


#: Feature columns that count distinct values, with the hit field that holds these.
DISTINCT_HIT_VALUES = {
    "num_unique_events": "hits.eventInfo.eventCategory",
    "num_transactions": "hits.transaction.transactionId",
    "num_unique_products_viewed": "hits.item.productName",
}


def visitor_hit_features(s: DataFrame) -> DataFrame:
    """Per visitor with hits: hit counts and times, entrances, exits, distinct events,
    transactions and products, and hit revenue in millionths (0 when none).

    Every session first adds up its own hits and keeps each value once. Only these values become
    rows, which are counted by visitor and value, so hits are never multiplied or shuffled.
    """
    known = lambda field: F.filter(F.col(field), lambda x: x.isNotNull())
    total = lambda field: F.aggregate(known(field), F.lit(0).cast("long"), lambda a, x: a + x)
    true = lambda field: F.size(F.filter(F.col(field), lambda x: x)).cast("long")
    tagged = [F.transform(F.array_distinct(known(field)), lambda v: F.struct(F.lit(name).alias("kind"), v.alias("value")))
              for name, field in DISTINCT_HIT_VALUES.items()]
    itself = F.array(F.struct(F.lit("").alias("kind"), F.lit(None).cast("string").alias("value")))
    rows = s.where(F.size("hits") > 0).select(
        "fullVisitorId", F.size(known("hits.time")).cast("long").alias("times"), total("hits.time").alias("time"),
        F.array_max("hits.time").alias("longest"), true("hits.isEntrance").alias("entrances"), true("hits.isExit").alias("exits"),
        total("hits.transaction.transactionRevenue").alias("revenue"), F.explode(F.concat(itself, *tagged)).alias("e"))
    own = lambda c: F.when(F.col("e.kind") == "", F.col(c))
    sums = ("times", "time", "entrances", "exits", "revenue")
    once = rows.groupBy("fullVisitorId", "e.kind", "e.value").agg(
        *[F.sum(own(c)).alias(c) for c in sums], F.max(own("longest")).alias("longest"))
    count = lambda name: F.count_if(F.col("kind") == name).alias(name)
    return once.groupBy("fullVisitorId").agg(
        F.sum("times").alias("total_hits"),
        F.try_divide(F.sum("time").cast("double"), F.sum("times")).alias("avg_time_per_hit"),
        F.max("longest").alias("max_time_per_hit"),
        F.sum("entrances").alias("num_entrance_pages"),
        F.sum("exits").alias("num_exit_pages"),
        count("num_unique_events"),
        count("num_transactions"),
        F.sum("revenue").alias("total_revenue"),
        count("num_unique_products_viewed"),
    )


RATIO_COLUMNS = ("avg_pageviews_per_session", "conversion_rate", "avg_revenue_per_session")


def ratio_columns(variant: str = "hits") -> list:
    """Per-visit ratios over ``totals.visits`` with 0 read as 1.

    ``hits`` takes the numerators from the visitor's hit features (columns
    ``num_transactions`` and ``total_revenue`` must be present); ``totals`` from the
    session's own totals.
    """
    visits = F.col("totals.visits")
    v = F.when(visits == 0, F.lit(1)).otherwise(visits)
    if variant == "hits":
        tx, rev = F.col("num_transactions"), F.col("total_revenue")
    elif variant == "totals":
        tx, rev = F.col("totals.transactions"), _revenue()
    else:
        raise ValueError(f"unknown variant {variant!r}")
    return [
        ratio(F.col("totals.pageviews"), v).alias("avg_pageviews_per_session"),
        ratio(tx, v).alias("conversion_rate"),
        ratio(rev, v).alias("avg_revenue_per_session"),
    ]


def with_visitor_hits(s: DataFrame, visitors: DataFrame, cols=("num_transactions", "total_revenue")) -> DataFrame:
    """Session rows left-joined to their visitor's hit features.

    ``visitors`` is an aggregate that already lies by visitor. Joined on the id itself, it would
    keep that layout, and adaptive execution can't divide one visitor's sessions then. The
    key is therefore an expression, which makes Spark shuffle this narrow table once more.
    """
    found = visitors.select(F.concat("fullVisitorId", F.lit("")).alias("_visitor"), *cols)
    return s.join(found, s["fullVisitorId"] == found["_visitor"], "left").drop("_visitor")


def ratio_features(s: DataFrame, visitors: DataFrame | None = None, variant: str = "hits") -> DataFrame:
    """Per session row: pageviews, conversions and revenue per visit."""
    base = with_visitor_hits(s, visitors) if variant == "hits" else s
    return base.select("fullVisitorId", "visitId", *ratio_columns(variant))


REVENUE_SEGMENTS = ("Low", "Medium", "High", "VIP")
ENGAGEMENT_SEGMENTS = ("Low", "Medium", "High")


def _quantile_bins(x, edges: list, labels) -> F.Column:
    expr = None
    for upper, label in zip(edges[1:], labels):
        cond = x <= F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def quantile_segment_columns(rows: DataFrame, rev: str = "rev", hits: str = "nhits") -> list:
    """Segment label columns for ``rows`` from quantile edges fitted over those rows.

    Edges are linearly interpolated quantiles; a value takes the first bin whose upper
    edge is at or above it, so ties never split.
    """
    edges = stats.quantiles_linear_many(rows, {rev: [i / 4 for i in range(5)], hits: [0.0, 1 / 3, 2 / 3, 1.0]})
    rev_edges, hit_edges = edges[rev], edges[hits]
    if rev_edges[0] is None:
        return [F.lit(None).cast("string").alias("user_value_segment"),
                F.lit(None).cast("string").alias("engagement_segment")]
    return [_quantile_bins(F.col(rev), rev_edges, REVENUE_SEGMENTS).alias("user_value_segment"),
            _quantile_bins(F.col(hits), hit_edges, ENGAGEMENT_SEGMENTS).alias("engagement_segment")]


def quantile_segments(s: DataFrame, visitors: DataFrame) -> DataFrame:
    """Label session rows by quantile bins of their visitor's hit revenue and hit count
    (no hits counts as 0)."""
    from visitlens.session import materialize

    # The joined rows feed several counting passes of the quantile selection, so keep them.
    rows = materialize(with_visitor_hits(s.select("fullVisitorId", "visitId"), visitors,
                                         ("total_revenue", "total_hits")).select(
        "fullVisitorId", "visitId",
        F.coalesce(F.col("total_revenue"), F.lit(0)).alias("rev"),
        F.coalesce(F.col("total_hits"), F.lit(0)).alias("nhits"),
    ))
    return rows.select("fullVisitorId", "visitId", *quantile_segment_columns(rows))


def log_revenue_column(rev_millionths=None):
    rev = _revenue() if rev_millionths is None else rev_millionths
    r = F.coalesce(rev, F.lit(0)).cast("double")
    return F.log1p(F.when(r == 0, F.lit(1e-6)).otherwise(r))


def log_revenue_target(s: DataFrame) -> DataFrame:
    """``log(1 + r)`` of revenue in millionths, missing as 0 and 0 replaced by 1e-6."""
    return s.select(session_key().alias("session_id"), log_revenue_column().alias("log_revenue"))


def daily_revenue(s: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Revenue in units per date (and key), summed in integer millionths."""
    return (s.groupBy(*keys, yyyymmdd_to_date("date").alias("transaction_date"))
            .agg(millionths_to_units(F.sum(F.coalesce(_revenue(), F.lit(0)))).alias("total_revenue"))
            .orderBy(*keys, "transaction_date"))


def correlated_pairs(df: DataFrame, features: list[str], threshold: float = 0.9) -> DataFrame:
    """Feature pairs whose absolute Pearson correlation exceeds ``threshold``.

    Each pair uses the rows where both columns are non-NULL; a pair with a constant column
    or fewer than two rows has no correlation. All pairs come from one pass of per-batch
    moment matrices (``visitlens.functions.moments``).
    """
    from visitlens.functions.moments import pairwise_correlations

    found = [(a, b, float(r)) for a, b, r in pairwise_correlations(df, list(features))
             if r is not None and abs(r) > threshold]
    return df.sparkSession.createDataFrame(found, "feature_1 string, feature_2 string, correlation double")
