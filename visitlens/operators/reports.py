"""Traffic, engagement and conversion reports over a session DataFrame.

Every report takes the nested session table already restricted to its dates and counts
every row as delivered (repeated rows included). Reports aggregate with built-in
expressions only, so partial aggregation runs before each shuffle and a hot visitor or
source costs one pre-aggregated row per task, not a skewed partition. Arrays are filtered
before they are exploded, so only the hits a report needs become rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.columns import bucket, millionths_to_units, percent, ratio

PAGEVIEW_BUCKETS = ("1 page", "2-5 pages", "6-10 pages", "10+ pages")
LOYALTY_BUCKETS = ("First Visit", "2-5 Visits", "6-10 Visits", "10+ Visits")
TIME_BUCKETS = ("< 1 min", "1-5 mins", "5-15 mins", "15+ mins")
DEVICE_BUCKETS = ("Single Device", "Two Devices", "Three or More Devices")
# Shopping steps of a visit and the hit action codes that mark them.
FUNNEL_STEPS = (("list_click", "1"), ("detail_view", "2"), ("add_to_cart", "3"), ("checkout", "5"),
                ("purchase", "6"))


def _count_bucket(x, labels):
    one, few, many, rest = labels
    return bucket(x, [(x == 1, one), (x.between(2, 5), few), (x.between(6, 10), many)], rest)


def traffic_kpis(s: DataFrame) -> DataFrame:
    """One row: distinct visit ids, mean pageviews, bounce rate and mean session duration.

    Visits are counted by ``visitId`` alone. A bounce is a row with exactly one pageview;
    rows with NULL pageviews count in the denominator only.
    """
    pv = F.col("totals.pageviews")
    return s.agg(
        F.count_distinct("visitId").alias("total_visits"),
        F.avg(pv).alias("avg_pageviews_per_visit"),
        ratio(F.count_if(pv == 1), F.count(F.lit(1))).alias("bounce_rate"),
        F.avg("totals.timeOnSite").alias("avg_session_duration"),
    )


def traffic_source_distribution(s: DataFrame) -> DataFrame:
    """Rows per exact ``trafficSource.source`` value (NULL its own group), largest first."""
    return (s.groupBy(F.col("trafficSource.source").alias("source"))
            .agg(F.count(F.lit(1)).alias("visit_count"))
            .orderBy(F.col("visit_count").desc(), F.col("source").asc_nulls_last()))


def _engagement_by(s: DataFrame, key, name: str) -> DataFrame:
    return s.groupBy(key.alias(name)).agg(
        F.avg("totals.pageviews").alias("avg_pageviews"),
        F.avg("totals.timeOnSite").alias("avg_time_on_site"),
    )


def engagement_by_device(s: DataFrame) -> DataFrame:
    """Mean pageviews and time on site per device category."""
    return _engagement_by(s, F.col("device.deviceCategory"), "deviceCategory")


def engagement_by_country(s: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries with the highest mean pageviews (a top-n, ties by country)."""
    return (_engagement_by(s, F.col("geoNetwork.country"), "country")
            .orderBy(F.col("avg_pageviews").desc_nulls_last(), F.col("country").asc_nulls_last())
            .limit(n))


def engagement_depth(s: DataFrame) -> DataFrame:
    """Sessions, mean duration and percent converting per pageview-depth bucket.

    0 and NULL pageviews fall in the last bucket, as does anything above 10.
    """
    pv = F.col("totals.pageviews")
    return (s.groupBy(_count_bucket(pv, PAGEVIEW_BUCKETS).alias("pageview_bucket"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.avg("totals.timeOnSite").alias("avg_session_duration"),
                 F.count_if(F.col("totals.transactions") > 0).alias("_buyers"))
            .select("pageview_bucket", "sessions", "avg_session_duration",
                    percent(F.col("_buyers"), F.col("sessions")).alias("conversion_rate"))
            .orderBy(F.col("sessions").desc(), "pageview_bucket"))


def _hits_of_type(s: DataFrame, hit_type: str, *keep: str) -> DataFrame:
    """Explode only the hits of one type; other hits never become rows."""
    return s.select(*keep, F.explode(F.filter("hits", lambda h: h["type"] == F.lit(hit_type))).alias("h"))


def content_engagement(s: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` page paths by page hits, with mean hit time, exits and exit rate.

    "Time on page" is the mean hit offset in milliseconds. Exits are NULL for a path none
    of whose hits carries an exit flag.
    """
    h = _hits_of_type(s, "PAGE")
    return (h.groupBy(F.col("h.page.pagePath").alias("pagePath"))
            .agg(F.count(F.lit(1)).alias("pageviews"),
                 F.avg("h.time").alias("avg_time_on_page"),
                 F.sum(F.col("h.isExit").cast("bigint")).alias("exits"))
            .withColumn("exit_rate", percent(F.col("exits"), F.col("pageviews")))
            .orderBy(F.col("pageviews").desc(), F.col("pagePath").asc_nulls_last())
            .limit(n))


def page_transitions(s: DataFrame) -> DataFrame:
    """Counts of (current_page, next_page) over the page-hit sequence of each session.

    Rows sharing visitor and visit id form one sequence ordered by hit number, ties by
    path. Equal (hit number, path) positions are collapsed to a multiplicity first, so
    copies of a row are pre-aggregated before the shuffle; a position with multiplicity m
    contributes m - 1 self transitions and one transition to the next position. Only the
    distinct positions of a session meet in one window partition.
    """
    key = ["fullVisitorId", "visitId"]
    hits = _hits_of_type(s, "PAGE", *key).select(
        *key, F.col("h.hitNumber").alias("hn"), F.col("h.page.pagePath").alias("path"))
    positions = hits.groupBy(*key, "hn", "path").agg(F.count(F.lit(1)).alias("m"))
    w = Window.partitionBy(*key).orderBy(F.col("hn").asc_nulls_first(), F.col("path").asc_nulls_first())
    seq = positions.select(
        "path", "m",
        F.lead("path").over(w).alias("next_path"),
        F.lead(F.lit(1)).over(w).isNotNull().alias("has_next"),
    )
    pairs = seq.select(F.inline(F.array(
        F.struct(F.col("path").alias("current_page"), F.col("path").alias("next_page"),
                 (F.col("m") - 1).alias("n")),
        F.struct(F.col("path").alias("current_page"), F.col("next_path").alias("next_page"),
                 F.when(F.col("has_next"), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("n")),
    )))
    return (pairs.where(F.col("next_page").isNotNull() & (F.col("n") > 0))
            .groupBy("current_page", "next_page").agg(F.sum("n").alias("frequency")))


def user_flow(s: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent page-to-next-page transitions (self transitions included)."""
    return (page_transitions(s)
            .orderBy(F.col("frequency").desc(), F.col("current_page").asc_nulls_last(),
                     F.col("next_page").asc_nulls_last())
            .limit(n))


def engagement_by_loyalty(s: DataFrame, col: str = "totals.visits") -> DataFrame:
    """Sessions, duration, pageviews and conversion per visit-frequency bucket of ``col``.

    ``conversion_rate`` is 100 x the sum of transactions over sessions, NULL when every
    transactions value of the bucket is NULL.
    """
    return (s.groupBy(_count_bucket(F.col(col), LOYALTY_BUCKETS).alias("visit_frequency"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.avg("totals.timeOnSite").alias("avg_session_duration"),
                 F.avg("totals.pageviews").alias("avg_pageviews"),
                 F.sum("totals.transactions").alias("_tx"))
            .select("visit_frequency", "sessions", "avg_session_duration", "avg_pageviews",
                    percent(F.col("_tx"), F.col("sessions")).alias("conversion_rate"))
            .orderBy(F.col("sessions").desc(), "visit_frequency"))


def event_engagement(s: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` (event category, action) pairs by event hits."""
    h = _hits_of_type(s, "EVENT")
    return (h.groupBy(F.col("h.eventInfo.eventCategory").alias("eventCategory"),
                      F.col("h.eventInfo.eventAction").alias("eventAction"))
            .agg(F.count(F.lit(1)).alias("event_count"))
            .orderBy(F.col("event_count").desc(), F.col("eventCategory").asc_nulls_last(),
                     F.col("eventAction").asc_nulls_last())
            .limit(n))


def time_to_purchase(s: DataFrame) -> DataFrame:
    """Buying sessions bucketed by the offset of their last hit, in seconds.

    A session is visitor plus visit id over rows with a transaction and at least one hit;
    each row contributes its own largest hit time, merged per session with ``max``.
    """
    buying = s.where((F.col("totals.transactions") > 0) & (F.size("hits") > 0))
    per_row = buying.select("fullVisitorId", "visitId",
                            F.array_max(F.transform("hits", lambda h: h["time"])).alias("t"))
    sessions = (per_row.groupBy("fullVisitorId", "visitId").agg(F.max("t").alias("t"))
                .select((F.col("t") / F.lit(1000.0)).alias("time_to_purchase")))
    t = F.col("time_to_purchase")
    labels = TIME_BUCKETS
    return (sessions.groupBy(bucket(t, [(t < 60, labels[0]), (t < 300, labels[1]), (t < 900, labels[2])],
                                    labels[3]).alias("time_bucket"))
            .agg(F.count(F.lit(1)).alias("purchase_count"),
                 F.avg("time_to_purchase").alias("avg_time_to_purchase"))
            .orderBy(F.col("purchase_count").desc(), "time_bucket"))


def cross_device_usage(s: DataFrame) -> DataFrame:
    """Visitors grouped by the number of distinct device categories they used."""
    per_visitor = s.groupBy("fullVisitorId").agg(
        F.count_distinct("device.deviceCategory").alias("device_count"))
    d = F.col("device_count")
    one, two, more = DEVICE_BUCKETS
    return (per_visitor.groupBy(bucket(d, [(d == 1, one), (d == 2, two)], more).alias("device_usage"))
            .agg(F.count(F.lit(1)).alias("user_count"), F.avg("device_count").alias("avg_devices_used"))
            .orderBy(F.col("user_count").desc(), "device_usage"))


def conversion_by(s: DataFrame, key: str, name: str) -> DataFrame:
    """Visits, transactions, conversion rate (a fraction) and revenue per value of ``key``.

    Revenue is summed in integer millionths and converted once per group.
    """
    return (s.groupBy(F.col(key).alias(name))
            .agg(F.count(F.lit(1)).alias("total_visits"),
                 F.sum("totals.transactions").alias("total_transactions"),
                 F.sum(F.coalesce(F.col("totals.transactionRevenue"), F.lit(0))).alias("_rev"))
            .select(name, "total_visits", "total_transactions",
                    ratio(F.col("total_transactions"), F.col("total_visits")).alias("conversion_rate"),
                    millionths_to_units(F.col("_rev")).alias("total_revenue")))


def conversion_by_source(s: DataFrame) -> DataFrame:
    """Per traffic source, most visited first."""
    return (conversion_by(s, "trafficSource.source", "traffic_source")
            .orderBy(F.col("total_visits").desc(), F.col("traffic_source").asc_nulls_last()))


def conversion_by_device(s: DataFrame) -> DataFrame:
    """Per device category, most visited first."""
    return (conversion_by(s, "device.deviceCategory", "device_type")
            .orderBy(F.col("total_visits").desc(), F.col("device_type").asc_nulls_last()))


def conversion_by_country(s: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries with the most revenue."""
    return (conversion_by(s, "geoNetwork.country", "country")
            .orderBy(F.col("total_revenue").desc(), F.col("country").asc_nulls_last())
            .limit(n))


def session_funnel(s: DataFrame) -> DataFrame:
    """Per day, the sessions and how many of them reached each shopping step.

    A session (visitor plus visit id, counted once however often it is delivered) reaches a
    step when any of its hits carries the step's action code. Each row is first reduced to
    one flag per step without exploding its hits; the flags are merged per session with
    ``max`` (partial aggregation drops repeated copies before the shuffle), then summed per day.
    """
    def reached(code: str):
        return F.coalesce(F.exists("hits", lambda h: h["eCommerceAction"]["action_type"] == F.lit(code)),
                          F.lit(False)).cast("int")

    flags = [reached(code).alias(step) for step, code in FUNNEL_STEPS]
    per_row = s.select(F.to_date("date", "yyyyMMdd").alias("day"), "fullVisitorId", "visitId", *flags)
    per_session = per_row.groupBy("day", "fullVisitorId", "visitId").agg(
        *[F.max(step).alias(step) for step, _ in FUNNEL_STEPS])
    return (per_session.groupBy("day")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 *[F.sum(step).alias(f"{step}_sessions") for step, _ in FUNNEL_STEPS])
            .orderBy("day"))


def product_performance(sessions: DataFrame) -> DataFrame:
    """Per product: sessions that viewed its detail, added it and bought it, units and revenue.

    A session counts once per step. Rows equal in all fields are one delivery of a visit; they
    only matter for what was sold, so just the rows with a purchase are compared.
    """
    def products(rows: DataFrame, *keep: str) -> DataFrame:
        hits = rows.select(*keep, F.explode("hits").alias("h")).select(
            *keep, F.col("h.eCommerceAction.action_type").alias("action"), F.explode("h.product").alias("p"))
        return hits.where(F.col("p").isNotNull()).withColumn("productSKU", F.col("p.productSKU"))

    step = lambda code: F.max(F.coalesce((F.col("action") == code).cast("bigint"), F.lit(0)))
    steps = {"viewed_sessions": "2", "added_sessions": "3", "bought_sessions": "6"}
    seen = (products(sessions, "fullVisitorId", "visitId").groupBy("productSKU", "fullVisitorId", "visitId")
            .agg(*[step(code).alias(name) for name, code in steps.items()])
            .groupBy("productSKU").agg(*[F.sum(name).alias(name) for name in steps]))
    purchases = (sessions.where(F.exists("hits", lambda h: h.eCommerceAction.action_type == "6"))
                 .select("hits", F.sha2(F.to_json(F.struct("*")), 256).alias("row")).dropDuplicates(["row"]))
    sold = (products(purchases).where("action = '6'").groupBy(F.col("productSKU").alias("sold"))
            .agg(F.sum("p.productQuantity").alias("units"),
                 (F.sum(F.col("p.productPrice") * F.col("p.productQuantity")) / 1_000_000).alias("revenue")))
    return seen.join(sold, F.col("productSKU").eqNullSafe(F.col("sold")), "left").select(
        "productSKU", *steps, F.coalesce("units", F.lit(0)).alias("units"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
