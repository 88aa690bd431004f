"""Report jobs over a data folder holding ``web_sessions.parquet``.

Each job reads only the session fields it needs over its date range and returns the
report. The ``*_SQL`` constants state the same reports in DuckDB SQL over a view named
``web_sessions``; the test suite checks the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitlens.operators import reports as R
from visitlens.sources.sessions import read_sessions, table_path

KPI_DAY = "20170801"
QUARTER = ("20170101", "20170331")
YEAR = ("20160801", "20170731")


def _sessions(spark: SparkSession, data_dir: str, fields, start, end) -> DataFrame:
    return read_sessions(spark, table_path(data_dir, "web_sessions"), fields, start, end)


def traffic_kpi_report(spark: SparkSession, data_dir: str, day: str = KPI_DAY) -> DataFrame:
    """Headline figures of one day: distinct visits, pageviews, bounce rate, duration."""
    s = _sessions(spark, data_dir, ["visitId", "totals.pageviews", "totals.timeOnSite"], day, day)
    return R.traffic_kpis(s)


TRAFFIC_KPI_REPORT_SQL = """
SELECT count(DISTINCT visitId)::BIGINT AS total_visits,
       avg(totals.pageviews)::DOUBLE AS avg_pageviews_per_visit,
       (count(*) FILTER (WHERE totals.pageviews = 1))::DOUBLE / nullif(count(*), 0) AS bounce_rate,
       avg(totals.timeOnSite)::DOUBLE AS avg_session_duration
FROM web_sessions WHERE date = '20170801'
"""


def traffic_source_distribution(spark: SparkSession, data_dir: str, day: str = KPI_DAY) -> DataFrame:
    """Visits per traffic source on one day."""
    return R.traffic_source_distribution(_sessions(spark, data_dir, ["trafficSource.source"], day, day))


TRAFFIC_SOURCE_DISTRIBUTION_SQL = """
SELECT trafficSource.source AS source, count(*)::BIGINT AS visit_count
FROM web_sessions WHERE date = '20170801'
GROUP BY 1 ORDER BY visit_count DESC, source ASC NULLS LAST
"""


def engagement_by_device(spark: SparkSession, data_dir: str, day: str = KPI_DAY) -> DataFrame:
    """Mean pageviews and time on site per device category on one day."""
    s = _sessions(spark, data_dir, ["device.deviceCategory", "totals.pageviews", "totals.timeOnSite"], day, day)
    return R.engagement_by_device(s)


ENGAGEMENT_BY_DEVICE_SQL = """
SELECT device.deviceCategory AS deviceCategory,
       avg(totals.pageviews)::DOUBLE AS avg_pageviews,
       avg(totals.timeOnSite)::DOUBLE AS avg_time_on_site
FROM web_sessions WHERE date = '20170801' GROUP BY 1
"""


def engagement_by_country(spark: SparkSession, data_dir: str, day: str = KPI_DAY, n: int = 10) -> DataFrame:
    """Top countries by mean pageviews on one day."""
    s = _sessions(spark, data_dir, ["geoNetwork.country", "totals.pageviews", "totals.timeOnSite"], day, day)
    return R.engagement_by_country(s, n)


ENGAGEMENT_BY_COUNTRY_SQL = """
SELECT geoNetwork.country AS country,
       avg(totals.pageviews)::DOUBLE AS avg_pageviews,
       avg(totals.timeOnSite)::DOUBLE AS avg_time_on_site
FROM web_sessions WHERE date = '20170801' GROUP BY 1
ORDER BY avg_pageviews DESC NULLS LAST, country ASC NULLS LAST LIMIT 10
"""


def engagement_depth(spark: SparkSession, data_dir: str, start: str = QUARTER[0], end: str = QUARTER[1]) -> DataFrame:
    """Sessions, duration and conversion by pageview depth over a date range."""
    s = _sessions(spark, data_dir, ["totals.pageviews", "totals.timeOnSite", "totals.transactions"], start, end)
    return R.engagement_depth(s)


ENGAGEMENT_DEPTH_SQL = """
SELECT CASE WHEN totals.pageviews = 1 THEN '1 page'
            WHEN totals.pageviews BETWEEN 2 AND 5 THEN '2-5 pages'
            WHEN totals.pageviews BETWEEN 6 AND 10 THEN '6-10 pages'
            ELSE '10+ pages' END AS pageview_bucket,
       count(*)::BIGINT AS sessions,
       avg(totals.timeOnSite)::DOUBLE AS avg_session_duration,
       floor(100.0::DOUBLE * count(*) FILTER (WHERE totals.transactions > 0) / count(*) * 100 + 0.5) / 100
         AS conversion_rate
FROM web_sessions WHERE date BETWEEN '20170101' AND '20170331'
GROUP BY 1 ORDER BY sessions DESC, pageview_bucket
"""


def content_engagement(spark: SparkSession, data_dir: str, start: str = QUARTER[0], end: str = QUARTER[1],
                       n: int = 20) -> DataFrame:
    """Most viewed page paths with mean hit time, exits and exit rate."""
    s = _sessions(spark, data_dir, ["hits.type", "hits.page.pagePath", "hits.time", "hits.isExit"], start, end)
    return R.content_engagement(s, n)


CONTENT_ENGAGEMENT_SQL = """
WITH h AS (SELECT unnest(hits) AS h FROM web_sessions WHERE date BETWEEN '20170101' AND '20170331')
SELECT h.page.pagePath AS pagePath,
       count(*)::BIGINT AS pageviews,
       avg(h.time)::DOUBLE AS avg_time_on_page,
       sum(h.isExit::BIGINT)::BIGINT AS exits,
       floor(100.0::DOUBLE * sum(h.isExit::BIGINT) / count(*) * 100 + 0.5) / 100 AS exit_rate
FROM h WHERE h.type = 'PAGE'
GROUP BY 1 ORDER BY pageviews DESC, pagePath ASC NULLS LAST LIMIT 20
"""


def user_flow(spark: SparkSession, data_dir: str, start: str = QUARTER[0], end: str = QUARTER[1],
              n: int = 20) -> DataFrame:
    """Most frequent page-to-next-page transitions within sessions."""
    s = _sessions(spark, data_dir, ["fullVisitorId", "visitId", "hits.type", "hits.hitNumber",
                                    "hits.page.pagePath"], start, end)
    return R.user_flow(s, n)


USER_FLOW_SQL = """
WITH h AS (SELECT fullVisitorId, visitId, unnest(hits) AS h
           FROM web_sessions WHERE date BETWEEN '20170101' AND '20170331'),
p AS (SELECT fullVisitorId, visitId, h.hitNumber AS hn, h.page.pagePath AS path FROM h WHERE h.type = 'PAGE'),
s AS (SELECT path AS current_page,
             lead(path) OVER (PARTITION BY fullVisitorId, visitId
                              ORDER BY hn ASC NULLS FIRST, path ASC NULLS FIRST) AS next_page
      FROM p)
SELECT current_page, next_page, count(*)::BIGINT AS frequency
FROM s WHERE next_page IS NOT NULL
GROUP BY 1, 2 ORDER BY frequency DESC, current_page ASC NULLS LAST, next_page ASC NULLS LAST LIMIT 20
"""


def engagement_by_loyalty(spark: SparkSession, data_dir: str, start: str = QUARTER[0], end: str = QUARTER[1],
                          col: str = "totals.visits") -> DataFrame:
    """Sessions, duration, pageviews and conversion by visit-frequency bucket."""
    s = _sessions(spark, data_dir, [col, "totals.timeOnSite", "totals.pageviews", "totals.transactions"],
                  start, end)
    return R.engagement_by_loyalty(s, col)


ENGAGEMENT_BY_LOYALTY_SQL = """
SELECT CASE WHEN totals.visits = 1 THEN 'First Visit'
            WHEN totals.visits BETWEEN 2 AND 5 THEN '2-5 Visits'
            WHEN totals.visits BETWEEN 6 AND 10 THEN '6-10 Visits'
            ELSE '10+ Visits' END AS visit_frequency,
       count(*)::BIGINT AS sessions,
       avg(totals.timeOnSite)::DOUBLE AS avg_session_duration,
       avg(totals.pageviews)::DOUBLE AS avg_pageviews,
       floor(100.0::DOUBLE * sum(totals.transactions) / count(*) * 100 + 0.5) / 100 AS conversion_rate
FROM web_sessions WHERE date BETWEEN '20170101' AND '20170331'
GROUP BY 1 ORDER BY sessions DESC, visit_frequency
"""


def event_engagement(spark: SparkSession, data_dir: str, start: str = QUARTER[0], end: str = QUARTER[1],
                     n: int = 20) -> DataFrame:
    """Most frequent event category and action pairs."""
    s = _sessions(spark, data_dir, ["hits.type", "hits.eventInfo.eventCategory", "hits.eventInfo.eventAction"],
                  start, end)
    return R.event_engagement(s, n)


EVENT_ENGAGEMENT_SQL = """
WITH h AS (SELECT unnest(hits) AS h FROM web_sessions WHERE date BETWEEN '20170101' AND '20170331')
SELECT h.eventInfo.eventCategory AS eventCategory, h.eventInfo.eventAction AS eventAction,
       count(*)::BIGINT AS event_count
FROM h WHERE h.type = 'EVENT'
GROUP BY 1, 2 ORDER BY event_count DESC, eventCategory ASC NULLS LAST, eventAction ASC NULLS LAST LIMIT 20
"""


def time_to_purchase(spark: SparkSession, data_dir: str, start: str = QUARTER[0], end: str = QUARTER[1]) -> DataFrame:
    """Buying sessions bucketed by the time of their last hit."""
    s = _sessions(spark, data_dir, ["fullVisitorId", "visitId", "totals.transactions", "hits.time"], start, end)
    return R.time_to_purchase(s)


TIME_TO_PURCHASE_SQL = """
WITH b AS (SELECT fullVisitorId, visitId, list_max(list_transform(hits, lambda x: x.time)) AS t
           FROM web_sessions
           WHERE date BETWEEN '20170101' AND '20170331' AND totals.transactions > 0 AND len(hits) > 0),
s AS (SELECT max(t)::DOUBLE / 1000.0::DOUBLE AS ttp FROM b GROUP BY fullVisitorId, visitId)
SELECT CASE WHEN ttp < 60 THEN '< 1 min' WHEN ttp < 300 THEN '1-5 mins'
            WHEN ttp < 900 THEN '5-15 mins' ELSE '15+ mins' END AS time_bucket,
       count(*)::BIGINT AS purchase_count, avg(ttp)::DOUBLE AS avg_time_to_purchase
FROM s GROUP BY 1 ORDER BY purchase_count DESC, time_bucket
"""


def cross_device_usage(spark: SparkSession, data_dir: str, start: str = QUARTER[0], end: str = QUARTER[1]) -> DataFrame:
    """Visitors grouped by how many device categories they used."""
    s = _sessions(spark, data_dir, ["fullVisitorId", "device.deviceCategory"], start, end)
    return R.cross_device_usage(s)


CROSS_DEVICE_USAGE_SQL = """
WITH v AS (SELECT fullVisitorId, count(DISTINCT device.deviceCategory) AS d
           FROM web_sessions WHERE date BETWEEN '20170101' AND '20170331' GROUP BY 1)
SELECT CASE WHEN d = 1 THEN 'Single Device' WHEN d = 2 THEN 'Two Devices'
            ELSE 'Three or More Devices' END AS device_usage,
       count(*)::BIGINT AS user_count, avg(d)::DOUBLE AS avg_devices_used
FROM v GROUP BY 1 ORDER BY user_count DESC, device_usage
"""

_CONVERSION_FIELDS = ["totals.transactions", "totals.transactionRevenue"]


def conversion_by_source(spark: SparkSession, data_dir: str, start: str = YEAR[0], end: str = YEAR[1]) -> DataFrame:
    """Visits, transactions, conversion and revenue per traffic source."""
    s = _sessions(spark, data_dir, ["trafficSource.source"] + _CONVERSION_FIELDS, start, end)
    return R.conversion_by_source(s)


def conversion_by_device(spark: SparkSession, data_dir: str, start: str = YEAR[0], end: str = YEAR[1]) -> DataFrame:
    """Visits, transactions, conversion and revenue per device category."""
    s = _sessions(spark, data_dir, ["device.deviceCategory"] + _CONVERSION_FIELDS, start, end)
    return R.conversion_by_device(s)


def conversion_by_country(spark: SparkSession, data_dir: str, start: str = YEAR[0], end: str = YEAR[1],
                          n: int = 10) -> DataFrame:
    """The countries with the most revenue."""
    s = _sessions(spark, data_dir, ["geoNetwork.country"] + _CONVERSION_FIELDS, start, end)
    return R.conversion_by_country(s, n)


def _conversion_sql(expr: str, name: str, order: str, limit: str = "") -> str:
    return f"""
SELECT {expr} AS {name}, count(*)::BIGINT AS total_visits,
       sum(totals.transactions)::BIGINT AS total_transactions,
       sum(totals.transactions)::DOUBLE / count(*) AS conversion_rate,
       sum(coalesce(totals.transactionRevenue, 0))::DOUBLE / 1000000.0::DOUBLE AS total_revenue
FROM web_sessions WHERE date BETWEEN '20160801' AND '20170731'
GROUP BY 1 ORDER BY {order} {limit}
"""


CONVERSION_BY_SOURCE_SQL = _conversion_sql("trafficSource.source", "traffic_source",
                                           "total_visits DESC, traffic_source ASC NULLS LAST")
CONVERSION_BY_DEVICE_SQL = _conversion_sql("device.deviceCategory", "device_type",
                                           "total_visits DESC, device_type ASC NULLS LAST")
CONVERSION_BY_COUNTRY_SQL = _conversion_sql("geoNetwork.country", "country",
                                            "total_revenue DESC, country ASC NULLS LAST", "LIMIT 10")


def session_funnel(spark: SparkSession, data_dir: str, start: str = YEAR[0], end: str = YEAR[1]) -> DataFrame:
    """Daily shopping funnel: sessions reaching list click, detail view, add to cart,
    checkout and purchase, next to all sessions of the day."""
    s = _sessions(spark, data_dir, ["fullVisitorId", "visitId", "hits.eCommerceAction.action_type"], start, end)
    return R.session_funnel(s)


SESSION_FUNNEL_SQL = """
WITH per_session AS (
  SELECT strptime(date, '%Y%m%d')::DATE AS day, fullVisitorId, visitId,
         max(coalesce(len(list_filter(hits, lambda h: h.eCommerceAction.action_type = '1')) > 0, false)::INT) AS list_click,
         max(coalesce(len(list_filter(hits, lambda h: h.eCommerceAction.action_type = '2')) > 0, false)::INT) AS detail_view,
         max(coalesce(len(list_filter(hits, lambda h: h.eCommerceAction.action_type = '3')) > 0, false)::INT) AS add_to_cart,
         max(coalesce(len(list_filter(hits, lambda h: h.eCommerceAction.action_type = '5')) > 0, false)::INT) AS checkout,
         max(coalesce(len(list_filter(hits, lambda h: h.eCommerceAction.action_type = '6')) > 0, false)::INT) AS purchase
  FROM web_sessions WHERE date BETWEEN '20160801' AND '20170731'
  GROUP BY 1, 2, 3
)
SELECT day, count(*)::BIGINT AS sessions,
       sum(list_click)::BIGINT AS list_click_sessions,
       sum(detail_view)::BIGINT AS detail_view_sessions,
       sum(add_to_cart)::BIGINT AS add_to_cart_sessions,
       sum(checkout)::BIGINT AS checkout_sessions,
       sum(purchase)::BIGINT AS purchase_sessions
FROM per_session GROUP BY day ORDER BY day
"""


def product_performance(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Sessions per shopping step, units and revenue of every product; the whole table by default."""
    return R.product_performance(read_sessions(spark, table_path(data_dir, "web_sessions"), None, start, end))


PRODUCT_PERFORMANCE_SQL = """
WITH hit AS (SELECT fullVisitorId, visitId, unnest(hits) AS h FROM (SELECT DISTINCT * FROM web_sessions)),
item AS (
  SELECT (fullVisitorId, visitId) AS session, h.eCommerceAction.action_type AS action, unnest(h.product) AS p FROM hit
)
SELECT p.productSKU,
       count(DISTINCT session) FILTER (action = '2') AS viewed_sessions,
       count(DISTINCT session) FILTER (action = '3') AS added_sessions,
       count(DISTINCT session) FILTER (action = '6') AS bought_sessions,
       coalesce(sum(p.productQuantity) FILTER (action = '6'), 0)::BIGINT AS units,
       coalesce(sum(p.productPrice * p.productQuantity) FILTER (action = '6'), 0) / 1000000 AS revenue
FROM item WHERE p IS NOT NULL GROUP BY 1
"""


# The jobs of this module: each takes (spark, data_dir) and returns one DataFrame.
JOBS = (
    "traffic_kpi_report",
    "traffic_source_distribution",
    "engagement_by_device",
    "engagement_by_country",
    "engagement_depth",
    "content_engagement",
    "user_flow",
    "engagement_by_loyalty",
    "event_engagement",
    "time_to_purchase",
    "cross_device_usage",
    "conversion_by_source",
    "conversion_by_device",
    "conversion_by_country",
    "session_funnel",
    "product_performance",
)
