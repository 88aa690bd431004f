"""Feature-table jobs over a data folder holding ``web_sessions.parquet``.

Jobs that produce a table store it (replacing an earlier version) and return the stored
table. The ``*_SQL`` constants state the same tables in DuckDB SQL over ``web_sessions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators import cleaning as C
from visitlens.operators import features as FT
from visitlens.plans.reports import QUARTER, YEAR
from visitlens.session import materialize
from visitlens.sources.sessions import read_sessions, table_path
from visitlens.sources.sinks import save_table

MONTH_WINDOW = ("20170701", "20170801")
JULY = ("20170701", "20170731")

FACT_FIELDS = ["fullVisitorId", "visitId", "trafficSource.source", "trafficSource.medium",
               "device.deviceCategory", "geoNetwork.country", "totals.pageviews", "totals.timeOnSite",
               "totals.transactions", "totals.transactionRevenue"]
TRANSACTION_FIELDS = ["fullVisitorId", "visitId", "totals.transactionRevenue", "device.deviceCategory",
                      "geoNetwork.country"]
ACTIVITY_FIELDS = ["fullVisitorId", "totals.transactions", "totals.timeOnSite", "totals.pageviews",
                   "device.deviceCategory", "geoNetwork.country", "trafficSource.medium"]
HIT_FIELDS = ["fullVisitorId", "visitId", "hits.hitNumber", "hits.time", "hits.hour", "hits.minute",
              "hits.isEntrance", "hits.isExit", "hits.page", "hits.eventInfo", "hits.transaction", "hits.item"]
VISITOR_HIT_FIELDS = ["fullVisitorId", "hits.time", "hits.isEntrance", "hits.isExit", "hits.eventInfo.eventCategory",
                      "hits.transaction", "hits.item.productName"]
FLAG_FIELDS = ["fullVisitorId", "visitId", "totals.timeOnSite", "totals.pageviews", "totals.bounces",
               "device.deviceCategory", "trafficSource.medium", "geoNetwork.country"]
RATIO_FIELDS = ["fullVisitorId", "visitId", "totals.visits", "totals.pageviews", "totals.transactions",
                "totals.transactionRevenue"]


def sessions(spark: SparkSession, data_dir: str, fields=None, start=None, end=None) -> DataFrame:
    return read_sessions(spark, table_path(data_dir, "web_sessions"), fields, start, end)


# --- session facts and the two training tables --------------------------------------------

def session_facts_of(spark, data_dir, start=YEAR[0], end=YEAR[1]) -> DataFrame:
    return FT.session_facts(sessions(spark, data_dir, FACT_FIELDS, start, end))


def session_facts(spark: SparkSession, data_dir: str, start: str = YEAR[0], end: str = YEAR[1]) -> DataFrame:
    """One flat row per session of the year, stored as table ``session_facts``."""
    return save_table(session_facts_of(spark, data_dir, start, end), "session_facts")


_FACTS_SQL = """
SELECT fullVisitorId || visitId::VARCHAR AS session_id, trafficSource.source AS traffic_source,
       trafficSource.medium AS traffic_medium, device.deviceCategory AS device_type,
       geoNetwork.country AS country, totals.pageviews AS pageviews, totals.timeOnSite AS time_on_site,
       totals.transactions AS transactions,
       coalesce(totals.transactionRevenue, 0)::DOUBLE / 1000000.0::DOUBLE AS revenue
FROM web_sessions WHERE date BETWEEN '20160801' AND '20170731'
"""
SESSION_FACTS_SQL = _FACTS_SQL


def _zsql(x: str, m: str, s: str) -> str:
    return f"CASE WHEN {s} IS NULL OR isnan({s}) OR {s} = 0 THEN NULL ELSE ({x} - {m}) / {s} END"


_ZSCORED_FACTS_SQL = f"""
WITH f AS ({_FACTS_SQL}),
m AS (SELECT avg(pageviews) AS mp, stddev_samp(pageviews) AS sp,
             avg(time_on_site) AS mt, stddev_samp(time_on_site) AS st FROM f)
SELECT f.*, traffic_source AS traffic_source_cat, device_type AS device_type_cat, country AS country_cat,
       {_zsql('pageviews', 'mp', 'sp')} AS normalized_pageviews,
       {_zsql('time_on_site', 'mt', 'st')} AS normalized_time_on_site,
       CASE WHEN transactions > 0 THEN 1 ELSE 0 END::BIGINT AS made_purchase
FROM f, m
"""


def purchase_features(spark: SparkSession, data_dir: str, start: str = YEAR[0], end: str = YEAR[1]) -> DataFrame:
    """Session facts with category copies, z-scores and the purchase label (table ``purchase_features``)."""
    return save_table(FT.purchase_features(session_facts_of(spark, data_dir, start, end)), "purchase_features")


PURCHASE_FEATURES_SQL = _ZSCORED_FACTS_SQL


def revenue_features(spark: SparkSession, data_dir: str, start: str = YEAR[0], end: str = YEAR[1]) -> DataFrame:
    """Training rows for revenue regression (table ``revenue_features``)."""
    return save_table(FT.revenue_features(session_facts_of(spark, data_dir, start, end)), "revenue_features")


REVENUE_FEATURES_SQL = f"""
SELECT traffic_source_cat, device_type_cat, country_cat, normalized_pageviews, normalized_time_on_site, revenue
FROM ({_ZSCORED_FACTS_SQL})
"""


# --- customers ------------------------------------------------------------------------------

def customer_transactions_of(spark, data_dir, start=YEAR[0], end=YEAR[1]) -> DataFrame:
    return FT.customer_transactions(sessions(spark, data_dir, TRANSACTION_FIELDS, start, end))


def customer_transactions(spark: SparkSession, data_dir: str, start: str = YEAR[0], end: str = YEAR[1]) -> DataFrame:
    """Per-session revenue rows with date, device and country (table ``customer_transactions``)."""
    return save_table(customer_transactions_of(spark, data_dir, start, end), "customer_transactions")


_TRANSACTIONS_SQL = """
SELECT fullVisitorId || visitId::VARCHAR AS customer_id,
       coalesce(totals.transactionRevenue, 0)::DOUBLE / 1000000.0::DOUBLE AS revenue,
       strptime(date, '%Y%m%d')::DATE AS transaction_date,
       device.deviceCategory AS device_type, geoNetwork.country AS country
FROM web_sessions WHERE date BETWEEN '20160801' AND '20170731'
"""
CUSTOMER_TRANSACTIONS_SQL = _TRANSACTIONS_SQL


def high_value_customers_of(spark, data_dir, start=YEAR[0], end=YEAR[1], q=0.8) -> tuple[DataFrame, DataFrame]:
    """(transactions, labelled customer totals); the totals are kept for the percentile passes."""
    t = customer_transactions_of(spark, data_dir, start, end)
    totals = materialize(FT.customer_totals(t))
    return t, FT.label_high_value(totals, q)


def high_value_customers(spark: SparkSession, data_dir: str, start: str = YEAR[0], end: str = YEAR[1],
                         q: float = 0.8) -> DataFrame:
    """Per customer totals labelled above the 80th percentile (table ``high_value_customers``)."""
    _, hv = high_value_customers_of(spark, data_dir, start, end, q)
    return save_table(hv, "high_value_customers")


_HIGH_VALUE_SQL = f"""
WITH t AS ({_TRANSACTIONS_SQL}),
c AS (SELECT customer_id, sum(revenue) AS total_revenue, count(*)::BIGINT AS transaction_count,
             avg(revenue) AS avg_revenue_per_transaction FROM t GROUP BY 1),
r AS (SELECT total_revenue, row_number() OVER (ORDER BY total_revenue) AS rn, count(*) OVER () AS n FROM c),
p AS (SELECT min(total_revenue) AS p80 FROM r WHERE rn >= ceil(0.8 * n))
SELECT c.*, CASE WHEN total_revenue > p80 THEN 1 ELSE 0 END::BIGINT AS high_value_status FROM c, p
"""
HIGH_VALUE_CUSTOMERS_SQL = _HIGH_VALUE_SQL


def customer_value_features_of(spark, data_dir, start=YEAR[0], end=YEAR[1]) -> DataFrame:
    t, hv = high_value_customers_of(spark, data_dir, start, end)
    return FT.customer_value_features(t, hv)


def customer_value_features(spark: SparkSession, data_dir: str, start: str = YEAR[0], end: str = YEAR[1]) -> DataFrame:
    """Transaction rows with customer totals and z-scores (table ``customer_value_features``)."""
    return save_table(customer_value_features_of(spark, data_dir, start, end), "customer_value_features")


CUSTOMER_VALUE_FEATURES_SQL = f"""
WITH t AS ({_TRANSACTIONS_SQL}), h AS ({_HIGH_VALUE_SQL}),
m AS (SELECT avg(transaction_count) AS mc, stddev_samp(transaction_count) AS sc,
             avg(avg_revenue_per_transaction) AS ma, stddev_samp(avg_revenue_per_transaction) AS sa FROM h)
SELECT h.customer_id, h.total_revenue, h.transaction_count, h.avg_revenue_per_transaction, h.high_value_status,
       t.device_type, t.country, t.device_type AS device_type_cat, t.country AS country_cat,
       {_zsql('h.transaction_count', 'mc', 'sc')} AS normalized_transaction_count,
       {_zsql('h.avg_revenue_per_transaction', 'ma', 'sa')} AS normalized_avg_revenue,
       t.transaction_date
FROM t JOIN h ON t.customer_id = h.customer_id, m
"""


def segmentation_features_of(spark, data_dir, start=YEAR[0], end=YEAR[1]) -> DataFrame:
    fields = ["fullVisitorId", "visitId", "totals.transactionRevenue", "totals.timeOnSite",
              "device.deviceCategory", "geoNetwork.country"]
    return FT.segmentation_features(sessions(spark, data_dir, fields, start, end))


def segmentation_features(spark: SparkSession, data_dir: str, start: str = YEAR[0], end: str = YEAR[1]) -> DataFrame:
    """Per (customer, device, country) value and duration measures (table ``segmentation_features``)."""
    return save_table(segmentation_features_of(spark, data_dir, start, end), "segmentation_features")


_SEGMENTATION_SQL = """
SELECT fullVisitorId || visitId::VARCHAR AS customer_id,
       sum(coalesce(totals.transactionRevenue, 0))::DOUBLE / 1000000.0::DOUBLE AS total_revenue,
       count(totals.transactionRevenue)::BIGINT AS transaction_count,
       avg(coalesce(totals.transactionRevenue, 0))::DOUBLE / 1000000.0::DOUBLE AS avg_transaction_value,
       max(totals.timeOnSite) AS max_session_duration, min(totals.timeOnSite) AS min_session_duration,
       avg(totals.timeOnSite)::DOUBLE AS avg_session_duration,
       device.deviceCategory AS device_type, geoNetwork.country AS country
FROM web_sessions WHERE date BETWEEN '20160801' AND '20170731'
GROUP BY fullVisitorId || visitId::VARCHAR, device.deviceCategory, geoNetwork.country
"""
SEGMENTATION_FEATURES_SQL = _SEGMENTATION_SQL


# --- visitors ---------------------------------------------------------------------------------

def conversion_features_of(spark, data_dir, start=MONTH_WINDOW[0], end=MONTH_WINDOW[1]) -> DataFrame:
    return FT.conversion_features(sessions(spark, data_dir, ACTIVITY_FIELDS, start, end))


def conversion_features(spark: SparkSession, data_dir: str, start: str = MONTH_WINDOW[0],
                        end: str = MONTH_WINDOW[1]) -> DataFrame:
    """Per visitor conversion features over 32 days (table ``conversion_features``)."""
    return save_table(conversion_features_of(spark, data_dir, start, end), "conversion_features")


def _activity_sql(first: str, last: str) -> str:
    return f"""
SELECT fullVisitorId, {first}
       count(DISTINCT date)::BIGINT AS num_visits,
       avg(totals.timeOnSite)::DOUBLE AS avg_time_on_site, avg(totals.pageviews)::DOUBLE AS avg_pageviews,
       max(device.deviceCategory) AS device_category, max(geoNetwork.country) AS country,
       max(trafficSource.medium) AS traffic_medium,
       sum(totals.pageviews)::BIGINT AS total_pageviews, sum(totals.timeOnSite)::BIGINT AS total_time_on_site,
       date_diff('day', min(strptime(date, '%Y%m%d')::DATE), max(strptime(date, '%Y%m%d')::DATE))::BIGINT {last}
FROM web_sessions WHERE date BETWEEN '20170701' AND '20170801' GROUP BY fullVisitorId
"""


CONVERSION_FEATURES_SQL = _activity_sql(
    "max(CASE WHEN totals.transactions > 0 THEN 1 ELSE 0 END)::BIGINT AS has_converted,",
    "AS days_since_first_visit")


def churn_features_of(spark, data_dir, start=MONTH_WINDOW[0], end=MONTH_WINDOW[1], as_of="2017-08-01",
                      inactive_days=30) -> DataFrame:
    fields = ACTIVITY_FIELDS
    return FT.churn_features(sessions(spark, data_dir, fields, start, end), as_of, inactive_days)


def churn_features(spark: SparkSession, data_dir: str, start: str = MONTH_WINDOW[0], end: str = MONTH_WINDOW[1],
                   as_of: str = "2017-08-01", inactive_days: int = 30) -> DataFrame:
    """Per visitor churn label and activity (table ``churn_features``)."""
    return save_table(churn_features_of(spark, data_dir, start, end, as_of, inactive_days), "churn_features")


CHURN_FEATURES_SQL = _activity_sql(
    "CASE WHEN date_diff('day', max(strptime(date, '%Y%m%d')::DATE), DATE '2017-08-01') > 30 "
    "THEN 1 ELSE 0 END::BIGINT AS churned,",
    "AS days_as_customer, sum(totals.transactions)::BIGINT AS total_transactions")


# --- interactions and campaigns ------------------------------------------------------------

def user_item_interactions_of(spark, data_dir, start=JULY[0], end=JULY[1]) -> DataFrame:
    fields = ["fullVisitorId", "hits.eCommerceAction.action_type", "hits.product"]
    return FT.user_item_interactions(sessions(spark, data_dir, fields, start, end))


def user_item_interactions(spark: SparkSession, data_dir: str, start: str = JULY[0], end: str = JULY[1]) -> DataFrame:
    """Purchased quantity and revenue per visitor and item (table ``user_item_interactions``)."""
    return save_table(user_item_interactions_of(spark, data_dir, start, end), "user_item_interactions")


USER_ITEM_INTERACTIONS_SQL = """
WITH h AS (SELECT fullVisitorId, unnest(hits) AS h FROM web_sessions WHERE date BETWEEN '20170701' AND '20170731'),
p AS (SELECT fullVisitorId, unnest(h.product) AS p FROM h WHERE h.eCommerceAction.action_type = '6')
SELECT fullVisitorId, p.productSKU || '_' || p.v2ProductName AS item_id,
       sum(p.productQuantity)::BIGINT AS interaction_count,
       sum(p.productPrice * p.productQuantity)::DOUBLE / 1000000.0::DOUBLE AS total_revenue
FROM p GROUP BY 1, 2 HAVING sum(p.productQuantity) > 0
"""


def campaign_performance_of(spark, data_dir, start=QUARTER[0], end=QUARTER[1]) -> DataFrame:
    fields = ["fullVisitorId", "trafficSource", "totals.pageviews", "totals.transactionRevenue",
              "totals.transactions"]
    return FT.campaign_performance(sessions(spark, data_dir, fields, start, end))


def campaign_performance(spark: SparkSession, data_dir: str, start: str = QUARTER[0], end: str = QUARTER[1]) -> DataFrame:
    """Daily channel performance, z-scored (table ``campaign_performance``)."""
    return save_table(campaign_performance_of(spark, data_dir, start, end), "campaign_performance")


CAMPAIGN_PERFORMANCE_SQL = f"""
WITH g AS (SELECT date, trafficSource.source AS source, trafficSource.medium AS medium,
                  trafficSource.campaign AS campaign, count(DISTINCT fullVisitorId) AS users,
                  sum(totals.pageviews) AS pageviews,
                  sum(totals.transactionRevenue)::DOUBLE / 1000000.0::DOUBLE AS revenue,
                  sum(totals.transactions) AS tx
           FROM web_sessions WHERE date BETWEEN '20170101' AND '20170331' GROUP BY 1, 2, 3, 4),
m AS (SELECT avg(users) AS mu, stddev_samp(users) AS su, avg(pageviews) AS mp, stddev_samp(pageviews) AS sp,
             avg(revenue) AS mr, stddev_samp(revenue) AS sr FROM g)
SELECT strptime(date, '%Y%m%d')::DATE AS date, source, medium, campaign,
       {_zsql('users', 'mu', 'su')} AS normalized_users,
       {_zsql('pageviews', 'mp', 'sp')} AS normalized_pageviews,
       {_zsql('revenue', 'mr', 'sr')} AS normalized_revenue,
       CASE WHEN tx > 0 THEN 1 ELSE 0 END::BIGINT AS made_purchase,
       (dayofweek(strptime(date, '%Y%m%d')) + 1)::BIGINT AS day_of_week,
       month(strptime(date, '%Y%m%d'))::BIGINT AS month
FROM g, m WHERE campaign IS NOT NULL
"""


# --- per-session engineered features ---------------------------------------------------------

def session_flags(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Calendar features, duration, pageviews and 0/1 behaviour flags per session row."""
    return FT.session_flags(sessions(spark, data_dir, FLAG_FIELDS, start, end))


_FLAGS_BODY = """
       (isodow(d) - 1)::BIGINT AS day_of_week,
       CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END::BIGINT AS is_weekend,
       month(d)::BIGINT AS month, quarter(d)::BIGINT AS quarter,
       totals.timeOnSite AS session_duration_seconds, totals.pageviews AS pageviews_per_session,
       CASE WHEN totals.bounces > 0 THEN 1 ELSE 0 END::BIGINT AS is_bounce,
       CASE WHEN device.deviceCategory = 'mobile' THEN 1 ELSE 0 END::BIGINT AS is_mobile,
       CASE WHEN device.deviceCategory = 'tablet' THEN 1 ELSE 0 END::BIGINT AS is_tablet,
       CASE WHEN device.deviceCategory = 'desktop' THEN 1 ELSE 0 END::BIGINT AS is_desktop,
       CASE WHEN trafficSource.medium = 'organic' THEN 1 ELSE 0 END::BIGINT AS is_organic_search,
       CASE WHEN trafficSource.medium = 'cpc' THEN 1 ELSE 0 END::BIGINT AS is_paid_search,
       CASE WHEN trafficSource.medium = 'referral' THEN 1 ELSE 0 END::BIGINT AS is_referral,
       CASE WHEN geoNetwork.country = 'United States' THEN 1 ELSE 0 END::BIGINT AS is_us"""
SESSION_FLAGS_SQL = f"""
SELECT fullVisitorId, visitId,{_FLAGS_BODY}
FROM (SELECT *, strptime(date, '%Y%m%d')::DATE AS d FROM web_sessions)
"""


def extract_hits(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """One row per hit with 17 flattened hit fields."""
    return C.extract_hits(sessions(spark, data_dir, HIT_FIELDS, start, end))


EXTRACT_HITS_SQL = """
WITH h AS (SELECT fullVisitorId, visitId, date, unnest(hits) AS h FROM web_sessions)
SELECT fullVisitorId || visitId::VARCHAR AS session_id, fullVisitorId, visitId,
       strptime(date, '%Y%m%d')::DATE AS date, h.hitNumber AS hitNumber, h.time AS time, h.hour AS hour,
       h.minute AS minute, coalesce(h.isEntrance, false) AS isEntrance, coalesce(h.isExit, false) AS isExit,
       h.page.pagePath AS page_pagePath, h.page.pageTitle AS page_pageTitle,
       h.eventInfo.eventCategory AS eventInfo_eventCategory, h.eventInfo.eventAction AS eventInfo_eventAction,
       h.eventInfo.eventLabel AS eventInfo_eventLabel, h."transaction".transactionId AS transaction_transactionId,
       h."transaction".transactionRevenue AS transaction_transactionRevenue,
       h.item.productName AS item_productName, h.item.productCategory AS item_productCategory,
       h.item.productSKU AS item_productSKU, h.item.itemRevenue AS item_itemRevenue
FROM h
"""


def visitor_hit_features_of(spark, data_dir, start=None, end=None) -> DataFrame:
    return FT.visitor_hit_features(sessions(spark, data_dir, VISITOR_HIT_FIELDS, start, end))


def visitor_hit_features(spark: SparkSession, data_dir: str, start: str | None = None,
                         end: str | None = None) -> DataFrame:
    """Per visitor hit statistics."""
    return visitor_hit_features_of(spark, data_dir, start, end)


_VISITOR_HITS_SQL = """
WITH h AS (SELECT fullVisitorId, unnest(hits) AS h FROM web_sessions)
SELECT fullVisitorId, count(h.time)::BIGINT AS total_hits, avg(h.time)::DOUBLE AS avg_time_per_hit,
       max(h.time) AS max_time_per_hit,
       (count(*) FILTER (WHERE h.isEntrance))::BIGINT AS num_entrance_pages,
       (count(*) FILTER (WHERE h.isExit))::BIGINT AS num_exit_pages,
       count(DISTINCT h.eventInfo.eventCategory)::BIGINT AS num_unique_events,
       count(DISTINCT h."transaction".transactionId)::BIGINT AS num_transactions,
       coalesce(sum(h."transaction".transactionRevenue), 0)::BIGINT AS total_revenue,
       count(DISTINCT h.item.productName)::BIGINT AS num_unique_products_viewed
FROM h GROUP BY fullVisitorId
"""
VISITOR_HIT_FEATURES_SQL = _VISITOR_HITS_SQL


def ratio_features(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None,
                   variant: str = "hits") -> DataFrame:
    """Per session pageviews, conversions and revenue per visit."""
    s = sessions(spark, data_dir, RATIO_FIELDS, start, end)
    visitors = visitor_hit_features_of(spark, data_dir, start, end) if variant == "hits" else None
    return FT.ratio_features(s, visitors, variant)


_VISITS = "CASE WHEN s.totals.visits = 0 THEN 1 ELSE s.totals.visits END"
_RATIO_BODY = f"""
       s.totals.pageviews::DOUBLE / {_VISITS} AS avg_pageviews_per_session,
       v.num_transactions::DOUBLE / {_VISITS} AS conversion_rate,
       v.total_revenue::DOUBLE / {_VISITS} AS avg_revenue_per_session"""
RATIO_FEATURES_SQL = f"""
WITH v AS ({_VISITOR_HITS_SQL})
SELECT s.fullVisitorId, s.visitId,{_RATIO_BODY}
FROM web_sessions s LEFT JOIN v ON s.fullVisitorId = v.fullVisitorId
"""


def quantile_segments(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Session rows labelled by quantile bins of visitor revenue and hit count."""
    s = sessions(spark, data_dir, ["fullVisitorId", "visitId"], start, end)
    visitors = materialize(visitor_hit_features_of(spark, data_dir, start, end))
    return FT.quantile_segments(s, visitors)


QUANTILE_SEGMENTS_SQL = f"""
WITH v AS ({_VISITOR_HITS_SQL}),
r AS (SELECT s.fullVisitorId, s.visitId, coalesce(v.total_revenue, 0) AS rev, coalesce(v.total_hits, 0) AS nhits
      FROM web_sessions s LEFT JOIN v ON s.fullVisitorId = v.fullVisitorId),
e AS (SELECT quantile_cont(rev, [0.25, 0.5, 0.75]) AS qr,
             quantile_cont(nhits, [1::DOUBLE / 3, 2::DOUBLE / 3]) AS qh FROM r)
SELECT fullVisitorId, visitId,
       CASE WHEN rev <= qr[1] THEN 'Low' WHEN rev <= qr[2] THEN 'Medium' WHEN rev <= qr[3] THEN 'High'
            ELSE 'VIP' END AS user_value_segment,
       CASE WHEN nhits <= qh[1] THEN 'Low' WHEN nhits <= qh[2] THEN 'Medium' ELSE 'High' END AS engagement_segment
FROM r, e
"""


def log_revenue_target(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Per session ``log(1 + revenue)`` target."""
    fields = ["fullVisitorId", "visitId", "totals.transactionRevenue"]
    return FT.log_revenue_target(sessions(spark, data_dir, fields, start, end))


LOG_REVENUE_TARGET_SQL = """
SELECT fullVisitorId || visitId::VARCHAR AS session_id,
       ln(1 + CASE WHEN coalesce(totals.transactionRevenue, 0) = 0 THEN 1e-6
                   ELSE coalesce(totals.transactionRevenue, 0)::DOUBLE END) AS log_revenue
FROM web_sessions
"""


def daily_revenue(spark: SparkSession, data_dir: str, start: str = YEAR[0], end: str = YEAR[1]) -> DataFrame:
    """Total revenue per day, the series for forecasting."""
    return FT.daily_revenue(sessions(spark, data_dir, ["totals.transactionRevenue"], start, end))


DAILY_REVENUE_SQL = """
SELECT strptime(date, '%Y%m%d')::DATE AS transaction_date,
       sum(coalesce(totals.transactionRevenue, 0))::DOUBLE / 1000000.0::DOUBLE AS total_revenue
FROM web_sessions WHERE date BETWEEN '20160801' AND '20170731' GROUP BY 1 ORDER BY 1
"""

CORRELATION_FEATURES = FT.SESSION_FLAG_COLUMNS + FT.RATIO_COLUMNS


def session_feature_frame(spark, data_dir, start=None, end=None) -> DataFrame:
    """Session flags and per-visit ratios side by side, one row per session row."""
    fields = sorted(set(FLAG_FIELDS + RATIO_FIELDS))
    s = sessions(spark, data_dir, fields, start, end)
    visitors = visitor_hit_features_of(spark, data_dir, start, end)
    return FT.with_visitor_hits(s, visitors).select(
        "fullVisitorId", "visitId", *FT.session_flag_columns(), *FT.ratio_columns("hits"))


def correlated_pairs(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None,
                     threshold: float = 0.9) -> DataFrame:
    """Pairs of session feature columns with absolute Pearson correlation above the threshold."""
    df = session_feature_frame(spark, data_dir, start, end)
    return FT.correlated_pairs(df, list(CORRELATION_FEATURES), threshold)


def _correlated_pairs_sql(features) -> str:
    pairs = [(a, b) for i, a in enumerate(features) for b in features[i + 1:]]
    unions = "\nUNION ALL ".join(f"SELECT '{a}' AS feature_1, '{b}' AS feature_2, corr({a}, {b}) AS correlation FROM b"
                                 for a, b in pairs)
    return f"""
WITH v AS ({_VISITOR_HITS_SQL}),
b AS (SELECT s.fullVisitorId, s.visitId,{_FLAGS_BODY},{_RATIO_BODY}
      FROM (SELECT *, strptime(date, '%Y%m%d')::DATE AS d FROM web_sessions) s
      LEFT JOIN v ON s.fullVisitorId = v.fullVisitorId),
c AS ({unions})
SELECT feature_1, feature_2, correlation FROM c
WHERE correlation IS NOT NULL AND NOT isnan(correlation) AND abs(correlation) > 0.9
"""


CORRELATED_PAIRS_SQL = _correlated_pairs_sql(CORRELATION_FEATURES)


# --- cleaning views of the session table --------------------------------------------------------

def flat_sessions(spark, data_dir, start=None, end=None) -> DataFrame:
    return C.flatten_sessions(sessions(spark, data_dir, None, start, end))


def profile_columns(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Row count, type class and non-NULL count of every column of the flattened sessions."""
    return C.profile_columns(flat_sessions(spark, data_dir, start, end))


def empty_columns(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Columns of the flattened sessions that hold no value at all."""
    return C.empty_columns(flat_sessions(spark, data_dir, start, end))


FLAT_COLUMNS = (
    ["fullVisitorId", "visitId", "visitorId", "visitNumber", "visitStartTime", "date", "hits"]
    + [f"totals_{c}" for c in ("visits", "hits", "pageviews", "timeOnSite", "bounces", "transactions",
                                "transactionRevenue", "totalTransactionRevenue")]
    + ["trafficSource_source", "trafficSource_medium", "trafficSource_campaign", "device_deviceCategory",
       "geoNetwork_country"]
)


def _flat_expr(c: str) -> str:
    return c.replace("_", ".", 1) if "_" in c and c.split("_")[0] in ("totals", "trafficSource", "device", "geoNetwork") else c


def _profile_sql() -> str:
    kinds = {"fullVisitorId": "categorical", "date": "categorical", "hits": "complex"}
    parts = []
    for i, c in enumerate(FLAT_COLUMNS):
        k = kinds.get(c, "categorical" if c.startswith(("trafficSource", "device", "geoNetwork")) else "numeric")
        parts.append(f"SELECT {i + 1}::BIGINT AS column_position, '{c}' AS column_name, '{k}' AS type_class, "
                     f"count(*)::BIGINT AS row_count, count({_flat_expr(c)})::BIGINT AS non_null_count "
                     f"FROM web_sessions")
    return "\nUNION ALL ".join(parts)


PROFILE_COLUMNS_SQL = _profile_sql()
EMPTY_COLUMNS_SQL = f"""
SELECT column_position, column_name FROM ({PROFILE_COLUMNS_SQL}) WHERE non_null_count = 0
"""


def train_test_split(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Every distinct session assigned to a repeatable 80/20 split by a hash of its key."""
    from visitlens.functions.columns import in_holdout, session_key

    s = sessions(spark, data_dir, ["fullVisitorId", "visitId"], start, end)
    keys = s.select(session_key().alias("session_id")).distinct()
    return keys.select("session_id", F.when(in_holdout("session_id"), "test").otherwise("train").alias("split"))


TRAIN_TEST_SPLIT_SQL = """
SELECT DISTINCT fullVisitorId || visitId::VARCHAR AS session_id,
       CASE WHEN ('0x' || substr(md5('42:' || fullVisitorId || visitId::VARCHAR), 1, 8))::UBIGINT % 100 < 20
            THEN 'test' ELSE 'train' END AS split
FROM web_sessions
"""


def impute_session_facts_of(spark, data_dir, start=YEAR[0], end=YEAR[1]) -> DataFrame:
    return C.impute_session_facts(session_facts_of(spark, data_dir, start, end))


def impute_session_facts(spark: SparkSession, data_dir: str, start: str = YEAR[0], end: str = YEAR[1]) -> DataFrame:
    """Session facts with counts filled by median, transactions by 0 and categories by mode."""
    return impute_session_facts_of(spark, data_dir, start, end)


def _mode_sql(c: str) -> str:
    return (f"(SELECT {c} FROM f WHERE {c} IS NOT NULL GROUP BY {c} "
            f"ORDER BY count(*) DESC, {c} ASC LIMIT 1)")


_IMPUTED_SQL = f"""
WITH f AS ({_FACTS_SQL})
SELECT session_id,
       coalesce(traffic_source, {_mode_sql('traffic_source')}) AS traffic_source,
       coalesce(traffic_medium, {_mode_sql('traffic_medium')}) AS traffic_medium,
       coalesce(device_type, {_mode_sql('device_type')}) AS device_type,
       coalesce(country, {_mode_sql('country')}) AS country,
       coalesce(pageviews::DOUBLE, (SELECT median(pageviews)::DOUBLE FROM f)) AS pageviews,
       coalesce(time_on_site::DOUBLE, (SELECT median(time_on_site)::DOUBLE FROM f)) AS time_on_site,
       coalesce(transactions, 0)::BIGINT AS transactions, revenue
FROM f
"""
IMPUTE_SESSION_FACTS_SQL = _IMPUTED_SQL


def standard_scale_facts(spark: SparkSession, data_dir: str, start: str = YEAR[0], end: str = YEAR[1]) -> DataFrame:
    """Imputed numeric session facts scaled to mean 0 and population deviation 1."""
    imputed = materialize(impute_session_facts_of(spark, data_dir, start, end))
    return C.standard_scale_facts(imputed)


def _pop_z(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 "
            f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}")


STANDARD_SCALE_FACTS_SQL = f"""
WITH i AS ({_IMPUTED_SQL})
SELECT session_id, {_pop_z('pageviews')}, {_pop_z('time_on_site')}, {_pop_z('transactions')}, {_pop_z('revenue')}
FROM i
"""


def label_encode_categories(spark: SparkSession, data_dir: str, start: str = YEAR[0], end: str = YEAR[1]) -> DataFrame:
    """Imputed session categories as zero-based codes in sorted value order."""
    facts = materialize(session_facts_of(spark, data_dir, start, end).select("session_id", *C.FACT_CATEGORIES))
    return C.label_encode_categories(C.impute_mode(facts, list(C.FACT_CATEGORIES)))


def _code_table_sql(c: str) -> str:
    return (f"k_{c} AS (SELECT {c}, (dense_rank() OVER (ORDER BY {c}) - 1)::BIGINT AS {c}_code "
            f"FROM (SELECT DISTINCT {c} FROM i WHERE {c} IS NOT NULL))")


_CATS = ("traffic_source", "traffic_medium", "device_type", "country")
LABEL_ENCODE_CATEGORIES_SQL = f"""
WITH i AS ({_IMPUTED_SQL}), {", ".join(_code_table_sql(c) for c in _CATS)}
SELECT i.session_id, {", ".join(f"k_{c}.{c}_code" for c in _CATS)}
FROM i {" ".join(f"LEFT JOIN k_{c} ON i.{c} = k_{c}.{c}" for c in _CATS)}
"""


# The jobs of this module: each takes (spark, data_dir) and returns one DataFrame.
JOBS = (
    "session_facts",
    "purchase_features",
    "revenue_features",
    "customer_transactions",
    "high_value_customers",
    "customer_value_features",
    "segmentation_features",
    "conversion_features",
    "churn_features",
    "user_item_interactions",
    "campaign_performance",
    "session_flags",
    "extract_hits",
    "visitor_hit_features",
    "ratio_features",
    "quantile_segments",
    "log_revenue_target",
    "daily_revenue",
    "correlated_pairs",
    "profile_columns",
    "empty_columns",
    "train_test_split",
    "impute_session_facts",
    "standard_scale_facts",
    "label_encode_categories",
)
