"""Report jobs that follow visitors over many sessions.

Each reads ``web_sessions.parquet`` of a data folder. The ``*_SQL`` constants state the same
reports in DuckDB SQL over a view named ``web_sessions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitlens.operators import journeys as J
from visitlens.plans.reports import YEAR
from visitlens.sources.sessions import read_sessions, table_path


def abandoned_carts(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Products left in each visitor's cart between two dates, for retargeting campaigns."""
    fields = ["fullVisitorId", "visitStartTime", "hits.time", "hits.eCommerceAction.action_type",
              "hits.product.productSKU", "hits.product.productPrice"]
    return J.abandoned_carts(read_sessions(spark, table_path(data_dir, "web_sessions"), fields, start, end))


ABANDONED_CARTS_SQL = """
WITH hit AS (SELECT fullVisitorId, visitStartTime, unnest(hits) AS h FROM web_sessions),
item AS (
  SELECT fullVisitorId, visitStartTime * 1000 + coalesce(h.time, 0) AS ms, h.eCommerceAction.action_type AS action, unnest(h.product) AS p
  FROM hit
),
latest AS (
  SELECT fullVisitorId, p.productSKU AS sku, max(ms) FILTER (action = '3') AS added, max(ms) FILTER (action IN ('4', '6')) AS cleared
  FROM item WHERE p.productSKU IS NOT NULL GROUP BY 1, 2
)
SELECT l.fullVisitorId, l.sku AS productSKU, l.added AS last_added_ms, max(i.p.productPrice) / 1000000 AS last_price
FROM latest l JOIN item i ON i.fullVisitorId = l.fullVisitorId AND i.p.productSKU = l.sku AND i.ms = l.added AND i.action = '3'
WHERE l.cleared IS NULL OR l.cleared < l.added
GROUP BY 1, 2, 3
"""


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought in the same order, for bundles and cross-selling."""
    fields = ["hits.eCommerceAction.action_type", "hits.transaction.transactionId", "hits.product.productSKU"]
    return J.bought_together(read_sessions(spark, table_path(data_dir, "web_sessions"), fields))


BOUGHT_TOGETHER_SQL = """
WITH hit AS (SELECT unnest(hits) AS h FROM web_sessions),
item AS (
  SELECT DISTINCT o, p.productSKU AS sku
  FROM (SELECT h.transaction.transactionId AS o, unnest(h.product) AS p FROM hit WHERE h.eCommerceAction.action_type = '6')
  WHERE o IS NOT NULL AND p.productSKU IS NOT NULL
),
n AS (SELECT sku, count(*) AS orders FROM item GROUP BY 1),
pair AS (SELECT a.sku AS a, b.sku AS b, count(*) AS together FROM item a JOIN item b ON a.o = b.o AND a.sku < b.sku GROUP BY 1, 2)
SELECT a AS product_a, b AS product_b, together AS orders_together, together / x.orders AS confidence_a_to_b,
       together / y.orders AS confidence_b_to_a,
       together * (SELECT count(DISTINCT o) FROM item) / (x.orders * y.orders) AS lift
FROM pair JOIN n x ON x.sku = a JOIN n y ON y.sku = b
"""


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """A year's revenue credited to traffic channels by first touch, last touch and equal shares."""
    return J.channel_attribution(read_sessions(spark, table_path(data_dir, "web_sessions"), None, *YEAR))


CHANNEL_ATTRIBUTION_SQL = """
WITH visit AS MATERIALIZED (
  SELECT row_number() OVER () AS id, fullVisitorId AS visitor, visitStartTime AS start, visitId, trafficSource.source AS source,
         trafficSource.medium AS medium, totals.transactionRevenue / 1000000 AS revenue
  FROM (SELECT DISTINCT * FROM web_sessions WHERE date BETWEEN '20160801' AND '20170731')
),
touch AS (
  SELECT t.source, t.medium, p.revenue, t.id = p.id AS own, count(*) OVER (PARTITION BY p.id) AS n,
         row_number() OVER (PARTITION BY p.id ORDER BY t.start, t.visitId, t.source NULLS LAST, t.medium NULLS LAST) AS place
  FROM visit p JOIN visit t ON t.visitor = p.visitor AND t.start <= p.start
  WHERE p.revenue IS NOT NULL
)
SELECT source AS traffic_source, medium AS traffic_medium, sum(a) AS first_touch_revenue, sum(b) AS last_touch_revenue, sum(c) AS linear_revenue
FROM (
  SELECT source, medium, 0.0::DOUBLE AS a, 0.0::DOUBLE AS b, 0.0::DOUBLE AS c FROM visit
  UNION ALL
  SELECT source, medium, if(place = 1, revenue, 0), if(own, revenue, 0), revenue / n FROM touch
)
GROUP BY 1, 2
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of first visit: how many visitors return in each later month, and what they spend."""
    return J.cohort_retention(read_sessions(spark, table_path(data_dir, "web_sessions")))


COHORT_RETENTION_SQL = """
WITH visit AS (
  SELECT fullVisitorId AS visitor, date_trunc('month', strptime(date, '%Y%m%d'))::DATE AS month, totals.transactionRevenue / 1000000 AS revenue
  FROM (SELECT DISTINCT * FROM web_sessions)
),
member AS (SELECT visitor, min(month) AS cohort FROM visit GROUP BY 1),
active AS (
  SELECT cohort, date_diff('month', cohort, month) AS k, count(DISTINCT visitor) AS n, sum(revenue) AS revenue
  FROM visit JOIN member USING (visitor) GROUP BY 1, 2
),
grid AS (
  SELECT cohort, count(*) AS visitors, unnest(range(0, date_diff('month', cohort, (SELECT max(month) FROM visit)) + 1)) AS k
  FROM member GROUP BY cohort
)
SELECT cohort AS cohort_month, k AS months_since_first, visitors AS cohort_visitors, coalesce(n, 0) AS active_visitors,
       coalesce(n, 0) / visitors AS retention_rate, coalesce(revenue, 0) AS revenue
FROM grid LEFT JOIN active USING (cohort, k)
"""


# The jobs of this module: each takes (spark, data_dir) and returns one DataFrame.
JOBS = (
    "abandoned_carts",
    "bought_together",
    "channel_attribution",
    "cohort_retention",
)
