"""What visitors do over many sessions: carts, orders, the channels that led them and their return."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.columns import millionths_to_units, ratio, yyyymmdd_to_date
from visitlens.session import materialize

ADD, REMOVE, BUY = "3", "4", "6"
DAY_SECONDS = 86_400


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Rows equal in all columns once; only a digest and the columns used later are shuffled."""
    return rows.withColumn("_row", F.sha2(F.to_json(F.struct("*")), 256)).dropDuplicates(["_row"]).drop("_row")


def abandoned_carts(sessions: DataFrame) -> DataFrame:
    """Products a visitor added to the cart and neither removed nor bought since.

    A hit's moment is the session's start plus the hit's time. Only the latest moments of each
    visitor and product are compared, so repeated rows and the order of hits don't matter.
    """
    action = lambda h: h.eCommerceAction.action_type
    hits = sessions.select("fullVisitorId", "visitStartTime", F.explode(F.filter("hits", lambda h: action(h).isin(ADD, REMOVE, BUY))).alias("h"))
    items = hits.select(
        "fullVisitorId", (F.col("visitStartTime") * 1000 + F.coalesce("h.time", F.lit(0))).alias("ms"),
        (action(F.col("h")) == ADD).alias("is_add"), F.explode("h.product").alias("p")).where("p.productSKU IS NOT NULL")
    latest = items.groupBy("fullVisitorId", F.col("p.productSKU").alias("productSKU")).agg(
        F.max(F.when(F.col("is_add"), F.struct("ms", F.col("p.productPrice").alias("price")))).alias("added"),
        F.max(F.when(~F.col("is_add"), F.col("ms"))).alias("cleared"))
    return latest.where("added IS NOT NULL AND (cleared IS NULL OR cleared < added.ms)").select(
        "fullVisitorId", "productSKU", F.col("added.ms").alias("last_added_ms"),
        millionths_to_units(F.col("added.price")).alias("last_price"))


def bought_together(sessions: DataFrame) -> DataFrame:
    """Pairs of products in the same order, with the confidence of each direction and the lift.

    Orders are reduced to their different products first, so a pair is counted once per order.
    """
    hits = sessions.select(F.explode(F.filter(
        "hits", lambda h: (h.eCommerceAction.action_type == BUY) & h.transaction.transactionId.isNotNull())).alias("h"))
    items = materialize(
        hits.select(F.col("h.transaction.transactionId").alias("order_id"), F.explode("h.product").alias("p"))
        .select("order_id", F.col("p.productSKU").alias("product")).where("product IS NOT NULL").distinct())
    orders = items.select("order_id").distinct().count()
    counts = items.groupBy("product").count()
    side = lambda name: items.withColumnRenamed("product", f"product_{name}")
    of = lambda name: counts.toDF(f"product_{name}", f"orders_{name}")
    pairs = (side("a").join(side("b"), "order_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    together, a, b = F.col("orders_together"), F.col("orders_a"), F.col("orders_b")
    return pairs.join(of("a"), "product_a").join(of("b"), "product_b").select(
        "product_a", "product_b", "orders_together", ratio(together, a).alias("confidence_a_to_b"),
        ratio(together, b).alias("confidence_b_to_a"),
        (together.cast("double") * orders / (a.cast("double") * b)).alias("lift"))


def channel_attribution(sessions: DataFrame) -> DataFrame:
    """Revenue credited to each source and medium by first touch, last touch and equal shares.

    A purchase's touches are the visitor's sessions up to its own. Purchases aren't joined with
    touches: a session gets a share of every purchase from its own start on, which is a running sum from
    the latest session back. Running sums are taken within days and over the days' totals,
    so that a very busy visitor's sessions are spread over tasks. Sessions are cut down to a digest and the
    few columns needed before anything is shuffled, so hits never are.
    """
    channel = {"traffic_source": F.col("trafficSource.source"), "traffic_medium": F.col("trafficSource.medium")}
    buyers = sessions.where("totals.transactionRevenue IS NOT NULL").select(F.col("fullVisitorId").alias("visitor")).distinct()
    visits = sessions.select(
        F.unhex(F.sha2(F.to_json(F.struct("*")), 256)).alias("_row"), F.col("fullVisitorId").alias("visitor"),
        F.col("visitStartTime").alias("start"), "visitId", F.floor(F.col("visitStartTime") / DAY_SECONDS).alias("day"),
        *[c.alias(n) for n, c in channel.items()], millionths_to_units(F.col("totals.transactionRevenue")).alias("revenue"))
    # Spark moves a semi join below the digest, where it would shuffle whole sessions; an inner join stays here.
    touches = materialize(visits.distinct().drop("_row").join(buyers, "visitor"))

    def running(rows: DataFrame, value, name: str, order) -> DataFrame:
        """Adds the sum of ``value`` over the visitor's sessions up to each, ties included."""
        rows = rows.withColumn("_value", value)
        before = Window.partitionBy("visitor").orderBy(order("day")).rowsBetween(Window.unboundedPreceding, -1)
        days = rows.groupBy("visitor", "day").agg(F.sum("_value").alias("_total")).select(
            "visitor", "day", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
        within = F.sum("_value").over(Window.partitionBy("visitor", "day").orderBy(order("start")))
        return rows.join(days, ["visitor", "day"]).withColumn(
            name, F.col("_before") + F.coalesce(within, F.lit(0))).drop("_value", "_before")

    counted = running(touches, F.lit(1), "n_touches", F.asc)
    shared = running(counted, F.col("revenue") / F.col("n_touches"), "credit", F.desc)
    earliest = F.min(F.struct(
        "start", "visitId", F.isnull("traffic_source").alias("s"), "traffic_source", F.isnull("traffic_medium").alias("m"), "traffic_medium"))
    first = touches.groupBy("visitor").agg(earliest.alias("t"), F.sum("revenue").alias("revenue"))

    models = ("first_touch_revenue", "last_touch_revenue", "linear_revenue")
    credits = lambda rows, value, model: rows.select(
        *channel, *[(value if m == model else F.lit(0.0)).alias(m) for m in models])
    every = (
        credits(sessions.select(*[c.alias(n) for n, c in channel.items()]).distinct(), None, None)
        .union(credits(first.select("t.*", "revenue"), F.col("revenue"), models[0]))
        .union(credits(touches.where("revenue IS NOT NULL"), F.col("revenue"), models[1]))
        .union(credits(shared, F.col("credit"), models[2])))
    return every.groupBy(*channel).agg(*[F.sum(m).alias(m) for m in models])


def cohort_retention(sessions: DataFrame) -> DataFrame:
    """Visitors by the month of their first visit, and how many return in each later month.

    Every cohort has a row for each month up to the table's latest, also where nobody returned.
    Repeated rows matter only for revenue, so just the rows with revenue are compared.
    """
    month = F.trunc(yyyymmdd_to_date("date"), "month")
    revenue = F.col("totals.transactionRevenue")
    visits = sessions.select("fullVisitorId", month.alias("month"), F.lit(0).cast("long").alias("spent"))
    spent = distinct_rows(sessions.where(revenue.isNotNull())).select("fullVisitorId", month.alias("month"), revenue.alias("spent"))
    monthly = visits.union(spent).groupBy("fullVisitorId", "month").agg(F.sum("spent").alias("spent"))
    visitors = monthly.groupBy("fullVisitorId").agg(
        F.min("month").alias("cohort_month"), F.collect_list(F.struct("month", "spent")).alias("months"))  # one entry per month
    since = lambda m: F.round(F.months_between(m, "cohort_month")).cast("long")
    active = materialize(
        visitors.select("cohort_month", F.explode("months").alias("m"))
        .groupBy("cohort_month", since(F.col("m.month")).alias("months_since_first"))
        .agg(F.count("*").alias("active_visitors"), F.sum("m.spent").alias("spent")))
    latest = active.agg(F.max(F.add_months("cohort_month", F.col("months_since_first").cast("int")))).first()[0]
    grid = active.where("months_since_first = 0").select(
        "cohort_month", F.col("active_visitors").alias("cohort_visitors"),
        F.explode(F.sequence(F.lit(0).cast("long"), since(F.lit(latest).cast("date")))).alias("months_since_first"))
    n = F.coalesce("active_visitors", F.lit(0).cast("long"))
    return grid.join(active, ["cohort_month", "months_since_first"], "left").select(
        "cohort_month", "months_since_first", "cohort_visitors", n.alias("active_visitors"),
        ratio(n, F.col("cohort_visitors")).alias("retention_rate"),
        millionths_to_units(F.coalesce("spent", F.lit(0))).alias("revenue"))
