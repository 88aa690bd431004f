"""Explicit schemas of the session tables.

Sessions are read with a declared schema rather than inferred ones, so a date-partitioned
layout keeps ``date`` as ``yyyyMMdd`` text and a job can ask for a narrow read schema
(only the leaf fields it needs, also inside the ``hits`` array) that the Parquet reader
prunes to.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TOTALS = _struct(
    ("visits", L), ("hits", L), ("pageviews", L), ("timeOnSite", L), ("bounces", L),
    ("transactions", L), ("transactionRevenue", L), ("totalTransactionRevenue", L),
)
TRAFFIC_SOURCE = _struct(("source", S), ("medium", S), ("campaign", S))
DEVICE = _struct(("deviceCategory", S))
GEO_NETWORK = _struct(("country", S))

PRODUCT = _struct(("productSKU", S), ("v2ProductName", S), ("productQuantity", L), ("productPrice", L))
HIT = _struct(
    ("hitNumber", L), ("time", L), ("hour", L), ("minute", L), ("type", S),
    ("isEntrance", B), ("isExit", B),
    ("page", _struct(("pagePath", S), ("pageTitle", S))),
    ("eventInfo", _struct(("eventCategory", S), ("eventAction", S), ("eventLabel", S))),
    ("transaction", _struct(("transactionId", S), ("transactionRevenue", L))),
    ("item", _struct(("productName", S), ("productCategory", S), ("productSKU", S), ("itemRevenue", L))),
    ("eCommerceAction", _struct(("action_type", S))),
    ("product", T.ArrayType(PRODUCT, True)),
)

SESSION = _struct(
    ("fullVisitorId", S), ("visitId", L), ("visitorId", L), ("visitNumber", L),
    ("visitStartTime", L), ("date", S),
    ("totals", TOTALS), ("trafficSource", TRAFFIC_SOURCE), ("device", DEVICE),
    ("geoNetwork", GEO_NETWORK), ("hits", T.ArrayType(HIT, True)),
)

# The four records the flat session layout spreads into parent_child columns.
RECORD_COLUMNS = ("totals", "trafficSource", "device", "geoNetwork")

# Session exports carry the records and hits as JSON text.
EXPORT = _struct(
    ("fullVisitorId", S), ("visitId", L), ("visitNumber", L), ("visitStartTime", L), ("date", S),
    ("totals", S), ("trafficSource", S), ("device", S), ("geoNetwork", S), ("hits", S),
)

# Hand-written what-if rows for campaign scoring.
CAMPAIGN_SCENARIO = _struct(
    ("scenario_id", L), ("scenario_name", S), ("day_of_week", L), ("month", L),
    ("source", S), ("medium", S), ("campaign", S),
    ("normalized_users", T.DoubleType()), ("normalized_pageviews", T.DoubleType()),
)


def prune(schema: T.StructType, paths: list[str] | tuple[str, ...]) -> T.StructType:
    """Keep only the given dotted leaf paths of ``schema``.

    A path walks through arrays transparently: ``hits.page.pagePath`` keeps that one
    field inside each element of ``hits``. A path that names a whole record keeps it.
    Field order follows ``schema``.
    """
    tree: dict = {}
    for p in paths:
        node = tree
        parts = p.split(".")
        for i, part in enumerate(parts):
            if node is True:
                break
            if i == len(parts) - 1:
                node[part] = True
            else:
                node = node.setdefault(part, {})
                if node is True:
                    break

    def walk(dt: T.DataType, sub) -> T.DataType:
        if sub is True:
            return dt
        if isinstance(dt, T.ArrayType):
            return T.ArrayType(walk(dt.elementType, sub), dt.containsNull)
        if isinstance(dt, T.StructType):
            missing = set(sub) - set(dt.fieldNames())
            if missing:
                raise KeyError(f"unknown fields {sorted(missing)} in {dt.simpleString()}")
            return T.StructType(
                [T.StructField(f.name, walk(f.dataType, sub[f.name]), f.nullable)
                 for f in dt.fields if f.name in sub]
            )
        raise KeyError(f"cannot descend into {dt.simpleString()}")

    return walk(schema, tree)
