"""Column expressions shared by the operators. All are built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def session_key(visitor: str | Column = "fullVisitorId", visit: str | Column = "visitId") -> Column:
    """Visitor id followed directly by the visit id in decimal, without a separator."""
    return F.concat(col(visitor), col(visit).cast("string"))


def hash_bucket(key: str | Column, seed: int = 42, buckets: int = 100) -> Column:
    """Repeatable bucket of a key: first 8 hex digits of md5('<seed>:<key>') modulo ``buckets``.

    It depends on the key alone, never on row order or partitioning, and DuckDB and
    other engines can compute the same value.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)


def in_holdout(key: str | Column, test_percent: int = 20, seed: int = 42) -> Column:
    """True for the repeatable ``test_percent`` share of keys."""
    return hash_bucket(key, seed) < F.lit(test_percent)


def round_half_up(x: Column, places: int = 2) -> Column:
    """Round half up as ``floor(x * 10^p + 0.5) / 10^p`` on doubles."""
    scale = float(10 ** places)
    return F.floor(x * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def percent(num: Column, den: Column, places: int | None = 2) -> Column:
    """``100 * num / den``; NULL on a zero or NULL denominator."""
    value = F.try_divide(F.lit(100.0) * num, den)
    return value if places is None else round_half_up(value, places)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double; NULL on a zero or NULL denominator."""
    return F.try_divide(num.cast("double"), den)


def bucket(x: Column, bounds: Sequence[tuple[Column, str]], otherwise: str) -> Column:
    """First matching ``(predicate, label)`` wins; a NULL predicate falls through."""
    expr = None
    for pred, label in bounds:
        expr = F.when(pred, F.lit(label)) if expr is None else expr.when(pred, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def flag(pred: Column) -> Column:
    """1 when ``pred`` is true, else 0 (also for NULL)."""
    return F.when(pred, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def millionths_to_units(x: Column) -> Column:
    """Money in integer millionths to currency units (double)."""
    return x / F.lit(1_000_000.0)


def yyyymmdd_to_date(x: str | Column = "date") -> Column:
    return F.to_date(col(x), "yyyyMMdd")
