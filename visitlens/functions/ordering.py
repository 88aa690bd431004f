"""Positions in a global order, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.session import materialize

#: ``monotonically_increasing_id`` holds the partition above this many bits, and the row in it below.
ROW_BITS = 33


def in_ranges(rows: DataFrame, *order: str | Column) -> DataFrame:
    """Rows sorted in partitions that follow each other in ``order``, with their partition ``_part`` and place ``_at`` in it.

    Ranges are cut where the rows lie, so crowded values spread like others; only equal ones stay together.
    The result is kept, as its partitions must not change between uses.
    """
    number = F.monotonically_increasing_id()
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", number)
    return materialize(placed.withColumn("_part", F.shiftright("_at", ROW_BITS)).withColumn("_at", F.col("_at").bitwiseAND((1 << ROW_BITS) - 1)))


def before_each_part(placed: DataFrame, measure: Column) -> DataFrame:
    """``_part`` and ``_before``, the total of ``measure`` in all earlier ranges; one row for each partition."""
    total, found = 0, []
    for r in placed.groupBy("_part").agg(measure.alias("n")).orderBy("_part").collect():
        found.append((r["_part"], total))
        total += r["n"] or 0
    return placed.sparkSession.createDataFrame(found, "_part long, _before long")


def with_position(rows: DataFrame, *order: str | Column, name: str = "position") -> DataFrame:
    """``rows`` numbered from 0 in ``order``, as column ``name``."""
    placed = in_ranges(rows, *order)
    joined = placed.join(F.broadcast(before_each_part(placed, F.count("*"))), "_part")
    return joined.select(*rows.columns, (F.col("_before") + F.col("_at")).alias(name))
