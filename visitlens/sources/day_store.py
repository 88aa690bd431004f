"""A table kept by day, of which later runs rewrite only the days that changed."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.sources.sinks import list_names, path_exists

STATE = "day string, run long, content string"


def content_by_day(rows: DataFrame, day: str = "date") -> DataFrame:
    """``day`` and ``content``, which tells whether the day's rows changed. Their order doesn't matter; copies do."""
    found = F.sum(F.xxhash64(*[F.col(c) for c in rows.columns]).cast("decimal(38,0)"))
    return rows.groupBy(F.col(day).alias("day")).agg(F.concat_ws(":", F.count("*"), found).alias("content"))


class DayStore:
    """Rows under ``root/rows/run=<n>/day=<day>``, and under ``root/state/run=<n>`` which run holds each day.

    Every run writes folders of its own, the state last. A run that breaks off leaves the table
    as it was, and nothing is ever overwritten.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.rows, self.state = spark, os.path.join(root, "rows"), os.path.join(root, "state")

    def _runs(self, path: str) -> list[int]:
        return sorted(int(name.split("=")[1]) for name in list_names(self.spark, path) if name.startswith("run="))

    def days(self) -> dict[str, tuple[int, str]]:
        """For each day, the run that holds it and its content; at most one entry for each day of the calendar."""
        for run in reversed(self._runs(self.state)):
            folder = os.path.join(self.state, f"run={run}")
            if path_exists(self.spark, os.path.join(folder, "_SUCCESS")):
                return {r.day: (r.run, r.content) for r in self.spark.read.schema(STATE).parquet(folder).collect()}
        return {}

    def update(self, source: DataFrame, make: Callable[[DataFrame], DataFrame], day: str = "date") -> list[str]:
        """Bring the table up to ``source``; returns the days made anew.

        ``make`` turns the source rows of some days into rows with the column ``day``, by which they
        are stored. Days that are gone from the source leave the table.
        """
        known = self.days()
        found = {r.day: r.content for r in content_by_day(source, day).collect()}
        changed = sorted(d for d, content in found.items() if known.get(d, (0, ""))[1] != content)
        if not changed and len(found) == len(known):
            return []
        run = 1 + max(self._runs(self.rows) + self._runs(self.state), default=0)
        if changed:
            rows = make(source.where(F.col(day).isin(changed))).hint("rebalance", "day")
            rows.write.partitionBy("day").parquet(os.path.join(self.rows, f"run={run}"))
        state = [(d, run if d in set(changed) else known[d][0], content) for d, content in found.items()]
        self.spark.createDataFrame(state, STATE).coalesce(1).write.parquet(os.path.join(self.state, f"run={run}"))
        return changed

    def read(self, schema: str) -> DataFrame:
        folders = [os.path.join(self.rows, f"run={run}", f"day={day}") for day, (run, _) in sorted(self.days().items())]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)
