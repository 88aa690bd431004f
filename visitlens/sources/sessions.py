"""Reading session tables.

Every reader declares its schema. Passing ``fields`` narrows the read schema to the leaf
fields a job uses, so the Parquet scan reads only those columns, also inside ``hits``.
Date bounds become a filter on the ``date`` text column that Spark pushes into the scan
(and that prunes partitions when the table is laid out by ``date``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens import schema as S


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def date_between(start: str | None, end: str | None, col: str = "date") -> Column | None:
    """Inclusive ``yyyyMMdd`` text range on ``col``; either bound may be open."""
    cond = None
    if start is not None:
        cond = F.col(col) >= F.lit(start)
    if end is not None:
        upper = F.col(col) <= F.lit(end)
        cond = upper if cond is None else cond & upper
    return cond


def read_sessions(
    spark: SparkSession,
    path: str,
    fields: list[str] | tuple[str, ...] | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Read nested sessions, optionally narrowed to ``fields`` and an inclusive date range."""
    schema = S.SESSION if fields is None else S.prune(S.SESSION, list(fields) + ["date"])
    df = spark.read.schema(schema).parquet(path)
    cond = date_between(start, end)
    return df if cond is None else df.where(cond)


def require_fields(spark: SparkSession, path: str, fields: list[str] | tuple[str, ...]) -> None:
    """Reject a session table whose files lack one of the dotted ``fields``, and name those.

    Readers declare their schema, with which a missing field would pass as NULLs.
    """

    def has(kind: T.DataType, parts: list[str]) -> bool:
        while isinstance(kind, T.ArrayType):
            kind = kind.elementType
        if not parts:
            return True
        return isinstance(kind, T.StructType) and parts[0] in kind.names and has(kind[parts[0]].dataType, parts[1:])

    found = spark.read.parquet(path).schema
    if missing := [f for f in fields if not has(found, f.split("."))]:
        raise ValueError(f"input lacks required columns: {', '.join(missing)}")


def scan_day(spark: SparkSession, path: str, day: str, fields=None) -> DataFrame:
    """Sessions of one local date (``yyyyMMdd``)."""
    return read_sessions(spark, path, fields, day, day)


def scan_range(spark: SparkSession, path: str, start: str, end: str, fields=None) -> DataFrame:
    """Sessions whose date lies in ``[start, end]``."""
    return read_sessions(spark, path, fields, start, end)


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Session exports: the records and hits as JSON text."""
    return spark.read.schema(S.EXPORT).parquet(path)


def read_scenarios(spark: SparkSession, path: str) -> DataFrame:
    """Hand-written campaign what-if rows."""
    return spark.read.schema(S.CAMPAIGN_SCENARIO).parquet(path)


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """First ``n`` rows, by ``order_by`` when given (a top-n, not a full sort)."""
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return df.limit(n)


def table_version(sessions: DataFrame) -> str:
    """Tells apart the files that a table was read from, by their names, sizes and times of change."""
    files = sessions.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return files.agg(F.hex(F.coalesce(F.bit_xor(F.xxhash64("*")), F.lit(0)))).first()[0]
