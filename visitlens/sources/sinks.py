"""Writing results: managed tables, Parquet, CSV with a header, chunked extracts, models."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def output_root(spark: SparkSession, out_dir: str | None = None) -> str:
    """Folder for files a job writes: ``out_dir``, else a folder under the session's warehouse."""
    if out_dir:
        return out_dir
    wh = spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(wh.replace("file:", "", 1) if wh.startswith("file:") else wh, "visitlens_outputs")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local disk, HDFS, object stores)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def save_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Create or replace table ``name`` from ``df`` and return the stored table.

    Each version has a folder of its own in the warehouse, which the catalog entry names, so an
    application whose catalog doesn't know an earlier version's folder can replace the table.
    Earlier folders stay for whoever keeps the warehouse. Reading the stored table back cuts
    the lineage.
    """
    folder = f"{df.sparkSession.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}-{uuid.uuid4().hex}"
    w = df.write.mode("overwrite").format("parquet").option("path", folder)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(name)
    return df.sparkSession.table(name)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def flatten_for_csv(df: DataFrame) -> DataFrame:
    """CSV holds no records or arrays: records become parent_child columns, arrays JSON text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StructType):
            cols += [F.col(f"`{f.name}`.`{g.name}`").alias(f"{f.name}_{g.name}") for g in f.dataType.fields]
        elif isinstance(f.dataType, (T.ArrayType, T.MapType)):
            cols.append(F.to_json(F.col(f"`{f.name}`")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    out = df.select(*cols)
    if any(isinstance(f.dataType, T.StructType) for f in out.schema.fields):
        return flatten_for_csv(out)
    return out


def write_csv(df: DataFrame, path: str) -> str:
    """CSV files with a header line, one per partition."""
    flatten_for_csv(df).write.mode("overwrite").option("header", True).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read CSV with a header; types are inferred only when no schema is given."""
    r = spark.read.option("header", True)
    return r.schema(schema).csv(path) if schema is not None else r.option("inferSchema", True).csv(path)


def extract_sessions(df: DataFrame, path: str, start: str, end: str, chunk_days: int = 7,
                     fraction: float | None = None, key=None, seed: int = 42) -> str:
    """Store the sessions of ``[start, end]`` in chunks of ``chunk_days`` days in one job.

    The chunk number is ``floor(days since start / chunk_days) + 1`` and is a partition
    column, so one chunk can be re-read or replaced alone. With ``fraction`` a repeatable
    hash sample of keys is kept.
    """
    from visitlens.functions.columns import hash_bucket, session_key, yyyymmdd_to_date
    from visitlens.sources.sessions import date_between

    out = df.where(date_between(start, end))
    if fraction is not None:
        k = session_key() if key is None else key
        out = out.where(hash_bucket(k, seed, 10_000) < F.lit(int(round(fraction * 10_000))))
    days = F.datediff(yyyymmdd_to_date("date"), F.to_date(F.lit(start), "yyyyMMdd"))
    out = out.withColumn("chunk", (F.floor(days / F.lit(chunk_days)) + 1).cast("int"))
    return write_parquet(out, path, ["chunk"])


def load_chunks(spark: SparkSession, path: str) -> DataFrame:
    """All stored chunks as one table (columns merged across chunks); fails when there are none."""
    try:
        df = spark.read.option("mergeSchema", True).parquet(path)
    except Exception as e:
        raise FileNotFoundError(f"no chunks under {path}") from e
    if not df.columns:
        raise FileNotFoundError(f"no chunks under {path}")
    return df
