"""What the text operators share: document keys and intermediate tables in shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The ASCII white space characters: space, and tab to carriage return.
SPACE = " \t\n\x0b\f\r"


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors share, named by ``spark.checkpoint.dir``.

    A session in local mode that names none gets a temporary folder; on a cluster the
    setting is required, because one machine's folder is invisible to the others.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="visitlens-shared-")
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps read the files instead of computing ``df`` again, also after an executor is
    lost, and Spark knows their size when it plans joins.
    """
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(docs: DataFrame) -> DataFrame:
    """The documents as one record ``doc`` each, with a never-null key ``k1``, ``k2``.

    The key is the id and a hash of the text. Rows that repeat a document share a key and so
    get equal results; rows that only share an id (also a NULL id) stay apart. Keeping the
    input's columns inside ``doc`` avoids clashes with the columns an operator adds.
    """
    return docs.select(
        F.struct("*").alias("doc"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("k1"),
        F.xxhash64("text").alias("k2"),
    )


def deal_in_blocks(rows: DataFrame, keys: list[str], member: Column, block: int) -> DataFrame:
    """Bring the rows of a key together without ever gathering a large key in one task.

    A key with over ``block`` rows is divided into blocks by a hash of ``member``, and each pair
    of its blocks is dealt out on its own, so every two rows still meet. Adds ``low`` and
    ``high``, the pair of blocks; partitions are sorted by ``keys``, ``low`` and ``high``.
    """
    large = rows.groupBy(*keys).count().where(F.col("count") > block)
    large = stored(large.select(*keys, F.ceil(F.col("count") / block).cast("int").alias("blocks")), "large-groups")
    own = F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")
    order = [*keys, "low", "high"]
    return (
        rows.join(large, keys, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("blocks", "own", "other")
        .repartition(*order).sortWithinPartitions(*order)
    )


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str], size: int, weight: str | None = None) -> Iterator[pa.Table]:
    """Sorted batches as tables that never divide a group of equal ``keys``.

    Groups are put together up to ``size`` rows, or bytes of the binary column ``weight``.
    """
    held: list[pa.Table] = []

    def tables(last: bool) -> Iterator[pa.Table]:
        table = pa.concat_tables(held).combine_chunks()
        values = [table.column(k).to_numpy() for k in keys]
        cuts = np.flatnonzero(np.any([v[1:] != v[:-1] for v in values], axis=0)) + 1
        cuts = [*cuts.tolist(), *[len(table)] * last]
        rows = np.ones(len(table), np.int64) if weight is None else np.array([len(x) for x in table.column(weight).to_pylist()])
        total, at, before = np.append(0, np.cumsum(rows)), 0, 0
        for cut in cuts:
            if before > at and total[cut] - total[at] > size:
                yield table.slice(at, before - at)
                at = before
            before = cut
        if before > at:
            yield table.slice(at, before - at)
        held[:] = [table.slice(before)] if before < len(table) else []

    for batch in batches:
        if batch.num_rows:
            held.append(pa.Table.from_batches([batch]))
            if weight is None or sum(t.column(weight).nbytes for t in held) >= size:
                yield from tables(last=False)
    if held:
        yield from tables(last=True)
