"""Session helpers: a local session for command-line use and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "visitlens") -> SparkSession:
    """A local session with adaptive execution, UTC time and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        sc = spark.sparkContext
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(d)
    return d or spark.sparkContext.getCheckpointDir()


def materialize(df: DataFrame, reliable: bool = False) -> DataFrame:
    """Keep a table that several later steps read.

    By default it is persisted in memory and on disk; blocks lost with an executor are
    recomputed from the lineage. With ``reliable`` (training tables read by many fits) and a
    shared checkpoint folder named by the cluster, it is checkpointed there instead, which
    also cuts the lineage.
    """
    if reliable and checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
