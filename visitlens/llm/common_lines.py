"""Dropping lines that many documents share: navigation, licence headers, boilerplate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.llm.tables import LOWER, SPACE, UPPER, stored, with_row_key


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACE)), UPPER, LOWER)


def _digest(key: Column) -> list[Column]:
    """128 bits in two numbers, so that unequal lines stay apart among trillions."""
    return [F.xxhash64(F.lit(1), key).alias("h1"), F.xxhash64(F.lit(2), key).alias("h2")]


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Remove every line whose key is found in at least ``min_docs`` documents.

    Returns one row per input row: ``doc`` (all input columns as a record), ``text`` (the
    remaining lines in their order), ``n_lines`` and ``n_dropped``. Keys shorter than
    ``min_chars`` are never dropped. A NULL or empty text is one empty line and gives ''.
    A line repeated within one document counts once there; a repeated row counts as another
    document. An empty table gives an empty result.

    Only hashes are grouped, with a partial count in each task first, so a line found
    everywhere doesn't gather in one place. The common lines are stored, which lets adaptive
    execution split the join partition of a frequent one.
    """
    rows = with_row_key(docs).withColumn("lines", F.split(F.coalesce("doc.text", F.lit("")), "\n", -1))
    long_enough = lambda key: F.char_length(key) >= min_chars
    common = (
        rows.select(F.explode(F.array_distinct(F.transform("lines", line_key))).alias("key"))
        .where(long_enough(F.col("key"))).select(*_digest(F.col("key")))
        .groupBy("h1", "h2").count().where(F.col("count") >= min_docs).select("h1", "h2")
    )
    common = stored(common, "common-lines")
    dropped = (
        rows.select("k1", "k2", F.posexplode("lines").alias("pos", "line"))
        .select("k1", "k2", "pos", line_key(F.col("line")).alias("key")).where(long_enough(F.col("key")))
        .select("k1", "k2", "pos", *_digest(F.col("key")))
        .join(common, ["h1", "h2"], "left_semi")
        .groupBy("k1", "k2").agg(F.collect_set("pos").alias("dropped"))
    )
    left = rows.join(dropped, ["k1", "k2"], "left").select(
        "doc", "lines", F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    return left.select(
        "doc",
        F.when(F.size("dropped") == 0, F.array_join("lines", "\n"))
        .otherwise(F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"), F.size("dropped").cast("long").alias("n_dropped"),
    )
